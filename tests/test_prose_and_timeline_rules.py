"""Prose cleaning and scoring, and timeline-file parsing, on hand-written inputs."""

import pytest

from tagstream.operators import prose as pr
from tagstream.operators import timeline as tl
from tagstream.sources.timeline import read_timeline
from tests import fixtures as fx

STOPS = ("i", "am", "a", "the", "is", "it", "so")

PROSE = [
    ("the soup is so good tonight", ["soup", "good", "tonight"], 1),
    ("(sad) good!", ["good"], 1),
    ("(so sad) day", ["sad", "day"], -1),
    ("choruses Chorus", ["es", "Chorus"], 0),
    ("The the don't", ["The", "dont"], 0),
    ("well-made #love", ["well", "made", "love"], 1),
    ("x 42 __", ["__"], 0),
    ("Pre-chorus (x2) ( ) [Verse]", ["Pre", "Verse"], 0),
    ("", [], 0),
]


def test_prose_tokens_and_polarity(spark):
    docs = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(PROSE)], "doc_id BIGINT, body STRING")
    toks = {r.doc_id: r.tokens for r in pr.remove_stopwords(docs, STOPS).collect()}
    scores = {r.doc_id: r for r in pr.score_documents(docs, fx.lexicon(spark), STOPS).collect()}
    for i, (_, want_tokens, want_pol) in enumerate(PROSE):
        assert toks[i] == want_tokens
        assert scores[i].polarity == want_pol
        assert scores[i].n_tokens == len(want_tokens)


def test_null_body_scores_null(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id BIGINT, body STRING")
    r = pr.score_documents(docs, fx.lexicon(spark), STOPS).first()
    assert (r.n_tokens, r.pos_hits, r.neg_hits, r.polarity) == (None, None, None, None)
    assert pr.clean_prose(docs).first().clean is None


TIMELINE = [
    "Time,Board Games,Sea Travel",
    "10:00:00,,",
    "10:00:02,1.0,oops",
    "10:00:04,0.5",
    "Time,Board Games,Sea Travel",
    "Time,Board Games,Sea Travel",
    "10:01:00,,-1.0",
]


def timeline_lines(spark, lines, name="t.csv"):
    return spark.createDataFrame([(name, i + 1, s) for i, s in enumerate(lines)], "file_name STRING, line_no INT, line STRING")


def test_timeline_series_and_elapsed(spark):
    lines = timeline_lines(spark, TIMELINE)
    rows = tl.timeline_series_with_time(lines).collect()
    series = {}
    for r in sorted(rows, key=lambda r: r.line_no):
        series.setdefault(r.topic, []).append((r.elapsed_s, r.value))
    assert series["Board Games"] == [(0, 0.0), (2, 1.0), (4, 0.5), (60, 0.0)]
    assert series["Sea Travel"] == [(0, 0.0), (2, 0.0), (4, 0.0), (60, -1.0)]


def test_read_timeline_keeps_cells_as_text(spark):
    rows = read_timeline(timeline_lines(spark, TIMELINE)).where("line_no = 4").orderBy("topic_pos").collect()
    assert [(r.topic, r.cell) for r in rows] == [("Board Games", "0.5"), ("Sea Travel", None)]


def test_midnight_rolls_over(spark):
    lines = timeline_lines(spark, ["Time,A", "23:59:58,1", "bad,1", "00:00:01,1", "23:00:00,1", "00:00:00,1"])
    got = [(r.line_no, r.elapsed_s) for r in tl.elapsed_seconds(lines, chunk_lines=2).orderBy("line_no").collect()]
    assert got == [(2, 0), (4, 3), (5, 82802), (6, 86402)]


@pytest.mark.parametrize("value,expected", [("1", 1.0), (" -1.5e3 ", -1500.0), (".5", 0.5), ("1.", 1.0),
                                            ("+2", 2.0), ("oops", 0.0), ("n/a", 0.0), ("--", 0.0), (" ", 0.0),
                                            ("1e", 0.0), ("NaN", 0.0), ("0x10", 0.0), ("1d", 0.0), ("7", 7.0)])
def test_decimal_cells(spark, value, expected):
    lines = timeline_lines(spark, ["Time,A", f"10:00:00,{value}"])
    assert tl.timeline_series(lines).first().value == expected


def test_timeline_issues(spark):
    lines = timeline_lines(spark, ["junk", "Time,A,B", "10:00:00,1,2", "", "Time,A,B", "10:00:02,1",
                                   "10:00:04,1,2,3", "25:00:00,1,2", "10:00:06,x,2", "10:00:08,,"])
    got = {r.line_no: r.issue for r in tl.timeline_issues(lines).collect()}
    assert got == {1: "no_header", 5: "repeated_header", 6: "short_row", 7: "long_row", 8: "bad_time", 9: "bad_value"}
