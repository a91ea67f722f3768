"""Topic assignment, lexicon hits and polarity on hand-written lines."""

import pytest

from tagstream.operators import sentiment as se
from tagstream.sources import config
from tests import fixtures as fx

CASES = [
    # line, topic, pos, neg, polarity
    ("good #chess", "Board Games", 1, 0, 1),
    ("Good #CHESS", "Board Games", 0, 0, 0),          # sentiment words are case-sensitive
    ("good! #chess", "Board Games", 0, 0, 0),         # punctuation stays attached
    ("good #chess,", None, 1, 0, 1),                # '#chess,' is not a tag
    ("gr8eat #chess2018", "Board Games", 1, 0, 1),    # digits are deleted first
    ("good #dice's", None, 1, 0, 1),                # becomes '#dices'
    ("can't #ferry", "Sea Travel", 0, 1, -1),       # apostrophe deleted: 'cant'
    ("#comet #chess bad", "Night Sky", 0, 1, -1),  # leftmost tag decides
    ("good\t#rye", "Baking", 1, 0, 1),          # white space becomes a space
    ("help bad #dough", "Baking", 2, 1, 1),        # repeated lexicon entry weighs 2
    ("good bad #dough", "Baking", 1, 1, 0),
    (" ".join(["good"] * 5 + ["bad"] * 4) + " #moon", "Night Sky", 5, 4, 0),   # exactly 5:4
    (" ".join(["good"] * 4 + ["bad"] * 3) + " #moon", "Night Sky", 4, 3, 1),
    ("well-made #yacht", "Sea Travel", 1, 0, 1),
    ("not good #rye", "Baking", 1, 0, 1),      # no negation handling
    ("", None, 0, 0, 0),
    ("  ", None, 0, 0, 0),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = fx.lines(spark, [c[0] for c in CASES])
    out = se.score_text(df, fx.taxonomy(spark), fx.lexicon(spark), keep=("line_id",))
    return {r.line_id: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_scoring(scored, i):
    _, topic, pos, neg, pol = CASES[i]
    r = scored[i]
    assert (r.topic, r.pos_hits, r.neg_hits, r.polarity) == (topic, pos, neg, pol)


def test_null_line_scores_null(spark):
    df = spark.createDataFrame([(1, None)], "line_id BIGINT, line STRING")
    r = se.score_text(df, fx.taxonomy(spark), fx.lexicon(spark), keep=("line_id",)).first()
    assert (r.tag, r.topic, r.pos_hits, r.neg_hits, r.polarity) == (None, None, None, None, None)


def test_swapping_lexicons_negates_polarity(spark):
    texts = [c[0] for c in CASES]
    df = fx.lines(spark, texts)
    a = se.line_polarity(df, fx.lexicon(spark)).collect()
    b = se.line_polarity(df, fx.lexicon(spark, positive=fx.NEGATIVE, negative=fx.POSITIVE)).collect()
    assert [r.polarity for r in a] == [-r.polarity for r in b]


def test_case_folded_lexicon_adds_weights(spark):
    lex = fx.lexicon(spark, case_sensitive=False, positive=["good", "good", "Good"], negative=["bad"])
    r = se.lexicon_hits(fx.lines(spark, ["GOOD bad"]), lex).first()
    assert (r.pos_hits, r.neg_hits) == (3, 1)


def test_shared_tag_goes_to_first_topic(spark):
    tags = spark.createDataFrame([(1, "B", 2, "#x"), (2, "A", 1, "#X"), (3, "A", 1, "#y")],
                                 "tag_id BIGINT, topic STRING, topic_rank INT, tag STRING")
    rows = {r.tag: (r.topic, r.topic_rank) for r in config.resolved_taxonomy(tags).collect()}
    assert rows == {"#x": ("A", 1), "#y": ("A", 1)}
    assert config.load_taxonomy(tags).topics == ("A", "B")


def test_stripped_option_matches_punctuated_tags(spark):
    df = fx.lines(spark, ["#chess, good", "#Yacht! x", "#rye… now", "#dice's"])
    got = [r.topic for r in se.assign_topic(df, fx.taxonomy(spark), strip_punct=True).orderBy("line_id").collect()]
    assert got == ["Board Games", "Sea Travel", "Baking", None]


def test_read_lexicon_normalises_words(spark):
    entries = fx.lexicon_entries(spark, positive=["good\r", "good", "tidy ", "", "x\r\r"], negative=["good"])
    rows = {r.word: (r.pos_weight, r.neg_weight) for r in config.read_lexicon(entries).collect()}
    assert rows == {"good": (2, 1), "tidy ": (1, 0), "x\r": (1, 0)}
