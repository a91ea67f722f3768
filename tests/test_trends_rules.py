"""Tokenizing, watchlist counting, top-k and chart payload on hand-written lines."""

from tagstream.operators import trends as tr
from tagstream.sources import config
from tests import fixtures as fx

WATCH = config.normalise_watchlist(["#AI", "#ai", "#vr", "#IoT"])


def counts(spark, texts, watch=WATCH):
    return {r.hashtag: r.hashtag_count for r in tr.hashtag_counts(fx.lines(spark, texts), watch).collect()}


def test_counts_fold_case_and_repeat(spark):
    assert counts(spark, ["#AI  #ai #vr"]) == {"#ai": 2, "#vr": 1}


def test_attached_punctuation_does_not_count(spark):
    assert counts(spark, ["#ai, #iot… ai #ai\t#vr"]) == {}


def test_repeated_lines_count_again(spark):
    assert counts(spark, ["#vr", "#vr", "#VR x"]) == {"#vr": 3}


def test_tokenize_keeps_empty_pieces(spark):
    rows = tr.tokenize(fx.lines(spark, [" a  b ", ""])).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault(r.line_id, []).append((r.token_no, r.token))
    assert [t for _, t in sorted(by_line[0])] == ["", "a", "", "b", ""]
    assert [t for _, t in sorted(by_line[1])] == [""]


def test_top_hashtags_ties_and_rank(spark):
    texts = ["#b #a #c #a #b", "#c, #x #"]
    got = [(r.rank, r.hashtag, r.hashtag_count) for r in tr.top_hashtags(fx.lines(spark, texts), k=3).collect()]
    assert got == [(1, "#a", 2), (2, "#b", 2), (3, "#c", 1)]


def test_chart_payload_order_and_empty(spark):
    snap = spark.createDataFrame([("#vr", 2), ("#ai", 5), ("#iot", 2)], "hashtag STRING, hashtag_count BIGINT")
    r = tr.chart_payload(snap).first()
    assert r.labels == ["#ai", "#iot", "#vr"] and r.counts == [5, 2, 2]
    assert r.payload == '{"labels":["#ai","#iot","#vr"],"counts":[5,2,2]}'
    e = tr.chart_payload(snap.where("false")).collect()
    assert len(e) == 1 and e[0].labels == [] and e[0].counts == [] and e[0].payload == '{"labels":[],"counts":[]}'


def test_snapshot_sql_replaces_view(spark):
    a = spark.createDataFrame([("#ai", 1)], "hashtag STRING, hashtag_count BIGINT")
    b = spark.createDataFrame([("#ai", 4)], "hashtag STRING, hashtag_count BIGINT")
    tr.snapshot_sql(a)
    assert tr.snapshot_sql(b, "SELECT sum(hashtag_count) AS n FROM hashtags").first().n == 4


def test_custom_watchlist_without_hash(spark):
    assert counts(spark, ["solar #solar Solar"], config.normalise_watchlist(["Solar"])) == {"solar": 2}
