"""Payload validation, quarantine reasons, line framing and feed filters on hand-written payloads."""

from tagstream.plans import streams
from tagstream.plans.feed import feed_ingest
from tagstream.sources import feed as fd

# Made up for the test: payloads shaped like feed deliveries, some deliberately broken.
PAYLOADS = [
    (1, '{"id": 7, "text": "good\\n#chess", "lang": "en"}', "ok"),
    (2, '{bad', "invalid_json"),
    (3, '{"other": 1}', "missing_text"),
    (4, '{"text": 5}', "non_string_text"),
    (5, '{"text": null}', "non_string_text"),
    (6, '{"text": ["a"]}', "non_string_text"),
    (7, '{"text": "a"} trailing', "invalid_json"),
    (8, '{"text": "a"}]', "invalid_json"),
    (9, '{"text": "a"},0]', "invalid_json"),
    (10, '[{"text": "a"}]', "invalid_json"),
    (11, '  {"text": "a"}\n', "ok"),
    (12, None, "invalid_json"),
    (13, "", "invalid_json"),
    (14, "   ", "invalid_json"),
    (15, '{text: "a"}', "invalid_json"),
    (16, '{"id": "9", "lang": 5, "text": "\\ud83d\\ude00 x"}', "ok"),
    (17, '"just a string"', "invalid_json"),
]


def feed_df(spark):
    return spark.createDataFrame([(i, None, None, r) for i, r, _ in PAYLOADS],
                                 "delivery_id BIGINT, received_at TIMESTAMP, author_id BIGINT, raw STRING")


def test_valid_and_rejected_partition_the_feed(spark):
    f = feed_df(spark)
    ok = {r.delivery_id for r in fd.parse_posts(f).collect()}
    bad = {r.delivery_id: r.reason for r in fd.rejected_posts(f).collect()}
    assert ok == {i for i, _, why in PAYLOADS if why == "ok"}
    assert bad == {i: why for i, _, why in PAYLOADS if why != "ok"}


def test_typed_members(spark):
    rows = {r.delivery_id: r for r in fd.parse_posts(feed_df(spark)).collect()}
    assert (rows[1].post_id, rows[1].lang, rows[1].text) == (7, "en", "good\n#chess")
    assert (rows[16].post_id, rows[16].lang, rows[16].text) == (None, None, "\U0001F600 x")


def test_frame_lines_breaks(spark):
    texts = ["a\r\nb", "a\rb\nc", "x y\u0085z\tw", "end\n", ""]
    df = spark.createDataFrame([(i, None, "en", t) for i, t in enumerate(texts)],
                               "delivery_id BIGINT, received_at TIMESTAMP, lang STRING, text STRING")
    got = {}
    for r in fd.frame_lines(df).collect():
        got.setdefault(r.delivery_id, []).append((r.line_no, r.line))
    assert [line for _, line in sorted(got[0])] == ["a", "b"]
    assert [line for _, line in sorted(got[1])] == ["a", "b", "c"]
    assert [line for _, line in sorted(got[2])] == ["x y\u0085z\tw"]
    assert [line for _, line in sorted(got[3])] == ["end", ""]
    assert [line for _, line in sorted(got[4])] == [""]


def test_track_filter_whole_terms(spark):
    texts = ["#ai rocks", "#aid here", "#ramen tonight", "ramen tonight", "Go #Domino,", "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "delivery_id BIGINT, text STRING")
    kept = {r.delivery_id for r in fd.track_filter(df, ["#AI", "ramen", "#domino"]).collect()}
    assert kept == {0, 3, 4}


def test_language_filter_is_exact(spark):
    df = spark.createDataFrame([(1, "en"), (2, "EN"), (3, "und"), (4, None), (5, "es")], "delivery_id BIGINT, lang STRING")
    assert {r.delivery_id for r in fd.language_filter(df).collect()} == {1}
    assert {r.delivery_id for r in fd.language_filter(df, ["en", "es"]).collect()} == {1, 5}


def test_repeated_member_names_are_valid_and_the_last_counts(spark):
    raw = '{"text": "first", "id": 1, "text": "second"}'
    df = spark.createDataFrame([(1, None, None, raw)], "delivery_id BIGINT, received_at TIMESTAMP, author_id BIGINT, raw STRING")
    assert [r.text for r in fd.parse_posts(df).collect()] == ["second"]
    assert fd.rejected_posts(df).count() == 0


def test_checked_payloads_give_the_same_tables_without_their_text(spark):
    feed = feed_df(spark)
    checked = fd.check_payloads(feed)
    kept = spark.createDataFrame(checked.collect(), checked.schema)
    assert {r.delivery_id for r in kept.where("raw is not null").collect()} == {i for i, raw, why in PAYLOADS if why != "ok" and raw is not None}
    for before, now in zip(feed_ingest(feed), feed_ingest(kept), strict=True):
        assert now.columns == before.columns and sorted(now.collect(), key=str) == sorted(before.collect(), key=str)


def test_stream_ingest_parses_each_payload_once(spark, tmp_path, monkeypatch):
    feed_df(spark).write.parquet(f"{tmp_path}/post_feed.parquet")
    batches = []
    monkeypatch.setattr(streams, "feed_ingest", lambda batch: batches.append((batch.is_cached, "text" in batch.columns)) or feed_ingest(batch))
    rejects = streams.stream_rejected_posts(spark, str(tmp_path))
    assert {r.delivery_id: (r.raw, r.reason) for r in rejects.collect()} == {i: (raw, why) for i, raw, why in PAYLOADS if why != "ok"}
    assert set(batches) == {(True, True)}
