"""Laws checked on generated text: cleaning is idempotent, splitting round-trips, checks partition the input."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagstream.functions.text import clean_light
from tagstream.operators import trends as tr
from tagstream.sources import feed as fd

# Made up for the tests: text drawn from characters that matter to the rules.
ALPHABET = st.sampled_from(list("ab #'1٣\t\r\n\u0085  ,.!é😀") + ["  "])
TEXT = st.lists(ALPHABET, max_size=30).map("".join)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_clean_light_is_idempotent_and_never_longer(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line STRING")
    once = df.select("line", clean_light("line").alias("c1"))
    rows = once.select("line", "c1", clean_light("c1").alias("c2")).collect()
    for r in rows:
        assert r.c1 == r.c2
        assert len(r.c1) <= len(r.line)
        assert "'" not in r.c1 and "\t" not in r.c1 and "\n" not in r.c1


@FAST
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokens_join_back_to_the_line(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "line_id BIGINT, line STRING")
    toks = tr.tokenize(df).groupBy("line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("token_no", "token"))), lambda s: s["token"]), " ").alias("j"))
    got = {r.line_id: r.j for r in toks.collect()}
    assert got == dict(enumerate(texts))


@FAST
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_lines_join_back_to_the_text(spark, texts):
    df = spark.createDataFrame([(i, None, "en", t) for i, t in enumerate(texts)],
                               "delivery_id BIGINT, received_at TIMESTAMP, lang STRING, text STRING")
    lines = fd.frame_lines(df).groupBy("delivery_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]), "\n").alias("j"))
    got = {r.delivery_id: r.j for r in lines.collect()}
    want = {i: t.replace("\r\n", "\n").replace("\r", "\n") for i, t in enumerate(texts)}
    assert got == want


PAYLOAD = st.one_of(
    st.builds(lambda t: json.dumps({"text": t}), TEXT),
    st.builds(lambda t: json.dumps({"text": t}) + " x", TEXT),
    st.builds(lambda v: json.dumps({"text": v}), st.one_of(st.integers(), st.booleans(), st.none(), st.lists(st.integers(), max_size=2))),
    st.builds(lambda t: json.dumps({"other": t}), TEXT),
    TEXT,
)


@FAST
@given(st.lists(PAYLOAD, min_size=1, max_size=10))
def test_parse_and_reject_partition_the_feed(spark, raws):
    f = spark.createDataFrame([(i, None, None, r) for i, r in enumerate(raws)],
                              "delivery_id BIGINT, received_at TIMESTAMP, author_id BIGINT, raw STRING")
    ok = {r.delivery_id: r.text for r in fd.parse_posts(f).collect()}
    bad = {r.delivery_id for r in fd.rejected_posts(f).collect()}
    assert set(ok) | bad == set(range(len(raws))) and not (set(ok) & bad)
    for i, raw in enumerate(raws):
        try:
            v = json.loads(raw)
            valid = isinstance(v, dict) and isinstance(v.get("text"), str)
        except ValueError:
            valid = False
        assert (i in ok) == valid
        if valid:
            assert ok[i] == v["text"]
