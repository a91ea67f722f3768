"""The approximate top-k stays within its error bound of the exact counts."""

from pyspark.sql import functions as F

from tagstream.operators import trends as tr
from tagstream.plans import inputs


def check_bounds(lines, k=10):
    exact = {r.hashtag: r.n for r in tr.hashtag_tokens(lines).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    approx = {r.hashtag: r.approx_count for r in tr.approx_top_hashtags(lines, k).collect()}
    counts = sorted(exact.values(), reverse=True)
    c10 = counts[k - 1] if len(counts) >= k else 0
    assert len(approx) <= k
    for h, a in approx.items():
        assert exact[h] - 0.001 * n <= a <= exact[h] + 0.001 * n
    for h, c in exact.items():
        if c > c10 + 0.002 * n:
            assert h in approx
        if c < c10 - 0.002 * n:
            assert h not in approx


def test_bounds_on_relay_lines(spark, sf01):
    check_bounds(inputs.relay(spark, sf01))


def test_bounds_with_many_distinct_tags(spark):
    # Made up for the test: a skewed stream with a long tail of distinct tags.
    rows = [("#hot " * 50 + "#warm " * 20,)] * 40 + [(f"#tail{i} #tail{i % 7}",) for i in range(20000)]
    check_bounds(spark.createDataFrame(rows, "line STRING").repartition(8))
