"""Scores behind joins, the audit of stored totals, and the daily report on small made-up input."""

import json
import uuid

from pyspark.sql import functions as F

from tagstream.operators import sentiment as se
from tagstream.operators import trends as tr
from tagstream.plans import inputs
from tagstream.plans.streams import audit_running_totals, hashtag_count_session
from tagstream.session import checkpoint_root
from tagstream.sources import config
from tagstream.sources.feed import parse_posts
from tagstream.sources.tables import SCHEMAS, read_table


def test_joined_scores_equal_inlined_ones(spark, sf01):
    lines, order = inputs.relay(spark, sf01), ["topic"]
    inlined = se.topic_totals(se.score_lines(lines, inputs.taxonomy(spark, sf01), inputs.lexicon(spark, sf01)))
    tags = config.resolved_taxonomy(read_table(spark, sf01, "topic_tags"))
    joined = se.topic_totals(se.score_lines_by_join(lines, tags, inputs.lexicon_table(spark, sf01)))
    assert joined.orderBy(order).collect() == inlined.orderBy(order).collect()


def test_audit_finds_missed_lines_until_the_job_catches_up(spark):
    work = f"{checkpoint_root(spark)}/tests/audit/{uuid.uuid4().hex}"
    rows = [(1, None, "a", "#ai #AI #vr"), (2, None, "a", "#ai #iot")]
    lines = spark.createDataFrame(rows, SCHEMAS["relay_lines"])
    watch = ("#ai", "#iot", "#vr")
    for n, missing in ((1, {("#ai", 2, 3, -1), ("#iot", 0, 1, -1)}), (2, set())):
        lines.where(F.col("line_id") == n).write.parquet(f"{work}/landing/{n}")
        hashtag_count_session(spark, f"{work}/landing/*", watch, f"{work}/job")
        for _ in range(2):  # the audit leaves the state as it is
            assert {tuple(r) for r in audit_running_totals(spark, f"{work}/job/checkpoint", lines, watch).collect()} == missing


def test_daily_report_counts_each_post_once(spark):
    # Made-up payloads: a redelivery, a late arrival, an unreadable time, and deliveries without an id.
    post = lambda n, text, day, **more: json.dumps({"id": n, "text": text, "created_at": f"Mon {day} 23:59:59 +0000 2026", **more})
    raws = [(1, post(7, "#a #A x\n#b", "Mar 02")), (1, post(7, "#a #A x\n#b", "Mar 02")), (2, post(8, "#a", "Mar 02")), (2, post(9, "#a", "Mar 03")),
            (None, post(10, "#a", "Foo 03")), (3, json.dumps({"text": "#c"})), (3, json.dumps({"text": "#c"}))]
    feed = spark.createDataFrame([(i, author, raw) for i, (author, raw) in enumerate(raws)], "delivery_id long, author_id long, raw string")
    feed = feed.withColumn("received_at", F.timestamp_seconds("delivery_id"))
    rows = tr.daily_hashtags(parse_posts(feed, also=["created_at"])).selectExpr("cast(day as string) as day", "hashtag", "posts", "authors").collect()
    assert {tuple(r) for r in rows} == {("2026-03-02", "#a", 2, 2), ("2026-03-02", "#b", 1, 1), ("2026-03-03", "#a", 1, 1), (None, "#a", 1, 0),
                                        (None, "#c", 2, 1)}
