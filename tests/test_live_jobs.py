"""Live jobs: idle ticks, printed snapshots, plain text input and restarts."""

import time
import uuid
from datetime import datetime, timedelta, timezone

import pytest

from tagstream.plans import streams
from tagstream.session import checkpoint_root
from tagstream.sources.relay import read_lines
from tagstream.streaming import sinks
from tagstream.streaming.runner import drain, stop_between_batches, wait_for_input
from tests import fixtures as fx

START = datetime(2026, 3, 2, 23, 59, 55, tzinfo=timezone.utc)


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def land(spark, folder, texts):
    spark.createDataFrame([(t,) for t in texts], "line string").coalesce(1).write.mode("append").text(folder)


def written(spark, folder):
    rows = streams.read_timeline_rows(spark, folder).orderBy("run", "batch_id", "line_in_batch").collect()
    return [r.line for r in rows]


def test_missed_ticks_repeat_the_earlier_means(spark):
    now = [START]
    folder = fresh(spark, "gapless")
    sink = sinks.gapless_timeline_sink(folder, ["A", "tick", " B "], "r1", lambda: now[0])
    means = lambda *rows: spark.createDataFrame(rows, "topic string, avg_sentiment double")
    sink(means(), 0)
    now[0] += timedelta(seconds=1)
    sink(means(("A", 0.5)), 1)
    sink(means(("A", 0.5)), 1)  # a repeated batch
    now[0] += timedelta(seconds=7)
    sink(means(("A", 0.25), ("tick", -1.0)), 2)
    now[0] += timedelta(seconds=1)
    sink(means(("A", 1.0)), 3)  # the same tick again
    now[0] += timedelta(seconds=2)
    sink(means(("A", 1.0)), 4)
    assert written(spark, folder) == ["Time,A,tick, B ", "23:59:54,,,", "23:59:56,0.5,,", "23:59:58,0.5,,", "00:00:00,0.5,,", "00:00:02,0.25,-1.0,",
                                      "00:00:04,1.0,,", "00:00:06,1.0,,"]


def test_names_that_a_timeline_file_cannot_hold(spark):
    with pytest.raises(ValueError, match="comma"):
        sinks.gapless_timeline_sink("unused", ["A, B"], "r")


def test_topic_job_writes_idle_ticks_and_resumes(spark):
    work, landing = fresh(spark, "live"), fresh(spark, "landing")
    taxonomy, lexicon = fx.taxonomy(spark), fx.lexicon(spark)
    tag = sorted(taxonomy.tag_topic)[0]
    for launch in (1, 2):
        land(spark, landing, [f"{tag} plain", "no tag", f"x\r{tag}"])
        query = streams.start_topic_sentiment(read_lines(spark, "text", landing), taxonomy, lexicon, work)
        try:
            wait_for_input(query)
            before = len(written(spark, f"{work}/timeline"))
            time.sleep(10)
        finally:
            stop_between_batches(query)
        lines = written(spark, f"{work}/timeline")
        assert 3 <= len(lines) - before <= 8 and len({line.split(",", 1)[1] for line in lines[-3:]}) == 1
        assert sum(line.startswith("Time,") for line in lines) == launch
        totals = sinks.PublishedTable(f"{work}/snapshot", streams.TOPICS).read(spark).collect()
        assert [(r.topic, r.line_count) for r in totals] == [(taxonomy.tag_topic[tag], 2 * launch)]


def test_hashtag_job_prints_every_snapshot(spark, capsys):
    work, landing = fresh(spark, "live"), fresh(spark, "landing")
    land(spark, landing, ["#AI #ai,", "#ai\r#iot"])
    drain(streams.start_hashtag_counts(read_lines(spark, "text", landing), ["#AI", "#iot"], work, clock=lambda: START))
    shown = capsys.readouterr().out
    assert "Time: 2026-03-02 23:59:55" in shown and "|#ai    |2            |" in shown and "|#iot   |1            |" in shown


def test_a_kept_batch_stays_kept_after_its_tables_are_written(spark):
    batch = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism).persist()
    kept = []
    write = sinks.batch_tables_sink(fresh(spark, "tables"), lambda df: {"rows": df})
    sinks.together(write, lambda df, batch_id: kept.append(df.storageLevel.useMemory))(batch, 0)
    assert kept == [True]


def test_totals_of_repeated_batches(spark):
    table = sinks.PublishedTable(fresh(spark, "totals"), "k string, n long")
    sink = sinks.totals_sink(table, lambda df: df, ["k"])
    batch = lambda *rows: spark.createDataFrame(rows, "k string, n long")
    sink(batch(("a", 1), ("b", None)), 0)
    sink(batch(("a", 2)), 1)
    sink(batch(("a", 2)), 1)
    assert sorted(table.read(spark).collect()) == [("a", 3), ("b", None)]


def test_sinks_of_the_totals_share_one_kept_read(spark):
    table = sinks.PublishedTable(fresh(spark, "totals"), "k string, n long")
    seen = []
    look = lambda df, batch_id: seen.append((batch_id, df.is_cached, sorted(tuple(r) for r in df.collect())))
    sink = sinks.totals_sink(table, lambda df: df, ["k"], then=(look, look))
    batch = lambda *rows: spark.createDataFrame(list(rows), "k string, n long")
    for batch_id, rows in enumerate(([("a", 1)], [], [("a", 2), ("b", None)])):
        sink(batch(*rows), batch_id)
    assert seen[::2] == seen[1::2] == [(0, True, [("a", 1)]), (1, True, [("a", 1)]), (2, True, [("a", 3), ("b", None)])]
