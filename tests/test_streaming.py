"""Streams equal batch at every snapshot, resume after a restart, and sinks are idempotent."""

import glob
import os
import time
import uuid

import pytest

from tagstream.operators import trends as tr
from tagstream.plans.streams import (hashtag_count_session, hashtag_count_stream, read_timeline_rows, start_hashtag_counts,
                                     start_topic_sentiment)
from tagstream.session import checkpoint_root
from tagstream.sources.tables import SCHEMAS, stream_table
from tagstream.streaming import sinks
from tagstream.streaming.runner import drain, run_stream, stop_between_batches, wait_for_input
from tests import fixtures as fx
from tests.compare import assert_same_rows, spark_rows

WATCH = ("#ai", "#vr", "#iot")
# Made up for the test: three arrival batches of relay lines.
BATCHES = [["#ai #vr", "#AI x"], ["nothing here"], ["#vr #iot #vr", "#ai,"]]


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def land(spark, folder, i, texts):
    rows = [(i * 100 + j, None, "relay-a", t) for j, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMAS["relay_lines"]).coalesce(1).write.parquet(f"{folder}/b{i}")


def test_stream_equals_batch_after_each_arrival(spark):
    work, landing = fresh(spark, "equal"), fresh(spark, "landing")
    seen = []
    for i, texts in enumerate(BATCHES):
        land(spark, landing, i, texts)
        seen += texts
        snap = hashtag_count_session(spark, f"{landing}/*", WATCH, work)
        want = tr.hashtag_counts(spark.createDataFrame([(t,) for t in seen], "line STRING"), WATCH)
        assert_same_rows(spark_rows(snap), spark_rows(want, snap.columns))


def test_restart_without_input_changes_nothing_and_new_checkpoint_resets(spark):
    work, landing = fresh(spark, "restart"), fresh(spark, "landing")
    land(spark, landing, 0, BATCHES[0])
    first = spark_rows(hashtag_count_session(spark, f"{landing}/*", WATCH, work))
    again = spark_rows(hashtag_count_session(spark, f"{landing}/*", WATCH, work))
    assert sorted(first) == sorted(again) == [("#ai", 2), ("#vr", 1)]
    land(spark, landing, 1, BATCHES[2])
    fresh_state = spark_rows(hashtag_count_session(spark, f"{landing}/*", WATCH, fresh(spark, "other")))
    assert sorted(fresh_state) == [("#ai", 2), ("#iot", 1), ("#vr", 3)]


def test_one_file_per_trigger_gives_growing_snapshots(spark):
    work, landing = fresh(spark, "growing"), fresh(spark, "landing")
    for i, texts in enumerate(BATCHES):
        land(spark, landing, i, texts)
    history = []

    def record(df, batch_time):
        history.append(sorted(spark_rows(df)))

    lines = stream_table(spark, f"{landing}/*", "relay_lines", max_files_per_trigger=1)
    drain(run_stream(hashtag_count_stream(lines, WATCH), sinks.for_each_snapshot(record), f"{work}/cp"))
    assert history[-1] == [("#ai", 2), ("#iot", 1), ("#vr", 3)]
    assert len(history) == 3
    for earlier, later in zip(history, history[1:]):
        e, l = dict(earlier), dict(later)
        assert all(l.get(k, 0) >= v for k, v in e.items())


def test_retried_batch_is_idempotent(spark):
    table = sinks.PublishedTable(fresh(spark, "pub"), "hashtag STRING, hashtag_count BIGINT")
    snap = spark.createDataFrame([("#ai", 3)], "hashtag STRING, hashtag_count BIGINT")
    sink = sinks.snapshot_sink(table)
    sink(snap, 0)
    sink(snap, 0)
    assert spark_rows(table.read(spark)) == [("#ai", 3)]

    up = sinks.PublishedTable(fresh(spark, "upsert"), "hashtag STRING, hashtag_count BIGINT")
    merge = sinks.upsert_sink(up, "hashtag")
    merge(spark.createDataFrame([("#ai", 1), ("#vr", 1)], "hashtag STRING, hashtag_count BIGINT"), 0)
    changed = spark.createDataFrame([("#ai", 2)], "hashtag STRING, hashtag_count BIGINT")
    merge(changed, 1)
    merge(changed, 1)
    assert sorted(spark_rows(up.read(spark))) == [("#ai", 2), ("#vr", 1)]

    out = fresh(spark, "tables")
    write = sinks.batch_tables_sink(out, lambda b: {"t": b})
    batch = spark.createDataFrame([(1, "x")], "id BIGINT, v STRING")
    write(batch, 4)
    write(batch, 4)
    assert spark_rows(sinks.read_batch_table(spark, out, "t", "id BIGINT, v STRING")) == [(1, "x")]


def test_sink_errors_raise_or_log(spark):
    def broken(df, batch_id):
        raise RuntimeError("sink down")

    df = spark.createDataFrame([(1,)], "x INT")
    with pytest.raises(RuntimeError):
        sinks._guard(broken, "raise")(df, 0)
    sinks._guard(broken, "log")(df, 0)


def test_timeline_row_sink_writes_header_once_per_run(spark):
    from datetime import datetime, timezone
    from tagstream.plans.streams import read_timeline_rows
    folder = fresh(spark, "tl")
    clock = lambda: datetime(2026, 3, 2, 10, 0, 2, tzinfo=timezone.utc)
    sink = sinks.timeline_row_sink(folder, ["A", "B c"], "r1", clock)
    snap = spark.createDataFrame([("A", 0.5)], "topic STRING, avg_sentiment DOUBLE")
    sink(snap, 0)
    sink(snap, 0)
    sink(snap, 1)
    lines = [r.line for r in read_timeline_rows(spark, folder).orderBy("batch_id", "line_in_batch").collect()]
    assert lines == ["Time,A,B c", "10:00:02,0.5,", "10:00:02,0.5,"]


def test_files_older_than_those_already_read_are_counted(spark):
    work, landing = fresh(spark, "late"), fresh(spark, "landing")
    land(spark, landing, 0, BATCHES[0])
    hashtag_count_session(spark, f"{landing}/*", WATCH, work)
    land(spark, landing, 1, BATCHES[2])
    ten_days_ago = time.time() - 10 * 86400
    for path in glob.glob(f"{landing}/b1/*.parquet"):
        os.utime(path, (ten_days_ago, ten_days_ago))
    assert sorted(spark_rows(hashtag_count_session(spark, f"{landing}/*", WATCH, work))) == [("#ai", 2), ("#iot", 1), ("#vr", 3)]


def test_unreadable_table_raises_and_keeps_its_rows(spark):
    table = sinks.PublishedTable(fresh(spark, "broken"), "hashtag STRING, hashtag_count BIGINT")
    rows = lambda *r: spark.createDataFrame(list(r), "hashtag STRING, hashtag_count BIGINT")
    merge = sinks.upsert_sink(table, "hashtag")
    merge(rows(("#ai", 1), ("#vr", 1)), 0)
    read, table.read = table.read, lambda *a, **k: (_ for _ in ()).throw(OSError("store is away"))
    with pytest.raises(OSError):
        merge(rows(("#ai", 2)), 1)
    table.read = read
    merge(rows(("#ai", 2)), 1)
    assert sorted(spark_rows(table.read(spark))) == [("#ai", 2), ("#vr", 1)]


def test_open_snapshot_survives_ten_batches(spark):
    table = sinks.PublishedTable(fresh(spark, "slow"), "x INT")
    write = lambda i: table.write(spark.createDataFrame([(i,)], "x INT"), i)
    write(0)
    opened = table.read(spark)
    for i in range(1, 11):
        write(i)
    assert spark_rows(opened) == [(0,)] and spark_rows(table.read(spark)) == [(10,)]


def test_live_hashtag_job_continues_after_a_relaunch(spark):
    work, landing = fresh(spark, "live"), fresh(spark, "landing")
    for i, want in ((0, [("#ai", 2)]), (2, [("#ai", 2), ("#iot", 1)])):
        land(spark, landing, i, BATCHES[i])
        drain(start_hashtag_counts(stream_table(spark, f"{landing}/*", "relay_lines"), ["#AI", "#iot"], work))
        snapshot = sinks.PublishedTable(f"{work}/snapshot")
        assert sorted(spark_rows(snapshot.read(spark))) == want
        payload = sinks.PublishedTable(f"{work}/payload").read(spark).first()
        assert sorted(zip(payload.labels, payload.counts)) == want


def test_live_topic_job_continues_after_a_relaunch(spark):
    work, landing = fresh(spark, "live_topics"), fresh(spark, "landing")
    for i, texts, want in ((0, ["good #chess", "bad #rye"], 1), (1, ["good #chess"], 2)):
        land(spark, landing, i, texts)
        query = start_topic_sentiment(stream_table(spark, f"{landing}/*", "relay_lines"), fx.taxonomy(spark), fx.lexicon(spark), work)
        wait_for_input(query)  # its heartbeat never runs dry
        stop_between_batches(query)
        rows = {r.topic: r.line_count for r in sinks.PublishedTable(f"{work}/snapshot").read(spark).collect()}
        assert rows == {"Board Games": want, "Baking": 1}
    lines = [r.line for r in read_timeline_rows(spark, f"{work}/timeline").orderBy("run", "batch_id", "line_in_batch").collect()]
    assert lines[0].startswith("Time,Board Games,") and sum(line.startswith("Time") for line in lines) == 2
    assert lines[-1].endswith(",1.0,,-1.0,")
