"""foreachBatch sinks: published snapshots, chart payloads, console, timeline CSV, upserts, ingest tables.

Every sink is idempotent per batch id, so a batch that Spark re-runs after a
failure rewrites the same output instead of adding to it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.timebucket import utc_time_of_day
from tagstream.operators.timeline import check_topic_names
from tagstream.session import spread
from tagstream.operators.trends import chart_payload

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class PublishedTable:
    """A table replaced as a whole by each batch, readable at any time.

    Versions go into a ring of ``slots`` partitions (``batch_id % slots``) with
    dynamic partition overwrite, so a write replaces only its own slot and
    storage stays bounded. Readers take the rows of the highest committed
    batch id, so they never see two snapshots mixed or a half-written one. A
    version that a reader has opened stays for ``slots - 1`` further batches.
    """

    def __init__(self, path: str, schema: str | None = None, slots: int = 32):
        self.path = path
        self.schema = schema
        self.slots = slots

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn("_batch", F.lit(batch_id).cast("long"))
         .withColumn("_slot", F.lit(batch_id % self.slots).cast("int"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_slot").parquet(self.path))

    def versions(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest version (or the latest with batch id below ``before``), without bookkeeping columns."""
        if not self.exists(spark):
            if self.schema is None:
                raise FileNotFoundError(self.path)
            return spark.createDataFrame([], self.schema)
        v = self.versions(spark)
        if before is not None:
            v = v.where(F.col("_batch") < before)
        latest = v.select(F.max("_batch")).scalar()
        return v.where(F.col("_batch") == latest).drop("_batch", "_slot")

    def exists(self, spark: SparkSession) -> bool:
        """Whether any version was written; a table that is there but cannot be read raises."""
        try:
            spark.read.parquet(self.path)
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise


def _guard(fn: Callable[[DataFrame, int], None], on_error: str) -> Callable[[DataFrame, int], None]:
    """Raise sink errors by default; with ``on_error="log"`` log them and keep the stream running."""
    if on_error not in ("raise", "log"):
        raise ValueError("on_error must be 'raise' or 'log'")

    def run(df: DataFrame, batch_id: int) -> None:
        try:
            fn(df, batch_id)
        except Exception:
            if on_error == "raise":
                raise
            log.exception("sink failed for batch %s; skipped", batch_id)
    return run


def snapshot_sink(table: PublishedTable, publish: Callable[[dict], None] | None = None,
                  payload_table: PublishedTable | None = None, on_error: str = "raise",
                  label: str = "hashtag", value: str = "hashtag_count") -> Callable[[DataFrame, int], None]:
    """Publish each complete snapshot; optionally also its chart payload (to a table and/or a callback)."""
    def write(df: DataFrame, batch_id: int) -> None:
        cached = df.is_cached  # then the caller still needs it afterwards
        snap = df if cached else df.persist()
        try:
            table.write(snap, batch_id)
            if payload_table is not None or publish is not None:
                payload = chart_payload(snap, label, value)
                if payload_table is not None:
                    payload_table.write(payload, batch_id)
                if publish is not None:
                    row = payload.first()
                    publish({"labels": list(row.labels), "counts": list(row.counts), "payload": row.payload})
        finally:
            if not cached:
                snap.unpersist()
    return _guard(write, on_error)


def for_each_snapshot(fn: Callable[[DataFrame, datetime], None], clock: Clock = utc_now,
                      on_error: str = "raise", with_batch: bool = False) -> Callable[[DataFrame, int], None]:
    """Hand each batch's snapshot and its batch time (from ``clock``) to ``fn``.

    The snapshot's column ``_batch`` tells a repeated batch from a new one when
    ``with_batch`` is set.
    """
    def call(df: DataFrame, batch_id: int) -> None:
        fn(df.withColumn("_batch", F.lit(batch_id).cast("long")) if with_batch else df, clock())
    return _guard(call, on_error)


def console_sink(clock: Clock = utc_now, then: Callable[[DataFrame, int], None] | None = None,
                 on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Print a time banner and the whole snapshot table after each batch."""
    def show(df: DataFrame, batch_id: int) -> None:
        print(f"-------------------------------------------\nTime: {clock():%Y-%m-%d %H:%M:%S}\n"
              f"-------------------------------------------", flush=True)
        df.show(max(1, df.count()), truncate=False)
        if then is not None:
            then(df, batch_id)
    return _guard(show, on_error)


def timeline_row_sink(folder: str, topics: Sequence[str], run_id: str, clock: Clock = utc_now,
                      on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Append one ``HH:MM:SS,<mean per topic>`` line per batch to the run's timeline file set.

    The first batch of a run also writes the ``Time,<topics>`` header. Each batch
    writes its own folder ``run=<run_id>/batch=<id>`` in overwrite mode, so a
    retried batch replaces its line instead of adding one. A topic not seen yet
    is an empty cell.
    """
    check_topic_names(topics)
    state = {"first": None}

    def write(df: DataFrame, batch_id: int) -> None:
        if state["first"] is None:
            state["first"] = batch_id
        tick = F.lit(clock()).cast("timestamp")
        cells = [F.max(F.when(F.col("topic") == t, F.col("avg_sentiment"))).alias(f"c{i}") for i, t in enumerate(topics)]
        row = df.agg(*cells) if topics else df.agg(F.count(F.lit(1)).alias("_n"))
        text = F.concat_ws(",", utc_time_of_day(tick),
                           *[F.coalesce(F.col(f"c{i}").cast("string"), F.lit("")) for i in range(len(topics))])
        out = row.select(F.lit(1).alias("_o"), text.alias("value"))
        if batch_id == state["first"]:
            header = df.sparkSession.createDataFrame([(0, ",".join(["Time", *topics]))], "_o int, value string")
            out = header.unionByName(out)
        (out.repartition(1).sortWithinPartitions("_o").select("value")
         .write.mode("overwrite").text(f"{folder}/run={run_id}/batch={batch_id:012d}"))
    return _guard(write, on_error)


def gapless_timeline_sink(folder: str, topics: Sequence[str], run_id: str, clock: Clock = utc_now, every_s: int = 2,
                          on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Keep a timeline file with one ``HH:MM:SS,<mean per topic>`` line for every tick while the job runs.

    A batch writes the tick at which it runs and those that passed since the batch before,
    which repeat the earlier means. The first batch of a run also writes the header. Several
    batches in one tick give one line. A repeated batch replaces its lines.
    """
    check_topic_names(topics)
    cells = F.concat_ws(",", *[F.coalesce(F.max(F.when(F.col("topic") == t, F.col("avg_sentiment"))).cast("string"), F.lit("")) for t in topics])
    done = {"batch": None, "before": None, "after": None}  # (tick, cells) before and after the last batch

    def write(df: DataFrame, batch_id: int) -> None:
        before = done["before"] if done["batch"] == batch_id else done["after"]
        tick, now = int(clock().timestamp()) // every_s * every_s, df.agg(cells).first()[0]
        missed = [] if before is None else [(t, before[1]) for t in range(before[0] + every_s, tick, every_s)]
        rows = missed + ([(tick, now)] if before is None or tick > before[0] else [])
        lines = [f"{datetime.fromtimestamp(t, timezone.utc):%H:%M:%S},{values}" for t, values in rows]
        if before is None:
            lines.insert(0, ",".join(["Time", *topics]))
        if lines:
            (df.sparkSession.createDataFrame([("\n".join(lines),)], "value string").coalesce(1)
             .write.mode("overwrite").text(f"{folder}/run={run_id}/batch={batch_id:012d}"))
        done.update(batch=batch_id, before=before, after=(max(tick, before[0]) if before else tick, now))
    return _guard(write, on_error)


def together(*parts: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Several sinks for one stream; each batch is computed once."""
    def write(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            for part in parts:
                part(df, batch_id)
        finally:
            df.unpersist()
    return write


def totals_sink(table: PublishedTable, added: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                then: Sequence[Callable[[DataFrame, int], None]] = (), on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """All-time totals of sums that a plain streaming aggregation cannot hold, such as those behind a join with a large table.

    ``added`` gives a batch's own sums by ``keys``. They are added to the latest version of ``table`` before this
    batch, so a repeated batch gives the same totals. The sinks in ``then`` get the new totals.
    """
    def add(df: DataFrame, batch_id: int) -> None:
        spark, sums = df.sparkSession, added(df)
        if table.exists(spark):
            sums = sums.unionByName(table.read(spark, before=batch_id))
        total = [F.sum(c).cast("long").alias(c) for c in sums.columns if c not in keys]
        table.write(sums.groupBy(*keys).agg(*total), batch_id)
        if then:
            together(*then)(table.read(spark), batch_id)
    return _guard(add, on_error)


def upsert_sink(table: PublishedTable, key: str, on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Merge each batch's changed rows (update mode) into a keyed table.

    The new version is the latest version before this batch, minus the changed
    keys, plus the changed rows; recomputing it for a retried batch gives the
    same table, so retries are harmless and no key appears twice.
    """
    def merge(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        changed = df.persist()
        try:
            if table.exists(spark):
                current = table.read(spark, before=batch_id)
                kept = current.join(changed.select(key), key, "left_anti")
                merged = kept.unionByName(changed)
            else:
                merged = changed
            table.write(merged, batch_id)
        finally:
            changed.unpersist()
    return _guard(merge, on_error)


def batch_tables_sink(out: str, build: Callable[[DataFrame], dict], on_error: str = "raise") -> Callable[[DataFrame, int], None]:
    """Write the tables that ``build`` derives from each batch, one partition per batch id.

    Dynamic partition overwrite replaces only ``batch_id=<id>``, so appending is
    exactly-once even when a batch is retried or the stream restarts.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        batch = spread(df)
        cached = batch.is_cached  # then the caller still needs it afterwards
        if not cached:
            batch.persist()
        try:
            for name, table in build(batch).items():
                (table.withColumn("batch_id", F.lit(batch_id).cast("long"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(f"{out}/{name}"))
        finally:
            if not cached:
                batch.unpersist()
    return _guard(write, on_error)


def read_batch_table(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """All batches of one table written by ``batch_tables_sink``, read with its declared schema."""
    return spark.read.schema(f"{schema}, batch_id BIGINT").parquet(f"{out}/{name}").drop("batch_id")
