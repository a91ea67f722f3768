"""Session-level helpers: shared work folders and size-checked lookups of small config tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class ConfigTooLarge(ValueError):
    """A config table exceeded the size allowed for inlining it into a query plan."""


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, published snapshots and written tables go below it, so
    they survive the loss of any executor. The library never picks a folder itself.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/tagstream/{name}/{uuid.uuid4().hex}"


def bounded_rows(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a small config table, failing loudly when it holds more than ``max_rows`` rows.

    Only fixed-size configuration (watchlists, taxonomies, lexicons, stop words)
    goes through here; the limit is the proof that inlining it is safe.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ConfigTooLarge(f"{what} holds more than {max_rows} rows")
    return rows


# Deletes the shuffle files behind a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_step(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back; the table replaces the shuffle files behind it."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table below the checkpoint folder and read it back.

    Used for small intermediate results that several branches of a plan read,
    so the expensive work behind them runs once and survives executor loss.
    """
    return write_step(df, new_work_dir(df.sparkSession, name))


class WorkTables:
    """The intermediate tables of one run, below the checkpoint folder, which can be emptied once nothing reads them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = new_work_dir(spark, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return write_step(df, f"{self.folder}/{name}")

    def empty(self, *names: str) -> None:
        """Replace tables of this run by empty ones, to give back their space."""
        for name in names:
            self.spark.range(0).write.mode("overwrite").parquet(f"{self.folder}/{name}")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (JSON parsing, regex cleaning) at least one partition per core.

    A small input file may scan as one or two partitions, leaving most cores idle.
    When the scan has fewer partitions than the cluster's default parallelism the
    rows are dealt round-robin to that many; a large input already has more
    partitions than cores, and is left alone.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
