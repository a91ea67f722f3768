"""The relay's text-line stream: one row per forwarded line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.sources.tables import ANY_AGE, read_table, stream_table


def read_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All relay lines as received: nothing trimmed, empty and repeated lines kept."""
    return read_table(spark, data_dir, "relay_lines").select("line_id", "received_at", "line")


def read_lines(spark: SparkSession, fmt: str = "parquet", path: str | None = None, **options) -> DataFrame:
    """Open an unbounded line source: a folder of relay files (default) or a socket.

    ``fmt="socket"`` passes ``host``/``port`` through to Spark's socket source,
    which cannot replay after a failure; the file form is the replayable default.
    """
    if fmt == "socket":
        return (spark.readStream.format("socket").options(**options).load()
                .select(F.current_timestamp().alias("received_at"), F.col("value").alias("line")))
    if fmt == "text":
        return (spark.readStream.option("maxFileAge", ANY_AGE).options(**options).text(path)
                .select(F.current_timestamp().alias("received_at"), F.col("value").alias("line")))
    return stream_table(spark, path, "relay_lines", options.get("maxFilesPerTrigger"))
