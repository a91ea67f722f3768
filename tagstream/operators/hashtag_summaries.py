"""Saved hourly summaries of hashtag use, from which the top hashtags of any period follow.

An hour's summary is a frequent-items sketch of bounded size. Summaries merge, so a
day or a year is answered from its hours, without reading a line again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import col_of, is_hashtag, space_tokens
from tagstream.functions.timebucket import HOUR, bucket_start

SUMMARY = "hour_start TIMESTAMP, mentions BIGINT, summary STRUCT<sketch: BINARY, maxItemsTracked: INT, itemDataType: STRING, itemDataTypeDDL: STRING>, batch BIGINT"
# Counts of a merged summary are off by at most about 3.5 / TRACKED of its mentions.
TRACKED = 10_000


def save_hourly_summaries(lines: DataFrame, table: str, batch: int, ts: str = "received_at", line: str = "line") -> None:
    """Add the hours of ``lines`` to ``table``; writing the same ``batch`` again replaces it, so retries add nothing.

    Fits ``foreachBatch`` of a stream. An hour may get lines in several batches: late ones
    make a further row, which merges with the rest when the table is read. Hours whose
    lines hold no hashtag have a row too; lines without a time are left out.
    """
    tags = F.filter(F.transform(space_tokens(line), F.lower), is_hashtag)
    found = lines.where(col_of(ts).isNotNull()).select(bucket_start(col_of(ts), HOUR).alias("hour_start"), F.explode_outer(tags).alias("hashtag"))
    sketch = F.expr(f"approx_top_k_accumulate(hashtag, {TRACKED}) FILTER (WHERE hashtag IS NOT NULL)")
    hours = found.groupBy("hour_start").agg(F.count("hashtag").alias("mentions"), sketch.alias("summary"))
    (hours.withColumn("batch", F.lit(batch).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(table))


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(table)


def _top(k: int) -> Column:
    return F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {TRACKED}), {int(k)})")


def top_in_period(summaries: DataFrame, start: Column, end: Column, k: int = 10) -> DataFrame:
    """The top ``k`` hashtags from ``start`` up to ``end``, both full hours, with approximate counts."""
    inside = summaries.where((F.col("hour_start") >= start) & (F.col("hour_start") < end) & (F.col("mentions") > 0))
    # Grouped by a constant: without groups, a task that reads no summary would fail to merge nothing.
    return (inside.groupBy(F.lit("all")).agg(_top(k).alias("top")).select(F.inline("top"))
            .select(F.col("item").alias("hashtag"), F.col("count").alias("approx_count")))


def top_at_every_hour(summaries: DataFrame, hours: int = 24, k: int = 10) -> DataFrame:
    """At the end of every hour from the first to the last one saved, the top ``k`` of the ``hours`` before it.

    Rows of one hour are merged first, so each period merges at most ``hours`` summaries.
    """
    merged = (summaries.groupBy("hour_start").agg(F.sum("mentions").alias("mentions"),
                                                  F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary")))
    end = F.timestamp_micros(F.unix_micros("hour_start") + F.col("later") * (HOUR * 1_000_000))
    last = summaries.select(F.max("hour_start")).scalar()
    periods = (merged.where("mentions > 0").withColumn("later", F.explode(F.sequence(F.lit(1), F.lit(hours))))
               .select(end.alias("period_end"), "summary")
               .where(F.unix_micros("period_end") <= F.unix_micros(last) + HOUR * 1_000_000))
    return (periods.groupBy("period_end").agg(_top(k).alias("top")).select("period_end", F.inline("top"))
            .select("period_end", F.col("item").alias("hashtag"), F.col("count").alias("approx_count")))
