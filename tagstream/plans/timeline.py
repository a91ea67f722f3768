"""Timeline jobs: reading, validating and plotting timeline CSV files, and writing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import timeline as tl
from tagstream.plans import inputs
from tagstream.plans.feed import topic_sentiment_timeline
from tagstream.plans.sentiment import topic_timeline_wide
from tagstream.session import materialize, new_work_dir, write_step
from tagstream.sources.timeline import read_timeline as read_timeline_rows
from tagstream.sources.timeline import timeline_lines_from_files


def read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline files as long rows: one per data row and header topic, cells as text."""
    return read_timeline_rows(inputs.timeline_lines(spark, data_dir))


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since each file's first valid data row, rolling over midnight."""
    return tl.elapsed_seconds(inputs.timeline_lines(spark, data_dir))


def timeline_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric cell values per data row and topic; unparsable cells become 0.0."""
    return tl.timeline_series(inputs.timeline_lines(spark, data_dir))


def timeline_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot preparation: per topic, value against elapsed seconds."""
    return tl.timeline_series_with_time(inputs.timeline_lines(spark, data_dir))


def timeline_csv_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problem lines of the timeline files with their first issue."""
    return tl.timeline_issues(inputs.timeline_lines(spark, data_dir))


def _topic_names(spark: SparkSession, data_dir: str) -> list[str]:
    return list(inputs.taxonomy(spark, data_dir).topics)


def timeline_csv_sink(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the hourly topic timeline as a wide CSV file and return its lines, numbered from 1."""
    folder = folder or new_work_dir(spark, "timeline_csv")
    wide = topic_timeline_wide(spark, data_dir)
    tl.write_timeline_csv(wide, _topic_names(spark, data_dir), folder)
    return timeline_lines_from_files(spark, folder, one_timeline=True).select("line_no", "line")


def timeline_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the hourly timeline to CSV, read it back and recover per-topic series."""
    folder = folder or new_work_dir(spark, "timeline_roundtrip")
    wide = topic_timeline_wide(spark, data_dir)
    tl.write_timeline_csv(wide, _topic_names(spark, data_dir), folder)
    series = tl.timeline_series_with_time(timeline_lines_from_files(spark, folder, one_timeline=True))
    return series.select("elapsed_s", "topic", "value")


def topic_timeline_live_filled(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Histories of live runs with their idle ticks filled, also written as timeline files."""
    folder = folder or new_work_dir(spark, "filled_timelines")
    filled = write_step(tl.fill_idle_ticks(inputs.timeline_lines(spark, data_dir)), f"{folder}/long")
    tl.write_filled_timelines(filled, f"{folder}/csv")
    return filled


def timeline_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of the 2-second topic history that a chart of 640 pixels needs."""
    return tl.chart_points(materialize(topic_sentiment_timeline(spark, data_dir), "topic_history"))
