"""Timeline CSV files: one row per text line in, long (file, line, topic, cell) rows out.

Files are cut at commas with no quoting. The first line whose first cell is
exactly ``Time`` names the topics; later headers, empty lines and lines before
the first header are skipped. Repeated headers (one per appended run) are why
a generic CSV reader does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def timeline_lines_from_files(spark: SparkSession, path: str, one_timeline: bool = False) -> DataFrame:
    """Read timeline CSV files from disk as (file_name, line_no, line), numbering lines from 1.

    Files are read in blocks, so a long one is spread over tasks: lines are numbered within their block, and
    the lines of the blocks before it are added. With ``one_timeline`` the files of a folder
    are the parts of one timeline, in the order of their names, and ``file_name`` is the folder's.
    """
    name = F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*$" if one_timeline else r"([^/]*)$", 1)
    lines = spark.read.text(path).select(name.alias("file_name"), F.col("_metadata.file_path").alias("_path"),
                                         F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_id"),
                                         F.col("value").alias("line"))
    blocks = lines.groupBy("file_name", "_path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name", *([] if one_timeline else ["_path"])).orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(blocks, ["_path", "_block"]).select(
        "file_name", (F.col("_id") - F.col("_first") + F.col("_before") + 1).cast("int").alias("line_no"), "line")


def _cells(line: str = "line"):
    return F.split(F.col(line), ",", -1)


def first_headers(lines: DataFrame) -> DataFrame:
    """Per file: the line number and cells of the first header."""
    cells = _cells()
    hdr = lines.where(F.get(cells, 0) == "Time")
    return (hdr.groupBy("file_name")
            .agg(F.min_by(F.struct(F.col("line_no").alias("header_line_no"), cells.alias("header")), F.col("line_no")).alias("h"))
            .select("file_name", "h.header_line_no", "h.header"))


def timeline_data_rows(lines: DataFrame) -> DataFrame:
    """Data lines after the first header with their cells and the file's header cells.

    The header side is one row per file; adaptive execution broadcasts it when
    small and splits a hot file's partition otherwise.
    """
    cells = _cells()
    data = lines.where((F.get(cells, 0) != "Time") & (F.col("line") != "")).select(
        "file_name", "line_no", cells.alias("cells"))
    return (data.join(first_headers(lines), "file_name")
            .where(F.col("line_no") > F.col("header_line_no"))
            .select("file_name", "line_no", "cells", "header"))


def read_timeline(lines: DataFrame) -> DataFrame:
    """Long rows: file_name, line_no, time_of_day, topic_pos, topic, cell (text, untrimmed)."""
    rows = timeline_data_rows(lines)
    topics = F.slice("header", 2, F.greatest(F.size("header") - 1, F.lit(0)))
    return (rows.select("file_name", "line_no", F.get("cells", 0).alias("time_of_day"), "cells",
                        F.posexplode(topics).alias("p", "topic"))
            .select("file_name", "line_no", "time_of_day",
                    (F.col("p") + 1).cast("int").alias("topic_pos"), "topic",
                    F.get("cells", F.col("p") + 1).alias("cell")))
