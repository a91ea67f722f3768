"""Timelines: running totals on a tick grid, the wide timeline file, and series read back from it.

Running totals are a prefix sum per key over a dense grid of ticks. The grid is
cut into chunks of ``chunk_ticks`` ticks so no single task sorts a whole key's
history: totals run inside each (key, chunk) and each chunk adds the sum of the
chunks before it, which is a small per-key table.

Ordered scans of timeline files (the midnight roll-over) use the same two-level
scheme over chunks of line numbers, so one very long file is split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.text import DECIMAL, HMS
from tagstream.functions.timebucket import DAY, seconds_of_day, utc_time_of_day
from tagstream.session import materialize
from tagstream.sources.timeline import _cells, first_headers, read_timeline, timeline_data_rows

DEFAULT_CHUNK_TICKS = 65_536
DEFAULT_CHUNK_LINES = 100_000


def _prefix(df: DataFrame, part: Sequence[str], order: str, cols: Sequence[str], inclusive: bool) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.sum(c).over(w), F.lit(0)).cast("long"))
    return df


def cumulative_timeline(events: DataFrame, key: str, tick: str, measures: dict, every_s: int,
                        keys: DataFrame | None = None, chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Running totals of ``measures`` per key at every tick from the first to the last busy tick.

    ``events`` holds ``key`` and ``tick`` (a timestamp on the ``every_s`` grid).
    ``measures`` maps output names to aggregate expressions (they must add up).
    With ``keys`` every listed key gets a row at every tick (zero before its first
    event); without it a key starts at its own first tick.
    """
    names = list(measures)
    # One row per busy (key, tick): small, and read by four branches below, so it is written once.
    per_tick = materialize(events.groupBy(key, tick).agg(*[e.alias(n) for n, e in measures.items()])
                           .withColumn("_t", F.unix_seconds(F.col(tick))).drop(tick), "timeline_ticks")
    first = per_tick.select(F.min("_t")).scalar()
    last = per_tick.select(F.max("_t")).scalar()
    span = every_s * chunk_ticks

    if keys is None:
        starts = per_tick.groupBy(key).agg(F.min("_t").alias("_start"))
    else:
        starts = keys.select(key).distinct().select(key, first.alias("_start"))
    chunk_of = lambda t: F.floor((t - first) / F.lit(span)).cast("long")
    chunks = starts.where(F.col("_start").isNotNull()).select(
        key, "_start", F.explode(F.sequence(chunk_of(F.col("_start")), chunk_of(last))).alias("_chunk"))
    lo = F.greatest(F.col("_start"), first + F.col("_chunk") * span)
    hi = F.least(last, first + (F.col("_chunk") + 1) * span - every_s)
    grid = chunks.select(key, "_chunk", F.explode(F.sequence(lo, hi, F.lit(every_s).cast("long"))).alias("_t"))

    data = per_tick.withColumn("_chunk", chunk_of(F.col("_t")))
    rows = (grid.select(key, "_chunk", "_t", *[F.lit(0).cast("long").alias(n) for n in names], F.lit(1).alias("_grid"))
            .unionByName(data.select(key, "_chunk", "_t", *[F.col(n).cast("long") for n in names], F.lit(0).alias("_grid"))))
    # Data rows sort before the grid row of the same tick, so the grid row's running sum includes them.
    w = Window.partitionBy(key, "_chunk").orderBy("_t", "_grid").rowsBetween(Window.unboundedPreceding, 0)
    running = rows.select(key, "_chunk", "_t", "_grid", *[F.sum(n).over(w).alias(n) for n in names]) \
        .where(F.col("_grid") == 1)

    # A chunk's total is the running value at its last grid tick; every grid chunk has one, so
    # chunks without events carry the sum forward. Same partitioning as the window: no new shuffle.
    totals = running.groupBy(key, "_chunk").agg(*[F.max_by(n, "_t").alias(n) for n in names])
    offsets = _prefix(totals, [key], "_chunk", names, inclusive=False)
    offsets = offsets.select(key, "_chunk", *[F.col(n).alias(f"_off_{n}") for n in names])
    out = running.join(offsets, [key, "_chunk"], "left")
    return out.select(F.timestamp_seconds("_t").alias(tick), key,
                      *[(F.col(n) + F.coalesce(F.col(f"_off_{n}"), F.lit(0))).cast("long").alias(n) for n in names])


def topic_timeline(scored: DataFrame, topics: DataFrame, every_s: int, tick: Column,
                   chunk_ticks: int = DEFAULT_CHUNK_TICKS) -> DataFrame:
    """Cumulative polarity sum, line count and mean for every topic at every tick."""
    ev = scored.select(tick.alias("tick"), "topic", "polarity")
    t = cumulative_timeline(ev, "topic", "tick",
                            {"sentiment_sum": F.sum("polarity"), "line_count": F.count(F.lit(1))},
                            every_s, keys=topics, chunk_ticks=chunk_ticks)
    return t.withColumn("avg_sentiment", F.try_divide(F.col("sentiment_sum").cast("double"),
                                                      F.when(F.col("line_count") > 0, F.col("line_count").cast("double"))))


def wide_timeline(timeline: DataFrame, topic_order: DataFrame, value: str = "avg_sentiment") -> DataFrame:
    """One row per tick with the topic names and their values in taxonomy order."""
    t = timeline.join(topic_order.select("topic", "topic_pos"), "topic")
    packed = t.groupBy("tick").agg(F.array_sort(F.collect_list(F.struct("topic_pos", "topic", F.col(value).alias("v")))).alias("p"))
    return packed.select("tick", F.transform("p", lambda s: s["topic"]).alias("topics"),
                         F.transform("p", lambda s: s["v"]).alias("avg_values"))


def check_topic_names(topics: Sequence[str]) -> None:
    """Timeline files have no quoting, so a topic name with a comma or line break could not be read back."""
    for name in topics:
        if any(ch in name for ch in ",\r\n"):
            raise ValueError(f"topic name {name!r} holds a comma or line break, which a timeline file cannot hold")


def timeline_line(time_of_day: Column, values: Column) -> Column:
    """A data line of a timeline file; null values are empty cells."""
    return F.concat_ws(",", time_of_day, F.transform(values, lambda v: F.coalesce(v.cast("string"), F.lit(""))))


def write_timeline_csv(wide: DataFrame, topics: Sequence[str], folder: str) -> str:
    """Write the wide timeline as CSV lines: ``Time`` and topic names, then HH:MM:SS rows.

    The lines go into parts by ranges of time, which follow each other in the order of their names, so no task
    holds the whole timeline. The folder is overwritten as a whole: a retried write leaves one header and
    no duplicate rows. Names are written exactly as they are.
    """
    check_topic_names(topics)
    lines = wide.select("tick", timeline_line(utc_time_of_day(F.col("tick")), F.col("avg_values")).alias("value"))
    header = wide.sparkSession.createDataFrame([(None, ",".join(["Time", *topics]))], lines.schema)
    (header.union(lines).repartitionByRange(F.col("tick").asc_nulls_first()).sortWithinPartitions(F.col("tick").asc_nulls_first())
     .select("value").write.mode("overwrite").text(folder))
    return folder


# ---------------------------------------------------------------- reading timeline files back

def _decimal_value(cell: Column) -> Column:
    trimmed = F.regexp_replace(cell, r"^\s+|\s+$", "")
    return F.when(cell.rlike(DECIMAL), trimmed.try_cast("double"))


def timeline_series(lines: DataFrame) -> DataFrame:
    """Numeric value per data row and header topic; blank, missing or unparsable cells are 0.0."""
    r = read_timeline(lines)
    return r.select("file_name", "line_no", "topic_pos", "topic",
                    F.coalesce(_decimal_value(F.col("cell")), F.lit(0.0)).alias("value"))


def elapsed_seconds(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Whole seconds since each file's first valid data row; a time earlier than the previous one is next day."""
    rows = timeline_data_rows(lines).select("file_name", "line_no", F.get("cells", 0).alias("time_of_day"))
    return _with_elapsed(rows.where(F.col("time_of_day").rlike(HMS)), chunk_lines)


def _with_elapsed(kept: DataFrame, chunk_lines: int) -> DataFrame:
    kept = (kept.withColumn("_s", seconds_of_day(F.col("time_of_day")))
            .withColumn("_chunk", F.floor(F.col("line_no") / chunk_lines).cast("long")))
    w = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    kept = kept.withColumn("_inc", F.coalesce((F.col("_s") < F.lag("_s").over(w)).cast("long"), F.lit(0)))
    kept = kept.withColumn("_days_in", F.sum("_inc").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    chunks = kept.groupBy("file_name", "_chunk").agg(
        F.min_by("_s", "line_no").alias("_first"), F.max_by("_s", "line_no").alias("_last"),
        F.sum("_inc").alias("_incs"))
    wc = Window.partitionBy("file_name").orderBy("_chunk")
    chunks = chunks.withColumn("_edge", F.coalesce((F.col("_first") < F.lag("_last").over(wc)).cast("long"), F.lit(0)))
    chunks = chunks.withColumn("_before", F.coalesce(
        F.sum(F.col("_incs") + F.col("_edge")).over(wc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    chunks = chunks.withColumn("_origin", F.first("_first").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
    out = kept.join(chunks.select("file_name", "_chunk", "_edge", "_before", "_origin"), ["file_name", "_chunk"])
    days = F.col("_before") + F.col("_edge") + F.col("_days_in")
    return out.select("file_name", "line_no", "time_of_day",
                      (F.col("_s") + days * DAY - F.col("_origin")).cast("long").alias("elapsed_s"))


def timeline_series_with_time(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Series rows of valid-time data lines with their elapsed seconds: the plot's x and y."""
    rows = timeline_data_rows(lines)
    kept = rows.where(F.get("cells", 0).rlike(HMS))
    elapsed = _with_elapsed(kept.select("file_name", "line_no", F.get("cells", 0).alias("time_of_day")), chunk_lines)
    topics = F.slice("header", 2, F.greatest(F.size("header") - 1, F.lit(0)))
    long = kept.select("file_name", "line_no", "cells", F.posexplode(topics).alias("p", "topic"))
    long = long.select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("topic_pos"), "topic",
                       F.coalesce(_decimal_value(F.get("cells", F.col("p") + 1)), F.lit(0.0)).alias("value"))
    return long.join(elapsed.select("file_name", "line_no", "elapsed_s"), ["file_name", "line_no"]) \
        .select("file_name", "line_no", "topic_pos", "topic", "elapsed_s", "value")


def timeline_issues(lines: DataFrame) -> DataFrame:
    """One row per problem line with the first issue that applies; clean and empty lines give none."""
    cells = _cells()
    hdr = first_headers(lines)
    x = lines.where(F.col("line") != "").join(hdr, "file_name", "left").select(
        "file_name", "line_no", cells.alias("cells"), "header_line_no", F.size("header").alias("n_header"))
    is_header = F.get("cells", 0) == "Time"
    n = F.size("cells")
    values = F.slice("cells", 2, F.greatest(n - 1, F.lit(0)))
    bad_value = F.exists(values, lambda c: (c != "") & ~c.rlike(DECIMAL))
    issue = (F.when(F.col("header_line_no").isNull() | (F.col("line_no") < F.col("header_line_no")), F.lit("no_header"))
             .when(is_header & (F.col("line_no") > F.col("header_line_no")), F.lit("repeated_header"))
             .when(is_header, F.lit(None))
             .when(n < F.col("n_header"), F.lit("short_row"))
             .when(n > F.col("n_header"), F.lit("long_row"))
             .when(~F.get("cells", 0).rlike(HMS), F.lit("bad_time"))
             .when(bad_value, F.lit("bad_value")))
    return x.select("file_name", "line_no", issue.alias("issue")).where(F.col("issue").isNotNull())


# ---------------------------------------------------------------- gapless histories of live runs

def _from_chunk_edges(df: DataFrame, run: Sequence[str], value: Column, out: str, before: bool) -> DataFrame:
    """Column ``out``: the last non-null ``value`` up to each row of its run, or else (``before`` unset) the next row's value.

    Rows are ordered by ``line_no`` and cut into chunks, so a long run is spread over tasks; only one value
    for each chunk passes from chunk to chunk.
    """
    inside = Window.partitionBy(*run, "_chunk").orderBy("line_no")
    chunks = Window.partitionBy(*run).orderBy("_chunk")
    if before:
        df = df.withColumn("_in", F.last(value, ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        edge = df.groupBy(*run, "_chunk").agg(F.max_by("_in", "line_no").alias("_e"))
        edge = edge.withColumn("_edge", F.last("_e", ignorenulls=True).over(chunks.rowsBetween(Window.unboundedPreceding, -1)))
    else:
        df = df.withColumn("_in", F.lead(value).over(inside))
        edge = df.groupBy(*run, "_chunk").agg(F.min_by(value, "line_no").alias("_e"))
        edge = edge.withColumn("_edge", F.lead("_e").over(chunks))
    return df.join(edge.drop("_e"), [*run, "_chunk"]).withColumn(out, F.coalesce("_in", "_edge")).drop("_in", "_edge")


def fill_idle_ticks(lines: DataFrame, every_s: int = 2, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """The lines of live runs as a gapless history: one row per run, tick and topic with the last numeric value up to it.

    Every header starts a run; runs without a valid time are not counted. Between two rows a tick
    follows every ``every_s`` seconds; nothing is added after a run's last row. Rows with one time share a tick.
    """
    chunk = F.floor(F.col("line_no") / chunk_lines).cast("long")
    # Runs: headers up to each line, counted by chunk and within it.
    marks = lines.select("file_name", "line_no", (F.get(F.split("line", ","), 0) == "Time").cast("long").alias("_head"), chunk.alias("_chunk"))
    heads = marks.groupBy("file_name", "_chunk").agg(F.sum("_head").alias("_n")).withColumn(
        "_earlier", F.coalesce(F.sum("_n").over(Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    runs = (marks.withColumn("_seen", F.sum("_head").over(in_chunk)).join(heads, ["file_name", "_chunk"])
            .select("file_name", "line_no", (F.col("_earlier") + F.col("_seen")).alias("_run")))
    rows = timeline_data_rows(lines).where(F.get("cells", 0).rlike(HMS)).join(runs, ["file_name", "line_no"])
    numbers = rows.select("file_name", "_run").distinct().withColumn(
        "run_no", F.row_number().over(Window.partitionBy("file_name").orderBy("_run")))

    run = F.struct("file_name", "_run")
    times = _with_elapsed(rows.select(run.alias("file_name"), "line_no", F.get("cells", 0).alias("time_of_day")), chunk_lines)
    times = times.select("file_name.*", "line_no", "elapsed_s", seconds_of_day(F.col("time_of_day")).alias("_second"), chunk.alias("_chunk"))
    times = _from_chunk_edges(times, ["file_name", "_run"], F.col("elapsed_s"), "_next", before=False)

    topics = F.slice("header", 2, F.greatest(F.size("header") - 1, F.lit(0)))
    cells = rows.select("file_name", "_run", "line_no", chunk.alias("_chunk"), "cells", F.posexplode(topics).alias("_p", "topic"))
    cells = cells.select("file_name", "_run", "line_no", "_chunk", (F.col("_p") + 1).cast("int").alias("topic_pos"), "topic",
                         _decimal_value(F.get("cells", F.col("_p") + 1)).alias("cell"))
    cells = _from_chunk_edges(cells, ["file_name", "_run", "topic_pos"], F.col("cell"), "value", before=True)

    # A row stands for its own tick and those up to the next row; of rows with one time only the last does.
    last = F.coalesce(F.col("_next") - 1, F.col("elapsed_s"))
    ticks = times.where(last >= F.col("elapsed_s")).select(
        "file_name", "_run", "line_no", "elapsed_s", "_second", F.explode(F.sequence("elapsed_s", last, F.lit(every_s).cast("long"))).alias("_tick"))
    second = F.pmod(F.col("_second") + F.col("_tick") - F.col("elapsed_s"), F.lit(DAY))
    return (ticks.join(cells, ["file_name", "_run", "line_no"]).join(numbers, ["file_name", "_run"])
            .select("file_name", "run_no", F.col("_tick").alias("elapsed_s"), utc_time_of_day(F.timestamp_seconds(second)).alias("time_of_day"),
                    "topic_pos", "topic", "value"))


def write_filled_timelines(filled: DataFrame, folder: str) -> str:
    """Write the gapless histories as timeline files: a folder per file name, a header per run and one line per tick.

    Lines are dealt to parts by file, run and time, and stand in order within and across the parts.
    """
    ticks = filled.groupBy("file_name", "run_no", "elapsed_s", "time_of_day").agg(
        F.array_sort(F.collect_list(F.struct("topic_pos", "topic", "value"))).alias("cells"))
    line = timeline_line(F.col("time_of_day"), F.transform("cells", lambda c: c["value"]))
    header = F.concat_ws(",", F.lit("Time"), F.transform("cells", lambda c: c["topic"]))
    value = F.when(F.col("elapsed_s") == 0, F.concat(header, F.lit("\n"), line)).otherwise(line)
    (ticks.select(F.col("file_name").alias("file"), "run_no", "elapsed_s", value.alias("value")).repartitionByRange("file", "run_no", "elapsed_s")
     .sortWithinPartitions("file", "run_no", "elapsed_s").select("file", "value").write.mode("overwrite").partitionBy("file").text(folder))
    return folder


def chart_points(timeline: DataFrame, width: int = 640, every_s: int = 2, key: str = "topic", value: str = "avg_sentiment") -> DataFrame:
    """The few rows per key that draw the same line on a chart ``width`` pixels wide.

    Each pixel column keeps the first, last, lowest and highest value of a key; of equal values the earliest. The time range is that
    of all ticks, those without a value included.
    """
    t = F.unix_seconds("tick")
    first, end = timeline.agg(F.min(t), F.max(t) + every_s).first()
    if first is None:
        return timeline.select(key, "tick", F.lit(0).alias("pixel"), value)
    pixel = F.expr(f"{width} * (unix_seconds(tick) - {first}L) div {end - first}L").cast("int")
    rows = timeline.where(F.col(value).isNotNull()).select(key, "tick", pixel.alias("pixel"), F.col(value).alias("_v"))
    at = F.struct("tick", "_v")
    kept = rows.groupBy(key, "pixel").agg(F.array_distinct(F.array(
        F.min(at), F.max(at), F.min_by(at, F.struct("_v", "tick")), F.max_by(at, F.struct("_v", -t)))).alias("points"))
    return kept.select(key, "pixel", F.explode("points").alias("p")).select(key, "p.tick", "pixel", F.col("p._v").alias(value))
