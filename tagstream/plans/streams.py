"""Streaming jobs: the live hashtag-trend and topic-sentiment pipelines and their sinks.

Each job reads its table as a file stream (new files are new input), runs in
2-second processing-time micro-batches with a checkpoint below the cluster's
checkpoint folder, and is stated by what its sinks hold once all available
input is processed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagstream.functions.text import space_tokens
from tagstream.operators import sentiment as se
from tagstream.operators import trends as tr
from tagstream.plans import inputs
from tagstream.plans.feed import feed_ingest
from tagstream.session import new_work_dir, spread
from tagstream.sources.config import normalise_watchlist
from tagstream.sources.feed import check_payloads, frame_lines, language_filter, parse_posts, rejected_posts, track_filter
from tagstream.sources.tables import stream_table, table_path
from tagstream.streaming import sinks
from tagstream.streaming.runner import DEFAULT_EVERY, drain, run_stream, with_heartbeat

COUNTS = "hashtag STRING, hashtag_count BIGINT"
TOPICS = "topic STRING, sentiment_sum BIGINT, line_count BIGINT, avg_sentiment DOUBLE"
PAYLOAD = "labels ARRAY<STRING>, counts ARRAY<BIGINT>, payload STRING"
REJECTS = "delivery_id BIGINT, received_at TIMESTAMP, raw STRING, reason STRING"
LINES = "delivery_id BIGINT, line_no INT, received_at TIMESTAMP, line STRING"
POSTS = "delivery_id BIGINT, received_at TIMESTAMP, author_id BIGINT, post_id BIGINT, lang STRING, text STRING"

# State partitions of the live jobs: their totals have a row per watched term or topic, and a batch has 2 seconds.
LIVE_PARTITIONS = 8


def relay_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "relay_lines"), "relay_lines", max_files_per_trigger)


def feed_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, "post_feed"), "post_feed", max_files_per_trigger)


def hashtag_count_stream(lines: DataFrame, watchlist) -> DataFrame:
    return tr.hashtag_counts(lines, watchlist)


def topic_sentiment_stream(lines: DataFrame, taxonomy, lexicon) -> DataFrame:
    return se.topic_sentiment(se.score_lines(lines, taxonomy, lexicon, keep=()))


def _run(df: DataFrame, sink, work: str, mode: str = "complete", every: str | None = DEFAULT_EVERY) -> None:
    drain(run_stream(df, sink, f"{work}/checkpoint", output_mode=mode, every=every))


# ---------------------------------------------------------------- relay-line streams

def stream_hashtag_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running watchlist counts over the relay stream; the final complete snapshot."""
    work = work or new_work_dir(spark, "stream_hashtag_counts")
    table = sinks.PublishedTable(f"{work}/snapshot", COUNTS)
    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.snapshot_sink(table), work)
    return table.read(spark)


def stream_topic_sentiment(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running per-topic sums, counts and means over the relay stream; the final snapshot."""
    work = work or new_work_dir(spark, "stream_topic_sentiment")
    table = sinks.PublishedTable(f"{work}/snapshot", TOPICS)
    agg = topic_sentiment_stream(relay_stream(spark, data_dir), inputs.taxonomy(spark, data_dir),
                                 inputs.lexicon(spark, data_dir))
    _run(agg, sinks.snapshot_sink(table, label="topic", value="line_count"), work)
    return table.read(spark)


def stream_snapshot_publish(spark: SparkSession, data_dir: str, work: str | None = None,
                            on_error: str = "raise") -> DataFrame:
    """Publish the whole count snapshot after every batch; returns the published table."""
    work = work or new_work_dir(spark, "stream_snapshot_publish")
    table = sinks.PublishedTable(f"{work}/published", COUNTS)
    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.snapshot_sink(table, on_error=on_error), work)
    return table.read(spark)


def stream_chart_payload(spark: SparkSession, data_dir: str, work: str | None = None,
                         publish: Callable[[dict], None] | None = None) -> DataFrame:
    """Publish the dashboard payload after every batch; returns the last published payload."""
    work = work or new_work_dir(spark, "stream_chart_payload")
    snap = sinks.PublishedTable(f"{work}/snapshot", COUNTS)
    payload = sinks.PublishedTable(f"{work}/payload", PAYLOAD)
    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.snapshot_sink(snap, publish=publish, payload_table=payload), work)
    return payload.read(spark)


def stream_hashtag_upsert(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Merge each batch's changed totals into a keyed table; returns the table."""
    work = work or new_work_dir(spark, "stream_hashtag_upsert")
    table = sinks.PublishedTable(f"{work}/table", COUNTS)
    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.upsert_sink(table, "hashtag"), work, mode="update")
    return table.read(spark)


def for_each_snapshot(spark: SparkSession, data_dir: str, work: str | None = None,
                      fn: Callable | None = None, clock: sinks.Clock = sinks.utc_now) -> DataFrame:
    """Hand every snapshot and its batch time to a callback.

    The default callback records each snapshot with its batch time in a table,
    which is returned.
    """
    work = work or new_work_dir(spark, "for_each_snapshot")
    history = f"{work}/history"

    def record(df: DataFrame, batch_time) -> None:
        # A repeated batch replaces its own partition.
        (df.select(F.lit(batch_time).cast("timestamp").alias("batch_time"), "*").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("_batch").parquet(history))

    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.for_each_snapshot(fn or record, clock, with_batch=fn is None), work)
    return spark.read.schema(f"batch_time TIMESTAMP, {COUNTS}, _batch BIGINT").parquet(history).drop("_batch") if fn is None else \
        spark.createDataFrame([], f"batch_time TIMESTAMP, {COUNTS}")


def console_snapshot(spark: SparkSession, data_dir: str, work: str | None = None,
                     clock: sinks.Clock = sinks.utc_now) -> DataFrame:
    """Print a time banner and the snapshot after every batch; returns the last snapshot."""
    work = work or new_work_dir(spark, "console_snapshot")
    table = sinks.PublishedTable(f"{work}/snapshot", COUNTS)
    counts = hashtag_count_stream(relay_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    _run(counts, sinks.console_sink(clock, then=sinks.snapshot_sink(table)), work)
    return table.read(spark)


def stream_topic_timeline(spark: SparkSession, data_dir: str, work: str | None = None,
                          clock: sinks.Clock = sinks.utc_now, run_id: str = "0") -> DataFrame:
    """Append one timeline CSV line per batch with each topic's running mean; returns the written lines."""
    work = work or new_work_dir(spark, "stream_topic_timeline")
    taxonomy = inputs.taxonomy(spark, data_dir)
    agg = topic_sentiment_stream(relay_stream(spark, data_dir), taxonomy, inputs.lexicon(spark, data_dir))
    _run(agg, sinks.timeline_row_sink(f"{work}/timeline", taxonomy.topics, run_id, clock), work)
    return read_timeline_rows(spark, f"{work}/timeline")


def read_timeline_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written by ``timeline_row_sink``: (run, batch, line_no within the batch, line)."""
    t = spark.read.text(f"{folder}/run=*/batch=*", wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"run=([^/]*)/", 1).alias("run"),
        F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1).cast("long").alias("batch_id"),
        F.regexp_replace("value", r"\n\z", "").alias("value"))
    return t.select("run", "batch_id", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line")) \
        .select("run", "batch_id", F.col("pos").cast("int").alias("line_in_batch"), "line")


# ---------------------------------------------------------------- raw-feed streams

def _ingest_tables(batch: DataFrame) -> dict:
    posts, rejects, lines = feed_ingest(batch)
    return {"posts": posts, "rejects": rejects, "lines": lines}


def _run_ingest(spark: SparkSession, data_dir: str, work: str) -> None:
    tables = sinks.together(sinks.batch_tables_sink(work, _ingest_tables))  # keeps the parsed payloads, which all tables read
    _run(feed_stream(spark, data_dir), lambda df, batch_id: tables(check_payloads(spread(df)), batch_id), work, mode="append")


def stream_feed_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Continuously turn raw payloads into English lines (appended exactly once); returns the lines table."""
    work = work or new_work_dir(spark, "stream_feed_ingest")
    _run_ingest(spark, data_dir, work)
    return sinks.read_batch_table(spark, work, "lines", LINES)


def stream_rejected_posts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Quarantine bad payloads continuously; returns the quarantine table."""
    work = work or new_work_dir(spark, "stream_rejected_posts")
    _run_ingest(spark, data_dir, work)
    return sinks.read_batch_table(spark, work, "rejects", REJECTS)


def _english_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = language_filter(parse_posts(feed_stream(spark, data_dir)), ["en"])
    return frame_lines(posts, keep=("delivery_id", "received_at"))


def hashtag_trend_job(spark: SparkSession, data_dir: str, work: str | None = None,
                      publish: Callable[[dict], None] | None = None) -> DataFrame:
    """The hashtag-trends job end to end over the raw feed stream.

    Two queries share the feed: one quarantines bad payloads, the other keeps the
    running counts and republishes the snapshot and chart payload each batch.
    """
    work = work or new_work_dir(spark, "hashtag_trend_job")
    snap = sinks.PublishedTable(f"{work}/snapshot", COUNTS)
    payload = sinks.PublishedTable(f"{work}/payload", PAYLOAD)
    quarantine = run_stream(rejected_posts(feed_stream(spark, data_dir)),
                            sinks.batch_tables_sink(f"{work}/quarantine", lambda b: {"rejects": b}),
                            f"{work}/checkpoint-quarantine", output_mode="append")
    counts = hashtag_count_stream(_english_line_stream(spark, data_dir), inputs.watchlist(spark, data_dir))
    main = run_stream(counts, sinks.snapshot_sink(snap, publish=publish, payload_table=payload), f"{work}/checkpoint")
    drain(quarantine, main)
    return snap.read(spark)


def topic_sentiment_job(spark: SparkSession, data_dir: str, work: str | None = None,
                        clock: sinks.Clock = sinks.utc_now, run_id: str = "0") -> DataFrame:
    """The topic-sentiment job end to end over the raw feed stream.

    Keeps running per-topic totals, appends one timeline CSV line per batch and
    quarantines bad payloads; returns the final snapshot.
    """
    work = work or new_work_dir(spark, "topic_sentiment_job")
    taxonomy = inputs.taxonomy(spark, data_dir)
    snap = sinks.PublishedTable(f"{work}/snapshot", TOPICS)
    timeline = sinks.timeline_row_sink(f"{work}/timeline", taxonomy.topics, run_id, clock)

    quarantine = run_stream(rejected_posts(feed_stream(spark, data_dir)),
                            sinks.batch_tables_sink(f"{work}/quarantine", lambda b: {"rejects": b}),
                            f"{work}/checkpoint-quarantine", output_mode="append")
    agg = topic_sentiment_stream(_english_line_stream(spark, data_dir), taxonomy, inputs.lexicon(spark, data_dir))
    main = run_stream(agg, sinks.together(sinks.snapshot_sink(snap), timeline), f"{work}/checkpoint")
    drain(quarantine, main)
    return snap.read(spark)


def start_hashtag_counts(lines: DataFrame, watchlist, work: str, publish: Callable[[dict], None] | None = None,
                         clock: sinks.Clock = sinks.utc_now) -> StreamingQuery:
    """Run the hashtag job live over a stream with a text column ``line``, until the returned query is stopped.

    ``watchlist`` holds the terms chosen at launch. Every batch prints the counts and replaces the published
    snapshot and the chart payload in ``work``; starting again with the same folder continues the totals.
    """
    counts = hashtag_count_stream(lines, normalise_watchlist(watchlist))
    publishing = sinks.snapshot_sink(sinks.PublishedTable(f"{work}/snapshot", COUNTS), publish=publish,
                                     payload_table=sinks.PublishedTable(f"{work}/payload", PAYLOAD))
    return run_stream(counts, sinks.together(sinks.console_sink(clock), publishing), f"{work}/checkpoint", state_partitions=LIVE_PARTITIONS)


def start_topic_sentiment(lines: DataFrame, taxonomy, lexicon, work: str, clock: sinks.Clock = sinks.utc_now) -> StreamingQuery:
    """Run the topic-sentiment job live over a stream with a text column ``line``, until the returned query is stopped.

    Totals, the published snapshot and the timeline file live in ``work``. The timeline has a line for every
    2-second tick while the job runs, idle ones included. Starting again with the same folder continues the
    totals and begins a new run of the timeline.
    """
    timeline = sinks.gapless_timeline_sink(f"{work}/timeline", taxonomy.topics, f"{clock():%Y%m%dT%H%M%S}", clock)
    sink = sinks.together(sinks.snapshot_sink(sinks.PublishedTable(f"{work}/snapshot", TOPICS), label="topic", value="line_count"), timeline)
    return run_stream(topic_sentiment_stream(with_heartbeat(lines.select("line")), taxonomy, lexicon), sink, f"{work}/checkpoint",
                      state_partitions=LIVE_PARTITIONS)


# One row per board (hashtag or topic) and name.
BOARDS = "board STRING, name STRING, n BIGINT, sentiment_sum BIGINT"


def board_sums(lines: DataFrame, watch: DataFrame, tags: DataFrame, lexicon: DataFrame) -> DataFrame:
    """What a batch of lines adds to the two boards; the watchlist (term), taxonomy and word table may have any size."""
    tokens = lines.select(F.explode(space_tokens("line")).alias("token")).select(F.lower("token").alias("name"))
    counts = (tokens.join(watch.select(F.col("term").alias("name")), "name").groupBy("name")
              .agg(F.count(F.lit(1)).alias("n"), F.lit(None).cast("long").alias("sentiment_sum")))
    scored = se.score_lines_by_join(lines, tags, lexicon).groupBy(F.col("topic").alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("polarity").cast("long").alias("sentiment_sum"))
    return counts.select(F.lit("hashtag").alias("board"), "*").unionByName(scored.select(F.lit("topic").alias("board"), "*"))


def hashtag_board(totals: DataFrame) -> DataFrame:
    return totals.where("board = 'hashtag'").select(F.col("name").alias("hashtag"), F.col("n").alias("hashtag_count"))


def topic_board(totals: DataFrame) -> DataFrame:
    return se.with_mean(totals.where("board = 'topic'").select(F.col("name").alias("topic"), "sentiment_sum", F.col("n").alias("line_count")))


def start_feed(feed: DataFrame, watch: DataFrame, taxonomy: DataFrame, topics: Sequence[str], lexicon: DataFrame, track: Sequence[str],
               work: str, publish: Callable[[dict], None] | None = None, clock: sinks.Clock = sinks.utc_now) -> StreamingQuery:
    """Run both jobs live from the raw feed, until the returned query is stopped.

    Each batch of payloads is parsed once. Bad ones go to the quarantine table with their reason; English posts that mention a
    term of ``track`` are cut into lines, which count for the hashtags of ``watch`` and the topics of ``taxonomy``. Every
    batch prints the hashtag counts and replaces the totals, the chart payload and the quarantined rows of its own; the
    timeline gets a line for every 2-second tick. Word lists are joined, so they may have any size. Starting again with the
    same ``work`` folder continues the totals.
    """
    quarantine = sinks.batch_tables_sink(f"{work}/quarantine", lambda checked: {
        "rejects": checked.where("reason is not null").select("delivery_id", "received_at", "raw", "reason")})

    def sums(lines: DataFrame) -> DataFrame:
        # An idle tick has no time to read the word lists.
        return lines.sparkSession.createDataFrame([], BOARDS) if lines.isEmpty() else board_sums(lines, watch, taxonomy, lexicon)

    payload = sinks.PublishedTable(f"{work}/payload", PAYLOAD)
    snapshot = sinks.snapshot_sink(sinks.PublishedTable(f"{work}/hashtags", COUNTS), publish=publish, payload_table=payload)
    hashtags = sinks.together(sinks.console_sink(clock), snapshot)
    timeline = sinks.gapless_timeline_sink(f"{work}/timeline", topics, f"{clock():%Y%m%dT%H%M%S}", clock)
    totals = sinks.totals_sink(sinks.PublishedTable(f"{work}/totals", BOARDS), sums, ("board", "name"), then=(
        lambda df, batch_id: hashtags(hashtag_board(df), batch_id), lambda df, batch_id: timeline(topic_board(df), batch_id)))
    boards = sinks.together(totals)  # keeps the lines, which both boards read

    def count(checked: DataFrame, batch_id: int) -> None:
        posts = track_filter(language_filter(checked.where("reason is null"), ["en"]), track)
        boards(frame_lines(posts, keep=()), batch_id)

    both = sinks.together(quarantine, count)
    return run_stream(with_heartbeat(feed), lambda df, batch_id: both(check_payloads(spread(df.where("not is_beat").drop("is_beat"))), batch_id),
                      f"{work}/checkpoint", output_mode="append")


def live_totals(spark: SparkSession, work: str) -> DataFrame:
    """The latest totals of ``start_feed``: board, name, n, sentiment_sum and avg_sentiment."""
    return se.with_mean(sinks.PublishedTable(f"{work}/totals", BOARDS).read(spark), n="n")


def hashtag_count_session(spark: SparkSession, source: str, watchlist, work: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """One session of the running hashtag count over a landing folder of relay-line files.

    State and progress live in ``work/checkpoint``: calling this again with the
    same ``work`` resumes the totals and reads only files that arrived since; a
    new ``work`` folder starts from zero. Returns the published snapshot.
    """
    table = sinks.PublishedTable(f"{work}/snapshot", COUNTS)
    lines = stream_table(spark, source, "relay_lines", max_files_per_trigger)
    _run(hashtag_count_stream(lines, watchlist), sinks.snapshot_sink(table), work)
    return table.read(spark)


def stored_hashtag_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals in the saved state of a stopped hashtag job: hashtag and stored_count. The state is only read."""
    state = spark.read.format("statestore").load(checkpoint)
    count = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key")["hashtag"].alias("hashtag"), F.col("value")[count].alias("stored_count"))


def audit_running_totals(spark: SparkSession, checkpoint: str, lines: DataFrame, watchlist) -> DataFrame:
    """Watchlist tags whose stored total differs from a recount of ``lines``; missed mentions are negative differences."""
    recount = hashtag_count_stream(lines, watchlist).select("hashtag", F.col("hashtag_count").alias("recount"))
    both = stored_hashtag_counts(spark, checkpoint).join(recount, "hashtag", "full")
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (both.select("hashtag", number("stored_count"), number("recount"))
            .withColumn("difference", F.col("stored_count") - F.col("recount")).where("difference <> 0"))
