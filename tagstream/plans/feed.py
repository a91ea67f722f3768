"""Jobs over the raw feed: validation, quarantine, framing, filters and per-post scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.timebucket import bucket_end
from tagstream.operators import sentiment as se
from tagstream.operators import spread_of_posts as sp
from tagstream.operators import timeline as tl
from tagstream.operators import trends as tr
from tagstream.operators.phrases import phrase_mentions
from tagstream.plans import inputs
from tagstream.session import new_work_dir
from tagstream.sources import config
from tagstream.sources import feed as fd
from tagstream.sources.tables import read_table

TICK_S = 2


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.feed(spark, data_dir)


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid deliveries with their post id, language and decoded text."""
    return fd.parse_posts(_feed(spark, data_dir))


def rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every invalid delivery with its reason."""
    return fd.rejected_posts(_feed(spark, data_dir))


def rejected_posts_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of quarantined deliveries per rejection reason."""
    return fd.rejection_summary(fd.rejected_posts(_feed(spark, data_dir)))


def frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid post (any language) as one row per text line."""
    return fd.frame_lines(inputs.posts(spark, data_dir)).select("delivery_id", "line_no", "received_at", "lang", "line")


def language_filter(spark: SparkSession, data_dir: str, languages=("en",)) -> DataFrame:
    """Valid posts in the chosen languages (English by default), by the feed's language field."""
    return fd.language_filter(inputs.posts(spark, data_dir), languages).select("delivery_id", "received_at", "lang", "text")


def track_filter(spark: SparkSession, data_dir: str, list_name: str = "track") -> DataFrame:
    """Valid posts that mention a tracked term as a whole term, ignoring case."""
    return fd.track_filter(inputs.posts(spark, data_dir), inputs.watchlist(spark, data_dir, list_name)).select("delivery_id", "text")


def hashtag_counts_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist counts per feed language over all valid posts' lines."""
    lines = fd.frame_lines(inputs.posts(spark, data_dir))
    return tr.hashtag_counts(lines, inputs.watchlist(spark, data_dir), by=("lang",))


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic and polarity of whole English posts (not split into lines)."""
    return se.score_text(inputs.english_posts(spark, data_dir), inputs.taxonomy(spark, data_dir),
                         inputs.lexicon(spark, data_dir), text="text", keep=("delivery_id",))


def topic_sentiment_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic sentiment over whole posts instead of lines."""
    scored = post_sentiment(spark, data_dir).where(F.col("topic").isNotNull())
    return se.topic_sentiment(scored, n_name="post_count")


def feed_ingest(feed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(valid posts, quarantined payloads, English lines) of a batch of raw payloads."""
    posts = fd.parse_posts(feed)
    lines = fd.frame_lines(fd.language_filter(posts, ["en"]), keep=("delivery_id", "received_at"))
    return posts, fd.rejected_posts(feed), lines.select("delivery_id", "line_no", "received_at", "line")


def feed_ingest_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Batch ingest: writes posts, rejects and English lines as tables; returns the lines table."""
    out = out or new_work_dir(spark, "feed_ingest")
    feed = _feed(spark, data_dir)
    posts, rejects, lines = feed_ingest(feed)
    posts.write.mode("overwrite").parquet(f"{out}/posts")
    rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    lines.write.mode("overwrite").parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines")


def scored_english_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.score_lines(inputs.english_lines(spark, data_dir), inputs.taxonomy(spark, data_dir),
                          inputs.lexicon(spark, data_dir), keep=("delivery_id", "received_at"))


def topic_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of all-time topic sentiment at every 2-second tick, idle ticks included."""
    scored = scored_english_lines(spark, data_dir)
    return tl.topic_timeline(scored, inputs.topic_list(spark, data_dir), TICK_S,
                             bucket_end(F.col("received_at"), TICK_S))


def topic_sentiment_timeline_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The 2-second topic timeline, also written as the wide timeline CSV file."""
    folder = folder or new_work_dir(spark, "topic_timeline")
    topic_sentiment_timeline(spark, data_dir).write.mode("overwrite").parquet(f"{folder}/long")
    timeline = spark.read.parquet(f"{folder}/long")
    order = config.topic_order(read_table(spark, data_dir, "topic_tags"))
    tl.write_timeline_csv(tl.wide_timeline(timeline, order), list(inputs.taxonomy(spark, data_dir).topics),
                          f"{folder}/csv")
    return timeline


DAILY = "hashtag STRING, posts BIGINT, authors BIGINT, day DATE"


def daily_hashtag_report(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Hashtags by day of posting, written as a table partitioned by day; a rerun replaces the days that it covers."""
    table = table or new_work_dir(spark, "daily_hashtags")
    report = tr.daily_hashtags(fd.parse_posts(_feed(spark, data_dir), also=["created_at"]))
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)
    return spark.read.schema(DAILY).parquet(table).select("day", "hashtag", "posts", "authors")


def tracked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles of submitted texts that posts mention word for word in any order: how many posts, and since when."""
    titles = read_table(spark, data_dir, "prose_docs").select("doc_id", "title")
    return phrase_mentions(inputs.posts(spark, data_dir), titles)


def repost_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts linked by reposts: how far each thread spread, how many authors took part and for how long."""
    return sp.repost_threads(fd.parse_posts(_feed(spark, data_dir), also=["repost_of"]))


def relay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that the relay lost, repeated or made up, compared with those of valid English posts."""
    return sp.line_differences(inputs.english_lines(spark, data_dir), inputs.relay(spark, data_dir))
