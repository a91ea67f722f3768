"""Hashtag-trend jobs over the relay lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.timebucket import HOUR, bucket_end
from tagstream.operators import hashtag_summaries as hs
from tagstream.operators import timeline as tl
from tagstream.operators import trends as tr
from tagstream.plans import inputs
from tagstream.session import new_work_dir
from tagstream.sources import config
from tagstream.sources.tables import read_table

SNAPSHOT_QUERY = "SELECT hashtag, hashtag_count FROM hashtags"


def read_relay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relay line stream's rows, read with a declared schema, nothing dropped or trimmed."""
    return inputs.relay(spark, data_dir)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every relay line cut at single spaces, empty pieces kept."""
    return tr.tokenize(inputs.relay(spark, data_dir))


def watchlist_terms(spark: SparkSession, data_dir: str, list_name: str = "default") -> DataFrame:
    """The configured watchlist, lower-cased, each term once."""
    return config.watchlist_terms(read_table(spark, data_dir, "watch_terms"), list_name)


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay-line tokens that are watchlist hashtags, ignoring case."""
    return tr.watchlist_filter(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir))


def hashtag_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watchlist occurrence as a lower-case key with the line's arrival time."""
    return tr.hashtag_mentions(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time occurrences of each watchlist hashtag; unseen tags have no row."""
    return tr.hashtag_counts(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir))


def hashtag_counts_custom_list(spark: SparkSession, data_dir: str, list_name: str = "energy") -> DataFrame:
    """hashtag_counts for a watchlist chosen at launch (here the 'energy' list)."""
    return tr.hashtag_counts(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir, list_name))


def hashtag_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist mentions per UTC hour of arrival."""
    m = tr.mention_keys(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir), keep=("received_at",))
    return tr.hourly_counts(m)


def top_trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most mentioned hashtags of any kind, ranked."""
    return tr.top_hashtags(inputs.relay(spark, data_dir), k)


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the ten hashtags whose mentions rose most over the day before."""
    return tr.rising_hashtags(inputs.relay(spark, data_dir))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often two hashtags share a line, to find related tags for watchlists and topics."""
    return tr.hashtag_pairs(inputs.relay(spark, data_dir))


def approx_trending_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-k hashtags from a bounded-memory mergeable sketch."""
    return tr.approx_top_hashtags(inputs.relay(spark, data_dir), k)


def hashtag_snapshot_sql(spark: SparkSession, data_dir: str, query: str = SNAPSHOT_QUERY) -> DataFrame:
    """Register the count snapshot as table ``hashtags`` and run ``query`` over it."""
    return tr.snapshot_sql(hashtag_counts(spark, data_dir), query)


def chart_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's aligned label/count arrays and their compact JSON."""
    return tr.chart_payload(hashtag_counts(spark, data_dir))


def hashtag_timeline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running watchlist counts at every hourly tick, from each tag's first mention."""
    m = tr.mention_keys(inputs.relay(spark, data_dir), inputs.watchlist(spark, data_dir), keep=("received_at",))
    ev = m.select(bucket_end(F.col("received_at"), HOUR).alias("tick"), "hashtag")
    return tl.cumulative_timeline(ev, "hashtag", "tick", {"hashtag_count": F.count(F.lit(1))}, HOUR)


def hashtag_counts_per_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watchlist counts per relay connection, to spot a relay that drops or repeats lines."""
    lines = inputs.spread(read_table(spark, data_dir, "relay_lines"))
    return tr.hashtag_counts(lines, inputs.watchlist(spark, data_dir), by=("relay",))


def trending_last_day(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """At every full hour the approximate top ten hashtags of the last 24 hours, from hourly summaries saved in ``table``."""
    table = table or new_work_dir(spark, "hashtag_summaries")
    hs.save_hourly_summaries(inputs.relay(spark, data_dir), table, batch=0)
    return hs.top_at_every_hour(hs.read_summaries(spark, table))
