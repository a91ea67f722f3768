"""Shared inputs of the jobs: tables, config values and derived line sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.session import spread
from tagstream.sources import config
from tagstream.sources.feed import frame_lines, language_filter, parse_posts
from tagstream.sources.relay import read_relay_lines
from tagstream.sources.tables import read_table


def relay(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_relay_lines(spark, data_dir))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "post_feed"))


def watchlist(spark: SparkSession, data_dir: str, list_name: str = "default") -> tuple[str, ...]:
    return config.load_watchlist(read_table(spark, data_dir, "watch_terms"), list_name)


def taxonomy(spark: SparkSession, data_dir: str) -> config.Taxonomy:
    return config.load_taxonomy(read_table(spark, data_dir, "topic_tags"))


def lexicon_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return config.read_lexicon(read_table(spark, data_dir, "lexicon_entries"))


def lexicon(spark: SparkSession, data_dir: str, case_sensitive: bool = True) -> config.LexiconSets:
    return config.load_lexicon(lexicon_table(spark, data_dir), case_sensitive)


def stop_words(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    return config.load_stop_words(read_table(spark, data_dir, "stop_words"))


def topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_tags").select("topic").distinct()


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_posts(feed(spark, data_dir))


def english_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_filter(posts(spark, data_dir), ["en"])


def english_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of valid English posts, as the relay forwards them to the analytics jobs."""
    return frame_lines(english_posts(spark, data_dir), keep=("delivery_id", "received_at"))


def timeline_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timeline_csv").select("file_name", "line_no", "line")


def prose(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "prose_docs").select("doc_id", "body"))
