"""Topic-sentiment jobs over the relay lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.functions.text import polarity
from tagstream.functions.timebucket import HOUR, bucket_end
from tagstream.operators import sentiment as se
from tagstream.operators import timeline as tl
from tagstream.operators.topic_words import suggest_topics
from tagstream.plans import inputs
from tagstream.sources import config
from tagstream.sources.tables import read_table


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative word lists as one weighted word table."""
    return inputs.lexicon_table(spark, data_dir)


def resolved_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic per lower-cased hashtag; a tag in several topics goes to the first."""
    return config.resolved_taxonomy(read_table(spark, data_dir, "topic_tags"))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines with apostrophes and digits dropped and white space turned into spaces."""
    return se.clean_posts(inputs.relay(spark, data_dir)).select("line_id", "clean")


def assign_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic of each relay line's leftmost taxonomy hashtag, or null."""
    return se.assign_topic(inputs.relay(spark, data_dir), inputs.taxonomy(spark, data_dir)).select("line_id", "tag", "topic")


def assign_topic_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """assign_topic with punctuation stripped first, so '#solar,' matches '#solar'."""
    return (se.assign_topic(inputs.relay(spark, data_dir), inputs.taxonomy(spark, data_dir), strip_punct=True)
            .select("line_id", "tag", "topic"))


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines that carry a taxonomy hashtag, unchanged."""
    return se.topic_filter(inputs.relay(spark, data_dir), inputs.taxonomy(spark, data_dir)).select("line_id", "line")


def lexicon_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted positive and negative lexicon matches per relay line."""
    return se.lexicon_hits_by_join(inputs.relay(spark, data_dir), inputs.lexicon_table(spark, data_dir))


def lexicon_hits_large_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """lexicon_hits against the large word lists, hundreds of thousands of words."""
    lexicon = config.read_lexicon(read_table(spark, data_dir, "large_lexicon"))
    return se.lexicon_hits_by_join(inputs.relay(spark, data_dir), lexicon)


def line_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity (-1, 0, 1) per relay line by the 5:4 rule."""
    return lexicon_hits(spark, data_dir).select("line_id", polarity("pos_hits", "neg_hits").alias("polarity"))


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words missing from the lexicon, by the polarity of the relay lines they occur in, to extend the word lists."""
    return se.lexicon_candidates(inputs.relay(spark, data_dir), inputs.lexicon_table(spark, data_dir))


def _scored(spark: SparkSession, data_dir: str, case_sensitive: bool = True) -> DataFrame:
    return se.score_lines(inputs.relay(spark, data_dir), inputs.taxonomy(spark, data_dir),
                          inputs.lexicon(spark, data_dir, case_sensitive))


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay lines with a topic, as (line_id, received_at, topic, polarity)."""
    return _scored(spark, data_dir).select("line_id", "received_at", "topic", "polarity")


def topic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time polarity sum and scored-line count per topic."""
    return se.topic_totals(_scored(spark, data_dir))


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time mean polarity per topic with its sum and count."""
    return se.topic_sentiment(_scored(spark, data_dir))


def topic_sentiment_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """topic_sentiment with tokens and lexicon words compared lower-cased."""
    return se.topic_sentiment(_scored(spark, data_dir, case_sensitive=False))


def topic_sentiment_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-hour (not cumulative) sentiment per topic."""
    return se.hourly_topic_sentiment(_scored(spark, data_dir))


def topic_timeline_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative topic sentiment at every hourly tick, for every taxonomy topic."""
    scored = _scored(spark, data_dir)
    return tl.topic_timeline(scored, inputs.topic_list(spark, data_dir), HOUR, bucket_end(F.col("received_at"), HOUR))


def topic_timeline_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly topic timeline pivoted to one row per tick, topics in taxonomy order."""
    order = config.topic_order(read_table(spark, data_dir, "topic_tags"))
    return tl.wide_timeline(topic_timeline_hourly(spark, data_dir), order)


def untagged_line_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For lines without a taxonomy hashtag, the topic that their words suggest, learned from the tagged lines."""
    return suggest_topics(inputs.relay(spark, data_dir), inputs.taxonomy(spark, data_dir))
