"""Prose scoring jobs over submitted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagstream.operators import prose as pr
from tagstream.plans import inputs
from tagstream.session import new_work_dir


def clean_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with asides, markers and punctuation removed, then lightly cleaned."""
    return pr.clean_prose(inputs.prose(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content tokens of each document: no one-character tokens or stop words."""
    return pr.remove_stopwords(inputs.prose(spark, data_dir), inputs.stop_words(spark, data_dir))


def score_prose(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.score_documents(inputs.prose(spark, data_dir), inputs.lexicon(spark, data_dir),
                              inputs.stop_words(spark, data_dir))


def prose_sentiment_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Score every document and write the scores to a table; returns the written table."""
    out = out or new_work_dir(spark, "prose_scores")
    score_prose(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def prose_polarity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents per polarity class."""
    return pr.polarity_summary(score_prose(spark, data_dir))
