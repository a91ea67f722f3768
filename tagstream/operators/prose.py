"""Prose sentiment: heavier cleaning for song-like texts, stop-word removal and document scores."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import DEFAULT_RATIO, clean_heavy, polarity, word_tokens
from tagstream.operators.sentiment import hit_columns
from tagstream.sources.config import LexiconSets


def clean_prose(docs: DataFrame, body: str = "body", marker: str = "chorus",
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Drop one-word asides and the marker, turn punctuation into spaces, then clean lightly."""
    return docs.select(*keep, clean_heavy(body, marker).alias("clean"))


def content_tokens(body: str, stop_words: Sequence[str], marker: str = "chorus"):
    """Tokens of cleaned prose longer than one character that are not stop words (case-sensitive)."""
    stops = list(stop_words)
    keep = (lambda t: (F.length(t) > 1) & ~t.isin(*stops)) if stops else (lambda t: F.length(t) > 1)
    return F.filter(word_tokens(clean_heavy(body, marker)), keep)


def remove_stopwords(docs: DataFrame, stop_words: Sequence[str], body: str = "body",
                     keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    return docs.select(*keep, content_tokens(body, stop_words).alias("tokens"))


def score_documents(docs: DataFrame, lexicon: LexiconSets, stop_words: Sequence[str], body: str = "body",
                    keep: Sequence[str] = ("doc_id",), ratio: Fraction | float = DEFAULT_RATIO) -> DataFrame:
    """n_tokens, pos_hits, neg_hits and polarity per document; a null body scores null."""
    t = docs.select(*keep, content_tokens(body, stop_words).alias("_tokens"))
    pos, neg = hit_columns(F.col("_tokens"), lexicon)
    t = t.select(*keep, F.size("_tokens").cast("int").alias("n_tokens"), pos.alias("pos_hits"), neg.alias("neg_hits"))
    return t.withColumn("n_tokens", F.when(F.col("pos_hits").isNotNull(), F.col("n_tokens"))) \
        .withColumn("polarity", polarity("pos_hits", "neg_hits", ratio))


def polarity_summary(scores: DataFrame) -> DataFrame:
    return scores.groupBy("polarity").agg(F.count(F.lit(1)).alias("documents"))
