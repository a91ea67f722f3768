"""Configuration tables: watchlists, the topic taxonomy, weighted lexicons and stop words.

Each has a DataFrame form (for inspection, tests and joins) and a loader that
turns it into a small, size-checked Python value which the operators inline as
hashed ``IN`` sets, so scoring needs no join and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import bounded_rows

MAX_WATCH_TERMS = 100_000
MAX_TAXONOMY_TAGS = 100_000
MAX_STOP_WORDS = 100_000
MAX_INLINE_LEXICON = 200_000


# ---------------------------------------------------------------- watchlists

def watchlist_terms(watch_terms: DataFrame, list_name: str = "default") -> DataFrame:
    """Distinct lower-cased terms of one named list (not trimmed; '#' optional)."""
    return (watch_terms.where(F.col("list_name") == list_name)
            .select(F.lower("term").alias("term")).distinct())


def load_watchlist(watch_terms: DataFrame, list_name: str = "default") -> tuple[str, ...]:
    rows = bounded_rows(watchlist_terms(watch_terms, list_name), MAX_WATCH_TERMS, f"watchlist {list_name!r}")
    return tuple(sorted(r.term for r in rows))


def normalise_watchlist(terms) -> tuple[str, ...]:
    """A launch-time watchlist given as Python strings: lower-cased, each once."""
    return tuple(sorted({t.lower() for t in terms}))


# ---------------------------------------------------------------- taxonomy

def resolved_taxonomy(topic_tags: DataFrame) -> DataFrame:
    """One row per lower-cased tag, owned by the topic with the smallest rank (then smallest tag_id)."""
    tag = F.lower("tag")
    best = F.min_by(F.struct("topic", "topic_rank"), F.struct("topic_rank", "tag_id"))
    return (topic_tags.groupBy(tag.alias("tag")).agg(best.alias("b"))
            .select("tag", F.col("b.topic").alias("topic"), F.col("b.topic_rank").alias("topic_rank")))


def topic_order(topic_tags: DataFrame) -> DataFrame:
    """Distinct topics with their position: smallest topic_rank, then name."""
    t = topic_tags.groupBy("topic").agg(F.min("topic_rank").alias("topic_rank"))
    return t.withColumn("topic_pos", F.row_number().over(Window.orderBy("topic_rank", "topic")))


@dataclass(frozen=True)
class Taxonomy:
    """Tag -> topic map plus the ordered topic list."""
    tag_topic: dict
    topics: tuple[str, ...]


def load_taxonomy(topic_tags: DataFrame) -> Taxonomy:
    rows = bounded_rows(resolved_taxonomy(topic_tags), MAX_TAXONOMY_TAGS, "taxonomy")
    ranks: dict[str, int] = {}
    for r in rows:
        ranks[r.topic] = min(ranks.get(r.topic, r.topic_rank), r.topic_rank)
    # A topic whose tags all belong to earlier topics still counts as a taxonomy topic.
    for r in bounded_rows(topic_tags.groupBy("topic").agg(F.min("topic_rank").alias("topic_rank")),
                          MAX_TAXONOMY_TAGS, "taxonomy topics"):
        ranks[r.topic] = r.topic_rank
    topics = tuple(sorted(ranks, key=lambda t: (ranks[t], t.encode("utf-8"))))
    return Taxonomy({r.tag: r.topic for r in rows}, topics)


# ---------------------------------------------------------------- lexicon

def read_lexicon(entries: DataFrame) -> DataFrame:
    """One row per distinct word with its positive and negative weights (repeats count).

    A word is its line with one trailing carriage return dropped; empty words are ignored.
    """
    word = F.regexp_replace("word", r"\r\z", "")
    return (entries.select(word.alias("word"), "lexicon").where(F.col("word") != "")
            .groupBy("word")
            .agg(F.count_if(F.col("lexicon") == "positive").cast("long").alias("pos_weight"),
                 F.count_if(F.col("lexicon") == "negative").cast("long").alias("neg_weight")))


def fold_lexicon_case(lexicon: DataFrame) -> DataFrame:
    """Lower-case the words and add up the weights of words that become equal."""
    return (lexicon.groupBy(F.lower("word").alias("word"))
            .agg(F.sum("pos_weight").cast("long").alias("pos_weight"),
                 F.sum("neg_weight").cast("long").alias("neg_weight")))


@dataclass(frozen=True)
class LexiconSets:
    """Words grouped by weight: ``pos[w]`` holds the words whose positive weight is ``w``."""
    pos: dict
    neg: dict
    case_sensitive: bool = True


def load_lexicon(lexicon: DataFrame, case_sensitive: bool = True) -> LexiconSets:
    if not case_sensitive:
        lexicon = fold_lexicon_case(lexicon)
    rows = bounded_rows(lexicon, MAX_INLINE_LEXICON, "lexicon")
    pos: dict[int, list[str]] = {}
    neg: dict[int, list[str]] = {}
    for r in rows:
        if r.pos_weight:
            pos.setdefault(int(r.pos_weight), []).append(r.word)
        if r.neg_weight:
            neg.setdefault(int(r.neg_weight), []).append(r.word)
    freeze = lambda d: {w: tuple(sorted(v)) for w, v in sorted(d.items())}
    return LexiconSets(freeze(pos), freeze(neg), case_sensitive)


# ---------------------------------------------------------------- stop words

def load_stop_words(stop_words: DataFrame) -> tuple[str, ...]:
    rows = bounded_rows(stop_words.select("word").distinct(), MAX_STOP_WORDS, "stop words")
    return tuple(sorted(r.word for r in rows))
