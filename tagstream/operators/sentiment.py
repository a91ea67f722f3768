"""Topic sentiment: topic assignment, weighted lexicon hits, polarity and per-topic aggregates.

Scoring is row-local: the line is cleaned once, cut at single spaces, and the
token array feeds both the topic lookup and the lexicon counts. Config lists are
inlined as hashed IN sets (see ``tagstream.sources.config``), so no join or
shuffle happens before the per-topic aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.rows import select_where
from tagstream.functions.text import DEFAULT_RATIO, clean_light, col_of, polarity, space_tokens, strip_punctuation
from tagstream.functions.timebucket import HOUR, bucket_start
from tagstream.sources.config import LexiconSets, Taxonomy, fold_lexicon_case


def clean_posts(df: DataFrame, text: str = "line", out: str = "clean") -> DataFrame:
    return df.withColumn(out, clean_light(text))


def scoring_tokens(text: str | Column, strip_punct: bool = False) -> Column:
    """Tokens used for topics and sentiment: light cleaning, optional punctuation stripping, single spaces."""
    c = clean_light(text)
    if strip_punct:
        c = strip_punctuation(c)
    return space_tokens(c)


def topic_columns(tokens: Column, taxonomy: Taxonomy) -> tuple[Column, Column]:
    """(tag, topic) of the leftmost token whose lower-case form is a taxonomy tag, else nulls."""
    tags = sorted(taxonomy.tag_topic)
    if not tags:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    first = F.get(F.filter(tokens, lambda t: F.lower(t).isin(*tags)), 0)
    tag = F.lower(first)
    lookup = F.create_map(*[F.lit(x) for kv in sorted(taxonomy.tag_topic.items()) for x in kv])
    return tag, F.try_element_at(lookup, tag)


def weighted_hits(tokens: Column, by_weight: dict) -> Column:
    """Sum over tokens of the weight of the lexicon word equal to the token (0 if none)."""
    total = F.lit(0).cast("long")
    for w, words in by_weight.items():
        total = total + F.lit(int(w)) * F.size(F.filter(tokens, lambda t: t.isin(*words))).cast("long")
    return F.when(tokens.isNotNull(), total)


def hit_columns(tokens: Column, lexicon: LexiconSets) -> tuple[Column, Column]:
    if not lexicon.case_sensitive:
        tokens = F.transform(tokens, F.lower)
    return weighted_hits(tokens, lexicon.pos), weighted_hits(tokens, lexicon.neg)


def assign_topic(df: DataFrame, taxonomy: Taxonomy, text: str = "line", strip_punct: bool = False) -> DataFrame:
    tag, topic = topic_columns(scoring_tokens(text, strip_punct), taxonomy)
    return df.withColumn("tag", tag).withColumn("topic", topic)


def topic_filter(df: DataFrame, taxonomy: Taxonomy, text: str = "line") -> DataFrame:
    """Whole rows whose text carries a taxonomy tag; the text itself is not changed."""
    _, topic = topic_columns(scoring_tokens(text), taxonomy)
    return df.where(topic.isNotNull())


def lexicon_hits(df: DataFrame, lexicon: LexiconSets, text: str = "line") -> DataFrame:
    pos, neg = hit_columns(scoring_tokens(text), lexicon)
    return df.withColumn("pos_hits", pos).withColumn("neg_hits", neg)


def line_polarity(df: DataFrame, lexicon: LexiconSets, text: str = "line",
                  ratio: Fraction | float = DEFAULT_RATIO) -> DataFrame:
    pos, neg = hit_columns(scoring_tokens(text), lexicon)
    return df.withColumn("polarity", polarity(pos, neg, ratio))


def score_text(df: DataFrame, taxonomy: Taxonomy, lexicon: LexiconSets, text: str = "line",
               keep: Sequence[str] = (), ratio: Fraction | float = DEFAULT_RATIO) -> DataFrame:
    """tag, topic, pos_hits, neg_hits and polarity of each row, from one token array."""
    scored = df.select(*keep, scoring_tokens(text).alias("_tokens"))
    tag, topic = topic_columns(F.col("_tokens"), taxonomy)
    pos, neg = hit_columns(F.col("_tokens"), lexicon)
    scored = scored.select(*keep, tag.alias("tag"), topic.alias("topic"), pos.alias("pos_hits"), neg.alias("neg_hits"))
    return scored.withColumn("polarity", polarity("pos_hits", "neg_hits", ratio))


def score_lines(lines: DataFrame, taxonomy: Taxonomy, lexicon: LexiconSets, text: str = "line",
                keep: Sequence[str] = ("line_id", "received_at"),
                ratio: Fraction | float = DEFAULT_RATIO) -> DataFrame:
    """Rows that have a topic, projected to their keep columns, topic and polarity.

    Cleaning, topic lookup and lexicon counts run once per row: the topic test
    sits inside a generator so it is not pushed below the scoring projection.
    """
    df_tokens = lines.select(*keep, scoring_tokens(text).alias("_tokens"))
    _, topic = topic_columns(F.col("_tokens"), taxonomy)
    pos, neg = hit_columns(F.col("_tokens"), lexicon)
    return select_where(df_tokens, keep, {"topic": topic, "polarity": polarity(pos, neg, ratio)},
                        lambda r: r["topic"].isNotNull())


def with_mean(df: DataFrame, total: str = "sentiment_sum", n: str = "line_count",
              out: str = "avg_sentiment") -> DataFrame:
    return df.withColumn(out, F.try_divide(F.col(total).cast("double"), F.col(n).cast("double")))


def topic_totals(scored: DataFrame, by: Sequence[str] = (), n_name: str = "line_count") -> DataFrame:
    """Sum of polarity and number of scored rows per topic (neutral rows count)."""
    return (scored.groupBy(*by, "topic")
            .agg(F.sum("polarity").cast("long").alias("sentiment_sum"), F.count(F.lit(1)).alias(n_name)))


def topic_sentiment(scored: DataFrame, by: Sequence[str] = (), n_name: str = "line_count") -> DataFrame:
    """topic_totals plus their mean: the mean of all rows, never a mean of partial means."""
    return with_mean(topic_totals(scored, by, n_name), n=n_name)


def hourly_topic_sentiment(scored: DataFrame, ts: str = "received_at") -> DataFrame:
    hourly = scored.withColumn("hour_start", bucket_start(col_of(ts), HOUR))
    return topic_sentiment(hourly, by=("hour_start",))


def token_hits(rows: DataFrame, lexicon: DataFrame, keep: Sequence[str], tokens: str = "_tokens") -> DataFrame:
    """``keep`` columns of every row with its weighted hits, for a word table of any size.

    Tokens are left-joined with the word table, so rows without a match stay and get 0;
    null tokens give null hits. Adaptive execution broadcasts a word table that turns
    out small and otherwise splits the partitions of very frequent words. Rows are
    told apart by a number of their own, so equal keys are not added up.
    """
    numbered = rows.select(F.monotonically_increasing_id().alias("_row"), *keep, F.col(tokens).alias("_words"))
    words = numbered.select("_row", *keep, F.col("_words").isNotNull().alias("_has_text"), F.explode_outer("_words").alias("word"))
    hits = (words.join(lexicon.select("word", "pos_weight", "neg_weight"), "word", "left")
            .groupBy("_row", *keep, "_has_text").agg(F.sum("pos_weight").alias("_pos"), F.sum("neg_weight").alias("_neg")))
    count = lambda c: F.when(F.col("_has_text"), F.coalesce(c, F.lit(0))).cast("long")
    return hits.select(*keep, count("_pos").alias("pos_hits"), count("_neg").alias("neg_hits"))


def lexicon_hits_by_join(df: DataFrame, lexicon: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",),
                         case_sensitive: bool = True) -> DataFrame:
    """``keep`` columns, pos_hits and neg_hits of every row, by joining its tokens with the word table (batch only)."""
    tokens = scoring_tokens(text)
    if not case_sensitive:
        tokens, lexicon = F.transform(tokens, F.lower), fold_lexicon_case(lexicon)
    return token_hits(df.select(*keep, tokens.alias("_tokens")), lexicon, keep)


def lexicon_candidates(df: DataFrame, lexicon: DataFrame, text: str = "line") -> DataFrame:
    """Words outside the lexicon that occur in a positive or negative line, with the number of lines of each polarity."""
    scored = token_hits(df.select(scoring_tokens(text).alias("_tokens")), lexicon, keep=("_tokens",))
    words = scored.select(polarity("pos_hits", "neg_hits").alias("polarity"), F.explode(F.array_distinct("_tokens")).alias("word"))
    lines = lambda p: F.count_if(F.col("polarity") == p)
    return (words.where("word <> ''").groupBy("word")
            .agg(lines(1).alias("positive_lines"), lines(-1).alias("negative_lines"), lines(0).alias("neutral_lines"))
            .where("positive_lines + negative_lines > 0").join(lexicon.select("word"), "word", "left_anti"))


def score_lines_by_join(lines: DataFrame, tags: DataFrame, lexicon: DataFrame, text: str = "line") -> DataFrame:
    """topic and polarity of every row that has a topic, for a taxonomy (tag, topic) and a word table of any size.

    Two aggregations follow each other, so on a stream this runs inside a batch.
    """
    rows = lines.select(F.monotonically_increasing_id().alias("_row"), scoring_tokens(text).alias("_tokens"))
    words = rows.select("_row", F.posexplode("_tokens").alias("_at", "word"))
    marked = (words.join(tags.select(F.col("tag").alias("_tag"), "topic"), F.lower("word") == F.col("_tag"), "left")
              .join(lexicon.select("word", "pos_weight", "neg_weight"), "word", "left"))
    weight = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (marked.groupBy("_row").agg(F.min_by("topic", F.when(F.col("topic").isNotNull(), F.col("_at"))).alias("topic"),
                                       weight("pos_weight").alias("_pos"), weight("neg_weight").alias("_neg"))
            .where("topic is not null").select("topic", polarity("_pos", "_neg").alias("polarity")))
