"""Topics of lines without a taxonomy hashtag, suggested by their words (multinomial naive Bayes).

Lines with a topic teach: they are counted by topic and word, in one pass. The other
lines' words are joined with the weights of each word, which works for a vocabulary
of any size; only the totals of each topic reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.operators.sentiment import scoring_tokens, topic_columns
from tagstream.session import materialize
from tagstream.sources.config import Taxonomy

# Scores closer than this are equal; the topic that comes first in the taxonomy wins.
TIE = 1e-9


def topic_and_words(lines: DataFrame, taxonomy: Taxonomy, line_id: str = "line_id", text: str = "line") -> DataFrame:
    """line_id, topic (or null) and the lower-case words of every line, without taxonomy tags."""
    tokens = lines.select(line_id, scoring_tokens(text).alias("_tokens"))
    _, topic = topic_columns(F.col("_tokens"), taxonomy)
    tags = sorted(taxonomy.tag_topic)
    words = F.filter(F.transform("_tokens", F.lower), lambda w: (w != "") & ~(w.isin(*tags) if tags else F.lit(False)))
    return tokens.select(line_id, topic.alias("topic"), words.alias("words"))


def suggest_topics(lines: DataFrame, taxonomy: Taxonomy, line_id: str = "line_id", text: str = "line") -> DataFrame:
    """Topic and log score of every line without a taxonomy tag; both null if no line has one.

    Words that no tagged line holds are ignored; a line without known words gets the most frequent topic.
    """
    rows = topic_and_words(lines, taxonomy, line_id, text)
    # A null word in front of each line's words counts the lines themselves.
    taught = rows.where("topic is not null").select("topic", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
    counts = materialize(taught.groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n")), "topic_words")
    totals = {r.topic: r for r in counts.groupBy("topic").agg(F.sum(F.when(F.col("word").isNull(), F.col("n"))).alias("lines"),
                                                              F.sum(F.when(F.col("word").isNotNull(), F.col("n"))).alias("words")).collect()}
    topics = [t for t in taxonomy.topics if t in totals]
    others = rows.where("topic is null")
    if not topics:
        return others.select(line_id, "topic", F.lit(None).cast("double").alias("score"))
    vocabulary = counts.select(F.count_distinct("word")).first()[0]
    all_lines = sum(r.lines for r in totals.values())

    seen = lambda t: F.coalesce(F.sum(F.when(F.col("topic") == t, F.col("n"))), F.lit(0))
    weights = counts.where("word is not null").groupBy("word").agg(
        *[F.log((seen(t) + 1) / F.lit(float((totals[t].words or 0) + vocabulary))).alias(f"w{i}") for i, t in enumerate(topics)])
    # Lines are numbered before their words are told apart, so that equal ids are not added up.
    numbered = others.select(F.monotonically_increasing_id().alias("_row"), line_id, "words")
    words = numbered.select("_row", line_id, F.explode_outer("words").alias("word"))
    score = lambda i, t: F.coalesce(F.sum(f"w{i}"), F.lit(0.0)) + F.lit(math.log(totals[t].lines / all_lines))
    scored = words.join(weights, "word", "left").groupBy("_row", line_id).agg(
        F.array(*[F.struct(F.lit(t).alias("topic"), score(i, t).alias("score")) for i, t in enumerate(topics)]).alias("scores"))
    best = F.array_max(F.transform("scores", lambda s: s["score"]))
    winner = F.get(F.filter("scores", lambda s: s["score"] > F.col("best") - TIE), 0)
    return scored.withColumn("best", best).select(line_id, winner.alias("won")).select(line_id, "won.topic", "won.score")
