"""Small made-up configuration used by the unit tests (not the production lists)."""

from pyspark.sql import SparkSession

from tagstream.sources import config

# Made up for the tests: a weighted lexicon where 'help' is listed twice.
POSITIVE = ["good", "great", "love", "happy", "help", "help", "well-made"]
NEGATIVE = ["bad", "awful", "hate", "poor", "sad", "cant"]

# An ordered taxonomy of the tests' own; a line with tags of two topics shows which position decides.
TAXONOMY = [
    ("Board Games", 1, ["#chess", "#dice", "#domino"]),
    ("Sea Travel", 2, ["#ferry", "#yacht"]),
    ("Baking", 3, ["#rye", "#dough"]),
    ("Night Sky", 4, ["#comet", "#moon", "#planet"]),
]


def lexicon_entries(spark: SparkSession, positive=POSITIVE, negative=NEGATIVE):
    rows = [(i, "positive", i, w) for i, w in enumerate(positive, 1)]
    rows += [(100 + i, "negative", i, w) for i, w in enumerate(negative, 1)]
    return spark.createDataFrame(rows, "entry_id BIGINT, lexicon STRING, line_no INT, word STRING")


def lexicon(spark, case_sensitive=True, positive=POSITIVE, negative=NEGATIVE):
    return config.load_lexicon(config.read_lexicon(lexicon_entries(spark, positive, negative)), case_sensitive)


def topic_tags(spark):
    rows, i = [], 0
    for topic, rank, tags in TAXONOMY:
        for t in tags:
            i += 1
            rows.append((i, topic, rank, t))
    return spark.createDataFrame(rows, "tag_id BIGINT, topic STRING, topic_rank INT, tag STRING")


def taxonomy(spark):
    return config.load_taxonomy(topic_tags(spark))


def lines(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "line_id BIGINT, line STRING")
