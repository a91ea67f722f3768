"""From raw documents to training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.person_crf import mask_personal_data
from tagstream.llm.quality_bands import assess_quality
from tagstream.llm.shingle_join import link_near_copies
from tagstream.llm.source_mix import mix_sources
from tagstream.llm.tables import read_table, word_count
from tagstream.llm.token_packing import pack_documents
from tagstream.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return docs.where(assess_quality(F.col("text"))["kept"])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = link_near_copies(docs)
    extra = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", mask_personal_data(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares of all words."""
    mixed = mix_sources(docs, word_count("text")).where("copies > 0")
    return (mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(*[F.col("doc").getField(name).alias(name) for name in docs.columns]))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every piece of every document in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_by_weight),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; the result lists the pieces of the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
