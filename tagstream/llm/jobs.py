"""The text-collection jobs: each applies one operator to a whole table.

A job takes ``(spark, data_dir)``, ``data_dir`` being a folder with the tables
``documents`` and ``pages``, and returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstream.llm.filter_audit import audit_filters
from tagstream.llm.hash_ring import assign_shards
from tagstream.llm.person_crf import find_personal_data
from tagstream.llm.quality_bands import assess_quality
from tagstream.llm.repeated_passages import remove_repeats
from tagstream.llm.secret_novelty import scan_secrets
from tagstream.llm.shingle_join import link_near_copies
from tagstream.llm.source_mix import mix_sources
from tagstream.llm.tables import read_table, word_count
from tagstream.llm.text_density import extract_main_text
from tagstream.llm.token_packing import pack_documents
from tagstream.llm.warc import read_archives, read_manifest, write_archives
from tagstream.session import new_work_dir


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, each repeated payload once, and list the archives' records."""
    folder = new_work_dir(spark, "page_archive")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, read_manifest(spark, folder))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def mix_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), word_count("text"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and the places of all of them."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", scan_secrets(F.col("text")).alias("found")).select("doc_id", "found.*")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all of it."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", find_personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes: shard and slot of every document."""
    data = F.encode(F.col("text"), "UTF-8")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(data), F.lit(0)).cast("long").alias("text_crc32"))
    placed = assign_shards(docs, F.col("doc_id"), F.col("size"))
    return placed.select("row.doc_id", "row.size", "row.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document: documents linked by a similarity of 0.8 or more on 5-word shingles."""
    return link_near_copies(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", assess_quality(F.col("text")).alias("verdict")).select("doc_id", "verdict.*")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, in all orders of the filters."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is left without the passages of 200 bytes that occur more than once."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
