"""Declared schemas of the input tables and readers that never infer a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "post_feed": "delivery_id BIGINT, received_at TIMESTAMP, author_id BIGINT, raw STRING",
    "relay_lines": "line_id BIGINT, received_at TIMESTAMP, relay STRING, line STRING",
    "prose_docs": "doc_id BIGINT, submitted_at TIMESTAMP, title STRING, lang STRING, body STRING",
    "timeline_csv": "row_id BIGINT, file_name STRING, line_no INT, line STRING",
    "lexicon_entries": "entry_id BIGINT, lexicon STRING, line_no INT, word STRING",
    "large_lexicon": "entry_id BIGINT, lexicon STRING, line_no INT, word STRING",
    "topic_tags": "tag_id BIGINT, topic STRING, topic_rank INT, tag STRING",
    "watch_terms": "term_id BIGINT, list_name STRING, term STRING",
    "stop_words": "word_id BIGINT, word STRING",
}


# Streams take files of any age: by default Spark passes over a file that is a week older than the newest one read.
ANY_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder (or one file) of table ``name`` as a stream of new files, with its declared schema.

    A plain file path is turned into a one-entry glob so the file source accepts it.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(path))


def _as_glob(path: str) -> str:
    if any(ch in path for ch in "*?[{"):
        return path
    head, _, tail = path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"
