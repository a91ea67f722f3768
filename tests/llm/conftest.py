import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts, or from (text, source) pairs; ids count from 0."""
    def build(texts, extra=""):
        rows = [(i, *(t if isinstance(t, tuple) else (t, "a"))) for i, t in enumerate(texts)]
        frame = spark.createDataFrame([(i, t, None, s, None) for i, t, s in rows], DOCS)
        # Columns named like those that operators make inside must not disturb them.
        return frame.selectExpr("*", "1 as size", "2 as rank", "3 as node", "4 as key", "'x' as word", "5 as length", "6 as shard")
    return build
