"""Running totals and the midnight roll-over do not depend on how the work is cut into chunks."""

import pytest
from pyspark.sql import functions as F

from tagstream.functions.timebucket import HOUR, bucket_end
from tagstream.operators import timeline as tl
from tagstream.plans import inputs, reference_sql as R
from tagstream.plans.sentiment import _scored
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck


@pytest.mark.parametrize("chunk_ticks", [1, 3, 7, 4096])
def test_topic_timeline_any_chunking(spark, sf01, chunk_ticks):
    scored = _scored(spark, sf01)
    df = tl.topic_timeline(scored, inputs.topic_list(spark, sf01), HOUR, bucket_end(F.col("received_at"), HOUR),
                           chunk_ticks=chunk_ticks)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(sf01), R.TOPIC_TIMELINE_HOURLY_SQL, cols))


@pytest.mark.parametrize("chunk_lines", [1, 2, 5, 100_000])
def test_elapsed_seconds_any_chunking(spark, sf01, chunk_lines):
    df = tl.elapsed_seconds(inputs.timeline_lines(spark, sf01), chunk_lines=chunk_lines)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(sf01), R.ELAPSED_SECONDS_SQL, cols))


def test_hashtag_timeline_small_chunks(spark, sf01):
    from tagstream.operators import trends as tr
    m = tr.mention_keys(inputs.relay(spark, sf01), inputs.watchlist(spark, sf01), keep=("received_at",))
    ev = m.select(bucket_end(F.col("received_at"), HOUR).alias("tick"), "hashtag")
    df = tl.cumulative_timeline(ev, "hashtag", "tick", {"hashtag_count": F.count(F.lit(1))}, HOUR, chunk_ticks=4)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck(sf01), R.HASHTAG_TIMELINE_HOURLY_SQL, cols))
