"""The join form of lexicon hits equals the inlined form."""

import pytest

from tagstream.operators import sentiment as se
from tagstream.plans import inputs
from tests import fixtures as fx
from tests.compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("case_sensitive", [True, False])
def test_join_equals_inline_on_relay_lines(spark, sf01, case_sensitive):
    lines = inputs.relay(spark, sf01)
    inline = se.lexicon_hits(lines, inputs.lexicon(spark, sf01, case_sensitive))
    joined = se.lexicon_hits_by_join(lines, inputs.lexicon_table(spark, sf01), case_sensitive=case_sensitive)
    cols = ["line_id", "pos_hits", "neg_hits"]
    assert_same_rows(spark_rows(joined, cols), spark_rows(inline, cols))


def test_join_handles_null_and_unmatched_lines(spark):
    df = spark.createDataFrame([(1, None), (2, "nothing"), (3, "help help bad")], "line_id BIGINT, line STRING")
    from tagstream.sources import config
    lex = config.read_lexicon(fx.lexicon_entries(spark))
    got = {r.line_id: (r.pos_hits, r.neg_hits) for r in se.lexicon_hits_by_join(df, lex).collect()}
    assert got == {1: (None, None), 2: (0, 0), 3: (4, 1)}


def test_join_keeps_rows_with_equal_keys_apart(spark):
    df = spark.createDataFrame([(1, "good"), (1, "good"), (1, "bad")], "line_id BIGINT, line STRING")
    from tagstream.sources import config
    lex = config.read_lexicon(fx.lexicon_entries(spark))
    assert sorted(spark_rows(se.lexicon_hits_by_join(df, lex))) == [(1, 0, 1), (1, 1, 0), (1, 1, 0)]
