"""Row-level helpers that shape the physical plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, keep: Sequence[str], exprs: dict[str, Column],
                 cond: Callable[[Column], Column]) -> DataFrame:
    """Project ``keep`` plus ``exprs`` and keep the rows where ``cond(row)`` holds, in one pass.

    A plain ``where`` on computed columns is pushed below the projection by the
    optimizer, which inlines the expressions and evaluates them twice (once to
    filter, once to project). Filtering inside a generator cannot be pushed
    down, so parsing or cleaning happens once per row.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.filter(F.array(packed), cond)))
