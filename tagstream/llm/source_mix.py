"""Mixing sources to target weights by Pareto order sampling.

Every source gets a share of the mix by weight, at most ``max_repeats`` times its own
size; what a small source cannot take is shared among the others by weight. A
source whose target is r times its size takes floor(r) whole copies of each
document for certain. The rest, a fraction p of the source, is a Pareto order sample:
documents are ranked by random odds u/(1-u) over inclusion odds p/(1-p), u being
a hash of the document, and the first ones are taken until the next does not fit.
A few documents of fitting sizes close the gap that is left.

The cut is found without sorting a source: sizes are summed in fine steps of
the rank, and only the step in which the target falls is ordered row by row. A
source with a third of all rows is thus spread over all tasks.

Null sources form one source, last in order. Null texts have size 0. Rows with
equal id and text share their rank and are told apart only by their count.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import materialize

STEPS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Target of every source, from one row per source with columns ``source`` and ``source_size``.

    Sources in code-point order take the ``weights`` in turn. A source is capped when
    its cap per weight is below the common level; sources are visited in the order
    of cap per weight, and the level is what remains per remaining weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    caps = (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("reach", F.col("cap") / F.col("weight")))
    everything = Window.partitionBy()
    onward = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = Window.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = (caps.withColumn("level", left / F.sum("weight").over(onward))
              .withColumn("place", F.row_number().over(Window.orderBy("reach", F.col("source").asc_nulls_last()))))
    # The first source that its level does not exceed sets the level of all that follow.
    final = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("place", "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * final, F.col("cap"))).alias("target"))


def rank_in_source(u, share):
    """Pareto rank, random odds over inclusion odds, squeezed from [0, inf) into [0, 1)."""
    p = F.least(F.lit(1 - 1e-9), F.greatest(F.lit(1e-9), share))
    odds = (u / (1 - u)) / (p / (1 - p))
    return odds / (1 + odds)


def last_ranks(ranked: DataFrame) -> DataFrame:
    """Per source the last rank up to which its documents fit into ``rest``, and the ``gap`` that they leave.

    ``ranked`` has a row per document with ``_source``, ``rank``, ``size`` and its source's ``rest``.
    """
    rows = ranked.select("_source", "rank", "size", F.col("rest").alias("room"), F.floor(F.col("rank") * STEPS).alias("step"))
    # Sizes summed by steps of the rank show the step in which the room runs out.
    earlier = Window.partitionBy("_source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (rows.groupBy("_source", "step").agg(F.sum("size").alias("step_size"), F.max("room").alias("room"))
             .withColumn("taken", F.coalesce(F.sum("step_size").over(earlier), F.lit(0))))
    ends = (steps.where(F.col("taken") <= F.col("room")).groupBy(F.col("_source").alias("_end"))
            .agg(F.max("step").alias("last_step"), F.max("taken").alias("taken")))
    # Only that step is gone through row by row.
    inside = Window.partitionBy("_source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    walked = (rows.join(ends, F.col("_source").eqNullSafe(F.col("_end")) & (F.col("step") == F.col("last_step")))
              .withColumn("filled", F.col("taken") + F.sum("size").over(inside)))
    fits = F.col("filled") <= F.col("room")
    return (walked.groupBy("_end").agg(F.max("room").alias("room"), F.max("last_step").alias("last_step"), F.max("taken").alias("taken"),
                                       F.max(F.when(fits, F.col("rank"))).alias("rank"), F.max(F.when(fits, F.col("filled"))).alias("filled"))
            .select(F.col("_end").alias("_of"), (F.col("room") - F.coalesce("filled", "taken")).alias("gap"),
                    # where nothing of the step fits, the sample ends just before it
                    F.coalesce("rank", F.col("last_step") / STEPS - 1e-12).alias("last_rank")))


def closing_rows(rest: DataFrame) -> DataFrame:
    """Per source the documents that fill its gap best, as an array ``closing`` of their random numbers.

    ``rest`` holds the documents beyond the last rank. Of each doubling of the size the
    first few by rank are candidates, so a source has under a hundred; the largest that fits is taken until none does.
    """
    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        gap, chosen = rows["gap"].iloc[0], []
        for size, u in rows.sort_values(["size", "u"], ascending=False)[["size", "u"]].itertuples(index=False):
            if size <= gap:
                gap -= size
                chosen.append(u)
        return pd.DataFrame({"_closed": [rows["_source"].iloc[0]], "closing": [chosen]})

    doubling = F.floor(F.log2("size"))
    first = F.row_number().over(Window.partitionBy("_source", doubling).orderBy("rank", "u"))
    return (rest.where((F.col("size") > 0) & (F.col("size") <= F.col("gap"))).withColumn("place", first).where(F.col("place") <= 4)
            .groupBy("_source").applyInPandas(fill, "_closed string, closing array<double>"))


def sampling_plan(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its target, the certain copies ``whole``, and the ``last_rank`` and ``closing`` documents of its sample.

    ``sizes`` has a row per document with source, size and the random number ``u``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = (source_targets(totals, weights, max_repeats).withColumnRenamed("source", "_source")
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
               .withColumn("share", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0)))
    targets = materialize(targets, "mix_targets")
    ranked = (sizes.join(targets.select("_source", "share", "rest"), F.col("source").eqNullSafe(F.col("_source"))).drop("source")
              .withColumn("rank", rank_in_source(F.col("u"), F.col("share"))))
    last = materialize(last_ranks(ranked), "mix_last_ranks")
    beyond = ranked.join(last, F.col("_source").eqNullSafe(F.col("_of"))).where(F.col("rank") > F.col("last_rank"))
    return (targets.join(last, F.col("_source").eqNullSafe(F.col("_of")), "left")
            .join(closing_rows(beyond), F.col("_source").eqNullSafe(F.col("_closed")), "left")
            .select("_source", "source_size", "target", "whole", "share", F.coalesce("last_rank", F.lit(-1.0)).alias("last_rank"),
                    F.coalesce("closing", F.array().cast("array<double>")).alias("closing")))


def mix_sources(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with size, source_size, target and ``copies``: how often the mix holds it.

    ``size`` is the expression that sources are measured by. Equal input and seed give equal mixes.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), 11) + 0.5) / F.lit(float(1 << 53))
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"), size.cast("long").alias("size"), u.alias("u"))
    plan = sampling_plan(materialize(rows.drop("doc"), "mix_sizes"), weights, max_repeats)
    sampled = (rank_in_source(F.col("u"), F.col("share")) <= F.col("last_rank")) | F.array_contains("closing", F.col("u"))
    return (rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc", "size", "source_size", "target", (F.col("whole") + sampled.cast("long")).alias("copies")))
