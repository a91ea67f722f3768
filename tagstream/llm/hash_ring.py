"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Each shard owns many points of a ring. A key is hashed to a cell of the ring and belongs
to the next point clockwise, unless that shard is full: then it goes on to the next
shard with room. No shard takes more than ``1 + headroom`` times the mean load, so
balance is guaranteed, and when the number of shards changes only keys near new
points or full shards move.

The ring has a fixed number of cells, far more than shards. Loads are summed by cell
across the cluster, and only these sums, bounded in number, are placed on the ring in one
process. Rows with equal keys share a cell and a shard. Null keys are one key.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def ring_points(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    place = lambda s, v: int.from_bytes(hashlib.sha1(f"{s}/{v}".encode()).digest()[:8], "big") % CELLS
    return sorted((place(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def place_cells(loads: dict[int, int], shards: int, virtual_nodes: int, headroom: float) -> dict[int, int]:
    """Shard of every cell. Heavy cells are placed first, so that light ones fill the gaps."""
    points = ring_points(shards, virtual_nodes)
    cells = [cell for cell, _ in points]
    limit = sum(loads.values()) / shards * (1 + headroom)
    filled, shard_of = [0] * shards, {}
    for cell, load in sorted(loads.items(), key=lambda item: (-item[1], item[0])):
        at = bisect_left(cells, cell)
        clockwise = dict.fromkeys(points[(at + i) % len(points)][1] for i in range(len(points)))
        # A cell heavier than the room of any shard goes to the emptiest.
        shard = next((s for s in clockwise if filled[s] + load <= limit), min(clockwise, key=lambda s: filled[s]))
        filled[shard] += load
        shard_of[cell] = shard
    return shard_of


def assign_shards(rows: DataFrame, key: Column, size: Column, shards: int = 8, virtual_nodes: int = 128,
                  headroom: float = 0.001) -> DataFrame:
    """Every row as struct ``row`` with its ``shard`` and ``slot``, its gapless number from 0 inside the shard."""
    placed = rows.select(F.struct("*").alias("row"), F.xxhash64(key).alias("_hash"), size.alias("_size"))
    placed = placed.withColumn("_cell", F.shiftrightunsigned("_hash", 48).cast("int"))
    sums = placed.groupBy("_cell").agg(F.sum("_size").alias("load"), F.count(F.lit(1)).alias("n")).collect()  # at most CELLS rows
    shard_of = place_cells({r._cell: r.load for r in sums}, shards, virtual_nodes, headroom)
    used, cells = [0] * shards, []
    for r in sorted(sums, key=lambda r: r._cell):
        shard = shard_of[r._cell]
        cells.append((r._cell, shard, used[shard]))
        used[shard] += r.n
    spark = rows.sparkSession
    ring = F.broadcast(spark.createDataFrame(cells, "_cell int, shard int, first long"))  # at most CELLS rows
    in_cell = Window.partitionBy("_cell").orderBy("_hash", "_size")
    return (placed.join(ring, "_cell")
            .select("row", "shard", (F.col("first") + F.row_number().over(in_cell) - 1).alias("slot")))
