"""Hard negatives by segment summary filtering: rows of another label that score nearly as high as a positive.

Every vector is stored with summaries: it is cut into segments, and each segment keeps its mean
and deviation. For two vectors the product of the means plus or minus the product of the
deviations, summed over segments, bounds their inner product. Bounds are taken over few
segments first and over more where a pair is still open; only pairs whose bounds allow
a place in an anchor's lists are scored exactly.

Anchors are dealt to blocks and rows to stripes. A task holds one block of anchors with their
short lists and reads its stripe row by row, so neither side is ever in memory as a whole and
a label held by a third of all rows is spread like any other. A first pass finds the positives of every
anchor, a second the negatives that their scores allow.

Components are scaled and rounded down to integers, so that scores are exact and ties real; among equal
scores the smaller id comes first. Rows with a null label, a null vector, or a null or non-finite
component take no part, and neither do vectors too long for exact scores (a squared length of
2**50 or more after scaling). Shorter vectors count as filled up with zeros. Repeated rows are
candidates of their own, but rows with an anchor's id never are its candidates; of anchors with equal ids
the one with the largest label and vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.session import materialize

# Numbers of segments whose summaries are stored, coarse first.
LEVELS = (4, 16)
ANCHORS_PER_BLOCK = 4096
ROWS_PER_STRIPE = 1 << 20
TILE = 1024
TOO_LONG = float(1 << 50)

STORED = "id long, label long, is_anchor boolean, vector binary, summary binary"


# ---------------------------------------------------------------- stored vectors

def summaries(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means, then deviations, of every segment, scaled so that products of summaries are parts of inner products."""
    parts = vectors.reshape(len(vectors), segments, -1)
    scale = np.sqrt(parts.shape[2])
    return np.concatenate([parts.mean(2) * scale, parts.std(2) * scale], 1)


def store_vectors(vectors: DataFrame, is_anchor: Column, vec_id: str, label: str, vector: str, scale: int) -> DataFrame:
    """id, label, is_anchor, the scaled integer vector and its summaries of all levels, for every row that takes part."""
    usable = F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(
        vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(True)))
    rows = vectors.where(usable).select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                                        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector).cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-max(longest, 1) // LEVELS[-1]) * LEVELS[-1]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["vector"].map(len).to_numpy()
            whole = np.zeros((len(batch), width))
            if len(batch):
                whole[np.arange(width) < lengths[:, None]] = np.floor(scale * np.concatenate(batch["vector"].to_list()))
            short = np.einsum("ij,ij->i", whole, whole) < TOO_LONG
            whole, batch = whole[short], batch[short]
            stored = np.concatenate([summaries(whole, n) for n in LEVELS], 1)
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "is_anchor": batch["is_anchor"], "vector": [v.tobytes() for v in whole],
                                "summary": [s.tobytes() for s in stored]})

    return rows.mapInPandas(pack, STORED)


# ---------------------------------------------------------------- short lists

class ShortLists:
    """The best rows of every list of a block of anchors.

    A list belongs to an anchor and takes rows of its label, or of others, with scores from ``low`` to ``high``.
    """

    def __init__(self, anchors: pd.DataFrame, same_label: bool, length: int):
        self.ids, self.labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors, self.summary = unpack(anchors["vector"]), unpack(anchors["summary"])
        self.same_label, self.length = same_label, length
        lists = anchors["lists"].map(len).to_numpy()
        self.anchor = np.repeat(np.arange(len(anchors)), lists)  # of every list
        ranges = np.array([(r["low"], r["high"]) for own in anchors["lists"] for r in own], np.float64).reshape(-1, 2)
        self.low, self.high = ranges[:, 0].copy(), ranges[:, 1]
        self.of, self.score, self.row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def offer(self, rows: pd.DataFrame) -> None:
        """Add the rows that belong into a list, and drop those that they push out."""
        labels, ids = rows["label"].to_numpy(), rows["id"].to_numpy()
        vectors, summary = unpack(rows["vector"]), unpack(rows["summary"])
        # What an anchor can still use: scores from the lowest entry of its lists to the highest limit.
        floor, ceiling = np.full(len(self.ids), np.inf), np.full(len(self.ids), -np.inf)
        np.minimum.at(floor, self.anchor, self.low)
        np.maximum.at(ceiling, self.anchor, self.high)
        open_ = ((self.labels[:, None] == labels) == self.same_label) & (self.ids[:, None] != ids)
        open_, kept = narrow(open_, self.summary, summary, floor, ceiling)
        scores = self.vectors @ vectors[kept].T
        open_ &= (scores >= floor[:, None]) & (scores <= ceiling[:, None])
        a, r = np.nonzero(open_)
        first, last = np.searchsorted(self.anchor, a), np.searchsorted(self.anchor, a, side="right")
        of, score, row = [self.of], [self.score], [self.row]
        for n in range(int((last - first).max(initial=0))):  # the n-th list of each anchor
            own = first + n
            fits = own < last
            own, at, by = own[fits], a[fits], r[fits]
            found = scores[at, by]
            good = (found >= self.low[own]) & (found <= self.high[own])
            of.append(own[good])
            score.append(found[good])
            row.append(ids[kept][by[good]])
        self.keep(np.concatenate(of), np.concatenate(score), np.concatenate(row))

    def keep(self, of: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        order = np.lexsort((row, -score, of))
        of, score, row = of[order], score[order], row[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        best = place < self.length
        full = place == self.length - 1
        self.low[of[full]] = score[full]
        self.of, self.score, self.row = of[best], score[best], row[best]

    def entries(self) -> pd.DataFrame:
        anchor = self.anchor[self.of]
        return pd.DataFrame({"anchor_id": self.ids[anchor], "list": self.of - np.searchsorted(self.anchor, anchor),
                             "row_id": self.row, "score": self.score.astype(np.int64)})


def unpack(stored: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(stored), np.float64).reshape(len(stored), -1)


def narrow(open_: np.ndarray, anchors: np.ndarray, rows: np.ndarray, floor: np.ndarray, ceiling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Close the pairs whose score cannot lie between the anchor's ``floor`` and ``ceiling``; also the rows that stay open.

    Rows that no anchor can use are left out of finer levels.
    """
    kept, at = np.flatnonzero(open_.any(0)), 0
    open_ = open_[:, kept]
    for n in LEVELS:
        means, spreads = slice(at, at + n), slice(at + n, at + 2 * n)
        middle = anchors[:, means] @ rows[kept, means].T
        around = anchors[:, spreads] @ rows[kept, spreads].T
        around += 1e-9 * (np.abs(middle) + around) + 1e-6  # rounding must not close a pair
        open_ &= (middle + around >= floor[:, None]) & (middle - around <= ceiling[:, None])
        useful = open_.any(0)
        kept, open_, at = kept[useful], open_[:, useful], at + 2 * n
    return open_, kept


# ---------------------------------------------------------------- the passes

ENTRIES = "anchor_id long, list int, row_id long, score long"


def best_rows(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, same_label: bool, length: int) -> DataFrame:
    """The first ``length`` rows of every list in the column ``lists`` of ``anchors``, with their ``rank``."""
    blocks = max(1, -(-n_anchors // ANCHORS_PER_BLOCK))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    stripes = max(1, -(-n_rows // ROWS_PER_STRIPE), min(-(-2 * cores // blocks), -(-n_rows // TILE)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    asked = anchors.select(deal(blocks).alias("block"), every(stripes).alias("stripe"), F.lit(0).alias("side"), "*")
    given = rows.select(every(blocks).alias("block"), deal(stripes).alias("stripe"), F.lit(1).alias("side"), "*",
                        F.lit(None).cast("array<struct<low:double,high:double>>").alias("lists"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, waiting, lists = None, [], None
        for batch in batches:
            keys = batch[["block", "stripe", "side"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for part in (batch.iloc[i:j] for i, j in zip([0, *cuts], [*cuts, len(batch)]) if j > i):
                here = tuple(part[["block", "stripe"]].iloc[0])
                if here != cell:
                    if lists:
                        yield lists.entries()
                    cell, waiting, lists = here, [], None
                if part["side"].iloc[0] == 0:
                    waiting.append(part)
                elif waiting:  # the block's anchors are complete: rows come after them
                    lists = lists or ShortLists(pd.concat(waiting), same_label, length)
                    for i in range(0, len(part), TILE):
                        lists.offer(part.iloc[i:i + TILE])
        if lists:
            yield lists.entries()

    found = (asked.unionByName(given).repartition(blocks * stripes, "block", "stripe")
             .sortWithinPartitions("block", "stripe", "side").mapInPandas(score, ENTRIES))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "list").orderBy(F.desc("score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= length)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
                        scale: int = 256, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    An anchor's positives are its best ``positives`` rows of the same label. Each gets the best
    ``negatives`` rows of other labels whose score is from ``lowest`` to ``highest`` percent of its own.
    """
    stored = materialize(store_vectors(vectors, is_anchor, vec_id, label, vector, scale), "stored_vectors")
    rows = stored.drop("is_anchor")
    anchors = stored.where("is_anchor").groupBy("id").agg(F.max(F.struct("label", "vector", "summary")).alias("best")).select("id", "best.*")
    anchors = materialize(anchors, "anchors")
    n_anchors, n_rows = anchors.count(), rows.count()
    anything = F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = materialize(best_rows(anchors.withColumn("lists", F.array(anything)), rows, n_anchors, n_rows, True, positives), "positives")

    floor = lambda part: F.expr(f"(({part}) - pmod({part}, 100)) div 100")
    limit = F.struct((-floor(f"score * -{lowest}")).cast("double").alias("low"), floor(f"score * {highest}").cast("double").alias("high"))
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", limit.alias("limit")))), lambda e: e["limit"]).alias("lists"))
    hard = best_rows(anchors.join(limits, "id"), rows, n_anchors, n_rows, False, negatives)
    return (hard.select("anchor_id", (F.col("list") + 1).alias("place"), F.col("rank").cast("int"), F.col("row_id").alias("negative_id"),
                        F.col("score").alias("negative_score"))
            .join(near.select("anchor_id", F.col("rank").alias("place"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
