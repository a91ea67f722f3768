"""Similarity join of documents on their sets of 5-word shingles, exact at a Jaccard threshold.

How pairs are found:

* Documents with equal sets are one node. Each node has a count vector: its shingles are
  hashed into groups, and the number in each group is a coordinate. The summed
  coordinate minima of two vectors are an upper bound of the overlap of their sets.
* Two similar sets share a shingle among the first fifth of each, under any common order
  of shingles. Frequent shingles come last in that order, so few nodes meet at one.
* Shingles at which the same nodes meet count as one place.
* Nodes that meet at a place are first compared with a few of them, the leaders, which
  joins most groups of near copies without comparing all their members.
* What remains, nodes of different groups at one shingle, goes through an R-tree of count
  vectors: leaves hold nodes of like size, a leaf's corner bounds the overlap of all its
  members, and only leaves and then pairs that can reach the threshold survive. Longer
  count vectors, whose length follows the size of the set, thin them out further.
* Surviving pairs are verified on their whole texts.

A shingle with very many nodes is divided into blocks, and every pair of blocks is
joined in a place of its own, so no task holds more than two blocks of a shingle.

Null and empty texts have no shingles and are linked with nothing. Texts with
fewer words than a shingle form one shingle of all their words. Rows with equal ids
are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.operators.components import connected_components
from tagstream.session import WorkTables, materialize

WORDS = 5
# The threshold as a fraction, so that comparisons are exact: 4/5 of the union.
NUMERATOR, DENOMINATOR = 4, 5
GROUPS = 256
# Coordinates are bytes; this value stands for itself and all larger counts.
FULL = 255
LEAF = 32
BLOCK = 2048
COUNTED_AT_ONCE = 2500
# Candidate documents, 24 bytes each, are broadcast up to this number and shuffled beyond it.
BROADCAST_ROWS = 1_000_000

# Odd 64-bit constants that mix the words of a shingle by their place.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """64-bit hash of a word, computed at first sight; emptied when it grows large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; A to Z count as lower case."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(codes) - WORDS + 1
    mixed = codes[:n] * PLACES[0]
    for i in range(1, WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * PLACES[i] + codes[i:i + n]
    mixed ^= mixed >> np.uint64(29)
    mixed *= PLACES[0]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets reach the threshold."""
    if not len(a) or not len(b):
        return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return DENOMINATOR * shared >= NUMERATOR * (len(a) + len(b) - shared)


# ---------------------------------------------------------------- sketches

def frequent_shingles(docs: DataFrame, text: str, share: float) -> np.ndarray:
    """Shingles in over ``share`` of all documents, and perhaps some rarer ones.

    Such a shingle has that share in at least one batch of documents, so batches
    report only those. Their number is below the mean set size over ``share``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in (batch["text"].iloc[i:i + COUNTED_AT_ONCE] for batch in batches for i in range(0, len(batch), COUNTED_AT_ONCE)):
            keys, counts = np.unique(np.concatenate([shingle_set(t, hashes) for t in texts]), return_counts=True)
            often = counts >= max(4, share * len(texts))
            yield pd.DataFrame({"key": keys[often].view(np.int64), "n": counts[often]})

    found = docs.select(F.col(text).alias("text")).mapInPandas(count, "key long, n long")
    total = docs.count()
    rows = found.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= share * total / 2).select("key").toPandas()
    return np.sort(rows["key"].to_numpy(np.int64).view(np.uint64))


SKETCH = "n int, set_key binary, counts binary, fine_counts binary, first_keys array<long>"


def count_vector(shingles: np.ndarray, groups: int) -> np.ndarray:
    """Number of shingles in each of ``groups`` groups, a power of two, by the upper bits of the hash."""
    return np.bincount((shingles >> np.uint64(65 - groups.bit_length())).astype(np.int64), minlength=groups)


def fine_groups(size: int) -> int:
    """Groups of the longer count vector that pairs are compared by: about one shingle in each, four in those of large sets."""
    return max(GROUPS, 1 << (size if size < 1024 else size // 4).bit_length())


def as_bytes(counts: np.ndarray) -> bytes:
    return np.minimum(counts, FULL).astype(np.uint8).tobytes()


def overlap_bound(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed coordinate minima of count vectors: two sets share no more shingles than this."""
    least = np.minimum(a, b)
    return np.where((least == FULL).any(-1), np.iinfo(np.int32).max, least.sum(-1, dtype=np.int64))


def shared_at_most(a: np.ndarray, b: np.ndarray) -> int:
    """``overlap_bound`` of two vectors of any lengths; the longer one is folded to the length of the shorter."""
    if len(a) == len(b) or FULL in a or FULL in b:
        return int(overlap_bound(a, b)) if len(a) == len(b) else np.iinfo(np.int32).max
    n = min(len(a), len(b))
    return int(np.minimum(a.reshape(n, -1).sum(1), b.reshape(n, -1).sum(1)).sum())


def sketch(text: Column, frequent) -> Column:
    """Struct column: set size, identity of the set, count vector, and the first keys in rare-first order."""
    def describe(texts: pd.Series) -> pd.DataFrame:
        hashes, rows, common = WordHashes(), [], frequent.value
        for text in texts:
            shingles = shingle_set(text, hashes)
            n = len(shingles)
            late = np.isin(shingles, common, assume_unique=True)
            needed = n - -(-NUMERATOR * n // DENOMINATOR) + 1 if n else 0
            keys = np.concatenate([shingles[~late][:needed], shingles[late][:needed]])[:needed]
            rows.append((n, xxhash.xxh3_128_digest(shingles.tobytes()), as_bytes(count_vector(shingles, GROUPS)),
                         as_bytes(count_vector(shingles, fine_groups(n))), keys.view(np.int64)))
        return pd.DataFrame(rows, columns=["n", "set_key", "counts", "fine_counts", "first_keys"])

    return F.pandas_udf(describe, SKETCH)(text)


# ---------------------------------------------------------------- the tree

def can_reach(bound: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes with at most ``bound`` shared shingles can reach the threshold."""
    return (DENOMINATOR + NUMERATOR) * bound >= NUMERATOR * (size_a + size_b)


def tree_join(sizes: np.ndarray, counts: np.ndarray, groups: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of points in different groups, and on different sides if there are two, that the bound lets through."""
    order = np.argsort(sizes, kind="stable")
    leaves = [order[i:i + LEAF] for i in range(0, len(order), LEAF)]
    corners = np.array([counts[leaf].max(0) for leaf in leaves])
    smallest = np.array([sizes[leaf[0]] for leaf in leaves])
    two_sides = sides.any() and not sides.all()
    found_a, found_b = [], []
    for i, leaf in enumerate(leaves):
        bound = overlap_bound(corners[i], corners[i:])
        for j in i + np.flatnonzero(can_reach(bound, smallest[i], smallest[i:])):
            a, b = leaf[:, None], leaves[j][None, :]
            ok = (groups[a] != groups[b]) & ((a < b) if i == j else True)
            if two_sides:
                ok &= sides[a] != sides[b]
            x, y = np.nonzero(ok)
            x, y = leaf[x], leaves[j][y]
            keep = can_reach(overlap_bound(counts[x], counts[y]), sizes[x], sizes[y])
            found_a.append(x[keep])
            found_b.append(y[keep])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def closest_pairs(place: np.ndarray, group: np.ndarray, size: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Of the ``pairs`` between two groups at one place, the one with the highest bound for its sizes."""
    a, b = pairs.T
    likeness = np.concatenate([overlap_bound(counts[i], counts[j]) / (size[i] + size[j])
                               for i, j in zip(np.array_split(a, len(a) // 50_000 + 1), np.array_split(b, len(a) // 50_000 + 1))])
    low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
    order = np.lexsort((-likeness, high, low, place[a]))
    of = np.stack([place[a], low, high], 1)[order]
    return pairs[order[np.append(True, (of[1:] != of[:-1]).any(1))[:len(order)]]]


def place_pairs(rows: pd.DataFrame, closest: bool) -> pd.DataFrame:
    """Pairs (a, b) of nodes from whole places; ``rows`` are sorted by place.

    With ``closest`` set, two groups at a place give one pair only.
    """
    place, node, size = rows["place"].to_numpy(), rows["node"].to_numpy(), rows["n"].to_numpy(np.int64)
    group, side = rows["root"].to_numpy(), rows["side"].to_numpy(bool)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(len(rows), GROUPS)
    starts = np.flatnonzero(np.diff(place, prepend=place[0] - 1))
    lengths = np.diff(starts, append=len(rows))
    found = []
    # Most places fit one leaf and need no tree: all of them are compared at once, one distance after the other.
    small = np.repeat(lengths <= LEAF, lengths)
    for d in range(1, min(LEAF, len(rows))):
        a = np.flatnonzero((place[:-d] == place[d:]) & small[d:])
        if not len(a):
            break
        a = a[group[a] != group[a + d]]
        a = a[can_reach(overlap_bound(counts[a], counts[a + d]), size[a], size[a + d])]
        found.append(np.stack([a, a + d], 1))
    for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF]):
        here = slice(start, start + length)
        a, b = tree_join(size[here], counts[here], group[here], side[here])
        found.append(np.stack([start + a, start + b], 1))
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    if closest and len(pairs):
        pairs = closest_pairs(place, group, size, counts, pairs)
    pairs = np.unique(np.sort(node[pairs], 1), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def join_places(batches: Iterator[pd.DataFrame], closest: bool) -> Iterator[pd.DataFrame]:
    """Pairs from batches sorted by ``place``; the last place of a batch waits for the next batch."""
    waiting = None
    for batch in batches:
        rows = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        last = int(np.searchsorted(rows["place"].to_numpy(), rows["place"].iloc[-1]))
        if last:
            yield place_pairs(rows.iloc[:last], closest)
        waiting = rows.iloc[last:]
    if waiting is not None:
        yield place_pairs(waiting, closest)


# ---------------------------------------------------------------- the join

def verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """The ``pairs`` (a, b) of nodes whose texts reach the threshold."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = materialize(needed.join(nodes.select("node", "doc_id", "text_key"), "node"), "candidates")
    if wanted.count() <= BROADCAST_ROWS:  # spares the shuffle of texts that no pair needs
        wanted = F.broadcast(wanted)
    texts = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_key"), F.col(text).alias("text"))
    texts = texts.join(wanted, (F.col("_key") == F.col("text_key")) & F.col("_id").eqNullSafe(F.col("doc_id")))
    texts = materialize(texts.select("node", "text"), "candidate_texts")

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        hashes, last, known = WordHashes(), None, None
        out = []
        for a, b in zip(left, right):
            if b != last:  # pairs often come with the same second text in a row
                last, known = b, shingle_set(b, hashes)
            out.append(similar(shingle_set(a, hashes), known))
        return pd.Series(out, dtype=bool)

    both = (pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.where(alike("text_b", "text_a")).select("a", "b").distinct()


def within_bound(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` whose sizes and longer count vectors allow the threshold."""
    @F.pandas_udf("boolean")
    def possible(size_a: pd.Series, size_b: pd.Series, counts_a: pd.Series, counts_b: pd.Series) -> pd.Series:
        bound = [shared_at_most(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)) for a, b in zip(counts_a, counts_b)]
        return pd.Series(can_reach(np.array(bound, np.int64), size_a.to_numpy(np.int64), size_b.to_numpy(np.int64)), dtype=bool)

    side = lambda name: nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"), F.col("fine_counts").alias(f"counts_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(NUMERATOR * F.greatest("n_a", "n_b") <= DENOMINATOR * F.least("n_a", "n_b"))
            .where(possible("n_a", "n_b", "counts_a", "counts_b")).select("a", "b"))


def distinct_places(met: DataFrame) -> DataFrame:
    """``met`` (key, node) without the keys at which just the same nodes meet as at another key.

    Near copies share most of their shingles, so few keys remain. Sets of nodes are told apart by two
    sums of hashes, which are taken where the rows are, before the shuffle.
    """
    wide = lambda seed: F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(20,0)"))
    members = met.groupBy("key").agg(wide(0).alias("x"), wide(1).alias("y"))
    return met.join(members.groupBy("x", "y").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def pairs_between_groups(met: DataFrame, nodes: DataFrame, roots: DataFrame, closest: bool) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that meet at a place and may reach the threshold; pairs may repeat."""
    grouped = met.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    open_keys = (grouped.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("n_nodes"))
                 .where("low < high").select("key", F.ceil(F.col("n_nodes") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    spots = (grouped.join(open_keys, "key").withColumn("own", own)
             .select("key", "node", "root", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("node", "root", (F.col("own") > F.col("other")).alias("side"),
                     F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("place")))
    spots = spots.join(nodes.select("node", "n", "counts"), "node").select("place", "node", "root", "side", "n", "counts")
    return spots.repartition("place").sortWithinPartitions("place").mapInPandas(lambda rows: join_places(rows, closest), "a long, b long")


def link_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", frequent_share: float = 0.0005,
                     leader_rounds: int = 4) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id reachable by links."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, text, frequent_share))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_key"),
                       sketch(F.col(text), frequent).alias("s"))
    work = WorkTables(spark, "near_copies")
    rows = work.write(rows.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", "text_key", "s.*"), "sketches")

    nodes_of = lambda rows: rows.where("n > 0").groupBy("set_key").agg(F.min("row_id").alias("node"))
    sets = nodes_of(rows)
    nodes = rows.join(sets.select(F.col("node").alias("row_id")), "row_id").withColumnRenamed("row_id", "node")
    at_key = Window.partitionBy("key")
    met = (nodes.select("node", F.explode("first_keys").alias("key"))
           .withColumn("n_nodes", F.count(F.lit(1)).over(at_key)).where("n_nodes > 1"))
    met = work.write(distinct_places(work.write(met.select("key", "node"), "shared_shingles")), "meeting_places")
    nodes = work.write(nodes.drop("first_keys").join(met.select("node").distinct(), "node"), "candidate_nodes")
    rows = work.write(rows.select("row_id", "doc_id", "n", "set_key"), "members")
    sets = nodes_of(rows)
    work.empty("sketches", "shared_shingles")  # by far the largest tables; nothing reads them any more

    # Leaders: at each shingle, the node with the smallest hash; another hash in every round.
    links = None
    for n in range(leader_rounds):
        leaders = met.groupBy("key").agg(F.min_by("node", F.xxhash64(F.lit(n), "node")).alias("a"))
        stars = (met.join(leaders, "key").where("a <> node")
                 .select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct())
        links = stars if links is None else links.union(stars)
    links = materialize(within_bound(links.distinct(), nodes), "leader_pairs")
    links = materialize(verified(links, nodes, docs, text, doc_id), "leader_links")
    roots = materialize(connected_components(links), "leader_groups")

    # The closest pairs between groups join most of those that belong together; then all pairs that are left are compared.
    for closest in (True, False):
        pairs = materialize(pairs_between_groups(met, nodes, roots, closest), "candidate_pairs")
        pairs = materialize(within_bound(pairs.distinct(), nodes), "possible_pairs")
        links = materialize(links.union(verified(pairs, nodes, docs, text, doc_id)), "links")
        roots = materialize(connected_components(links), "groups")

    # Back to documents: every copy of a node's set belongs to the node's group.
    members = (rows.where("n > 0").select("doc_id", "n", "set_key").join(sets, "set_key")
               .join(roots, "node", "left").select("doc_id", "n", F.coalesce("root", "node").alias("root")))
    lowest = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(lowest, "root").select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")
    alone = rows.where("n = 0").select("doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
