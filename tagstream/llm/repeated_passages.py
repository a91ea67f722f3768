"""Removal of long passages that occur more than once, found with suffix arrays sorted in two stages.

Texts are bytes, and a passage is any string of ``length`` of them. Every byte that lies in a passage which
also starts elsewhere, in another text or the same one, is removed.

One suffix array over all texts would need one machine, so the texts are first cut such that equal passages meet:

* The key of a passage is the smallest hash among its short strings of ``core`` bytes. Neighbouring
  passages mostly share their key, so a text falls into few contexts, each a run of passages with one key.
  Equal passages have equal keys wherever they stand.
* Equal contexts are counted together before they travel. Contexts seen twice are repeated as a whole.
* Different contexts with one key may overlap, and one may hold a passage twice. They are sorted in a suffix array: suffixes smaller
  than their successors are sorted directly, the others are induced by a scan of the buckets, and
  neighbours in the order with a common prefix of ``length`` bytes are repeated passages.

A key with more text than one suffix array should hold, such as a short line that stands in a third of all
texts, is cut again with a longer core, which takes more of the surroundings into the key. The last core
is a whole passage, so every group becomes small or is a single context.

Null and empty texts, and texts shorter than a passage, have no passages and stay whole. Rows with equal ids
are told apart by their texts; a repeated row is a second place for all its passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagstream.session import WorkTables

CORE = 32
# Bytes that are hashed or sorted at once, and the most that a key may bring into a suffix array.
PIECE = 1 << 20
# Passages in a context; longer runs, as in periodic text, are divided.
LONGEST_RUN = 4096

BYTES = np.array([xxhash.xxh3_64_intdigest(bytes([b])) for b in range(256)], np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------- keys and contexts

def doubled(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every ``length`` neighbours, by doubling; the last step may join overlapping halves."""
    have = 1
    while have < length:
        step = min(have, length - have)
        values = join(values[:-step], values[step:])
        have += step
    return values


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every string of ``length`` bytes."""
    def join(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        h = a * MIX
        h ^= h >> np.uint64(32)
        h += b
        h *= MIX
        h ^= h >> np.uint64(29)
        return h
    return doubled(BYTES[data], length, join)


def cut_contexts(data: np.ndarray, room: np.ndarray, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, size in bytes and key of every context of the texts in ``data``, and whether its core stands in it twice.

    ``room`` tells how many bytes of its text follow each byte, itself included.
    """
    hashes, width = string_hashes(data, core), length - core + 1
    keys = doubled(hashes, width, np.minimum)
    whole = room[:len(keys)] >= length
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (keys[1:] != keys[:-1])
    first = np.flatnonzero(new)
    ends = np.flatnonzero(np.append(whole[:-1] & (~whole[1:] | new[1:]), whole[-1:])) + 1
    parts = -(-(ends - first) // LONGEST_RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start = np.repeat(first, parts) + nth * LONGEST_RUN
    stop = np.minimum(start + LONGEST_RUN, np.repeat(ends, parts))
    size = stop - start + length - 1
    # A core is the smallest of some passage around it. Two equal ones in a row within a context may belong to equal passages.
    around = doubled(np.concatenate([np.zeros(width - 1, np.uint64), keys, np.zeros(width - 1, np.uint64)]), width, np.maximum)
    cores = np.flatnonzero(hashes == around)
    pairs = np.flatnonzero(hashes[cores[1:]] == hashes[cores[:-1]])
    nearest = np.searchsorted(cores[pairs], start)
    ends = np.append(cores[pairs + 1], len(data))[nearest]
    return start, size, keys[start], ends + core <= start + size


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into pieces of bounded size: bytes, and per text its number, its place in the piece and its own offset.

    A long text is divided with an overlap, so that every passage lies in one piece.
    """
    part, size = [], 0
    for i, text in enumerate(texts):
        for offset in range(0, max(len(text) - length + 1, 0), PIECE):
            data = text[offset:offset + PIECE + length - 1]
            part.append((i, offset, data))
            size += len(data)
            if size >= PIECE:
                yield joined(part)
                part, size = [], 0
    if part:
        yield joined(part)


def joined(part: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(data) for _, _, data in part])
    return b"".join(data for _, _, data in part), np.array([i for i, _, _ in part]), np.cumsum(sizes) - sizes, np.array([o for _, o, _ in part])


def remaining(starts: np.ndarray, size: int) -> np.ndarray:
    """Bytes up to the end of its text, for every byte of a piece whose texts begin at ``starts``."""
    ends = np.append(starts[1:], size)
    return np.repeat(ends, ends - starts) - np.arange(size)


CONTEXTS = "a long, b long, copies long, start long, size int, key long, context long, again boolean"


def find_contexts(texts: DataFrame, length: int, core: int) -> DataFrame:
    """Every context of ``texts``, which have an identity (a, b), a number of ``copies`` and ``data``."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b, copies = (batch[c].to_numpy() for c in ("a", "b", "copies"))
            for data, number, place, offset in pieces(batch["data"].to_list(), length):
                start, size, key, again = cut_contexts(np.frombuffer(data, np.uint8), remaining(place, len(data)), length, core)
                own = np.searchsorted(place, start, side="right") - 1
                view = memoryview(data)
                names = [xxhash.xxh3_64_intdigest(view[s:e]) for s, e in zip(start.tolist(), (start + size).tolist())]
                at = number[own]
                yield pd.DataFrame({"a": a[at], "b": b[at], "copies": copies[at], "start": start - place[own] + offset[own], "size": size,
                                    "key": key.view(np.int64), "context": np.array(names, np.uint64).view(np.int64), "again": again})
    return texts.mapInPandas(cut, CONTEXTS)


# ---------------------------------------------------------------- suffix arrays

def two_stage_order(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` bytes.

    Suffixes smaller than their successors are sorted directly. A bucket holds the suffixes with one first
    byte, the larger ones in front. Scanning the buckets in order, each suffix puts the one before it, if that is
    larger, at the next free place of its bucket.
    """
    n = len(data)
    change = np.flatnonzero(data[1:] != data[:-1])
    next_change = np.repeat(np.append(change, n - 1), np.diff(change, prepend=-1, append=n - 1))
    smaller = np.append(data[1:] > data[:-1], False)[next_change]
    direct = np.flatnonzero(smaller)
    padded = np.append(data, np.zeros(depth, np.uint8))
    heads = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[direct])
    direct = direct[np.argsort(heads.view(f"S{depth}").ravel(), kind="stable")]

    sizes = np.bincount(data, minlength=256)
    direct_sizes = np.bincount(data[direct], minlength=256)
    begin = np.cumsum(sizes) - sizes
    middle = begin + sizes - direct_sizes
    order = np.zeros(n, np.int64)
    order[np.repeat(middle - np.cumsum(direct_sizes) + direct_sizes, direct_sizes) + np.arange(len(direct))] = direct
    free = begin.copy()
    order[free[data[-1]]] = n - 1  # the last suffix follows the empty one
    free[data[-1]] += 1
    for byte in np.flatnonzero(sizes):
        at = begin[byte]
        while at < free[byte]:  # larger suffixes of this bucket put others into the bucket itself
            before = order[at:free[byte]] - 1
            at = free[byte]
            before = before[(before >= 0) & (data[before] == byte)]
            order[at:at + len(before)] = before
            free[byte] += len(before)
        before = order[begin[byte]:begin[byte] + sizes[byte]] - 1
        before = before[(before >= 0) & (data[before] > byte)]
        before = before[np.argsort(data[before], kind="stable")]
        added = np.bincount(data[before], minlength=256)
        order[np.repeat(free - np.cumsum(added) + added, added) + np.arange(len(before))] = before
        free += added
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the common prefix of every suffix in ``order`` with the next one, at most ``depth``."""
    padded = np.append(data, np.zeros(depth + 8, np.uint8))
    words = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    shared, equal = np.zeros(max(len(order) - 1, 0), np.int64), np.arange(max(len(order) - 1, 0))
    for at in range(0, depth, 8):
        differ = words[order[equal] + at] ^ words[order[equal + 1] + at]
        same = differ == 0
        bits = np.frexp(differ[~same].astype(np.float64))[1]
        shared[equal[~same]] = at + np.maximum(64 - bits, 0) // 8
        equal = equal[same]
    shared[equal] = depth
    return np.minimum(shared, depth)


def repeated_starts(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Where passages start that start at least twice in ``data``, in order."""
    order = two_stage_order(data, length)
    order = order[room[order] >= length]
    equal = common_prefixes(data, order, length) == length
    return np.sort(order[np.append(equal, False) | np.append(False, equal)])


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > stops[:-1])[:len(starts)]
    return starts[new], stops[np.append(new[1:], True)[:len(starts)]]


SPANS = "key long, context long, start long, stop long"


def overlapping_passages(contexts: DataFrame, length: int) -> DataFrame:
    """Spans of the ``contexts`` (key, context, data), that are covered by passages found twice under one key."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(batch)]
            for group in (batch.iloc[i:j] for i, j in zip(cuts, cuts[1:]) if j > i):
                # An array may end where a key does.
                if size >= PIECE and waiting[-1]["key"].iloc[-1] != group["key"].iloc[0]:
                    yield search(pd.concat(waiting))
                    waiting, size = [], 0
                waiting.append(group)
                size += int(group["data"].map(len).sum())
        if waiting:
            yield search(pd.concat(waiting))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["data"].map(len).to_numpy()
        place = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(rows["data"]), np.uint8)
        starts = repeated_starts(data, remaining(place, len(data)), length)
        own = np.searchsorted(place, starts, side="right") - 1
        # Spans of different contexts may touch in the array, so each context gets room of its own.
        starts, stops = merged(starts + own, starts + own + length)
        own = np.searchsorted(place + np.arange(len(place)), starts, side="right") - 1
        shift = place[own] + own
        return pd.DataFrame({"key": rows["key"].to_numpy()[own], "context": rows["context"].to_numpy()[own], "start": starts - shift,
                             "stop": stops - shift})

    spread = max(contexts.sparkSession.sparkContext.defaultParallelism, int(contexts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return contexts.repartition(spread, "key").sortWithinPartitions("key").select("key", "context", "data").mapInPandas(sort, SPANS)


# ---------------------------------------------------------------- all texts

def repeated_spans(work: WorkTables, texts: DataFrame, length: int, core: int) -> DataFrame:
    """``texts`` (a, b) with repeated passages and the ``spans`` that those cover, in order and apart from each other."""
    places = work.write(find_contexts(texts, length, core), f"places_{core}")
    kinds = places.groupBy("key", "context").agg(F.sum("copies").alias("copies"), F.min(F.struct("a", "b", "start", "size", "again")).alias("at"))
    kinds = work.write(kinds.select("key", "context", "copies", "at.*"), f"contexts_{core}")
    shared = (kinds.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.max(F.expr("again and copies = 1")).alias("again"))
              .where("n > 1 or again").select("key", (F.col("bytes") > PIECE).alias("crowded")))
    asked = (kinds.join(shared, "key").groupBy("a", "b")
             .agg(F.collect_list(F.struct("key", "context", "copies", "crowded", "start", "size")).alias("asked")))
    found = (texts.join(asked, ["a", "b"]).select("data", F.explode("asked").alias("of")).select("data", "of.*")
             .select("key", "context", "copies", "crowded", F.substring("data", F.col("start").cast("int") + 1, F.col("size")).alias("data")))
    # The rows of a text that is there twice ask for the same contexts.
    found = work.write(found.dropDuplicates(["key", "context"]), f"compared_{core}")
    spans = overlapping_passages(found.where("not crowded"), length).select("key", "context", F.array(F.struct("start", "stop")).alias("spans"))
    if core < length and found.where("crowded").take(1):
        again = found.where("crowded").select(F.col("key").alias("a"), F.col("context").alias("b"), "copies", "data")
        spans = spans.union(repeated_spans(work, again, length, core + -(-(length - core) // 2)))
    # A context seen twice is repeated as a whole, whatever else was found in it.
    whole = kinds.where("copies > 1").select("key", "context", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("stop"))).alias("spans"))
    spans = joined_by(spans.union(whole), "key", "context")
    moved = F.transform("spans", lambda s: F.struct((F.col("_from") + s["start"]).alias("start"), (F.col("_from") + s["stop"]).alias("stop")))
    placed = places.select("a", "b", F.col("start").alias("_from"), "key", "context").join(spans, ["key", "context"])
    return joined_by(placed.select("a", "b", moved.alias("spans")), "a", "b")


def joined_by(spans: DataFrame, *keys: str) -> DataFrame:
    """The lists of ``spans`` with equal ``keys`` as one list, in which no spans overlap or touch."""
    def join(lists: pd.Series) -> pd.Series:
        return lists.map(lambda some: some if len(some) == 1 else as_spans(*merged(*(np.array([s[end] for s in some]) for end in ("start", "stop")))))

    def as_spans(starts: np.ndarray, stops: np.ndarray) -> list[dict]:
        return [{"start": a, "stop": b} for a, b in zip(starts.tolist(), stops.tolist())]

    one_list = F.pandas_udf(join, "array<struct<start: long, stop: long>>")
    return spans.groupBy(*keys).agg(F.flatten(F.collect_list("spans")).alias("spans")).select(*keys, one_list("spans").alias("spans"))


RESULT = "n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, and ``kept``, the bytes that remain, for every row of ``docs``."""
    work = WorkTables(docs.sparkSession, "repeated_passages")
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("a"),
                        F.hash(F.col(doc_id), F.col(text)).cast("long").alias("b"), F.lit(1).cast("long").alias("copies"), data.alias("data"))
    spans = repeated_spans(work, texts.drop("doc_id"), length, min(CORE, length))
    spans = work.write(spans, "spans")

    @F.pandas_udf(RESULT)
    def remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, spans):
            gone = [] if gone is None else gone
            kept = b"".join(text[i:j] for i, j in zip([0, *(s["stop"] for s in gone)], [*(s["start"] for s in gone), len(text)]))
            rows.append((len(text), len(text) - len(kept), len(gone), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, ["a", "b"], "left").select("doc_id", remove("data", "spans").alias("r")).select("doc_id", "r.*")
