"""Posts that mention tracked phrases of several words, for any number of phrases.

A post mentions a phrase when it holds all of its words, in any order. Posts are dealt
into blocks in which every word has a bitmap of the posts that hold it, so the posts of a
phrase are the bits that its words share. Blocks meet phrases in bounded groups, and only
counts leave them: no pair of a post and a phrase is ever written. Phrases with the
same set of words are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.functions.text import NON_TERM, col_of
from tagstream.session import materialize

# Posts in a block, phrases in a group, and phrases whose bitmaps are compared at once.
BLOCK, GROUP, SLICE = 32_768, 8_192, 256
NO_TIME = 2**63 - 1
# Zero bits before the first set bit of a byte.
LEADING = np.array([8 - n.bit_length() for n in range(256)])
BLOCKS = "words array<string>, ends array<int>, places binary, times binary"
COUNTS = "group long, at int, posts long, first long"


def term_set(text: str | Column) -> Column:
    """The distinct lower-case terms of a text, sorted; cut as for single tracked terms, empty pieces dropped."""
    pieces = F.split(F.lower(col_of(text)), NON_TERM, -1)
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != "")))


def index_posts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of posts (held, time): their words, and for each word the places of the posts that hold it, from early to late."""
    def block(posts: pa.Table) -> pa.RecordBatch:
        posts = posts.sort_by("time").combine_chunks()
        held = posts["held"].combine_chunks()
        words = held.flatten().dictionary_encode()
        codes, place = words.indices.to_numpy(), np.repeat(np.arange(len(held)), pc.list_value_length(held).to_numpy())
        ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
        row = {"words": words.dictionary.to_pylist(), "ends": ends.tolist(), "places": place[np.argsort(codes, kind="stable")].astype("<u2").tobytes(),
               "times": posts["time"].to_numpy().astype("<i8").tobytes()}
        return pa.RecordBatch.from_pylist([row], pa.schema({"words": pa.list_(pa.string()), "ends": pa.list_(pa.int32()), "places": pa.binary(), "times": pa.binary()}))

    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n >= BLOCK:
            posts = pa.Table.from_batches(waiting)
            full = n // BLOCK * BLOCK
            yield from (block(posts.slice(at, BLOCK)) for at in range(0, full, BLOCK))
            waiting, n = posts.slice(full).to_batches(), n - full
    if n:
        yield block(pa.Table.from_batches(waiting))


def count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pairs of a block and a group of phrases: number of posts that hold a phrase, and the time of the first."""
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            at, posts, first = shared_posts(row["words"].values, row["ends"].values.to_numpy(), np.frombuffer(row["places"].as_py(), "<u2"),
                                            np.frombuffer(row["times"].as_py(), "<i8"), row["phrases"].values)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row["group"].as_py())), pa.array(at.astype(np.int32)), pa.array(posts), pa.array(first)],
                                             names=["group", "at", "posts", "first"])


def shared_posts(words: pa.Array, ends: np.ndarray, places: np.ndarray, times: np.ndarray, phrases: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the ``phrases`` that some post of a block holds, how many do, and the time of the first."""
    sizes = pc.list_value_length(phrases).to_numpy()
    codes = pc.fill_null(pc.index_in(phrases.flatten(), value_set=words), -1).to_numpy()
    starts = np.cumsum(sizes) - sizes
    known = np.flatnonzero(np.minimum.reduceat(codes, starts) >= 0)
    known = known[np.argsort(sizes[known], kind="stable")]  # phrases compared at once have like sizes
    used = np.unique(codes[np.repeat(np.isin(np.arange(len(sizes)), known), sizes)])
    bits = np.zeros((len(used), -(-len(times) // 64) * 8), np.uint8)
    for i, code in enumerate(used):
        held = np.zeros(bits.shape[1] * 8, bool)
        held[places[ends[code - 1] if code else 0:ends[code]]] = True
        bits[i] = np.packbits(held)
    found = [(np.zeros(0, np.int64),) * 3]
    for some in (known[i:i + SLICE] for i in range(0, len(known), SLICE)):
        shared = bits[np.searchsorted(used, codes[starts[some]])]
        for nth in range(1, sizes[some[-1]]):  # shorter phrases repeat their last word
            shared &= bits[np.searchsorted(used, codes[starts[some] + np.minimum(nth, sizes[some] - 1)])]
        posts = np.bitwise_count(shared.view(np.uint64)).sum(axis=1, dtype=np.int64)
        byte = (shared != 0).argmax(axis=1)
        hit = posts > 0
        first = byte[hit] * 8 + LEADING[shared[hit, byte[hit]]]
        found.append((some[hit], posts[hit], times[first]))
    return tuple(np.concatenate(column) for column in zip(*found))


def phrase_mentions(posts: DataFrame, phrases: DataFrame, phrase: str = "title") -> DataFrame:
    """Rows of ``phrases`` mentioned by a post, with the number of ``posts`` and the ``first_received_at`` among them.

    ``posts`` has received_at and text. Phrases that are null or hold no terms match nothing.
    """
    time = F.coalesce(F.unix_micros("received_at"), F.lit(NO_TIME)).alias("time")
    blocks = materialize(posts.select(term_set("text").alias("held"), time).where(F.size("held") > 0).mapInArrow(index_posts, BLOCKS), "phrase_blocks")
    wanted = materialize(phrases.select(term_set(phrase).alias("terms")).where(F.size("terms") > 0).distinct(), "phrase_terms")
    group = F.pmod(F.xxhash64("terms"), F.lit(wanted.count() // GROUP + 1)).alias("group")
    groups = materialize(wanted.groupBy(group).agg(F.collect_list("terms").alias("phrases")), "phrase_groups")
    found = (blocks.crossJoin(groups).mapInArrow(count_mentions, COUNTS)
             .groupBy("group", "at").agg(F.sum("posts").alias("posts"), F.min("first").alias("first")))
    first = F.when(F.col("first") < NO_TIME, F.timestamp_micros("first")).alias("first_received_at")
    mentioned = groups.select("group", F.posexplode("phrases").alias("at", "terms")).join(found, ["group", "at"]).select("terms", "posts", first)
    return phrases.withColumn("terms", term_set(phrase)).join(mentioned, "terms").drop("terms")
