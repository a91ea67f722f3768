"""Packing tokenised documents into fixed-length training sequences.

Documents are encoded with a byte-level BPE vocabulary and end with an end token.
Those longer than a sequence are cut into whole sequences, the odd piece first. Pieces
are then placed by bounded-space online best fit: every packing task keeps a fixed
number of open sequences in a bitset keyed by free space, a piece goes where it
leaves the least room, and when too many are open the fullest closes first.

Pieces arrive in waves of random pieces, each wave from long to short, so that short
ones fill what long ones leave. The order follows from a hash: a task that runs again packs
alike. Each piece carries its ids to its place, so the pieces of a sequence, joined by offset, are its tokens. Null texts are packed as empty ones: one end token.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagstream.session import materialize

# The vocabulary's split pattern, with possessive runs for speed.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def encoder(ranks_path: str):
    """The tokenizer of a rank file, loaded once in every Python process."""
    import tiktoken
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, ranks_path: str, end_id: int) -> np.ndarray:
    """Ids of a text and the end token, as little-endian unsigned 32-bit integers."""
    ids = encoder(ranks_path).encode_to_numpy(text or "", allowed_special="all")
    return np.append(ids, end_id).astype("<u4")


def piece_starts(length: int, capacity: int) -> range | list[int]:
    """Where the pieces of a document start: all hold ``capacity`` ids but the first, which holds the odd rest."""
    first = (length - 1) % capacity + 1
    return [0, *range(first, length, capacity)]


def encode_pieces(text: Column, ranks_path: str, capacity: int, end_id: int) -> Column:
    """Struct column: number of ids of each text, and the ids of each piece with the CRC-32 of their 32-bit form.

    Ids take two bytes each if all of the vocabulary fit, else four.
    """
    def encode(texts: pd.Series) -> pd.DataFrame:
        lengths, parts = [], []
        width = "<u2" if max(encoder(ranks_path).max_token_value, end_id) < 1 << 16 else "<u4"
        for text in texts:
            ids = token_ids(text, ranks_path, end_id)
            starts = piece_starts(len(ids), capacity)
            lengths.append(len(ids))
            parts.append([{"ids": ids[a:b].astype(width).tobytes(), "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                          for a, b in zip(starts, [*starts[1:], len(ids)])])
        return pd.DataFrame({"n_ids": lengths, "parts": parts})

    return F.pandas_udf(encode, "n_ids long, parts array<struct<ids: binary, ids_crc32: long>>")(text)


class OpenSequences:
    """Open sequences by free space; bit f of ``spaces`` is set while one with f free places is open."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit, self.count, self.spaces, self.made = capacity, limit, 0, 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces &= ~(1 << space)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece: the open sequence that it fills best, or else a new one."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.made
            self.made += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
            if self.count > self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
        return sequence, self.capacity - space


def pack_pieces(pieces: DataFrame, order_by: list[Column], capacity: int, open_sequences: int, pieces_per_task: int) -> DataFrame:
    """``pieces`` (with an int column ``length``) plus ``sequence_id`` and ``offset``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 40
        bins = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = [bins.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([task + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                names=[*batch.schema.names, "sequence_id", "offset"])

    tasks = -(-pieces.count() // pieces_per_task) or 1
    order = F.xxhash64(*order_by)
    wave = F.pmod(F.shiftright(order, 20), F.lit(-(-pieces_per_task // open_sequences)))
    return (pieces.repartition(tasks, order).sortWithinPartitions(wave, F.desc("length"), order, *order_by)
            .mapInArrow(pack, schema))


def pack_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer_dir: str | None = None,
                   capacity: int = 1024, end_id: int = 2, open_sequences: int = 16_384, pieces_per_task: int = 131_072) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, ids_crc32, sequence_id, offset.

    ``ids`` holds the piece's tokens as little-endian unsigned integers: of 16 bits if the whole vocabulary
    fits, else of 32. ``ids_crc32`` is the checksum of their 32-bit form.
    ``tokenizer_dir`` holds the vocabulary file, at the same path on every machine;
    it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS)
    encoded = docs.select(F.col(doc_id).alias("doc_id"), encode_pieces(F.col(text), ranks_path, capacity, end_id).alias("e"))
    first = (F.col("n") - 1) % capacity + 1
    pieces = (encoded.select("doc_id", F.col("e.n_ids").alias("n"), F.posexplode("e.parts").alias("piece", "part"))
              .select("doc_id", "piece",
                      F.when(F.col("piece") == 0, 0).otherwise(first + (F.col("piece") - 1) * capacity).cast("long").alias("start"),
                      F.when(F.col("piece") == 0, first).otherwise(capacity).cast("long").alias("length"), "part.*"))
    # Written once: encoding is the expensive part, and packing first counts the pieces.
    pieces = materialize(pieces, "token_pieces")
    return pack_pieces(pieces, [F.col("doc_id"), F.col("piece")], capacity, open_sequences, pieces_per_task)
