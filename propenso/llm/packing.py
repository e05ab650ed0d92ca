"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full sequences plus one remainder. Remainders
are placed longest first, each in the open sequence with the least remaining capacity that fits it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, pmod, xxhash64

from propenso.llm.frames import (
    estimate_num_partitions,
    repartition_and_sort,
    iter_key_groups,
    staged,
)
from propenso.llm.text import iter_chunks
from propenso.llm.tokens import TOKEN_DTYPE, Encoder, read_tokenizer
from propenso.operators.joins import MAX_BROADCAST_ROWS

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, pool long"
)
_PIECES_PER_BATCH = 512


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    eos_id: int = 1,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents, append `eos_id`, and pack them into sequences of `capacity` tokens.

    Returns one row per piece: `doc_id`, the piece's `start` and `length` within the document's
    `doc_tokens` tokens, its `ids` as little-endian 32-bit integers, and its `offset` in sequence
    `sequence_id`. Sequence ids are consecutive from 0, and pieces in a sequence are contiguous.

    Documents are hashed into pools of about `pool_bytes` of text that are packed independently, so
    the result does not depend on partitioning or cluster size. A null or empty text yields one
    piece containing only `eos_id`. Pieces of equal length are ordered by `doc_id`. Duplicate rows
    and null ids are packed normally, and empty input returns no rows.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)
    eos_bytes = np.array([eos_id], TOKEN_DTYPE).tobytes()

    def pack_pools(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_definition)
        for pool, pool_batches in iter_key_groups(batches, "pool"):
            doc_ids, encoded = [], []
            for chunk in iter_chunks(pool_batches):
                doc_ids += chunk["doc_id"].to_pylist()
                encoded += [ids + eos_bytes for ids in encoder.encode(chunk["text"])]
            yield from _pack_pool(pool, doc_ids, encoded, capacity)

    num_pools = estimate_num_partitions(docs, pool_bytes)
    pool_key = coalesce("doc_id", xxhash64("text"))
    pooled = docs.select(
        "doc_id", "text", pmod(xxhash64(pool_key), lit(num_pools)).alias("pool")
    )
    packed = repartition_and_sort(
        pooled, "pool", num_pools, "doc_id", "text"
    ).mapInArrow(pack_pools, _PIECE_SCHEMA)
    return _assign_global_sequence_ids(staged(packed), num_pools)


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return each item's (sequence, offset) placement. Sizes must be 1 to `capacity` tokens."""
    placements = [(0, 0)] * len(sizes)
    open_sequences = _CapacitySegmentTree(capacity)
    num_sequences = 0
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        sequence, remaining = open_sequences.take_tightest(sizes[item]) or (
            num_sequences,
            capacity,
        )
        num_sequences += sequence == num_sequences
        placements[item] = sequence, capacity - remaining
        if remaining > sizes[item]:
            open_sequences.add(sequence, remaining - sizes[item])
    return placements


class _CapacitySegmentTree:
    """Segment tree in which each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[int]] = {}

    def add(self, sequence: int, remaining: int) -> None:
        self._by_room.setdefault(remaining, []).append(sequence)
        self._offer(remaining, remaining)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        sequence = self._by_room[remaining].pop()
        if not self._by_room[remaining]:
            self._offer(remaining, 0)
        return sequence, remaining

    def _offer(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def _pack_pool(
    pool: int, doc_ids: list[int], encoded: list[bytes], capacity: int
) -> Iterator[pa.RecordBatch]:
    itemsize = TOKEN_DTYPE.itemsize
    token_counts = [len(ids) // itemsize for ids in encoded]
    pieces = [
        (doc, start, min(capacity, num_tokens - start))
        for doc, num_tokens in enumerate(token_counts)
        for start in range(0, num_tokens, capacity)
    ]
    placements = best_fit_decreasing([length for _, _, length in pieces], capacity)
    for batch_start in range(0, len(pieces), _PIECES_PER_BATCH):
        batch = pieces[batch_start : batch_start + _PIECES_PER_BATCH]
        doc_indices, starts, lengths = zip(*batch)
        sequences, offsets = zip(
            *placements[batch_start : batch_start + _PIECES_PER_BATCH]
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array([doc_ids[doc] for doc in doc_indices], pa.int64()),
                "start": starts,
                "length": lengths,
                "ids": [
                    encoded[doc][start * itemsize : (start + length) * itemsize]
                    for doc, start, length in batch
                ],
                "doc_tokens": [token_counts[doc] for doc in doc_indices],
                "sequence_id": sequences,
                "offset": offsets,
                "pool": np.full(len(batch), pool),
            }
        )


def _assign_global_sequence_ids(pieces: DataFrame, num_pools: int) -> DataFrame:
    pool_sizes = pieces.groupBy("pool").agg((F.max("sequence_id") + 1).alias("size"))
    pool_offset = F.sum("size").over(Window.orderBy("pool")) - col("size")
    offsets = pool_sizes.select("pool", pool_offset.alias("shift"))
    joined = pieces.join(
        broadcast(offsets) if num_pools <= MAX_BROADCAST_ROWS else offsets, "pool"
    )
    return joined.withColumn("sequence_id", expr("sequence_id + shift")).drop(
        "pool", "shift"
    )
