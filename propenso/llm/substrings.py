"""Exact substring deduplication across documents, using suffix automata over reference shards.

Documents are streamed through the automata to compute matching statistics, and maximal spans of
sufficiently long matches are removed. Matching all text against all text would be quadratic, so
window fingerprints first select the reference blocks to index and the shards each block must query.

The most frequently queried shards are broadcast, up to a fixed size, so boilerplate is matched
map-side and does not skew a single task. Every other shard is built in one task, and its few query
blocks (the `reader` rows) are shuffled to it. Both strategies produce the same result.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    desc,
    row_number,
    struct,
    xxhash64,
)

from propenso.llm.frames import repartition_and_sort, iter_key_groups, staged
from propenso.llm.overlaps import find_overlaps
from propenso.llm.suffix_automaton import (
    SuffixAutomaton,
    build_automaton,
    find_matched_spans,
)
from propenso.llm.text import iter_chunks, split_words

_BLOCK_SCHEMA = (
    "shard int, reader boolean, doc_id long, content long, start long, symbols binary"
)
_SPAN_SCHEMA = "doc_id long, content long, start long, end long"
_CLEANED_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start: long, end: long>>"
)
# Number of adjacent blocks co-located in one shard, because a shifted copy overlaps two at a time.
_BLOCKS_PER_GROUP = 16


@dataclass(frozen=True)
class ShardingConfig:
    """Words per block, approximate blocks per shard, and the maximum number of broadcast shards.

    Words are stored as 64-bit hashes, so these settings bound the size of each automaton: by
    default about 60 MB in memory and 6 MB serialized.
    """

    block_words: int = 128
    shard_blocks: int = 1_024
    broadcast_shards: int = 2


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove each sequence of at least `min_words` words that also occurs under a lower `doc_id`.

    Returns one row per input row with `doc_id`, the remaining `text`, `n_words`, `n_removed`, and
    the removed `spans` as end-exclusive word offsets. Words are removed with their trailing
    whitespace. Matches are computed on the original input, and words must match exactly.

    Null text becomes an empty string. Duplicates within a document, or between rows sharing an id,
    are kept. Rows with a null id are excluded from matching. Empty input yields an empty result.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    keyed_df = texts_df.filter("doc_id IS NOT NULL")
    overlaps_df = staged(find_overlaps(keyed_df, min_words, sharding.block_words))
    assignments_df, num_shards = _assign_shards(overlaps_df, sharding)
    blocks_df = staged(
        _extract_blocks(keyed_df, assignments_df, sharding.block_words, min_words)
    )

    matches_df = _match_broadcast(
        blocks_df.filter("shard < 0"), min_words, sharding
    ).union(_match_shuffled(blocks_df.filter("shard >= 0"), min_words, num_shards))
    spans_agg = collect_set(struct("start", "end")).alias("spans")
    spans = staged(matches_df.groupBy("doc_id", "content").agg(spans_agg))
    joined_df = _add_content_hash(texts_df).join(spans, ["doc_id", "content"], "left")
    return joined_df.mapInArrow(_remove_spans, _CLEANED_SCHEMA)


def _add_content_hash(df: DataFrame) -> DataFrame:
    """Add a `content` hash column to distinguish different texts that share an id."""
    return df.withColumn("content", xxhash64("text"))


def _assign_shards(
    overlaps_df: DataFrame, sharding: ShardingConfig
) -> tuple[DataFrame, int]:
    """Return shard assignments for reference and query blocks, and the number of shuffled shards.

    Broadcast shards have negative ids.
    """
    source_keys = ["source_id", "source_block"]
    counts_df = staged(overlaps_df.groupBy(*source_keys).count())
    broadcast_capacity = sharding.broadcast_shards * sharding.shard_blocks
    num_shards = max(
        -(-(counts_df.count() - broadcast_capacity) // sharding.shard_blocks), 1
    )
    hot_df = counts_df.orderBy(desc("count"), *source_keys).limit(broadcast_capacity)
    row_num = row_number().over(Window.orderBy(*source_keys))
    hot_df = hot_df.select(
        *source_keys, (-ceil(row_num / sharding.shard_blocks)).alias("shard")
    )

    hash_shard = (
        f"pmod(xxhash64(source_id, source_block div {_BLOCKS_PER_GROUP}), {num_shards})"
    )
    explode_pair = """inline(array(
        named_struct('reader', true, 'doc_id', doc_id, 'block', block),
        named_struct('reader', false, 'doc_id', source_id, 'block', source_block)))"""
    joined_df = overlaps_df.join(broadcast(hot_df), source_keys, "left")
    return (
        joined_df.selectExpr(
            f"int(coalesce(shard, {hash_shard})) AS shard", explode_pair
        ),
        num_shards,
    )


def _extract_blocks(
    df: DataFrame, assignments_df: DataFrame, block_words: int, window_size: int
) -> DataFrame:
    """Extract the word hashes of each assigned block, extended to complete its last window."""

    def slice_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"])
            assignments = chunk["orders"].flatten()
            text_indices = np.repeat(
                np.arange(len(chunk)), chunk["orders"].value_lengths()
            )
            offsets = (
                assignments.field("block").to_numpy().astype(np.int64) * block_words
            )
            starts = words.starts[text_indices] + offsets
            ends = np.minimum(
                starts + block_words + window_size - 1, words.starts[text_indices + 1]
            )
            hashes = words.hashes()
            yield pa.record_batch(
                {
                    "shard": assignments.field("shard"),
                    "reader": assignments.field("reader"),
                    "doc_id": chunk["doc_id"].take(text_indices),
                    "content": chunk["content"].take(text_indices),
                    "start": offsets,
                    "symbols": [
                        hashes[start:end].tobytes() for start, end in zip(starts, ends)
                    ],
                }
            )

    blocks_agg = collect_set(struct("shard", "reader", "block")).alias("orders")
    joined_df = _add_content_hash(
        df.join(assignments_df.groupBy("doc_id").agg(blocks_agg), "doc_id")
    )
    return joined_df.mapInArrow(slice_blocks, _BLOCK_SCHEMA)


def _match_broadcast(
    blocks_df: DataFrame, min_words: int, sharding: ShardingConfig
) -> DataFrame:
    """Build the automata on executors, broadcast them, and match query blocks map-side."""

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, references in iter_key_groups(batches, "shard"):
            states = pickle.dumps(tuple(_index_references(references)))
            yield pa.record_batch({"shard": [shard], "states": [states]})

    references_df = _partition_by_shard(
        blocks_df.filter("NOT reader"), max(sharding.broadcast_shards, 1)
    )
    rows = references_df.mapInArrow(
        build_automata, "shard long, states binary"
    ).collect()
    automata_bc = blocks_df.sparkSession.sparkContext.broadcast(
        {row[0]: bytes(row[1]) for row in rows}
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = {
            shard: pickle.loads(states) for shard, states in automata_bc.value.items()
        }
        return _stream_matches(batches, automata.get, min_words)

    return blocks_df.filter("reader").mapInArrow(match_partition, _SPAN_SCHEMA)


def _match_shuffled(blocks_df: DataFrame, min_words: int, num_shards: int) -> DataFrame:
    """Shuffle blocks by shard, index each shard's reference blocks, then match its query blocks."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in iter_key_groups(batches, "shard"):
            yield from match_shard(group)

    def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for is_query, group in iter_key_groups(batches, "reader"):
            if is_query:
                yield from _stream_matches(group, lambda _: automaton, min_words)
            else:
                automaton = _index_references(group)

    return _partition_by_shard(blocks_df, num_shards).mapInArrow(
        match_partition, _SPAN_SCHEMA
    )


def _partition_by_shard(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    return repartition_and_sort(blocks_df, "shard", num_shards, "reader", "doc_id")


def _index_references(references: Iterable[pa.RecordBatch]) -> SuffixAutomaton:
    rows = (row for batch in references for row in batch.to_pylist())
    return build_automaton((row["doc_id"], _decode_symbols(row)) for row in rows)


def _stream_matches(
    queries: Iterable[pa.RecordBatch],
    get_automaton: Callable[[int], SuffixAutomaton],
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    for batch in queries:
        spans = [
            (row["doc_id"], row["content"], row["start"] + start, row["start"] + end)
            for row in batch.to_pylist()
            for start, end in find_matched_spans(
                get_automaton(row["shard"]),
                row["doc_id"],
                _decode_symbols(row),
                min_words,
            )
        ]
        if spans:
            yield pa.record_batch(
                list(zip(*spans)), ["doc_id", "content", "start", "end"]
            )


def _decode_symbols(block: dict) -> list[int]:
    return np.frombuffer(block["symbols"], np.int64).tolist()


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = chunk["text"].fill_null("").cast(pa.large_binary()).to_pylist()
        spans = [
            _merge_spans(doc_spans or []) for doc_spans in chunk["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text": pa.array(map(_strip_byte_ranges, texts, spans), pa.string()),
                "n_words": [len(text.split()) for text in texts],
                "n_removed": [
                    sum(end - start for start, end in doc_spans) for doc_spans in spans
                ],
                "spans": pa.array(spans, chunk["spans"].type),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if merged and start <= merged[-1][1]:
            start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((start, end))
    return merged


def _strip_byte_ranges(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    if not spans:
        return text
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
