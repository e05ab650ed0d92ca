"""Map each block with duplicate word windows to the blocks of earlier documents that contain them.

Every window is hashed, and the hashes are shuffled into buckets. Each chunk of text is deduplicated
map-side first, so a passage that occurs in a third of all documents is shuffled only once per
chunk. Records are serialized as packed arrays, since one row per window would be several times the
size of the text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from propenso.llm.frames import (
    estimate_num_partitions,
    get_num_tasks,
    find_run_bounds,
    iter_key_groups,
)
from propenso.llm.text import iter_chunks, mix64, split_words, hash_windows

_WINDOW_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("block", "<i4")])
_OVERLAP_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("block", "<i4"), ("source_id", "<i8"), ("source_block", "<i4")]
)
_PAYLOAD_SCHEMA = "bucket int, settled boolean, records binary"
# Bytes of input text per bucket, which yields about 40 MB of window records.
_BUCKET_TEXT_BYTES = 12 << 20


def find_overlaps(texts: DataFrame, width: int, block_words: int) -> DataFrame:
    """Return distinct overlaps as rows of `doc_id`, `block`, `source_id` and `source_block`.

    A window of `width` words belongs to the block of `block_words` words in which it starts. If it
    also occurs in a document with a lower id, one of its block's sources points to such a match.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(estimate_num_partitions(texts, _BUCKET_TEXT_BYTES), parallelism)
    num_tasks = get_num_tasks(texts, num_buckets)

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            windows = _build_window_records(chunk, width, block_words)
            is_earliest, overlaps = _resolve_overlaps(windows)
            yield from _serialize_buckets(windows[is_earliest], num_tasks)
            yield from _serialize_buckets(overlaps, num_tasks)

    def match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payloads in iter_key_groups(batches, "bucket"):
            windows, resolved = _deserialize_bucket(payloads)
            yield from _serialize_buckets(
                np.concatenate([resolved, _resolve_overlaps(windows)[1]]), num_tasks
            )

    def merge_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payloads in iter_key_groups(batches, "bucket"):
            overlaps = _deduplicate_overlaps(_deserialize_bucket(payloads)[1])
            yield pa.record_batch(
                {name: overlaps[name].copy() for name in _OVERLAP_DTYPE.names}
            )

    window_payloads = _shuffle_payloads(
        texts.mapInArrow(fingerprint_windows, _PAYLOAD_SCHEMA), num_tasks, num_buckets
    )
    overlap_payloads = _shuffle_payloads(
        window_payloads.mapInArrow(match_windows, _PAYLOAD_SCHEMA),
        num_tasks,
        num_buckets,
    )
    return overlap_payloads.mapInArrow(
        merge_overlaps, "doc_id long, block int, source_id long, source_block int"
    )


def _shuffle_payloads(
    payloads: DataFrame, num_tasks: int, num_buckets: int
) -> DataFrame:
    """Shuffle payloads to `num_tasks` partitions, grouped into at least `num_buckets` buckets.

    A partition with several buckets is split only after the shuffle, which keeps payloads large.
    """
    shuffled = payloads.repartitionById(num_tasks, "bucket")
    if num_tasks == num_buckets:
        return shuffled

    def split_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records in _deserialize_bucket([batch]):
                yield from _serialize_buckets(
                    records, -(-num_buckets // num_tasks) * num_tasks
                )

    return shuffled.mapInArrow(split_buckets, _PAYLOAD_SCHEMA).sortWithinPartitions(
        "bucket"
    )


def _build_window_records(
    chunk: pa.RecordBatch, width: int, block_words: int
) -> np.ndarray:
    words = split_words(chunk["text"])
    window_starts, hashes = hash_windows(words, width)
    doc_indices = words.owners[window_starts]
    windows = np.empty(len(window_starts), _WINDOW_DTYPE)
    windows["hash"] = hashes
    windows["doc_id"] = chunk["doc_id"].to_numpy()[doc_indices]
    windows["block"] = (window_starts - words.starts[doc_indices]) // block_words
    return windows


def _resolve_overlaps(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of windows with no match in an earlier document, and the overlaps of the rest.

    The mask selects each such window once per block.
    """
    order = np.argsort(windows["hash"])
    matches_next = np.diff(windows["hash"][order]) == 0
    indices = order[
        np.flatnonzero(np.append(matches_next, False) | np.append(False, matches_next))
    ]
    duplicates = windows.take(indices)
    order = np.lexsort([duplicates[name] for name in ("block", "doc_id", "hash")])
    indices, duplicates = indices[order], duplicates.take(order)
    run_starts = np.searchsorted(duplicates["hash"], duplicates["hash"])

    overlaps = np.empty(len(duplicates), _OVERLAP_DTYPE)
    for field, source_field in (("doc_id", "source_id"), ("block", "source_block")):
        overlaps[field], overlaps[source_field] = (
            duplicates[field],
            duplicates[field][run_starts],
        )
    has_source = overlaps["source_id"] < overlaps["doc_id"]
    is_new_block = (run_starts == np.arange(len(run_starts))) | (
        np.diff(duplicates["block"], prepend=-1) != 0
    )
    is_earliest = np.ones(len(windows), bool)
    is_earliest[indices] = is_new_block & ~has_source
    return is_earliest, _deduplicate_overlaps(overlaps[has_source])


def _deduplicate_overlaps(overlaps: np.ndarray) -> np.ndarray:
    binary_type = pa.binary(_OVERLAP_DTYPE.itemsize)
    values = pa.Array.from_buffers(
        binary_type, len(overlaps), [None, pa.py_buffer(overlaps)]
    ).unique()
    return np.frombuffer(values.buffers()[1] or b"", _OVERLAP_DTYPE, len(values))


def _serialize_buckets(
    records: np.ndarray, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize records into one row per bucket, transposing bytes so that ids compress well."""
    is_resolved = records.dtype == _OVERLAP_DTYPE
    keys = (
        mix64(records["doc_id"].astype(np.uint64)) if is_resolved else records["hash"]
    )
    bucket_ids = (keys % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_ids = bucket_ids[order]
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    if bounds := find_run_bounds(bucket_ids):
        yield pa.record_batch(
            {
                "bucket": bucket_ids[[start for start, _ in bounds]].astype(np.int32),
                "settled": [is_resolved] * len(bounds),
                "records": [
                    byte_matrix[start:end].T.copy().tobytes() for start, end in bounds
                ],
            }
        )


def _deserialize_bucket(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a bucket's payloads into window records and overlap records."""
    windows, overlaps = bytearray(), bytearray()
    for batch in batches:
        for is_resolved, records in zip(batch["settled"].to_pylist(), batch["records"]):
            dtype, buffer = (
                (_OVERLAP_DTYPE, overlaps) if is_resolved else (_WINDOW_DTYPE, windows)
            )
            byte_matrix = np.frombuffer(records.as_buffer(), np.uint8).reshape(
                dtype.itemsize, -1
            )
            buffer += byte_matrix.T.copy().data
    return np.frombuffer(windows, _WINDOW_DTYPE), np.frombuffer(
        overlaps, _OVERLAP_DTYPE
    )
