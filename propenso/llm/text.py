"""Vectorized word splitting, hashing and sliding windows for use inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Word `i` is `vocabulary[ids[i]]` and belongs to text `owners[i]`. Text `t` contains the words
    from `starts[t]` to `starts[t + 1]` (exclusive).
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.ids]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.starts) - 1)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    text_indices = pc.list_parent_indices(word_lists)
    non_empty = pc.not_equal(words, "")
    if non_empty.false_count:
        words = words.filter(non_empty)
        text_indices = text_indices.filter(non_empty)
    encoded = words.dictionary_encode()
    text_indices = text_indices.to_numpy()
    starts = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, starts
    )


def hash_windows(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of each sliding window of words within a text."""
    hashes = words.hashes()
    count = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.zeros(count, np.uint64)
    for offset in range(window_size):
        window_hashes *= np.uint64(GOLDEN_RATIO_64)
        window_hashes += hashes[offset : offset + count]
    starts = np.flatnonzero(words.owners[:count] == words.owners[window_size - 1 :])
    return starts, mix64(window_hashes[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def to_code_points(
    strings: pa.Array, prefix: str, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points of the padded strings and the string index of each."""
    joined = (suffix + prefix).join(strings.to_numpy(zero_copy_only=False))
    padded = prefix + joined + suffix if len(strings) else ""
    lengths = pc.utf8_length(strings).to_numpy() + len(prefix) + len(suffix)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    return code_points, np.repeat(np.arange(len(strings)), lengths)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        for start, end in _get_chunk_bounds(batch["text"]):
            yield batch[start:end]


def map_texts(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF, with nulls replaced by empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in _get_chunk_bounds(texts)]
        )

    return arrow_udf(apply_in_chunks, result_type)("text")


def _get_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // CHUNK_BYTES)) + 1
    return pairwise([0, *boundaries.tolist(), len(texts)])
