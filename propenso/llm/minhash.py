"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

Probability Jaccard similarity (Moulton and Jiang, 2018) weights each shingle by its frequency in the
text. It reduces to standard Jaccard similarity for texts with no repeated shingles.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from propenso.llm.text import GOLDEN_RATIO_64, mix64, split_words, hash_windows

_EMPTY_REGISTER = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
# Approximate number of arrivals sampled per step, chosen so the working arrays fit in CPU cache.
_ARRIVALS_PER_STEP = 1 << 15


class Shingles(NamedTuple):
    """A text's distinct shingle hashes, in ascending order, and their counts."""

    hashes: np.ndarray
    counts: np.ndarray


def shingle(texts: pa.Array, width: int) -> list[Shingles]:
    """Return each text's `width`-word shingles. A shorter text has one, or none if it is blank."""
    words = split_words(texts)
    window_starts, hashes = hash_windows(words, width)
    bounds = np.searchsorted(window_starts, words.starts)
    shingle_sets = []
    for index, num_words in enumerate(words.counts().tolist()):
        text_hashes = hashes[bounds[index] : bounds[index + 1]]
        if 0 < num_words < width:
            normalized_text = b" ".join(texts[index].as_py().encode().split())
            text_hashes = np.array(
                [xxhash.xxh3_64_intdigest(normalized_text)], np.uint64
            )
        shingle_sets.append(Shingles(*np.unique(text_hashes, return_counts=True)))
    return shingle_sets


def compute_signatures(shingle_sets: list[Shingles], num_registers: int) -> np.ndarray:
    """Compute ProbMinHash signatures (Ertl, 2020). Each text must have at least one shingle.

    Each shingle drives a Poisson process seeded by its hash, with its count as the rate. Each
    arrival is assigned to a register, which keeps the earliest shingle. Two texts match in a
    register with probability equal to their similarity. A process stops once it passes the latest
    arrival time in its text's registers, so most shingles of a long text are sampled only once.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    seeds = np.concatenate([shingles.hashes for shingles in shingle_sets])
    rates = np.concatenate([shingles.counts for shingles in shingle_sets]).astype(float)
    prev_elapsed, num_draws = np.zeros(len(seeds)), 0
    # The high 32 bits hold the earliest arrival time (the sort key); the low 32 identify its shingle.
    registers = np.full((len(shingle_sets), num_registers), _EMPTY_REGISTER)
    while len(seeds):
        batch_size = min(max(_ARRIVALS_PER_STEP // len(seeds), 1), num_registers)
        counters = np.arange(
            num_draws + 1, num_draws + batch_size + 1, dtype=np.uint64
        )[:, None]
        random_bits = mix64(seeds + counters * np.uint64(GOLDEN_RATIO_64))
        wait_times = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        elapsed = prev_elapsed + np.cumsum(wait_times, axis=0)
        time_bits = (
            (elapsed / rates).astype(np.float32).view(np.uint32).astype(np.uint64)
        )
        arrivals = time_bits << 32 | seeds >> 32
        register_indices = text_indices * num_registers + (
            (random_bits & 0xFFFF_FFFF) * np.uint64(num_registers) >> 32
        ).view(np.int64)
        np.minimum.at(registers.reshape(-1), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[text_indices])
        text_indices = text_indices[active]
        seeds = seeds[active]
        rates = rates[active]
        prev_elapsed = elapsed[-1, active]
        num_draws = num_draws + batch_size
    return registers.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Equal keys indicate the same band and register values."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for registers in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys * np.uint64(GOLDEN_RATIO_64) + registers)
    return keys.view(np.int64)


def probability_jaccard(first: Shingles, second: Shingles) -> float:
    """Compute the similarity: sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i)."""
    _, first_indices, second_indices = np.intersect1d(
        first.hashes, second.hashes, True, return_indices=True
    )
    x = first.counts[first_indices]
    y = second.counts[second_indices]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Once sorted by x / y, the max is the x term for j > i and the y term for j <= i.
    x_sums = first.counts.sum() - np.cumsum(x)
    y_sums = second.counts.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_sums / x + y_sums / y)))


def prefilter_pairs(shingle_sets: list[Shingles], threshold: float) -> np.ndarray:
    """Return a boolean matrix of the text pairs whose similarity could reach `threshold`.

    If shared shingles account for fractions a and b of the two texts' weights, the similarity is at
    most 1 / (1 / a + 1 / b - 1). The bound is exact if neither text repeats a shingle.
    """
    text_indices = np.repeat(
        np.arange(len(shingle_sets)),
        [len(shingles.hashes) for shingles in shingle_sets],
    )
    hashes = np.concatenate([shingles.hashes for shingles in shingle_sets])
    weights = np.concatenate([shingles.counts for shingles in shingle_sets])
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    shared = order[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    columns = np.cumsum(np.diff(hashes[shared], prepend=hashes[shared[:1]]) != 0)

    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.float32)
    block_width = max((1 << 21) // len(shingle_sets), 1)
    for first_col in range(0, len(shared) and columns[-1] + 1, block_width):
        start, end = np.searchsorted(columns, [first_col, first_col + block_width])
        block = np.zeros(
            (len(shingle_sets), columns[end - 1] - first_col + 1), np.float32
        )
        block[text_indices[shared[start:end]], columns[start:end] - first_col] = (
            weights[shared[start:end]]
        )
        overlap += block @ np.sign(block).T
    overlap /= np.bincount(text_indices, weights).astype(np.float32)[:, None]
    product = overlap * overlap.T
    return (product > 0) & (
        product >= (threshold - 1e-4) * (overlap + overlap.T - product)
    )
