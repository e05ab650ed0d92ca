"""Deobfuscate words written with leetspeak, homoglyphs, extra spacing or repeated characters.

Obfuscation is modelled as a noisy channel. Each suspicious span is expanded into a lattice of
candidate characters, and Viterbi decoding finds the most likely text under the channel model and a
character language model of the corpus. A doubled letter or a space between alphabetic words may be
legitimate spelling, so in those cases the more likely spelling is appended to the original text.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propenso.llm.text import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_code_points,
    iter_chunks,
    split_words,
)

# Each character is predicted from the previous three. Counts are hashed into a 16 MB table.
_CONTEXT_LENGTH = 3
_TABLE_BITS = 22
_WORD_START = " " * _CONTEXT_LENGTH
# Pseudo-count given to the lower-order estimate, and the base probability with no observations.
_SMOOTHING = 2.0
_UNSEEN_PROBABILITY = 1e-3

# Maps each symbol to the letters it commonly replaces.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic and Greek letters that resemble a Latin letter in upper or lower case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "e": "еε",
    "h": "нη",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "x": "хχ",
    "y": "у",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: latin
    for latin, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_HOMOGLYPH_CHARS = "".join(_HOMOGLYPH_TO_LATIN)
# Matches a homoglyph next to a Latin letter, or any circled, full-width or mathematical letter.
_HOMOGLYPH_PATTERN = (
    f"[a-z][{_HOMOGLYPH_CHARS}]|[{_HOMOGLYPH_CHARS}][a-z]|[ⓐ-ⓩａ-ｚ𝐀-𝚣]"
)
# Matches a tripled letter or three consecutive doubled letters. One doubling may be valid spelling.
_REPEATED_CHARS_PATTERN = r"(.)\1\1|(.)\2(.)\3(.)\4"
_OBFUSCATION_PATTERN = re.compile(f"{_REPEATED_CHARS_PATTERN}|{_HOMOGLYPH_PATTERN}")
_DOUBLED_CHAR_PATTERN = re.compile(r"(.)(?=\1)")
# Cost of each noisy-channel operation, as a negative log-probability.
_SUBSTITUTED = 1.5
_INSERTED = 0.5
_STRETCHED = 0.5
_DOUBLED = 3.0
_VERBATIM = 9.0
# Minimum number of consecutive single-character tokens to treat as a possible spaced-out word.
_MIN_SPACED_CHARS = 3
# Penalty for merging alphabetic tokens into one word, and the length at which merging stops.
_SPLIT_WORD_COST = 6.0
_MAX_WORD_LENGTH = 64

_PUNCTUATION = "!\"#%&'()*,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”–—…"
# Keep a leading "!" or "|", since either may be leetspeak for the first letter of a word.
_OPENING_PUNCTUATION = _PUNCTUATION.replace("!", "").replace("|", "")
_TRAILING_DOLLARS = re.compile(r"(?<!\$)\${3,}\Z")


def count_char_ngrams(docs: DataFrame) -> np.ndarray:
    """Build the language model by counting character n-grams in the corpus's alphabetic words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << _TABLE_BITS, np.int64)
        for chunk in iter_chunks(batches):
            _add_ngram_counts(table, _split_normalized_words(chunk["text"]))
        slots = np.flatnonzero(table)
        yield pa.record_batch({"slot": slots, "count": table[slots]})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "slot long, count long"
    )
    totals = partial_counts.groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << _TABLE_BITS, np.float32)
    counts[totals["slot"].to_numpy()] = totals["count"].to_numpy()
    return counts


def deobfuscate(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Decode each text to its most likely lowercase, space-separated words without punctuation."""
    words = _split_normalized_words(texts)
    decoder = ViterbiDecoder(counts)
    is_suspicious = _flag_obfuscated_words(words.vocabulary)
    decoded = [
        decoder.decode(word)
        for word in words.vocabulary.filter(is_suspicious).to_pylist()
    ]
    decoded_vocab = pc.replace_with_mask(
        words.vocabulary, is_suspicious, pa.array(decoded, texts.type)
    )

    ids, decoded_runs = words.ids.copy(), []
    keep_mask = pc.binary_length(decoded_vocab).to_numpy()[ids] > 0
    for start, end in _find_spaced_runs(words):
        decoded_runs.append(
            decoder.decode(" ".join(words.vocabulary.take(ids[start:end]).to_pylist()))
        )
        ids[start], keep_mask[start + 1 : end] = (
            len(decoded_vocab) + len(decoded_runs) - 1,
            False,
        )
    decoded_vocab = pa.concat_arrays(
        [decoded_vocab, pa.array(decoded_runs, texts.type)]
    )
    offsets = np.searchsorted(np.flatnonzero(keep_mask), words.starts)
    word_lists = pa.LargeListArray.from_arrays(
        offsets, decoded_vocab.take(ids[keep_mask])
    )
    return pc.binary_join(word_lists, pa.scalar(" ", texts.type))


def append_alternate_spellings(texts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Append likely corrections for doubled letters and split words to each deobfuscated text."""
    words = split_words(texts)
    decoder = ViterbiDecoder(counts)
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    is_suspicious = is_alpha & _flag_unlikely_doublings(words.vocabulary, counts)
    decoded = [
        decoder.search(word)
        for word in words.vocabulary.filter(is_suspicious).to_pylist()
    ]
    decoded_vocab = pc.replace_with_mask(
        words.vocabulary, is_suspicious, pa.array(decoded, texts.type)
    )
    is_changed = pc.not_equal(decoded_vocab, words.vocabulary).to_numpy(
        zero_copy_only=False
    )[words.ids]

    segments = [
        (np.arange(len(texts)), texts),
        (words.owners[is_changed], decoded_vocab.take(words.ids[is_changed])),
        *_merge_split_words(words, is_alpha, counts),
    ]
    text_indices = np.concatenate([text_indices for text_indices, _ in segments])
    order = np.argsort(text_indices, kind="stable")
    offsets = np.searchsorted(text_indices[order], np.arange(len(texts) + 1))
    parts = pa.concat_arrays([parts for _, parts in segments]).take(order)
    part_lists = pa.LargeListArray.from_arrays(offsets, parts)
    return pc.binary_join(part_lists, pa.scalar(" ", texts.type))


class ViterbiDecoder:
    """Viterbi decoder backed by the n-gram counts from `count_char_ngrams`."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        self._steps: dict[tuple[str, str], tuple[float, str]] = {}

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span. Spans without letters are not decoded."""
        span = _TRAILING_DOLLARS.sub("", span).rstrip(_PUNCTUATION) or span
        if not any(map(str.isalpha, span)):
            return span
        if span.isalpha() and not _OBFUSCATION_PATTERN.search(span):
            return span
        return self.search(span)

    def search(self, span: str) -> str:
        """Return the text along the lowest-cost path through the lattice."""
        # Best path to each context, stored as its cost and a linked list of emitted strings.
        paths: dict[str, tuple[float, tuple | None]] = {_WORD_START: (0.0, None)}
        for candidates in (*build_lattice(span), [(" ", 0.0)]):
            next_paths: dict[str, tuple[float, tuple | None]] = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, channel_cost in candidates:
                    model_cost, next_context = self.step(context, candidate)
                    cost = path_cost + channel_cost + model_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (backpointer, candidate)
            paths = next_paths
        backpointer = paths[_WORD_START][1]
        decoded_parts = []
        while backpointer:
            backpointer, candidate = backpointer
            decoded_parts.append(candidate)
        return " ".join("".join(reversed(decoded_parts)).split())

    def step(self, context: str, candidate: str) -> tuple[float, str]:
        """Return the language model cost of appending `candidate`, and the resulting context."""
        if (context, candidate) not in self._steps:
            cost, next_context = 0.0, context
            for char in candidate:
                if char.isalpha():
                    cost = cost + self._surprise(next_context, char)
                    next_context = next_context[1:] + char
                elif next_context != _WORD_START:
                    cost = cost + self._surprise(next_context, " ")
                    next_context = _WORD_START
            self._steps[context, candidate] = cost, next_context
        return self._steps[context, candidate]

    def _surprise(self, context: str, char: str) -> float:
        probability, context_hash = _UNSEEN_PROBABILITY, 1
        for prev_char in (*reversed(context), " "):
            context_count = self._counts.item(_get_ngram_index(context_hash, 0))
            ngram_count = min(
                self._counts.item(_get_ngram_index(context_hash, ord(char))),
                context_count,
            )
            probability = (ngram_count + _SMOOTHING * probability) / (
                context_count + _SMOOTHING
            )
            context_hash = _extend_context_hash(context_hash, ord(prev_char))
        return -math.log(probability)


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their costs for each run of identical characters."""
    for char, run in groupby(map(_normalize_char, span)):
        length = len(list(run))
        if char in _HOMOGLYPH_TO_LATIN:
            letters, cost = _HOMOGLYPH_TO_LATIN[char], _SUBSTITUTED
            candidates = [(char * length, 0.0), (letters * length, cost)]
            candidates += [(char * n, _STRETCHED) for n in (1, 2) if length > 2]
        elif char.isalpha():
            letters, cost, candidates = char, 0.0, [(char * length, 0.0)]
        else:
            letters, cost = LEETSPEAK.get(char, ""), _SUBSTITUTED
            candidates = (
                [(char * length, _VERBATIM)] if char.isalnum() else [(" ", 0.0)]
            )
            candidates += [("", _INSERTED)] * (not char.isalnum())
            if length == 1:
                candidates += [(letter, cost) for letter in letters]
            if length == 2:
                candidates += [
                    (first + second, cost) for first in letters for second in letters
                ]
        if length == 2:
            candidates += [(letter, cost + _DOUBLED) for letter in letters]
        if length > 2:
            candidates += [
                (letter * n, cost + _STRETCHED) for letter in letters for n in (1, 2)
            ]
        yield candidates


def _normalize_char(char: str) -> str:
    """Normalize a circled, full-width or mathematical character to its plain equivalent."""
    normalized = char if char.isascii() else unicodedata.normalize("NFKC", char).lower()
    return normalized if len(normalized) == 1 else char


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize, lowercase and trim punctuation. May leave empty or duplicate vocabulary entries."""
    words = split_words(texts)
    trimmed = pc.utf8_rtrim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    return words._replace(vocabulary=pc.utf8_ltrim(trimmed, _OPENING_PUNCTUATION))


def _flag_obfuscated_words(vocabulary: pa.Array) -> np.ndarray:
    """Flag words that contain non-letters, homoglyphs or excessively repeated letters."""
    is_suspicious = ~pc.utf8_is_alpha(vocabulary).to_numpy(zero_copy_only=False)
    is_suspicious |= pc.match_substring_regex(vocabulary, _HOMOGLYPH_PATTERN).to_numpy(
        zero_copy_only=False
    )
    code_points, word_indices = to_code_points(vocabulary, "", " ")
    is_doubled = code_points[1:] == code_points[:-1]
    is_suspicious[word_indices[np.flatnonzero(is_doubled[:-1] & is_doubled[1:])]] = True
    is_suspicious[
        word_indices[
            np.flatnonzero(is_doubled[:-4] & is_doubled[2:-2] & is_doubled[4:])
        ]
    ] = True
    return is_suspicious


def _find_spaced_runs(words: TokenizedTexts) -> list[list[int]]:
    """Return [start, end) for each sufficiently long run of single-character tokens in a text."""
    is_single_char = (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    continues_run = (
        is_single_char[1:]
        & is_single_char[:-1]
        & (words.owners[1:] == words.owners[:-1])
    )
    bounds = np.flatnonzero(
        np.diff(continues_run, prepend=False, append=False)
    ).reshape(-1, 2) + [0, 1]
    return bounds[bounds[:, 1] - bounds[:, 0] >= _MIN_SPACED_CHARS].tolist()


def _flag_unlikely_doublings(vocabulary: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Flag words with multiple doubled letters, or with one that the model favours collapsing."""
    code_points, word_indices = to_code_points(vocabulary, "", " ")
    repeat_positions = np.flatnonzero(code_points[1:] == code_points[:-1])
    num_doublings = np.bincount(
        word_indices[repeat_positions], minlength=len(vocabulary)
    )
    is_unlikely = num_doublings > 1
    has_one_doubling = num_doublings == 1
    original = vocabulary.filter(has_one_doubling)
    collapsed = pa.array(
        [_DOUBLED_CHAR_PATTERN.sub("", word) for word in original.to_pylist()],
        original.type,
    )
    is_unlikely[has_one_doubling] = (
        _compute_word_costs(collapsed, counts)[0] + _DOUBLED
        <= _compute_word_costs(original, counts)[0]
    )
    return is_unlikely


def _merge_split_words(
    words: TokenizedTexts, is_alpha: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (text indices, merged words) for runs of alphabetic tokens more likely to be one word.

    A run starts at every token and is extended while continuing the current word costs less than
    starting a new one.
    """
    costs, contexts, first_chars = _compute_word_costs(words.vocabulary, counts)
    start_costs = _compute_char_costs(
        np.full_like(contexts, ord(" ")), first_chars, counts
    )
    is_mergeable = is_alpha[words.ids]
    can_merge_next = np.append(
        is_mergeable[:-1] & is_mergeable[1:] & (np.diff(words.owners) == 0), False
    )
    ends = np.flatnonzero(can_merge_next)
    candidates = words.vocabulary
    ids = words.ids[ends]
    split_costs = costs[ids] - _SPLIT_WORD_COST
    separator = pa.scalar("", candidates.type)
    while len(ends):
        next_ids = words.ids[ends + 1]
        boundary_costs = (
            _compute_char_costs(contexts, ord(" "), counts)[ids] + start_costs[next_ids]
        )
        should_extend = (
            _compute_char_costs(contexts[:, ids], first_chars[next_ids], counts)
            + _INSERTED
            < boundary_costs
        )
        ends = ends[should_extend] + 1
        next_ids = next_ids[should_extend]
        split_costs = split_costs[should_extend] + costs[next_ids] - _INSERTED
        parts = candidates.take(ids[should_extend]), words.vocabulary.take(next_ids)
        merged = pc.binary_join_element_wise(*parts, separator).dictionary_encode()
        candidates = merged.dictionary
        ids = merged.indices.to_numpy()
        merged_costs, contexts, _ = _compute_word_costs(candidates, counts)
        should_merge = merged_costs[ids] < split_costs
        yield words.owners[ends[should_merge]], candidates.take(ids[should_merge])
        is_active = can_merge_next[ends] & (
            pc.utf8_length(candidates).to_numpy()[ids] < _MAX_WORD_LENGTH
        )
        ends = ends[is_active]
        ids = ids[is_active]
        split_costs = split_costs[is_active]


def _compute_word_costs(
    words: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's language model cost, final context and first character."""
    code_points, word_indices = to_code_points(words, _WORD_START, " ")
    positions = (
        np.flatnonzero(
            word_indices[_CONTEXT_LENGTH:] == word_indices[:-_CONTEXT_LENGTH]
        )
        + _CONTEXT_LENGTH
    )
    contexts = code_points[positions - np.arange(1, _CONTEXT_LENGTH + 1)[:, None]]
    chars = code_points[positions]
    word_indices = word_indices[positions]
    costs = np.bincount(
        word_indices, _compute_char_costs(contexts, chars, counts), len(words)
    )
    bounds = np.searchsorted(word_indices, np.arange(len(words) + 1))
    return costs, contexts[:, bounds[1:] - 1], chars[bounds[:-1]]


def _compute_char_costs(
    contexts: np.ndarray, chars: np.ndarray | int, counts: np.ndarray
) -> np.ndarray:
    """Return each character's cost given its column of `contexts` (most recent character first)."""
    context_hashes = [np.ones(contexts.shape[1], np.uint64)]
    for prev_chars in contexts:
        context_hashes.append(_extend_context_hash(context_hashes[-1], prev_chars))
    probability = np.full(contexts.shape[1], _UNSEEN_PROBABILITY)
    for context_hash in context_hashes:
        context_counts = counts[_get_ngram_index(context_hash, 0).view(np.int64)]
        ngram_counts = np.minimum(
            counts[_get_ngram_index(context_hash, chars).view(np.int64)], context_counts
        )
        probability = (ngram_counts + _SMOOTHING * probability) / (
            context_counts + _SMOOTHING
        )
    return -np.log(probability)


def _add_ngram_counts(table: np.ndarray, words: TokenizedTexts) -> None:
    is_alpha = pc.utf8_is_alpha(words.vocabulary).to_numpy(zero_copy_only=False)
    code_points, word_indices = to_code_points(
        words.vocabulary.filter(is_alpha), _WORD_START, " "
    )
    positions = (
        np.flatnonzero(
            word_indices[_CONTEXT_LENGTH:] == word_indices[:-_CONTEXT_LENGTH]
        )
        + _CONTEXT_LENGTH
    )
    weights = np.bincount(words.ids, minlength=len(is_alpha))[is_alpha][
        word_indices[positions]
    ]
    context_hashes = np.ones(len(positions), np.uint64)
    chars = code_points[positions]
    for lag in range(1, _CONTEXT_LENGTH + 2):
        np.add.at(table, _get_ngram_index(context_hashes, 0).view(np.int64), weights)
        np.add.at(
            table, _get_ngram_index(context_hashes, chars).view(np.int64), weights
        )
        context_hashes = _extend_context_hash(
            context_hashes, code_points[positions - lag]
        )


def _extend_context_hash(context_hash, code_point):
    """Extend a context hash by one character. Accepts scalars or arrays."""
    return (context_hash * GOLDEN_RATIO_64 + code_point) & 0xFFFF_FFFF_FFFF_FFFF


def _get_ngram_index(context_hash, code_point):
    """Return an n-gram's index in the count table. Code point 0 indexes the context's own count."""
    return _extend_context_hash(_extend_context_hash(context_hash, code_point), 0) >> (
        64 - _TABLE_BITS
    )
