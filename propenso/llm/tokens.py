"""Batch encoding of texts to token ids using a `tokenizers` file."""

import json
import os
import string
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit for the per-task cache of words and their token ids.
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 2_048
# BPE merging slows down on long strings, so limit the number of words joined into one.
_WORDS_PER_STRING = 32
_PUNCTUATION = ".,;:!?#$%&*"
# UTF-8 lead byte and continuation bytes of the letters from U+00C0 to U+00FF.
_ACCENTED_LEAD_BYTE = b"\xc3"
_ACCENTED_CONTINUATION_BYTES = bytes(
    chr(code).encode()[1] for code in range(0xC0, 0x100) if chr(code).isalpha()
)
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PREFIX_BYTES = bytes([0xC2, 0x80, 0x81, 0x9A, 0xA0])

# Byte-level vocabularies map non-printable bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_SYMBOL = np.arange(256, dtype="<u2")
_BYTE_TO_SYMBOL[list(_NON_PRINTABLE_BYTES)] = 256 + np.arange(len(_NON_PRINTABLE_BYTES))
# Separator for words that are encoded together: a control character that no BPE merge crosses.
_WORD_END = "\x01"
# Latin letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in `TOKENIZER_DIR`."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Produces exactly the same ids as the wrapped tokenizer, without adding special tokens.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded once,
    in batched calls to the model. This is several times faster. Other tokenizers fall back to
    encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so disable the tokenizer's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_word_boundaries(json.loads(tokenizer_json))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._model = Tokenizer(self._tokenizer.model)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian uint32 bytes. Null texts have no tokens."""
        texts = texts.fill_null("")
        if not self._by_word:
            return self._encode_whole(texts.to_pylist()).to_pylist()
        words, starts = _pretokenize(texts)
        distinct = words.dictionary_encode()
        offsets, data = _to_buffers(
            self._look_up(distinct.dictionary).take(distinct.indices)
        )
        return [
            data[start:end].tobytes()
            for start, end in pairwise(offsets[starts].tolist())
        ]

    def _look_up(self, words: pa.Array) -> pa.Array:
        # This argument order builds the hash table from the few input words, not the whole cache.
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        texts = words.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        id_arrays = [self._known_ids]
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_whole),
        ):
            selected = texts.filter(mask)
            for start in range(0, len(selected), _WORDS_PER_CALL):
                batch = selected[start : start + _WORDS_PER_CALL].to_numpy(
                    zero_copy_only=False
                )
                id_arrays.append(encode(batch.tolist()))
        new_indices = np.append(misses[is_plain], misses[~is_plain])
        ids = pa.concat_arrays(id_arrays)
        cache_indices[new_indices] = len(self._known_ids) + np.arange(len(new_indices))
        if ids.nbytes + self._known_words.nbytes + texts.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(new_indices)]
            )
            self._known_ids = ids
        return ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.Array:
        strings = [
            _to_byte_symbols(
                _WORD_END.join(words[start : start + _WORDS_PER_STRING]) + _WORD_END
            )
            for start in range(0, len(words), _WORDS_PER_STRING)
        ]
        encodings = self._model.encode_batch_fast(strings)
        ids = np.fromiter(
            chain.from_iterable(enc.ids for enc in encodings), TOKEN_DTYPE
        )
        in_word = ids != self._model.token_to_id(_to_byte_symbols(_WORD_END))
        return _from_buffers(
            np.append(0, np.cumsum(in_word)[~in_word]) * TOKEN_DTYPE.itemsize,
            ids[in_word],
        )

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            (np.array(enc.ids, TOKEN_DTYPE).tobytes() for enc in encodings),
            pa.large_binary(),
        )


def _to_byte_symbols(text: str) -> str:
    """Map each UTF-8 byte of the text to its byte-level vocabulary symbol."""
    return (
        _BYTE_TO_SYMBOL[np.frombuffer(text.encode(), np.uint8)]
        .tobytes()
        .decode("utf-16-le")
    )


def _splits_at_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported = (
        "end_of_word_suffix",
        "continuing_subword_prefix",
        "ignore_merges",
        "dropout",
    )
    added_tokens_supported = all(
        set(token["content"]).isdisjoint(f" \n{_PUNCTUATION}")
        and not (token["content"].isalpha() or token["lstrip"] or token["rstrip"])
        for token in config.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported))
        and added_tokens_supported
        and "".join(model["vocab"]).count(_to_byte_symbols(_WORD_END)) == 1
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries and return the words and each text's start index.

    Splits occur before a space not preceded by whitespace, before punctuation that follows a
    letter, and between a single newline and a letter.
    """
    offsets, data = _to_buffers(texts.cast(pa.large_binary()))

    def byte_in(positions: np.ndarray, byte_values: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(byte_values)).take(data.take(positions))

    letters = string.ascii_letters.encode()
    pos = np.flatnonzero(data[2:-1] < ord("A")) + 2
    prev = data[pos - 1]
    after_word = (prev > ord(" ")) & (
        (prev < 0x80) | ~byte_in(pos - 2, _UNICODE_SPACE_PREFIX_BYTES)
    )
    after_accented = byte_in(pos - 2, _ACCENTED_LEAD_BYTE) & byte_in(
        pos - 1, _ACCENTED_CONTINUATION_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[pos[after_word & byte_in(pos, b" ")]] = True
    is_boundary[
        pos[
            byte_in(pos, _PUNCTUATION.encode())
            & (byte_in(pos - 1, letters) | after_accented)
        ]
    ] = True
    is_boundary[
        pos[after_word & byte_in(pos, b"\n") & byte_in(pos + 1, letters)] + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return _from_buffers(boundaries, data), np.searchsorted(boundaries, offsets)


def _from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
