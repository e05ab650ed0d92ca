"""Tests for token IDs against the reference tokenizer, and for best-fit decreasing packing."""

import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from propenso.llm import queries
from propenso.llm.packing import best_fit_decreasing, pack_documents
from propenso.llm.tokens import TOKEN_DTYPE, Encoder, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support.compare import assert_rows

LATIN_CHARS = st.sampled_from(
    [chr(code) for code in (*range(0x20, 0x7F), *range(0xA1, 0x250))]
)
FRAGMENTS = [*" \n\t\x1c\x85\xa0    　aé×ÿ'1.#*🙂", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = read_tokenizer(Path(os.environ["TOKENIZER_DIR"], request.param))
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, reference = both_encoders
    encoded = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert [list(np.frombuffer(ids, TOKEN_DTYPE)) for ids in encoded] == [
        encode_text(reference, t) for t in texts
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            LATIN_CHARS | st.sampled_from([*" \n\t'.,1as", "'ll"]), max_size=30
        ).map("".join)
    )
)
def test_batched_latin_words_match_reference_tokenizer(both_encoders, texts):
    encoder, reference = both_encoders
    expected = [
        np.array(encode_text(reference, text), TOKEN_DTYPE).tobytes() for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())) == expected


def test_added_token_keeps_its_id():
    extended_tokenizer = Tokenizer.from_str(read_tokenizer())
    extended_tokenizer.add_tokens(["badefigo"])
    [ids] = Encoder(extended_tokenizer.to_str()).encode(pa.array(["one badefigo more"]))
    assert list(np.frombuffer(ids, TOKEN_DTYPE)) == encode_text(
        extended_tokenizer, "one badefigo more"
    )


@given(st.lists(st.integers(1, 16)))
def test_each_item_is_placed_in_best_fitting_bin(sizes):
    placements = best_fit_decreasing(sizes, 16)
    remaining_capacity = {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        sequence_id, offset = placements[item]
        best_fit = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= sizes[item]
            ),
            default=16,
        )
        assert remaining_capacity.get(sequence_id, 16) == best_fit == 16 - offset
        remaining_capacity[sequence_id] = best_fit - sizes[item]


@pytest.mark.parametrize(
    "pool_bytes", [32 << 20, 150_000], ids=["one pool", "several pools"]
)
def test_packing_preserves_tokens_and_fills_sequences(documents, tokenizer, pool_bytes):
    rows = [(n, generate_text(n, n)) for n in range(200)] + EDGE_CASE_ROWS
    packed_df = pack_documents(documents(rows), capacity=256, pool_bytes=pool_bytes)
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(tokenizer, text), 1], TOKEN_DTYPE)
        chunks = [
            (start, ids[start : start + 256]) for start in range(0, len(ids), 256)
        ]
        expected += [
            (doc_id, start, len(chunk), chunk.tobytes(), len(ids))
            for start, chunk in chunks
        ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 256
    )
    assert sum(sequence_lengths.values()) > 0.99 * 256 * len(sequence_lengths)

    repartitioned_df = documents(rows[::-1]).repartition(5)
    assert_rows(
        pack_documents(repartitioned_df, capacity=256, pool_bytes=pool_bytes),
        packed_df.collect(),
    )


def test_empty_input_returns_no_rows(documents):
    assert pack_documents(documents([])).collect() == []


def test_checksums_match_input_documents(spark, tiny, tokenizer):
    texts = dict(
        queries.read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    )
    for piece in queries.packed_pieces(spark, tiny).collect():
        ids = np.array([*encode_text(tokenizer, texts[piece.doc_id]), 1], TOKEN_DTYPE)
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
