"""Test the training order permutation and the shard write/read round trip."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from propenso.llm import queries, shards
from propenso.llm.shards import ShardLayout, permute, read_records, write_shards
from propenso.llm.tokens import TOKEN_DTYPE
from tests.llm.corpus import with_clashing_columns
from tests.support.faults import Stopped

LAYOUT = ShardLayout(stride=4, pad_id=9, shard_records=10)
SCHEMA = "doc_id long, sequence_id long, offset long, ids binary"


def pack_token_ids(*ids):
    return np.array(ids, TOKEN_DTYPE).tobytes()


@pytest.fixture
def pieces(frame):
    """Pieces where sequence n is [n, n + 1, 65535], plus a duplicate and rows with nulls."""
    rows = [(n, n, 0, pack_token_ids(n, n + 1)) for n in (*range(47), 3)]
    rows += [(None, n, 2, pack_token_ids(65535)) for n in range(47)]
    rows += [
        (1, None, 0, pack_token_ids(1)),
        (1, 1, None, pack_token_ids(1)),
        (1, 1, 3, None),
    ]
    return with_clashing_columns(frame(SCHEMA, rows).coalesce(2))


def expected_records(key):
    return [[n, n + 1, 65535, 9] for n in np.argsort(permute(np.arange(47), 47, key))]


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 65_537])
def test_permute_assigns_unique_slots(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_different_keys_give_uncorrelated_permutations():
    sequence_ids = np.arange(10_000)
    permutations = [
        sequence_ids,
        permute(sequence_ids, 10_000, "one"),
        permute(sequence_ids, 10_000, "other"),
    ]
    assert np.abs(np.corrcoef(permutations) - np.eye(3)).max() < 0.04


def test_shards_are_read_in_slot_order_from_any_slot(pieces, tmp_path):
    index = sorted(write_shards(pieces, tmp_path.as_uri(), "key", LAYOUT).collect())
    for start in (0, 10, 23, 46, 47, 49, 99):
        actual = [list(record) for record in read_records(str(tmp_path), start)]
        assert actual == expected_records("key")[start:]
    assert [row.slot for row in index] == list(range(47))
    for row in index:
        record = (tmp_path / shards.shard_name(row.shard)).read_bytes()[
            row.byte_offset :
        ][:8]
        assert (record[0], zlib.crc32(record)) == (row.sequence_id, row.record_crc32)
        assert (row.n_tokens, row.doc_ids, row.doc_offsets) == (
            3,
            [row.sequence_id, None],
            [0, 2],
        )


def test_interrupted_write_resumes_after_last_completed_pass(
    pieces, tmp_path, monkeypatch
):
    original_write_pass = shards._write_pass
    pass_starts = []

    def fail_on_second_call(slotted_df, shard_ids, *args):
        pass_starts.append(shard_ids[0])
        index = original_write_pass(slotted_df, shard_ids, *args)
        if len(pass_starts) == 2:
            raise Stopped
        return index

    monkeypatch.setattr(shards, "_write_pass", fail_on_second_call)
    with pytest.raises(Stopped):
        write_shards(pieces, str(tmp_path), "key", LAYOUT, passes=2)
    assert not (tmp_path / shards.MANIFEST_FILE).exists()
    with pytest.raises(ValueError, match="other pieces or settings"):
        write_shards(pieces, str(tmp_path), "another key", LAYOUT, passes=2)
    assert write_shards(pieces, str(tmp_path), "key", LAYOUT, passes=2).count() == 47
    assert pass_starts == [0, 3, 3]
    assert [list(record) for record in read_records(str(tmp_path))] == expected_records(
        "key"
    )


@pytest.mark.parametrize(
    "ids", [pack_token_ids(65536), pack_token_ids(1, 2, 3, 4, 5)], ids=["wide", "long"]
)
def test_rejects_oversized_token_ids_and_sequences(frame, tmp_path, ids):
    with pytest.raises(PythonException, match="does not fit"):
        write_shards(frame(SCHEMA, [(0, 0, 0, ids)]), str(tmp_path), "key", LAYOUT)


def test_rejects_gaps_in_sequence_ids(frame, tmp_path):
    with pytest.raises(ValueError, match="without gaps"):
        write_shards(
            frame(SCHEMA, [(0, 1, 0, pack_token_ids(1))]), str(tmp_path), "key"
        )


def test_empty_input(frame, tmp_path):
    assert write_shards(frame(SCHEMA, []), str(tmp_path), "key").collect() == []
    assert list(read_records(str(tmp_path))) == []


def test_shards_cover_all_input_documents(spark, tiny):
    sharded_doc_ids = (
        queries.training_shards(spark, tiny).selectExpr("explode(doc_ids)").distinct()
    )
    assert (
        sharded_doc_ids.count() == queries.read_table(spark, tiny, "documents").count()
    )
