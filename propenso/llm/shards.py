"""Write packed sequences to binary shards in training order.

A keyed Feistel permutation with cycle-walking (Black and Rogaway, 2002) assigns each sequence a
slot, so shuffling needs no sort or lookup table. Each shard stores a contiguous range of slots as
fixed-size records. A trainer reads sequentially and can resume at any slot with a single seek.
"""

import json
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from propenso.llm.frames import (
    LOW_MEMORY_WRITE_CONF,
    repartition_and_sort,
    iter_key_groups,
)
from propenso.llm.progress import open_job_folder, run_once
from propenso.llm.text import mix64
from propenso.llm.tokens import TOKEN_DTYPE
from propenso.runtime import configured, create_local_dataframe
from propenso.sources.files import Folder, escape_glob

MANIFEST_FILE = "manifest.json"
_CIPHER_ROUNDS = 8
_INDEX_SCHEMA = (
    "slot long, sequence_id long, shard long, byte_offset long, n_tokens long, "
    "record_crc32 long, doc_ids array<long>, doc_offsets array<long>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Records of `stride` little-endian token ids, `token_bytes` each, padded with `pad_id`."""

    stride: int = 2048
    token_bytes: int = 2
    pad_id: int = 0
    shard_records: int = 4096

    @property
    def token(self) -> np.dtype:
        """The dtype of a stored token id."""
        return np.dtype(f"<u{self.token_bytes}")

    @property
    def record_bytes(self) -> int:
        """The size of one record in bytes."""
        return self.stride * self.token_bytes


def write_shards(
    pieces: DataFrame,
    folder: str,
    key: str,
    layout: ShardLayout = ShardLayout(),
    passes: int = 4,
) -> DataFrame:
    """Write the output of `pack_documents` as shards, shuffled deterministically by `key`.

    Returns the stored index, one row per sequence: `slot`, `sequence_id`, `shard`, `byte_offset`,
    `n_tokens` (excluding padding), `record_crc32`, and its `doc_ids` with their `doc_offsets`.
    `manifest.json` is written last. `folder` must be accessible to PyArrow.

    The write is split into `passes` jobs to limit peak shuffle space. An interrupted run resumes
    after its last completed pass. Raises an error if the folder was initialized with different
    pieces or settings, or if a token id or sequence is too large for the layout. Duplicate pieces
    are written once, and pieces with a null `sequence_id`, `offset` or `ids` are dropped. A null
    `doc_id` stays null in the index. Empty input produces a manifest with no shards.
    """
    valid_df = pieces.select("sequence_id", "offset", "doc_id", "ids")
    valid_df = valid_df.dropna(subset=["sequence_id", "offset", "ids"])
    max_sequence_id, count, digest = valid_df.selectExpr(
        "coalesce(max(sequence_id), -1)",
        "count(DISTINCT sequence_id)",
        "bit_xor(xxhash64(*))",
    ).first()
    if count != max_sequence_id + 1:
        raise ValueError("sequences must be numbered from 0 without gaps")
    n_shards = -(-count // layout.shard_records)
    plan = {
        "sequences": count,
        "shards": n_shards,
        "key": key,
        "digest": digest,
        "passes": passes,
    }
    plan["layout"] = asdict(layout)

    spark = pieces.sparkSession
    target = open_job_folder(spark, folder, plan, "pieces or settings")

    @arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(permute(sequence_ids.to_numpy(), count, key))

    slotted = valid_df.withColumn(
        "slot", assign_slots.asNondeterministic()("sequence_id")
    )
    slotted = slotted.withColumn("shard", expr(f"slot div {layout.shard_records}"))
    shards_per_pass = max(-(-n_shards // passes), 1)
    index_paths = []
    for start in range(0, n_shards, shards_per_pass):
        shard_range = range(start, min(start + shards_per_pass, n_shards))
        index_path = run_once(
            target,
            f"index/from-{start}.json",
            _write_pass,
            slotted,
            shard_range,
            target,
            layout,
        )
        index_paths.append(escape_glob(target.locate(index_path)))
    run_once(target, MANIFEST_FILE, lambda: plan)
    return (
        spark.read.parquet(*index_paths)
        if index_paths
        else create_local_dataframe(spark, [], _INDEX_SCHEMA)
    )


def read_records(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield records of completed shards in training order from `start_slot`, without Spark."""
    fs, root = _resolve_filesystem(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST_FILE}") as source:
        manifest = json.loads(source.read())
    if start_slot >= manifest["sequences"]:
        return
    layout = ShardLayout(**manifest["layout"])
    start_shard, start_record = divmod(start_slot, layout.shard_records)
    for shard in range(start_shard, manifest["shards"]):
        with fs.open_input_file(f"{root}/{shard_name(shard)}") as source:
            source.seek(
                start_record * layout.record_bytes if shard == start_shard else 0
            )
            while record := source.read(layout.record_bytes):
                yield np.frombuffer(record, layout.token)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map `indices` through the permutation of 0 to `count - 1` determined by `key`.

    The cipher's domain is the next power of four. Out-of-range values are re-encrypted until they
    fall below `count` (cycle-walking).
    """
    half_bits = max(((count - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = [
        np.uint64(xxhash.xxh3_64_intdigest(key, seed)) for seed in range(_CIPHER_ROUNDS)
    ]
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _write_pass(
    slotted: DataFrame, shards: range, target: Folder, layout: ShardLayout
) -> str:
    """Write a range of shards, each within one task, and return their index's relative path."""
    folder = target.path
    index_path = f"index/{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in iter_key_groups(batches, "shard"):
            yield _write_shard(folder, shard, shard_batches, layout)

    pass_df = slotted.filter(col("shard").between(shards[0], shards[-1]))
    partitioned_df = repartition_and_sort(pass_df, "shard", len(shards))
    with configured(slotted.sparkSession, LOW_MEMORY_WRITE_CONF):
        partitioned_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            target.locate(index_path)
        )
    return index_path


def _write_shard(
    folder: str, shard: int, batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> pa.RecordBatch:
    records = np.full(
        (layout.shard_records, layout.stride), layout.pad_id, layout.token
    )
    sequence_ids, lengths = np.zeros((2, layout.shard_records), np.int64)
    docs_by_row = defaultdict(dict)
    max_token_id = np.iinfo(layout.token).max
    for piece in (piece for batch in batches for piece in batch.to_pylist()):
        row, ids = piece["slot"] % layout.shard_records, np.frombuffer(
            piece["ids"], TOKEN_DTYPE
        )
        end = piece["offset"] + len(ids)
        if end > layout.stride or ids.max(initial=0) > max_token_id:
            raise ValueError(f"sequence {piece['sequence_id']} does not fit {layout}")
        records[row, piece["offset"] : end] = ids
        sequence_ids[row], lengths[row] = piece["sequence_id"], max(lengths[row], end)
        docs_by_row[row][piece["offset"]] = piece["doc_id"]
    rows = np.arange(len(docs_by_row))

    # Retries write identical bytes, and renaming a temp file means no partial shard is visible.
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        sink.write(records[: len(rows)].data)
    fs.move(temp_path, f"{root}/{shard_name(shard)}")

    offsets = [sorted(docs_by_row[row]) for row in rows]
    doc_ids = [[docs_by_row[row][offset] for offset in offsets[row]] for row in rows]
    return pa.record_batch(
        {
            "slot": shard * layout.shard_records + rows,
            "sequence_id": sequence_ids[rows],
            "shard": np.full(len(rows), shard),
            "byte_offset": rows * layout.record_bytes,
            "n_tokens": lengths[rows],
            "record_crc32": [zlib.crc32(records[row]) for row in rows],
            "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            "doc_offsets": offsets,
        }
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style folder path or URI to a PyArrow file system and path."""
    if folder.startswith("file:") or "://" not in folder:
        return LocalFileSystem(), re.sub("^file:/+", "/", folder)
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
