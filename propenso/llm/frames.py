"""DataFrame sizing, sampling, partitioning and materialization helpers for the corpus operators."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from propenso.operators import joins
from propenso.runtime import configured
from propenso.sources.scratch import materialize

# Session config that caps shuffle tasks, since shuffle metadata grows quadratically with them.
MAX_TASKS = "spark.propenso.corpus.maxTasks"
_DEFAULT_MAX_TASKS = "32768"
# Per-row overhead, so that rows with empty text still count towards the size estimate.
_ROW_BYTES = 64
# 64 million bits, which take about 30 MB as a broadcast table.
_BITMAP_WORDS = 1 << 20
# Config for jobs that write their output: small batches, compressed files and shuffle file cleanup.
LOW_MEMORY_WRITE_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def staged(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it survives executor loss."""
    with configured(df.sparkSession, LOW_MEMORY_WRITE_CONF):
        return materialize(df)


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions are needed for each to hold about `partition_bytes` bytes."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
    return -(-total_bytes // partition_bytes)


def get_num_tasks(df: DataFrame, num_groups: int) -> int:
    """Return the number of tasks: one per group, capped by the `MAX_TASKS` setting."""
    return min(num_groups, int(df.sparkSession.conf.get(MAX_TASKS, _DEFAULT_MAX_TASKS)))


def repartition_and_sort(
    df: DataFrame, key: str, num_groups: int, *sort_cols: str
) -> DataFrame:
    """Repartition by `key` so that each group's rows are contiguous and sorted by `sort_cols`.

    `key` takes `num_groups` consecutive values. Groups are sized to fit in memory, so a large corpus
    has millions. Each task then gets several and processes them in turn with `iter_key_groups`.
    """
    num_tasks = get_num_tasks(df, num_groups)
    partitioned_df = df.repartitionById(
        num_tasks, pmod(key, lit(num_tasks)).cast("int")
    )
    sort_cols = sort_cols if num_tasks == num_groups else (key, *sort_cols)
    return (
        partitioned_df.sortWithinPartitions(*sort_cols) if sort_cols else partitioned_df
    )


def bounded_sample(
    df: DataFrame, key: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample at most `max_rows` of `total_rows` rows by key hash, independent of partitioning."""
    sample_hash = xxhash64(key, lit("sample"))
    is_candidate = (sample_hash / 2.0**64 + 0.5) * total_rows <= 2 * max_rows + 64
    return df.filter(is_candidate).orderBy(sample_hash, *df.columns).limit(max_rows)


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` labels equal to 0 or 1 and return `doc_id`, `text` and `label`."""
    valid_labels = labels.select("doc_id", col(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    sample = bounded_sample(valid_labels, "doc_id", max_rows, valid_labels.count())
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: str, max_rows_per_key: int
) -> DataFrame:
    """Left join `df` to `lookup_df`, salting skewed join keys.

    `max_rows_per_key` is an upper bound for `df`. Skew detection is skipped when it is low.
    """
    return joins.lookup_join(
        df, lookup_df, key, find_skewed_keys(df, key, max_rows_per_key)
    ).drop(f"right_{key}")


def find_skewed_keys(df: DataFrame, key: str, max_rows_per_key: int) -> list:
    """Return the skewed keys, skipping the scan if the `max_rows_per_key` bound rules out skew."""
    return joins.heavy_keys(df, key) if max_rows_per_key >= joins.MIN_HEAVY_ROWS else []


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join materialized rows to their document texts, avoiding a shuffle of unmatched texts.

    The texts are prefiltered with a fixed-size bitmap of the `doc_id` hashes in `df`.
    """
    word_index = pmod(xxhash64("doc_id"), lit(_BITMAP_WORDS))
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) >>> 58))")
    bitmap = df.groupBy(word_index.alias("word")).agg(bit_or(bit_mask).alias("bits"))
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(texts.join(broadcast(bitmap), is_set, "semi"), "doc_id")


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily yield (key, batches) for each run of consecutive equal keys within a partition."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy(zero_copy_only=False)
            for start, end in find_run_bounds(keys):
                yield keys[start].item(), batch[start:end]

    for key_value, group in groupby(iter_slices(), itemgetter(0)):
        yield key_value, map(itemgetter(1), group)


def find_run_bounds(keys: np.ndarray) -> list[tuple[int, int]]:
    """Return the [start, end) bounds of each run of consecutive equal values."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(keys)])) if len(keys) else []
