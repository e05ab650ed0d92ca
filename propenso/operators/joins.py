"""Left joins that use salting to handle data skew.

Adaptive query execution cannot split the right side of a left join, which is where an account's
transactions are. Skewed keys are therefore detected up front and salted: their rows are distributed
across all partitions, and the matching rows on the other side are replicated to each.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from propenso.functions.sql import is_in, quoted

# Skewed keys are detected from a sample. Sampling only affects salting; every row is still joined.
_SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this are small enough for a single task.
MIN_HEAVY_ROWS = 100_000
# Salts are hash partitioned, so an even distribution needs many more salts than partitions.
_MIN_SALTS = 256
# A per-task hash table of this many narrow rows uses about 200 MB.
MAX_HASHED_ROWS = 2_000_000
MAX_BROADCAST_ROWS = 1_000_000


def left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    prefixes: tuple[str, str] = ("", "right"),
) -> DataFrame:
    """Perform a one-to-many left join, salting the keys that are skewed in `right_df`.

    Columns present on both sides, including the join key, are renamed to `<prefix>_<name>`. An
    empty prefix leaves that side's names unchanged.
    """
    skewed_keys = heavy_keys(right_df, key)
    salted_df = _add_salt(
        right_df.filter(f"{quoted(key)} IS NOT NULL"), key, skewed_keys
    )
    joined_df = _join_salted(
        _replicate_for_salts(left_df, key, skewed_keys), salted_df, key, prefixes
    )
    # Skewed keys are known to have matches, so their unmatched replicas can be dropped.
    left_key, right_key = (quoted(_prefixed(prefix, key)) for prefix in prefixes)
    return joined_df.filter(
        f"{right_key} IS NOT NULL OR NOT {is_in(left_key, skewed_keys)}"
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    skewed_keys: Sequence[Any],
    prefixes: tuple[str, str] = ("", "right"),
) -> DataFrame:
    """Perform a salted many-to-one left join of `df` to `lookup_df`.

    `skewed_keys` only affects load balancing, so it can come from any dataset with similar keys.
    """
    return _join_salted(
        _add_salt(df, key, skewed_keys),
        _replicate_for_salts(lookup_df, key, skewed_keys),
        key,
        prefixes,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast instead of salting."""
    return rows.count() <= MAX_BROADCAST_ROWS


def hint_hash_join_if_small(rows: DataFrame, at_most: int) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting, if this narrow DataFrame is small enough.

    `at_most` is an upper bound on the row count. Larger inputs use a sort-merge join, which can
    spill to disk.
    """
    return (
        rows.hint("shuffle_hash")
        if at_most <= MAX_HASHED_ROWS * _partitions(rows)
        else rows
    )


def heavy_keys(rows: DataFrame, key: str) -> list[Any]:
    """Return the skewed keys, each estimated to fill at least half of a shuffle partition.

    The number of keys returned is at most twice the number of shuffle partitions.
    """
    max_keys = 2 * _partitions(rows)
    sample_df = (
        rows.select(col(key).alias("value")).dropna().sample(_SAMPLE_FRACTION, seed=0)
    )
    counts_df = sample_df.rollup("value").count().orderBy(desc("count"))
    key_counts = dict(counts_df.limit(max_keys + 1).collect())
    skew_threshold = max(
        key_counts.pop(None, 0) / max_keys, MIN_HEAVY_ROWS * _SAMPLE_FRACTION
    )
    return sorted(
        value for value, count in key_counts.items() if count >= skew_threshold
    )


def _add_salt(rows: DataFrame, key: str, skewed_keys: Sequence[Any]) -> DataFrame:
    """Salt skewed keys and null keys. Nulls never match but would all hash to one partition.

    The salt is derived from the row's values and input partition ID, so it is stable across task
    retries. Including the partition ID spreads out large numbers of exact duplicates.
    """
    hash_expr = f"hash(spark_partition_id(), {', '.join(map(quoted, rows.columns))})"
    needs_salt = f"{quoted(key)} IS NULL OR {is_in(quoted(key), skewed_keys)}"
    return rows.selectExpr(
        "*", f"if({needs_salt}, pmod({hash_expr}, {_num_salts(rows)}), 0) AS _salt"
    )


def _replicate_for_salts(
    rows: DataFrame, key: str, skewed_keys: Sequence[Any]
) -> DataFrame:
    """Replicate rows with skewed keys once per salt value."""
    salts_expr = f"if({is_in(quoted(key), skewed_keys)}, sequence(0, {_num_salts(rows) - 1}), array(_salt))"
    return _add_salt(rows, key, []).selectExpr(
        "* EXCEPT (_salt)", f"explode({salts_expr}) AS _salt"
    )


def _join_salted(
    left_df: DataFrame, right_df: DataFrame, key: str, prefixes: tuple[str, str]
) -> DataFrame:
    common_cols = set(left_df.columns) & set(right_df.columns)
    left_renames, right_renames = (
        {name: _prefixed(prefix, name) for name in common_cols} for prefix in prefixes
    )
    join_condition = " AND ".join(
        f"{quoted(left_renames[n])} = {quoted(right_renames[n])}"
        for n in (key, "_salt")
    )
    left_df = left_df.withColumnsRenamed(left_renames)
    right_df = right_df.withColumnsRenamed(right_renames)
    return left_df.join(right_df, expr(join_condition), "left").drop(
        left_renames["_salt"], right_renames["_salt"]
    )


def _prefixed(prefix: str, name: str) -> str:
    return f"{prefix}_{name}" if prefix else name


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _num_salts(rows: DataFrame) -> int:
    return max(2 * _partitions(rows), _MIN_SALTS)
