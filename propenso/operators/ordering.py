"""Distributed row numbers, ranks and running totals for data too large to sort in one task.

An unpartitioned window, or a window over a heavily skewed group, runs in a single task. This module
range-partitions the data, processes each partition independently, then adds an offset from the
preceding partitions. Spark picks range boundaries by sampling, so the partitions are materialized
once to keep them stable across downstream steps and retries.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    desc,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from propenso.functions.sql import literal, alias_expressions, quoted
from propenso.runtime import aggregate
from propenso.sources.scratch import materialize

# Number of salt buckets each group's candidates are spread over before the final top-N selection.
_TOP_FAN_IN = 64


class NumberedRows(NamedTuple):
    """A DataFrame with a row number or rank column, and its total row count."""

    rows: DataFrame
    total: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> NumberedRows:
    """Assign global row numbers starting at 1. The sort key must be unique."""
    partitioned = _range_partition(df, order_by)
    stats = aggregate(
        partitioned, ["_slice"], size="count(*)", start="min(_serial)"
    ).collect()
    offsets, total = _partition_offsets(stats)
    row_number_expr = (
        f"_serial + {_lookup_by_partition(offsets)} AS {quoted(output_col)}"
    )
    return NumberedRows(
        partitioned.selectExpr(*map(quoted, df.columns), row_number_expr), total
    )


def rank_descending(
    df: DataFrame, value_col: str, key_col: str, output_col: str
) -> NumberedRows:
    """Rank all rows in descending order. As in SQL RANK, ties share a rank and leave a gap.

    The unique `key_col` lets a heavily skewed value be spread over several partitions.
    """
    value = quoted(value_col)
    partitioned = _range_partition(df, [desc(value_col), asc(key_col)])
    stats = aggregate(
        partitioned,
        ["_slice"],
        size="count(*)",
        start="min(_serial)",
        last_tie=f"min(struct({value} AS value, _serial AS start))",
    ).collect()
    offsets, total = _partition_offsets(stats)

    # Carry the rank forward when tied values span a partition boundary.
    prev_values, prev_ranks = {}, {}
    tied_value = tied_rank = None
    for row in sorted(stats):
        partition_id = row["_slice"]
        prev_values[partition_id], prev_ranks[partition_id] = tied_value, tied_rank
        if tied_rank is None or row.last_tie.value != tied_value:
            tied_value = row.last_tie.value
            tied_rank = row.last_tie.start + offsets[partition_id]

    carried_rank = f"if({value} <=> {_lookup_by_partition(prev_values)}, {_lookup_by_partition(prev_ranks)}, NULL)"
    window_rank = f"min(_serial) OVER (PARTITION BY _slice, {value}) + {_lookup_by_partition(offsets)}"
    rank_expr = f"coalesce({carried_rank}, {window_rank}) AS {quoted(output_col)}"
    return NumberedRows(
        partitioned.selectExpr(*map(quoted, df.columns), rank_expr), total
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add per-group `running_<col>` and `total_<col>` sums. The ordering must have no ties."""
    range_df = df.repartitionByRange(*by, *order_by)
    partitioned = materialize(range_df.withColumn("_slice", spark_partition_id()))

    window = Window.partitionBy(*by, "_slice").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partial_sums = partitioned.withColumns(
        {f"_within_{c}": F.sum(c).over(window) for c in sum_cols}
    )

    group_spec = f"PARTITION BY {', '.join(map(quoted, by))}"
    sums, offsets, outputs = {}, {}, {}
    for col in sum_cols:
        sums[col] = sum_expr = f"sum({quoted(col)})"
        offsets[f"before_{col}"] = (
            f"{sum_expr} OVER ({group_spec} ORDER BY _slice) - {quoted(col)}"
        )
        offsets[f"total_{col}"] = f"{sum_expr} OVER ({group_spec})"
        outputs[f"running_{col}"] = (
            f"{quoted(f'_within_{col}')} + {quoted(f'before_{col}')}"
        )
        outputs[f"total_{col}"] = quoted(f"total_{col}")
    join_keys = {f"_key_{i}": quoted(col) for i, col in enumerate([*by, "_slice"])}
    offsets_df = aggregate(partitioned, [*by, "_slice"], **sums).selectExpr(
        *alias_expressions(join_keys | offsets)
    )
    join_condition = " AND ".join(
        f"{alias} <=> {col}" for alias, col in join_keys.items()
    )
    joined = partial_sums.join(offsets_df, expr(join_condition))
    return joined.selectExpr(*map(quoted, df.columns), *alias_expressions(outputs))


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top `n` rows per group, numbered from 1. The ordering must have no ties.

    Spark limits each task to `n` rows per group before the shuffle. With many tasks that can still
    be a lot of data, so a salted top-N pass reduces it before one task makes the final selection.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(output_col, row_number).filter(
            f"{quoted(output_col)} <= {n}"
        )

    salted = df.withColumn("_lane", expr(f"spark_partition_id() % {_TOP_FAN_IN}"))
    return take_top_n(take_top_n(salted, *by, "_lane").drop("_lane", output_col), *by)


def _range_partition(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Range-partition, sort and materialize the rows.

    Adds the partition ID as `_slice` and a `_serial` ID that is consecutive within each partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_cols = {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
    return materialize(sorted_df.withColumns(id_cols))


def _partition_offsets(stats: list[Row]) -> tuple[dict[int, int], int]:
    """Return each partition's offset from `_serial` to global row number, and the row count."""
    offsets, total = {}, 0
    for row in sorted(stats):
        offsets[row["_slice"]] = total + 1 - row.start
        total += row.size
    return offsets, total


def _lookup_by_partition(values: dict[int, object]) -> str:
    lookup = [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]
    return f"{literal(lookup)}[_slice]"
