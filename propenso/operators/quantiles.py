"""Exact medians and other order statistics without sorting or collecting a column.

Spark's built-in `median` collects every distinct value in one task. This module instead builds a
bounded histogram to find the bucket containing the target rank, then subdivides that bucket in
further scans until it holds one distinct value. Small integers take one scan and monetary amounts
usually two, regardless of row count. Only bucket summaries are shuffled or collected.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from decimal import Context
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc
from pyspark.sql.types import DecimalType, FractionalType, IntegralType, StringType

from propenso.functions.sql import array, literal, quoted, struct
from propenso.operators.ordering import running_totals
from propenso.runtime import aggregate, run_concurrently

# The range is unknown on the first scan, so it uses log-scale buckets: this many per factor of e.
_CELLS_PER_LOG_UNIT = 64
_CELLS_PER_SUBDIVISION = 8192
# Maximum number of distinct strings to sort on the driver; larger sets are sorted by Spark.
MAX_LOCAL_LEVELS = 10_000


class ColumnSummary(NamedTuple):
    """A column's median and, if numeric, its min and max. All are None if it has no values."""

    median: Any = None
    low: Any = None
    high: Any = None


class _Bucket(NamedTuple):
    low: Any
    high: Any
    size: int


class _RankSearch(NamedTuple):
    """Search state: the target is the `rank`-th smallest value in [`low`, `high`]."""

    low: Any
    high: Any
    rank: int


def medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute exact medians of numeric and string columns, ignoring nulls.

    Numeric columns use the mean of the two middle values, truncated toward zero for integer types.
    String columns use the lower middle value in byte order.
    """
    exact_cols, float_cols, string_cols = [], [], []
    for column in columns:
        match rows.schema[column].dataType:
            case IntegralType() | DecimalType():
                exact_cols.append(column)
            case FractionalType():
                float_cols.append(column)
            case StringType():
                string_cols.append(column)
            case other:
                raise TypeError(
                    f"column {column} of type {other.simpleString()} has no median"
                )
    handlers = (
        (_numeric_medians, exact_cols),
        (_numeric_medians, float_cols),
        (_string_medians, string_cols),
    )
    jobs = [partial(handler, rows, names) for handler, names in handlers if names]
    summaries = dict.fromkeys(columns, ColumnSummary())
    for result in run_concurrently(rows.sparkSession, *jobs):
        summaries.update(result)
    return summaries


def order_statistics(
    rows: DataFrame, columns: Sequence[str], ranks_fn: Callable[[int], Sequence[int]]
) -> dict[str, list[Any]]:
    """Return the values at the requested ranks in each numeric column, omitting empty columns.

    `ranks_fn` maps a column's value count to the 1-based target ranks. Values are returned in the
    columns' common type.
    """
    log_bucket_sql = "floor(signum({0}) * log1p(abs(double({0}))) * {1})"
    log_grids = [
        (c, log_bucket_sql.format(quoted(c), _CELLS_PER_LOG_UNIT)) for c in columns
    ]
    searches = {
        name: [
            _narrow_search(buckets, rank)
            for rank in ranks_fn(sum(b.size for b in buckets))
        ]
        for name, buckets in zip(columns, _count_buckets(rows, log_grids))
        if buckets
    }
    while ranges := sorted(
        {
            (name, s.low, s.high)
            for name in searches
            for s in searches[name]
            if s.low != s.high
        }
    ):
        range_filter = " OR ".join(_between(*bounds) for bounds in ranges)
        grids = [(name, _bucket_expr(name, low, high)) for name, low, high in ranges]
        buckets = dict(zip(ranges, _count_buckets(rows.filter(range_filter), grids)))
        for name, pending in searches.items():
            searches[name] = [
                (
                    s
                    if s.low == s.high
                    else _narrow_search(buckets[name, s.low, s.high], s.rank)
                )
                for s in pending
            ]
    return {
        name: [search.low for search in completed]
        for name, completed in searches.items()
    }


def _between(column: str, low: Any, high: Any) -> str:
    return (
        f"({quoted(column)} >= {literal(low)} AND {quoted(column)} <= {literal(high)})"
    )


def _bucket_expr(column: str, low: Any, high: Any) -> str:
    """Build the SQL that buckets a range. `high` gets its own bucket to guarantee progress."""
    value = quoted(column)
    position = f"(double({value} - {literal(low)}) / {literal(float(high - low))})"
    return (
        f"CASE WHEN {value} = {literal(high)} THEN -1 "
        f"WHEN {_between(column, low, high)} THEN floor({position} * {_CELLS_PER_SUBDIVISION}) END"
    )


def _count_buckets(
    rows: DataFrame, grids: Sequence[tuple[str, str]]
) -> list[list[_Bucket]]:
    """Return the sorted non-empty buckets for each (column, bucket expression), in one scan."""
    entries = array(
        struct({"grid": str(i), "cell": bucket_expr, "value": quoted(column)})
        for i, (column, bucket_expr) in enumerate(grids)
    )
    values = rows.selectExpr(f"inline({entries})").filter("cell IS NOT NULL")
    if not isinstance(values.schema["value"].dataType, IntegralType | DecimalType):
        values = values.filter("NOT isnan(value)")
    counts = aggregate(
        values, ["grid", "cell"], low="min(value)", high="max(value)", n="count(*)"
    )
    buckets_by_grid = [[] for _ in grids]
    for grid_index, _, low, high, size in counts.collect():
        buckets_by_grid[grid_index].append(_Bucket(low, high, size))
    return [sorted(buckets) for buckets in buckets_by_grid]


def _narrow_search(buckets: Sequence[_Bucket], rank: int) -> _RankSearch:
    for bucket in buckets:
        if rank <= bucket.size:
            return _RankSearch(bucket.low, bucket.high, rank)
        rank -= bucket.size
    raise ValueError(
        "the rank lies beyond the values, or the rows changed between scans"
    )


def _numeric_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    order_stats = order_statistics(
        rows, columns, lambda n: (1, (n + 1) // 2, n // 2 + 1, n)
    )
    decimal_ctx = Context(prec=80)
    summaries = {}
    for name, (low, mid_low, mid_high, high) in order_stats.items():
        if isinstance(low, float):
            summaries[name] = ColumnSummary(mid_low / 2 + mid_high / 2, low, high)
            continue
        summary = ColumnSummary(
            decimal_ctx.divide(decimal_ctx.add(mid_low, mid_high), 2), low, high
        )
        is_integral = isinstance(rows.schema[name].dataType, IntegralType)
        summaries[name] = ColumnSummary(*map(int, summary)) if is_integral else summary
    return summaries


def _string_medians(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnSummary]:
    values = rows.selectExpr(
        f"posexplode({array(map(quoted, columns))}) AS (slot, level)"
    )
    level_counts = aggregate(
        values.filter("level IS NOT NULL"), ["slot", "level"], n="count(*)"
    )
    local_counts = level_counts.limit(MAX_LOCAL_LEVELS + 1).collect()
    if len(local_counts) > MAX_LOCAL_LEVELS:
        totals = running_totals(level_counts, ["slot"], [asc("level")], ["n"])
        medians_df = totals.filter(
            "(total_n + 1) DIV 2 BETWEEN running_n - n + 1 AND running_n"
        )
        return {
            columns[row.slot]: ColumnSummary(row.level) for row in medians_df.collect()
        }

    # Python sorts strings by code point, which matches UTF-8 byte order.
    buckets_by_column = defaultdict(list)
    for column_index, level, size in sorted(local_counts):
        buckets_by_column[columns[column_index]].append(_Bucket(level, level, size))
    return {
        name: ColumnSummary(
            _narrow_search(buckets, (sum(b.size for b in buckets) + 1) // 2).low
        )
        for name, buckets in buckets_by_column.items()
    }
