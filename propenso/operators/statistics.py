"""Descriptive statistics. Each operator processes all its columns in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from propenso.functions.sql import array, literal, alias_expressions, quoted, struct
from propenso.operators.slots import (
    as_doubles,
    unpivot_to_slots,
    lookup_by_slot,
    fill_missing_slots,
)
from propenso.runtime import aggregate

# The rank error of a KLL sketch of this size is below 0.0002 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_384
# A HyperLogLog sketch with 2**15 registers has a relative standard error of 0.6%.
_DISTINCT_SKETCH_BITS = 15
# Per-partition sketches are first merged into this many buckets, so no single task merges them all.
_LANES = 256

# Merging partial moments can give a constant column a slightly non-zero variance.
_VARIANCE = "if(min(value) = max(value), 0D, var_pop(value))"

STATISTICS = {
    "nulls": "nulls",
    "cnt": "cnt",
    "min": "min",
    "max": "max",
    "mean": "sum / n",
    "sum": "sum",
    "uss": "uss",
    "css": "var * n",
    "var": "var",
    "std": "sqrt(var)",
    "ste": "sqrt(var) / sqrt(n)",
    "cv": "try_divide(100 * sqrt(var), sum / n)",
    "skew": "try_divide(cubes * n, (n - 1) * (n - 2))",
    "kurt": """try_divide(fourths * n * (n + 1), (n - 1) * (n - 2) * (n - 3))
        - try_divide(3 * (n - 1) * (n - 1), (n - 2) * (n - 3))""",
}


def describe(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of STATISTICS per group and `column_name`, with null where undefined.

    `uss` and `css` are the uncorrected and corrected sums of squares, `ste` is the standard error
    of the mean, `cv` is the coefficient of variation in percent and `var` is the population
    variance. `skew` and `kurt` apply sample-size corrections to values standardised by the
    population standard deviation, so they differ from Spark's `skewness` and `kurtosis`. Decimal
    columns are summed exactly, so amounts that cancel out have a mean of zero and a null `cv`.
    """
    decimal_columns = [
        name for name in columns if isinstance(rows.schema[name].dataType, DecimalType)
    ]
    branches = "".join(
        f" WHEN {columns.index(name)} THEN _money_{i}"
        for i, name in enumerate(decimal_columns)
    )
    exact_sum = (
        f"double(try_sum(CASE slot{branches} END))" if decimal_columns else "NULL"
    )
    decimal_exprs = [
        f"{quoted(name)} AS _money_{i}" for i, name in enumerate(decimal_columns)
    ]
    moments_df = aggregate(
        unpivot_to_slots(rows, as_doubles(columns), [*map(quoted, by), *decimal_exprs]),
        [*by, "slot"],
        nulls="count(*) - count(value)",
        cnt="count(value)",
        n="nullif(double(count(value)), 0)",
        min="min(value)",
        max="max(value)",
        sum=f"coalesce({exact_sum}, sum(value))",
        uss="sum(value * value)",
        var=_VARIANCE,
        cubes="if(min(value) < max(value), skewness(value) * count(value), NULL)",
        fourths="if(min(value) < max(value), (kurtosis(value) + 3) * count(value), NULL)",
    )
    if not by:
        moments_df = fill_missing_slots(moments_df, len(columns), ["nulls", "cnt"])
    name_expr = f"{lookup_by_slot(columns)} AS column_name"
    return moments_df.selectExpr(
        *map(quoted, by), name_expr, *alias_expressions(STATISTICS)
    )


def ranges(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float | None, float | None]]:
    """Return each column's (min, max) as doubles, or (None, None) if it has no non-null values."""
    long_df = unpivot_to_slots(rows, as_doubles(columns))
    results = aggregate(
        long_df, ["slot"], low="min(value)", high="max(value)"
    ).collect()
    return dict.fromkeys(columns, (None, None)) | {
        columns[slot]: (low, high) for slot, low, high in results
    }


def means(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, omitting columns with no non-null values."""
    if not columns:
        return {}
    results = aggregate(
        unpivot_to_slots(rows, as_doubles(columns)), ["slot"], mean="avg(value)"
    ).collect()
    return {columns[slot]: mean for slot, mean in results if mean is not None}


def frequencies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `frequency` of each non-null `category` (cast to string) per `column_name`."""
    long_df = unpivot_to_slots(
        rows, (f"string({quoted(column)})" for column in columns)
    )
    counts_df = aggregate(
        long_df.filter("value IS NOT NULL"), ["slot", "value"], frequency="count(*)"
    )
    return counts_df.selectExpr(
        f"{lookup_by_slot(columns)} AS column_name", "value AS category", "frequency"
    )


def count_distinct_ids(rows: DataFrame, column: str, output_column: str) -> DataFrame:
    """Return a single row with the exact distinct count of an integer column.

    Each range of 64 values is shuffled as one bitmap. Sequential IDs therefore cost a small
    fraction of a regular distinct count, while sparse IDs cost about the same.
    """
    id_expr = quoted(column)
    bits_df = rows.selectExpr(
        f"{id_expr} >> 6 AS run", f"shiftleft(1L, int({id_expr} & 63)) AS bit"
    )
    bitmaps_df = aggregate(bits_df, ["run"], mask="bit_or(bit)")
    return aggregate(
        bitmaps_df, [], **{output_column: "coalesce(sum(bit_count(mask)), 0)"}
    )


def approximate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return a quantile `estimate` per `column_name`, group and `pct`, with exact `nulls` and `cnt`.

    Each estimate is a value from the column, with a rank error well under 0.1% of `cnt`.
    """
    sketches_df = _sketch_columns(
        rows,
        as_doubles(columns),
        by,
        build=f"kll_sketch_agg_double({{}}, {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double({{}}, {_QUANTILE_SKETCH_SIZE})",
    )
    ranks = literal([percentile / 100 for percentile in percentiles])
    estimates_expr = f"if(cnt > 0, kll_sketch_get_quantile_double(sketch, {ranks}), NULL) AS estimates"
    estimates_df = sketches_df.selectExpr(
        *map(quoted, by), "slot", "nulls", "cnt", estimates_expr
    )
    if not by:
        estimates_df = fill_missing_slots(estimates_df, len(columns), ["nulls", "cnt"])
    return estimates_df.selectExpr(
        "*", f"posexplode({literal(percentiles)}) AS (at, pct)"
    ).selectExpr(
        f"{lookup_by_slot(columns)} AS column_name",
        *map(quoted, by),
        "pct",
        "nulls",
        "cnt",
        "estimates[at] AS estimate",
    )


def approximate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact non-null `cnt` and a `distinct_estimate` for each column, of any type."""
    sketches_df = _sketch_columns(
        rows,
        [
            f"if({name} IS NULL, NULL, xxhash64({name}))"
            for name in map(quoted, columns)
        ],
        by=(),
        build=f"hll_sketch_agg({{}}, {_DISTINCT_SKETCH_BITS})",
        merge="hll_union_agg({})",
    )
    estimate_expr = "least(cnt, hll_sketch_estimate(sketch)) AS distinct_estimate"
    estimates_df = sketches_df.selectExpr("slot", "cnt", estimate_expr)
    filled_df = fill_missing_slots(
        estimates_df, len(columns), ["cnt", "distinct_estimate"]
    )
    return filled_df.selectExpr(
        f"{lookup_by_slot(columns)} AS column_name", "cnt", "distinct_estimate"
    )


def compare_means(
    rows: DataFrame, columns: Sequence[str], cohorts: dict[str, str]
) -> DataFrame:
    """Return each column's count and mean in two cohorts, and the standardised mean difference.

    `cohorts` maps each cohort's name to the SQL predicate that selects its rows.
    """
    branches = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(cohorts.values())
    )
    cohorts_df = rows.selectExpr("*", f"CASE {branches} END AS side").filter(
        "side IS NOT NULL"
    )
    moments_df = aggregate(
        unpivot_to_slots(cohorts_df, as_doubles(columns), ["side"]),
        ["slot", "side"],
        cnt="count(value)",
        mean="avg(value)",
        var=_VARIANCE,
    )
    pivot_exprs = {
        f"{name}_{metric}": f"max({metric}) FILTER (WHERE side = {i})"
        for metric in ("cnt", "mean")
        for i, name in enumerate(cohorts)
    }
    first, second = cohorts
    wide_df = aggregate(
        moments_df, ["slot"], **pivot_exprs, pooled_std="sqrt(sum(var) / 2)"
    )
    return fill_missing_slots(
        wide_df, len(columns), [f"{first}_cnt", f"{second}_cnt"]
    ).selectExpr(
        f"{lookup_by_slot(columns)} AS column_name",
        *pivot_exprs,
        f"try_divide({first}_mean - {second}_mean, pooled_std) AS std_difference",
    )


def screen_for_leakage(
    rows: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Check for target leakage by measuring each column's association with a 0/1 label.

    A column is flagged `one_sided` if it is non-zero in only one class, so that any non-zero value
    reveals the label.
    """
    labelled_df = rows.filter(f"{quoted(label)} IN (0, 1)")
    long_df = unpivot_to_slots(
        labelled_df, as_doubles(columns), [f"{quoted(label)} AS label"]
    )
    has_variance = "min(value) < max(value) AND min(label) < max(label)"
    pearson = (
        "try_divide(covar_pop(value, label), stddev_pop(value) * stddev_pop(label))"
    )
    metrics = {
        "cnt": "count(*)",
        "correlation": f"if({has_variance}, {pearson}, NULL)",
        "nonzero_positives": "count_if(value != 0 AND label = 1)",
        "nonzero_negatives": "count_if(value != 0 AND label = 0)",
    }
    metrics_df = aggregate(long_df.filter("value IS NOT NULL"), ["slot"], **metrics)
    count_columns = ["cnt", "nonzero_positives", "nonzero_negatives"]
    return fill_missing_slots(metrics_df, len(columns), count_columns).selectExpr(
        f"{lookup_by_slot(columns)} AS column_name",
        *metrics,
        "(nonzero_positives = 0) != (nonzero_negatives = 0) AS one_sided",
    )


def _sketch_columns(
    rows: DataFrame, exprs: Sequence[str], by: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Compute `nulls`, `cnt` and a `sketch` per group and slot.

    `build` and `merge` are SQL templates. Looking up sketches by grouping key is slow, so they are
    built per column first and only then unpivoted into slots.
    """
    slot_exprs = {f"value_{i}": expr for i, expr in enumerate(exprs)}
    group_keys = list(map(quoted, by))
    bucketed_df = rows.selectExpr(
        *group_keys,
        *alias_expressions(slot_exprs),
        f"spark_partition_id() % {_LANES} AS lane",
    )
    summaries = array(
        struct({"cnt": f"count({name})", "sketch": build.format(name)})
        for name in slot_exprs
    )
    partial_df = aggregate(
        bucketed_df, [*by, "lane"], size="count(*)", summaries=summaries
    )
    return aggregate(
        partial_df.selectExpr(
            *group_keys, "size", "posexplode(summaries) AS (slot, summary)"
        ),
        [*by, "slot"],
        nulls="sum(size - summary.cnt)",
        cnt="sum(summary.cnt)",
        sketch=merge.format("summary.sketch"),
    )
