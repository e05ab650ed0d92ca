"""Compute histograms and count new data against previously fitted bins."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ByteType, IntegerType, IntegralType, ShortType

from propenso.functions.sql import quoted
from propenso.operators.slots import unpivot_to_slots, lookup_by_slot
from propenso.operators.statistics import ranges
from propenso.runtime import aggregate, create_local_dataframe

MAX_BINS = 10
BELOW, ABOVE, MISSING = "below", "above", "null"


def bin_edges(low: float | None, high: float | None, is_integral: bool) -> list[float]:
    """Return equal-width bin edges. An empty column gets no bins and a constant column gets one.

    Integer columns have a minimum bin width of 1. For other columns, edges are rounded to two
    decimal places and the outer edges are extended as needed to include the minimum and maximum.
    """
    if low is None:
        return []
    num_bins = (
        1
        if low == high
        else int(min(MAX_BINS, high - low)) if is_integral else MAX_BINS
    )
    edges = [low + step * ((high - low) / num_bins) for step in range(num_bins)] + [
        high
    ]
    if is_integral:
        return edges
    scaled_edges = [math.floor(100 * edge + 0.5) for edge in edges]
    scaled_edges[0] -= scaled_edges[0] / 100 > low
    scaled_edges[-1] += scaled_edges[-1] / 100 < high
    first, *inner, last = (scaled_edge / 100 for scaled_edge in scaled_edges)
    # Very large doubles are more than 0.01 apart, so extending the edges may have had no effect.
    return [min(first, low), *inner, max(last, high)]


def bin_edges_by_column(
    df: DataFrame, column_ranges: Mapping[str, tuple]
) -> dict[str, list[float]]:
    """Return bin edges for columns of `df`, given their (min, max) ranges."""
    return {
        column: bin_edges(
            low, high, isinstance(df.schema[column].dataType, IntegralType)
        )
        for column, (low, high) in column_ranges.items()
    }


@dataclass(frozen=True)
class Buckets:
    """Fixed bin edges for continuous columns, plus the categorical columns to count by value.

    Each bin includes its lower edge. The last bin also includes its upper edge.
    """

    edges: Mapping[str, Sequence[float]]
    categorical: Sequence[str] = ()

    @classmethod
    def fit(cls, df: DataFrame, continuous_cols: Sequence[str]) -> "Buckets":
        """Fit bins to the range of each continuous column in `df`."""
        return cls(bin_edges_by_column(df, ranges(df, continuous_cols)))

    def count(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute `row_count` for each observed `column_name` and `bucket` in one scan.

        A bucket is a bin number or categorical value cast to string, or BELOW, ABOVE or MISSING.
        """
        columns = [*self.edges, *self.categorical]
        # Group by numeric codes where possible, which is several times faster than by strings.
        int_types = (ByteType, ShortType, IntegerType)
        string_cols = [
            c
            for c in self.categorical
            if not isinstance(df.schema[c].dataType, int_types)
        ]
        value_exprs = [
            "double(NULL)" if c in string_cols else f"double({quoted(c)})"
            for c in columns
        ]
        level_clauses = "".join(
            f" WHEN {columns.index(c)} THEN string({quoted(c)})" for c in string_cols
        )
        group_keys = list(map(quoted, by))
        is_binned = f"slot < {len(self.edges)}"
        unpivoted_df = unpivot_to_slots(
            df,
            value_exprs,
            [*group_keys, *(quoted(c) for c in string_cols if c not in by)],
        )
        encoded_df = unpivoted_df.selectExpr(
            *group_keys,
            "slot",
            f"if({is_binned} AND value IS NOT NULL, {self._bin_of('value')}, int(value)) AS code",
            (
                f"CASE slot{level_clauses} END AS level"
                if string_cols
                else "int(NULL) AS level"
            ),
        )
        bucket_expr = f"""CASE WHEN {is_binned} AND code = 0 THEN '{BELOW}'
            WHEN {is_binned} AND code = -1 THEN '{ABOVE}'
            ELSE coalesce(string(code), string(level), '{MISSING}') END AS bucket"""
        counts_df = aggregate(
            encoded_df, [*by, "slot", "code", "level"], row_count="count(*)"
        )
        return counts_df.selectExpr(
            *group_keys,
            f"{lookup_by_slot(columns)} AS column_name",
            bucket_expr,
            "row_count",
        )

    def bins(self, spark: SparkSession, open_ended: bool = False) -> DataFrame:
        """Return one row per bin with its 1-based number and edges.

        `open_ended` adds an underflow bin (bin 0) and a final overflow bin for out-of-range values.
        """
        bin_rows = [
            (column, bin_number, lower, upper)
            for column, edges in self.edges.items()
            for bin_number, (lower, upper) in enumerate(pairwise([None, *edges, None]))
            if open_ended or None not in (lower, upper)
        ]
        schema = "column_name string, bin int, lower_edge double, upper_edge double"
        return create_local_dataframe(spark, bin_rows, schema)

    def histograms(self, df: DataFrame, open_ended: bool = False) -> DataFrame:
        """Return the `row_count` of every bin, including empty bins.

        For data the edges were not fitted on, set `open_ended` so out-of-range values are counted.
        """
        bucket_expr = f"""CASE WHEN upper_edge IS NULL THEN '{ABOVE}'
            WHEN lower_edge IS NULL THEN '{BELOW}' ELSE string(bin) END AS bucket"""
        bins_df = (
            self.bins(df.sparkSession, open_ended)
            .selectExpr("*", bucket_expr)
            .coalesce(1)
        )
        # A join here would make Spark infer a filter that recomputes the bin for every value.
        combined_df = (
            Buckets(self.edges).count(df).unionByName(bins_df, allowMissingColumns=True)
        )
        bin_exprs = {
            name: f"max({name})" for name in ("bin", "lower_edge", "upper_edge")
        }
        counts_df = aggregate(
            combined_df,
            ["column_name", "bucket"],
            **bin_exprs,
            row_count="coalesce(sum(row_count), 0)",
        )
        return counts_df.filter("bin IS NOT NULL").drop("bucket")

    def _bin_of(self, value_expr: str) -> str:
        """Build the bin number expression for continuous slots: 0 on underflow, -1 on overflow."""
        slot_edges = [edges or [-math.inf] * 2 for edges in self.edges.values()] or [
            [0.0, 0.0]
        ]
        # Pad the inner edges with infinity so each column's last bin matches all remaining values.
        upper_edges = zip_longest(
            *([*edges[1:-1], math.inf] for edges in slot_edges), fillvalue=math.inf
        )
        bin_clauses = (
            f"WHEN {value_expr} < {lookup_by_slot(upper)} THEN {bin_number}"
            for bin_number, upper in enumerate(upper_edges, 1)
        )
        return f"""CASE WHEN {value_expr} < {lookup_by_slot(edges[0] for edges in slot_edges)} THEN 0
            WHEN {value_expr} > {lookup_by_slot(edges[-1] for edges in slot_edges)} THEN -1
            {" ".join(bin_clauses)} END"""
