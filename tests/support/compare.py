"""Helpers for comparing query results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from propenso.banking import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each banking and corpus table in the directory."""
    conn = duckdb.connect()
    for name in (*SCHEMAS, "documents", "embeddings"):
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(name)
    return conn


def fetch_records(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    with connect(data_dir) as conn:
        result = conn.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same column names and rows as the DuckDB query."""
    with connect(data_dir) as conn:
        expected = conn.sql(query)
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def assert_rows(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates. Doubles use relative tolerance."""
    actual_rows = sorted(map(tuple, actual.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        matches = (
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(
            matches
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffle_records(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""
    df.collect()
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type == "InMemoryTableScanExec":
            stack.append(node.relation().cachedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float | int | Decimal):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    float_key = [v if isinstance(v, float) else -math.inf for v in row]
    return exact_key, float_key
