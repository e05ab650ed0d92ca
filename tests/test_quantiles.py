"""Tests for exact medians and order statistics."""

import random
import statistics
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from propenso.operators import quantiles
from propenso.operators.quantiles import ColumnSummary, medians, order_statistics
from propenso.runtime import create_local_dataframe

MAX_DECIMAL = Decimal("9999999999999999.99")
CENT = Decimal("0.01")


@pytest.mark.parametrize(
    "kind, values, median",
    [
        ("int", [1, 2, 3, 10], 2),
        ("int", [-4, -3, None], -3),
        ("bigint", [2**63 - 1, 2**63 - 3, -(2**63), 2**63 - 1], 2**63 - 2),
        ("decimal(18,2)", [Decimal("1.01"), Decimal("1.02")], Decimal("1.015")),
        (
            "decimal(18,2)",
            [MAX_DECIMAL, MAX_DECIMAL - CENT, MAX_DECIMAL - 2 * CENT],
            MAX_DECIMAL - CENT,
        ),
        ("double", [1e-300, 2e-300, 1e300, float("nan")], 2e-300),
        ("double", [None, None], None),
        ("string", ["b", "a", "", "B", None, "a"], "a"),
        ("string", ["𝐂", "Ｃ"], "Ｃ"),
        ("string", [], None),
    ],
)
def test_median_by_data_type(frame, kind, values, median):
    assert medians(frame(f"x {kind}", zip(values)), ["x"])["x"].median == median


def test_medians_of_mixed_type_columns(frame):
    rows = [(n, Decimal(n) / 4, n / 8, str(n)) for n in range(1, 5)]
    assert medians(
        frame("a int, b decimal(9,2), c double, d string", rows), list("abcd")
    ) == {
        "a": ColumnSummary(2, 1, 4),
        "b": ColumnSummary(Decimal("0.625"), Decimal("0.25"), 1),
        "c": ColumnSummary(0.3125, 0.125, 0.5),
        "d": ColumnSummary("2"),
    }


def test_median_is_exact_for_clustered_values_requiring_multiple_scans(frame):
    rng = random.Random(1)
    values = [1 + rng.random() * 10 ** -rng.randrange(15) for _ in range(2001)]
    assert medians(frame("x double", zip(values)), ["x"])[
        "x"
    ].median == statistics.median(values)


def test_high_cardinality_string_median_uses_distributed_sort(
    frame, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(quantiles, "MAX_LOCAL_LEVELS", 5)
    rows = [(f"level {n % 97}", "hot" if n % 3 else f"rare {n}") for n in range(600)]
    summaries = medians(frame("a string, b string", rows), ["a", "b"])
    assert [summary.median for summary in summaries.values()] == [
        *map(statistics.median_low, zip(*rows))
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.integers(-(2**63), 2**63 - 1) | st.integers(1000, 1020),
        min_size=1,
        max_size=9,
    )
)
def test_order_statistics_are_exact_for_every_rank(spark, values):
    df = create_local_dataframe(spark, zip(values), "x bigint")
    assert order_statistics(df, ["x"], lambda n: range(1, n + 1)) == {
        "x": sorted(values)
    }
