"""Tests for imputation, binning, encoding and scaling."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from propenso.functions.sql import literal
from propenso.operators.scaling import MinMaxScaling
from propenso.operators.transforms import (
    MEDIAN,
    Bins,
    Fill,
    OneHot,
    Recode,
    TableTransform,
    fitted_from_document,
    fitted_to_document,
)
from tests.support.compare import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    "value",
    [
        -(2**63),
        -1e-7,
        0.1 + 0.2,
        float("-inf"),
        Decimal("-0.005"),
        "",
        "plain text",
        # SQL injection-style input that would break out of an unescaped string literal.
        "'); -- \\ ${spark.app.name} \n",
        date(2024, 2, 29),
        datetime(2024, 3, 31, 2, 30, 0, 1),
        [1, None],
    ],
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_bins_are_one_based_and_clamp_out_of_range_values(frame):
    transform = TableTransform(["x"], [Bins("x", "bin", 4, fill=MEDIAN)])
    fitted = transform.fit(frame("x double", [(0,), (60,), (100,)]))
    expected = [
        (-1e300, 1),
        (0, 1),
        (24.9, 1),
        (25, 2),
        (None, 3),
        (100, 4),
        (1e300, 4),
    ]
    expected = [
        (x if x is None else float(x), bin_number) for x, bin_number in expected
    ]
    result_df = transform.apply(frame("x double", [(x,) for x, _ in expected]), fitted)
    assert_rows(result_df, expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_transform_handles_constant_and_all_null_columns(frame):
    steps = [
        Bins("same", "a", 10, fill=MEDIAN),
        Bins("none", "b", 10, fill=MEDIAN),
        Fill("none"),
    ]
    df = frame("same int, none int", [(7, None), (None, None)])
    assert_rows(TableTransform([], steps).fit_apply(df), [(1, None, None)] * 2)


def test_each_step_reads_original_column(frame):
    steps = [
        Recode("home state", {"CA": "west"}, "OTHER"),
        OneHot("home state", {"CA": "is `CA`", "OTHER": "is.other"}),
    ]
    df = frame("`home state` string", [("CA",), ("ca",), (None,)])
    result_df = TableTransform([], steps).fit_apply(df)
    assert result_df.columns == ["home state", "is `CA`", "is.other"]
    assert_rows(result_df, [("west", 1, 0), ("OTHER", 0, 0), ("OTHER", 0, 0)])


def test_fitted_values_round_trip_through_json(frame):
    rows = [
        (Decimal("9999999999999999.98"), 1, "é"),
        (Decimal("9999999999999999.99"), 2, "ü"),
    ]
    transform = TableTransform([], [Fill("a"), Fill("b"), Fill("c")])
    fitted = transform.fit(frame("a decimal(18,2), b int, c string", rows))
    assert fitted["a"].median == Decimal("9999999999999999.985")
    assert (
        fitted_from_document(json.loads(json.dumps(fitted_to_document(fitted))))
        == fitted
    )


def test_deserialized_scaling_applies_to_new_data(frame):
    schema = "x int, same int, none int"
    fitted = MinMaxScaling.fit(
        frame(schema, [(10, 5, None), (20, 5, None)]), ["x", "same", "none"]
    )
    scaling = MinMaxScaling.from_document(json.loads(json.dumps(fitted.to_document())))
    df = frame(schema, [(25, 6, 1), (None, None, None)])
    assert_rows(scaling.apply(df, keep=[]), [(1.5, 0.0, None), (None, None, None)])
