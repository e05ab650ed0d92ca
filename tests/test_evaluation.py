"""Edge case tests for evaluation metrics and linear model scoring."""

from datetime import datetime

import pytest

from propenso.functions.metrics import format_two_decimals
from propenso.operators.evaluation import lift_table, compute_auc_ks, threshold_table
from propenso.operators.linear import LinearModel, find_model, load_model
from propenso.plans import evaluation
from propenso.queries import evaluation as queries
from propenso.queries.evaluation_sql import METRICS_BY_VERSION
from tests.support.brute_force import area_under_curve
from tests.support.compare import assert_matches_sql, assert_rows


def test_format_two_decimals_rounds_exact_value_half_to_even(frame):
    values = sorted(
        {num / denom for denom in (7, 8, 40, 200, 2000) for num in range(denom + 1)}
    )
    formatted_df = frame("x double", zip(values)).selectExpr(
        "x", format_two_decimals("x")
    )
    assert_rows(formatted_df, [(value, f"{value:.2f}") for value in values])


def test_extreme_log_odds_produce_valid_probabilities(frame):
    df = frame("x double", [(1e300,), (-1e300,), (0,), (None,)])
    scored_df = LinearModel(0.0, {"x": 1e10}).score(df, keep=[])
    assert_rows(scored_df, [(1.0, 1), (0.0, 0), (0.5, 1)])


def test_find_model_resolves_short_names(frame):
    training_days = {"aa-1": 1, "aa-2": 3, "bb-1": 3, "cc": 2}
    models_df = frame(
        "model_version string, term string, coefficient double, trained_at timestamp_ntz",
        [
            (version, "intercept", 0.5, datetime(2024, 1, day))
            for version, day in training_days.items()
        ],
    )
    assert load_model(models_df) == LinearModel(0.5, {}, "bb-1")
    versions = [
        find_model(models_df, name).version for name in ("bb", "bb-other", "aa-1", "cc")
    ]
    assert versions == ["bb-1", "bb-1", "aa-1", "cc"]
    for name, message in (("aa", "ambiguous"), ("dd", "not stored")):
        with pytest.raises(LookupError, match=message):
            find_model(models_df, name)


def test_probability_equal_to_threshold_is_predicted_positive(frame):
    df = frame(
        "y int, p double", [(1, step / 20) for step in range(21)] + [(None, 0.5)]
    )
    thresholds_df = threshold_table(df, "y", "p").select(
        "step", "tp", "fn", "specificity"
    )
    assert_rows(thresholds_df, [(step, 21 - step, step, 0.0) for step in range(20)])


def test_auc_counts_ties_as_half(frame, like_a_cluster):
    pairs = [(int(n * 7 % 10 < n % 13), n % 13 / 13) for n in range(400)]
    df = frame("m string, y int, p double", [("model", *pair) for pair in pairs])
    assert compute_auc_ks(df, "y", "p", ["m"]).first().auc == pytest.approx(
        area_under_curve(pairs)
    )


def test_lift_table_with_fewer_than_ten_rows_and_no_positives(frame):
    lift_df = lift_table(
        frame("k int, y int, p double", [(1, 0, 0.2), (2, 0, 0.4)]), "y", "p", "k"
    )
    assert_rows(
        lift_df, [(1, 1, 0, 0.4, 0.0, None, None), (6, 1, 0, 0.2, 0.0, None, None)]
    )


def test_evaluates_versions_in_multiple_passes(spark, tiny, monkeypatch):
    monkeypatch.setattr(evaluation, "MAX_VERSIONS_PER_PASS", 4)
    assert_matches_sql(
        queries.evaluate_linear_versions(spark, tiny), tiny, METRICS_BY_VERSION
    )
