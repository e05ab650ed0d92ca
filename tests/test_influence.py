"""Tests for weight of evidence, model reliance and per-prediction feature contributions."""

import math
import statistics
from collections import Counter

import pytest

from propenso.banking import TARGET
from propenso.operators.histograms import Buckets
from propenso.operators.influence import top_feature_contributions, weight_of_evidence
from propenso.operators.linear import LinearModel
from propenso.plans.diagnostics import weigh_evidence
from propenso.queries import imported
from propenso.queries.shared_sql import TEST_ROWS, TRAINING_ROWS
from tests.support.brute_force import PmmlScorer
from tests.support.compare import assert_rows, get_physical_plan, fetch_records


def test_binary_feature_woe_matches_hand_computed_values(frame):
    rows = [(1, 1)] * 4 + [(0, 1)] + [(0, 0)] * 2 + [(1, None), (1, 2)]
    woe_df = weight_of_evidence(frame("x int, y int", rows), Buckets({}, ["x"]), "y")
    (p1, q1), (p0, q0) = (4.5 / 6, 0.5 / 3), (1.5 / 6, 2.5 / 3)
    iv = (p1 - q1) * math.log(p1 / q1) + (p0 - q0) * math.log(p0 / q0)
    assert_rows(
        woe_df,
        [
            ("x", "1", 4, 0, math.log(p1 / q1), iv),
            ("x", "0", 1, 2, math.log(p0 / q0), iv),
        ],
    )


def test_woe_bins_flags_by_value_and_skewed_features_by_quantile(frame):
    rows = [(n % 2, 10.0**n if n < 10 else 0.0, n % 2) for n in range(30)]
    woe_df = weigh_evidence(
        frame(f"flag int, tail double, {TARGET} int", rows), ["flag", "tail"]
    )
    tail_bins = [("tail", str(n), 1, 1, 10.0 ** (2 * n - 1)) for n in range(1, 6)]
    assert_rows(
        woe_df.drop("weight", "information_value"),
        [
            ("flag", "0", 0, 15, 0.0),
            ("flag", "1", 15, 0, 1.0),
            ("tail", "0", 10, 10, 0.0),
            *tail_bins,
        ],
    )


def test_top_contributions_are_positive_with_ties_broken_by_name(frame):
    model = LinearModel(0.0, {"a": 1.0, "b": -2.0, "c": 0.5, "d": 1.0})
    df = frame(
        "k int, a int, b int, c int, d int",
        [(1, 3, 0, 2, 9), (2, 1, 1, 1, 9), (3, 0, 5, 2, 9), (4, 3, 0, 2, None)],
    )
    contributions_df = top_feature_contributions(
        df, model, {"a": 1.0, "b": 1.0, "c": 1.0}, ["k"], 2
    )
    assert "Exchange" not in get_physical_plan(contributions_df)
    assert_rows(
        contributions_df.drop("probability"),
        [(1, 1, "a", 2.0), (1, 2, "b", 2.0), (3, 1, "c", 0.5)],
    )
    assert top_feature_contributions(df, LinearModel(1.0, {}), {}, ["k"], 2).isEmpty()


@pytest.mark.parametrize(
    "folder", ["tiny", "awkward", "odd_models", "hollow", "empty"], indirect=True
)
def test_reliance_matches_rescoring_with_each_feature_set_to_median(spark, folder):
    latest = fetch_records(
        folder, "FROM model_registry ORDER BY deployed_at, model_version"
    )[-1]
    scorer = PmmlScorer(latest["model"])
    train_rows = fetch_records(folder, TRAINING_ROWS)
    test_rows = fetch_records(folder, f"FROM {TEST_ROWS} WHERE cc_acct_ind IN (0, 1)")
    baseline_preds = [scorer.answer(row)[1] for row in test_rows]
    expected = []
    for feature in {
        scorer.field(p)[0]
        for root in scorer.roots
        for p in root.iter("SimplePredicate")
    }:
        if values := [row[feature] for row in train_rows if row[feature] is not None]:
            median_override = {feature: statistics.median(values)}
            outcomes = Counter(
                (before == row[TARGET], after == row[TARGET])
                for row, before in zip(test_rows, baseline_preds)
                if None
                not in (before, after := scorer.answer(row | median_override)[1])
            )
            n = outcomes.total()
            losses = outcomes[True, False]
            wins = outcomes[False, True]
            expected.append(
                (feature, n, losses + wins, (losses - wins) / n if n else None)
            )
    assert_rows(imported.imported_model_reliance(spark, folder), expected)
