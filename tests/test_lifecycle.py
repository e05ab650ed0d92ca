"""Tests for the model lifecycle: PMML deployment, versioning and monthly retraining."""

import json
from datetime import date

import numpy as np
import pytest

from propenso.banking import (
    MODEL_INPUTS,
    LEAK_FREE_INPUTS,
    LINEAR_MODELS,
    PREDICTIONS,
    MODEL_REGISTRY,
    SNAPSHOT,
    SNAPSHOT_SPLIT,
    TARGET,
    TEST,
    TRAIN,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.plans.evaluation import evaluate
from propenso.plans.journey import train_and_deploy
from propenso.plans.lifecycle import introduce_version, retrain_monthly
from propenso.plans.profiling import load_profile
from propenso.plans.scoring import load_latest_linear_model, stored_model
from propenso.plans.split import define_snapshot_view
from propenso.queries import lifecycle
from propenso.queries.evaluation_sql import METRICS_BY_VERSION
from propenso.queries.profiles_sql import TRAINING_BINS
from propenso.queries.shared_sql import LATEST_UPDATES, TEST_ROWS, TRAINING_ROWS
from tests.support import brute_force as brute
from tests.support.compare import assert_rows, fetch_records


def usable(rows, inputs):
    return [
        r
        for r in rows
        if r[TARGET] in (0, 1) and all(r[name] is not None for name in inputs)
    ]


def predict_probabilities(model, rows):
    return 1 / (
        1
        + np.exp(-brute.build_design_matrix(rows, model.terms[1:]) @ model.coefficients)
    )


def assert_profiles_share_edges(bank, version):
    baseline = load_profile(bank, version).buckets()
    for stage in ("evaluation", "scoring"):
        assert load_profile(bank, version, stage).buckets() == baseline


def test_deployed_pmml_scores_match_trained_model(spark, regular):
    bank = open_bank_warehouse(spark, regular)
    views = define_snapshot_view(bank, TRAIN), define_snapshot_view(bank, TEST)
    options = {
        "model_version": "v9-trial",
        "preserve": ["cust_id"],
        "class_path": "$.result.class",
    }
    scored = {
        row.cust_id: row
        for row in train_and_deploy(bank, SNAPSHOT, *views, **options).collect()
    }

    *previous_entries, latest_entry = (
        bank.read(MODEL_REGISTRY).orderBy("deployed_at", "model_version").collect()
    )
    source_entries = fetch_records(
        regular, "FROM model_registry ORDER BY deployed_at, model_version"
    )
    assert [row.asDict() for row in previous_entries] == source_entries
    scorer = brute.PmmlScorer(latest_entry.model)
    for row in fetch_records(regular, "FROM feature_snapshot"):
        actual, (probability, predicted) = scored[row["cust_id"]], scorer.answer(row)
        assert (actual.probability, actual.trained_probability) == pytest.approx(
            [probability] * 2
        )
        assert (
            json.loads(actual.score_result)["result"]["class"]
            == actual.prediction
            == predicted
        )
    test_rows = usable(fetch_records(regular, TEST_ROWS), [])
    accuracy = np.mean(
        [scored[row["cust_id"]].prediction == row[TARGET] for row in test_rows]
    )
    assert {(row.model_version, row.test_accuracy) for row in scored.values()} == {
        ("v9-trial", accuracy)
    }
    assert (
        bank.reports("v9-trial").read_json("metrics.json")["Accuracy"]
        == f"{accuracy:.2f}"
    )
    assert_profiles_share_edges(bank, "v9-trial")
    with pytest.raises(ValueError, match="already taken"):
        train_and_deploy(bank, SNAPSHOT, *views, **options)


def test_new_model_is_loaded_compared_and_scored_under_same_version(spark, regular):
    bank = open_bank_warehouse(spark, regular)
    tables = map(bank.read, (SNAPSHOT, SNAPSHOT_SPLIT, FEATURE_UPDATES))
    result_df = introduce_version(bank, *tables, version="0a-summer")

    model = brute.fit_logistic_regression(
        usable(fetch_records(regular, TRAINING_ROWS), MODEL_INPUTS), MODEL_INPUTS
    )
    test_rows = usable(fetch_records(regular, TEST_ROWS), MODEL_INPUTS)
    y_true = np.array([row[TARGET] for row in test_rows])
    y_pred = predict_probabilities(model, test_rows) >= 0.5
    metrics = np.mean(y_true == y_pred), 2 * y_true @ y_pred / (y_true + y_pred).sum()
    scoring_rows = [
        row
        for row in fetch_records(regular, LATEST_UPDATES)
        if None not in map(row.get, MODEL_INPUTS)
    ]
    bounds_sql = f"""SELECT column_name, min(lower_edge), max(upper_edge)
        FROM ({TRAINING_BINS}) GROUP BY 1"""
    bounds = [list(row.values()) for row in fetch_records(regular, bounds_sql)]
    out_of_range = sum(
        any(not low <= row[name] <= high for name, low, high in bounds)
        for row in scoring_rows
    )
    new_version_row = (
        "0a-summer",
        True,
        len(test_rows),
        *metrics,
        len(scoring_rows),
        predict_probabilities(model, scoring_rows).mean(),
        out_of_range,
    )
    other_versions_sql = f"""SELECT model_version, false, tp + fp + fn + tn, accuracy, f1_score
        FROM ({METRICS_BY_VERSION})"""
    expected = [
        new_version_row,
        *(
            (*row.values(), None, None, None)
            for row in fetch_records(regular, other_versions_sql)
        ),
    ]
    assert_rows(result_df, expected)

    assert (
        load_latest_linear_model(bank)
        == stored_model(bank, "0a")
        == stored_model(bank, "0a-summer")
    )
    assert bank.read(PREDICTIONS).count() == len(scoring_rows)
    evaluate(bank, define_snapshot_view(bank, TEST), LINEAR_MODELS)
    for version, _, _, accuracy, *_ in expected:
        assert (
            bank.reports(version).read_json("metrics.json")["Accuracy"]
            == f"{accuracy:.2f}"
        )
    assert_profiles_share_edges(bank, "0a-summer")


def test_swapping_labels_negates_coefficients(bank):
    tables = list(map(bank.read, (SNAPSHOT, SNAPSHOT_SPLIT, FEATURE_UPDATES)))
    for version, *labels in (("holds", "1", "0"), ("lacks", "0", "1")):
        introduce_version(
            bank, *tables, "sv_acct_ind", *labels, version, ["age_bins", "sv_acct_ind"]
        )
    original, swapped = (
        stored_model(bank, version).coefficients for version in ("holds", "lacks")
    )
    assert original == pytest.approx({"age_bins": -swapped["age_bins"]})


def test_monthly_retraining_fits_on_history_and_evaluates_on_current_month(
    spark, regular
):
    latest_clause = """QUALIFY row_number()
        OVER (PARTITION BY cust_id ORDER BY computed_at DESC, update_id DESC) = 1"""
    train_filter = "cust_id IN (SELECT cust_id FROM feature_split WHERE split_id = 1)"
    expected, models = [], []
    for month in (date(2025, number, 1) for number in range(1, 7)):
        history_sql = f"""FROM feature_snapshot UNION ALL BY NAME
            (FROM feature_updates WHERE computed_at < '{month}')"""
        train_rows = usable(
            fetch_records(
                regular, f"FROM ({history_sql}) WHERE {train_filter} {latest_clause}"
            ),
            LEAK_FREE_INPUTS,
        )
        models.append(brute.fit_logistic_regression(train_rows, LEAK_FREE_INPUTS))
        holdout_sql = f"FROM feature_updates WHERE month(computed_at) = {month.month} AND NOT {train_filter}"
        test_rows = usable(
            fetch_records(regular, f"{holdout_sql} {latest_clause}"), LEAK_FREE_INPUTS
        )
        y_true = np.array([row[TARGET] for row in test_rows])
        metrics = []
        for y_prob in (
            predict_probabilities(model, test_rows) for model in (models[-1], models[0])
        ):
            likelihoods = np.maximum(np.where(y_true, y_prob, 1 - y_prob), 1e-15)
            metrics += [-np.log(likelihoods).mean(), np.mean(y_true == (y_prob >= 0.5))]
        expected.append((month, len(train_rows), len(test_rows), *metrics))

    bank = open_bank_warehouse(spark, regular)
    for _ in range(2):
        result_df = retrain_monthly(
            bank, *map(bank.read, (SNAPSHOT, SNAPSHOT_SPLIT, FEATURE_UPDATES))
        )
        assert_rows(result_df, expected, tolerance=1e-6)
    assert load_latest_linear_model(bank).version == "monthly202506"
    assert bank.read("model_monthly202503_rpt").first().converged
    assert load_profile(bank, "monthly202503").num_rows >= expected[2][1]


@pytest.mark.parametrize("folder", ["hollow", "empty"], indirect=True)
def test_tables_without_usable_rows(spark, folder):
    months = fetch_records(
        folder,
        "SELECT DISTINCT date_trunc('month', computed_at)::DATE FROM feature_updates",
    )
    expected = [(*month.values(), 0, 0, None, None, None, None) for month in months]
    assert_rows(lifecycle.monthly_retrain(spark, folder), expected)
    latest_df = lifecycle.model_lifecycle(spark, folder).filter("is_latest")
    assert_rows(
        latest_df.select("model_version", "test_rows", "out_of_range"), [("new", 0, 0)]
    )
