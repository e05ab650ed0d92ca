"""Tests for logistic regression and its diagnostics against closed-form and brute-force results."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression

from propenso.banking import (
    MODEL_INPUTS,
    LEAK_FREE_INPUTS,
    TARGET,
    TRAIN,
    open_bank_warehouse,
)
from propenso.operators import design, selection
from propenso.operators.collinearity import Collinearity
from propenso.operators.logistic import fit_one
from propenso.plans.split import read_snapshot_split
from propenso.plans.training import fit_by_state, fit_propensity
from propenso.queries import training
from propenso.queries.features_sql import MERGED_FEATURES
from propenso.queries.shared_sql import TRAINING_ROWS
from tests.support import brute_force as brute
from tests.support.compare import assert_rows, fetch_records
from tests.support.faults import lose_executor_data

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["regular", "awkward"], indirect=True
)
TOLERANCE = 1e-7


def training_rows(folder, inputs):
    return brute.filter_complete_rows(fetch_records(folder, TRAINING_ROWS), inputs)


@pytest.fixture
def fit(frame):
    def fit_rows(rows):
        inputs = [f"x{i}" for i in range(len(rows[0]) - 1)]
        schema = ", ".join([*(f"{name} double" for name in inputs), f"{TARGET} int"])
        return fit_propensity(frame(schema, rows).coalesce(2), inputs)

    return fit_rows


def generate_noisy_rows(count, seed=3):
    rng = random.Random(seed)
    pairs = [(rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(count)]
    return [(a, b, int(rng.random() < 1 / (1 + math.exp(b - 2 * a)))) for a, b in pairs]


def test_binary_feature_coefficient_equals_log_odds_ratio(fit):
    a, b, c, d = 30, 10, 15, 45
    model = fit([(1, 1)] * a + [(1, 0)] * b + [(0, 1)] * c + [(0, 0)] * d)
    assert model.converged
    assert model.coefficients == pytest.approx(
        [math.log(c / d), math.log(a * d / (b * c))]
    )
    assert model.std_errors[1] == pytest.approx(
        math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    )


def test_matches_spark_ml(frame, fit):
    rows = generate_noisy_rows(400)
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        frame("a double, b double, label int", rows).coalesce(1)
    )
    spark_model = GeneralizedLinearRegression(family="binomial", tol=1e-12).fit(
        features_df
    )
    *std_errors, intercept_std_error = spark_model.summary.coefficientStandardErrors
    model = fit(rows)
    assert model.coefficients == pytest.approx(
        [spark_model.intercept, *spark_model.coefficients]
    )
    assert model.std_errors == pytest.approx([intercept_std_error, *std_errors])


def test_excludes_constant_features_and_invalid_rows(fit):
    rows = [(a, 7, label) for a, _, label in generate_noisy_rows(100)]
    model = fit(rows + [(None, 8, 1), (0.5, 9, None), (0.5, 9, 2)])
    assert (model.names, model.rows) == (["intercept", "x0"], 100)


def test_fit_is_invariant_to_feature_shift_and_scale(fit):
    rows = [(int(a * 64) / 64, b, label) for a, b, label in generate_noisy_rows(300)]
    baseline = fit(rows)
    transformed = fit([(a + 1e9, b * 1e-12, label) for a, b, label in rows])
    assert transformed.converged
    assert transformed.z[1:] == pytest.approx(baseline.z[1:])
    assert transformed.log_likelihood == pytest.approx(baseline.log_likelihood)


def test_correctly_classified_outlier_does_not_change_coefficients(fit):
    rows = generate_noisy_rows(300)
    model = fit([*rows, (1e7, 0, 1)])
    assert model.converged
    assert model.coefficients == pytest.approx(fit(rows).coefficients)


@pytest.mark.parametrize(
    "rows",
    [
        [(x, int(x > 4)) for x in range(10)],
        [(0, 0), (0, 1), (0, 0), (1, 1), (3, 1)],
        [(x, 1) for x in range(5)],
        [(a, 2 * a + 1, label) for a, _, label in generate_noisy_rows(60)],
    ],
    ids=["separated", "partly separated", "one class", "dependent inputs"],
)
def test_reports_no_unique_finite_mle_and_still_fits_data(fit, rows, caplog):
    model = fit(rows)
    assert not model.converged
    assert "no unique finite maximum" in caplog.text
    x = np.array([(1, *row[:-1]) for row in rows])
    y = np.array([row[-1] for row in rows])
    residuals = y - (1 + np.tanh(x @ model.coefficients / 2)) / 2
    assert np.abs(residuals @ x).max() < 1e-6


def test_distributed_aggregation_matches_driver_aggregation(fit, monkeypatch):
    rows = generate_noisy_rows(200)
    driver_model = fit(rows)
    monkeypatch.setattr(design, "MAX_COLLECTED_SUMS", 0)
    assert fit(rows).coefficients == pytest.approx(driver_model.coefficients, rel=1e-12)


def test_fit_recovers_from_block_loss_before_every_pass(
    spark, tiny, like_a_cluster, monkeypatch
):
    expected = training.logistic_fit(spark, tiny).collect()
    original_add_up = design.Design.add_up

    def aggregate_after_block_loss(*args):
        lose_executor_data(spark)
        return original_add_up(*args)

    monkeypatch.setattr(design.Design, "add_up", aggregate_after_block_loss)
    assert_rows(training.logistic_fit(spark, tiny), expected, TOLERANCE)


def test_fitting_leaves_nothing_cached(spark, fit):
    spark.catalog.clearCache()
    fit(generate_noisy_rows(50))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@parametrize_datasets
@pytest.mark.parametrize("query", [training.train, training.logistic_fit])
def test_model_table(spark, folder, query):
    model = brute.fit_logistic_regression(
        training_rows(folder, MODEL_INPUTS), MODEL_INPUTS
    )
    expected = [
        (term, beta, se, beta / se, math.erfc(abs(beta / se) / 2**0.5), math.exp(beta))
        for term, beta, se in zip(model.terms, model.coefficients, model.std_errors)
    ]
    assert_rows(query(spark, folder), expected, TOLERANCE)


@parametrize_datasets
def test_fit_report(spark, folder):
    rows = training_rows(folder, MODEL_INPUTS)
    model = brute.fit_logistic_regression(rows, MODEL_INPUTS)
    null_loglik = brute.fit_logistic_regression(rows, []).log_likelihood
    loglik = model.log_likelihood
    num_terms = len(model.terms)
    metrics = (
        2 * (loglik - null_loglik),
        1 - loglik / null_loglik,
        2 * num_terms - 2 * loglik,
    )
    expected = (len(rows), num_terms - 1, null_loglik, loglik, *metrics)
    assert_rows(training.logistic_report(spark, folder), [expected])


@parametrize_datasets
def test_retraining_uses_latest_record_per_customer(spark, folder):
    query = f"FROM ({MERGED_FEATURES}) JOIN feature_split USING (cust_id) WHERE split_id = 1"
    rows = brute.filter_complete_rows(fetch_records(folder, query), LEAK_FREE_INPUTS)
    model = brute.fit_logistic_regression(rows, LEAK_FREE_INPUTS)
    expected = [
        (*t, len(rows)) for t in zip(model.terms, model.coefficients, model.std_errors)
    ]
    assert_rows(training.logistic_retrain_no_leak(spark, folder), expected, TOLERANCE)


@pytest.mark.parametrize(
    "folder, max_parts",
    [("regular", 1024), ("awkward", 1024), ("awkward", 4)],
    indirect=["folder"],
)
def test_fits_one_ridge_model_per_state(spark, folder, max_parts):
    rows = training_rows(folder, LEAK_FREE_INPUTS)
    for name in LEAK_FREE_INPUTS:
        low = min(row[name] for row in rows)
        high = max(row[name] for row in rows)
        for row in rows:
            row[name] = (row[name] - low) / ((high - low) or 1)
    expected = []
    for state in {row["state_code"] for row in rows}:
        group = [row for row in rows if row["state_code"] == state]
        model = brute.fit_logistic_regression(group, LEAK_FREE_INPUTS, ridge=1)
        expected += [
            (state, *term, len(group)) for term in zip(model.terms, model.coefficients)
        ]
    result_df = fit_by_state(
        read_snapshot_split(open_bank_warehouse(spark, folder), TRAIN),
        states_per_pass=max_parts,
    )
    assert_rows(result_df, expected, TOLERANCE)
    assert_rows(training.logistic_fit_by_state(spark, folder), expected, TOLERANCE)


@parametrize_datasets
def test_cross_validation(spark, folder):
    rows = training_rows(folder, MODEL_INPUTS)
    expected = []
    for fold in range(5):
        holdout_rows = [row for row in rows if row["cust_id"] % 5 == fold]
        train_rows = [row for row in rows if row["cust_id"] % 5 != fold]
        p = brute.fit_logistic_regression(train_rows, MODEL_INPUTS).probabilities(
            holdout_rows
        )
        y = brute.labels(holdout_rows)
        log_loss = -np.log(np.maximum(np.where(y, p, 1 - p), 1e-15)).mean()
        expected.append(
            (
                fold,
                len(train_rows),
                len(holdout_rows),
                log_loss,
                ((p >= 0.5) == y).mean(),
            )
        )
    assert_rows(training.logistic_cross_validate(spark, folder), expected, TOLERANCE)


@pytest.mark.parametrize(
    "folder, foresight",
    [("regular", 99), ("awkward", 99), ("regular", 2)],
    indirect=["folder"],
)
def test_backward_selection_equals_refitting_after_each_drop(
    spark, folder, foresight, monkeypatch
):
    predict_path = selection._predicted_path
    monkeypatch.setattr(
        selection, "_predicted_path", lambda *args: predict_path(*args)[:foresight]
    )
    rows = training_rows(folder, LEAK_FREE_INPUTS)
    selected = brute.varying(rows, LEAK_FREE_INPUTS)
    expected = [
        (name, 0, None, None) for name in LEAK_FREE_INPUTS if name not in selected
    ]
    for step in range(1, 99):
        model = brute.fit_logistic_regression(rows, selected)
        z = model.coefficients / model.std_errors
        min_abs_z, least_significant = min(
            zip(np.abs(z[1:]), selected), default=(math.inf, None)
        )
        if min_abs_z >= 1.96:
            break
        selected.remove(least_significant)
        expected.append((least_significant, step, None, None))
    expected += [
        (term, None, *rest) for term, *rest in zip(model.terms, model.coefficients, z)
    ]
    assert_rows(
        training.logistic_backward_selection(spark, folder), expected, TOLERANCE
    )


def find_near_dependencies(rows, inputs):
    candidates = [
        r
        for r in brute.variance_decomposition(rows, inputs)
        if r[3] > 25 and r[4] > 0.5
    ]
    components = [component for component, *_ in candidates]
    return [
        (k, term, *rest) for k, term, _, *rest in candidates if components.count(k) > 1
    ]


@parametrize_datasets
def test_collinearity_diagnostics(spark, folder):
    rows = training_rows(folder, MODEL_INPUTS)
    decomposition = brute.variance_decomposition(rows, MODEL_INPUTS)
    assert_rows(training.collinearity_indices(spark, folder), decomposition, TOLERANCE)
    assert_rows(
        training.near_dependencies(spark, folder),
        find_near_dependencies(rows, MODEL_INPUTS),
        1e-7,
    )


@parametrize_datasets
def test_pruning_removes_all_near_dependencies(spark, folder):
    rows = training_rows(folder, MODEL_INPUTS)
    selected = brute.varying(rows, MODEL_INPUTS)
    dropped = []
    constant = [(name, 0, None) for name in MODEL_INPUTS if name not in selected]
    while dependencies := [
        entry
        for entry in find_near_dependencies(rows, selected)
        if entry[1] != "intercept"
    ]:
        _, term, condition_index, _ = max(dependencies, key=lambda entry: entry[2:])
        selected.remove(term)
        dropped.append((term, len(dropped) + 1, condition_index))
    expected = constant + dropped + [(name, None, None) for name in selected]
    assert_rows(training.collinearity_prune(spark, folder), expected, TOLERANCE)


def test_identical_features_are_collinear_and_first_alphabetically_is_pruned(
    spark, frame
):
    df = frame(
        "b double, a double, c double, y int",
        [(a, a, *r) for a, *r in generate_noisy_rows(50)],
    )
    diagnostics = Collinearity.of(df, ["b", "a", "c"], "y")
    [dependency] = diagnostics.dependencies()
    assert set(dependency.proportions) == {"a", "b"}
    assert_rows(
        diagnostics.prune(spark), [("a", 1, 1e6), ("b", None, None), ("c", None, None)]
    )


@pytest.mark.parametrize(
    "query, size",
    [
        (training.train, 1),
        (training.logistic_report, 1),
        (training.logistic_fit_by_state, 0),
        (training.logistic_cross_validate, 0),
        (training.logistic_backward_selection, 23),
        (training.near_dependencies, 0),
        (training.collinearity_prune, 23),
    ],
)
def test_queries_succeed_without_usable_training_rows(spark, hollow, query, size):
    assert query(spark, hollow).count() == size


def test_multi_batch_partition_is_fully_read_and_pass_limit_is_logged(spark, caplog):
    feature_exprs = [f"sin(id * {n}) AS x{n}" for n in range(1, 21)]
    df = spark.range(0, 300_000, 1, 1).selectExpr(
        *feature_exprs, "int(x1 > cos(id * 0.7)) AS y"
    )
    with design.Design(df, df.columns[:-1], "y") as design_matrix:
        model = fit_one(design_matrix, max_passes=1)
    assert (model.rows, model.converged) == (300_000, False)
    assert (
        "cut off after 1 passes" in caplog.text and "finite maximum" not in caplog.text
    )
