"""Tests for gradient-boosted trees: holdout accuracy and PMML export parity."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import spark_partition_id

from propenso.banking import MODEL_INPUTS, TARGET, TEST, TRAIN, open_bank_warehouse
from propenso.operators import boosting
from propenso.operators.boosting import (
    BoostingParams,
    fit_boosted,
    repartition_deterministically,
)
from propenso.plans.boosted import CANDIDATES, MODEL_NAME, train_boosted, tune_boosted
from propenso.plans.split import read_snapshot_split, define_snapshot_view
from propenso.queries import boosted, lifecycle
from propenso.queries.shared_sql import TEST_ROWS, TRAINING_ROWS
from propenso.sources.pmml import read_model
from tests.support.brute_force import PmmlScorer, area_under_curve
from tests.support.compare import assert_rows, fetch_records
from tests.support.tables import write_tables

SMALL_SETTINGS = BoostingParams(trees=3)
FEW_ROWS = 50


def labelled_training_rows(folder):
    return fetch_records(folder, f"FROM {TRAINING_ROWS} WHERE cc_acct_ind IN (0, 1)")


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def count_required_tasks(folder):
    num_tasks = math.ceil(len(labelled_training_rows(folder)) / FEW_ROWS)
    assert num_tasks > boosting.MIN_PARTITIONS
    return num_tasks


@pytest.fixture
def tasks_per_fit(monkeypatch):
    """Limit the partition size to `FEW_ROWS` and record the partition count of each fit."""
    partition_counts = []
    original_fit = GBTClassifier.fit

    def fit_spy(estimator, train_df):
        partition_counts.append(train_df.rdd.getNumPartitions())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(boosting, "PARTITION_ROWS", FEW_ROWS)
    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    return partition_counts


def test_predicts_all_test_rows_with_high_auc(spark, regular):
    predictions = boosted.train_boosted(spark, regular).collect()
    expected = {
        (row["cust_id"], row[TARGET]) for row in fetch_records(regular, TEST_ROWS)
    }
    assert len(predictions) == len(expected)
    assert {row[:2] for row in predictions} == expected
    assert all(
        0 <= p <= 1 and prediction == (p >= 0.5) for _, _, p, prediction in predictions
    )
    assert area_under_curve([row[1:3] for row in predictions]) >= 0.9


def test_tuning_without_target_leakage_meets_minimum_auc(spark, regular):
    predictions = boosted.boosted_tune_no_leak(spark, regular).collect()
    [(max_depth, learning_rate)] = {row[3:] for row in predictions}
    assert BoostingParams(max_depth, learning_rate) in CANDIDATES
    assert len(predictions) == len(fetch_records(regular, TEST_ROWS))
    assert area_under_curve([row[1:3] for row in predictions]) >= 0.75


@pytest.mark.parametrize("query", [boosted.train_boosted, boosted.boosted_tune_no_leak])
def test_learns_rule_with_nulls_from_training_split_only(spark, tmp_path, query):
    def get_label(row):
        return int(
            row["age_bins"] is None or (row["age_bins"] > 5 and row["ck_avg_bal"] > 0)
        )

    ages = (None, 1, 4, 6, 10)
    balances = (-1e9, 0.0, 0.5e9)
    rows = [
        {"cust_id": n, "age_bins": ages[n % 5], "ck_avg_bal": balances[n % 3]}
        for n in range(300)
    ]
    # The test rows outnumber the training rows and have inverted or missing labels.
    train_rows = [row | {TARGET: get_label(row)} for row in rows[:120]]
    test_rows = [row | {TARGET: 1 - get_label(row)} for row in rows[120:290]] + rows[
        290:
    ]
    split = [(n, TRAIN if n < 120 else TEST) for n in range(310)]
    folder = write_tables(
        tmp_path, feature_snapshot=train_rows + test_rows, feature_split=split
    )
    predictions_df = query(spark, folder).selectExpr(
        "cust_id", "int(probability >= 0.5)"
    )
    assert_rows(predictions_df, [(row["cust_id"], get_label(row)) for row in test_rows])


def test_exported_pmml_is_self_contained(spark, regular):
    [(target, train_count, pmml)] = boosted.model_export(spark, regular).collect()
    rows = labelled_training_rows(regular)
    scorer = PmmlScorer(pmml.encode())
    assert (target, train_count) == (TARGET, len(rows))
    assert read_model(pmml.encode(), MODEL_INPUTS).depth <= 5
    split_fields = {
        predicate.get("field")
        for root in scorer.roots
        for predicate in root.iter("SimplePredicate")
    }
    assert split_fields <= set(scorer.fields)
    assert [column for column, _, _ in scorer.fields.values()] == list(MODEL_INPUTS)
    for column, scale, shift in scorer.fields.values():
        scaled = [
            row[column] * scale + shift for row in rows if row[column] is not None
        ]
        assert (min(scaled), max(scaled)) == pytest.approx((0, 1))
    labels_and_scores = [
        (row[TARGET], scorer.probability(row))
        for row in fetch_records(regular, TEST_ROWS)
    ]
    assert area_under_curve(labels_and_scores) >= 0.9


def test_leaky_feature_has_highest_importance(spark, tiny):
    importances = boosted.boosted_fit(spark, tiny).collect()
    assert [row.input for row in importances] == list(MODEL_INPUTS)
    assert sum(row.importance for row in importances) == pytest.approx(1)
    assert max(importances, key=lambda row: row.importance).input == "cc_avg_tran_amt"


def test_pmml_matches_model_on_nulls_and_constant_features(spark, awkward):
    bank = open_bank_warehouse(spark, awkward)
    result = train_boosted(
        bank, define_snapshot_view(bank, TRAIN), trees=SMALL_SETTINGS.trees
    )
    assert result.train_rows == len(labelled_training_rows(awkward))
    scorer = PmmlScorer(bank.reports(MODEL_NAME).read_text("model.pmml").encode())
    assert scorer.fields["scaled(oh_resident_ind)"] == ("oh_resident_ind", 0, 0)
    expected = [
        (r["cust_id"], r[TARGET], *scorer.answer(r))
        for r in fetch_records(awkward, TEST_ROWS)
    ]
    assert_rows(result.predict(read_snapshot_split(bank, TEST)), expected)


def test_tuning_records_all_trials_and_selects_lowest_log_loss(bank):
    candidates = [
        replace(SMALL_SETTINGS, max_depth=1, learning_rate=0.01),
        replace(SMALL_SETTINGS, max_depth=2),
    ]
    result = tune_boosted(
        bank,
        define_snapshot_view(bank, TRAIN),
        inputs=MODEL_INPUTS,
        candidates=candidates,
    )
    trials = bank.reports(MODEL_NAME).read_json("tuning.json")
    assert [trial["max_depth"] for trial in trials] == [1, 2]
    best_trial = min(trials, key=lambda trial: trial["log_loss"])
    assert result.model.settings.max_depth == best_trial["max_depth"]


def test_verify_export_rejects_score_mismatch(frame):
    df = frame("x double, y int", [(x, int(x > 5)) for x in range(12)] + [(None, 1)])
    [model] = fit_boosted(df.coalesce(1), ["x"], "y", [SMALL_SETTINGS])
    pmml = model.to_pmml()
    assert model.verify_export(pmml, df) == 13
    with pytest.raises(ValueError, match="13 of 13 rows differently"):
        model.verify_export(pmml.replace('coefficient="2.0"', 'coefficient="1.0"'), df)


def test_model_is_independent_of_row_order_and_partitioning(spark):
    def fit_and_score(df):
        df = df.selectExpr("id", "sin(id) AS x", "int(x > cos(id * 0.7)) AS y")
        return (
            fit_boosted(
                repartition_deterministically(df, "id"), ["x"], "y", [SMALL_SETTINGS]
            )[0]
            .score(df)
            .drop("x", "y")
        )

    # With this many rows, Spark ML computes its split thresholds from a sample.
    ascending_df = spark.range(0, 30_000, 1, 1)
    descending_df = spark.range(29_999, -1, -1, 7)
    assert_rows(fit_and_score(ascending_df), fit_and_score(descending_df).collect())


@pytest.mark.parametrize(
    ("count", "tasks"), [(1_000, 4), (1_000_001, 6), (2_100_000, 11)]
)
def test_partition_count_scales_to_limit_partition_size(spark, count, tasks):
    sizes = get_partition_sizes(repartition_deterministically(spark.range(count), "id"))
    assert (len(sizes), sum(sizes)) == (tasks, count)
    assert max(sizes) <= 200_000


def test_respects_explicit_partition_count(spark):
    assert (
        len(
            get_partition_sizes(
                repartition_deterministically(spark.range(1_000), "id", 2)
            )
        )
        == 2
    )


def test_multi_partition_export_is_verified_on_all_rows(spark, tiny, tasks_per_fit):
    [exported] = boosted.model_export(spark, tiny).collect()
    assert tasks_per_fit == [count_required_tasks(tiny)]
    assert exported.train_rows == len(labelled_training_rows(tiny))


def test_multi_partition_model_scores_match_after_deployment(
    spark, tiny, tasks_per_fit
):
    predictions = lifecycle.imported_journey(spark, tiny).collect()
    assert tasks_per_fit == [count_required_tasks(tiny)]
    assert len(predictions) == len(fetch_records(tiny, "FROM feature_snapshot"))
    scored_rows = [row for row in predictions if row.probability is not None]
    assert (
        max(abs(row.probability - row.trained_probability) for row in scored_rows)
        <= 1e-6
    )


def test_multi_partition_model_predicts_all_test_rows(spark, tiny, tasks_per_fit):
    predictions_df = boosted.train_boosted(spark, tiny).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert tasks_per_fit == [count_required_tasks(tiny)]
    expected = [(row["cust_id"], row[TARGET]) for row in fetch_records(tiny, TEST_ROWS)]
    assert_rows(predictions_df.select("cust_id", TARGET), expected)


def test_tuning_repartitions_for_each_candidate_and_final_fit(
    bank, tiny, tasks_per_fit
):
    candidates = [
        replace(SMALL_SETTINGS, max_depth=1),
        replace(SMALL_SETTINGS, max_depth=2),
    ]
    result = tune_boosted(
        bank, define_snapshot_view(bank, TRAIN), candidates=candidates
    )
    assert tasks_per_fit == [count_required_tasks(tiny)] * 3
    assert result.train_rows == len(labelled_training_rows(tiny))


def test_training_without_labels_raises(spark, hollow):
    with pytest.raises(ValueError, match="no labelled rows"):
        boosted.train_boosted(spark, hollow)


@pytest.mark.parametrize("rows", [[(1, 1), (2, 1)], [(5, 0), (5, 1)], [(None, 0)]])
def test_exports_valid_pmml_with_single_class_or_no_signal(frame, rows):
    train_df = frame("x double, y int", rows).coalesce(1)
    [model] = fit_boosted(train_df, ["x"], "y", [SMALL_SETTINGS])
    assert model.verify_export(model.to_pmml(), train_df) == len(rows)
