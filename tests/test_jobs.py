"""Tests for job outputs, job reports and resuming the end-to-end pipeline."""

import numpy as np
import pytest

from propenso.banking import (
    ACCOUNTS,
    CUSTOMERS,
    FEATURE_TABLE,
    MODEL_INPUTS,
    PREDICTIONS,
    SNAPSHOT,
    SPLIT_TABLE,
    TARGET,
    TEST,
    TRAIN,
    TRAIN_VIEW,
    open_bank_warehouse,
)
from propenso.plans.end_to_end import run_all
from propenso.plans.evaluation import SESSION_PREDICTIONS, evaluate
from propenso.plans.profiling import load_profile
from propenso.plans.scoring import score, stored_model
from propenso.plans.split import read_snapshot_split, define_snapshot_view
from propenso.plans.training import (
    MODEL_TABLE,
    model_table_for,
    train,
    train_new_version,
)
from propenso.queries import training
from propenso.queries.features_sql import CUSTOMER_FEATURES
from tests.support import brute_force as brute
from tests.support.compare import assert_rows, get_physical_plan, fetch_records
from tests.support.faults import Stopped, stop_before_marking


def test_train_evaluate_and_score_in_a_schema(spark, bank):
    cards = bank.in_schema("cards")
    version = "1a2b-3c4d"
    model_table = model_table_for(version)
    training_view = define_snapshot_view(cards, TRAIN)
    test_view = define_snapshot_view(cards, TEST)

    assert (
        train(bank, training_view, model_table, "cards").count()
        == len(MODEL_INPUTS) + 1
    )
    assert not bank.has_table(model_table)
    report = cards.read(f"{model_table}_rpt").first()
    assert report.converged
    threshold_totals_df = cards.read(f"{model_table}_thresholds").selectExpr(
        "tp + fp + fn + tn"
    )
    assert_rows(threshold_totals_df, [(report.n,)] * 20)
    assert not cards.read(f"{model_table}_dependencies").isEmpty()
    baseline = load_profile(cards, model_table)
    assert baseline.num_rows == cards.read(training_view).count()

    [result] = evaluate(bank, test_view, model_table, "cards").collect()
    assert cards.reports(model_table).read_json("metrics.json") == dict(
        zip(["Accuracy", "Recall", "Precision", "f1-score"], result)
    )
    matrix = cards.reports(model_table).read_json("confusion_matrix.json")["counts"]
    assert matrix == [[result.tn, result.fp], [result.fn, result.tp]]
    evaluation_df = spark.table(f"cards_{SESSION_PREDICTIONS}")
    assert evaluation_df.columns == ["cust_id", TARGET, "probability", f"pred_{TARGET}"]
    assert (
        load_profile(cards, model_table, "evaluation").num_rows == evaluation_df.count()
    )

    predictions_df = score(bank, SNAPSHOT, "propensities", version, "cards")
    profile = load_profile(cards, model_table, "scoring")
    assert (
        profile.num_rows
        == cards.read("propensities").count()
        < cards.read(SNAPSHOT).count()
    )
    assert profile.buckets() == baseline.buckets()
    class_counts = profile.document["predictors"][TARGET]["statistics"]["frequency"]
    assert_rows(
        predictions_df.groupBy(TARGET).count(),
        [(int(c), n) for c, n in class_counts.items()],
    )


def test_retraining_overwrites_model_and_respects_condition_index_threshold(bank):
    view = define_snapshot_view(bank, TRAIN)
    train(bank, view, inputs=["q1_trans_cnt", "q4_trans_cnt"], condition_index=2)
    assert bank.read(f"{MODEL_TABLE}_dependencies").count() == 2
    train(bank, view, condition_index=1e9)
    assert bank.read(MODEL_TABLE).count() == len(MODEL_INPUTS) + 1
    assert bank.read(f"{MODEL_TABLE}_dependencies").isEmpty()


def test_new_version_preserves_existing_versions(bank):
    train_df = read_snapshot_split(bank, TRAIN)
    train_new_version(bank, train_df, ["age_bins"], "v1-spring")
    original_model = stored_model(bank, "v1")
    new_version = (
        train_new_version(bank, train_df, ["income_bins"]).first().model_version
    )
    assert list(stored_model(bank, new_version).coefficients) == ["income_bins"]
    with pytest.raises(ValueError, match="already stored"):
        train_new_version(bank, train_df, ["income_bins"], "v1-autumn")
    assert stored_model(bank, "v1") == original_model


@pytest.mark.parametrize(
    "folder", ["tiny", "regular", "awkward", "hollow"], indirect=True
)
def test_pipeline_fits_training_split(spark, folder):
    results = training.raw_to_propensity(spark, folder).collect()
    features = {row["cust_id"]: row for row in fetch_records(folder, CUSTOMER_FEATURES)}
    assert sorted(row.cust_id for row in results) == sorted(features)
    for cust_id, label, split_id, scored, probability, prediction in results:
        assert label == features[cust_id][TARGET]
        assert split_id in ((None,) if label is None else (1, 2))
        assert scored == all(
            features[cust_id][name] is not None for name in MODEL_INPUTS
        )
        assert (probability is not None) == scored
        assert prediction == (int(probability >= 0.5) if scored else None)

    train_rows = [row for row in results if row.scored and row.split_id == TRAIN]
    x = brute.build_design_matrix(
        [features[row.cust_id] for row in train_rows], MODEL_INPUTS
    )
    residuals = np.array([row[TARGET] - row.probability for row in train_rows])
    assert np.all(np.abs(residuals @ x) <= 0.001 * np.abs(x).sum(axis=0))


def test_pipeline_resumes_after_interruption(spark, bank, tiny):
    with stop_before_marking(PREDICTIONS), pytest.raises(Stopped):
        run_all(bank)
    restarted = open_bank_warehouse(spark, tiny, bank.folder.path)
    assert run_all(restarted).count() == restarted.read(FEATURE_TABLE).count()
    for table_name in (FEATURE_TABLE, SPLIT_TABLE, MODEL_TABLE, f"{MODEL_TABLE}_rpt"):
        assert (
            restarted.table(table_name).exists()
            and not restarted.table(table_name).superseded()
        )
    assert restarted.reports(MODEL_TABLE).exists("metrics.json")
    for stage in ("training", "evaluation", "scoring"):
        assert load_profile(restarted, MODEL_TABLE, stage).num_rows > 0


def test_rerun_adds_new_customers_and_preserves_split_assignments(bank, like_a_cluster):
    customers_df = bank.read(CUSTOMERS)
    accounts_df = bank.read(ACCOUNTS)
    bank.table(CUSTOMERS).replace(customers_df.filter("cust_id % 3 > 0"))
    before = {row.cust_id: row.split_id for row in run_all(bank).collect()}
    churned_id = next(cust_id for cust_id, split_id in before.items() if split_id)
    bank.table(CUSTOMERS).replace(customers_df)
    bank.table(ACCOUNTS).replace(accounts_df.filter(f"cust_id != {churned_id}"))
    result_df = run_all(bank)
    assert "Exchange" not in get_physical_plan(result_df)
    after = result_df.collect()
    assert len(after) == customers_df.count() > len(before)
    assert all((row.split_id is None) == (row[TARGET] is None) for row in after)
    assert (before | {churned_id: None}).items() <= {
        (row.cust_id, row.split_id) for row in after
    }


def test_bucketed_pipeline_matches_unbucketed_and_avoids_shuffle(
    spark, regular, like_a_cluster
):
    bank = open_bank_warehouse(spark, regular, buckets=4)
    result_df = run_all(bank)
    assert "Exchange" not in get_physical_plan(result_df) + get_physical_plan(
        bank.read(TRAIN_VIEW)
    )
    assert_rows(result_df, run_all(open_bank_warehouse(spark, regular)).collect())
