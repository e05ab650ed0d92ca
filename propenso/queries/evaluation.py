"""Evaluation queries for the pretrained logistic regression models."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import (
    CUSTOMER_KEY,
    LINEAR_MODELS,
    CARD_OPENINGS,
    SNAPSHOT,
    SNAPSHOT_SPLIT,
    TARGET,
    TEST,
    TRAIN,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.operators import evaluation as measures
from propenso.plans import evaluation
from propenso.plans.scoring import load_latest_linear_model
from propenso.plans.split import define_snapshot_view
from propenso.queries.scoring import score_split

# Exclusive cutoff date for the customer data in the snapshot.
AFTER_SNAPSHOT = "2025-01-01"


def evaluate(spark: SparkSession, sources: str) -> DataFrame:
    """Run the evaluation job for the latest model on the test set."""
    warehouse = open_bank_warehouse(spark, sources)
    return evaluation.evaluate(
        warehouse, define_snapshot_view(warehouse, TEST), LINEAR_MODELS
    )


def evaluate_linear_versions(spark: SparkSession, sources: str) -> DataFrame:
    """Compute the test set confusion matrix and metrics for each model version."""
    warehouse = open_bank_warehouse(spark, sources)
    return evaluation.compare_versions(
        *map(warehouse.read, (SNAPSHOT, SNAPSHOT_SPLIT, LINEAR_MODELS))
    )


def metrics_by_state(spark: SparkSession, sources: str) -> DataFrame:
    """Compute the latest model's test metrics by state."""
    return evaluation.metrics_by_segment(
        score_split(spark, sources, TEST), ["state_code"]
    )


def threshold_table(spark: SparkSession, sources: str) -> DataFrame:
    """Evaluate the latest model on the training set at 20 classification thresholds."""
    return measures.threshold_table(
        score_split(spark, sources, TRAIN), TARGET, "probability"
    )


def lift_deciles(spark: SparkSession, sources: str) -> DataFrame:
    """Compute the latest model's lift and cardholder capture rate by decile on the test set."""
    return measures.lift_table(
        score_split(spark, sources, TEST), TARGET, "probability", CUSTOMER_KEY
    )


def prospect_backtest(spark: SparkSession, sources: str) -> DataFrame:
    """Backtest the latest model's prospect deciles against labels from later feature updates."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df = warehouse.read(SNAPSHOT)
    updates_df = warehouse.read(FEATURE_UPDATES)
    return evaluation.backtest_prospects(
        features_df, updates_df, load_latest_linear_model(warehouse)
    )


def opening_backtest(spark: SparkSession, sources: str) -> DataFrame:
    """Backtest the latest model's prospect deciles against card opening events."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df = warehouse.read(SNAPSHOT)
    openings_df = warehouse.read(CARD_OPENINGS)
    model = load_latest_linear_model(warehouse)
    return evaluation.backtest_openings(features_df, openings_df, model, AFTER_SNAPSHOT)
