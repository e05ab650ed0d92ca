"""Scoring queries for the provided logistic models, using the latest unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import (
    CUSTOMER_KEY,
    LINEAR_MODELS,
    SNAPSHOT,
    TARGET,
    TEST,
    TRAIN,
    open_bank_warehouse,
)
from propenso.operators.linear import short_name
from propenso.plans import scoring
from propenso.plans.evaluation import PREDICTED
from propenso.plans.features import build_features, read_raw
from propenso.plans.scoring import load_latest_linear_model
from propenso.plans.split import filter_by_split, read_snapshot_split


def score(spark: SparkSession, sources: str) -> DataFrame:
    """Run the scoring job over the whole snapshot and return the stored predictions."""
    warehouse = open_bank_warehouse(spark, sources)
    return scoring.score(
        warehouse, SNAPSHOT, model_version=load_latest_linear_model(warehouse).version
    )


def logistic_score(spark: SparkSession, sources: str) -> DataFrame:
    """Return each scorable customer's probability and predicted class without storing them."""
    warehouse = open_bank_warehouse(spark, sources)
    return load_latest_linear_model(warehouse).score(
        warehouse.read(SNAPSHOT), [CUSTOMER_KEY]
    )


def model_by_version(spark: SparkSession, sources: str) -> DataFrame:
    """Score the snapshot with the earliest model, looked up by its short name."""
    warehouse = open_bank_warehouse(spark, sources)
    earliest_row = (
        warehouse.read(LINEAR_MODELS).orderBy("trained_at", "model_version").first()
    )
    model = scoring.stored_model(warehouse, short_name(earliest_row.model_version))
    return model.score(warehouse.read(SNAPSHOT), [CUSTOMER_KEY])


def logistic_score_labelled(spark: SparkSession, sources: str) -> DataFrame:
    """Return the probabilities, predicted classes and true labels for the test set."""
    return score_split(spark, sources, TEST).drop("state_code")


def score_from_raw(spark: SparkSession, sources: str) -> DataFrame:
    """Score every customer from the raw tables; those with missing features get null scores."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df = build_features(*read_raw(warehouse))
    scored_df = load_latest_linear_model(warehouse).score(
        features_df, [CUSTOMER_KEY, TARGET], keep_unscored=True
    )
    return scored_df.withColumnRenamed(TARGET, "has_card")


def unscored_rows(spark: SparkSession, sources: str) -> DataFrame:
    """Return the customers excluded from scoring and the names of their missing features."""
    warehouse = open_bank_warehouse(spark, sources)
    return scoring.explain_unscored(
        warehouse.read(SNAPSHOT), load_latest_linear_model(warehouse)
    )


def prediction_reasons(spark: SparkSession, sources: str) -> DataFrame:
    """Return the top three positive feature contributions to each scored customer's propensity."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df = warehouse.read(SNAPSHOT)
    training_df = read_snapshot_split(warehouse, TRAIN)
    return scoring.explain_predictions(
        features_df, training_df, load_latest_linear_model(warehouse)
    )


def top_prospects(spark: SparkSession, sources: str) -> DataFrame:
    """Return the 100 highest-propensity customers without a card in each state."""
    warehouse = open_bank_warehouse(spark, sources)
    return scoring.best_prospects(
        warehouse.read(SNAPSHOT), load_latest_linear_model(warehouse)
    )


def propensity_ranking(spark: SparkSession, sources: str) -> DataFrame:
    """Return each scored customer's propensity rank and percentile for campaign targeting."""
    warehouse = open_bank_warehouse(spark, sources)
    return scoring.rank_customers(
        warehouse.read(SNAPSHOT), load_latest_linear_model(warehouse)
    )


def score_split(spark: SparkSession, sources: str, split_id: int) -> DataFrame:
    """Return the scored training or test rows with their customer key, state and label."""
    warehouse = open_bank_warehouse(spark, sources)
    passthrough_columns = [CUSTOMER_KEY, "state_code", TARGET]
    scored_df = load_latest_linear_model(warehouse).score(
        warehouse.read(SNAPSHOT), passthrough_columns, PREDICTED
    )
    return filter_by_split(warehouse, scored_df, split_id)
