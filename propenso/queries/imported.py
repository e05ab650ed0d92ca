"""Scoring, evaluation and promotion queries for deployed and uploaded model files."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import (
    MODEL_CANDIDATES,
    MODEL_INPUTS,
    MODEL_REGISTRY,
    SNAPSHOT,
    TEST,
    TRAIN,
    MODEL_FILES,
    open_bank_warehouse,
)
from propenso.functions.sql import literal, alias_expressions
from propenso.operators.registry import (
    fetch_model,
    get_latest_deployment,
    explode_nodes,
)
from propenso.plans import deployment, imported
from propenso.plans.evaluation import PREDICTED
from propenso.plans.split import read_snapshot_split, define_snapshot_view


def score_imported(spark: SparkSession, sources: str) -> DataFrame:
    """Return the latest deployed model's valid class predictions for the test set."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.score_with_champion(
        warehouse, define_snapshot_view(warehouse, TEST)
    )


def evaluate_imported(spark: SparkSession, sources: str) -> DataFrame:
    """Stage all uploaded model files and evaluate the valid ones on the test set."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.evaluate_uploads(
        warehouse, warehouse.read(MODEL_FILES), define_snapshot_view(warehouse, TEST)
    )


def model_latest(spark: SparkSession, sources: str) -> DataFrame:
    """Return the latest deployment with counts of scored customers and predicted cardholders."""
    warehouse = open_bank_warehouse(spark, sources)
    registry_df = warehouse.read(MODEL_REGISTRY)
    latest_deployment = get_latest_deployment(registry_df)
    model = fetch_model(
        registry_df,
        latest_deployment.model_id,
        latest_deployment.model_version,
        MODEL_INPUTS,
    )
    return imported.predict(warehouse.read(SNAPSHOT), model).selectExpr(
        *alias_expressions(
            {name: literal(value) for name, value in latest_deployment.asDict().items()}
        ),
        "count(*) AS predicted",
        f"count_if({PREDICTED} = 1) AS predicted_holders",
    )


def model_stage(spark: SparkSession, sources: str) -> DataFrame:
    """Stage the uploaded model files for the session and validate them."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.describe_staged(
        imported.stage(warehouse, warehouse.read(MODEL_FILES)),
        warehouse.read(MODEL_REGISTRY),
    )


def registry_inventory(spark: SparkSession, sources: str) -> DataFrame:
    """List the deployed models with their sizes and flag the latest versions."""
    return imported.take_inventory(
        open_bank_warehouse(spark, sources).read(MODEL_REGISTRY)
    )


def imported_model_nodes(spark: SparkSession, sources: str) -> DataFrame:
    """Flatten the deployed models into one row per tree node."""
    return explode_nodes(
        open_bank_warehouse(spark, sources).read(MODEL_REGISTRY), MODEL_INPUTS
    )


def imported_model_score(spark: SparkSession, sources: str) -> DataFrame:
    """Score the full snapshot with every deployed model."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.score_with_all(
        warehouse.read(SNAPSHOT), warehouse.read(MODEL_REGISTRY)
    )


def champion_challenger(spark: SparkSession, sources: str) -> DataFrame:
    """Compare the uploaded models and the latest logistic model against the deployed champion."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.challenge_champion(
        warehouse, read_snapshot_split(warehouse, TEST), warehouse.read(MODEL_FILES)
    )


def model_promote(spark: SparkSession, sources: str) -> DataFrame:
    """Evaluate all uploaded models and promote the best if it clearly outperforms the champion."""
    warehouse = open_bank_warehouse(spark, sources)
    return deployment.promote_best(
        warehouse, read_snapshot_split(warehouse, TEST), warehouse.read(MODEL_FILES)
    )


def candidate_promote(spark: SparkSession, sources: str) -> DataFrame:
    """Promote the best model in the second upload batch if it clearly outperforms the champion."""
    warehouse = open_bank_warehouse(spark, sources)
    return deployment.promote_best(
        warehouse,
        read_snapshot_split(warehouse, TEST),
        warehouse.read(MODEL_CANDIDATES),
    )


def imported_model_reliance(spark: SparkSession, sources: str) -> DataFrame:
    """Measure the drop in the deployed champion's test accuracy when each feature is ablated."""
    warehouse = open_bank_warehouse(spark, sources)
    return imported.champion_reliance(
        warehouse,
        read_snapshot_split(warehouse, TRAIN),
        read_snapshot_split(warehouse, TEST),
    )
