"""Queries that run each streaming job over all available data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import ACTIVITY_FEATURES, CUSTOMER_KEY, open_bank_warehouse
from propenso.queries.profiles import snapshot_baseline
from propenso.streaming import monitoring, scoring, transactions


def stream_transaction_ingest(spark: SparkSession, sources: str) -> DataFrame:
    """Ingest deduplicated transactions with their customer and accepted or quarantined status."""
    warehouse = open_bank_warehouse(spark, sources)
    transactions.ingest_transactions(warehouse).awaitTermination()
    return warehouse.read(transactions.LANDED_TABLE).drop(transactions.POSTED_MONTH)


def stream_customer_activity(spark: SparkSession, sources: str) -> DataFrame:
    """Compute activity features for every customer with at least one transaction."""
    warehouse = open_bank_warehouse(spark, sources)
    transactions.track_activity(warehouse).awaitTermination()
    activity_df = warehouse.read(transactions.ACTIVITY_TABLE).filter(
        "last_posted_at IS NOT NULL"
    )
    return activity_df.selectExpr(CUSTOMER_KEY, *ACTIVITY_FEATURES, "last_posted_at")


def stream_score_upsert(spark: SparkSession, sources: str) -> DataFrame:
    """Upsert the latest prediction for each customer with a feature update."""
    warehouse = open_bank_warehouse(spark, sources)
    scoring.keep_latest_predictions(warehouse).awaitTermination()
    return warehouse.read(scoring.LATEST_PREDICTIONS)


def stream_score_imported(spark: SparkSession, sources: str) -> DataFrame:
    """Score each feature update with the model that was deployed at its event time."""
    warehouse = open_bank_warehouse(spark, sources)
    scoring.record_prediction_history(warehouse).awaitTermination()
    return warehouse.read(scoring.PREDICTION_HISTORY).drop("computed_on")


def stream_daily_metrics(spark: SparkSession, sources: str) -> DataFrame:
    """Compute daily quality metrics and rejected response counts for each external model."""
    warehouse = open_bank_warehouse(spark, sources)
    monitoring.track_daily_quality(warehouse).awaitTermination()
    return warehouse.read(monitoring.DAILY_QUALITY)


def stream_scoring_profile(spark: SparkSession, sources: str) -> DataFrame:
    """Compute monthly histograms of feature updates using the training profile's bins."""
    warehouse = open_bank_warehouse(spark, sources)
    monitoring.track_monthly_profiles(
        warehouse, snapshot_baseline(warehouse)
    ).awaitTermination()
    return warehouse.read(monitoring.MONTHLY_PROFILES)
