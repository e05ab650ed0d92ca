"""Queries that train, tune and export gradient-boosted trees on the snapshot's training set."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import TARGET, TEST, TRAIN, open_bank_warehouse
from propenso.functions.sql import literal
from propenso.plans import boosted
from propenso.plans.split import read_snapshot_split, define_snapshot_view
from propenso.runtime import create_local_dataframe


def train_boosted(spark: SparkSession, sources: str) -> DataFrame:
    """Train and export a boosted model, then score the test set."""
    warehouse = open_bank_warehouse(spark, sources)
    artifact = boosted.train_boosted(warehouse, define_snapshot_view(warehouse, TRAIN))
    return artifact.predict(read_snapshot_split(warehouse, TEST))


def boosted_fit(spark: SparkSession, sources: str) -> DataFrame:
    """Train a boosted model and return each feature's scaling range and importance."""
    warehouse = open_bank_warehouse(spark, sources)
    model = boosted.train_boosted(
        warehouse, define_snapshot_view(warehouse, TRAIN)
    ).model
    feature_stats = zip(
        model.scaling.ranges.items(), model.trees.featureImportances.toArray()
    )
    rows = [
        (name, low, high, importance)
        for (name, (low, high)), importance in feature_stats
    ]
    return create_local_dataframe(
        spark, rows, "input string, min double, max double, importance double"
    )


def boosted_tune_no_leak(spark: SparkSession, sources: str) -> DataFrame:
    """Tune depth and learning rate without the target-leaking feature, then score the test set."""
    warehouse = open_bank_warehouse(spark, sources)
    artifact = boosted.tune_boosted(warehouse, define_snapshot_view(warehouse, TRAIN))
    best_params = artifact.model.settings
    predictions_df = artifact.predict(read_snapshot_split(warehouse, TEST)).drop(
        "prediction"
    )
    return predictions_df.selectExpr(
        "*",
        f"{best_params.max_depth} AS max_depth",
        f"{literal(best_params.learning_rate)} AS learning_rate",
    )


def model_export(spark: SparkSession, sources: str) -> DataFrame:
    """Train a boosted model and return the contents of its verified model file."""
    warehouse = open_bank_warehouse(spark, sources)
    artifact = boosted.train_boosted(warehouse, define_snapshot_view(warehouse, TRAIN))
    row = (TARGET, artifact.train_rows, artifact.text)
    return create_local_dataframe(
        spark, [row], "target string, train_rows bigint, model string"
    )
