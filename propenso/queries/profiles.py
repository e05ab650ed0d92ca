"""Queries that profile the training data and measure drift against that baseline."""

import json

from pyspark.sql import DataFrame, SparkSession

from propenso import banking
from propenso.banking import (
    CONTINUOUS_INPUTS,
    MODEL_INPUTS,
    TARGET,
    TEST,
    TRAIN,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.functions.encoding import recode
from propenso.operators.histograms import Buckets
from propenso.operators.profiles import Profile, count_by_baseline_bins
from propenso.operators.statistics import describe, frequencies
from propenso.plans import imported, profiling
from propenso.plans.evaluation import PREDICTED
from propenso.plans.features import build_features, read_raw
from propenso.plans.refresh import get_latest_updates
from propenso.plans.scoring import load_latest_linear_model
from propenso.plans.split import read_snapshot_split
from propenso.runtime import cached, run_concurrently, create_local_dataframe
from propenso.sources.warehouse import Warehouse


def snapshot_baseline(warehouse: Warehouse) -> Profile:
    """Load the snapshot's training profile, computing and saving it on first use."""
    if stored_profile := profiling.load_profile(warehouse, banking.SNAPSHOT):
        return stored_profile
    with cached(
        read_snapshot_split(warehouse, TRAIN).selectExpr(*profiling.ROLES.columns)
    ) as train_df:
        return profiling.record_training_profile(warehouse, train_df, banking.SNAPSHOT)


def profile_statistics(spark: SparkSession, sources: str) -> DataFrame:
    """Compute summary statistics for each continuous training feature."""
    return describe(_training_rows(spark, sources), CONTINUOUS_INPUTS)


def profile_nulls(spark: SparkSession, sources: str) -> DataFrame:
    """Return null and non-null counts for each continuous training feature."""
    return profile_statistics(spark, sources).select("column_name", "nulls", "cnt")


def profile_location(spark: SparkSession, sources: str) -> DataFrame:
    """Return the min, max, mean and sum of each continuous training feature."""
    return profile_statistics(spark, sources).select(
        "column_name", "min", "max", "mean", "sum"
    )


def profile_dispersion(spark: SparkSession, sources: str) -> DataFrame:
    """Return dispersion statistics for each continuous training feature."""
    stat_columns = ("uss", "css", "var", "std", "ste", "cv")
    return profile_statistics(spark, sources).select("column_name", *stat_columns)


def profile_shape(spark: SparkSession, sources: str) -> DataFrame:
    """Return the skewness and kurtosis of each continuous training feature."""
    return profile_statistics(spark, sources).select("column_name", "skew", "kurt")


def profile_histograms(spark: SparkSession, sources: str) -> DataFrame:
    """Compute a histogram for each continuous training feature."""
    train_df = _training_rows(spark, sources)
    return Buckets.fit(train_df, CONTINUOUS_INPUTS).histograms(train_df)


def histogram_edges(spark: SparkSession, sources: str) -> DataFrame:
    """Return the bin edges fitted on the training set for each continuous feature."""
    return Buckets.fit(_training_rows(spark, sources), CONTINUOUS_INPUTS).bins(spark)


def histogram_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Count test rows per training bin, including underflow and overflow bins."""
    warehouse = open_bank_warehouse(spark, sources)
    buckets = Buckets.fit(read_snapshot_split(warehouse, TRAIN), CONTINUOUS_INPUTS)
    return buckets.histograms(read_snapshot_split(warehouse, TEST), open_ended=True)


def profile_frequency(spark: SparkSession, sources: str) -> DataFrame:
    """Compute value counts for the categorical features and the target in the training set."""
    return frequencies(_training_rows(spark, sources), profiling.ROLES.categorical)


def profile_categories(spark: SparkSession, sources: str) -> DataFrame:
    """Return each category with its display label, profile section and frequency."""
    is_target = f"column_name = '{TARGET}'"
    label_expr = (
        f"if({is_target}, {recode('category', banking.TARGET_LABELS, None)}, NULL)"
    )
    return profile_frequency(spark, sources).selectExpr(
        "column_name",
        "category",
        f"coalesce({label_expr}, category) AS category_label",
        f"if({is_target}, 'predictors', 'features') AS section",
        "frequency",
    )


def profile_training(spark: SparkSession, sources: str) -> DataFrame:
    """Write the training profile document and return each column's entry as JSON."""
    profile = snapshot_baseline(open_bank_warehouse(spark, sources))
    entries = [
        (column, section, entry["type"], profile.num_rows, json.dumps(entry))
        for column, section, entry in profile.entries()
    ]
    schema = (
        "column_name string, section string, kind string, num_rows bigint, entry string"
    )
    return create_local_dataframe(spark, entries, schema)


def profile_evaluation(spark: SparkSession, sources: str) -> DataFrame:
    """Profile the test rows the champion scores, and its predictions, using the baseline bins."""
    warehouse = open_bank_warehouse(spark, sources)
    baseline, predictions_df = run_concurrently(
        spark,
        lambda: snapshot_baseline(warehouse),
        lambda: imported.predict(
            read_snapshot_split(warehouse, TEST), imported.load_champion(warehouse)
        ),
    )
    return count_by_baseline_bins(
        predictions_df.selectExpr(*MODEL_INPUTS, f"{PREDICTED} AS {TARGET}"), baseline
    )


def profile_scoring(spark: SparkSession, sources: str) -> DataFrame:
    """Profile the latest updates that can be scored, and their predictions, using the baseline bins."""
    warehouse = open_bank_warehouse(spark, sources)
    predictions_df = load_latest_linear_model(warehouse).score(
        get_latest_updates(warehouse.read(FEATURE_UPDATES)), MODEL_INPUTS, TARGET
    )
    return count_by_baseline_bins(predictions_df, snapshot_baseline(warehouse))


def feature_drift(spark: SparkSession, sources: str) -> DataFrame:
    """Measure per-feature drift in each month's updates against the training profile."""
    warehouse = open_bank_warehouse(spark, sources)
    return profiling.monthly_drift(
        warehouse.read(FEATURE_UPDATES), snapshot_baseline(warehouse)
    )


def population_shift(spark: SparkSession, sources: str) -> DataFrame:
    """Measure customer population shift between the raw tables and the snapshot's training set."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df, baseline = run_concurrently(
        spark,
        lambda: build_features(*read_raw(warehouse)),
        lambda: snapshot_baseline(warehouse),
    )
    return profiling.population_shift(features_df, baseline)


def prediction_drift(spark: SparkSession, sources: str) -> DataFrame:
    """Measure the latest model's prediction drift from the training set to each month's updates."""
    warehouse = open_bank_warehouse(spark, sources)
    updates_df = warehouse.read(FEATURE_UPDATES)
    train_df = read_snapshot_split(warehouse, TRAIN)
    return profiling.prediction_drift(
        updates_df, train_df, load_latest_linear_model(warehouse)
    )


def _training_rows(spark: SparkSession, sources: str) -> DataFrame:
    return read_snapshot_split(open_bank_warehouse(spark, sources), TRAIN)
