"""Exploratory data analysis queries for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from propenso import banking
from propenso.banking import TARGET, open_bank_warehouse
from propenso.operators.statistics import approximate_quantiles
from propenso.plans import exploration
from propenso.plans.features import read_raw

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def explore_raw(spark: SparkSession, sources: str) -> DataFrame:
    """Compute summary statistics for each raw numeric column."""
    return exploration.describe_measures(open_bank_warehouse(spark, sources))


def raw_histograms(spark: SparkSession, sources: str) -> DataFrame:
    """Compute an equal-width histogram for each raw numeric column."""
    return exploration.measure_histograms(open_bank_warehouse(spark, sources))


def raw_frequencies(spark: SparkSession, sources: str) -> DataFrame:
    """Compute value counts and proportions for the raw categorical and text columns."""
    return exploration.code_frequencies(open_bank_warehouse(spark, sources))


def raw_integrity_report(spark: SparkSession, sources: str) -> DataFrame:
    """Count raw rows with unmatched join keys, missing values or duplicate IDs."""
    return exploration.check_integrity(*read_raw(open_bank_warehouse(spark, sources)))


def approx_fill_medians(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate the median of each raw numeric column, scanning each table once."""
    return exploration.estimate_fill_values(open_bank_warehouse(spark, sources))


def approx_distinct_values(spark: SparkSession, sources: str) -> DataFrame:
    """Estimate the distinct count of each raw column."""
    return exploration.estimate_distinct_values(open_bank_warehouse(spark, sources))


def approx_feature_quantiles(spark: SparkSession, sources: str) -> DataFrame:
    """Compute approximate quantiles of the long-tailed activity features, grouped by label."""
    labelled_df = (
        open_bank_warehouse(spark, sources)
        .read(banking.SNAPSHOT)
        .filter(banking.VALID_LABEL_FILTER)
    )
    columns = list(banking.ACTIVITY_FEATURES)
    return approximate_quantiles(labelled_df, columns, PERCENTILES, by=[TARGET]).drop(
        "nulls"
    )
