"""Queries that create, publish and validate the train/test split."""

from pyspark.sql import DataFrame, SparkSession

from propenso import banking
from propenso.banking import CUSTOMER_KEY, SNAPSHOT, SNAPSHOT_SPLIT, open_bank_warehouse
from propenso.operators.splits import assign_exact_split, assign_split
from propenso.plans import split
from propenso.runtime import union_all


def store_split(spark: SparkSession, sources: str) -> DataFrame:
    """Create and store an 80/20 split of the labelled customers, and publish its two views."""
    return split.store_split(open_bank_warehouse(spark, sources), SNAPSHOT).rows


def split_assign(spark: SparkSession, sources: str) -> DataFrame:
    """Assign labelled customers to an 80/20 split without storing it."""
    customers_df = split.filter_labelled(
        open_bank_warehouse(spark, sources).read(SNAPSHOT)
    )
    return assign_split(customers_df, CUSTOMER_KEY, banking.SPLIT_RATIOS)


def split_exact_sizes(spark: SparkSession, sources: str) -> DataFrame:
    """Create a split whose train and test sizes match the 80/20 ratio to the nearest row."""
    customers_df = split.filter_labelled(
        open_bank_warehouse(spark, sources).read(SNAPSHOT)
    )
    return assign_exact_split(customers_df, CUSTOMER_KEY, banking.SPLIT_RATIOS)


def split_views(spark: SparkSession, sources: str) -> DataFrame:
    """Define the train and test views, and return the rows of both with their `split_id`."""
    split.define_views(open_bank_warehouse(spark, sources), SNAPSHOT, SNAPSHOT_SPLIT)
    return union_all(
        spark.table(view_name).selectExpr(
            f"{split_id} AS split_id", CUSTOMER_KEY, *banking.FEATURES
        )
        for split_id, view_name in split.VIEWS.items()
    )


def count_view_rows(spark: SparkSession, sources: str) -> DataFrame:
    """Count the rows in the train and test views."""
    views = split.define_views(
        open_bank_warehouse(spark, sources), SNAPSHOT, SNAPSHOT_SPLIT
    )
    return union_all(
        view_df.selectExpr(f"{split_id} AS split_id", "count(*) AS row_count")
        for split_id, view_df in views.items()
    )


def split_counts(spark: SparkSession, sources: str) -> DataFrame:
    """Count customers by split and label, including those unassigned or not in the snapshot."""
    warehouse = open_bank_warehouse(spark, sources)
    return split.count_memberships(
        warehouse.read(SNAPSHOT), warehouse.read(SNAPSHOT_SPLIT)
    )


def split_extend(spark: SparkSession, sources: str) -> DataFrame:
    """Add the newly labelled customers to a stored copy of the predefined split."""
    warehouse = open_bank_warehouse(spark, sources)
    warehouse.table(banking.SPLIT_TABLE).create(warehouse.read(SNAPSHOT_SPLIT))
    return split.extend_split(warehouse, SNAPSHOT)


def split_balance(spark: SparkSession, sources: str) -> DataFrame:
    """Compute the train/test standardised mean difference for each model input and the label."""
    warehouse = open_bank_warehouse(spark, sources)
    return split.compare_sides(warehouse.read(SNAPSHOT), warehouse.read(SNAPSHOT_SPLIT))
