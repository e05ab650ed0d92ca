"""The stored train/test split and its two views.

The split is stored as customer keys, so every model is trained and evaluated on the same customers
even when their features are recomputed.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TARGET, TEST, TRAIN
from propenso.operators.splits import (
    DEFAULT_SEED,
    assign_exact_split,
    assign_split,
    members,
)
from propenso.operators.statistics import compare_means
from propenso.runtime import aggregate, run_concurrently, create_local_dataframe
from propenso.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

VIEWS = {TRAIN: banking.TRAIN_VIEW, TEST: banking.TEST_VIEW}
MEMBERSHIPS = ("train", "test", "unassigned", "departed")


class StoredSplit(NamedTuple):
    """The stored split assignments and the row count of each view."""

    rows: DataFrame
    view_sizes: dict[str, int]


def filter_labelled(features: DataFrame) -> DataFrame:
    """Return the labelled customers eligible for the split. Those with no account have no label."""
    return features.filter(f"{TARGET} IS NOT NULL")


def store_split(
    warehouse: Warehouse,
    features: str = banking.FEATURE_TABLE,
    split: str = banking.SPLIT_TABLE,
    schema: str | None = None,
    seed: int = DEFAULT_SEED,
    exact: bool = False,
) -> StoredSplit:
    """Create and store an 80/20 split unless one already exists, and publish its views."""
    warehouse = warehouse.in_schema(schema)
    table = warehouse.table(split)
    if not table.exists():
        split_fn = assign_exact_split if exact else assign_split
        assignments = split_fn(
            filter_labelled(warehouse.read(features)),
            CUSTOMER_KEY,
            banking.SPLIT_RATIOS,
            seed,
        )
        table.replace(assignments, bucket_by=CUSTOMER_KEY)

    def define_and_count(split_id: int) -> int:
        return define_view(warehouse, split_id, features, split).count()

    counts = run_concurrently(
        warehouse.spark, *(partial(define_and_count, split_id) for split_id in VIEWS)
    )
    sizes = dict(zip(VIEWS.values(), counts))
    log.info("rows in the split views: %s", sizes)
    warehouse.reports(split).write_json("view_sizes.json", sizes)
    return StoredSplit(table.read(), sizes)


def define_view(
    warehouse: Warehouse, split_id: int, features: str, split: str
) -> DataFrame:
    """Create or replace the view for `split_id`, with all feature columns."""
    return warehouse.define_view(
        VIEWS[split_id], split_view_sql(split_id), features=features, split=split
    )


def split_view_sql(split_id: int) -> str:
    """Return the view SQL for `split_id`, with `features` and `split` as table placeholders."""
    return f"""SELECT * FROM {{features}}
        LEFT SEMI JOIN (SELECT {CUSTOMER_KEY} FROM {{split}} WHERE split_id = {split_id}) USING ({CUSTOMER_KEY})"""


def define_views(
    warehouse: Warehouse, features: str, split: str
) -> dict[int, DataFrame]:
    """Create or replace the train and test views."""
    return {
        split_id: define_view(warehouse, split_id, features, split)
        for split_id in VIEWS
    }


def define_snapshot_view(warehouse: Warehouse, split_id: int) -> str:
    """Define the `split_id` view over the feature snapshot and its supplied split; return its name."""
    tables = {"features": banking.SNAPSHOT, "split": banking.SNAPSHOT_SPLIT}
    warehouse.store_view(VIEWS[split_id], split_view_sql(split_id), **tables)
    return VIEWS[split_id]


def filter_by_split(warehouse: Warehouse, rows: DataFrame, split_id: int) -> DataFrame:
    """Return the rows of customers assigned to `split_id` in the snapshot's supplied split."""
    return members(rows, warehouse.read(banking.SNAPSHOT_SPLIT), CUSTOMER_KEY, split_id)


def read_snapshot_split(warehouse: Warehouse, split_id: int) -> DataFrame:
    """Read the feature snapshot's training or test rows."""
    return filter_by_split(warehouse, warehouse.read(banking.SNAPSHOT), split_id)


def extend_split(
    warehouse: Warehouse,
    features: str = banking.FEATURE_TABLE,
    split: str = banking.SPLIT_TABLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add unassigned labelled customers to a stored split, preserving existing assignments.

    Returns the whole split with each customer's `previous_split_id`, which is null for new ones.
    """
    table = warehouse.table(split)
    existing_split = table.read()
    new_customers = (
        filter_labelled(warehouse.read(features))
        .select(CUSTOMER_KEY)
        .join(existing_split, CUSTOMER_KEY, "left_anti")
    )
    new_assignments = table.append(
        assign_split(new_customers, CUSTOMER_KEY, banking.SPLIT_RATIOS, seed)
    )
    if warehouse.buckets:
        # Compacting the narrow split table now avoids a shuffle in every downstream job.
        table.compact()
    existing_assignments = existing_split.selectExpr(
        CUSTOMER_KEY, "split_id AS previous_split_id", "split_id"
    )
    return existing_assignments.unionByName(new_assignments, allowMissingColumns=True)


def count_memberships(features: DataFrame, split: DataFrame) -> DataFrame:
    """Count customers by split and label, including those present in only one of the two tables."""
    current_customers = features.selectExpr(CUSTOMER_KEY, TARGET, "true AS present")
    membership_expr = f"""CASE WHEN present IS NULL THEN 'departed' WHEN split_id = {TRAIN} THEN 'train'
        WHEN split_id = {TEST} THEN 'test' ELSE 'unassigned' END AS membership"""
    customers = current_customers.join(split, CUSTOMER_KEY, "full").selectExpr(
        membership_expr, CUSTOMER_KEY, TARGET
    )
    all_memberships = create_local_dataframe(
        features.sparkSession, zip(MEMBERSHIPS), "membership string"
    ).coalesce(1)
    return aggregate(
        customers.unionByName(all_memberships, allowMissingColumns=True),
        ["membership"],
        customers=f"count({CUSTOMER_KEY})",
        positives=f"count_if({TARGET} = 1)",
        negatives=f"count_if({TARGET} = 0)",
        unlabelled=f"count({CUSTOMER_KEY}) - count_if({banking.VALID_LABEL_FILTER})",
    )


def compare_sides(features: DataFrame, split: DataFrame) -> DataFrame:
    """Compare the train and test means of every input and the label."""
    split_filters = {"train": f"split_id = {TRAIN}", "test": f"split_id = {TEST}"}
    return compare_means(
        features.join(split, CUSTOMER_KEY),
        [*banking.MODEL_INPUTS, TARGET],
        split_filters,
    )
