"""End-to-end model and table lifecycle queries using the snapshot and its predefined split."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from propenso import banking
from propenso.banking import (
    CUSTOMER_KEY,
    SNAPSHOT,
    SNAPSHOT_SPLIT,
    TARGET,
    TEST,
    TRAIN,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.plans import journey, lifecycle, publishing
from propenso.plans.refresh import current_features
from propenso.plans.split import VIEWS, define_snapshot_view
from propenso.runtime import union_all
from propenso.sources.scratch import new_scratch_path


def imported_journey(spark: SparkSession, sources: str) -> DataFrame:
    """Train, export, evaluate and deploy a boosted model, then score all customers with the export."""
    warehouse = open_bank_warehouse(spark, sources)
    views = define_snapshot_view(warehouse, TRAIN), define_snapshot_view(
        warehouse, TEST
    )
    scored_df = journey.train_and_deploy(warehouse, SNAPSHOT, *views).drop(
        "score_result"
    )
    with_split_df = scored_df.join(warehouse.read(SNAPSHOT_SPLIT), CUSTOMER_KEY, "left")
    return with_split_df.select(
        *scored_df.columns[:3], "split_id", *scored_df.columns[3:]
    )


def model_lifecycle(spark: SparkSession, sources: str) -> DataFrame:
    """Add a version (labelled `new`), compare it to the others and score the latest updates with it."""
    warehouse = open_bank_warehouse(spark, sources)
    versions_df = lifecycle.introduce_version(
        warehouse, *map(warehouse.read, (SNAPSHOT, SNAPSHOT_SPLIT, FEATURE_UPDATES))
    )
    return versions_df.withColumn(
        "model_version", expr("if(is_latest, 'new', model_version)")
    )


def monthly_retrain(spark: SparkSession, sources: str) -> DataFrame:
    """Retrain at the start of each month and compare with the initial model on that month's data."""
    warehouse = open_bank_warehouse(spark, sources)
    return lifecycle.retrain_monthly(
        warehouse, *map(warehouse.read, (SNAPSHOT, SNAPSHOT_SPLIT, FEATURE_UPDATES))
    )


def publish_tables(spark: SparkSession, sources: str) -> DataFrame:
    """Publish the snapshot, then the updated features, and return both as read by another session.

    The reader session resolves the tables by name only, from a new catalog schema.
    """
    warehouse = open_bank_warehouse(spark, sources)
    schema = f"releases_{uuid.uuid4().hex}"
    snapshot_df = warehouse.read(SNAPSHOT)
    reader_session = spark.newSession()
    output_path = new_scratch_path(spark)
    publishing.publish_tables(
        warehouse, snapshot_df, warehouse.read(SNAPSHOT_SPLIT), schema=schema
    )
    _read_by_name(reader_session, schema, release=1).write.parquet(output_path)
    publishing.release_features(
        warehouse,
        current_features(snapshot_df, warehouse.read(FEATURE_UPDATES)),
        schema=schema,
    )
    _read_by_name(reader_session, schema, release=2).write.parquet(
        output_path, mode="append"
    )
    return spark.read.parquet(output_path)


def _read_by_name(reader_session: SparkSession, schema: str, release: int) -> DataFrame:
    splits_df = union_all(
        reader_session.table(f"{schema}.{view}").selectExpr(
            CUSTOMER_KEY, f"{split_id} AS split_id", TARGET, "ck_avg_bal"
        )
        for split_id, view in VIEWS.items()
    )
    predictions_df = reader_session.table(f"{schema}.{banking.PREDICTIONS}").select(
        CUSTOMER_KEY, "probability"
    )
    return splits_df.join(predictions_df, CUSTOMER_KEY, "left").selectExpr(
        f"{release} AS release", "*"
    )
