"""Publishing features, split, views and predictions to the Spark catalog for use in any session."""

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TEST, TRAIN
from propenso.plans.scoring import load_latest_linear_model, score
from propenso.plans.split import split_view_sql
from propenso.runtime import create_local_dataframe
from propenso.sources.warehouse import Warehouse


def publish_tables(
    warehouse: Warehouse,
    features: DataFrame,
    split: DataFrame,
    feature_table: str = banking.FEATURE_TABLE,
    split_table: str = banking.SPLIT_TABLE,
    training_view: str = banking.TRAIN_VIEW,
    test_view: str = banking.TEST_VIEW,
    predictions: str = banking.PREDICTIONS,
    schema: str | None = None,
) -> DataFrame:
    """Store and publish the feature, split and prediction tables, plus the train and test views.

    Existing tables with the same names are overwritten. Returns the five catalog names.
    """
    warehouse = warehouse.in_schema(schema)
    release_features(warehouse, features, feature_table, predictions)
    warehouse.table(split_table).replace(split, bucket_by=CUSTOMER_KEY)
    for view, split_id in ((training_view, TRAIN), (test_view, TEST)):
        warehouse.store_view(
            view, split_view_sql(split_id), features=feature_table, split=split_table
        )
    names = (feature_table, split_table, training_view, test_view, predictions)
    return create_local_dataframe(
        warehouse.spark, zip(map(warehouse.publish, names)), "published string"
    )


def release_features(
    warehouse: Warehouse,
    features: DataFrame,
    feature_table: str = banking.FEATURE_TABLE,
    predictions: str = banking.PREDICTIONS,
    schema: str | None = None,
) -> DataFrame:
    """Overwrite the feature table, rescore it with the latest logistic model and return predictions.

    Readers of the published tables and views see the change on their next query.
    """
    warehouse = warehouse.in_schema(schema)
    version = load_latest_linear_model(warehouse).version
    warehouse.table(feature_table).replace(
        features.select(CUSTOMER_KEY, *banking.FEATURES), bucket_by=CUSTOMER_KEY
    )
    return score(warehouse, feature_table, predictions, version)
