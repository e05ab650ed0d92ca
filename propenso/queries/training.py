"""Logistic regression training and diagnostics, on the snapshot's training split by default."""

from pyspark.sql import DataFrame, SparkSession

from propenso import banking
from propenso.banking import CUSTOMER_KEY, LEAK_FREE_INPUTS, TRAIN, open_bank_warehouse
from propenso.operators.splits import members
from propenso.plans import diagnostics, training
from propenso.plans.end_to_end import run_all
from propenso.plans.refresh import current_features
from propenso.plans.split import read_snapshot_split, define_snapshot_view


def train(spark: SparkSession, sources: str) -> DataFrame:
    """Run the training job and return the stored model, one row per term."""
    warehouse = open_bank_warehouse(spark, sources)
    return training.train(warehouse, define_snapshot_view(warehouse, TRAIN))


def raw_to_propensity(spark: SparkSession, sources: str) -> DataFrame:
    """Run the full pipeline from the raw tables and return each customer's propensity score."""
    return run_all(open_bank_warehouse(spark, sources))


def logistic_fit(spark: SparkSession, sources: str) -> DataFrame:
    """Fit the model without saving it. Return each term's coefficient, Wald test and odds ratio."""
    return training.fit_propensity(_read_training_rows(spark, sources)).table(spark)


def logistic_report(spark: SparkSession, sources: str) -> DataFrame:
    """Return the model's goodness-of-fit metrics on the training split."""
    return (
        training.fit_propensity(_read_training_rows(spark, sources))
        .report(spark)
        .drop("converged")
    )


def collinearity_indices(spark: SparkSession, sources: str) -> DataFrame:
    """Compute condition indices and variance proportions for the training features."""
    return diagnostics.diagnose_collinearity(_read_training_rows(spark, sources))


def near_dependencies(spark: SparkSession, sources: str) -> DataFrame:
    """Find groups of training features that are nearly linearly dependent."""
    return diagnostics.find_dependencies(_read_training_rows(spark, sources))


def collinearity_prune(spark: SparkSession, sources: str) -> DataFrame:
    """Return the features to drop, in order, to eliminate all near-linear dependencies."""
    return diagnostics.prune_inputs(_read_training_rows(spark, sources))


def target_leakage_screen(spark: SparkSession, sources: str) -> DataFrame:
    """Check every numeric feature for target leakage."""
    return diagnostics.screen_leakage(_read_training_rows(spark, sources))


def weight_of_evidence(spark: SparkSession, sources: str) -> DataFrame:
    """Compute weight of evidence per bin and information value per feature for card ownership."""
    return diagnostics.weigh_evidence(_read_training_rows(spark, sources))


def logistic_retrain_no_leak(spark: SparkSession, sources: str) -> DataFrame:
    """Train and save a new model version on current, leakage-free features with the same split."""
    warehouse = open_bank_warehouse(spark, sources)
    features_df = current_features(
        warehouse.read(banking.SNAPSHOT), warehouse.read(banking.FEATURE_UPDATES)
    )
    train_df = members(
        features_df, warehouse.read(banking.SNAPSHOT_SPLIT), CUSTOMER_KEY, TRAIN
    )
    model = training.train_new_version(warehouse, train_df, LEAK_FREE_INPUTS)
    return model.select("term", "coefficient", "std_error", "n")


def logistic_fit_by_state(spark: SparkSession, sources: str) -> DataFrame:
    """Fit one regularized model per state, on features scaled to [0, 1]."""
    return training.fit_by_state(_read_training_rows(spark, sources))


def logistic_cross_validate(spark: SparkSession, sources: str) -> DataFrame:
    """Compute log loss and accuracy with five-fold cross-validation on the training split."""
    return diagnostics.cross_validate(_read_training_rows(spark, sources))


def logistic_backward_selection(spark: SparkSession, sources: str) -> DataFrame:
    """Run backward elimination until every remaining feature is significant at the 5% level."""
    return diagnostics.select_inputs(_read_training_rows(spark, sources))


def _read_training_rows(spark: SparkSession, sources: str) -> DataFrame:
    return read_snapshot_split(open_bank_warehouse(spark, sources), TRAIN)
