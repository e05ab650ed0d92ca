"""Training pipelines for the logistic regression propensity model."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import TARGET
from propenso.functions.sql import literal
from propenso.operators.collinearity import Collinearity, Thresholds, component_table
from propenso.operators.design import MAX_PARTS, Design
from propenso.operators.evaluation import threshold_table
from propenso.operators.latest import next_monotonic_timestamp
from propenso.operators.linear import short_name
from propenso.operators.logistic import Fit, fit_one
from propenso.operators.selection import fit_by_group
from propenso.plans.profiling import record_training_profile
from propenso.runtime import cached, run_concurrently
from propenso.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_VERSION = "propensity"


def model_table_for(version: str) -> str:
    """Return the name of the table that scoring loads a model version from."""
    return f"model_{short_name(version)}"


MODEL_TABLE = model_table_for(DEFAULT_VERSION)


def fit_propensity(df: DataFrame, inputs: Sequence[str] = banking.MODEL_INPUTS) -> Fit:
    """Fit the model on labelled rows with no missing features, excluding constant features."""
    with Design(df, inputs, TARGET) as design:
        return fit_one(design)


def fit_by_state(
    training_rows: DataFrame,
    inputs: Sequence[str] = banking.LEAK_FREE_INPUTS,
    ridge: float = 1.0,
    states_per_pass: int = MAX_PARTS,
) -> DataFrame:
    """Fit one L2-regularised model per state, with features scaled to [0, 1]."""
    return fit_by_group(
        training_rows, inputs, TARGET, "state_code", ridge, states_per_pass
    )


def train(
    warehouse: Warehouse,
    features: str = banking.TRAIN_VIEW,
    model_table: str = MODEL_TABLE,
    schema: str | None = None,
    condition_index: float = Thresholds.condition_index,
    variance_proportion: float = Thresholds.variance_proportion,
    inputs: Sequence[str] = banking.MODEL_INPUTS,
) -> DataFrame:
    """Train on a feature table or view, record its data profile, and return the saved model.

    Overwrites `model_table` and three companion tables: `_rpt` (goodness of fit and convergence
    status), `_thresholds` (metrics by classification threshold) and `_dependencies` (collinear
    features, detected using `condition_index` and `variance_proportion`).
    """
    warehouse = warehouse.in_schema(schema)
    spark = warehouse.spark

    def fit_and_store(train_df: DataFrame) -> DataFrame:
        with Design(train_df, inputs, TARGET) as design:
            fit = fit_one(design)
        collinearity = Collinearity.from_moments(design.terms, design.moments())
        dependencies = collinearity.dependencies(
            Thresholds(condition_index, variance_proportion)
        )
        for dependency in dependencies:
            log.warning("nearly dependent terms: %s", ", ".join(dependency.proportions))
        scored_df = fit.model().score(train_df.dropna(subset=list(inputs)), [TARGET])
        tables = {
            model_table: fit.table(spark),
            f"{model_table}_rpt": fit.report(spark),
            f"{model_table}_thresholds": threshold_table(
                scored_df, TARGET, "probability"
            ),
            f"{model_table}_dependencies": component_table(spark, dependencies),
        }
        write_tasks = (
            partial(warehouse.table(name).replace, df) for name, df in tables.items()
        )
        return run_concurrently(spark, *write_tasks)[0]

    columns = dict.fromkeys([*banking.MODEL_INPUTS, *inputs, TARGET])
    with cached(warehouse.read(features).selectExpr(*columns)) as train_df:
        model_df, _ = run_concurrently(
            spark,
            lambda: fit_and_store(train_df),
            lambda: record_training_profile(warehouse, train_df, model_table),
        )
    return model_df


def train_new_version(
    warehouse: Warehouse,
    training_rows: DataFrame,
    inputs: Sequence[str] = banking.LEAK_FREE_INPUTS,
    version: str | None = None,
) -> DataFrame:
    """Fit a model and register it as the latest version in `linear_models`.

    Also saves its report and training profile. Existing versions are unchanged. Returns the model
    table, which includes the version, the training timestamp and `n`, the number of rows used.
    """
    version = version or str(uuid.uuid4())
    if is_stored(warehouse, version):
        raise ValueError(
            f"a version with the short name {short_name(version)} is already stored"
        )
    return store_version(
        warehouse, fit_version(warehouse, training_rows, inputs, version), version
    )


def is_stored(warehouse: Warehouse, version: str) -> bool:
    """Check if the version's short name is used in `linear_models` or by a model from `train`."""
    table_name = model_table_for(version)
    if (
        warehouse.has_table(table_name)
        and "model_version" not in warehouse.read(table_name).columns
    ):
        return True
    name_filter = (
        f"substring_index(model_version, '-', 1) = {literal(short_name(version))}"
    )
    return (
        not warehouse.read_or_empty(banking.LINEAR_MODELS).filter(name_filter).isEmpty()
    )


def fit_version(
    warehouse: Warehouse, training_rows: DataFrame, inputs: Sequence[str], version: str
) -> Fit:
    """Fit a model and record its training data profile under `version`."""
    columns = dict.fromkeys([*banking.MODEL_INPUTS, *inputs, TARGET])
    with cached(training_rows.selectExpr(*columns)) as train_df:
        fit, _ = run_concurrently(
            warehouse.spark,
            lambda: fit_propensity(train_df, inputs),
            lambda: record_training_profile(warehouse, train_df, version),
        )
    return fit


def store_version(warehouse: Warehouse, fit: Fit, version: str) -> DataFrame:
    """Save a model and its report, then append it to the warehouse's copy of `linear_models`.

    The final append commits the version, so a run interrupted before it is safe to retry.
    """
    spark = warehouse.spark
    existing_df = warehouse.read_or_empty(banking.LINEAR_MODELS)
    table_name = model_table_for(version)
    versions_table = warehouse.table(banking.LINEAR_MODELS)
    model_df = fit.table(spark).selectExpr(
        "*",
        f"bigint({fit.rows}) AS n",
        f"{literal(version)} AS model_version",
        f"{literal(next_monotonic_timestamp(existing_df, 'trained_at'))} AS trained_at",
    )
    stored_df, _, _ = run_concurrently(
        spark,
        lambda: warehouse.table(table_name).replace(model_df),
        lambda: warehouse.table(f"{table_name}_rpt").replace(fit.report(spark)),
        lambda: versions_table.create(existing_df),
    )
    versions_table.append(model_df.select(*existing_df.columns))
    return stored_df
