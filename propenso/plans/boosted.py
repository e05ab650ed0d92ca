"""Train gradient-boosted tree models and export them as PMML for scoring in other systems."""

import math
from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TARGET
from propenso.functions.metrics import predicted_class
from propenso.operators.boosting import (
    BoostedModel,
    BoostingParams,
    fit_boosted,
    compute_holdout_losses,
    repartition_deterministically,
)
from propenso.plans.profiling import record_training_profile
from propenso.runtime import run_concurrently
from propenso.sources.warehouse import Warehouse

MODEL_NAME = "boosted_propensity"
MODEL_FILE = "model.pmml"
CANDIDATES = tuple(
    BoostingParams(depth, rate) for depth in (3, 5) for rate in (0.1, 0.2)
)


class ExportedModel(NamedTuple):
    """A trained model with its training row count, PMML text and PMML file path."""

    model: BoostedModel
    train_rows: int
    text: str
    path: str

    def predict(self, df: DataFrame) -> DataFrame:
        """Return the customer key, label, `probability` and `prediction` for each row."""
        prediction_expr = f"{predicted_class('probability')} AS prediction"
        return self.model.score(df).selectExpr(
            CUSTOMER_KEY, TARGET, "probability", prediction_expr
        )


def train_boosted(
    warehouse: Warehouse,
    features: str = banking.TRAIN_VIEW,
    name: str = MODEL_NAME,
    schema: str | None = None,
    inputs: Sequence[str] = banking.MODEL_INPUTS,
    max_depth: int = BoostingParams.max_depth,
    learning_rate: float = BoostingParams.learning_rate,
    trees: int = BoostingParams.trees,
    partitions: int | None = None,
) -> ExportedModel:
    """Train on all labelled rows and write the PMML and training profile to the reports for `name`.

    `partitions` sets the partition count (default: one per 200,000 rows, with a minimum of four).
    Given the same data and partition count, training is reproducible on any cluster.
    """
    warehouse = warehouse.in_schema(schema)
    train_df = _training_rows(warehouse, features, inputs, partitions)
    params = BoostingParams(max_depth, learning_rate, trees)
    return _train_and_export(warehouse, train_df, inputs, params, name)


def tune_boosted(
    warehouse: Warehouse,
    features: str = banking.TRAIN_VIEW,
    name: str = MODEL_NAME,
    schema: str | None = None,
    inputs: Sequence[str] = banking.LEAK_FREE_INPUTS,
    candidates: Sequence[BoostingParams] = CANDIDATES,
    partitions: int | None = None,
) -> ExportedModel:
    """Select the hyperparameters with the lowest holdout log loss, then refit on all training rows.

    Each candidate's loss is recorded in `tuning.json` alongside the model file.
    """
    warehouse = warehouse.in_schema(schema)
    train_df = _training_rows(warehouse, features, inputs, partitions)
    losses = compute_holdout_losses(train_df, inputs, TARGET, CUSTOMER_KEY, candidates)
    trials = [asdict(params) | {"log_loss": loss} for params, loss in losses.items()]
    warehouse.reports(name).write_json("tuning.json", trials)
    best_params = min(
        candidates, key=lambda p: math.inf if losses[p] is None else losses[p]
    )
    return _train_and_export(warehouse, train_df, inputs, best_params, name)


def _training_rows(
    warehouse: Warehouse, features: str, inputs: Sequence[str], partitions: int | None
) -> DataFrame:
    columns = dict.fromkeys([CUSTOMER_KEY, TARGET, *banking.MODEL_INPUTS, *inputs])
    labelled_df = warehouse.read(features).filter(banking.VALID_LABEL_FILTER)
    return repartition_deterministically(
        labelled_df.selectExpr(*columns), CUSTOMER_KEY, partitions
    )


def _train_and_export(
    warehouse: Warehouse,
    train_df: DataFrame,
    inputs: Sequence[str],
    params: BoostingParams,
    name: str,
) -> ExportedModel:
    """Train a model and write its PMML only after verifying score parity on every training row."""
    [model], _ = run_concurrently(
        warehouse.spark,
        lambda: fit_boosted(train_df, inputs, TARGET, [params]),
        lambda: record_training_profile(warehouse, train_df, name),
    )
    pmml = model.to_pmml()
    row_count = model.verify_export(pmml, train_df)
    reports = warehouse.reports(name)
    reports.write_text(MODEL_FILE, pmml)
    return ExportedModel(model, row_count, pmml, reports.locate(MODEL_FILE))
