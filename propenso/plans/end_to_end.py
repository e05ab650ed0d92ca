"""End-to-end pipeline from the raw tables to customer propensity scores."""

import logging
from itertools import count

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TARGET
from propenso.functions.sql import all_not_null
from propenso.plans.evaluation import evaluate
from propenso.plans.features import store_features
from propenso.plans.scoring import score
from propenso.plans.split import extend_split, store_split
from propenso.plans.training import train
from propenso.runtime import run_concurrently
from propenso.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _split(warehouse: Warehouse) -> None:
    if warehouse.has_table(banking.SPLIT_TABLE):
        extend_split(warehouse)
    store_split(warehouse)


# Stage groups in execution order. Stages within a group are independent.
STAGES = (
    {"features": store_features},
    {"split": _split},
    {"train": train},
    {"evaluate": evaluate, "score": score},
)


def run_all(
    warehouse: Warehouse, run: str = "first", schema: str | None = None
) -> DataFrame:
    """Build features, split, train, evaluate and score; return each customer's outcome.

    Each stage writes a completion marker under the `run` name, so an interrupted run resumes where
    it stopped. Rerunning a completed run starts over on current data, adding newly labelled
    customers to the stored split without reassigning existing ones. The feature, split and
    prediction tables share the same bucketing, so joins between them avoid a shuffle.
    """
    warehouse = warehouse.in_schema(schema)
    warehouse = warehouse.with_buckets_for(warehouse.read(banking.CUSTOMERS).count())
    progress = warehouse.reports(f"run_{run}")
    attempt = next(
        number for number in count(1) if not progress.exists(f"{number}/finished")
    )

    def make_resumable(name, stage):
        def run_once() -> None:
            if progress.exists(f"{attempt}/{name}.done"):
                log.info("stage %s was finished before", name)
                return
            stage(warehouse)
            progress.write_text(f"{attempt}/{name}.done", "")

        return run_once

    for group in STAGES:
        run_concurrently(
            warehouse.spark, *(make_resumable(*stage) for stage in group.items())
        )
    progress.write_text(f"{attempt}/finished", "")
    return get_customer_outcomes(warehouse)


def get_customer_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each customer's label, split assignment and, if no input is null, propensity score."""
    scored_expr = f"{all_not_null(banking.MODEL_INPUTS)} AS scored"
    return (
        warehouse.read(banking.FEATURE_TABLE)
        .selectExpr(CUSTOMER_KEY, TARGET, scored_expr)
        .join(warehouse.read(banking.SPLIT_TABLE), CUSTOMER_KEY, "left")
        .join(
            warehouse.read(banking.PREDICTIONS).withColumnRenamed(TARGET, "class"),
            CUSTOMER_KEY,
            "left",
        )
        .selectExpr(
            CUSTOMER_KEY,
            TARGET,
            f"if({TARGET} IS NULL, NULL, split_id) AS split_id",
            "scored",
            "if(scored, probability, NULL) AS probability",
            "if(scored, class, NULL) AS prediction",
        )
    )
