"""Deploy model files, either manually or through champion/challenger promotion.

The first deployment copies any externally supplied registry into the warehouse, and all later jobs
read that copy. The registry is append-only, so it also serves as the deployment history.
"""

import logging

from pyspark.sql import DataFrame

from propenso.banking import MODEL_INPUTS, MODEL_REGISTRY
from propenso.functions.sql import literal
from propenso.operators.latest import next_monotonic_timestamp
from propenso.operators.registry import inspect_models, read_model_file
from propenso.plans.imported import challenge_champion, stage
from propenso.sources.scratch import materialize
from propenso.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# One-sided test: a challenger no better than the champion reaches this z-score 2.5% of the time.
CRITICAL_Z = 1.96


def deploy(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append model files to the registry and return their ids, versions and deployment timestamp.

    Nothing is deployed if any file is unusable or has a duplicate version.
    """
    staged_df = stage(warehouse, files)
    deployed_df = warehouse.read_or_empty(MODEL_REGISTRY)
    if (
        invalid := inspect_models(staged_df, MODEL_INPUTS)
        .drop("model")
        .filter("problem IS NOT NULL")
        .first()
    ):
        raise ValueError(
            f"model {invalid.model_version} is not usable: {invalid.problem}"
        )
    versions_df = staged_df.select("model_version").unionByName(
        deployed_df.select("model_version")
    )
    if (
        duplicate := versions_df.groupBy("model_version")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(f"the version {duplicate.model_version} is already taken")

    deployed_at = literal(next_monotonic_timestamp(deployed_df, "deployed_at"))
    registry = warehouse.table(MODEL_REGISTRY)
    registry.create(deployed_df)
    appended_df = registry.append(
        staged_df.selectExpr("*", f"{deployed_at} AS deployed_at")
    )
    return appended_df.select("model_id", "model_version", "deployed_at")


def deploy_file(
    warehouse: Warehouse, path: str, model_id: str, model_version: str
) -> DataFrame:
    """Validate one model file and deploy it as the champion."""
    return deploy(
        warehouse, read_model_file(warehouse.spark, path, model_id, model_version)
    )


def promote_best(
    warehouse: Warehouse,
    test_rows: DataFrame,
    files: DataFrame,
    critical_z: float = CRITICAL_Z,
) -> DataFrame:
    """Deploy the challenger with the largest significant accuracy gain over the champion, if any.

    Returns a row for each usable file that is not yet deployed. `z` is McNemar's statistic over
    the rows that exactly one of the two models classifies correctly, and must reach `critical_z`
    for the file to be `promoted`. Ties are broken by the highest version.
    """
    challengers_df = files.join(
        warehouse.read(MODEL_REGISTRY), "model_version", "left_anti"
    )
    z_expr = "try_divide(only_challenger - only_champion, sqrt(only_challenger + only_champion))"
    # Materialize the comparison, since recomputing it after a promotion would change the results.
    comparison_df = materialize(
        challenge_champion(
            warehouse, test_rows, challengers_df, with_linear=False
        ).selectExpr("model_version", "n", "accuracy_gain", f"{z_expr} AS z")
    )
    eligible_df = comparison_df.filter(
        f"accuracy_gain > 0 AND z >= {literal(critical_z)}"
    )
    best = eligible_df.orderBy(
        "accuracy_gain", "model_version", ascending=False
    ).first()
    promoted_expr = (
        f"model_version = {literal(best.model_version)}" if best else "false"
    )
    if best:
        deploy(warehouse, files.filter(promoted_expr))
        log.info(
            "deployed %s, which gains %.4f", best.model_version, best.accuracy_gain
        )
    return comparison_df.selectExpr("*", f"{promoted_expr} AS promoted")
