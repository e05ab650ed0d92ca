"""End-to-end boosted model pipeline, from training through deployment and scoring."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import MODEL_INPUTS, CUSTOMER_KEY, TARGET
from propenso.functions.metrics import CLASSIFICATION_METRICS
from propenso.functions.sql import literal, quoted
from propenso.plans.boosted import MODEL_NAME, train_boosted
from propenso.plans.deployment import deploy
from propenso.plans.imported import (
    CLASS_PATH,
    STAGED_MODELS,
    with_score_results,
    load_champion,
    evaluate_file,
)
from propenso.plans.profiling import record_run_profile
from propenso.runtime import cached
from propenso.sources.warehouse import Warehouse


def train_and_deploy(
    warehouse: Warehouse,
    features: str = banking.FEATURE_TABLE,
    training_view: str = banking.TRAIN_VIEW,
    test_view: str = banking.TEST_VIEW,
    model_id: str = MODEL_NAME,
    model_version: str | None = None,
    preserve: Sequence[str] = (CUSTOMER_KEY, "state_code", TARGET),
    class_path: str = CLASS_PATH,
    predictions: str = banking.PREDICTIONS,
    schema: str | None = None,
) -> DataFrame:
    """Train, export, stage, evaluate and deploy a boosted model, then score with the deployed file.

    The model file, metrics and all three profiles are written to the reports for one version, and
    the deployed file is byte-identical to the evaluated one. Returns the stored predictions with
    the evaluation's `test_accuracy`. They contain the `preserve` columns, `model_version`, the
    deployed file's `probability`, the original model's `trained_probability`, the JSON payload and
    the `prediction` read from it at `class_path`.
    """
    warehouse = warehouse.in_schema(schema)
    version = model_version or str(uuid.uuid4())
    registry_df = warehouse.read_or_empty(banking.MODEL_REGISTRY)
    if not registry_df.filter(f"model_version = {literal(version)}").isEmpty():
        raise ValueError(f"the version {version} is already taken")

    exported = train_boosted(warehouse, training_view, version)
    evaluation_df = evaluate_file(
        warehouse, exported.path, model_id, version, test_view
    )
    [accuracy] = evaluation_df.selectExpr(CLASSIFICATION_METRICS["accuracy"]).first()
    deploy(warehouse, warehouse.read(STAGED_MODELS))

    model = load_champion(warehouse)
    scored_df = exported.model.score(warehouse.read(features), "trained_probability")
    passthrough_cols = list(
        dict.fromkeys([*preserve, *MODEL_INPUTS, "trained_probability"])
    )
    with cached(
        with_score_results(scored_df, model, passthrough_cols, class_path)
    ) as results_df:
        stored_df = warehouse.table(predictions).replace(
            results_df.selectExpr(
                *map(quoted, preserve),
                f"{literal(model.version)} AS model_version",
                "trained_probability",
                "probability",
                "prediction",
                "score_result",
            )
        )
        predicted_df = results_df.filter("prediction IS NOT NULL")
        classes_df = predicted_df.selectExpr(f"prediction AS {TARGET}")
        record_run_profile(
            warehouse, predicted_df, classes_df, model.version, "scoring"
        )
    return stored_df.selectExpr("*", f"{literal(accuracy)} AS test_accuracy")
