"""Staging, scoring and evaluation for externally trained models."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, substring_index

from propenso import banking
from propenso.banking import MODEL_INPUTS, CUSTOMER_KEY, TARGET
from propenso.functions.metrics import (
    CONFUSION_CELLS,
    CLASSIFICATION_METRICS,
    predicted_class,
)
from propenso.functions.sql import literal, quoted
from propenso.operators.evaluation import compare_with_champion, confusion_by_model
from propenso.operators.influence import ablation_importance
from propenso.operators.payloads import answer, class_path_for, with_class
from propenso.operators.quantiles import medians
from propenso.operators.registry import (
    Model,
    fetch_model,
    map_model_batches,
    inspect_models,
    get_latest_deployment,
    read_model_file,
)
from propenso.operators.slots import unpivot_to_slots, name_slots
from propenso.operators.trees import with_probabilities
from propenso.plans.evaluation import (
    CELL_FIELDS,
    METRIC_FIELDS,
    PREDICTED,
    PUBLISHED_RESULTS,
    SESSION_PREDICTIONS,
    publish_metrics,
)
from propenso.plans.profiling import import_training_profile, record_run_profiles
from propenso.plans.scoring import load_latest_linear_model
from propenso.runtime import cached, run_concurrently, create_local_dataframe
from propenso.sources.scratch import checkpoint
from propenso.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_MODELS = "staged_models"
CLASS_PATH = class_path_for(TARGET)
_EVALUATION_FIELDS = f"""model_version string, model_id string, usable boolean, dropped bigint,
    {CELL_FIELDS}, {METRIC_FIELDS}"""


def load_champion(
    warehouse: Warehouse, registry: str = banking.MODEL_REGISTRY
) -> Model:
    """Log the latest deployment and load its model from the registry."""
    registry_df = warehouse.read(registry)
    model_id, version, deployed_at = get_latest_deployment(registry_df)
    log.info(
        "newest deployed model: %s, version %s, since %s",
        model_id,
        version,
        deployed_at,
    )
    return fetch_model(registry_df, model_id, version, MODEL_INPUTS)


def predict(df: DataFrame, model: Model) -> DataFrame:
    """Add the predicted class as PREDICTED, dropping rows without a valid prediction."""
    scored_df, [probability_col] = with_probabilities(df, [model.usable()])
    return _valid_predictions(scored_df, probability_col, df.columns)


def with_score_results(
    df: DataFrame, model: Model, preserve: Sequence[str], class_path: str = CLASS_PATH
) -> DataFrame:
    """Return each row's `preserve` columns, `probability` and JSON payload, `score_result`.

    The payload holds the class at `class_path`; `prediction` is the value a consumer reads from it.
    """
    scored_df, [probability_col] = with_probabilities(df, [model.usable()])
    scored_df = scored_df.selectExpr(
        *map(quoted, preserve), f"{probability_col} AS probability"
    )
    payload_expr = answer(class_path, "probability", predicted_class("probability"))
    payload_df = scored_df.selectExpr("*", f"{payload_expr} AS score_result")
    classified_df = with_class(payload_df, "score_result", class_path)
    return classified_df.drop("outcome").withColumnRenamed("y_pred", "prediction")


def score_with_champion(
    warehouse: Warehouse, features: str = banking.TEST_VIEW, schema: str | None = None
) -> DataFrame:
    """Return the latest deployed model's valid predictions (`y_pred`) with labels (`y_test`)."""
    warehouse = warehouse.in_schema(schema)
    model = load_champion(warehouse)
    return predict(warehouse.read(features), model).selectExpr(
        CUSTOMER_KEY,
        f"{literal(model.version)} AS model_version",
        f"{TARGET} AS y_test",
        f"{PREDICTED} AS y_pred",
    )


def champion_reliance(
    warehouse: Warehouse, training_rows: DataFrame, test_rows: DataFrame
) -> DataFrame:
    """Measure the champion's test accuracy drop when each input is set to its training median."""
    ensemble = load_champion(warehouse).usable()
    with cached(training_rows.select(*sorted(ensemble.inputs))) as inputs_df:
        column_stats = medians(inputs_df, inputs_df.columns)
    median_values = {
        name: float(s.median)
        for name, s in column_stats.items()
        if s.median is not None
    }
    return ablation_importance(test_rows, ensemble, median_values, TARGET)


def score_with_all(
    features: DataFrame,
    registry: DataFrame,
    preserve: Sequence[str] = (CUSTOMER_KEY, TARGET),
    class_path: str = CLASS_PATH,
) -> DataFrame:
    """Score every row with every model; return `preserve` columns, scores and JSON payloads."""

    def score_batch(models: list[Model], _: bool) -> DataFrame:
        scored_df, probability_cols = with_probabilities(
            features, [model.usable() for model in models]
        )
        unpivoted_df = unpivot_to_slots(
            scored_df, probability_cols, list(map(quoted, preserve))
        )
        return name_slots(
            unpivoted_df, model_version=[model.version for model in models]
        )

    probability_expr = "double(value)"
    prediction_expr = predicted_class("value")
    return map_model_batches(registry, MODEL_INPUTS, score_batch).selectExpr(
        "* EXCEPT (value)",
        f"{probability_expr} AS probability",
        f"{prediction_expr} AS prediction",
        f"{answer(class_path, probability_expr, prediction_expr)} AS score_result",
    )


def stage(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Stage model files in the session table `staged_models`, separate from deployed models."""
    # Checkpoint rather than cache, since the source files may be overwritten at any time.
    staged_df = checkpoint(files.select("model_version", "model_id", "model"))
    return warehouse.keep_for_session(STAGED_MODELS, staged_df)


def describe_staged(staged: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each staged file's size and digest, and whether it is usable and already deployed."""
    metadata_df = inspect_models(staged, MODEL_INPUTS).selectExpr(
        "model_version",
        "model_id",
        "bigint(octet_length(model)) AS size_bytes",
        "sha2(model, 256) AS sha256",
        "problem IS NULL AS usable",
    )
    deployed_df = registry.selectExpr("model_version", "true AS deployed")
    return metadata_df.join(deployed_df, "model_version", "left").fillna(
        False, ["deployed"]
    )


def take_inventory(registry: DataFrame) -> DataFrame:
    """List deployed models with their sizes, flagging the latest overall and per model id."""
    latest_expr = "max_by(model_version, struct(deployed_at, model_version))"
    latest_version = registry.selectExpr(latest_expr).scalar()
    return inspect_models(registry, MODEL_INPUTS).select(
        "model_version",
        "model_id",
        "deployed_at",
        substring_index("model_version", "-", 1).alias("short_name"),
        (col("model_version") == latest_version).alias("is_latest"),
        expr(
            f"model_version = {latest_expr} OVER (PARTITION BY model_id) AS is_latest_of_id"
        ),
        "trees",
        "leaves",
        "max_depth",
        "inputs_used",
    )


def evaluate_file(
    warehouse: Warehouse,
    path: str,
    model_id: str,
    model_version: str,
    features: str = banking.TEST_VIEW,
    schema: str | None = None,
    training_profile: str | None = None,
) -> DataFrame:
    """Stage one model file and evaluate it, without deploying it.

    `training_profile` is an optional path to the profile supplied with the model. If given, the
    evaluation profile reuses its column roles and bin edges so that the two are comparable.
    """
    warehouse = warehouse.in_schema(schema)
    upload_df = read_model_file(warehouse.spark, path, model_id, model_version)
    if training_profile:
        import_training_profile(warehouse, training_profile, model_version)
    return evaluate_uploads(warehouse, upload_df, features)


def evaluate_uploads(
    warehouse: Warehouse, files: DataFrame, features: str = banking.TEST_VIEW
) -> DataFrame:
    """Stage model files and evaluate each, without deploying any.

    Returns one row per file, with null metrics for unusable files; `dropped` counts labelled rows
    with no prediction. Each model's metrics, confusion matrix and evaluation profile are written to
    the reports for its version, and its predictions to the session table named by
    `session_predictions_table`.
    """
    features_df = warehouse.read(features).selectExpr(
        CUSTOMER_KEY, TARGET, *MODEL_INPUTS
    )

    def cache_predictions(
        scored_df: DataFrame, model: Model, probability_col: str
    ) -> None:
        predictions_df = _valid_predictions(
            scored_df, probability_col, [CUSTOMER_KEY]
        ).toDF(CUSTOMER_KEY, TARGET)
        # count() materializes the session table while the scores are still cached.
        warehouse.keep_for_session(
            session_predictions_table(model.version), predictions_df
        ).count()

    def record_profiles(
        scored_df: DataFrame, models: list[Model], class_exprs: list[str]
    ) -> None:
        if models:
            valid_df = unpivot_to_slots(
                scored_df, class_exprs, [CUSTOMER_KEY, *MODEL_INPUTS]
            ).filter("value IN (0, 1)")
            predictions_df = valid_df.withColumnsRenamed(
                {"slot": "model", "value": TARGET}
            )
            record_run_profiles(
                warehouse, predictions_df, [m.version for m in models], "evaluation"
            )

    def evaluate_batch(models: list[Model], _: bool) -> DataFrame:
        usable_models = [model for model in models if model.ensemble]
        scored_df, probability_cols = with_probabilities(
            features_df, [model.ensemble for model in usable_models]
        )
        class_exprs = list(map(predicted_class, probability_cols))
        with cached(scored_df):
            confusion_df = confusion_by_model(scored_df, TARGET, class_exprs)
            metric_rows, *_ = run_concurrently(
                warehouse.spark,
                confusion_df.selectExpr("slot", "unscored", *PUBLISHED_RESULTS).collect,
                partial(record_profiles, scored_df, usable_models, class_exprs),
                *(
                    partial(cache_predictions, scored_df, *pair)
                    for pair in zip(usable_models, probability_cols)
                ),
            )
        results = {usable_models[result.slot].version: result for result in metric_rows}
        for version, result in results.items():
            publish_metrics(warehouse, result, version)
        evaluation_rows = [
            _build_evaluation_row(model, results.get(model.version)) for model in models
        ]
        return create_local_dataframe(
            warehouse.spark, evaluation_rows, _EVALUATION_FIELDS
        )

    return map_model_batches(stage(warehouse, files), MODEL_INPUTS, evaluate_batch)


def session_predictions_table(version: str) -> str:
    """Return the name of the session table holding a model version's evaluation predictions."""
    return f"{SESSION_PREDICTIONS}_{re.sub('[^0-9A-Za-z]', '_', version)}"


def challenge_champion(
    warehouse: Warehouse,
    test_rows: DataFrame,
    files: DataFrame,
    with_linear: bool = True,
) -> DataFrame:
    """Compare each usable file, and optionally the latest logistic model, with the champion.

    Champion and challengers score the rows in the same scan, which avoids joining predictions.
    """
    champion, linear_model = run_concurrently(
        warehouse.spark,
        lambda: load_champion(warehouse),
        lambda: load_latest_linear_model(warehouse) if with_linear else None,
    )
    labelled_df = test_rows.filter(banking.VALID_LABEL_FILTER)

    def compare_batch(models: list[Model], is_first_batch: bool) -> DataFrame:
        usable_models = [model for model in models if model.ensemble]
        ensembles = [model.usable() for model in (champion, *usable_models)]
        scored_df, [champion_probability, *challenger_probabilities] = (
            with_probabilities(labelled_df, ensembles)
        )
        kinds = ["uploaded"] * len(usable_models)
        versions = [model.version for model in usable_models]
        if is_first_batch and linear_model:
            kinds.append("linear")
            versions.append(linear_model.version)
            challenger_probabilities.append(linear_model.probability)
        class_exprs = [
            predicted_class(probability) for probability in challenger_probabilities
        ]
        comparison_df = compare_with_champion(
            scored_df, TARGET, predicted_class(champion_probability), class_exprs
        )
        return name_slots(comparison_df, kind=kinds, model_version=versions)

    return map_model_batches(files, MODEL_INPUTS, compare_batch)


def _valid_predictions(
    scored_df: DataFrame, probability_col: str, keep_cols: list[str]
) -> DataFrame:
    classified_df = scored_df.selectExpr(
        *keep_cols, f"{predicted_class(probability_col)} AS {PREDICTED}"
    )
    return classified_df.filter(f"{PREDICTED} IN (0, 1)")


def _build_evaluation_row(model: Model, result: Row | None) -> tuple:
    if result is None:
        log.warning("model %s is not usable: %s", model.version, model.problem)
        return (
            model.version,
            model.model_id,
            False,
            None,
            *(None for _ in (*CONFUSION_CELLS, *CLASSIFICATION_METRICS)),
        )
    cells = [result[cell] for cell in CONFUSION_CELLS]
    metrics = [result[name] for name in CLASSIFICATION_METRICS]
    return model.version, model.model_id, True, result.unscored, *cells, *metrics
