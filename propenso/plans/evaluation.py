"""Evaluate stored logistic models on labelled data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from propenso import banking
from propenso.banking import CUSTOMER_KEY, TARGET
from propenso.functions.metrics import (
    CONFUSION_CELLS,
    DEFAULT_THRESHOLD,
    METRIC_DISPLAY_NAMES,
    FORMATTED_METRICS,
)
from propenso.functions.sql import literal, alias_expressions
from propenso.operators.evaluation import (
    confusion,
    confusion_by_model,
    lift_table,
    with_classification_metrics,
)
from propenso.operators.linear import (
    LinearModel,
    classify_with_all,
    load_model,
    load_versions,
)
from propenso.operators.slots import name_slots
from propenso.operators.splits import members
from propenso.plans.profiling import record_run_profile
from propenso.plans.refresh import UPDATE_ORDER, get_latest_updates
from propenso.plans.training import MODEL_TABLE
from propenso.runtime import cached, run_concurrently, create_local_dataframe
from propenso.sources.scratch import process_in_chunks
from propenso.sources.warehouse import Warehouse

PREDICTED = f"pred_{TARGET}"
SESSION_PREDICTIONS = "evaluated_predictions"
MAX_VERSIONS_PER_PASS = 8

METRIC_FIELDS = ", ".join(f"{name} string" for name in FORMATTED_METRICS)
CELL_FIELDS = ", ".join(f"{name} bigint" for name in CONFUSION_CELLS)
PUBLISHED_RESULTS = (*alias_expressions(FORMATTED_METRICS), *CONFUSION_CELLS)


def evaluate(
    warehouse: Warehouse,
    features: str = banking.TEST_VIEW,
    model_table: str = MODEL_TABLE,
    schema: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Evaluate the model in `model_table` (the latest, if versioned) and return one row of results.

    The metrics, confusion matrix and evaluation profile are written to the reports for the model
    version, or for the table if the model is unversioned. The labelled predictions remain available
    in the session table `evaluated_predictions`.
    """
    warehouse = warehouse.in_schema(schema)
    model = load_model(warehouse.read(model_table))
    scorable_df = warehouse.read(features).filter(model.scorable)
    columns = dict.fromkeys(
        [CUSTOMER_KEY, TARGET, *banking.MODEL_INPUTS, *model.coefficients]
    )
    with cached(scorable_df.selectExpr(*columns)) as scored:
        predictions = model.score(scored, [CUSTOMER_KEY, TARGET], PREDICTED, threshold)
        predictions = warehouse.keep_for_session(SESSION_PREDICTIONS, predictions)
        report_name = model.version or model_table
        result, _ = run_concurrently(
            warehouse.spark,
            confusion(predictions, TARGET, PREDICTED)
            .selectExpr(*PUBLISHED_RESULTS)
            .first,
            lambda: record_evaluation_profile(
                warehouse, scored, predictions, report_name
            ),
        )
    publish_metrics(warehouse, result, report_name)
    return create_local_dataframe(
        warehouse.spark, [result], f"{METRIC_FIELDS}, {CELL_FIELDS}"
    )


def record_evaluation_profile(
    warehouse: Warehouse, features: DataFrame, predictions: DataFrame, model: str
) -> None:
    """Profile the rows that a model scored, along with their PREDICTED classes."""
    classes_df = predictions.selectExpr(f"{PREDICTED} AS {TARGET}")
    record_run_profile(warehouse, features, classes_df, model, "evaluation")


def publish_metrics(warehouse: Warehouse, result: Row, model: str) -> None:
    """Write a model's metrics and confusion matrix as JSON from a row of PUBLISHED_RESULTS."""
    reports = warehouse.reports(model)
    reports.write_json(
        "metrics.json",
        {key: result[name] for name, key in METRIC_DISPLAY_NAMES.items()},
    )
    matrix = {
        "rows": "actual",
        "columns": "predicted",
        "classes": [0, 1],
        "counts": [[result.tn, result.fp], [result.fn, result.tp]],
    }
    reports.write_json("confusion_matrix.json", matrix)


def metrics_by_segment(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics for each segment that has labelled rows."""
    return with_classification_metrics(
        confusion(scored.filter(banking.VALID_LABEL_FILTER), TARGET, PREDICTED, by)
    )


def evaluate_segments(
    test_rows: DataFrame, model: LinearModel, by: Sequence[str] = ("state_code",)
) -> DataFrame:
    """Break down a model's metrics by state or other features to find where it underperforms."""
    return metrics_by_segment(model.score(test_rows, [*by, TARGET], PREDICTED), by)


def lift_by_decile(test_rows: DataFrame, model: LinearModel) -> DataFrame:
    """Return a lift table of the card holders captured in each score decile."""
    return lift_table(
        model.score(test_rows, [CUSTOMER_KEY, TARGET]),
        TARGET,
        "probability",
        CUSTOMER_KEY,
    )


def backtest_prospects(
    features: DataFrame, updates: DataFrame, model: LinearModel
) -> DataFrame:
    """Return a lift table of the prospects in each score decile who later opened a card.

    The test set only shows who already holds a card. This scores customers from when they had none
    and uses their latest labelled update as the outcome, excluding those with no such update.
    """
    prospects_df = model.score(features.filter(f"{TARGET} = 0"), [CUSTOMER_KEY])
    outcomes_df = get_latest_updates(
        updates.filter(banking.VALID_LABEL_FILTER).select(
            CUSTOMER_KEY, TARGET, *UPDATE_ORDER
        )
    )
    return lift_table(
        prospects_df.join(outcomes_df, CUSTOMER_KEY),
        TARGET,
        "probability",
        CUSTOMER_KEY,
    )


def backtest_openings(
    features: DataFrame, openings: DataFrame, model: LinearModel, since: str
) -> DataFrame:
    """Return a decile lift table of the prospects who opened a card on or after `since`.

    Unlike `backtest_prospects`, this includes every prospect, labelling those with no opening event
    as 0. Events are deduplicated by customer, and those with a null timestamp are ignored.
    """
    prospects_df = model.score(features.filter(f"{TARGET} = 0"), [CUSTOMER_KEY])
    recent_openings_df = openings.filter(
        f"opened_at >= {literal(datetime.fromisoformat(since))}"
    )
    converted_df = recent_openings_df.selectExpr(
        CUSTOMER_KEY, f"1 AS {TARGET}"
    ).distinct()
    outcomes_df = prospects_df.join(converted_df, CUSTOMER_KEY, "left").fillna(
        0, [TARGET]
    )
    return lift_table(outcomes_df, TARGET, "probability", CUSTOMER_KEY)


def compare_versions(
    features: DataFrame, split: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute confusion counts and metrics on the test split for every stored model version.

    Each scan scores a batch of versions, and only their predictions are shuffled to join the split.
    """
    versions = sorted(
        version for (version,) in models.select("model_version").distinct().collect()
    )

    def evaluate_batch(start: int) -> DataFrame:
        batch = load_versions(models, versions[start : start + MAX_VERSIONS_PER_PASS])
        models_by_column = {f"class_{i}": model for i, model in enumerate(batch)}
        predictions_df = classify_with_all(
            features, models_by_column, [CUSTOMER_KEY, TARGET]
        )
        test_df = members(predictions_df, split, CUSTOMER_KEY, banking.TEST)
        metrics_df = with_classification_metrics(
            confusion_by_model(test_df, TARGET, list(models_by_column))
        )
        return name_slots(metrics_df, model_version=[model.version for model in batch])

    return process_in_chunks(
        range(0, max(len(versions), 1), MAX_VERSIONS_PER_PASS), evaluate_batch
    )
