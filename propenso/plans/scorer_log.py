"""Evaluating external scorers from their logged JSON responses."""

from pyspark.sql import DataFrame

from propenso.banking import CUSTOMER_KEY, VALID_LABEL_FILTER, TARGET
from propenso.functions.metrics import (
    METRIC_DISPLAY_NAMES,
    CLASSIFICATION_METRICS,
    FORMATTED_METRICS,
    confusion_counts,
)
from propenso.functions.sql import alias_expressions
from propenso.operators import evaluation
from propenso.operators.payloads import (
    KEPT,
    class_path_for,
    with_class,
    with_probability,
)
from propenso.runtime import aggregate
from propenso.sources.warehouse import Warehouse

REJECTS_TABLE = "scorer_rejects"
METRICS_TABLE = "scorer_metrics"

_MODEL_KEY = ["model_version"]


def parse_responses(scorer_log: DataFrame) -> DataFrame:
    """Add each response's predicted class `y_pred` and parsing `outcome` to the log."""
    return with_class(scorer_log, "score_result", class_path_for(TARGET))


def probabilities(scorer_log: DataFrame) -> DataFrame:
    """Add each response's predicted card `probability` to the log, where it is valid."""
    return with_probability(scorer_log, "score_result")


def get_valid_responses(scorer_log: DataFrame) -> DataFrame:
    """Return the responses whose predicted class is 0 or 1, with the true label as `y_test`."""
    valid_responses = parse_responses(scorer_log).filter("y_pred IS NOT NULL")
    return valid_responses.selectExpr(
        CUSTOMER_KEY, "model_version", "scored_at", f"{TARGET} AS y_test", "y_pred"
    )


def confusion_by_version(scorer_log: DataFrame) -> DataFrame:
    """Compute confusion counts for every logged model, including those with no valid responses."""
    return evaluation.confusion(
        parse_responses(scorer_log), TARGET, "y_pred", _MODEL_KEY
    )


def threshold_curves(scorer_log: DataFrame) -> DataFrame:
    """Compute each external model's full ROC and precision-recall curves."""
    return evaluation.threshold_curve(
        _labelled_probabilities(scorer_log), TARGET, "probability", _MODEL_KEY
    )


def class_separation(scorer_log: DataFrame) -> DataFrame:
    """Compute each external model's AUC and Kolmogorov-Smirnov statistic."""
    return evaluation.compute_auc_ks(
        _labelled_probabilities(scorer_log), TARGET, "probability", _MODEL_KEY
    )


def best_cut_offs(scorer_log: DataFrame) -> DataFrame:
    """Find the threshold with the highest F1 score for each external model."""
    return evaluation.best_threshold(
        _labelled_probabilities(scorer_log), TARGET, "probability", _MODEL_KEY
    )


def check_calibration(scorer_log: DataFrame, bands: int = 10) -> DataFrame:
    """Compare each external model's predicted probabilities with observed positive rates."""
    return evaluation.calibration(
        _labelled_probabilities(scorer_log), TARGET, "probability", _MODEL_KEY, bands
    )


def quarantine_rejects(
    warehouse: Warehouse, scorer_log: DataFrame, rejects_table: str = REJECTS_TABLE
) -> DataFrame:
    """Store rejected responses with their rejection reason, and count each outcome per model.

    Payloads are parsed only once: the valid count is the total minus the stored rejects.
    """
    rejects = parse_responses(scorer_log).filter("y_pred IS NULL").drop("y_pred")
    stored_rejects = warehouse.table(rejects_table).replace(rejects)
    adjustment_expr = f"stack(2, outcome, 1L, '{KEPT}', -1L) AS (outcome, change)"
    all_responses = scorer_log.selectExpr(
        "model_version", f"'{KEPT}' AS outcome", "1L AS change"
    )
    deltas = all_responses.unionByName(
        stored_rejects.selectExpr("model_version", adjustment_expr)
    )
    counts = aggregate(deltas, ["model_version", "outcome"], row_count="sum(change)")
    share = "row_count / sum(row_count) OVER (PARTITION BY model_version) AS share"
    return counts.filter("row_count > 0").selectExpr("*", share)


def publish_metrics(
    warehouse: Warehouse, scorer_log: DataFrame, metrics_table: str = METRICS_TABLE
) -> DataFrame:
    """Write one JSON object per model: the evaluated response count `n` and four metrics as text."""
    metric_exprs = {
        METRIC_DISPLAY_NAMES[name]: expr for name, expr in FORMATTED_METRICS.items()
    }
    report = confusion_by_version(scorer_log).selectExpr(
        "model_version", "tp + fp + fn + tn AS n", *alias_expressions(metric_exprs)
    )
    return warehouse.table(metrics_table).replace(report, file_format="json")


def judge_scorers(warehouse: Warehouse, scorer_log: DataFrame) -> DataFrame:
    """Quarantine invalid responses from external scorers and publish each model's metrics."""
    quarantine_rejects(warehouse, scorer_log)
    return publish_metrics(warehouse, scorer_log)


def daily_metrics(scorer_log: DataFrame) -> DataFrame:
    """Compute dropped and unlabelled counts, confusion counts and accuracy per model and day."""
    responses = parse_responses(scorer_log).selectExpr(
        "*", "CAST(scored_at AS date) AS score_date"
    )
    counts = aggregate(
        responses,
        ["model_version", "score_date"],
        dropped="count_if(y_pred IS NULL)",
        unlabelled=f"count(y_pred) - count_if(y_pred IS NOT NULL AND {TARGET} IN (0, 1))",
        **confusion_counts(TARGET, "y_pred"),
    )
    return counts.selectExpr("*", f"{CLASSIFICATION_METRICS['accuracy']} AS accuracy")


def _labelled_probabilities(scorer_log: DataFrame) -> DataFrame:
    return probabilities(scorer_log.filter(VALID_LABEL_FILTER))
