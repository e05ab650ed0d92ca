"""Queries that evaluate external scorers from their logged responses."""

from pyspark.sql import DataFrame, SparkSession

from propenso.banking import CUSTOMER_KEY, SCORER_LOG, open_bank_warehouse
from propenso.functions.metrics import METRIC_DISPLAY_NAMES
from propenso.operators import evaluation
from propenso.plans import scorer_log

_MODEL_KEY = ["model_version"]


def score_payload_extract(spark: SparkSession, sources: str) -> DataFrame:
    """Extract the valid predicted classes from the log, along with the true labels."""
    return scorer_log.get_valid_responses(_read_scorer_log(spark, sources))


def filter_valid_class(spark: SparkSession, sources: str) -> DataFrame:
    """Return the original log rows that contain a valid predicted class."""
    log_df = _read_scorer_log(spark, sources)
    return (
        scorer_log.parse_responses(log_df)
        .filter("y_pred IS NOT NULL")
        .select(*log_df.columns)
    )


def json_extract(spark: SparkSession, sources: str) -> DataFrame:
    """Extract each response's class and probability; missing or invalid values become null."""
    responses_df = scorer_log.probabilities(
        scorer_log.parse_responses(_read_scorer_log(spark, sources))
    )
    return responses_df.select(CUSTOMER_KEY, *_MODEL_KEY, "y_pred", "probability")


def score_payload_rejects(spark: SparkSession, sources: str) -> DataFrame:
    """Quarantine rejected responses and count each model's responses by outcome."""
    warehouse = open_bank_warehouse(spark, sources)
    return scorer_log.quarantine_rejects(warehouse, warehouse.read(SCORER_LOG))


def confusion_matrix(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's confusion matrix, including cells with a zero count."""
    return evaluation.to_confusion_matrix(
        scorer_log.confusion_by_version(_read_scorer_log(spark, sources)), _MODEL_KEY
    )


def sink_metrics_json(spark: SparkSession, sources: str) -> DataFrame:
    """Write each model's metrics as a JSON object and return the written records."""
    warehouse = open_bank_warehouse(spark, sources)
    return scorer_log.publish_metrics(warehouse, warehouse.read(SCORER_LOG))


def metrics_report(spark: SparkSession, sources: str) -> DataFrame:
    """Publish and return each model's accuracy, recall, precision and F1 as two-decimal strings."""
    return sink_metrics_json(spark, sources).toDF(
        *_MODEL_KEY, "n", *METRIC_DISPLAY_NAMES
    )


def metric_accuracy(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's accuracy over its valid, labelled responses."""
    return _compute_metric(spark, sources, "accuracy")


def metric_recall(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's recall, with card holders as the positive class."""
    return _compute_metric(spark, sources, "recall")


def metric_precision(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's precision, with card holders as the positive class."""
    return _compute_metric(spark, sources, "precision")


def metric_f1(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's F1 score, the harmonic mean of precision and recall."""
    return _compute_metric(spark, sources, "f1_score")


def threshold_curve(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves."""
    return scorer_log.threshold_curves(_read_scorer_log(spark, sources))


def roc_auc(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's ROC AUC and Kolmogorov-Smirnov (KS) statistic."""
    return scorer_log.class_separation(_read_scorer_log(spark, sources))


def best_thresholds(spark: SparkSession, sources: str) -> DataFrame:
    """Return the threshold that maximises each model's F1, with confusion counts and metrics."""
    return scorer_log.best_cut_offs(_read_scorer_log(spark, sources))


def calibration_table(spark: SparkSession, sources: str) -> DataFrame:
    """Compute each model's predicted rate, actual rate and Brier score in ten probability bins."""
    return scorer_log.check_calibration(_read_scorer_log(spark, sources))


def _read_scorer_log(spark: SparkSession, sources: str) -> DataFrame:
    return open_bank_warehouse(spark, sources).read(SCORER_LOG)


def _compute_metric(spark: SparkSession, sources: str, metric: str) -> DataFrame:
    counts_df = scorer_log.confusion_by_version(_read_scorer_log(spark, sources))
    return evaluation.with_classification_metrics(counts_df).select(*_MODEL_KEY, metric)
