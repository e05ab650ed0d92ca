"""Expressions for binary classification, with 1 as the positive class."""

from propenso.functions.sql import literal

DEFAULT_THRESHOLD = 0.5
PROBABILITY_EPSILON = 1e-15

# The cells of a confusion matrix, as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability. The result stays within [0, 1] even for extreme inputs."""
    return f"(1D / (1D + exp(-({margin}))))"


def predicted_class(probability: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Return 1 at or above the threshold, 0 below it, and null for a null probability."""
    return f"int({probability} >= {literal(threshold)})"


def log_loss(actual: str, probability: str) -> str:
    """Build an aggregate for the mean negative log-probability of the true class."""
    true_class_prob = f"if({actual} = 1, {probability}, 1 - {probability})"
    return f"avg(-ln(greatest({true_class_prob}, {literal(PROBABILITY_EPSILON)})))"


def share(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def confusion_counts(actual: str, predicted: str) -> dict[str, str]:
    """Build aggregates for tp, fp, fn and tn, ignoring labels and predictions other than 0 or 1."""
    return {
        cell: f"count_if({actual} = {label} AND {predicted} = {prediction})"
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }


def format_two_decimals(expr: str) -> str:
    """Format a double to two decimal places, using half-even rounding on its exact value."""
    return f"format_number({expr}, 2)"


CLASSIFICATION_METRICS = {
    "accuracy": share("tp + tn", "tp + fp + fn + tn"),
    "recall": share("tp", "tp + fn"),
    "precision": share("tp", "tp + fp"),
    "f1_score": share("2 * tp", "2 * tp + fp + fn"),
}
FORMATTED_METRICS = {
    name: format_two_decimals(expr) for name, expr in CLASSIFICATION_METRICS.items()
}

# The key under which each metric is published in a metrics document.
METRIC_DISPLAY_NAMES = {
    "accuracy": "Accuracy",
    "recall": "Recall",
    "precision": "Precision",
    "f1_score": "f1-score",
}
