"""Naive single-machine reference implementations used to validate the Spark models."""

import math
import operator
import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple
from xml.etree import ElementTree

import numpy as np

_COMPARISON_OPERATORS = {
    "lessThan": operator.lt,
    "lessOrEqual": operator.le,
    "greaterThan": operator.gt,
    "greaterOrEqual": operator.ge,
}


class LogisticFit(NamedTuple):
    terms: list[str]
    coefficients: np.ndarray
    std_errors: np.ndarray
    log_likelihood: float

    def probabilities(self, rows: Sequence[Mapping]) -> np.ndarray:
        return 1 / (
            1 + np.exp(-build_design_matrix(rows, self.terms[1:]) @ self.coefficients)
        )


def filter_complete_rows(
    rows: Sequence[Mapping], features: Sequence[str]
) -> list[Mapping]:
    """Return the rows whose label and features are all non-null."""
    return [
        row
        for row in rows
        if all(row[name] is not None for name in (*features, "cc_acct_ind"))
    ]


def varying(rows: Sequence[Mapping], features: Sequence[str]) -> list[str]:
    return [name for name in features if len({row[name] for row in rows}) > 1]


def build_design_matrix(rows: Sequence[Mapping], features: Sequence[str]) -> np.ndarray:
    return np.array(
        [[1, *(row[name] for name in features)] for row in rows], dtype=float
    )


def labels(rows: Sequence[Mapping]) -> np.ndarray:
    return np.array([row["cc_acct_ind"] for row in rows], dtype=float)


def fit_logistic_regression(
    rows: Sequence[Mapping], features: Sequence[str], ridge: float = 0
) -> LogisticFit:
    """Fit a logistic regression on unscaled features using Newton's method."""
    features = varying(rows, features)
    x = build_design_matrix(rows, features)
    y = labels(rows)
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * p * (1 - p)) @ x + ridge * np.eye(len(beta))
        beta = beta + np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta)
    std_errors = np.sqrt(np.diag(np.linalg.inv(hessian)))
    return LogisticFit(
        ["intercept", *features], beta, std_errors, np.log(np.where(y, p, 1 - p)).sum()
    )


def variance_decomposition(
    rows: Sequence[Mapping], features: Sequence[str]
) -> list[tuple]:
    """Compute (component, term, eigenvalue, condition index, proportion) rows using SVD."""
    features = varying(rows, features)
    x = build_design_matrix(rows, features)
    _, singular_values, vt = np.linalg.svd(
        x / np.linalg.norm(x, axis=0), full_matrices=False
    )
    proportions = (vt / singular_values[:, None]) ** 2
    proportions /= proportions.sum(axis=0)
    return [
        (
            k + 1,
            term,
            float(value**2),
            float(singular_values[0] / value),
            float(proportions[k, j]),
        )
        for k, value in enumerate(singular_values)
        for j, term in enumerate(["intercept", *features])
    ]


def area_under_curve(pairs: Sequence[tuple[int | None, float]]) -> float:
    """Compute ROC AUC from (label, probability) pairs, comparing each positive to each negative."""
    positives, negatives = (
        np.array([p for label, p in pairs if label == target]) for target in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2)


class PmmlScorer:
    """Scores one row at a time by traversing the PMML document."""

    def __init__(self, content: bytes):
        root = ElementTree.fromstring(re.sub(rb' xmlns="[^"]*"', b"", content))
        self.fields = {
            field.get("name"): (
                field.find(".//FieldRef").get("field"),
                *(float(constant.text) for constant in field.iter("Constant")),
            )
            for field in root.iter("DerivedField")
        }
        self.roots = [tree.find("Node") for tree in root.iter("TreeModel")]
        self.link = root.find(".//RegressionTable[@targetCategory='1']")

    def field(self, predicate: ElementTree.Element) -> tuple[str, float, float]:
        return self.fields.get(
            predicate.get("field"), (predicate.get("field"), 1.0, 0.0)
        )

    def probability(self, row: Mapping) -> float | None:
        total = 0.0
        for node in self.roots:
            while node is not None and node.get("score") is None:
                node = self._child(node, row)
            if node is None:
                return None
            total += float(node.get("score"))
        slope = float(self.link.find("NumericPredictor").get("coefficient"))
        return 1 / (1 + math.exp(-(float(self.link.get("intercept")) + slope * total)))

    def answer(self, row: Mapping) -> tuple[float | None, int | None]:
        probability = self.probability(row)
        return probability, None if probability is None else int(probability >= 0.5)

    def _child(
        self, node: ElementTree.Element, row: Mapping
    ) -> ElementTree.Element | None:
        for child in node.findall("Node"):
            predicate = child.find("SimplePredicate")
            column, scale, shift = self.field(predicate)
            if row[column] is None:
                if child.get("id") == node.get("defaultChild"):
                    return child
                continue
            compare = _COMPARISON_OPERATORS[predicate.get("operator")]
            if compare(row[column] * scale + shift, float(predicate.get("value"))):
                return child
        return None
