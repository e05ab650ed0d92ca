"""Collinearity diagnostics following Belsley, Kuh and Welsch (1980).

The cross-product matrix of all terms is computed in a single pass. Every diagnostic, including on a
subset of the terms, then reduces to an eigendecomposition of that small matrix.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from propenso.operators.design import Moments, compute_design_moments
from propenso.operators.linear import INTERCEPT
from propenso.runtime import create_local_dataframe

# Eigenvalues are floored at this fraction of the largest, so exact dependencies are still detected.
_MIN_EIGENVALUE = 1e-12
# Proportions this close differ only by floating-point error, as with two identical inputs.
_TIE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Thresholds:
    """Limits that a near dependency's condition index and at least two variance proportions exceed."""

    condition_index: float = 25
    variance_proportion: float = 0.5


class Component(NamedTuple):
    """An eigenvector of the scaled cross-product matrix, numbered by descending eigenvalue."""

    number: int
    eigenvalue: float
    condition_index: float
    proportions: dict[str, float]


@dataclass(frozen=True)
class Collinearity:
    """Cross products of the intercept and non-constant inputs, plus the `constant` input names."""

    terms: Sequence[str]
    products: np.ndarray
    constant: Sequence[str] = ()

    @classmethod
    def of(cls, df: DataFrame, inputs: Sequence[str], label: str) -> "Collinearity":
        """Build diagnostics from the rows that a regression of `label` on `inputs` would use."""
        return cls.from_moments(
            [INTERCEPT, *inputs], compute_design_moments(df, inputs, label)
        )

    @classmethod
    def from_moments(cls, terms: Sequence[str], moments: Moments) -> "Collinearity":
        """Build diagnostics from precomputed design matrix moments."""
        indices = moments.varying if moments.rows else []
        varying_terms = [terms[i] for i in indices]
        constant_terms = [name for name in terms[1:] if name not in varying_terms]
        return cls(
            varying_terms, moments.products[np.ix_(indices, indices)], constant_terms
        )

    def components(self) -> list[Component]:
        """Compute the variance decomposition, with terms scaled to unit length but not centred."""
        if not self.terms:
            return []
        norms = np.sqrt(np.diag(self.products))
        eigvals, eigvecs = np.linalg.eigh(self.products / np.outer(norms, norms))
        eigvals, eigvecs = eigvals[::-1], eigvecs[:, ::-1]
        eigvals = np.maximum(eigvals, _MIN_EIGENVALUE * eigvals[0])
        variances = eigvecs**2 / eigvals
        proportions = variances / variances.sum(axis=1, keepdims=True)
        return [
            Component(
                number,
                eigval,
                np.sqrt(eigvals[0] / eigval),
                dict(zip(self.terms, props)),
            )
            for number, (eigval, props) in enumerate(zip(eigvals, proportions.T), 1)
        ]

    def dependencies(self, thresholds: Thresholds = Thresholds()) -> list[Component]:
        """Return the near dependencies, each restricted to the terms involved."""
        dependencies = []
        for component in self.components():
            proportions = component.proportions.items()
            involved = {
                term: p for term, p in proportions if p > thresholds.variance_proportion
            }
            if (
                component.condition_index > thresholds.condition_index
                and len(involved) >= 2
            ):
                dependencies.append(component._replace(proportions=involved))
        return dependencies

    def prune(
        self, spark: SparkSession, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Iteratively drop collinear inputs until no near dependency remains.

        Each round drops the input with the highest variance proportion in the worst dependency.
        Returns each input's `dropped_round` (0 if constant, null if retained) and the
        `condition_index` of the dependency that caused its removal.
        """
        remaining, dropped = self, []
        while dependencies := remaining.dependencies(thresholds):
            worst = dependencies[-1]
            proportions = {
                term: p for term, p in worst.proportions.items() if term != INTERCEPT
            }
            max_proportion = max(proportions.values())
            term = min(
                name
                for name, p in proportions.items()
                if p > max_proportion - _TIE_TOLERANCE
            )
            dropped.append((term, len(dropped) + 1, worst.condition_index))
            remaining = remaining.without(term)
        rows = [(term, 0, None) for term in self.constant] + dropped
        rows += [(term, None, None) for term in remaining.terms if term != INTERCEPT]
        return create_local_dataframe(
            spark, rows, "term string, dropped_round int, condition_index double"
        )

    def without(self, term: str) -> "Collinearity":
        """Return diagnostics for the same rows with `term` excluded."""
        indices = [i for i, name in enumerate(self.terms) if name != term]
        terms = [self.terms[i] for i in indices]
        return Collinearity(
            terms, self.products[np.ix_(indices, indices)], self.constant
        )


def component_table(spark: SparkSession, components: Sequence[Component]) -> DataFrame:
    """Return a DataFrame with one row per component and term."""
    rows = [
        (
            component.number,
            term,
            component.eigenvalue,
            component.condition_index,
            proportion,
        )
        for component in components
        for term, proportion in component.proportions.items()
    ]
    schema = """component int, term string, eigenvalue double, condition_index double,
        variance_proportion double"""
    return create_local_dataframe(spark, rows, schema).coalesce(1)
