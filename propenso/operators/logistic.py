"""Batched logistic regression using Newton's method, with data scans shared across models.

Spark ML fits one model at a time and cannot penalise the intercept. Here, models for different
folds, states and nested feature subsets share each scan. A typical fit needs about five scans.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from propenso.functions.metrics import PROBABILITY_EPSILON
from propenso.operators.design import Design, Moments, Part
from propenso.operators.linear import LinearModel
from propenso.runtime import create_local_dataframe

log = logging.getLogger(__name__)

MAX_PASSES = 100
# Stop when the next step would change every row's log odds by less than _STEP_TOLERANCE, or
# would improve the log-likelihood by less than _GAIN_TOLERANCE.
_STEP_TOLERANCE = 1e-7
_GAIN_TOLERANCE = 1e-14
# A step this large with no likelihood gain indicates that the weights are diverging.
_DIVERGENCE_STEP_THRESHOLD = 1e-2
# Eigenvalues below this fraction of the largest eigenvalue are treated as zero.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Problem:
    """Specification of one model: the design parts to train on, the terms and their scaling.

    Each term is scaled as (x - origin) / unit. The L2 penalty is `ridge` / 2 times the sum of the
    squared coefficients on that scale, including the intercept.
    """

    parts: Sequence[Part]
    terms: Sequence[int]
    origin: np.ndarray
    unit: np.ndarray
    ridge: float = 0.0
    start: np.ndarray | None = None

    @classmethod
    def plain(cls, design: Design, parts: Sequence[Part] | None = None) -> Problem:
        """Build an unpenalised problem from the non-constant features in `parts` (default: all)."""
        parts = list(design.parts) if parts is None else parts
        moments = design.moments(parts)
        features = moments.varying[1:]
        low = moments.low[features]
        high = moments.high[features]
        # Shift only columns far from zero, which would be nearly collinear with the intercept.
        return cls(
            parts,
            moments.varying,
            np.r_[0, np.clip(0, low, high)],
            np.r_[1, high - low],
        )

    @property
    def to_raw(self) -> np.ndarray:
        """The matrix that maps fitted weights to coefficients on the original scale."""
        matrix = np.diag(1 / self.unit)
        matrix[0] -= self.origin / self.unit
        return matrix

    def scaled(self, block: np.ndarray) -> np.ndarray:
        """Select this problem's terms from a block and scale them."""
        terms = block[self.terms]
        terms -= self.origin[:, None]
        terms /= self.unit[:, None]
        return terms


@dataclass(frozen=True)
class Fit:
    """A fitted model. `weights` and `covariance` are on the problem's scale.

    `converged` is false if there is no unique finite maximum, as with separable classes or
    collinear features. In that case the weights still fit the data but are not unique.
    """

    problem: Problem
    names: Sequence[str]
    weights: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    rows: int
    positives: int
    converged: bool

    @property
    def coefficients(self) -> np.ndarray:
        return self.problem.to_raw @ self.weights

    @property
    def std_errors(self) -> np.ndarray:
        to_raw = self.problem.to_raw
        return np.sqrt(np.abs(np.diag(to_raw @ self.covariance @ to_raw.T)))

    @property
    def z(self) -> np.ndarray:
        errors = self.std_errors
        return np.divide(
            self.coefficients, errors, out=np.zeros_like(errors), where=errors > 0
        )

    def model(self) -> LinearModel:
        """Return a `LinearModel` for scoring."""
        return LinearModel.from_terms(zip(self.names, self.coefficients.tolist()))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term with its coefficient, Wald test and odds ratio."""
        with np.errstate(over="ignore"):
            odds_ratios = np.exp(self.coefficients)
        p_values = [math.erfc(abs(z) / math.sqrt(2)) for z in self.z]
        rows = zip(
            self.names,
            self.coefficients,
            self.std_errors,
            self.z,
            p_values,
            odds_ratios,
        )
        schema = """term string, coefficient double, std_error double, z double, p_value double,
            odds_ratio double"""
        return create_local_dataframe(spark, rows, schema).coalesce(1)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row of goodness-of-fit metrics relative to the intercept-only model."""
        class_counts = (self.positives, self.rows - self.positives)
        null_ll = math.fsum(
            count * math.log(count / self.rows) for count in class_counts if count
        )
        row = (
            self.rows,
            len(self.names) - 1,
            null_ll,
            self.log_likelihood,
            max(0.0, 2 * (self.log_likelihood - null_ll)),
            1 - self.log_likelihood / null_ll if null_ll else None,
            2 * len(self.names) - 2 * self.log_likelihood,
            self.converged,
        )
        schema = """n bigint, degrees_of_freedom int, null_log_likelihood double,
            log_likelihood double, chi_square double, mcfadden_r2 double, aic double,
            converged boolean"""
        return create_local_dataframe(spark, [row], schema)


def fit_one(design: Design, max_passes: int = MAX_PASSES) -> Fit:
    """Fit one maximum-likelihood model on all rows of a design."""
    return fit_all(design, [Problem.plain(design)], max_passes)[0]


def fit_all(
    design: Design, problems: Sequence[Problem], max_passes: int = MAX_PASSES
) -> list[Fit]:
    """Fit several models together, updating every unfinished model in each pass.

    A model that has not finished after `max_passes` logs a warning and is marked as not converged.
    """
    moments = [design.moments(problem.parts) for problem in problems]
    solvers = [_NewtonSolver(*pair) for pair in zip(problems, moments)]
    for _ in range(max_passes):
        pending = [solver for solver in solvers if not solver.done]
        if not pending:
            break
        points = [(solver.problem, solver.point) for solver in pending]
        for solver, evaluation in zip(
            pending, _evaluate_log_likelihood(design, points)
        ):
            solver.advance(*evaluation)

    fits = []
    for solver, stats in zip(solvers, moments):
        if not solver.done:
            log.warning(
                "the fit to %d rows was cut off after %d passes", stats.rows, max_passes
            )
        elif not solver.converged:
            log.warning(
                "the likelihood of %d rows has no unique finite maximum", stats.rows
            )
        fits.append(
            Fit(
                problem=solver.problem,
                names=[design.terms[term] for term in solver.problem.terms],
                weights=solver.best,
                covariance=solver.covariance,
                log_likelihood=solver.log_likelihood,
                rows=stats.rows,
                positives=stats.positives,
                converged=solver.converged,
            )
        )
    return fits


def compute_holdout_metrics(
    design: Design, fits: dict[Part, Fit]
) -> dict[Part, tuple[float, float]]:
    """Compute each part's log loss and accuracy using its model in `fits`, in one pass."""
    offsets = {part: 2 * i for i, part in enumerate(fits)}
    max_loss = -math.log(PROBABILITY_EPSILON)

    def accumulate_block(part: Part, block: np.ndarray, totals: np.ndarray) -> None:
        offset, fit = offsets[part], fits[part]
        log_odds = fit.weights @ fit.problem.scaled(block)
        label = block[-1]
        totals[offset] += np.minimum(
            np.logaddexp(0, (1 - 2 * label) * log_odds), max_loss
        ).sum()
        totals[offset + 1] += np.count_nonzero((log_odds >= 0) == label)

    totals = design.add_up(accumulate_block, 2 * len(fits)).reshape(-1, 2)
    return {
        part: tuple((sums / design.parts[part].rows).tolist())
        for part, sums in zip(fits, totals)
    }


class _NewtonSolver:
    """Newton's method with step halving. `point` holds the next weights to evaluate."""

    def __init__(self, problem: Problem, moments: Moments):
        num_terms = len(problem.terms)
        self.problem = problem
        self.done = moments.rows == 0
        self.converged = False
        self.best = np.zeros(num_terms)
        self.covariance = np.zeros((num_terms, num_terms))
        self.log_likelihood = self._objective = -moments.rows * math.log(2)
        self.point = (
            _initial_weights(problem, moments)
            if problem.start is None
            else problem.start
        )
        self._guessing = True

    def advance(
        self, log_likelihood: float, gradient: np.ndarray, fisher_info: np.ndarray
    ) -> None:
        point, ridge = self.point, self.problem.ridge
        is_initial_guess, self._guessing = self._guessing, False
        objective = log_likelihood - ridge * (point @ point) / 2
        if not objective >= self._objective - 1e-10 * abs(self._objective):
            self.point = self.best if is_initial_guess else (self.best + point) / 2
            return

        gradient = gradient - ridge * point
        self.covariance, is_full_rank = _pseudo_inverse(
            fisher_info + ridge * np.eye(len(point))
        )
        step = self.covariance @ gradient
        self.best, self.point = point, point + step
        self.log_likelihood, self._objective = float(log_likelihood), objective
        step_norm = np.abs(step).sum()
        self.done = step_norm < _STEP_TOLERANCE or gradient @ step < _GAIN_TOLERANCE
        self.converged = bool(
            self.done and is_full_rank and step_norm < _DIVERGENCE_STEP_THRESHOLD
        )
        if self.converged:
            self.best = self.point


def _initial_weights(problem: Problem, moments: Moments) -> np.ndarray:
    """Compute linear discriminant starting weights from the moments, without an extra pass."""
    terms, to_raw = problem.terms, problem.to_raw
    xtx = to_raw.T @ moments.products[np.ix_(terms, terms)] @ to_raw
    xty = to_raw.T @ (moments.products[terms, -1] - moments.products[terms, 0] / 2)
    linear_weights = (
        _pseudo_inverse(xtx + 4 * problem.ridge * np.eye(len(terms)))[0] @ xty
    )
    residual_variance = 1 / 4 - linear_weights @ xty / max(moments.rows, 1)
    return linear_weights / max(residual_variance, 1 / 8)


def _pseudo_inverse(matrix: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the pseudo-inverse of a symmetric matrix and whether the matrix has full rank."""
    norms = np.sqrt(np.maximum(np.diag(matrix), 1e-200))
    scale = np.outer(norms, norms)
    eigvals, eigvecs = np.linalg.eigh(matrix / scale)
    mask = eigvals > _SINGULARITY_TOLERANCE * max(eigvals[-1], 1)
    return (eigvecs[:, mask] / eigvals[mask]) @ eigvecs[:, mask].T / scale, bool(
        mask.all()
    )


def _evaluate_log_likelihood(
    design: Design, points: Sequence[tuple[Problem, np.ndarray]]
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Compute the log-likelihood, gradient and information matrix at each point in one pass."""
    sizes = [len(weights) for _, weights in points]
    spans = list(
        pairwise(accumulate((1 + size + size * size for size in sizes), initial=0))
    )
    points_by_part = defaultdict(list)
    for (problem, weights), span in zip(points, spans):
        for part in problem.parts:
            points_by_part[part].append((problem, weights, slice(*span)))

    def accumulate_block(part: Part, block: np.ndarray, totals: np.ndarray) -> None:
        sign = 2 * block[-1] - 1
        for problem, weights, span in points_by_part.get(part, ()):
            terms = problem.scaled(block)
            # Use the true class's log odds for numerical stability at probabilities near 0 or 1.
            margin = sign * (weights @ terms)
            exp_term = np.exp(-np.abs(margin))
            log_likelihood = np.minimum(margin, 0).sum() - np.log1p(exp_term).sum()
            gradient = terms @ (
                sign * np.where(margin < 0, 1, exp_term) / (1 + exp_term)
            )
            terms *= np.sqrt(exp_term) / (1 + exp_term)
            totals[span] += np.r_[log_likelihood, gradient, (terms @ terms.T).ravel()]

    totals = design.add_up(accumulate_block, spans[-1][1])
    evaluations = []
    for size, span in zip(sizes, spans):
        flat = totals[slice(*span)]
        evaluations.append(
            (flat[0], flat[1 : size + 1], flat[size + 1 :].reshape(size, size))
        )
    return evaluations
