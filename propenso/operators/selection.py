"""Cross-validation, backward elimination and per-group fitting for logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from propenso.functions.sql import quoted
from propenso.operators.design import (
    MAX_PARTS,
    Design,
    Moments,
    TooManyParts,
    compute_design_moments,
)
from propenso.operators.logistic import (
    Fit,
    Problem,
    fit_all,
    fit_one,
    compute_holdout_metrics,
)
from propenso.runtime import create_local_dataframe
from propenso.sources.scratch import process_in_chunks


def cross_validate(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    fold_expr: str,
    max_folds: int = MAX_PARTS,
) -> DataFrame:
    """Run k-fold cross-validation, assigning folds with the integer SQL expression `fold_expr`.

    The models for all folds, up to `max_folds`, share the same passes over the data.
    """
    with Design(rows, inputs, label, fold_expr, max_folds) as design:
        folds = list(design.parts)
        problems = [
            Problem.plain(design, [f for f in folds if f != holdout])
            for holdout in folds
        ]
        fits = dict(zip(folds, fit_all(design, problems)))
        metrics = compute_holdout_metrics(design, fits)
    records = [(int(f), fits[f].rows, design.parts[f].rows, *metrics[f]) for f in folds]
    schema = "fold int, train_rows bigint, held_rows bigint, log_loss double, accuracy double"
    return create_local_dataframe(rows.sparkSession, records, schema)


def select_backward(
    rows: DataFrame, inputs: Sequence[str], label: str, critical_z: float = 1.96
) -> DataFrame:
    """Drop the least significant feature and refit until every |z| is at least `critical_z`.

    Returns each term's `dropped_round` (0 if it is constant), or its final coefficient and z-score.

    Refitting after every elimination would take several passes each time. Instead, upcoming
    eliminations are predicted from the current covariance (Lawless and Singhal, 1978), and the
    predicted models are fitted together. Every decision still uses an exact fit; if that disagrees
    with the prediction, the remaining path is predicted again.
    """
    with Design(rows, inputs, label) as design:
        fit = fit_one(design)
        dropped_rounds = {name: 0 for name in inputs if name not in fit.names}
        fit_cache: Mapping[tuple[str, ...], Fit] = {}
        while (drop_index := _find_least_significant(fit, critical_z)) is not None:
            dropped_rounds[fit.names[drop_index]] = (
                max(dropped_rounds.values(), default=0) + 1
            )
            approx_fit = _approximate_fit_without(fit, drop_index)
            if tuple(approx_fit.names) not in fit_cache:
                fits = fit_all(design, _predicted_path(approx_fit, critical_z))
                fit_cache = {tuple(exact_fit.names): exact_fit for exact_fit in fits}
            fit = fit_cache[tuple(approx_fit.names)]
    records = [
        (name, None, coef, z)
        for name, coef, z in zip(fit.names, fit.coefficients, fit.z)
    ]
    records += [
        (name, round_number, None, None)
        for name, round_number in dropped_rounds.items()
    ]
    schema = "term string, dropped_round int, coefficient double, z double"
    return create_local_dataframe(rows.sparkSession, records, schema)


def fit_by_group(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    group: str,
    ridge: float = 1.0,
    groups_per_pass: int = MAX_PARTS,
) -> DataFrame:
    """Fit an L2-regularised model for each value of the string column `group`.

    Features are scaled to [0, 1] over all rows. Regularisation gives even a tiny or single-class
    group a unique solution. Rows are not shuffled by group, so a large group stays distributed
    across tasks. If there are more than `groups_per_pass` groups, they are processed in batches,
    which costs a rescan per batch but gives the same fits.
    """

    def fit_groups(
        batch_df: DataFrame, global_moments: Moments | None = None
    ) -> DataFrame:
        with Design(batch_df, inputs, label, quoted(group), groups_per_pass) as design:
            global_moments = global_moments or design.moments()
            problems = []
            for part, moments in design.parts.items():
                low, high = (
                    global_moments.low[moments.varying[1:]],
                    global_moments.high[moments.varying[1:]],
                )
                offset, scale = np.r_[0, low], np.r_[1, high - low]
                problems.append(Problem([part], moments.varying, offset, scale, ridge))
            fits = fit_all(design, problems)
        records = [
            (part, name, weight, fit.rows)
            for part, fit in zip(design.parts, fits)
            for name, weight in zip(fit.names, fit.weights)
        ]
        schema = f"{quoted(group)} string, term string, coefficient double, n bigint"
        return create_local_dataframe(rows.sparkSession, records, schema)

    try:
        return fit_groups(rows)
    except TooManyParts:
        dataset_moments = compute_design_moments(rows, inputs, label)
        num_batches = 2 * rows.select(group).distinct().count() // groups_per_pass + 1
        batch_expr = f"pmod(xxhash64({quoted(group)}), {num_batches})"
        return process_in_chunks(
            range(num_batches),
            lambda i: fit_groups(rows.filter(f"{batch_expr} = {i}"), dataset_moments),
        )


def _find_least_significant(fit: Fit, critical_z: float) -> int | None:
    """Return the index of the next feature to drop, or None if all are significant."""
    candidates = list(zip(np.abs(fit.z), fit.names, range(len(fit.names))))[1:]
    z, _, index = min(candidates, default=(critical_z, None, None))
    return index if z < critical_z else None


def _approximate_fit_without(fit: Fit, index: int) -> Fit:
    """Approximate the fit without the term at `index`, assuming a quadratic log-likelihood."""
    remaining = [i for i in range(len(fit.names)) if i != index]
    slopes = fit.covariance[remaining, index] / (fit.covariance[index, index] or 1)
    weights = fit.weights[remaining] - slopes * fit.weights[index]
    problem = replace(
        fit.problem,
        terms=[fit.problem.terms[i] for i in remaining],
        origin=fit.problem.origin[remaining],
        unit=fit.problem.unit[remaining],
        start=weights if fit.converged else None,
    )
    covariance = fit.covariance[np.ix_(remaining, remaining)] - np.outer(
        slopes, fit.covariance[index, remaining]
    )
    names = [fit.names[i] for i in remaining]
    return replace(
        fit, problem=problem, names=names, weights=weights, covariance=covariance
    )


def _predicted_path(guess: Fit, critical_z: float) -> list[Problem]:
    path = [guess.problem]
    while (drop_index := _find_least_significant(guess, critical_z)) is not None:
        guess = _approximate_fit_without(guess, drop_index)
        path.append(guess.problem)
    return path
