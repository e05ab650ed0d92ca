"""Scoring with logistic regression models stored as tables of `term` and `coefficient`."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from propenso.functions.metrics import DEFAULT_THRESHOLD, predicted_class, sigmoid
from propenso.functions.sql import (
    all_not_null,
    array,
    is_in,
    literal,
    alias_expressions,
    quoted,
)

INTERCEPT = "intercept"
MAX_TERMS = 4096


@dataclass(frozen=True)
class LinearModel:
    """Logistic model whose coefficients are inlined as literals, so scoring needs no shuffle."""

    intercept: float
    coefficients: Mapping[str, float]
    version: str | None = None

    @classmethod
    def from_terms(cls, terms: Iterable[tuple[str, float]], version: str | None = None):
        """Build a model from (term, coefficient) pairs in any order."""
        coefficients = dict(sorted(terms))
        return cls(coefficients.pop(INTERCEPT, 0.0), coefficients, version)

    @property
    def scorable(self) -> str:
        """SQL predicate that is true when all model inputs are non-null."""
        return all_not_null(self.coefficients)

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, which is null if any input is null."""
        term_exprs = (
            f"{literal(c)} * {quoted(name)}" for name, c in self.coefficients.items()
        )
        return sigmoid(" + ".join([literal(self.intercept), *term_exprs]))

    def score(
        self,
        df: DataFrame,
        keep: Sequence[str],
        prediction: str = "prediction",
        threshold: float = DEFAULT_THRESHOLD,
        keep_unscored: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns with each row's `probability` and predicted class.

        Rows with null inputs are dropped unless `keep_unscored` is set, in which case both outputs
        are null.
        """
        if not keep_unscored:
            df = df.filter(self.scorable)
        scored_df = df.selectExpr(
            *map(quoted, keep), f"{self.probability} AS probability"
        )
        prediction_expr = predicted_class("probability", threshold)
        return scored_df.selectExpr("*", f"{prediction_expr} AS {quoted(prediction)}")

    def explain_unscored(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the rows that `score` drops, with the count and names of their null inputs."""
        null_name_exprs = (
            f"if({quoted(name)} IS NULL, {literal(name)}, NULL)"
            for name in self.coefficients
        )
        missing_expr = (
            f"array_compact({array(['string(NULL)', *null_name_exprs])}) AS missing"
        )
        unscored_df = df.filter(f"NOT ({self.scorable})").selectExpr("*", missing_expr)
        summary_exprs = {
            "null_count": "size(missing)",
            "null_inputs": "array_join(missing, ',')",
        }
        return unscored_df.selectExpr(
            *map(quoted, keep), *alias_expressions(summary_exprs)
        )


def classify_with_all(
    df: DataFrame, models: Mapping[str, LinearModel], keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns and a nullable prediction column for each name in `models`.

    Nulls propagate through the sums as NaN. Null-checking every term of every model would make
    the generated code too large for the JVM to compile.
    """
    inputs = sorted({name for model in models.values() for name in model.coefficients})
    fill_exprs = {
        name: f"coalesce(double({quoted(name)}), double('NaN'))" for name in inputs
    }
    prediction_exprs = {
        name: predicted_class(f"nanvl({model.probability}, NULL)")
        for name, model in models.items()
    }
    keep_cols = list(map(quoted, keep))
    return df.selectExpr(*keep_cols, *alias_expressions(fill_exprs)).selectExpr(
        *keep_cols, *alias_expressions(prediction_exprs)
    )


def short_name(version: str) -> str:
    """Return the part of a version string before the first hyphen."""
    return version.partition("-")[0]


def load_model(models_df: DataFrame, max_terms: int = MAX_TERMS) -> LinearModel:
    """Load a model from a table, using the latest `trained_at` if there are multiple versions.

    Ties are broken by the highest version. Raises `ValueError` if the model exceeds `max_terms`.
    """
    is_versioned = "model_version" in models_df.columns
    if is_versioned:
        models_df = models_df.orderBy("trained_at", "model_version", ascending=False)
    rows = models_df.limit(max_terms + 1).collect()
    if not rows:
        raise LookupError("the model table is empty")
    version = rows[0].model_version if is_versioned else None
    terms = [row for row in rows if not is_versioned or row.model_version == version]
    if len(terms) > max_terms:
        raise ValueError(f"the model has more than {max_terms} terms")
    return _model_from_rows(terms, version)


def find_model(models_df: DataFrame, version: str) -> LinearModel:
    """Look up a model by its version's short name, requiring an exact match if ambiguous."""
    candidates_df = models_df.filter(
        f"substring_index(model_version, '-', 1) = {literal(short_name(version))}"
    )
    intercept_rows = (
        candidates_df.filter(f"term = '{INTERCEPT}'")
        .select("model_version")
        .limit(2)
        .collect()
    )
    resolved_version = (
        intercept_rows[0].model_version if len(intercept_rows) == 1 else version
    )
    matches = load_versions(candidates_df, [resolved_version])
    if not matches:
        reason = "is ambiguous" if intercept_rows else "is not stored"
        raise LookupError(f"model version {version} {reason}")
    return matches[0]


def load_versions(models_df: DataFrame, versions: Sequence[str]) -> list[LinearModel]:
    """Load the requested model versions, skipping any that are not in the table."""
    terms_by_version = defaultdict(list)
    for row in models_df.filter(is_in("model_version", versions)).collect():
        terms_by_version[row.model_version].append(row)
    return [
        _model_from_rows(rows, version)
        for version, rows in sorted(terms_by_version.items())
    ]


def _model_from_rows(rows: Iterable[Row], version: str | None) -> LinearModel:
    return LinearModel.from_terms(
        ((row.term, row.coefficient) for row in rows), version
    )
