"""Feature diagnostics and selection for the logistic model, using training data only."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import MODEL_INPUTS, CUSTOMER_KEY, LEAK_FREE_INPUTS, TARGET
from propenso.functions.sql import literal, alias_expressions, quoted
from propenso.operators import selection
from propenso.operators.collinearity import Collinearity, Thresholds, component_table
from propenso.operators.histograms import Buckets
from propenso.operators.influence import weight_of_evidence
from propenso.operators.quantiles import order_statistics
from propenso.operators.statistics import screen_for_leakage
from propenso.runtime import cached


def screen_leakage(
    training_rows: DataFrame, columns: Sequence[str] = banking.NUMERIC_FEATURES
) -> DataFrame:
    """Check numeric features for target leakage."""
    return screen_for_leakage(training_rows, columns, TARGET)


def weigh_evidence(
    training_rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, bins: int = 5
) -> DataFrame:
    """Compute the weight of evidence per bucket and the information value per input.

    Bucket 0 holds zeros. Nonzero values go into up to `bins` equal-frequency buckets, numbered from
    1 and bounded by `upper_edge`. This gives flags one bucket per value and spreads out long tails.
    """
    labelled_df = training_rows.filter(banking.VALID_LABEL_FILTER).select(
        TARGET, *inputs
    )

    def quantile_ranks(count: int) -> list[int]:
        return [-(-count * i // bins) for i in range(1, bins + 1)]

    nonzero_exprs = alias_expressions(
        {name: f"nullif(double({quoted(name)}), 0)" for name in inputs}
    )
    with cached(labelled_df.selectExpr(*nonzero_exprs)) as nonzero_df:
        quantiles = order_statistics(nonzero_df, inputs, quantile_ranks)
    edges = {name: sorted(set(quantiles.get(name, []))) for name in inputs}

    def bucket_expr(name: str) -> str:
        edge_terms = "".join(
            f" + int({quoted(name)} > {literal(edge)})" for edge in edges[name][:-1]
        )
        return f"int({quoted(name)} != 0) * (1{edge_terms})"

    binned_df = labelled_df.selectExpr(
        TARGET, *alias_expressions({name: bucket_expr(name) for name in inputs})
    )
    map_entries = ", ".join(
        f"{literal(name)}, {literal([0.0, *edges[name]])}" for name in inputs
    )
    return weight_of_evidence(binned_df, Buckets({}, inputs), TARGET).selectExpr(
        "*", f"map({map_entries})[column_name][try_cast(bucket AS int)] AS upper_edge"
    )


def diagnose_collinearity(
    training_rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the condition indices and variance proportions of the inputs."""
    components = Collinearity.of(training_rows, inputs, TARGET).components()
    return component_table(training_rows.sparkSession, components)


def find_dependencies(
    training_rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    condition_index: float = Thresholds.condition_index,
    variance_proportion: float = Thresholds.variance_proportion,
) -> DataFrame:
    """Find groups of inputs that are nearly linearly dependent."""
    thresholds = Thresholds(condition_index, variance_proportion)
    dependencies = Collinearity.of(training_rows, inputs, TARGET).dependencies(
        thresholds
    )
    return component_table(training_rows.sparkSession, dependencies).drop("eigenvalue")


def prune_inputs(
    training_rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    condition_index: float = Thresholds.condition_index,
    variance_proportion: float = Thresholds.variance_proportion,
) -> DataFrame:
    """Report which inputs to drop, and in what order, to eliminate multicollinearity."""
    collinearity = Collinearity.of(training_rows, inputs, TARGET)
    thresholds = Thresholds(condition_index, variance_proportion)
    return collinearity.prune(training_rows.sparkSession, thresholds)


def select_inputs(
    training_rows: DataFrame,
    inputs: Sequence[str] = LEAK_FREE_INPUTS,
    critical_z: float = 1.96,
) -> DataFrame:
    """Run backward elimination until every remaining input is statistically significant."""
    return selection.select_backward(training_rows, inputs, TARGET, critical_z)


def cross_validate(
    training_rows: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, folds: int = 5
) -> DataFrame:
    """Estimate log loss and accuracy with k-fold cross-validation on the training set."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    return selection.cross_validate(
        training_rows, inputs, TARGET, f"pmod({CUSTOMER_KEY}, {folds})", folds
    )
