"""Feature importance: weight of evidence, model ablation and per-prediction contributions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from propenso.functions.metrics import predicted_class
from propenso.functions.sql import array, literal, alias_expressions, quoted
from propenso.operators.evaluation import compare_with_champion
from propenso.operators.histograms import Buckets
from propenso.operators.linear import LinearModel
from propenso.operators.slots import name_slots
from propenso.operators.trees import Ensemble, with_probabilities
from propenso.runtime import aggregate

# Added to both class counts in every bucket so that single-class buckets have a finite weight.
_SMOOTHING_COUNT = 0.5


def weight_of_evidence(df: DataFrame, buckets: Buckets, label_col: str) -> DataFrame:
    """Compute each bucket's weight of evidence for a 0/1 label in one scan of the labelled rows.

    A bucket's `weight` is ln(share of positives / share of negatives). A column's
    `information_value` is the sum over its buckets of `weight` times the difference in shares.
    """
    counts_df = buckets.count(
        df.filter(f"{quoted(label_col)} IN (0, 1)"), by=[label_col]
    )
    class_counts_df = aggregate(
        counts_df,
        ["column_name", "bucket"],
        positives=f"sum(if({quoted(label_col)} = 1, row_count, 0))",
        negatives=f"sum(if({quoted(label_col)} = 0, row_count, 0))",
    )

    def sum_over_column(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY column_name)"

    def build_share_expr(count_col: str) -> str:
        smoothed_expr = f"({count_col} + {literal(_SMOOTHING_COUNT)})"
        return f"{smoothed_expr} / {sum_over_column(smoothed_expr)}"

    share_exprs = {
        "of_positives": build_share_expr("positives"),
        "of_negatives": build_share_expr("negatives"),
    }
    woe_expr = "ln(of_positives / of_negatives)"
    iv_expr = sum_over_column(f"(of_positives - of_negatives) * {woe_expr}")
    return class_counts_df.selectExpr("*", *alias_expressions(share_exprs)).selectExpr(
        *class_counts_df.columns,
        *alias_expressions({"weight": woe_expr, "information_value": iv_expr}),
    )


def ablation_importance(
    df: DataFrame,
    ensemble: Ensemble,
    baseline_values: Mapping[str, float],
    label_col: str,
) -> DataFrame:
    """Measure an ensemble's accuracy loss when each input in turn is fixed at its baseline value.

    `n` counts the labelled rows scored by both the original and ablated model, and `changed` counts
    those whose prediction differs. Modifying the models rather than the data lets all inputs share
    one scan.
    """
    ablated_models = [
        ensemble.pinned(name, value) for name, value in baseline_values.items()
    ]
    labelled_df = df.filter(f"{quoted(label_col)} IN (0, 1)")
    scored_df, probabilities = with_probabilities(
        labelled_df, [ensemble, *ablated_models]
    )
    original_expr, *ablated_exprs = map(predicted_class, probabilities)
    losses_df = compare_with_champion(
        scored_df, label_col, original_expr, ablated_exprs
    ).selectExpr(
        "slot",
        "n",
        "only_champion + only_challenger AS changed",
        "try_divide(only_champion - only_challenger, n) AS accuracy_loss",
    )
    return name_slots(losses_df, input=list(baseline_values))


def top_feature_contributions(
    df: DataFrame,
    model: LinearModel,
    means: Mapping[str, float],
    keep: Sequence[str],
    top_n: int,
) -> DataFrame:
    """Return up to `top_n` inputs that most increase the log odds of each scorable row.

    An input's `contribution` is coefficient * (value - mean), which is its Shapley value in a
    linear model (Lundberg and Lee, 2017). Inputs without a mean are excluded, and ties are broken
    by input name. Contributions are sorted within each row, so no shuffle is needed.
    """
    inputs = sorted(model.coefficients.keys() & means.keys())
    contribution_exprs = [
        f"{literal(model.coefficients[name])} * ({quoted(name)} - {literal(means[name])})"
        for name in inputs
    ]
    # An array of non-nullable doubles sorts faster than an array of structs.
    contribution_array = array(
        f"coalesce({expr}, 0D)" for expr in contribution_exprs or ["NULL"]
    )
    scored_df = df.filter(model.scorable).selectExpr(
        *map(quoted, keep),
        f"{model.probability} AS probability",
        f"{contribution_array} AS _pulls",
    )
    top_values_df = scored_df.selectExpr(
        "*", f"slice(reverse(sort_array(_pulls)), 1, {top_n}) AS _top"
    )
    exploded_df = top_values_df.selectExpr(
        "*", "posexplode(_pulls) AS (slot, contribution)"
    )
    tie_offset_expr = "slot - size(array_remove(slice(_pulls, 1, slot), contribution))"
    ranked_df = exploded_df.filter(
        "contribution > 0 AND array_contains(_top, contribution)"
    ).selectExpr(
        "*", f"int(array_position(_top, contribution)) + {tie_offset_expr} AS place"
    )
    top_inputs_df = name_slots(ranked_df.filter(f"place <= {top_n}"), input=inputs)
    return top_inputs_df.selectExpr(
        *map(quoted, keep), "probability", "place", "input", "contribution"
    )
