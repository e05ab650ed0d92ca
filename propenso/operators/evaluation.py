"""Binary classification metrics. Rows with a label other than 0 or 1 are ignored."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc

from propenso.functions.metrics import (
    CONFUSION_CELLS,
    CLASSIFICATION_METRICS,
    confusion_counts,
    share,
)
from propenso.functions.sql import array, literal, alias_expressions, quoted, struct
from propenso.operators.ordering import number_rows, running_totals
from propenso.operators.slots import unpivot_to_slots, fill_missing_slots
from propenso.runtime import aggregate, create_local_dataframe


def confusion(
    df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count tp, fp, fn and tn per group. Always returns exactly one row if `by` is empty."""
    return aggregate(
        df, by, **confusion_counts(quoted(label_col), quoted(prediction_col))
    )


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, recall, precision and F1 to confusion counts."""
    return counts_df.selectExpr("*", *alias_expressions(CLASSIFICATION_METRICS))


def to_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of `actual`, `predicted` and `row_count`."""
    cells_expr = array(
        struct({"actual": str(actual), "predicted": str(predicted), "row_count": cell})
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts_df.selectExpr(*map(quoted, by), f"inline({cells_expr})")


def confusion_by_model(
    df: DataFrame, label_col: str, prediction_exprs: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and the `unscored` row count for multiple models in one scan.

    `prediction_exprs` holds one predicted-class expression per model, indexed by `slot`.
    """
    agg_exprs = {
        "unscored": "count_if(value IS NULL)",
        **confusion_counts("actual", "value"),
    }
    return _aggregate_by_model(df, label_col, prediction_exprs, agg_exprs)


def compare_with_champion(
    df: DataFrame, label_col: str, champion_expr: str, challenger_exprs: Sequence[str]
) -> DataFrame:
    """Count the rows scored by both a challenger and the champion, split by which is correct.

    `champion_expr` and `challenger_exprs` are predicted-class expressions. A challenger's `slot`
    is its index in `challenger_exprs`.
    """
    agg_exprs = {
        "n": "count(value + champion)",
        "both_right": "count_if(value = actual AND champion = actual)",
        "only_challenger": "count_if(value = actual AND champion != actual)",
        "only_champion": "count_if(value != actual AND champion = actual)",
        "both_wrong": "count_if(value != actual AND champion != actual)",
    }
    counts_df = _aggregate_by_model(
        df, label_col, challenger_exprs, agg_exprs, f"{champion_expr} AS champion"
    )
    return counts_df.selectExpr(
        "*", "try_divide(only_challenger - only_champion, n) AS accuracy_gain"
    )


def threshold_table(
    df: DataFrame, label_col: str, probability_col: str, num_steps: int = 20
) -> DataFrame:
    """Compute confusion counts, sensitivity and specificity at evenly spaced thresholds from 0."""
    label = quoted(label_col)
    probability = quoted(probability_col)
    thresholds = [step / num_steps for step in range(num_steps)]

    def count_at_thresholds(label_value: int) -> str:
        cutoffs = map(literal, thresholds)
        return array(
            f"count_if({label} = {label_value} AND {probability} >= {cutoff})"
            for cutoff in cutoffs
        )

    counts_df = aggregate(
        df, [], positives=count_at_thresholds(1), negatives=count_at_thresholds(0)
    )
    thresholds_df = counts_df.selectExpr(
        "*", f"posexplode({literal(thresholds)}) AS (step, threshold)"
    )
    confusion_exprs = {
        "tp": "positives[step]",
        "fp": "negatives[step]",
        "fn": "positives[0] - positives[step]",
        "tn": "negatives[0] - negatives[step]",
    }
    rate_exprs = {
        "sensitivity": share("tp", "tp + fn"),
        "specificity": share("tn", "tn + fp"),
    }
    return thresholds_df.selectExpr(
        "step", "threshold", *alias_expressions(confusion_exprs)
    ).selectExpr("*", *alias_expressions(rate_exprs))


def threshold_curve(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ROC and precision-recall curves per group, one point per distinct probability."""
    rate_exprs = {
        "recall": share("tp", "total_positives"),
        "false_positive_rate": share("fp", "total_negatives"),
        "precision": share("tp", "tp + fp"),
    }
    return _cumulative_counts_by_threshold(
        df, label_col, probability_col, by
    ).selectExpr(
        *map(quoted, by),
        "running_steps AS step",
        "threshold",
        "tp",
        "fp",
        *alias_expressions(rate_exprs),
    )


def compute_auc_ks(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC (`auc`) and Kolmogorov-Smirnov statistic (`ks`) per group."""
    pair_count_expr = "double(max(total_positives)) * max(total_negatives)"
    return aggregate(
        _cumulative_counts_by_threshold(df, label_col, probability_col, by),
        by,
        positives="sum(positives)",
        negatives="sum(negatives)",
        auc=f"try_divide(sum(negatives * (tp - positives / 2)), {pair_count_expr})",
        ks="max(abs(try_divide(tp, total_positives) - try_divide(fp, total_negatives)))",
    )


def best_threshold(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the `threshold` that maximizes F1 per group, with its confusion counts and metrics.

    Every distinct probability is evaluated. Ties are broken by the highest threshold.
    """
    confusion_exprs = {
        "tp": "tp",
        "fp": "fp",
        "fn": "total_positives - tp",
        "tn": "total_negatives - fp",
    }
    group_keys = list(map(quoted, by))
    thresholds_df = _cumulative_counts_by_threshold(
        df, label_col, probability_col, by
    ).selectExpr(*group_keys, "threshold", *alias_expressions(confusion_exprs))
    result_struct = struct({name: name for name in ("threshold", *confusion_exprs)})
    best_df = aggregate(
        thresholds_df,
        by,
        best=f"max_by({result_struct}, array({CLASSIFICATION_METRICS['f1_score']}, threshold))",
    )
    return with_classification_metrics(best_df.selectExpr(*group_keys, "best.*"))


def calibration(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    by: Sequence[str],
    num_bands: int = 10,
) -> DataFrame:
    """Compute predicted and actual rates and the Brier score per equal-width probability band."""
    label = quoted(label_col)
    probability = quoted(probability_col)
    band_expr = (
        f"int(least(floor({probability} * {num_bands}) + 1, {num_bands})) AS band"
    )
    return aggregate(
        df.filter(f"{label} IN (0, 1) AND {probability} IS NOT NULL").selectExpr(
            "*", band_expr
        ),
        [*by, "band"],
        row_count="count(*)",
        mean_probability=f"avg({probability})",
        actual_rate=f"avg({label})",
        brier_score=f"avg(({probability} - {label}) * ({probability} - {label}))",
    )


def lift_table(
    df: DataFrame, label_col: str, probability_col: str, key_col: str
) -> DataFrame:
    """Compute rates, lift and cumulative capture per score decile, breaking ties by `key_col`."""
    labelled_df = df.filter(f"{quoted(label_col)} IN (0, 1)").select(
        key_col, label_col, probability_col
    )
    ranked = number_rows(labelled_df, [desc(probability_col), asc(key_col)], "place")
    decile_expr = f"int(10 * (place - 1) DIV {max(ranked.total, 1)}) + 1 AS decile"
    deciles = sorted(
        aggregate(
            ranked.rows.selectExpr("*", decile_expr),
            ["decile"],
            customers="count(*)",
            positives=f"count_if({quoted(label_col)} = 1)",
            mean_probability=f"avg({quoted(probability_col)})",
        ).collect()
    )
    total_positives = sum(row.positives for row in deciles)
    lift_rows = []
    for row, cumulative_positives in zip(
        deciles, accumulate(row.positives for row in deciles)
    ):
        rate = row.positives / row.customers
        lift = rate / (total_positives / ranked.total) if total_positives else None
        lift_rows.append(
            (
                *row,
                rate,
                lift,
                cumulative_positives / total_positives if total_positives else None,
            )
        )
    schema = """decile int, customers bigint, positives bigint, mean_probability double,
        actual_rate double, lift double, cumulative_capture double"""
    return create_local_dataframe(df.sparkSession, lift_rows, schema)


def _aggregate_by_model(
    df: DataFrame,
    label_col: str,
    prediction_exprs: Sequence[str],
    agg_exprs: Mapping[str, str],
    *extra_exprs: str,
) -> DataFrame:
    labelled_df = df.filter(f"{quoted(label_col)} IN (0, 1)")
    unpivoted_df = unpivot_to_slots(
        labelled_df,
        prediction_exprs or ["int(NULL)"],
        [f"{quoted(label_col)} AS actual", *extra_exprs],
    )
    return fill_missing_slots(
        aggregate(unpivoted_df, ["slot"], **agg_exprs),
        len(prediction_exprs),
        list(agg_exprs),
    )


def _cumulative_counts_by_threshold(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute running tp and fp, grouping ties first so only distinct probabilities are sorted."""
    counts_df = aggregate(
        df.withColumn("threshold", col(probability_col)).filter(
            "threshold IS NOT NULL"
        ),
        [*by, "threshold"],
        positives=f"count_if({quoted(label_col)} = 1)",
        negatives=f"count_if({quoted(label_col)} = 0)",
    )
    thresholds_df = counts_df.filter("positives + negatives > 0").selectExpr(
        "*", "1L AS steps"
    )
    totals_df = running_totals(
        thresholds_df, by, [desc("threshold")], ["positives", "negatives", "steps"]
    )
    return totals_df.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )
