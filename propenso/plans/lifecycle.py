"""Logistic model lifecycle: rolling out a new version and retraining monthly."""

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import MODEL_INPUTS, CUSTOMER_KEY, TARGET, TEST, TRAIN
from propenso.functions.metrics import (
    CONFUSION_CELLS,
    log_loss,
    predicted_class,
    sigmoid,
)
from propenso.functions.sql import all_not_null, literal, alias_expressions, quoted
from propenso.operators.latest import get_latest_per_key
from propenso.operators.linear import LinearModel, load_versions
from propenso.operators.logistic import Fit
from propenso.operators.splits import members
from propenso.plans import evaluation, training
from propenso.plans.evaluation import PREDICTED
from propenso.plans.profiling import MONTH_START, training_profile
from propenso.plans.refresh import UPDATE_ORDER, current_features, get_latest_updates
from propenso.plans.scoring import load_latest_linear_model, score_rows
from propenso.runtime import aggregate, cached, run_concurrently, create_local_dataframe
from propenso.sources.scratch import materialize
from propenso.sources.warehouse import Warehouse


def introduce_version(
    warehouse: Warehouse,
    features: DataFrame,
    split: DataFrame,
    updates: DataFrame,
    target: str = TARGET,
    positive_label: str = "1",
    negative_label: str = "0",
    version: str | None = None,
    inputs: Sequence[str] = MODEL_INPUTS,
    predictions: str = banking.PREDICTIONS,
) -> DataFrame:
    """Train a new version, compare it with all earlier ones, and score the latest updates with it.

    `positive_label` and `negative_label` define the classes in the `target` column; other values
    are treated as unlabelled. Each version's metrics are written to its own reports. The new
    version's evaluation and scoring profiles use the bin edges from its training profile.

    Returns one row per version with `is_latest`, `test_rows`, `accuracy` and `f1_score`. The new
    version's row also has the number of updates `scored`, their `mean_probability`, and the number
    with an input outside the training range (`out_of_range`).
    """
    label_cases = (
        f"WHEN {literal(positive_label)} THEN 1 WHEN {literal(negative_label)} THEN 0"
    )
    other_columns = (quoted(name) for name in features.columns if name != TARGET)
    features = features.selectExpr(
        *other_columns, f"CASE string({quoted(target)}) {label_cases} END AS {TARGET}"
    )
    inputs = [name for name in inputs if name != target]
    training.train_new_version(
        warehouse, members(features, split, CUSTOMER_KEY, TRAIN), inputs, version
    )
    model = load_latest_linear_model(warehouse)

    def evaluate_versions() -> DataFrame:
        versions = warehouse.read(banking.LINEAR_MODELS)
        comparison = materialize(evaluation.compare_versions(features, split, versions))
        counts = comparison.select("model_version", *CONFUSION_CELLS)
        for result in counts.selectExpr(
            "model_version", *evaluation.PUBLISHED_RESULTS
        ).collect():
            evaluation.publish_metrics(warehouse, result, result.model_version)
        return comparison

    def profile_test_rows() -> None:
        scored = model.score(
            members(features, split, CUSTOMER_KEY, TEST), MODEL_INPUTS, PREDICTED
        )
        with cached(scored):
            evaluation.record_evaluation_profile(
                warehouse, scored, scored, model.version
            )

    comparison, _, summary = run_concurrently(
        warehouse.spark,
        evaluate_versions,
        profile_test_rows,
        partial(_score_updates, warehouse, updates, model, predictions),
    )
    return comparison.selectExpr(
        "model_version",
        f"model_version = {literal(model.version)} AS is_latest",
        "tp + fp + fn + tn AS test_rows",
        "accuracy",
        "f1_score",
        *alias_expressions(
            {name: f"if(is_latest, {value}, NULL)" for name, value in summary.items()}
        ),
    )


def retrain_monthly(
    warehouse: Warehouse,
    features: DataFrame,
    split: DataFrame,
    updates: DataFrame,
    inputs: Sequence[str] = banking.LEAK_FREE_INPUTS,
    name: str = "monthly",
) -> DataFrame:
    """Retrain at the start of each month with updates, and compare with the first month's model.

    Each model is fitted on the training customers' features as of the start of its month. It is
    stored as version `<name><year><month>`, unless that version already exists. It is evaluated
    on each non-training customer's last update of the month, if that has a label and all inputs.

    Returns one row per `month_start` with `train_rows`, `judged_rows`, the `log_loss` and
    `accuracy` of the month's model, and the same two metrics for the first month's model.
    """
    spark = warehouse.spark
    months = sorted(
        month for (month,) in updates.selectExpr(MONTH_START).distinct().collect()
    )
    versions = {month: f"{name}{month:%Y%m}" for month in months}
    pending_months = [
        month for month in months if not training.is_stored(warehouse, versions[month])
    ]

    columns = list(dict.fromkeys([CUSTOMER_KEY, TARGET, *MODEL_INPUTS, *inputs]))
    train_snapshot = members(features.select(*columns), split, CUSTOMER_KEY, TRAIN)
    dated_updates = updates.selectExpr(MONTH_START, *columns, *UPDATE_ORDER)
    # The latest row per customer and month is used both to evaluate that month and to train later ones.
    monthly_updates = get_latest_per_key(
        dated_updates, [CUSTOMER_KEY, "month_start"], UPDATE_ORDER
    ).join(split, CUSTOMER_KEY, "left")
    monthly_updates = materialize(monthly_updates)

    def fit_month(month: date) -> Fit:
        train_filter = f"split_id = {TRAIN} AND computed_at < {literal(datetime.combine(month, time()))}"
        training_rows = current_features(
            train_snapshot, monthly_updates.filter(train_filter)
        )
        return training.fit_version(warehouse, training_rows, inputs, versions[month])

    with cached(train_snapshot):
        fits = run_concurrently(
            spark, *(partial(fit_month, month) for month in pending_months)
        )
    for month, fit in zip(pending_months, fits):
        training.store_version(warehouse, fit, versions[month])

    models = load_versions(
        warehouse.read_or_empty(banking.LINEAR_MODELS), list(versions.values())
    )
    train_sizes = [
        warehouse.read(training.model_table_for(model.version)).first().n
        for model in models
    ]
    eval_filter = f"NOT split_id <=> {TRAIN} AND {banking.VALID_LABEL_FILTER} AND {all_not_null(inputs)}"
    return _evaluate_monthly_models(
        monthly_updates.filter(eval_filter),
        list(zip(months, train_sizes, models)),
        inputs,
    )


def _score_updates(
    warehouse: Warehouse, updates: DataFrame, model: LinearModel, predictions: str
) -> dict[str, str]:
    """Store and profile the predictions, and return summary statistics as named SQL literals."""
    out_of_range_condition = " OR ".join(
        (
            f"{quoted(name)} NOT BETWEEN {literal(edges[0])} AND {literal(edges[-1])}"
            if edges
            else f"{quoted(name)} IS NOT NULL"
        )
        for name, edges in training_profile(warehouse, model.version)
        .buckets()
        .edges.items()
    )
    with cached(get_latest_updates(updates)) as latest_updates:
        score_rows(warehouse, latest_updates, predictions, model.version)
        summary = aggregate(
            latest_updates.filter(model.scorable),
            [],
            scored="count(*)",
            mean_probability=f"avg({model.probability})",
            out_of_range=f"count_if({out_of_range_condition})",
        )
        values = zip(summary.dtypes, summary.first())
    return {
        name: f"CAST({literal(value)} AS {dtype})" for (name, dtype), value in values
    }


def _evaluate_monthly_models(
    eval_rows: DataFrame,
    monthly_models: Sequence[tuple[date, int, LinearModel]],
    inputs: Sequence[str],
) -> DataFrame:
    """Evaluate each month's model and the first month's model in a single scan of `eval_rows`."""

    def get_weights(model: LinearModel) -> list[float]:
        return [
            model.intercept,
            *(model.coefficients.get(name, 0.0) for name in inputs),
        ]

    model_rows = [
        (month, size, get_weights(model), get_weights(monthly_models[0][2]))
        for month, size, model in monthly_models
    ]
    schema = (
        "month_start date, train_rows bigint, own array<double>, first array<double>"
    )
    models = create_local_dataframe(eval_rows.sparkSession, model_rows, schema)
    metric_exprs = {"judged_rows": "count(*)"}
    for prefix, column in (("", "own"), ("first_", "first")):
        terms = (f"{column}[{i}] * {quoted(name)}" for i, name in enumerate(inputs, 1))
        probability = sigmoid(" + ".join([f"{column}[0]", *terms]))
        metric_exprs[f"{prefix}log_loss"] = log_loss(TARGET, probability)
        metric_exprs[f"{prefix}accuracy"] = (
            f"avg(int({predicted_class(probability)} = {TARGET}))"
        )
    joined = eval_rows.join(models.hint("broadcast"), "month_start")
    metrics = aggregate(joined, ["month_start"], **metric_exprs)
    report = models.select("month_start", "train_rows").join(
        metrics, "month_start", "left"
    )
    return report.fillna(0, ["judged_rows"])
