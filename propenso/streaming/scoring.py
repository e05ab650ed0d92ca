"""Streaming jobs that score feature updates as they arrive."""

from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from propenso import banking
from propenso.banking import MODEL_INPUTS, CUSTOMER_KEY
from propenso.functions.metrics import predicted_class
from propenso.functions.sql import is_in, literal
from propenso.operators.registry import Model, map_model_batches
from propenso.operators.slots import lookup_by_slot
from propenso.operators.trees import with_chosen_probability
from propenso.plans.profiling import COMPUTED_ON
from propenso.plans.refresh import UPDATE_ORDER, get_latest_updates
from propenso.plans.scoring import load_latest_linear_model, stored_model
from propenso.runtime import aggregate, cached
from propenso.sources.warehouse import Warehouse
from propenso.streaming.feeds import deduplicate_batch, append_batch, start

LATEST_PREDICTIONS = "latest_predictions"
PREDICTION_HISTORY = "prediction_history"


def keep_latest_predictions(
    warehouse: Warehouse, model_version: str | None = None, interval: str | None = None
) -> StreamingQuery:
    """Score updates with a logistic model and upsert each customer's latest prediction.

    Defaults to the latest delivered model if no version is given. An update that cannot be scored
    still overwrites an older score with nulls.
    """
    table = warehouse.table(LATEST_PREDICTIONS)
    stream_df = warehouse.read_stream(banking.FEATURE_UPDATES)
    if model_version:
        model = stored_model(warehouse, model_version)
    else:
        model = load_latest_linear_model(warehouse)
    scored_df = model.score(
        stream_df, [CUSTOMER_KEY, "update_id", "computed_at"], keep_unscored=True
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(
            get_latest_updates(batch),
            [CUSTOMER_KEY],
            newest_by=UPDATE_ORDER,
            batch=batch_id,
        )

    return start(warehouse, LATEST_PREDICTIONS, scored_df, upsert_batch, interval)


def record_prediction_history(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Score each update once, with the imported model that was deployed when it was computed."""
    history = warehouse.table(PREDICTION_HISTORY)

    def append_predictions(batch: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_batch(batch, "update_id", "computed_on", history)
        ) as updates_df:
            scored_df = score_as_deployed(
                updates_df, warehouse.read(banking.MODEL_REGISTRY)
            )
            append_batch(history, scored_df, batch_id, "computed_on")

    stream_df = warehouse.read_stream(banking.FEATURE_UPDATES)
    stream_df = stream_df.selectExpr(
        "update_id", CUSTOMER_KEY, "computed_at", COMPUTED_ON, *MODEL_INPUTS
    )
    return start(warehouse, PREDICTION_HISTORY, stream_df, append_predictions, interval)


def score_as_deployed(updates_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Score each update using only the model that was active at its `computed_at`.

    Deployments define non-overlapping validity intervals, so the model is selected by comparing
    against literals, which avoids a range join. Only models whose interval contains an update are
    loaded. Updates from before the first deployment get nulls.
    """
    deployments = sorted(
        aggregate(registry_df, ["deployed_at"], version="max(model_version)").collect()
    )
    intervals = pairwise([None, *(deployed_at for deployed_at, _ in deployments), None])
    pre_deployment, *predicates = (_computed_between(*bounds) for bounds in intervals)
    predicate_by_version = {
        version: predicate for (_, version), predicate in zip(deployments, predicates)
    }
    version_cases = "".join(
        f" WHEN {predicate} THEN {literal(version)}"
        for version, predicate in predicate_by_version.items()
    )
    required_versions_df = updates_df.selectExpr(
        f"CASE WHEN {pre_deployment} THEN string(NULL){version_cases} END"
    ).distinct()
    model_files_df = registry_df.filter(
        is_in(
            "model_version",
            (version for (version,) in required_versions_df.dropna().collect()),
        )
    )

    def score_model_batch(models: list[Model], is_first: bool) -> DataFrame:
        batch_predicates = [predicate_by_version[model.version] for model in models]
        slot_cases = "".join(
            f" WHEN {predicate} THEN {slot}"
            for slot, predicate in enumerate(batch_predicates)
        )
        slot_expr = f"CASE WHEN {pre_deployment} THEN int(NULL){slot_cases} END AS slot"
        matched_df = updates_df.filter(
            " OR ".join(
                [*batch_predicates, pre_deployment] if is_first else batch_predicates
            )
        )
        ensembles = [model.usable() for model in models]
        scored_df = with_chosen_probability(
            matched_df.selectExpr("*", slot_expr), ensembles, "slot"
        )
        version_expr = f"string({lookup_by_slot(model.version for model in models)})"
        return scored_df.selectExpr(
            "update_id",
            CUSTOMER_KEY,
            f"if(slot IS NULL, NULL, {version_expr}) AS model_version",
            "probability",
            f"{predicted_class('probability')} AS prediction",
            COMPUTED_ON,
        )

    return map_model_batches(model_files_df, MODEL_INPUTS, score_model_batch)


def _computed_between(start_time: datetime | None, end_time: datetime | None) -> str:
    lower = f"computed_at >= {literal(start_time)}" if start_time else "true"
    upper = f"computed_at < {literal(end_time)}" if end_time else "true"
    return f"({lower} AND {upper})"
