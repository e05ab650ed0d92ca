"""Streaming jobs that maintain monitoring tables from the scorer log and feature updates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from propenso import banking
from propenso.operators.profiles import Profile
from propenso.plans.profiling import COMPUTED_ON, MONTH_START
from propenso.plans.scorer_log import daily_metrics
from propenso.runtime import aggregate, configured
from propenso.sources.warehouse import Warehouse
from propenso.streaming.feeds import deduplicate_batch, append_batch, start

DAILY_QUALITY = "daily_model_quality"
MONTHLY_PROFILES = "monthly_profiles"
PROFILED_UPDATES = "profiled_updates"
# State holds only counts per model and day, and each state partition writes a file per micro-batch.
STATE_PARTITIONS = 8


def track_daily_quality(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain daily counts and accuracy for each external model.

    The streaming state has one row per model and day. Each micro-batch upserts the full totals
    for the days it changed, so replays are idempotent.
    """
    table = warehouse.table(DAILY_QUALITY)
    metrics_df = daily_metrics(warehouse.read_stream(banking.SCORER_LOG))

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, ["model_version", "score_date"])

    with configured(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)}
    ):
        return start(
            warehouse,
            DAILY_QUALITY,
            metrics_df,
            upsert_batch,
            interval,
            output_mode="update",
        )


def track_monthly_profiles(
    warehouse: Warehouse, baseline: Profile, interval: str | None = None
) -> StreamingQuery:
    """Maintain monthly histograms of incoming feature rows, using a training profile's bins.

    Each micro-batch adds unseen updates to the counts before recording their IDs, so a replay
    finds either the same unseen updates or the counts already written.
    """
    processed_ids = warehouse.table(PROFILED_UPDATES)
    profiles = warehouse.table(MONTHLY_PROFILES)
    buckets = baseline.buckets(["features"])
    group_cols = ["month_start", "column_name", "bucket"]

    def update_profiles(batch: DataFrame, batch_id: int) -> None:
        updates_df = deduplicate_batch(batch, "update_id", "computed_on", processed_ids)
        counts_df = buckets.count(updates_df, by=["month_start"])
        if profiles.exists():
            counts_df = aggregate(
                counts_df.unionByName(profiles.read()),
                group_cols,
                row_count="sum(row_count)",
            )
        profiles.replace(counts_df, batch=batch_id)
        append_batch(
            processed_ids,
            batch.select("update_id", "computed_on").distinct(),
            batch_id,
            "computed_on",
        )

    stream_df = warehouse.read_stream(banking.FEATURE_UPDATES)
    stream_df = stream_df.selectExpr(
        "update_id", COMPUTED_ON, MONTH_START, *baseline.roles().features
    )
    return start(warehouse, MONTHLY_PROFILES, stream_df, update_profiles, interval)
