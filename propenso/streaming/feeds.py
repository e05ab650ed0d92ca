"""Shared streaming utilities: restartable micro-batch queries and deduplication.

No job uses a watermark, because late rows must never be dropped. Spark replays the last
micro-batch after a restart, so every write is either keyed by batch ID or idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from propenso.functions.sql import is_in, quoted
from propenso.operators.latest import deduplicate_by_key
from propenso.runtime import aggregate
from propenso.sources.tables import StoredTable
from propenso.sources.warehouse import Warehouse

# Compaction interval for tables that gain a directory with every micro-batch.
BATCHES_PER_COMPACTION = 64


def start(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch, checkpointing in the warehouse under `name`.

    With a trigger `interval` such as "1 minute", the query keeps running. Without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.folder.locate(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def deduplicate_batch(
    batch: DataFrame, key: str, period: str, target: StoredTable
) -> DataFrame:
    """Deduplicate a batch by key and drop rows whose key already exists in the `target` table.

    Rows with the same key must be exact duplicates. Duplicates can arrive arbitrarily far apart,
    so keys are checked against the stored table, which avoids unbounded streaming state.
    Duplicates share the date in `period`, the table's partition column. The scan is therefore
    pruned to the batch's partitions and reads only the key column within the batch's key range.
    """
    deduplicated_df = deduplicate_by_key(batch, key)
    if not target.exists():
        return deduplicated_df
    key_col = quoted(key)
    dates_expr = f"collect_set({quoted(period)})"
    bounds = aggregate(
        batch, [], low=f"min({key_col})", high=f"max({key_col})", dates=dates_expr
    ).first()
    pruned_df = target.read().filter(is_in(quoted(period), bounds.dates))
    existing_keys_df = pruned_df.select(key).filter(
        col(key).between(bounds.low, bounds.high)
    )
    # Semi-join on the batch's keys first to avoid shuffling the history when the batch is small.
    duplicate_keys_df = existing_keys_df.join(
        batch.select(key).distinct(), key, "left_semi"
    )
    return deduplicated_df.join(duplicate_keys_df, key, "left_anti")


def append_batch(
    table: StoredTable, rows: DataFrame, batch_id: int, *partition_by: str
) -> None:
    """Append a micro-batch idempotently, compacting periodically to bound directory listings."""
    table.append(rows, batch_id, partition_by)
    if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()
