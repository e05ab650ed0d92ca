"""Streaming jobs that ingest and aggregate transactions."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from propenso import banking
from propenso.banking import CUSTOMER_KEY
from propenso.operators.joins import fits_broadcast, heavy_keys, lookup_join
from propenso.plans.refresh import IncrementalFeatureTable
from propenso.runtime import configured
from propenso.sources.warehouse import Warehouse
from propenso.streaming.feeds import deduplicate_batch, append_batch, start

LANDED_TABLE = "landed_transactions"
ACCEPTED_VIEW = "accepted_transactions"
QUARANTINE_VIEW = "quarantined_transactions"
ACTIVITY_TABLE = "customer_activity"
POSTED_MONTH = "posted_month"

# Allow a shuffled hash join when the accounts side is small enough, to avoid sorting transactions.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}


def ingest_transactions(
    warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each transaction exactly once, adding its customer key and a `status`.

    The landing table is partitioned by posting month and status, so a single write appends accepted
    transactions and quarantines those with a null or unknown account. Each group is exposed as a
    view. Unless a micro-batch is very large, the account lookup is broadcast to avoid a shuffle.
    """
    ledger = warehouse.table(LANDED_TABLE)
    status_expr = """CASE WHEN acct_nbr IS NULL THEN 'null_account'
        WHEN known_acct_nbr IS NULL THEN 'unknown_account' ELSE 'accepted' END AS status"""

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        accounts_df = warehouse.read(banking.ACCOUNTS)
        join_keys_df = batch.select("acct_nbr")
        if fits_broadcast(join_keys_df):
            accounts_df = accounts_df.join(
                join_keys_df.hint("broadcast"), "acct_nbr", "left_semi"
            ).hint("broadcast")
            skewed_keys = []
        else:
            skewed_keys = heavy_keys(batch, "acct_nbr")
        transactions_df = deduplicate_batch(batch, "tran_id", POSTED_MONTH, ledger)
        enriched_df = lookup_join(
            transactions_df,
            accounts_df.select("acct_nbr", CUSTOMER_KEY),
            "acct_nbr",
            skewed_keys,
            ("", "known"),
        )
        append_batch(
            ledger,
            enriched_df.selectExpr(*batch.columns, CUSTOMER_KEY, status_expr),
            batch_id,
            POSTED_MONTH,
            "status",
        )
        if batch_id == 0:
            base_query = f"SELECT * EXCEPT ({POSTED_MONTH}) FROM {{ledger}}"
            for view, operator in ((ACCEPTED_VIEW, "="), (QUARANTINE_VIEW, "!=")):
                warehouse.define_view(
                    view,
                    f"{base_query} WHERE status {operator} 'accepted'",
                    ledger=LANDED_TABLE,
                )

    month_expr = f"trunc(CAST(posted_at AS date), 'month') AS {POSTED_MONTH}"
    stream_df = warehouse.read_stream(banking.TRANSACTIONS).selectExpr("*", month_expr)
    with configured(warehouse.spark, _SHUFFLED_HASH_JOIN_CONF):
        return start(warehouse, LANDED_TABLE, stream_df, ingest_batch, interval)


def track_activity(
    warehouse: Warehouse, interval: str | None = None, restate: bool = False
) -> StreamingQuery:
    """Maintain each customer's balances, amounts and quarterly counts in a stored table.

    Each micro-batch is one load of `IncrementalFeatureTable`, whose sums are independent of batching.
    With `restate`, customer and account changes since the last start are applied first.
    """
    table = IncrementalFeatureTable(
        warehouse,
        ACTIVITY_TABLE,
        lambda customers_df: customers_df.select(CUSTOMER_KEY),
    )
    if restate:
        table.restate()
    else:
        table.start()
    stream_df = warehouse.read_stream(banking.TRANSACTIONS).drop("tran_id", "memo")
    return start(warehouse, ACTIVITY_TABLE, stream_df, table.apply, interval)
