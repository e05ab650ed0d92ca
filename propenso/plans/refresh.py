"""Incremental refresh and point-in-time backfill of feature tables."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from propenso import banking
from propenso.banking import CUSTOMER_KEY
from propenso.functions.sql import literal, alias_expressions, struct
from propenso.operators.latest import get_latest_per_key
from propenso.plans.activity import (
    ACCOUNT_SUMS,
    CUSTOMER_SUMS,
    features_from_sums,
    roll_up,
    sum_by_account,
    sum_by_customer,
)
from propenso.plans.features import ACCOUNT_TRANSFORM, prepare_customers, read_raw
from propenso.runtime import (
    aggregate,
    cached,
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from propenso.sources.scratch import materialize
from propenso.sources.warehouse import Warehouse

UPDATE_ORDER = ("computed_at", "update_id")
CURRENT_TABLE = "current_features"
HISTORY_TABLE = "bank_features_history"
# After this many loads, the stored sums are compacted into one row per account.
LOADS_PER_FOLD = 16

_WATERMARK_AGGREGATES = {
    "last_load": "max(last_load)",
    "last_posted_at": "max(last_posted_at)",
}
_ACCOUNT_TOTALS = {name: f"sum({name})" for name in ACCOUNT_SUMS}


class IncrementalFeatureTable:
    """A feature table that is updated incrementally from numbered transaction loads.

    Each row also stores `last_load`, `last_posted_at` and the `running_sums` that its features
    derive from. A load is aggregated per account, and the sums are stored and added to the affected
    customers' running sums, so earlier loads are never reread. Only those customers are written.
    The stored tables are bucketed and filtered to the load's keys, so only the load is shuffled.

    `customer_transform` maps the customer table to the key and any passthrough columns.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        customer_transform: Callable[[DataFrame], DataFrame] = prepare_customers,
    ):
        warehouse = warehouse.with_buckets_for(warehouse.read(banking.ACCOUNTS).count())
        self._warehouse = warehouse
        self._describe = customer_transform
        self._features = warehouse.table(name)
        self._accounts = warehouse.table(f"{name}_accounts")
        self._sums = warehouse.table(f"{name}_account_sums")
        if (
            self._features.exists()
            and "running_sums" not in self._features.read().columns
        ):
            raise ValueError(
                f"{name} was built in one go and cannot take loads; use another name"
            )

    def start(self) -> None:
        """Initialize the table with all customers and no transactions, unless it already exists."""
        if not self._features.exists():
            self.restate()

    def restate(self) -> None:
        """Rebuild all rows from the current customers and accounts and the loads applied so far.

        Loads are joined to the customers and accounts as of the last restatement. Transactions for
        accounts that were unknown at load time are retained and included once restated.
        """
        if incomplete_loads := set(self._sums.batches()) - set(self.applied_loads()):
            raise ValueError(
                f"load {min(incomplete_loads)} was stopped halfway; apply it again first"
            )
        warehouse = self._warehouse

        def store_accounts() -> DataFrame:
            prepared = ACCOUNT_TRANSFORM.fit_apply(warehouse.read(banking.ACCOUNTS))
            return self._accounts.replace(prepared, bucket_by="acct_nbr")

        transform_customers = partial(self._describe, warehouse.read(banking.CUSTOMERS))
        customers, accounts = run_concurrently(
            warehouse.spark, transform_customers, store_accounts
        )
        activity = accounts.join(self._account_totals(), "acct_nbr", "left")
        sums = sum_by_customer(
            activity, weight="coalesce(tran_cnt, 1)", **_WATERMARK_AGGREGATES
        )
        rows = _with_features(
            customers.join(sums, CUSTOMER_KEY, "left"), customers.columns
        )
        self._features.replace(rows, bucket_by=CUSTOMER_KEY)

    def applied_loads(self) -> list[int]:
        """Return the IDs of the loads applied to the table."""
        return self._features.batches()

    def apply(
        self, transactions: DataFrame, load: int, last_load: int | None = None
    ) -> None:
        """Apply one load. Writes are keyed by the load ID, which makes them idempotent.

        Affected customers are tagged with `last_load`, which defaults to `load`.
        """
        if load in self.applied_loads():
            return
        sums = _aggregate_load(transactions, load if last_load is None else last_load)
        activity = self._record_activity(sums, load)
        accounts = self._accounts.read(among=activity.select("acct_nbr"))
        # An idle account already counts as one detail row, which its first transaction replaces.
        weight = "tran_cnt - int(was_idle)"
        increments = sum_by_customer(
            accounts.join(activity, "acct_nbr"), weight, **_WATERMARK_AGGREGATES
        )
        with cached(increments):
            affected_rows = self._features.read(among=increments.select(CUSTOMER_KEY))
            self._features.upsert(
                _apply_increments(affected_rows, increments), [CUSTOMER_KEY], batch=load
            )
        if len(self.applied_loads()) % LOADS_PER_FOLD == 0:
            totals = self._account_totals().withColumn("was_idle", lit(True))
            self._sums.replace(totals.to(activity.schema), bucket_by="acct_nbr")

    def read(self) -> DataFrame:
        """Return the current features."""
        return self._features.read().drop("running_sums")

    def _record_activity(self, sums: DataFrame, load: int) -> DataFrame:
        if not self._sums.exists():
            initial_sums = sums.withColumn("was_idle", lit(True))
            return self._sums.replace(initial_sums, batch=load, bucket_by="acct_nbr")
        with cached(sums):
            existing_sums = self._sums.read(among=sums.select("acct_nbr"))
            active_accounts = existing_sums.selectExpr(
                "acct_nbr", "false AS was_idle"
            ).distinct()
            flagged_sums = sums.join(active_accounts, "acct_nbr", "left").fillna(
                True, ["was_idle"]
            )
            return self._sums.append(flagged_sums, batch=load)

    def _account_totals(self) -> DataFrame:
        if self._sums.exists():
            return aggregate(
                self._sums.read(),
                ["acct_nbr"],
                **_ACCOUNT_TOTALS,
                **_WATERMARK_AGGREGATES,
            )
        empty_load = create_local_dataframe(
            self._warehouse.spark, [], banking.SCHEMAS[banking.TRANSACTIONS]
        )
        return _aggregate_load(empty_load, 0)


def apply_load(
    warehouse: Warehouse,
    transactions: DataFrame,
    load: int,
    features: str = banking.FEATURE_TABLE,
) -> DataFrame:
    """Apply transactions to the feature table as one numbered load, unless already applied."""
    table = IncrementalFeatureTable(warehouse, features)
    table.start()
    table.apply(transactions, load)
    return table.read()


def restate(warehouse: Warehouse, features: str = banking.FEATURE_TABLE) -> DataFrame:
    """Rebuild an incremental feature table to include new and changed customers and accounts."""
    table = IncrementalFeatureTable(warehouse, features)
    table.restate()
    return table.read()


def refresh_by_year(
    warehouse: Warehouse, features: str = banking.FEATURE_TABLE
) -> DataFrame:
    """Apply each posting year's unprocessed transactions as one load, oldest year first.

    A checkpoint is recorded for each load. Transactions posted after a year's last watermark form
    an additional load. Raises `ValueError` if the row count up to that watermark has changed.
    """
    table = IncrementalFeatureTable(warehouse, features)
    reports = warehouse.reports(features)
    transactions = warehouse.read(banking.TRANSACTIONS)
    posting_times = transactions.selectExpr(
        "posted_at", "year(posted_at) AS posted_year"
    )
    yearly_stats = aggregate(
        posting_times, ["posted_year"], entries="count(*)", latest="max(posted_at)"
    )
    year_rows, _ = run_concurrently(warehouse.spark, yearly_stats.collect, table.start)
    for year, row_count, last_posted_at in sorted(year_rows):
        # One checkpoint per load: its last posting time and the year's row count up to that time.
        checkpoints = reports.read_json(f"loads_{year}.json") or []
        start_filter = f"posted_at >= {literal(datetime.min.replace(year=year))}"
        if checkpoints[-1:] != [[last_posted_at.isoformat(), row_count]]:
            for watermark, expected_count in checkpoints[-1:]:
                if (
                    transactions.filter(
                        f"{start_filter} AND {_posted_cutoff_filter(watermark)}"
                    ).count()
                    != expected_count
                ):
                    raise ValueError(
                        f"the entries of {year} that were posted up to {watermark} have changed since "
                        f"they were applied; build {features} anew under another name"
                    )
            checkpoints.append([last_posted_at.isoformat(), row_count])
            reports.write_json(f"loads_{year}.json", checkpoints)
        for load_index, (watermark, _) in enumerate(checkpoints):
            # Additional loads use negative IDs to avoid collisions with caller-supplied IDs.
            load = -(year * 1_000_000 + load_index) if load_index else year
            table.apply(
                transactions.filter(
                    f"{start_filter} AND {_posted_cutoff_filter(watermark)}"
                ),
                load,
                year,
            )
            start_filter = f"NOT {_posted_cutoff_filter(watermark)}"
    return table.read()


def backfill_year_ends(
    warehouse: Warehouse,
    years: Sequence[int] | None = None,
    history: str = HISTORY_TABLE,
) -> DataFrame:
    """Backfill point-in-time activity features as of the end of the given years (default: all).

    A transaction is included from the year of its `posted_at`, regardless of its business date.
    Transactions are scanned once for all years. Each year is written to a separate table,
    `<history>/as_of_year=<year>`, so rebuilding one leaves the others untouched.
    """
    customers, raw_accounts, transactions = read_raw(warehouse)
    dated_transactions = transactions.selectExpr("*", "year(posted_at) AS posted_year")
    accounts, yearly_sums = run_concurrently(
        warehouse.spark,
        lambda: ACCOUNT_TRANSFORM.fit_apply(raw_accounts),
        lambda: materialize(
            sum_by_account(dated_transactions, also_by=["posted_year"])
        ),
    )

    def build_snapshot(year: int) -> DataFrame:
        totals = aggregate(
            yearly_sums.filter(f"posted_year <= {year}"),
            ["acct_nbr"],
            **_ACCOUNT_TOTALS,
        )
        rows = roll_up(customers.select(CUSTOMER_KEY), accounts, totals)
        return rows.selectExpr(
            f"{year} AS as_of_year", CUSTOMER_KEY, *banking.ACTIVITY_FEATURES
        )

    def store_snapshot(year: int) -> DataFrame:
        return warehouse.table(f"{history}/as_of_year={year}").replace(
            build_snapshot(year)
        )

    years = _distinct_years(yearly_sums) if years is None else years
    if not years:
        return build_snapshot(0).filter("false")
    return union_all(
        run_concurrently(
            warehouse.spark, *(partial(store_snapshot, year) for year in years)
        )
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each customer's most recently computed feature row."""
    return get_latest_per_key(updates, [CUSTOMER_KEY], UPDATE_ORDER)


def current_features(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each customer's latest update into the snapshot, keeping the snapshot's columns."""
    latest_updates = get_latest_updates(
        updates.selectExpr(*snapshot.columns, *UPDATE_ORDER)
    )
    unchanged = snapshot.join(
        updates.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_anti"
    )
    return unchanged.unionByName(latest_updates.drop(*UPDATE_ORDER))


def merge_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    features: str = CURRENT_TABLE,
    snapshot: str = banking.SNAPSHOT,
) -> DataFrame:
    """Upsert recomputed rows into a stored feature table, initialized from the snapshot.

    The latest row per customer is kept, so stale, duplicate and replayed updates have no effect.
    """
    table = warehouse.table(features)
    if not table.exists():
        null_update_columns = (
            "bigint(NULL) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS computed_at",
        )
        table.replace(
            warehouse.read(snapshot).selectExpr("*", *null_update_columns),
            bucket_by=CUSTOMER_KEY,
        )
    latest_updates = get_latest_updates(updates).selectExpr(
        CUSTOMER_KEY, *banking.FEATURES, "update_id", "computed_at"
    )
    table.upsert(latest_updates, [CUSTOMER_KEY], newest_by=UPDATE_ORDER)
    return table.read()


def _posted_cutoff_filter(cutoff: str) -> str:
    return f"(posted_at <= {literal(datetime.fromisoformat(cutoff))})"


def _aggregate_load(transactions: DataFrame, load: int) -> DataFrame:
    return sum_by_account(
        transactions, last_load=f"int({load})", last_posted_at="max(posted_at)"
    )


def _apply_increments(current: DataFrame, increments: DataFrame) -> DataFrame:
    """Add a load's increments to the stored running sums and recompute the features."""
    derived_columns = {*features_from_sums(), *_WATERMARK_AGGREGATES, "running_sums"}
    passthrough_columns = [
        name for name in current.columns if name not in derived_columns
    ]
    renamed_increments = increments.withColumnsRenamed(
        {name: f"new_{name}" for name in (*CUSTOMER_SUMS, *_WATERMARK_AGGREGATES)}
    )
    joined = current.selectExpr(
        *passthrough_columns, *_WATERMARK_AGGREGATES, "running_sums.*"
    ).join(renamed_increments, CUSTOMER_KEY)
    sums = {
        name: f"coalesce({name} + new_{name}, {name}, new_{name})"
        for name in CUSTOMER_SUMS
    }
    watermarks = {
        name: f"greatest({name}, new_{name})" for name in _WATERMARK_AGGREGATES
    }
    return _with_features(
        joined.selectExpr(*passthrough_columns, *alias_expressions(sums | watermarks)),
        passthrough_columns,
    )


def _with_features(rows: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    sums = f"{struct({name: name for name in CUSTOMER_SUMS})} AS running_sums"
    return rows.selectExpr(
        *passthrough_columns,
        *alias_expressions(features_from_sums()),
        *_WATERMARK_AGGREGATES,
        sums,
    )


def _distinct_years(rows: DataFrame) -> list[int]:
    return sorted(year for (year,) in rows.select("posted_year").distinct().collect())
