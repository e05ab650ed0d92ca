"""Exploratory analysis of the raw tables before feature engineering."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from propenso.banking import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    CUSTOMERS,
    CUSTOMER_KEY,
    TRANSACTIONS,
)
from propenso.functions.sql import array, is_in, literal, struct
from propenso.operators.histograms import Buckets
from propenso.operators.statistics import (
    approximate_distinct,
    approximate_quantiles,
    count_distinct_ids,
    describe,
    frequencies,
)
from propenso.runtime import aggregate, run_concurrently, union_all
from propenso.sources.warehouse import Warehouse

NUMERIC_COLUMNS = {
    CUSTOMERS: ("income", "age", "years_with_bank", "nbr_children"),
    ACCOUNTS: ("starting_balance", "ending_balance"),
    TRANSACTIONS: ("principal_amt", "interest_amt"),
}
CATEGORICAL_COLUMNS = {
    CUSTOMERS: ("gender", "marital_status", "state_code"),
    ACCOUNTS: ("acct_type",),
    TRANSACTIONS: ("memo",),
}


def describe_measures(warehouse: Warehouse) -> DataFrame:
    """Compute summary statistics (location, dispersion and shape) for each numeric column."""
    return _explore_tables(warehouse, NUMERIC_COLUMNS, describe)


def measure_histograms(warehouse: Warehouse) -> DataFrame:
    """Compute an equal-width histogram for each numeric column."""
    return _explore_tables(
        warehouse,
        NUMERIC_COLUMNS,
        lambda df, columns: Buckets.fit(df, columns).histograms(df),
    )


def code_frequencies(warehouse: Warehouse) -> DataFrame:
    """Return value counts for categorical columns, with each value's share of the table's rows."""

    def compute_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        row_count = df.selectExpr("count(*)").scalar()
        return frequencies(df, columns).withColumn(
            "share", col("frequency") / row_count
        )

    return _explore_tables(warehouse, CATEGORICAL_COLUMNS, compute_frequencies)


def estimate_fill_values(warehouse: Warehouse) -> DataFrame:
    """Compute the approximate median of each numeric column, scanning each table once."""

    def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        medians_df = approximate_quantiles(df, columns, [50])
        return medians_df.selectExpr(
            "column_name", "nulls", "cnt", "estimate AS fill_value"
        )

    return _explore_tables(warehouse, NUMERIC_COLUMNS, estimate_medians)


def estimate_distinct_values(warehouse: Warehouse) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys from measures and categories."""
    return _explore_tables(
        warehouse, NUMERIC_COLUMNS, lambda df, _: approximate_distinct(df, df.columns)
    )


def check_integrity(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Count the orphans, missing data and duplicates that explain null labels and dropped rows.

    Counts are rolled up from transactions to accounts to customers and aggregated before each join,
    so the join keys are unique on both sides.
    """
    transaction_aggs = {
        "transaction_rows": "count(*)",
        "transaction_null_date": "count_if(tran_date IS NULL)",
        "transaction_null_amount": "count_if(principal_amt IS NULL OR interest_amt IS NULL)",
    }
    by_account_df = accounts.selectExpr(
        "acct_nbr", CUSTOMER_KEY, "acct_type", "true AS account"
    ).join(
        aggregate(transactions, ["acct_nbr"], **transaction_aggs), "acct_nbr", "full"
    )
    account_aggs = _sum_exprs(transaction_aggs) | {
        "transaction_null_account": "sum(transaction_rows) FILTER (WHERE acct_nbr IS NULL)",
        "transaction_unknown_account": """sum(transaction_rows)
            FILTER (WHERE acct_nbr IS NOT NULL AND account IS NULL)""",
        "account_rows": "count(account)",
        "account_unlisted_type": f"""count(account)
            FILTER (WHERE NOT {is_in("acct_type", ACCOUNT_TYPES.values())})""",
        "account_no_transaction": "count(account) FILTER (WHERE transaction_rows IS NULL)",
    }
    by_customer_df = customers.selectExpr(CUSTOMER_KEY, "true AS customer").join(
        aggregate(by_account_df, [CUSTOMER_KEY], **account_aggs), CUSTOMER_KEY, "full"
    )
    total_aggs = _sum_exprs(account_aggs) | {
        "account_null_owner": f"sum(account_rows) FILTER (WHERE {CUSTOMER_KEY} IS NULL)",
        "account_unknown_owner": f"""sum(account_rows)
            FILTER (WHERE {CUSTOMER_KEY} IS NOT NULL AND customer IS NULL)""",
        "customer_rows": "count(customer)",
        "customer_no_account": "count(customer) FILTER (WHERE account_rows IS NULL)",
        "customer_no_transaction": "count(customer) FILTER (WHERE transaction_rows IS NULL)",
        "transaction_repeated": "sum(transaction_rows) - sum(ledger_entries)",
    }
    distinct_count_df = count_distinct_ids(transactions, "tran_id", "ledger_entries")
    totals_df = aggregate(
        by_customer_df.unionByName(distinct_count_df, allowMissingColumns=True),
        [],
        **total_aggs,
    )
    checks = (
        {
            "check_name": literal(name),
            "rows_checked": f"coalesce({name.partition('_')[0]}_rows, 0)",
            "rows_failed": f"coalesce({name}, 0)",
        }
        for name in total_aggs
        if not name.endswith("_rows")
    )
    return totals_df.selectExpr(f"inline({array(map(struct, checks))})")


def _sum_exprs(aggs: Mapping[str, str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in aggs}


def _explore_tables(
    warehouse: Warehouse,
    columns_by_table: Mapping[str, Sequence[str]],
    explore: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    def explore_table(name: str) -> DataFrame:
        result_df = explore(warehouse.read(name), columns_by_table[name])
        return result_df.selectExpr(f"{literal(name)} AS table_name", "*")

    return union_all(
        run_concurrently(
            warehouse.spark, *(partial(explore_table, n) for n in columns_by_table)
        )
    )
