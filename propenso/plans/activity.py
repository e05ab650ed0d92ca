"""Aggregate accounts and transactions to one row per customer.

The features are defined over detail rows: one per transaction, one per account without
transactions, and one per customer without accounts. The average for an account type treats rows of
other types as zeros, so accounts with more transactions have more weight.

The detail rows are never materialised. Transactions are aggregated per account first, and each
account is then weighted by its number of detail rows. Both steps use partial aggregation before the
shuffle, and every join is on unique keys, so skewed accounts or customers cannot overload a task.
Monetary amounts are summed as decimals and divided once, which makes the result independent of row
order and the sums additive across loads.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from propenso.banking import ACCOUNT_TYPES, CUSTOMER_KEY, QUARTERS
from propenso.functions.encoding import indicator
from propenso.functions.sql import alias_expressions
from propenso.runtime import aggregate

# Per-account aggregates, all additive across loads.
ACCOUNT_SUMS = {
    "tran_cnt": "count(*)",
    "amount_cnt": "count(tran_amt)",
    "sum_tran_amt": "sum(tran_amt)",
    **{f"sum_q{quarter}_trans": f"sum(q{quarter}_trans)" for quarter in QUARTERS},
}


def _sums_by_account_type(metric: str, expr: str) -> dict[str, str]:
    return {
        f"{acct_type}_{metric}": f"sum({expr}) FILTER (WHERE {acct_type}_acct_ind = 1)"
        for acct_type in ACCOUNT_TYPES
    }


# Per-customer aggregates over accounts with their sums and a `weight` column; also additive.
CUSTOMER_SUMS = {
    "detail_rows": "sum(weight)",
    **_sums_by_account_type("rows", "weight"),
    **_sums_by_account_type("balance", "weight * (starting_balance + ending_balance)"),
    **_sums_by_account_type("amount", "sum_tran_amt"),
    **_sums_by_account_type("amount_cnt", "amount_cnt"),
    **{f"q{quarter}_trans": f"sum(sum_q{quarter}_trans)" for quarter in QUARTERS},
}


def flag_transactions(transactions: DataFrame) -> DataFrame:
    """Add each transaction's month, four quarter flags (regardless of year) and total amount."""
    with_month_df = transactions.selectExpr("*", "month(tran_date) AS tran_month")
    flags = {
        f"q{quarter}_trans": indicator("(tran_month + 2) DIV 3", quarter)
        for quarter in QUARTERS
    }
    return with_month_df.selectExpr(
        "*", *alias_expressions(flags), "principal_amt + interest_amt AS tran_amt"
    )


def sum_by_account(
    transactions: DataFrame, also_by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Aggregate transactions per account into ACCOUNT_SUMS and any `extra_aggs`."""
    flagged_df = flag_transactions(transactions.filter("acct_nbr IS NOT NULL"))
    return aggregate(flagged_df, ["acct_nbr", *also_by], **ACCOUNT_SUMS, **extra_aggs)


def sum_by_customer(accounts: DataFrame, weight: str, **extra_aggs: str) -> DataFrame:
    """Aggregate prepared accounts and their sums into CUSTOMER_SUMS per customer."""
    weighted_df = accounts.filter(f"{CUSTOMER_KEY} IS NOT NULL").selectExpr(
        "*", f"{weight} AS weight"
    )
    return aggregate(weighted_df, [CUSTOMER_KEY], **CUSTOMER_SUMS, **extra_aggs)


def features_from_sums() -> dict[str, str]:
    """Return SQL expressions for the account ownership and activity features.

    They read the CUSTOMER_SUMS columns, which are null for customers without accounts.
    """
    total_rows = "coalesce(detail_rows, 1)"
    ownership_flags = {}
    avg_balances = {}
    avg_amounts = {}
    for acct_type in ACCOUNT_TYPES:
        type_rows = f"coalesce({acct_type}_rows, 0)"
        # After imputation, balances are null only if the entire column is; exclude those rows.
        balance_count = (
            f"{total_rows} - if({acct_type}_balance IS NULL, {type_rows}, 0)"
        )
        amount_count = (
            f"{total_rows} - {type_rows} + coalesce({acct_type}_amount_cnt, 0)"
        )
        ownership_flags[f"{acct_type}_acct_ind"] = (
            f"if(detail_rows IS NULL, NULL, int({type_rows} > 0))"
        )
        avg_balances[f"{acct_type}_avg_bal"] = _mean(
            f"{acct_type}_balance", balance_count
        )
        avg_amounts[f"{acct_type}_avg_tran_amt"] = _mean(
            f"{acct_type}_amount", amount_count
        )
    quarterly_counts = {
        f"q{quarter}_trans_cnt": f"q{quarter}_trans" for quarter in QUARTERS
    }
    return ownership_flags | avg_balances | avg_amounts | quarterly_counts


def roll_up(
    customers: DataFrame, accounts: DataFrame, account_sums: DataFrame
) -> DataFrame:
    """Add the account ownership and activity features to each customer row."""
    account_activity_df = accounts.join(account_sums, "acct_nbr", "left")
    customer_sums = sum_by_customer(account_activity_df, weight="coalesce(tran_cnt, 1)")
    return customers.join(customer_sums, CUSTOMER_KEY, "left").selectExpr(
        *customers.columns, *alias_expressions(features_from_sums())
    )


def describe_accounts(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each account's transaction count, amounts, last business date and quarterly counts."""
    max_aggs = {"max_tran_amt": "max(tran_amt)", "max_tran_date": "max(tran_date)"}
    account_sums = sum_by_account(transactions, **max_aggs)
    return accounts.join(account_sums, "acct_nbr", "left").selectExpr(
        "acct_nbr",
        CUSTOMER_KEY,
        "acct_type",
        "coalesce(tran_cnt, 0) AS tran_cnt",
        "sum_tran_amt",
        "try_divide(double(sum_tran_amt), amount_cnt) AS mean_tran_amt",
        "max_tran_amt",
        "max_tran_date",
        *(f"sum_q{quarter}_trans" for quarter in QUARTERS),
    )


def _mean(total: str, count: str) -> str:
    return f"try_divide(coalesce(double({total}), 0D), {count})"
