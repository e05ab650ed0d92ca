"""Basic table operations used by the jobs, demonstrated on the banking tables.

They show how to read, transform, join and write tables with the warehouse and DataFrame APIs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propenso import banking
from propenso.banking import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    CUSTOMERS,
    CUSTOMER_KEY,
    SNAPSHOT,
    SNAPSHOT_SPLIT,
    TARGET,
    TEST,
    TRAIN,
    TRANSACTIONS,
    open_bank_warehouse,
)
from propenso.functions.encoding import conditional_amount
from propenso.functions.sql import alias_expressions
from propenso.operators.joins import heavy_keys, left_join, lookup_join
from propenso.plans.activity import flag_transactions
from propenso.plans.scorer_log import get_valid_responses
from propenso.plans.scoring import load_latest_linear_model
from propenso.plans.split import define_view, filter_labelled, read_snapshot_split
from propenso.runtime import aggregate


def scan_table(spark: SparkSession, sources: str) -> DataFrame:
    """Read the customer table by name."""
    return open_bank_warehouse(spark, sources).read(CUSTOMERS)


def scan_query(spark: SparkSession, sources: str) -> DataFrame:
    """Read card accounts and their owners' states via SQL with named tables and a bound value."""
    warehouse = open_bank_warehouse(spark, sources)
    query = "SELECT acct_nbr, cust_id, ending_balance FROM {accounts} WHERE acct_type = :kind"
    cards_df = warehouse.sql(query, {"kind": "CC"}, accounts=ACCOUNTS)
    customers_df = warehouse.sql(
        "SELECT cust_id, state_code FROM {customers}", customers=CUSTOMERS
    )
    matched_df = lookup_join(
        cards_df, customers_df, CUSTOMER_KEY, heavy_keys(cards_df, CUSTOMER_KEY)
    ).filter(f"right_{CUSTOMER_KEY} IS NOT NULL")
    return matched_df.select("acct_nbr", CUSTOMER_KEY, "state_code", "ending_balance")


def sink_replace(spark: SparkSession, sources: str) -> DataFrame:
    """Write the accounts with a non-null customer key, overwriting any existing table."""
    warehouse = open_bank_warehouse(spark, sources)
    return warehouse.table("owned_accounts").replace(
        warehouse.read(ACCOUNTS).filter(f"{CUSTOMER_KEY} IS NOT NULL")
    )


def sink_create_as(spark: SparkSession, sources: str) -> DataFrame:
    """Create a table of the labelled customers' keys and labels if it does not already exist."""
    warehouse = open_bank_warehouse(spark, sources)
    return warehouse.table("frozen_labels").create(
        filter_labelled(warehouse.read(SNAPSHOT)).select(CUSTOMER_KEY, TARGET)
    )


def sink_temporary(spark: SparkSession, sources: str) -> DataFrame:
    """Store the latest model's predictions in a session-scoped table and read it back by name."""
    warehouse = open_bank_warehouse(spark, sources)
    scored_df = load_latest_linear_model(warehouse).score(
        warehouse.read(SNAPSHOT), [CUSTOMER_KEY]
    )
    warehouse.keep_for_session("trial_predictions", scored_df)
    return warehouse.read("trial_predictions")


def view_replace(spark: SparkSession, sources: str) -> DataFrame:
    """Create or replace the test view and read it by name."""
    define_view(open_bank_warehouse(spark, sources), TEST, SNAPSHOT, SNAPSHOT_SPLIT)
    return spark.table(banking.TEST_VIEW)


def project_select(spark: SparkSession, sources: str) -> DataFrame:
    """Select the customer key, model inputs and label from the snapshot."""
    return (
        open_bank_warehouse(spark, sources)
        .read(SNAPSHOT)
        .selectExpr(CUSTOMER_KEY, *banking.MODEL_INPUTS, TARGET)
    )


def project_assign(spark: SparkSession, sources: str) -> DataFrame:
    """Add a `balance` column with the sum of each account's starting and ending balances."""
    accounts_df = open_bank_warehouse(spark, sources).read(ACCOUNTS)
    return accounts_df.withColumn(
        "balance", col("starting_balance") + col("ending_balance")
    )


def project_rename(spark: SparkSession, sources: str) -> DataFrame:
    """Select each customer's tenure and number of children, renamed to their feature names."""
    column_mapping = {
        "years_with_bank": "tot_cust_years",
        "nbr_children": "tot_children",
    }
    return (
        open_bank_warehouse(spark, sources)
        .read(CUSTOMERS)
        .select(CUSTOMER_KEY, *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def filter_not_null(spark: SparkSession, sources: str) -> DataFrame:
    """Return the snapshot rows with a non-null label."""
    return filter_labelled(open_bank_warehouse(spark, sources).read(SNAPSHOT))


def filter_equals(spark: SparkSession, sources: str) -> DataFrame:
    """Return the training set assignments from the predefined split."""
    return (
        open_bank_warehouse(spark, sources)
        .read(SNAPSHOT_SPLIT)
        .filter(col("split_id") == TRAIN)
    )


def scalar_add(spark: SparkSession, sources: str) -> DataFrame:
    """Return each transaction's amount as principal plus interest, or null if either is null."""
    return _read_flagged_transactions(spark, sources).select("tran_id", "tran_amt")


def date_month(spark: SparkSession, sources: str) -> DataFrame:
    """Return each transaction's business month."""
    return _read_flagged_transactions(spark, sources).select("tran_id", "tran_month")


def quarter_flags(spark: SparkSession, sources: str) -> DataFrame:
    """Return each transaction's four quarter flags."""
    flag_columns = (f"q{quarter}_trans" for quarter in banking.QUARTERS)
    return _read_flagged_transactions(spark, sources).select("tran_id", *flag_columns)


def conditional_measure(spark: SparkSession, sources: str) -> DataFrame:
    """Pivot each account's ending balance by account type, with 0 for the other types."""
    balance_exprs = {
        f"{account_type}_ending_balance": conditional_amount(
            "ending_balance", "acct_type", type_code
        )
        for account_type, type_code in ACCOUNT_TYPES.items()
    }
    return (
        open_bank_warehouse(spark, sources)
        .read(ACCOUNTS)
        .selectExpr("acct_nbr", *alias_expressions(balance_exprs))
    )


def scalar_cast(spark: SparkSession, sources: str) -> DataFrame:
    """Cast each customer's income to bigint, truncating toward zero."""
    customers_df = open_bank_warehouse(spark, sources).read(CUSTOMERS)
    return customers_df.select(
        CUSTOMER_KEY, col("income").cast("bigint").alias("whole_income")
    )


def join_left_prefixed(spark: SparkSession, sources: str) -> DataFrame:
    """Left join customers to accounts, prefixing the join key on both sides to disambiguate it."""
    warehouse = open_bank_warehouse(spark, sources)
    return left_join(
        warehouse.read(CUSTOMERS),
        warehouse.read(ACCOUNTS),
        CUSTOMER_KEY,
        ("cust", "acct"),
    )


def join_left_chain(spark: SparkSession, sources: str) -> DataFrame:
    """Left join customers to accounts and then to transactions, returning only their keys."""
    warehouse = open_bank_warehouse(spark, sources)
    accounts_df = warehouse.read(ACCOUNTS).select(CUSTOMER_KEY, "acct_nbr")
    customer_accounts_df = left_join(
        warehouse.read(CUSTOMERS).select(CUSTOMER_KEY), accounts_df, CUSTOMER_KEY
    ).select(CUSTOMER_KEY, "acct_nbr")
    transactions_df = warehouse.read(TRANSACTIONS).select("acct_nbr", "tran_id")
    return left_join(customer_accounts_df, transactions_df, "acct_nbr").select(
        CUSTOMER_KEY, "acct_nbr", "tran_id"
    )


def join_split_members(spark: SparkSession, sources: str) -> DataFrame:
    """Return the snapshot rows that the predefined split assigns to the training set."""
    return read_snapshot_split(open_bank_warehouse(spark, sources), TRAIN)


def join_scored_rows(spark: SparkSession, sources: str) -> DataFrame:
    """Return snapshot rows for customers with a valid predicted class from an external scorer."""
    warehouse = open_bank_warehouse(spark, sources)
    scored_keys_df = (
        get_valid_responses(warehouse.read(banking.SCORER_LOG))
        .select(CUSTOMER_KEY)
        .distinct()
    )
    return warehouse.read(SNAPSHOT).join(scored_keys_df, CUSTOMER_KEY, "left_semi")


def group_aggregate(spark: SparkSession, sources: str) -> DataFrame:
    """Group accounts by customer and compute max, mean and sum aggregates."""
    return aggregate(
        open_bank_warehouse(spark, sources).read(ACCOUNTS),
        [CUSTOMER_KEY],
        max_acct_type="max(acct_type)",
        max_ending_balance="max(ending_balance)",
        mean_ending_balance="try_divide(double(sum(ending_balance)), count(ending_balance))",
        sum_ending_balance="sum(ending_balance)",
    )


def _read_flagged_transactions(spark: SparkSession, sources: str) -> DataFrame:
    return flag_transactions(open_bank_warehouse(spark, sources).read(TRANSACTIONS))
