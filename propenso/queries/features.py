"""Queries that preprocess the raw tables and build, refresh and backfill the feature table."""

from pyspark.sql import DataFrame, SparkSession

from propenso import banking
from propenso.banking import (
    ACCOUNTS,
    CUSTOMERS,
    CUSTOMER_KEY,
    TRAIN,
    TRANSACTIONS,
    open_bank_warehouse,
)
from propenso.operators.scaling import MinMaxScaling
from propenso.operators.transforms import (
    MEDIAN,
    Bins,
    Fill,
    MissingIndicator,
    OneHot,
    Recode,
    Step,
    TableTransform,
)
from propenso.plans import activity, features, refresh
from propenso.plans.split import read_snapshot_split

ESTABLISHED_FILTER = "years_with_bank >= 5"


def customer_features(spark: SparkSession, sources: str) -> DataFrame:
    """Aggregate the three raw tables to one row per customer and save the feature table."""
    return features.store_features(open_bank_warehouse(spark, sources))


def transform_customers(spark: SparkSession, sources: str) -> DataFrame:
    """Impute, bin, one-hot encode and recode customer attributes."""
    return features.CUSTOMER_TRANSFORM.fit_apply(
        open_bank_warehouse(spark, sources).read(CUSTOMERS)
    )


def transform_fit_apply(spark: SparkSession, sources: str) -> DataFrame:
    """Fit and save medians and ranges on established customers, then transform all customers."""
    warehouse = open_bank_warehouse(spark, sources)
    customers_df = warehouse.read(CUSTOMERS)
    features.fit_customer_transform(
        warehouse, customers_df.filter(ESTABLISHED_FILTER), "established_customers"
    )
    return features.apply_customer_transform(
        warehouse, customers_df, "established_customers"
    )


def transform_accounts(spark: SparkSession, sources: str) -> DataFrame:
    """One-hot encode account types, impute balances and add a balance column per account type."""
    return features.prepare_accounts(open_bank_warehouse(spark, sources).read(ACCOUNTS))


def transform_table(spark: SparkSession, sources: str) -> DataFrame:
    """Bin both balances and map account types to product names in a single keyed transform."""
    product_names = {"CK": "checking", "SV": "savings", "CC": "credit card"}
    steps = [
        Bins("starting_balance", "starting_bin", 20, fill=MEDIAN),
        Bins("ending_balance", "ending_bin", 20, fill=MEDIAN),
        Recode("acct_type", product_names, "other", "product"),
    ]
    return _transform_raw_table(spark, sources, ACCOUNTS, steps)


def transaction_quarter_flags(spark: SparkSession, sources: str) -> DataFrame:
    """Return each transaction's month, quarter flags and total amount."""
    flagged_df = activity.flag_transactions(
        open_bank_warehouse(spark, sources).read(TRANSACTIONS)
    )
    return flagged_df.drop(
        "tran_date", "principal_amt", "interest_amt", "posted_at", "memo"
    )


def impute_median(spark: SparkSession, sources: str) -> DataFrame:
    """Impute missing transaction amounts with each column's exact median."""
    steps = [
        Fill("principal_amt"),
        Fill("interest_amt"),
        MissingIndicator("principal_amt", "principal_missing"),
        MissingIndicator("interest_amt", "interest_missing"),
    ]
    return _transform_raw_table(spark, sources, TRANSACTIONS, steps)


def impute_categorical(spark: SparkSession, sources: str) -> DataFrame:
    """Impute missing genders and states with the median value in binary sort order."""
    steps = [
        Fill("gender"),
        Fill("state_code"),
        MissingIndicator("gender", "gender_missing"),
        MissingIndicator("state_code", "state_missing"),
    ]
    return _transform_raw_table(spark, sources, CUSTOMERS, steps)


def impute_literal(spark: SparkSession, sources: str) -> DataFrame:
    """Impute missing account types and balances with 0, cast to each column's data type."""
    steps = [
        Fill(column, fill=0)
        for column in ("acct_type", "starting_balance", "ending_balance")
    ]
    return _transform_raw_table(spark, sources, ACCOUNTS, steps)


def bin_equal_width(spark: SparkSession, sources: str) -> DataFrame:
    """Impute nulls, then discretise principal into 100 equal-width bins and interest into 10."""
    steps = [
        Bins("principal_amt", "principal_bin", 100, fill=MEDIAN),
        Bins("interest_amt", "interest_bin", 10, fill=MEDIAN),
    ]
    return _transform_raw_table(spark, sources, TRANSACTIONS, steps)


def one_hot(spark: SparkSession, sources: str) -> DataFrame:
    """One-hot encode raw gender and marital status; null and unknown values encode as all zeros."""
    steps = [
        OneHot("gender", features.GENDER_FLAGS),
        OneHot("marital_status", features.MARITAL_FLAGS),
    ]
    return _transform_raw_table(spark, sources, CUSTOMERS, steps)


def label_recode(spark: SparkSession, sources: str) -> DataFrame:
    """Keep the six modelled states and map all other values, including nulls, to OTHER."""
    steps = [Recode("state_code", {state: state for state in banking.STATES}, "OTHER")]
    return _transform_raw_table(spark, sources, CUSTOMERS, steps)


def scale_min_max(spark: SparkSession, sources: str) -> DataFrame:
    """Fit a min-max scaler on the training set, save its ranges and scale the full snapshot."""
    warehouse = open_bank_warehouse(spark, sources)
    scaler = MinMaxScaling.fit(
        read_snapshot_split(warehouse, TRAIN), banking.MODEL_INPUTS
    )
    warehouse.reports(banking.SNAPSHOT).write_json("scaling.json", scaler.to_document())
    return scaler.apply(warehouse.read(banking.SNAPSHOT), [CUSTOMER_KEY])


def customer_account_transactions(spark: SparkSession, sources: str) -> DataFrame:
    """Return the joined rows before feature aggregation, with an amount column per account type."""
    return features.detail_rows(*features.read_raw(open_bank_warehouse(spark, sources)))


def account_activity(spark: SparkSession, sources: str) -> DataFrame:
    """Compute transaction counts, sums, means and maxima per account."""
    warehouse = open_bank_warehouse(spark, sources)
    return activity.describe_accounts(
        warehouse.read(ACCOUNTS), warehouse.read(TRANSACTIONS)
    )


def features_incremental_refresh(spark: SparkSession, sources: str) -> DataFrame:
    """Build the feature table incrementally, loading one posting year at a time."""
    return refresh.refresh_by_year(open_bank_warehouse(spark, sources)).drop(
        "last_posted_at"
    )


def features_year_end_backfill(spark: SparkSession, sources: str) -> DataFrame:
    """Backfill point-in-time activity features as of the end of each posting year."""
    return refresh.backfill_year_ends(open_bank_warehouse(spark, sources))


def feature_table_upsert(spark: SparkSession, sources: str) -> DataFrame:
    """Upsert each customer's latest update into a stored copy of the snapshot."""
    warehouse = open_bank_warehouse(spark, sources)
    return refresh.merge_updates(warehouse, warehouse.read(banking.FEATURE_UPDATES))


def _transform_raw_table(
    spark: SparkSession, sources: str, table_name: str, steps: list[Step]
) -> DataFrame:
    """Fit and apply `steps` to a raw table, returning its key (first column) and their outputs."""
    raw_df = open_bank_warehouse(spark, sources).read(table_name)
    return TableTransform(raw_df.columns[:1], steps).fit_apply(raw_df)
