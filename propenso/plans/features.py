"""Build the feature table, one row per customer, from the three raw tables."""

from pyspark.sql import DataFrame

from propenso import banking
from propenso.banking import ACCOUNT_TYPES, CUSTOMER_KEY
from propenso.functions.encoding import conditional_amount
from propenso.functions.sql import alias_expressions
from propenso.operators.joins import hint_hash_join_if_small, left_join
from propenso.operators.transforms import (
    MEDIAN,
    Bins,
    Fill,
    OneHot,
    Recode,
    TableTransform,
    fitted_from_document,
    fitted_to_document,
)
from propenso.plans.activity import roll_up, sum_by_account
from propenso.runtime import run_concurrently
from propenso.sources.warehouse import Warehouse

# Map the bank's gender and marital status codes to indicator columns.
GENDER_FLAGS = {"M": "male_ind", "F": "female_ind"}
MARITAL_FLAGS = {
    1: "single_ind",
    2: "married_ind",
    3: "separated_ind",
    4: "widower_ind",
}

_STATE_NAMES = {state: state for state in banking.STATES}
_PERSONAL_STEPS = [
    Bins("income", "income_bins", 100, fill=MEDIAN),
    Bins("age", "age_bins", 10, fill=MEDIAN),
    Fill("years_with_bank", "tot_cust_years"),
    Fill("nbr_children", "tot_children"),
    OneHot("gender", GENDER_FLAGS, fill=MEDIAN),
    OneHot("marital_status", MARITAL_FLAGS, fill=MEDIAN),
    OneHot("state_code", banking.RESIDENT_FLAGS, fill=MEDIAN),
]
# The standalone transform maps a null state to OTHER; the feature table imputes it like the rest.
CUSTOMER_TRANSFORM = TableTransform(
    keep=[CUSTOMER_KEY],
    steps=[*_PERSONAL_STEPS, Recode("state_code", _STATE_NAMES, "OTHER")],
)
_FEATURE_TRANSFORM = TableTransform(
    keep=[CUSTOMER_KEY],
    steps=[*_PERSONAL_STEPS, Recode("state_code", _STATE_NAMES, "OTHER", fill=MEDIAN)],
)

# Keys are never imputed: that would assign accounts with no owner to an unrelated customer.
ACCOUNT_TRANSFORM = TableTransform(
    keep=["acct_nbr", CUSTOMER_KEY],
    steps=[
        OneHot(
            "acct_type",
            {
                code: f"{acct_type}_acct_ind"
                for acct_type, code in ACCOUNT_TYPES.items()
            },
        ),
        Fill("starting_balance", cast="decimal(20,3)"),
        Fill("ending_balance", cast="decimal(20,3)"),
    ],
)

_FITTED_VALUES_FILE = "fitted_transform.json"


def prepare_accounts(accounts: DataFrame) -> DataFrame:
    """One-hot encode the account type, impute balances and put their sum in that type's column."""
    total_expr = "CAST(starting_balance + ending_balance AS decimal(20,3))"
    balance_exprs = {
        f"{acct_type}_bal": conditional_amount(total_expr, f"{acct_type}_acct_ind", 1)
        for acct_type in ACCOUNT_TYPES
    }
    return ACCOUNT_TRANSFORM.fit_apply(accounts).selectExpr(
        "*", *alias_expressions(balance_exprs)
    )


def prepare_customers(customers: DataFrame) -> DataFrame:
    """Return each customer's key and demographic features."""
    return _FEATURE_TRANSFORM.fit_apply(customers).selectExpr(
        CUSTOMER_KEY, *banking.DEMOGRAPHIC_FEATURES
    )


def build_features(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build the feature table, scanning transactions once and shuffling only per-account sums."""
    prepared_dfs = run_concurrently(
        customers.sparkSession,
        lambda: prepare_customers(customers),
        lambda: prepare_accounts(accounts),
        lambda: sum_by_account(transactions),
    )
    return roll_up(*prepared_dfs)


def read_raw(warehouse: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the customer, account and transaction tables."""
    return tuple(
        map(warehouse.read, (banking.CUSTOMERS, banking.ACCOUNTS, banking.TRANSACTIONS))
    )


def store_features(
    warehouse: Warehouse,
    features: str = banking.FEATURE_TABLE,
    schema: str | None = None,
) -> DataFrame:
    """Build the feature table from the raw tables and save it, overwriting any existing one."""
    warehouse = warehouse.in_schema(schema)
    return warehouse.table(features).replace(
        build_features(*read_raw(warehouse)), bucket_by=CUSTOMER_KEY
    )


def fit_customer_transform(
    warehouse: Warehouse, population: DataFrame, name: str
) -> None:
    """Fit the customer transform on a population and save the fitted medians and ranges."""
    document = fitted_to_document(CUSTOMER_TRANSFORM.fit(population))
    warehouse.reports(name).write_json(_FITTED_VALUES_FILE, document)


def apply_customer_transform(
    warehouse: Warehouse, customers: DataFrame, name: str
) -> DataFrame:
    """Transform customers using the saved medians and ranges, without refitting."""
    document = warehouse.reports(name).read_json(_FITTED_VALUES_FILE)
    if document is None:
        raise LookupError(f"no transform named {name} has been fitted")
    return CUSTOMER_TRANSFORM.apply(customers, fitted_from_document(document))


def detail_rows(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Left join customers, accounts and transactions without aggregating, to audit the features."""
    customer_accounts_df = left_join(
        customers.select(CUSTOMER_KEY),
        accounts.select(CUSTOMER_KEY, "acct_nbr", "acct_type"),
        CUSTOMER_KEY,
        ("cust", "acct"),
    )
    customer_accounts_df = hint_hash_join_if_small(
        customer_accounts_df, at_most=customers.count() + accounts.count()
    )
    transactions_df = transactions.drop("posted_at", "memo")
    amount_exprs = {
        f"{acct_type}_tran_amt": conditional_amount(
            "principal_amt + interest_amt", "acct_type", code
        )
        for acct_type, code in ACCOUNT_TYPES.items()
    }
    return left_join(customer_accounts_df, transactions_df, "acct_nbr").selectExpr(
        *customer_accounts_df.columns,
        "tran_id",
        "tran_date",
        *alias_expressions(amount_exprs),
    )
