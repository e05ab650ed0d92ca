"""Banking table names, schemas and feature definitions for the credit-card model."""

from pyspark.sql import SparkSession

from propenso.sources.warehouse import Warehouse

CUSTOMER_KEY = "cust_id"
TARGET = "cc_acct_ind"
VALID_LABEL_FILTER = f"{TARGET} IN (0, 1)"
TARGET_LABELS = {"0": "false", "1": "true"}

TRAIN, TEST = 1, 2
SPLIT_RATIOS = (0.8, 0.2)

# Maps feature column prefixes to account type codes: checking, savings and credit card.
ACCOUNT_TYPES = {"ck": "CK", "sv": "SV", "cc": "CC"}
# States with a dedicated indicator column.
RESIDENT_FLAGS = {
    "CA": "ca_resident_ind",
    "NY": "ny_resident_ind",
    "TX": "tx_resident_ind",
    "IL": "il_resident_ind",
    "AZ": "az_resident_ind",
    "OH": "oh_resident_ind",
}
STATES = tuple(RESIDENT_FLAGS)
QUARTERS = (1, 2, 3, 4)

# Non-key columns of the feature table and their data types, in schema order.
DEMOGRAPHIC_FEATURES = {
    "income_bins": "int",
    "age_bins": "int",
    "tot_cust_years": "int",
    "tot_children": "int",
    "female_ind": "int",
    "single_ind": "int",
    "married_ind": "int",
    "separated_ind": "int",
    "state_code": "string",
    **dict.fromkeys(RESIDENT_FLAGS.values(), "int"),
}
HOLDING_FEATURES = {"ck_acct_ind": "int", "sv_acct_ind": "int", "cc_acct_ind": "int"}
ACTIVITY_FEATURES = {
    "ck_avg_bal": "double",
    "sv_avg_bal": "double",
    "cc_avg_bal": "double",
    "ck_avg_tran_amt": "double",
    "sv_avg_tran_amt": "double",
    "cc_avg_tran_amt": "double",
    "q1_trans_cnt": "bigint",
    "q2_trans_cnt": "bigint",
    "q3_trans_cnt": "bigint",
    "q4_trans_cnt": "bigint",
}
FEATURES = DEMOGRAPHIC_FEATURES | HOLDING_FEATURES | ACTIVITY_FEATURES
NUMERIC_FEATURES = tuple(
    name for name in FEATURES if name not in ("state_code", TARGET)
)

# The model's 23 inputs are the numeric features other than these three.
EXCLUDED_FEATURES = ("ck_acct_ind", "cc_avg_bal", "sv_avg_tran_amt")
MODEL_INPUTS = tuple(name for name in NUMERIC_FEATURES if name not in EXCLUDED_FEATURES)
# Only cardholders have card transactions, so their average amount causes target leakage.
LEAK_FREE_INPUTS = tuple(name for name in MODEL_INPUTS if name != "cc_avg_tran_amt")

# Inputs profiled with value counts. The others get summary statistics and a histogram.
CATEGORICAL_INPUTS = (
    "female_ind",
    "single_ind",
    "married_ind",
    "separated_ind",
    "ca_resident_ind",
    "ny_resident_ind",
    "tx_resident_ind",
)
CONTINUOUS_INPUTS = tuple(
    name for name in MODEL_INPUTS if name not in CATEGORICAL_INPUTS
)

# Source tables.
CUSTOMERS = "bank_customer"
ACCOUNTS = "bank_accounts"
TRANSACTIONS = "bank_transactions"
SNAPSHOT = "feature_snapshot"
SNAPSHOT_SPLIT = "feature_split"
FEATURE_UPDATES = "feature_updates"
SCORER_LOG = "scorer_log"
LINEAR_MODELS = "linear_models"
MODEL_REGISTRY = "model_registry"
MODEL_FILES = "model_files"
MODEL_CANDIDATES = "model_candidates"
CARD_OPENINGS = "card_openings"

# Default names of output tables and views.
FEATURE_TABLE = "bank_features"
SPLIT_TABLE = "bank_features_split"
TRAIN_VIEW = "bank_features_train_v"
TEST_VIEW = "bank_features_test_v"
PREDICTIONS = "bank_predictions"

_FEATURE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in FEATURES.items())
SCHEMAS = {
    CUSTOMERS: """cust_id bigint, income decimal(18,2), age int, years_with_bank int,
        nbr_children int, gender string, marital_status int, state_code string""",
    ACCOUNTS: """acct_nbr bigint, cust_id bigint, acct_type string,
        starting_balance decimal(18,2), ending_balance decimal(18,2)""",
    TRANSACTIONS: """tran_id bigint, acct_nbr bigint, tran_date date, principal_amt decimal(18,2),
        interest_amt decimal(18,2), posted_at timestamp_ntz, memo string""",
    SNAPSHOT: f"cust_id bigint, {_FEATURE_FIELDS}",
    SNAPSHOT_SPLIT: "cust_id bigint, split_id int",
    FEATURE_UPDATES: f"update_id bigint, cust_id bigint, computed_at timestamp_ntz, {_FEATURE_FIELDS}",
    SCORER_LOG: """cust_id bigint, model_version string, scored_at timestamp_ntz, cc_acct_ind int,
        score_result string""",
    LINEAR_MODELS: """model_version string, term string, coefficient double,
        trained_at timestamp_ntz""",
    MODEL_REGISTRY: "model_version string, model_id string, model binary, deployed_at timestamp_ntz",
    MODEL_FILES: "model_version string, model_id string, model binary",
    MODEL_CANDIDATES: "model_version string, model_id string, model binary",
    CARD_OPENINGS: "opening_id bigint, cust_id bigint, opened_at timestamp_ntz",
}


def open_bank_warehouse(
    spark: SparkSession,
    source_dir: str | None,
    root: str | None = None,
    buckets: int = 0,
) -> Warehouse:
    """Open a warehouse over the bank's source tables, writing to `root` or a scratch directory.

    If `buckets` is set, all tables with one row per customer use the same bucketing.
    """
    return Warehouse(spark, root, source_dir, SCHEMAS, buckets=buckets)
