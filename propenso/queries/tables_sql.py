"""DuckDB reference SQL for the basic table operations."""

from propenso.banking import ACCOUNT_TYPES, MODEL_INPUTS, QUARTERS
from propenso.queries.features_sql import DETAIL_ROWS, FLAGGED_TRANSACTIONS
from propenso.queries.scorer_log_sql import PARSED_SCORER_LOG
from propenso.queries.shared_sql import TEST_ROWS, TRAINING_ROWS, render_each

CUSTOMERS = "SELECT * FROM bank_customer"

CARD_ACCOUNTS = """
    SELECT acct_nbr, cust_id, state_code, ending_balance
    FROM bank_accounts JOIN bank_customer USING (cust_id) WHERE acct_type = 'CC'"""

OWNED_ACCOUNTS = "SELECT * FROM bank_accounts WHERE cust_id IS NOT NULL"
LABELLED_ROWS = "SELECT * FROM feature_snapshot WHERE cc_acct_ind IS NOT NULL"
LABELS = f"SELECT cust_id, cc_acct_ind FROM ({LABELLED_ROWS})"
TRAINING_VIEW = f"SELECT * FROM {TRAINING_ROWS}"
TEST_VIEW = f"SELECT * FROM {TEST_ROWS}"
TRAINING_KEYS = "SELECT * FROM feature_split WHERE split_id = 1"
MODEL_COLUMNS = (
    f"SELECT cust_id, {', '.join(MODEL_INPUTS)}, cc_acct_ind FROM feature_snapshot"
)

ACCOUNTS_WITH_BALANCE = """
    SELECT *, CAST(starting_balance AS DECIMAL(19, 2)) + ending_balance AS balance
    FROM bank_accounts"""

RENAMED_ATTRIBUTES = """
    SELECT cust_id, years_with_bank AS tot_cust_years, nbr_children AS tot_children
    FROM bank_customer"""

AMOUNTS = f"SELECT tran_id, tran_amt FROM ({FLAGGED_TRANSACTIONS})"
MONTHS = f"SELECT tran_id, tran_month FROM ({FLAGGED_TRANSACTIONS})"
QUARTER_FLAGS = f"SELECT tran_id, {render_each('q{0}_trans', QUARTERS)} FROM ({FLAGGED_TRANSACTIONS})"

_BALANCE_BY_TYPE_TEMPLATE = (
    "if(acct_type = '{1}', ending_balance, 0) AS {0}_ending_balance"
)
BALANCES_BY_TYPE = f"SELECT acct_nbr, {render_each(_BALANCE_BY_TYPE_TEMPLATE, ACCOUNT_TYPES.items())} FROM bank_accounts"

TRUNCATED_INCOMES = (
    "SELECT cust_id, CAST(trunc(income) AS BIGINT) AS whole_income FROM bank_customer"
)

CUSTOMERS_WITH_ACCOUNTS = """
    SELECT c.* RENAME (cust_id AS cust_cust_id), a.* RENAME (cust_id AS acct_cust_id)
    FROM bank_customer c LEFT JOIN bank_accounts a ON a.cust_id = c.cust_id"""

DETAIL_KEYS = f"SELECT cust_cust_id AS cust_id, acct_nbr, tran_id FROM ({DETAIL_ROWS})"
CUSTOMERS_WITH_VALID_PREDICTIONS = f"""
    SELECT * FROM feature_snapshot
    SEMI JOIN (FROM {PARSED_SCORER_LOG} WHERE outcome = 'kept') USING (cust_id)"""

ACCOUNTS_BY_OWNER = """
    SELECT cust_id, max(acct_type) AS max_acct_type, max(ending_balance) AS max_ending_balance,
        avg(ending_balance) AS mean_ending_balance, sum(ending_balance) AS sum_ending_balance
    FROM bank_accounts GROUP BY cust_id"""
