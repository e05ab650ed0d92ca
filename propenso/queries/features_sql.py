"""DuckDB reference SQL for the feature queries."""

from propenso.banking import (
    ACCOUNT_TYPES,
    ACTIVITY_FEATURES,
    FEATURES,
    MODEL_INPUTS,
    DEMOGRAPHIC_FEATURES,
    QUARTERS,
    RESIDENT_FLAGS,
    STATES,
)
from propenso.queries.shared_sql import LATEST_UPDATES, TRAINING_ROWS, render_each

_TYPES = list(ACCOUNT_TYPES.items())


def _impute_money(column: str, relation: str) -> str:
    return f"coalesce({column}, (SELECT median(CAST({column} AS DECIMAL(20, 3))) FROM {relation}))"


def _impute_integer(column: str, relation: str) -> str:
    return f"coalesce({column}, (SELECT CAST(trunc(median({column})) AS INT) FROM {relation}))"


def _impute_text(column: str, relation: str) -> str:
    return f"""coalesce({column}, (SELECT list({column} ORDER BY {column})[(count(*) + 1) // 2]
        FROM {relation} WHERE {column} IS NOT NULL))"""


def _bin(value_expr: str, column: str, relation: str, num_bins: int) -> str:
    low, high = (
        f"(SELECT CAST({agg_func}({column}) AS DOUBLE) FROM {relation})"
        for agg_func in ("min", "max")
    )
    bin_expr = f"floor((CAST({value_expr} AS DOUBLE) - {low}) * {num_bins} / ({high} - {low})) + 1"
    return f"""CAST(CASE WHEN {low} = {high} THEN 1
        WHEN {low} < {high} THEN greatest(1, least({num_bins}, {bin_expr})) END AS INT)"""


def _money_bin(column: str, relation: str, num_bins: int) -> str:
    return _bin(_impute_money(column, relation), column, relation, num_bins)


_PERSONAL_FLAGS = render_each(
    "if({0}, 1, 0) AS {1}_ind",
    [
        ("gender = 'M'", "male"),
        ("gender = 'F'", "female"),
        ("marital_status = 1", "single"),
        ("marital_status = 2", "married"),
        ("marital_status = 3", "separated"),
        ("marital_status = 4", "widower"),
    ],
)
_STATE = f"if(state_code IN {STATES}, state_code, 'OTHER') AS state_code"


def _transform_customers_sql(fit_relation: str) -> str:
    return f"""
    SELECT cust_id, income_bins, age_bins, tot_cust_years, tot_children, {_PERSONAL_FLAGS},
        {render_each("if(state_code = '{0}', 1, 0) AS {1}", RESIDENT_FLAGS.items())}, {_STATE}
    FROM (
        SELECT cust_id, {_money_bin("income", fit_relation, 100)} AS income_bins,
            {_bin(_impute_integer("age", fit_relation), "age", fit_relation, 10)} AS age_bins,
            {_impute_integer("years_with_bank", fit_relation)} AS tot_cust_years,
            {_impute_integer("nbr_children", fit_relation)} AS tot_children,
            {_impute_integer("marital_status", fit_relation)} AS marital_status,
            {_impute_text("gender", fit_relation)} AS gender, {_impute_text("state_code", fit_relation)} AS state_code
        FROM bank_customer)"""


def _with_unimputed_state(transformed_sql: str) -> str:
    return f"""SELECT t.* EXCLUDE (state_code), r.state_code
        FROM ({transformed_sql}) t
        JOIN (SELECT cust_id, {_STATE} FROM bank_customer) r USING (cust_id)"""


_FILLED_CUSTOMERS = _transform_customers_sql("bank_customer")
TRANSFORMED_CUSTOMERS = _with_unimputed_state(_FILLED_CUSTOMERS)
CUSTOMERS_FITTED_ON_ESTABLISHED = _with_unimputed_state(
    _transform_customers_sql("(FROM bank_customer WHERE years_with_bank >= 5)")
)

_BALANCE = "if({0}_acct_ind = 1, starting_balance + ending_balance, 0) AS {0}_bal"
TRANSFORMED_ACCOUNTS = f"""
    SELECT *, {render_each(_BALANCE, _TYPES)}
    FROM (
        SELECT acct_nbr, cust_id, {render_each("if(acct_type = '{1}', 1, 0) AS {0}_acct_ind", _TYPES)},
            {_impute_money("starting_balance", "bank_accounts")} AS starting_balance,
            {_impute_money("ending_balance", "bank_accounts")} AS ending_balance
        FROM bank_accounts)"""

BINNED_ACCOUNTS = f"""
    SELECT acct_nbr, {_money_bin("starting_balance", "bank_accounts", 20)} AS starting_bin,
        {_money_bin("ending_balance", "bank_accounts", 20)} AS ending_bin,
        CASE acct_type WHEN 'CK' THEN 'checking' WHEN 'SV' THEN 'savings'
            WHEN 'CC' THEN 'credit card' ELSE 'other' END AS product
    FROM bank_accounts"""

_QUARTER_FLAGS = render_each(
    "if(quarter(tran_date) = {0}, 1, 0) AS q{0}_trans", QUARTERS
)
_FLAGGED = f"""(SELECT *, CAST(month(tran_date) AS INT) AS tran_month, {_QUARTER_FLAGS},
    CAST(principal_amt AS DECIMAL(19, 2)) + interest_amt AS tran_amt FROM bank_transactions)"""

FLAGGED_TRANSACTIONS = f"""
    SELECT tran_id, acct_nbr, tran_month, {render_each("q{0}_trans", QUARTERS)}, tran_amt
    FROM {_FLAGGED}"""

FILLED_AMOUNTS = f"""
    SELECT tran_id, {_impute_money("principal_amt", "bank_transactions")} AS principal_amt,
        {_impute_money("interest_amt", "bank_transactions")} AS interest_amt,
        t.principal_amt IS NULL AS principal_missing, t.interest_amt IS NULL AS interest_missing
    FROM bank_transactions t"""

FILLED_CODES = f"""
    SELECT cust_id, {_impute_text("gender", "bank_customer")} AS gender,
        {_impute_text("state_code", "bank_customer")} AS state_code,
        c.gender IS NULL AS gender_missing, c.state_code IS NULL AS state_missing
    FROM bank_customer c"""

ACCOUNTS_FILLED_WITH_ZERO = """
    SELECT acct_nbr, coalesce(acct_type, '0') AS acct_type,
        coalesce(starting_balance, 0) AS starting_balance,
        coalesce(ending_balance, 0) AS ending_balance
    FROM bank_accounts"""

BINNED_AMOUNTS = f"""
    SELECT tran_id, {_money_bin("principal_amt", "bank_transactions", 100)} AS principal_bin,
        {_money_bin("interest_amt", "bank_transactions", 10)} AS interest_bin
    FROM bank_transactions"""

PERSONAL_FLAGS = f"SELECT cust_id, {_PERSONAL_FLAGS} FROM bank_customer"
RECODED_STATES = f"SELECT cust_id, {_STATE} FROM bank_customer"

_RANGES = render_each(
    "CAST(min({0}) AS DOUBLE) AS low_{0}, CAST(max({0}) AS DOUBLE) AS high_{0}",
    MODEL_INPUTS,
)
_SCALED = (
    "if(low_{0} = high_{0}, 0 * {0}, ({0} - low_{0}) / (high_{0} - low_{0})) AS {0}"
)
SCALED_INPUTS = f"""
    SELECT cust_id, {render_each(_SCALED, MODEL_INPUTS)}
    FROM feature_snapshot, (SELECT {_RANGES} FROM {TRAINING_ROWS})"""

DETAIL_ROWS = f"""
    SELECT c.cust_id AS cust_cust_id, a.cust_id AS acct_cust_id, a.acct_nbr, acct_type, tran_id,
        tran_date, {render_each("if(acct_type = '{1}', tran_amt, 0) AS {0}_tran_amt", _TYPES)}
    FROM bank_customer c
    LEFT JOIN bank_accounts a ON a.cust_id = c.cust_id
    LEFT JOIN {_FLAGGED} t ON t.acct_nbr = a.acct_nbr"""

ACCOUNT_ACTIVITY = f"""
    SELECT a.acct_nbr, cust_id, acct_type, count(tran_id) AS tran_cnt,
        sum(tran_amt) AS sum_tran_amt, avg(tran_amt) AS mean_tran_amt,
        max(tran_amt) AS max_tran_amt, max(tran_date) AS max_tran_date,
        {render_each("CAST(sum(q{0}_trans) AS BIGINT) AS sum_q{0}_trans", QUARTERS)}
    FROM bank_accounts a LEFT JOIN {_FLAGGED} t ON t.acct_nbr = a.acct_nbr GROUP BY ALL"""

_ACTIVITY = f"""{render_each("avg(if(a.acct_nbr IS NULL, 0, {0}_bal)) AS {0}_avg_bal", _TYPES)},
    {render_each("avg(if(a.{0}_acct_ind = 1, tran_amt, 0)) AS {0}_avg_tran_amt", _TYPES)},
    {render_each("CAST(sum(q{0}_trans) AS BIGINT) AS q{0}_trans_cnt", QUARTERS)}"""

_CUSTOMER_ROLLUP = f"""(
    SELECT c.cust_id, {render_each("max({0}) AS {0}", DEMOGRAPHIC_FEATURES)},
        {render_each("max(a.{0}_acct_ind) AS {0}_acct_ind", _TYPES)}, {_ACTIVITY},
        max(posted_at) AS last_posted_at
    FROM ({_FILLED_CUSTOMERS}) c
    LEFT JOIN ({TRANSFORMED_ACCOUNTS}) a ON a.cust_id = c.cust_id
    LEFT JOIN {_FLAGGED} t ON t.acct_nbr = a.acct_nbr
    GROUP BY c.cust_id)"""

CUSTOMER_FEATURES = f"SELECT * EXCLUDE (last_posted_at) FROM {_CUSTOMER_ROLLUP}"

FEATURES_AFTER_ALL_LOADS = f"""
    SELECT * EXCLUDE (last_posted_at), CAST(year(last_posted_at) AS INT) AS last_load
    FROM {_CUSTOMER_ROLLUP}"""

ACTIVE_CUSTOMERS = f"""
    SELECT cust_id, {", ".join(ACTIVITY_FEATURES)}, last_posted_at
    FROM {_CUSTOMER_ROLLUP} WHERE last_posted_at IS NOT NULL"""

YEAR_END_FEATURES = f"""
    SELECT as_of_year, c.cust_id, {_ACTIVITY}
    FROM (
        SELECT cust_id, as_of_year FROM bank_customer,
            (SELECT DISTINCT CAST(year(posted_at) AS INT) AS as_of_year FROM bank_transactions)) c
    LEFT JOIN ({TRANSFORMED_ACCOUNTS}) a ON a.cust_id = c.cust_id
    LEFT JOIN {_FLAGGED} t ON t.acct_nbr = a.acct_nbr AND year(posted_at) <= as_of_year
    GROUP BY as_of_year, c.cust_id"""

MERGED_FEATURES = f"""
    SELECT cust_id, {", ".join(FEATURES)}, update_id, computed_at FROM {LATEST_UPDATES}
    UNION ALL
    SELECT *, NULL, NULL FROM feature_snapshot ANTI JOIN feature_updates USING (cust_id)"""
