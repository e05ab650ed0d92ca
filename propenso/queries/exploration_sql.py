"""DuckDB reference SQL for the exploration queries that return exact results."""

from propenso.plans.exploration import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from propenso.queries.shared_sql import (
    unpivot_columns,
    histograms,
    union_all_sql,
    build_statistics_sql,
)

_KEY = "table_name, column_name"
_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, * FROM ({unpivot_columns(table, columns)})"
    for table, columns in NUMERIC_COLUMNS.items()
)

RAW_STATISTICS = build_statistics_sql(_CELLS, _KEY)
RAW_HISTOGRAMS = histograms(_CELLS, _CELLS, _KEY)

RAW_FREQUENCIES = union_all_sql(
    """SELECT '{0}' AS table_name, '{1}' AS column_name, CAST({1} AS VARCHAR) AS category,
        count(*) AS frequency, count(*) / (SELECT count(*) FROM {0}) AS share
    FROM {0} WHERE {1} IS NOT NULL GROUP BY {1}""",
    [
        (table, column)
        for table, columns in CATEGORICAL_COLUMNS.items()
        for column in columns
    ],
)

_HAS_TRANSACTIONS = "EXISTS (FROM bank_transactions t WHERE t.acct_nbr = a.acct_nbr)"
_CUSTOMER_ACCOUNTS = "FROM bank_accounts a WHERE a.cust_id = c.cust_id"
_FAILURE_CONDITIONS = {
    "bank_customer c": {
        "customer_no_account": f"NOT EXISTS ({_CUSTOMER_ACCOUNTS})",
        "customer_no_transaction": f"NOT EXISTS ({_CUSTOMER_ACCOUNTS} AND {_HAS_TRANSACTIONS})",
    },
    "bank_accounts a": {
        "account_null_owner": "cust_id IS NULL",
        "account_unknown_owner": """cust_id IS NOT NULL
            AND cust_id NOT IN (SELECT cust_id FROM bank_customer)""",
        "account_unlisted_type": "acct_type IS NULL OR acct_type NOT IN ('CK', 'SV', 'CC')",
        "account_no_transaction": f"NOT {_HAS_TRANSACTIONS}",
    },
    "bank_transactions": {
        "transaction_null_account": "acct_nbr IS NULL",
        "transaction_unknown_account": """acct_nbr IS NOT NULL
            AND acct_nbr NOT IN (SELECT acct_nbr FROM bank_accounts)""",
        "transaction_null_date": "tran_date IS NULL",
        "transaction_null_amount": "principal_amt IS NULL OR interest_amt IS NULL",
    },
    "(SELECT row_number() OVER (PARTITION BY tran_id) AS delivery FROM bank_transactions)": {
        "transaction_repeated": "delivery > 1",
    },
}
INTEGRITY_REPORT = union_all_sql(
    """SELECT '{0}' AS check_name, (SELECT count(*) FROM {1}) AS rows_checked,
        (SELECT count(*) FROM {1} WHERE {2}) AS rows_failed""",
    [
        (name, relation, condition)
        for relation, checks in _FAILURE_CONDITIONS.items()
        for name, condition in checks.items()
    ],
)
