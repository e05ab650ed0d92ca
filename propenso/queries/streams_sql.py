"""DuckDB reference SQL for the streaming output tables that have no batch equivalent."""

from propenso.queries.scorer_log_sql import PARSED_SCORER_LOG
from propenso.queries.shared_sql import (
    CONFUSION_COUNTS,
    LATEST_UPDATES,
    safe_divide,
    scored,
)

LANDED_TRANSACTIONS = """
    SELECT t.*, a.cust_id, CASE WHEN t.acct_nbr IS NULL THEN 'null_account'
        WHEN a.acct_nbr IS NULL THEN 'unknown_account' ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT * FROM bank_transactions) t
    LEFT JOIN bank_accounts a ON a.acct_nbr = t.acct_nbr"""

LATEST_PREDICTIONS = f"""
    SELECT cust_id, update_id, computed_at, probability, prediction FROM {scored(LATEST_UPDATES)}"""

DAILY_QUALITY = f"""
    SELECT *, {safe_divide("tp + tn", "tp + fp + fn + tn")} AS accuracy FROM (
        SELECT model_version, CAST(scored_at AS DATE) AS score_date,
            count(*) FILTER (outcome <> 'kept') AS dropped,
            count(*) FILTER (outcome = 'kept' AND coalesce(cc_acct_ind NOT IN (0, 1), true))
                AS unlabelled,
            {CONFUSION_COUNTS}
        FROM {PARSED_SCORER_LOG} GROUP BY ALL)"""
