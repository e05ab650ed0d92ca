"""DuckDB reference SQL for the queries on the predefined train/test split."""

from propenso.banking import MODEL_INPUTS, TARGET
from propenso.queries.shared_sql import TEST_ROWS, TRAINING_ROWS, unpivot_columns

TRAIN_AND_TEST_ROWS = f"""
    SELECT 1 AS split_id, * FROM {TRAINING_ROWS} UNION ALL SELECT 2, * FROM {TEST_ROWS}"""

VIEW_SIZES = f"""
    SELECT 1 AS split_id, count(*) AS row_count FROM {TRAINING_ROWS}
    UNION ALL SELECT 2, count(*) FROM {TEST_ROWS}"""

_ROWS_BY_MEMBERSHIP = {
    "train": TRAINING_ROWS,
    "test": TEST_ROWS,
    "unassigned": """(FROM feature_snapshot
        WHERE cust_id NOT IN (SELECT cust_id FROM feature_split WHERE split_id IN (1, 2)))""",
    "departed": """(SELECT CAST(NULL AS INT) AS cc_acct_ind
        FROM feature_split ANTI JOIN feature_snapshot USING (cust_id))""",
}
MEMBERSHIP_COUNTS = " UNION ALL ".join(
    f"""SELECT '{membership}' AS membership, count(*) AS customers,
        count(*) FILTER (cc_acct_ind = 1) AS positives,
        count(*) FILTER (cc_acct_ind = 0) AS negatives,
        count(*) FILTER (cc_acct_ind IS NULL OR cc_acct_ind NOT IN (0, 1)) AS unlabelled
    FROM {relation}""" for membership, relation in _ROWS_BY_MEMBERSHIP.items()
)

_TRAIN, _TEST = (
    f"""(SELECT column_name, count(x) AS cnt, avg(x) AS mean, var_pop(x) AS var
        FROM ({unpivot_columns(relation, (*MODEL_INPUTS, TARGET))}) GROUP BY column_name)"""
    for relation in (TRAINING_ROWS, TEST_ROWS)
)
SPLIT_BALANCE = f"""
    SELECT column_name, a.cnt AS train_cnt, b.cnt AS test_cnt, a.mean AS train_mean,
        b.mean AS test_mean,
        (a.mean - b.mean) / nullif(sqrt((a.var + b.var) / 2), 0) AS std_difference
    FROM {_TRAIN} a JOIN {_TEST} b USING (column_name)"""
