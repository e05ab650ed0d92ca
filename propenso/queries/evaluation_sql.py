"""DuckDB reference SQL for the logistic regression evaluation queries."""

from propenso.queries.shared_sql import (
    ALL_MODELS,
    CONFUSION_COUNTS,
    METRICS,
    METRICS_AS_TEXT,
    TEST_ROWS,
    TRAINING_ROWS,
    safe_divide,
    scored,
)

_JUDGED_TRAINING, _JUDGED_TEST = (
    f"(FROM {scored(relation)} WHERE probability IS NOT NULL AND cc_acct_ind IN (0, 1))"
    for relation in (TRAINING_ROWS, TEST_ROWS)
)

TEST_METRICS = (
    f"SELECT {METRICS_AS_TEXT}, * FROM (SELECT {CONFUSION_COUNTS} FROM {_JUDGED_TEST})"
)

METRICS_BY_VERSION = f"""
    SELECT *, {METRICS} FROM (
        SELECT model_version,
            count(*) FILTER (cc_acct_ind IN (0, 1) AND probability IS NULL) AS unscored, {CONFUSION_COUNTS}
        FROM (SELECT DISTINCT model_version FROM linear_models)
        LEFT JOIN {scored(TEST_ROWS, ALL_MODELS)} USING (model_version) GROUP BY model_version)"""

METRICS_BY_STATE = f"""
    SELECT *, {METRICS} FROM (SELECT state_code, {CONFUSION_COUNTS} FROM {_JUDGED_TEST} GROUP BY state_code)"""

OUTCOMES_BY_THRESHOLD = f"""
    SELECT *, {safe_divide("tp", "tp + fn")} AS sensitivity, {safe_divide("tn", "tn + fp")} AS specificity
    FROM (
        SELECT CAST(step AS INT) AS step, step / 20 AS threshold, {CONFUSION_COUNTS}
        FROM (
            SELECT step, cc_acct_ind, CAST(probability >= step / 20 AS INT) AS prediction
            FROM range(20) steps(step) LEFT JOIN {_JUDGED_TRAINING} ON true)
        GROUP BY step)"""


def _lift_sql(scored_relation: str) -> str:
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (ORDER BY probability DESC, cust_id) AS place,
            count(*) OVER () AS n
        FROM {scored_relation}),
    deciles AS (
        SELECT CAST(10 * (place - 1) // n + 1 AS INT) AS decile, count(*) AS customers,
            count(*) FILTER (cc_acct_ind = 1) AS positives, avg(probability) AS mean_probability
        FROM placed GROUP BY ALL)
    SELECT *, positives / customers AS actual_rate,
        actual_rate / nullif(sum(positives) OVER () / sum(customers) OVER (), 0) AS lift,
        sum(positives) OVER (ORDER BY decile) / nullif(sum(positives) OVER (), 0)
            AS cumulative_capture
    FROM deciles"""


LIFT_BY_DECILE = _lift_sql(_JUDGED_TEST)

_LATER_LABELS = """(SELECT cust_id, cc_acct_ind FROM feature_updates WHERE cc_acct_ind IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY computed_at DESC, update_id DESC) = 1)
"""
_PROSPECTS_WITH_LATER_LABELS = f"""(SELECT cust_id, probability, later.cc_acct_ind
    FROM {scored("feature_snapshot")} earlier JOIN {_LATER_LABELS} later USING (cust_id)
    WHERE earlier.cc_acct_ind = 0 AND probability IS NOT NULL)"""
OPENINGS_BY_DECILE = _lift_sql(_PROSPECTS_WITH_LATER_LABELS)

_PROSPECTS_WITH_NOTICE_LABELS = f"""(SELECT cust_id, probability, CAST(EXISTS (
        FROM card_openings o WHERE o.cust_id = p.cust_id AND opened_at >= DATE '2025-01-01') AS INT)
        AS cc_acct_ind
    FROM {scored("feature_snapshot")} p WHERE p.cc_acct_ind = 0 AND probability IS NOT NULL)"""
NOTICES_BY_DECILE = _lift_sql(_PROSPECTS_WITH_NOTICE_LABELS)
