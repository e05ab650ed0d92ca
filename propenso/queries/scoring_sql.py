"""DuckDB reference SQL for the logistic scoring queries."""

from propenso.banking import MODEL_INPUTS
from propenso.queries.features_sql import CUSTOMER_FEATURES
from propenso.queries.shared_sql import (
    ALL_MODELS,
    LATEST_MODEL,
    TEST_ROWS,
    TRAINING_ROWS,
    scored,
    union_all_sql,
)

_SCORED = f"(FROM {scored('feature_snapshot')} WHERE probability IS NOT NULL)"

PREDICTIONS = f"SELECT cust_id, probability, prediction FROM {_SCORED}"
STORED_PREDICTIONS = (
    f"SELECT cust_id, probability, prediction AS cc_acct_ind FROM {_SCORED}"
)

_FIRST_MODEL = f"(FROM {ALL_MODELS} ORDER BY trained_at, model_version LIMIT 1)"
PREDICTIONS_OF_FIRST_MODEL = f"""
    SELECT cust_id, probability, prediction
    FROM {scored("feature_snapshot", _FIRST_MODEL)} WHERE probability IS NOT NULL"""

LABELLED_PREDICTIONS = f"""
    SELECT cust_id, cc_acct_ind, probability, prediction AS pred_cc_acct_ind
    FROM {scored(TEST_ROWS)} WHERE probability IS NOT NULL"""

PREDICTIONS_FROM_RAW = f"""
    SELECT cust_id, cc_acct_ind AS has_card, probability, prediction
    FROM {scored(f"({CUSTOMER_FEATURES})")}"""

_NULL_INPUTS = union_all_sql(
    "SELECT cust_id, '{0}' AS term FROM feature_snapshot WHERE {0} IS NULL",
    MODEL_INPUTS,
)
UNSCORED_CUSTOMERS = f"""
    SELECT cust_id, CAST(count(*) AS INT) AS null_count,
        string_agg(term, ',' ORDER BY term) AS null_inputs
    FROM ({_NULL_INPUTS}) JOIN linear_models USING (term)
    WHERE model_version = (SELECT model_version FROM {LATEST_MODEL}) GROUP BY cust_id"""

_DEVIATIONS_FROM_MEAN = union_all_sql(
    """SELECT cust_id, probability, '{0}' AS term, {0} - (SELECT avg({0}) FROM training) AS distance
    FROM customers""",
    MODEL_INPUTS,
)
TOP_REASON_CODES = f"""
    WITH customers AS MATERIALIZED {_SCORED}, training AS MATERIALIZED {TRAINING_ROWS},
    contributions AS (
        SELECT cust_id, probability, term, coefficient * distance AS contribution
        FROM ({_DEVIATIONS_FROM_MEAN}) JOIN linear_models USING (term)
        WHERE model_version = (SELECT model_version FROM {LATEST_MODEL}))
    SELECT cust_id, probability, CAST(row_number()
        OVER (PARTITION BY cust_id ORDER BY contribution DESC, term) AS INT) AS place,
        term AS "input", contribution
    FROM contributions WHERE contribution > 0 QUALIFY place <= 3"""

TOP_PROSPECTS = f"""
    SELECT cust_id, state_code, CAST(row_number()
        OVER (PARTITION BY state_code ORDER BY probability DESC, cust_id) AS INT) AS place,
        probability
    FROM {_SCORED} WHERE cc_acct_ind = 0 QUALIFY place <= 100"""

PROPENSITY_RANKS = f"""
    SELECT cust_id, probability, rank() OVER (ORDER BY probability DESC) AS propensity_rank,
        CAST(100 * (propensity_rank - 1) // count(*) OVER () + 1 AS INT) AS top_percent
    FROM {_SCORED}"""
