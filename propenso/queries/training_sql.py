"""DuckDB queries for the training diagnostics that can be expressed in SQL."""

from propenso.banking import MODEL_INPUTS, NUMERIC_FEATURES
from propenso.queries.shared_sql import TRAINING_ROWS, union_all_sql

_LEAKAGE_STATS_TEMPLATE = """SELECT '{0}' AS column_name, count(*) AS cnt,
        if(min({0}) < max({0}) AND min(cc_acct_ind) < max(cc_acct_ind),
            corr({0}, cc_acct_ind), NULL) AS correlation,
        count(*) FILTER ({0} <> 0 AND cc_acct_ind = 1) AS nonzero_positives,
        count(*) FILTER ({0} <> 0 AND cc_acct_ind = 0) AS nonzero_negatives
    FROM labelled WHERE {0} IS NOT NULL"""

LEAKAGE_SCREEN = f"""
    WITH labelled AS (FROM {TRAINING_ROWS} WHERE cc_acct_ind IN (0, 1))
    SELECT *, (nonzero_positives = 0) <> (nonzero_negatives = 0) AS one_sided
    FROM ({union_all_sql(_LEAKAGE_STATS_TEMPLATE, NUMERIC_FEATURES)})"""

_LABELLED_UNPIVOT_TEMPLATE = (
    "SELECT '{0}' AS column_name, CAST({0} AS DOUBLE) AS x, cc_acct_ind FROM labelled"
)
WEIGHTS_OF_EVIDENCE = f"""
    WITH labelled AS (FROM {TRAINING_ROWS} WHERE cc_acct_ind IN (0, 1)),
    cells AS ({union_all_sql(_LABELLED_UNPIVOT_TEMPLATE, MODEL_INPUTS)}),
    fifths AS (
        SELECT *, 5 * (rank() OVER (PARTITION BY column_name, x = 0 ORDER BY x) - 1)
            // count(*) OVER (PARTITION BY column_name, x = 0) AS fifth
        FROM cells),
    numbered AS (
        SELECT *, CAST(x <> 0 AS INT)
            * dense_rank() OVER (PARTITION BY column_name, x = 0 ORDER BY fifth) AS number
        FROM fifths),
    classes AS (
        SELECT column_name, coalesce(CAST(number AS VARCHAR), 'null') AS bucket,
            count(*) FILTER (cc_acct_ind = 1) AS positives,
            count(*) FILTER (cc_acct_ind = 0) AS negatives, max(x) AS upper_edge
        FROM numbered GROUP BY ALL),
    shares AS (
        SELECT *, (2 * positives + 1) / sum(2 * positives + 1) OVER one_column AS p,
            (2 * negatives + 1) / sum(2 * negatives + 1) OVER one_column AS q
        FROM classes WINDOW one_column AS (PARTITION BY column_name))
    SELECT * EXCLUDE (p, q, upper_edge), ln(p / q) AS weight,
        sum((p - q) * ln(p / q)) OVER (PARTITION BY column_name) AS information_value, upper_edge
    FROM shares"""
