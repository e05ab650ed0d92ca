"""DuckDB reference SQL for the scorer log queries."""

from propenso.queries.shared_sql import (
    CONFUSION_COUNTS,
    METRICS,
    METRICS_AS_TEXT,
    safe_divide,
)

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

PARSED_SCORER_LOG = rf"""(
    WITH documents AS (
        SELECT *, if(json_valid(score_result), score_result, NULL) AS document FROM scorer_log),
    fields AS (
        SELECT *, json_type(document, '$.predicted_cc_acct_ind') AS kind,
            trim(document ->> '$.predicted_cc_acct_ind', ' ') AS spelling,
            if(json_type(document, '$.probability_1') IN {_JSON_NUMERIC_TYPES},
                try_cast(document ->> '$.probability_1' AS DOUBLE), NULL) AS chance
        FROM documents),
    classes AS (
        SELECT *, if(kind IN {_JSON_NUMERIC_TYPES} OR regexp_full_match(spelling, '[+-]?(\d+\.?\d*|\.\d+)'),
            try_cast(spelling AS DOUBLE), NULL) AS class
        FROM fields)
    SELECT cust_id, model_version, scored_at, cc_acct_ind, score_result,
        CASE class WHEN 0 THEN 0 WHEN 1 THEN 1 END AS prediction,
        if(chance BETWEEN 0 AND 1, chance, NULL) AS probability,
        CASE WHEN coalesce(score_result, '') = '' THEN 'no_payload'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(kind, 'NULL') = 'NULL' THEN 'no_class'
            WHEN prediction IS NULL THEN 'illegal_class' ELSE 'kept' END AS outcome
    FROM classes)"""

VALID_PREDICTIONS = f"""
    SELECT cust_id, model_version, scored_at, cc_acct_ind AS y_test, prediction AS y_pred
    FROM {PARSED_SCORER_LOG} WHERE outcome = 'kept'"""

ROWS_WITH_VALID_CLASS = f"""
    SELECT * EXCLUDE (prediction, probability, outcome) FROM {PARSED_SCORER_LOG} WHERE outcome = 'kept'"""

EXTRACTED_FIELDS = f"""
    SELECT cust_id, model_version, prediction AS y_pred, probability FROM {PARSED_SCORER_LOG}"""

OUTCOME_COUNTS = f"""
    SELECT model_version, outcome, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
    FROM {PARSED_SCORER_LOG} GROUP BY model_version, outcome"""

CONFUSION_MATRICES = f"""
    SELECT model_version, actual, predicted,
        count(*) FILTER (cc_acct_ind = actual AND prediction = predicted) AS row_count
    FROM {PARSED_SCORER_LOG}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted) GROUP BY ALL"""

_CONFUSION_COUNTS = f"(SELECT model_version, {CONFUSION_COUNTS} FROM {PARSED_SCORER_LOG} GROUP BY model_version)"
_MODEL_METRICS = f"(SELECT model_version, {METRICS} FROM {_CONFUSION_COUNTS})"

METRICS_REPORT = f"SELECT model_version, tp + fp + fn + tn AS n, {METRICS_AS_TEXT} FROM {_CONFUSION_COUNTS}"
PUBLISHED_METRICS = f"""
    SELECT model_version, n, accuracy AS "Accuracy", recall AS "Recall", "precision" AS "Precision",
        f1_score AS "f1-score"
    FROM ({METRICS_REPORT})"""
ACCURACY = f"SELECT model_version, accuracy FROM {_MODEL_METRICS}"
RECALL = f"SELECT model_version, recall FROM {_MODEL_METRICS}"
PRECISION = f'SELECT model_version, "precision" FROM {_MODEL_METRICS}'
F1_SCORE = f"SELECT model_version, f1_score FROM {_MODEL_METRICS}"

_LABELLED_SCORES = f"(FROM {PARSED_SCORER_LOG} WHERE cc_acct_ind IN (0, 1) AND probability IS NOT NULL)"

THRESHOLD_CURVES = f"""
    WITH steps AS (
        SELECT model_version, row_number() OVER downward AS step, probability AS threshold,
            CAST(sum(sum(cc_acct_ind)) OVER downward AS BIGINT) AS tp,
            CAST(sum(sum(1 - cc_acct_ind)) OVER downward AS BIGINT) AS fp
        FROM {_LABELLED_SCORES} GROUP BY model_version, probability
        WINDOW downward AS (PARTITION BY model_version ORDER BY probability DESC))
    SELECT *, {safe_divide("tp", "max(tp) OVER (PARTITION BY model_version)")} AS recall,
        {safe_divide("fp", "max(fp) OVER (PARTITION BY model_version)")} AS false_positive_rate,
        {safe_divide("tp", "tp + fp")} AS "precision"
    FROM steps"""

CLASS_SEPARATION = f"""
    WITH midranks AS (
        SELECT *, rank() OVER (PARTITION BY model_version ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_version, probability) - 1) / 2 AS midrank
        FROM {_LABELLED_SCORES}),
    sums AS (
        SELECT model_version, count(*) FILTER (cc_acct_ind = 1) AS positives,
            count(*) FILTER (cc_acct_ind = 0) AS negatives,
            sum(midrank) FILTER (cc_acct_ind = 1) AS rank_sum
        FROM midranks GROUP BY model_version),
    gaps AS (
        SELECT model_version, max(abs(recall - false_positive_rate)) AS gap
        FROM ({THRESHOLD_CURVES}) GROUP BY model_version)
    SELECT model_version, positives, negatives,
        (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
        if(positives > 0 AND negatives > 0, gap, NULL) AS ks
    FROM sums JOIN gaps USING (model_version)"""

BEST_THRESHOLDS = f"""
    WITH steps AS (
        SELECT model_version, threshold, tp, fp,
            max(tp) OVER (PARTITION BY model_version) - tp AS fn,
            max(fp) OVER (PARTITION BY model_version) - fp AS tn
        FROM ({THRESHOLD_CURVES}))
    FROM (SELECT *, {METRICS} FROM steps)
    QUALIFY rank() OVER (PARTITION BY model_version ORDER BY f1_score DESC, threshold DESC) = 1"""

CALIBRATION_BANDS = f"""
    SELECT model_version, CAST(least(floor(probability * 10) + 1, 10) AS INT) AS band,
        count(*) AS row_count, avg(probability) AS mean_probability,
        avg(cc_acct_ind) AS actual_rate, avg((probability - cc_acct_ind) ** 2) AS brier_score
    FROM {_LABELLED_SCORES} GROUP BY ALL"""
