"""DuckDB reference SQL for the data profiling queries."""

from collections.abc import Sequence

from propenso.banking import CATEGORICAL_INPUTS, CONTINUOUS_INPUTS, TARGET
from propenso.queries.features_sql import CUSTOMER_FEATURES
from propenso.queries.shared_sql import (
    IN_BIN,
    LATEST_UPDATES,
    TEST_ROWS,
    TRAINING_ROWS,
    bins,
    unpivot_columns,
    histograms,
    scored,
    union_all_sql,
    build_statistics_sql,
)

_TRAINING_CELLS = (
    f"WITH side AS {TRAINING_ROWS} {unpivot_columns('side', CONTINUOUS_INPUTS)}"
)
_TEST_CELLS = f"WITH side AS {TEST_ROWS} {unpivot_columns('side', CONTINUOUS_INPUTS)}"
_BINS = bins(_TRAINING_CELLS, "column_name")

TRAINING_STATISTICS = build_statistics_sql(_TRAINING_CELLS, "column_name")
NULL_COUNTS = f"SELECT column_name, nulls, cnt FROM ({TRAINING_STATISTICS})"
LOCATION = f'SELECT column_name, "min", "max", mean, "sum" FROM ({TRAINING_STATISTICS})'
DISPERSION = (
    f"SELECT column_name, uss, css, var, std, ste, cv FROM ({TRAINING_STATISTICS})"
)
SKEWNESS_AND_KURTOSIS = f"SELECT column_name, skew, kurt FROM ({TRAINING_STATISTICS})"

TRAINING_BINS = f"SELECT column_name, bin, lower_edge, upper_edge FROM {_BINS}"
TRAINING_HISTOGRAMS = histograms(_TRAINING_CELLS, _TRAINING_CELLS, "column_name")
TEST_HISTOGRAMS = f"""
    WITH placed AS (
        FROM ({_TEST_CELLS}) LEFT JOIN (
            SELECT column_name, max(bin) AS bins, min(lower_edge) AS low, max(upper_edge) AS high
            FROM {_BINS} GROUP BY ALL) USING (column_name))
    ({histograms(_TRAINING_CELLS, _TEST_CELLS, "column_name")})
    UNION ALL SELECT column_name, 0, NULL, low, count(*) FILTER (x < low)
    FROM placed WHERE bins > 0 GROUP BY column_name, low
    UNION ALL SELECT column_name, coalesce(bins + 1, 0), high, NULL,
        count(x) FILTER (x > high OR high IS NULL)
    FROM placed GROUP BY column_name, bins, high"""

CATEGORY_FREQUENCIES = f"WITH side AS {TRAINING_ROWS} " + union_all_sql(
    """SELECT '{0}' AS column_name, CAST({0} AS VARCHAR) AS category, count(*) AS frequency
    FROM side WHERE {0} IS NOT NULL GROUP BY {0}""",
    (*CATEGORICAL_INPUTS, TARGET),
)

LABELLED_CATEGORIES = f"""
    SELECT column_name, category,
        CASE WHEN column_name <> 'cc_acct_ind' THEN category WHEN category = '0' THEN 'false'
            WHEN category = '1' THEN 'true' ELSE category END AS category_label,
        if(column_name = 'cc_acct_ind', 'predictors', 'features') AS section, frequency
    FROM ({CATEGORY_FREQUENCIES})"""


def bucket_counts(
    relation: str,
    period: str = "NULL",
    training_relation: str = TRAINING_ROWS,
    continuous_columns: Sequence[str] = CONTINUOUS_INPUTS,
    categorical_columns: Sequence[str] = CATEGORICAL_INPUTS,
) -> str:
    """Build SQL that counts rows by `period` expression, column and training bin or category."""
    bins_sql = bins(
        f"WITH side AS {training_relation} {unpivot_columns('side', continuous_columns)}",
        "column_name",
    )
    select_template = f"SELECT {period} AS period, '{{0}}' AS column_name"
    continuous_sql = union_all_sql(
        f"{select_template}, CAST({{0}} AS DOUBLE) AS x FROM counted",
        continuous_columns,
    )
    categorical_sql = union_all_sql(
        f"{select_template}, CAST({{0}} AS VARCHAR) FROM counted", categorical_columns
    )
    return f"""(
    WITH counted AS (FROM {relation}), training_bins AS {bins_sql},
    buckets AS (
        SELECT period, v.column_name, CASE WHEN b.bin IS NOT NULL THEN CAST(b.bin AS VARCHAR)
            WHEN x < lowest THEN 'below' WHEN x IS NOT NULL THEN 'above' END AS bucket
        FROM ({continuous_sql}) v
        LEFT JOIN (SELECT column_name, lower_edge AS lowest FROM training_bins WHERE bin = 1) o
            ON o.column_name = v.column_name
        LEFT JOIN training_bins b ON b.column_name = v.column_name AND {IN_BIN}
        UNION ALL {categorical_sql})
    SELECT period, column_name, coalesce(bucket, 'null') AS bucket, count(*) AS row_count
    FROM buckets GROUP BY ALL)"""


def build_profile_sql(scored_relation: str) -> str:
    """Build SQL that profiles scored rows, reading the predicted class from `prediction`."""
    return f"""
    SELECT column_name, bucket, 'features' AS section, row_count FROM {bucket_counts(scored_relation)}
    UNION ALL
    SELECT 'cc_acct_ind', CAST(prediction AS VARCHAR), 'predictors', count(*)
    FROM {scored_relation} GROUP BY prediction"""


SCORING_PROFILE = build_profile_sql(
    f"(FROM {scored(LATEST_UPDATES)} WHERE probability IS NOT NULL)"
)

_MONTH = "CAST(date_trunc('month', computed_at) AS DATE)"
_UPDATES = "(SELECT DISTINCT * FROM feature_updates)"
MONTHLY_PROFILES = f"""
    SELECT period AS month_start, column_name, bucket, row_count
    FROM {bucket_counts(_UPDATES, _MONTH)}"""


def _build_drift_sql(monthly_counts_sql: str, training_counts_sql: str) -> str:
    """Build SQL for the population stability index (PSI) of monthly vs. training bucket counts."""
    return f"""
    WITH monthly AS (SELECT period AS month_start, * EXCLUDE (period) FROM {monthly_counts_sql}),
    sizes AS (
        SELECT month_start, column_name, CAST(sum(row_count) AS BIGINT) AS updates
        FROM monthly GROUP BY ALL),
    expected AS (
        SELECT month_start, column_name, bucket, row_count
        FROM sizes JOIN {training_counts_sql} USING (column_name)),
    shares AS (
        SELECT month_start, column_name, updates, n,
            greatest(coalesce(m.row_count, 0) / updates, 0.0001) AS a,
            greatest(coalesce(e.row_count, 0) / greatest(n, 1), 0.0001) AS t
        FROM monthly m FULL JOIN expected e USING (month_start, column_name, bucket)
        JOIN sizes USING (month_start, column_name), (SELECT count(*) AS n FROM {TRAINING_ROWS}))
    SELECT month_start, column_name, updates, sum((a - t) * ln(a / t)) FILTER (n > 0) AS psi
    FROM shares GROUP BY ALL"""


MONTHLY_DRIFT = _build_drift_sql(
    bucket_counts(_UPDATES, _MONTH), bucket_counts(TRAINING_ROWS)
)

_PREDICTION_BUCKET_ARGS = (scored(TRAINING_ROWS), ["probability"], ["prediction"])
MONTHLY_PREDICTION_DRIFT = _build_drift_sql(
    bucket_counts(scored(_UPDATES), _MONTH, *_PREDICTION_BUCKET_ARGS),
    bucket_counts(scored(TRAINING_ROWS), "NULL", *_PREDICTION_BUCKET_ARGS),
)

_RAW_CUSTOMER_BUCKET_COUNTS = bucket_counts(f"({CUSTOMER_FEATURES})", period="0")
POPULATION_SHIFT = f"""
    SELECT column_name, updates AS row_count, psi
    FROM ({_build_drift_sql(_RAW_CUSTOMER_BUCKET_COUNTS, bucket_counts(TRAINING_ROWS))})"""
