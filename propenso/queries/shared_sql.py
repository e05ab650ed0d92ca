"""DuckDB SQL fragments shared by the `*_sql` modules.

Those modules are reference implementations used to validate the Spark jobs independently, so they
favour simplicity over scalability.
"""

from collections.abc import Iterable

from propenso.banking import MODEL_INPUTS


def render_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Render the template for each value and join the results; tuples fill `{0}`, `{1}`, etc."""
    return separator.join(
        template.format(*(v if isinstance(v, tuple) else (v,))) for v in values
    )


def union_all_sql(template: str, values: Iterable) -> str:
    """Render one SELECT per value and combine them with UNION ALL."""
    return render_each(template, values, " UNION ALL ")


def build_split_sql(split_id: int) -> str:
    """Build a subquery for the snapshot rows assigned to `split_id` in the predefined split."""
    return f"""(SELECT f.* FROM feature_snapshot f JOIN feature_split s USING (cust_id)
        WHERE s.split_id = {split_id})"""


TRAINING_ROWS = build_split_sql(1)
TEST_ROWS = build_split_sql(2)

LATEST_UPDATES = """(SELECT * FROM feature_updates
    QUALIFY row_number() OVER (PARTITION BY cust_id ORDER BY computed_at DESC, update_id DESC) = 1)
"""

_COEFFICIENTS = render_each(
    "max(coefficient) FILTER (term = '{0}') AS {0}", ("intercept", *MODEL_INPUTS)
)
ALL_MODELS = f"""(SELECT model_version, max(trained_at) AS trained_at, {_COEFFICIENTS}
    FROM linear_models GROUP BY model_version)"""
LATEST_MODEL = (
    f"(SELECT * FROM {ALL_MODELS} ORDER BY trained_at DESC, model_version DESC LIMIT 1)"
)


def scored(relation: str, models_relation: str = LATEST_MODEL) -> str:
    """Build SQL that adds each model's version, probability and prediction (null if unscored)."""
    weighted_sum = render_each(
        "if(m.{0} IS NULL, 0, m.{0} * r.{0})", sorted(MODEL_INPUTS), " + "
    )
    return f"""(SELECT *, CAST(probability >= 0.5 AS INT) AS prediction FROM (
        SELECT r.*, m.model_version, 1 / (1 + exp(-(m.intercept + {weighted_sum}))) AS probability
        FROM {relation} r, {models_relation} m))"""


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a division expression that returns 0 for a zero denominator or a null operand."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


CONFUSION_COUNTS = render_each(
    "count(*) FILTER (cc_acct_ind = {1} AND prediction = {2}) AS {0}",
    [("tp", 1, 1), ("fp", 0, 1), ("fn", 1, 0), ("tn", 0, 0)],
)
_METRICS = [
    ("accuracy", safe_divide("tp + tn", "tp + fp + fn + tn")),
    ("recall", safe_divide("tp", "tp + fn")),
    ("precision", safe_divide("tp", "tp + fp")),
    ("f1_score", safe_divide("2 * tp", "2 * tp + fp + fn")),
]
METRICS = render_each('{1} AS "{0}"', _METRICS)
METRICS_AS_TEXT = render_each("printf('%.2f', {1}) AS \"{0}\"", _METRICS)


def build_statistics_sql(unpivoted_sql: str, group_key: str) -> str:
    """Build SQL for descriptive statistics of `x` by `group_key`.

    Rows with `present` = 0 are placeholders that keep empty columns in the result.
    """
    return f"""
    WITH cells AS ({unpivoted_sql}),
    centres AS (
        SELECT {group_key}, CAST(sum(present) - count(x) AS BIGINT) AS nulls, count(x) AS cnt,
            CAST(count(x) AS DOUBLE) AS n, min(x) AS low, max(x) AS high,
            if(min(x) = max(x), min(x), avg(x)) AS mean, sum(x) AS total, sum(x * x) AS uss
        FROM cells GROUP BY ALL),
    spreads AS (
        SELECT {group_key}, sum((x - mean) ** 2) AS css, sum((x - mean) ** 3) AS cubes,
            sum((x - mean) ** 4) AS fourths, sqrt(avg((x - mean) ** 2)) AS std
        FROM cells JOIN centres USING ({group_key}) GROUP BY ALL)
    SELECT {group_key}, nulls, cnt, low AS "min", high AS "max", mean, total AS "sum", uss, css,
        css / n AS var, std, std / sqrt(n) AS ste, 100 * std / nullif(mean, 0) AS cv,
        cubes / nullif(std ** 3, 0) * n / nullif((n - 1) * (n - 2), 0) AS skew,
        fourths / nullif(std ** 4, 0) * n * (n + 1) / nullif((n - 1) * (n - 2) * (n - 3), 0)
            - 3 * (n - 1) ** 2 / nullif((n - 2) * (n - 3), 0) AS kurt
    FROM centres JOIN spreads USING ({group_key})"""


def bins(unpivoted_sql: str, group_key: str) -> str:
    """Build SQL for histogram bins of `x` by `group_key`; `integral` flags integer columns."""
    return f"""(
    WITH spans AS (
        SELECT {group_key}, integral, min(x) AS low, max(x) AS high,
            CAST(CASE WHEN min(x) = max(x) THEN 1 WHEN integral THEN least(10, max(x) - min(x))
                ELSE 10 END AS INT) AS bins
        FROM ({unpivoted_sql}) WHERE x IS NOT NULL GROUP BY {group_key}, integral),
    exact AS (
        SELECT *, if(i = bins, high, low + i * ((high - low) / bins)) AS e
        FROM (SELECT *, unnest(range(bins + 1)) AS i FROM spans)),
    edges AS (
        SELECT {group_key}, i, bins, CASE WHEN integral THEN e
            WHEN i = 0 AND cents / 100 > low THEN (cents - 1) / 100
            WHEN i = bins AND cents / 100 < high THEN (cents + 1) / 100 ELSE cents / 100 END AS edge
        FROM (SELECT *, floor(100 * e + 0.5) AS cents FROM exact))
    SELECT {group_key}, CAST(i AS INT) AS bin, i = bins AS is_last, edge AS upper_edge,
        lag(edge) OVER (PARTITION BY {group_key} ORDER BY i) AS lower_edge
    FROM edges QUALIFY i > 0)"""


IN_BIN = "x >= lower_edge AND (x < upper_edge OR is_last AND x = upper_edge)"


def histograms(baseline_sql: str, observed_sql: str, group_key: str) -> str:
    """Build SQL that counts the `observed_sql` values in bins fitted on `baseline_sql`."""
    return f"""SELECT {group_key}, bin, lower_edge, upper_edge, count(*) FILTER ({IN_BIN}) AS row_count
        FROM {bins(baseline_sql, group_key)} LEFT JOIN ({observed_sql}) USING ({group_key}) GROUP BY ALL"""


def unpivot_columns(relation: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots columns into rows of `column_name`, `x`, `integral` and `present`."""
    return union_all_sql(
        f"""SELECT '{{0}}' AS column_name, CAST({{0}} AS DOUBLE) AS x,
            typeof({{0}}) IN ('INTEGER', 'BIGINT') AS integral, 1 AS present FROM {relation}
        UNION ALL SELECT '{{0}}', NULL, NULL, 0""",
        columns,
    )
