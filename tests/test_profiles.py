"""Tests for statistics, histograms, sketches and profile documents."""

import json
from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from propenso.banking import ACTIVITY_FEATURES, MODEL_INPUTS, TARGET
from propenso.operators.histograms import Buckets, bin_edges
from propenso.operators.profiles import Profile, ColumnRoles, stability_index
from propenso.operators.statistics import (
    approximate_distinct,
    approximate_quantiles,
    count_distinct_ids,
    describe,
)
from propenso.queries import exploration, profiles, profiles_sql
from propenso.queries.shared_sql import TEST_ROWS, TRAINING_ROWS
from tests.support.compare import assert_rows, fetch_records

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["regular", "awkward", "hollow", "empty"], indirect=True
)


def test_known_statistics_of_an_age_distribution(frame):
    # Customer counts for age bins 1 to 10, and the expected mean, variance, skewness and kurtosis.
    counts = [504, 1023, 948, 1088, 1157, 1043, 794, 457, 321, 113]
    expected = (4.7022019334, 5.07297044687, 0.232832685678, -0.728882598335)
    df = frame(
        "x int", [(age,) for age, count in enumerate(counts, 1) for _ in range(count)]
    )
    assert_rows(describe(df, ["x"]).select("mean", "var", "skew", "kurt"), [expected])
    histogram_df = Buckets.fit(df, ["x"]).histograms(df).select("bin", "row_count")
    assert_rows(histogram_df, enumerate([*counts[:8], sum(counts[8:])], 1))


def test_constant_column_has_zero_variance_and_null_skewness_and_kurtosis(spark):
    [row] = describe(
        spark.range(0, 1001, 1, 7).selectExpr("0.1D AS x"), ["x"]
    ).collect()
    assert (row["var"], row.cv, row.skew, row.kurt) == (0, 0, None, None)


@pytest.mark.parametrize(
    "low, high, integral, expected",
    [
        (None, None, True, []),
        (3.0, 3.0, True, [3, 3]),
        (0.0, 3.0, True, [0, 1, 2, 3]),
        (0.0, 25.0, True, [2.5 * step for step in range(11)]),
        (1.004, 1.004, False, [1.0, 1.01]),
        (-0.004, 0.996, False, [-0.01, *(step / 10 for step in range(1, 11))]),
    ],
)
def test_bin_edges(low, high, integral, expected):
    assert bin_edges(low, high, integral) == expected


def test_bins_boundary_interior_and_out_of_range_values(frame):
    df = frame("x double, y double", [(x, x) for x in (-0.1, 0, 1, 1.5, 2, 2.1, None)])
    assert_rows(
        Buckets({"x": [0.0, 1.0, 1.0, 2.0], "y": []}).count(df),
        [
            ("x", "below", 1),
            ("x", "1", 1),
            ("x", "3", 3),
            ("x", "above", 1),
            ("x", "null", 1),
        ]
        + [("y", "above", 6), ("y", "null", 1)],
    )


@parametrize_datasets
def test_training_profile_matches_reference_queries(spark, folder):
    rows = profiles.profile_training(spark, folder).collect()
    assert [row.column_name for row in rows] == [*MODEL_INPUTS, TARGET]
    assert [row.section for row in rows] == ["features"] * len(MODEL_INPUTS) + [
        "predictors"
    ]
    assert {row.num_rows for row in rows} == {len(fetch_records(folder, TRAINING_ROWS))}
    column_stats = {
        r.pop("column_name"): r
        for r in fetch_records(folder, profiles_sql.TRAINING_STATISTICS)
    }
    all_bins = fetch_records(
        folder, f"FROM ({profiles_sql.TRAINING_HISTOGRAMS}) ORDER BY bin"
    )
    all_levels = fetch_records(folder, profiles_sql.LABELLED_CATEGORIES)
    for column, _, column_type, _, entry_json in rows:
        entry = json.loads(entry_json)
        assert (entry.pop("type"), entry.pop("group")) == (column_type, "default")
        if column in column_stats:
            bins = [b for b in all_bins if b["column_name"] == column]
            assert entry["statistics"].pop("histogram") == {
                "edges": [b["lower_edge"] for b in bins]
                + [b["upper_edge"] for b in bins[-1:]],
                "values": [b["row_count"] for b in bins],
            }
            expected = {
                k: v for k, v in column_stats[column].items() if (k, v) != ("nulls", 0)
            }
            assert (column_type, entry) == (
                "continuous",
                {"statistics": pytest.approx(expected)},
            )
        else:
            levels = {
                r["category"]: r for r in all_levels if r["column_name"] == column
            }
            assert column_type == "categorical"
            assert entry == {
                "category_dictionary": {level: level for level in levels},
                "category_labels": {
                    level: r["category_label"] for level, r in levels.items()
                },
                "ordinal": False,
                "statistics": {
                    "frequency": {level: r["frequency"] for level, r in levels.items()}
                },
            }


def test_profile_reuses_baseline_roles_and_bin_edges(frame):
    schema = "x int, y string"
    roles = ColumnRoles(["x"], ["y"], ["y"], {"y": {"n": "no"}})
    baseline = Profile.of(frame(schema, [(0, "n"), (2, "y")]), roles)
    profile = Profile.of(
        frame(schema, [(-1, "n"), (1, "n"), (9, None)]), baseline.roles(), baseline
    )
    histogram = profile.document["features"]["x"]["statistics"]["histogram"]
    assert histogram == {"edges": [0, 1, 2], "values": [0, 1], "below": 1, "above": 1}
    assert profile.document["predictors"]["y"]["category_labels"] == {"n": "no"}
    assert profile.num_rows == 3


def test_profile_rejects_high_cardinality_categorical_column(spark):
    with pytest.raises(ValueError, match="too many categories"):
        Profile.of(spark.range(50), ColumnRoles(["id"], [], ["id"]), max_buckets=10)


def test_equal_distributions_have_no_drift(frame):
    df = frame(
        "month int, x int", [(month, x % 5) for month in (1, 2) for x in range(12)]
    )
    drift_df = stability_index(
        df, Profile.of(df, ColumnRoles(["x"], [], [])), ["month"]
    )
    assert_rows(drift_df, [(1, "x", 12, 0.0), (2, "x", 12, 0.0)], tolerance=0)


def test_distinct_ids_are_counted_exactly(frame):
    ids = [*range(-130, 130), *range(60, 70), 2**63 - 1, -(2**63), 2**40]
    count_df = count_distinct_ids(frame("id bigint", zip([*ids, None])), "id", "n")
    assert_rows(count_df, [(len(set(ids)),)])


def assert_near_rank(values, percentile, count, estimate):
    values, quantile = (
        sorted(float(value) for value in values if value is not None),
        percentile / 100,
    )
    assert count == len(values)
    if not values:
        assert estimate is None
        return
    assert values[0] <= estimate <= values[-1]
    assert bisect_left(values, estimate) <= (quantile + 0.001) * count + 1
    assert count - bisect_right(values, estimate) <= (1 - quantile + 0.001) * count + 1


@parametrize_datasets
def test_approximate_fill_values(spark, folder):
    rows = exploration.approx_fill_medians(spark, folder).collect()
    assert len(rows) == 8
    for table, column, null_count, count, estimate in rows:
        values = [
            row[column]
            for row in fetch_records(folder, f"SELECT {column} FROM {table}")
        ]
        assert null_count == values.count(None)
        assert_near_rank(values, 50, count, estimate)


@parametrize_datasets
def test_approximate_quantiles_per_label(spark, folder):
    labelled_rows = fetch_records(
        folder, "FROM feature_snapshot WHERE cc_acct_ind IN (0, 1)"
    )
    rows = exploration.approx_feature_quantiles(spark, folder).collect()
    assert len(rows) == len(ACTIVITY_FEATURES) * 7 * len(
        {row[TARGET] for row in labelled_rows}
    )
    for column, label, *stats in rows:
        assert_near_rank(
            [row[column] for row in labelled_rows if row[TARGET] == label], *stats
        )


@parametrize_datasets
def test_approximate_distinct_counts(spark, folder):
    rows = exploration.approx_distinct_values(spark, folder).collect()
    assert len(rows) == 20
    for table, column, count, estimate in rows:
        query = f"SELECT count({column}) AS n, count(DISTINCT {column}) AS different FROM {table}"
        [exact] = fetch_records(folder, query)
        assert count == exact["n"]
        assert abs(estimate - exact["different"]) <= max(2, 0.05 * exact["different"])


def test_sketches_stay_accurate_after_compression(spark):
    num_rows = 2_000_000
    df = spark.range(0, num_rows, 1, 16)
    for row in approximate_quantiles(df, ["id"], [1, 50, 99]).collect():
        assert abs(row.estimate - num_rows * row.pct / 100) < 0.001 * num_rows
    assert approximate_distinct(df, ["id"]).first().distinct_estimate == pytest.approx(
        num_rows, 0.05
    )


def test_coefficient_of_variation_is_null_when_decimals_sum_to_zero(frame):
    amounts_df = frame(
        "x decimal(18,2)", zip(map(Decimal, ["0.10", "0.20", "-0.30"]))
    ).coalesce(1)
    assert_rows(
        describe(amounts_df, ["x"]).select("sum", "mean", "cv"), [(0.0, 0.0, None)], 0
    )


def test_histogram_counts_include_test_values_outside_training_bins(spark, tiny):
    counts_df = profiles.histogram_counts(spark, tiny)
    rows = fetch_records(tiny, TEST_ROWS)
    for name, total in counts_df.groupBy("column_name").sum("row_count").collect():
        assert total == sum(row[name] is not None for row in rows)
    assert not counts_df.filter("upper_edge IS NULL AND row_count > 0").isEmpty()


def test_shared_scan_group_profiles_match_individual_profiles(frame):
    """Groups 0 and 1 share bin edges, 2 has different edges, 3 has a baseline and 4 is empty."""
    values = {
        0: [1.0, 2.0, 9.0, None],
        1: [1.0, 9.0],
        2: [5.0, 50.0],
        3: [-4.0, 3.0],
        7: [0.0],
    }
    rows = [
        (group, x, i % 2 or None)
        for group in values
        for i, x in enumerate(values[group])
    ]
    df = frame("model int, x double, flag int", rows).coalesce(1)
    roles = ColumnRoles(["x"], ["flag"], ["flag"])
    baselines = dict.fromkeys(range(5)) | {3: Profile.of(df.filter("model = 0"), roles)}
    expected = {
        n: Profile.of(df.filter(df.model == n), roles, baselines[n]) for n in baselines
    }
    assert Profile.of_groups(df, "model", roles, baselines) == expected
    assert [profile.num_rows for profile in expected.values()] == [4, 2, 2, 2, 0]
    with pytest.raises(ValueError, match="too many categories"):
        Profile.of_groups(df, "model", roles, baselines, max_buckets=5)
