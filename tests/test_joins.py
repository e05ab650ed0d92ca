"""Tests that salted left joins match plain joins and spread skewed keys across partitions."""

import pytest

from propenso.operators import joins
from propenso.operators.joins import (
    hint_hash_join_if_small,
    heavy_keys,
    left_join,
    lookup_join,
)
from tests.support.compare import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(autouse=True)
def small_keys_count_as_heavy(monkeypatch):
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 100)


@pytest.fixture
def entries(spark):
    """Return skewed rows: half are duplicates on key 7, and some have null or unmatched keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 5 > 0 THEN id % 300 END AS k"
    return spark.range(0, 20_000, 1, 24).selectExpr(
        key_expr, "if(id % 2 = 0, 0, id) AS note"
    )


@pytest.fixture
def owners(frame):
    rows = [(key, -key) for key in range(250)] + [(7, 1), (None, 2), (None, 3)]
    return frame("k bigint, note bigint", rows)


def test_detects_only_the_skewed_key(entries):
    assert heavy_keys(entries, "k") == [7]
    assert heavy_keys(entries.filter("false"), "k") == []


def assert_plain_and_balanced(joined_df, left_df, right_df):
    assert joined_df.columns == ["a_k", "a_note", "b_k", "b_note"]
    assert_rows(
        joined_df, left_df.join(right_df, left_df.k == right_df.k, "left").collect()
    )
    partition_sizes = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 0.25 * sum(
        size for _, size in partition_sizes
    )


@pytest.mark.parametrize(
    "bound, method", [(300, "ShuffledHashJoin"), (10**12, "SortMergeJoin")]
)
def test_one_to_many(owners, entries, bound, method):
    joined_df = left_join(
        hint_hash_join_if_small(owners, bound), entries, "k", ("a", "b")
    )
    assert method in get_physical_plan(joined_df)
    assert_plain_and_balanced(joined_df, owners, entries)


def test_many_to_one_tolerates_keys_misidentified_as_skewed(owners, entries):
    joined_df = lookup_join(entries, owners, "k", [7, 11, 999], ("a", "b"))
    assert_plain_and_balanced(joined_df, entries, owners)
