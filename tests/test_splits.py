"""Check that train/test splits are balanced, complete, deterministic and stable once stored."""

import math
from collections import Counter

import pytest

from propenso.banking import (
    FEATURE_TABLE,
    SNAPSHOT,
    SPLIT_TABLE,
    TEST_VIEW,
    TRAIN_VIEW,
    open_bank_warehouse,
)
from propenso.operators.splits import assign_exact_split, assign_split
from propenso.plans.split import extend_split, store_split
from propenso.queries import splits
from tests.support.compare import assert_rows, get_physical_plan, fetch_records
from tests.support.tables import write_tables


def load_labels(folder):
    query = "SELECT cust_id, cc_acct_ind FROM feature_snapshot WHERE cc_acct_ind IS NOT NULL"
    return dict(map(dict.values, fetch_records(folder, query)))


def assert_balanced_split(assignments, labels):
    """Assert that the training fraction is near 80% overall, per label and in each half of the IDs."""
    ids = sorted(assignments)
    ids_by_label = [
        [cust_id for cust_id in ids if labels[cust_id] == label] for label in (0, 1)
    ]
    assert set(assignments.values()) == {1, 2}
    for group in (ids, ids[: len(ids) // 2], ids[len(ids) // 2 :], *ids_by_label):
        train_count = sum(assignments[cust_id] == 1 for cust_id in group)
        assert abs(train_count - 0.8 * len(group)) <= 2 * math.sqrt(len(group)) + 1


@pytest.mark.parametrize("folder", ["regular", "awkward"], indirect=True)
@pytest.mark.parametrize(
    "query", [splits.store_split, splits.split_assign, splits.split_exact_sizes]
)
def test_split_is_balanced_and_covers_all_labelled_customers(spark, folder, query):
    rows = query(spark, folder).collect()
    labels = load_labels(folder)
    assert sorted(cust_id for cust_id, _ in rows) == sorted(labels)
    assert_balanced_split(dict(rows), labels)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 1000, 123_457])
def test_exact_split_produces_expected_sizes_without_shuffle(spark, size):
    split_df = assign_exact_split(spark.range(size), "id", (0.8, 0.2))
    assert "Exchange" not in get_physical_plan(split_df)
    counts = Counter(dict(split_df.groupBy("split_id").count().collect()))
    assert (counts[1], counts.total()) == ((8 * size + 5) // 10, size)


def test_split_fractions_can_sum_below_but_not_above_one(spark):
    exact_split_df = assign_exact_split(spark.range(200), "id", (0.001, 0.1, 0.3))
    assert_rows(exact_split_df.groupBy("split_id").count(), [(2, 20), (3, 60)])
    assert 400 < assign_split(spark.range(1000), "id", (0.25, 0.25)).count() < 600
    with pytest.raises(ValueError):
        assign_split(spark.range(1), "id", (0.8, 0.3))


@pytest.mark.parametrize("assign", [assign_split, assign_exact_split])
def test_split_depends_on_seed_not_row_order_or_partitioning(spark, assign):
    baseline_rows = assign(spark.range(500), "id", (0.8, 0.2)).collect()
    assert_rows(
        assign(spark.range(499, -1, -1).repartition(3), "id", (0.8, 0.2)), baseline_rows
    )
    assert assign(spark.range(500), "id", (0.8, 0.2), seed=9).collect() != baseline_rows


def test_stored_split_is_reused_after_features_change(spark, bank):
    feature_table = bank.table(FEATURE_TABLE)
    feature_table.replace(bank.read(SNAPSHOT))
    first_split = store_split(bank)
    assert sum(first_split.view_sizes.values()) == first_split.rows.count()
    assert spark.table(TRAIN_VIEW).columns == feature_table.read().columns

    feature_table.replace(feature_table.read().filter("cc_acct_ind = 1"))
    assert spark.table(TEST_VIEW).filter("cc_acct_ind = 0").isEmpty()
    second_split = store_split(bank, seed=99)
    assert_rows(second_split.rows, first_split.rows.collect())
    assert sum(second_split.view_sizes.values()) == feature_table.read().count()


@pytest.fixture
def stale_split(spark, tmp_path):
    """Write a synthetic split that omits most customers and includes removed and unlabelled ones."""
    snapshot_rows = [
        {"cust_id": n, "cc_acct_ind": (0, 1, None)[n % 3]} for n in range(-200, 400)
    ]
    split_rows = [(n, 1 + n % 2) for n in range(350, 420)]
    return write_tables(
        tmp_path, feature_snapshot=snapshot_rows, feature_split=split_rows
    )


@pytest.mark.parametrize("folder", ["regular", "stale_split"], indirect=True)
def test_extend_split_assigns_only_new_customers(spark, folder):
    existing_assignments = dict(
        map(dict.values, fetch_records(folder, "FROM feature_split"))
    )
    labels = load_labels(folder)
    rows = splits.split_extend(spark, folder).collect()
    assert sorted(row.cust_id for row in rows) == sorted(existing_assignments | labels)
    assert all(
        prev_split_id == existing_assignments.get(cust_id)
        for cust_id, prev_split_id, _ in rows
    )
    assert all(prev_split_id in (None, split_id) for _, prev_split_id, split_id in rows)
    assert_balanced_split(
        {
            cust_id: split_id
            for cust_id, prev_split_id, split_id in rows
            if prev_split_id is None
        },
        labels,
    )


def test_extend_split_is_idempotent(bank):
    bank.table(SPLIT_TABLE).replace(bank.read("feature_split"))
    extended_rows = extend_split(bank, SNAPSHOT).drop("previous_split_id").collect()
    assert (
        extend_split(bank, SNAPSHOT, seed=5)
        .filter("previous_split_id IS NULL")
        .isEmpty()
    )
    assert_rows(bank.read(SPLIT_TABLE), extended_rows)


def test_extend_split_preserves_bucketing(spark, tiny, like_a_cluster):
    bank = open_bank_warehouse(spark, tiny, buckets=3)
    bank.table(FEATURE_TABLE).replace(bank.read(SNAPSHOT), bucket_by="cust_id")
    bank.table(SPLIT_TABLE).replace(bank.read("feature_split"), bucket_by="cust_id")
    extended_rows = extend_split(bank).drop("previous_split_id").collect()
    assert_rows(store_split(bank).rows, extended_rows)
    assert "Exchange" not in get_physical_plan(bank.read(TRAIN_VIEW))
