"""Tests for the feature table: hand-computed values, incremental refresh, backfill and upsert."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from propenso import banking
from propenso.banking import (
    FEATURE_TABLE,
    CUSTOMER_KEY,
    TRANSACTIONS,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.plans import refresh
from propenso.plans.features import build_features, read_raw, store_features
from propenso.plans.refresh import (
    CURRENT_TABLE,
    HISTORY_TABLE,
    IncrementalFeatureTable,
    backfill_year_ends,
    merge_updates,
    refresh_by_year,
)
from propenso.queries import features_sql
from propenso.sources.tables import StoredTable
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    count_shuffle_records,
)
from tests.support.faults import Stopped, stop_before_marking
from tests.support.tables import write_tables


def test_features_match_hand_computed_values(spark, tmp_path):
    accounts = [
        (10, 1, "CK", Decimal(100), Decimal(200)),
        (11, 1, "CC", Decimal(10), Decimal(30)),
        (20, 2, "SV", Decimal(50), Decimal(150)),
        (40, 4, "CK", None, Decimal(100)),
    ]
    transactions = [
        (10, date(2020, 1, 15), Decimal(10), Decimal(1)),
        (10, date(2020, 3, 31), Decimal(20), Decimal(0)),
        (10, date(2020, 4, 1), Decimal(-5), Decimal(0)),
        (11, date(2020, 12, 31), Decimal(7), Decimal(1)),
        (40, date(2020, 7, 1), Decimal(9), None),
        (99, date(2020, 7, 1), Decimal(9), Decimal(9)),
    ]
    folder = write_tables(
        tmp_path,
        bank_customer=zip([1, 2, 3, 4]),
        bank_accounts=accounts,
        bank_transactions=[
            (n, *txn, datetime(2021, 1, 1)) for n, txn in enumerate(transactions)
        ],
    )
    features_df = store_features(open_bank_warehouse(spark, folder))
    assert features_df.dtypes == [(CUSTOMER_KEY, "bigint"), *banking.FEATURES.items()]
    assert_rows(
        features_df.drop(*banking.DEMOGRAPHIC_FEATURES),
        [
            (1, 1, 0, 1, 225.0, 0.0, 10.0, 6.5, 0.0, 2.0, 2, 1, 0, 1),
            (2, 0, 1, 0, 0.0, 200.0, 0.0, 0.0, None, 0.0, None, None, None, None),
            (3, None, None, None, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None, None, None, None),
            (4, 1, 0, 0, 150.0, 0.0, 0.0, None, 0.0, 0.0, 0, 0, 1, 0),
        ],
    )


def test_transactions_are_scanned_once_with_column_pruning(bank, like_a_cluster):
    plan = get_physical_plan(build_features(*read_raw(bank)))
    assert plan.count("FileScan") == 3
    assert plan.count("Exchange hashpartitioning") == 4
    assert "memo" not in plan and "posted_at" not in plan


@pytest.mark.parametrize("buckets", [0, 3])
def test_out_of_order_loads_match_full_build(spark, awkward, buckets):
    bank = open_bank_warehouse(spark, awkward, buckets=buckets)
    table = IncrementalFeatureTable(bank, FEATURE_TABLE)
    table.start()
    for load_id in (2, 0, 2, 1, 0):
        table.apply(bank.read(TRANSACTIONS).filter(f"tran_id % 3 = {load_id}"), load_id)
    assert table.applied_loads() == [2, 0, 1]
    features_df = table.read().drop("last_load", "last_posted_at")
    assert_matches_sql(features_df, awkward, features_sql.CUSTOMER_FEATURES)


@pytest.mark.parametrize("loads_per_fold", [16, 1])
def test_restate_includes_late_arriving_accounts(
    spark, awkward, loads_per_fold, monkeypatch
):
    monkeypatch.setattr(refresh, "LOADS_PER_FOLD", loads_per_fold)
    bank = open_bank_warehouse(spark, awkward)
    customers_df, accounts_df, transactions_df = read_raw(bank)
    bank.table(banking.CUSTOMERS).replace(customers_df.filter("cust_id < 30"))
    bank.table(banking.ACCOUNTS).replace(
        accounts_df.filter("acct_nbr > 20").replace("CK", "SV")
    )
    table = IncrementalFeatureTable(bank, FEATURE_TABLE)
    table.start()
    for year in (2020, 2021, 2022):
        table.apply(transactions_df.filter(f"year(posted_at) = {year}"), year)

    bank.table(banking.CUSTOMERS).replace(customers_df)
    bank.table(banking.ACCOUNTS).replace(accounts_df)
    bank.table(TRANSACTIONS).replace(transactions_df.filter("year(posted_at) > 2022"))
    refresh.restate(bank)
    features_df = refresh_by_year(bank).drop("last_posted_at")
    assert_matches_sql(features_df, awkward, features_sql.FEATURES_AFTER_ALL_LOADS)


def test_refresh_resumes_after_interrupted_load(spark, bank, tiny):
    with stop_before_marking(FEATURE_TABLE, batch=2023), pytest.raises(Stopped):
        refresh_by_year(bank)
    reopened_bank = open_bank_warehouse(spark, tiny, bank.folder.path)
    assert IncrementalFeatureTable(reopened_bank, FEATURE_TABLE).applied_loads() == [
        2022
    ]
    with pytest.raises(ValueError, match="load 2023 was stopped halfway"):
        refresh.restate(reopened_bank)
    features_df = refresh_by_year(reopened_bank).drop("last_posted_at")
    assert_matches_sql(features_df, tiny, features_sql.FEATURES_AFTER_ALL_LOADS)


def test_incremental_load_shuffles_and_writes_only_affected_rows(
    spark, regular, like_a_cluster, monkeypatch
):
    bank = open_bank_warehouse(spark, regular)
    _, accounts_df, transactions_df = read_raw(bank)
    table = IncrementalFeatureTable(bank, FEATURE_TABLE)
    table.start()
    table.apply(transactions_df, 1)
    assert not bank.table(FEATURE_TABLE).superseded()
    bank.table(FEATURE_TABLE).compact()
    table.apply(transactions_df.filter("tran_id % 4000 = 2"), 2)

    original_write = StoredTable._write
    write_stats = {}

    def write_spy(stored_table, df, *args, **kwargs):
        write_stats[stored_table.name] = df.count(), count_shuffle_records(df)
        return original_write(stored_table, df, *args, **kwargs)

    monkeypatch.setattr(StoredTable, "_write", write_spy)
    batch_df = transactions_df.filter("tran_id % 4000 = 3")
    table.apply(batch_df, 3)
    affected_df = (
        batch_df.join(accounts_df, "acct_nbr")
        .join(table.read(), CUSTOMER_KEY)
        .select(CUSTOMER_KEY)
        .distinct()
    )
    assert write_stats[FEATURE_TABLE][0] == affected_df.count() > 0
    assert (
        max(max(shuffle_counts) for _, shuffle_counts in write_stats.values())
        < 30
        < table.read().count() / 30
    )


def test_refresh_ingests_new_transactions_and_rejects_changed_history(bank, tiny):
    transactions_df = bank.read(TRANSACTIONS)
    bank.table(TRANSACTIONS).replace(transactions_df.filter("posted_at < '2024-07-01'"))
    refresh_by_year(bank)
    bank.table(TRANSACTIONS).replace(transactions_df)
    for _ in range(2):
        features_df = refresh_by_year(bank).drop("last_posted_at")
        assert_matches_sql(features_df, tiny, features_sql.FEATURES_AFTER_ALL_LOADS)
    bank.table(TRANSACTIONS).append(
        transactions_df.filter("year(posted_at) = 2023").limit(1)
    )
    with pytest.raises(ValueError, match="entries of 2023 .* have changed"):
        refresh_by_year(bank)


def test_non_incremental_table_rejects_loads(bank):
    bank.table(FEATURE_TABLE).replace(bank.read(banking.SNAPSHOT))
    with pytest.raises(ValueError, match="cannot take loads"):
        refresh_by_year(bank)


def test_backfill_overwrites_only_requested_year_partition(bank):
    all_years_df = backfill_year_ends(bank)
    assert_rows(
        backfill_year_ends(bank, [2023]),
        all_years_df.filter("as_of_year = 2023").collect(),
    )
    partitions = [
        bank.table(f"{HISTORY_TABLE}/as_of_year={year}") for year in (2022, 2023, 2024)
    ]
    assert [len(partition.superseded()) for partition in partitions] == [0, 1, 0]


def test_upsert_is_order_independent_and_atomic(spark, awkward):
    bank = open_bank_warehouse(spark, awkward)
    updates_df = bank.read(FEATURE_UPDATES)
    committed_rows = merge_updates(
        bank, updates_df.filter("month(computed_at) > 2")
    ).collect()
    with stop_before_marking(CURRENT_TABLE), pytest.raises(Stopped):
        merge_updates(bank, updates_df)
    assert_rows(bank.read(CURRENT_TABLE), committed_rows)
    for batch_df in (updates_df.filter("month(computed_at) <= 2"), updates_df):
        assert_matches_sql(
            merge_updates(bank, batch_df), awkward, features_sql.MERGED_FEATURES
        )
