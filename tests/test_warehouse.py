"""Tests for warehouse tables, views, schemas and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from propenso.banking import open_bank_warehouse
from propenso.sources import tables
from propenso.sources.scratch import get_checkpoint_root, materialize
from tests.support.compare import assert_rows, get_physical_plan
from tests.support.faults import Stopped, stop_before_marking


def test_replacing_table_from_itself_retains_previous_version(spark, bank):
    table = bank.table("numbers")
    original_df = table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id * 2 AS doubled"))
    assert_rows(bank.read("numbers"), [(0,), (2,), (4,)])
    assert original_df.count() == 3
    assert len(table.superseded()) == 1


def test_create_does_not_overwrite_existing_table(spark, bank):
    bank.table("numbers").create(spark.range(2))
    assert bank.table("numbers").create(spark.range(9)).count() == 2


def test_uncommitted_write_is_not_visible(spark, bank):
    table = bank.table("numbers")
    with stop_before_marking("numbers"), pytest.raises(Stopped):
        table.append(spark.range(5), batch=0)
    assert not table.exists()
    table.append(spark.range(2), batch=0)
    assert table.read().count() == 2
    assert table.superseded() == [bank.folder.locate("numbers/table_version=1")]


def test_append_is_idempotent_per_batch_id(spark, bank):
    table = bank.table("numbers")
    table.append(spark.range(2), batch=7)
    assert_rows(table.append(spark.range(50), batch=7), [(0,), (1,)])
    table.append(spark.range(1), batch=8)
    assert_rows(table.read(), [(0,), (1,), (0,)])
    assert table.batches() == [7, 8]


@pytest.mark.parametrize("pending", [16, 1], ids=["merged on read", "folded"])
@pytest.mark.parametrize(
    "newest_by, expected",
    [
        ([], [(1, 4, "late"), (2, 1, "tie"), (3, 2, None)]),
        (["at"], [(1, 5, "first"), (2, 1, "tie"), (3, 2, None)]),
    ],
)
def test_upsert_keeps_latest_record_per_key(
    bank, frame, monkeypatch, pending, newest_by, expected
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", pending)
    table = bank.table("latest")
    for rows in (
        [(1, 5, "first"), (2, 1, "first")],
        [(1, 4, "late"), (3, 1, "new")],
        [(2, 1, "tie"), (3, 2, None)],
    ):
        table.upsert(
            frame("k int, at int, v string", rows).coalesce(1), ["k"], newest_by
        )
    assert_rows(bank.read("latest"), expected)
    assert bool(table.superseded()) == (pending == 1)


def test_compaction_preserves_rows_partitions_and_batch_ids(spark, bank):
    table = bank.table("numbers")
    df = spark.range(0, 4, 1, 1).selectExpr("id % 2 AS odd", "id")
    for batch_id in (0, 1):
        table.append(df, batch_id, partition_by=["odd"])
    table.compact()
    table.compact()
    for batch_id in (1, 2):
        table.append(df, batch_id, partition_by=["odd"])
    assert_rows(table.read(), df.collect() * 3)
    assert (table.batches(), len(table.superseded())) == ([0, 1, 2], 2)
    assert all("/odd=" in path for path in table.read().inputFiles())


def test_bucketing_persists_after_upsert_and_reopen(spark, tmp_path, like_a_cluster):
    initial_catalog_tables = spark.catalog.listTables()
    table = open_bank_warehouse(
        spark, None, str(tmp_path / "it's 100%"), buckets=3
    ).table("squares")
    table.replace(spark.range(20).selectExpr("id", "0L AS square"), bucket_by="id")
    table.upsert(
        spark.range(10, 30).selectExpr("id", "id * id AS square"), ["id"], ["square"]
    )
    expected = [(n, n * n * (n >= 10)) for n in range(30)]
    assert_rows(table.read(), expected)
    table.compact()
    reopened_df = open_bank_warehouse(spark, None, str(tmp_path / "it's 100%")).read(
        "squares"
    )
    assert_rows(reopened_df, expected)
    assert "Exchange" not in get_physical_plan(reopened_df.groupBy("id").count())
    assert spark.catalog.listTables() == initial_catalog_tables


@pytest.mark.parametrize("root, buckets", [("/warehouse", -1), ("/warehouse [old]", 4)])
def test_invalid_bucket_config_is_rejected_on_open(spark, root, buckets):
    with pytest.raises(ValueError, match="buckets"):
        open_bank_warehouse(spark, None, root, buckets)


def test_views_reflect_table_changes_and_persist_after_reopen(spark, bank):
    bank.table("numbers").replace(spark.range(4))
    bank.define_view(
        "evens", "SELECT * FROM {source} WHERE id % 2 = 0", source="numbers"
    )
    bank.table("numbers").replace(spark.range(10))
    assert spark.sql("SELECT * FROM evens").count() == 5
    assert open_bank_warehouse(spark, None, bank.folder.path).read("evens").count() == 5
    bank.define_view("evens", "SELECT * FROM {source} WHERE id = 0", source="numbers")
    assert bank.read("evens").count() == 1


def test_sql_reflects_new_source_files_and_writes_from_other_instances(spark, tmp_path):
    source_path = str(tmp_path / "delivered.parquet")
    spark.range(4).write.parquet(source_path)
    bank, other_bank = (
        open_bank_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
        for _ in range(2)
    )
    bank.table("kept").replace(spark.range(6))
    bank.define_view(
        "both", "FROM {a} JOIN {b} USING (id) SELECT id", a="delivered", b="kept"
    )
    assert spark.sql("SELECT * FROM both").count() == 4
    spark.range(4, 9).write.parquet(source_path, mode="append")
    assert spark.sql("SELECT * FROM both").count() == 6
    other_bank.table("kept").append(spark.range(6, 8))
    assert spark.sql("SELECT * FROM both").count() == 8


def test_published_table_updates_are_visible_to_other_sessions(spark, bank):
    published_bank = bank.in_schema("published")
    reader_session = spark.newSession()
    published_bank.table("squares").replace(
        spark.range(3).selectExpr("id", "0L AS square")
    )
    published_bank.store_view(
        "large", "SELECT id FROM {source} WHERE square > 1", source="squares"
    )
    assert [published_bank.publish("squares"), published_bank.publish("large")][
        1
    ] == "`published`.`large`"
    assert reader_session.table("published.large").count() == 0
    reopened_bank = open_bank_warehouse(spark, None, bank.folder.path).in_schema(
        "published"
    )
    reopened_bank.table("squares").upsert(
        spark.range(2, 4).selectExpr("id", "id * id AS square"), ["id"]
    )
    assert_rows(
        reader_session.table("published.squares"), [(0, 0), (1, 0), (2, 4), (3, 9)]
    )
    assert_rows(reader_session.table("published.large"), [(2,), (3,)])


def test_failed_overwrite_preserves_existing_file(bank):
    reports = bank.reports("model")
    reports.write_text("model.pmml", "first")
    with pytest.raises(UnicodeEncodeError):
        reports.write_text("model.pmml", "\ud800")
    assert reports.read_text("model.pmml") == "first"
    reports.write_text("model.pmml", "second")
    assert reports.read_text("model.pmml") == "second"


def test_tables_are_isolated_by_schema(spark, bank):
    assert bank.in_schema("") is bank.in_schema(None) is bank
    bank.in_schema("trial").table("numbers").replace(spark.range(4))
    assert bank.in_schema("trial").read("numbers").count() == 4
    assert not bank.has_table("numbers")


def test_unknown_table_names_fall_back_to_catalog(spark, bank):
    spark.sql("CREATE SCHEMA IF NOT EXISTS branch")
    spark.range(6).write.saveAsTable("branch.numbers")
    assert bank.in_schema("branch").read("numbers").count() == 6
    assert bank.read("branch.numbers").count() == 6


def test_session_tables_are_not_written_to_warehouse(spark, bank):
    bank.keep_for_session("passing", spark.range(3))
    assert bank.read("passing").count() == spark.table("passing").count() == 3
    assert not Path(bank.folder.path).exists()


def test_recreated_session_table_includes_new_files(spark, tmp_path):
    bank = open_bank_warehouse(spark, str(tmp_path))
    for append_count in (1, 2):
        spark.range(3).write.parquet(str(tmp_path / "feed.parquet"), mode="append")
        assert (
            bank.keep_for_session("passing", bank.read("feed")).count()
            == 3 * append_count
        )


@pytest.mark.parametrize("name", ["../outside", "/absolute", "a/../b", "*", ""])
def test_unsafe_table_names_are_rejected(bank, name):
    with pytest.raises(ValueError):
        bank.table(name)


def test_warehouse_path_can_contain_glob_characters(spark, tmp_path):
    table = open_bank_warehouse(spark, None, str(tmp_path / "odd [name] {a,b}")).table(
        "numbers"
    )
    table.replace(spark.range(3))
    assert table.read().count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
