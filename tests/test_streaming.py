"""Check that streaming jobs match batch results regardless of micro-batching, restarts and replays."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from propenso.banking import (
    ACTIVITY_FEATURES,
    CUSTOMER_KEY,
    MODEL_REGISTRY,
    SCHEMAS,
    SCORER_LOG,
    TRANSACTIONS,
    FEATURE_UPDATES,
    open_bank_warehouse,
)
from propenso.operators import joins
from propenso.queries import features_sql, profiles_sql, streams_sql
from propenso.queries.profiles import snapshot_baseline
from propenso.streaming import feeds, monitoring, scoring, transactions
from tests.support.compare import assert_matches_sql, assert_rows
from tests.support.faults import stop_after_marking, stop_before_marking
from tests.support.tables import build_arrow_table


@pytest.fixture
def interrupted(spark, awkward, tmp_path):
    """Return a runner that streams shuffled rows in three files, failing and restarting on the last two."""

    def run_with_failures(start_job, feed_name, table_name):
        source_dir = tmp_path / "sources"
        (source_dir / f"{feed_name}.parquet").mkdir(parents=True)
        for name in SCHEMAS.keys() - {feed_name}:
            (source_dir / f"{name}.parquet").symlink_to(
                Path(awkward, f"{name}.parquet")
            )
        rows = pq.read_table(f"{awkward}/{feed_name}.parquet")
        shuffled_indices = random.Random(4).sample(range(len(rows)), len(rows))

        def run_job():
            bank = open_bank_warehouse(
                spark, str(source_dir), str(tmp_path / "warehouse")
            )
            start_job(bank).awaitTermination()
            return bank

        for file_index, inject_failure in enumerate(
            [None, stop_before_marking, stop_after_marking]
        ):
            file_path = (
                source_dir / f"{feed_name}.parquet" / f"delivery-{file_index}.parquet"
            )
            pq.write_table(rows.take(shuffled_indices[file_index::3]), file_path)
            if inject_failure:
                with inject_failure(table_name), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    run_job()
            bank = run_job()
        return bank

    return run_with_failures


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "salted"])
def test_transactions_are_ingested_exactly_once(
    interrupted, awkward, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 1)
    bank = interrupted(
        transactions.ingest_transactions, TRANSACTIONS, transactions.LANDED_TABLE
    )
    landed_sql = streams_sql.LANDED_TRANSACTIONS
    for view, operator in (
        (transactions.ACCEPTED_VIEW, "="),
        (transactions.QUARANTINE_VIEW, "<>"),
    ):
        assert_matches_sql(
            bank.read(view), awkward, f"{landed_sql} WHERE status {operator} 'accepted'"
        )


def test_customer_activity_matches_batch_result(interrupted, awkward):
    bank = interrupted(
        transactions.track_activity, TRANSACTIONS, transactions.ACTIVITY_TABLE
    )
    active_df = bank.read(transactions.ACTIVITY_TABLE).filter(
        "last_posted_at IS NOT NULL"
    )
    features_df = active_df.select(CUSTOMER_KEY, *ACTIVITY_FEATURES, "last_posted_at")
    assert_matches_sql(features_df, awkward, features_sql.ACTIVE_CUSTOMERS)


def test_latest_predictions_match_batch_result(interrupted, awkward):
    table_name = scoring.LATEST_PREDICTIONS
    bank = interrupted(scoring.keep_latest_predictions, FEATURE_UPDATES, table_name)
    assert_matches_sql(bank.read(table_name), awkward, streams_sql.LATEST_PREDICTIONS)


def test_prediction_history_matches_batch_result(interrupted):
    table_name = scoring.PREDICTION_HISTORY
    bank = interrupted(scoring.record_prediction_history, FEATURE_UPDATES, table_name)
    expected_df = scoring.score_as_deployed(
        bank.read(FEATURE_UPDATES).distinct(), bank.read(MODEL_REGISTRY)
    )
    assert_rows(bank.read(table_name), expected_df.collect())


def test_daily_quality_matches_batch_result(interrupted, awkward):
    table_name = monitoring.DAILY_QUALITY
    bank = interrupted(monitoring.track_daily_quality, SCORER_LOG, table_name)
    assert_matches_sql(bank.read(table_name), awkward, streams_sql.DAILY_QUALITY)


def test_monthly_profiles_match_batch_result(interrupted, awkward):
    def start_job(bank):
        return monitoring.track_monthly_profiles(bank, snapshot_baseline(bank))

    table_name = monitoring.MONTHLY_PROFILES
    bank = interrupted(start_job, FEATURE_UPDATES, table_name)
    assert_matches_sql(bank.read(table_name), awkward, profiles_sql.MONTHLY_PROFILES)


def test_running_stream_picks_up_new_files(spark, awkward, tmp_path):
    feed_dir = tmp_path / f"{SCORER_LOG}.parquet"
    feed_dir.mkdir()
    log_rows = pq.read_table(f"{awkward}/{SCORER_LOG}.parquet")
    bank = open_bank_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))
    stream = monitoring.track_daily_quality(bank, interval="100 milliseconds")
    try:
        for file_index, chunk in enumerate([log_rows[:100], log_rows[100:]]):
            pq.write_table(chunk, tmp_path / "arriving")
            (tmp_path / "arriving").rename(feed_dir / f"delivery-{file_index}.parquet")
            stream.processAllAvailable()
    finally:
        stream.stop()
    assert_matches_sql(
        bank.read(monitoring.DAILY_QUALITY), awkward, streams_sql.DAILY_QUALITY
    )


def test_prediction_history_prunes_date_partitions_and_compacts_versions(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 3)
    feed_dir = tmp_path / f"{FEATURE_UPDATES}.parquet"
    feed_dir.mkdir()
    (tmp_path / f"{MODEL_REGISTRY}.parquet").symlink_to(
        Path(awkward, f"{MODEL_REGISTRY}.parquet")
    )
    bank = open_bank_warehouse(spark, str(tmp_path), str(tmp_path / "warehouse"))

    def ingest_updates(file_stem, *days):
        # Interleave the IDs so that each day spans the whole ID range.
        rows = [
            (10 * n + day, n, datetime(2025, 3, day)) for day in days for n in range(20)
        ]
        pq.write_table(
            build_arrow_table(FEATURE_UPDATES, rows), feed_dir / f"{file_stem}.parquet"
        )
        scoring.record_prediction_history(bank).awaitTermination()
        return bank.read(scoring.PREDICTION_HISTORY)

    for day in range(1, 8):
        files = [
            Path(path.removeprefix("file://"))
            for path in ingest_updates(day, day).inputFiles()
        ]
        assert len({path.parents[1] for path in files}) <= 3
    # Corrupt every partition except March 1, so the next batch fails unless it prunes them.
    for path in files:
        if "2025-03-01" not in path.parent.name:
            path.write_bytes(b"unreadable")
    history_df = ingest_updates("late copies", 1, 8).filter(
        "day(computed_on) IN (1, 8)"
    )
    assert history_df.count() == history_df.select("update_id").distinct().count() == 40
