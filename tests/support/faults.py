"""Fault injection helpers that simulate commit failures and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from propenso.sources.files import Folder


class Stopped(RuntimeError):
    """Simulated failure injected by a test."""


@contextmanager
def stop_before_marking(table: str, batch: int | None = None) -> Iterator[None]:
    """Fail a table's next write after the data is on disk but before it is committed."""
    with _inject_commit_failure(table, batch, after=False):
        yield


@contextmanager
def stop_after_marking(table: str) -> Iterator[None]:
    """Fail right after a table's next commit, before the caller can checkpoint its progress."""
    with _inject_commit_failure(table, None, after=True):
        yield


def lose_executor_data(spark: SparkSession) -> None:
    """Drop every cached block and shuffle output, as if all executors had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    host = spark_env.blockManager().blockManagerId().host()
    spark_env.mapOutputTracker().removeOutputsOnHost(host)


def _inject_commit_failure(table: str, batch: int | None, after: bool):
    original_write_json = Folder.write_json

    def write_or_fail(folder: Folder, name: str, document) -> None:
        should_fail = name.startswith(f"{table}/") and (
            batch is None or name.endswith(f"_{batch}")
        )
        if after or not should_fail:
            original_write_json(folder, name, document)
        if should_fail:
            raise Stopped(name)

    return patch.object(Folder, "write_json", write_or_fail)
