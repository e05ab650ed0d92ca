"""Utilities for running Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propenso.functions.sql import alias_expressions

MAX_CONCURRENT_JOBS = 8

_CACHED_PLAN_PARTITIONING_CONF = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS_LOCK = Lock()


def build_session(
    name: str = "propenso", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the deployment."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def group_keys_by_value(mapping: Mapping[Any, Any]) -> list[tuple[Any, list[Any]]]:
    """Group keys by value so each group can share one job. Values need not be hashable."""
    values = list(mapping.values())
    distinct = [value for i, value in enumerate(values) if values.index(value) == i]
    return [
        (value, [key for key in mapping if mapping[key] == value]) for value in distinct
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for a short call that copies them, such as starting a stream."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a context. Lineage is kept, so lost partitions are recomputed."""
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    # Let AQE coalesce small shuffle partitions, which the cache would otherwise keep for every pass.
    with configured(rows.sparkSession, {_CACHED_PLAN_PARTITIONING_CONF: "true"}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small local collection without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def aggregate(rows: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the given columns and compute named SQL aggregates."""
    return rows.groupBy(*by).agg(*map(expr, alias_expressions(measures)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
