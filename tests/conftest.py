"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from propenso.banking import open_bank_warehouse
from propenso.runtime import build_session, create_local_dataframe
from tests.support.tables import (
    build_edge_case_tables,
    build_all_null_tables,
    build_edge_case_model_tables,
    write_tables,
)

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "propenso-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny queries, so compilation time matters most.
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def regular() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory, tiny) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), tiny, **build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def odd_models(spark, tmp_path_factory, tiny) -> str:
    tables = build_edge_case_tables() | build_edge_case_model_tables()
    return write_tables(tmp_path_factory.mktemp("odd_models"), tiny, **tables)


@pytest.fixture(scope="session")
def hollow(spark, tmp_path_factory, tiny) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hollow"), tiny, **build_all_null_tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory, tiny) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), tiny)


@pytest.fixture
def folder(request) -> str:
    """Return the dataset directory of the fixture named by an indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def bank(spark, tiny, tmp_path):
    """Return an empty warehouse backed by the smallest source dataset."""
    return open_bank_warehouse(spark, tiny, str(tmp_path / "warehouse"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark configuration for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast and partition coalescing so small data is planned like large data."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
