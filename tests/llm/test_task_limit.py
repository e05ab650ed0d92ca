"""Test that results are unchanged when the number of groups exceeds the shuffle task limit."""

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from propenso.llm.frames import MAX_TASKS, repartition_and_sort
from propenso.llm.packing import pack_documents
from propenso.llm.search import build_index, top_inner_products
from propenso.llm.shards import ShardLayout, read_records, write_shards
from propenso.llm.substrings import ShardingConfig, remove_repeated_passages
from tests.llm.corpus import generate_text

ROWS = [
    (n, generate_text(n, 40) + generate_text(1000 + n % 9, 30)) for n in range(120)
] + [(200, None)]


@pytest.fixture
def both_ways(spark):
    """Run a job with one task per group, then again with a limit of two tasks."""

    def run(job):
        unlimited = job()
        spark.conf.set(MAX_TASKS, "2")
        return unlimited, job()

    yield run
    spark.conf.unset(MAX_TASKS)


def test_each_group_is_contiguous_and_sorted_in_one_partition(spark, both_ways):
    df = spark.range(70).selectExpr("id % 7 - 3 AS key", "-id AS place")
    unlimited, limited = both_ways(
        lambda: repartition_and_sort(df, "key", 7, "place")
        .select(spark_partition_id(), "*")
        .collect()
    )
    for rows, num_partitions in ((unlimited, 7), (limited, 2)):
        assert len(rows) == 70 and rows == sorted(rows)
        assert (
            len({row[0] for row in rows}) == num_partitions
            and len({row[:2] for row in rows}) == 7
        )


def test_packing_and_shards(documents, both_ways, tmp_path_factory):
    def pack_and_write():
        output_dir = str(tmp_path_factory.mktemp("shards"))
        pieces = pack_documents(documents(ROWS), capacity=128, pool_bytes=10_000)
        index = write_shards(
            pieces,
            output_dir,
            "key",
            ShardLayout(stride=128, shard_records=30),
            passes=2,
        )
        records = [record.tolist() for record in read_records(output_dir)]
        return sorted(pieces.collect()), sorted(index.collect()), records

    unlimited, limited = both_ways(pack_and_write)
    assert limited == unlimited and len(limited[2]) > 6 * 30


def test_repeated_passages(documents, both_ways):
    unlimited, limited = both_ways(
        lambda: sorted(
            remove_repeated_passages(
                documents(ROWS), 13, ShardingConfig(1, 30, 1)
            ).collect()
        )
    )
    assert (
        limited == unlimited and sum(row.n_removed >= 30 for row in limited) == 120 - 9
    )


def test_search(frame, both_ways):
    matrix = np.floor(np.random.default_rng(0).normal(0, 9, (350, 5)))
    vectors_df = frame(
        "vec_id long, embedding array<double>", enumerate(matrix.tolist())
    ).coalesce(2)
    unlimited, limited = both_ways(
        lambda: sorted(
            top_inner_products(build_index(vectors_df, 8, 50), vectors_df, 3).collect()
        )
    )
    assert limited == unlimited and len(limited) == 350 * 3
