"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from propenso.runtime import union_all

Portion = TypeVar("Portion")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where checkpoints are made to go.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="propenso-")
    if not checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique directory path in the shared scratch space."""
    return f"{get_checkpoint_root(spark)}/propenso-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch space for this session, truncating its lineage."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet so downstream reads benefit from column pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def process_in_chunks(
    chunks: Sequence[Portion], process_chunk: Callable[[Portion], DataFrame]
) -> DataFrame:
    """Run a memory-intensive function one chunk at a time and union the results.

    With multiple chunks, each result is materialized before the next chunk starts, so only one
    chunk's models are in memory at a time. A single chunk is evaluated lazily.
    """
    if len(chunks) == 1:
        return process_chunk(chunks[0])
    return union_all(materialize(process_chunk(chunk)) for chunk in chunks)
