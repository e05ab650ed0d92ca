"""Read and write bucketed Parquet, so joins on the bucket key avoid a shuffle.

Spark supports bucketing only through its catalog, so each call temporarily registers the directory
as an external table. Dropping that table leaves the data files in place.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propenso.functions.sql import quoted


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Write one file per bucket. A unique key distributes rows evenly across buckets."""
    with _temporary_table(df.sparkSession) as name:
        writer = (
            df.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(name, "parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`, declaring its bucket spec to Spark."""
    with _temporary_table(spark) as name:
        spark.sql(
            f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION :path""",
            {"path": path},
        )
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"propenso_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
