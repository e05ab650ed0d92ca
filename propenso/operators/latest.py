"""Latest-record selection and deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row

from propenso.functions.sql import quoted, struct
from propenso.runtime import aggregate


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`.

    Uses an aggregation so that skewed keys are partially aggregated before the shuffle.
    """
    value_struct = struct(
        {name: quoted(name) for name in df.columns if name not in key_cols}
    )
    order_struct = struct({name: quoted(name) for name in order_cols})
    latest_df = aggregate(
        df, key_cols, _newest=f"max_by({value_struct}, {order_struct})"
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"_newest.{quoted(name)}"
            for name in df.columns
        )
    )


def drop_superseded(
    df: DataFrame,
    other_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Drop rows whose key has a newer record in `other_df`, as ordered by `order_cols`.

    `other_df` must be unique on `key_cols`. Only its key and ordering columns are read.
    """
    order_struct = struct({name: quoted(name) for name in order_cols})
    joined_df = df.join(
        other_df.selectExpr(*map(quoted, key_cols), f"{order_struct} AS _rival"),
        list(key_cols),
        "left",
    )
    return joined_df.filter(f"_rival IS NULL OR {order_struct} >= _rival").selectExpr(
        *map(quoted, df.columns)
    )


def deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key. Rows that share a key must be exact duplicates.

    Spark keeps only the first row per key in each task before the shuffle, so duplicates do not
    cause skew. For wide rows with few duplicates, this is cheaper than hashing every column.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {quoted(key_col)} ORDER BY {quoted(key_col)}) AS _copy"
    return df.selectExpr("*", row_number_expr).filter("_copy = 1").drop("_copy")


def get_latest_row(df: DataFrame, order_cols: Sequence[str]) -> Row:
    """Return the latest row, as ordered by `order_cols`."""
    row = df.orderBy(*order_cols, ascending=False).first()
    if row is None:
        raise LookupError(f"there is no row to pick by {', '.join(order_cols)}")
    return row


def next_monotonic_timestamp(df: DataFrame, timestamp_col: str) -> datetime:
    """Return the current UTC time, advanced past the latest timestamp in case of clock skew."""
    now = datetime.now(UTC).replace(tzinfo=None)
    [latest] = aggregate(df, [], latest=f"max({quoted(timestamp_col)})").first()
    return max(now, latest + timedelta(microseconds=1)) if latest else now
