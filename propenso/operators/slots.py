"""Helpers for aggregating many columns or models in a single scan.

Each row is unpivoted into one row per `slot` (the index of a column or model), and these are
partially aggregated by slot before the shuffle. Unlike a single wide aggregation, this keeps the
generated code small regardless of the number of slots.
"""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from propenso.functions.sql import array, literal, alias_expressions, quoted


def unpivot_to_slots(
    df: DataFrame, exprs: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `exprs` into (`slot`, `value`) rows, retaining the `keep` expressions."""
    return df.selectExpr(*keep, f"posexplode({array(exprs)}) AS (slot, value)")


def as_doubles(columns: Iterable[str]) -> list[str]:
    """Return SQL expressions that cast the columns to double."""
    return [f"double({quoted(column)})" for column in columns]


def lookup_by_slot(values: Iterable[Any]) -> str:
    """Return a SQL expression that indexes an array of literals by `slot`."""
    return f"{literal(list(values))}[slot]"


def name_slots(df: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Replace `slot` with leading string columns, each given as a list indexed by slot."""
    exprs = {
        column: f"string({lookup_by_slot(values)})" for column, values in labels.items()
    }
    return df.selectExpr(*alias_expressions(exprs), "* EXCEPT (slot)")


def fill_missing_slots(
    df: DataFrame, num_slots: int, count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each missing slot, with 0 in `count_columns` and null in the other columns."""
    slots_df = df.sparkSession.range(0, num_slots, numPartitions=1).selectExpr(
        "int(id) AS slot"
    )
    return slots_df.join(broadcast(df), "slot", "left").fillna(0, list(count_columns))
