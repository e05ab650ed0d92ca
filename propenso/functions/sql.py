"""Helpers for safely building Spark SQL expression strings.

Wide projections use SQL strings because the JVM parses each in a single call, whereas every
node of a `Column` expression costs several Py4J calls.
"""

import math
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from typing import Any

_PLAIN_TEXT = re.compile(r"[\w .,:()-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> str:
    """Convert a Python value to an injection-safe SQL literal. Doubles keep full precision."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).lower()
        case int():
            return f"({value})"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case Decimal():
            return f"({value:f}BD)"
        case str() if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        case str():
            return f"string(X'{value.encode().hex()}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case list() | tuple():
            return array(map(literal, value))
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(elements: Iterable[str]) -> str:
    """Build an array from expressions."""
    return f"array({', '.join(elements)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from named expressions."""
    return f"struct({', '.join(alias_expressions(fields))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression to its key in the mapping."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def is_in(value: str, choices: Iterable[Any]) -> str:
    """Build an IN predicate that is false if `value` is null or `choices` is empty."""
    in_list = ", ".join(map(literal, choices))
    return f"({value} IS NOT NULL AND {value} IN ({in_list}))" if in_list else "false"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a filter requiring all columns to be non-null. Supports predicate pushdown."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) or "true"
