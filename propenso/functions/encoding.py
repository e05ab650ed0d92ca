"""SQL expressions for feature encoding and scaling."""

from collections.abc import Mapping
from typing import Any

from propenso.functions.sql import literal


def indicator(expr: str, category: Any) -> str:
    """Return 1 where `expr` exactly equals `category`, otherwise 0 (including for nulls)."""
    return f"if({expr} = {literal(category)}, 1, 0)"


def conditional_amount(amount: str, expr: str, category: Any) -> str:
    """Return `amount` where `expr` equals `category`, otherwise 0."""
    return f"if({expr} = {literal(category)}, {amount}, 0)"


def recode(expr: str, mapping: Mapping[Any, Any], default: Any) -> str:
    """Recode values using `mapping`, falling back to `default` for null and unmapped values."""
    branches = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return (
        f"CASE {expr} {branches} ELSE {literal(default)} END"
        if mapping
        else literal(default)
    )


def equal_width_bin(
    expr: str, low: float | None, high: float | None, num_bins: int
) -> str:
    """Assign a bin from 1 to `num_bins`, clamping out-of-range values to the first or last bin."""
    if low is None:
        return "int(NULL)"
    low, span = float(low), float(high) - float(low)
    bin_index = (
        f"floor((double({expr}) - {literal(low)}) * {num_bins} / {literal(span)})"
    )
    bin_number = (
        f"int(greatest(0, least({num_bins - 1}, {bin_index}))) + 1" if span else "1"
    )
    return f"if({expr} IS NULL, NULL, {bin_number})"


def min_max_scale(expr: str, low: float | None, high: float | None) -> str:
    """Apply min-max scaling without clamping. A zero-width range scales to 0."""
    if low is None:
        return "double(NULL)"
    if low == high:
        return f"if({expr} IS NULL, NULL, 0D)"
    return f"(double({expr}) - {literal(float(low))}) / {literal(float(high) - float(low))}"
