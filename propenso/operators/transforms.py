"""Imputation, binning and encoding of multiple columns.

Fitting computes all medians and ranges in shared scans. The transform is applied as a single
projection without a shuffle, and every step reads the original columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from enum import Enum
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

from propenso.functions.encoding import equal_width_bin, indicator, recode
from propenso.functions.sql import literal, alias_expressions, quoted
from propenso.operators.quantiles import ColumnSummary, medians


class FillStrategy(Enum):
    """Imputation strategies that compute the fill value from the training data."""

    MEDIAN = "median"


MEDIAN = FillStrategy.MEDIAN


@dataclass(frozen=True)
class Step:
    """A transform of one column. Nulls are first imputed with `fill`: MEDIAN or a constant."""

    column: str
    fill: Any = field(default=None, kw_only=True)

    @property
    def learns(self) -> bool:
        """Whether the step needs the column's fitted median or range."""
        return self.fill is MEDIAN

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        """Return the SQL expression for each output column, given the imputed input `expr`."""
        raise NotImplementedError


@dataclass(frozen=True)
class Fill(Step):
    """Impute nulls, optionally renaming and casting the column."""

    output: str | None = None
    cast: str | None = None
    fill: Any = field(default=MEDIAN, kw_only=True)

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        return {
            self.output
            or self.column: f"CAST({expr} AS {self.cast})" if self.cast else expr
        }


@dataclass(frozen=True)
class MissingIndicator(Step):
    """Flag null values in a boolean column."""

    output: str

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        return {self.output: f"{expr} IS NULL"}


@dataclass(frozen=True)
class Bins(Step):
    """Assign values to `count` equal-width bins over the fitted range, numbered from 1."""

    output: str
    count: int

    @property
    def learns(self) -> bool:
        return True

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        return {
            self.output: equal_width_bin(expr, summary.low, summary.high, self.count)
        }


@dataclass(frozen=True)
class OneHot(Step):
    """One-hot encode the listed categories into named 0/1 columns. Other values give all zeros."""

    flags: Mapping[Any, str]

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        return {
            name: indicator(expr, category) for category, name in self.flags.items()
        }


@dataclass(frozen=True)
class Recode(Step):
    """Replace values according to `mapping`, using `default` for unmapped values."""

    mapping: Mapping[Any, Any]
    default: Any = None
    output: str | None = None

    def outputs(self, expr: str, summary: ColumnSummary) -> dict[str, str]:
        return {self.output or self.column: recode(expr, self.mapping, self.default)}


@dataclass(frozen=True)
class TableTransform:
    """A set of steps applied together, producing the `keep` columns followed by their outputs."""

    keep: Sequence[str]
    steps: Sequence[Step]

    def fit(self, df: DataFrame) -> dict[str, ColumnSummary]:
        """Compute the medians and ranges required by the steps."""
        return medians(
            df, list(dict.fromkeys(step.column for step in self.steps if step.learns))
        )

    def apply(
        self, df: DataFrame, fitted_stats: Mapping[str, ColumnSummary]
    ) -> DataFrame:
        """Transform `df` using previously fitted statistics."""
        outputs = {}
        for step in self.steps:
            summary = fitted_stats[step.column] if step.learns else ColumnSummary()
            expr = _fill_nulls_expr(step, df.schema[step.column].dataType, summary)
            outputs.update(step.outputs(expr, summary))
        return df.selectExpr(*map(quoted, self.keep), *alias_expressions(outputs))

    def fit_apply(self, df: DataFrame) -> DataFrame:
        """Fit on `df`, then transform it."""
        return self.apply(df, self.fit(df))


def fitted_to_document(fitted_stats: Mapping[str, ColumnSummary]) -> dict:
    """Serialise fitted statistics to a JSON-compatible dict without losing precision."""
    return {
        column: {
            name: {"decimal": str(value)} if isinstance(value, Decimal) else value
            for name, value in summary._asdict().items()
        }
        for column, summary in fitted_stats.items()
    }


def fitted_from_document(document: Mapping[str, dict]) -> dict[str, ColumnSummary]:
    """Deserialise the output of `fitted_to_document`."""

    def decode_value(value: Any) -> Any:
        return Decimal(value["decimal"]) if isinstance(value, dict) else value

    return {
        column: ColumnSummary(
            **{name: decode_value(value) for name, value in entry.items()}
        )
        for column, entry in document.items()
    }


def _fill_nulls_expr(step: Step, data_type: DataType, summary: ColumnSummary) -> str:
    if step.fill is None:
        return quoted(step.column)
    fill_value = step.fill
    if fill_value is MEDIAN:
        fill_value = summary.median
        if isinstance(data_type, DecimalType) and data_type.precision < 38:
            # The mean of the two middle values may need one more decimal place.
            data_type = DecimalType(data_type.precision + 1, data_type.scale + 1)
    return f"coalesce({quoted(step.column)}, CAST({literal(fill_value)} AS {data_type.simpleString()}))"
