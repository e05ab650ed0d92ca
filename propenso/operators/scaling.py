"""Min-max scaling of features to [0, 1] using ranges fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from propenso.functions.encoding import min_max_scale
from propenso.functions.sql import alias_expressions, quoted
from propenso.operators.statistics import ranges


@dataclass(frozen=True)
class MinMaxScaling:
    """The fitted (min, max) of each feature, or (None, None) if it had no non-null values."""

    ranges: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, inputs: Sequence[str]) -> "MinMaxScaling":
        """Compute all feature ranges in a single scan."""
        return cls(ranges(df, inputs))

    @classmethod
    def from_document(cls, document: Mapping[str, dict]) -> "MinMaxScaling":
        """Deserialise the output of `to_document`."""
        return cls(
            {name: (bounds["min"], bounds["max"]) for name, bounds in document.items()}
        )

    def to_document(self) -> dict[str, dict]:
        """Serialise the ranges to a JSON-compatible dict."""
        return {
            name: {"min": low, "max": high} for name, (low, high) in self.ranges.items()
        }

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the `keep` columns and the scaled features, preserving nulls and not clipping."""
        exprs = {
            name: min_max_scale(quoted(name), *bounds)
            for name, bounds in self.ranges.items()
        }
        return df.selectExpr(*map(quoted, keep), *alias_expressions(exprs))

    def factors(self) -> list[tuple[str, float, float]]:
        """Return (name, scale, shift) per feature; the scaled value is `x * scale + shift`."""
        return [
            (
                (name, 0.0, 0.0)
                if low == high
                else (name, 1 / (high - low), (0 - low) / (high - low))
            )
            for name, (low, high) in self.ranges.items()
        ]
