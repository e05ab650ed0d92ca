"""Additive decision tree ensembles with a logistic link, and vectorised scoring.

An ensemble has thousands of splits, far more than fit in a generated JVM method that still gets
compiled. Each task therefore scores its rows in Arrow batches, evaluating each split on a whole
column at once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from propenso.functions.metrics import sigmoid
from propenso.functions.sql import array, quoted


class Node(NamedTuple):
    """A tree node: either a leaf with a value, or a split with a left and a right child.

    A row goes left if `feature * scale + shift` is below the threshold, or equal to it when the
    split is `inclusive`. `missing_left` sets the direction for nulls; if it is None, a null
    produces no prediction.
    """

    node_id: int
    leaf_value: float | None = None
    left_id: int | None = None
    right_id: int | None = None
    feature: str | None = None
    scale: float | None = None
    shift: float | None = None
    threshold: float | None = None
    inclusive: bool | None = None
    missing_left: bool | None = None


NODE_FIELDS = """node_id int, leaf_value double, left_id int, right_id int, feature string,
    scale double, shift double, threshold double, inclusive boolean, missing_left boolean"""


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble that predicts log odds as `intercept + coefficient * sum(tree outputs)`.

    Each tree lists its nodes with parents before their children.
    """

    trees: Sequence[Sequence[Node]]
    intercept: float
    coefficient: float

    @property
    def inputs(self) -> set[str]:
        """The feature columns used by at least one split."""
        return {
            node.feature
            for tree in self.trees
            for node in tree
            if node.feature is not None
        }

    @property
    def leaves(self) -> int:
        return sum(node.feature is None for tree in self.trees for node in tree)

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        max_depth = 0
        for tree in self.trees:
            depths = {tree[0].node_id: 0}
            for node in tree:
                if node.feature is not None:
                    depths[node.left_id] = depths[node.right_id] = (
                        depths[node.node_id] + 1
                    )
            max_depth = max(max_depth, *depths.values())
        return max_depth

    def pinned(self, feature: str, value: float) -> "Ensemble":
        """Return a copy of the ensemble that scores every row with `feature` fixed at `value`."""

        def pin_node(node: Node) -> Node:
            if node.feature != feature:
                return node
            scaled = value * node.scale + node.shift
            goes_left = (
                scaled <= node.threshold if node.inclusive else scaled < node.threshold
            )
            return node._replace(scale=0.0, shift=scaled, missing_left=goes_left)

        return replace(self, trees=[list(map(pin_node, tree)) for tree in self.trees])

    def log_odds(self, columns: Mapping[str, np.ndarray], num_rows: int) -> np.ndarray:
        """Compute log odds for one batch. NaN represents a null input or a missing prediction.

        Trees are evaluated bottom-up: each node yields the index of the leaf that each row would
        reach from that node. This needs only byte arithmetic, with no per-row branching or lookup.
        """

        @cache
        def scale_feature(feature: str, scale: float, shift: float) -> np.ndarray:
            return columns[feature] * scale + shift

        @cache
        def is_not_null(feature: str) -> np.ndarray:
            return ~np.isnan(columns[feature])

        @cache
        def goes_left(
            feature, scale, shift, threshold, inclusive, missing_left
        ) -> np.ndarray:
            scaled = scale_feature(feature, scale, shift)
            is_below = scaled <= threshold if inclusive else scaled < threshold
            return (
                is_below | ~is_not_null(feature) if missing_left else is_below
            ).view(np.uint8)

        total = np.zeros(num_rows)
        for tree in self.trees:
            index_dtype = np.uint8 if len(tree) < 511 else np.uint32
            leaf_values, indices_by_node = [np.nan], {}
            for node in reversed(tree):
                if node.feature is None:
                    indices_by_node[node.node_id] = index_dtype(len(leaf_values))
                    leaf_values.append(node.leaf_value)
                    continue
                left = indices_by_node.pop(node.left_id)
                right = indices_by_node.pop(node.right_id)
                leaf_indices = goes_left(*node[4:]) * (left ^ right)
                leaf_indices ^= right
                if node.missing_left is None:
                    leaf_indices *= is_not_null(node.feature).view(np.uint8)
                indices_by_node[node.node_id] = leaf_indices
            total += np.array(leaf_values).take(indices_by_node[tree[0].node_id])
        return self.intercept + self.coefficient * total


def with_probabilities(
    df: DataFrame, ensembles: Sequence[Ensemble]
) -> tuple[DataFrame, list[str]]:
    """Score `df` with multiple ensembles in a single Python UDF, without a shuffle.

    Returns the scored DataFrame and one SQL expression per ensemble for selecting its probability,
    which is null where there is no prediction.
    """
    if not ensembles:
        return df, []
    features = _required_inputs(ensembles)
    output_fields = [f"model_{i}" for i in range(len(ensembles))]

    def score(inputs: pa.Array) -> pa.Array:
        columns = _unpack_inputs(inputs, features)
        results = [ensemble.log_odds(columns, len(inputs)) for ensemble in ensembles]
        return pa.StructArray.from_arrays(
            [pa.array(r, from_pandas=True) for r in results], output_fields
        )

    udf = _nondeterministic_arrow_udf(
        score, ", ".join(f"{name} double" for name in output_fields)
    )
    scored_df = df.withColumn("_log_odds", udf(_pack_inputs(features)))
    return scored_df, [sigmoid(f"_log_odds.{name}") for name in output_fields]


def with_chosen_probability(
    df: DataFrame, ensembles: Sequence[Ensemble], index_column: str
) -> DataFrame:
    """Add `probability`, scoring each row with the ensemble whose index is in `index_column`."""
    features = _required_inputs(ensembles)

    def score(inputs: pa.Array, index_array: pa.Array) -> pa.Array:
        columns = _unpack_inputs(inputs, features)
        model_indices = index_array.to_numpy(zero_copy_only=False)
        result = np.full(len(inputs), np.nan)
        for i, ensemble in enumerate(ensembles):
            if len(row_indices := np.flatnonzero(model_indices == i)):
                subset = {name: values[row_indices] for name, values in columns.items()}
                result[row_indices] = ensemble.log_odds(subset, len(row_indices))
        return pa.array(result, from_pandas=True)

    scored_df = df.withColumn(
        "probability",
        _nondeterministic_arrow_udf(score, "double")(
            _pack_inputs(features), index_column
        ),
    )
    return scored_df.withColumn("probability", expr(sigmoid("probability")))


def _nondeterministic_arrow_udf(
    function: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF, marked non-deterministic so Spark does not rerun it in later filters."""
    return arrow_udf(function, result_type).asNondeterministic()


def _required_inputs(ensembles: Sequence[Ensemble]) -> list[str]:
    return sorted(set().union(*(ensemble.inputs for ensemble in ensembles)))


def _pack_inputs(features: Sequence[str]) -> Column:
    """Pack features into one array, which converts to Arrow much faster than separate columns."""
    array_expr = array(
        f"coalesce(double({quoted(name)}), double('NaN'))" for name in features
    )
    return expr(f"CAST({array_expr} AS array<double>)")


def _unpack_inputs(
    inputs: pa.ListArray, features: Sequence[str]
) -> dict[str, np.ndarray]:
    return dict(
        zip(
            features,
            inputs.flatten().to_numpy().reshape(len(inputs), len(features)).T.copy(),
        )
    )
