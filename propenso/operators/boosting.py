"""Min-max scaling and gradient-boosted trees, trained with Spark ML and exportable as PMML."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from propenso.functions.metrics import log_loss
from propenso.functions.sql import array, literal, quoted
from propenso.operators.scaling import MinMaxScaling
from propenso.operators.splits import split_id
from propenso.operators.trees import Ensemble, Node, with_probabilities
from propenso.runtime import aggregate, run_concurrently
from propenso.sources.pmml import Field, read_model, write_model
from propenso.sources.scratch import checkpoint

# Scaled training values lie in [0, 1]. Nulls are imputed below that range, so they go left at every
# split and a tree can still separate them from non-null values.
_MISSING = -1.0
# Spark's tree outputs sum to half the log odds.
_LINK_COEFFICIENT = 2.0
# Matches a split or a leaf in Spark's `toDebugString`, which prints numbers at full precision.
_DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
# The holdout hashes the same key as the upstream split that chose the rows, so it needs its own seed.
_HOLDOUT_SEED = -1
EXPORT_TOLERANCE = 1e-6
MIN_PARTITIONS = 4
# With two dozen features, each training pass reads about 100 MB for this many rows.
PARTITION_ROWS = 200_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees."""

    max_depth: int = 5
    learning_rate: float = 0.2
    trees: int = 20
    seed: int = 0


@dataclass(frozen=True)
class BoostedModel:
    """A fitted min-max scaler and the tree ensemble trained on its output."""

    scaling: MinMaxScaling
    trees: GBTClassificationModel
    label: str
    settings: BoostingParams

    def score(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add a column with the positive-class probability, which is never null."""
        features_df = _with_feature_vector(rows, self.scaling)
        scored_df = self.trees.transform(features_df, {self.trees.predictionCol: ""})
        probability = vector_to_array(col("_probabilities"))[1]
        return scored_df.withColumn(output, probability).drop(
            "_vector", "_raw", "_probabilities"
        )

    def to_pmml(self) -> str:
        """Serialize the scaler and the trees to a PMML string."""
        fields = self.scaling.factors()
        node_matches = _DEBUG_NODE_PATTERN.finditer(self.trees.toDebugString)
        trees = [
            _parse_subtree(node_matches, fields, weight)
            for weight in self.trees.treeWeights
        ]
        return write_model(Ensemble(trees, 0.0, _LINK_COEFFICIENT), fields, self.label)

    def verify_export(self, text: str, rows: DataFrame) -> int:
        """Check that the PMML export matches this model on every row, and return the row count."""
        exported = read_model(text.encode(), self.scaling.ranges)
        scored_df, [exported_score] = with_probabilities(
            self.score(rows, "_trained"), [exported]
        )
        is_close = f"abs({exported_score} - _trained) <= {literal(EXPORT_TOLERANCE)}"
        total, matched = aggregate(
            scored_df, [], n="count(*)", agreeing=f"count_if({is_close})"
        ).first()
        if matched < total:
            raise ValueError(
                f"the file scores {total - matched} of {total} rows differently"
            )
        return total


def repartition_deterministically(
    rows: DataFrame, key: str, partitions: int | None = None
) -> DataFrame:
    """Checkpoint training rows in a layout determined only by their unique key and `partitions`.

    Spark ML samples candidate split thresholds per partition, so a different layout produces
    different trees. By default the rows are counted and one partition is used per `PARTITION_ROWS`,
    so more data means more tasks rather than larger ones, and the model is independent of the
    cluster configuration.
    """
    if partitions is None:
        partitions = max(math.ceil(rows.count() / PARTITION_ROWS), MIN_PARTITIONS)
    return checkpoint(rows.repartition(partitions, key).sortWithinPartitions(key))


def fit_boosted(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    candidates: Sequence[BoostingParams],
) -> list[BoostedModel]:
    """Train one model per candidate parameter set, concurrently.

    Expects rows from `repartition_deterministically` with a 0/1 label. Inputs may be null.
    """
    scaling = MinMaxScaling.fit(rows, inputs)
    # Training runs one job per tree level; checkpoint so each job doesn't carry the scaling code.
    train_df = checkpoint(_with_feature_vector(rows, scaling).select("_vector", label))
    if train_df.isEmpty():
        raise ValueError("there are no labelled rows to train on")

    def fit(params: BoostingParams) -> BoostedModel:
        classifier = GBTClassifier(
            featuresCol="_vector",
            labelCol=label,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            maxIter=params.trees,
            seed=params.seed,
        )
        classifier.setRawPredictionCol("_raw").setProbabilityCol("_probabilities")
        return BoostedModel(scaling, classifier.fit(train_df), label, params)

    return run_concurrently(
        rows.sparkSession, *(partial(fit, params) for params in candidates)
    )


def compute_holdout_losses(
    rows: DataFrame,
    inputs: Sequence[str],
    label: str,
    key: str,
    candidates: Sequence[BoostingParams],
    holdout_fraction: float = 0.2,
) -> dict[BoostingParams, float]:
    """Fit each candidate on the training split and return its log loss on the holdout split."""
    is_holdout = f"{split_id(key, [holdout_fraction], _HOLDOUT_SEED)} IS NOT NULL"
    holdout_df = rows.filter(is_holdout)
    loss_exprs = {}
    for i, model in enumerate(
        fit_boosted(rows.filter(f"NOT ({is_holdout})"), inputs, label, candidates)
    ):
        holdout_df = model.score(holdout_df, f"_chance_{i}")
        loss_exprs[f"loss_{i}"] = log_loss(quoted(label), f"_chance_{i}")
    return dict(zip(candidates, aggregate(holdout_df, [], **loss_exprs).first()))


def _with_feature_vector(rows: DataFrame, scaling: MinMaxScaling) -> DataFrame:
    """Add a feature vector scaled exactly as in the PMML export, so both branch identically."""
    features = array(
        f"coalesce({quoted(name)} * {literal(scale)} + {literal(shift)}, {literal(_MISSING)})"
        for name, scale, shift in scaling.factors()
    )
    metadata = {"ml_attr": {"num_attrs": len(scaling.ranges)}}
    return rows.select(
        "*", array_to_vector(expr(features)).alias("_vector", metadata=metadata)
    )


def _parse_subtree(
    node_matches: Iterator[re.Match],
    fields: Sequence[Field],
    weight: float,
    node_id: int = 1,
) -> list[Node]:
    """Consume and parse one subtree from debug string matches, which are in preorder."""
    feature, threshold, value = next(node_matches).groups()
    if value is not None:
        return [Node(node_id, float(value) * weight)]
    children = 2 * node_id, 2 * node_id + 1
    split = (*fields[int(feature)], float(threshold))
    left, right = (
        _parse_subtree(node_matches, fields, weight, child) for child in children
    )
    return [
        Node(node_id, None, *children, *split, inclusive=True, missing_left=True),
        *left,
        *right,
    ]
