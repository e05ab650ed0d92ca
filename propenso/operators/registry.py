"""Model registry tables with the columns `model_version`, `model_id` and `model`."""

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propenso.functions.sql import is_in, literal
from propenso.operators.latest import get_latest_row
from propenso.operators.trees import NODE_FIELDS, Ensemble
from propenso.sources.files import escape_glob
from propenso.sources.pmml import InvalidModelError, read_model
from propenso.sources.scratch import process_in_chunks

DEPLOYMENT_ORDER = ("deployed_at", "model_version")

# Limits on the models sent to the executors in a single pass over the data.
MAX_MODELS_PER_PASS = 32
MAX_BYTES_PER_PASS = 64 << 20

_INSPECTION_FIELDS = (
    "problem string, trees int, leaves int, max_depth int, inputs_used int"
)


class Model(NamedTuple):
    """A loaded model file, holding either the parsed ensemble or a validation error."""

    version: str
    model_id: str
    ensemble: Ensemble | None
    problem: str | None = None

    def usable(self) -> Ensemble:
        """Return the ensemble, or raise InvalidModelError if the model is invalid."""
        if self.ensemble is None:
            raise InvalidModelError(f"model {self.version}: {self.problem}")
        return self.ensemble


def read_model_file(
    spark: SparkSession, path: str, model_id: str, version: str
) -> DataFrame:
    """Read the raw bytes at `path` into a single-row model table."""
    binary_df = spark.read.format("binaryFile").load(escape_glob(path))
    # Spark returns no rows for an empty file, so aggregate to guarantee exactly one row.
    single_file_check = (
        "assert_true(count(*) <= 1, 'the path holds more than one file') IS NULL"
    )
    return binary_df.selectExpr(
        f"{literal(version)} AS model_version",
        f"{literal(model_id)} AS model_id",
        f"if({single_file_check}, coalesce(first(content), X''), NULL) AS model",
    )


def get_latest_deployment(registry: DataFrame) -> Row:
    """Return the latest deployment's ID, version and time, breaking ties by highest version."""
    return get_latest_row(
        registry.select("model_id", "model_version", "deployed_at"), DEPLOYMENT_ORDER
    )


def fetch_model(
    files: DataFrame,
    model_id: str,
    version: str,
    inputs: Collection[str],
    max_bytes: int = MAX_BYTES_PER_PASS,
) -> Model:
    """Load a model by ID and version. Reject a file over `max_bytes` without collecting it."""
    models = _load_models(
        files.where(f"model_id = {literal(model_id)}"), [version], inputs, max_bytes
    )
    if not models:
        raise LookupError(f"there is no version {version} of model {model_id}")
    return models[0]


def map_model_batches(
    files: DataFrame,
    inputs: Collection[str],
    work: Callable[[list[Model], bool], DataFrame],
) -> DataFrame:
    """Apply `work` to all models in batches within the per-pass limits, and union the results.

    File sizes are checked before any content is collected. `work` also receives a flag marking the
    first batch. It is always called at least once, with an empty batch if there are no models.
    """
    sizes = files.selectExpr("model_version", "octet_length(model)").collect()
    batches, batch_bytes = [[]], 0
    for version, size in sorted(sizes):
        is_full = (
            len(batches[-1]) == MAX_MODELS_PER_PASS
            or batch_bytes + size > MAX_BYTES_PER_PASS
        )
        if is_full and batches[-1]:
            batches.append([])
            batch_bytes = 0
        batches[-1].append(version)
        batch_bytes += size
    return process_in_chunks(
        range(len(batches)),
        lambda i: work(_load_models(files, batches[i], inputs), i == 0),
    )


def inspect_models(files: DataFrame, inputs: Collection[str]) -> DataFrame:
    """Add each model's depth and tree, leaf and input counts, or its error in `problem`."""
    result_type = pa.struct(to_arrow_schema(StructType.fromDDL(_INSPECTION_FIELDS)))

    def inspect_model(content: bytes) -> tuple:
        try:
            model = read_model(content, inputs)
        except InvalidModelError as error:
            return str(error), None, None, None, None
        return None, len(model.trees), model.leaves, model.depth, len(model.inputs)

    def inspect_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            [inspect_model(content.as_py()) for content in contents], result_type
        )

    inspected_df = files.withColumn(
        "_facts", arrow_udf(inspect_batch, _INSPECTION_FIELDS)("model")
    )
    return inspected_df.select(*files.columns, "_facts.*")


def explode_nodes(files: DataFrame, inputs: Collection[str]) -> DataFrame:
    """Explode each model into one row per tree node, with a zero-based `tree_id`."""
    schema = StructType.fromDDL(f"model_version string, tree_id int, {NODE_FIELDS}")
    arrow_schema = to_arrow_schema(schema)

    def extract_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for version, content in zip(
                batch["model_version"].to_pylist(), batch["model"]
            ):
                trees = read_model(content.as_py(), inputs).trees
                nodes = [
                    (version, i, *node) for i, tree in enumerate(trees) for node in tree
                ]
                yield pa.record_batch(list(zip(*nodes)), schema=arrow_schema)

    return files.select("model_version", "model").mapInArrow(extract_nodes, schema)


def _load_models(
    files: DataFrame,
    versions: Sequence[str],
    inputs: Collection[str],
    max_bytes: int = MAX_BYTES_PER_PASS,
) -> list[Model]:
    selected_df = files.where(is_in("model_version", versions)).selectExpr(
        "model_version",
        "model_id",
        f"if(octet_length(model) <= {max_bytes}, model, NULL)",
    )
    models = []
    for version, model_id, content in selected_df.collect():
        if content is None:
            raise ValueError(
                f"the file of model {version} is larger than {max_bytes} bytes"
            )
        try:
            models.append(Model(version, model_id, read_model(bytes(content), inputs)))
        except InvalidModelError as error:
            models.append(Model(version, model_id, None, str(error)))
    return sorted(models, key=lambda model: model.version)
