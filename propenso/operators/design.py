"""Distributed regression design matrix, stored as NumPy blocks.

Rows are serialized into blocks once and cached. On each later pass, tasks read their blocks as raw
bytes and use BLAS to compute a few partial sums per model, which are then combined. Rows stay on
the executors, and the size of the collected result depends only on the number of terms and models.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from propenso.functions.sql import all_not_null, array, quoted
from propenso.operators.linear import INTERCEPT
from propenso.operators.slots import as_doubles
from propenso.runtime import aggregate, cached

MAX_PARTS = 1024
# Maximum number of partial sums to combine on the driver. Above this, Spark aggregates them first.
MAX_COLLECTED_SUMS = 1_000_000
# Blocks are streamed as they are built, and kept small to avoid stalling a task's connection.
BLOCK_ROWS = 4096

_MOMENT_FIELDS = "part string, moments array<double>"
_BLOCK_FIELDS = f"{_MOMENT_FIELDS}, block binary"

Part = str | None


class TooManyParts(ValueError):
    """Raised when the input exceeds a design's part limit and must be processed in batches."""


@dataclass(frozen=True)
class Moments:
    """Cross products, minima and maxima of the columns [1, inputs..., label] for a set of rows."""

    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        low = np.minimum(self.low, other.low)
        high = np.maximum(self.high, other.high)
        return Moments(self.products + other.products, low, high)

    @property
    def rows(self) -> int:
        return int(self.products[0, 0])

    @property
    def positives(self) -> int:
        return int(self.products[0, -1])

    @property
    def varying(self) -> list[int]:
        """Indices of the intercept and the non-constant inputs."""
        return [0, *np.flatnonzero(self.low[:-1] < self.high[:-1]).tolist()]


class Design:
    """Design matrix built from rows with a 0/1 label and no null inputs.

    Use as a context manager to cache the blocks on entry and unpersist them on exit. Rows can be
    grouped into named parts, such as folds. A part can be any size because its rows stay
    distributed across tasks. Each part's moments are collected to the driver, so exceeding
    `max_parts` raises `TooManyParts`.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str],
        label_col: str,
        part: str | None = None,
        max_parts: int = MAX_PARTS,
    ):
        self._max_parts = max_parts
        self.terms = [INTERCEPT, *inputs]
        self.parts: dict[Part, Moments] = {}
        self._blocks = _select_design_columns(rows, inputs, label_col, part).mapInArrow(
            _serialize_blocks, _BLOCK_FIELDS
        )
        self._tasks = 0
        self._cache = ExitStack()

    def __enter__(self) -> "Design":
        with ExitStack() as stack:
            stack.enter_context(cached(self._blocks))
            self.parts, self._tasks = _aggregate_moments(
                self._blocks, len(self.terms) + 1, self._max_parts
            )
            self._cache = stack.pop_all()
        return self

    def __exit__(self, *exc_info) -> None:
        self._cache.close()

    def moments(self, parts: Iterable[Part] | None = None) -> Moments:
        """Return the combined moments of the given parts, or of all parts by default."""
        selected_parts = self.parts if parts is None else parts
        return _merge_moments(
            (self.parts[part] for part in selected_parts), len(self.terms) + 1
        )

    def add_up(
        self, update_fn: Callable[[Part, np.ndarray, np.ndarray], None], size: int
    ) -> np.ndarray:
        """Sum the contributions of all blocks in a single pass.

        `update_fn(part, block, totals)` must add a block's contribution to `totals` in place.
        Each block has one row per term, followed by a row for the label.
        """
        width = len(self.terms) + 1

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(size)
            for batch in batches:
                for part, serialized in zip(batch["part"].to_pylist(), batch["block"]):
                    update_fn(part, _from_bytes(serialized.as_buffer(), width), totals)
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"at": nonzero_indices, "total": totals[nonzero_indices]}
            )

        sums_df = self._blocks.select("part", "block").mapInArrow(
            sum_partition, "at bigint, total double"
        )
        if self._tasks * size > MAX_COLLECTED_SUMS:
            sums_df = aggregate(sums_df, ["at"], total="sum(total)")
        table = sums_df.toArrow()
        return np.bincount(
            table["at"].to_numpy(), table["total"].to_numpy(), minlength=size
        )


def compute_design_moments(
    rows: DataFrame, inputs: Sequence[str], label_col: str
) -> Moments:
    """Compute the moments of a design matrix in a single pass, without caching its rows."""

    def compute_block_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches):
            yield pa.record_batch(_moment_fields(part, block))

    width = len(inputs) + 2
    moments_df = _select_design_columns(rows, inputs, label_col, None).mapInArrow(
        compute_block_moments, _MOMENT_FIELDS
    )
    parts, _ = _aggregate_moments(moments_df, width, max_parts=1)
    return _merge_moments(parts.values(), width)


def _select_design_columns(
    rows: DataFrame, inputs: Sequence[str], label_col: str, part: str | None
) -> DataFrame:
    valid_df = rows.filter(f"{quoted(label_col)} IN (0, 1) AND {all_not_null(inputs)}")
    # A single array column converts to Arrow much faster than one column per input.
    values_expr = array(["1D", *as_doubles([*inputs, label_col])])
    design_df = valid_df.selectExpr(
        f"string({part or 'NULL'}) AS _part", f"{values_expr} AS _values"
    )
    return design_df.sortWithinPartitions("_part") if part else design_df


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Part, np.ndarray]]:
    for batch in batches:
        matrix = batch["_values"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        runs = pc.run_end_encode(batch["_part"])
        run_bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for part, (start, end) in zip(runs.values.to_pylist(), run_bounds):
            for offset in range(start, end, BLOCK_ROWS):
                yield part, matrix[:, offset : min(offset + BLOCK_ROWS, end)]


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, block in _blocks(batches):
        serialized = pa.array([_to_bytes(block)], pa.binary())
        yield pa.record_batch(_moment_fields(part, block) | {"block": serialized})


def _moment_fields(part: Part, block: np.ndarray) -> dict[str, pa.Array]:
    moments = np.concatenate([(block @ block.T).ravel(), block.min(1), block.max(1)])
    return {"part": pa.array([part], pa.string()), "moments": pa.array([moments])}


def _to_bytes(block: np.ndarray) -> bytes:
    """Serialize a block, storing flags and counts as int16 to shrink the cache to about a third."""
    with np.errstate(invalid="ignore"):
        int16_block = block.astype(np.int16)
    int16_mask = (int16_block == block).all(axis=1)
    return b"".join([block[~int16_mask], int16_block[int16_mask], int16_mask])


def _from_bytes(buffer: pa.Buffer, width: int) -> np.ndarray:
    int16_mask = np.frombuffer(buffer, bool, offset=len(buffer) - width)
    num_int16 = int(int16_mask.sum())
    num_float64 = width - num_int16
    num_rows = (len(buffer) - width) // (8 * num_float64 + 2 * num_int16)
    block = np.empty((width, num_rows))
    block[~int16_mask] = np.ndarray((num_float64, num_rows), np.float64, buffer)
    block[int16_mask] = np.ndarray(
        (num_int16, num_rows), np.int16, buffer, offset=8 * num_float64 * num_rows
    )
    return block


def _aggregate_moments(
    blocks_df: DataFrame, width: int, max_parts: int
) -> tuple[dict[Part, Moments], int]:
    """Return the moments of each part and the number of Spark partitions the blocks span."""
    min_offset = width * width
    max_offset = width * (width + 1)
    size = width * (width + 2)
    exploded_df = blocks_df.selectExpr(
        "part", "moments", "spark_partition_id() AS task"
    ).selectExpr("part", "task", "posexplode(moments) AS (at, x)")
    merge_expr = f"CASE WHEN at < {min_offset} THEN sum(x) WHEN at < {max_offset} THEN min(x) ELSE max(x) END"
    merged_df = aggregate(
        exploded_df, ["part", "at"], x=merge_expr, tasks="max(task) + 1"
    )
    table = merged_df.limit(max_parts * size + 1).toArrow()
    if len(table) > max_parts * size:
        raise TooManyParts(f"the rows have more than {max_parts} parts")
    table = table.sort_by([("part", "ascending"), ("at", "ascending")])
    part_names = table["part"][::size].to_pylist()
    values = table["x"].to_numpy().reshape(-1, size)
    parts = {
        part: Moments(
            flat[:min_offset].reshape(width, width),
            flat[min_offset:max_offset],
            flat[max_offset:],
        )
        for part, flat in zip(part_names, values)
    }
    return parts, pc.max(table["tasks"]).as_py() or 0


def _merge_moments(moments: Iterable[Moments], width: int) -> Moments:
    identity = Moments(
        np.zeros((width, width)), np.full(width, np.inf), np.full(width, -np.inf)
    )
    return reduce(Moments.__add__, moments, identity)
