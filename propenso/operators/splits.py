"""Deterministic hash-based dataset splits.

Each row is assigned by a seeded hash of its key, so assignments are independent of row order and
partitioning, and stable across task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from propenso.functions.sql import literal, quoted
from propenso.operators.quantiles import order_statistics

DEFAULT_SEED = 0


def split_id(key: str, shares: Sequence[float], seed: int = DEFAULT_SEED) -> str:
    """Return a SQL expression for a key's one-based split ID, which is null if unassigned."""
    thresholds = [
        math.floor(bound * 2**64) - 2**63 - 1 for bound in _split_boundaries(shares)
    ]
    return _split_assignment_expr(_hash_expr(key, seed), dict(enumerate(thresholds, 1)))


def assign_split(
    rows: DataFrame, key: str, shares: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign keys to disjoint splits that approximate `shares`, without a shuffle.

    A key's assignment does not change when other keys are added or removed.
    """
    split_df = rows.selectExpr(
        quoted(key), f"{split_id(key, shares, seed)} AS split_id"
    )
    return (
        split_df
        if _split_boundaries(shares)[-1] == 1
        else split_df.filter("split_id IS NOT NULL")
    )


def assign_exact_split(
    rows: DataFrame, key: str, shares: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign unique integer keys to disjoint splits that match `shares` to the nearest row.

    The hash is collision-free for integers, so exact order statistics of the hashes can serve as
    split thresholds without sorting or shuffling the rows.
    """
    hashed_df = rows.selectExpr(quoted(key), f"{_hash_expr(key, seed)} AS _draw")
    end_ranks: dict[int, int] = {}

    def compute_end_ranks(row_count: int) -> list[int]:
        for split_number, bound in enumerate(_split_boundaries(shares), 1):
            if end_rank := math.floor(bound * row_count + Fraction(1, 2)):
                end_ranks[split_number] = end_rank
        return list(end_ranks.values())

    thresholds = order_statistics(hashed_df, ["_draw"], compute_end_ranks).get(
        "_draw", []
    )
    split_expr = _split_assignment_expr("_draw", dict(zip(end_ranks, thresholds)))
    return hashed_df.selectExpr(quoted(key), f"{split_expr} AS split_id").filter(
        "split_id IS NOT NULL"
    )


def members(
    rows: DataFrame, split_df: DataFrame, key: str, split_number: int
) -> DataFrame:
    """Return the rows assigned to `split_number` in `split_df`, whose keys must be unique.

    Project wide rows first, for example to their scores, to shuffle less data. This uses an inner
    join because Spark would push a semi join below that projection, cancelling the benefit.
    """
    return rows.join(split_df.filter(f"split_id = {split_number}").select(key), key)


def _hash_expr(key: str, seed: int) -> str:
    return f"xxhash64(bigint({literal(seed)}), {quoted(key)})"


def _split_boundaries(shares: Sequence[float]) -> list[Fraction]:
    bounds = list(
        accumulate(Fraction(share).limit_denominator(10**9) for share in shares)
    )
    if not bounds or min(shares) <= 0 or bounds[-1] > 1:
        raise ValueError(
            f"shares must be positive and add up to at most 1, not {shares}"
        )
    return bounds


def _split_assignment_expr(hash_expr: str, thresholds: dict[int, int]) -> str:
    branches = " ".join(
        f"WHEN {hash_expr} <= {literal(threshold)} THEN {n}"
        for n, threshold in thresholds.items()
    )
    return f"CASE {branches} END" if thresholds else "int(NULL)"
