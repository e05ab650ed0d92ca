"""Tests for row numbering, ranking and running totals across multiple partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import asc, desc

from propenso.operators.latest import get_latest_per_key, deduplicate_by_key
from propenso.operators.ordering import (
    number_rows,
    rank_descending,
    running_totals,
    top_per_group,
)
from tests.support.compare import assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def tied_scores():
    """Return rows where half share one score, so the tie spans multiple partitions."""
    rng = random.Random(5)
    return [(key, 0.5 if key % 2 else rng.randrange(40) / 40) for key in range(500)]


def test_rows_are_numbered_without_gaps(frame):
    rows = tied_scores()
    numbered = number_rows(
        frame("id int, p double", rows), [desc("p"), asc("id")], "place"
    )
    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert numbered.total == len(rows)
    assert_rows(
        numbered.rows, [(*row, row_number) for row_number, row in enumerate(ordered, 1)]
    )


@pytest.mark.parametrize(
    "rows", [tied_scores(), [(n, 0.3) for n in range(50)], [(1, 0.1)], []]
)
def test_ties_share_a_rank_across_partitions(frame, rows):
    ranked_df = rank_descending(frame("id int, p double", rows), "p", "id", "rank").rows
    assert_rows(
        ranked_df,
        [(key, p, 1 + sum(other > p for _, other in rows)) for key, p in rows],
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)


def test_running_totals_for_skewed_small_and_null_groups(frame):
    groups = {"dominant": range(300), "small": range(3), None: range(80)}
    rows = [(group, i, i % 7) for group, steps in groups.items() for i in steps]
    expected = [
        (group, i, i % 7, running_total, sum(step % 7 for step in steps))
        for group, steps in groups.items()
        for i, running_total in zip(steps, accumulate(step % 7 for step in steps))
    ]
    totals_df = running_totals(
        frame("g string, at int, n int", rows), ["g"], [asc("at")], ["n"]
    )
    assert_rows(totals_df, expected)


def test_top_per_group_applies_partial_limit_before_shuffle(frame):
    rows = [
        (group, n)
        for group, size in (("a", 200), ("b", 2), (None, 9))
        for n in range(size)
    ]
    repartitioned_df = frame("g string, n int", rows).repartition(5)
    top_df = top_per_group(repartitioned_df, ["g"], [desc("n")], 3, "at")
    expected = {"a": (199, 198, 197), "b": (1, 0), None: (8, 7, 6)}
    assert_rows(
        top_df,
        [
            (g, n, rank)
            for g, values in expected.items()
            for rank, n in enumerate(values, 1)
        ],
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_df)


def test_latest_per_key_returns_entire_row_including_nulls(frame):
    rows = [
        (1, 5, 1, "old"),
        (1, 6, 2, "tied"),
        (1, 6, 3, None),
        (1, 6, 3, None),
        (2, 1, 0, "x"),
    ]
    latest_df = get_latest_per_key(
        frame("k int, at int, id int, v string", rows), ["k"], ["at", "id"]
    )
    assert_rows(latest_df, [(1, 6, 3, None), (2, 1, 0, "x")])


def test_deduplication_applies_partial_limit_before_shuffle(frame):
    deduplicated_df = deduplicate_by_key(
        frame("k int, v string", [(1, None)] * 50 + [(2, "x")]), "k"
    )
    assert_rows(deduplicated_df, [(1, None), (2, "x")])
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated_df)
