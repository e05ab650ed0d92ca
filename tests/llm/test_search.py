"""Test the pivot index against brute-force inner product search."""

import math

import duckdb
import numpy as np
import pytest

from propenso.llm import queries, queries_sql
from propenso.llm.search import build_index, top_inner_products
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_rows
from tests.support.faults import lose_executor_data

RNG = np.random.default_rng(0)
CLUSTERED_VECTORS = RNG.normal(0, 100, (12, 6))[RNG.integers(0, 12, 900)] + RNG.normal(
    0, 2, (900, 6)
)
DATASETS = {
    "clustered": CLUSTERED_VECTORS,
    "very different lengths": np.floor(
        RNG.normal(0, 3, (600, 8)) * RNG.pareto(1, (600, 1))
    ),
    "full of ties": np.vstack([RNG.integers(-1, 2, (400, 3)), np.ones((300, 3))]),
}


@pytest.fixture
def vectors(frame):
    schema = "vec_id long, embedding array<double>"
    return lambda rows: with_clashing_columns(frame(schema, rows).coalesce(3))


def brute_force_top_k(matrix, query_id, k):
    scores = matrix @ matrix[query_id]
    ranked_ids = [
        vec_id
        for vec_id in np.argsort(-scores, kind="stable").tolist()
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, scores[vec_id])
        for rank, vec_id in enumerate(ranked_ids[:k], 1)
    ]


@pytest.mark.parametrize("name, sample_rows", list(zip(DATASETS, [500, 40, 500])))
def test_results_match_brute_force(spark, vectors, name, sample_rows):
    vectors_df = vectors(enumerate(DATASETS[name].tolist()))
    index = build_index(vectors_df, pivots=12, slab_rows=100, sample_rows=sample_rows)
    lose_executor_data(spark)
    expected = [
        row
        for query_id in range(0, len(DATASETS[name]), 7)
        for row in brute_force_top_k(DATASETS[name], query_id, 9)
    ]
    assert_rows(
        top_inner_products(index, vectors_df.filter("vec_id % 7 = 0"), 9), expected
    )


def test_bounds_prune_most_clustered_data(vectors):
    index = build_index(
        vectors(enumerate(CLUSTERED_VECTORS.tolist())), pivots=36, slab_rows=100
    )
    kth_scores = np.array(
        [
            brute_force_top_k(CLUSTERED_VECTORS, query_id, 5)[-1][-1]
            for query_id in range(50)
        ]
    )
    upper_bounds = index.space.ceilings(CLUSTERED_VECTORS[:50], index.annuli.toArrow())
    assert np.mean(upper_bounds >= kth_scores[:, None]) < 0.25


def test_identical_vectors_are_balanced_across_slabs(vectors):
    index = build_index(vectors((n, [1.0, 2.0]) for n in range(800)), slab_rows=100)
    slab_sizes = (
        index.annuli.selectExpr("slab", "length(rows) AS size")
        .groupBy("slab")
        .sum("size")
    )
    assert (
        max(size for _, size in slab_sizes.collect())
        <= 110 * index.space.row_type().itemsize
    )


def test_edge_case_vectors(vectors):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = vectors(
        [
            (0, [1.0, 2.0]),
            (1, [3.0]),
            (1, [3.0]),
            (2, []),
            (3, [0.0, 0.0]),
            *invalid_rows,
        ]
    )
    matrix = np.array([[1.0, 2.0], [3, 0], [0, 0], [0, 0]])
    expected = [
        row for query_id in range(4) for row in brute_force_top_k(matrix, query_id, 20)
    ]
    index = build_index(vectors_df)
    assert_rows(top_inner_products(index, vectors_df, 20), expected)
    higher_dim_df = vectors([(0, [1.0, 2.0, 7.0])])
    assert_rows(
        top_inner_products(index, higher_dim_df, 1, skip_own=False), [(0, 1, 0, 5.0)]
    )
    assert top_inner_products(index, vectors([]), 20).collect() == []
    assert top_inner_products(build_index(vectors([])), vectors_df, 20).collect() == []


def test_nearest_embeddings_match_reference_sql(spark, regular):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{regular}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries_sql.NEAREST_EMBEDDINGS).fetchall()
    assert_rows(queries.nearest_embeddings(spark, regular), expected)
