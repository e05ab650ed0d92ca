"""Tests for MinHash signatures and near-duplicate clusters against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from propenso.llm import minhash, near_duplicates
from propenso.llm.components import connected_components
from propenso.llm.near_duplicates import Similarity, find_near_duplicates
from propenso.llm.text import GOLDEN_RATIO_64, mix64
from propenso.operators import joins
from tests.llm.corpus import EDGE_CASE_ROWS, VERY_LONG_TEXT, generate_text, split_words
from tests.support.compare import assert_rows
from tests.support.faults import lose_executor_data


def shingles_of(text):
    words = split_words(text)
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def probability_jaccard(x, y):
    return sum(
        1 / sum(max(x[j] / x[i], y[j] / y[i]) for j in x.keys() | y)
        for i in x.keys() & y
    )


def mutate_text(text, num_edits, seed):
    words = split_words(text)
    rng = random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def find_connected_components(nodes, edges):
    components = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


WEIGHTED_TEXTS = [
    generate_text(1, 30) * repeats + generate_text(2, num_words)
    for repeats in (1, 3, 4)
    for num_words in (0, 10, 60)
]


def test_exact_similarity_and_prefilter_agree_with_reference():
    shingled = minhash.shingle(pa.array(WEIGHTED_TEXTS), 5)
    candidate_mask = minhash.prefilter_pairs(shingled, 0.8)
    for i, j in combinations(range(len(shingled)), 2):
        expected = probability_jaccard(
            shingles_of(WEIGHTED_TEXTS[i]), shingles_of(WEIGHTED_TEXTS[j])
        )
        assert minhash.probability_jaccard(shingled[i], shingled[j]) == pytest.approx(
            expected
        )
        assert candidate_mask[i, j] or expected < 0.8
    assert not candidate_mask.all()


def test_signature_match_rate_approximates_similarity():
    shingled = minhash.shingle(pa.array(WEIGHTED_TEXTS), 5)
    signatures = minhash.compute_signatures(shingled, 4096)
    for i, j in combinations(range(len(shingled)), 2):
        exact = minhash.probability_jaccard(shingled[i], shingled[j])
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(exact, abs=0.03)


def test_early_stopping_does_not_change_signatures():
    shingled = minhash.shingle(
        pa.array([*WEIGHTED_TEXTS, "one", generate_text(3, 40_000)]), 5
    )
    for shingles, signature in zip(
        shingled[:-1], minhash.compute_signatures(shingled, 16)
    ):
        bits = mix64(
            shingles.hashes
            + np.arange(1, 500, dtype=np.uint64)[:, None] * np.uint64(GOLDEN_RATIO_64)
        )
        arrival_times = (
            np.cumsum(-np.log(((bits >> 32) + 0.5) / 2**32), axis=0) / shingles.counts
        )
        registers = (bits & 0xFFFF_FFFF) >> 28
        min_indices = [
            np.where(registers == r, arrival_times, np.inf).min(axis=0).argmin()
            for r in range(16)
        ]
        assert list(signature) == list(shingles.hashes[min_indices] >> 32)


@pytest.mark.parametrize(
    "block_shingles", [150_000, 1_000], ids=["one block", "many blocks"]
)
def test_clusters_match_all_pairs_comparison(spark, documents, block_shingles):
    # Variants above and below the threshold, a transitive chain, exact duplicates and unrelated texts.
    texts = [mutate_text(generate_text(0, 90), n % 4, n) for n in range(45)] + [
        generate_text(5, 70)
    ]
    for n in range(8):
        texts.append(mutate_text(texts[-1], 1, n))
    texts += (
        [generate_text(6, 30)] * 40
        + [generate_text(n, 50) for n in range(10, 30)]
        + WEIGHTED_TEXTS
    )
    random.Random(1).shuffle(texts)
    shingled = list(map(shingles_of, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(shingled[a], shingled[b]) >= 0.8 - 1e-12
    ]
    expected = [
        (n, label, n == label)
        for n, label in find_connected_components(range(len(texts)), edges).items()
    ]

    result_df = find_near_duplicates(
        documents(enumerate(texts)), Similarity(block_shingles=block_shingles)
    )
    lose_executor_data(spark)
    assert_rows(result_df, expected)


def test_handles_edge_case_rows_and_threshold_boundary(documents):
    nine_words = "a b c d e f g h i"
    extra_rows = [
        (1, nine_words),
        (2, nine_words[:-2]),
        (3, nine_words[4:]),
        (4, None),
        (5, " x\n"),
        (6, VERY_LONG_TEXT + " end"),
    ]
    duplicate_of = {2: 1, 9004: 5, 9006: 6}
    ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS + extra_rows} - {None}
    expected = [(n, duplicate_of.get(n, n), n not in duplicate_of) for n in ids]
    assert_rows(find_near_duplicates(documents(EDGE_CASE_ROWS + extra_rows)), expected)


def test_large_cluster_is_salted_and_merged_in_one_round(documents, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 100)
    monkeypatch.setattr(joins, "_partitions", lambda df: 200)
    monkeypatch.setattr(near_duplicates, "_SHARE_MEMBERS", 300)
    original_verify = near_duplicates._verify
    verify_calls = []
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: verify_calls.append(1) or original_verify(*args),
    )
    docs_df = documents((n, f"{generate_text(0, 200)} w{n}") for n in range(1500))
    result_df = find_near_duplicates(docs_df, Similarity(block_shingles=25_000))
    assert_rows(result_df.groupBy("class_id").count(), [(0, 1500)])
    assert len(verify_calls) == 1


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicates(documents([])).collect() == []


def test_contracts_graphs_too_large_for_one_task(frame, monkeypatch):
    monkeypatch.setattr(joins, "MIN_HEAVY_ROWS", 500)
    path_edges = [(n, n + 1) for n in range(150)]
    star_edges = [(1000, n) for n in range(1000, 2000)]
    edges_df = frame(
        "node long, other long", [*path_edges, *star_edges, (-5, -6), (-6, -5)]
    ).coalesce(2)
    result_df = connected_components(edges_df, task_links=60)
    component_stats_df = result_df.groupBy("component").agg(
        {"node": "min", "*": "count"}
    )
    assert_rows(
        component_stats_df.select("`min(node)`", "`count(1)`"),
        [(0, 151), (1000, 1000), (-6, 2)],
    )
