"""Test substring deduplication against a brute-force n-gram lookup."""

import random

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from propenso.llm import queries, queries_sql
from propenso.llm.substrings import ShardingConfig, remove_repeated_passages
from propenso.llm.suffix_automaton import build_automaton, find_matched_spans
from tests.llm.corpus import EDGE_CASE_ROWS, VERY_LONG_TEXT, generate_text, split_words
from tests.support.compare import assert_rows
from tests.support.faults import lose_executor_data


def find_duplicate_positions(docs, ngram_size):
    """For each (doc_id, words), yield the positions in n-grams shared with a lower doc_id."""

    def get_ngrams(words):
        return [
            tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
        ]

    min_doc_ids = {}
    for doc_id, words in sorted(
        (doc for doc in docs if doc[0] is not None), reverse=True
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(words), doc_id)
    for doc_id, words in docs:
        indexed_ngrams = enumerate(get_ngrams(words) if doc_id is not None else [])
        yield {
            i + offset
            for i, ngram in indexed_ngrams
            if min_doc_ids[ngram] < doc_id
            for offset in range(ngram_size)
        }


def assert_matches_reference(result_df, rows, ngram_size=13):
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            [w for i, w in enumerate(words) if i not in removed],
            len(words),
            sorted(removed),
        )
        for (doc_id, words), removed in zip(
            docs, find_duplicate_positions(docs, ngram_size)
        )
    ]
    actual = []
    for row in result_df.collect():
        removed = [i for start, end in row.spans for i in range(start, end)]
        assert row.n_removed == len(removed)
        actual.append((row.doc_id, split_words(row.text), row.n_words, removed))
    assert sorted(actual, key=str) == sorted(expected, key=str)


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=5), st.integers(1, 5)
)
def test_matched_spans_cover_duplicate_ngrams(passages, ngram_size):
    docs = list(enumerate(passages, -2))
    automaton = build_automaton(docs)
    for (doc_id, symbols), expected in zip(
        docs, find_duplicate_positions(docs, ngram_size)
    ):
        spans = find_matched_spans(automaton, doc_id, symbols, ngram_size)
        assert [i for start, end in spans for i in range(start, end)] == sorted(
            expected
        )


@pytest.mark.parametrize(
    "sharding",
    [ShardingConfig(), ShardingConfig(8, 40, 2), ShardingConfig(8, 40, 0)],
    ids=["all broadcast", "both ways", "all routed"],
)
def test_all_sharding_configs_match_reference(spark, documents, sharding):
    rng = random.Random(3)
    texts = [generate_text(0, 200)]
    for n in range(1, 120):
        source_words = split_words(rng.choice(texts))
        start = rng.randrange(20)
        excerpt = " ".join(source_words[start : start + rng.choice([12, 13, 14, 60])])
        texts.append(
            f"{generate_text(n, 20)} {excerpt} {generate_text(500, 15) * (n % 3)} {generate_text(n + 1000, n % 9)}"
        )
    rows = list(zip(rng.sample(range(1000), 130), texts + texts[:10]))
    result_df = remove_repeated_passages(documents(rows), sharding=sharding)
    lose_executor_data(spark)
    assert_matches_reference(result_df, rows)


def test_edge_case_rows(documents):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id and doc_id + 100, text) for doc_id, text in EDGE_CASE_ROWS),
    ]
    rows += [
        (20_000, VERY_LONG_TEXT[-300:]),
        (20_000, generate_text(8, 300)),
        (20_001, generate_text(8, 300)[900:]),
    ]
    assert_matches_reference(remove_repeated_passages(documents(rows)), rows)


def test_preserves_whitespace_in_remaining_text(documents):
    result_df = remove_repeated_passages(
        documents([(1, "b c"), (2, " a\tb\n c  d\n\ne ")]), min_words=2
    )
    assert_rows(result_df.select("text"), [("b c",), (" a\td\n\ne ",)])


def test_empty_input(documents):
    assert remove_repeated_passages(documents([])).collect() == []


def test_repeated_passages_match_reference_sql(spark, regular):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{regular}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.REPEATED_PASSAGES).fetchall()
    assert_rows(queries.repeated_passages(spark, regular), expected)
