"""Test repetition metrics against a reference, and the quality classifier on held-out labels."""

from collections import Counter

import numpy as np
import pytest

from propenso.llm import queries
from propenso.llm.quality import score_quality, fit_platt_scaling, train_quality
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, split_words
from tests.support.compare import assert_rows

LABEL_SCHEMA = "doc_id long, quality int"


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    fails_rules = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    word_stats = len(words), sum(map(len, words))
    return (
        *word_stats,
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def test_falls_back_to_heuristic_rules_without_valid_labels(documents, frame):
    five_gram = "a b c d e "
    texts = [
        "#a\n#a\n\n \n \n#a\r\n<&>",
        five_gram,
        five_gram,
        five_gram * 2 + generate_text(1, 40),
        five_gram * 2 + generate_text(1, 39),
    ]
    rows = [
        *enumerate([*texts, generate_text(2, 9), generate_text(2, 10)]),
        *EDGE_CASE_ROWS,
    ]
    model = train_quality(
        documents(rows), frame(LABEL_SCHEMA, [(0, None), (1, 5), (77, 1)])
    )
    expected = [
        (
            n,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
            0.5,
        )
        for n, text in rows
    ]
    assert_rows(score_quality(documents(rows), model).drop("tier"), expected)


def test_trains_on_edge_case_rows(documents, frame):
    labels = frame(
        LABEL_SCHEMA, [(doc_id, i % 2) for i, (doc_id, _) in enumerate(EDGE_CASE_ROWS)]
    )
    model = train_quality(documents(EDGE_CASE_ROWS), labels, max_bytes=100_000)
    assert all(
        0 < row.probability < 1
        for row in score_quality(documents(EDGE_CASE_ROWS), model).collect()
    )


def test_empty_input(documents, frame):
    model = train_quality(documents([]), frame(LABEL_SCHEMA, []))
    assert score_quality(documents([]), model).collect() == []


def test_held_out_predictions_are_accurate_and_calibrated(spark, regular):
    docs, labels = (
        queries.read_table(spark, regular, name) for name in ("documents", "labels")
    )
    model = train_quality(docs, labels.filter("doc_id % 3 != 0"))
    predictions = (
        score_quality(docs, model)
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        np.mean([(row.probability >= 0.5) == row.quality for row in predictions]) > 0.97
    )
    assert np.mean([(row.probability - row.quality) ** 2 for row in predictions]) < 0.02
    for row in predictions:
        assert (
            row.kept
            == (not row.base_failed and row.probability >= 0.5)
            == (row.tier != "low")
        )


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 10, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.3 * margins))
    assert fit_platt_scaling(margins, labels.astype(int)) == pytest.approx(
        (0.3, -1), abs=0.05
    )
