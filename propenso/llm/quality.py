"""Text quality scoring with repetition heuristics and a calibrated hashed n-gram classifier.

Features are the frequencies of word unigrams, word bigrams and within-word character 3- and
4-grams, hashed into a fixed-size vector. A logistic regression is trained on labelled texts, and
its margins are calibrated to probabilities by Platt scaling on out-of-fold predictions.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from propenso.llm.frames import labelled_sample, staged
from propenso.llm.text import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    to_code_points,
    hash_strings,
    map_texts,
    split_words,
    hash_windows,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WIDTH = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

_TABLE_BITS = 20
_CHAR_NGRAM_SIZES = (3, 4)
_EPOCHS = 8
_LEARNING_RATE = 2.0
_FOLDS = 3
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

Example = tuple[np.ndarray, np.ndarray]


class QualityModel(NamedTuple):
    """A calibrated linear model: the log-odds of good quality are `bias + weights . features`."""

    weights: np.ndarray
    bias: float


def train_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 5_000, max_bytes: int = 16 << 20
) -> QualityModel:
    """Train the classifier on `labels.quality`, where 1 means good quality.

    The training sample is capped at `max_rows` untruncated texts and `max_bytes` in total. Labels
    other than 0 and 1, and labels for unknown documents, are ignored. If either class is missing,
    the model always predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    sample = staged(sample.withColumn("draw", xxhash64("doc_id", "label", "text")))
    sizes = (
        sample.groupBy("draw").agg(F.sum(octet_length("text")).alias("size")).fillna(0)
    )
    running_bytes = F.sum("size").over(Window.orderBy("draw")).alias("so_far")
    totals = sizes.filter(col("size") <= max_bytes).select("draw", running_bytes)
    train_df = sample.join(
        broadcast(totals.filter(col("so_far") <= max_bytes)), "draw", "semi"
    )
    vector = map_texts(
        _vectorize_texts, "struct<slots: array<int>, values: array<float>>"
    )
    rows = (
        train_df.withColumn("vector", vector)
        .select("draw", "label", "vector.*")
        .toArrow()
    )
    order = pc.sort_indices(rows["draw"]).to_pylist()
    examples = [
        (rows["slots"][i].values.to_numpy(), rows["values"][i].values.to_numpy())
        for i in order
    ]
    return _fit_calibrated(examples, rows["label"].to_numpy()[order])


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    keep_threshold: float = 0.5,
    high_threshold: float = 0.9,
) -> DataFrame:
    """Compute text metrics and a quality score for each document.

    Returns `doc_id` and these columns:

    - `n_words`: word count.
    - `word_chars`: total code points in those words.
    - `n_symbols`: symbol count.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a five-word window that occurs more than once.
    - `base_failed`: true if the text has fewer than 10 words or over 20% repeated words.
    - `kept`: true if those rules pass and `probability` is at least `keep_threshold`.
    - `probability`: predicted probability of good quality.
    - `tier`: low (not kept), high (kept and at least `high_threshold`) or medium.

    Null or empty text has no words and fails the rules. Rows are scored independently, so duplicate
    rows and null ids pass through. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        probability = _sigmoid(_compute_margins(words, model.weights) + model.bias)
        return pa.StructArray.from_arrays(
            [*_compute_text_metrics(texts, words), probability],
            [*_METRIC_COLUMNS, "probability"],
        )

    fields = ", ".join(f"{name}: long" for name in _METRIC_COLUMNS)
    metrics = map_texts(score_batch, f"struct<{fields}, probability: double>")
    metrics_df = docs.select("doc_id", metrics.alias("found")).select(
        "doc_id", "found.*"
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics_df.selectExpr(
        "doc_id",
        *_METRIC_COLUMNS,
        f"n_words < {MIN_WORDS} OR {is_repetitive} AS base_failed",
        f"NOT base_failed AND probability >= {keep_threshold} AS kept",
        "probability",
        f"if(kept, if(probability >= {high_threshold}, 'high', 'medium'), 'low') AS tier",
    )


def _compute_text_metrics(texts: pa.Array, words: TokenizedTexts) -> list[np.ndarray]:
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    metrics = (
        words.counts(),
        words.total(word_lengths[words.ids]),
        words.total(symbol_counts[words.ids]),
        np.array(
            list(map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()))
        ),
        words.total(_flag_repeated_window_words(words)),
    )
    return [metric.astype(np.int64) for metric in metrics]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _flag_repeated_window_words(words: TokenizedTexts) -> np.ndarray:
    starts, hashes = hash_windows(words, REPEAT_WIDTH)
    keys = hashes + words.owners[starts].view(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.append(duplicates, duplicates + 1)]]
    is_repeated = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WIDTH):
        is_repeated[repeated_starts + offset] = True
    return is_repeated


def _extract_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word id and feature index of each unigram and character n-gram."""
    code_points, char_word_ids = to_code_points(vocabulary, " ", " ")
    word_ids = [np.arange(len(vocabulary))]
    hashes = [hash_strings(vocabulary)]
    ngrams = code_points
    for length in range(2, max(_CHAR_NGRAM_SIZES) + 1):
        ngrams = ngrams[:-1] * np.uint64(GOLDEN_RATIO_64) + code_points[length - 1 :]
        if length in _CHAR_NGRAM_SIZES:
            within_word = char_word_ids[: len(ngrams)] == char_word_ids[length - 1 :]
            word_ids.append(char_word_ids[: len(ngrams)][within_word])
            hashes.append(ngrams[within_word])
    return np.concatenate(word_ids), _get_feature_indices(np.concatenate(hashes))


def _extract_bigram_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return each bigram's text index and feature index. All doubled words share one feature."""
    starts, hashes = hash_windows(words, 2)
    hashes[words.ids[starts] == words.ids[starts + 1]] = 0
    return words.owners[starts], _get_feature_indices(hashes)


def _get_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(GOLDEN_RATIO_64) >> (64 - _TABLE_BITS)).view(np.int64)


def _compute_margins(words: TokenizedTexts, weights: np.ndarray) -> np.ndarray:
    """Compute `weights . features` for each text, scoring each distinct word only once."""
    word_ids, feature_indices = _extract_word_features(words.vocabulary)
    word_scores = np.bincount(word_ids, weights[feature_indices], len(words.vocabulary))
    text_indices, feature_indices = _extract_bigram_features(words)
    bigram_scores = np.bincount(
        text_indices, weights[feature_indices], len(words.counts())
    )
    return (words.total(word_scores[words.ids]) + bigram_scores) / np.maximum(
        words.counts(), MIN_WORDS
    )


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    """Build one sparse vector per text, using the same features as `_compute_margins`."""
    vectors = []
    for i in range(len(texts)):
        words = split_words(texts[i : i + 1])
        word_ids, word_features = _extract_word_features(words.vocabulary)
        _, bigram_features = _extract_bigram_features(words)
        indices, inverse = np.unique(
            np.append(word_features, bigram_features), return_inverse=True
        )
        counts = np.append(
            np.bincount(words.ids)[word_ids], np.ones(len(bigram_features))
        )
        values = np.bincount(inverse, counts) / max(len(words.ids), MIN_WORDS)
        vectors.append((indices.astype(np.int32), values.astype(np.float32)))
    vector_type = pa.struct(
        {"slots": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    )
    return pa.array(vectors, vector_type)


def _fit_calibrated(examples: list[Example], labels: np.ndarray) -> QualityModel:
    """Train one model per fold, average them, and calibrate on the out-of-fold margins."""
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        odds = (n_positive + 1) / (len(labels) - n_positive + 1)
        return QualityModel(np.zeros(1 << _TABLE_BITS, np.float32), math.log(odds))
    folds = np.argsort(np.argsort(labels, kind="stable")) % _FOLDS
    models = [
        _fit_logistic_regression(examples, labels, np.flatnonzero(folds != fold))
        for fold in range(_FOLDS)
    ]
    out_of_fold_margins = [
        models[fold].weights[indices] @ values + models[fold].bias
        for fold, (indices, values) in zip(folds, examples)
    ]
    slope, intercept = fit_platt_scaling(np.array(out_of_fold_margins, float), labels)
    weights, bias = (np.mean(params, axis=0) for params in zip(*models))
    return QualityModel(slope * weights, float(slope * bias + intercept))


def _fit_logistic_regression(
    examples: list[Example], labels: np.ndarray, train_indices: np.ndarray
) -> QualityModel:
    """Fit a logistic regression by SGD, normalizing each step by the example's squared norm."""
    weights = np.zeros(1 << _TABLE_BITS, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for epoch in range(_EPOCHS):
        for i in rng.permutation(train_indices):
            feature_indices, values = examples[i]
            active_weights = weights[feature_indices]
            error = float(labels[i] - _sigmoid(active_weights @ values + bias))
            step = _LEARNING_RATE * (1 - epoch / _EPOCHS) * error
            weights[feature_indices] = (
                active_weights + step / (values @ values + 0.05) * values
            )
            bias += 0.1 * step
    return QualityModel(weights, bias)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999)."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    # A quarter of the Gram matrix bounds the Hessian, so every step lowers the loss.
    preconditioner = np.linalg.pinv(design.T @ design / 4)
    coefficients = np.zeros(2)
    for _ in range(1_000):
        coefficients += preconditioner @ (
            design.T @ (targets - _sigmoid(design @ coefficients))
        )
    return float(coefficients[0]), float(coefficients[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
