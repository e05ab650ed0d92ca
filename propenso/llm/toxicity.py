"""Toxicity scoring on deobfuscated text.

A single slur makes a long text toxic, so the classifier uses a noisy-OR rather than an average:
each distinct word can trigger the label through the whole word or one of its stems. Each of these
features (cues) has a hazard, and a text's score is 1 - exp(-sum of hazards). Cues are learned from
labelled data, in any language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from propenso.llm.deobfuscation import (
    count_char_ngrams,
    deobfuscate,
    append_alternate_spellings,
)
from propenso.llm.frames import labelled_sample, staged
from propenso.llm.text import TokenizedTexts, iter_chunks, map_texts, split_words

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 6, 7)
# Minimum log-likelihood ratio of a cue's association with toxic texts for it to be a candidate.
_MIN_EVIDENCE = 8.0
# Pseudocount of clean occurrences added to every cue to keep hazards finite.
_PRIOR_CLEAN = 0.2
_ITERATIONS = 200
_NEGLIGIBLE = 1e-3


class ToxicityModel(NamedTuple):
    """The character language model, per-cue hazards, and the baseline hazard of any text.

    A cue with a trailing space matches a whole word; any other cue matches a word prefix.
    """

    characters: np.ndarray
    hazards: dict[str, float]
    base_hazard: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000, max_cues: int = 10_000
) -> ToxicityModel:
    """Fit the character language model on all documents and the classifier on `labels.toxic`.

    The classifier is trained on a sample of at most `max_rows` labelled documents, using the
    `max_cues` most predictive cues. Labels other than 0 and 1, or for unknown documents, are
    ignored. If there are no toxic examples, every text scores 0.
    """
    char_model = count_char_ngrams(docs)
    normalized_text = map_texts(
        lambda texts: _normalize_texts(texts, char_model), "string"
    )
    sample_df = labelled_sample(docs, labels, "toxic", max_rows)
    train_df = staged(sample_df.select("label", normalized_text.alias("text")))
    candidates = _select_predictive_cues(train_df, max_cues)
    cues = candidates["cue"].combine_chunks()

    def extract_cue_ids(texts: pa.Array) -> pa.Array:
        text_indices, cue_ids = _find_cues(split_words(texts), cues)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cue_ids)

    toxic_cues = (
        train_df.filter("label = 1")
        .select(map_texts(extract_cue_ids, "array<int>"))
        .toArrow()
    )
    clean_counts = np.append(
        candidates["clean"].to_numpy(), train_df.count() - len(toxic_cues)
    )
    *hazards, base_hazard = _fit_hazards(
        toxic_cues[0].combine_chunks(), clean_counts
    ).tolist()
    cue_hazards = {
        cue: h for cue, h in zip(cues.to_pylist(), hazards) if h > _NEGLIGIBLE
    }
    return ToxicityModel(char_model, cue_hazards, base_hazard)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and the `cues` in its deobfuscated text.

    Null or empty text gets the baseline score. Rows are scored independently, so duplicate rows and
    null ids pass through. Empty input yields an empty result.
    """
    return docs.select("doc_id", toxicity_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def toxicity_column(model: ToxicityModel) -> Column:
    """Return the `score` and `cues` of `score_toxicity` as a single struct column."""
    cues = pa.array(model.hazards.keys(), pa.string())
    hazards = np.array(list(model.hazards.values()))

    def score_texts(texts: pa.Array) -> pa.Array:
        text_indices, cue_ids = _find_cues(
            split_words(_normalize_texts(texts, model.characters)), cues
        )
        total_hazard = model.base_hazard + np.bincount(
            text_indices, hazards[cue_ids], len(texts)
        )
        text_indices, cue_ids = np.unique([text_indices, cue_ids], axis=1)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        cue_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), cues.take(cue_ids)
        )
        return pa.StructArray.from_arrays(
            [1 - np.exp(-total_hazard), cue_lists], ["score", "cues"]
        )

    return map_texts(score_texts, "struct<score: double, cues: array<string>>")


def _normalize_texts(texts: pa.Array, char_model: np.ndarray) -> pa.Array:
    """Deobfuscate texts and append alternate spellings for cue matching."""
    return append_alternate_spellings(deobfuscate(texts, char_model), char_model)


def _extract_candidate_cues(vocabulary: pa.Array) -> list[pa.Array]:
    """Return each word's whole-word cue and stem cues, with null where the word is too short."""
    vocabulary = vocabulary.cast(pa.string())
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, n),
            pc.utf8_slice_codeunits(vocabulary, 0, n),
            None,
        )
        for n in _STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(vocabulary, "", " "), *stems]


def _deduplicate_words(
    words: TokenizedTexts, selection: np.ndarray | slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text indices and word ids of the selected words, deduplicated per text."""
    pairs = np.sort(words.owners[selection] << 32 | words.ids[selection])
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFF_FFFF


def _find_cues(words: TokenizedTexts, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and cue id of each cue matched by a distinct word, ordered by text."""
    forms = _extract_candidate_cues(words.vocabulary)
    cue_ids = np.column_stack(
        [pc.index_in(form, cues).fill_null(-1).to_numpy() for form in forms]
    )
    text_indices, word_ids = _deduplicate_words(
        words, (cue_ids >= 0).any(axis=1)[words.ids]
    )
    rows, columns = np.nonzero(cue_ids[word_ids] >= 0)
    return text_indices[rows], cue_ids[word_ids[rows], columns]


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each cue per label. The empty cue holds the total over all words."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        text_indices, word_ids = _deduplicate_words(words, slice(None))
        is_toxic = chunk["label"].to_numpy()[text_indices] == 1
        vocab_size = len(words.vocabulary)
        counts = {
            "toxic": np.bincount(word_ids[is_toxic], minlength=vocab_size),
            "clean": np.bincount(word_ids[~is_toxic], minlength=vocab_size),
        }
        for form in (
            pa.repeat("", vocab_size),
            *_extract_candidate_cues(words.vocabulary),
        ):
            grouped = (
                pa.table({"cue": form, **counts}).drop_null().group_by("cue", False)
            )
            totals = grouped.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield from totals.rename_columns(["cue", "toxic", "clean"]).to_batches()


def _select_predictive_cues(train_df: DataFrame, max_cues: int) -> pa.Table:
    """Return the cues most strongly associated with toxic texts, with their counts per label."""
    partial_df = train_df.mapInArrow(_count_cues, "cue string, toxic long, clean long")
    totals_df = partial_df.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    counts_df = staged(totals_df.filter("toxic > 0"))
    _, toxic_total, clean_total = counts_df.filter("cue = ''").first() or ("", 0, 0)
    base_rate = (toxic_total + 1) / (toxic_total + clean_total + 2)
    llr = expr(
        f"toxic * ln(toxic / (toxic + clean) / {base_rate}D)"
        f" + coalesce(clean * ln(clean / (toxic + clean) / {1 - base_rate}D), 0)"
    )
    predictive_df = counts_df.filter(f"toxic > (toxic + clean) * {base_rate}D").filter(
        llr >= _MIN_EVIDENCE
    )
    return predictive_df.orderBy(llr.desc(), "cue").limit(max_cues).toArrow()


def _fit_hazards(toxic_cues: pa.ListArray, clean_counts: np.ndarray) -> np.ndarray:
    """Fit cue hazards by expectation-maximization.

    Each toxic text is attributed to its cues in proportion to their hazards. Clean texts contribute
    only through their counts. The last cue is a bias term present in every text.
    """
    num_cues = len(clean_counts)
    text_indices = np.append(
        pc.list_parent_indices(toxic_cues).to_numpy(), np.arange(len(toxic_cues))
    )
    cue_ids = np.append(
        toxic_cues.flatten().to_numpy(), np.full(len(toxic_cues), num_cues - 1)
    )
    exposure = np.bincount(cue_ids, minlength=num_cues) + clean_counts + _PRIOR_CLEAN
    hazards = (
        np.bincount(cue_ids, minlength=num_cues) ** 2 / exposure / max(len(cue_ids), 1)
    )
    for _ in range(_ITERATIONS):
        probabilities = -np.expm1(
            -np.bincount(text_indices, hazards[cue_ids], len(toxic_cues))
        )
        hazards *= (
            np.bincount(cue_ids, 1 / probabilities[text_indices], num_cues) / exposure
        )
    return hazards
