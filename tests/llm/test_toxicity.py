"""Test text deobfuscation and toxicity scoring. The insults are synthetic test data."""

import random
from itertools import product

import pyarrow as pa
import pytest

from propenso.llm import queries
from propenso.llm.deobfuscation import ViterbiDecoder, build_lattice, deobfuscate
from propenso.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from propenso.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, VERY_LONG_TEXT, generate_text
from tests.support.compare import assert_rows

INSULTS = ["idiot", "stupid", "loser", "worthless"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$tup1d!!": "stupid",
    "L0S3R,": "loser",
    "w0r7h1e55": "worthless",
    "stuuuuupid": "stupid",
    "worthlesssss": "worthless",
    "i d i o t": "idiot",
    "s.t.u.p.i.d.": "stupid",
    "l-0-s-e-r": "loser",
    "st*pid": "stupid",
    "stupid-loser": "stupid loser",
    "!diot": "idiot",
    "(|oser)": "loser",
    "iiddiioott": "idiot",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
    "l\N{CYRILLIC SMALL LETTER O}s\N{CYRILLIC SMALL LETTER IE}r": "loser",
    "ID\N{GREEK CAPITAL LETTER IOTA}\N{GREEK CAPITAL LETTER OMICRON}T": "idiot",
    "ｓｔｕｐ１ｄ": "stupid",
    "𝐋𝐨𝐬𝐞𝐫": "loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        generate_text(n, 60) + (rng.choice(INSULTS) if n % 4 == 0 else "")
        for n in range(400)
    ]
    docs = create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (400, 1),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    return train_toxicity(
        docs, create_local_dataframe(spark, labels, "doc_id long, toxic int")
    )


def test_restores_obfuscated_words_and_preserves_others(model):
    texts = [f"bade {obfuscated} mino" for obfuscated in OBFUSCATED_INSULTS] + [
        "Bade, 2024 (figo).",
        "",
        "a b",
    ]
    expected = [f"bade {word} mino" for word in OBFUSCATED_INSULTS.values()] + [
        "bade 2024 figo",
        "",
        "a b",
    ]
    assert deobfuscate(pa.array(texts), model.characters).to_pylist() == expected


def test_preserves_non_latin_scripts_and_normal_double_letters(model):
    texts = ["сорока ест", "και το", "looser balloon", "日本語"]
    assert deobfuscate(pa.array(texts), model.characters).to_pylist() == texts
    assert deobfuscate(pa.array(["|bade| !mino"]), model.characters).to_pylist() == [
        "bade mino"
    ]


def test_spaced_letters_do_not_join_across_texts(model):
    assert deobfuscate(pa.array(["i d", "i o", "t"]), model.characters).to_pylist() == [
        "i d",
        "i o",
        "t",
    ]


@pytest.mark.parametrize(
    "written", ["1d10t", "b4d3-f1g0", "m1nnno", "s 3 t 1", "k@1*7i"]
)
def test_viterbi_finds_minimum_cost_path(model, written):
    decoder = ViterbiDecoder(model.characters)

    def path_to_text(path):
        return "".join(part for part, _ in path)

    def path_cost(path):
        return (
            sum(edge_cost for _, edge_cost in path)
            + decoder.step("   ", path_to_text(path) + " ")[0]
        )

    assert (
        decoder.decode(written).split()
        == path_to_text(min(product(*build_lattice(written)), key=path_cost)).split()
    )


def test_detects_single_obfuscated_insult_at_any_position(documents, model):
    toxic = [
        f"{generate_text(n, 50)} {obfuscated} bade"
        for n, obfuscated in enumerate(OBFUSCATED_INSULTS, 1000)
    ]
    texts = [
        *toxic,
        f"{VERY_LONG_TEXT} 1d10t",
        *(generate_text(n, 300) for n in range(2000, 2030)),
    ]
    scores = sorted(score_toxicity(documents(enumerate(texts)), model).collect())
    assert [row.score >= THRESHOLD for row in scores] == [True] * (len(toxic) + 1) + [
        False
    ] * 30
    assert "idiot " in scores[0].cues


def test_detects_insults_with_doubled_letters_or_extra_spaces(documents, model):
    # These misspellings are synthetic test data.
    misspellings = [
        "stuupid",
        "idioot",
        "stu pid",
        "id i ot",
        "wor th less",
        "ba stu pid de",
        "l oser",
    ]
    texts = [
        f"{generate_text(n, 50)} {misspelling} bade"
        for n, misspelling in enumerate(misspellings, 3000)
    ]
    texts += ["bade stu", "pid bade"]
    scores = sorted(score_toxicity(documents(enumerate(texts)), model).collect())
    assert [row.score >= THRESHOLD for row in scores] == [True] * len(misspellings) + [
        False
    ] * 2


def test_in_vocabulary_spellings_are_not_corrected(documents, frame):
    suffixes = ["loser", "looser", "lo ser", ""]
    docs = documents((n, generate_text(n, 60) + suffixes[n % 4]) for n in range(200))
    labels = frame("doc_id long, toxic int", [(n, int(n % 4 == 0)) for n in range(200)])
    scores = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert all((row.score >= THRESHOLD) == (row.doc_id % 4 == 0) for row in scores)


def test_edge_case_rows_have_low_scores_and_no_cues(documents, model):
    scores_df = score_toxicity(documents(EDGE_CASE_ROWS), model)
    assert_rows(scores_df.select("doc_id"), [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= row.score < 0.05 and row.cues == [] for row in scores_df.collect())


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no documents", "no toxic label"]
)
def test_without_toxic_examples_all_scores_are_zero(documents, frame, rows):
    model = train_toxicity(
        documents(rows), frame("doc_id long, toxic int", [(9001, 0), (9009, 0)])
    )
    assert_rows(
        score_toxicity(documents(rows), model).select("score"), [(0.0,)] * len(rows)
    )


def test_predicts_held_out_labels_without_leakage(spark, regular, tmp_path):
    labels = queries.read_table(spark, regular, "labels")
    scores_df = queries.toxicity_scores(spark, regular)
    predictions = scores_df.filter("held_out").join(labels, "doc_id").collect()
    assert (
        sum(row.predicted == row.toxic for row in predictions) / len(predictions) > 0.95
    )

    (tmp_path / "documents.parquet").symlink_to(f"{regular}/documents.parquet")
    labels.filter(~queries.held_out()).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), scores_df.collect())
