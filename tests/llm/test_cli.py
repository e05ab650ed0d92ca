"""CLI tests for the corpus jobs. The insult and the email address are synthetic."""

from collections import Counter

import pytest

from propenso.llm import cli
from propenso.llm.near_duplicates import Similarity
from propenso.llm.shards import read_records
from tests.llm.corpus import generate_text

TEXT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def table(frame, tmp_path):
    """Return a function that writes rows to a named Parquet table and returns its path."""

    def write_table(name, schema, rows):
        frame(schema, rows).coalesce(1).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def job(spark, tmp_path):
    """Return a job runner that writes to a directory named after the job and returns sorted rows."""

    def run_job(name, input_path, *options):
        cli.main([name, input_path, str(tmp_path / name), *options])
        return sorted(spark.read.parquet(str(tmp_path / name)).collect())

    return run_job


def test_toxicity_and_quality_jobs_train_on_labels(job, table):
    texts = [
        generate_text(n, 40) + ["", "idiot", "### " * 30][n % 3] for n in range(90)
    ]
    docs_path = table("docs", TEXT_SCHEMA, enumerate(texts))
    labels = [(n, int(n % 3 == 1), int(n % 3 < 2)) for n in range(90)]
    labels_path = table("labels", "doc_id long, toxic int, quality int", labels)
    toxicity_rows, quality_rows = (
        job(name, docs_path, "--labels", labels_path)
        for name in ("toxicity", "quality")
    )
    assert [
        (a.doc_id, a.score > 0.7, b.kept) for a, b in zip(toxicity_rows, quality_rows)
    ] == labels


def test_pii_redaction_passage_deduplication_and_license_jobs(job, table):
    rows = [
        (1, "one two three ann@example.com", "a/notes.txt"),
        (2, "one two three four", "b/notes.txt"),
        (3, "Released under the MIT License.", "a/LICENSE"),
    ]
    docs_path = table("docs", f"{TEXT_SCHEMA}, path string", rows)
    assert job("personal-data", docs_path)[0].text == "one two three [EMAIL]"
    assert job("repeated-passages", docs_path, "--min-words", "3")[1].text == "four"
    assert [row.license for row in job("licenses", docs_path)] == ["MIT", None, "MIT"]


def test_lsh_banding_adapts_to_threshold(job, table):
    docs_path = table(
        "docs",
        TEXT_SCHEMA,
        [
            (n, generate_text(n // 2, 100) + generate_text(500 + n, 40))
            for n in range(40)
        ],
    )
    results = job("near-duplicates", docs_path, "--threshold", "0.5")
    assert [row.class_id for row in results] == [n - n % 2 for n in range(40)]
    assert Similarity.reaching(0.8) == Similarity()
    for config in map(Similarity.reaching, (0.1, 0.5, 0.7, 0.9, 0.999)):
        assert (1 - config.threshold**config.rows) ** config.bands <= 1e-4


def test_mix_pack_and_shard_jobs_run_end_to_end(job, table, tmp_path):
    rows = [(n, generate_text(n, 5), "ab"[n % 2], 8_192) for n in range(60)]
    docs_path = table("docs", f"{TEXT_SCHEMA}, source string, n_chars long", rows)
    mixed = job("mix", docs_path, "--weight", "a=3", "--weight", "b=1")
    assert Counter(row.source for row in mixed) == {"a": 30, "b": 10}
    pieces = job("pack", str(tmp_path / "mix"), "--capacity", "64")
    shards_path = str(tmp_path / "shards")
    cli.main(
        [
            "shards",
            str(tmp_path / "pack"),
            shards_path,
            "--key",
            "first",
            "--capacity",
            "64",
        ]
    )
    records = list(read_records(shards_path))
    assert len(records) == len({piece.sequence_id for piece in pieces})
    assert sum(record.tolist().count(1) for record in records) == len(mixed)


def test_search_returns_nearest_neighbors(job, table):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [0.0, 5.0])]
    vectors_path = table("vectors", "vec_id long, embedding array<float>", rows)
    results = job("search", vectors_path, "--queries", vectors_path, "-k", "1")
    assert [(row.query_id, row.vec_id) for row in results] == [(0, 1), (1, 2), (2, 1)]
