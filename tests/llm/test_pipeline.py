"""End-to-end tests for the corpus pipeline. The insult and email address are synthetic."""

import json
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from propenso.llm.frames import staged
from propenso.llm.queries import read_table
from propenso.llm.tokens import TOKEN_DTYPE, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_clashing_columns
from tests.support.faults import Stopped

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(frame, tmp_path):
    def write(rows, labels):
        docs = with_clashing_columns(frame(SCHEMA, rows)).coalesce(2)
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        frame("doc_id long, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_transforms_rows_and_receives_same_schema(spark, tables):
    clean = [
        (n, f"{generate_text(n, 600)} ann@example.com", "en", "ab"[n % 5 == 0], 1)
        for n in range(200)
    ]
    toxic = [
        (n, f"{generate_text(n, 50)} idiot", "en", "a", 1) for n in range(300, 320)
    ]
    obfuscated = (320, f"{generate_text(320, 50)} 1d10t", "en", "a", 1)
    duplicates = [(400, *clean[0][1:]), (401, f"{clean[1][1]} more", "en", "a", 1)]
    edge_cases = [(doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic]
    data_dir = tables([*clean, *toxic, obfuscated, *duplicates, *edge_cases], labels)

    docs = read_table(spark, data_dir, "documents")
    results = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = staged(stage(spark, docs, data_dir))
        results.append(docs.collect())
    non_toxic, deduplicated, masked, mixed, pieces = results

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(non_toxic) == count_ids(clean + duplicates + edge_cases)
    assert (
        count_ids(deduplicated)
        == count_ids(masked)
        == count_ids(set(clean + edge_cases))
    )
    assert sum((row.text or "").endswith(" [EMAIL]") for row in masked) == len(clean)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in masked
    )

    # Each source is kept in full or truncated after the document that reaches its quota.
    source_sizes = Counter()
    for row in masked:
        source_sizes[row.source] += row.n_chars or 1
    quota_scale = source_sizes.total() / sum(
        size**0.5 for size in source_sizes.values()
    )
    for source, size in source_sizes.items():
        sampled_sizes = [row.n_chars or 1 for row in mixed if row.source == source]
        assert (
            sum(sampled_sizes) - max(sampled_sizes)
            < min(size, quota_scale * size**0.5)
            <= sum(sampled_sizes)
        )
    source_counts = Counter(row.source for row in mixed)
    assert source_counts["b"] == 40
    assert source_counts["a"] == pytest.approx(
        160 * quota_scale / source_sizes["a"] ** 0.5, abs=2
    )

    assert set(count_ids(pieces)) == set(count_ids(mixed))
    tokenizer = Tokenizer.from_str(read_tokenizer())
    sample_doc = max(mixed, key=lambda r: r.source == "b")
    token_bytes = b"".join(
        piece.ids
        for piece in sorted(p for p in pieces if p.doc_id == sample_doc.doc_id)
    )
    assert (
        tokenizer.decode(np.frombuffer(token_bytes, TOKEN_DTYPE)[:-1].tolist())
        == sample_doc.text
    )


def test_exhausted_source_does_not_limit_other_sources(spark, frame):
    rows = [
        (n, "text", "en", f"s{n % 10}" if n < 500 else None, 8_192) for n in range(505)
    ]
    mixed = corpus_pipeline.mix_sources(spark, frame(SCHEMA, rows), "").collect()
    # Each large source has a quota of 505 * sqrt(50) / (10 * sqrt(50) + sqrt(5)) = 48.95 blocks.
    assert Counter(row.source for row in mixed) == {f"s{n}": 49 for n in range(10)} | {
        None: 5
    }


def test_interrupted_run_resumes_unless_input_changed(
    spark, frame, tables, tmp_path, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(_, docs, __):
            stage_calls.append(doc_id)
            if stage_calls == [1, 2]:
                raise Stopped
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    data_dir = tables([(n, "text", "en", "a", 4) for n in range(4)], [])
    work_dir = tmp_path / "work"
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, data_dir, str(work_dir))
    resumed_df = corpus_pipeline.run(spark, data_dir, str(work_dir))
    assert sorted(row.doc_id for row in resumed_df.collect()) == [
        0,
        3,
    ] and stage_calls == [1, 2, 2]
    assert [
        json.loads((work_dir / f"without_{n}.json").read_text())["rows"] for n in (1, 2)
    ] == [3, 2]

    late_df = with_clashing_columns(frame(SCHEMA, [(9, "late", "en", "a", 4)]))
    late_df.write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="other inputs or stages"):
        corpus_pipeline.run(spark, data_dir, str(work_dir))


def test_empty_input(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [])).collect() == []
