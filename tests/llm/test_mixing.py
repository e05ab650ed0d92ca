"""Tests for schedule fairness and the assignment of documents to slots."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from propenso.llm import queries
from propenso.llm.mixing import (
    build_pfair_schedule,
    schedule_sources,
    compute_temperature_weights,
)
from tests.llm.corpus import with_clashing_columns
from tests.support.compare import assert_rows


@pytest.fixture
def sized(frame):
    schema = "doc_id long, source string, n_chars long"
    return lambda rows: with_clashing_columns(frame(schema, rows).coalesce(3))


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_source_lag_stays_below_one_block(quotas):
    period = sum(quotas)
    schedule = build_pfair_schedule(quotas)
    assert sorted(slot for slots in schedule for slot in slots) == list(range(period))
    for quota, slots in zip(quotas, schedule):
        for time in range(period + 1):
            assert (
                abs(sum(slot < time for slot in slots) * period - quota * time) < period
            )


def test_every_mix_prefix_matches_weights(sized):
    weights = {"web": 50, "books": 30, "code": 20}
    sources = ["web"] * 3000 + ["books"] * 300 + ["code"] * 900
    docs_df = sized([(n, source, 10) for n, source in enumerate(sources)])
    rows = schedule_sources(docs_df, weights, block_size=10).orderBy("slot").collect()
    assert len({row.slot for row in rows}) == len(sources)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    scheduled_counts = Counter()
    for time, row in enumerate((row for row in rows if row.in_mix), 1):
        scheduled_counts[row.document.source] += 1
        assert row.slot == time - 1
        assert all(
            abs(100 * scheduled_counts[name] - weight * time) < 100
            for name, weight in weights.items()
        )
    assert scheduled_counts["books"] == 300


def test_offsets_are_contiguous_and_independent_of_partitioning(sized):
    rows = [(n, "ab"[n % 5 == 0], n * n % 700 + 1) for n in range(2000)]
    result_df = schedule_sources(sized(rows), {"a": 1, "b": 2}, block_size=256)
    offsets = Counter()
    for row in result_df.orderBy("slot", "start").collect():
        assert (row.start, row.block) == (
            offsets[row.document.source],
            row.start // 256,
        )
        offsets[row.document.source] += row.document.n_chars
    repartitioned_df = sized(rows[::-1]).repartition(7)
    assert_rows(
        schedule_sources(repartitioned_df, {"b": 4, "a": 2}, block_size=256),
        result_df.collect(),
    )


def test_handles_edge_case_rows_and_sources(sized):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (None, "a", -4),
        (2, None, 0),
        (3, "new", 1),
        (4, "off", 1),
    ]
    result_df = schedule_sources(sized(rows), {"a": 1, None: 1, "off": 0}, block_size=1)
    slots_df = result_df.selectExpr(
        "coalesce(document.source, 'new')", "slot", "in_mix"
    )
    interleaved = [
        (source, slot, True)
        for slot, source in enumerate(["a", "new", "a", "new", "a"])
    ]
    assert_rows(slots_df, [*interleaved, ("off", None, False)])
    assert result_df.select("document.*").columns == sized(rows).columns


def test_tiny_source_does_not_truncate_mix(sized):
    docs_df = sized([(n, "large" if n else "tiny", 1) for n in range(500)])
    result_df = schedule_sources(docs_df, {"large": 99, "tiny": 1}, block_size=1)
    assert result_df.filter("in_mix").count() == 500


def test_temperature_smooths_source_weights(sized):
    docs_df = sized([(0, "a", 900), (1, "b", 400), (2, "c", 60), (3, None, 40)])
    expected_weights = {"a": 30, "b": 20, "c": 60**0.5, None: 40**0.5}
    assert dict(compute_temperature_weights(docs_df).collect()) == pytest.approx(
        expected_weights
    )
    result_df = schedule_sources(docs_df, compute_temperature_weights(docs_df, 1.0))
    quotas_df = result_df.selectExpr("document.source", "round(share * 10001)")
    assert dict(quotas_df.collect()) == {"a": 6429, "b": 2857, "c": 429, None: 286}


def test_many_equal_sources_are_all_included_with_equal_shares(sized):
    docs_df = sized([(n, f"s{n % 5000}", 10) for n in range(10_000)])
    rows = schedule_sources(
        docs_df, compute_temperature_weights(docs_df), block_size=10
    ).collect()
    assert sum(row.in_mix for row in rows) == 10_000
    assert {row.share for row in rows} == {1 / 5000}
    assert sorted(row.slot for row in rows) == list(range(10_000))
    assert all(
        row.release == row.block * 5000 <= row.slot < row.deadline for row in rows
    )


def test_many_unequal_sources_match_their_weights(sized):
    counts = {f"s{n}": n % 7 + 1 for n in range(1500)} | {"large": 900, None: 3}
    docs_df = sized(
        [(n, source, 10) for n, source in enumerate(Counter(counts).elements())]
    )
    result_df = schedule_sources(
        docs_df, compute_temperature_weights(docs_df), block_size=10
    )
    rows = result_df.orderBy("slot").collect()
    scheduled_counts = Counter()
    total_weight = sum(count**0.5 for count in counts.values())
    for row in rows:
        source = row.document.source
        assert row.share == pytest.approx(
            counts[source] ** 0.5 / total_weight, rel=0.005
        )
        assert row.release <= row.slot < row.deadline
        assert (
            row.share * row.slot - 1
            < scheduled_counts[source]
            < row.share * (row.slot + 1)
        )
        scheduled_counts[source] += 1
    assert scheduled_counts == counts and len({row.slot for row in rows}) == len(rows)


def test_long_mix_ends_at_first_idle_slot(sized):
    docs_df = sized([(0, "a", 100_000), *((n, "b", 1_000) for n in range(1, 300))])
    result_df = schedule_sources(docs_df, {"a": 1, "b": 1}, block_size=1)
    assert result_df.filter("in_mix").count() == 101


def test_empty_input_returns_no_rows(sized):
    assert (
        schedule_sources(sized([]), compute_temperature_weights(sized([]))).collect()
        == []
    )


def test_rejects_weights_exceeding_max_period(sized):
    with pytest.raises(ValueError, match="lowest terms"):
        schedule_sources(sized([]), {"a": 1, "b": 10**7})


def test_every_input_document_is_assigned_a_slot(spark, tiny):
    scheduled_df = queries.source_schedule(spark, tiny).filter(
        "slot BETWEEN release AND deadline - 1"
    )
    assert scheduled_df.count() == queries.read_table(spark, tiny, "documents").count()
