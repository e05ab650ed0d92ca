"""Tests for parsing scorer JSON responses. All payloads are synthetic, and many are malformed."""

import json
import random
import re
from datetime import datetime
from decimal import Decimal

from propenso.operators.payloads import with_class, with_probability
from propenso.queries import tables
from tests.support.compare import assert_rows
from tests.support.tables import PAYLOADS, write_tables

PREDICTION_KEY = "predicted_cc_acct_ind"
CLASS_LITERALS = (
    "0 1 1.0 0.00 -0 -0.0 1e0 10E-1 0e5 2 -1 0.5 1.0000000000000000001 01 1. +1 NaN true null [1] "
    '{"a":1} "0" "1" "1.0" "01" "+1" "1." ".0" "1e0" "0x1" "1d" "NaN" "x" "" "1\\n" "\\u0031" "１"'
).split() + [
    '" 0 "',
    "1e-400",
    "0.1e1",
    "1.00000000000000000001e0",
    '{"a":1,"a":2}',
    '"null"',
]
PROBABILITY_LITERALS = (
    '0 1 0.25 1.000 2.5e-1 -0.0 1.7 -0.1 1e999 "0.5" "n/a" null true [0.5] .5'.split()
)


def parse_payload_strictly(payload):
    """Return the expected (outcome, class, probability) using Python's JSON parser."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not payload:
        return "no_payload", None, None
    try:
        parsed = json.loads(
            payload,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=reject_constant,
        )
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed", None, None
    probability = parsed.get("probability_1")
    label = parsed.get(PREDICTION_KEY)
    probability = (
        float(probability)
        if isinstance(probability, Decimal) and 0 <= probability <= 1
        else None
    )
    if isinstance(label, str) and re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", label
    ):
        label = Decimal(label)
    if isinstance(label, Decimal) and label in (0, 1):
        return "kept", int(label), probability
    return "no_class" if label is None else "illegal_class", None, probability


def assert_matches_strict_parser(frame, payloads):
    df = frame("payload string", zip(payloads)).repartition(2)
    expected = [(payload, *parse_payload_strictly(payload)) for payload in payloads]
    parsed_df = with_probability(
        with_class(df, "payload", f"$.{PREDICTION_KEY}"), "payload"
    )
    assert_rows(
        parsed_df.select("payload", "outcome", "y_pred", "probability"),
        expected,
        tolerance=0,
    )


def test_edge_case_payloads(frame):
    assert_matches_strict_parser(
        frame,
        [
            *PAYLOADS,
            f"{{'{PREDICTION_KEY}':1}}",
            f'{{"{PREDICTION_KEY}":1}},{{"{PREDICTION_KEY}":1}}',
            f'{{"{PREDICTION_KEY}":1}}]',
        ],
    )


def test_class_and_probability_literal_formats(frame):
    assert_matches_strict_parser(
        frame,
        [
            f'{{"probability_1":{p},"{PREDICTION_KEY}":{c}}}'
            for c in CLASS_LITERALS
            for p in PROBABILITY_LITERALS
        ],
    )


def test_duplicate_escaped_and_lookalike_keys(frame):
    assert_matches_strict_parser(
        frame,
        [
            f'{{"{PREDICTION_KEY}":1,"{PREDICTION_KEY}":1}}',
            f'{{"a":1,"a":2,"{PREDICTION_KEY}":0}}',
            f'{{"note":"{PREDICTION_KEY}","other":1}}',
            f'{{"note":"\\"{PREDICTION_KEY}\\":1"}}',
            f'{{"un{PREDICTION_KEY}":1}}',
            f'{{"{PREDICTION_KEY}":1}},{{"__end_of_payload":true}}]',
            '{"predicted\\u005fcc_acct_ind":1}',
        ],
    )


def test_payloads_truncated_or_corrupted_at_every_offset(frame):
    rng, payloads = random.Random(2), []
    for payload in (
        f'{{"probability_0":0.75,"probability_1":0.25,"{PREDICTION_KEY}":0}}',
        f'\n{{ "{PREDICTION_KEY}" : "1", "why": {{"terms": [1, "é\\""]}}, "probability_1": 0.5 }} ',
    ):
        for i in range(len(payload)):
            inserted_char = rng.choice('{}[]",:\\ \t\f0e-')
            payloads += [payload[:i], payload[i:], payload[:i] + payload[i + 1 :]]
            payloads.append(payload[:i] + inserted_char + payload[i:])
    assert_matches_strict_parser(frame, payloads)


def test_large_payloads_are_parsed_without_truncation(frame):
    many_keys = "".join(f'"k{n}":{n},' for n in range(20_000))
    assert_matches_strict_parser(
        frame,
        [
            f'{{"trace":"{"ñ " * 100_000}","{PREDICTION_KEY}":1}}',
            f'{{{many_keys}"{PREDICTION_KEY}":0}}',
        ],
    )


def test_extracts_class_from_nested_json_path(frame):
    cases = [
        ('{"a":{"b":{"c":1.0,"d":2}}}', 1, "kept"),
        ('{"a":{"b":{"c":"0"}},"c":1}', 0, "kept"),
        ('{"a":{"b":{"c":2}}}', None, "illegal_class"),
        ('{"a":{"c":1}}', None, "no_class"),
        ('{"a":[1]}', None, "no_class"),
        ('{"a":{"b":{"c":1}}', None, "malformed"),
        (None, None, "no_payload"),
    ]
    df = frame("payload string", [case[:1] for case in cases])
    assert_rows(with_class(df, "payload", "$.a.b.c"), cases)


def test_scored_rows_exclude_customers_with_only_invalid_predictions(spark, tmp_path):
    predictions = [(1, "2"), (1, "1"), (2, "0.5"), (2, "null")]
    log_rows = [
        (cust_id, "v", datetime(2024, 10, 1), 1, f'{{"{PREDICTION_KEY}":{value}}}')
        for cust_id, value in predictions
    ]
    folder = write_tables(
        tmp_path, feature_snapshot=zip([1, 2, 3]), scorer_log=log_rows
    )
    assert_rows(tables.join_scored_rows(spark, folder).select("cust_id"), [(1,)])
