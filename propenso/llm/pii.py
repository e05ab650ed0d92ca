"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, plus signs, digits, URL schemes
and keywords. A small parser expands each anchor to the boundaries of a value and validates it.
Parsers never rescan consumed input, so the running time is linear in the length of the text.
"""

import re
import string
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from propenso.llm.text import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
_EMBEDDED_KINDS = ("embedded_card", "embedded_phone")
KINDS = (*BASE_KINDS, *_EMBEDDED_KINDS, "login", "secret", "iban", "account", "street")

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_UPPER_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_uppercase)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _EMAIL_LOCAL_CHARS | frozenset(":~!$&*=")
_SECRET_CHARS = _EMAIL_LOCAL_CHARS | frozenset("/=~!@#$^&*?")
_QUOTE_AND_SPACE_CHARS = frozenset(" \t\"'")
_KEYWORD_SEPARATORS = frozenset(" \t:#=.")

# Keywords that precede a secret or an account number, and suffixes that end a street name.
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)
_ACCOUNT_KEYWORDS = (
    "account number",
    "account no",
    "account",
    "acct",
    "routing number",
    "ssn",
)
_STREET_SUFFIXES = (
    " Street",
    " Avenue",
    " Road",
    " Boulevard",
    " Lane",
    " Drive",
    " St.",
    " Ave.",
)
# Well-known access key prefixes, mapped to the number of characters that follow.
_KEY_PREFIXES = {"AKIA": 16, "ASIA": 16, "ghp_": 36}
_MIN_SECRET_LENGTH = 6
_STREET_LOOKBACK = 64
_STREET_ADDRESS_PATTERN = re.compile(
    r"(?<![\w.])[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+){1,3}\Z"
)
_EMBEDDED_CARD_PATTERN = re.compile(
    r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))"
)
_LEADING_PHONE_PATTERN = re.compile(r"[0-9](?:[ ().-]*[0-9]){9,14}?(?= )")

_PII_RESULT_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>"
)


class Span(NamedTuple):
    """A detected PII span. Offsets are in code points, and `end` is exclusive."""

    kind: str
    start: int
    end: int


# (text, anchor start, anchor end, previous stop offset) -> (spans, new stop offset)
Parser = Callable[[str, int, int, int], tuple[list[Span], int]]


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its `text` with PII replaced by `[KIND]`, and the PII `spans`.

    Spans refer to the original text and are sorted in `KINDS` order, then by start. Spans of the
    same kind never overlap; overlapping spans of different kinds are masked together with the label
    of the first. A null or empty text yields an empty string and no spans. Rows are processed
    independently, so duplicate rows and null ids pass through, and empty input returns no rows.
    """
    return docs.select("doc_id", pii_column().alias("found")).select(
        "doc_id", "found.*"
    )


def pii_column() -> Column:
    """Return the masked `text` and the `spans` described in `detect_pii` as one struct column."""

    def detect_and_mask(texts: pa.Array) -> pa.Array:
        automaton = build_anchor_automaton()
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        )
        detections = ((text, find_spans(text, automaton)) for text in texts.to_pylist())
        rows = [
            (mask_spans(text, spans), list(map(tuple, spans)))
            for text, spans in detections
        ]
        return pa.array(
            rows, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
        )

    return map_texts(detect_and_mask, _PII_RESULT_SCHEMA)


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and parsers."""
    parsers: dict[str, tuple[Parser, ...]] = {
        "@": (_parse_email,),
        "+": (_parse_phone,),
        "://": (_parse_login,),
    }
    parsers |= dict.fromkeys(_DIGITS, (_parse_ip, _parse_card))
    parsers |= dict.fromkeys(_KEY_PREFIXES, (_parse_secret,))
    parsers |= dict.fromkeys(_STREET_SUFFIXES, (_parse_street,))
    for keywords, parser in (
        (_SECRET_KEYWORDS, _parse_secret),
        (_ACCOUNT_KEYWORDS, _parse_account),
        (["iban"], _parse_iban),
    ):
        for keyword in keywords:
            parsers |= dict.fromkeys(
                (keyword, keyword.capitalize(), keyword.title(), keyword.upper()),
                (parser,),
            )
    automaton = ahocorasick.Automaton()
    for anchor, anchor_parsers in parsers.items():
        automaton.add_word(anchor, (len(anchor), anchor_parsers))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return all PII spans in the text."""
    spans, stop_offsets = [], {}
    for last_index, (length, parsers) in automaton.iter(text):
        for parser in parsers:
            start = last_index + 1 - length
            stop = stop_offsets.get(parser, 0)
            if start >= stop:
                new_spans, stop_offsets[parser] = parser(
                    text, start, last_index + 1, stop
                )
                spans += new_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span in the text with its `[KIND]` label."""
    parts, pos = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]


def _parse_email(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    span_start = start
    while span_start > stop and text[span_start - 1] in _EMAIL_LOCAL_CHARS:
        span_start -= 1
    labels, span_end = _scan_dotted_parts(text, end, _HOST_LABEL_CHARS, len(text))
    return (
        ([Span("email", span_start, span_end)], span_end)
        if span_start < start and len(labels) > 1
        else ([], stop)
    )


def _parse_ip(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    octets, span_end = _scan_dotted_parts(text, start, _DIGITS, 4)
    is_valid = len(octets) == 4 and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets
    )
    return [Span("ip", start, span_end)] * is_valid, span_end


def _parse_card(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    """Parse a whole digit sequence as a card number, falling back to card numbers embedded in it."""
    span_end = _skip_chars(text, start, _DIGITS)
    while (
        text[span_end : span_end + 1] in (" ", "-")
        and text[span_end + 1 : span_end + 2] in _DIGITS
    ):
        span_end = _skip_chars(text, span_end + 1, _DIGITS)
    if _is_card_number(text[start:span_end]):
        return [Span("card", start, span_end)], span_end
    spans = []
    for match in _EMBEDDED_CARD_PATTERN.finditer(text, start, span_end):
        if _is_card_number(match[1]) and (not spans or spans[-1].end <= match.start()):
            spans.append(Span("embedded_card", *match.span(1)))
    return spans, span_end


def _parse_phone(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    """Parse a whole digit sequence as a phone number, falling back to a prefix match."""
    number = text[end : _skip_chars(text, end, _PHONE_CHARS)].rstrip(" ().-")
    span_end = end + len(number)
    if number[:1] in _DIGITS and 9 <= len(_extract_digits(number)) <= 15:
        return [Span("phone", start, span_end)], span_end
    match = _LEADING_PHONE_PATTERN.match(text, end, span_end)
    return [Span("embedded_phone", start, match.end())] if match else [], span_end


def _parse_login(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    """Parse the `user:password` credentials before a URL's host."""
    span_end = _skip_chars(text, end, _USER_INFO_CHARS)
    is_valid = text[span_end : span_end + 1] == "@" and ":" in text[end:span_end]
    return [Span("login", end, span_end)] * is_valid, end


def _parse_secret(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    """Parse an access key with a known prefix, or the value assigned to a secret keyword."""
    if expected_length := _KEY_PREFIXES.get(text[start:end]):
        span_end = _skip_chars(text, end, _ALPHANUMERIC)
        return [Span("secret", start, span_end)] * (
            span_end - end == expected_length
        ), span_end
    separator_pos = _skip_chars(text, end, _QUOTE_AND_SPACE_CHARS)
    if text[separator_pos : separator_pos + 1] not in ("=", ":"):
        return [], stop
    span_start = _skip_chars(text, separator_pos + 1, _QUOTE_AND_SPACE_CHARS)
    value = text[span_start : _skip_chars(text, span_start, _SECRET_CHARS)].rstrip(".")
    # After a colon, a plain word is more likely prose than a secret.
    is_valid = len(value) >= _MIN_SECRET_LENGTH and (
        text[separator_pos] == "=" or not value.isalpha()
    )
    span_end = span_start + len(value)
    return (
        ([Span("secret", span_start, span_end)], span_end) if is_valid else ([], stop)
    )


def _parse_iban(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    span_start = pos = _skip_chars(text, end, _KEYWORD_SEPARATORS)
    iban, span_end = "", end
    while (
        len(iban) < 34
        and (span_end := _skip_chars(text, pos, _UPPER_ALPHANUMERIC)) > pos
    ):
        iban += text[pos:span_end]
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit():
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return [Span("iban", span_start, span_end)], span_end
        pos = span_end + (text[span_end : span_end + 1] == " ")
    return [], span_end


def _parse_account(
    text: str, start: int, end: int, stop: int
) -> tuple[list[Span], int]:
    span_start = _skip_chars(text, end, _KEYWORD_SEPARATORS)
    number = text[span_start : _skip_chars(text, span_start, _DIGITS | {"-"})].rstrip(
        "-"
    )
    is_valid = (
        not text[start - 1 : start].isalpha()
        and 6 <= len(_extract_digits(number)) <= 20
    )
    span_end = span_start + len(number)
    return (
        ([Span("account", span_start, span_end)], span_end) if is_valid else ([], stop)
    )


def _parse_street(text: str, start: int, end: int, stop: int) -> tuple[list[Span], int]:
    """Parse a house number and up to three capitalized words before a street suffix."""
    match = _STREET_ADDRESS_PATTERN.search(
        text, max(start - _STREET_LOOKBACK, stop), start
    )
    is_valid = match and not text[end : end + 1].isalpha()
    return ([Span("street", match.start(), end)], end) if is_valid else ([], stop)


def _skip_chars(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _scan_dotted_parts(
    text: str, pos: int, allowed: frozenset[str], max_parts: int
) -> tuple[list[str], int]:
    """Return up to `max_parts` dot-separated runs of allowed characters, and their end offset."""
    parts, span_end = [], pos
    while len(parts) < max_parts and (end := _skip_chars(text, pos, allowed)) > pos:
        parts.append(text[pos:end])
        span_end = end
        pos = end + (text[end : end + 1] == ".")
    return parts, span_end


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in _DIGITS]


def _is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(value)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
