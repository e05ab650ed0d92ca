"""Serialize JSON scoring responses and parse those from external systems."""

import re
import uuid

from pyspark.sql import DataFrame

from propenso.functions.sql import literal, quoted, struct

KEPT = "kept"

# Patterns for each class label in plain decimal notation and as a scientific-notation mantissa.
_CLASS_PATTERNS = {0: r"[+-]?(0+\.?0*|\.0+)", 1: r"\+?0*1(\.0*)?"}
_MANTISSA_PATTERNS = {0: r"-?[0.]+", 1: r"[0.]*1[0.]*"}

_WHITESPACE = r"[ \t\n\r]*+"
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_VALUE = rf"-?(?:0|[1-9]\d*+)(?:\.\d++)?+|{_PLAIN_TEXT}|true|false|null"
_UP_TO_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def class_path_for(target: str) -> str:
    """Return the default JSON path of the predicted class."""
    return f"$.predicted_{target}"


def answer(class_path: str, probability: str, prediction: str) -> str:
    """Build the SQL for a JSON response with the class at `class_path`, omitting null fields."""
    root_key, *nested_keys = _split_json_path(class_path)
    value = prediction
    for key in reversed(nested_keys):
        value = f"if({prediction} IS NULL, NULL, {struct({key: value})})"
    fields = {
        "probability_0": f"1 - {probability}",
        "probability_1": probability,
        root_key: value,
    }
    return f"to_json({struct(fields)})"


def with_class(df: DataFrame, payload_col: str, class_path: str) -> DataFrame:
    """Add each payload's predicted class as `y_pred` and its parse status as `outcome`.

    A class is valid if the value at `class_path` (e.g. `$.result.class`) is 0 or 1, as a number or
    a plain decimal string. Otherwise `y_pred` is null and `outcome` gives the reason: no_payload,
    malformed, no_class or illegal_class. Numbers are validated as raw text, so 1e-400 is not 0.
    """
    exact_cases, regex_cases = [], []
    for label, pattern in _CLASS_PATTERNS.items():
        decimal_re = literal(rf'\A({pattern}|" *{pattern} *")\z')
        scientific_re = literal(rf"\A{_MANTISSA_PATTERNS[label]}[eE][+-]?\d+\z")
        exact_cases.append(
            f"""WHEN _json IN ('{label}', '{label}.0', '"{label}"') THEN {label}"""
        )
        regex_cases.append(f"WHEN _json RLIKE {decimal_re} THEN {label}")
        regex_cases.append(
            f"WHEN _json RLIKE {scientific_re} AND try_cast(_json AS double) = {label} THEN {label}"
        )
    outcome_expr = f"""CASE WHEN y_pred IS NOT NULL THEN '{KEPT}'
        WHEN coalesce({quoted(payload_col)}, '') = '' THEN 'no_payload'
        WHEN _json IS NULL THEN 'malformed'
        WHEN _json = 'null' THEN 'no_class'
        ELSE 'illegal_class' END AS outcome"""
    root_key, *nested_keys = _split_json_path(class_path)
    parsed = _with_json_field(df, payload_col, root_key)
    for key in nested_keys:
        parsed = _with_json_field(
            parsed.withColumnRenamed("_json", "_outer"), "_outer", key
        ).selectExpr(
            "* EXCEPT (_outer, _json)",
            "if(_outer IS NULL, NULL, coalesce(_json, 'null')) AS _json",
        )
    classified = parsed.selectExpr(
        "*", f"CASE {' '.join(exact_cases + regex_cases)} END AS y_pred"
    )
    return classified.selectExpr("* EXCEPT (_json)", outcome_expr)


def with_probability(df: DataFrame, payload_col: str) -> DataFrame:
    """Add `probability` from the top-level `probability_1`, or null if not a number in [0, 1]."""
    # JSON strings keep their quotes in `_json`, so they fail the cast to double.
    return (
        _with_json_field(df, payload_col, "probability_1")
        .selectExpr("* EXCEPT (_json)", "try_cast(_json AS double) AS _number")
        .selectExpr(
            "* EXCEPT (_number)",
            "if(_number BETWEEN 0 AND 1, abs(_number), NULL) AS probability",
        )
    )


def _split_json_path(path: str) -> list[str]:
    if not re.fullmatch(r"\$(\.[\w-]+)+", path):
        raise ValueError(
            f"a JSON path must look like $.key or $.outer.inner, not {path}"
        )
    return path.split(".")[1:]


def _with_json_field(df: DataFrame, payload_col: str, key: str) -> DataFrame:
    """Extract a top-level field into `_json` as JSON text.

    The result is 'null' if the field is absent, or SQL NULL if the payload is not a JSON object.
    Most payloads are flat objects without escapes, so a regex fast path validates them and extracts
    the value much more cheaply than parsing. All other payloads fall back to the JSON parser.
    """
    payload = quoted(payload_col)
    colon = f"{_WHITESPACE}:{_WHITESPACE}"
    member = f'"{re.escape(key)}"{colon}({_PLAIN_VALUE})|{_PLAIN_TEXT}{colon}(?:{_PLAIN_VALUE})'
    flat_re = rf'\A\{{{_WHITESPACE}(?:(?:{member}){_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}})))++\}}\z'

    # Spark's parsers ignore anything after the first value. Wrap the payload in an array with a
    # random sentinel: the array has two elements only if the payload is a single JSON value.
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped = f"""concat('[', {payload}, ',{{"{sentinel}":true}}]')"""
    schema = literal(f"array<struct<{quoted(key)}: variant, {sentinel}: boolean>>")
    parse_expr = (
        f"if(_picked = '', from_json({wrapped}, {schema}, {_STRICT_JSON}), NULL)"
    )
    # The parser rounds numbers, so re-parse non-string values with every number quoted.
    requoted = f"""regexp_replace({payload}, {literal(_UP_TO_NEXT_NUMBER)}, '$1"$2"')"""
    raw_value = (
        f"from_json({requoted}, {literal(f'{quoted(key)} string')}).{quoted(key)}"
    )
    json_value = f"to_json(_parsed[0].{quoted(key)})"
    value_expr = f"""CASE WHEN _picked != '' THEN _picked
        WHEN size(_parsed) = 2 AND _parsed[1].{sentinel} AND _parsed[0] IS NOT NULL
        THEN if(startswith({json_value}, '"'), {json_value}, coalesce({raw_value}, 'null')) END"""
    return (
        df.selectExpr(
            "*", f"regexp_extract({payload}, {literal(flat_re)}) AS _picked"
        ).selectExpr("*", f"{parse_expr} AS _parsed")
        # explode() blocks predicate pushdown, so downstream filters don't repeat the parsing.
        .selectExpr(
            "* EXCEPT (_picked, _parsed)", f"explode(array({value_expr})) AS _json"
        )
    )
