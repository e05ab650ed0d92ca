"""Tests for license matching against a reference cosine similarity, and directory inheritance."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from propenso.llm import licenses
from propenso.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from propenso.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import VERY_LONG_TEXT, generate_text, with_clashing_columns
from tests.support.compare import assert_rows

SCHEMA = "doc_id long, path string, text string"
LICENSE_TEXTS = dict(reversed(TEMPLATES))
APACHE_HEADER = """# Copyright 2024 Made Up Ltd. All rights reserved.
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
#
print("hello")"""


def count_terms(text):
    words = re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())
    return Counter([*words, *map(" ".join, pairwise(words))])


def test_files_declare_or_inherit_license(frame):
    cases = [
        ("app/LICENSE", f"Made Up Ltd\n\n{LICENSE_TEXTS['MIT']}", "MIT", "app/LICENSE"),
        ("app/main.py", "print(1)", "MIT", "app/LICENSE"),
        ("/app//a/./b/empty.py", "", "MIT", "app/LICENSE"),
        ("app/license.py", None, "MIT", "app/LICENSE"),
        ("app/own.py", APACHE_HEADER, "Apache-2.0", "app/own.py"),
        (
            "app/lib/COPYING.txt",
            LICENSE_TEXTS["LGPL-3.0"],
            "LGPL-3.0",
            "app/lib/COPYING.txt",
        ),
        (
            "app/lib/deep/x.c",
            "A dog licence is cheap.",
            "LGPL-3.0",
            "app/lib/COPYING.txt",
        ),
        ("app/library/y.c", "int y;", "MIT", "app/LICENSE"),
        ("app/odd/LICENSE", "Ask first.", UNRECOGNISED, "app/odd/LICENSE"),
        ("app/odd/z.c", "int z;", UNRECOGNISED, "app/odd/LICENSE"),
        ("both/LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", "both/LICENSE-MIT"),
        ("both/LICENSE-ISC", LICENSE_TEXTS["ISC"], "ISC", "both/LICENSE-ISC"),
        ("both/tied.c", "", "ISC", "both/LICENSE-ISC"),
        (
            "long.txt",
            f"{VERY_LONG_TEXT}\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "long.txt",
        ),
        ("apple/none.txt", "nothing", None, None),
        (None, "nothing", None, None),
        (None, "Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", None),
    ]
    indexed_cases = [*enumerate(cases), (1, cases[1]), (None, cases[4])]
    files_df = with_clashing_columns(
        frame(SCHEMA, [(n, *row[:2]) for n, row in indexed_cases])
    )
    expected = [
        (n, path, name, source, name and source != path)
        for n, (path, _, name, source) in indexed_cases
    ]
    assert_rows(scan_licenses(files_df).drop("similarity"), expected)


def test_detects_notice_embedded_in_text(frame):
    filler = " ".join(generate_text(1, 600).replace(".", " ").split())
    notices = {
        "Released under the MIT License": "MIT",
        "released under the\nMIT License": "MIT",
        "\nAll rights reserved.\nLicensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "all rights of way need a dog licence": None,
        "he was released under the terms of the deal": None,
        **{text: name for name, text in LICENSE_TEXTS.items()},
    }
    rows = [(n, "a", f"{filler} {notice} {filler}") for n, notice in enumerate(notices)]
    rows += [(-1, "a", f"Licensed under the GPLv3 {filler}")]
    rows += [(-2, "a", f"{filler} Licensed under the GPLv2")]
    result_df = scan_licenses(frame(SCHEMA, rows)).select("doc_id", "license")
    assert_rows(
        result_df, [*enumerate(notices.values()), (-1, "GPL-3.0"), (-2, "GPL-2.0")]
    )


def test_keywords_in_ordinary_text_produce_no_candidate_windows(frame, monkeypatch):
    scored_ids = set()
    original_matches = licenses._matches

    def spy_matches(passages_df, *args):
        scored_ids.update(
            row.file.doc_id for row in passages_df.filter("width IS NOT NULL").collect()
        )
        return original_matches(passages_df, *args)

    monkeypatch.setattr(licenses, "_matches", spy_matches)
    filler = " ".join(generate_text(1, 100).replace(".", " ").split())
    snippets = [
        "Released under the MIT License",
        *["the licensed vet released the dog"] * 20,
    ]
    rows = [
        (n, "a", f"{filler} {snippet} {filler}") for n, snippet in enumerate(snippets)
    ]
    result_df = scan_licenses(frame(SCHEMA, rows)).filter("license IS NOT NULL")
    assert_rows(result_df.select("doc_id", "license"), [(0, "MIT")])
    assert scored_ids == {0}


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_window_pruning_matches_exhaustive_scoring(frame, monkeypatch, threshold):
    filler = " ".join(generate_text(1, 100).replace(".", " ").split())
    # Synthetic notices: complete, truncated at the start, or truncated at the end.
    notices = [
        part
        for _, text in TEMPLATES[::5]
        for part in (text, text[len(text) // 3 :], text[: -len(text) // 3])
    ]
    files_df = frame(
        SCHEMA, [(n, "a", f"{filler} {t} {filler}") for n, t in enumerate(notices)]
    )
    pruned_results = scan_licenses(files_df, threshold).collect()
    assert any(row.license for row in pruned_results)
    monkeypatch.setattr(licenses, "_covering", lambda windows, *_: windows)
    assert_rows(scan_licenses(files_df, threshold), pruned_results)


def test_root_license_applies_to_all_paths(frame):
    files_df = frame(
        SCHEMA, [(0, "LICENSE", LICENSE_TEXTS["ISC"]), (1, "a", ""), (2, "a/b/c", "")]
    )
    assert_rows(scan_licenses(files_df).select("license"), [("ISC",)] * 3)


def test_similarity_matches_tf_idf_cosine(frame):
    license_names = {name for name, _ in TEMPLATES}
    doc_freq = Counter(
        term for term, _ in {(t, n) for n, text in TEMPLATES for t in count_terms(text)}
    )

    def vectorize(text):
        weights = {
            term: (1 + math.log(count))
            * math.log(
                1 + len(license_names) / doc_freq.get(term, len(license_names) / 2)
            )
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    texts = [
        "Code released under the MIT licence",
        "GNU General Public License v. 3, or later",
    ]
    texts += [
        text[10:-10] + " and so on"
        for text in LICENSE_TEXTS.values()
        if len(text) > 100
    ]
    expected = []
    for doc_vector in map(vectorize, texts):
        similarities = [
            (
                sum(
                    weight * doc_vector.get(term, 0)
                    for term, weight in vectorize(text).items()
                ),
                name,
            )
            for name, text in TEMPLATES
        ]
        expected.append((len(expected), *max(similarities)))
    result_df = scan_licenses(
        frame(SCHEMA, [(n, "a", text) for n, text in enumerate(texts)]), 0.1
    )
    assert_rows(
        result_df.select("doc_id", "similarity", "license"), expected, tolerance=1e-7
    )


def test_every_template_contains_a_keyword():
    assert all(
        any(keyword in text.lower() for keyword in LICENSE_KEYWORDS)
        for _, text in TEMPLATES
    )


def test_empty_input_returns_no_rows(frame):
    assert scan_licenses(frame(SCHEMA, [])).collect() == []
