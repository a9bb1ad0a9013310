from __future__ import annotations

import random
import textwrap

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainwise.llm import queries
from strainwise.llm.license_templates import TEMPLATES, LicenseTemplate
from strainwise.llm.licenses import TemplateIndex, banded_alignment, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    mutate_text,
    read_document_texts,
    random_text,
)

NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def matches(*texts: str) -> list[list[tuple]]:
    return TemplateIndex(TEMPLATES).matches(pa.array(texts), 0.7, 0.2)


def best_local_score(a: str, b: str) -> int:
    scores = [[0] * (len(b) + 1)]
    for x in a:
        scores.append([0])
        for j, y in enumerate(b):
            diagonal = scores[-2][j] + (2 if x == y else -1)
            scores[-1].append(
                max(0, diagonal, scores[-2][j + 1] - 1, scores[-1][j] - 1)
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_full_band_returns_optimal_local_alignment(a, b):
    score, pairs = banded_alignment(a, b, -len(a), len(b))
    assert score == best_local_score(a, b) <= 2 * len(pairs)
    assert all(a[i] == b[j] for i, j in pairs)


def test_identifies_each_template_when_rewrapped_and_embedded_in_text():
    rng = random.Random(8)
    wrapped = [
        textwrap.fill(t.text.upper(), 30, subsequent_indent=" * ") for t in TEMPLATES
    ]
    actual = matches(
        *(
            f"{random_text(rng, n)}\n{text}\n{random_text(rng, n)}"
            for n, text in enumerate(wrapped)
        )
    )
    assert [[match[0] for match in doc_matches] for doc_matches in actual] == [
        [t.license] for t in TEMPLATES
    ]
    assert all(doc_matches[0][1] > 0.95 for doc_matches in actual)


def test_partially_matches_edited_license_and_ignores_fragment():
    mit = " ".join(TEMPLATES[0].text.split())
    edited_matches, fragment_matches = matches(
        mutate_text(random.Random(9), mit, 16), mit[: len(mit) // 3]
    )
    assert [(name, 0.8 < coverage < 1) for name, coverage, *_ in edited_matches] == [
        ("MIT", True)
    ]
    assert fragment_matches == []


def test_similar_phrases_are_not_false_positives():
    similar_phrases = (
        "Released under the Zlib License",
        "Licensed under the Apache License, Version 1.1",
        "Some rights reserved",
        "The prisoner was released under the terms of the treaty",
        "all rights",
        "reserved seats",
    )
    assert not any(matches(*similar_phrases))


def test_returns_character_offsets_for_every_occurrence():
    text = (
        "© 日本 \U0001f600 "
        + "All rights reserved. " * 40
        + "“Released under the MIT License”"
    )
    (doc_matches,) = matches(text)
    expected = ["All rights reserved"] * 40 + ["Released under the MIT License"]
    assert [text[start:end] for _, _, start, end in doc_matches] == expected


def test_handles_edge_cases_and_license_at_end_of_long_document(spark):
    templates = [
        LicenseTemplate("House", "house", "Shared under the rules of this house")
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{random_text(random.Random(1), 10**6)} {templates[0].text.upper()}"),
    ]
    actual_df = scan_licenses(documents(spark, rows), templates).select(
        "doc_id", "start", "licenses"
    )
    expected = [(doc_id, "extra") for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, "extra", "House")
    ]
    assert to_multiset(
        (*row[:2], *row.licenses) for row in actual_df.collect()
    ) == to_multiset(expected)


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="15 letters"):
        TemplateIndex([LicenseTemplate("MIT", "", "MIT License")])


def test_query_matches_substring_search(spark, medium_dir):
    texts = {doc_id: text.lower() for doc_id, text in read_document_texts(medium_dir)}
    expected = {
        (doc_id, NOTICES[notice])
        for doc_id in texts
        for notice in NOTICES
        if notice.lower() in texts[doc_id]
    }
    rows = queries.license_findings(spark, medium_dir).collect()
    assert len(rows) == len(texts) and expected
    assert {(row.doc_id, name) for row in rows for name in row.licenses} == expected


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
