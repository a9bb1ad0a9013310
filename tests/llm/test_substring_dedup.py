from __future__ import annotations

import hashlib
import math
import random

import pytest

from strainwise.llm import queries
from strainwise.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    mutate_text,
    read_document_texts,
    random_text,
    split_on_whitespace,
)


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    ranked = [
        (math.inf if doc_id is None else doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    first_rank: dict[tuple, float] = {}
    for rank, words in sorted(ranked):
        for pos in range(len(words) - width + 1):
            first_rank.setdefault(tuple(words[pos : pos + width]), rank)
    results = []
    for (doc_id, _), (rank, words) in zip(rows, ranked):
        starts = range(len(words) - width + 1)
        duplicate_starts = [
            pos for pos in starts if first_rank[tuple(words[pos : pos + width])] < rank
        ]
        removed = {pos + n for pos in duplicate_starts for n in range(width)}
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), deduped_text))
    return results


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [1, 12, 50])
def test_matches_brute_force_at_every_offset(spark, width):
    rng = random.Random(width)
    exact, short, common, long = (
        random_text(rng, n) for n in (width, width - 1, 130, 40_000)
    )
    texts = [
        f"{random_text(rng, n)} {mid} {random_text(rng, 3)}"
        for n in range(64)
        for mid in (exact, short)
    ]
    texts += [mutate_text(rng, common, rng.randint(0, 3)) for _ in range(60)]
    texts += [
        long,
        mutate_text(rng, long, 500),
        "la " * 200,
        "la " * 70,
        f"{random_text(rng, 60)} " * 2,
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, exact)]
    actual = remove_repeated_passages(
        documents(spark, rows), width, chunk_bytes=40_000
    ).collect()
    normalized = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_on_whitespace(r.text)))
        for r in actual
    ]
    assert to_multiset(normalized) == to_multiset(brute_force(rows, width))


def test_preserves_whitespace_and_reports_removed_word_spans(spark):
    rows = [(1, "a b c"), (2, " x\ta b  c\ny\n\nz a b c "), (3, "a b c"), (4, "A b c")]
    actual = (
        remove_repeated_passages(documents(spark, rows), 3).orderBy("doc_id").collect()
    )
    assert [(row.text, row.removed) for row in actual] == [
        ("a b c", []),
        (" x\ty\n\nz ", [(1, 4), (6, 9)]),
        ("", [(0, 3)]),
        ("A b c", []),
    ]


def test_query_matches_brute_force_and_scans_documents_once(spark, medium_dir):
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force(read_document_texts(medium_dir), 50)
    ]
    actual = queries.deduplicated_passage_digests(spark, medium_dir)
    assert to_multiset(actual) == to_multiset(expected)
    final_plan = (
        actual._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
