from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainwise.llm import prefix_tree, queries, set_join
from strainwise.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    mutate_text,
    read_document_texts,
    random_text,
    split_on_whitespace,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(
    rows: list[tuple], width: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    classes = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    class_ids = [
        min({rows[n][0] for n in members} - {None}, default=None) for members in classes
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(rows, sets, class_ids, n_links)
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with exact duplicates, near-duplicates around the threshold, a mutation chain,
    a shared passage and two long documents."""
    rng = random.Random(2)
    base_text, passage, chain, long_text = (
        random_text(rng, n) for n in (70, 40, 90, 60_000)
    )
    texts = [base_text] * 60 + [
        mutate_text(rng, base_text, rng.randint(1, 4)) for _ in range(90)
    ]
    texts += [f"{random_text(rng, rng.randint(1, 14))}\n{passage}" for _ in range(60)]
    texts += [chain := mutate_text(rng, chain, 2) for _ in range(40)]
    texts += [random_text(rng, rng.randint(1, 30)) for _ in range(40)]
    texts += [
        base_text.upper(),
        base_text.replace(" ", "\t "),
        long_text,
        mutate_text(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, base_text)]


SETS = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)), min_size=1
)


@settings(deadline=None)
@given(
    SETS,
    SETS,
    st.integers(1, 100),
    st.sets(st.integers(0, 9)),
    st.sampled_from([1, 1000]),
)
def test_prefix_tree_filters_similar_pairs_by_first_common_token(
    indexed, probes, threshold_pct, first_tokens, membership_cells
):
    def to_arrays(sets):
        token_arrays = [np.array(sorted(tokens), np.uint64) * 255 for tokens, _ in sets]
        return token_arrays, np.array(
            [len(tokens) + n_unshared for tokens, n_unshared in sets]
        )

    def is_match(x, y):
        common = x[0] & y[0]
        union_size = len(x[0] | y[0]) + x[1] + y[1]
        return (
            100 * len(common) >= threshold_pct * union_size
            and min(common) in first_tokens
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefix_tree, "MEMBERSHIP_CELLS", membership_cells)
        tree = prefix_tree.PrefixTree(*to_arrays(indexed))
        actual = tree.similar(
            *to_arrays(probes),
            threshold_pct,
            np.array(list(first_tokens), np.uint64) * 255,
        )
    assert actual.tolist() == [
        [is_match(probe, entry) for entry in indexed] for probe in probes
    ]


def test_classes_and_link_counts_match_brute_force_across_chunks_and_tiles(spark):
    rows = make_near_duplicate_rows()
    actual_df = similarity_classes(
        documents(spark, rows), chunk_bytes=50_000, part_weight=6000
    )
    assert to_multiset(actual_df) == to_multiset(brute_force(rows))


def test_counts_large_near_duplicate_group_without_intra_group_join(spark, monkeypatch):
    monkeypatch.setattr(
        set_join, "_join_tiles", join_spy := Mock(wraps=set_join._join_tiles)
    )
    rng = random.Random(3)
    original = random_text(rng, 200)
    near_duplicates = {mutate_text(rng, original, 1) for _ in range(700)}
    rows = list(
        enumerate(
            [
                *sorted(near_duplicates),
                *(mutate_text(rng, original, 7) for _ in range(8)),
            ]
        )
    )
    actual_df = similarity_classes(documents(spark, rows), part_weight=5000)
    assert to_multiset(actual_df) == to_multiset(brute_force(rows))
    # The group spans about 40 partitions; a full self-join would replicate each set to all of them.
    assert join_spy.call_args.args[0].count() < 4 * len(rows)


def test_threshold_is_inclusive_and_configurable(spark):
    rows = list(enumerate(["a b c", "a b c d e", "v w x", "v w x y z q", "c b a"]))
    assert to_multiset(
        similarity_classes(documents(spark, rows), 1, 60)
    ) == to_multiset(
        [(0, 3, 0, 2), (1, 5, 0, 2), (2, 3, 2, 0), (3, 6, 3, 0), (4, 3, 0, 2)]
    )


def test_query_matches_brute_force(spark, small_dir):
    actual_df = queries.near_duplicate_classes(spark, small_dir)
    assert to_multiset(actual_df) == to_multiset(
        brute_force(read_document_texts(small_dir))
    )


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = random_text(random.Random(1), 80)
    docs_df = documents(
        spark, [(None, text), (5, text), (3, f"{text} more"), *EDGE_CASE_ROWS]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = {(3, f"{text} more"), *EDGE_CASE_ROWS} - {(9005, "ONE")}
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(expected)


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).collect() == []
