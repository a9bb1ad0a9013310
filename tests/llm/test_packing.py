from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from strainwise.llm import queries
from strainwise.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from strainwise.llm.packing import pack_documents, assemble_packed_sequences
from strainwise.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_document_texts,
    random_text,
)
from tests.llm.test_tokens import BYTE_BPE, checksum, encode_token_ids


def min_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count via bitmask DP, minimizing (bins, last bin load) per subset."""
    best = [(0, capacity)] + [(math.inf, 0)] * (2 ** len(sizes) - 1)
    for mask, (bins, load) in enumerate(best):
        for n, size in enumerate(sizes):
            if not mask >> n & 1:
                candidate = (
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
                best[mask | 1 << n] = min(best[mask | 1 << n], candidate)
    return best[-1][0]


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*encode_token_ids(BYTE_BPE, text), 2]
        ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (doc_id, piece_index, start, end - start, checksum(ids[start:end]))
            )
    return pieces


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(5, 16) | st.integers(1, 30), max_size=10),
    st.sampled_from([30, 31]),
)
def test_bin_completion_is_optimal(sizes, capacity):
    counts = np.bincount(np.array(sizes, int), minlength=capacity + 1).tolist()
    bins = pack_bins(counts, capacity, max_steps=10**6)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= capacity for items in bins)
    assert lower_bound(counts, capacity) <= len(bins) == min_bin_count(sizes, capacity)


def test_search_beats_best_fit_and_falls_back_at_step_limit():
    counts = np.bincount([51, 27, 26, 23, 23] * 600, minlength=101).tolist()
    assert (
        len(best_fit_decreasing(counts, 100)) == len(pack_bins(counts, 100, 0)) == 1100
    )
    assert len(pack_bins(counts, 100, 10**5)) == 900


def test_packs_edge_case_rows_across_multiple_pools(spark):
    rng = random.Random(6)
    rows = [
        *EDGE_CASE_ROWS,
        (0, random_text(rng, 20_000)),
        (1, " a" * 63),
        (2, " a" * 64),
    ]
    rows += [(n, random_text(rng, rng.randint(1, 40))) for n in range(10, 400)]
    docs = documents(spark, rows)
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(BYTE_BPE), 2, 64, pool_pieces=150
    )
    pieces = packed_df.select(
        "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
    )
    pieces = pieces.collect()
    actual = [
        (*piece[:4], checksum(np.frombuffer(piece.ids, "<u4"))) for piece in pieces
    ]
    assert to_multiset(actual) == to_multiset(expected_pieces(rows, 64))
    assert (
        count_gapless_sequences(pieces, 64) <= 1.01 * sum(p.length for p in pieces) / 64
    )

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_packed_sequences(packed_df).collect()
    }
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_query_matches_tokenizer_and_packs_near_optimally(spark, medium_dir):
    pieces = queries.packed_piece_digests(spark, medium_dir).collect()
    assert to_multiset(p[:5] for p in pieces) == to_multiset(
        expected_pieces(read_document_texts(medium_dir), 1024)
    )
    counts = np.bincount([piece.length for piece in pieces], minlength=1025).tolist()
    n_sequences = count_gapless_sequences(pieces, 1024)
    assert n_sequences <= len(best_fit_decreasing(counts, 1024))
    assert n_sequences <= 1.003 * lower_bound(counts, 1024)


def test_empty_table(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTE_BPE), 2, 64
        ).collect()
        == []
    )
