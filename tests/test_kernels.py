"""Tests for the NumPy kernels and their lower bounds against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strainwise.functions.distance import EditCosts
from strainwise.kernels import bitvector, grams, prefixes, wavefront, weighted
from strainwise.kernels.components import label_components
from strainwise.kernels.distance import levenshtein
from strainwise.kernels.texts import encode
from strainwise.operators import measures
from tests import brute_force
from tests.helpers import mutate_sequence, random_bases

ALPHABETS = ["AC", "ACGT", "ACGTNRU", "Aé😀\0", "".join(map(chr, range(200, 700)))]
# Cover both sides of the word boundary: one machine word holds 64 edit matrix rows.
LENGTHS = [0, 1, 2, 5, 30, 63, 64, 65, 128, 129, 210]
hypothesis_settings = settings(deadline=None, max_examples=60, database=None)


@st.composite
def text_pairs(draw) -> tuple[str, str]:
    rng = random.Random(draw(st.integers()))
    source = random_bases(rng, rng.choice(LENGTHS), rng.choice(ALPHABETS))
    unrelated = random_bases(rng, rng.choice(LENGTHS), rng.choice(ALPHABETS))
    mutated = mutate_sequence(rng, source, rng.randint(0, 8), rng.choice(ALPHABETS))
    return source, rng.choice(
        [unrelated, mutated, mutated, mutated[20:], mutated + unrelated[:15]]
    )


batches = st.lists(text_pairs(), min_size=1, max_size=12)


def encode_pairs(pairs):
    texts, (left, right) = encode(
        *(pa.array(column, pa.string()) for column in zip(*pairs))
    )
    return texts, left, right


@hypothesis_settings
@given(batches)
def test_levenshtein_matches_brute_force(pairs):
    assert levenshtein(*encode_pairs(pairs)).tolist() == [
        brute_force.distance(*pair) for pair in pairs
    ]


@hypothesis_settings
@given(batches, st.sampled_from([0, 1, 2, 7, 300]))
def test_bounded_distances_match_brute_force(pairs, limit):
    actual = wavefront.distances_within(
        *encode_pairs(pairs), np.full(len(pairs), limit)
    )
    exact = [brute_force.distance(*pair) for pair in pairs]
    assert actual.tolist() == [
        distance if distance <= limit else -1 for distance in exact
    ]


@hypothesis_settings
@given(batches, st.tuples(*[st.sampled_from([0, 1, 2, 3, 4, 200, 70_000])] * 3))
def test_weighted_levenshtein_matches_brute_force(pairs, costs):
    expected = [brute_force.edit_matrix_last_row(*pair, costs)[-1] for pair in pairs]
    assert (
        weighted.weighted_levenshtein(*encode_pairs(pairs), *costs).tolist() == expected
    )


@hypothesis_settings
@given(batches)
def test_infix_search_matches_brute_force(pairs):
    for (pattern, target), distance, end in zip(
        pairs, *bitvector.find_best_infix_matches(*encode_pairs(pairs))
    ):
        row = brute_force.edit_matrix_last_row(pattern, target, free_start=True)
        assert distance == min(row)
        assert not (pattern and target) or end == row.index(distance, 1)


@hypothesis_settings
@given(batches)
def test_alignments_are_optimal_and_consume_both_sequences(pairs):
    for (source, target), ops in zip(
        pairs, bitvector.compute_alignments(*encode_pairs(pairs))
    ):
        source_chars = list(source)
        target_chars = list(target)
        for op in ops.decode():
            source_char = source_chars.pop(0) if op != "I" else None
            target_char = target_chars.pop(0) if op != "D" else None
            assert (source_char == target_char) == (op == "=")
        assert not source_chars and not target_chars
        assert len(ops) - ops.count(b"=") == brute_force.distance(source, target)


@hypothesis_settings
@given(batches)
@pytest.mark.parametrize(
    "measure",
    [
        measures.GLOBAL_DISTANCE,
        measures.AMBIGUITY_AWARE_DISTANCE,
        measures.PARTIAL_DISTANCE,
        measures.priced(c=EditCosts(2, 3, 4)),
    ],
    ids=["whole", "ambiguous", "partial", "priced"],
)
def test_lower_bounds_never_exceed_scores(measure, pairs):
    texts, knowns, samples = encode_pairs(pairs)
    scores = measure.score(
        texts, np.tile(knowns, len(samples)), np.repeat(samples, len(knowns))
    )
    assert (measure.floor(texts, knowns, samples).ravel() <= scores[0]).all()


@hypothesis_settings
@given(text_pairs())
def test_fingerprint_hamming_distance_is_bounded_across_batches(pair):
    first, second = (
        grams.parity_fingerprints(encode(pa.array([text]))[0]) for text in pair
    )
    hamming_distance = np.bitwise_count((first ^ second).view(np.uint64)).sum()
    assert hamming_distance <= grams.FINGERPRINT_BITS_PER_EDIT * brute_force.distance(
        *pair
    )


@hypothesis_settings
@given(batches, st.sampled_from([1, 3, 12, 21, 24]))
def test_distinct_kmers_match_brute_force(pairs, k):
    texts, _, rows = encode_pairs(pairs)
    codes, offsets = grams.distinct_kmers(texts, k)
    digits = str.maketrans("ACGT", "0123")
    for (_, text), row in zip(pairs, rows):
        expected = sorted(
            int(kmer.translate(digits), 4) for kmer in brute_force.kmers(text, k)
        )
        assert codes[offsets[row] : offsets[row + 1]].tolist() == expected


def test_levenshtein_on_long_similar_and_divergent_pairs():
    rng = random.Random(1)
    genome = random_bases(rng, 3_000)
    targets = [mutate_sequence(rng, genome, n) for n in (1, 100, 190, 260)]
    targets += [
        mutate_sequence(rng, genome, 20)[900:],
        random_bases(rng, 2_900),
        genome[:100],
        "",
    ]
    pairs = [(genome, target) for target in targets]
    assert levenshtein(*encode_pairs(pairs)).tolist() == [
        brute_force.distance(*pair) for pair in pairs
    ]


def test_levenshtein_on_masked_and_truncated_genomes():
    rng = random.Random(2)
    genome = random_bases(rng, 30_000)
    masked = set(rng.sample(range(30_000), 100))
    read = "".join("N" if pos in masked else base for pos, base in enumerate(genome))
    pairs = [(genome, read), (genome, genome[:21_000])]
    assert levenshtein(*encode_pairs(pairs)).tolist() == [100, 9_000]


@hypothesis_settings
@given(batches)
def test_prefix_distances_match_brute_force(pairs):
    actual = [
        distances.tolist() for distances in prefixes.prefix_fits(*encode_pairs(pairs))
    ]
    assert actual == [brute_force.prefix_distances(*pair) for pair in pairs]
    for (known, sample), distances in zip(pairs, actual):
        for length in range(len(sample), 0, -47):
            shorter, longer = sorted((sample[:length], known), key=len)
            assert distances[length - 1] == min(
                brute_force.edit_matrix_last_row(shorter, longer, free_start=True)
            )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=25))
def test_components_are_labelled_by_min_node_id(edges):
    labels = list(range(20))
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    assert (
        label_components(*np.array(edges, int).reshape(-1, 2).T, 20).tolist() == labels
    )
