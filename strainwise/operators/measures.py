"""Distance measures for scoring samples against a panel's knowns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

import numpy as np

from strainwise.functions.bases import BASES, IUPAC_CODES
from strainwise.functions.distance import EditCosts
from strainwise.kernels.bitvector import find_best_infix_matches, distances
from strainwise.kernels.distance import levenshtein
from strainwise.kernels.grams import (
    FINGERPRINT_WORDS,
    HASH_MULTIPLIER,
    distinct_kmers,
    parity_fingerprints,
    qgram_lower_bounds,
)
from strainwise.kernels.texts import Texts
from strainwise.kernels.wavefront import distances_within
from strainwise.kernels.weighted import weighted_levenshtein

Scores = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class DistanceMeasure:
    """A scoring function and output schema for (known, sample) pairs.

    ``score(texts, knowns, samples)`` returns one array per entry in ``fields``, with one value per
    pair. A sample's knowns are ranked by the first field, ascending. The optional ``floor`` returns
    a cheap lower bound on that field for every sample and known, to prune knowns before scoring.
    """

    fields: str
    score: Callable[[Texts, np.ndarray, np.ndarray], Scores]
    floor: Callable[[Texts, np.ndarray, np.ndarray], np.ndarray] | None = None


def _percent(edits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 100 * edits / lengths.clip(1)


def _edit_lower_bound(
    texts: Texts,
    knowns: np.ndarray,
    samples: np.ndarray,
    wild: np.ndarray | None = None,
) -> np.ndarray:
    length_diff = np.abs(texts.lengths[samples, None] - texts.lengths[knowns])
    return np.maximum(qgram_lower_bounds(texts, knowns, samples, wild), length_diff)


def _global_score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
    distance = levenshtein(texts, knowns, samples)
    max_len = np.maximum(texts.lengths[knowns], texts.lengths[samples])
    return _percent(distance, max_len), distance, max_len


def _global_lower_bound(
    texts: Texts,
    knowns: np.ndarray,
    samples: np.ndarray,
    wild: np.ndarray | None = None,
) -> np.ndarray:
    max_len = np.maximum(texts.lengths[knowns], texts.lengths[samples, None])
    return _percent(_edit_lower_bound(texts, knowns, samples, wild), max_len)


# Levenshtein distance between full sequences, normalized by the longer length.
GLOBAL_DISTANCE = DistanceMeasure(
    "diff_pct double, distance bigint, max_len bigint",
    _global_score,
    _global_lower_bound,
)

# Pairs knowns with samples and leaves the scoring to the caller.
UNSCORED = DistanceMeasure(
    "unscored bigint", lambda texts, knowns, samples: (np.zeros_like(knowns),)
)


def banded_distance(tolerance_pct: float) -> DistanceMeasure:
    """Bucket ``GLOBAL_DISTANCE`` into ``tolerance_pct``-point bands, breaking ties by fingerprint.

    A known that cannot reach a better band is rarely aligned. The rank depends only on the pair,
    so the best match is the same however the panel is split into blocks.
    """
    if tolerance_pct <= 0:
        return GLOBAL_DISTANCE

    def rank(
        texts: Texts, knowns: np.ndarray, samples: np.ndarray, pct: np.ndarray
    ) -> np.ndarray:
        fingerprints = parity_fingerprints(texts)
        hamming_dist = np.bitwise_count(
            fingerprints[knowns] ^ fingerprints[samples]
        ).sum(axis=-1)
        return np.ceil(pct / tolerance_pct) + hamming_dist / (
            64 * FINGERPRINT_WORDS + 1
        )

    def score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
        scores = _global_score(texts, knowns, samples)
        return rank(texts, knowns, samples, scores[0]), *scores

    def lower_bound(
        texts: Texts, knowns: np.ndarray, samples: np.ndarray
    ) -> np.ndarray:
        return rank(
            texts, knowns, samples[:, None], _global_lower_bound(texts, knowns, samples)
        )

    return DistanceMeasure(f"band double, {GLOBAL_DISTANCE.fields}", score, lower_bound)


def thresholded_distance(max_diff_pct: float) -> DistanceMeasure:
    """Like ``GLOBAL_DISTANCE``, but the match is arbitrary if none is within ``max_diff_pct``."""

    def lower_bound(
        texts: Texts, knowns: np.ndarray, samples: np.ndarray
    ) -> np.ndarray:
        bounds = _global_lower_bound(texts, knowns, samples)
        return np.where(bounds > max_diff_pct, np.inf, bounds)

    return replace(GLOBAL_DISTANCE, floor=lower_bound)


def bounded_levenshtein(limit: int) -> DistanceMeasure:
    """Return a Levenshtein distance measure capped at ``limit + 1``."""

    def score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
        distance = distances_within(texts, knowns, samples, np.full(len(knowns), limit))
        return (np.where(distance < 0, limit + 1, distance),)

    return DistanceMeasure("distance bigint", score)


def _ambiguous_score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
    possible_bases = [
        IUPAC_CODES.get(chr(code_point), "") for code_point in texts.alphabet
    ]
    base_sets = np.array(
        [[base in bases for base in BASES] for bases in possible_bases]
    )
    match_matrix = (base_sets @ base_sets.T) | np.eye(len(possible_bases), dtype=bool)
    distance = distances(texts, knowns, samples, match_matrix)
    return (
        _percent(distance, np.maximum(texts.lengths[knowns], texts.lengths[samples])),
        distance,
    )


def _ambiguous_lower_bound(
    texts: Texts, knowns: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    is_wildcard = np.isin(
        texts.alphabet, [ord(code) for code in IUPAC_CODES if code not in BASES]
    )
    return _global_lower_bound(texts, knowns, samples, is_wildcard)


# Like GLOBAL_DISTANCE, but upper-case IUPAC codes that share a possible base match at no cost.
AMBIGUITY_AWARE_DISTANCE = DistanceMeasure(
    "diff_pct double, distance bigint", _ambiguous_score, _ambiguous_lower_bound
)


def _partial_score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
    swap = texts.lengths[knowns] < texts.lengths[samples]
    shorter = np.where(swap, knowns, samples)
    longer = np.where(swap, samples, knowns)
    distance, _ = find_best_infix_matches(texts, shorter, longer)
    return _percent(distance, texts.lengths[shorter]), distance


def _partial_lower_bound(
    texts: Texts, knowns: np.ndarray, samples: np.ndarray
) -> np.ndarray:
    # A longer sample's excess length is skipped at no cost, and each deletion skips one more
    # character, so in that case one deletion can account for two edits in the q-gram bound.
    excess = (texts.lengths[samples, None] - texts.lengths[knowns]).clip(0)
    edits = (qgram_lower_bounds(texts, knowns, samples) - excess).clip(0) / np.where(
        excess, 2, 1
    )
    return _percent(edits, texts.lengths[samples, None] - excess)


# Distance from the shorter sequence to the best-matching substring of the longer one, normalized
# by the shorter length.
PARTIAL_DISTANCE = DistanceMeasure(
    "diff_pct double, distance bigint", _partial_score, _partial_lower_bound
)


def _infix_score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
    distance, end_positions = find_best_infix_matches(texts, knowns, samples)
    return _percent(distance, texts.lengths[knowns]), distance, end_positions


# Distance from the full known to the sample's best-matching substring, with its end position.
INFIX_DISTANCE = DistanceMeasure(
    "diff_pct double, distance bigint, end_pos int", _infix_score
)


def priced(**costs: EditCosts) -> DistanceMeasure:
    """Return a weighted known-to-sample edit distance measure with one field per named cost set."""
    cost_tuples = [astuple(edit_costs) for edit_costs in costs.values()]

    def score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
        return tuple(
            weighted_levenshtein(texts, knowns, samples, *weights)
            for weights in cost_tuples
        )

    def lower_bound(
        texts: Texts, knowns: np.ndarray, samples: np.ndarray
    ) -> np.ndarray:
        return min(cost_tuples[0]) * _edit_lower_bound(texts, knowns, samples)

    return DistanceMeasure(
        ", ".join(f"{name} bigint" for name in costs), score, lower_bound
    )


def sketched_jaccard(k: int, sketch_size: int) -> DistanceMeasure:
    """Return a measure that estimates k-mer Jaccard similarity from bottom-k MinHash sketches.

    The standard error is at most ``0.5 / sqrt(sketch_size)`` (Broder, 1997).
    """

    def score(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> Scores:
        kmers, offsets = distinct_kmers(texts, k)
        hashes = kmers.view(np.uint64) * HASH_MULTIPLIER
        hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
        sketches = [
            np.sort(seq_hashes)[:sketch_size]
            for seq_hashes in np.split(hashes, offsets[1:-1])
        ]
        similarities = []
        for known, sample in zip(knowns, samples):
            combined = np.concatenate([sketches[known], sketches[sample]])
            hash_counts = np.unique(combined, return_counts=True)[1][:sketch_size]
            similarities.append(np.sum(hash_counts == 2) / max(len(hash_counts), 1))
        return (np.array(similarities),)

    return DistanceMeasure("jaccard double", score)
