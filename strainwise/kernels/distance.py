"""Exact Levenshtein distance, choosing the wavefront or bit-vector algorithm per pair by cost."""

from __future__ import annotations

import numpy as np

from strainwise.kernels.bitvector import distances
from strainwise.kernels.texts import Texts
from strainwise.kernels.wavefront import distances_within

# A wavefront search limited to one edit per 16 characters costs about half as much as the full
# matrix. Below 32 edits, its fixed overhead outweighs the savings.
CHARS_PER_PROBE_EDIT = 16
MIN_PROBE_EDITS = 32


def levenshtein(texts: Texts, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute distances with a bounded wavefront for long pairs, falling back to the full matrix."""
    geo_mean_len = np.sqrt(texts.lengths[left] * texts.lengths[right])
    limits = geo_mean_len.astype(np.int64) // CHARS_PER_PROBE_EDIT
    result = np.full(len(left), -1)
    to_probe = limits >= MIN_PROBE_EDITS
    result[to_probe] = distances_within(
        texts, left[to_probe], right[to_probe], limits[to_probe]
    )
    unresolved = result < 0
    result[unresolved] = distances(texts, left[unresolved], right[unresolved])
    return result


def bounded_levenshtein(
    texts: Texts,
    left: np.ndarray,
    right: np.ndarray,
    max_edits: int = 0,
    max_diff_pct: float = 0.0,
) -> np.ndarray:
    """Return each pair's distance if it is within ``max_edits`` or ``max_diff_pct``, else -1."""
    max_len = np.maximum(texts.lengths[left], texts.lengths[right]).clip(1)
    limits = np.ceil(max_len * max_diff_pct / 100).astype(np.int64)
    limits -= 100 * limits / max_len > max_diff_pct
    return distances_within(texts, left, right, limits.clip(max_edits))
