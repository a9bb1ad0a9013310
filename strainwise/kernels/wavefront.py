"""Wavefront edit distance, which scales with the distance, not the matrix size (Ukkonen, 1985).

After ``d`` edits only the furthest row reached on each of ``2d + 1`` diagonals matters, so
comparing two genomes a few hundred edits apart takes a few hundred steps.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strainwise.kernels.texts import Texts, batch_by_shape

DIAGONALS_PER_BATCH = 1 << 17
EXTENSION_WIDTHS = (8, 64, 512)


def distances_within(
    texts: Texts, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return each pair's Levenshtein distance, or -1 if it exceeds the pair's ``max_edits``."""
    distances = np.full(len(left), -1)
    is_feasible = np.abs(texts.lengths[left] - texts.lengths[right]) <= max_edits
    max_width = texts.lengths.max(initial=0) + 1
    windows = [
        sliding_window_view(texts.codes, min(width, max_width))
        for width in EXTENSION_WIDTHS
    ]
    for pairs in batch_by_shape(
        2 * max_edits + 1, is_feasible * 1, DIAGONALS_PER_BATCH, len(left)
    ):
        wavefront = np.zeros((len(pairs), 1), np.int64)
        edits = 0
        while len(pairs):
            a, b = left[pairs, None], right[pairs, None]
            diagonals = np.arange(-edits, edits + 1)
            last_row = np.minimum(texts.lengths[a], texts.lengths[b] - diagonals)
            wavefront = np.minimum(wavefront, last_row)
            a_pos = texts.starts[a] + wavefront
            b_pos = texts.starts[b] + diagonals + wavefront
            wavefront += _longest_common_extension(
                texts.codes, windows, a_pos, b_pos, last_row - wavefront
            )

            at_end = (diagonals == texts.lengths[b] - texts.lengths[a]) & (
                wavefront == last_row
            )
            done = at_end.any(axis=1)
            distances[pairs[done]] = edits
            active = ~done & (max_edits[pairs] > edits)
            pairs = pairs[active]
            wavefront = _advance_wavefront(wavefront[active])
            edits = edits + 1
    return distances


def _advance_wavefront(wavefront: np.ndarray) -> np.ndarray:
    next_wavefront = np.zeros((len(wavefront), wavefront.shape[1] + 2), np.int64)
    next_wavefront[:, :-2] = advanced = wavefront + 1
    np.maximum(next_wavefront[:, 1:-1], advanced, out=next_wavefront[:, 1:-1])
    np.maximum(next_wavefront[:, 2:], wavefront, out=next_wavefront[:, 2:])
    return next_wavefront


def _longest_common_extension(
    codes: np.ndarray,
    windows: list[np.ndarray],
    a_pos: np.ndarray,
    b_pos: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at ``max_lengths``. Most
    matches end immediately, so the remaining few are compared in progressively wider windows.
    """
    first_matches = codes.take(a_pos, mode="clip") == codes.take(b_pos, mode="clip")
    cells = np.flatnonzero(first_matches & (max_lengths > 0))
    match_lengths = np.zeros(max_lengths.size, np.int64)
    offset = 0
    iteration = 0
    while len(cells):
        window = windows[min(iteration, len(windows) - 1)]
        mismatch = (
            window[a_pos.take(cells) + offset] != window[b_pos.take(cells) + offset]
        )
        first_mismatch = mismatch.argmax(axis=1)
        all_match = ~mismatch[np.arange(len(cells)), first_mismatch]
        match_lengths[cells] = offset + np.where(
            all_match, window.shape[1], first_mismatch
        )
        offset = offset + window.shape[1]
        iteration = iteration + 1
        cells = cells[all_match & (max_lengths.take(cells) > offset)]
    return np.minimum(match_lengths.reshape(max_lengths.shape), max_lengths)
