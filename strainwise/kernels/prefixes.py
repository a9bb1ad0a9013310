"""Semi-global edit distances between every prefix of a sample and a known text."""

from __future__ import annotations

import numpy as np

from strainwise.kernels.bitvector import iter_last_rows
from strainwise.kernels.texts import Texts, batch_by_shape
from strainwise.kernels.weighted import COLUMNS_PER_BATCH, ROWS_PER_BATCH


def prefix_fits(
    texts: Texts, knowns: np.ndarray, samples: np.ndarray
) -> list[np.ndarray]:
    """For each sample prefix of length 1, 2, ..., return the minimum edit distance between the
    shorter of the prefix and the known text, and any substring of the longer."""
    distances = [np.zeros(length, np.int32) for length in texts.lengths[samples]]
    shapes = texts.lengths[samples], texts.lengths[knowns]
    for batch in batch_by_shape(*shapes, ROWS_PER_BATCH, COLUMNS_PER_BATCH):
        for pair, minima in zip(
            batch, _row_minima(texts, knowns[batch], samples[batch]).T
        ):
            distances[pair][:] = minima[: len(distances[pair])]

    long_pairs = np.flatnonzero(np.greater(*shapes))
    for batch, rows in iter_last_rows(
        texts, knowns[long_pairs], samples[long_pairs], free_start=True
    ):
        for pair, minima in zip(long_pairs[batch], np.minimum.accumulate(rows, axis=1)):
            tail = slice(texts.lengths[knowns[pair]], len(distances[pair]))
            distances[pair][tail] = minima[tail]
    return distances


def _row_minima(texts: Texts, knowns: np.ndarray, samples: np.ndarray) -> np.ndarray:
    """Return the row minima of free-start edit matrices, computed one antidiagonal at a time."""
    sample_codes = texts.matrix(samples)
    known_codes = texts.matrix(knowns).copy()
    height = len(sample_codes)
    width = len(known_codes)
    # Pad shorter known texts with a code that never matches, so it cannot lower a row minimum.
    known_codes[np.arange(width)[:, None] >= texts.lengths[knowns]] = len(
        texts.alphabet
    )
    first_column = np.arange(height + 1, dtype=np.min_scalar_type(height + 1))
    prev2, prev, curr, minima = (
        np.tile(first_column[:, None], len(samples)) for _ in range(4)
    )
    for antidiagonal in range(2, height + width + 1):
        top = max(1, antidiagonal - width)
        end = min(height + 1, antidiagonal)
        rows = slice(top, end)
        above = slice(top - 1, end - 1)
        mismatch = (
            sample_codes[above]
            != known_codes[antidiagonal - end : antidiagonal - top][::-1]
        )
        np.minimum(
            prev2[above] + mismatch,
            np.minimum(prev[above], prev[rows]) + 1,
            out=curr[rows],
        )
        np.minimum(minima[rows], curr[rows], out=minima[rows])
        prev2, prev, curr = prev, curr, prev2
    return minima[1:]
