"""Weighted edit distance with separate costs for insertion, deletion and substitution.

Deleting one text and inserting the other gives a baseline cost, which each aligned pair of
characters reduces. The maximum reduction (the gain) is computed one antidiagonal at a time. Only
differences between adjacent cells are stored, and these usually fit in a byte (Suzuki and
Kasahara, 2018).
"""

from __future__ import annotations

import numpy as np

from strainwise.kernels.distance import levenshtein
from strainwise.kernels.texts import Texts, batch_by_shape

ROWS_PER_BATCH = 1 << 17
COLUMNS_PER_BATCH = 1 << 23


def weighted_levenshtein(
    texts: Texts,
    sources: np.ndarray,
    targets: np.ndarray,
    insertion: int,
    deletion: int,
    substitution: int,
) -> np.ndarray:
    """Return the minimum total cost of transforming each source into its target."""
    if insertion == deletion == substitution:
        return insertion * levenshtein(texts, sources, targets)
    costs = deletion * texts.lengths[sources] + insertion * texts.lengths[targets]
    match_gain = insertion + deletion
    mismatch_gain = max(0, insertion + deletion - substitution)
    swap = texts.lengths[sources] > texts.lengths[targets]
    shorter = np.where(swap, targets, sources)
    longer = np.where(swap, sources, targets)
    shapes = texts.lengths[shorter], texts.lengths[longer]
    for batch in batch_by_shape(*shapes, ROWS_PER_BATCH, COLUMNS_PER_BATCH):
        costs[batch] -= _max_alignment_gains(
            texts, shorter[batch], longer[batch], match_gain, mismatch_gain
        )
    return costs


def _max_alignment_gains(
    texts: Texts,
    shorter: np.ndarray,
    longer: np.ndarray,
    match_gain: int,
    mismatch_gain: int,
) -> np.ndarray:
    row_codes = texts.matrix(shorter)
    column_codes = texts.matrix(longer)[::-1].copy()
    height = len(row_codes)
    width = len(column_codes)
    dtype = np.min_scalar_type(match_gain)
    column_mask = (np.arange(width)[::-1, None] < texts.lengths[longer]).astype(dtype)
    match_scores = column_mask * match_gain
    mismatch_scores = column_mask * mismatch_gain
    row_gain = np.zeros(row_codes.shape, dtype)
    column_gain = np.zeros(column_codes.shape, dtype)
    for antidiagonal in range(height + width - 1):
        offset = width - 1 - antidiagonal
        rows = slice(max(0, -offset), min(height, antidiagonal + 1))
        columns = slice(rows.start + offset, rows.stop + offset)
        best = (row_codes[rows] == column_codes[columns]).view(np.uint8) * match_scores[
            columns
        ]
        for candidate in (
            mismatch_scores[columns],
            row_gain[rows],
            column_gain[columns],
        ):
            np.maximum(best, candidate, out=best)
        next_row_gain = best - column_gain[columns]
        np.subtract(best, row_gain[rows], out=column_gain[columns])
        row_gain[rows] = next_row_gain
    row_mask = np.arange(height)[:, None] < texts.lengths[shorter]
    return row_gain.sum(axis=0, dtype=np.int64, where=row_mask)
