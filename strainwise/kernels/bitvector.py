"""Bit-parallel unit-cost edit distance, 64 matrix rows per word (Myers, JACM 1999; Hyyrö, 2003).

Arrays have shape (words, pairs). Word ``w`` processes column ``step - w``, so its carry-in comes
from the previous step and one NumPy call advances all words of all pairs. Each pattern is shifted
down to end on a word boundary, which makes its last row the carry-out of its last word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from strainwise.kernels.texts import Texts, batch_by_shape

WORD_BITS = 64
# Sized so one step's words fit in the CPU cache. The other limits cap a batch at tens of megabytes.
WORDS_PER_BATCH = 8_192
MASKS_PER_BATCH = 1 << 21
COLUMNS_PER_BATCH = 1 << 23
TRACED_WORDS_PER_BATCH = 1 << 21
WINDOW_SIZE_FACTOR = 8
KEEP, SUBSTITUTE, INSERT, DELETE = b"=XID"


def _word_count(lengths: np.ndarray) -> np.ndarray:
    return -(-lengths // WORD_BITS)


def _max_words_per_batch(texts: Texts) -> int:
    return min(WORDS_PER_BATCH, MASKS_PER_BATCH // len(texts.alphabet))


def _match_masks(
    texts: Texts, patterns: np.ndarray, agree: np.ndarray | None
) -> np.ndarray:
    """Build bitmasks of the pattern rows each symbol matches, indexed by (symbol, pattern, word)."""
    lengths = texts.lengths[patterns]
    rows = np.arange(_word_count(lengths).max() * WORD_BITS)
    first_rows = texts.starts[patterns] - (-lengths % WORD_BITS)
    shifted = texts.codes.take(first_rows[:, None] + rows, mode="clip")
    masks = np.zeros(
        (len(texts.alphabet), len(patterns), len(rows) // WORD_BITS), np.uint64
    )
    for code in np.flatnonzero(np.bincount(shifted.ravel())):
        code_mask = np.packbits(shifted == int(code), axis=1, bitorder="little").view(
            "<u8"
        )
        masks[code if agree is None else agree[code]] |= code_mask
    return masks


def _iter_delta_vectors(
    texts: Texts,
    patterns: np.ndarray,
    targets: np.ndarray,
    free_start: bool = False,
    agree: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's diagonal-zero (D0), vertical-positive (VP) and horizontal-positive (HP)
    delta vectors, and the carries (the +1 and -1 horizontal deltas of the row above each word).
    The next step overwrites these arrays."""
    unique_patterns, pattern_idx = np.unique(patterns, return_inverse=True)
    masks = _match_masks(texts, unique_patterns, agree)
    n_symbols, _, n_words = masks.shape
    # Padding rows above a pattern copy the top row: they match all symbols if free_start, else none.
    row_mask = ~np.uint64(0) << (-texts.lengths[unique_patterns] % WORD_BITS).astype(
        np.uint64
    )
    masks[:, :, 0] = (
        masks[:, :, 0] | ~row_mask if free_start else masks[:, :, 0] & row_mask
    )

    # A padding symbol that matches nothing keeps each word idle until it reaches its first column.
    table = np.pad(masks, ((0, 1), (0, 0), (0, 0))).transpose(1, 2, 0).ravel()
    columns = np.pad(
        texts.matrix(targets), ((n_words - 1,), (0,)), constant_values=n_symbols
    )
    offsets = (pattern_idx * n_words + np.arange(n_words)[:, None]) * (n_symbols + 1)

    v_plus = np.full(offsets.shape, ~np.uint64(0))
    v_plus[0] = row_mask[pattern_idx]
    v_minus = np.zeros_like(v_plus)
    h_plus, h_minus = horizontal = np.empty((2, *v_plus.shape), np.uint64)
    carries = np.zeros((2, n_words + 1, len(patterns)), np.uint64)
    carries[0, 0] = not free_start
    carry_in = carries[:, :-1]
    carry_out = carries[:, 1:]
    for step in range(len(columns) - n_words + 1):
        matches = table.take(
            offsets + columns[step : step + n_words][::-1], mode="clip"
        )
        matches |= carry_in[1]
        d_zero = (((matches & v_plus) + v_plus) ^ v_plus) | matches | v_minus
        np.bitwise_or(v_minus, ~(d_zero | v_plus), out=h_plus)
        np.bitwise_and(v_plus, d_zero, out=h_minus)
        h_shifted = (horizontal << 1) | carry_in
        np.right_shift(horizontal, WORD_BITS - 1, out=carry_out)
        v_plus = h_shifted[1] | ~(d_zero | h_shifted[0])
        v_minus = h_shifted[0] & d_zero
        yield d_zero, v_plus, h_plus, carries


def iter_last_rows(
    texts: Texts, patterns: np.ndarray, targets: np.ndarray, **options
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pair indices with the last row of each edit matrix, excluding column 0."""
    word_counts = _word_count(texts.lengths[patterns])
    widths = texts.lengths[targets]
    for batch in batch_by_shape(
        word_counts, widths, _max_words_per_batch(texts), COLUMNS_PER_BATCH
    ):
        pairs = np.arange(len(batch))
        n_words = word_counts[batch]
        shape = 2, n_words.max() + 1, len(batch)
        last_carry_idx = np.ravel_multi_index(([[0], [1]], n_words, pairs), shape)
        steps = _iter_delta_vectors(texts, patterns[batch], targets[batch], **options)
        deltas = np.array(
            [carries.take(last_carry_idx).astype(np.int8) for *_, carries in steps]
        )
        # A pair's first column is complete after one step per word of its pattern.
        windows = sliding_window_view(
            deltas[:, 0] - deltas[:, 1], widths[batch].max(), axis=0
        )
        rows = windows[n_words - 1, pairs].cumsum(axis=1, dtype=np.int32)
        yield batch, rows + texts.lengths[patterns[batch], None].astype(np.int32)


def distances(
    texts: Texts, left: np.ndarray, right: np.ndarray, agree: np.ndarray | None = None
) -> np.ndarray:
    """Compute Levenshtein distances. If given, ``agree[x, y]`` marks codes that count as a match."""
    swap = texts.lengths[left] < texts.lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    result = texts.lengths[longer]
    for batch, rows in iter_last_rows(texts, longer, shorter, agree=agree):
        result[batch] = rows[np.arange(len(batch)), texts.lengths[shorter[batch]] - 1]
    return result


def find_best_infix_matches(
    texts: Texts, patterns: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance and end position of each pattern's first best match within its target."""
    # A best match is at most twice as long as its pattern, so a long target can be split into
    # overlapping windows that are searched in parallel.
    overlap = 2 * texts.lengths[patterns].clip(WORD_BITS)
    n_windows = texts.lengths[targets] // (WINDOW_SIZE_FACTOR * overlap) + 1
    pair = np.repeat(np.arange(len(patterns)), n_windows)
    first = np.cumsum(n_windows) - n_windows
    offsets = (np.arange(len(pair)) - first[pair]) * WINDOW_SIZE_FACTOR * overlap[pair]
    texts, windows = texts.with_stretches(
        targets[pair], offsets, (WINDOW_SIZE_FACTOR + 1) * overlap[pair]
    )

    min_distances = texts.lengths[patterns[pair]]
    ends = offsets.astype(np.int32)
    for batch, rows in iter_last_rows(texts, patterns[pair], windows, free_start=True):
        is_padding = np.arange(rows.shape[1]) >= texts.lengths[windows[batch], None]
        rows[is_padding] = np.iinfo(rows.dtype).max
        min_distances[batch] = rows.min(axis=1)
        ends[batch] += rows.argmin(axis=1) + 1
    best = np.lexsort((ends, min_distances, pair))[first]
    return min_distances[best], ends[best]


def compute_alignments(
    texts: Texts, sources: np.ndarray, targets: np.ndarray
) -> list[bytes]:
    """Return an optimal alignment of each source to its target, one ``=XID`` op per column."""
    heights = texts.lengths[sources]
    widths = texts.lengths[targets]
    result = [b"D" * height + b"I" * width for height, width in zip(heights, widths)]
    n_words = _word_count(heights)
    areas = np.where(widths > 0, n_words * (widths + n_words), 0)
    for batch in batch_by_shape(
        n_words, areas, _max_words_per_batch(texts), TRACED_WORDS_PER_BATCH
    ):
        for pair, ops in zip(batch, _trace_back(texts, sources[batch], targets[batch])):
            result[pair] = ops.tobytes().strip(b"\0")
    return result


def _trace_back(texts: Texts, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Trace back through all edit matrices, keeping gaps contiguous and left-aligned."""
    row = texts.lengths[sources] - 1
    column = texts.lengths[targets] - 1
    n_words = _word_count(texts.lengths[sources]).max()
    history = np.empty((3, column.max() + n_words, n_words, len(row)), np.int64)
    for step, state in enumerate(_iter_delta_vectors(texts, sources, targets)):
        history[0, step], history[1, step], history[2, step], _ = state

    source_starts = texts.starts[sources]
    target_starts = texts.starts[targets]
    pairs = np.arange(len(row))
    shift = -texts.lengths[sources] % WORD_BITS
    ops = [np.zeros(len(row), np.uint8)]
    while (active := (row >= 0) | (column >= 0)).any():
        word, bit = np.divmod(np.maximum(row, 0) + shift, WORD_BITS)
        cells = ((column + word) * n_words + word) * len(pairs) + pairs
        d_zero, from_above, from_left = (
            history.reshape(3, -1).take(cells, axis=1) >> bit
        ) & 1 == 1
        # Each rule overrides the ones before it.
        op = np.where(from_above, np.uint8(DELETE), np.uint8(INSERT))
        op[~d_zero] = SUBSTITUTE
        op[texts.codes[source_starts + row] == texts.codes[target_starts + column]] = (
            KEEP
        )
        op[from_above & (ops[-1] == DELETE)] = DELETE
        op[from_left & (ops[-1] == INSERT) | (row < 0)] = INSERT
        op[column < 0] = DELETE
        row -= active & (op != INSERT)
        column -= active & (op != DELETE)
        ops.append(op * active)
    return np.column_stack(ops[::-1])
