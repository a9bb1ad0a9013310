"""Integer encoding of the strings in an Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


class Texts(NamedTuple):
    """Distinct texts concatenated into one array, with one integer code per character.

    ``alphabet[code]`` is the code point. ``codes`` is padded after the last text, so that a window
    as wide as the longest text can start anywhere in any text.
    """

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    alphabet: np.ndarray

    def matrix(self, indices: np.ndarray) -> np.ndarray:
        """Return the selected texts as columns, with shorter texts padded by arbitrary codes."""
        windows = sliding_window_view(self.codes, self.lengths[indices].max())
        return np.ascontiguousarray(windows[self.starts[indices]].T)

    def with_stretches(
        self, indices: np.ndarray, offsets: np.ndarray, max_lengths: np.ndarray
    ) -> tuple[Texts, np.ndarray]:
        """Return these texts with the given substrings appended, and the substrings' indices."""
        starts = np.append(self.starts, self.starts[indices] + offsets)
        lengths = np.append(
            self.lengths, np.minimum(max_lengths, self.lengths[indices] - offsets)
        )
        new_indices = np.arange(len(self.starts), len(starts))
        return self._replace(starts=starts, lengths=lengths), new_indices


def encode(*columns: pa.Array) -> tuple[Texts, list[np.ndarray]]:
    """Dictionary-encode the columns, treating nulls as empty strings.

    Return the distinct texts, and each column as an array of indices into them.
    """
    combined = pa.concat_arrays([column.cast(pa.large_string()) for column in columns])
    encoded = combined.fill_null("").dictionary_encode()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    text = "".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    text += "\0" * (lengths.max(initial=0) + 1)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    symbols = pa.array(code_points).dictionary_encode()
    codes = symbols.indices.to_numpy().astype(
        np.min_scalar_type(len(symbols.dictionary))
    )
    texts = Texts(
        codes, np.cumsum(lengths) - lengths, lengths, symbols.dictionary.to_numpy()
    )
    ends = np.cumsum([len(column) for column in columns])
    return texts, np.split(encoded.indices.to_numpy().astype(np.int64), ends[:-1])


def batch_by_shape(
    heights: np.ndarray, widths: np.ndarray, max_height: int, max_width: int
) -> Iterator[np.ndarray]:
    """Yield indices of similarly shaped matrices, in batches of bounded total height and width.

    Similar shapes need little padding, and the bounds keep a batch's working set in the CPU cache.
    A nearly empty batch is filled with narrower matrices, which add almost no cost. Empty matrices
    are skipped.
    """
    non_empty = np.flatnonzero((heights > 0) & (widths > 0))
    widest_first = non_empty[np.argsort(-widths[non_empty], kind="stable")]
    height_bucket = np.ceil(np.log2(heights[widest_first]))
    for group in (
        widest_first[height_bucket == value] for value in np.unique(height_bucket)
    ):
        limit_by_height = max_height // heights[group].max()
        neg_widths = -widths[group]
        while len(group):
            capacity = min(limit_by_height, max_width // widths[group[0]])
            n_similar = np.searchsorted(neg_widths, neg_widths[0] // 2, side="right")
            batch_size = max(1, min(capacity, max(n_similar, capacity // 4)))
            yield group[:batch_size]
            group = group[batch_size:]
            neg_widths = neg_widths[batch_size:]
