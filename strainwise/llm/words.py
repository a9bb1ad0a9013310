"""Vectorised word splitting and hashing for Arrow batches of text."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Spans longer than this many bytes are rare and are hashed individually.
_LONG_SPAN_THRESHOLD = 64


def to_utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the per-text offsets, including the end offset."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes between ``low`` and ``high``, inclusive."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters or digits.

    All non-ASCII characters count, except symbols and punctuation in U+0080-00BF and U+2000-2FFF.
    """
    mask = between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        symbol_idx = np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)
        mask[symbol_idx[symbol_idx < len(data)]] = False
    return mask


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Convert the bytes A-Z to lowercase."""
    return data | between(data, "A", "Z") * np.uint8(0x20)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive slice lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def opens_run(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at every offset, including the end, as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = uint64_windows(data)
    lengths = ends - starts
    seeds = lengths.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    hashes = mix(seeds ^ blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_SPAN_THRESHOLD, 8):
        remaining = lengths[pending] - offset
        block = (
            blocks[starts[pending] + offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        digest = blake2b(data[starts[span] : ends[span]], digest_size=8).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes


def window_hashes(
    token_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit rolling hash of each token window, at a cost independent of its width."""
    powers = np.full(len(token_hashes) + 1, _HASH_MULTIPLIER, np.uint64).cumprod()
    inverses = np.full(
        len(token_hashes) + 1, _HASH_MULTIPLIER_INVERSE, np.uint64
    ).cumprod()
    prefix_sums = np.zeros(len(token_hashes) + 1, np.uint64)
    np.cumsum(token_hashes * powers[:-1], out=prefix_sums[1:])
    return mix((prefix_sums[starts + widths] - prefix_sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class WordSpans:
    """The byte spans of all words in a batch. The words of text ``n`` start at ``first[n]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, in_word: np.ndarray, offsets: np.ndarray) -> WordSpans:
        """Build spans from the maximal runs of ``in_word`` bytes, split at text boundaries."""
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_end[:-1] &= ~in_word[1:]
        boundaries = offsets[(offsets > 0) & (offsets < len(in_word))]
        is_start[boundaries], is_end[boundaries - 1] = (
            in_word[boundaries],
            in_word[boundaries - 1],
        )
        starts = np.flatnonzero(is_start)
        return cls(starts, np.flatnonzero(is_end) + 1, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the bytes of each word in ``data``."""
        return span_hashes(data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts() - width + 1, 0))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by slicing ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
