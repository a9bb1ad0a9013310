"""Q-gram hashing, and cheap lower bounds on edit distance derived from q-grams.

A single edit changes at most ``q`` q-grams (Ukkonen, 1992).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strainwise.kernels.texts import Texts

FINGERPRINT_WORDS = 4
FINGERPRINT_QGRAM_SIZE = 6
FINGERPRINT_BITS_PER_EDIT = 2 * FINGERPRINT_QGRAM_SIZE
# Fingerprints are compared in blocks that fit the CPU cache.
BLOCK_HEIGHT, BLOCK_WIDTH = 32, 4_096
# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive values evenly.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _rolling_hashes(values: np.ndarray, q: int, base: int) -> np.ndarray:
    """Return the polynomial hash, modulo 2**64, of the ``q`` values starting at each position."""
    if q == 1:
        return values
    prefix_len = q - 1 if q % 2 else q // 2
    prefix_hashes = _rolling_hashes(values, prefix_len, base)
    hashes = prefix_hashes * pow(base, q - prefix_len, 1 << 64)
    hashes[:-prefix_len] += (values if q % 2 else prefix_hashes)[prefix_len:]
    return hashes


def _hashes(texts: Texts, q: int, bits: int) -> np.ndarray:
    char_hashes = (texts.alphabet.astype(np.uint64) * HASH_MULTIPLIER)[texts.codes]
    return (_rolling_hashes(char_hashes, q, HASH_MULTIPLIER) >> (64 - bits)).view(
        np.int64
    )


def _qgram_text_indices(texts: Texts, q: int) -> np.ndarray:
    """Return the text index of each position, or -1 where no complete q-gram starts."""
    n_qgrams = (texts.lengths - q + 1).clip(0)
    text_indices = np.column_stack(
        [np.arange(len(n_qgrams)), np.full(len(n_qgrams), -1)]
    )
    repeats = np.column_stack(
        [n_qgrams, np.diff(texts.starts, append=len(texts.codes)) - n_qgrams]
    )
    return np.repeat(text_indices.ravel(), repeats.ravel())


def qgram_lower_bounds(
    texts: Texts,
    knowns: np.ndarray,
    samples: np.ndarray,
    is_wildcard: np.ndarray | None = None,
) -> np.ndarray:
    """Return a samples-by-knowns matrix of lower bounds on edit distance.

    Each bound is based on the sample's q-grams that are missing from the known text. A missing
    q-gram counts once per symbol that occurs in no known text, and at least once. Q-grams with a
    code flagged in ``is_wildcard`` are ignored, and a known text with a wildcard gets a bound of 0.
    """
    # Make q and the hash table large enough that few q-grams match a known text by chance.
    bits = min(int(texts.lengths[knowns].max()).bit_length() + 7, 24)
    q = bits // 2 - 1
    ends = texts.starts + texts.lengths
    is_complete = _qgram_text_indices(texts, q) >= 0
    spans = [slice(texts.starts[known], ends[known]) for known in knowns]
    is_unseen = np.ones(len(texts.alphabet), np.uint8)
    for span in spans:
        is_unseen[texts.codes[span]] = 0
    weights = _rolling_hashes(is_unseen[texts.codes], q, 1).clip(1) * is_complete
    if is_wildcard is not None:
        weights *= _rolling_hashes(is_wildcard.view(np.uint8)[texts.codes], q, 1) == 0

    hashes = _hashes(texts, q, bits)
    missing_counts = np.zeros((len(samples), len(knowns)))
    for column, span in enumerate(spans):
        if is_wildcard is None or not is_wildcard[texts.codes[span]].any():
            is_missing = np.ones(1 << bits, np.uint8)
            is_missing[hashes[span][is_complete[span]]] = 0
            counts = is_missing.take(hashes, mode="clip") * weights
            missing_counts[:, column] = np.add.reduceat(
                counts, texts.starts, dtype=np.int32
            )[samples]
    return missing_counts * (texts.lengths[samples, None] > 0) / q


def hashed_qgram_counts(texts: Texts, bits: int) -> np.ndarray:
    """Count each text's q-grams in ``2**bits`` hash buckets."""
    buckets = (
        (_qgram_text_indices(texts, FINGERPRINT_QGRAM_SIZE) + 1) << bits
    ) + _hashes(texts, FINGERPRINT_QGRAM_SIZE, bits)
    return np.bincount(buckets, minlength=(len(texts.lengths) + 1) << bits).reshape(
        -1, 1 << bits
    )[1:]


def parity_fingerprints(texts: Texts) -> np.ndarray:
    """Return a fingerprint per text. One edit flips at most ``FINGERPRINT_BITS_PER_EDIT`` bits."""
    counts = hashed_qgram_counts(texts, (64 * FINGERPRINT_WORDS).bit_length() - 1)
    return np.packbits(counts.astype(np.uint8) & 1, axis=1).view(np.int64)


def find_fingerprint_candidates(
    queries: np.ndarray,
    targets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_edits: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield blocks of (query, target) fingerprint indices that may be within ``max_edits``.

    Query ``i`` is compared with ``targets[starts[i]:ends[i]]``. Both ``starts`` and ``ends`` must
    be in ascending order.
    """
    words = [
        np.ascontiguousarray(side.T).view(np.uint64) for side in (queries, targets)
    ]
    max_hamming = (max_edits * FINGERPRINT_BITS_PER_EDIT).clip(0, 255).astype(np.uint8)
    for top in range(0, len(queries), BLOCK_HEIGHT):
        rows = slice(top, top + BLOCK_HEIGHT)
        end = ends[rows][-1]
        for left in range(starts[top], end, BLOCK_WIDTH):
            columns = slice(left, min(left + BLOCK_WIDTH, end))
            hamming = sum(
                np.bitwise_count(y[rows, None] ^ x[columns]) for y, x in zip(*words)
            )
            i, j = np.divmod(
                np.flatnonzero(hamming <= max_hamming[rows, None]), hamming.shape[1]
            )
            i, j = i + top, j + left
            yield np.array([i, j])[:, (starts[i] <= j) & (j < ends[i])]


def kmers_by_position(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 2-bit encoded k-mer at each position, and a mask of the valid k-mers."""
    base_codes = np.array(
        ["ACGT".find(chr(code_point)) for code_point in texts.alphabet]
    )
    is_acgt = _rolling_hashes((base_codes < 0).view(np.uint8)[texts.codes], k, 1) == 0
    kmers = _rolling_hashes(base_codes.clip(0).astype(np.uint64)[texts.codes], k, 4)
    return kmers, is_acgt & (_qgram_text_indices(texts, k) >= 0)


def distinct_kmers(texts: Texts, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct encoded k-mers as one flat array, with per-text offsets."""
    kmers, is_valid = kmers_by_position(texts, k)
    keys = np.sort(
        ((_qgram_text_indices(texts, k).view(np.uint64) << 2 * k) | kmers)[is_valid]
    )
    keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
    offsets = np.searchsorted(
        (keys >> 2 * k).view(np.int64), np.arange(len(texts.lengths) + 1)
    )
    return (keys & (4**k - 1)).view(np.int64), offsets
