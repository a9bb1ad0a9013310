"""Tokenize texts using a ``tokenizers`` tokenizer file.

The library takes microseconds per word, and words repeat throughout a corpus. Texts are therefore
split at boundaries no token can span, each distinct piece is encoded once, and each Python worker
keeps a bounded cache of pieces. The resulting token ids match those of the unsplit text.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strainwise.llm.words import (
    between,
    is_white_space,
    lengths_to_offsets,
    concat_ranges,
    span_hashes,
    to_utf8_buffers,
)

CACHE_SLOT_BITS = 22
CACHE_TOKENS = 10 << 20
PIECES_PER_CALL = 256
# Delimits pieces encoded in a single call, which costs half as much as one call per piece.
SEPARATOR = " ^"
# Splitting must not change the token ids of these texts. If it does, splitting is disabled.
PROBE_TEXTS = [
    "It's  a\ttest, isn't it?\n\n  1 234.5 \r\nNew York of the\u00a0 ΟΔΟΣ e \u0301 日本 語 .\n",
    " one",
    "in the\n\n\n    end;\n}\n",
]

EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_distributed_encoder(
    spark: SparkSession, tokenizer_path: str, eos_id: int
) -> EncodeFn:
    """Build an executor-side function that returns flattened token ids and per-text offsets, with
    ``eos_id`` appended to each text. Only the driver needs access to the tokenizer file.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"file": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = broadcast_state.value
        if "encoder" not in state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = CachedPieceEncoder(Tokenizer.from_str(state["file"]))
        ids, offsets = state["encoder"].encode(texts)
        ids_with_eos = np.insert(ids.astype("<u4"), offsets[1:], eos_id)
        return ids_with_eos, offsets + np.arange(len(offsets))

    return encode


class CachedPieceEncoder:
    """Wraps a tokenizer with a direct-mapped cache of token ids, keyed by 64-bit piece hash."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        slot_bits: int = CACHE_SLOT_BITS,
        capacity: int = CACHE_TOKENS,
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._shift = 64 - slot_bits
        self._slots = np.zeros(
            1 << slot_bits, [("hash", "u8"), ("start", "i4"), ("length", "i4")]
        )
        id_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._ids = np.empty(capacity, id_dtype)
        self._n_ids = 0
        self._capacity = capacity
        (self._separator_ids,) = self._each([SEPARATOR])

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._may_cut = len(self._separator_ids) == 1 and not any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        if self.encode(pa.array(PROBE_TEXTS))[0].tolist() != list(
            chain(*self._each(PROBE_TEXTS))
        ):
            self._may_cut = False
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the per-text offsets, including the end offset."""
        if self._n_ids > self._capacity:
            self._forget()
        data, offsets = to_utf8_buffers(texts)
        is_boundary = (
            _find_safe_split_points(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        hashes = span_hashes(data, boundaries[:-1], boundaries[1:])
        entries = self._slots.take((hashes >> self._shift).view(np.int64))

        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = boundaries[misses[first_idx]]
        ends = boundaries[misses[first_idx] + 1]
        is_interior = ~(np.isin(starts, offsets) | np.isin(ends, offsets))
        new_entries = np.zeros(len(new_hashes), self._slots.dtype)
        raw = data.tobytes()
        new_entries["hash"] = new_hashes
        for mask, encode_fn in (
            (is_interior, self._joined),
            (~is_interior, self._separately),
        ):
            indices = np.flatnonzero(mask)
            for batch_start in range(0, len(indices), PIECES_PER_CALL):
                batch = indices[batch_start : batch_start + PIECES_PER_CALL]
                spans = zip(starts[batch].tolist(), ends[batch].tolist())
                ids, lengths = encode_fn(
                    [raw[a:b].decode(errors="replace") for a, b in spans]
                )
                new_entries["start"][batch] = (
                    self._remember(ids) + lengths_to_offsets(lengths)[:-1]
                )
                new_entries["length"][batch] = lengths
        self._slots[new_hashes >> self._shift] = new_entries
        entries[misses] = new_entries[inverse]

        ids = self._ids[concat_ranges(entries["start"], entries["length"])]
        return (
            ids,
            lengths_to_offsets(entries["length"])[np.searchsorted(boundaries, offsets)],
        )

    def _forget(self) -> None:
        self._slots[:], self._n_ids = 0, 0

    def _remember(self, ids: np.ndarray) -> int:
        start, self._n_ids = self._n_ids, self._n_ids + len(ids)
        if self._n_ids > len(self._ids):
            self._ids = np.resize(self._ids, self._n_ids + self._n_ids // 4)
        self._ids[start : self._n_ids] = ids
        return start

    def _each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _separately(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._each(pieces)
        return np.fromiter(chain(*encoded), np.int64), np.array(
            [len(ids) for ids in encoded]
        )

    def _joined(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces as one delimited string. Each needs a safe split point at both ends."""
        ids = np.array(self._each([SEPARATOR.join(pieces) + SEPARATOR])[0], np.int64)
        separator_idx = np.flatnonzero(ids == self._separator_ids[0])
        if len(separator_idx) != len(pieces):
            return self._separately(pieces)
        return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace following a character that cannot be Unicode whitespace."""
    is_space = is_white_space(data)
    is_boundary = np.zeros(len(data) + 4, bool)
    is_boundary[1 : len(data)] = is_space[1:] & (data[:-1] > ord(" "))
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    is_boundary[np.flatnonzero(data == 0xC2) + 2] = False
    is_boundary[np.flatnonzero(between(data, "\xe1", "\xe3")) + 3] = False
    return is_boundary[: len(data) + 1]
