"""Substring deduplication of long passages across documents, using difference-cover anchors.

Given a difference cover modulo a period, any two positions can be moved into the cover by a common
shift smaller than the period. Two equal windows therefore share an anchor, a shorter window that
starts at a cover position in both documents, so only anchors need to be counted across the corpus.
Repeated anchors are extended to the full windows around them, and each window is then matched to
the first document containing it. Work is linear regardless of how many documents share a passage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainwise.llm.census import (
    CHUNK_BYTES,
    DistributedHashCounter,
    estimate_chunk_count,
    field,
    partition_into_chunks,
)
from strainwise.llm.documents import select_id_and_text, estimate_row_bytes
from strainwise.llm.words import (
    WordSpans,
    to_binary_array,
    is_white_space,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffers,
    window_hashes,
)

# Singer's perfect difference sets (the smallest possible covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and not normalised; windows are compared by 64-bit hash. All
    windows are evaluated against the original input. The result has ``doc_id``, the remaining
    ``text``, ``n_words`` before removal, ``n_removed``, and the ``removed`` word index ranges
    (zero-based, end-exclusive). Whitespace following a removed word is also removed.

    Null texts become empty strings, and long texts are not truncated. Duplicates within a document
    or between rows with the same id are kept. Rows with a null id are ordered last.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    texts = select_id_and_text(docs)
    n_chunks = estimate_chunk_count(texts, estimate_row_bytes(), chunk_bytes)
    chunks = partition_into_chunks(texts, n_chunks, "doc_id", "text").groupBy("chunk")
    anchor_counter = DistributedHashCounter(n_chunks, np.uint32, np.uint8)
    window_counter = DistributedHashCounter(n_chunks, np.uint64, np.int64)

    def count_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        _, hashes = _TokenizedChunk.of(rows, window_words).anchors()
        return anchor_counter.messages(
            key[0].as_py(), hashes, np.zeros(len(hashes), np.uint8)
        )

    def extend_anchors(
        key: tuple, rows: pa.Table, repeated_anchors: pa.Table
    ) -> pa.Table:
        chunk = _TokenizedChunk.of(rows, window_words)
        starts, hashes = chunk.windows_around(anchor_counter, repeated_anchors)
        return window_counter.messages(key[0].as_py(), hashes, chunk.ids_at(starts))

    def remove_passages(rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        chunk = _TokenizedChunk.of(rows, window_words)
        repeated_anchors = duplicates.filter(duplicates["holders"].is_null())
        first_docs = duplicates.drop_null()
        starts, hashes = chunk.windows_around(anchor_counter, repeated_anchors)
        matched, lookup_indices = window_counter.look_up(first_docs, hashes)
        is_duplicate = field(first_docs, "holders", np.int64)[
            lookup_indices
        ] < chunk.ids_at(starts[matched])
        return chunk.without(starts[matched][is_duplicate])

    repeated_anchors = anchor_counter.answers(
        chunks.applyInArrow(count_anchors, anchor_counter.message_schema)
    )
    with_anchors = chunks.cogroup(anchor_counter.delivered(repeated_anchors))
    window_messages = with_anchors.applyInArrow(
        extend_anchors, window_counter.message_schema
    )
    duplicates = window_counter.answers(window_messages, "holders").unionByName(
        repeated_anchors, allowMissingColumns=True
    )
    return chunks.cogroup(window_counter.delivered(duplicates)).applyInArrow(
        remove_passages, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _TokenizedChunk:
    """A chunk of documents tokenized into words."""

    doc_ids: pa.ChunkedArray
    data: np.ndarray
    offsets: np.ndarray
    words: WordSpans
    hashes: np.ndarray
    width: int
    period: int

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> _TokenizedChunk:
        data, offsets = to_utf8_buffers(rows["text"])
        words = WordSpans.of(~is_white_space(data), offsets)
        # Anchors spanning at least a third of the window rarely repeat by chance.
        period = max(
            period for period in DIFFERENCE_COVERS if period <= max(1, 2 * width // 3)
        )
        return cls(
            rows["doc_id"], data, offsets, words, words.hashes(data), width, period
        )

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return anchor start indices and hashes for documents at least one window long."""
        anchor_width = self.width - self.period + 1
        counts = self.words.counts()
        n_positions = np.where(counts >= self.width, counts - anchor_width + 1, 0)
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        positions = concat_ranges(np.zeros_like(counts), n_positions)
        starts = concat_ranges(self.words.first[:-1], n_positions)[
            in_cover[positions % self.period]
        ]
        return starts, window_hashes(self.hashes, starts, anchor_width)

    def windows_around(
        self, counter: DistributedHashCounter, repeated_anchors: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of windows that contain a repeated anchor."""
        anchor_starts, anchor_hashes = self.anchors()
        anchor_starts = anchor_starts[
            counter.look_up(repeated_anchors, anchor_hashes)[0]
        ]
        is_candidate = self._covered(
            np.maximum(anchor_starts - self.period + 1, 0), anchor_starts + 1
        )
        starts = self.words.window_starts(self.width)
        starts = starts[is_candidate[starts]]
        return starts, window_hashes(self.hashes, starts, self.width)

    def ids_at(self, word_indices: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            self.words.text_numbers()[word_indices]
        ]

    def without(self, window_starts: np.ndarray) -> pa.Table:
        """Return the result rows with the given windows removed."""
        words = self.words
        removed_spans = WordSpans.of(
            self._covered(window_starts, window_starts + self.width), words.first
        )
        text_indices = removed_spans.text_numbers()
        byte_starts = words.starts[removed_spans.starts]
        next_word_starts = np.append(words.starts, len(self.data))[removed_spans.ends]
        n_bytes = (
            np.minimum(next_word_starts, self.offsets[text_indices + 1]) - byte_starts
        )
        output_data = np.delete(self.data, concat_ranges(byte_starts, n_bytes))
        output_offsets = self.offsets - lengths_to_offsets(n_bytes)[removed_spans.first]
        relative_spans = [
            removed_spans.starts - words.first[text_indices],
            removed_spans.ends - words.first[text_indices],
        ]
        removed = to_list_array(
            pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
            removed_spans.first,
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "text": to_binary_array(output_data, output_offsets).view(pa.string()),
                "n_words": words.counts(),
                "n_removed": np.diff(
                    lengths_to_offsets(removed_spans.ends - removed_spans.starts)[
                        removed_spans.first
                    ]
                ),
                "removed": removed,
            }
        )

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words covered by at least one of the given ranges."""
        size = len(self.hashes) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        return np.cumsum(deltas[:-1]) > 0
