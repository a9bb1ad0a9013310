"""Shingle sets for distinct texts, sorted in a global frequency order from rare to common."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainwise.llm.census import DistributedHashCounter, field
from strainwise.llm.words import (
    WordSpans,
    to_binary_array,
    is_white_space,
    to_list_array,
    lower_ascii,
    lengths_to_offsets,
    opens_run,
    concat_ranges,
    to_utf8_buffers,
    window_hashes,
)

# Number of high bits in a token that store log2 of the shingle's count. The rest store its hash.
COUNT_BITS = 5

_SET_SCHEMA = (
    "node long, copies long, size long, tokens binary, n_tokens long, homes array<long>, "
    "commonness double"
)


def build_shingle_sets(
    chunks: DataFrame, n_chunks: int, width: int, percent: int
) -> DataFrame:
    """Build the shingle set of each ``node`` in a chunked table and record its ``size``.

    Shingles unique to one text cannot overlap and are dropped. If enough remain to reach
    ``percent`` similarity with another set, they are stored in ``tokens`` as ascending 64-bit
    integers. Two similar sets must share a token within a short prefix of both (prefix filtering).
    ``homes`` gives each prefix token's home block, whose id comes from one text containing the
    token. ``commonness`` is the mean log2 of the shingle counts.
    """
    counter = DistributedHashCounter(n_chunks, np.uint32, np.uint8)

    def count_shingles(key: tuple, chunk: pa.Table) -> pa.Table:
        return counter.messages(
            key[0].as_py(), *_hash_shingles(chunk.sort_by("node")["text"], width)
        )

    def build_chunk_sets(chunk: pa.Table, shingle_stats: pa.Table) -> pa.Table:
        hashes, text_indices = _hash_shingles(chunk["text"], width)
        shared, stats_indices = counter.look_up(shingle_stats, hashes)
        sizes = np.bincount(text_indices, minlength=len(chunk))
        n_shared = np.bincount(text_indices[shared], minlength=len(chunk))
        min_overlap = np.maximum(-(-percent * sizes // 100), 1)
        n_prefix = np.maximum(n_shared - min_overlap + 1, 0)
        n_tokens = np.where(n_prefix > 0, n_shared, 0)

        has_prefix = n_prefix[text_indices[shared]] > 0
        hashes = hashes[shared[has_prefix]]
        text_indices = text_indices[shared[has_prefix]]
        stats_indices = stats_indices[has_prefix]
        log_counts = np.log2(field(shingle_stats, "counts", np.uint32)[stats_indices])
        count_buckets = log_counts.astype(np.uint64)
        tokens = count_buckets << 64 - COUNT_BITS | hashes >> COUNT_BITS
        holder_chunks = field(shingle_stats, "holder_chunks", np.uint32)[
            stats_indices
        ].astype(np.int64)
        home_blocks = (
            holder_chunks << 8
            | field(shingle_stats, "holders", np.uint8)[stats_indices]
        )
        order = np.lexsort([count_buckets, text_indices])
        offsets = lengths_to_offsets(n_tokens)
        prefix_indices = order[concat_ranges(offsets[:-1], n_prefix)]
        return pa.table(
            {
                "node": chunk["node"],
                "copies": chunk["copies"],
                "size": sizes,
                "tokens": to_binary_array(tokens[order], offsets),
                "n_tokens": n_tokens,
                "homes": to_list_array(
                    home_blocks[prefix_indices], lengths_to_offsets(n_prefix)
                ),
                "commonness": np.bincount(text_indices, log_counts, len(chunk))
                / np.maximum(sizes, 1),
            }
        )

    by_chunk = chunks.groupBy("chunk")
    messages = by_chunk.applyInArrow(count_shingles, counter.message_schema)
    shingle_stats = counter.answers(messages, "counts", "holders", "holder_chunks")
    return by_chunk.cogroup(counter.delivered(shingle_stats)).applyInArrow(
        build_chunk_sets, _SET_SCHEMA
    )


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and each hash's text index."""
    data, offsets = to_utf8_buffers(texts)
    words = WordSpans.of(~is_white_space(data), offsets)
    widths = np.minimum(words.counts(), width)
    n_shingles = np.where(widths > 0, words.counts() - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    bounds = lengths_to_offsets(n_shingles)
    hashes = window_hashes(
        words.hashes(lower_ascii(data)), starts, np.repeat(widths, n_shingles)
    )
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    is_distinct = opens_run(hashes) | opens_run(text_indices)
    return hashes[is_distinct], text_indices[is_distinct]
