"""Packing of tokenized documents into fixed-capacity training sequences."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from strainwise.llm.bin_completion import pack_bins
from strainwise.llm.documents import (
    select_id_and_text,
    slice_batches,
    limit_arrow_batch_size,
)
from strainwise.llm.tokenization import make_distributed_encoder
from strainwise.llm.words import to_binary_array, lengths_to_offsets, concat_ranges
from strainwise.operators.partitioning import get_shuffle_partitions
from strainwise.storage import materialize

POOL_PIECES = 32_768
STEPS_PER_PIECE = 8

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = "piece_id long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    pool_pieces: int = POOL_PIECES,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Pack documents into sequences of up to ``capacity`` tokens, returning one row per piece.

    Each document is tokenized and terminated with ``end_id``. It is split only if it exceeds the
    capacity, in which case the first piece holds the remainder and the rest are full. The output
    columns are ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its
    ``length``, its token ``ids`` as little-endian 32-bit integers, ``sequence_id`` and its
    ``offset`` in that sequence. Pieces within a sequence are contiguous.

    Each full piece forms its own sequence. The others are hash-partitioned into pools of about
    ``pool_pieces``, which shuffles their lengths but not their tokens. In each pool, bin completion
    tries to improve on best fit with a budget of ``steps_per_piece`` search steps per piece. Every
    piece is placed even if the budget runs out.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    packed as usual. Among pieces of equal length, lower document ids go to earlier sequences.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    split_docs = _cut(docs, tokenizer_path, end_id, capacity)
    pieces = materialize(
        split_docs.withColumn("piece_id", monotonically_increasing_id())
    )
    is_full = col("length") == capacity
    full_pieces = pieces.filter(is_full).selectExpr(
        "*", "piece_id AS sequence_id", "0L AS offset"
    )
    partial_pieces = pieces.filter(~is_full)
    placements = _places(partial_pieces, capacity, pool_pieces, steps_per_piece)
    return (
        partial_pieces.join(placements, "piece_id")
        .unionByName(full_pieces)
        .drop("piece_id")
    )


def assemble_packed_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per sequence, with the concatenated
    ``ids`` and the per-piece ``doc_ids`` and ``lengths`` needed to build an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        token_ids.alias("ids"),
    )


def _cut(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    encode = make_distributed_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = (
                offsets[doc_indices + 1]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            bounds = np.concatenate([[0], ends])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": bounds[:-1] - offsets[doc_indices],
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _places(
    pieces: DataFrame, capacity: int, pool_pieces: int, steps_per_piece: int
) -> DataFrame:
    """Assign each piece a sequence and an offset in it. A sequence uses its first piece's id."""

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "piece_id")]
        )
        length_counts = np.bincount(pool["length"].to_numpy()).tolist()
        bins = pack_bins(
            length_counts, capacity, steps_per_piece * max(len(pool), 1000)
        )
        lengths = np.concatenate(bins)
        n_items = np.array([len(items) for items in bins])
        piece_ids = np.empty(len(pool), np.int64)
        piece_ids[np.argsort(lengths, kind="stable")] = pool["piece_id"].to_numpy()
        bin_starts = np.repeat(lengths_to_offsets(n_items)[:-1], n_items)
        offsets = lengths_to_offsets(lengths)[:-1]
        placements = [piece_ids, piece_ids[bin_starts], offsets - offsets[bin_starts]]
        return pa.table(placements, ["piece_id", "sequence_id", "offset"])

    n_pools = max(1, math.ceil(pieces.count() / pool_pieces))
    piece_hash = xxhash64(coalesce("doc_id", "piece_id"), "length")
    pools = pieces.select(
        "piece_id", "doc_id", "length", pmod(piece_hash, lit(n_pools)).alias("pool")
    )
    by_pool = pools.repartition(get_shuffle_partitions(pieces), "pool").groupBy("pool")
    return by_pool.applyInArrow(pack_pool, _PLACEMENT_SCHEMA)
