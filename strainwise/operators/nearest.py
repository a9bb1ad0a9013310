"""Approximate nearest neighbours by edit distance, with no distance threshold."""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char,
    col,
    concat,
    crc32,
    explode,
    floor,
    left,
    length,
    lit,
    octet_length,
    reverse,
    row_number,
    substr,
    transform,
    when,
)

from strainwise.functions.batches import text_udf
from strainwise.functions.distance import edit_distance
from strainwise.functions.text import wrap_lines
from strainwise.kernels.grams import FINGERPRINT_BITS_PER_EDIT, hashed_qgram_counts
from strainwise.kernels.texts import encode
from strainwise.operators.partitioning import with_running_aggregate, spread
from strainwise.operators.variants import get_variants
from strainwise.storage import materialize

BLOCK_VARIANTS = 512
SORT_KEY_LENGTH = 8
PROFILE_BITS = 10
CANDIDATES_PER_NEIGHBOUR = 4
# Truncation changes few q-grams, so add this many edits per character of length difference.
EDITS_PER_MISSING_CHARACTER = 0.4


def find_nearest_variants(
    samples: DataFrame, k: int = 3, n_orders: int = 12
) -> DataFrame:
    """Return each variant's ``k`` approximate nearest neighbours, with exact distances.

    Similar sequences share long substrings, so they sort together when rotated to start inside one.
    Variants are sorted in ``n_orders`` ways, from evenly spaced offsets and in both directions, and
    each order is split into fixed-size blocks. Q-gram profiles select candidates within a block,
    and only those are aligned. The work per variant is independent of table size, and more orders
    improve recall.
    """
    variants = materialize(get_variants(samples).select("variant_id", "sequence"))
    n_candidates = k * CANDIDATES_PER_NEIGHBOUR

    def select_candidates(block: pa.Table) -> pa.Table:
        return _select_top_candidates(block.sort_by("variant_id"), 2 * k)

    candidates = (
        _blocks(variants, n_orders, max(BLOCK_VARIANTS, 2 * k + 2))
        .groupBy("order_no", "block")
        .applyInArrow(
            select_candidates, "variant_id string, neighbour_id string, guess double"
        )
        .repartition("variant_id")
        .groupBy("variant_id", "neighbour_id")
        .agg(F.min("guess").alias("guess"))
    )
    pairs = (
        _first(candidates, "guess", n_candidates)
        .join(variants, "variant_id")
        .join(variants.toDF("neighbour_id", "neighbour"), "neighbour_id")
    )
    distance = edit_distance("sequence", "neighbour").alias("distance")
    # The few long pairs align much faster when batched together than when scattered across batches.
    by_length = spread(pairs).sortWithinPartitions(octet_length("sequence"))
    nearest = _first(
        by_length.select("variant_id", "neighbour_id", distance), "distance", k
    )
    return nearest.select("variant_id", "rank", "neighbour_id", "distance")


def _first(pairs: DataFrame, order_by: str, n: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("variant_id").orderBy(order_by, "neighbour_id")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= n)


def _blocks(variants: DataFrame, n_orders: int, size: int) -> DataFrame:
    """Return each variant's profile and block number for every sort order.

    Only ids are sorted, using compact keys with one character per segment of the rotated sequence.
    """
    order_no = col("order_no")
    n_variants = max(variants.count(), 1)
    text = when(order_no % 2 == 0, col("sequence")).otherwise(reverse("sequence"))
    start = (length("sequence") * (order_no - order_no % 2) / n_orders).cast("int")
    segments = wrap_lines(
        concat(substr(text, start + 1), left(text, start)), SORT_KEY_LENGTH
    )
    sort_key = array_join(
        transform(segments, lambda bases: char(crc32(bases) % 127)), ""
    )
    sort_keys = variants.withColumn(
        "order_no", explode(lit(list(range(n_orders))))
    ).select("order_no", "variant_id", sort_key.alias("key"), lit(1).alias("place"))
    block = floor((col("place") - 1) / (n_variants / ceil(n_variants / size))).alias(
        "block"
    )
    return (
        with_running_aggregate(
            sort_keys, "order_no", ["key", "variant_id"], "place", F.sum
        )
        .select("variant_id", "order_no", block)
        .join(_build_profiles(variants), "variant_id")
    )


def _build_profiles(variants: DataFrame) -> DataFrame:
    """Return each variant's ``length`` and ``profile``, a bitmap of its q-gram hash buckets."""

    def build_qgram_bitmaps(sequences: pa.Array) -> pa.Array:
        texts, (text_indices,) = encode(sequences)
        packed = np.packbits(hashed_qgram_counts(texts, PROFILE_BITS) > 0, axis=1)
        return pa.array(map(bytes, packed), pa.binary()).take(text_indices)

    profile = text_udf(build_qgram_bitmaps, "binary")("sequence").alias("profile")
    return variants.select("variant_id", length("sequence").alias("length"), profile)


def _select_top_candidates(block: pa.Table, n: int) -> pa.Table:
    packed = np.frombuffer(b"".join(block["profile"].to_pylist()), np.uint8)
    profiles = np.unpackbits(packed).reshape(len(block), -1).astype(np.float32)
    sizes = profiles.sum(axis=1)
    lengths = block["length"].to_numpy().astype(np.float32)
    estimates = (
        sizes + sizes[:, None] - 2 * (profiles @ profiles.T)
    ) / FINGERPRINT_BITS_PER_EDIT
    estimates += np.abs(lengths - lengths[:, None]) * EDITS_PER_MISSING_CHARACTER
    np.fill_diagonal(estimates, np.inf)

    n = min(n, len(block) - 1)
    query = np.repeat(np.arange(len(block)), n)
    neighbour = estimates.argpartition(n)[:, :n].ravel()
    ids = block["variant_id"]
    columns = [
        ids.take(query),
        ids.take(neighbour),
        estimates[query, neighbour].astype(np.float64),
    ]
    return pa.table(columns, names=["variant_id", "neighbour_id", "guess"])
