"""Exact edit-distance joins between large sets of closely related sequences.

If a sequence is split into ``k + 1`` segments, any sequence within ``k`` edits contains one of them
unchanged at nearly the same position (Li et al., "Pass-Join", VLDB 2011). This reduces the search
to an equi-join on segments. With closely related sequences, however, the join key can be heavily
skewed, as a large fraction of rows may share one segment. Oversized buckets are not joined
directly. Their rows drop the shared segment and are re-segmented where they vary until all buckets
are small, which preserves every true pair. Within a bucket, fingerprints prune most false
candidates, and the same task verifies the rest.

Inputs are DataFrames of (``id``, ``sequence``). Deduplicate sequences first, since every two
duplicates form a pair, and materialize the inputs, since they are read more than once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    overlay,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from strainwise.functions.batches import with_pushdown_barrier, text_udf
from strainwise.functions.distance import (
    edit_distance_within,
    max_length,
    percent_difference,
)
from strainwise.kernels.grams import FINGERPRINT_BITS_PER_EDIT, parity_fingerprints
from strainwise.kernels.texts import encode
from strainwise.operators.bucket_pairs import (
    FINGERPRINT_COLUMNS,
    PairFilter,
    pairs_in_buckets,
)
from strainwise.operators.partitioning import Lookup, get_shuffle_partitions, spread
from strainwise.storage import materialize

# The row limits assume that every pair must be verified. A pair pruned by its fingerprints counts
# as this fraction of a verified pair.
DISCARDED_PAIR_COST = 1 / 256
MAX_BUCKET_ROWS = 8_192
# Approximate row limit per join key on each side, which bounds the number of comparisons.
TILE_ROWS = 2_048
# Approximate character limit per join key on each side, which bounds memory use.
TILE_CHARACTERS = 1 << 23
# A sequence probes about edits ** 2 / 2 buckets. Above this many edits, it is joined back onto its
# candidate pairs instead of being replicated to every bucket.
MAX_INLINE_VERIFY_EDITS = 4
# Rows with narrower segments vary in so few characters that many of them are true pairs.
# Re-segmenting would replicate them faster than it separates them.
MIN_SEGMENT_WIDTH = 3
# Rows sampled per bucket, and the most distinct values a prefix or suffix can have among them
# while still counting as uniform.
N_WITNESSES, MAX_UNIFORM_FORMS = 32, 4
ROUNDING_TOLERANCE = 1e-9


def near_pairs(
    sequences: DataFrame, max_edits: int, sieve: PairFilter | None = None
) -> DataFrame:
    """Return all id pairs ``a < b`` within ``max_edits`` of each other, with their ``distance``.

    Pairs rejected by ``sieve`` may be omitted. The filter can get a pair's rows in either order.
    """
    length = F.length("sequence")
    rows = _with_fingerprints(sequences).withColumn(
        "seeks", explode(lit([False, True]))
    )
    shortest = when(col("seeks"), length - max_edits).otherwise(length)
    segments = _small_buckets(
        _build_join_entries(rows, lit(max_edits), shortest, length)
    )
    matches = pairs_in_buckets(
        segments, self_join=True, sieve=sieve, max_edits=max_edits
    )
    pairs = matches.select("a", "b", "distance").distinct()
    if max_edits > MAX_INLINE_VERIFY_EDITS:
        pairs = _verify_candidates(
            materialize(pairs), sequences, sequences, max_edits=max_edits
        )
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "distance"
    )


def pairs_within_percent(
    large: DataFrame,
    small: DataFrame,
    max_diff_pct: float,
    sieve: PairFilter | None = None,
) -> DataFrame:
    """Return all id pairs (``a`` from ``large``, ``b`` from ``small``) within ``max_diff_pct``.

    The edit threshold depends on the longer sequence, so each row is replicated once per threshold
    that could apply to it. Pairs rejected by ``sieve`` may be omitted.
    """
    if not 0 <= max_diff_pct < 100:
        raise ValueError(
            f"max_diff_pct must be at least 0 and below 100, not {max_diff_pct}"
        )
    length = F.length("sequence")
    edits = col("edits")
    min_edits, max_edits = (
        floor(length * max_diff_pct / divisor + ROUNDING_TOLERANCE)
        for divisor in (100, 100 - max_diff_pct)
    )
    eligible = small.filter(length - min_edits <= large.agg(F.max(length)).scalar())
    combined = large.withColumn("seeks", lit(False)).union(
        eligible.withColumn("seeks", lit(True))
    )
    rows = _with_fingerprints(combined).withColumn(
        "edits", explode(sequence(min_edits, max_edits))
    )
    tolerance = when(col("seeks"), edits).otherwise(0)
    segments = _small_buckets(
        _build_join_entries(rows, edits, length - tolerance, length + tolerance)
    )
    matches = pairs_in_buckets(
        segments, self_join=False, sieve=sieve, max_diff_pct=max_diff_pct
    )
    pairs = materialize(
        matches.groupBy("a", "b").agg(*(F.max(c).alias(c) for c in matches.columns[2:]))
    )
    verified = _verify_candidates(
        pairs.filter("distance IS NULL"), large, small, max_diff_pct=max_diff_pct
    )
    return pairs.filter("distance IS NOT NULL").unionByName(verified)


def _with_fingerprints(sequences: DataFrame) -> DataFrame:
    """Add the fingerprint columns and ``rest``, a one-byte-per-character encoding that is far
    cheaper to slice than UTF-8. Byte collisions can only add candidates."""
    schema = StructType.fromDDL(
        ", ".join(["rest binary", *(f"{c} bigint" for c in FINGERPRINT_COLUMNS)])
    )

    def fingerprint(column: pa.Array) -> pa.Array:
        texts, (text_indices,) = encode(column)
        buffer = (texts.alphabet % 251).astype(np.uint8)[texts.codes].tobytes()
        encoded = [
            buffer[start : start + n] for start, n in zip(texts.starts, texts.lengths)
        ]
        fields = [
            pa.array(encoded, pa.binary()),
            *np.ascontiguousarray(parity_fingerprints(texts).T),
        ]
        return pa.StructArray.from_arrays(fields, names=schema.names).take(text_indices)

    # Sorting groups similar sequences, which improves compression in later tables and shuffles.
    sorted_sequences = spread(sequences).sortWithinPartitions("sequence")
    fingerprinted = sorted_sequences.withColumn(
        "found", text_udf(fingerprint, schema)("sequence")
    )
    return fingerprinted.select(*sequences.columns, "found.*")


def _build_join_entries(
    rows: DataFrame, edits: Column, shortest: Column, longest: Column
) -> DataFrame:
    """Prepare rows for segmentation. A probe row (``seeks``) is compared with the build rows in its
    bucket whose ``rest`` length is between ``shortest`` and ``longest``."""
    return rows.filter("id IS NOT NULL AND sequence IS NOT NULL").select(
        "id",
        "seeks",
        *FINGERPRINT_COLUMNS,
        when(edits <= MAX_INLINE_VERIFY_EDITS, col("sequence")).alias("sequence"),
        F.length("sequence").alias("length"),
        edits.cast("int").alias("edits"),
        edits.cast("bigint").alias("bucket"),
        "rest",
        greatest(shortest, lit(0)).cast("int").alias("shortest"),
        longest.cast("int").alias("longest"),
    )


def _cut(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per build or probe segment, bucketed by that segment.

    Segments alternate between the two ends, moving inwards. They have equal width, except that the
    outermost two also cover the bucket's ``head`` and ``tail``. At least one unchanged segment has
    no more edits than segments between itself and its end, which bounds how far it can shift.
    """
    n_parts = col("edits") + 1
    part = col("part")
    width = col("width")
    margins = col("head") + col("tail")
    from_left = part % 2 == 0
    depth = shiftright(part, 1)
    widths = (
        ((col(bound) - margins) / n_parts).cast("int")
        for bound in ("shortest", "longest")
    )
    max_shift = when(col("seeks"), depth).otherwise(0)
    margin = when(from_left, col("head")).otherwise(col("tail"))
    offset = when(depth > 0, margin + depth * width + col("shift")).otherwise(0)
    size, start = col("size"), col("start")
    max_offset = F.length("rest") - size
    return (
        entries.withColumn("width", explode(sequence(*widths)))
        .withColumn(
            "part", explode(sequence(lit(0), least(n_parts - 1, n_parts * width)))
        )
        .withColumn("shift", explode(sequence(-max_shift, max_shift)))
        .withColumn("size", when(depth > 0, width).otherwise(margin + width))
        .filter(offset <= max_offset)
        .withColumn("start", when(from_left, offset).otherwise(max_offset - offset) + 1)
        .withColumns(
            {
                "bucket": xxhash64("bucket", part, substr("rest", start, size)),
                "rest": overlay("rest", lit(b""), start, size),
                "shortest": greatest("shortest", margins + width * n_parts) - size,
                "longest": least("longest", margins + width * n_parts + n_parts - 1)
                - size,
            }
        )
        .drop("head", "tail", "part", "shift", "size", "start")
    )


def _with_common_affix_lengths(entries: DataFrame) -> DataFrame:
    """Add the lengths of each bucket's nearly uniform prefix (``head``) and suffix (``tail``).

    These lengths do not affect the join result, so a small sample is enough to choose them. Without
    them, rows that vary only in one short region would share most segments in every round.
    """
    id_hash = xxhash64("id")
    max_affix_length = col("room")
    bucket_samples = (
        entries.groupBy("bucket", pmod(id_hash, lit(N_WITNESSES)))
        .agg(
            min_by("rest", struct(id_hash, "rest")).alias("witness"),
            F.min(col("shortest") - col("edits") - 1).alias("room"),
        )
        .groupBy("bucket")
        .agg(collect_list("witness"), greatest(F.min(max_affix_length), lit(0)))
        .toDF("bucket", "witnesses", "room")
    )

    def get_affix_length(limit: Column, from_left: bool) -> Column:
        def is_uniform(n: Column) -> Column:
            start = 1 if from_left else -n
            affixes = transform("witnesses", lambda text: substring(text, start, n))
            return F.size(array_distinct(affixes)) <= MAX_UNIFORM_FORMS

        lengths = sequence(lit(0), limit, shiftright(limit, 8) + 1)
        return array_max(F.filter(lengths, is_uniform))

    with_head = bucket_samples.withColumn(
        "head", get_affix_length(max_affix_length, from_left=True)
    )
    tail = get_affix_length(max_affix_length - col("head"), from_left=False).alias(
        "tail"
    )
    affix_lengths = Lookup(with_head.select("bucket", struct("head", tail)))
    return affix_lengths.attach(entries, "bucket", "margins").select(
        *entries.columns, "margins.*"
    )


def _small_buckets(entries: DataFrame) -> DataFrame:
    """Segment entries until every bucket is small enough or its segments are too narrow to split.

    A bucket that is not re-segmented but is too large on either side is split into tiles.
    """
    completed = []
    segments = _cut(materialize(entries).withColumns({"head": lit(0), "tail": lit(0)}))
    while (split_plan := _plan_bucket_splits(segments)).n_keys:
        sized = split_plan.attach(segments, "bucket", "size")
        joinable = sized.filter(
            "size IS NULL OR size.has_pairs AND NOT size.is_crowded"
        )
        completed.append(_tile_skewed_buckets(joinable))
        if split_plan.table.filter("value.has_pairs AND value.is_crowded").isEmpty():
            return reduce(DataFrame.unionByName, completed)
        oversized = sized.filter("size.has_pairs AND size.is_crowded")
        segments = _cut(
            _with_common_affix_lengths(
                materialize(oversized.select(*entries.columns).distinct())
            )
        )
    return reduce(DataFrame.unionByName, completed, segments)


def _plan_bucket_splits(segments: DataFrame) -> Lookup:
    """Find the buckets that need re-segmenting or tiling, with the number of splits per side.

    Both replicate rows, so a bucket is left intact if its fingerprints leave few pairs to verify.
    """
    is_probe = col("seeks")
    has_sequence = col("edits") <= MAX_INLINE_VERIFY_EDITS
    side_stats = (
        struct(
            count_if(on_side).alias("rows"),
            F.sum(when(on_side & has_sequence, col("length"))).alias("characters"),
        ).alias(name)
        for name, on_side in (("seeking", is_probe), ("offering", ~is_probe))
    )
    stats = struct(
        *side_stats, (F.min("width") >= MIN_SEGMENT_WIDTH).alias("can_be_cut")
    )
    bucket_stats = segments.groupBy("bucket").agg(stats.alias("tally"))
    oversized = Lookup(
        _find_oversized_buckets(bucket_stats.withColumn("weight", lit(1))).select(
            "bucket", "tally"
        )
    )
    if not oversized.n_keys:
        return oversized
    fingerprints = segments.select(
        "bucket", "edits", xxhash64("id").alias("lot"), *FINGERPRINT_COLUMNS
    )
    weighted = _estimate_bucket_weights(
        oversized.attach(fingerprints, "bucket", "tally").filter("tally IS NOT NULL")
    )
    return Lookup(_find_oversized_buckets(weighted).select("bucket", "size"))


def _find_oversized_buckets(buckets: DataFrame) -> DataFrame:
    """Return oversized buckets with their ``size``, after scaling row counts by ``weight``."""
    probe = col("tally.seeking")
    build = col("tally.offering")
    weight = col("weight")

    def count_splits(side: Column) -> Column:
        return ceil(
            greatest(side.rows * weight / TILE_ROWS, side.characters / TILE_CHARACTERS)
        )

    exceeds_row_limit = (probe.rows + build.rows) * weight > MAX_BUCKET_ROWS
    size = struct(
        (least(probe.rows, build.rows) > 0).alias("has_pairs"),
        (col("tally.can_be_cut") & exceeds_row_limit).alias("is_crowded"),
        count_splits(probe).alias("seeking_parts"),
        count_splits(build).alias("offering_parts"),
    )
    sized = buckets.withColumn("size", size)
    return sized.filter(
        "size.is_crowded OR size.seeking_parts + size.offering_parts > 2"
    )


def _estimate_bucket_weights(fingerprints: DataFrame) -> DataFrame:
    """Estimate each bucket's row ``weight``, the square root of the mean cost per pair.

    Weights do not affect the join result, so a small sample is enough to estimate the fraction of
    pairs with close fingerprints.
    """
    bucket_samples = (
        fingerprints.groupBy("bucket", "tally", pmod("lot", lit(N_WITNESSES)))
        .agg(
            *(
                min_by(name, "lot").alias(name)
                for name in ("edits", *FINGERPRINT_COLUMNS)
            )
        )
        .groupBy("bucket", "tally")
        .agg(collect_list(struct("edits", *FINGERPRINT_COLUMNS)).alias("witnesses"))
    )

    def are_close(x: Column, y: Column) -> Column:
        hamming_distance = sum(
            bit_count(x[name].bitwiseXOR(y[name])) for name in FINGERPRINT_COLUMNS
        )
        return hamming_distance <= x.edits * FINGERPRINT_BITS_PER_EDIT

    close_pairs = transform(
        "witnesses", lambda x: F.filter("witnesses", lambda y: are_close(x, y))
    )
    n = F.size("witnesses")
    selectivity = try_divide(F.size(flatten(close_pairs)) - n, n * (n - 1))
    return bucket_samples.withColumn(
        "weight", sqrt(least(selectivity + DISCARDED_PAIR_COST, lit(1)))
    )


def _tile_skewed_buckets(segments: DataFrame) -> DataFrame:
    """Split skewed buckets into tiles, each with its own bucket key. Each row is salted by its id
    and replicated across all salt values of the other side."""
    is_probe, one = col("seeks"), lit(1)
    probe_splits, build_splits = (
        coalesce(f"size.{side}_parts", one) for side in ("seeking", "offering")
    )
    salt = pmod(xxhash64("id"), when(is_probe, probe_splits).otherwise(build_splits))
    other_salts = sequence(
        lit(0), when(is_probe, build_splits).otherwise(probe_splits) - 1
    )
    tile = when(is_probe, array(salt, "other")).otherwise(array("other", salt))
    replicated = segments.withColumn("other", explode(other_salts))
    return replicated.withColumn("bucket", xxhash64("bucket", tile)).drop(
        "size", "other"
    )


def _verify_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame, **limits: float
) -> DataFrame:
    # One sequence may pair with a large fraction of the others, so salt both joins to avoid skew.
    pairs = candidates.select("a", "b")
    for side, sequences in (("a", left), ("b", right)):
        salt = pmod(xxhash64("a", "b"), lit(get_shuffle_partitions(candidates))).alias(
            "salt"
        )
        join_keys = candidates.select(side, salt).distinct()
        salted_sequences = join_keys.join(sequences.toDF(side, f"text_{side}"), side)
        pairs = pairs.withColumn("salt", salt).join(salted_sequences, [side, "salt"])
    distance = with_pushdown_barrier(edit_distance_within("text_a", "text_b", **limits))
    diff_pct = percent_difference(col("distance"), max_length("text_a", "text_b"))
    return (
        pairs.withColumn("distance", distance)
        .filter(isnotnull("distance"))
        .select("a", "b", "distance", diff_pct.alias("diff_pct"))
    )
