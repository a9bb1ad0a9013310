"""Exact near-neighbour search within samples, against earlier samples, or against the backlog."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from strainwise.operators.bucket_pairs import Pairs, min_pair_per_b
from strainwise.operators.edit_join import near_pairs, pairs_within_percent
from strainwise.operators.partitioning import (
    join_salted,
    keep_min_per_key,
    with_running_aggregate,
)
from strainwise.operators.variants import get_variants
from strainwise.storage import materialize

# Maximum edit distance at which two sequences count as near-identical.
NEAR_EDITS = 2
# Maximum occurrences per sequence inlined into the join. Later ones are looked up after the join.
MAX_INLINE_OCCURRENCES = 16


def find_near_identical_pairs(
    samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Return all variant pairs within ``max_edits``, with each variant's sample count."""
    node = struct("variant_id", "n_samples").alias("id")
    pairs = near_pairs(
        materialize(get_variants(samples).select(node, "sequence")), max_edits
    )
    return pairs.select(
        col("a.variant_id").alias("variant_a"),
        col("b.variant_id").alias("variant_b"),
        "distance",
        col("a.n_samples").alias("n_samples_a"),
        col("b.n_samples").alias("n_samples_b"),
    )


def match_against_backlog(
    backlog: DataFrame, samples: DataFrame, max_diff_pct: float = 1.0
) -> DataFrame:
    """Return each sample's closest backlog sequence within ``max_diff_pct``, or nulls if none.

    Exact matches skip the similarity search. This excludes most common sequences, which have the
    most neighbours.
    """
    samples = materialize(samples.select("seq_id", "sequence"))
    existing = materialize(
        get_variants(backlog).drop("n_samples").toDF("id", "sequence")
    )
    unmatched = get_variants(samples).join(existing, "sequence", "left_anti")
    unmatched = materialize(unmatched.select(col("variant_id").alias("id"), "sequence"))

    pairs = pairs_within_percent(
        existing, unmatched, max_diff_pct, _select_closest_matches
    )
    closest = keep_min_per_key(pairs, ["b"], ["diff_pct", "a"]).join(
        unmatched.toDF("b", "sequence"), "b"
    )
    near_matches = closest.select(
        "sequence", col("a").alias("match_id"), "distance", "diff_pct"
    )
    matches = near_matches.union(existing.select("sequence", "id", lit(0), lit(0.0)))
    sample_rows = samples.withColumnRenamed("seq_id", "sample_id")
    return join_salted(sample_rows, matches, ["sequence"], "left").drop("sequence")


def _select_closest_matches(ids: pa.Array, pairs: Pairs) -> Pairs:
    return min_pair_per_b(pairs, pairs.diff_pct, _rank_values(ids)[pairs.a])


def find_nearest_earlier_samples(
    samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Return each sample's closest earlier sample within ``max_edits``, the latest one on ties.

    An occurrence is a distinct (sequence, staged_at) pair. Each looks up the previous occurrence of
    its own sequence. Only a sequence's first occurrence also queries its neighbours, pruned to
    those that could be the best match. The lookups run as an as-of join, with queries and
    occurrences sorted into one timeline per sequence.
    """
    key = ["digest", "staged_at"]
    hashed = samples.dropna(subset="sequence").withColumn("digest", _sequence_hash())
    deduplicated = hashed.groupBy("sequence", "staged_at").agg(
        F.min("seq_id").alias("seq_id")
    )
    occurrences = materialize(deduplicated).withColumn("digest", _sequence_hash())
    pairs = near_pairs(
        materialize(_build_histories(occurrences)), max_edits, _select_candidate_sources
    )

    self_queries = occurrences.select(
        *key, col("digest").alias("asker"), lit(0).alias("distance")
    )
    queries = self_queries.union(
        pairs.select("a.digest", "b.staged_at", "b.digest", "distance")
    )
    events = occurrences.select(*key, struct("staged_at", "seq_id").alias("earlier"))
    timeline = materialize(queries.unionByName(events, allowMissingColumns=True))
    queries_first = ["staged_at", isnull("asker")]
    matches = with_running_aggregate(
        timeline, "digest", queries_first, "earlier", F.max
    ).dropna()

    age = col("staged_at") - col("earlier.staged_at")
    candidates = matches.drop("digest").withColumnRenamed("asker", "digest")
    nearest = keep_min_per_key(candidates, key, ["distance", age, "earlier.seq_id"])
    return join_salted(hashed.select("seq_id", *key), nearest, key, "left").select(
        col("seq_id").alias("sample_id"),
        col("earlier.seq_id").alias("earlier_id"),
        "distance",
        col("earlier.staged_at").alias("earlier_staged_at"),
    )


def _sequence_hash() -> Column:
    return unhex(sha2("sequence", 256))


def _build_histories(occurrences: DataFrame) -> DataFrame:
    """Key each sequence by a struct that sorts by first occurrence and lists the earliest ones."""
    by_time = Window.partitionBy("sequence").orderBy(asc_nulls_last("staged_at"))
    dated_occurrence = when(isnotnull("staged_at"), struct("staged_at", "seq_id"))
    has_more = (count("*") == MAX_INLINE_OCCURRENCES) | bool_or(isnull("staged_at"))
    history = struct(
        F.min("staged_at").alias("staged_at"),
        _sequence_hash().alias("digest"),
        sort_array(collect_list(dated_occurrence)).alias("sightings"),
        has_more.alias("has_more"),
    )
    ranked = occurrences.withColumn("place", row_number().over(by_time))
    earliest = ranked.filter(col("place") <= MAX_INLINE_OCCURRENCES)
    return (
        earliest.groupBy("sequence").agg(history.alias("id")).select("id", "sequence")
    )


def _select_candidate_sources(histories: pa.StructArray, pairs: Pairs) -> Pairs:
    """For each sequence, keep the older neighbour with the best inlined occurrence, plus any older
    neighbour that is at least as close and whose occurrence list may be truncated."""
    first_seen, digests, occurrences, has_more = histories.flatten()
    timestamps, seq_ids = occurrences.flatten().flatten()
    all_ranks = _rank_values(pa.concat_arrays([first_seen, timestamps]))
    first_ranks, time_ranks = np.split(all_ranks, [len(first_seen)])

    sort_keys = first_ranks * (len(first_ranks) + 1) + _rank_values(digests)
    in_order = sort_keys[pairs.a] < sort_keys[pairs.b]
    older, newer = np.where(in_order, [pairs.a, pairs.b], [pairs.b, pairs.a])
    pairs = pairs._replace(a=older, b=newer)

    sizes = occurrences.value_lengths().to_numpy()
    stride = len(all_ranks) + 1
    occurrence_keys = np.repeat(np.arange(len(sizes)), sizes) * stride + time_ranks
    latest = occurrence_keys.searchsorted(older * stride + first_ranks[newer]) - 1
    has_earlier = latest >= (np.cumsum(sizes) - sizes)[older]
    matched = pairs.take(has_earlier)
    latest = latest[has_earlier]
    best = min_pair_per_b(
        matched, matched.distance, -time_ranks[latest], _rank_values(seq_ids)[latest]
    )

    best_source = np.full(len(first_ranks), -1)
    best_distance = np.full(len(first_ranks), np.inf)
    best_source[best.b], best_distance[best.b] = best.a, best.distance
    may_be_better = np.asarray(has_more)[older] & (
        pairs.distance <= best_distance[newer]
    )
    return pairs.take((older == best_source[newer]) | may_be_better)


def _rank_values(values: pa.Array) -> np.ndarray:
    """Return dense ranks that follow Spark's sort order, with nulls first."""
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64)
    return ranks * np.asarray(values.is_valid())
