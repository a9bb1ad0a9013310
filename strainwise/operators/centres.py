"""Representative sequences for groups: consensus, refined centres, medoids and new knowns."""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    max_by,
    pmod,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from strainwise.functions.bases import BASES, is_unambiguous_dna
from strainwise.functions.batches import with_pushdown_barrier
from strainwise.functions.distance import edit_distance
from strainwise.functions.text import wrap_lines
from strainwise.operators.matching import as_samples
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import spread
from strainwise.operators.variants import get_variants
from strainwise.storage import materialize

# Related sequences share most chunks of this width, so votes are pre-aggregated per chunk.
VOTE_WIDTH = 16
# Medoid costs are integers in units of 0.0001 percentage points, so sums are order-independent.
COST_UNITS_PER_POINT = 10_000
MIN_RELATIVE_GAIN = 0.002


def consensus_by_group(members: DataFrame) -> DataFrame:
    """Compute the consensus sequence for each ``known_id``, weighted by ``n_samples``.

    Only members of the most common length vote. Positions where none has a valid base become N.
    """
    group_keys = ["known_id", "length"]
    weight = col("n_samples")
    chunk = posexplode_outer(wrap_lines("sequence", VOTE_WIDTH)).alias(
        "stretch_no", "stretch"
    )
    base_counts = [
        F.sum(when(col("letter") == base, weight)).alias(base) for base in BASES
    ]
    position_counts = (
        members.select("known_id", length("sequence").alias("length"), weight, chunk)
        .groupBy(*group_keys, "stretch_no", "stretch")
        .agg(F.sum(weight).alias("n_samples"))
        .select("*", posexplode_outer(split("stretch", "")).alias("offset", "letter"))
        .groupBy(*group_keys, "stretch_no", "offset")
        .agg(F.sum(weight).alias("n_voters"), *base_counts)
    )
    top_bases = [when(col(base) == greatest(*BASES), base) for base in BASES]
    base = coalesce(*top_bases, when(col("length") > 0, "N")).alias("base")
    ordered_bases = sort_array(collect_list(struct("stretch_no", "offset", base)))[
        "base"
    ]
    consensus_by_length = position_counts.groupBy(*group_keys).agg(
        F.max("n_voters").alias("n_voters"),
        array_join(ordered_bases, "").alias("consensus"),
    )
    return consensus_by_length.groupBy("known_id").agg(
        F.sum("n_voters").alias("n_samples"),
        F.max("n_voters").alias("n_voters"),
        max_by("consensus", struct("n_voters", -col("length"))).alias("consensus"),
    )


def _weighted_sequences(samples: DataFrame) -> DataFrame:
    return get_variants(samples).select("sequence", "n_samples")


def group_consensus(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each similarity group's consensus and its edit distance from the group's known."""
    panel = Panel.of(knowns)
    groups = consensus_by_group(panel.best(_weighted_sequences(samples)))
    distance = edit_distance("consensus", "sequence").alias("distance")
    return groups.join(panel.knowns, "known_id").select(*groups.columns, distance)


def refine_centres(
    knowns: DataFrame, samples: DataFrame, max_passes: int = 5
) -> DataFrame:
    """Replace each known with its group's consensus and regroup, until stable or ``max_passes``."""
    sequences = materialize(spread(_weighted_sequences(samples)))
    panel = Panel.of(knowns)
    for _ in range(max_passes):
        consensus = consensus_by_group(panel.best(sequences)).select(
            "known_id", "consensus"
        )
        updates = materialize(panel.knowns.join(consensus, "known_id", "left"))
        if updates.where("consensus != sequence").isEmpty():
            break
        centre = coalesce("consensus", "sequence").alias("sequence")
        panel = Panel(updates.select("known_id", centre))

    total_difference = F.sum(col("n_samples") * col("diff_pct"))
    groups = (
        panel.best(sequences)
        .groupBy("known_id")
        .agg(F.sum("n_samples").alias("n"), total_difference.alias("total"))
    )
    return panel.knowns.join(groups, "known_id", "left").select(
        "known_id",
        col("sequence").alias("centre"),
        coalesce("n", lit(0)).alias("n_samples"),
        (col("total") / col("n")).alias("mean_diff_pct"),
    )


def farthest_first(
    knowns: DataFrame, samples: DataFrame, n_picks: int = 5, min_samples: int = 2
) -> DataFrame:
    """Propose new knowns by repeatedly picking the variant farthest from the panel so far.

    Only unambiguous variants seen in at least ``min_samples`` samples are eligible.
    """
    eligible = get_variants(samples.where(is_unambiguous_dna("sequence"))).where(
        col("n_samples") >= min_samples
    )
    candidates = eligible.withColumn("gap_pct", lit(float("inf")))
    last_added, picks = Panel.of(knowns), []
    for pick_no in range(1, n_picks + 1):
        scored = last_added.best(candidates).withColumn(
            "gap_pct", least("gap_pct", "diff_pct")
        )
        candidates = materialize(
            scored.where("gap_pct > 0").select(*candidates.columns)
        )
        pick = candidates.orderBy(desc("gap_pct"), "variant_id").limit(1)
        picks.append(pick.withColumn("pick_no", lit(pick_no)))
        last_added = Panel(pick.select(col("variant_id").alias("known_id"), "sequence"))
    return reduce(DataFrame.union, picks).select(
        "pick_no", "variant_id", "n_samples", "gap_pct"
    )


def medoid_groups(
    samples: DataFrame, k: int = 10, n_challengers: int = 30
) -> DataFrame:
    """Cluster samples around ``k`` of their variants (k-medoids) to reduce the total difference.

    The most common variants are the initial medoids. Each iteration samples candidates in
    proportion to their contribution to the total, then swaps them with medoids while that lowers
    the total over all samples. The search stops when an iteration makes no improvement.
    """
    variants = materialize(get_variants(samples))
    most_common = variants.orderBy(desc("n_samples"), "variant_id").limit(k)
    medoid_ids = [row.variant_id for row in most_common.select("variant_id").collect()]
    for iteration in count():
        medoids = variants.where(col("variant_id").isin(medoid_ids))
        previous_ids = medoid_ids
        costs = _with_candidate_medoids(
            _with_costs(variants, medoids, k), n_challengers, iteration
        )
        while swap := _best_swap(costs, medoid_ids):
            medoid_ids = [
                swap[1] if medoid == swap[0] else medoid for medoid in medoid_ids
            ]
        if medoid_ids == previous_ids:
            break

    panel = Panel(medoids.select(col("variant_id").alias("centre_id"), "sequence"))
    return panel.best(as_samples(samples)).select("sample_id", "centre_id", "diff_pct")


def _with_candidate_medoids(
    medoid_costs: DataFrame, n_challengers: int, seed: int
) -> DataFrame:
    """Return each variant's ``n_samples`` and its ``costs`` to medoids and sampled candidates."""
    current = materialize(medoid_costs)
    uniform = (pmod(xxhash64("variant_id", lit(seed)), lit(2**32)) + 0.5) / 2**32
    weight = col("n_samples") * get("costs.cost", 0)
    ranked = current.where(weight > 0).orderBy(
        desc(weight / -log(uniform)), "variant_id"
    )
    candidates = ranked.limit(n_challengers)
    combined = _with_costs(
        current.withColumnRenamed("costs", "first"), candidates, n_challengers
    )
    costs = sort_array(concat("first", "costs")).alias("costs")
    return materialize(combined.select("n_samples", costs))


def _with_costs(
    variants: DataFrame, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Add ``costs``: the difference from each candidate in integer cost units, sorted ascending."""

    def to_cost_entry(score: Column) -> Column:
        cost = (score["diff_pct"] * COST_UNITS_PER_POINT).cast("bigint")
        return struct(cost.alias("cost"), score["option"].alias("option"))

    panel = Panel(candidates.select(col("variant_id").alias("option"), "sequence"))
    ranked = panel.ranked(variants, keep=n_candidates)
    return ranked.select(
        *variants.columns, transform("ranking", to_cost_entry).alias("costs")
    )


def _best_swap(
    variant_costs: DataFrame, medoid_ids: list[str]
) -> tuple[str, str] | None:
    """Return the best (medoid, replacement) swap, or None if no swap lowers the cost enough.

    One aggregation evaluates all swaps (Schubert and Rousseeuw, 2019): adding a candidate affects
    the cost of every row, while removing a medoid raises the cost of its assigned rows only.
    """
    medoid_costs = F.filter("costs", lambda entry: entry["option"].isin(medoid_ids))
    best_cost = get("held.cost", 0)
    second_cost = get("held.cost", 1)
    weight = col("n_samples")
    swap_costs = (
        variant_costs.select(
            "*", with_pushdown_barrier(F.slice(medoid_costs, 1, 2)).alias("held")
        )
        .select("n_samples", "held", inline("costs"))
        .groupBy(get("held.option", 0).alias("centre"), "option")
        .agg(
            F.sum(weight * best_cost).alias("now"),
            F.sum(weight * least("cost", best_cost)).alias("if_kept"),
            F.sum(weight * least("cost", second_cost)).alias("if_given_up"),
            F.sum(weight).alias("rounding"),
        )
        .toPandas()
        .sort_values(["centre", "option"])
    )
    if swap_costs.empty:
        return None
    totals = swap_costs.groupby("option")[["now", "if_kept", "rounding"]].transform(
        "sum"
    )
    new_cost = totals.if_kept - swap_costs.if_kept + swap_costs.if_given_up
    net_gain = (
        totals.now
        - new_cost
        - np.maximum(totals.rounding, totals.now * MIN_RELATIVE_GAIN)
    )
    best = swap_costs.loc[net_gain.idxmax()]
    return (best.centre, best.option) if net_gain.max() > 0 else None
