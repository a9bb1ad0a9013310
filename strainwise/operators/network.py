"""Graph operations on the variant network, whose edges connect variants within a few edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct

from strainwise.operators import graph
from strainwise.operators.edit_join import near_pairs
from strainwise.operators.matching import as_samples
from strainwise.operators.measures import bounded_levenshtein
from strainwise.operators.neighbours import NEAR_EDITS
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import Lookup, join_salted, keep_min_per_key
from strainwise.operators.variants import get_variants
from strainwise.storage import materialize


def _build_edges(variants: DataFrame, max_edits: int) -> DataFrame:
    return near_pairs(
        variants.select(col("variant_id").alias("id"), "sequence"), max_edits
    )


def single_linkage_clusters(
    samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Assign each sample to its connected component, identified by the lowest variant id."""
    variants = materialize(get_variants(samples))
    components = graph.connected_components(_build_edges(variants, max_edits)).toDF(
        "variant_id", "component"
    )
    members = materialize(
        variants.join(components, "variant_id", "left").withColumn(
            "component", coalesce("component", "variant_id")
        )
    )
    summary = struct(
        F.min("variant_id").alias("cluster_id"),
        F.sum("n_samples").alias("n_samples"),
        count("*").alias("n_sequences"),
    )
    clusters = Lookup(members.groupBy("component").agg(summary))
    by_sequence = clusters.attach(members, "component", "cluster").select(
        "sequence", "cluster.*"
    )
    return join_salted(as_samples(samples), by_sequence, ["sequence"]).drop("sequence")


def build_minimum_spanning_forest(
    samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Return the edges of the network's minimum spanning forest, weighted by edit distance."""
    edges = _build_edges(materialize(get_variants(samples)), max_edits)
    forest = graph.minimum_spanning_forest(edges)
    return forest.toDF("variant_a", "variant_b", "distance", "tree_id")


def find_shortest_paths_from_panel(
    knowns: DataFrame, samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Return each variant's shortest-path cost and source known, or nulls if it is unreachable."""
    variants = materialize(get_variants(samples))
    best_matches = Panel.of(knowns).best(variants, bounded_levenshtein(max_edits))
    sources = best_matches.filter(col("distance") <= max_edits).select(
        col("variant_id").alias("node"),
        col("distance").alias("cost"),
        col("known_id").alias("origin"),
    )
    paths = graph.multi_source_shortest_paths(
        _build_edges(variants, max_edits), sources
    )
    return variants.join(
        paths.toDF("variant_id", "trail_cost", "known_id"), "variant_id", "left"
    ).select("variant_id", "n_samples", "known_id", "trail_cost")


def assign_representatives(
    samples: DataFrame, max_edits: int = NEAR_EDITS
) -> DataFrame:
    """Assign each variant a representative by greedy clustering, most frequent first. A variant
    becomes a representative unless a previously selected one is within ``max_edits``.
    """
    rank = struct((-col("n_samples")).alias("rarity"), "variant_id").alias("id")
    variants = materialize(get_variants(samples).select(rank, "sequence"))
    edges = materialize(near_pairs(variants, max_edits))
    dominated = Lookup(graph.find_dominated_nodes(edges).withColumn("value", lit(True)))
    candidates = dominated.attach(edges, "a", "is_outranked").filter(
        isnull("is_outranked")
    )
    assignments = keep_min_per_key(
        candidates.select("a", "b", "distance"), ["b"], ["a"]
    )
    return variants.join(assignments, col("id") == col("b"), "left").select(
        "id.variant_id",
        (-col("id.rarity")).alias("n_samples"),
        coalesce("a.variant_id", "id.variant_id").alias("representative_id"),
        coalesce("distance", lit(0)).alias("distance"),
    )
