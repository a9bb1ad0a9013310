"""Build a whole-genome phylogenetic tree without an all-pairs comparison.

Genomes are aligned to the root and represented by their edits: substitutions, insertions and
deletions. Trimmed ends and uncalled bases do not count as mutations. A haplotype's founder is the
least mutated complete genome that carries it. Each genome branches off the lineage of the founder
with which it shares the most edits, at a height equal to the number of shared edits. A founder
always sorts before the genome, so there are no cycles. If every edit arose only once (no
homoplasy), the result is the true tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from strainwise.functions.distance import genome_edits
from strainwise.functions.text import ascii_upper
from strainwise.operators.graph import ancestor_jumps, with_ancestors
from strainwise.operators.partitioning import (
    Lookup,
    keep_min_per_key,
    spread,
    with_group_aggregates,
)
from strainwise.operators.surveillance import get_earliest_known, get_latest_known
from strainwise.storage import materialize


def build_phylogenetic_tree(
    knowns: DataFrame,
    genomes: DataFrame,
    related_share: float = 0.5,
    complete_share: float = 0.9,
    haplotype_lengths: Sequence[int] = (1, 4, 16),
) -> DataFrame:
    """Return one row per known, sample and inferred ancestor, rooted at the earliest known.

    Lengths are measured in edited bases. ``leads_to_late`` flags the lineage from the root to the
    latest known, and ``shared_with_late`` is the length a node's lineage shares with it. The result
    is empty if no known has a date.

    A genome ``is_placed`` if more than ``related_share`` of its called bases are in long matches
    with the root. Empty and unrelated genomes are unplaced and have a null parent and lengths. A
    genome that covers less than ``complete_share`` of the root is placed but cannot be a founder,
    since its missing regions may contain edits. Founders are looked up by runs of
    ``haplotype_lengths`` consecutive edits.
    """
    aligned = materialize(
        _build_mutation_profiles(knowns, genomes, related_share, complete_share)
    )
    profiles = aligned.filter("is_placed")
    nodes = materialize(
        _build_nodes(profiles, _find_branch_points(profiles, haplotype_lengths))
    )
    parents = nodes.select("node", "parent").dropna()
    jumps = ancestor_jumps(parents)

    latest_known = get_latest_known(knowns).select(_genome_key("known")).scalar()
    is_latest = col("is_observed") & (col("node.genome") == latest_known)
    latest_lineage = materialize(
        with_ancestors(nodes.filter(is_latest).select("node"), jumps)
    )
    lineage_lookup = ancestor_jumps(parents.join(latest_lineage, "node", "left_anti"))[
        -1
    ]
    tree = lineage_lookup.attach(
        jumps[-1].attach(nodes, "node", "to_root"), "node", "to_line"
    )
    has_latest = lit(not latest_lineage.isEmpty())
    placed = tree.select(
        "node.node_id",
        col("parent.node_id").alias("parent_id"),
        when(col("is_observed"), col("node.genome.kind"))
        .otherwise("ancestor")
        .alias("kind"),
        when(col("is_observed"), col("node.genome.seq_id")).alias("seq_id"),
        lit(True).alias("is_placed"),
        col("node.height").alias("n_edits"),
        greatest(col("node.height") - col("parent.height"), lit(0)).alias(
            "branch_length"
        ),
        coalesce("to_root.n_steps", lit(0)).alias("depth"),
        when(has_latest, isnull("to_line")).alias("leads_to_late"),
        when(has_latest, coalesce("to_line.top.height", "node.height")).alias(
            "shared_with_late"
        ),
    )
    unplaced = aligned.filter("NOT is_placed").select(
        concat_ws(" ", "genome.kind", "genome.seq_id").alias("node_id"),
        "genome.*",
        "is_placed",
    )
    return placed.unionByName(unplaced, allowMissingColumns=True)


def _genome_key(kind: str) -> Column:
    return struct(lit(kind).alias("kind"), "seq_id").alias("genome")


def _build_mutation_profiles(
    knowns: DataFrame, genomes: DataFrame, related_share: float, complete_share: float
) -> DataFrame:
    """Return each genome's ``changes`` from the root, one integer per edit, sorted by position."""
    root = get_earliest_known(knowns)
    upper_sequence = ascii_upper(col("sequence"))
    all_genomes = knowns.select(_genome_key("known"), "sequence").union(
        genomes.select(_genome_key("sample"), "sequence")
    )
    aligned = spread(all_genomes.dropna()).select(
        "genome",
        root.select(_genome_key("known")).scalar().alias("root"),
        genome_edits(root.select(upper_sequence).scalar(), upper_sequence).alias(
            "edits"
        ),
    )
    is_placed = (col("edits.anchored") > related_share) | (col("genome") == col("root"))
    return aligned.filter(isnotnull("root")).select(
        "genome",
        "root",
        "edits.changes",
        is_placed.alias("is_placed"),
        (col("edits.shown") >= complete_share).alias("is_complete"),
    )


def _find_branch_points(
    profiles: DataFrame, haplotype_lengths: Sequence[int]
) -> DataFrame:
    """Find the node at which each non-root genome branches off its founder's lineage."""
    founder_rank = struct(size("changes").alias("n_changes"), "genome")
    haplotypes = (
        profiles.select("*", posexplode("changes").alias("index", "change"))
        .withColumn("length", explode(lit(list(haplotype_lengths))))
        .select(
            "genome",
            when(col("is_complete"), founder_rank).alias("seniority"),
            xxhash64(F.slice("changes", col("index") + 1, "length")).alias("haplotype"),
        )
    )
    with_founder = with_group_aggregates(
        haplotypes, ["haplotype"], founder=F.min("seniority")["genome"]
    )
    candidates = with_founder.select("genome", "founder").union(
        profiles.select("genome", "root")
    )
    candidates = materialize(candidates.filter("genome != founder").distinct())

    founders = profiles.join(
        candidates.select(col("founder").alias("genome")).distinct(), "genome"
    )
    with_founder_edits = Lookup(founders.select("genome", "changes")).attach(
        candidates, "founder", "theirs"
    )
    n_shared = size(array_intersect("changes", "theirs"))
    scored = with_founder_edits.join(profiles, "genome").select(
        "genome",
        "founder",
        n_shared.alias("n_shared"),
        size("theirs").alias("n_theirs"),
    )
    best = keep_min_per_key(
        scored, ["genome"], [-col("n_shared"), "n_theirs", "founder"]
    )
    return best.select(
        "genome", _node_key("founder", "n_shared", "n_theirs").alias("fork")
    )


def _node_key(genome: str, height: str, n_changes: str) -> Column:
    """Build the key of the node ``height`` edits along a lineage, whose tip is the genome."""
    prefix = when(col(height) < col(n_changes), format_string("ancestor %d of", height))
    node_id = concat_ws(" ", prefix, f"{genome}.kind", f"{genome}.seq_id").alias(
        "node_id"
    )
    return struct(col(genome).alias("genome"), col(height).alias("height"), node_id)


def _build_nodes(profiles: DataFrame, branch_points: DataFrame) -> DataFrame:
    """Return all branch point and genome nodes with their parents.

    A node's parent is the previous node on its lineage, or else the lineage's own branch point.
    """
    with_counts = profiles.withColumn("n_changes", size("changes"))
    tips = with_counts.select(
        _node_key("genome", "n_changes", "n_changes").alias("node")
    )
    lineage_window = Window.partitionBy("genome").orderBy("node.height")
    return (
        tips.union(branch_points.select("fork"))
        .distinct()
        .withColumn("genome", col("node.genome"))
        .join(branch_points, "genome", "left")
        .select(
            "node",
            coalesce(lag("node").over(lineage_window), "fork").alias("parent"),
            lead("node").over(lineage_window).isNull().alias("is_observed"),
        )
    )
