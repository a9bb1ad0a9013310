"""Whole-genome analysis: gene location, similarity estimation and recurrent substitutions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    substring,
)

from strainwise.functions.bases import BASES, is_unambiguous_dna
from strainwise.functions.text import ascii_upper
from strainwise.operators import measures
from strainwise.operators.kmers import encode_kmer, to_kmers
from strainwise.operators.matching import as_samples
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import spread
from strainwise.operators.surveillance import get_earliest_known
from strainwise.storage import materialize

FLANK = 10
WINDOW = 2 * FLANK + 1


def locate_genes(genes: DataFrame, genomes: DataFrame) -> DataFrame:
    """Locate each gene's best match in each genome and flag the best-matching gene per genome."""
    is_non_empty = col("sequence") != ""
    panel = Panel.of(genes.filter(is_non_empty))
    matches = panel.pairs(
        as_samples(genomes).filter(is_non_empty),
        measures.INFIX_DISTANCE,
        mark_best="is_best",
    )
    return matches.select(
        "sample_id", "known_id", "distance", "end_pos", "diff_pct", "is_best"
    )


def sketch_similarity(
    knowns: DataFrame, genomes: DataFrame, k: int = 21, sketch_size: int = 8192
) -> DataFrame:
    """Estimate the k-mer Jaccard similarity between each genome and each known."""
    uppercased = ascii_upper(col("sequence"))
    panel = Panel.of(knowns.withColumn("sequence", uppercased))
    measure = measures.sketched_jaccard(k, sketch_size)
    pairs = panel.pairs(as_samples(genomes).withColumn("sequence", uppercased), measure)
    return pairs.select("sample_id", "known_id", "jaccard")


def substitution_windows(reference: DataFrame) -> DataFrame:
    """List every possible substitution in the reference, with its mutated window's ``code``."""
    windows = regexp_extract_all("sequence", lit(f"(?s)(?=(.{{{WINDOW}}}))."), 1)
    return (
        reference.select(posexplode(windows).alias("index", "window"))
        .filter(is_unambiguous_dna("window"))
        .withColumn("sample_base", explode(lit(list(BASES))))
        .select(
            encode_kmer(overlay("window", "sample_base", FLANK + 1)).alias("code"),
            (col("index") + FLANK + 1).alias("position"),
            "sample_base",
            substring("window", FLANK + 1, 1).alias("known_base"),
        )
        .filter("sample_base != known_base")
    )


def recurrent_substitutions(
    knowns: DataFrame, genomes: DataFrame, min_genomes: int = 2
) -> DataFrame:
    """Find single-base substitutions from the earliest known in at least ``min_genomes`` genomes.

    A genome has a substitution if it contains the alternate base between the known's flanking
    sequences, so no alignment is needed.
    """
    sequences = genomes.select("sequence").dropna()
    candidates = materialize(substitution_windows(get_earliest_known(knowns)))
    genome_counts = (
        to_kmers(spread(sequences), WINDOW, among=candidates)
        .select(explode("kmers").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("n_genomes"))
        .filter(col("n_genomes") >= min_genomes)
    )
    share_pct = 100 * col("n_genomes") / sequences.agg(count("*")).scalar()
    return (
        candidates.join(genome_counts, "code")
        .drop("code")
        .withColumn("share_pct", share_pct)
    )
