"""Queries on whole genomes of about 30,000 bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainwise.jobs import comparison
from strainwise.operators import genomes, phylogeny
from strainwise.plans import shared_sql as sql
from strainwise.sources.tables import read_tables, table_paths
from strainwise.storage import create_temp_dir

GENOMES = ("known_genomes", "sample_genomes")


def classify_whole_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample genome's closest known genome, with the exact distance and percentages."""
    return comparison.classify_store(
        spark, *table_paths(data_dir, *GENOMES), create_temp_dir(spark)
    )


def closest_genome_per_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known genome's closest sample genome, with the exact distance and percentages."""
    return comparison.find_closest_staged(spark, *table_paths(data_dir, *GENOMES))


def approx_genome_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proportion of 21-mers each genome shares with each known, as a cheap screen."""
    return genomes.sketch_similarity(*read_tables(spark, data_dir, *GENOMES))


def locate_genes_in_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each known gene's best match in each genome and identify which gene it carries."""
    return genomes.locate_genes(
        *read_tables(spark, data_dir, "known_genes", "sample_genomes")
    )


def recurrent_genome_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurrent single-base substitutions relative to the earliest known genome."""
    return genomes.recurrent_substitutions(*read_tables(spark, data_dir, *GENOMES))


RECURRENT_SUBSTITUTIONS_SQL = f"""
WITH cut AS (
    SELECT is_known, seq_id, start + step AS start, substr(piece, step + 1, 21) AS text
    FROM (
        SELECT *, substr(sequence, start, 220) AS piece
        FROM (
            SELECT true AS is_known, seq_id, sequence FROM {sql.first_known_by_date("ASC", "known_genomes")}
            UNION ALL SELECT false, seq_id, sequence FROM sample_genomes
        ), unnest(generate_series(1, length(sequence), 200)) AS s(start)
    ), range(200) AS r(step)),
altered AS (
    SELECT (start + 10)::INT AS position, sample_base, text[11] AS known_base,
        text[:10] || sample_base || text[12:] AS text
    FROM cut, unnest(['A', 'C', 'G', 'T']) AS b(sample_base)
    WHERE is_known AND regexp_full_match(text, '[ACGT]{{21}}') AND sample_base != text[11])
SELECT position, sample_base, known_base, count(DISTINCT seq_id) AS n_genomes,
    100 * n_genomes / (SELECT count(sequence) FROM sample_genomes) AS share_pct
FROM altered JOIN cut USING (text) WHERE NOT is_known
GROUP BY position, sample_base, known_base HAVING n_genomes >= 2
"""


def genome_phylogeny(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a phylogenetic tree of all genomes, with the path from the early to the late known."""
    return phylogeny.build_phylogenetic_tree(*read_tables(spark, data_dir, *GENOMES))
