"""Queries on similarity groups: size, spread, signature k-mers and centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainwise.jobs import comparison
from strainwise.operators import alignment, centres, groups, patterns
from strainwise.operators.matching import classify
from strainwise.plans import shared_sql as sql
from strainwise.plans.matching import read_genes_and_samples
from strainwise.sources.tables import read_table, table_paths
from strainwise.storage import create_temp_dir


def similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and percent difference statistics of each known gene's group."""
    return groups.similarity_groups(
        classify(*read_genes_and_samples(spark, data_dir), "sequence")
    )


GROUP_SUMMARY_SQL = f"""
SELECT known_id, count(*) AS n_samples, count(DISTINCT sequence) AS n_sequences,
    min(diff_pct) AS min_diff_pct, avg(diff_pct) AS mean_diff_pct, max(diff_pct) AS max_diff_pct
FROM {sql.matches()} GROUP BY known_id
"""


def approx_group_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate difference percentiles for each group, for choosing match thresholds."""
    return groups.difference_percentiles(
        classify(*read_genes_and_samples(spark, data_dir))
    )


def top_samples_per_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten staged samples closest to each known gene."""
    return groups.top_samples(*read_genes_and_samples(spark, data_dir))


TOP_SAMPLES_SQL = f"""
SELECT known_id,
    row_number() OVER (PARTITION BY known_id ORDER BY diff_pct, sample_id)::INT AS rank,
    sample_id, distance, diff_pct
FROM {sql.pairs()} QUALIFY rank <= 10
"""


def sql_similarity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a similarity histogram for each known using the registered SQL functions."""
    return groups.similarity_histogram(*read_genes_and_samples(spark, data_dir))


SIMILARITY_BANDS_SQL = f"""
SELECT known_id, band, count(*) AS n_samples, avg(diff_pct) AS mean_diff_pct,
    sum(count(*)) OVER (PARTITION BY known_id ORDER BY band DESC)::BIGINT AS n_at_least
FROM (
    SELECT *, if(max_len = 0, 100, 100 * (max_len - distance) // max_len)::INT AS band
    FROM {sql.pairs()})
GROUP BY known_id, band
"""


def export_similarity_group_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sample as FASTA to its group's directory and return the written records."""
    paths = table_paths(data_dir, "known_genes", "staged_samples")
    return comparison.export_groups(spark, *paths, create_temp_dir(spark))


EXPORTED_RECORDS_SQL = f"""
SELECT sample_id, known_id, '>' || sample_id || ' ' || known_id || chr(10) || array_to_string(
    [substr(sequence, n + 1, 60) || chr(10) FOR n IN range(0, length(sequence), 60)], '') AS record
FROM {sql.matches()}
"""


def group_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each group's consensus sequence and its edit distance from the group's known."""
    return centres.group_consensus(*read_genes_and_samples(spark, data_dir))


GROUP_CONSENSUS_SQL = f"""
WITH member AS (SELECT *, length(sequence) AS size FROM {sql.matches()}),
sizes AS (
    SELECT known_id, known, size, count(*) AS n_voters,
        sum(count(*)) OVER (PARTITION BY known_id)::BIGINT AS n_samples
    FROM member GROUP BY known_id, known, size),
usual AS {sql.first_per_key("known_id", "n_voters DESC, size", "sizes")},
votes AS (
    SELECT known_id, pos, if(sequence[pos] IN ('A', 'C', 'G', 'T'), sequence[pos], 'N') AS base,
        count(*) AS n
    FROM member JOIN usual USING (known_id, size), unnest(generate_series(1, size)) AS p(pos)
    GROUP BY ALL),
spelled AS (
    SELECT known_id, string_agg(base, '' ORDER BY pos) AS text
    FROM {sql.first_per_key("known_id, pos", "base = 'N', n DESC, base", "votes")} GROUP BY known_id)
SELECT known_id, n_samples, n_voters, coalesce(text, '') AS consensus,
    levenshtein(consensus, known) AS distance
FROM usual LEFT JOIN spelled USING (known_id)
"""


def group_signature_kmers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 12-mers that occur in most samples of a group and are uncommon outside it."""
    return patterns.find_signature_kmers(*read_genes_and_samples(spark, data_dir))


SIGNATURE_KMERS_SQL = f"""
WITH member AS (
    SELECT *, count(*) OVER (PARTITION BY known_id) AS n_group, count(*) OVER () AS n_all
    FROM {sql.matches()}),
held AS (
    SELECT known_id, n_group, n_all, substr(sequence, pos, 12) AS kmer,
        count(DISTINCT sample_id) AS n_inside
    FROM member, unnest(generate_series(1, length(sequence))) AS p(pos)
    WHERE regexp_full_match(kmer, '[ACGT]{{12}}') GROUP BY ALL)
SELECT known_id, kmer, n_inside,
    (sum(n_inside) OVER (PARTITION BY kmer) - n_inside)::BIGINT AS n_outside,
    100 * n_inside / n_group AS inside_pct
FROM held QUALIFY 2 * n_inside > n_group AND 4 * n_outside <= n_all - n_group
"""


def group_multiple_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a multiple sequence alignment of each group, using its known as the reference."""
    return alignment.group_alignment(*read_genes_and_samples(spark, data_dir))


def refine_group_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the groups after moving each centre from its known to the group consensus."""
    return centres.refine_centres(*read_genes_and_samples(spark, data_dir))


def extend_panel_farthest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose five confirmed sequences as new knowns by farthest-first traversal from the panel."""
    return centres.farthest_first(*read_genes_and_samples(spark, data_dir))


def learn_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the samples into ten groups around medoids, without using the panel."""
    return centres.medoid_groups(read_table(spark, data_dir, "staged_samples"))
