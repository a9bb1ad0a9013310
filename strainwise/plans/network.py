"""Query plans for sample-to-sample comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainwise.operators import nearest, neighbours, network, variants
from strainwise.operators.sequence_files import assemble_sequences
from strainwise.plans import shared_sql as sql
from strainwise.plans.matching import read_genes_and_samples
from strainwise.sources.files import scan_files
from strainwise.sources.tables import read_table, table_path

# Ordered pairs of variants within edit distance 2, including self-pairs.
EDGES_CTE = f"""
link AS MATERIALIZED (
    SELECT a.variant_id AS a, b.variant_id AS b, a.sequence AS text_a, b.sequence AS text_b,
        a.n_samples AS n_a, b.n_samples AS n_b, levenshtein(a.sequence, b.sequence) AS distance
    FROM {sql.VARIANTS} a, {sql.VARIANTS} b
    WHERE CASE
        WHEN abs(length(a.sequence) - length(b.sequence)) > 2 THEN false
        WHEN contains(b.sequence, left(a.sequence, length(a.sequence) // 3))
            OR contains(b.sequence, right(a.sequence, length(a.sequence) // 3))
            OR contains(b.sequence,
                substr(a.sequence, length(a.sequence) // 3 + 1, length(a.sequence) // 3))
        THEN levenshtein(a.sequence, b.sequence) <= 2 END)"""


def _read_staged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_samples")


def identical_sequence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group staged samples by sequence, with counts, staging times and any exact known match."""
    return variants.identical_sequence_groups(*read_genes_and_samples(spark, data_dir))


IDENTICAL_SEQUENCES_SQL = """
SELECT min(seq_id) AS variant_id, sequence, count(*) AS n_samples,
    count(DISTINCT instrument_id) AS n_instruments,
    min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at,
    (SELECT min(k.seq_id) FROM known_genes k WHERE k.sequence = s.sequence) AS known_id
FROM staged_samples s WHERE sequence IS NOT NULL GROUP BY sequence
"""


def near_identical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct sequences within edit distance 2."""
    return neighbours.find_near_identical_pairs(_read_staged_samples(spark, data_dir))


NEAR_PAIRS_SQL = f"""
WITH {EDGES_CTE}
SELECT a AS variant_a, b AS variant_b, distance, n_a AS n_samples_a, n_b AS n_samples_b
FROM link WHERE a < b
"""


def match_files_against_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sample file to the closest staged sequence with at least 99% similarity."""
    incoming = assemble_sequences(
        scan_files(spark, table_path(data_dir, "sample_files"))
    )
    return neighbours.match_against_backlog(
        _read_staged_samples(spark, data_dir), incoming
    )


def nearest_earlier_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest previously staged sample for each sample.

    A match may indicate the sample's source or carry-over contamination.
    """
    return neighbours.find_nearest_earlier_samples(
        _read_staged_samples(spark, data_dir)
    )


NEAREST_EARLIER_SQL = f"""
WITH {EDGES_CTE},
candidate AS (
    SELECT s.seq_id, e.seq_id AS earlier_id, distance, e.staged_at AS earlier_staged_at
    FROM link JOIN staged_samples s ON s.sequence = text_a
    JOIN staged_samples e ON e.sequence = text_b AND e.staged_at < s.staged_at),
nearest AS {sql.first_per_key("seq_id", "distance, earlier_staged_at DESC, earlier_id", "candidate")}
SELECT seq_id AS sample_id, earlier_id, distance, earlier_staged_at
FROM staged_samples LEFT JOIN nearest USING (seq_id) WHERE sequence IS NOT NULL
"""


def single_linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster samples by single linkage within edit distance 2, without a reference panel."""
    return network.single_linkage_clusters(_read_staged_samples(spark, data_dir))


LINKED_CLUSTERS_SQL = f"""
WITH RECURSIVE {EDGES_CTE},
reach AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b),
cluster AS (SELECT a AS variant_id, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT seq_id AS sample_id, cluster_id, count(*) OVER whole AS n_samples,
    count(DISTINCT sequence) OVER whole AS n_sequences
FROM staged_samples JOIN {sql.VARIANTS} USING (sequence) JOIN cluster USING (variant_id)
WINDOW whole AS (PARTITION BY cluster_id)
"""


def minimum_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the variant network as a minimum spanning forest of near-identical sequences."""
    return network.build_minimum_spanning_forest(_read_staged_samples(spark, data_dir))


def mutation_steps_from_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sequence's shortest path from a known gene through observed intermediates."""
    return network.find_shortest_paths_from_panel(
        *read_genes_and_samples(spark, data_dir)
    )


def representative_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged sequence to a representative within edit distance 2."""
    return network.assign_representatives(_read_staged_samples(spark, data_dir))


def approx_nearest_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three approximate nearest neighbours of each distinct sequence."""
    return nearest.find_nearest_variants(_read_staged_samples(spark, data_dir))
