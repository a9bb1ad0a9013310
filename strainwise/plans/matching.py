"""Queries that score samples against the known genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainwise.functions.distance import EditCosts
from strainwise.jobs import comparison
from strainwise.operators import alignment, lines, matching, quality
from strainwise.plans import shared_sql as sql
from strainwise.plans.staging import FILE_RECORDS_SQL
from strainwise.sources.tables import read_tables, table_path, table_paths
from strainwise.storage import create_temp_dir

KNOWN_FILES = sql.deduplicated_sequences("known_files")
SAMPLE_FILES = sql.deduplicated_sequences("sample_files")


def read_genes_and_samples(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``known_genes`` and ``staged_samples`` tables."""
    return read_tables(spark, data_dir, "known_genes", "staged_samples")


def classify_sample_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: find each sample file's most similar known file and their similarity."""
    directories = table_paths(data_dir, "known_files", "sample_files")
    return comparison.classify_directories(spark, *directories, create_temp_dir(spark))


FILE_MATCHES_SQL = f"""
SELECT sample_id, known_id, {sql.SCORE_COLUMNS} FROM {sql.matches(KNOWN_FILES, SAMPLE_FILES)}
"""


def closest_sample_from_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known file's closest sample file and their percent difference."""
    directories = table_paths(data_dir, "known_files", "sample_files")
    return comparison.find_closest_samples(spark, *directories)


CLOSEST_FILES_SQL = f"""
SELECT known_id, sample_id, {sql.SCORE_COLUMNS}
FROM {sql.first_per_key("known_id", "diff_pct, sample_id", sql.pairs(KNOWN_FILES, SAMPLE_FILES))}
"""


def classify_bundled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closest known file for each sample record, including those in multi-record files."""
    directories = table_paths(data_dir, "known_files", "sample_files")
    return comparison.classify_records(spark, *directories, create_temp_dir(spark))


RECORD_MATCHES_SQL = f"""
WITH bundled AS (SELECT *, record_id AS seq_id FROM ({FILE_RECORDS_SQL})),
pair AS {sql.pairs(KNOWN_FILES, "bundled")}
SELECT sample_id, known_id, {sql.SCORE_COLUMNS}, file_name, record_no
FROM {sql.first_per_key("file_name, record_no", "diff_pct, known_id", "pair")}
"""


def panel_self_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise distances of the known files. Fail if one is not 100% similar to itself."""
    return comparison.check_panel(spark, table_path(data_dir, "known_files"))


KNOWN_PAIRS_SQL = f"""
SELECT known_id, sample_id AS other_id, known_id = sample_id AS is_self, {sql.SCORE_COLUMNS}
FROM {sql.pairs(KNOWN_FILES, KNOWN_FILES)} WHERE known_id <= sample_id
"""


def compare_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and percentages of every staged sample against every known gene."""
    return matching.compare_all(*read_genes_and_samples(spark, data_dir))


PAIR_SCORES_SQL = f"SELECT known_id, sample_id, {sql.SCORE_COLUMNS} FROM {sql.pairs()}"


def compare_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged line with the same line of every known to locate differences."""
    knowns, staged_lines = read_tables(spark, data_dir, "known_genes", "sample_lines")
    return lines.compare_lines(knowns, lines.get_latest_lines(staged_lines))


LINE_SCORES_SQL = f"""
WITH facing AS (
    SELECT k.seq_id AS known_id, s.seq_id AS sample_id, line_no, s.sequence AS line,
        if(line_no BETWEEN 1 AND length(k.sequence), substr(k.sequence, 60 * line_no - 59, 60), '')
            AS known_line
    FROM known_genes k, {sql.LATEST_LINES} s WHERE k.sequence IS NOT NULL)
SELECT known_id, sample_id, line_no, {sql.SCORE_COLUMNS} FROM {sql.with_scores("facing", "known_line", "line")}
"""


def weighted_edit_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's edit cost (insertion 2, deletion 3, substitution 4) and its indels."""
    costs = EditCosts(insertion=2, deletion=3, substitution=4)
    return matching.compare_weighted(*read_genes_and_samples(spark, data_dir), costs)


def classify_either_strand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's closest known on either strand, treating DNA and RNA as equivalent."""
    return matching.classify_either_strand(*read_genes_and_samples(spark, data_dir))


STRAND_MATCHES_SQL = f"""
WITH known AS (SELECT seq_id, replace({sql.upper("sequence")}, 'U', 'T') sequence FROM known_genes),
dna AS (SELECT seq_id, replace({sql.upper("sequence")}, 'U', 'T') sequence FROM staged_samples),
strands AS (
    SELECT *, 'forward' AS strand FROM dna UNION ALL
    SELECT seq_id, translate(reverse(sequence), 'ATCGRYKMBVDH', 'TAGCYRMKVBHD'), 'reverse' FROM dna)
SELECT sample_id, known_id, strand, distance, diff_pct
FROM {sql.first_per_key("sample_id", "diff_pct, known_id, strand", sql.pairs("known", "strands"))}
"""


def classify_with_ambiguous_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's closest known, not counting uncalled or ambiguous bases as mutations."""
    return matching.classify_with_ambiguous_bases(
        *read_genes_and_samples(spark, data_dir)
    )


def classify_partial_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's closest known, with no penalty for missing or extra bases at the ends."""
    return matching.classify_partial_sequences(*read_genes_and_samples(spark, data_dir))


def approx_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sample to a known within one percentage point of its closest, for quick triage."""
    return matching.classify_approximately(*read_genes_and_samples(spark, data_dir))


def match_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's two closest knowns and their margin, to identify ambiguous matches."""
    return matching.match_margins(*read_genes_and_samples(spark, data_dir))


MATCH_MARGINS_SQL = f"""
SELECT sample_id, known_id, diff_pct, lead(known_id) OVER ranking AS second_known_id,
    lead(diff_pct) OVER ranking AS second_diff_pct, second_diff_pct - diff_pct AS margin_pct
FROM {sql.pairs()}
WINDOW ranking AS (PARTITION BY sample_id ORDER BY diff_pct, known_id)
QUALIFY row_number() OVER ranking = 1
"""


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples over 5% away from every known: new variants, contamination or failed reads."""
    return quality.find_unmatched_samples(*read_genes_and_samples(spark, data_dir))


UNMATCHED_SAMPLES_SQL = f"""
SELECT seq_id AS sample_id, instrument_id, length(sequence) AS length,
    len(regexp_extract_all(sequence, '[^ACGT]')) AS n_unclear, n_samples AS n_copies
FROM staged_samples JOIN {sql.VARIANTS} USING (sequence)
WHERE seq_id NOT IN (SELECT sample_id FROM {sql.pairs()} WHERE 20 * distance <= max_len)
"""


def mixed_lineage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose start and end match different knowns: recombinants or chimeras."""
    return quality.find_mixed_samples(*read_genes_and_samples(spark, data_dir))


def edits_to_closest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """List substitutions, insertions and deletions between each sample and its closest known."""
    return alignment.edits_to_closest_known(*read_genes_and_samples(spark, data_dir))


def reclassify_after_panel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples whose group changes after upserting the new known files into the panel."""
    paths = table_paths(data_dir, "known_genes", "known_files", "staged_samples")
    return comparison.update_panel(spark, *paths, create_temp_dir(spark))


CHANGED_MATCHES_SQL = f"""
WITH released AS (SELECT seq_id, sequence FROM {KNOWN_FILES}),
merged AS (
    FROM released UNION ALL
    SELECT seq_id, sequence FROM known_genes ANTI JOIN released USING (seq_id))
SELECT sample_id, was.known_id AS old_known_id, now.known_id AS new_known_id,
    was.diff_pct AS old_diff_pct, now.diff_pct AS new_diff_pct
FROM {sql.matches()} was JOIN {sql.matches("merged")} now USING (sample_id)
WHERE was.known_id != now.known_id
"""
