"""Query plans for ingesting files, lines, revisions and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainwise.jobs import staging
from strainwise.operators import lines, quality, reports, sequence_files
from strainwise.plans import shared_sql as sql
from strainwise.sources.files import scan_files
from strainwise.sources.staged import write_staged
from strainwise.sources.tables import read_table, read_tables, table_path
from strainwise.storage import create_temp_dir


def load_known_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the known gene files as a panel of assembled sequences, with IDs from file names."""
    panel = staging.load_sequences(spark, table_path(data_dir, "known_files"))
    length = F.length("sequence").cast("bigint").alias("length")
    return panel.select("seq_id", "file_name", "header", "sequence", length)


KNOWN_PANEL_SQL = f"""
SELECT seq_id, file_name, header, sequence, length(sequence) AS length
FROM {sql.deduplicated_sequences("known_files")}
"""


def scan_sequence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sample file with its ID, header, size and line statistics."""
    return sequence_files.file_inventory(
        scan_files(spark, table_path(data_dir, "sample_files"))
    )


FILE_INVENTORY_SQL = f"""
SELECT file_name, seq_id, header, strlen(content) AS n_bytes,
    len(lines) - len(body) - 1 AS n_header_repeats, len(widths) AS n_body_lines,
    coalesce(list_max(widths), 0) AS max_line_length,
    count(*) OVER (PARTITION BY seq_id) AS n_files_with_id
FROM (
    SELECT *,
        [length(line) FOR line IN body IF NOT regexp_full_match(line, '{sql.WHITE_SPACE}*')] widths
    FROM {sql.readable_files("sample_files")})
"""


def stage_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sample files as sequences in Parquet and return the staged table."""
    work_dir = create_temp_dir(spark)
    input_dir = table_path(data_dir, "sample_files")
    return staging.stage_sequences(
        spark, input_dir, f"{work_dir}/store", f"{work_dir}/skipped"
    )


STAGED_SEQUENCES_SQL = (
    f"SELECT seq_id, header, sequence FROM {sql.deduplicated_sequences('sample_files')}"
)


def stage_sequence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the sample files as one numbered row per sequence line and return the staged table."""
    input_dir = table_path(data_dir, "sample_files")
    return staging.stage_lines(spark, input_dir, f"{create_temp_dir(spark)}/store")


STAGED_LINES_SQL = f"""
SELECT seq_id, generate_subscripts(kept, 1)::INT AS line_no, unnest(kept) AS sequence
FROM (
    SELECT seq_id, [line FOR line IN body IF NOT regexp_full_match(line, '{sql.WHITE_SPACE}*')] kept
    FROM {sql.first_per_key("seq_id", "file_name DESC", sql.readable_files("sample_files"))})
"""


def validate_sample_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sample files, quarantine invalid ones and return each file's status."""
    input_dir = table_path(data_dir, "sample_files")
    return staging.quarantine_bad_files(spark, input_dir, create_temp_dir(spark))


FILE_STATUS_SQL = f"""
WITH checked AS (
    SELECT file_name, seq_id, CASE
        WHEN file_name[1] IN ('_', '.') THEN 'hidden'
        WHEN coalesce(content, '') = '' THEN 'empty'
        WHEN header NOT LIKE '>%' THEN 'no_header'
        WHEN is_bundle THEN 'multi_record'
        WHEN {sql.concat_lines("body")} = '' THEN 'no_sequence'
        WHEN regexp_matches({sql.concat_lines("body")}, '[^ACGTURYSWKMBDHVN-]') THEN 'bad_symbol'
        END AS fault
    FROM {sql.split_files("sample_files")})
SELECT file_name, seq_id, coalesce(fault, CASE
    WHEN file_name < max(file_name) OVER (PARTITION BY seq_id, fault) THEN 'duplicate_id'
    ELSE 'ok' END) AS status
FROM checked
"""


def split_multi_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sample files into records so that samples in multi-record files can be matched."""
    return sequence_files.split_records(
        scan_files(spark, table_path(data_dir, "sample_files"))
    )


FILE_RECORDS_SQL = rf"""
WITH line AS (
    SELECT file_name, generate_subscripts([header] || body, 1) AS n,
        unnest([header] || body) AS text
    FROM {sql.readable_files("sample_files")}
), numbered AS (
    SELECT *, sum((text LIKE '>%')::INT) OVER (PARTITION BY file_name ORDER BY n)::INT AS record_no
    FROM line
), record AS (
    SELECT file_name, record_no, list(text ORDER BY n) AS texts
    FROM numbered WHERE record_no > 0 GROUP BY ALL)
SELECT file_name, record_no, regexp_extract(texts[1], '^>([^ \t]*)', 1) AS record_id,
    texts[1] AS header, {sql.concat_lines("texts[2:]")} AS sequence
FROM record
"""


def stage_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load files into a temporary copy of the store and return their outcomes."""
    work_dir = create_temp_dir(spark)
    write_staged(read_table(spark, data_dir, "staged_samples"), f"{work_dir}/store")
    input_dir = table_path(data_dir, "sample_files")
    return staging.stage_new_files(
        spark, input_dir, f"{work_dir}/store", f"{work_dir}/conflicts"
    )


DELIVERY_OUTCOMES_SQL = f"""
SELECT f.seq_id, file_name, length(f.sequence) AS length, CASE
    WHEN s.seq_id IS NULL THEN 'added' WHEN s.sequence = f.sequence THEN 'unchanged'
    ELSE 'conflict' END AS outcome
FROM {sql.deduplicated_sequences("sample_files")} f LEFT JOIN staged_samples s ON f.seq_id = s.seq_id
"""


def assemble_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble sequences from out-of-order, duplicate and corrected lines, flagging gaps."""
    return lines.assemble_lines(read_table(spark, data_dir, "sample_lines"))


ASSEMBLED_SEQUENCES_SQL = f"""
WITH line AS (
    SELECT seq_id, count(DISTINCT coalesce(sequence, '')) AS n_texts, max(staged_at) AS staged_at
    FROM sample_lines GROUP BY seq_id, line_no)
SELECT * FROM {sql.ASSEMBLED_LINES} JOIN (
    SELECT seq_id, count(*) FILTER (n_texts > 1) AS n_conflicts, max(staged_at) AS last_staged_at
    FROM line GROUP BY seq_id) USING (seq_id)
"""


def upsert_sample_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and re-sequenced samples, drop withdrawn ones and return the merged table."""
    store_path = table_path(data_dir, "staged_samples")
    revisions_path = table_path(data_dir, "sample_revisions")
    return staging.merge_revisions(
        spark, store_path, revisions_path, create_temp_dir(spark)
    )


REVISED_STORE_SQL = f"""
SELECT seq_id, sequence, updated_at, revision_id, CASE
    WHEN revision_id IS NULL THEN 'kept'
    WHEN seq_id IN (SELECT seq_id FROM staged_samples) THEN 'replaced' ELSE 'inserted' END AS change
FROM {sql.LATEST_VERSIONS} WHERE NOT withdrawn
"""


def reconcile_sample_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's latest reported date and location, flagging missing data."""
    tables = read_tables(spark, data_dir, "staged_samples", "sample_metadata")
    return reports.reconcile_reports(*tables)


RECONCILED_REPORTS_SQL = f"""
WITH counted AS (SELECT seq_id, count(DISTINCT report_id) AS n FROM sample_metadata GROUP BY seq_id)
SELECT seq_id, collected_on, location, coalesce(n, 0) AS n_reports, CASE
    WHEN staged_at IS NULL THEN 'no_sample'
    WHEN n IS NULL THEN 'no_report'
    WHEN collected_on IS NULL OR location IS NULL OR location = '' THEN 'incomplete'
    WHEN collected_on > staged_at::DATE THEN 'future_date'
    ELSE 'ok' END AS status
FROM {sql.LATEST_REPORTS} JOIN counted USING (seq_id) FULL JOIN staged_samples USING (seq_id)
"""


def sequence_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged sequence's length, base composition and uncalled bases."""
    return quality.quality_profile(read_table(spark, data_dir, "staged_samples"))


QUALITY_PROFILE_SQL = f"""
SELECT seq_id, length(text) AS length,
    len(regexp_extract_all(text, 'N')) AS n_uncalled,
    len(regexp_extract_all(text, '[RYSWKMBDHV]')) AS n_ambiguous,
    len(regexp_extract_all(text, '-')) AS n_gaps,
    len(regexp_extract_all(text, '[^ACGTUNRYSWKMBDHV-]')) AS n_invalid,
    list_max([length(run) FOR run IN regexp_split_to_array(text, '[^N]')]) AS longest_n_run,
    100 * len(regexp_extract_all(text, '[GC]'))
        / nullif(len(regexp_extract_all(text, '[ACGTU]')), 0) AS gc_pct,
    CASE WHEN text LIKE '%T%' AND text LIKE '%U%' THEN 'mixed' WHEN text LIKE '%T%' THEN 'dna'
        WHEN text LIKE '%U%' THEN 'rna' WHEN text IS NOT NULL THEN 'unknown' END AS molecule
FROM (SELECT seq_id, {sql.upper("sequence")} AS text FROM staged_samples)
"""
