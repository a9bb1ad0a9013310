"""Streaming plans that process all available input and return the final output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strainwise.jobs.comparison import fit_panel_model
from strainwise.plans import shared_sql as sql
from strainwise.sources.tables import table_path, table_paths
from strainwise.storage import create_temp_dir
from strainwise.streaming import matches, monitoring, sequencer
from strainwise.streaming.sinks import Pace, RunningStream

# Backfill in large micro-batches rather than one file per trigger.
BACKFILL_TRIGGER = Pace(files_per_trigger=10_000, drain=True)


def _run_to_completion(
    job: Callable[..., RunningStream], spark: SparkSession, data_dir: str, *tables: str
) -> DataFrame:
    return job(
        spark, *table_paths(data_dir, *tables), create_temp_dir(spark), BACKFILL_TRIGGER
    ).wait()


def stream_closest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the closest sample to each known sequence as sample files arrive."""
    return _run_to_completion(
        sequencer.track_closest_samples, spark, data_dir, "known_files", "sample_files"
    )


def stream_classify_sequencer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new file in the sequencer directory to its closest known sequence."""
    tables = "known_files", "sample_files"
    return _run_to_completion(
        sequencer.classify_arriving_files, spark, data_dir, *tables
    )


MATCH_PER_FILE_SQL = f"""
WITH pair AS {sql.pairs(sql.deduplicated_sequences("known_files"), sql.file_sequences("sample_files"))}
SELECT file_name, sample_id, known_id, {sql.SCORE_COLUMNS}
FROM {sql.first_per_key("file_name", "diff_pct, known_id", "pair")}
"""


def stream_stage_sequencer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage incoming files, keeping the latest version of each sample."""
    return _run_to_completion(
        sequencer.stage_arriving_files, spark, data_dir, "sample_files"
    )


LATEST_DELIVERIES_SQL = f"""
WITH delivery AS {sql.file_sequences("sample_files")}
SELECT seq_id, file_name, modified_at, header, sequence
FROM {sql.first_per_key("seq_id", "modified_at DESC, file_name DESC", "delivery")}
"""


def stream_track_sequencer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track group size and closest sample per known sequence, using each sample's latest file."""
    tables = "known_files", "sample_files"
    return _run_to_completion(
        sequencer.track_sequencer_directory, spark, data_dir, *tables
    )


LEADERBOARD_SQL = f"""
WITH known AS {sql.deduplicated_sequences("known_files")},
pair AS {sql.pairs("known", f"({LATEST_DELIVERIES_SQL})")},
sized AS (
    SELECT known_id, count(*) AS n
    FROM {sql.first_per_key("sample_id", "diff_pct, known_id", "pair")} GROUP BY known_id)
SELECT known_id, coalesce(n, 0) AS n_samples, sample_id, file_name, diff_pct
FROM (SELECT seq_id AS known_id FROM known) LEFT JOIN sized USING (known_id)
LEFT JOIN {sql.first_per_key("known_id", "diff_pct, sample_id", "pair")} USING (known_id)
"""


def stream_panel_model_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a panel model on the known genes and apply it to the sample stream."""
    work_dir = create_temp_dir(spark)
    store_path = table_path(data_dir, "staged_samples")
    fit_panel_model(spark, table_path(data_dir, "known_genes"), f"{work_dir}/model")
    return matches.apply_panel_model(
        spark, f"{work_dir}/model", store_path, work_dir, BACKFILL_TRIGGER
    ).wait()


STAGED_MATCHES_SQL = (
    f"SELECT sample_id, known_id, {sql.SCORE_COLUMNS} FROM {sql.matches()}"
)


def stream_genomes_early_or_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming genome as closer to the early or the late known genome."""
    return _run_to_completion(
        matches.judge_early_or_late, spark, data_dir, "known_genomes", "sample_genomes"
    )


def stream_classify_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify samples streamed line by line, updating their matches as lines arrive."""
    return _run_to_completion(
        matches.classify_arriving_lines, spark, data_dir, "known_genes", "sample_lines"
    )


ASSEMBLED_MATCHES_SQL = f"""
WITH whole AS (FROM {sql.ASSEMBLED_LINES} WHERE gapless)
SELECT sample_id, n_lines, known_id, distance, diff_pct FROM {sql.matches(samples="whole")}
"""


def stream_upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the match table from a stream of new, re-sequenced and withdrawn samples."""
    tables = "known_genes", "staged_samples", "sample_revisions"
    return _run_to_completion(matches.follow_revisions, spark, data_dir, *tables)


REVISED_MATCHES_SQL = f"""
WITH standing AS (FROM {sql.LATEST_VERSIONS} WHERE NOT withdrawn)
SELECT sample_id, known_id, distance, diff_pct, revision_id FROM {sql.matches(samples="standing")}
"""


def stream_join_matches_with_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming matches to laboratory reports issued within 14 days of staging."""
    tables = "known_genes", "staged_samples", "sample_metadata"
    return _run_to_completion(matches.pair_with_reports, spark, data_dir, *tables)


REPORTED_MATCHES_SQL = f"""
SELECT DISTINCT report_id, sample_id, known_id, diff_pct, location, collected_on, reported_at
FROM {sql.matches()} JOIN sample_metadata USING (seq_id)
WHERE reported_at BETWEEN staged_at - INTERVAL 336 HOUR AND staged_at + INTERVAL 336 HOUR
"""


def stream_daily_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sample counts for each similarity group."""
    return _run_to_completion(
        monitoring.count_groups_daily, spark, data_dir, "known_genes", "staged_samples"
    )


DAILY_COUNTS_SQL = f"""
SELECT staged_at::DATE AS staged_on, known_id, count(*) AS n_samples,
    avg(diff_pct) AS mean_diff_pct, max(diff_pct) AS max_diff_pct
FROM {sql.matches()} GROUP BY ALL
"""


def stream_novel_sequence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per novel sequence, with its first occurrence and sample count.

    A novel sequence contains only A, C, G and T and differs from every known gene by over 5%.
    """
    tables = "known_genes", "staged_samples"
    return _run_to_completion(
        monitoring.alert_on_novel_sequences, spark, data_dir, *tables
    )


NOVEL_SEQUENCES_SQL = f"""
SELECT first(seq_id ORDER BY staged_at, seq_id) AS first_sample_id, sequence,
    min(staged_at) AS first_staged_at, count(*) AS n_samples, known_id, diff_pct
FROM {sql.matches()}
WHERE 20 * distance > max_len AND regexp_full_match(sequence, '[ACGT]+') GROUP BY ALL
"""


def stream_sequencer_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, matched and unmatched samples for each sequencer run."""
    return _run_to_completion(
        monitoring.summarise_runs, spark, data_dir, "known_genes", "staged_samples"
    )


SEQUENCER_RUNS_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(sequence, '') = '' AS failed,
        seq_id IN (SELECT sample_id FROM {sql.pairs()} WHERE 20 * distance <= max_len) AS close,
        staged_at > lag(staged_at) OVER timeline + INTERVAL 6 HOUR AS opens_run
    FROM staged_samples WHERE instrument_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY instrument_id ORDER BY staged_at)),
numbered AS (
    SELECT *, count(*) FILTER (opens_run) OVER (PARTITION BY instrument_id ORDER BY staged_at) run
    FROM marked)
SELECT instrument_id, min(staged_at) AS run_start, max(staged_at) AS run_end, count(*) AS n_samples,
    count(*) FILTER (failed) AS n_failed, count(*) FILTER (NOT failed AND close) AS n_matched,
    count(*) FILTER (NOT failed AND NOT close) AS n_unmatched
FROM numbered GROUP BY instrument_id, run
"""
