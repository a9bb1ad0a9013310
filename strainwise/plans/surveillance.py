"""Query plans that analyse matches by laboratory-reported location, date and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strainwise.jobs.comparison import compare_with_strains
from strainwise.operators import evaluation, patterns, surveillance
from strainwise.operators.matching import classify
from strainwise.operators.reports import get_collection_details
from strainwise.operators.sequence_files import assemble_sequences
from strainwise.plans import shared_sql as sql
from strainwise.sources.files import scan_files
from strainwise.sources.tables import read_table, read_tables, table_paths

FILE_CLASSIFICATIONS_SCHEMA = (
    "sample_id string, early_id string, late_id string, early_diff_pct double, "
    "late_diff_pct double, closer_to string"
)
CLASSIFICATIONS = f"""(
    SELECT seq_id, early.diff_pct AS early_diff_pct, late.diff_pct AS late_diff_pct, CASE
        WHEN early.diff_pct < late.diff_pct THEN 'early'
        WHEN early.diff_pct > late.diff_pct THEN 'late' ELSE 'tie' END AS closer_to
    FROM {sql.pairs(sql.first_known_by_date("ASC"))} early
    JOIN {sql.pairs(sql.first_known_by_date("DESC"))} late USING (seq_id))"""


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "known_genes", "staged_samples", "sample_metadata"
    )


def early_or_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify samples as closer to the earliest or latest strain, adding location and date."""
    knowns, samples, reports = _read_inputs(spark, data_dir)
    classifications = surveillance.classify_early_or_late(knowns, samples)
    return classifications.join(get_collection_details(reports), "sample_id", "left")


ERA_CLASSIFICATIONS_SQL = f"""
SELECT seq_id AS sample_id, early_diff_pct, late_diff_pct, closer_to, location, collected_on
FROM {CLASSIFICATIONS} LEFT JOIN {sql.LATEST_REPORTS} USING (seq_id)
"""


def early_or_late_from_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sample files as closer to the earliest or latest known file by catalogue date."""
    known_dir, sample_dir = table_paths(data_dir, "known_files", "sample_files")
    dates = read_table(spark, data_dir, "known_genes").select("seq_id", "collected_on")
    dated_knowns = assemble_sequences(scan_files(spark, known_dir)).join(
        dates, "seq_id"
    )
    if (
        earliest := surveillance.get_earliest_known(dated_knowns)
        .select("seq_id")
        .first()
    ) is None:
        return spark.createDataFrame([], FILE_CLASSIFICATIONS_SCHEMA)
    latest = surveillance.get_latest_known(dated_knowns).select("seq_id").first()
    return compare_with_strains(
        spark, known_dir, sample_dir, earliest.seq_id, latest.seq_id
    )


FILE_CLASSIFICATIONS_SQL = f"""
WITH dated AS (
    SELECT seq_id, f.sequence, collected_on
    FROM {sql.deduplicated_sequences("known_files")} f JOIN known_genes USING (seq_id)),
delivered AS {sql.deduplicated_sequences("sample_files")}
SELECT sample_id, early.known_id AS early_id, late.known_id AS late_id,
    early.diff_pct AS early_diff_pct, late.diff_pct AS late_diff_pct, CASE
        WHEN early.diff_pct < late.diff_pct THEN 'early'
        WHEN early.diff_pct > late.diff_pct THEN 'late' ELSE 'tie' END AS closer_to
FROM {sql.pairs(sql.first_known_by_date("ASC", "dated"), "delivered")} early
JOIN {sql.pairs(sql.first_known_by_date("DESC", "dated"), "delivered")} late USING (sample_id)
"""


def late_strain_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count early and late samples by location and month.

    A month is flagged if the late strain dominates in that month and all subsequent months.
    """
    knowns, samples, reports = _read_inputs(spark, data_dir)
    return surveillance.late_strain_takeover(
        surveillance.classify_early_or_late(knowns, samples), reports
    )


TAKEOVER_SQL = f"""
SELECT *,
    bool_and(n_late > n_early) OVER (PARTITION BY location ORDER BY month_start DESC) AS taken_over
FROM (
    SELECT location, date_trunc('month', collected_on)::DATE AS month_start,
        count(*) FILTER (closer_to = 'early') AS n_early,
        count(*) FILTER (closer_to = 'late') AS n_late, count(*) FILTER (closer_to = 'tie') AS n_tie
    FROM {CLASSIFICATIONS} JOIN {sql.COMPLETE_REPORTS} USING (seq_id) GROUP BY ALL)
"""


def group_breakdown_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each similarity group's sample count and share by location and collection week."""
    knowns, samples, reports = _read_inputs(spark, data_dir)
    return surveillance.group_breakdown(classify(knowns, samples), reports, "week")


WEEKLY_BREAKDOWN_SQL = f"""
SELECT *, 100 * n_samples / sum(n_samples) OVER (PARTITION BY location, period_start) AS share_pct
FROM (
    SELECT location, date_trunc('week', collected_on)::DATE AS period_start, known_id,
        count(*) AS n_samples
    FROM {sql.matches()} LEFT JOIN {sql.LATEST_REPORTS} USING (seq_id) GROUP BY ALL)
"""


def group_first_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's first and last collection dates and detection lag per location."""
    knowns, samples, reports = _read_inputs(spark, data_dir)
    return surveillance.first_detections(classify(knowns, samples), reports)


FIRST_DETECTIONS_SQL = f"""
SELECT *, (first_on - min(first_on) OVER (PARTITION BY known_id))::INT AS days_behind
FROM (
    SELECT known_id, location, count(*) AS n_samples, min(collected_on) AS first_on,
        max(collected_on) AS last_on, first(seq_id ORDER BY collected_on, seq_id) AS first_sample_id
    FROM {sql.matches()} JOIN {sql.COMPLETE_REPORTS} USING (seq_id) GROUP BY ALL)
"""


def divergence_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each location's divergence rate from the earliest known sequence, in edits per year."""
    return surveillance.divergence_rates(*_read_inputs(spark, data_dir))


DIVERGENCE_RATES_SQL = f"""
WITH origin AS {sql.first_known_by_date("ASC")},
point AS (
    SELECT location, distance, (collected_on - (SELECT collected_on FROM origin)) / 365.25 AS age
    FROM {sql.pairs("origin")} JOIN {sql.COMPLETE_REPORTS} USING (seq_id)
    WHERE 4 * distance <= max_len)
SELECT location, count(*) AS n_samples,
    if(min(age) < max(age), regr_slope(distance, age), NULL) AS edits_per_year,
    if(min(age) < max(age), regr_intercept(distance, age), NULL) AS intercept
FROM point GROUP BY location
"""


def approx_sequence_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct counts of sequences and patterns to track diversity growth."""
    return patterns.estimate_monthly_diversity(
        read_table(spark, data_dir, "staged_samples")
    )


def panel_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate reported and matched lineages to show which the panel confuses or lacks."""
    return evaluation.confusion_matrix(*_read_inputs(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
SELECT *, 100 * n_samples / sum(n_samples) OVER (PARTITION BY reported_lineage) AS share_pct,
    reported_lineage IS NOT DISTINCT FROM matched_lineage AS agrees
FROM (
    SELECT r.lineage AS reported_lineage, k.lineage AS matched_lineage, count(*) AS n_samples
    FROM {sql.matches()} m JOIN {sql.LATEST_REPORTS} r USING (seq_id)
    JOIN known_genes k ON k.seq_id = m.known_id
    WHERE r.lineage IS NOT NULL GROUP BY ALL)
"""


def tune_edit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of four edit cost configurations against the reported lineages."""
    return evaluation.tune_edit_costs(*_read_inputs(spark, data_dir))
