"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from strainwise.plans import (
    genomes,
    groups,
    matching,
    models,
    network,
    records,
    staging,
    streams,
    surveillance,
)
from tests.helpers import assert_matches_sql

SQL_BY_FUNCTION = {
    staging.load_known_panel: staging.KNOWN_PANEL_SQL,
    staging.scan_sequence_files: staging.FILE_INVENTORY_SQL,
    staging.stage_sample_files: staging.STAGED_SEQUENCES_SQL,
    staging.stage_sequence_lines: staging.STAGED_LINES_SQL,
    staging.validate_sample_files: staging.FILE_STATUS_SQL,
    staging.split_multi_record_files: staging.FILE_RECORDS_SQL,
    staging.stage_new_files_only: staging.DELIVERY_OUTCOMES_SQL,
    staging.assemble_staged_lines: staging.ASSEMBLED_SEQUENCES_SQL,
    staging.upsert_sample_revisions: staging.REVISED_STORE_SQL,
    staging.reconcile_sample_metadata: staging.RECONCILED_REPORTS_SQL,
    staging.sequence_quality_profile: staging.QUALITY_PROFILE_SQL,
    matching.classify_sample_directory: matching.FILE_MATCHES_SQL,
    matching.closest_sample_from_directories: matching.CLOSEST_FILES_SQL,
    matching.classify_bundled_records: matching.RECORD_MATCHES_SQL,
    matching.panel_self_test: matching.KNOWN_PAIRS_SQL,
    matching.compare_all_pairs: matching.PAIR_SCORES_SQL,
    matching.compare_lines: matching.LINE_SCORES_SQL,
    matching.classify_either_strand: matching.STRAND_MATCHES_SQL,
    matching.match_margins: matching.MATCH_MARGINS_SQL,
    matching.unmatched_samples: matching.UNMATCHED_SAMPLES_SQL,
    matching.reclassify_after_panel_update: matching.CHANGED_MATCHES_SQL,
    groups.similarity_groups: groups.GROUP_SUMMARY_SQL,
    groups.top_samples_per_known: groups.TOP_SAMPLES_SQL,
    groups.sql_similarity_histogram: groups.SIMILARITY_BANDS_SQL,
    groups.export_similarity_group_files: groups.EXPORTED_RECORDS_SQL,
    groups.group_consensus: groups.GROUP_CONSENSUS_SQL,
    groups.group_signature_kmers: groups.SIGNATURE_KMERS_SQL,
    surveillance.early_or_late: surveillance.ERA_CLASSIFICATIONS_SQL,
    surveillance.early_or_late_from_directories: surveillance.FILE_CLASSIFICATIONS_SQL,
    surveillance.late_strain_takeover: surveillance.TAKEOVER_SQL,
    surveillance.group_breakdown_weekly: surveillance.WEEKLY_BREAKDOWN_SQL,
    surveillance.group_first_detection: surveillance.FIRST_DETECTIONS_SQL,
    surveillance.divergence_rate_fit: surveillance.DIVERGENCE_RATES_SQL,
    surveillance.panel_confusion_matrix: surveillance.CONFUSION_MATRIX_SQL,
    network.identical_sequence_groups: network.IDENTICAL_SEQUENCES_SQL,
    network.near_identical_pairs: network.NEAR_PAIRS_SQL,
    network.nearest_earlier_sample: network.NEAREST_EARLIER_SQL,
    network.single_linkage_clusters: network.LINKED_CLUSTERS_SQL,
    genomes.recurrent_genome_substitutions: genomes.RECURRENT_SUBSTITUTIONS_SQL,
    records.extract_translations: records.TRANSLATIONS_SQL,
    records.closest_known_protein: records.PROTEIN_MATCHES_SQL,
    records.protein_variant_counts: records.PROTEIN_VARIANTS_SQL,
    records.import_annotated_records: records.IMPORTED_RECORDS_SQL,
    records.stage_record_annotations: records.ANNOTATION_SUMMARY_SQL,
    records.tokenize_record_lines: records.LINE_TOKENS_SQL,
    models.panel_model_fit_transform: models.ROWS_WITH_MATCHES_SQL,
    models.score_revisions_with_saved_stages: models.REVISION_SCORES_SQL,
    streams.stream_closest_sample: matching.CLOSEST_FILES_SQL,
    streams.stream_classify_sequencer_files: streams.MATCH_PER_FILE_SQL,
    streams.stream_stage_sequencer_files: streams.LATEST_DELIVERIES_SQL,
    streams.stream_track_sequencer_directory: streams.LEADERBOARD_SQL,
    streams.stream_panel_model_transform: streams.STAGED_MATCHES_SQL,
    streams.stream_classify_staged_lines: streams.ASSEMBLED_MATCHES_SQL,
    streams.stream_upsert_matches: streams.REVISED_MATCHES_SQL,
    streams.stream_join_matches_with_reports: streams.REPORTED_MATCHES_SQL,
    streams.stream_daily_group_counts: streams.DAILY_COUNTS_SQL,
    streams.stream_novel_sequence_alerts: streams.NOVEL_SEQUENCES_SQL,
    streams.stream_sequencer_run_summary: streams.SEQUENCER_RUNS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_FUNCTION, ids=lambda query: query.__name__)
def test_query_matches_sql(run, data_dir, query):
    assert_matches_sql(run(query), data_dir, SQL_BY_FUNCTION[query])
