"""Queries that fit, save, reload and apply models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from strainwise.jobs.comparison import fit_panel_model, fit_tuned_model
from strainwise.ml import training
from strainwise.ml.panel_model import PanelModel
from strainwise.ml.scoring import build_scoring_pipeline
from strainwise.operators.evaluation import cost_columns
from strainwise.operators.matching import as_samples
from strainwise.operators.revisions import with_staged_sequence
from strainwise.plans import shared_sql as sql
from strainwise.sources.tables import read_table, read_tables, table_path, table_paths
from strainwise.storage import create_temp_dir


def panel_model_fit_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a panel model, then add the closest known to every staged row."""
    path = f"{create_temp_dir(spark)}/model"
    fit_panel_model(spark, table_path(data_dir, "known_genes"), path)
    samples = as_samples(
        read_table(spark, data_dir, "staged_samples"), "instrument_id", "staged_at"
    )
    return PanelModel.load(path).transform(samples).drop("sequence")


ROWS_WITH_MATCHES_SQL = f"""
SELECT seq_id AS sample_id, s.instrument_id, s.staged_at, known_id, {sql.SCORE_COLUMNS}
FROM staged_samples s LEFT JOIN {sql.matches()} USING (seq_id)
"""


def classify_with_tuned_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sample's lowest-cost known using a saved model tuned on reported lineages."""
    path = f"{create_temp_dir(spark)}/model"
    input_paths = table_paths(
        data_dir, "known_genes", "staged_samples", "sample_metadata"
    )
    fit_tuned_model(spark, *input_paths, path)
    model = PanelModel.load(path)
    predictions = model.transform(
        as_samples(read_table(spark, data_dir, "staged_samples"))
    )
    matches = predictions.dropna(subset="known_id").drop("sequence")
    return matches.select("*", *cost_columns(model.costs))


def score_revisions_with_saved_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each revision against its staged sequence using a saved and reloaded pipeline."""
    path = f"{create_temp_dir(spark)}/scorer"
    build_scoring_pipeline("staged_sequence", "sequence").save(path)
    revisions = with_staged_sequence(
        *read_tables(spark, data_dir, "sample_revisions", "staged_samples")
    )
    return (
        PipelineModel.load(path)
        .transform(revisions)
        .drop("staged_sequence", "sequence")
    )


REVISION_SCORES_SQL = f"""
WITH revision AS (
    SELECT DISTINCT r.*, s.sequence AS staged
    FROM sample_revisions r LEFT JOIN staged_samples s ON s.seq_id = r.seq_id)
SELECT revision_id, seq_id, withdrawn, revised_at, {sql.SCORE_COLUMNS}
FROM {sql.with_scores("revision", "staged", "sequence")}
"""


def learn_lineage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on laboratory labels to predict each sample's lineage, even one not in the panel."""
    tables = read_tables(spark, data_dir, "staged_samples", "sample_metadata")
    return training.learn_lineages(
        *tables, f"{create_temp_dir(spark)}/model"
    ).predictions


def learn_collection_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict each sample's collection date from its sequence alone."""
    tables = read_tables(spark, data_dir, "staged_samples", "sample_metadata")
    return training.fit_dating_model(
        *tables, f"{create_temp_dir(spark)}/model"
    ).predictions
