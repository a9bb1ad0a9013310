"""Tests for model persistence and accuracy on held-out data."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime
from statistics import mean, median_low

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel

from strainwise.ml import training
from strainwise.ml.panel_model import PanelClassifier, PanelModel
from strainwise.ml.scoring import build_scoring_pipeline
from strainwise.operators import panel
from strainwise.sources.staged import read_staged
from strainwise.sources.tables import (
    REPORTS_SCHEMA,
    SEQUENCES_SCHEMA,
    STAGED_SAMPLES_SCHEMA,
    read_tables,
)
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    make_df,
    sequences,
    read_sequences_by_id,
    read_table_rows,
)


def read_samples_and_reports(spark, data_dir):
    return read_tables(spark, data_dir, "staged_samples", "sample_metadata")


def expected_roles(data_dir, label_col):
    reports = read_table_rows(data_dir, "sample_metadata")
    reports.sort(key=lambda row: (row["reported_at"], row["report_id"]))
    labels = {row["seq_id"]: row[label_col] for row in reports}
    for row in read_table_rows(data_dir, "staged_samples"):
        label = labels.get(row["seq_id"])
        split = "train" if row["staged_at"].day % 5 else "test"
        if row["sequence"] is not None:
            yield row["seq_id"], "unlabelled" if label is None else split, label


def assert_depends_on_sequence_alone(rows, data_dir):
    samples = read_sequences_by_id(data_dir, "staged_samples")
    assert len({(samples[row.sample_id], row[3:]) for row in rows}) == len(
        set(samples.values())
    )


def test_panel_pipeline_predictions_match_after_reload(spark, awkward_dir, tmp_path):
    knowns, samples = read_tables(spark, awkward_dir, "known_genes", "staged_samples")
    fitted = Pipeline(stages=[PanelClassifier()]).fit(knowns)
    fitted.save(f"{tmp_path}/model")
    reloaded = PipelineModel.load(f"{tmp_path}/model")
    assert_rows(reloaded.transform(samples), fitted.transform(samples).collect())


@pytest.mark.parametrize("max_shipped", [256, 0])
def test_fitted_model_is_unaffected_by_source_changes(
    spark, tmp_path, monkeypatch, max_shipped
):
    monkeypatch.setattr(panel, "MAX_SHIPPED_KNOWNS", max_shipped)
    knowns_path = f"{tmp_path}/knowns.parquet"
    pq.write_table(make_arrow_table([("k", "", "AAAA")], SEQUENCES_SCHEMA), knowns_path)
    fitted = PanelClassifier().fit(read_staged(spark, knowns_path))
    pq.write_table(make_arrow_table([("k", "", "CCCC")], SEQUENCES_SCHEMA), knowns_path)
    fitted.save(f"{tmp_path}/model")
    for model in (fitted, PanelModel.load(f"{tmp_path}/model")):
        assert model.transform(sequences(spark, {"s": "AAAA"})).first().diff_pct == 0


def test_scoring_pipeline_preserves_input_and_accepts_custom_column_names(
    spark, tmp_path
):
    build_scoring_pipeline("before", "after it").save(f"{tmp_path}/scorer")
    df = sequences(spark, {"ACGT": "ACG", "A": None}).toDF("before", "after it")
    assert_rows(
        PipelineModel.load(f"{tmp_path}/scorer").transform(df),
        [("ACGT", "ACG", 1, 4, 25.0, 75.0), ("A", None, None, None, None, None)],
    )


def test_lineage_model_outperforms_majority_class_baseline(spark, medium_dir, tmp_path):
    trained = training.learn_lineages(
        *read_samples_and_reports(spark, medium_dir), f"{tmp_path}/model"
    )
    rows = trained.predictions.collect()
    assert {row[:3] for row in rows} == set(expected_roles(medium_dir, "lineage"))
    assert_depends_on_sequence_alone(rows, medium_dir)

    train_label_counts = Counter(row.label for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    n_errors = sum(row.predicted != row.label for row in test_rows)
    assert all(
        row.predicted in train_label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    assert 3 * n_errors <= sum(
        row.label != train_label_counts.most_common(1)[0][0] for row in test_rows
    )
    assert trained.test_score == pytest.approx(1 - n_errors / len(test_rows))


@pytest.mark.parametrize("data_dir", ["medium_dir", "large_dir"], indirect=True)
def test_dating_model_outperforms_median_baseline(spark, data_dir, tmp_path):
    trained = training.fit_dating_model(
        *read_samples_and_reports(spark, data_dir), f"{tmp_path}/model"
    )
    rows = trained.predictions.collect()
    assert {row[:3] for row in rows} == set(expected_roles(data_dir, "collected_on"))
    assert_depends_on_sequence_alone(rows, data_dir)

    train_dates = [row.collected_on for row in rows if row.role == "train"]
    test_rows = [row for row in rows if row.role == "test"]
    mae_days = mean(abs(row.predicted_on - row.collected_on).days for row in test_rows)
    assert all(min(train_dates) <= row.predicted_on <= max(train_dates) for row in rows)
    assert 2 * mae_days <= mean(
        abs(median_low(train_dates) - row.collected_on).days for row in test_rows
    )
    assert trained.test_score == pytest.approx(mae_days)
    metrics = json.loads((tmp_path / "model/evaluation.json").read_text())
    assert (metrics["n_test_rows"], metrics["score"]) == (
        len(test_rows),
        trained.test_score,
    )


@pytest.mark.parametrize(
    ("day", "lineage", "dated"),
    [(5, (None, None), None), (6, ("x", 1.0), date(2021, 1, 1))],
)
def test_handles_empty_and_single_row_training_sets(
    spark, tmp_path, day, lineage, dated
):
    timestamp = datetime(2021, 1, day)
    samples = make_df(
        spark,
        [("a", "", "", 1, timestamp), ("b", "", "ACGT" * 5, 1, timestamp)],
        STAGED_SAMPLES_SCHEMA,
    )
    reports = make_df(
        spark, [(1, "a", date(2021, 1, 1), "", "x", timestamp)], REPORTS_SCHEMA
    )
    lineages = training.learn_lineages(
        samples, reports, f"{tmp_path}/lineages"
    ).predictions
    dates = training.fit_dating_model(samples, reports, f"{tmp_path}/dates").predictions
    assert_rows(lineages.select("predicted", "confidence"), [lineage] * 2)
    assert_rows(dates.select("predicted_on"), [(dated,)] * 2)
