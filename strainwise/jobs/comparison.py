"""Compare directories or stores of samples with a reference panel, and publish the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, isnotnull, lit

from strainwise.functions.distance import EditCosts
from strainwise.functions.text import wrap_lines
from strainwise.jobs.staging import load_sequences
from strainwise.ml.panel_model import PanelClassifier, PanelModel
from strainwise.operators import evaluation, matching, surveillance
from strainwise.operators.sequence_files import split_records
from strainwise.sources.files import scan_files
from strainwise.sources.results import SnapshotTable
from strainwise.sources.staged import read_staged
from strainwise.sources.tables import KNOWNS_SCHEMA, REPORTS_SCHEMA
from strainwise.storage import materialize, create_temp_dir


def classify_directories(
    spark: SparkSession,
    known_dir: str,
    sample_dir: str,
    output: str,
    costs: EditCosts | None = None,
) -> DataFrame:
    """Match each sample file to the most similar known sequence and write ``output/matches``.

    If insertion, deletion and substitution ``costs`` are given, the lowest-cost match is chosen.
    Skipped files are listed in ``output/skipped_knowns`` and ``output/skipped_samples``.
    """
    matches = matching.classify(
        *_load_knowns_and_samples(spark, known_dir, sample_dir, output), costs=costs
    )
    return SnapshotTable(spark, f"{output}/matches").replace(matches)


def classify_records(
    spark: SparkSession, known_dir: str, sample_dir: str, output: str
) -> DataFrame:
    """Like ``classify_directories``, but classify each record in a file, identified by header."""
    knowns = load_sequences(spark, known_dir, f"{output}/skipped_knowns")
    records = split_records(scan_files(spark, sample_dir)).withColumnRenamed(
        "record_id", "seq_id"
    )
    matches = matching.classify(knowns, records, "file_name", "record_no")
    return SnapshotTable(spark, f"{output}/matches").replace(matches)


def find_closest_samples(
    spark: SparkSession, known_dir: str, sample_dir: str, reports: str | None = None
) -> DataFrame:
    """Find the closest sample file for each known file. Skipped files are listed in ``reports``."""
    knowns, samples = _load_knowns_and_samples(
        spark, known_dir, sample_dir, reports or create_temp_dir(spark)
    )
    return matching.closest_sample(matching.compare_top_k_candidates(knowns, samples))


def find_closest_staged(spark: SparkSession, knowns: str, store: str) -> DataFrame:
    """Find the closest staged gene or genome for each staged known sequence."""
    candidates = matching.compare_top_k_candidates(
        read_staged(spark, knowns), read_staged(spark, store)
    )
    return matching.closest_sample(candidates)


def compare_with_strains(
    spark: SparkSession,
    known_dir: str,
    sample_dir: str,
    early_id: str,
    late_id: str,
    reports: str | None = None,
) -> DataFrame:
    """Classify each sample file by the nearer of two known strains, ``early_id`` and ``late_id``.

    Raises ``ValueError`` if either id has no known file. Skipped files are listed in ``reports``.
    """
    knowns, samples = _load_knowns_and_samples(
        spark, known_dir, sample_dir, reports or create_temp_dir(spark)
    )
    strains = materialize(knowns.filter(col("seq_id").isin(early_id, late_id)))
    if missing := {early_id, late_id} - {
        row.seq_id for row in strains.select("seq_id").collect()
    }:
        raise ValueError(
            f"{known_dir} has no known named {' or '.join(sorted(missing))}"
        )
    early, late = (
        strains.filter(col("seq_id") == seq_id) for seq_id in (early_id, late_id)
    )
    classified = surveillance.classify_by_nearest_strain(early, late, samples)
    id_columns = lit(early_id).alias("early_id"), lit(late_id).alias("late_id")
    return classified.select(
        "sample_id", *id_columns, *classified.drop("sample_id").columns
    )


def check_panel(spark: SparkSession, known_dir: str) -> DataFrame:
    """Score the known sequences pairwise, and fail if any does not match itself."""
    pairs = materialize(matching.compare_knowns(load_sequences(spark, known_dir)))
    matching.validate_self_similarity(pairs.filter("is_self"))
    return pairs


def classify_store(
    spark: SparkSession,
    knowns: str,
    store: str,
    output: str,
    costs: EditCosts | None = None,
) -> DataFrame:
    """Match each staged gene or genome to the most similar known sequence and write ``output``."""
    matches = matching.classify(
        read_staged(spark, knowns), read_staged(spark, store), costs=costs
    )
    return SnapshotTable(spark, output).replace(matches)


def fit_panel_model(spark: SparkSession, knowns: str, model: str) -> DataFrame:
    """Fit a ``PanelModel`` on staged known sequences and save it if it passes its self-test."""
    panel_model = PanelClassifier().fit(read_staged(spark, knowns))
    panel_model.self_test()
    panel_model.save(model)
    return panel_model.panel.knowns


def fit_tuned_model(
    spark: SparkSession,
    knowns: str,
    store: str,
    reports: str,
    model: str,
    prices: Sequence[int] = (1, 2),
) -> DataFrame:
    """Fit and save a ``PanelModel`` with the edit costs that best reproduce the reported lineages.

    Runs a grid search over ``prices`` for the insertion, deletion and substitution costs.
    """
    panel = read_staged(spark, knowns, KNOWNS_SCHEMA)
    samples = read_staged(spark, store)
    labels = read_staged(spark, reports, REPORTS_SCHEMA)
    costs = evaluation.best_edit_costs(panel, samples, labels, prices)
    panel_model = PanelClassifier(costs, labelCols=("lineage",)).fit(panel)
    panel_model.save(model)
    return panel_model.panel.knowns.select("*", *evaluation.cost_columns(costs))


def classify_with_model(
    spark: SparkSession, model: str, sample_dir: str, output: str
) -> DataFrame:
    """Like ``classify_directories``, but use the panel and edit costs of a saved ``PanelModel``."""
    samples = matching.as_samples(
        load_sequences(spark, sample_dir, f"{output}/skipped_samples")
    )
    matches = PanelModel.load(model).transform(samples).filter(isnotnull("known_id"))
    return SnapshotTable(spark, f"{output}/matches").replace(matches.drop("sequence"))


def update_panel(
    spark: SparkSession, knowns: str, release_dir: str, store: str, output: str
) -> DataFrame:
    """Merge a new release into the panel, write it to ``output`` and return reclassified samples."""
    old_panel = read_staged(spark, knowns, KNOWNS_SCHEMA)
    release = load_sequences(spark, release_dir).select("seq_id", "header", "sequence")
    new_panel = SnapshotTable(spark, output).replace(
        matching.merge_panels(old_panel, release)
    )
    return matching.find_changed_matches(
        old_panel, new_panel, read_staged(spark, store)
    )


def export_groups(
    spark: SparkSession, knowns: str, store: str, output: str
) -> DataFrame:
    """Export the samples as FASTA, with one ``known_id=...`` partition per similarity group.

    ``output`` holds the latest export. A rerun moves the previous one to ``<output>.superseded``.
    Each task writes its own files, so writes for a skewed group are spread across all tasks.
    """
    matches = matching.classify(
        read_staged(spark, knowns), read_staged(spark, store), "sequence"
    )
    header = concat(lit(">"), "sample_id", lit(" "), "known_id")
    lines = concat_ws("\n", header, wrap_lines("sequence")).alias("lines")
    records = materialize(matches.select("sample_id", "known_id", lines))
    writer = records.drop("sample_id").write.partitionBy("known_id")
    SnapshotTable(spark, output, archive=f"{output.rstrip('/')}.superseded").commit(
        writer.text
    )
    return records.select(
        "sample_id", "known_id", concat("lines", lit("\n")).alias("record")
    )


def _load_knowns_and_samples(
    spark: SparkSession, known_dir: str, sample_dir: str, reports: str
) -> tuple[DataFrame, DataFrame]:
    return (
        load_sequences(spark, known_dir, f"{reports}/skipped_knowns"),
        load_sequences(spark, sample_dir, f"{reports}/skipped_samples"),
    )
