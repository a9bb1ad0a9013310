"""Ingest incoming files and revisions into Parquet staging stores.

Stores are plain Parquet directories, so they can be used as streaming sources. Reports and
quarantine tables are ``SnapshotTable`` directories, which are replaced on each run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from strainwise.operators import revisions, sequence_files
from strainwise.operators.records import (
    TOKEN_SEPARATOR_PATTERN,
    summarize_annotations,
    extract_translations,
    parse_records,
    tokenize_records,
)
from strainwise.sources.files import scan_all_files, scan_files
from strainwise.sources.results import SnapshotTable
from strainwise.sources.staged import read_current, read_staged, write_staged
from strainwise.sources.tables import (
    LINES_SCHEMA,
    REVISIONS_SCHEMA,
    STAGED_SAMPLES_SCHEMA,
)
from strainwise.storage import cached, exists, materialize, create_temp_dir

logger = logging.getLogger(__name__)

# Tombstones stop older revisions from restoring withdrawn rows. Merged store readers skip this path.
TOMBSTONES_PATH = "_withdrawn/rows"


def load_sequences(
    spark: SparkSession, directory: str, report: str | None = None
) -> DataFrame:
    """Load a directory of sequence files as one row per id, deriving ids from file names.

    Unreadable, multi-record and duplicate-id files are skipped with a logged warning and listed in
    the ``report`` table, which is temporary by default. Sequences are neither copied nor sorted.
    """
    files = scan_files(spark, directory)
    table = SnapshotTable(spark, report or create_temp_dir(spark))
    skipped = table.replace(sequence_files.find_skipped_files(files))
    if first_skipped := skipped.first():
        example = f"{first_skipped.file_name} ({first_skipped.problem})"
        logger.warning(
            "skipped files of %s, such as %s; see %s", directory, example, table.path
        )
    return sequence_files.assemble_sequences(files, skipped=skipped)


def stage_sequences(
    spark: SparkSession, directory: str, store: str, report: str | None = None
) -> DataFrame:
    """Stage a directory of sequence files as a new store with one row per id."""
    _raise_if_exists(spark, store)
    write_staged(_to_staging_schema(load_sequences(spark, directory, report)), store)
    return read_staged(spark, store)


def stage_lines(spark: SparkSession, directory: str, store: str) -> DataFrame:
    """Stage a directory of sequence files as a new store with one row per sequence line."""
    _raise_if_exists(spark, store)
    write_staged(
        sequence_files.extract_sequence_lines(scan_files(spark, directory)), store
    )
    return read_staged(spark, store, LINES_SCHEMA)


def stage_new_files(
    spark: SparkSession,
    directory: str,
    store: str,
    quarantine: str,
    report: str | None = None,
) -> DataFrame:
    """Append new sequences to an existing store, and quarantine files that conflict with it.

    Only ids missing from the store are appended, so an interrupted run is safe to retry.
    """
    incoming = load_sequences(spark, directory, report)
    outcomes = materialize(
        revisions.classify_deliveries(incoming, read_staged(spark, store))
    )
    SnapshotTable(spark, quarantine).replace(outcomes.filter("outcome = 'conflict'"))
    write_staged(
        _to_staging_schema(outcomes.filter("outcome = 'added'")), store, append=True
    )
    length = F.length("sequence").cast("bigint").alias("length")
    return outcomes.select("seq_id", "file_name", length, "outcome")


def quarantine_bad_files(
    spark: SparkSession, directory: str, quarantine: str
) -> DataFrame:
    """Return each file's validation status, and copy rejected files to a quarantine table."""
    files = scan_all_files(spark, directory)
    file_statuses = materialize(sequence_files.validate_files(files))
    rejected = file_statuses.filter("status != 'ok'").withColumnRenamed(
        "status", "reason"
    )
    SnapshotTable(spark, quarantine).replace(rejected.join(files, "file_name"))
    return file_statuses


def merge_revisions(
    spark: SparkSession, staged: str, feed: str, merged: str
) -> DataFrame:
    """Merge a revision feed into the ``merged`` table, initializing it from the ``staged`` store.

    The merge is idempotent, and the previous snapshot stays readable until the new one is complete.
    """
    versions = revisions.staged_to_versions(
        read_staged(spark, staged, STAGED_SAMPLES_SCHEMA)
    )
    table = SnapshotTable(spark, merged, versions.schema)
    for snapshot in table.current_folders():
        versions = table.read().unionByName(
            spark.read.parquet(f"{snapshot}/{TOMBSTONES_PATH}")
        )
    revised = revisions.apply_revisions(
        versions, read_staged(spark, feed, REVISIONS_SCHEMA)
    )

    def write_snapshot(path: str) -> None:
        with cached(revised):
            revised.filter("NOT withdrawn").write.parquet(path)
            revised.filter("withdrawn").write.parquet(f"{path}/{TOMBSTONES_PATH}")

    table.commit(write_snapshot)
    return revisions.get_current_samples(table.read())


def import_records(
    spark: SparkSession, directory: str, store: str, quarantine: str
) -> DataFrame:
    """Stage annotated records as a new store of dated sequences, and quarantine invalid records."""
    _raise_if_exists(spark, store)
    records = scan_all_files(spark, directory)
    parsed = materialize(parse_records(records))
    SnapshotTable(spark, quarantine).replace(
        parsed.filter("NOT usable").join(records, "file_name")
    )
    write_staged(parsed.filter("usable").drop("usable"), store)
    return parsed


def stage_annotations(
    spark: SparkSession,
    directory: str,
    output: str,
    pattern: str = TOKEN_SEPARATOR_PATTERN,
) -> DataFrame:
    """Stage the proteins and line tokens of annotated records, and return a per-file summary.

    Writes ``output/translations`` and ``output/tokens``. ``pattern`` is the token separator.
    """
    records = sequence_files.filter_readable_files(scan_files(spark, directory))
    return summarize_annotations(
        SnapshotTable(spark, f"{output}/translations").replace(
            extract_translations(records)
        ),
        SnapshotTable(spark, f"{output}/tokens").replace(
            tokenize_records(records, pattern)
        ),
    )


def export_table(spark: SparkSession, table: str, store: str) -> DataFrame:
    """Copy the current rows of a result table or a stream's output to a new plain Parquet store."""
    _raise_if_exists(spark, store)
    write_staged(read_current(spark, table), store)
    return read_current(spark, store)


def _to_staging_schema(sequences: DataFrame) -> DataFrame:
    return sequences.select(
        "seq_id",
        "header",
        "sequence",
        lit(None).cast("bigint").alias("instrument_id"),
        col("modified_at").alias("staged_at"),
    )


def _raise_if_exists(spark: SparkSession, store: str) -> None:
    if exists(spark, store):
        raise FileExistsError(f"{store} exists already and is not overwritten")
