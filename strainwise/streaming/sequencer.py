"""Streaming jobs that ingest files from the sequencer output directory.

Invalid files never fail a stream. Unreadable and multi-record files are recorded in the table
returned by ``open_skipped_files_table``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from strainwise.functions.distance import SCORE_COLUMNS, EditCosts
from strainwise.jobs.staging import load_sequences
from strainwise.operators.matching import (
    as_samples,
    with_closest_known,
    with_similarity,
)
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import keep_max_per_key
from strainwise.operators.sequence_files import parse_files, filter_single_record_files
from strainwise.sources.files import stream_files
from strainwise.sources.results import UpsertTable
from strainwise.sources.staged import stream_staged
from strainwise.storage import cached
from strainwise.streaming.sinks import (
    IdempotentBatchTable,
    Pace,
    RunningStream,
    for_each_batch,
)
from strainwise.streaming.standings import Leaderboard

DELIVERY_METADATA_SCHEMA = (
    "seq_id string, file_name string, modified_at timestamp_ntz, header string"
)
DELIVERIES_SCHEMA = f"{DELIVERY_METADATA_SCHEMA}, sequence string"
DELIVERY_ORDER = ("modified_at", "file_name")


def stream_sequence_files(
    spark: SparkSession, path: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stream sequences from single-record files as they arrive, skipping all other files."""
    return filter_single_record_files(
        parse_files(stream_files(spark, path, files_per_trigger))
    )


def open_skipped_files_table(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of files skipped by a stream, with the reason in the ``problem`` column."""
    schema = f"{DELIVERY_METADATA_SCHEMA}, problem string"
    return UpsertTable(
        spark, f"{output}/skipped_samples", schema, ["file_name"], ["modified_at"]
    )


def classify_arriving_files(
    spark: SparkSession,
    known_dir: str,
    sample_dir: str,
    output: str,
    pace: Pace = Pace(),
    costs: EditCosts | None = None,
) -> RunningStream:
    """Append the closest reference for each new sample file, by edit cost if ``costs`` is given."""
    panel = Panel.of(_knowns(spark, known_dir, output))

    def match_samples(deliveries_df: DataFrame) -> DataFrame:
        samples_df = as_samples(deliveries_df, "file_name").select(
            "file_name", "sample_id", "sequence"
        )
        return with_closest_known(panel, samples_df, costs).drop("sequence")

    schema = match_samples(spark.createDataFrame([], DELIVERIES_SCHEMA)).schema
    table = IdempotentBatchTable(spark, f"{output}/table", schema)
    query = _start_file_stream(
        spark,
        sample_dir,
        lambda df, batch_id: table.add(match_samples(df), batch_id),
        output,
        pace,
    )
    return RunningStream(query, table.read)


def track_closest_samples(
    spark: SparkSession,
    known_dir: str,
    sample_dir: str,
    output: str,
    pace: Pace = Pace(),
) -> RunningStream:
    """Stage new sample files, stream the staging table, and track each reference's closest sample.

    When files share an ID, the file name that sorts last is used, regardless of arrival order.
    """
    leaderboard = Leaderboard(_knowns(spark, known_dir, output), output, ["file_name"])
    staging_table = IdempotentBatchTable(spark, f"{output}/staged", DELIVERIES_SCHEMA)
    staging_query = _start_file_stream(
        spark, sample_dir, staging_table.add, output, pace, progress=f"{output}/staging"
    )
    if pace.drain:
        staging_query.awaitTermination()
    staged_df = stream_staged(
        spark, staging_table.pattern, DELIVERIES_SCHEMA, pace.files_per_trigger
    )

    def read_closest_samples() -> DataFrame:
        closest_df = with_similarity(leaderboard.read().filter(isnotnull("sample_id")))
        return closest_df.select("known_id", "sample_id", *SCORE_COLUMNS)

    return RunningStream(
        for_each_batch(staged_df, leaderboard.update, output, pace),
        read_closest_samples,
        staging_query,
    )


def track_sequencer_directory(
    spark: SparkSession,
    known_dir: str,
    sample_dir: str,
    output: str,
    pace: Pace = Pace(),
) -> RunningStream:
    """Maintain each reference's group size and closest sample as raw files arrive.

    Only a sample's latest delivery is used. A superseded delivery is retracted from the group
    counts and the closest-sample ranking.
    """
    leaderboard = Leaderboard(_knowns(spark, known_dir, output), output, DELIVERY_ORDER)
    query = _start_file_stream(spark, sample_dir, leaderboard.update, output, pace)
    return RunningStream(query, lambda: leaderboard.read().drop("distance", "max_len"))


def stage_arriving_files(
    spark: SparkSession, sample_dir: str, output: str, pace: Pace = Pace()
) -> RunningStream:
    """Upsert the latest delivery for each ID into a staging table as files arrive."""
    staging_table = UpsertTable(
        spark, f"{output}/table", DELIVERIES_SCHEMA, ["seq_id"], DELIVERY_ORDER
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        staging_table.upsert(
            keep_max_per_key(batch_df, staging_table.key, staging_table.order)
        )

    return RunningStream(
        _start_file_stream(spark, sample_dir, upsert_batch, output, pace),
        staging_table.read,
    )


def _knowns(spark: SparkSession, known_dir: str, output: str) -> DataFrame:
    return load_sequences(spark, known_dir, f"{output}/skipped_knowns")


def _start_file_stream(
    spark: SparkSession,
    sample_dir: str,
    batch_handler: Callable[[DataFrame, int], object],
    output: str,
    pace: Pace,
    progress: str | None = None,
) -> StreamingQuery:
    """Start a query that passes valid sequences to ``batch_handler`` and records skipped files."""
    skipped_table = open_skipped_files_table(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            invalid_df = parsed_df.filter(isnotnull("problem")).drop("sequence")
            if not invalid_df.isEmpty():
                skipped_table.upsert(invalid_df)
            batch_handler(filter_single_record_files(parsed_df), batch_id)

    files_df = parse_files(stream_files(spark, sample_dir, pace.files_per_trigger))
    return for_each_batch(files_df, process_batch, progress or output, pace)
