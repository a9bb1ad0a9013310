"""Check that streams match batch results regardless of order, batching, restarts and replays."""

from __future__ import annotations

import gzip
import os
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from strainwise.jobs.comparison import classify_store, fit_panel_model
from strainwise.jobs.staging import export_table
from strainwise.plans import matching, streams
from strainwise.sources.tables import SCHEMAS, table_path
from strainwise.streaming import matches, monitoring, sequencer
from strainwise.streaming.sinks import STATE_STORE_CONF, Pace
from strainwise.streaming.standings import Leaderboard
from tests import awkward_tables
from tests.awkward_tables import NOVEL, START
from tests.helpers import make_arrow_table, assert_matches_sql, assert_rows, write_files

DRAIN = Pace(drain=True)


@pytest.fixture(autouse=True)
def few_state_stores(many_partitions):
    """Limit the number of state partitions, since each adds overhead to every micro-batch."""


def write_stream_input(directory: Path, table: str, rows: list[tuple]) -> str:
    (directory / table).mkdir(exist_ok=True)
    part_path = directory / table / f"part-{len(os.listdir(directory / table))}.parquet"
    pq.write_table(make_arrow_table(rows, SCHEMAS[table]), part_path)
    return str(directory / table)


def write_input_files(directory: Path, files: list[tuple]) -> str:
    write_files(
        directory, {name: content for name, content, _ in files if content is not None}
    )
    for name, content, modified_at in files:
        if content is not None:
            os.utime(
                directory / name,
                (0, modified_at.replace(tzinfo=timezone.utc).timestamp()),
            )
    return str(directory)


def publish_input_file(
    directory: Path, name: str, content: str, modified_at: datetime
) -> None:
    """Write a file, then move it atomically into the ``in`` subdirectory."""
    write_input_files(directory / "writing", [(name, content, modified_at)])
    (directory / "writing" / name).rename(directory / "in" / name)


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a crash after a batch is written to the sink but before its checkpoint commit."""
    last_commit = max(
        (output_dir / "checkpoint/commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "fixed", "streamed", "statement"),
    [
        (
            monitoring.count_groups_daily,
            [],
            ["staged_samples"],
            streams.DAILY_COUNTS_SQL,
        ),
        (
            monitoring.alert_on_novel_sequences,
            [],
            ["staged_samples"],
            streams.NOVEL_SEQUENCES_SQL,
        ),
        (monitoring.summarise_runs, [], ["staged_samples"], streams.SEQUENCER_RUNS_SQL),
        (
            matches.classify_arriving_lines,
            [],
            ["sample_lines"],
            streams.ASSEMBLED_MATCHES_SQL,
        ),
        (
            matches.follow_revisions,
            ["staged_samples"],
            ["sample_revisions"],
            streams.REVISED_MATCHES_SQL,
        ),
        (
            matches.pair_with_reports,
            [],
            ["staged_samples", "sample_metadata"],
            streams.REPORTED_MATCHES_SQL,
        ),
    ],
    ids=["daily", "novel", "runs", "lines", "revisions", "reports"],
)
def test_restart_and_replay(
    spark, awkward_dir, tmp_path, job, fixed, streamed, statement
):
    def write_batch(batch_index: int) -> list[str]:
        return [
            write_stream_input(
                tmp_path,
                name,
                awkward_tables.TABLES[name][(batch_index + offset) % 3 :: 3],
            )
            for offset, name in enumerate(streamed)
        ]

    paths = [
        table_path(awkward_dir, name) for name in ("known_genes", *fixed)
    ] + write_batch(2)
    write_batch(0)
    stream = job(spark, *paths, f"{tmp_path}/out", DRAIN)
    stream.wait()
    assert stream.query.lastProgress.batchId == 1

    remove_last_checkpoint_commit(tmp_path / "out")
    write_batch(1)
    assert_matches_sql(
        job(spark, *paths, f"{tmp_path}/out", DRAIN).wait(), awkward_dir, statement
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_CONF)


def test_saved_model_transforms_stream(spark, awkward_dir, tmp_path):
    fit_panel_model(spark, table_path(awkward_dir, "known_genes"), f"{tmp_path}/model")
    for offset in range(2):
        samples_path = write_stream_input(
            tmp_path, "staged_samples", awkward_tables.STAGED_SAMPLES[offset::2]
        )
        paths = f"{tmp_path}/model", samples_path, f"{tmp_path}/out"
        result_df = matches.apply_panel_model(spark, *paths, DRAIN).wait()
        remove_last_checkpoint_commit(tmp_path / "out")
    assert_matches_sql(result_df, awkward_dir, streams.STAGED_MATCHES_SQL)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (sequencer.classify_arriving_files, streams.MATCH_PER_FILE_SQL),
        (sequencer.track_closest_samples, matching.CLOSEST_FILES_SQL),
        (sequencer.track_sequencer_directory, streams.LEADERBOARD_SQL),
    ],
    ids=["classify", "closest", "standings"],
)
def test_raw_file_stream_recovers_after_restart(
    spark, awkward_dir, tmp_path, job, statement
):
    knowns_path = table_path(awkward_dir, "known_files")
    trigger = Pace(files_per_trigger=8, drain=True)
    for files in (awkward_tables.SAMPLE_FILES[2:9], awkward_tables.SAMPLE_FILES):
        samples_path = write_input_files(tmp_path / "in", files)
        result_df = job(
            spark, knowns_path, samples_path, f"{tmp_path}/out", trigger
        ).wait()
        remove_last_checkpoint_commit(tmp_path / "out")
    assert_matches_sql(result_df, awkward_dir, statement)


def test_staging_keeps_latest_file_and_reports_multi_record_files(
    spark, awkward_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    trigger = Pace(files_per_trigger=8, drain=True)
    for offset in (1, 0):
        samples_path = write_input_files(
            tmp_path / "in", awkward_tables.SAMPLE_FILES[offset::2]
        )
        staged_df = sequencer.stage_arriving_files(
            spark, samples_path, output_dir, trigger
        ).wait()
        remove_last_checkpoint_commit(tmp_path / "out")
    assert_matches_sql(staged_df, awkward_dir, streams.LATEST_DELIVERIES_SQL)
    skipped_df = (
        sequencer.open_skipped_files_table(spark, output_dir).read().select("file_name")
    )
    assert_rows(skipped_df, zip(["twice.zz", "late header.txt", "blank first.fa"]))

    knowns_path = table_path(awkward_dir, "known_genes")
    ids = staged_df.select("seq_id").collect()
    assert_rows(
        classify_store(spark, knowns_path, output_dir, f"{tmp_path}/to").select(
            "sample_id"
        ),
        ids,
    )
    export_table(spark, output_dir, f"{tmp_path}/plain")
    assert len(pq.read_table(tmp_path / "plain")) == len(ids)


def test_corrupt_file_is_reported_without_failing_stream(spark, tmp_path):
    knowns_path = write_files(tmp_path / "knowns", {"k.fa": ">k\nACGT\n"})
    valid_fasta = ">s\nACGA\n"
    samples_path = write_files(
        tmp_path / "in", {"empty.fa": "", ".hidden.fa": valid_fasta}
    )
    # Simulate a truncated gzip file.
    (tmp_path / "in/b.fa.gz").write_bytes(gzip.compress(valid_fasta.encode())[:-9])
    (tmp_path / "in/c.fa.gz").write_bytes(gzip.compress(valid_fasta.encode()))
    stream = sequencer.classify_arriving_files(
        spark, knowns_path, samples_path, f"{tmp_path}/out", DRAIN
    )
    assert_rows(stream.wait().select("file_name", "diff_pct"), [("c.fa.gz", 25.0)])
    skipped_df = sequencer.open_skipped_files_table(spark, f"{tmp_path}/out").read()
    assert_rows(skipped_df.select("file_name", "problem"), [("b.fa.gz", "unreadable")])


def test_closest_sample_updates_as_raw_files_arrive(spark, tmp_path):
    knowns_path = write_files(tmp_path / "knowns", {"k.fa": ">k\nAAAAAAAA"})
    samples_path = write_files(tmp_path / "in", {"y.fa": ">y\nAAAAAAAC"})
    stream = sequencer.track_closest_samples(
        spark, knowns_path, samples_path, f"{tmp_path}/out"
    )
    try:
        for name, bases, expected in (
            ("x.fa", "A" * 8, ("x", 0.0)),
            ("x.txt", "C", ("y", 12.5)),
        ):
            publish_input_file(tmp_path, name, f">x\n{bases}", START)
            assert_rows(stream.catch_up().select("sample_id", "diff_pct"), [expected])
    finally:
        stream.stop()


def test_superseded_file_is_removed_from_group_after_crash(
    spark, tmp_path, monkeypatch
):
    knowns_path = write_files(
        tmp_path / "knowns", {"a.fa": ">a\nAAAA", "c.fa": ">c\nCCCC"}
    )
    samples_path = write_input_files(
        tmp_path / "in", [("x.txt", ">x\nAAAA", START), ("y.fa", ">y\nAAAC", START)]
    )

    def run_leaderboard_stream():
        output_dir = f"{tmp_path}/out"
        trigger = Pace(files_per_trigger=2, drain=True)
        return sequencer.track_sequencer_directory(
            spark, knowns_path, samples_path, output_dir, trigger
        ).wait()

    assert_rows(
        run_leaderboard_stream(),
        [("a", 2, "x", "x.txt", 0.0), ("c", 0, "y", "y.fa", 75.0)],
    )
    publish_input_file(tmp_path, "x.fa", ">x\nCCCC", START + timedelta(days=1))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Leaderboard, "read", Mock(side_effect=OSError))
        run_leaderboard_stream()
    publish_input_file(tmp_path, "y.txt", ">y\nCCCC", START - timedelta(days=1))
    assert_rows(
        run_leaderboard_stream(),
        [("a", 1, "y", "y.fa", 25.0), ("c", 1, "x", "x.fa", 0.0)],
    )


def test_genome_classification_recovers_after_restart(
    spark, awkward_dir, results, tmp_path
):
    knowns_path = table_path(awkward_dir, "known_genomes")
    output_dir = f"{tmp_path}/out"
    for offset in range(2):
        samples_path = write_stream_input(
            tmp_path, "sample_genomes", awkward_tables.SAMPLE_GENOMES[offset::2]
        )
        classified_df = matches.judge_early_or_late(
            spark, knowns_path, samples_path, output_dir, DRAIN
        ).wait()
        remove_last_checkpoint_commit(tmp_path / "out")
    assert_rows(
        classified_df,
        results(streams.stream_genomes_early_or_late)[awkward_dir].result().rows,
    )


def test_micro_batch_writes_only_changed_runs(spark, awkward_dir, tmp_path):
    knowns_path = table_path(awkward_dir, "known_genes")
    output_dir = f"{tmp_path}/out"
    for hours in (range(0, 2000, 10), [505]):
        rows = [
            (f"s{hour}", "", NOVEL, 1, START + timedelta(hours=hour)) for hour in hours
        ]
        samples_path = write_stream_input(tmp_path, "staged_samples", rows)
        runs_df = monitoring.summarise_runs(
            spark, knowns_path, samples_path, output_dir, DRAIN
        ).wait()
    assert_rows(runs_df.groupBy("n_samples").count(), [(1, 198), (3, 1)])
    latest_version = pq.read_table(max(tmp_path.glob("out/table/version=*")))
    assert sorted(latest_version["n_samples"].to_pylist()) == [0, 3]


def test_live_stream_ingests_files_of_any_age_until_stopped(spark, tmp_path):
    knowns_path = write_files(tmp_path / "knowns", {"k.fa": ">k\nACGT\n"})
    samples_path = write_files(tmp_path / "in", {})
    stream = sequencer.classify_arriving_files(
        spark, knowns_path, samples_path, f"{tmp_path}/out"
    )
    try:
        assert stream.result().isEmpty()
        for name, year in (("recent.fa", 2023), ("years late.fa", 2020)):
            publish_input_file(tmp_path, name, ">s\nACGA\n", START.replace(year=year))
            stream.query.processAllAvailable()
    finally:
        result_df = stream.stop()
    assert_rows(
        result_df.select("sample_id", "diff_pct"),
        [("recent", 25.0), ("years late", 25.0)],
    )


def test_alert_is_emitted_immediately_without_duplicates(spark, awkward_dir, tmp_path):
    knowns_path = table_path(awkward_dir, "known_genes")
    for n_samples, (sample_id, year) in enumerate(
        (("seen first", 2022), ("staged first", 2021)), 1
    ):
        row = sample_id, "", NOVEL, 1, START.replace(year=year)
        samples_path = write_stream_input(tmp_path, "staged_samples", [row])
        stream = monitoring.alert_on_novel_sequences(
            spark, knowns_path, samples_path, f"{tmp_path}/out", DRAIN
        )
        assert_rows(
            stream.wait().select("first_sample_id", "n_samples"),
            [(sample_id, n_samples)],
        )


def test_watermark_evicts_report_join_state(spark, awkward_dir, tmp_path):
    def event_time(day):
        return START + timedelta(days=day)

    knowns_path = table_path(awkward_dir, "known_genes")
    output_dir = f"{tmp_path}/out"
    batches = [
        ([("a", 0), ("b", 54)], [(1, "c", 28), (2, "b", 54)]),
        ([("c", 14)], [(3, "a", 14), (1, "c", 28)]),
        ([("d", 1000)], [(4, "nobody", 1000)]),
    ]
    for samples, reports in batches:
        samples_path = write_stream_input(
            tmp_path,
            "staged_samples",
            [(s, "", NOVEL, 1, event_time(d)) for s, d in samples],
        )
        rows = [
            (report_id, sample_id, None, None, None, event_time(day))
            for report_id, sample_id, day in reports
        ]
        reports_path = write_stream_input(tmp_path, "sample_metadata", rows)
        stream = matches.pair_with_reports(
            spark, knowns_path, samples_path, reports_path, output_dir, DRAIN, 14, 40
        )
        joined_df = stream.wait()
    assert_rows(
        joined_df.select("report_id", "sample_id"), [(1, "c"), (2, "b"), (3, "a")]
    )
    assert (
        sum(state.numRowsTotal for state in stream.query.lastProgress.stateOperators)
        <= 4
    )
