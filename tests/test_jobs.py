"""Integration tests for batch jobs on real directories: outputs, validation and recovery."""

from __future__ import annotations

import gzip
import os
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from strainwise import cli
from strainwise.jobs import comparison, staging
from strainwise.kernels import distance
from strainwise.operators.matching import PanelSelfTestError
from strainwise.operators.records import extract_translations
from strainwise.operators.sequence_files import assemble_sequences
from strainwise.plans import matching as matching_plans
from strainwise.plans import staging as staging_plans
from strainwise.sources.files import scan_files
from strainwise.sources.results import SnapshotTable, UpsertTable
from strainwise.sources.staged import read_current, read_staged, write_staged
from strainwise.sources.tables import (
    REVISIONS_SCHEMA,
    SEQUENCES_SCHEMA,
    table_path,
    table_paths,
)
from strainwise.streaming.matches import apply_panel_model
from strainwise.streaming.sinks import Pace
from tests import awkward_tables
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    make_df,
    read_sequences_by_id,
    write_files,
    write_tables,
)


def unpack_files(directory: Path, rows: list[tuple]) -> str:
    return write_files(
        directory, {name: text for name, text, *_ in rows if text is not None}
    )


@pytest.fixture
def known_dir(tmp_path):
    return unpack_files(tmp_path / "knowns", awkward_tables.KNOWN_FILES)


@pytest.fixture
def sample_dir(tmp_path):
    return unpack_files(tmp_path / "samples", awkward_tables.SAMPLE_FILES)


def test_classify_directories_is_idempotent(
    spark, awkward_dir, known_dir, sample_dir, tmp_path
):
    for _ in range(2):
        comparison.classify_directories(spark, known_dir, sample_dir, f"{tmp_path}/out")
    matches = SnapshotTable(spark, f"{tmp_path}/out/matches").read()
    assert_matches_sql(matches, awkward_dir, matching_plans.FILE_MATCHES_SQL)
    matches_path = f"{tmp_path}/out/matches"
    assert (
        spark.read.parquet(matches_path).count()
        == len(pq.read_table(matches_path))
        == matches.count()
    )
    assert_rows(
        SnapshotTable(spark, f"{tmp_path}/out/skipped_knowns").read(),
        [("k9.fa", "k9", "duplicate_id"), ("k9.zip", "k9", "multi_record")],
    )


def test_skipped_files_are_logged(spark, known_dir, caplog):
    staging.load_sequences(spark, known_dir)
    assert f"skipped files of {known_dir}, such as k9." in caplog.text


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (staging.stage_sequences, staging_plans.STAGED_SEQUENCES_SQL),
        (staging.stage_lines, staging_plans.STAGED_LINES_SQL),
    ],
    ids=["sequences", "lines"],
)
def test_staging_never_overwrites(
    spark, awkward_dir, sample_dir, tmp_path, job, statement
):
    staged = job(spark, sample_dir, f"{tmp_path}/store")
    with pytest.raises(FileExistsError):
        job(spark, sample_dir, f"{tmp_path}/store")
    assert_matches_sql(staged, awkward_dir, statement)


def test_reads_compressed_files_and_modification_times(spark, tmp_path):
    (tmp_path / "g.fa.gz").write_bytes(gzip.compress(b"ACGT\nTT\nACGT\n"))
    os.utime(tmp_path / "g.fa.gz", (0, 1_600_000_000))
    files = scan_files(spark, str(tmp_path))
    assert files.first().modified_at == datetime(2020, 9, 13, 12, 26, 40)
    for has_header, sequence in ((True, "TT"), (False, "ACGTTTACGT")):
        actual = assemble_sequences(files, has_header).select("seq_id", "sequence")
        assert_rows(actual, [("g.fa", sequence)])


def test_binary_file_is_classified_with_zero_similarity(spark, tmp_path):
    knowns = write_files(tmp_path / "knowns", {"k.fa": ">k\nACGT\n"})
    samples = write_files(tmp_path / "samples", {})
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "samples" / "junk.bin").write_bytes(
        b"\xff\xfe\n\x00\xc3\x28\xed\xa0\x80"
    )
    matches = comparison.classify_directories(spark, knowns, samples, f"{tmp_path}/out")
    assert_rows(matches.select("sample_id", "similarity_pct"), [("junk", 0.0)])


def test_ids_round_trip_as_partition_values(spark, tmp_path):
    rows = [("007", ">7", "AC"), ("1e3", None, ""), ("p+q% 20", ">p", "G")]
    write_staged(
        make_df(spark, rows, SEQUENCES_SCHEMA),
        f"{tmp_path}/store",
        partition_by_id=True,
    )
    assert_rows(read_staged(spark, f"{tmp_path}/store"), rows)


def test_incremental_staging_is_idempotent_after_interruption(spark, tmp_path):
    store = f"{tmp_path}/store"
    quarantine = f"{tmp_path}/quarantine"
    existing = [("same", ">old", "AC"), ("other", ">old", "AC")]
    write_staged(make_df(spark, existing, SEQUENCES_SCHEMA), store)
    input_dir = write_files(tmp_path / "in", {"one.fa": ">1\nA\n"})
    staging.stage_new_files(spark, input_dir, store, quarantine)
    # Simulate a job killed after a task finished but before the job committed its output.
    uncommitted_dir = tmp_path / "store/_temporary/0/task_202101010000_0001_m_000000"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table([("two", ">2", "C")], SEQUENCES_SCHEMA),
        uncommitted_dir / "part-0.parquet",
    )

    write_files(
        tmp_path / "in", {"two.fa": ">2\nC", "same.fa": ">3\nac", "other.fa": ">4\nGG"}
    )
    for _ in range(2):
        staging.stage_new_files(spark, input_dir, store, quarantine)
        assert_rows(
            read_staged(spark, store),
            [*existing, ("one", ">1", "A"), ("two", ">2", "C")],
        )
        conflicts = SnapshotTable(spark, quarantine).read()
        assert_rows(conflicts.select("file_name", "sequence"), [("other.fa", "GG")])


def test_rejected_files_are_quarantined_with_their_content(
    spark, awkward_dir, tmp_path
):
    directory = table_path(awkward_dir, "sample_files")
    results = staging.quarantine_bad_files(spark, directory, str(tmp_path)).collect()
    contents = {name: content for name, content, _ in awkward_tables.SAMPLE_FILES}
    assert len({row.status for row in results}) == 8
    assert_rows(
        SnapshotTable(spark, str(tmp_path))
        .read()
        .select("file_name", "reason", "content"),
        [
            (name, status, contents[name])
            for name, _, status in results
            if status != "ok"
        ],
    )


def test_empty_hidden_and_corrupt_files_are_reported(spark, tmp_path):
    fasta = ">s\nACGT\n"
    # The last file is deliberately corrupt: it has a .gz extension but is not compressed.
    files = {
        "a.fa": fasta,
        "e 0%.fa": "",
        ".h.fa": fasta,
        "_h.fa": fasta,
        "b.fa.gz": "damaged",
    }
    directory = write_files(tmp_path / "in", files)
    results = staging.quarantine_bad_files(spark, directory, f"{tmp_path}/quarantine")
    statuses = ["ok", "empty", "hidden", "hidden", "empty"]
    assert_rows(results.select("file_name", "status"), zip(files, statuses))
    assert len(pq.read_table(tmp_path / "quarantine")) == 4

    assert staging.load_sequences(spark, directory, f"{tmp_path}/skipped").count() == 1
    skipped = SnapshotTable(spark, f"{tmp_path}/skipped").read()
    assert_rows(skipped, [("b.fa.gz", "b.fa", "unreadable")])


def test_records_are_staged_or_quarantined(spark, tmp_path):
    directory = unpack_files(tmp_path / "records", awkward_tables.SAMPLE_RECORDS)
    staging.import_records(
        spark, directory, f"{tmp_path}/store", f"{tmp_path}/quarantine"
    )
    staged = read_staged(spark, f"{tmp_path}/store").select("seq_id", "sequence")
    standard_rows = [
        (seq_id, "ACGTACGTACGTNNTT") for seq_id in ("r1", "r1", "r2.v1", "r3")
    ]
    assert_rows(staged, [*standard_rows, ("twice", "CCORIGINGG")])
    quarantined = (
        SnapshotTable(spark, f"{tmp_path}/quarantine").read().select("file_name")
    )
    assert_rows(
        quarantined, zip(["r4.gb", "cut.gb", "bare.gb", "wrapped.gb", "empty.gb"])
    )
    proteins = extract_translations(scan_files(spark, directory)).filter(
        "file_name = 'r1.txt'"
    )
    assert_rows(
        proteins.select("ordinal", "translation"),
        enumerate(["MKTAYIA", *["MGG"] * 3], 1),
    )


def test_merge_is_idempotent_and_ignores_stale_revisions(spark, awkward_dir, tmp_path):
    store, change_feed = table_paths(awkward_dir, "staged_samples", "sample_revisions")
    stale_revisions = [(99, "007", "ACGT", False, awkward_tables.START)]
    write_staged(make_df(spark, stale_revisions, REVISIONS_SCHEMA), f"{tmp_path}/late")
    for revisions in (change_feed, change_feed, f"{tmp_path}/late"):
        merged = staging.merge_revisions(spark, store, revisions, f"{tmp_path}/merged")
        assert_matches_sql(merged, awkward_dir, staging_plans.REVISED_STORE_SQL)


def test_update_panel_writes_merged_panel(spark, awkward_dir, tmp_path):
    paths = table_paths(awkward_dir, "known_genes", "known_files", "staged_samples")
    comparison.update_panel(spark, *paths, str(tmp_path))
    panel = {
        row.seq_id: row for row in SnapshotTable(spark, str(tmp_path)).read().collect()
    }
    assert len(panel) == len(awkward_tables.KNOWN_GENES) + 3
    assert (panel["k9"].header, panel["k9"].lineage) == (">k9 corrected", "alpha")


def test_result_tables_can_be_used_as_job_inputs(spark, awkward_dir, tmp_path):
    knowns, release, store, change_feed = table_paths(
        awkward_dir, "known_genes", "known_files", "staged_samples", "sample_revisions"
    )
    panel_path = f"{tmp_path}/panel"
    merged_path = f"{tmp_path}/merged"
    comparison.update_panel(spark, knowns, release, store, panel_path)
    staging.merge_revisions(spark, store, change_feed, merged_path)
    current = staging.merge_revisions(spark, store, change_feed, merged_path).collect()
    matches = comparison.classify_store(
        spark, panel_path, merged_path, f"{tmp_path}/matches"
    )
    expected = [(row.seq_id,) for row in current if row.sequence is not None]
    assert_rows(matches.select("sample_id"), expected)
    assert sorted(pq.read_table(merged_path)["seq_id"].to_pylist()) == sorted(
        r.seq_id for r in current
    )

    with pytest.raises(ValueError, match="lacks the columns"):
        read_staged(spark, f"{tmp_path}/matches")


def test_read_staged_rejects_unknown_directory_layout(spark, tmp_path):
    write_staged(
        make_df(spark, [("s", "", "AC")], SEQUENCES_SCHEMA), f"{tmp_path}/deep/down"
    )
    with pytest.raises(ValueError, match="neither Parquet files nor a result table"):
        read_staged(spark, str(tmp_path))


def test_panel_check_fails_on_incorrect_distances(spark, known_dir, monkeypatch):
    monkeypatch.setattr(
        distance, "distances", lambda texts, left, right: np.ones(len(left), int)
    )
    with pytest.raises(PanelSelfTestError):
        comparison.check_panel(spark, known_dir)


def test_compare_with_strains_labels_samples_early_or_late(spark, tmp_path):
    knowns = write_files(tmp_path / "knowns", {"e.fa": ">e\nAAAA", "l.fa": ">l\nAACC"})
    files = {"1.fa": ">1\nAAAA", "2.fa": ">2\nAAAC", "3.fa": ">3\nAACCC"}
    samples = write_files(tmp_path / "samples", files)
    expected = [(0.0, 50.0, "early"), (25.0, 25.0, "tie"), (60.0, 20.0, "late")]
    assert_rows(
        comparison.compare_with_strains(spark, knowns, samples, "e", "l"),
        [(sample_id, "e", "l", *result) for sample_id, result in zip("123", expected)],
    )
    with pytest.raises(ValueError, match="no known named x"):
        comparison.compare_with_strains(spark, knowns, samples, "e", "x")


def test_tuned_costs_apply_to_batch_and_streaming_jobs(spark, tmp_path):
    # The sample is one substitution from known "a" and one deletion from "b", and is reported as b.
    tables = {
        "known_genes": [
            ("a", "", "ACGA", "alpha", None),
            ("b", "", "ACGTT", "beta", None),
        ],
        "staged_samples": [("s", "", "ACGT", 1, awkward_tables.START)],
        "sample_metadata": [(1, "s", None, None, "beta", awkward_tables.START)],
    }
    paths = table_paths(write_tables(tmp_path, tables), *tables)
    model_path = f"{tmp_path}/model"
    with pytest.raises(ValueError, match="not negative"):
        comparison.fit_tuned_model(spark, *paths, model_path, prices=[-1, 1])
    assert comparison.fit_tuned_model(spark, *paths, model_path).first()[-3:] == (
        1,
        1,
        2,
    )

    samples = write_files(tmp_path / "in", {"s.fa": ">s\nACGT"})
    trigger = Pace(drain=True)
    for matches in (
        comparison.classify_with_model(spark, model_path, samples, f"{tmp_path}/batch"),
        apply_panel_model(
            spark, model_path, paths[1], f"{tmp_path}/stream", trigger
        ).wait(),
    ):
        assert_rows(matches, [("s", "b", "beta", 1)])

    knowns = write_files(tmp_path / "knowns", {"a.fa": ">a\nACGA", "b.fa": ">b\nACGTT"})
    cli.main(
        ["classify-directories", knowns, samples, f"{tmp_path}/out", "--costs", "1,1,2"]
    )
    assert pq.read_table(tmp_path / "out/matches")["known_id"].to_pylist() == ["b"]


def test_stage_annotations_command_writes_translations_and_tokens(spark, tmp_path):
    files = {
        "r.gb": 'A;b\r\n/translation="MK\r\n  T";A\r\n',
        "_hidden.gb": "x",
        "empty.gb": "",
    }
    records = write_files(tmp_path / "records", files)
    cli.main(["stage-annotations", records, f"{tmp_path}/out", "--pattern", ";"])
    assert_rows(
        read_current(spark, f"{tmp_path}/out/translations"), [("r.gb", "r", 1, "MKT")]
    )
    lines = enumerate([["a", "b"], ['/translation="mk'], ['  t"', "a"]], 1)
    assert_rows(
        read_current(spark, f"{tmp_path}/out/tokens"),
        [("r.gb", *line) for line in lines],
    )


def test_export_replaces_previous_output(spark, small_dir, tmp_path):
    knowns, store = table_paths(small_dir, "known_genes", "staged_samples")
    comparison.export_groups(spark, knowns, knowns, f"{tmp_path}/out")
    rows = comparison.export_groups(spark, knowns, store, f"{tmp_path}/out").collect()
    assert any(tmp_path.glob("out.superseded/**/part-*.txt"))
    written = [
        (path.parent.name, ">" + record)
        for path in tmp_path.glob("out/**/part-*.txt")
        for record in path.read_text().split(">")[1:]
    ]
    assert sorted(written) == sorted(
        (f"known_id={row.known_id}", row.record) for row in rows
    )
    assert len(rows) == len(read_sequences_by_id(small_dir, "staged_samples"))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(4).select((1 / (col("id") - 3)).alias("id")))
    assert_rows(table.read(), [(0,), (1,)])


def test_upserts_are_compacted_periodically(spark, tmp_path):
    schema = "key string, version int"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["version"], merge_every=2
    )
    assert table.read().isEmpty()
    for row in [("a", 2), ("b", 1), ("a", 1), ("b", 3), ("b", 3)]:
        table.upsert(make_df(spark, [row], schema))
    assert_rows(table.read(), [("a", 2), ("b", 3)])
    assert len(table.current_folders()) == 2


def test_small_upserts_avoid_full_table_rewrite_and_scan(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "key long, n long", ["key"], ["n"], merge_every=3
    )
    table.upsert(spark.range(100_000).selectExpr("id AS key", "0L AS n"))
    (base_dir,) = table.current_folders()
    for n in range(1, 9):
        upserted = table.upsert(
            make_df(spark, [(n * 10_000, n)], "key bigint, n bigint")
        )
        assert base_dir in table.current_folders() and len(table.current_folders()) <= 4

    affected = table.touched_by(upserted)
    assert_rows(affected, [(80_000, 0), (80_000, 8)])
    scan = affected._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2_000
    assert table.read().filter("n > 0").count() == 8


def test_command_line(spark, tmp_path, capsys):
    knowns = write_files(tmp_path / "knowns", {"early.fa": ">e\nAAAA\n"})
    samples = write_files(tmp_path / "samples", {"s1.fa": ">s\nAAAC\n"})
    cli.main(
        ["find-closest-samples", knowns, samples, "--reports", f"{tmp_path}/reports"]
    )
    assert (tmp_path / "reports/skipped_samples").exists()
    cli.main(["classify-arriving-files", knowns, samples, f"{tmp_path}/out", "--drain"])
    assert capsys.readouterr().out.count("75.0") == 2
    assert "summarise-runs" in cli.build_parser().format_help()
