"""Similarity searches over near-identical sequences, where pairs far outnumber input rows.

All sequences and timestamps are synthetic.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from strainwise.operators import edit_join, neighbours
from strainwise.plans import network
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    mutate_sequence,
    random_bases,
    sequences,
    write_tables,
)

PARENT = random_bases(random.Random(1), 90)
SINGLE_SUBSTITUTION_VARIANTS = sorted(
    {PARENT[:pos] + base + PARENT[pos + 1 :] for pos in range(90) for base in "ACGT"}
    - {PARENT}
)


def write_staged_samples(directory, observations: list[tuple[str, int]]) -> str:
    rows = [
        (f"s{i}", None, seq, 1, datetime(2021, 1, 1) + timedelta(hours=hour))
        for i, (seq, hour) in enumerate(observations)
    ]
    return write_tables(directory, {"staged_samples": rows})


def capture_return_values(monkeypatch, module, name: str) -> list:
    """Patch a module function and return a list that records its subsequent return values."""
    results, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: results.append(original(*args)) or results[-1]
    )
    return results


def near_pairs(spark, seqs: dict[str, str], max_edits: int = 2):
    return edit_join.near_pairs(
        sequences(spark, seqs).toDF("id", "sequence"), max_edits
    )


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_nearest_earlier_sample_limits_candidate_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    pair_dfs = capture_return_values(monkeypatch, neighbours, "near_pairs")
    input_dir = write_staged_samples(
        tmp_path, [(seq, rng.randrange(30)) for seq in SINGLE_SUBSTITUTION_VARIANTS * 2]
    )
    nearest_df = network.nearest_earlier_sample(spark, input_dir)
    assert_matches_sql(nearest_df, input_dir, network.NEAREST_EARLIER_SQL)
    assert pair_dfs[0].count() <= 6 * len(SINGLE_SUBSTITUTION_VARIANTS)


def test_finds_late_observations_of_frequent_neighbours(
    spark, tmp_path, monkeypatch, small_batches
):
    monkeypatch.setattr(edit_join, "MAX_BUCKET_ROWS", 100)
    rng = random.Random(3)
    splits = capture_return_values(monkeypatch, edit_join, "_cut")
    variant_counts = zip(
        rng.sample(SINGLE_SUBSTITUTION_VARIANTS, 7), (3, 15, 16, 17, 18, 40, 60)
    )
    observations = [
        (seq, hour) for seq, n in variant_counts for hour in rng.sample(range(100), n)
    ] * 2
    observations += [
        (mutate_sequence(rng, PARENT, rng.randint(1, 2)), rng.randrange(110))
        for _ in range(250)
    ]
    input_dir = write_staged_samples(
        tmp_path, [obs for obs in observations if obs[0] != PARENT]
    )
    nearest_df = network.nearest_earlier_sample(spark, input_dir)
    assert_matches_sql(nearest_df, input_dir, network.NEAREST_EARLIER_SQL)
    assert len(splits) > 1


def test_backlog_join_emits_few_candidates_per_sample(spark, monkeypatch):
    pair_dfs = capture_return_values(monkeypatch, neighbours, "pairs_within_percent")
    backlog_df = sequences(
        spark, {f"s{i}": seq for i, seq in enumerate(SINGLE_SUBSTITUTION_VARIANTS, 5)}
    )
    matches_df = neighbours.match_against_backlog(
        backlog_df, sequences(spark, {"new": PARENT}), 2
    )
    assert_rows(matches_df, [("new", "s10", 1, 100 / 90)])
    assert pair_dfs[0].count() <= 2


def test_short_read_pairs_are_scored_without_lookup_join(spark):
    seqs = {seq: seq for seq in SINGLE_SUBSTITUTION_VARIANTS[::9]}
    pairs_df = near_pairs(spark, seqs)
    assert_rows(pairs_df, brute_force.find_edges(seqs))
    assert "Join" not in pairs_df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("max_edits", [4, 5])
def test_finds_all_pairs_with_inline_or_joined_sequences(
    spark, small_batches, max_edits
):
    rng = random.Random(4)
    seqs = {seq: seq for seq in (mutate_sequence(rng, PARENT, 3) for _ in range(60))}
    assert_rows(
        near_pairs(spark, seqs, max_edits), brute_force.find_edges(seqs, max_edits)
    )


def test_bucket_of_dissimilar_sequences_is_not_split(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "MAX_BUCKET_ROWS", 40)
    monkeypatch.setattr(edit_join, "_cut", split_spy := Mock(wraps=edit_join._cut))
    rng = random.Random(5)
    seqs = {f"s{i}": PARENT[:30] + random_bases(rng, 60) for i in range(80)}
    seqs["twin"] = seqs["s0"] + "A"
    assert_rows(near_pairs(spark, seqs), [("s0", "twin", 1)])
    assert split_spy.call_count == 1


def test_total_sequence_length_per_tile_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "TILE_CHARACTERS", 1_000)
    bucket_dfs = capture_return_values(monkeypatch, edit_join, "_small_buckets")
    seqs = {seq: seq for seq in SINGLE_SUBSTITUTION_VARIANTS[::3]}
    assert_rows(near_pairs(spark, seqs), brute_force.find_edges(seqs))
    sizes_df = (
        bucket_dfs[0]
        .groupBy("bucket", "seeks")
        .agg(F.sum("length").alias("characters"))
    )
    assert sizes_df.agg(F.max("characters")).first()[0] <= 2_000
