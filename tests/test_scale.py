"""Cluster scalability tests: query plans, data skew and shared storage."""

from __future__ import annotations

import contextlib
import io
import subprocess
import sys
from itertools import accumulate
from unittest.mock import MagicMock

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from strainwise import storage
from strainwise.functions.distance import edit_distance_udf
from strainwise.jobs.staging import load_sequences
from strainwise.operators import matching, panel, partitioning
from strainwise.plans import groups, network, surveillance
from strainwise.plans import matching as plans
from strainwise.sources.tables import read_tables, table_path
from tests.helpers import assert_rows


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 has half the rows and all other keys are unique."""
    return spark.range(600).withColumn("key", col("id") % 2 * col("id"))


def test_classify_shuffles_only_small_input(spark, small_dir, monkeypatch):
    knowns_df, samples_df = read_tables(
        spark, small_dir, "known_genes", "staged_samples"
    )
    assert (
        get_query_plan(matching.classify(knowns_df, samples_df)).count("Exchange") == 1
    )
    monkeypatch.setattr(partitioning, "SMALL_INPUT_BYTES_PER_SLOT", 1)
    plan = get_query_plan(matching.classify(knowns_df, samples_df))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(sequence)]" in plan
    assert "ReadSchema: struct<seq_id:string,sequence:string>" in plan


def test_classify_accepts_cte_and_cached_inputs(spark):
    knowns_df = spark.createDataFrame([("k", "AC")], "seq_id string, sequence string")
    samples_df = spark.sql(
        "WITH s AS (SELECT 'a' AS seq_id, 'A' AS sequence) FROM s UNION FROM s"
    )
    for df in (samples_df, samples_df.union(knowns_df).cache()):
        assert matching.classify(knowns_df, df).count() == df.count()


@pytest.mark.parametrize("max_shipped", [256, 0])
@pytest.mark.parametrize(
    "query",
    [
        plans.compare_all_pairs,
        plans.compare_lines,
        plans.match_margins,
        plans.weighted_edit_distance,
        groups.similarity_groups,
        groups.sql_similarity_histogram,
        network.near_identical_pairs,
        surveillance.late_strain_takeover,
        surveillance.divergence_rate_fit,
    ],
    ids=lambda query: query.__name__,
)
def test_pairs_are_scored_once_and_never_cross_joined(
    spark, small_dir, monkeypatch, query, max_shipped
):
    monkeypatch.setattr(panel, "MAX_SHIPPED_KNOWNS", max_shipped)
    plan = get_query_plan(query(spark, small_dir))
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow score_tiles") == 1
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_load_sequences_reads_source_files_without_sort(spark, small_dir):
    loaded_df = load_sequences(spark, table_path(small_dir, "sample_files"))
    assert any(path.endswith("sample_files.parquet") for path in loaded_df.inputFiles())
    assert not any(
        node in get_query_plan(loaded_df) for node in ("Sort", "hashpartitioning")
    )


def test_edit_costs_are_evaluated_in_one_pass(spark, small_dir):
    assert (
        get_query_plan(surveillance.tune_edit_costs(spark, small_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_top_samples_limit_is_applied_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        groups.top_samples_per_known(spark, small_dir)
    )


def test_hot_key_is_split_across_partitions(spark, skewed, many_partitions):
    lookup_df = spark.range(4).select(
        col("id").alias("key"), (col("id") + 10).alias("value")
    )
    joined_df = partitioning.join_salted(
        skewed.hint("merge"), lookup_df, ["key"], "left"
    )
    counts_df = partitioning.with_group_aggregates(
        skewed.hint("merge"), ["key"], value=count("*")
    )
    input_rows = [(n % 2 * n, n) for n in range(600)]
    assert_rows(
        joined_df, [(key, n, key + 10 if key < 4 else None) for key, n in input_rows]
    )
    assert_rows(counts_df, [(key, n, 1 if key else 300) for key, n in input_rows])
    for df in (joined_df, counts_df):
        key_partitions = df.select("key", spark_partition_id().alias("place")).collect()
        assert len({row.place for row in key_partitions if row.key == 0}) > 1


def test_running_sum_across_partitions(skewed, many_partitions):
    df = skewed.withColumn("total", col("id"))
    hot_key_rows = zip(range(0, 600, 2), [0] * 300, accumulate(range(0, 600, 2)))
    expected = [*hot_key_rows, *((n, n, n) for n in range(1, 600, 2))]
    assert_rows(
        partitioning.with_running_aggregate(df, "key", ["id"], "total", F.sum), expected
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    path, *_ = storage.materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in path


def test_cluster_without_checkpoint_dir_raises():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.create_temp_dir(session)


def test_pickled_udf_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow as pa; sys.modules['strainwise'] = None\n"
        "print(pickle.load(sys.stdin.buffer)(pa.array(['ACGT']), pa.array(['AGT']))[0])"
    )
    pickled_udf = cloudpickle.dumps(edit_distance_udf().func)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=pickled_udf, cwd=tmp_path
    )
    assert output.strip() == b"1"
