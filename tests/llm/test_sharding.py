from __future__ import annotations

import random
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, corr

from strainwise.llm import queries
from strainwise.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, read_document_texts

ROWS = [
    *((n**3 - 2**40, f"text {n % 3}") for n in range(300)),
    (2**62, "x" * 10**6),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 4097])
def test_feistel_network_permutes_and_inverts(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    permuted_df = spark.range(size).withColumn("to", permutation.apply(col("id")))
    rows = permuted_df.withColumn("back", permutation.invert(col("to"))).collect()
    assert (
        sorted(row.to for row in rows)
        == [row.back for row in rows]
        == list(range(size))
    )


def test_different_seeds_produce_uncorrelated_permutations(spark):
    a, b = (FeistelPermutation(5000, seed).apply(col("id")) for seed in (1, 2))
    correlations = spark.range(5000).agg(corr(a, "id"), corr(a, b)).first()
    assert max(map(abs, correlations)) < 0.06


def test_shard_slots_are_unique_and_independent_of_input_order(spark):
    columns = ["doc_id", "text", "row_number", "shard", "slot", "position"]
    rows = (
        assign_shards(documents(spark, ROWS), 7)
        .select(columns)
        .orderBy("row_number")
        .collect()
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(ROWS)
    assert [row.row_number for row in rows] == list(range(len(ROWS)))
    assert [row.doc_id for row in rows] == [None] * 2 + sorted(
        n for n, _ in ROWS if n is not None
    )
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(len(ROWS)))
    assert {row.position for row in rows} == {"extra"}

    reordered_df = documents(
        spark, random.Random(1).sample(ROWS, len(ROWS))
    ).repartition(5)
    assert to_multiset(assign_shards(reordered_df, 7).select(columns)) == to_multiset(
        rows
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ROWS).select("doc_id", "text"), 2)
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) == 2 and slots == list(range(len(ROWS) // 2))


def test_query_computes_digests_without_python_udfs_or_single_partition(
    spark, small_dir
):
    actual = queries.shard_assignments(spark, small_dir)
    texts = [(doc_id, text.encode()) for doc_id, text in read_document_texts(small_dir)]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert to_multiset(
        (*row[:4], row.grown_shard) for row in actual.collect()
    ) == to_multiset(expected)
    plan = actual._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "SinglePartition"))


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 16).collect() == []
