from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest

from strainwise.llm import queries
from strainwise.llm.top_k import (
    IMPACT_LEVELS,
    ImpactIndex,
    quantise_embedding,
    top_inner_products,
)
from tests.llm.corpus import to_multiset


def brute_force(query_vectors: dict, vectors: dict, k: int) -> list[tuple]:
    hits = []
    for query_id, query in query_vectors.items():
        candidates = [(n, vector) for n, vector in vectors.items() if n != query_id]
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in candidates
        )[:k]
        hits += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranking, 1)
        ]
    return hits


@pytest.mark.parametrize("spread", [1, 3, 200, 10**8])
def test_index_is_exact_with_ties_and_large_values(spread):
    vectors = np.random.default_rng(spread).integers(-spread, spread + 1, (700, 6))
    ids = np.random.default_rng(0).permutation(700)
    actual = np.concatenate(
        list(ImpactIndex(ids, vectors).search(ids[:40], vectors[:40], 5))
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force(
        {n: vectors_by_id[n] for n in ids[:40].tolist()}, vectors_by_id, 5
    )
    assert actual.tolist() == [
        [query_id, n, score] for query_id, _, n, score in expected
    ]


def test_traversal_stops_early_and_rescores_few_rows():
    vectors = np.floor(np.random.default_rng(1).normal(0, 32, (4000, 64))).astype(
        np.int64
    )
    ids = np.arange(4000)
    candidate_mask, n_levels = ImpactIndex(ids, vectors).possible_members(
        ids[:20], vectors[:20], 5
    )
    assert n_levels < IMPACT_LEVELS and candidate_mask.mean() < 0.04


def test_edge_case_vectors_across_multiple_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    valid = {n: rng.uniform(-1, 1, 5).round(1).tolist() for n in range(120)}
    valid |= {n: valid[0] for n in range(120, 180)} | {
        200: [],
        201: [0.0] * 5,
        202: [0.5] * 9,
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf], [1e30]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 300),
        (None, [1.0]),
        (7, valid[7]),
        (8, [-9.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "*", "'extra' AS score", "'extra' AS shard", "'extra' AS rank"
    )
    vectors_df = df.withColumn("vector", quantise_embedding("embedding", 10))
    actual = top_inner_products(
        vectors_df, vectors_df, 3, shard_rows=50, block_queries=70
    )
    quantised = {n: [math.floor(10 * x) for x in vector] for n, vector in valid.items()}
    assert to_multiset(actual) == to_multiset(brute_force(quantised, quantised, 3))


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_than_k_candidates(spark, n_rows):
    vectors = {n: [n, -1] for n in range(n_rows)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert to_multiset(top_inner_products(df, df, 5)) == to_multiset(
        brute_force(vectors, vectors, 5)
    )


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.HIGHEST_INNER_PRODUCTS_SQL).fetchall()
    assert to_multiset(queries.nearest_embeddings(spark, medium_dir)) == to_multiset(
        expected
    )
