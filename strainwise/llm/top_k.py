"""Exact maximum inner product search using score-at-a-time traversal of an impact-ordered index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from strainwise.llm.words import opens_run
from strainwise.operators.partitioning import get_shuffle_partitions
from strainwise.storage import materialize

SHARD_ROWS = 4096
BLOCK_QUERIES = 16_384
QUERIES_PER_BATCH = 128
IMPACT_LEVELS = 16
# Traversal can stop early once all but this fraction of a shard has been pruned.
RESCORE_FRACTION = 1 / 32
# Inner products of vectors below this squared norm cannot overflow int64.
MAX_SQUARED_NORM = 2.0**62

_HIT_COLUMNS = ("query_id", "vec_id", "score")
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantise each component ``x`` to ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or is too large to score.
    """
    scaled = transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` hits per query as ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` from ``quantise_embedding``. Queries
    never match their own id, and ties go to the lower id. Candidates are indexed in shards, every
    shard is cogrouped with every query block, and each shard emits at most ``k`` hits per query.

    Rows with a null id or vector are dropped, and the rest are deduplicated by id, keeping the
    greatest vector. Short or empty vectors are zero-padded. A query returns fewer than ``k`` rows
    if there are not enough candidates.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_blocks = max(1, math.ceil(queries.count() / block_queries))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(n_buckets)).cast("int")
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(df), "shard", "block"
        ).groupBy("shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = [np.empty((0, len(_HIT_COLUMNS)), np.int64)]
        if len(shard) and len(block):
            index = ImpactIndex(
                shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"])
            )
            for batch_start in range(0, len(block), QUERIES_PER_BATCH):
                batch = block.slice(batch_start, QUERIES_PER_BATCH)
                hits += index.search(
                    batch["vec_id"].to_numpy(), _to_padded_matrix(batch["vector"]), k
                )
        return pa.table(list(np.concatenate(hits).T), _HIT_COLUMNS)

    shards = replicate_and_group(candidates, "shard", n_shards, "block", n_blocks)
    blocks = replicate_and_group(queries, "block", n_blocks, "shard", n_shards)
    hits = shards.cogroup(blocks).applyInArrow(search_shard, _HIT_SCHEMA)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    non_null = df.select(col("vec_id").cast("long").alias("vec_id"), "vector").dropna()
    return materialize(non_null.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class ImpactIndex:
    """An inverted index over one shard, with postings grouped into segments of equal impact.

    A component's impact is its magnitude, quantised to a few levels. A segment lists the rows that
    share an impact and sign in one dimension. Each level also stores the norm of every vector's
    residual after subtracting the segments down to that level. The residual norm times the query
    norm bounds the absolute error of a partial score.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        step = int(np.abs(vectors).max(initial=0)) // IMPACT_LEVELS + 1
        levels = np.abs(vectors) // step
        residuals = vectors.astype(np.float64)
        self._levels = []
        for level in np.unique(levels[vectors != 0])[::-1]:
            impact, segments = level * step + (step - 1) / 2, []
            for sign in (1, -1):
                dimensions, rows = np.nonzero(
                    ((levels == level) & (sign * vectors > 0)).T
                )
                residuals[rows, dimensions] -= sign * impact
                bounds = pairwise([*np.flatnonzero(opens_run(dimensions)), len(rows)])
                segments += [
                    (dimensions[a], sign * impact, rows[a:b]) for a, b in bounds
                ]
            self._levels.append((segments, np.linalg.norm(residuals, axis=1)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[np.ndarray]:
        """Yield each query's top ``k`` hits as rows of (query id, row id, exact score)."""
        n_dims = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :n_dims], [(0, 0), (0, max(0, n_dims - queries.shape[1]))]
        )
        is_candidate, _ = self.possible_members(query_ids, queries, k)
        for query_id, query, mask in zip(query_ids, queries, is_candidate.T):
            ids = self._ids[mask]
            scores = self._vectors[mask] @ query
            top_k = np.lexsort([ids, -scores])[:k]
            yield np.column_stack(
                [np.full(len(top_k), query_id), ids[top_k], scores[top_k]]
            )

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top-k candidates and the number of levels traversed.

        After each level, the lowest exact score among the current top ``k`` sets a threshold. A row
        is permanently pruned if its partial score plus its error bound is below that threshold.
        """
        is_self_match = self._ids[:, None] == query_ids
        is_candidate = ~is_self_match
        rescore_budget = max(2 * k, RESCORE_FRACTION * len(self._ids)) * len(queries)
        weights = queries.T.astype(np.float64)
        query_norms = np.linalg.norm(weights, axis=0)
        tolerance = 1e-9 * np.linalg.norm(self._vectors.astype(np.float64), axis=1)
        scores = np.where(is_self_match, -np.inf, 0.0)
        for n_traversed, (segments, residual_norms) in enumerate(self._levels):
            if np.count_nonzero(is_candidate) <= rescore_budget:
                return is_candidate, n_traversed
            for dimension, impact, rows in segments:
                scores[rows] += impact * weights[dimension]
            top_k = np.argpartition(scores.T, -k, axis=1)[:, -k:]
            threshold = np.einsum("qkd,qd->qk", self._vectors[top_k], queries).min(
                axis=1
            )
            is_candidate &= (
                scores + np.outer(residual_norms + tolerance, query_norms) >= threshold
            )
        return is_candidate, len(self._levels)
