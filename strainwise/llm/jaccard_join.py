"""Exact similarity self-join of documents using the Jaccard similarity of their word shingles.

Identical texts are deduplicated into one node. ``shingle_sets`` sorts the shingles of all nodes in
a global order, ``set_join`` finds similar sets using prefix trees, and the resulting edges are
merged into connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from strainwise.llm.census import (
    CHUNK_BYTES,
    estimate_chunk_count,
    partition_into_chunks,
)
from strainwise.llm.documents import (
    nest_rows,
    document_key,
    select_id_and_text,
    estimate_row_bytes,
    unnest_rows,
    anti_join_keys,
)
from strainwise.llm.set_join import MAX_PARTITION_WEIGHT, join_similar_sets
from strainwise.llm.shingle_sets import build_shingle_sets
from strainwise.operators.graph import connected_components
from strainwise.operators.partitioning import join_salted, with_group_aggregates
from strainwise.storage import materialize


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    chunk_bytes: int = CHUNK_BYTES,
    part_weight: int = MAX_PARTITION_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its
    distinct shingles, or by a single shingle if it has fewer than ``shingle_words`` words. Two
    documents are linked when their Jaccard similarity is at least ``min_percent`` percent, and
    ``component_id`` is the lowest id in the connected component. Shingles are compared by 59-bit
    hashes.

    Null, empty and blank texts have no shingles and no links. Long texts are not truncated.
    Duplicate rows are linked to each other. Rows with a null id are linked as usual but never
    supply the ``component_id``, which is null if every id in the component is null.
    """
    classes = _compute_similarity_classes(
        docs, shingle_words, min_percent, chunk_bytes, part_weight
    )
    return classes.select("key.doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per class found by ``similarity_classes``.

    The row with the lowest id is kept, exactly once even if it has duplicates. A row with a null id
    is kept only if its class has no non-null id. Texts without words have no links, so they are all
    kept.
    """
    classes = _compute_similarity_classes(
        docs, shingle_words, min_percent, CHUNK_BYTES, MAX_PARTITION_WEIGHT
    )
    key_counts = classes.filter("n_links > 0").groupBy("key", "leads").count()
    duplicate_keys = materialize(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = anti_join_keys(docs, duplicate_keys)
    keys_to_restore = duplicate_keys.filter("leads")
    if keys_to_restore.isEmpty():
        return unique_docs
    duplicate_rows = nest_rows(docs, document_key()).join(
        keys_to_restore, "key", "left_semi"
    )
    return unique_docs.union(
        unnest_rows(duplicate_rows.groupBy("key").agg(first("row").alias("row")))
    )


def _compute_similarity_classes(
    docs: DataFrame,
    shingle_words: int,
    min_percent: int,
    chunk_bytes: int,
    part_weight: int,
) -> DataFrame:
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError("shingle_words must be positive and min_percent from 1 to 100")
    texts = select_id_and_text(docs).withColumn("digest", unhex(sha2("text", 256)))
    doc_digests = materialize(
        texts.select(document_key(), "digest", estimate_row_bytes().alias("bytes"))
    )
    nodes = materialize(
        doc_digests.groupBy("digest", "bytes")
        .agg(F.min(_document_sort_key()).alias("rank"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    n_chunks = estimate_chunk_count(nodes, col("bytes"), chunk_bytes)
    chunks = _distinct_texts(texts, nodes, n_chunks)
    shingle_sets = materialize(
        build_shingle_sets(chunks, n_chunks, shingle_words, min_percent)
    )
    matches = materialize(join_similar_sets(shingle_sets, min_percent, part_weight))

    edges = matches.filter("node != root").select(
        col("node").alias("a"), col("root").alias("b")
    )
    node_stats = (
        nodes.join(shingle_sets.select("node", "size"), "node")
        .join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(connected_components(edges), "node", "left")
        .select(
            "digest",
            "rank",
            col("size").alias("n_shingles"),
            expr("if(size > 0, coalesce(n_links, 0) + copies - 1, 0)").alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    nodes_with_leader = with_group_aggregates(
        materialize(node_stats), ["component"], leader=F.min("rank")
    )
    return join_salted(doc_digests, nodes_with_leader, ["digest"]).withColumns(
        {
            "component_id": expr("if(n_links > 0, leader.key.doc_id, key.doc_id)"),
            "leads": col("key") == col("leader.key"),
        }
    )


def _document_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return struct(isnull("key.doc_id").alias("nameless"), "key")


def _distinct_texts(texts: DataFrame, nodes: DataFrame, n_chunks: int) -> DataFrame:
    """Return the ``text`` and ``copies`` of each ``node``, partitioned into chunks.

    Each node id is co-partitioned with the node's first document, so the texts are deduplicated in
    a single shuffle. The partition key includes the document id, which spreads duplicates of a text
    evenly and avoids skew.
    """
    node_ids = nodes.select("rank.key.doc_id", "digest", "node", "copies")
    combined = texts.unionByName(node_ids, allowMissingColumns=True)
    return (
        partition_into_chunks(combined, n_chunks, "doc_id", "digest")
        .groupBy("chunk", "doc_id", "digest")
        .agg(
            *(
                first(name, ignorenulls=True).alias(name)
                for name in ("node", "copies", "text")
            )
        )
        .filter(isnotnull("node"))
        .drop("doc_id", "digest")
    )
