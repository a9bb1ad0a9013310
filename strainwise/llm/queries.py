"""Corpus operators with production settings, each taking a SparkSession and a data directory.

The directory contains the Parquet tables ``documents``, ``benchmark`` and ``embeddings``. Queries
expressible in plain SQL have a DuckDB reference query next to them, and the tests compare the two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from strainwise.llm.decontamination import contamination_report
from strainwise.llm.documents import text_or_empty
from strainwise.llm.jaccard_join import similarity_classes
from strainwise.llm.licenses import scan_licenses
from strainwise.llm.line_dedup import remove_boilerplate
from strainwise.llm.packing import pack_documents
from strainwise.llm.quality import fit_quality_model
from strainwise.llm.sharding import assign_shards
from strainwise.llm.substring_dedup import remove_repeated_passages
from strainwise.llm.token_store import read_token_store, write_token_store
from strainwise.llm.tokenization import resolve_tokenizer_path
from strainwise.llm.top_k import quantise_embedding, top_inner_products
from strainwise.sources.tables import table_path
from strainwise.storage import create_temp_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on weak labels and return each document's quality score and keep flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_quality_model(docs).score(docs).select("doc_id", "quality_score", "keep")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 75% Jaccard similarity of 5-word shingles."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines found in five or more sources from all but the first document containing them."""
    cleaned = remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


CLEANED_TEXTS_SQL = r"""
WITH line AS (
    SELECT doc_id, source, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents WHERE text != '')),
bare AS (SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare FROM line),
spread AS (
    SELECT bare, min(doc_id) AS first_id FROM bare WHERE bare != ''
    GROUP BY bare HAVING count(DISTINCT source) >= 5),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id > first_id) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY line_no)
            FILTER (first_id IS NULL OR doc_id = first_id), '') AS kept
    FROM bare LEFT JOIN spread USING (bare) GROUP BY doc_id)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(n_removed, 0)::INT AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an ORC token store and read back each document's offset, token count and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store_path = create_temp_dir(spark)
    write_token_store(
        docs, store_path, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = (
                batch["ids"].values.to_numpy(),
                batch["ids"].offsets.to_pylist(),
            )
            checksums = [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets)
            ]
            yield batch.drop_columns("ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    digest_schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_store(spark, store_path).mapInArrow(
        compute_checksums, digest_schema
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 1024 byte-level tokens, with a checksum for each piece."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=2, capacity=1024
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the packed sequences."""
    return pack_for_training(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with the coverage and span of every match."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    n_matches = size("license_matches").alias("n_matches")
    return scanned.select("doc_id", n_matches, "licenses", "license_matches")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for each id divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


HIGHEST_INNER_PRODUCTS_SQL = """
WITH vector AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vector q, vector c WHERE q.vec_id % 50 = 0 AND c.vec_id != q.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def deduplicated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents and return word counts and text digests."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    single_spaced = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    digest = sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with other parameters."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling into 16 shards balanced by row count."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards=16
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
