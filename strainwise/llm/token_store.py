"""ORC storage for a tokenized corpus.

``<path>/tokens`` holds one row per document, in ascending ``doc_id`` order within and across its
files. ORC stores the token ids with integer run-length encoding in stripes, which Spark reads in
parallel. Stripe statistics, row indexes and Bloom filters on ``doc_id`` enable data skipping for
selective reads. ``<path>/parts`` is written last and has one row per file with that file's global
token offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from strainwise.llm.documents import (
    select_id_and_text,
    slice_batches,
    limit_arrow_batch_size,
)
from strainwise.llm.tokenization import make_distributed_encoder
from strainwise.llm.words import to_list_array
from strainwise.operators.partitioning import get_shuffle_partitions

TOKENS_SCHEMA = (
    "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>"
)
PARTS_SCHEMA = "part int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token store to a new directory.

    A null or empty text is stored as just ``end_id``, and long texts are not truncated. Null ids
    sort first. Rows with duplicate ids are all stored, ordered by a hash of their text. An empty
    input produces an empty store.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    encode = make_distributed_encoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in slice_batches(batches):
            ids, offsets = encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "start_in_part": token_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids.view(np.int32), offsets),
                }
            )
            token_offset += len(ids)

    # Sort before encoding so that range partition sampling only reads ids and skips tokenization.
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(docs), "doc_id")
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    sorted_docs.mapInArrow(encode_partition, TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{path}/tokens")

    by_part = _read_tokens(spark, path).groupBy("part")
    parts = by_part.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    parts.withColumn("start", start).write.orc(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader for data skipping.
    """
    parts = spark.read.schema(PARTS_SCHEMA).orc(f"{path}/parts").select("part", "start")
    start = (col("start") + col("start_in_part")).alias("start")
    return (
        _read_tokens(spark, path)
        .join(parts, "part")
        .select("doc_id", start, "n_tokens", "ids")
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
