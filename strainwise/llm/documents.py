"""Document DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType

from strainwise.functions.batches import ROW_OVERHEAD_BYTES, bounded_slices, text_udf
from strainwise.storage import materialize

MAX_BROADCAST_KEYS = 400_000
# Per-word arrays use tens of times as much memory as the source text.
SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * SLICE_BYTES


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    At Spark's default of 64 MiB, the copies of a batch take hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in bounded_slices(batch["text"], slice_bytes=SLICE_BYTES)
        )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Column:
    """Apply ``func`` to the ``text`` column as a UDF, one slice at a time."""
    return text_udf(func, return_type, SLICE_BYTES)(text_or_empty())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def estimate_row_bytes() -> Column:
    """Estimate a row's memory use, including a fixed overhead so that empty texts also count."""
    return octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long, and ``text`` with nulls replaced by empty strings."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash")).alias("key")


def nest_rows(docs: DataFrame, *working_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with working columns."""
    return docs.select(struct("*").alias("row"), *working_columns)


def unnest_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct created by ``nest_rows``, adding or replacing result columns."""
    row = col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``document_key`` is not in the ``key`` column of ``keys``.

    The distinct keys are counted, and broadcast if there are at most ``MAX_BROADCAST_KEYS``.
    Otherwise both sides are shuffled.
    """
    distinct = materialize(keys.select("key").distinct())
    excluded_keys = (
        broadcast(distinct) if distinct.count() <= MAX_BROADCAST_KEYS else distinct
    )
    return unnest_rows(
        nest_rows(docs, document_key()).join(excluded_keys, "key", "left_anti")
    )
