"""Batch and streaming readers that load a directory of text files as one row per file.

A path ending in ``.parquet`` is read as a packed directory: a table of ``file_name``, ``content``
and optionally ``modified_at``. Use this format when there are too many small files to list.
In both formats, null content indicates an unreadable file.
"""

from __future__ import annotations

import bz2
import gzip
import lzma
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    timestamp_add,
    unix_micros,
    url_decode,
    when,
)

from strainwise.functions.batches import with_pushdown_barrier
from strainwise.sources.staged import file_stream_reader, read_staged, stream_staged
from strainwise.sources.tables import FILES_SCHEMA
from strainwise.storage import is_file, list_dir

DECOMPRESSORS = {
    ".gz": gzip.decompress,
    ".bz2": bz2.decompress,
    ".xz": lzma.decompress,
    ".deflate": zlib.decompress,
}
BINARY_FILES_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's files as ``file_name``, ``content`` and ``modified_at``.

    Empty files and names that start with ``_`` or ``.`` may be skipped; see ``scan_all_files``.
    """
    if _is_parquet_path(path):
        return read_staged(spark, path, FILES_SCHEMA)
    return _decode_binary_files(spark.read.format("binaryFile").load(path))


def scan_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Like ``scan_files``, but include hidden and empty files Spark skips, with null content."""
    files = scan_files(spark, path)
    if _is_parquet_path(path):
        return files
    paths = spark.createDataFrame(zip(files.inputFiles()), "path string")
    visible = paths.select(
        _decode_file_name(substring_index("path", "/", -1)).alias("file_name")
    )
    hidden = spark.createDataFrame(
        zip(_list_hidden_files(spark, path)), "file_name string"
    )
    skipped = visible.union(hidden).subtract(files.select("file_name"))
    return files.unionByName(skipped, allowMissingColumns=True)


def stream_files(
    spark: SparkSession, path: str, files_per_trigger: int = 1
) -> DataFrame:
    """Stream new files with the same schema as ``scan_files``.

    Each path is read only once, so finish writing a file before moving it into the directory.
    """
    if _is_parquet_path(path):
        return stream_staged(spark, path, FILES_SCHEMA, files_per_trigger)
    reader = file_stream_reader(spark, files_per_trigger).option(
        "ignoreMissingFiles", True
    )
    return _decode_binary_files(
        reader.format("binaryFile").schema(BINARY_FILES_SCHEMA).load(path)
    )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _list_hidden_files(spark: SparkSession, path: str) -> Iterator[str]:
    return (
        name
        for name in list_dir(spark, path, "[_.]*")
        if is_file(spark, f"{path}/{name}")
    )


def _decode_file_name(name: Column) -> Column:
    # Spark percent-encodes file names but not '+', which url_decode would decode as a space.
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _decode_binary_files(binary_files: DataFrame) -> DataFrame:
    """Decompress and decode binary files to text, with null content if decompression fails.

    Spark's text source would either fail on a corrupt compressed file or skip it silently.
    """

    def try_decompress(suffix: str, compressed: bytes | None) -> bytes | None:
        try:
            return compressed and DECOMPRESSORS[suffix](compressed)
        except (EOFError, OSError, ValueError, lzma.LZMAError, zlib.error):
            return None

    def decompress(suffixes: pa.Array, contents: pa.Array) -> pa.Array:
        return pa.array(
            map(try_decompress, suffixes.to_pylist(), contents.to_pylist()), pa.binary()
        )

    name = _decode_file_name(col("_metadata.file_name"))
    content = col("content")
    suffix = regexp_extract(name, r"\.[^.]*\z", 0)
    is_compressed = suffix.isin(*DECOMPRESSORS)
    decompressed = arrow_udf(decompress, "binary")(suffix, when(is_compressed, content))
    text = when(is_compressed, decompressed).otherwise(content).cast("string")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("MICROSECOND", unix_micros("modificationTime"), epoch)
    return binary_files.select(
        name.alias("file_name"),
        with_pushdown_barrier(text).alias("content"),
        modified_at.alias("modified_at"),
    )
