"""Parquet staging tables of sequences or sequence lines, and the reader for all path arguments."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from strainwise.sources.results import open_result
from strainwise.sources.tables import SEQUENCES_SCHEMA
from strainwise.storage import exists, is_file, list_dir


def write_staged(
    df: DataFrame, path: str, append: bool = False, partition_by_id: bool = False
) -> None:
    """Write a staging table, failing if it already exists unless ``append`` is set.

    ``partition_by_id`` creates one partition per sequence, which only suits small tables.
    """
    writer = df.write.mode("append" if append else "errorifexists")
    # Jobs with the same attempt ID share a temporary directory. Use a random ID to avoid
    # committing files left behind by a killed job.
    writer = writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
    (writer.partitionBy("seq_id") if partition_by_id else writer).parquet(path)


def read_staged(
    spark: SparkSession, path: str, schema: str = SEQUENCES_SCHEMA
) -> DataFrame:
    """Read the current rows of a staging table, result table or stream output with a fixed schema.

    Raises if the path contains anything else, rather than returning an empty DataFrame.
    """
    target_schema = StructType.fromDDL(schema)
    if is_file(spark, path):
        return spark.read.schema(target_schema).parquet(path)
    df = read_current(spark, path, target_schema)
    required_cols = {target_schema.names[0], "sequence"}.intersection(
        target_schema.names
    )
    if missing_cols := required_cols.difference(df.columns):
        raise ValueError(
            f"the table at {path} lacks the columns {sorted(missing_cols)}"
        )
    null_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in target_schema
        if f.name not in df.columns
    }
    return df.withColumns(null_cols).select(*target_schema.names)


def read_current(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory, resolving versions, upserts and deletes. Pass ``schema`` to skip schema
    inference for plain Parquet files."""
    if exists(spark, f"{path}/checkpoint") and exists(spark, f"{path}/table"):
        path = f"{path}/table"
    if table := open_result(spark, path):
        return table.read()
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if not len(df._jdf.inputFiles()) and list_dir(spark, path, "[!_.]*"):
        raise ValueError(f"{path} holds neither Parquet files nor a result table")
    return df


def stream_staged(
    spark: SparkSession,
    path: str,
    schema: str = SEQUENCES_SCHEMA,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Stream existing and new files from a staging table with a fixed schema."""
    if is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    elif open_result(spark, path) or open_result(spark, f"{path}/table"):
        raise ValueError(
            f"rows of {path} get replaced, so stream a copy made by export_table"
        )
    return file_stream_reader(spark, files_per_trigger).schema(schema).parquet(path)


def file_stream_reader(spark: SparkSession, files_per_trigger: int) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark ignores files more
    than a week older than the newest one."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_trigger, maxFileAge="36500d"
    )
