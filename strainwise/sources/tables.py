"""Explicit schemas for the tables in a data directory.

Skipping schema inference saves one Spark job per read and keeps IDs such as ``007`` as strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FILES_SCHEMA = "file_name string, content string, modified_at timestamp_ntz"
SEQUENCES_SCHEMA = "seq_id string, header string, sequence string"
LINES_SCHEMA = "seq_id string, line_no int, sequence string"
KNOWNS_SCHEMA = f"{SEQUENCES_SCHEMA}, lineage string, collected_on date"
STAGED_SAMPLES_SCHEMA = (
    f"{SEQUENCES_SCHEMA}, instrument_id bigint, staged_at timestamp_ntz"
)
STAGED_LINES_SCHEMA = f"{LINES_SCHEMA}, staged_at timestamp_ntz"
STAGED_GENOMES_SCHEMA = (
    "seq_id string, sequence string, instrument_id bigint, staged_at timestamp_ntz"
)
REVISIONS_SCHEMA = (
    "revision_id bigint, seq_id string, sequence string, withdrawn boolean, "
    "revised_at timestamp_ntz"
)
REPORTS_SCHEMA = (
    "report_id bigint, seq_id string, collected_on date, location string, lineage string, "
    "reported_at timestamp_ntz"
)

SCHEMAS = {
    "known_files": FILES_SCHEMA,
    "known_genes": KNOWNS_SCHEMA,
    "known_genomes": "seq_id string, sequence string, collected_on date",
    "known_records": FILES_SCHEMA,
    "sample_files": FILES_SCHEMA,
    "sample_genomes": STAGED_GENOMES_SCHEMA,
    "sample_lines": STAGED_LINES_SCHEMA,
    "sample_metadata": REPORTS_SCHEMA,
    "sample_records": FILES_SCHEMA,
    "sample_revisions": REVISIONS_SCHEMA,
    "staged_samples": STAGED_SAMPLES_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def table_paths(data_dir: str, *table_names: str) -> list[str]:
    """Return the paths of the named tables, in the order given."""
    return [table_path(data_dir, name) for name in table_names]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from the data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in table_names]
