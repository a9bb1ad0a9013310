"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import inspect
import pkgutil
import random
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib import import_module
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from strainwise import plans
from strainwise.sources.tables import SCHEMAS, table_path
from tests import brute_force

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


@dataclass(frozen=True)
class Collected:
    """A collected query result that exposes ``columns`` and ``collect()`` like a DataFrame."""

    columns: list[str]
    rows: list[Row]

    def collect(self) -> list[Row]:
        return self.rows


def discover_plans() -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return every public ``(spark, data_dir) -> DataFrame`` function in the plans package."""
    signature = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}
    return [
        function
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_") and function.__annotations__ == signature
    ]


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def sequences(spark: SparkSession, sequences_by_id: dict[str, str | None]) -> DataFrame:
    return make_df(spark, sequences_by_id.items(), "seq_id string, sequence string")


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def write_files(output_dir: Path, contents: dict[str, str]) -> str:
    output_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_sequences_by_id(data_dir: str, table_name: str) -> dict[str, str]:
    """Return a table's non-null sequences, keyed by sequence ID."""
    rows = read_table_rows(data_dir, table_name)
    return {
        row["seq_id"]: row["sequence"] for row in rows if row["sequence"] is not None
    }


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        # DuckDB's built-in levenshtein counts bytes, which is incorrect for non-ASCII text.
        connection.create_function(
            "by_code_point", brute_force.distance, [str, str], int
        )
        connection.execute(
            """CREATE MACRO levenshtein(a, b) AS if(
                strlen(a || b) = length(a || b), system.levenshtein(a, b), by_code_point(a, b))"""
        )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_rows(actual: DataFrame | Collected, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a 1e-9 tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    assert actual_rows == [
        tuple(map(approx_if_float, row)) for row in sorted(expected, key=sort_key)
    ]


def assert_matches_sql(
    actual: DataFrame | Collected, data_dir: str, statement: str
) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert actual.columns == columns
    assert_rows(actual, rows)


def random_bases(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def mutate_sequence(
    rng: random.Random, sequence: str, n_edits: int, alphabet: str = "ACGT"
) -> str:
    """Apply up to ``n_edits`` random substitutions, insertions and deletions to a sequence."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(sequence))
        n_deleted, n_inserted = rng.choice([(1, 1), (1, 1), (1, 0), (0, 1)])
        sequence = (
            sequence[:pos]
            + random_bases(rng, n_inserted, alphabet)
            + sequence[pos + n_deleted :]
        )
    return sequence
