from __future__ import annotations

import random

import duckdb
import pytest

from strainwise.llm import queries
from strainwise.llm.line_dedup import drop_boilerplate, remove_boilerplate
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents

SOURCE_COLUMN_DDL = ", source string"
ROWS = [
    (1, "first\nAccept cookies\n\nlocal menu", "a"),
    (2, "  Accept cookies\r\nsecond\n\nlocal menu\n", "a"),
    (3, "Accept cookies\nthird\nAccept cookies", "b"),
    (4, "Accept cookies", "c"),
    (5, "Accept cookies\nno site\nlocal menu", None),
    (6, "accept cookies\nlocal menu", "b"),
    (6, "accept cookies\nlocal menu", "b"),
    (None, "no id\nAccept cookies", "c"),
]


def test_removes_only_lines_meeting_distinct_site_threshold(spark):
    cleaned_df = remove_boilerplate(
        documents(spark, ROWS, SOURCE_COLUMN_DDL), min_sites=3
    )
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines", "lines")
    ) == to_multiset(
        [
            (1, "first\nAccept cookies\n\nlocal menu", 4, 0, "extra"),
            (2, "second\n\nlocal menu\n", 5, 1, "extra"),
            (3, "third", 3, 2, "extra"),
            (4, "", 1, 1, "extra"),
            (5, "no site\nlocal menu", 3, 1, "extra"),
            (6, "accept cookies\nlocal menu", 2, 0, "extra"),
            (6, "accept cookies\nlocal menu", 2, 0, "extra"),
            (None, "no id", 2, 1, "extra"),
        ]
    )


def test_drop_boilerplate_drops_emptied_rows_and_preserves_edge_cases(spark):
    docs_df = documents(
        spark, [*ROWS, *((*row, "d") for row in EDGE_CASE_ROWS)], SOURCE_COLUMN_DDL
    )
    cleaned_df = drop_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.dtypes == docs_df.dtypes
    rows = cleaned_df.collect()
    assert to_multiset(row[:2] for row in rows if row.source == "d") == to_multiset(
        EDGE_CASE_ROWS
    )
    assert {row.doc_id for row in rows if row.source != "d"} == {1, 2, 3, 5, 6, None}


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_uses_exact_counts_near_threshold(spark, sketch_bits):
    rng = random.Random(3)
    sites = {
        f"on {n} sites": set(rng.sample(range(900), n))
        for n in [5, *range(290, 311), 850]
    }
    rows = [
        (n, "\n".join(line for line in sites if n in sites[line]), f"s{n}")
        for n in range(900)
    ]
    cleaned_df = remove_boilerplate(
        documents(spark, rows, SOURCE_COLUMN_DDL), "source", 300, False, sketch_bits
    )
    remaining_lines = {
        line
        for row in cleaned_df.select("text").collect()
        for line in row.text.splitlines()
    }
    assert remaining_lines == {line for line in sites if len(sites[line]) < 300}


def test_removes_boilerplate_from_long_document(spark):
    unique_lines = [f"line {n}" for n in range(50_000)]
    rows = [(1, "footer", "a"), (2, "\nfooter\n".join(unique_lines), "b")]
    cleaned_df = drop_boilerplate(
        documents(spark, rows, SOURCE_COLUMN_DDL), min_sites=2
    )
    assert cleaned_df.where("doc_id = 2").first().text == "\n".join(unique_lines)


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_dir):
    actual_df = queries.texts_without_boilerplate(spark, medium_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        assert to_multiset(actual_df) == to_multiset(
            connection.sql(queries.CLEANED_TEXTS_SQL).fetchall()
        )
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_empty_table(spark):
    assert remove_boilerplate(documents(spark, [], SOURCE_COLUMN_DDL)).collect() == []
