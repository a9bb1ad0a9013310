from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strainwise.llm.queries import SCHEMAS
from tests.helpers import make_arrow_table, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    mutate_text,
    random_text,
    split_on_whitespace,
)
from tests.llm.test_packing import count_gapless_sequences, expected_pieces


def write_data_dir(data_dir, docs: list[tuple], benchmark_rows: list[tuple]) -> str:
    for name, rows in (("documents", docs), ("benchmark", benchmark_rows)):
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, small_dir, tmp_path):
    rng = random.Random(13)
    duplicate_text, question, *bodies = (random_text(rng, 120) for _ in range(8))
    injected_texts = [
        *(f"{body}\nsubscribe to our letter" for body in bodies),
        *[duplicate_text] * 6,
        mutate_text(rng, duplicate_text, 1),
        f"{random_text(rng, 300)} {question}",
        # Synthetic spam.
        "FREE!! PRIZE!! CLICK!! " * 50,
    ]
    rows = [*enumerate(injected_texts, 1000), *EDGE_CASE_ROWS]
    docs = [tuple(row.values()) for row in read_table_rows(small_dir, "documents")]
    docs += [(doc_id, text, None, f"site {doc_id}", None) for doc_id, text in rows]

    pieces = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, docs, [(1, question)])
    ).collect()
    count_gapless_sequences(pieces, 1024)
    retained_edge_cases = {
        row for row in EDGE_CASE_ROWS if split_on_whitespace(row[1])
    } - {(9005, "ONE")}
    expected_rows = [
        *enumerate([injected_texts[0], *bodies[1:], duplicate_text], 1000),
        *retained_edge_cases,
    ]
    actual = [piece[:5] for piece in pieces if piece.doc_id not in range(1000)]
    assert to_multiset(actual) == to_multiset(expected_pieces(expected_rows, 1024))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_table_with_conflicting_column_names(
    spark, small_dir, name, stage
):
    docs = documents(spark, [], ", lang string, source string, n_chars bigint")
    result = stage(spark, docs, small_dir)
    assert result.collect() == []
    assert result.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
