from __future__ import annotations

import random
import re

import pytest

from strainwise.llm import decontamination, queries
from strainwise.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from tests.helpers import make_df, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_document_texts,
    random_text,
)

# These questions and the names in them are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {4} to the library. "
    "How much further does {0} walk than {1} in {2} days?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 2, "miles")
ITEMS = [
    (10, ORIGINAL),
    (11, ORIGINAL),
    (12, "Which river über flows nowhere?"),
    (13, "1 2, 3; Tom, Ann, Joe, 4 kg, 5 m, 6 h, Eve, Max, 7"),
    (14, None),
    (15, "yes"),
    (None, "an item without an id that is still worth finding in any document at all"),
]


def benchmark(spark, items=ITEMS):
    return make_df(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS doc_id"
    )


@pytest.mark.parametrize("filter_words", [1, decontamination.MAX_FILTER_WORDS])
def test_detects_verbatim_and_reparameterised_questions(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(10)
    contaminated = {
        f"{random_text(rng, 30_000)} {ORIGINAL}": (10, "verbatim"),
        ORIGINAL.upper().replace(" ", ",\n"): (10, "verbatim"),
        ORIGINAL.split(" than ")[0]: (10, "verbatim"),
        QUESTION_TEMPLATE.format("Mary Ann", "Émile", "12.5", "seven", "km"): (
            10,
            "reparameterised",
        ),
        "So: WHICH river ÜBER flows nowhere": (12, "verbatim"),
        ITEMS[-1][1]: (None, "verbatim"),
    }
    only_placeholders = "9 8, 7; Al, Bo, Cy, 1 g, 2 l, 3 h, Di, Ed, 4"
    clean = [random_text(rng, 500), ORIGINAL[:46], "yes", only_placeholders]
    rows = [*enumerate([*contaminated, *clean]), *EDGE_CASE_ROWS]
    report_df = contamination_report(documents(spark, rows), benchmark(spark))
    assert to_multiset(report_df.drop("coverage")) == to_multiset(
        (
            doc_id,
            text in contaminated,
            int(text in contaminated),
            *contaminated.get(text, (None, None)),
        )
        for doc_id, text in rows
    )


def test_flags_inconsistent_placeholder_values(spark):
    consistent = QUESTION_TEMPLATE.format("Carol", "Dan", 5, 5, "meters")
    texts = [
        consistent,
        consistent.replace("does Carol", "does Erin"),
        consistent.replace("in 5 days", "in 9 days"),
        consistent.replace("meters", "liters", 1),
        consistent.replace("Dan", "Carol"),
    ]
    matches_df = find_benchmark_matches(
        documents(spark, enumerate(texts)), benchmark(spark)
    )
    expected = [
        (0, "reparameterised", 1.0),
        *((n, "inconsistent", 1.0) for n in range(1, 5)),
    ]
    assert to_multiset(
        matches_df.select("key.doc_id", "kind", "coverage")
    ) == to_multiset(expected)


def test_drop_contaminated_filters_by_text_not_doc_id(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, ORIGINAL), (9008, ORIGINAL), (9008, ORIGINAL)]
    )
    cleaned_df = drop_contaminated(docs_df, benchmark(spark))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_query_matches_substring_search(spark, medium_dir):
    def normalise(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalise(row["text"]) for row in read_table_rows(medium_dir, "benchmark")]
    texts = [
        (doc_id, normalise(text)) for doc_id, text in read_document_texts(medium_dir)
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    actual_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert any(contaminated for _, contaminated in expected) and to_multiset(
        actual_df
    ) == to_multiset(expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert contamination_report(documents(spark, []), benchmark(spark)).collect() == []
    report_df = contamination_report(
        documents(spark, [(1, ORIGINAL)]), benchmark(spark, [])
    )
    assert to_multiset(report_df) == to_multiset([(1, False, 0, None, None, None)])
