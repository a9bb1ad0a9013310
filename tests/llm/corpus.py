"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df, read_table_rows

VOCABULARY = [
    "".join(parts) for parts in product("bdfgklmnprst", "aeiouéñ", "lnrs", "aeo")
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_NAMES = (
    """row key id range number position digest node chunk bucket size rank hash lines
removed line_hash site part piece start length ids keep quality_score licenses shard slot n_lines
n_words component_id item_id _salt""".split()
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "ONE"),
    (9006, "non\u00a0breaking\u2003space, 日本語 and \U0001f600"),
    (-7, "a row with a negative id and more than five words"),
    (None, "a row without an id and with more than five words"),
    (None, None),
    (9007, "the very same row comes twice in this table"),
    (9007, "the very same row comes twice in this table"),
    (9008, "one id has this text"),
    (9008, "and also quite another one"),
]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=n_words))


def mutate_text(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions and deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choices(
            VOCABULARY, k=rng.randint(0, 1)
        )
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a documents DataFrame, adding a map column and one column per conflicting name."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_NAMES}
    extra_columns["a.map"] = create_map(lit(1), lit(2))
    return make_df(spark, rows, f"doc_id bigint, text string{extra_ddl}").withColumns(
        extra_columns
    )


def read_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
