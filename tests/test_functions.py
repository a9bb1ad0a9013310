"""Test column expressions and their registered SQL functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, levenshtein, transform

from strainwise.functions import bases, batches, distance, text
from strainwise.functions.distance import EditCosts
from strainwise.functions.sql import register_sql_functions
from strainwise.operators.kmers import decode_kmer, to_kmers
from strainwise.operators.matching import with_score_columns
from strainwise.operators.records import tokenize_records
from tests.helpers import assert_rows, make_df, mutate_sequence, random_bases, sequences

PAIRS_SCHEMA = "a string, b string"


def values(spark, column, *rows):
    return [
        row[0] for row in make_df(spark, rows, PAIRS_SCHEMA).select(column).collect()
    ]


def test_edit_distance_matches_builtin_levenshtein_across_slices(spark, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 2_000)
    rng = random.Random(3)
    texts = [random_bases(rng, rng.randint(0, 150), "ACGTé😀") for _ in range(200)]
    rows = [(a, mutate_sequence(rng, a, 9)) for a in texts] + [
        ("A", None),
        (None, None),
        ("", ""),
    ]
    actual_col = distance.edit_distance("a", "b")
    expected_col = levenshtein("a", "b")
    assert values(spark, actual_col, *rows) == values(spark, expected_col, *rows)


def test_scores_of_empty_and_null_text(spark):
    rows = [("", ""), ("", "AC"), ("AAAA", "AAAAAAA"), ("a", "A"), (None, "A")]
    assert_rows(
        with_score_columns(make_df(spark, rows, PAIRS_SCHEMA), "a", "b"),
        [
            ("", "", 0, 0, 0.0, 100.0),
            ("", "AC", 2, 2, 100.0, 0.0),
            ("AAAA", "AAAAAAA", 3, 7, 300 / 7, 400 / 7),
            ("a", "A", 1, 1, 100.0, 0.0),
            (None, "A", None, None, None, None),
        ],
    )


def test_distance_thresholds_are_inclusive(spark):
    rows = ("A" * 200, "A" * 198), ("A" * 199, "A" * 197), ("", ""), ("A", "CCC")
    pct_bounded_distance = distance.edit_distance_within("a", "b", max_diff_pct=1)
    assert values(spark, pct_bounded_distance, *rows) == [2, None, 0, None]
    assert values(spark, distance.edit_distance_within("a", "b", 2), *rows) == [
        2,
        2,
        0,
        None,
    ]


@pytest.mark.parametrize(
    ("costs", "expected"),
    [
        (EditCosts(), [0, 1, 1, 1, 2, 3]),
        (EditCosts(2, 3, 4), [0, 2, 3, 4, 5, 6]),
        (distance.INDELS_ONLY, [0, 1, 1, 2, 2, 3]),
    ],
)
def test_weighted_distance_depends_on_direction(spark, costs, expected):
    sources = ["ACGT", "ACGT", "ACGTA", "ACGT", "ACGT", ""]
    targets = ["ACGT", "ACGTA", "ACGT", "AGGT", "CGTA", "ACG"]
    column = distance.weighted_edit_distance("a", "b", costs)
    assert values(spark, column, *zip(sources, targets)) == expected


@pytest.mark.parametrize("costs", [(-1, 1, 1), (1, -1, 1), (1, 1, -1), (1, 1, 0.5)])
def test_rejects_invalid_edit_costs(costs):
    with pytest.raises(ValueError, match="edit costs"):
        EditCosts(*costs)


def test_edit_scripts_keep_gaps_contiguous(spark):
    rows = (
        ("", ""),
        ("AC", ""),
        ("", "AC"),
        ("ACGT", "AGGT"),
        ("GGACTCAGG", "GGAAGG"),
        (None, ""),
    )
    expected = ["", "2D", "2I", "1=1X2=", "3=3D3=", None]
    assert values(spark, distance.edit_script("a", "b"), *rows) == expected


def test_sql_functions(spark):
    register_sql_functions(spark)
    row = spark.sql(
        """SELECT percent_difference(edit_distance('ACG', 'AC'), 3), percent_similarity(1, 8),
            percent_similarity(0, 0), percent_difference(NULL, 1), percent_similarity(1, NULL)"""
    ).first()
    assert tuple(row) == (100 / 3, 87.5, 100.0, None, None)


def test_line_splitting(spark):
    texts = ["", "\n", "a", "a\r\nb\rc\n", "a\n\n", "a b\x85", None]
    expected = [[], [""], ["a"], ["a", "b", "c"], ["a", ""], ["a b\x85"], None]
    assert values(spark, text.split_lines("a"), *zip(texts)) == expected


def test_sequence_id_strips_only_last_extension(spark):
    file_names = zip(["a.txt", "b c.v1.fasta", "007", "end."])
    assert values(spark, text.sequence_id("a"), *file_names) == [
        "a",
        "b c.v1",
        "007",
        "end",
    ]


def test_reverse_complement(spark):
    column = bases.reverse_complement(bases.normalize_dna(col("a")))
    assert values(spark, column, ("aacguRKBDN-ß",)) == ["ß-NHVMYACGTT"]


def test_kmer_codes_round_trip(spark):
    df = sequences(spark, {"a": "AAAACNTTTa", "b": "AC", "c": None})
    decoded_kmers = transform("kmers", lambda code: decode_kmer(code, 3))
    expected = [("a", ["AAA", "AAC", "TTT"]), ("b", []), ("c", [])]
    assert_rows(to_kmers(df, 3).select("seq_id", decoded_kmers), expected)
    with pytest.raises(ValueError, match="k must lie"):
        to_kmers(df, 25)


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        ({}, ["/gene", "i̇x", "οδος", "12"]),
        ({"lowercase": False, "pattern": " "}, ['/Gene="İX"', "ΟΔΟΣ", "12"]),
        ({"gaps": False, "pattern": r"\d*"}, ["12"]),
    ],
)
def test_tokenizer_settings(spark, settings, expected):
    records = make_df(
        spark, [("r", ' /Gene="İX" ΟΔΟΣ 12')], "file_name string, content string"
    )
    assert tokenize_records(records, **settings).first().tokens == expected
