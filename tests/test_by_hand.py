"""Test reports on a small dataset against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from strainwise.operators import groups, lines, matching, quality, surveillance
from strainwise.sources.tables import LINES_SCHEMA, REPORTS_SCHEMA
from tests.awkward_tables import START
from tests.helpers import assert_rows, make_df, sequences

KNOWNS = [
    ("early", "AAAAAAAAAA", date(2020, 1, 1)),
    ("late", "AAAAAACCCC", date(2022, 1, 1)),
]
# Id, sequence, location and collection date. 2021-03-01 and 2021-03-08 were Mondays.
SAMPLES = [
    ("a", "AAAAAAAAAA", "north", date(2020, 1, 1)),
    ("b", "AAAAAAAACC", "north", date(2024, 1, 1)),
    ("c", "AAAAAAAAAA", "south", date(2021, 3, 1)),
    ("d", "AAAAAACCCC", "south", date(2021, 3, 7)),
    ("e", "AAAAAAACCC", "south", date(2021, 3, 8)),
    ("f", "AAAAAACCCC", "north", date(2021, 3, 17)),
    ("g", "AAAAAAAAAC", None, None),
]


@pytest.fixture
def knowns(spark):
    return make_df(spark, KNOWNS, "seq_id string, sequence string, collected_on date")


@pytest.fixture
def samples(spark):
    return sequences(spark, {seq_id: text for seq_id, text, *_ in SAMPLES})


@pytest.fixture
def reports(spark):
    rows = [
        (n, seq_id, day, location, None, START)
        for n, (seq_id, _, location, day) in enumerate(SAMPLES)
        if day
    ]
    superseded_report = (-1, "d", date(2019, 1, 1), "west", None, START)
    return make_df(spark, [*rows, superseded_report], REPORTS_SCHEMA)


def test_lines_are_scored_against_corresponding_reference_line(spark):
    lines_df = make_df(
        spark, [("s", 1, "ACGT"), ("s", 2, "TTAA"), ("s", 3, "G")], LINES_SCHEMA
    )
    assert_rows(
        lines.compare_lines(sequences(spark, {"k": "ACGTTT"}), lines_df, width=4),
        [
            ("k", "s", 1, 0, 4, 0.0, 100.0),
            ("k", "s", 2, 2, 4, 50.0, 50.0),
            ("k", "s", 3, 1, 1, 100.0, 0.0),
        ],
    )


def test_similarity_group_sizes_and_difference_stats(knowns, samples):
    assert_rows(
        groups.similarity_groups(matching.classify(knowns, samples, "sequence")),
        [("early", 4, 3, 0.0, 7.5, 20.0), ("late", 3, 2, 0.0, 10 / 3, 10.0)],
    )


def test_weekly_breakdown(knowns, samples, reports):
    assert_rows(
        surveillance.group_breakdown(matching.classify(knowns, samples), reports),
        [
            ("north", date(2019, 12, 30), "early", 1, 100.0),
            ("north", date(2021, 3, 15), "late", 1, 100.0),
            ("north", date(2024, 1, 1), "early", 1, 100.0),
            ("south", date(2021, 3, 1), "early", 1, 50.0),
            ("south", date(2021, 3, 1), "late", 1, 50.0),
            ("south", date(2021, 3, 8), "late", 1, 100.0),
            (None, None, "early", 1, 100.0),
        ],
    )


def test_first_detections(knowns, samples, reports):
    assert_rows(
        surveillance.first_detections(matching.classify(knowns, samples), reports),
        [
            ("early", "north", 2, date(2020, 1, 1), date(2024, 1, 1), "a", 0),
            (
                "early",
                "south",
                1,
                date(2021, 3, 1),
                date(2021, 3, 1),
                "c",
                366 + 31 + 28,
            ),
            ("late", "south", 2, date(2021, 3, 7), date(2021, 3, 8), "d", 0),
            ("late", "north", 1, date(2021, 3, 17), date(2021, 3, 17), "f", 10),
        ],
    )


def test_takeover_is_not_flagged_when_followed_by_tie(knowns, samples, reports):
    assert_rows(
        surveillance.late_strain_takeover(
            surveillance.classify_early_or_late(knowns, samples), reports
        ),
        [
            ("north", date(2020, 1, 1), 1, 0, 0, False),
            ("north", date(2021, 3, 1), 0, 1, 0, False),
            ("north", date(2024, 1, 1), 0, 0, 1, False),
            ("south", date(2021, 3, 1), 1, 2, 0, True),
        ],
    )


def test_divergence_rate_is_edits_per_year(knowns, samples, reports):
    rates = surveillance.divergence_rates(knowns, samples, reports)
    assert_rows(rates, [("north", 2, 0.5, 0.0), ("south", 1, None, None)])


def test_quality_profile(spark):
    texts = {"a": "GGcaNNNRY-?NT", "b": "AU", "c": "", "d": None}
    assert_rows(
        quality.quality_profile(sequences(spark, texts)),
        [
            ("a", 13, 4, 2, 1, 1, 3, 60.0, "dna"),
            ("b", 2, 0, 0, 0, 0, 0, 0.0, "rna"),
            ("c", 0, 0, 0, 0, 0, 0, None, "unknown"),
            ("d", *[None] * 8),
        ],
    )
