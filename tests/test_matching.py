"""Tests for classification against hand-checked results and brute-force references."""

from __future__ import annotations

import random
import re
from datetime import date
from functools import cache
from itertools import product
from statistics import median_low

import pytest

from strainwise.operators import matching, panel
from strainwise.operators.evaluation import CANDIDATE_COSTS
from strainwise.operators.quality import find_mixed_samples
from strainwise.operators.surveillance import classify_early_or_late
from strainwise.plans import groups, models, streams, surveillance
from strainwise.plans import matching as plans
from tests import brute_force
from tests.awkward_tables import substitute_bases
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    random_bases,
    sequences,
    read_sequences_by_id,
    read_table_rows,
)

KNOWNS = [
    ("early", "ACGTACGTAC", date(2020, 2, 1)),
    ("late", "ACGTTCGTGC", date(2023, 2, 15)),
]
SAMPLES = {
    "s1": "ACGTACGTAC",
    "s2": "ACGTTCGTGA",
    "s3": "ACGTTCGTAC",
    "s4": "ACGTACGT",
    "s5": "ACGTTCGTGCGGGGGG",
}


@pytest.fixture
def knowns(spark):
    return make_df(spark, KNOWNS, "seq_id string, sequence string, collected_on date")


@pytest.fixture(params=["MAX_SHIPPED_KNOWNS", "MAX_SHIPPED_KNOWN_BYTES"])
def oversized_panel(request, monkeypatch):
    """Force every panel to exceed a broadcast limit and be split into multiple blocks."""
    monkeypatch.setattr(panel, request.param, 1)
    monkeypatch.setattr(panel, "BLOCK_KNOWNS", 2)


def genes_and_samples(data_dir):
    return read_sequences_by_id(data_dir, "known_genes"), read_sequences_by_id(
        data_dir, "staged_samples"
    )


def test_classify(spark, knowns):
    assert_rows(
        matching.classify(knowns, sequences(spark, SAMPLES)),
        [
            ("s1", "early", 0, 10, 0.0, 100.0),
            ("s2", "late", 1, 10, 10.0, 90.0),
            ("s3", "early", 1, 10, 10.0, 90.0),
            ("s4", "early", 2, 10, 20.0, 80.0),
            ("s5", "late", 6, 16, 37.5, 62.5),
        ],
    )


def test_closest_sample_breaks_ties_by_id(spark, knowns):
    closest = matching.closest_sample(
        matching.compare_all(knowns, sequences(spark, SAMPLES))
    )
    assert_rows(
        closest, [("early", "s1", 0, 10, 0.0, 100.0), ("late", "s2", 1, 10, 10.0, 90.0)]
    )


def test_closest_sample_ranks_by_percentage_not_raw_distance(spark):
    samples = sequences(spark, {"short": "AA", "long": "AAAAAAA"})
    pairs = matching.compare_all(sequences(spark, {"k": "AAAA"}), samples)
    assert matching.closest_sample(pairs).first().sample_id == "long"


def test_classify_early_or_late(spark, knowns):
    result = classify_early_or_late(knowns, sequences(spark, SAMPLES)).select(
        "sample_id", "closer_to"
    )
    assert_rows(result, zip(SAMPLES, ["early", "late", "tie", "early", "late"]))


def test_self_check_fails_below_full_similarity(knowns):
    pairs = matching.compare_knowns(knowns)
    matching.validate_self_similarity(pairs.filter("is_self"))
    with pytest.raises(matching.PanelSelfTestError, match="80.0"):
        matching.validate_self_similarity(pairs)


def expected_weighted(data_dir):
    knowns, samples = genes_and_samples(data_dir)
    for sample_id, sample in samples.items():
        costs = {
            k: brute_force.edit_matrix_last_row(seq, sample, (2, 3, 4))[-1]
            for k, seq in knowns.items()
        }
        for known_id, known in knowns.items():
            indels = brute_force.edit_matrix_last_row(known, sample, (1, 1, 2))[-1]
            is_min_cost = known_id == min(sorted(costs), key=costs.get)
            yield known_id, sample_id, costs[known_id], indels, is_min_cost


def expected_with_ties(knowns, samples, score_fn):
    for sample_id, sample in samples.items() if knowns else ():
        scores = {
            known_id: score_fn(known, sample) for known_id, known in knowns.items()
        }
        diff_pcts = {
            k: 100 * edits / max(length, 1) for k, (edits, length) in scores.items()
        }
        best = min(sorted(diff_pcts), key=diff_pcts.get)
        n_tied = list(diff_pcts.values()).count(diff_pcts[best])
        yield sample_id, best, scores[best][0], diff_pcts[best], n_tied


def expected_ambiguous(data_dir):
    def score(known, sample):
        pair = map(brute_force.ascii_upper, (known, sample))
        edits = brute_force.edit_matrix_last_row(
            *pair, agree=brute_force.may_be_same_base
        )[-1]
        return edits, max(len(known), len(sample))

    return expected_with_ties(*genes_and_samples(data_dir), score)


def test_weighted_edit_distance(run, data_dir):
    assert_rows(run(plans.weighted_edit_distance), expected_weighted(data_dir))


def test_classify_with_ambiguous_bases(run, data_dir):
    assert_rows(run(plans.classify_with_ambiguous_bases), expected_ambiguous(data_dir))


def best_stretch(known, sample):
    shorter, longer = sorted((sample, known), key=len)
    return min(brute_force.edit_matrix_last_row(shorter, longer, free_start=True)), len(
        shorter
    )


def read_non_empty_sequences(data_dir):
    return [
        {k: seq for k, seq in seqs.items() if seq}
        for seqs in genes_and_samples(data_dir)
    ]


def test_classify_partial_sequences(run, data_dir):
    expected = expected_with_ties(*read_non_empty_sequences(data_dir), best_stretch)
    assert_rows(run(plans.classify_partial_sequences), expected)


def test_mixed_lineage_samples_match_brute_force(run, data_dir):
    (knowns, samples), expected = read_non_empty_sequences(data_dir), []

    def find_best_knowns(seq, step):
        distances = {
            k: brute_force.prefix_distances(knowns[k][::step], seq[::step])
            for k in knowns
        }
        return [min((distances[k][n], k) for k in knowns) for n in range(len(seq))][
            ::step
        ]

    for sample_id, seq in samples.items() if knowns else ():
        if (
            distance_to_one := min(
                best_stretch(known, seq)[0] for known in knowns.values()
            )
        ) >= 4:
            splits = enumerate(
                zip(find_best_knowns(seq, 1), find_best_knowns(seq, -1)[1:]), 1
            )
            breakpoints = sorted(
                (x + y, pos, a, b) for pos, ((x, a), (y, b)) in splits if a != b
            )
            if breakpoints and breakpoints[0][0] <= min(
                distance_to_one - 4, len(seq) / 10
            ):
                edits, pos, left, right = median_low(
                    b for b in breakpoints if b[0] == breakpoints[0][0]
                )
                expected.append((sample_id, left, right, pos, distance_to_one, edits))
    assert_rows(run(plans.mixed_lineage_samples), expected)


def test_detected_breakpoints_reconstruct_recombinants(spark):
    x = random_bases(random.Random(7), 120)
    y = substitute_bases(x, *range(2, 120, 5))
    recombinants = {str(pos): x[:pos] + y[pos:] for pos in range(1, 120)}
    rows = find_mixed_samples(
        sequences(spark, {"x": x, "y": y}), sequences(spark, recombinants)
    ).collect()
    expected_ids = {
        pos
        for pos in recombinants
        if min(best_stretch(k, recombinants[pos])[0] for k in (x, y)) >= 4
    }
    assert {row.sample_id for row in rows} == expected_ids and len(expected_ids) > 80
    for sample_id, left, right, pos, _, distance_to_two in rows:
        assert (left, right, distance_to_two, x[:pos] + y[pos:]) == (
            "x",
            "y",
            0,
            recombinants[sample_id],
        )


def test_detects_synthetic_recombinant(spark):
    knowns = sequences(
        spark, {"x": "ACGTTGCAACGGTTCAGCAT", "y": "TCGATGAATCGCTTGAGGAA"}
    )
    samples = sequences(
        spark, {"mix": "ACGTTGCAACGCTTGAGGAA", "pure": "ACGTTGCAACGGTTCAGCAA"}
    )
    assert_rows(find_mixed_samples(knowns, samples, 3), [("mix", "x", "y", 10, 4, 0)])


def test_approximate_matches_are_within_one_percentage_point(run, data_dir):
    knowns, samples = genes_and_samples(data_dir)
    rows = run(plans.approx_classify).collect()
    match_by_sequence = {}
    assert sorted(row.sample_id for row in rows) == (sorted(samples) if knowns else [])
    for sample_id, known_id, diff_pct in rows:
        sample = samples[sample_id]
        min_diff_pct, _ = brute_force.closest(knowns, sample)
        assert diff_pct == brute_force.diff_pct(knowns[known_id], sample)
        assert diff_pct <= (min_diff_pct + 1 if min_diff_pct else 0)
        assert match_by_sequence.setdefault(sample, known_id) == known_id


def test_edit_scripts_transform_closest_known_into_sample(run, data_dir):
    knowns, samples = genes_and_samples(data_dir)
    rows = run(plans.edits_to_closest_known).collect()
    assert sorted(row.sample_id for row in rows) == (sorted(samples) if knowns else [])
    for sample_id, known_id, distance, cigar in rows:
        known, sample = knowns[known_id], samples[sample_id]
        assert known_id == brute_force.closest(knowns, sample)[1]
        assert re.fullmatch(r"([1-9]\d*([=XID])(?!\d+\2))*", cigar)
        ops = re.sub(r"(\d+)(\D)", lambda match: int(match[1]) * match[2], cigar)
        known_bases = [
            c for c, op in zip(known, ops.replace("I", ""), strict=True) if op != "D"
        ]
        sample_bases = [
            c for c, op in zip(sample, ops.replace("D", ""), strict=True) if op != "I"
        ]
        assert "".join(
            "X="[a == b] for a, b in zip(known_bases, sample_bases)
        ) == re.sub("[ID]", "", ops)
        assert (
            len(ops) - ops.count("=") == distance == brute_force.distance(known, sample)
        )


def min_cost_matches(data_dir, edit_costs):
    """Return each sample's lowest-cost (known ID, lineage, cost) and whether each label matches."""
    knowns, samples = genes_and_samples(data_dir)
    lineages = {
        row["seq_id"]: row["lineage"]
        for row in read_table_rows(data_dir, "known_genes")
    }
    reports = read_table_rows(data_dir, "sample_metadata")
    reports.sort(key=lambda row: (row["reported_at"], row["report_id"]))
    labels = {row["seq_id"]: row["lineage"] for row in reports}

    @cache
    def find_best_match(sample):
        costs = [
            (brute_force.edit_matrix_last_row(seq, sample, edit_costs)[-1], k)
            for k, seq in knowns.items()
        ]
        return min(costs)[1], lineages[min(costs)[1]], min(costs)[0]

    matches = {key: find_best_match(seq) for key, seq in samples.items() if knowns}
    labelled = [key for key in samples if labels.get(key) is not None]
    return matches, [
        key in matches and matches[key][1] == labels[key] for key in labelled
    ]


def test_tune_edit_costs(run, data_dir):
    cost_grid = [(c.insertion, c.deletion, c.substitution) for c in CANDIDATE_COSTS]
    outcomes = {costs: min_cost_matches(data_dir, costs)[1] for costs in cost_grid}
    n_correct = {costs: sum(is_correct) for costs, is_correct in outcomes.items()}
    best = max(n_correct, key=n_correct.get)
    total = len(outcomes[cost_grid[0]])
    assert_rows(
        run(surveillance.tune_edit_costs),
        [
            (*c, total, n, 100 * n / total if total else None, c == best)
            for c, n in n_correct.items()
        ],
    )


@pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "no_knowns_dir", "no_samples_dir"], indirect=True
)
def test_classify_with_tuned_costs(run, data_dir):
    trials = {
        costs: min_cost_matches(data_dir, costs) for costs in product((1, 2), repeat=3)
    }
    best = max(trials, key=lambda costs: sum(trials[costs][1]))
    expected = [(key, *match, *best) for key, match in trials[best][0].items()]
    assert_rows(run(models.classify_with_tuned_costs), expected)


def test_approximate_matches_agree_for_broadcast_and_blocked_panels(
    spark, medium_dir, monkeypatch
):
    knowns, samples = plans.read_genes_and_samples(spark, medium_dir)
    expected = matching.classify_approximately(
        knowns, samples, tolerance_pct=5
    ).collect()
    monkeypatch.setattr(panel, "MAX_SHIPPED_KNOWNS", 1)
    monkeypatch.setattr(panel, "BLOCK_KNOWNS", 3)
    assert_rows(
        matching.classify_approximately(knowns, samples, tolerance_pct=5), expected
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (plans.compare_all_pairs, plans.PAIR_SCORES_SQL),
        (plans.match_margins, plans.MATCH_MARGINS_SQL),
        (plans.compare_lines, plans.LINE_SCORES_SQL),
        (groups.group_signature_kmers, groups.SIGNATURE_KMERS_SQL),
        (models.panel_model_fit_transform, models.ROWS_WITH_MATCHES_SQL),
        (streams.stream_sequencer_run_summary, streams.SEQUENCER_RUNS_SQL),
        (streams.stream_join_matches_with_reports, streams.REPORTED_MATCHES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_oversized_panel_matches_sql(
    spark, awkward_dir, oversized_panel, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)


def test_oversized_panel_breaks_ties_across_blocks(spark, awkward_dir, oversized_panel):
    assert_rows(
        plans.weighted_edit_distance(spark, awkward_dir), expected_weighted(awkward_dir)
    )
    ambiguous = plans.classify_with_ambiguous_bases(spark, awkward_dir)
    assert_rows(ambiguous, expected_ambiguous(awkward_dir))


def test_oversized_panel_preserves_duplicate_rows(spark, knowns, oversized_panel):
    samples = make_df(spark, [("ACGTTCGTGA",)] * 3, "sequence string")
    assert_rows(
        panel.Panel.of(knowns).best(samples).select("known_id"), [("late",)] * 3
    )


def test_batching_preserves_extra_columns_and_null_sequences(
    spark, knowns, monkeypatch
):
    rng = random.Random(5)
    rows = [(n, random_bases(rng, n % 12) if n % 7 else None) for n in range(400)]
    samples = make_df(spark, rows, "n int, sequence string").selectExpr(
        "*",
        "timestamp_seconds(n) AS at",
        "array(n / 4.0, null) AS shares",
        "struct(n) AS nested",
    )
    expected = panel.Panel.of(knowns).best(samples, outer=True).collect()
    for setting, value in {
        "MAX_SHIPPED_KNOWNS": 1,
        "BLOCK_KNOWNS": 1,
        "BUNDLE_BYTES": 400,
    }.items():
        monkeypatch.setattr(panel, setting, value)
    assert sorted(panel.Panel.of(knowns).best(samples, outer=True).collect()) == sorted(
        expected
    )
