"""Tests for group centres, alignments and estimates against brute-force references."""

from __future__ import annotations

from collections import defaultdict
from statistics import mean

import pytest

from strainwise.operators.alignment import GAP, group_alignment
from strainwise.operators.centres import medoid_groups
from strainwise.plans import groups, surveillance
from strainwise.plans.matching import read_genes_and_samples
from tests import brute_force
from tests.helpers import assert_rows, sequences, read_sequences_by_id, read_table_rows


def members_by_centre(centres, samples):
    members = defaultdict(list)
    for sample in samples.values() if centres else ():
        members[brute_force.closest(centres, sample)[1]].append(sample)
    return members


def test_approx_quantiles_are_within_rank_tolerance(run, data_dir):
    knowns = read_sequences_by_id(data_dir, "known_genes")
    members = members_by_centre(
        knowns, read_sequences_by_id(data_dir, "staged_samples")
    )
    rows = run(groups.approx_group_diff_quantiles).collect()
    assert {row.known_id: row.n_samples for row in rows} == {
        k: len(m) for k, m in members.items()
    }
    for known_id, size, *estimates in rows:
        values = sorted(
            brute_force.diff_pct(knowns[known_id], m) for m in members[known_id]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_refined_centres_match_brute_force(run, data_dir):
    centres = read_sequences_by_id(data_dir, "known_genes")
    samples = read_sequences_by_id(data_dir, "staged_samples")
    for _ in range(5):
        clusters = members_by_centre(centres, samples)
        centres |= {
            centre_id: brute_force.consensus(members)
            for centre_id, members in clusters.items()
        }
    final_clusters = members_by_centre(centres, samples)
    diff_pcts = {
        k: [brute_force.diff_pct(centres[k], seq) for seq in final_clusters[k]]
        for k in centres
    }
    assert_rows(
        run(groups.refine_group_centres),
        [
            (k, centres[k], len(diffs), mean(diffs) if diffs else None)
            for k, diffs in diff_pcts.items()
        ],
    )


def test_farthest_first_matches_brute_force(run, data_dir):
    panel = read_sequences_by_id(data_dir, "known_genes")
    expected = []
    variants, counts = brute_force.variants(
        read_sequences_by_id(data_dir, "staged_samples")
    )
    candidates = [
        v
        for v, seq in variants.items()
        if seq and set(seq) <= set("ACGT") and counts[v] > 1
    ]
    while panel and candidates and len(expected) < 5:
        min_diffs = {
            v: brute_force.closest(panel, variants[v])[0] for v in sorted(candidates)
        }
        farthest = max(min_diffs, key=min_diffs.get)
        if min_diffs[farthest] == 0:
            break
        expected.append(
            (len(expected) + 1, farthest, counts[farthest], min_diffs[farthest])
        )
        panel[f"pick {farthest}"] = variants[farthest]
    assert_rows(run(groups.extend_panel_farthest_first), expected)


@pytest.mark.parametrize("data_dir", ["small_dir", "awkward_dir"], indirect=True)
def test_learned_groups_outperform_most_frequent_variants(run, data_dir):
    samples = read_sequences_by_id(data_dir, "staged_samples")
    variants, counts = brute_force.variants(samples)
    result = run(groups.learn_similarity_groups)
    centres = {row.centre_id: variants[row.centre_id] for row in result.collect()}
    expected = [
        (key, *brute_force.closest(centres, seq)[::-1]) for key, seq in samples.items()
    ]
    assert len(centres) == 10
    assert_rows(result, expected)

    most_frequent = {
        v: variants[v] for v in sorted(variants, key=lambda v: (-counts[v], v))[:10]
    }
    baseline = sum(
        brute_force.closest(most_frequent, seq)[0] for seq in samples.values()
    )
    assert sum(diff_pct for *_, diff_pct in expected) < baseline


def test_learned_groups_do_not_depend_on_partitioning(spark, small_dir, request):
    expected = groups.learn_similarity_groups(spark, small_dir).collect()
    request.getfixturevalue("many_partitions")
    assert_rows(groups.learn_similarity_groups(spark, small_dir), expected)


def test_medoid_search_adds_candidates_until_convergence(spark):
    common = {
        f"{n}-{copy}": "A" * 39 + end
        for n, end in enumerate("ACGT")
        for copy in range(3)
    }
    distant = {f"{base}-{copy}": base * 40 for base in "CGT" for copy in range(2)}
    result = medoid_groups(sequences(spark, common | distant), k=4, n_challengers=1)
    assert {"C-0", "G-0", "T-0"} < {row.centre_id for row in result.collect()}


@pytest.mark.parametrize(
    "samples", [{}, {"a": "AC"}, {"a": "AC", "b": "AC", "c": "", "d": None}]
)
def test_each_variant_is_a_centre_when_fewer_than_k(spark, samples):
    result = medoid_groups(sequences(spark, samples))
    expected = {"a": "a", "b": "a", "c": "c"}
    assert_rows(
        result, [(key, expected[key], 0.0) for key in samples if key in expected]
    )


def test_padded_and_sparse_alignments_preserve_all_bases(spark, run, data_dir):
    knowns, samples = (
        read_sequences_by_id(data_dir, name)
        for name in ("known_genes", "staged_samples")
    )
    sparse_rows = {
        row.sample_id: row for row in run(groups.group_multiple_alignment).collect()
    }
    rows = group_alignment(
        *read_genes_and_samples(spark, data_dir), padded=True
    ).collect()
    assert sorted(row.sample_id for row in rows) == (sorted(samples) if knowns else [])
    aligned_knowns = {}
    for row in rows:
        assert row.known_id == brute_force.closest(knowns, samples[row.sample_id])[1]
        assert (
            aligned_knowns.setdefault(row.known_id, row.aligned_known)
            == row.aligned_known
        )
        assert row.aligned_known.replace(GAP, "") == knowns[row.known_id]
        assert row.aligned.replace(GAP, "") == samples[row.sample_id]

        sparse_row = sparse_rows[row.sample_id]
        aligned_bases = iter(sparse_row.aligned)
        columns = [
            GAP if base == GAP else next(aligned_bases) for base in row.aligned_known
        ]
        for _, bases, first_column in sparse_row.insertions:
            columns[first_column - 1 : first_column - 1 + len(bases)] = bases
        assert ("".join(columns), sparse_row.n_columns) == (
            row.aligned,
            len(row.aligned),
        )
        assert len(sparse_row.aligned) == len(knowns[row.known_id])


def test_shared_insertions_align_to_same_columns(spark):
    samples = {
        "a": "ACGTTTCAGGAC",
        "b": "ACGTTTCAGGAG",
        "c": "ACGTCAGGAC",
        "d": "ACGCAACNN",
    }
    knowns = sequences(spark, {"k": "ACGCAGGAC"})
    aligned = group_alignment(knowns, sequences(spark, samples), padded=True)
    assert_rows(
        aligned.filter("sample_id != 'd'").select("aligned", "aligned_known"),
        [
            (row, "ACG...CAGGAC")
            for row in ("ACGTTTCAGGAC", "ACGTTTCAGGAG", "ACGT..CAGGAC")
        ],
    )


def test_diversity_estimates_are_close_to_exact_counts(run, data_dir):
    seqs_by_month = defaultdict(list)
    for row in read_table_rows(data_dir, "staged_samples"):
        if row["sequence"] is not None:
            seqs_by_month[row["staged_at"].date().replace(day=1)].append(
                row["sequence"]
            )
    rows = sorted(run(surveillance.approx_sequence_diversity).collect())
    cumulative_kmers = set()
    assert [row[:2] for row in rows] == sorted(
        (month, len(seqs)) for month, seqs in seqs_by_month.items()
    )
    for month, _, *estimates in rows:
        kmers = set().union(
            *(brute_force.kmers(seq, 21) for seq in seqs_by_month[month])
        )
        cumulative_kmers |= kmers
        exact = [len(set(seqs_by_month[month])), len(kmers), len(cumulative_kmers)]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)
