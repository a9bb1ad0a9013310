"""Test whole-genome queries against brute-force results and a known tree topology."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

import pytest

from strainwise.operators.genomes import sketch_similarity
from strainwise.operators.phylogeny import build_phylogenetic_tree
from strainwise.plans import genomes, streams
from strainwise.sources.tables import SCHEMAS, read_tables
from tests import brute_force
from tests.awkward_tables import substitute_bases
from tests.helpers import (
    assert_rows,
    make_df,
    random_bases,
    sequences,
    read_sequences_by_id,
    read_table_rows,
)

# Brute force over 30,000 bases takes seconds per pair, so most checks use shorter genomes.
short_genomes = pytest.mark.parametrize(
    "data_dir", ["awkward_dir", "no_knowns_dir", "no_samples_dir"], indirect=True
)


def read_knowns_and_samples(data_dir):
    return (read_sequences_by_id(data_dir, name) for name in genomes.GENOMES)


def test_closest_known_genome(run, data_dir):
    (knowns, samples), expected = read_knowns_and_samples(data_dir), []
    for sample_id, sample in samples.items() if knowns else ():
        diff_pct, known_id = brute_force.closest(knowns, sample)
        known = knowns[known_id]
        distance = brute_force.distance(known, sample)
        max_length = max(len(known), len(sample))
        expected.append(
            (sample_id, known_id, distance, max_length, diff_pct, 100 - diff_pct)
        )
    assert_rows(run(genomes.classify_whole_genomes), expected)


def test_closest_genome_per_known(run, data_dir):
    (knowns, samples), expected = read_knowns_and_samples(data_dir), []
    for known_id, known in knowns.items() if samples else ():
        diff_pct, sample_id = min(
            (brute_force.diff_pct(known, samples[s]), s) for s in samples
        )
        sample = samples[sample_id]
        distance = brute_force.distance(known, sample)
        max_length = max(len(known), len(sample))
        expected.append(
            (known_id, sample_id, distance, max_length, diff_pct, 100 - diff_pct)
        )
    assert_rows(run(genomes.closest_genome_per_known), expected)


@short_genomes
def test_streaming_early_or_late_classification(run, data_dir):
    (knowns, samples), expected = read_knowns_and_samples(data_dir), []
    for sample_id, sample in samples.items() if knowns else ():
        early, late = (
            brute_force.diff_pct(knowns[name], sample) for name in ("g2", "g1")
        )
        label = "early" if early < late else "late" if late < early else "tie"
        expected.append((sample_id, early, late, label))
    assert_rows(run(streams.stream_genomes_early_or_late), expected)


def test_gene_locations(run, data_dir):
    genes = {
        key: text
        for key, text in read_sequences_by_id(data_dir, "known_genes").items()
        if text
    }
    expected = []
    for sample_id, genome in read_sequences_by_id(data_dir, "sample_genomes").items():
        matches = []
        for known_id, gene in genes.items() if genome else ():
            row = brute_force.edit_matrix_last_row(gene, genome, free_start=True)[1:]
            matches.append(
                (
                    100 * min(row) / len(gene),
                    known_id,
                    min(row),
                    row.index(min(row)) + 1,
                )
            )
        expected += [
            (sample_id, *match[1:], match[0], match == min(matches))
            for match in matches
        ]
    assert_rows(run(genomes.locate_genes_in_genomes), expected)


def test_sketch_similarity_approximates_exact_jaccard(run, data_dir):
    knowns, samples = (
        {
            key: brute_force.kmers(brute_force.ascii_upper(text), 21)
            for key, text in sequences_by_id.items()
        }
        for sequences_by_id in read_knowns_and_samples(data_dir)
    )
    rows = run(genomes.approx_genome_similarity).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (s, k) for s in samples for k in knowns
    )
    for sample_id, known_id, jaccard in rows:
        sample_kmers = samples[sample_id]
        known_kmers = knowns[known_id]
        exact = len(sample_kmers & known_kmers) / max(
            len(sample_kmers | known_kmers), 1
        )
        assert jaccard == pytest.approx(exact, abs=0 if exact in (0, 1) else 0.02)


def test_identical_kmer_sets_have_jaccard_one_with_small_sketch(spark, awkward_dir):
    similarity_df = sketch_similarity(
        *read_tables(spark, awkward_dir, *genomes.GENOMES), sketch_size=16
    )
    assert (
        similarity_df.filter("sample_id = 'lower' AND known_id = 'g2'").first().jaccard
        == 1
    )


def path_from_root(tree, node_id):
    return [*path_from_root(tree, tree[node_id].parent_id), node_id] if node_id else []


def test_tree_spans_all_genomes(run, data_dir):
    knowns, samples = read_knowns_and_samples(data_dir)
    rows = run(genomes.genome_phylogeny).collect()
    tree = {row.node_id: row for row in rows}
    observed = [("known", key) for key in knowns] + [
        ("sample", key) for key in samples if knowns
    ]
    assert sorted(row[2:4] for row in rows if row.kind != "ancestor") == sorted(
        observed
    )
    placed = [row for row in rows if row.is_placed]
    assert len(tree) == len(rows) and sum(
        row.parent_id is None for row in placed
    ) == bool(knowns)
    for row in placed:
        lineage = [tree[node_id] for node_id in path_from_root(tree, row.node_id)]
        late_lineage = [node for node in lineage if node.leads_to_late]
        assert (
            row.depth == len(lineage) - 1
            and late_lineage == lineage[: len(late_lineage)]
        )
        assert row.shared_with_late == late_lineage[-1].n_edits


def test_tree_places_masked_and_truncated_genomes(results, awkward_dir):
    rows = results(genomes.genome_phylogeny)[awkward_dir].result().collect()
    tree = {row.node_id: row for row in rows}
    lineage = [
        "known g2",
        "sample one step",
        "sample copy",
        "ancestor 3 of sample four steps",
    ]
    lineage += ["sample four steps", "known g1"]
    assert path_from_root(tree, "known g1") == lineage
    assert {row.node_id for row in rows if row.leads_to_late} == set(lineage)
    assert path_from_root(tree, "sample g1")[1:3] == [
        "sample one step",
        "sample side branch",
    ]
    assert (
        tree["sample masked"].parent_id,
        tree["sample cut short"].parent_id,
    ) == tuple(lineage[2:4])
    unplaced = {
        row.seq_id: (row.parent_id, row.branch_length)
        for row in rows
        if not row.is_placed
    }
    assert unplaced == dict.fromkeys(["g3", "unrelated", "tiny", "empty"], (None, None))


def test_branch_lengths_include_clustered_substitutions_and_indels(spark):
    root = random_bases(random.Random(8), 6_000)
    with_deletion = root[:2000] + root[2300:]
    samples = {
        "pairs": substitute_bases(root, 500, 502, 900, 901),
        "ends": substitute_bases(root, 2, 5_999),
        "deleted": with_deletion,
        "deleted and inserted": with_deletion[:4000] + "GATTACA" + with_deletion[4000:],
        "uncalled": root[40:3000] + "N" * 250 + root[3200:-70],
    }
    knowns = make_df(
        spark, [("root", root, date(2020, 2, 1))], SCHEMAS["known_genomes"]
    )
    tree = build_phylogenetic_tree(knowns, sequences(spark, samples))
    assert_rows(
        tree.filter("kind != 'known'").select("seq_id", "parent_id", "branch_length"),
        [
            ("pairs", "known root", 4),
            ("ends", "known root", 2),
            ("deleted", "known root", 300),
            ("deleted and inserted", "sample deleted", 7),
            ("uncalled", "known root", 0),
        ],
    )


def test_late_reference_counts_all_edits_except_trimmed_ends(results, small_dir):
    rows = results(genomes.genome_phylogeny)[small_dir].result().collect()
    sorted_knowns = sorted(
        read_table_rows(small_dir, "known_genomes"), key=lambda row: row["collected_on"]
    )
    root, late = (row["sequence"] for row in sorted_knowns)
    n_edits = max(row.n_edits for row in rows if row.kind == "known")
    semi_global_distance = min(
        brute_force.edit_matrix_last_row(late, root, free_start=True)
    )
    assert semi_global_distance <= n_edits <= brute_force.distance(root, late)


def test_tree_is_exact_without_recurrent_substitutions(spark):
    rng = random.Random(6)
    unused_positions = iter(range(20, 9_000, 25))
    root = random_bases(rng, 9_000)
    mutation_sets = [frozenset()]
    for _ in range(100):
        mutation_sets.append(
            rng.choice(mutation_sets)
            | {next(unused_positions) for _ in range(rng.randint(0, 3))}
        )
    sampled = {f"s{i}": mutations for i, mutations in enumerate(mutation_sets[::2])}
    rows = build_phylogenetic_tree(
        make_df(spark, [("root", root, date(2020, 2, 1))], SCHEMAS["known_genomes"]),
        sequences(
            spark,
            {
                key: substitute_bases(root, *mutations)
                for key, mutations in sampled.items()
            },
        ),
    ).collect()
    tree = {row.node_id: row for row in rows}
    for a, b in combinations(sampled, 2):
        path_nodes = set(path_from_root(tree, f"sample {a}")) ^ set(
            path_from_root(tree, f"sample {b}")
        )
        assert sum(tree[node].branch_length for node in path_nodes) == len(
            sampled[a] ^ sampled[b]
        )
