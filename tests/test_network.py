"""Edit-distance joins and the graph algorithms behind the variant network."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from strainwise.operators import edit_join, graph, nearest, partitioning
from strainwise.plans import network, shared_sql
from strainwise.sources.tables import read_table
from tests import brute_force
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_df,
    mutate_sequence,
    random_bases,
    run_sql,
    sequences,
    read_sequences_by_id,
)

EDGE_SCHEMA = "a string, b string, distance bigint"


def build_expected_variant_graph(data_dir):
    seqs, counts = brute_force.variants(
        read_sequences_by_id(data_dir, "staged_samples")
    )
    return seqs, counts, brute_force.find_edges(seqs)


def generate_similar_sequences(
    seed: int, length: int, size: int, alphabet: str = "ACGT"
) -> dict[str, str]:
    """Generate a dense cluster of sequences, each one or two edits from one of the first eight."""
    rng = random.Random(seed)
    seqs = [random_bases(rng, length, alphabet)]
    while len(seqs) < size:
        seqs.append(
            mutate_sequence(rng, rng.choice(seqs[:8]), rng.randint(1, 2), alphabet)
        )
    return {f"{seed}-{i}": seq for i, seq in enumerate(dict.fromkeys(seqs))}


def generate_barcoded_sequences(size: int) -> dict[str, str]:
    """Generate sequences that differ in a short barcode, plus a few with edits elsewhere too."""
    rng = random.Random(5)
    prefix = random_bases(rng, 110)
    suffix = random_bases(rng, 90)
    seqs = [prefix + random_bases(rng, rng.randint(8, 9)) + suffix for _ in range(size)]
    seqs += [mutate_sequence(rng, seq, 2) for seq in seqs[:6]]
    return {f"tag-{i}": seq for i, seq in enumerate(dict.fromkeys(seqs))}


def generate_mixed_topology_edges() -> list[tuple[str, str, int]]:
    """Generate a long path in node ID order, a star, a dense subgraph and sparse random edges."""
    rng = random.Random(4)
    pairs = {(n, n + 1) for n in range(60)} | {(60, n) for n in range(61, 100)}
    pairs |= {tuple(sorted(rng.sample(range(90, 115), 2))) for _ in range(70)}
    pairs |= {tuple(sorted(rng.sample(range(200, 260), 2))) for _ in range(30)}
    return [(f"{a:03d}", f"{b:03d}", rng.randint(1, 2)) for a, b in sorted(pairs)]


@pytest.fixture
def small_chunks(many_partitions, monkeypatch):
    monkeypatch.setattr(graph, "CHUNK_EDGES", 60)


def test_spanning_forest(run, data_dir):
    expected = brute_force.spanning_forest(build_expected_variant_graph(data_dir)[2])
    assert_rows(run(network.minimum_spanning_forest), expected)


def test_shortest_paths_from_panel(run, data_dir):
    seqs, counts, edges = build_expected_variant_graph(data_dir)
    sources = [
        (variant_id, brute_force.distance(known_seq, seq), known_id)
        for known_id, known_seq in read_sequences_by_id(data_dir, "known_genes").items()
        for variant_id, seq in seqs.items()
        if brute_force.is_within(known_seq, seq, 2)
    ]
    shortest_paths = brute_force.shortest_paths(edges, sources)
    expected = [
        (v, counts[v], *shortest_paths.get(v, (None, None))[::-1]) for v in seqs
    ]
    assert_rows(run(network.mutation_steps_from_panel), expected)


def test_representative_sequences(run, data_dir):
    seqs, counts, _ = build_expected_variant_graph(data_dir)
    representatives, expected = [], []
    for variant_id in sorted(seqs, key=lambda v: (-counts[v], v)):
        candidates = (
            other
            for other in representatives
            if brute_force.is_within(seqs[other], seqs[variant_id], 2)
        )
        if (representative := next(candidates, variant_id)) == variant_id:
            representatives.append(variant_id)
        distance = brute_force.distance(seqs[representative], seqs[variant_id])
        expected.append((variant_id, counts[variant_id], representative, distance))
    assert_rows(run(network.representative_sequences), expected)


def test_match_files_against_backlog(run, data_dir):
    backlog = read_sequences_by_id(data_dir, "staged_samples")
    expected = []
    samples_sql = shared_sql.deduplicated_sequences("sample_files")
    for sample_id, seq in run_sql(
        data_dir, f"SELECT seq_id, sequence FROM {samples_sql}"
    )[1]:
        candidates = {
            k: other for k, other in backlog.items() if 2 * len(other) >= len(seq)
        }
        diff_pct, match_id = (
            brute_force.closest(candidates, seq) if candidates else (100, None)
        )
        if diff_pct <= 1:
            distance = brute_force.distance(backlog[match_id], seq)
            expected.append((sample_id, match_id, distance, diff_pct))
        else:
            expected.append((sample_id, None, None, None))
    assert_rows(run(network.match_files_against_backlog), expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_finds_all_pairs_in_oversized_buckets(spark, monkeypatch, max_edits):
    monkeypatch.setattr(edit_join, "MAX_BUCKET_ROWS", 40)
    seqs = generate_similar_sequences(1, 60, 150) | generate_similar_sequences(2, 5, 80)
    seqs |= generate_similar_sequences(3, 30, 80, "Aé") | generate_barcoded_sequences(
        120
    )
    pairs_df = edit_join.near_pairs(
        sequences(spark, seqs).toDF("id", "sequence"), max_edits
    )
    assert_rows(pairs_df, brute_force.find_edges(seqs, max_edits))


def test_buckets_of_short_reads_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "TILE_ROWS", 20)
    bucket_dfs = []
    original = edit_join._small_buckets
    monkeypatch.setattr(
        edit_join,
        "_small_buckets",
        lambda df: bucket_dfs.append(original(df)) or bucket_dfs[0],
    )
    rng = random.Random(9)
    reads = {seq: seq for seq in (random_bases(rng, 5) for _ in range(400))}
    pairs_df = edit_join.near_pairs(sequences(spark, reads).toDF("id", "sequence"), 2)
    assert_rows(pairs_df, brute_force.find_edges(reads))
    assert (
        bucket_dfs[0].groupBy("bucket", "seeks").count().agg(F.max("count")).first()[0]
        <= 40
    )


def test_short_variable_region_needs_few_bucket_splits(spark, monkeypatch):
    monkeypatch.setattr(edit_join, "MAX_BUCKET_ROWS", 150)
    monkeypatch.setattr(
        edit_join, "materialize", materialize_spy := Mock(wraps=edit_join.materialize)
    )
    pairs_df = edit_join.near_pairs(
        sequences(spark, generate_barcoded_sequences(200)).toDF("id", "sequence"), 2
    )
    assert_rows(pairs_df, brute_force.find_edges(generate_barcoded_sequences(200)))
    assert materialize_spy.call_count <= 3


@pytest.mark.parametrize("max_diff_pct", [0, 1, 2.5])
def test_percent_join_at_edit_threshold_boundaries(spark, monkeypatch, max_diff_pct):
    monkeypatch.setattr(edit_join, "MAX_BUCKET_ROWS", 30)
    clusters = [
        generate_similar_sequences(length, length, 36)
        for length in (1, 40, 99, 199, 299)
    ]
    join_sides = [
        [list(c.items())[subset] for c in clusters]
        for subset in (slice(24), slice(18, None))
    ]
    expected = [
        (
            left_id,
            right_id,
            brute_force.distance(left_seq, right_seq),
            brute_force.diff_pct(left_seq, right_seq),
        )
        for left_rows, right_rows in zip(*join_sides)
        for left_id, left_seq in left_rows
        for right_id, right_seq in right_rows
        if brute_force.diff_pct(left_seq, right_seq) <= max_diff_pct
    ]
    input_dfs = [
        make_df(spark, sum(side, []), "id string, sequence string")
        for side in join_sides
    ]
    assert_rows(edit_join.pairs_within_percent(*input_dfs, max_diff_pct), expected)


def test_spanning_forest_across_chunks(spark, small_chunks):
    forest_df = graph.minimum_spanning_forest(
        make_df(spark, generate_mixed_topology_edges(), EDGE_SCHEMA)
    )
    assert_rows(forest_df, brute_force.spanning_forest(generate_mixed_topology_edges()))


def test_shortest_paths_across_chunks(spark, small_chunks):
    sources = [
        ("000", 1, "y"),
        ("000", 1, "x"),
        ("110", 0, "z"),
        ("111", 2, "a"),
        ("lone", 0, "x"),
    ]
    paths_df = graph.multi_source_shortest_paths(
        make_df(spark, generate_mixed_topology_edges(), EDGE_SCHEMA),
        make_df(spark, sources, "node string, cost bigint, origin string"),
    )
    expected = brute_force.shortest_paths(generate_mixed_topology_edges(), sources)
    assert_rows(paths_df, [(node, *label) for node, label in expected.items()])


def test_greedy_selection_across_chunks(spark, small_chunks):
    dominated = set()
    for a, b, _ in generate_mixed_topology_edges():
        if a not in dominated:
            dominated.add(b)
    assert_rows(
        graph.find_dominated_nodes(
            make_df(spark, generate_mixed_topology_edges(), EDGE_SCHEMA)
        ),
        zip(dominated),
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (network.single_linkage_clusters, network.LINKED_CLUSTERS_SQL),
        (network.nearest_earlier_sample, network.NEAREST_EARLIER_SQL),
    ],
    ids=["clusters", "nearest_earlier"],
)
def test_query_matches_sql_with_broadcast_disabled(
    spark, medium_dir, many_partitions, monkeypatch, query, statement
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(query(spark, medium_dir), medium_dir, statement)


def test_approximate_neighbours_meet_recall_threshold(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VARIANTS", 64)
    seqs, _ = brute_force.variants(read_sequences_by_id(medium_dir, "staged_samples"))
    neighbours = defaultdict(list)
    for row in sorted(network.approx_nearest_samples(spark, medium_dir).collect()):
        assert (
            row.rank == len(neighbours[row.variant_id]) + 1
            and row.neighbour_id != row.variant_id
        )
        assert row.distance == brute_force.distance(
            seqs[row.variant_id], seqs[row.neighbour_id]
        )
        neighbours[row.variant_id].append((row.distance, row.neighbour_id))
    assert all(
        len(neighbours[v]) == 3 and neighbours[v] == sorted(set(neighbours[v]))
        for v in seqs
    )

    third_nearest_sql = f"""
        SELECT a.variant_id, min(levenshtein(a.sequence, b.sequence), 3)[3]
        FROM (FROM {shared_sql.VARIANTS} ORDER BY md5(variant_id) LIMIT 100) a
        JOIN {shared_sql.VARIANTS} b ON a.variant_id != b.variant_id GROUP BY ALL"""
    distance_limits = run_sql(medium_dir, third_nearest_sql)[1]
    hits = [
        distance <= limit
        for variant_id, limit in distance_limits
        for distance, _ in neighbours[variant_id]
    ]
    assert sum(hits) >= 0.85 * len(hits)


def test_approximate_neighbours_do_not_depend_on_row_order(
    spark, small_dir, monkeypatch, request
):
    monkeypatch.setattr(nearest, "BLOCK_VARIANTS", 16)
    samples_df = read_table(spark, small_dir, "staged_samples")
    expected = nearest.find_nearest_variants(samples_df).collect()
    request.getfixturevalue("many_partitions")
    assert_rows(
        nearest.find_nearest_variants(samples_df.orderBy(desc("seq_id"))), expected
    )


@pytest.mark.parametrize(
    ("samples", "expected"),
    [
        ({}, []),
        ({"a": "AC", "b": "AC"}, []),
        ({"a": "AC", "b": "", "c": None}, [("a", 1, "b", 2), ("b", 1, "a", 2)]),
    ],
)
def test_small_input_returns_all_other_variants_as_neighbours(spark, samples, expected):
    assert_rows(nearest.find_nearest_variants(sequences(spark, samples)), expected)
