"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import operator
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np

# The IUPAC nucleotide codes that can represent each base.
CODES_OF_BASE = {"A": "ARWMDHVN", "C": "CYSMBHVN", "G": "GRSKBDVN", "T": "TUYWKBDHN"}


def edit_matrix_last_row(
    source, target, costs=(1, 1, 1), free_start=False, agree=operator.eq
) -> list[int]:
    """Return the last row of the edit distance matrix (Wagner and Fischer, 1974)."""
    insertion, deletion, substitution = costs
    insertion_costs = np.arange(len(target) + 1, dtype=np.int32) * insertion
    mismatches = {
        a: np.array([not agree(a, b) for b in target], np.int32) for a in set(source)
    }
    row = insertion_costs * (not free_start)
    for char in source:
        next_row = row + deletion
        next_row[1:] = np.minimum(
            next_row[1:], row[:-1] + substitution * mismatches[char]
        )
        row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    return row.tolist()


@cache
def distance(a: str, b: str) -> int:
    return edit_matrix_last_row(*sorted((a, b), key=len))[-1]


def diff_pct(a: str, b: str) -> float:
    return 100 * distance(a, b) / max(len(a), len(b), 1)


def may_be_same_base(a: str, b: str) -> bool:
    return a == b or any(a in codes and b in codes for codes in CODES_OF_BASE.values())


def ascii_upper(text: str) -> str:
    return text.encode().upper().decode()


def closest(knowns: dict[str, str], sequence: str) -> tuple[float, str]:
    return min(
        (diff_pct(known, sequence), known_id) for known_id, known in knowns.items()
    )


def kmers(sequence: str, k: int) -> set[str]:
    candidates = (sequence[start : start + k] for start in range(len(sequence) - k + 1))
    return {kmer for kmer in candidates if set(kmer) <= set("ACGT")}


def variants(samples: dict[str, str]) -> tuple[dict[str, str], dict[str, int]]:
    """Return each variant's sequence and sample count, keyed by its lowest sample ID."""
    ids_by_sequence = defaultdict(list)
    for sample_id, sequence in samples.items():
        ids_by_sequence[sequence].append(sample_id)
    sequences = {min(ids): sequence for sequence, ids in ids_by_sequence.items()}
    return sequences, {min(ids): len(ids) for ids in ids_by_sequence.values()}


def is_within(a: str, b: str, max_edits: int) -> bool:
    """Check for an edit distance <= ``max_edits`` by trying each edit at the first mismatch."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    pos = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), None)
    steps = (1, 1), (1, 0), (0, 1)
    return pos is None or any(
        is_within(a[pos + i :], b[pos + j :], max_edits - 1) for i, j in steps
    )


def find_edges(
    sequences: dict[str, str], max_edits: int = 2
) -> list[tuple[str, str, int]]:
    pairs = (
        p
        for p in combinations(sorted(sequences), 2)
        if is_within(sequences[p[0]], sequences[p[1]], max_edits)
    )
    return [(a, b, distance(sequences[a], sequences[b])) for a, b in pairs]


def spanning_forest(edges: list[tuple]) -> list[tuple]:
    """Return Kruskal's minimum spanning forest as (a, b, distance, lowest node in the tree)."""
    roots = {node: node for a, b, _ in edges for node in (a, b)}
    forest_edges = []
    for a, b, weight in sorted(edges, key=lambda edge: (edge[2], *edge)):
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            forest_edges.append((a, b, weight))
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return [(a, b, weight, roots[a]) for a, b, weight in forest_edges]


def shortest_paths(edges: list[tuple], sources: list[tuple]) -> dict:
    """Return the minimum (cost, origin) per reachable node, relaxing edges until convergence."""
    best, queue = {}, list(sources)
    while queue:
        node, cost, origin = queue.pop(0)
        if node not in best or (cost, origin) < best[node]:
            best[node] = cost, origin
            queue += [(b, cost + weight, origin) for a, b, weight in edges if a == node]
            queue += [(a, cost + weight, origin) for a, b, weight in edges if b == node]
    return best


def consensus(sequences: list[str]) -> str:
    length_counts = Counter(map(len, sequences))
    modal_length = min(
        length_counts, key=lambda length: (-length_counts[length], length)
    )
    columns = map(Counter, zip(*(seq for seq in sequences if len(seq) == modal_length)))
    return "".join(
        max("ACGT", key=column.__getitem__) if column.keys() & set("ACGT") else "N"
        for column in columns
    )


def prefix_distances(known: str, sample: str) -> list[int]:
    """Return the semi-global edit distance between each sample prefix and the known sequence,
    computed row by row. The shorter of the two is aligned to the best substring of the longer.
    """
    code_points = np.array([ord(char) for char in known])
    columns = np.arange(len(known) + 1)
    row, distances = np.zeros_like(columns), []
    for n, char in enumerate(sample[: len(known)], 1):
        row = np.append(
            n, np.minimum(row[:-1] + (code_points != ord(char)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - columns) + columns
        distances.append(int(row.min()))
    known_distances = np.minimum.accumulate(
        edit_matrix_last_row(known, sample, free_start=True)
    )
    return distances + known_distances[len(known) + 1 :].tolist()
