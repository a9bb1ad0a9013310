"""Find the edits between a root (reference) genome and related genomes by anchored alignment.

Exact matches that are unique in the root are chained, and only the gaps between them are aligned.
Time and memory therefore scale with the differences rather than quadratically with genome length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np

from strainwise.kernels.bitvector import compute_alignments
from strainwise.kernels.grams import kmers_by_position
from strainwise.kernels.texts import Texts

ANCHOR_LENGTH = 21


def edits_from_root(
    texts: Texts, roots: np.ndarray, genomes: np.ndarray
) -> list[tuple]:
    """Return, for each genome, the fraction of its called bases in anchors, its coverage of the
    root, and its edit codes sorted by position. All ``roots`` must be the same sequence.
    """
    kmers, is_valid = kmers_by_position(texts, ANCHOR_LENGTH)
    called = np.isin(texts.alphabet, list(b"ACGT"))[texts.codes]
    (root_start, root_end), *spans = (
        (texts.starts[i], texts.starts[i] + texts.lengths[i])
        for i in (roots[0], *genomes)
    )
    root_pos = root_start + np.flatnonzero(is_valid[root_start:root_end])
    codes, first_idx, counts = np.unique(
        kmers[root_pos], return_index=True, return_counts=True
    )
    codes = np.append(codes[counts == 1], ~np.uint64(0))
    root_pos = root_pos[first_idx[counts == 1]]

    results = []
    for start, end in spans:
        genome_pos = start + np.flatnonzero(is_valid[start:end])
        code_idx = np.searchsorted(codes, kmers[genome_pos])
        is_anchor = codes[code_idx] == kmers[genome_pos]
        if not is_anchor.any():
            results.append((0.0, 0.0, []))
            continue
        starts, ends = _chain_anchors(
            root_pos[code_idx[is_anchor]], genome_pos[is_anchor]
        )
        # Extend the alignment past the outer anchors only as far as both genomes reach.
        aln_start = starts[0] - (starts[0] - (root_start, start)).min()
        aln_end = ends[-1] + ((root_end, end) - ends[-1]).min()
        gaps = np.vstack([aln_start, ends]), np.vstack([starts, aln_end])
        edits = sorted(_encode_edits(texts, called, *gaps, root_start))
        n_covered = (
            aln_end[0]
            - aln_start[0]
            - np.count_nonzero(~called[aln_start[1] : aln_end[1]])
        )
        anchored_fraction = (ends - starts)[:, 0].sum() / called[start:end].sum()
        results.append((anchored_fraction, n_covered / (root_end - root_start), edits))
    return results


def _chain_anchors(
    root_pos: np.ndarray, genome_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-scoring chain of exact matches as (root, genome) starts and ends."""
    pairs = np.column_stack([root_pos, genome_pos])
    first_idx = np.flatnonzero((np.diff(pairs, axis=0, prepend=-2) != 1).any(axis=1))
    starts = pairs[first_idx]
    lengths = np.diff(first_idx, append=len(pairs)) + ANCHOR_LENGTH - 1
    scores = np.append(lengths, 0)
    predecessors = np.full(len(first_idx), -1)
    for match in range(1, len(first_idx)):
        if len(candidates := np.flatnonzero(starts[:match, 0] < starts[match, 0])):
            predecessors[match] = candidates[scores[candidates].argmax()]
        scores[match] += scores[predecessors[match]]
    chain = [scores.argmax()]
    while predecessors[chain[-1]] >= 0:
        chain.append(predecessors[chain[-1]])

    segments, last_end = [], np.zeros(2, np.int64)
    for match in reversed(chain):
        if (overlap := max(0, *(last_end - starts[match]))) < lengths[match]:
            last_end = starts[match] + lengths[match]
            segments.append((starts[match] + overlap, last_end))
    return tuple(map(np.array, zip(*segments)))


def _encode_edits(
    texts: Texts,
    called: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    root_start: int,
) -> Iterator[int]:
    """Yield one integer code per edited base in the gaps. Only identical edit events share codes.

    Ignores uncalled bases, and indels that are next to them or at either end of the alignment.
    """
    gaps = texts._replace(starts=starts.ravel(), lengths=(ends - starts).ravel())
    sources = np.arange(0, starts.size, 2)
    for (root_pos, pos), ops in zip(
        starts.tolist(), compute_alignments(gaps, sources, sources + 1)
    ):
        for run in re.findall("=+|X|I+|D+", ops.decode()):
            n_ref, n_alt = (0 if run[0] == op else len(run) for op in "ID")
            if run == "X":
                is_edit = called[root_pos] and called[pos]
            else:
                is_internal = starts[0, 1] < pos and pos + n_alt < ends[-1, 1]
                is_edit = (
                    n_ref != n_alt
                    and is_internal
                    and called[pos - 1 : pos + n_alt + 1].all()
                )
            if is_edit:
                crc = zlib.crc32(
                    texts.alphabet[texts.codes[pos : pos + n_alt]], n_ref << 16
                )
                yield from (
                    (int(root_pos - root_start) << 33) + crc + i
                    for i in range(len(run))
                )
            root_pos, pos = root_pos + n_ref, pos + n_alt
