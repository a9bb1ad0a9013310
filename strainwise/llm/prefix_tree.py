"""A trie of sorted token sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from strainwise.llm.words import lengths_to_offsets

# Maximum number of cells in the token-by-probe membership matrix.
MEMBERSHIP_CELLS = 1 << 24


@dataclass
class _Node:
    """A trie node covering the sets at sorted positions ``[low, high)``, which share a prefix."""

    low: int
    high: int
    edge: np.ndarray
    smallest: int
    largest: int
    longest_rest: int
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie over token sets sorted in the same ascending global order.

    A set may omit tokens that are unique to it, but its entry in ``sizes`` still counts them.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._vocabulary = np.unique(np.concatenate(sets))
        self._order = np.array(
            sorted(range(len(sets)), key=lambda i: sets[i].byteswap().tobytes())
        )
        paths = [np.searchsorted(self._vocabulary, sets[i]) for i in self._order]
        sizes = sizes[self._order]
        lengths = np.array([len(path) for path in paths])
        lcp_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)], np.int64
        )

        roots: list[_Node] = []
        stack = [(roots, 0, len(paths), 0)]
        while stack:
            siblings, low, high, depth = stack.pop()
            end = lcp_lengths[low : high - 1].min(initial=lengths[low])
            subtree_sizes = sizes[low:high]
            max_suffix_len = lengths[low:high].max() - end
            node = _Node(
                low,
                high,
                paths[low][depth:end],
                subtree_sizes.min(),
                subtree_sizes.max(),
                max_suffix_len,
            )
            siblings.append(node)
            if high - low > 1:
                splits = [
                    low,
                    *(low + 1 + np.flatnonzero(lcp_lengths[low : high - 1] == end)),
                    high,
                ]
                stack += [(node.children, *bounds, end) for bounds in pairwise(splits)]
        self._root = roots[0]

    def similar(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        min_percent: int,
        prefix_tokens: np.ndarray,
    ) -> np.ndarray:
        """Return a boolean matrix of probes by stored sets, true where the Jaccard similarity is at
        least ``min_percent`` percent and the first common token is in ``prefix_tokens``.
        """
        matches = np.zeros((len(probes), len(self._order)), bool)
        is_prefix_token = np.isin(self._vocabulary, prefix_tokens)
        batch_size = max(1, MEMBERSHIP_CELLS // len(self._vocabulary))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            matches[batch, self._order] = self._walk(
                probes[batch], sizes[batch], min_percent, is_prefix_token
            )
        return matches

    def _walk(
        self,
        probes: Sequence[np.ndarray],
        sizes: np.ndarray,
        min_percent: int,
        is_prefix_token: np.ndarray,
    ) -> np.ndarray:
        """Traverse the trie, updating each probe's overlap once per edge for the whole subtree. A
        probe stops descending once its overlap bounds show it matches all of those sets or none.
        """
        n_tokens = len(self._vocabulary)
        tokens = np.concatenate(probes)
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe) for probe in probes]
        )
        ranks = np.searchsorted(self._vocabulary, tokens).clip(max=n_tokens - 1)
        in_vocabulary = self._vocabulary[ranks] == tokens
        ranks = ranks[in_vocabulary]
        probe_indices = probe_indices[in_vocabulary]
        membership = np.zeros((n_tokens, len(probes)), bool)
        membership[ranks, probe_indices] = True
        flat_indices = probe_indices * n_tokens + ranks
        probe_ends = lengths_to_offsets(
            np.bincount(probe_indices, minlength=len(probes))
        )[1:]

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return 100 * overlap >= min_percent * (size_sum - overlap)

        matches = np.zeros((len(probes), len(self._order)), bool)
        stack = [
            (self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64), -1)
        ]
        while stack:
            node, active, overlap, last_rank = stack.pop()
            if len(node.edge):
                hits, last_rank = (
                    membership[node.edge].take(active, axis=1),
                    node.edge[-1],
                )
                edge_overlap = hits.sum(axis=0, dtype=np.int32)
                first_hit_probes = np.flatnonzero((overlap == 0) & (edge_overlap > 0))
                keep_mask = np.ones(len(active), bool)
                keep_mask[first_hit_probes] = is_prefix_token[
                    node.edge[hits[:, first_hit_probes].argmax(axis=0)]
                ]
                active, overlap = active[keep_mask], (overlap + edge_overlap)[keep_mask]
            n_remaining = probe_ends[active] - np.searchsorted(
                flat_indices, active * n_tokens + last_rank, "right"
            )
            max_overlap = overlap + np.minimum(n_remaining, node.longest_rest)
            matches_all = meets_threshold(overlap, sizes[active] + node.largest)
            matches[active[matches_all], node.low : node.high] = True
            is_undecided = (
                meets_threshold(max_overlap, sizes[active] + node.smallest)
                & ~matches_all
            )
            if is_undecided.any():
                active, overlap = active[is_undecided], overlap[is_undecided]
                stack += [
                    (child, active, overlap, last_rank) for child in node.children
                ]
        return matches


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.append(a[:min_length] != b[:min_length], True).argmax())
