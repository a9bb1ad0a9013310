"""Vectorized connected components for one chunk of edges."""

from __future__ import annotations

import numpy as np


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``0 .. n_nodes - 1`` with the smallest node id in its component.

    Each round hooks every root to its smallest adjacent root, then flattens by pointer jumping.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots
