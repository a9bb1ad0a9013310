"""Task-level panel scoring: score a batch of samples against a block of knowns."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strainwise.kernels.texts import Texts, encode
from strainwise.operators.measures import DistanceMeasure


@dataclass(frozen=True)
class BlockScorer:
    """Scores all pairs, or only those that could be in the top k per sample or per known.

    In top-k mode, the pairs with the smallest lower bounds are scored first. Their worst score is
    the pruning threshold: a pair whose lower bound exceeds it gets the worst possible rank.
    """

    measure: DistanceMeasure
    per_sample: int | None = None
    per_known: int | None = None

    def score(
        self, block: pa.StructArray, sequences: pa.Array, entry_type: pa.StructType
    ) -> pa.Array:
        """Return a list of ``entry_type`` (rank, labels, other scores) per sequence, best first.

        With ``per_sample``, the first entry's last field is the number of knowns tied for best.
        """
        *labels, known_sequences = block.flatten()
        texts, (knowns, text_idx) = encode(known_sequences, sequences)
        samples, inverse = np.unique(text_idx, return_inverse=True)
        ranks, *extra_matrices = self._matrices(texts, knowns, samples)
        if self.per_sample:
            is_best = ranks == ranks.min(axis=1, keepdims=True)
            is_first_best = is_best & (is_best.cumsum(axis=1) == 1)
            extra_matrices.append(is_first_best * is_best.sum(axis=1, keepdims=True))

        order = ranks.argsort(axis=1, kind="stable")[:, : self.per_sample]
        rank, *extra_columns = (
            np.take_along_axis(m, order, axis=1).ravel()
            for m in (ranks, *extra_matrices)
        )
        columns = [
            rank,
            *(label.take(order.ravel()) for label in labels),
            *extra_columns,
        ]
        entries = pa.StructArray.from_arrays(columns, names=entry_type.names).cast(
            entry_type
        )
        entry_lists = pa.ListArray.from_arrays(
            np.arange(len(samples) + 1) * order.shape[1], entries
        )
        return entry_lists.take(pa.array(inverse, mask=np.asarray(sequences.is_null())))

    def _matrices(
        self, texts: Texts, knowns: np.ndarray, samples: np.ndarray
    ) -> list[np.ndarray]:
        """Compute a samples-by-knowns score matrix for each field of the measure."""
        shape, matrices = (len(samples), len(knowns)), []

        def score_pairs(mask: np.ndarray) -> None:
            rows, columns = np.nonzero(mask)
            scores = self.measure.score(texts, knowns[columns], samples[rows])
            if not matrices:
                matrices.extend(
                    np.full(shape, _max_value(field.dtype)) for field in scores
                )
            for matrix, field in zip(matrices, scores):
                matrix[mask] = field

        k, axis = (self.per_known, 0) if self.per_known else (self.per_sample, 1)
        if k is None or self.measure.floor is None or shape[axis] <= 2 * k:
            score_pairs(np.ones(shape, bool))
        else:
            lower_bounds = self.measure.floor(texts, knowns, samples)
            is_seed = lower_bounds.argsort(axis, kind="stable").argsort(axis) < k
            score_pairs(is_seed)
            threshold = matrices[0].max(axis, where=is_seed, initial=0, keepdims=True)
            score_pairs(~is_seed & (lower_bounds <= threshold))
        return matrices


def _max_value(dtype: np.dtype) -> np.number:
    return dtype.type(np.inf if dtype.kind == "f" else np.iinfo(dtype).max)
