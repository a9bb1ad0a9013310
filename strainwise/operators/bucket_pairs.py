"""Generate and score the candidate pairs of an edit-distance join within each bucket's task.

Closely related sequences produce far more pairs than input rows. Callers that need only the best
pairs can pass a ``PairFilter`` to drop the rest before they leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from strainwise.functions.batches import bounded_slices
from strainwise.kernels.distance import bounded_levenshtein
from strainwise.kernels.grams import FINGERPRINT_WORDS, find_fingerprint_candidates
from strainwise.kernels.texts import encode

PAIRS_PER_BATCH = 1 << 17
FINGERPRINT_COLUMNS = [f"print_{word}" for word in range(FINGERPRINT_WORDS)]


class Pairs(NamedTuple):
    """Pairs of row indices with their edit distance and percent difference."""

    a: np.ndarray
    b: np.ndarray
    distance: np.ndarray
    diff_pct: np.ndarray

    def take(self, selector: np.ndarray) -> Pairs:
        """Return the pairs selected by a boolean mask or an index array."""
        return Pairs(*(column[selector] for column in self))


# Takes a batch's row ids and a subset of its pairs, and returns the pairs that may still be needed.
PairFilter = Callable[[pa.Array, Pairs], Pairs]


def min_pair_per_b(pairs: Pairs, *sort_keys: np.ndarray) -> Pairs:
    """Return the first pair for each row ``b``, in ascending order of ``sort_keys``."""
    sorted_indices = np.lexsort([*reversed(sort_keys), pairs.b])
    return pairs.take(sorted_indices[np.diff(pairs.b[sorted_indices], prepend=-1) > 0])


def pairs_in_buckets(
    segments: DataFrame, self_join: bool, sieve: PairFilter | None, **limits: float
) -> DataFrame:
    """Pair build-side ids ``a`` with probe-side (``seeks``) ids ``b``, once per shared bucket.

    Rows with a ``sequence`` are paired if they are within the limits. Rows without one are paired
    if their fingerprints are close, and get null for ``distance`` and ``diff_pct``.
    """
    id_type = segments.schema["id"].dataType
    schema = StructType().add("a", id_type).add("b", id_type)
    schema = schema.add("distance", "long").add("diff_pct", "double")

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            ids = batch["id"]
            for a, b, *scores in _score_bucket_pairs(batch, self_join, sieve, limits):
                yield pa.record_batch(
                    [ids.take(a), ids.take(b), *scores], names=schema.names
                )

    return (
        segments.select(
            "bucket", "length", "id", "seeks", "edits", "sequence", *FINGERPRINT_COLUMNS
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", "length", "id", desc("seeks"))
        .mapInArrow(score_partition, schema)
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of bounded size without splitting a bucket."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        slice_starts = [part.start for part in bounded_slices(combined["sequence"])]
        boundaries = np.unique(np.searchsorted(buckets, buckets[[*slice_starts, -1]]))
        yield from (combined[start:end] for start, end in pairwise(boundaries))
        pending = [combined[boundaries[-1] :]]
    yield from pending


def _candidates(
    batch: pa.RecordBatch, self_join: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (build, probe) row indices that share a bucket and have close fingerprints.

    In a self-join, a row probes only the preceding rows, which are shorter or have lower ids.
    """
    buckets = batch["bucket"].to_numpy()
    is_probe = np.asarray(batch["seeks"])
    build = np.flatnonzero(~is_probe)
    probe = np.flatnonzero(is_probe)
    starts, ends = (
        buckets[build].searchsorted(buckets[probe], side) for side in ("left", "right")
    )
    if self_join:
        ends = build.searchsorted(probe)
    fingerprints = np.column_stack([batch[name] for name in FINGERPRINT_COLUMNS])
    edits = batch["edits"].to_numpy()[probe]

    def to_row_indices(blocks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        probe_positions, build_positions = np.hstack(blocks)
        return build[build_positions], probe[probe_positions]

    buffer, n_buffered = [], 0
    for block in find_fingerprint_candidates(
        fingerprints[probe], fingerprints[build], starts, ends, edits
    ):
        buffer.append(block)
        if (n_buffered := n_buffered + block.shape[1]) >= PAIRS_PER_BATCH:
            yield to_row_indices(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield to_row_indices(buffer)


def _score_bucket_pairs(
    batch: pa.RecordBatch,
    self_join: bool,
    sieve: PairFilter | None,
    limits: dict[str, float],
) -> Iterator[Pairs]:
    texts, (text_indices,) = encode(batch["sequence"])
    lengths = batch["length"].to_numpy()
    has_sequence = np.asarray(batch["sequence"].is_valid())
    filtered_pairs = []
    for a, b in _candidates(batch, self_join):
        if (is_missing := ~has_sequence[a]).any():
            nulls = (
                np.ma.masked_all(is_missing.sum(), dtype)
                for dtype in (np.int64, np.float64)
            )
            yield Pairs(a[is_missing], b[is_missing], *nulls)
            a, b = a[~is_missing], b[~is_missing]
        distance = bounded_levenshtein(
            texts, text_indices[a], text_indices[b], **limits
        )
        diff_pct = 100 * distance / np.maximum(lengths[a], lengths[b]).clip(1)
        pairs = Pairs(a, b, distance, diff_pct).take(distance >= 0)
        if sieve:
            filtered_pairs = [
                sieve(
                    batch["id"],
                    Pairs(*map(np.concatenate, zip(*filtered_pairs, pairs))),
                )
            ]
        else:
            yield pairs
    yield from filtered_pairs
