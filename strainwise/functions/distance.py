"""Edit distances between two sequence columns, and the percentages derived from them.

Text is compared by code point, so case matters. Null input gives null.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnotnull, length, when
from pyspark.sql.pandas.types import from_arrow_type

from strainwise.functions.batches import text_udf
from strainwise.kernels.anchored import edits_from_root
from strainwise.kernels.bitvector import compute_alignments
from strainwise.kernels.distance import levenshtein, bounded_levenshtein
from strainwise.kernels.prefixes import prefix_fits
from strainwise.kernels.texts import Texts, encode
from strainwise.kernels.weighted import weighted_levenshtein

SCORE_COLUMNS = ("distance", "max_len", "diff_pct", "similarity_pct")


@dataclass(frozen=True)
class EditCosts:
    """The price of inserting, deleting and substituting one character."""

    insertion: int = 1
    deletion: int = 1
    substitution: int = 1

    def __post_init__(self) -> None:
        if not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self)):
            raise ValueError(
                f"edit costs must be whole numbers and not negative: {self}"
            )


INDELS_ONLY = EditCosts(insertion=1, deletion=1, substitution=2)


def _pair_udf(kernel: Callable, returns: pa.DataType) -> Callable[..., Column]:
    """A UDF that runs a kernel once for each distinct pair of texts in a batch."""

    def distinct_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        texts, (a, b) = encode(left, right)
        pairs, pair_of = np.unique(a * len(texts.lengths) + b, return_inverse=True)
        return pa.array(
            kernel(texts, *np.divmod(pairs, len(texts.lengths))), returns
        ).take(pair_of)

    distinct_pairs.__name__ = kernel.__name__
    return text_udf(distinct_pairs, from_arrow_type(returns))


def edit_distance_udf() -> Callable[..., Column]:
    """The two-argument function behind ``edit_distance``, for registering under a SQL name."""
    return _pair_udf(levenshtein, pa.int64())


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """The Levenshtein distance: the value of Spark's ``levenshtein`` at a fraction of its cost."""
    return edit_distance_udf()(a, b)


def edit_distance_within(
    a: Column | str, b: Column | str, max_edits: int = 0, max_diff_pct: float = 0.0
) -> Column:
    """The Levenshtein distance if it is within either limit, else null. Small limits are cheap."""

    def limited_distance(
        texts: Texts, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        found = bounded_levenshtein(texts, left, right, max_edits, max_diff_pct)
        return np.ma.masked_less(found, 0)

    return _pair_udf(limited_distance, pa.int64())(a, b)


def weighted_edit_distance(
    source: Column | str, target: Column | str, costs: EditCosts
) -> Column:
    """The least total cost of turning ``source`` into ``target``."""
    prices = astuple(costs)

    def weighted_cost(
        texts: Texts, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        return weighted_levenshtein(texts, sources, targets, *prices)

    return _pair_udf(weighted_cost, pa.int64())(source, target)


def edit_script(source: Column | str, target: Column | str) -> Column:
    """A shortest way from ``source`` to ``target``, such as ``12=1X40=2D7=``.

    ``=`` keeps characters, ``X`` substitutes them, ``I`` inserts and ``D`` deletes them.
    """

    def scripts(texts: Texts, sources: np.ndarray, targets: np.ndarray) -> list[str]:
        return [
            "".join(
                f"{len(run)}{run[0]}"
                for run in re.findall("=+|X+|I+|D+", signs.decode())
            )
            for signs in compute_alignments(texts, sources, targets)
        ]

    return _pair_udf(scripts, pa.string())(source, target)


def prefix_distances(known: Column | str, sample: Column | str) -> Column:
    """For each prefix of ``sample``, from one character on, its distance to the best stretch of
    ``known``. For a prefix longer than the known, the known's to the prefix's best stretch.
    """
    return _pair_udf(prefix_fits, pa.list_(pa.int32()))(known, sample)


def genome_edits(root: Column, genome: Column) -> Column:
    """How an upper-case genome differs from ``root``, which must be the same in every row.

    ``anchored`` is the share of its called bases that lie in long matches with the root, ``shown``
    the share of the root that it tells about, and ``changes`` has one number per edit.
    """
    fields = {
        "anchored": pa.float64(),
        "shown": pa.float64(),
        "changes": pa.list_(pa.int64()),
    }
    return _pair_udf(edits_from_root, pa.struct(fields))(root, genome)


def max_length(a: Column | str, b: Column | str) -> Column:
    """The longer of two lengths, which is the greatest distance that the texts could have."""
    longer = greatest(length(a), length(b)).cast("bigint")
    return when(isnotnull(a) & isnotnull(b), longer)


def percent_difference(distance: Column, max_len: Column) -> Column:
    """A distance as an unrounded percentage of the length. Two empty texts differ by 0."""
    return distance.cast("double") * 100 / when(max_len == 0, 1).otherwise(max_len)


def percent_similarity(distance: Column, max_len: Column) -> Column:
    """100 minus the percent difference, so that only equal texts score 100."""
    return 100 - percent_difference(distance, max_len)
