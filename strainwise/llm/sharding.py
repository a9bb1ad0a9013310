"""Deterministic shuffling into balanced shards using a keyed permutation of global row numbers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from strainwise.llm.documents import nest_rows, unnest_rows
from strainwise.operators.partitioning import get_shuffle_partitions

FEISTEL_ROUNDS = 8
# A cycle walk visits each out-of-range value at most once. If there are more such values than this
# limit, at most one step in eight hits one, so the probability of a longer walk is below 2**-96.
MAX_CYCLE_WALK_STEPS = 32


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``0 .. size - 1`` as a column expression.

    A Feistel network permutes the smallest square domain that covers the range, and cycle walking
    reapplies it to out-of-range results (Black and Rogaway, CT-RSA 2002).
    """

    size: int
    seed: int

    def apply(self, index: Column) -> Column:
        """Map an index to its permuted position."""
        return self._walk(index, backwards=False)

    def invert(self, position: Column) -> Column:
        """Map a permuted position back to its original index."""
        return self._walk(position, backwards=True)

    def _walk(self, start: Column, backwards: bool) -> Column:
        radix = math.isqrt(max(self.size - 1, 0)) + 1
        rounds = lit(sorted(range(FEISTEL_ROUNDS), reverse=backwards))

        def apply_round(value: Column, round_index: Column) -> Column:
            high = call_function("div", value, lit(radix))
            low = value % radix
            round_hash = (
                xxhash64(lit(self.seed), round_index, high if backwards else low)
                % radix
            )
            if backwards:
                return pmod(low - round_hash, lit(radix)) * radix + high
            return low * radix + pmod(high + round_hash, lit(radix))

        def apply_step(value: Column, step_index: Column) -> Column:
            should_permute = (step_index == 0) | (value >= self.size)
            return when(
                should_permute, aggregate(rounds, value, apply_round)
            ).otherwise(value)

        def check_in_range(value: Column) -> Column:
            return when(value < self.size, value).otherwise(
                raise_error("cycle walk too long")
            )

        steps = lit(
            list(range(min(radix * radix - self.size, MAX_CYCLE_WALK_STEPS) + 1))
        )
        return aggregate(steps, start.cast("long"), apply_step, check_in_range)


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (in id order), ``shard`` and ``slot`` columns to ``docs``.

    Row ``n`` maps to position ``p = FeistelPermutation(n_rows, seed).apply(n)``, which is slot
    ``p // n_shards`` of shard ``p % n_shards``. Shard sizes therefore differ by at most one row,
    slots are contiguous from 0, and the result is independent of input order and partitioning.

    Every row gets a unique position, regardless of its text. Null ids sort first, and rows with
    duplicate ids are ordered by a hash of their content.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    numbered, n_rows = _with_row_numbers(docs)
    position = FeistelPermutation(n_rows, seed).apply(col("number"))
    return unnest_rows(
        numbered.withColumn("position", position),
        row_number=col("number"),
        shard=(col("position") % n_shards).cast("int"),
        slot=call_function("div", col("position"), lit(n_shards)),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of ``assign_shards`` in slot order to new ``shard=s/part=p`` directories."""
    parts = sharded.withColumn(
        "part", call_function("div", col("slot"), lit(rows_per_file))
    )
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(path)


def _with_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the nested rows with a zero-based ``number`` in id order, and the total row count.

    Ids are range-partitioned by quantile. Only the boundaries and per-range counts are collected to
    the driver, both computed from the id column alone. Each range is then numbered independently.
    """
    doc_id = col("doc_id").cast("long")
    n_ranges = get_shuffle_partitions(docs)
    probabilities = [(i + 1) / n_ranges for i in range(n_ranges)]
    quantiles = docs.agg(
        percentile_approx(doc_id, probabilities, 20 * n_ranges)
    ).first()[0]
    bounds = sorted(set(quantiles or []))[:-1]
    id_range = _count_below(doc_id, bounds).alias("range")
    counts = dict(docs.select(id_range).groupBy("range").count().collect())
    offsets = list(
        accumulate((counts.get(i, 0) for i in range(len(bounds) + 1)), initial=0)
    )

    hashable_cols = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    content_hash = xxhash64(*(col("row")[name] for name in hashable_cols))
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("id", content_hash)) - 1
    )
    nested = nest_rows(docs, doc_id.alias("id"), id_range).repartitionById(
        n_ranges, "range"
    )
    row_number = get(_long_array_literal(offsets), "range") + index_in_range
    return nested.withColumn("number", row_number), offsets[-1]


def _long_array_literal(values: list[int]) -> Column:
    return from_json(lit(str(values)), "array<long>")


def _count_below(value: Column, sorted_values: list[int]) -> Column:
    """Count the ``sorted_values`` less than ``value`` by binary search, returning 0 for null."""
    strides = lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])

    def advance(count: Column, stride: Column) -> Column:
        is_below = get(_long_array_literal(sorted_values), count + stride - 1) < value
        return when(is_below, count + stride).otherwise(count)

    return aggregate(strides, lit(0), advance)
