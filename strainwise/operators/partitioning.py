"""Skew-resistant joins, aggregations and window functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from strainwise.storage import materialize

MAX_BROADCAST_BYTES = 16 << 20
SMALL_INPUT_BYTES_PER_SLOT = 64 << 20
TINY_INPUT_BYTES = 1 << 20
SALT = "_salt"
SLICE = "_slice"


def get_task_slots(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count before AQE coalescing, at least one per task slot."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        get_task_slots(df),
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is streaming or too small to occupy them.

    Spark sizes partitions by bytes, but scoring a sequence costs far more than reading it. A large
    batch input already has enough partitions and is not shuffled.
    """
    n_slots = get_task_slots(df)
    if (
        df.isStreaming
        or _estimate_input_bytes(df) < n_slots * SMALL_INPUT_BYTES_PER_SLOT
    ):
        return df.repartition(n_slots)
    return df


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Apply ``spread`` for cheaper work, skipping streams and inputs too small to justify it."""
    return (
        df
        if df.isStreaming or _estimate_input_bytes(df) < TINY_INPUT_BYTES
        else spread(df)
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the source files from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )


def keep_max_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the maximum ``order`` for each key, using map-side aggregation."""
    return _keep_one_per_key(df, key, order, max_by)


def keep_min_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the row with the minimum ``order`` for each key, using map-side aggregation."""
    return _keep_one_per_key(df, key, order, min_by)


def _keep_one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_kept")
    )
    return deduplicated.select(
        *(name if name in key else f"_kept.{name}" for name in df.columns)
    )


def _with_salt(df: DataFrame) -> DataFrame:
    salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(df)))
    # Spark infers an IsNotNull filter on nullable join keys, which would recompute every column.
    return df.withColumn(SALT, coalesce(salt, lit(0)))


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left equi-join, salting ``df`` to distribute hot keys across all partitions.

    Lookup rows are replicated only for the salts present for their key, so rare keys stay cheap.
    """
    salted = _with_salt(df)
    salted_lookup = salted.select(*on, SALT).distinct().join(lookup, list(on))
    return salted.join(salted_lookup, [*on, SALT], how).drop(SALT)


def with_group_aggregates(
    df: DataFrame, key: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add each non-null key's aggregates to its rows, without shuffling them all to one task."""
    salted = _with_salt(df)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*key).agg(*agg_exprs, collect_set(SALT).alias(SALT))
    return salted.join(groups.withColumn(SALT, explode(SALT)), [*key, SALT]).drop(SALT)


class Lookup:
    """A materialized key-value table, joined by broadcast if small and with salting otherwise."""

    def __init__(self, pairs: DataFrame) -> None:
        self.table = materialize(pairs.toDF("key", "value"))
        row_bytes = octet_length(to_json(struct("key", "value")))
        self.n_keys, n_bytes = self.table.agg(count("*"), F.sum(row_bytes)).first()
        self._is_small = (n_bytes or 0) <= MAX_BROADCAST_BYTES

    def attach(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Look up column ``key`` and add its value as column ``name``, or null if not found."""
        lookup = self.table.toDF(key, name)
        if self._is_small:
            return df.join(broadcast(lookup), key, "left")
        return join_salted(df, lookup, [key], "left")


def with_running_aggregate(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    column: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Replace ``column`` with its running sum, minimum or maximum within each key.

    A plain window sorts all rows of a key in one task. To avoid that skew, the data is
    range-partitioned and each partition is seeded with one row that aggregates the key's preceding
    partitions.
    """
    range_partitioned = df.repartitionByRange(key, *order)
    with_partition_id = materialize(
        range_partitioned.withColumn(SLICE, spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        with_partition_id.groupBy(key, SLICE)
        .agg(agg_func(column).alias(column))
        .select(key, SLICE, agg_func(column).over(preceding_window).alias(column))
        .filter(col(column).isNotNull())
    )
    running_window = (
        Window.partitionBy(key, SLICE)
        .orderBy(asc_nulls_first("_own"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        with_partition_id.withColumn("_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(running_window))
        .filter("_own")
        .select(*df.columns)
    )
