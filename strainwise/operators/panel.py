"""Score samples against an arbitrarily large panel of known sequences."""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from strainwise.functions.batches import bounded_slices, with_pushdown_barrier, text_udf
from strainwise.operators.blocks import BlockScorer
from strainwise.operators.measures import GLOBAL_DISTANCE, DistanceMeasure
from strainwise.operators.partitioning import (
    join_salted,
    get_shuffle_partitions,
    spread,
)
from strainwise.storage import materialize

MAX_SHIPPED_KNOWNS = 256
MAX_SHIPPED_KNOWN_BYTES = 64 << 10
BLOCK_KNOWNS = 256
BLOCK_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 10
TILES_PER_TASK = 8

BLOCK = "_block"
STRIPE = "_stripe"
KNOWNS = "_knowns"
BUNDLE = "_bundle"
SCORES = "_scores"


class Panel:
    """Known sequences with label columns that identify them in results and break ties in order.

    A panel within the size limits above is sent to every task, so scoring needs no shuffle. A
    larger one is split into blocks that are equi-joined with batches of samples, so the whole panel
    is never held in one place. Both strategies support streaming DataFrames.
    """

    def __init__(self, knowns: DataFrame) -> None:
        self.labels = [name for name in knowns.columns if name != "sequence"]
        self.knowns = knowns.select(*self.labels, "sequence").where(
            isnotnull("sequence")
        )
        self._shipped = self._fetch_if_small()

    @classmethod
    def of(cls, knowns: DataFrame, *labels: Column | str) -> Panel:
        """Build a panel from a sequence table, labelled by ``known_id`` and then ``labels``."""
        return cls(knowns.select(col("seq_id").alias("known_id"), *labels, "sequence"))

    def snapshot(self) -> Panel:
        """Return a copy of the panel that is independent of its source table."""
        if self._shipped is None:
            return Panel(materialize(self.knowns))
        panel = copy(self)
        table = pa.Table.from_struct_array(self._shipped)
        panel.knowns = self.knowns.sparkSession.createDataFrame(
            table, self.knowns.schema
        )
        return panel

    def pairs(
        self,
        samples: DataFrame,
        measure: DistanceMeasure = GLOBAL_DISTANCE,
        mark_best: str | None = None,
    ) -> DataFrame:
        """Score every sample-known pair. Column ``mark_best`` flags each sample's best match."""
        df, scores = self._scores(
            samples.where(isnotnull("sequence")), BlockScorer(measure)
        )
        if mark_best is None:
            return df.select(*samples.columns, inline(scores))
        best_score = get(SCORES, 0)
        if self._shipped is None:
            best_score = F.min(best_score).over(Window.partitionBy(*samples.columns))
        return (
            df.select(*samples.columns, with_pushdown_barrier(scores).alias(SCORES))
            .withColumn("_best", best_score)
            .withColumn(SCORES, explode(SCORES))
            .withColumn(mark_best, col(SCORES) == col("_best"))
            .select(*samples.columns, f"{SCORES}.*", mark_best)
        )

    def contenders(self, samples: DataFrame, keep: int) -> DataFrame:
        """Return a subset of ``pairs`` with at least each known's top ``keep``, including ties."""
        scorer = BlockScorer(GLOBAL_DISTANCE, per_known=keep)
        df, scores = self._scores(samples.where(isnotnull("sequence")), scorer)
        return df.select(*samples.columns, inline(scores)).where(col("diff_pct") <= 100)

    def best(
        self,
        samples: DataFrame,
        measure: DistanceMeasure = GLOBAL_DISTANCE,
        outer: bool = False,
    ) -> DataFrame:
        """Add the labels and scores of each sample's best match, and the tie count ``n_tied``.

        Samples with no sequence or no match are dropped, or kept with nulls if ``outer`` is set.
        """
        input_df = samples if outer else samples.where(isnotnull("sequence"))
        df, top_scores = self._shortlist(input_df, measure, keep=1)
        return df.select(
            *samples.columns, (inline_outer if outer else inline)(top_scores)
        )

    def ranked(
        self, samples: DataFrame, keep: int, measure: DistanceMeasure = GLOBAL_DISTANCE
    ) -> DataFrame:
        """Add a ``ranking`` column with each sample's top ``keep`` scores, best first."""
        df, top_scores = self._shortlist(
            samples.where(isnotnull("sequence")), measure, keep
        )
        return df.select(
            *samples.columns, with_pushdown_barrier(top_scores).alias("ranking")
        )

    def join(self, df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
        """Join a panel-sized table, using a broadcast join if small and a salted join otherwise."""
        if self._shipped is None:
            return join_salted(df, lookup, [on])
        return df.join(broadcast(lookup), on)

    def _fetch_if_small(self) -> pa.StructArray | None:
        known = struct(*self.knowns.columns)
        known_if_small = when(
            octet_length(to_json(known)) <= MAX_SHIPPED_KNOWN_BYTES, known
        )
        collected = (
            self.knowns.select(known_if_small)
            .limit(MAX_SHIPPED_KNOWNS + 1)
            .toArrow()
            .column(0)
        )
        if len(collected) > MAX_SHIPPED_KNOWNS or collected.null_count:
            return None
        return collected.combine_chunks().sort(null_placement="at_start")

    @cached_property
    def _blocks(self) -> tuple[DataFrame, int]:
        knowns = materialize(self.knowns)
        n_knowns, n_bytes = knowns.agg(
            count("*"), F.sum(octet_length("sequence"))
        ).first()
        n_blocks = ceil(max(n_knowns / BLOCK_KNOWNS, n_bytes / BLOCK_BYTES))
        block_id = pmod(xxhash64(*self.labels), lit(n_blocks)).cast("int").alias(BLOCK)
        block_knowns = sort_array(collect_list(struct(*knowns.columns))).alias(KNOWNS)
        return knowns.groupBy(block_id).agg(block_knowns), n_blocks

    def _scores(
        self, samples: DataFrame, scorer: BlockScorer
    ) -> tuple[DataFrame, Column]:
        """Return one row per sample and block, and an expression for its scores, best first."""
        rank_field, *other_fields = StructType.fromDDL(scorer.measure.fields).fields
        label_fields = [self.knowns.schema[name] for name in self.labels]
        tie_fields = [StructField("n_tied", LongType())] if scorer.per_sample else []
        return_type = ArrayType(
            StructType(
                [rank_field, *label_fields, *other_fields, *tie_fields]
            ).toNullable()
        )
        element_type = to_arrow_type(return_type.elementType)
        local_knowns = self._shipped

        def score_panel(sequences: pa.Array) -> pa.Array:
            return scorer.score(local_knowns, sequences, element_type)

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, knowns, sample_batch in zip(*batch.columns):
                    rows = pa.RecordBatch.from_struct_array(sample_batch.values)
                    scores = scorer.score(knowns.values, rows["sequence"], element_type)
                    rows = rows.append_column(BLOCK, pa.repeat(block_id, len(rows)))
                    yield rows.append_column(SCORES, scores)

        if local_knowns is None:
            output_schema = (
                samples.schema.toNullable()
                .add(BLOCK, "integer")
                .add(SCORES, return_type)
            )
            return self._tiles(samples).mapInArrow(score_tiles, output_schema), col(
                SCORES
            )
        if len(local_knowns) == 0:
            return samples, array().cast(return_type)
        return spread(samples), text_udf(score_panel, return_type)("sequence")

    def _tiles(self, samples: DataFrame) -> DataFrame:
        """Join every panel block with every sample stripe. Each (block, stripe) key is one tile."""
        (blocks, n_blocks), n_tasks = self._blocks, get_shuffle_partitions(samples)
        n_stripes = ceil(TILES_PER_TASK * n_tasks / n_blocks)
        replicated = blocks.withColumn(
            STRIPE, explode(sequence(lit(0), lit(n_stripes - 1)))
        )
        return (
            _batch_samples(samples, n_stripes)
            .withColumn(BLOCK, explode(sequence(lit(0), lit(n_blocks - 1))))
            .repartition(n_tasks, BLOCK, STRIPE)
            .join(replicated.hint("merge"), [BLOCK, STRIPE])
            .select(BLOCK, KNOWNS, BUNDLE)
        )

    def _shortlist(
        self, samples: DataFrame, measure: DistanceMeasure, keep: int
    ) -> tuple[DataFrame, Column]:
        """Return one row per sample, and an expression for its top ``keep`` panel-wide scores."""
        df, scores = self._scores(samples, BlockScorer(measure, per_sample=keep))
        if self._shipped is not None:
            return df, scores
        merged = _merge_block_scores(
            df.select(*samples.columns, BLOCK, scores.alias(SCORES))
        )
        rank_field = StructType.fromDDL(measure.fields).names[0]
        best_scores = F.filter(
            SCORES, lambda score: score[rank_field] == array_min(SCORES)[rank_field]
        )
        n_tied = aggregate(
            best_scores["n_tied"], lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        top_scores = F.slice(sort_array(SCORES), 1, keep)
        return merged, transform(
            top_scores, lambda score: score.withField("n_tied", n_tied)
        )


def _batch_samples(samples: DataFrame, n_stripes: int) -> DataFrame:
    """Group each stripe's samples into size-limited batches that share one copy of each block.

    A stripe is a hash bucket of the sample's values, so partitioning is deterministic: a retried
    task may batch a sample differently, but sends it to the same partition.
    """

    def batch_by_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by(STRIPE) for batch in batches):
            stripe_ids, rows = batch.columns
            slices = bounded_slices(rows.field("sequence"), slice_bytes=BUNDLE_BYTES)
            stripe_starts = np.flatnonzero(np.diff(stripe_ids.to_numpy(), prepend=-1))
            offsets = np.union1d(
                stripe_starts, [row_slice.stop for row_slice in slices]
            )
            sample_batches = pa.ListArray.from_arrays(offsets, rows)
            yield pa.record_batch(
                {STRIPE: stripe_ids.take(offsets[:-1]), BUNDLE: sample_batches}
            )

    stripe_id = (
        pmod(xxhash64(*samples.columns), lit(n_stripes)).cast("int").alias(STRIPE)
    )
    striped = samples.select(stripe_id, struct("*").alias(BUNDLE))
    schema = striped.withColumn(BUNDLE, array(BUNDLE)).schema
    return striped.repartition(get_shuffle_partitions(samples), STRIPE).mapInArrow(
        batch_by_stripe, schema
    )


def _merge_block_scores(parts: DataFrame) -> DataFrame:
    """Merge each sample's per-block rows into one row with the scores from all blocks."""
    sample_key = ["sequence", xxhash64(*parts.drop(BLOCK, SCORES).columns)]
    if parts.isStreaming:
        # In streaming, an aggregation would be stateful and window functions are unsupported.
        return parts.groupBy(*sample_key).applyInArrow(_merge_group, parts.schema)
    sample_window = Window.partitionBy(*sample_key)
    all_scores = flatten(collect_set(SCORES).over(sample_window))
    merged = parts.withColumns(
        {SCORES: all_scores, "_first": F.min(BLOCK).over(sample_window)}
    )
    return merged.where(col(BLOCK) == col("_first"))


def _merge_group(parts: pa.Table) -> pa.Table:
    block_ids, first_indices = np.unique(parts[BLOCK].to_numpy(), return_index=True)
    scores = pc.list_flatten(parts[SCORES].take(first_indices)).combine_chunks()
    rows = parts.filter(pc.equal(parts[BLOCK], block_ids[0]))
    merged = pa.ListArray.from_arrays([0, len(scores)], scores).take([0] * len(rows))
    return rows.set_column(rows.column_names.index(SCORES), SCORES, merged)
