"""Incrementally maintain each reference's group size and closest sample as samples are upserted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, struct

from strainwise.operators.matching import as_samples, closest_sample
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import keep_max_per_key
from strainwise.sources.results import SnapshotTable, UpsertTable

DELIVERED_SCHEMA = (
    "seq_id string, file_name string, modified_at timestamp_ntz, sequence string"
)
CLOSEST_COLUMN_TYPES = {
    "sample_id": "string",
    "file_name": "string",
    "distance": "bigint",
    "max_len": "bigint",
    "diff_pct": "double",
}


class Leaderboard:
    """A table with one row per reference, based on each sample's highest delivery by ``order``.

    Each micro-batch scores its own deliveries and those they supersede. A reference is rescored
    against all samples only when its closest sample is superseded.
    """

    def __init__(self, knowns_df: DataFrame, output: str, order: Sequence[str]) -> None:
        spark = knowns_df.sparkSession
        self._panel = Panel.of(knowns_df).snapshot()
        self._order = order
        schema = f"{DELIVERED_SCHEMA}, batch_no bigint"
        key_cols = ["seq_id", "batch_no"]
        self._deliveries = UpsertTable(
            spark, f"{output}/deliveries", schema, key_cols, order
        )
        null_cols = (
            lit(None).cast(dtype).alias(name)
            for name, dtype in CLOSEST_COLUMN_TYPES.items()
        )
        zero_count = lit(0).cast("bigint").alias("n_samples")
        self._start = self._panel.knowns.select("known_id", zero_count, *null_cols)
        self._table = SnapshotTable(spark, f"{output}/table", self._start.schema)

    def read(self) -> DataFrame:
        """Return each ``known_id`` with ``n_samples`` and its closest sample, or null if none."""
        return self._table.read() if self._table.version() else self._start

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch. Each writes one table version, which is used to detect replays."""
        if self._table.version() > batch_id:
            return
        deliveries_df = batch_df.drop("header").withColumn(
            "batch_no", lit(batch_id).cast("bigint")
        )
        added_df, removed_df = self._changes(
            self._deliveries.upsert(self._counting(deliveries_df)), batch_id
        )

        previous_df = self.read()
        current_closest_df = previous_df.drop("n_samples").filter(
            isnotnull("sample_id")
        )
        deltas_df = added_df.select("sequence", lit(1).alias("change"))
        if removed_df is not None:
            deltas_df = deltas_df.union(removed_df.select("sequence", lit(-1)))
            current_closest_df = self._without(
                current_closest_df, removed_df.select("sample_id")
            )
        closest_df = closest_sample(
            current_closest_df.unionByName(_find_candidates(self._panel, added_df))
        )
        group_deltas_df = (
            self._panel.best(deltas_df)
            .groupBy("known_id")
            .agg(F.sum("change").alias("change"))
        )
        group_sizes_df = previous_df.join(group_deltas_df, "known_id", "left").select(
            "known_id", expr("n_samples + coalesce(change, 0) AS n_samples")
        )
        self._table.replace(group_sizes_df.join(closest_df, "known_id", "left"))

    def _counting(self, deliveries_df: DataFrame) -> DataFrame:
        return keep_max_per_key(deliveries_df, ["seq_id"], self._order)

    def _changes(
        self, incoming_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return accepted deliveries and the sequences they supersede (None if all IDs are new)."""
        history_df = self._deliveries.touched_by(incoming_df).filter(
            col("batch_no") < batch_id
        )
        if history_df.isEmpty():
            return incoming_df, None
        sort_key = struct(*self._order)
        existing_df = self._counting(history_df).select(
            "seq_id", sort_key.alias("old_rank"), col("sequence").alias("old")
        )
        accepted_df = incoming_df.join(existing_df, "seq_id", "left").filter(
            isnull("old") | (sort_key > col("old_rank"))
        )
        return accepted_df, accepted_df.select("seq_id", "old").dropna().toDF(
            "sample_id", "sequence"
        )

    def _without(self, closest_df: DataFrame, replaced_ids_df: DataFrame) -> DataFrame:
        """Drop superseded closest samples and add new candidates for the affected references."""
        stale_df = closest_df.join(replaced_ids_df, "sample_id", "left_semi")
        if stale_df.isEmpty():
            return closest_df
        affected_panel = Panel(
            self._panel.knowns.join(stale_df, "known_id", "left_semi")
        )
        candidates_df = _find_candidates(
            affected_panel, self._counting(self._deliveries.unmerged())
        )
        return closest_df.join(replaced_ids_df, "sample_id", "left_anti").unionByName(
            candidates_df
        )


def _find_candidates(panel: Panel, deliveries_df: DataFrame) -> DataFrame:
    return panel.contenders(as_samples(deliveries_df, "file_name"), 1).select(
        "known_id", *CLOSEST_COLUMN_TYPES
    )
