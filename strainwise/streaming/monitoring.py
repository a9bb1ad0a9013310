"""Streaming aggregates over the matches of staged samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
    window,
)

from strainwise.functions.bases import is_unambiguous_dna
from strainwise.operators.matching import MATCH_THRESHOLD_PCT, classify
from strainwise.operators.measures import thresholded_distance
from strainwise.operators.panel import Panel
from strainwise.sources.results import UpsertTable
from strainwise.sources.staged import read_staged, stream_staged
from strainwise.sources.tables import STAGED_SAMPLES_SCHEMA
from strainwise.storage import cached
from strainwise.streaming.sinks import (
    Pace,
    RunningStream,
    for_each_batch,
    upsert_counts,
)

RUN_COUNT_COLUMNS = ("n_samples", "n_failed", "n_matched", "n_unmatched")
RUNS_SCHEMA = (
    "instrument_id bigint, run_start timestamp_ntz, run_end timestamp_ntz, "
    + ", ".join(f"{name} bigint" for name in (*RUN_COUNT_COLUMNS, "batch_no"))
)


def _stream_samples(spark: SparkSession, store: str, pace: Pace) -> DataFrame:
    return stream_staged(
        spark, store, STAGED_SAMPLES_SCHEMA, pace.files_per_trigger
    ).drop("header")


def count_groups_daily(
    spark: SparkSession, knowns: str, store: str, output: str, pace: Pace = Pace()
) -> RunningStream:
    """Maintain the sample count and mean/max ``diff_pct`` per similarity group and staging date."""
    counts_df = (
        classify(
            read_staged(spark, knowns), _stream_samples(spark, store, pace), "staged_at"
        )
        .groupBy(to_date("staged_at").alias("staged_on"), "known_id")
        .agg(
            count("*").alias("n_samples"),
            avg("diff_pct").alias("mean_diff_pct"),
            F.max("diff_pct").alias("max_diff_pct"),
        )
    )
    return upsert_counts(counts_df, ["staged_on", "known_id"], output, pace)


def alert_on_novel_sequences(
    spark: SparkSession,
    knowns: str,
    store: str,
    output: str,
    pace: Pace = Pace(),
    within_pct: float = MATCH_THRESHOLD_PCT,
) -> RunningStream:
    """Create one alert per unambiguous sequence that matches no reference, and count occurrences.

    The table is keyed by sequence: the first micro-batch containing a sequence inserts its alert,
    and later micro-batches update it.
    """
    unambiguous_df = _stream_samples(spark, store, pace).filter(
        is_unambiguous_dna("sequence")
    )
    first_seen = F.min(struct("staged_at", "sample_id")).alias("first")
    alerts_df = (
        classify(read_staged(spark, knowns), unambiguous_df, "sequence", "staged_at")
        .filter(col("diff_pct") > within_pct)
        .groupBy("sequence", "known_id", "diff_pct")
        .agg(first_seen, count("*").alias("n_samples"))
        .select(
            col("first.sample_id").alias("first_sample_id"),
            "sequence",
            col("first.staged_at").alias("first_staged_at"),
            "n_samples",
            "known_id",
            "diff_pct",
        )
    )
    return upsert_counts(alerts_df, ["sequence"], output, pace)


def summarise_runs(
    spark: SparkSession,
    knowns: str,
    store: str,
    output: str,
    pace: Pace = Pace(),
    longest_pause: str = "6 hours",
    within_pct: float = MATCH_THRESHOLD_PCT,
) -> RunningStream:
    """Sessionize samples into runs per sequencer and maintain failed, matched and unmatched counts.

    A late sample can extend a run or merge two runs. Each micro-batch reads only the runs near its
    time range and writes only those that change. A run merged into another leaves a tombstone with
    zero samples.
    """
    panel = Panel.of(read_staged(spark, knowns))
    max_gap = lit(longest_pause).cast("interval")
    key_cols = ["run_start", "instrument_id"]
    runs_table = UpsertTable(
        spark, f"{output}/table", RUNS_SCHEMA, key_cols, ["batch_no"], "n_samples > 0"
    )
    is_failed = coalesce("sequence", lit("")) == ""
    is_matched = coalesce(col("diff_pct") <= within_pct, lit(False))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Samples in the same tumbling window of length longest_pause always belong to the same run.
        partial_runs_df = (
            panel.best(batch_df, thresholded_distance(within_pct), outer=True)
            .select(
                "instrument_id",
                "staged_at",
                when(~is_failed, is_matched).alias("matched"),
            )
            .groupBy("instrument_id", window("staged_at", longest_pause))
            .agg(
                F.min("staged_at").alias("run_start"),
                F.max("staged_at").alias("run_end"),
                count("*").alias("n_samples"),
                count_if(isnull("matched")).alias("n_failed"),
                count_if("matched").alias("n_matched"),
                count_if(~col("matched")).alias("n_unmatched"),
            )
            .drop("window")
        )
        with cached(partial_runs_df):
            time_range = array(F.min("run_start") - max_gap, F.max("run_end") + max_gap)
            bounds = partial_runs_df.agg(time_range.cast("array<string>")).first()[0]
            lower_bound, upper_bound = (
                lit(bound).cast("timestamp_ntz") for bound in bounds
            )
            overlaps_range = (col("run_end") >= lower_bound) & (
                col("run_start") <= upper_bound
            )
            nearby_runs_df = runs_table.unmerged().filter(overlaps_range)
            if nearby_runs_df.filter(col("batch_no") == batch_id).isEmpty():
                changes_df = _compute_run_changes(
                    runs_table.merged(nearby_runs_df), partial_runs_df, max_gap
                )
                runs_table.upsert(
                    changes_df.withColumn("batch_no", lit(batch_id).cast("bigint"))
                )

    stream_df = _stream_samples(spark, store, pace).filter(isnotnull("instrument_id"))
    query = for_each_batch(stream_df, process_batch, output, pace)
    return RunningStream(query, lambda: runs_table.read().drop("batch_no"))


def _compute_run_changes(
    existing_runs_df: DataFrame, partial_runs_df: DataFrame, max_gap: Column
) -> DataFrame:
    """Return new, extended and merged runs, plus a tombstone for each obsolete ``run_start``."""
    instrument_window = Window.partitionBy("instrument_id").orderBy(
        "run_start", "run_end"
    )
    prev_max_end = F.max("run_end").over(
        instrument_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        existing_runs_df.unionByName(partial_runs_df, allowMissingColumns=True)
        .withColumn("opens_run", col("run_start") > prev_max_end + max_gap)
        .withColumn("run_no", count_if("opens_run").over(instrument_window))
        .groupBy("instrument_id", "run_no")
        .agg(
            F.min("run_start").alias("start"),
            collect_set(when(isnotnull("batch_no"), col("run_start"))).alias(
                "old_starts"
            ),
            bool_or(isnull("batch_no")).alias("is_changed"),
            F.max("run_end").alias("run_end"),
            *(F.sum(name).alias(name) for name in RUN_COUNT_COLUMNS),
        )
        .filter("is_changed")
        .withColumn("run_start", explode(array_union("old_starts", array("start"))))
    )
    count_exprs = (
        expr(f"if(run_start = start, {name}, 0) AS {name}")
        for name in RUN_COUNT_COLUMNS
    )
    return merged_df.select("instrument_id", "run_start", "run_end", *count_exprs)
