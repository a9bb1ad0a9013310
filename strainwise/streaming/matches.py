"""Streaming jobs that maintain a table of matches for staged samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    timestamp_seconds,
    to_date,
    unix_date,
    when,
)

from strainwise.ml.panel_model import PanelModel
from strainwise.operators.lines import assemble_lines, get_latest_lines
from strainwise.operators.matching import as_samples, classify
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import keep_max_per_key
from strainwise.operators.revisions import (
    VERSION_ORDER,
    revisions_to_versions,
    staged_to_versions,
)
from strainwise.operators.surveillance import classify_early_or_late
from strainwise.sources import tables
from strainwise.sources.results import UpsertTable
from strainwise.sources.staged import read_staged, stream_staged
from strainwise.streaming.sinks import (
    Pace,
    RunningStream,
    append_to_table,
    for_each_batch,
)

MATCH_SCHEMA = "known_id string, distance bigint, diff_pct double"
MATCH_COLUMNS = ("known_id", "distance", "diff_pct")
IS_MATCHED = "known_id IS NOT NULL"
SECONDS_PER_DAY = 86_400


def apply_panel_model(
    spark: SparkSession, model: str, store: str, output: str, pace: Pace = Pace()
) -> RunningStream:
    """Score each newly staged sample with a saved ``PanelModel`` and append its match."""
    samples_df = stream_staged(spark, store, files_per_trigger=pace.files_per_trigger)
    scored_df = PanelModel.load(model).transform(as_samples(samples_df))
    return append_to_table(scored_df.filter(IS_MATCHED).drop("sequence"), output, pace)


def judge_early_or_late(
    spark: SparkSession, knowns: str, store: str, output: str, pace: Pace = Pace()
) -> RunningStream:
    """Append whether each staged gene or genome is closer to the earliest or latest reference."""
    samples_df = stream_staged(spark, store, files_per_trigger=pace.files_per_trigger)
    classified_df = classify_early_or_late(
        read_staged(spark, knowns, tables.KNOWNS_SCHEMA), samples_df
    )
    return append_to_table(classified_df, output, pace)


def classify_arriving_lines(
    spark: SparkSession, knowns: str, store: str, output: str, pace: Pace = Pace()
) -> RunningStream:
    """Upsert the match of each gapless sample as its lines arrive or are corrected.

    Corrections can arrive at any time, so all lines must be retained. They are stored in a table
    rather than a state store, and each micro-batch reads and reassembles only the affected samples.
    """
    panel = Panel.of(read_staged(spark, knowns))
    line_key = ["seq_id", "line_no"]
    line_order = ["staged_at", "sequence"]
    lines_table = UpsertTable(
        spark, f"{output}/lines", tables.STAGED_LINES_SCHEMA, line_key, line_order
    )
    schema = f"sample_id string, n_lines bigint, {MATCH_SCHEMA}, batch_no bigint"
    matches_table = UpsertTable(
        spark, f"{output}/table", schema, ["sample_id"], ["batch_no"], IS_MATCHED
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_lines_df = lines_table.upsert(
            get_latest_lines(batch_df).select(*batch_df.columns)
        )
        affected_df = lines_table.touched_by(new_lines_df)
        gapless_sequence = when(col("gapless"), col("sequence"))
        samples_df = as_samples(
            assemble_lines(affected_df).withColumn("sequence", gapless_sequence),
            "n_lines",
        )
        scored_df = panel.best(samples_df, outer=True).select(
            "sample_id", "n_lines", *MATCH_COLUMNS
        )
        matches_table.upsert(
            scored_df.withColumn("batch_no", lit(batch_id).cast("bigint"))
        )

    stream_df = stream_staged(
        spark, store, tables.STAGED_LINES_SCHEMA, pace.files_per_trigger
    )
    query = for_each_batch(stream_df, process_batch, output, pace)
    return RunningStream(query, lambda: matches_table.read().drop("batch_no"))


def follow_revisions(
    spark: SparkSession,
    knowns: str,
    store: str,
    feed: str,
    output: str,
    pace: Pace = Pace(),
) -> RunningStream:
    """Bootstrap matches from a staging table, then apply revisions as inserts, updates and deletes.

    A delete is stored as a timestamped tombstone, so a late-arriving older revision cannot undo it.
    """
    panel = Panel.of(read_staged(spark, knowns))
    schema = f"sample_id string, {MATCH_SCHEMA}, updated_at timestamp_ntz, revision_id bigint"
    table_path = f"{output}/table"
    matches_table = UpsertTable(
        spark, table_path, schema, ["sample_id"], VERSION_ORDER, IS_MATCHED
    )

    def match_versions(versions_df: DataFrame) -> DataFrame:
        masked_df = versions_df.withColumn(
            "sequence", when(~col("withdrawn"), col("sequence"))
        )
        scored_df = panel.best(as_samples(masked_df, *VERSION_ORDER), outer=True)
        return scored_df.select("sample_id", *MATCH_COLUMNS, *VERSION_ORDER)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        matches_table.upsert(
            match_versions(
                keep_max_per_key(
                    revisions_to_versions(batch_df), ["seq_id"], VERSION_ORDER
                )
            )
        )

    if not matches_table.current_folders():
        matches_table.replace(
            match_versions(
                staged_to_versions(
                    read_staged(spark, store, tables.STAGED_SAMPLES_SCHEMA)
                )
            )
        )
    stream_df = stream_staged(
        spark, feed, tables.REVISIONS_SCHEMA, pace.files_per_trigger
    )
    query = for_each_batch(stream_df, process_batch, output, pace)
    return RunningStream(query, lambda: matches_table.read().drop("updated_at"))


def pair_with_reports(
    spark: SparkSession,
    knowns: str,
    store: str,
    reports: str,
    output: str,
    pace: Pace = Pace(),
    within_days: int = 14,
    max_late_days: int | None = None,
) -> RunningStream:
    """Join each lab report to its sample's match, in either arrival order, and append the result.

    A report joins a sample staged at most ``within_days`` before or after it. The join key is the
    sample ID plus a time bucket, which spreads skewed IDs across partitions. State is retained
    indefinitely unless ``max_late_days`` gives an upper bound on how late rows can arrive.
    """
    tolerance = make_dt_interval(lit(within_days))
    period_days = 2 * within_days + 1
    earliest = col("staged_at") - tolerance
    latest = col("staged_at") + tolerance

    def to_period(timestamp: Column) -> Column:
        return floor(unix_date(to_date(timestamp)) / period_days)

    def apply_watermark(df: DataFrame) -> DataFrame:
        if max_late_days is None:
            return df
        # A period can start up to within_days after a row's event time, or a full period before it.
        period_start = timestamp_seconds(col("period") * period_days * SECONDS_PER_DAY)
        delay_days = max_late_days + within_days + period_days
        return df.withColumn("period", period_start).withWatermark(
            "period", f"{delay_days} days"
        )

    samples_df = stream_staged(
        spark, store, tables.STAGED_SAMPLES_SCHEMA, pace.files_per_trigger
    )
    matches_df = (
        classify(read_staged(spark, knowns), samples_df, "staged_at")
        .select("sample_id", "known_id", "diff_pct", "staged_at")
        .withColumn("period", explode(sequence(to_period(earliest), to_period(latest))))
    )
    report_cols = ["location", "collected_on", "reported_at"]
    reports_df = (
        stream_staged(spark, reports, tables.REPORTS_SCHEMA, pace.files_per_trigger)
        .select("report_id", col("seq_id").alias("sample_id"), *report_cols)
        .withColumn("period", to_period(col("reported_at")))
    )
    joined_df = (
        apply_watermark(reports_df)
        .dropDuplicates(["report_id", "period"])
        .join(apply_watermark(matches_df), ["sample_id", "period"])
        .filter(col("reported_at").between(earliest, latest))
        .select("report_id", "sample_id", "known_id", "diff_pct", *report_cols)
    )
    return append_to_table(joined_df, output, pace)
