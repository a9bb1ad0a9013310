"""Strain surveillance: aggregate matches by location and collection date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    desc,
    get,
    lit,
    map_from_arrays,
    regr_intercept,
    regr_slope,
    struct,
    trunc,
    when,
)

from strainwise.operators.matching import as_samples
from strainwise.operators.panel import Panel
from strainwise.operators.reports import get_collection_details

DAYS_PER_YEAR = 365.25
# Samples further than this from the earliest known are treated as failed reads, not descendants.
MAX_DRIFT_PCT = 25


def _first_known_by_date(knowns: DataFrame, date_order: Column) -> DataFrame:
    return (
        knowns.dropna(subset=["sequence", "collected_on"])
        .orderBy(date_order, "seq_id")
        .limit(1)
    )


def get_earliest_known(knowns: DataFrame) -> DataFrame:
    """Return the known collected first, or no rows if none has both a sequence and a date."""
    return _first_known_by_date(knowns, asc("collected_on"))


def get_latest_known(knowns: DataFrame) -> DataFrame:
    """Return the known collected last, or no rows if none has both a sequence and a date."""
    return _first_known_by_date(knowns, desc("collected_on"))


def classify_early_or_late(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify each sample as closer to the earliest or latest known. Samples may be a stream."""
    return classify_by_nearest_strain(
        get_earliest_known(knowns), get_latest_known(knowns), samples
    )


def classify_by_nearest_strain(
    early: DataFrame, late: DataFrame, samples: DataFrame
) -> DataFrame:
    """Label each sample as ``closer_to`` ``early`` or ``late``, both single-row DataFrames."""
    early = early.select(lit("early").alias("era"), "sequence")
    late = late.select(lit("late").alias("era"), "sequence")
    ranked = Panel(early.union(late)).ranked(as_samples(samples), keep=2)
    diff_pct = map_from_arrays("ranking.era", "ranking.diff_pct")
    closest_era = get("ranking.era", 0)
    return ranked.filter(closest_era.isNotNull()).select(
        "sample_id",
        diff_pct["early"].alias("early_diff_pct"),
        diff_pct["late"].alias("late_diff_pct"),
        when(diff_pct["early"] == diff_pct["late"], "tie")
        .otherwise(closest_era)
        .alias("closer_to"),
    )


def group_breakdown(
    matches: DataFrame, reports: DataFrame, period: str = "week"
) -> DataFrame:
    """Return group counts and shares by location and ``period`` (week, month, quarter or year)."""
    counts = (
        matches.join(get_collection_details(reports), "sample_id", "left")
        .groupBy(
            "location", trunc("collected_on", period).alias("period_start"), "known_id"
        )
        .agg(count("*").alias("n_samples"))
    )
    total_samples = F.sum("n_samples").over(
        Window.partitionBy("location", "period_start")
    )
    return counts.withColumn("share_pct", 100 * col("n_samples") / total_samples)


def first_detections(matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each group's collection date range per location and lag from its first detection."""
    detections = (
        matches.join(get_collection_details(reports).dropna(), "sample_id")
        .groupBy("known_id", "location")
        .agg(
            count("*").alias("n_samples"),
            F.min("collected_on").alias("first_on"),
            F.max("collected_on").alias("last_on"),
            F.min(struct("collected_on", "sample_id"))["sample_id"].alias(
                "first_sample_id"
            ),
        )
    )
    global_first_date = F.min("first_on").over(Window.partitionBy("known_id"))
    return detections.withColumn("days_behind", datediff("first_on", global_first_date))


def late_strain_takeover(classifications: DataFrame, reports: DataFrame) -> DataFrame:
    """Count ``classify_early_or_late`` results by location and month.

    ``taken_over`` is true if late samples outnumber early ones in that month and all later ones.
    """
    count_exprs = [
        count_if(col("closer_to") == label).alias(f"n_{label}")
        for label in ("early", "late", "tie")
    ]
    monthly_counts = (
        classifications.join(get_collection_details(reports).dropna(), "sample_id")
        .groupBy("location", trunc("collected_on", "month").alias("month_start"))
        .agg(*count_exprs)
    )
    month_desc_window = Window.partitionBy("location").orderBy(desc("month_start"))
    is_late_dominant = col("n_late") > col("n_early")
    return monthly_counts.withColumn(
        "taken_over", bool_and(is_late_dominant).over(month_desc_window)
    )


def divergence_rates(
    knowns: DataFrame, samples: DataFrame, reports: DataFrame
) -> DataFrame:
    """Fit a linear regression per location of edits from the earliest known on years elapsed."""
    origin_panel = Panel.of(
        get_earliest_known(knowns), col("collected_on").alias("origin_on")
    )
    descendants = origin_panel.pairs(as_samples(samples)).filter(
        col("diff_pct") <= MAX_DRIFT_PCT
    )
    years = datediff("collected_on", "origin_on") / DAYS_PER_YEAR
    has_multiple_dates = F.min("collected_on") != F.max("collected_on")
    return (
        descendants.join(get_collection_details(reports).dropna(), "sample_id")
        .groupBy("location")
        .agg(
            count("*").alias("n_samples"),
            when(has_multiple_dates, regr_slope("distance", years)).alias(
                "edits_per_year"
            ),
            when(has_multiple_dates, regr_intercept("distance", years)).alias(
                "intercept"
            ),
        )
    )
