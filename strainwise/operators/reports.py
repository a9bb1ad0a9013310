"""Laboratory reports on where and when samples were collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from strainwise.operators.partitioning import keep_max_per_key

# Later reports are corrections and supersede earlier ones.
REPORT_ORDER = ("reported_at", "report_id")


def get_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``sample_id`` and the given columns from each sample's latest report."""
    projected = reports.select("seq_id", *REPORT_ORDER, *columns)
    latest = keep_max_per_key(projected, ["seq_id"], REPORT_ORDER)
    return latest.select(col("seq_id").alias("sample_id"), *columns)


def get_collection_details(reports: DataFrame) -> DataFrame:
    """Return the latest ``location`` and ``collected_on`` for each reported sample."""
    return get_latest_reports(reports, "location", "collected_on")


def reconcile_reports(samples: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the latest reported date, location and a validation status per id in either table."""
    latest = F.max(struct(*REPORT_ORDER, "collected_on", "location")).alias("latest")
    latest_reports = (
        reports.groupBy("seq_id")
        .agg(latest, count_distinct("report_id").alias("n_reports"))
        .select("seq_id", "latest.collected_on", "latest.location", "n_reports")
    )
    status = (
        when(isnull("staged_at"), "no_sample")
        .when(isnull("n_reports"), "no_report")
        .when(
            isnull("collected_on") | (coalesce("location", lit("")) == ""), "incomplete"
        )
        .when(col("collected_on") > to_date("staged_at"), "future_date")
        .otherwise("ok")
    )
    joined = samples.select("seq_id", "staged_at").join(
        latest_reports, "seq_id", "full"
    )
    return joined.select(
        "seq_id",
        "collected_on",
        "location",
        coalesce("n_reports", lit(0)).alias("n_reports"),
        status.alias("status"),
    )
