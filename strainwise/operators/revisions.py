"""Changes to the staged store: new deliveries, re-sequenced samples and withdrawals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, struct, when

from strainwise.operators.partitioning import Lookup

# The latest version takes precedence. Staged rows have a null revision_id, so revisions win ties.
VERSION_ORDER = ("updated_at", "revision_id")


def staged_to_versions(staged: DataFrame) -> DataFrame:
    """Convert staged samples to the initial version of each id."""
    return staged.select(
        "seq_id",
        "sequence",
        col("staged_at").alias("updated_at"),
        lit(None).cast("bigint").alias("revision_id"),
        lit(False).alias("withdrawn"),
        lit(True).alias("was_staged"),
    )


def revisions_to_versions(revisions: DataFrame) -> DataFrame:
    """Convert revisions to the schema returned by ``staged_to_versions``."""
    return revisions.select(
        "seq_id",
        "sequence",
        col("revised_at").alias("updated_at"),
        "revision_id",
        "withdrawn",
        lit(False).alias("was_staged"),
    )


def apply_revisions(versions: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each id's latest version. Withdrawals stay as tombstones to block older revisions."""
    latest = F.max(struct(*VERSION_ORDER, "sequence", "withdrawn")).alias("newest")
    return (
        versions.unionByName(revisions_to_versions(revisions))
        .groupBy("seq_id")
        .agg(latest, bool_or("was_staged").alias("was_staged"))
        .select("seq_id", "newest.*", "was_staged")
    )


def get_current_samples(versions: DataFrame) -> DataFrame:
    """Return non-withdrawn samples, each marked ``kept``, ``replaced`` or ``inserted``."""
    change_type = (
        when(isnull("revision_id"), "kept")
        .when(col("was_staged"), "replaced")
        .otherwise("inserted")
    )
    return versions.filter(~col("withdrawn")).select(
        "seq_id", "sequence", *VERSION_ORDER, change_type.alias("change")
    )


def with_staged_sequence(revisions: DataFrame, staged: DataFrame) -> DataFrame:
    """Deduplicate revisions and add the matching ``staged_sequence``, if there is one."""
    revised_samples = staged.join(
        revisions.select("seq_id").distinct(), "seq_id", "left_semi"
    )
    staged_lookup = Lookup(revised_samples.select("seq_id", "sequence"))
    enriched = staged_lookup.attach(revisions.distinct(), "seq_id", "staged_sequence")
    return enriched.select(*revisions.columns, "staged_sequence")


def classify_deliveries(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each incoming sequence: ``added``, ``unchanged`` or ``conflict``."""
    existing = stored.select("seq_id", struct("sequence").alias("stored"))
    outcome = (
        when(isnull("stored"), "added")
        .when(col("stored.sequence") == col("sequence"), "unchanged")
        .otherwise("conflict")
    )
    return (
        incoming.join(existing, "seq_id", "left")
        .withColumn("outcome", outcome)
        .drop("stored")
    )
