"""Variants: the distinct sample sequences, each identified by its lowest ``seq_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull


def get_variants(samples: DataFrame) -> DataFrame:
    """Return ``variant_id``, ``sequence`` and ``n_samples`` for each distinct non-null sequence."""
    return (
        samples.filter(isnotnull("sequence"))
        .groupBy("sequence")
        .agg(F.min("seq_id").alias("variant_id"), count("*").alias("n_samples"))
        .select("variant_id", "sequence", "n_samples")
    )


def identical_sequence_groups(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each variant's sample and instrument counts, staging times and any identical known."""
    variant_stats = (
        samples.filter(isnotnull("sequence"))
        .groupBy("sequence")
        .agg(
            F.min("seq_id").alias("variant_id"),
            count("*").alias("n_samples"),
            count_distinct("instrument_id").alias("n_instruments"),
            F.min("staged_at").alias("first_staged_at"),
            F.max("staged_at").alias("last_staged_at"),
        )
    )
    known_sequences = knowns.groupBy("sequence").agg(F.min("seq_id").alias("known_id"))
    return variant_stats.join(known_sequences, "sequence", "left").select(
        "variant_id",
        "sequence",
        "n_samples",
        "n_instruments",
        "first_staged_at",
        "last_staged_at",
        "known_id",
    )
