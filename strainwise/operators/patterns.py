"""K-mer statistics across sequences: group signatures and diversity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    posexplode_outer,
    to_date,
    trunc,
    when,
    xxhash64,
)

from strainwise.operators.kmers import decode_kmer, to_kmers
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import spread
from strainwise.operators.variants import get_variants
from strainwise.storage import materialize

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14
# Sentinel code that no k-mer uses. It is added to every sample, so its counts give the group sizes.
ALL_SAMPLES = -1


def find_signature_kmers(
    knowns: DataFrame,
    samples: DataFrame,
    k: int = 12,
    above_inside: float = 0.5,
    at_most_outside: float = 0.25,
) -> DataFrame:
    """Return the k-mers that are common within a similarity group and rare outside it."""
    panel = Panel.of(knowns)
    members = panel.best(get_variants(samples).select("sequence", "n_samples"))
    code = explode(array_append("kmers", ALL_SAMPLES)).alias("code")
    n_total = F.sum("n_inside").over(Window.partitionBy("code"))
    kmer_counts = materialize(
        to_kmers(members.select("known_id", "n_samples", "sequence"), k)
        .select("known_id", "n_samples", code)
        .groupBy("known_id", "code")
        .agg(F.sum("n_samples").alias("n_inside"))
        .withColumn("n_outside", n_total - col("n_inside"))
    )
    is_sentinel = col("code") == ALL_SAMPLES
    group_sizes = (
        kmer_counts.filter(is_sentinel)
        .drop("code")
        .toDF("known_id", "n_group", "n_others")
    )
    return (
        panel.join(kmer_counts.filter(~is_sentinel), group_sizes, "known_id")
        .filter(col("n_inside") > above_inside * col("n_group"))
        .filter(col("n_outside") <= at_most_outside * col("n_others"))
        .select(
            "known_id",
            decode_kmer(col("code"), k).alias("kmer"),
            "n_inside",
            "n_outside",
            (100 * col("n_inside") / col("n_group")).alias("inside_pct"),
        )
    )


def estimate_monthly_diversity(samples: DataFrame, k: int = 21) -> DataFrame:
    """Estimate distinct counts of sequences, k-mers and cumulative k-mers per staging month.

    A single pass builds mergeable HyperLogLog sketches, so only a few kilobytes per task and month
    are shuffled.
    """
    month = trunc(to_date("staged_at"), "month").alias("month_start")
    with_month = spread(samples.filter(isnotnull("sequence")).select(month, "sequence"))
    codes = posexplode_outer("kmers").alias("index", "code")
    kmers = to_kmers(with_month.withColumn("digest", xxhash64("sequence")), k).select(
        "*", codes
    )
    first_row_digest = when(coalesce("index", lit(0)) == 0, col("digest"))
    monthly_sketches = kmers.groupBy("month_start").agg(
        count(first_row_digest).alias("n_samples"),
        hll_sketch_agg(first_row_digest, SKETCH_BITS).alias("sequences"),
        hll_sketch_agg("code", SKETCH_BITS).alias("kmers"),
    )
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_kmers = hll_union_agg("kmers").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "n_samples",
        hll_sketch_estimate("sequences").alias("n_sequences"),
        hll_sketch_estimate("kmers").alias("n_kmers"),
        hll_sketch_estimate(cumulative_kmers).alias("n_kmers_so_far"),
    )
