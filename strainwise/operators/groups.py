"""Summaries of similarity groups. A group consists of the samples with the same closest known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    get,
    percentile_approx,
    row_number,
)

from strainwise.functions.sql import register_sql_functions
from strainwise.operators.matching import compare_all, compare_top_k_candidates

PERCENTILES = (50, 90, 99)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 10_000

SIMILARITY_HISTOGRAM_SQL = """
SELECT *, SUM(n_samples) OVER (PARTITION BY known_id ORDER BY band DESC) AS n_at_least
FROM (
    SELECT known_id,
           CAST(FLOOR(percent_similarity(distance, max_len)) AS INT) AS band,
           COUNT(*) AS n_samples,
           AVG(percent_difference(distance, max_len)) AS mean_diff_pct
    FROM {pairs}
    GROUP BY known_id, band
)
"""


def similarity_groups(matches: DataFrame) -> DataFrame:
    """Return each group's size, distinct sequence count and min, mean and max ``diff_pct``.

    ``matches`` must include the ``sequence`` column.
    """
    return matches.groupBy("known_id").agg(
        count("*").alias("n_samples"),
        count_distinct("sequence").alias("n_sequences"),
        F.min("diff_pct").alias("min_diff_pct"),
        avg("diff_pct").alias("mean_diff_pct"),
        F.max("diff_pct").alias("max_diff_pct"),
    )


def difference_percentiles(matches: DataFrame) -> DataFrame:
    """Return each group's size and approximate 50th, 90th and 99th percentiles of ``diff_pct``."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    group_stats = matches.groupBy("known_id").agg(
        count("*").alias("n_samples"),
        percentile_approx("diff_pct", fractions, PERCENTILE_ACCURACY).alias("values"),
    )
    columns = [
        get("values", index).alias(f"p{p}") for index, p in enumerate(PERCENTILES)
    ]
    return group_stats.select("known_id", "n_samples", *columns)


def top_samples(knowns: DataFrame, samples: DataFrame, k: int = 10) -> DataFrame:
    """Return each known's ``k`` closest samples. Spark applies the limit per task pre-shuffle."""
    rank_window = Window.partitionBy("known_id").orderBy("diff_pct", "sample_id")
    pairs = compare_top_k_candidates(knowns, samples, k)
    ranked = pairs.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select(
        "known_id", "rank", "sample_id", "distance", "diff_pct"
    )


def similarity_histogram(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the samples in, and at or above, each 1% similarity bin per known, using Spark SQL."""
    spark = samples.sparkSession
    register_sql_functions(spark)
    return spark.sql(SIMILARITY_HISTOGRAM_SQL, pairs=compare_all(knowns, samples))
