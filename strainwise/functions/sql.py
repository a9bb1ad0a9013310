"""Register the scoring functions for use in Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from strainwise.functions.distance import edit_distance_udf

PERCENT_DIFFERENCE = "CAST(distance AS DOUBLE) * 100 / IF(max_len = 0, 1, max_len)"
PERCENT_SIMILARITY = f"100 - {PERCENT_DIFFERENCE}"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``edit_distance(a, b)``, ``percent_difference(distance, max_len)`` and
    ``percent_similarity(distance, max_len)``. Spark inlines the last two into generated code.
    """
    spark.udf.register("edit_distance", edit_distance_udf())
    bodies = {
        "percent_difference": PERCENT_DIFFERENCE,
        "percent_similarity": PERCENT_SIMILARITY,
    }
    for name, body in bodies.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(distance BIGINT, max_len BIGINT) "
            f"RETURNS DOUBLE RETURN {body}"
        )
