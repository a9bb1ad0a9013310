"""Evaluate closest-known classification against laboratory-reported lineages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    try_divide,
)

from strainwise.functions.distance import EditCosts
from strainwise.operators.matching import as_samples
from strainwise.operators.measures import priced
from strainwise.operators.panel import Panel
from strainwise.operators.reports import get_latest_reports
from strainwise.storage import materialize

CANDIDATE_COSTS = (
    EditCosts(1, 1, 1),
    EditCosts(1, 1, 2),
    EditCosts(2, 2, 1),
    EditCosts(2, 3, 4),
)


def _with_reported_lineage(samples: DataFrame, reports: DataFrame) -> DataFrame:
    labelled = as_samples(samples).join(
        get_latest_reports(reports, "lineage"), "sample_id"
    )
    return labelled.withColumnRenamed("lineage", "reported_lineage").dropna()


def _lineage_panel(knowns: DataFrame) -> Panel:
    return Panel.of(knowns, col("lineage").alias("matched_lineage"))


def confusion_matrix(
    knowns: DataFrame, samples: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count labelled samples by reported lineage and the lineage of their closest known."""
    counts = (
        _lineage_panel(knowns)
        .best(_with_reported_lineage(samples, reports))
        .groupBy("reported_lineage", "matched_lineage")
        .agg(count("*").alias("n_samples"))
    )
    reported_total = F.sum("n_samples").over(Window.partitionBy("reported_lineage"))
    return counts.withColumns(
        {
            "share_pct": 100 * col("n_samples") / reported_total,
            "agrees": col("reported_lineage").eqNullSafe(col("matched_lineage")),
        }
    )


def tune_edit_costs(
    knowns: DataFrame,
    samples: DataFrame,
    reports: DataFrame,
    candidates: Sequence[EditCosts] = CANDIDATE_COSTS,
) -> DataFrame:
    """Return how often the lowest-cost known has the reported lineage, for each set of edit costs.

    Labels are counted per distinct sequence, which is then scored with all cost sets in one pass.
    """
    labels = (
        _with_reported_lineage(samples, reports)
        .groupBy("sequence", "reported_lineage")
        .agg(count("*").alias("n_samples"))
    )
    labels = materialize(labels.withColumn("row_id", monotonically_increasing_id()))
    costs_by_name = {f"cost_{index}": costs for index, costs in enumerate(candidates)}
    n_correct = expr("if(matched_lineage = reported_lineage, n_samples, 0)")
    totals = (
        _lineage_panel(knowns)
        .pairs(labels, priced(**costs_by_name))
        .groupBy("row_id")
        .agg(
            *(
                min_by(n_correct, struct(name, "known_id")).alias(name)
                for name in costs_by_name
            )
        )
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in costs_by_name))
        .withColumn(
            "n_labelled", labels.agg(coalesce(F.sum("n_samples"), lit(0))).scalar()
        )
    )
    trials = [
        struct(
            lit(index).alias("trial"),
            *cost_columns(costs),
            "n_labelled",
            col(name).alias("n_correct"),
        )
        for index, (name, costs) in enumerate(costs_by_name.items())
    ]
    # An unpartitioned window is safe here because there is only one row per candidate.
    rank_window = Window.orderBy(desc("n_correct"), "trial")
    return (
        totals.select(inline(array(*trials)))
        .withColumn("accuracy_pct", try_divide(100 * col("n_correct"), "n_labelled"))
        .withColumn("is_best", row_number().over(rank_window) == 1)
        .drop("trial")
    )


def best_edit_costs(
    knowns: DataFrame,
    samples: DataFrame,
    reports: DataFrame,
    cost_values: Sequence[int],
) -> EditCosts:
    """Grid-search ``cost_values`` for the most accurate edit costs. Ties go to the lowest costs."""
    grid = [EditCosts(*costs) for costs in product(sorted(set(cost_values)), repeat=3)]
    best = tune_edit_costs(knowns, samples, reports, grid).filter("is_best").first()
    return EditCosts(best.insertion_cost, best.deletion_cost, best.substitution_cost)


def cost_columns(costs: EditCosts) -> list[Column]:
    """Return literal ``insertion_cost``, ``deletion_cost`` and ``substitution_cost`` columns."""
    return [lit(cost).alias(f"{edit}_cost") for edit, cost in asdict(costs).items()]
