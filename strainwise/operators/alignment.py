"""Align each sample to its closest known sequence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    left,
    lit,
    overlay,
    regexp_extract_all,
    repeat,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from strainwise.functions.distance import edit_script
from strainwise.operators.matching import as_samples
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import Lookup
from strainwise.storage import materialize

# Avoid '-', which already appears in sequencer output.
GAP = "."


def _with_edit_scripts(panel: Panel, samples: DataFrame) -> DataFrame:
    matches = panel.best(as_samples(samples))
    with_known = panel.join(matches, panel.knowns.toDF("known_id", "known"), "known_id")
    return with_known.withColumn("script", edit_script("known", "sequence"))


def edits_to_closest_known(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Return a minimal edit ``script`` per sample that turns its closest known into the sample."""
    with_scripts = _with_edit_scripts(Panel.of(knowns), samples)
    return with_scripts.select("sample_id", "known_id", "distance", "script")


def group_alignment(
    knowns: DataFrame, samples: DataFrame, padded: bool = False
) -> DataFrame:
    """Build a multiple alignment of each similarity group around its known (centre-star method).

    A group has ``n_columns``: one per position of its known, plus room for the longest insertion
    at each position. Rows are sparse so that one very long read does not widen all the others.
    ``aligned`` holds the sample's character or the gap ``.`` for each position of the known. Each
    entry in ``insertions`` has the ``position`` it follows, its 1-based ``first_column`` and its
    ``bases``. With ``padded``, full-width ``aligned`` and ``aligned_known`` are returned instead.
    """
    panel = Panel.of(knowns)
    projected = _with_edit_scripts(panel, samples).select(
        "sample_id",
        "known_id",
        inline(array(_project_onto_known(col("sequence"), col("script")))),
    )
    alignments = materialize(projected.drop("used"))

    def add_first_column(insertion: Column) -> Column:
        first_column = get("slots", insertion["position"])["first_column"]
        return insertion.withField("first_column", first_column)

    def overlay_insertion(acc: Column, insertion: Column) -> Column:
        return overlay(acc, insertion["bases"], insertion["first_column"])

    with_layout = (
        Lookup(_build_gap_layouts(panel.knowns, alignments))
        .attach(alignments, "known_id", "layout")
        .select(*alignments.columns, "layout.*")
        .withColumn("insertions", transform("insertions", add_first_column))
    )
    if padded:
        aligned = aggregate("insertions", _insert_gaps("columns"), overlay_insertion)
        return with_layout.select(
            "sample_id", "known_id", aligned.alias("aligned"), "aligned_known"
        )
    aligned = col("columns").alias("aligned")
    return with_layout.select(
        "sample_id", "known_id", aligned, "insertions", "n_columns"
    )


def _project_onto_known(sequence: Column, script: Column) -> Column:
    """Split a sequence into ``columns``, one per position of the known, and ``insertions``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        length = left(edit, F.length(edit) - 1).cast("int")
        op = right(edit, lit(1))
        bases = substr(sequence, acc["used"] + 1, length)
        segment = when(op == "D", repeat(lit(GAP), length)).when(op != "I", bases)
        insertion = struct(
            F.length(acc["columns"]).alias("position"), bases.alias("bases")
        )
        updated_insertions = when(op == "I", array_append(acc["insertions"], insertion))
        return struct(
            (acc["used"] + when(op == "D", 0).otherwise(length)).alias("used"),
            concat_ws("", acc["columns"], segment).alias("columns"),
            updated_insertions.otherwise(acc["insertions"]).alias("insertions"),
        )

    initial = struct(lit(0), lit(""), array()).cast(
        "struct<used int, columns string, insertions array<struct<position int, bases string>>>"
    )
    return aggregate(regexp_extract_all(script, lit(r"\d+\D"), 0), initial, apply_edit)


def _build_gap_layouts(knowns: DataFrame, projected: DataFrame) -> DataFrame:
    """Compute each known's ``slots``: the gap columns after each position, starting at 0."""
    widths = (
        projected.select("known_id", inline("insertions"))
        .groupBy("known_id", "position")
        .agg(F.max(F.length("bases")).alias("width"))
    )
    position = explode(F.sequence(lit(0), F.length("sequence"))).alias("position")
    width = col("width")
    window = Window.partitionBy("known_id").orderBy("position")
    slot = struct(
        (F.sum(width + 1).over(window) - width).cast("int").alias("first_column"),
        repeat(lit(GAP), width).alias("gaps"),
    )
    return (
        knowns.select("known_id", position)
        .join(widths, ["known_id", "position"], "left")
        .fillna({"width": 0})
        .withColumn("slot", slot)
        .groupBy("known_id")
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .join(knowns, "known_id")
        .withColumn("aligned_known", _insert_gaps("sequence"))
        .withColumn("n_columns", F.length("aligned_known"))
        .select("known_id", struct("slots", "aligned_known", "n_columns"))
    )


def _insert_gaps(sequence_col: str) -> Column:
    """Insert the gaps from ``slots`` into a string with one character per position of the known."""
    chars = array_prepend(split(sequence_col, ""), "")
    return array_join(zip_with(chars, "slots.gaps", lambda a, b: concat(a, b)), "")
