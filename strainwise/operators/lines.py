"""Samples staged as one row per text line (``seq_id``, ``line_no``, ``sequence``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from strainwise.functions.distance import SCORE_COLUMNS
from strainwise.functions.text import (
    LINE_WIDTH,
    ascii_upper,
    remove_white_space,
    wrap_lines,
)
from strainwise.operators.matching import with_score_columns
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import spread


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by id and line number, keeping the latest ``staged_at``, then the greatest text.

    ``is_disputed`` flags lines staged with conflicting text. Null lines are treated as empty.
    """
    text = coalesce("sequence", lit(""))
    latest = F.max(struct("staged_at", text.alias("sequence"))).alias("latest")
    return (
        lines.groupBy("seq_id", "line_no")
        .agg(latest, (F.min(text) != F.max(text)).alias("is_disputed"))
        .select(
            "seq_id", "line_no", "latest.sequence", "latest.staged_at", "is_disputed"
        )
    )


def assemble_lines(lines: DataFrame) -> DataFrame:
    """Concatenate each id's deduplicated lines into a sequence and flag gaps in the line numbers.

    Only one row per line is collected, however often an id was staged. Partial aggregation does not
    reduce the size of ``collect_list``, so the deduplicated lines are shuffled directly.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "sequence")))["sequence"]
    assembled = (
        get_latest_lines(lines)
        .repartition("seq_id")
        .groupBy("seq_id")
        .agg(
            remove_white_space(array_join(sorted_lines, "")).alias("sequence"),
            count("*").alias("n_lines"),
            ((F.min("line_no") == 1) & (F.max("line_no") == count("*"))).alias(
                "gapless"
            ),
            count_if("is_disputed").alias("n_conflicts"),
            F.max("staged_at").alias("last_staged_at"),
        )
    )
    return assembled.withColumn("sequence", ascii_upper(col("sequence")))


def compare_lines(
    knowns: DataFrame, lines: DataFrame, width: int = LINE_WIDTH
) -> DataFrame:
    """Score each line against the same line of every known, wrapped at ``width`` characters.

    The comparison is positional: one insertion shifts all later lines. Lines missing from a known
    are treated as empty, and line numbers absent from every known join to an empty line 0.
    """
    panel = Panel.of(knowns)
    wrapped = panel.knowns.select(
        "known_id", wrap_lines("sequence", width).alias("lines")
    )
    max_line_no = wrapped.agg(F.max(size("lines"))).first()[0] or 0
    known_line = coalesce(get("lines", col("slot") - 1), lit("")).alias("known_line")
    known_lines = wrapped.withColumn(
        "slot", explode(sequence(lit(0), lit(max_line_no)))
    )

    join_key = when(col("line_no").between(1, max_line_no), col("line_no")).otherwise(0)
    sample_lines = lines.select(
        col("seq_id").alias("sample_id"), "line_no", "sequence", join_key.alias("slot")
    )
    pairs = panel.join(
        spread(sample_lines), known_lines.select("slot", "known_id", known_line), "slot"
    )
    return with_score_columns(pairs, "known_line", "sequence").select(
        "known_id", "sample_id", "line_no", *SCORE_COLUMNS
    )
