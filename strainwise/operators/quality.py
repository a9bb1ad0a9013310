"""Quality checks that distinguish low-quality reads from real variation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from strainwise.functions.bases import BASES, IUPAC_CODES
from strainwise.functions.batches import with_pushdown_barrier
from strainwise.functions.distance import prefix_distances
from strainwise.functions.text import ascii_upper, count_characters
from strainwise.operators.matching import MATCH_THRESHOLD_PCT, as_samples
from strainwise.operators.measures import (
    PARTIAL_DISTANCE,
    UNSCORED,
    thresholded_distance,
)
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import with_group_aggregates
from strainwise.storage import materialize

AMBIGUITY_CODES = "".join(
    code for code, bases in IUPAC_CODES.items() if len(bases) in (2, 3)
)


def quality_profile(samples: DataFrame) -> DataFrame:
    """Compute length, non-base character counts, GC content and molecule type, ignoring case."""
    sequence = col("sequence")
    stats = samples.withColumn("sequence", ascii_upper(sequence)).select(
        "seq_id",
        F.length(sequence).cast("bigint").alias("length"),
        regexp_extract_all(sequence, lit("N+"), 0).alias("n_runs"),
        regexp_replace(sequence, f"[{BASES}U]+", "").alias("unclear"),
        count_characters(sequence, "GC").alias("n_strong"),
        sequence.contains("T").alias("has_t"),
        sequence.contains("U").alias("has_u"),
    )
    non_bases = col("unclear")
    has_t = col("has_t")
    has_u = col("has_u")
    n_uncalled, n_ambiguous, n_gaps = (
        count_characters(non_bases, characters)
        for characters in ("N", AMBIGUITY_CODES, "-")
    )
    run_lengths = array_append(transform("n_runs", F.length), 0)
    n_called = col("length") - F.length(non_bases)
    molecule = when(has_t & has_u, "mixed").when(has_t, "dna").when(has_u, "rna")
    return stats.select(
        "seq_id",
        "length",
        n_uncalled.alias("n_uncalled"),
        n_ambiguous.alias("n_ambiguous"),
        n_gaps.alias("n_gaps"),
        (F.length(non_bases) - n_uncalled - n_ambiguous - n_gaps).alias("n_invalid"),
        array_max(run_lengths).cast("bigint").alias("longest_n_run"),
        try_divide(100 * col("n_strong"), n_called).alias("gc_pct"),
        molecule.when(isnotnull("length"), "unknown").alias("molecule"),
    )


def find_unmatched_samples(
    knowns: DataFrame, samples: DataFrame, within_pct: float = MATCH_THRESHOLD_PCT
) -> DataFrame:
    """Return samples that match no known, with their non-base character and copy counts."""
    sample_rows = as_samples(samples, "instrument_id").filter(isnotnull("sequence"))
    scored = Panel.of(knowns).best(
        sample_rows, thresholded_distance(within_pct), outer=True
    )
    is_unmatched = isnull("diff_pct") | (col("diff_pct") > within_pct)
    unmatched = materialize(scored.filter(is_unmatched).select(*sample_rows.columns))
    return with_group_aggregates(unmatched, ["sequence"], n_copies=count("*")).select(
        "sample_id",
        "instrument_id",
        F.length("sequence").cast("bigint").alias("length"),
        F.length(regexp_replace("sequence", f"[{BASES}]+", ""))
        .cast("bigint")
        .alias("n_unclear"),
        "n_copies",
    )


def find_mixed_samples(
    knowns: DataFrame,
    samples: DataFrame,
    min_edits_saved: int = 4,
    within_pct: float = 2 * MATCH_THRESHOLD_PCT,
) -> DataFrame:
    """Find recombinants or chimeric reads: samples whose two segments match different knowns.

    Every position is tried as a breakpoint, and each segment is aligned to its best known. A sample
    is reported if the best breakpoint saves at least ``min_edits_saved`` edits over a single known
    and leaves it ``within_pct`` of the two knowns. The second check is needed because any split
    improves the score of an unrelated sequence. Ties resolve to the middle breakpoint.
    """
    panel = Panel.of(knowns.filter(col("sequence") != ""))
    best_matches = panel.best(
        as_samples(samples).filter(F.length("sequence") > 1), PARTIAL_DISTANCE
    )
    candidates = best_matches.filter(col("distance") >= min_edits_saved).select(
        "sample_id", "sequence"
    )
    candidate_pairs = panel.pairs(candidates, UNSCORED)
    pairs = panel.join(
        candidate_pairs, panel.knowns.toDF("known_id", "known"), "known_id"
    )
    alignment = struct(
        "known_id",
        prefix_distances("known", "sequence").alias("left"),
        reverse(prefix_distances(reverse("known"), reverse("sequence"))).alias("right"),
    )

    def elementwise_min(column: str) -> Column:
        return aggregate(column, get(column, 0), lambda a, b: zip_with(a, b, _least))

    def get_best_known(side: str, index: Column) -> Column:
        distances = transform("fits", lambda fit: get(fit[side], index))
        position = array_position(distances, get(side, index))
        return element_at("fits.known_id", position.cast("int")).alias(
            f"{side}_known_id"
        )

    def build_breakpoint(pos: Column) -> Column:
        known_ids = get_best_known("left", pos - 1), get_best_known("right", pos)
        return struct(*known_ids, pos.alias("break_after"))

    def split_cost(pos: Column) -> Column:
        return get("left", pos - 1) + get("right", pos)

    length = size("left")
    max_cost = least(
        col("distance_to_one") - min_edits_saved, within_pct * length / 100
    )
    valid_positions = F.filter(
        F.sequence(lit(1), length - 1), lambda pos: split_cost(pos) <= max_cost
    )
    breakpoints = F.filter(
        transform(valid_positions, build_breakpoint),
        lambda b: b.left_known_id != b.right_known_id,
    )
    best_breakpoints = F.filter(
        "breaks", lambda b: split_cost(b.break_after) == col("distance_to_two")
    )
    return (
        pairs.select("sample_id", alignment.alias("fit"))
        .groupBy("sample_id")
        .agg(sort_array(collect_list("fit")).alias("fits"))
        .withColumn("left", with_pushdown_barrier(elementwise_min("fits.left")))
        .withColumn("right", with_pushdown_barrier(elementwise_min("fits.right")))
        .withColumn("distance_to_one", element_at("left", -1).cast("bigint"))
        .withColumn("breaks", with_pushdown_barrier(breakpoints))
        .filter(size("breaks") > 0)
        .withColumn(
            "distance_to_two", array_min(transform("breaks.break_after", split_cost))
        )
        .withColumn(
            "middle", get(best_breakpoints, shiftright(size(best_breakpoints) - 1, 1))
        )
        .select(
            "sample_id",
            "middle.*",
            "distance_to_one",
            col("distance_to_two").cast("bigint"),
        )
    )


def _least(a: Column, b: Column) -> Column:
    return least(a, b)
