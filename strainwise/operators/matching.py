"""Compare samples with knowns to find each sample's closest known, or vice versa."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, explode, get, lit

from strainwise.functions.bases import normalize_dna, reverse_complement
from strainwise.functions.distance import (
    INDELS_ONLY,
    SCORE_COLUMNS,
    EditCosts,
    edit_distance,
    max_length,
    percent_difference,
    percent_similarity,
)
from strainwise.functions.text import ascii_upper
from strainwise.operators import measures
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import keep_min_per_key

# Maximum percent difference at which a sample matches a known.
MATCH_THRESHOLD_PCT = 5.0


class PanelSelfTestError(ValueError):
    """Raised when a known does not score 100% against itself."""


def as_samples(samples: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``seq_id`` as ``sample_id``, along with ``sequence`` and ``extra_columns``."""
    other_columns = [name for name in extra_columns if name != "sequence"]
    return samples.select(col("seq_id").alias("sample_id"), "sequence", *other_columns)


def with_similarity(scored: DataFrame) -> DataFrame:
    """Add ``similarity_pct``, computed from ``distance`` and ``max_len``."""
    similarity = percent_similarity(col("distance"), col("max_len"))
    return scored.withColumn("similarity_pct", similarity)


def with_score_columns(df: DataFrame, left: str, right: str) -> DataFrame:
    """Compare two sequence columns and add their distance, maximum length and percentages."""
    scored = df.withColumns(
        {"distance": edit_distance(left, right), "max_len": max_length(left, right)}
    )
    difference = percent_difference(col("distance"), col("max_len"))
    return with_similarity(scored.withColumn("diff_pct", difference))


def compare_all(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Score every known against every sample."""
    pairs = with_similarity(Panel.of(knowns).pairs(as_samples(samples)))
    return pairs.select("known_id", "sample_id", *SCORE_COLUMNS)


def compare_top_k_candidates(
    knowns: DataFrame, samples: DataFrame, k: int = 1
) -> DataFrame:
    """Like ``compare_all``, but prune most pairs that cannot be among a known's ``k`` closest."""
    pairs = with_similarity(Panel.of(knowns).contenders(as_samples(samples), k))
    return pairs.select("known_id", "sample_id", *SCORE_COLUMNS)


def with_closest_known(
    panel: Panel, df: DataFrame, costs: EditCosts | None = None, outer: bool = False
) -> DataFrame:
    """Add the labels and scores of the known with the lowest percent difference to each row.

    If ``costs`` is given, rank by the ``weighted_cost`` of editing the known into the sequence.
    """
    if costs is None:
        scored = with_similarity(panel.best(df, outer=outer))
        score_columns = SCORE_COLUMNS
    else:
        scored = panel.best(df, measures.priced(weighted_cost=costs), outer)
        score_columns = ("weighted_cost",)
    return scored.select(*df.columns, *panel.labels, *score_columns)


def classify(
    knowns: DataFrame,
    samples: DataFrame,
    *extra_columns: str,
    costs: EditCosts | None = None,
) -> DataFrame:
    """Match each sample to its closest known, using ``costs`` if given. Samples may be a stream."""
    matches = with_closest_known(
        Panel.of(knowns), as_samples(samples, *extra_columns), costs
    )
    return matches.select(
        *matches.drop("sequence", *extra_columns).columns, *extra_columns
    )


def closest_sample(pairs: DataFrame) -> DataFrame:
    """Return each known's pair with the lowest percent difference. Pairs may be a stream."""
    return keep_min_per_key(pairs, ["known_id"], ["diff_pct", "sample_id"])


def compare_knowns(knowns: DataFrame) -> DataFrame:
    """Score each unordered pair of knowns once, including each known against itself."""
    pairs = compare_all(knowns, knowns).withColumnRenamed("sample_id", "other_id")
    is_self = (col("known_id") == col("other_id")).alias("is_self")
    return pairs.filter("known_id <= other_id").select(
        "known_id", "other_id", is_self, *SCORE_COLUMNS
    )


def validate_self_similarity(self_scores: DataFrame) -> None:
    """Raise ``PanelSelfTestError`` unless every self-comparison row has 100% similarity."""
    failure = self_scores.filter(~col("similarity_pct").eqNullSafe(100)).first()
    if failure is not None:
        raise PanelSelfTestError(
            f"a known is not 100% similar to itself: {failure.asDict()}"
        )


def classify_approximately(
    knowns: DataFrame, samples: DataFrame, tolerance_pct: float = 1.0
) -> DataFrame:
    """Match each sample to a known within ``tolerance_pct`` percentage points of its best match.

    Shared q-grams select a candidate. Other knowns are aligned only if their lower bound allows
    them to improve on it by the tolerance. The reported percentage is exact for the pair.
    """
    matches = Panel.of(knowns).best(
        as_samples(samples), measures.banded_distance(tolerance_pct)
    )
    return matches.select("sample_id", "known_id", "diff_pct")


def classify_either_strand(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify DNA and RNA case-insensitively, using the best-matching strand.

    Reverse-complementing both sequences preserves their distance, so it is applied to the knowns
    instead of the samples.
    """
    dna = normalize_dna(col("sequence"))
    strands = create_map(lit("forward"), dna, lit("reverse"), reverse_complement(dna))
    both_strands = knowns.select("seq_id", explode(strands).alias("strand", "sequence"))
    matches = Panel.of(both_strands, "strand").best(
        as_samples(samples).withColumn("sequence", dna)
    )
    return matches.select("sample_id", "known_id", "strand", "distance", "diff_pct")


def classify_with_ambiguous_bases(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify without counting N and other ambiguity codes as mutations."""
    upper = ascii_upper(col("sequence"))
    panel = Panel.of(knowns.withColumn("sequence", upper))
    matches = panel.best(
        as_samples(samples).withColumn("sequence", upper),
        measures.AMBIGUITY_AWARE_DISTANCE,
    )
    return matches.select("sample_id", "known_id", "distance", "diff_pct", "n_tied")


def classify_partial_sequences(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Classify fragments and over-long reads by best substring match, skipping empty sequences."""
    is_non_empty = col("sequence") != ""
    panel = Panel.of(knowns.filter(is_non_empty))
    matches = panel.best(
        as_samples(samples).filter(is_non_empty), measures.PARTIAL_DISTANCE
    )
    return matches.select("sample_id", "known_id", "distance", "diff_pct", "n_tied")


def match_margins(knowns: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each sample's two closest knowns and the margin between them in percentage points."""
    first = get("ranking", 0)
    second = get("ranking", 1)
    ranked = Panel.of(knowns).ranked(as_samples(samples), keep=2)
    return ranked.filter(first.isNotNull()).select(
        "sample_id",
        first["known_id"].alias("known_id"),
        first["diff_pct"].alias("diff_pct"),
        second["known_id"].alias("second_known_id"),
        second["diff_pct"].alias("second_diff_pct"),
        (second["diff_pct"] - first["diff_pct"]).alias("margin_pct"),
    )


def compare_weighted(
    knowns: DataFrame, samples: DataFrame, costs: EditCosts
) -> DataFrame:
    """Compute the weighted and indel-only edit distances from each known to each sample."""
    measure = measures.priced(weighted_cost=costs, indel_distance=INDELS_ONLY)
    pairs = Panel.of(knowns).pairs(
        as_samples(samples), measure, mark_best="is_cheapest"
    )
    return pairs.select(
        "known_id", "sample_id", "weighted_cost", "indel_distance", "is_cheapest"
    )


def merge_panels(knowns: DataFrame, release: DataFrame) -> DataFrame:
    """Upsert a new release into a panel by ``seq_id``.

    Columns missing from the release, such as the lineage, keep their existing values.
    """
    update_columns = [name for name in release.columns if name != "seq_id"]
    upserts = release.join(knowns.drop(*update_columns), "seq_id", "left")
    return knowns.join(release, "seq_id", "left_anti").unionByName(
        upserts, allowMissingColumns=True
    )


def find_changed_matches(
    old_knowns: DataFrame, new_knowns: DataFrame, samples: DataFrame
) -> DataFrame:
    """Return the samples whose closest known differs between two panels."""
    df = as_samples(samples)
    for prefix, knowns in (("old", old_knowns), ("new", new_knowns)):
        match_columns = [
            col(name).alias(f"{prefix}_{name}") for name in ("known_id", "diff_pct")
        ]
        df = Panel.of(knowns).best(df).select(*df.columns, *match_columns)
    return df.filter("old_known_id != new_known_id").select(
        "sample_id", "old_known_id", "new_known_id", "old_diff_pct", "new_diff_pct"
    )
