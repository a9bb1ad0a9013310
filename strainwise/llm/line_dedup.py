"""Line-level deduplication that removes boilerplate: lines that occur on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from strainwise.functions.batches import with_pushdown_barrier
from strainwise.llm.documents import nest_rows, document_key, unnest_rows
from strainwise.operators.partitioning import join_salted
from strainwise.storage import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
HLL_MARGIN_STD_ERRORS = 6
_TRIM_CHARS = " \t\x0b\x0c\r"


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    keep_first: bool = True,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from each document.

    ``text`` is replaced, and ``n_lines`` and ``n_removed_lines`` are added. Lines are split on line
    feeds, trimmed of ASCII whitespace and compared by 64-bit hashes. Blank lines are preserved.
    With ``keep_first``, each line is kept in the lowest-id document that contains it, so a text
    mirrored by many sites is not lost entirely.

    Null texts stay null, and both null and empty texts have zero lines. A null site does not count
    toward ``min_sites``, but its documents are still cleaned. A row with a null id is never treated
    as the first occurrence. Duplicate rows do not increase the site count and get identical
    results. Long texts are not truncated.
    """
    lines = materialize(_explode_lines(docs, site_col))
    boilerplate = find_boilerplate_lines(lines, min_sites, sketch_bits)
    lines_to_remove = join_salted(lines.drop("site"), boilerplate, ["line_hash"])
    if keep_first:
        lines_to_remove = lines_to_remove.filter(
            "key.doc_id IS NULL OR key.doc_id != first_doc_id"
        )
    removals = lines_to_remove.groupBy("key").agg(
        collect_set("line_no").alias("removed")
    )

    rows = nest_rows(docs, document_key()).join(removals, "key", "left")
    rows = rows.withColumn("lines", with_pushdown_barrier(split("row.text", "\n")))
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    text = when(isnull("removed"), col("row.text")).otherwise(cleaned)
    return unnest_rows(
        rows.withColumn("text", with_pushdown_barrier(text)),
        text=col("text"),
        n_lines=when(col("row.text") != "", size("lines")).otherwise(0),
        n_removed_lines=coalesce(array_size("removed"), lit(0)),
    )


def drop_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 5
) -> DataFrame:
    """Apply ``remove_boilerplate``, keeping the input columns and dropping rows it makes blank."""
    rows = nest_rows(docs, col("doc_id"), col("text"), col(site_col).alias("site"))
    without_nested_text = rows.withColumn("row", col("row").withField("text", lit("")))
    cleaned = remove_boilerplate(without_nested_text, "site", min_sites)
    has_words = btrim("text", lit(_TRIM_CHARS + "\n")) != ""
    return unnest_rows(
        cleaned.filter((col("n_removed_lines") == 0) | has_words), text=col("text")
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``first_doc_id`` for lines on at least ``min_sites`` sites.

    Each task builds a HyperLogLog sketch of the sites per line, and the aggregation merges the
    sketches, so memory per line is bounded regardless of site cardinality. An exact distinct count
    is computed only for lines whose estimate is near the threshold.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    margin = math.ceil(
        min_sites * HLL_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    candidates = materialize(
        lines.groupBy("line_hash")
        .agg(estimate.alias("estimate"), F.min("key.doc_id").alias("first_doc_id"))
        .filter(col("estimate") >= min_sites - margin)
    )
    exceeds_margin = col("estimate") > min_sites + margin
    line_sites = lines.select("line_hash", "site").distinct()
    confirmed = (
        join_salted(line_sites, candidates.filter(~exceeds_margin), ["line_hash"])
        .groupBy("line_hash", "first_doc_id")
        .agg(count("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(exceeds_margin)
        .drop("estimate")
        .unionByName(confirmed.drop("n_sites"))
    )


def _explode_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return ``key``, ``site``, ``line_no`` and ``line_hash`` for each non-blank line."""
    keyed_docs = docs.select(
        document_key(), col(site_col).cast("string").alias("site"), "text"
    )
    exploded = posexplode(split("text", "\n")).alias("line_no", "line")
    trimmed = btrim("line", lit(_TRIM_CHARS))
    non_blank_lines = keyed_docs.select("key", "site", exploded).filter(trimmed != "")
    return non_blank_lines.select(
        "key", "site", "line_no", xxhash64(trimmed).alias("line_hash")
    )
