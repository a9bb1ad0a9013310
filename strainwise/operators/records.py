"""Parse proteins, sequences and qualifiers from annotated records (``file_name``, ``content``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collate,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    get,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    struct,
    try_element_at,
    upper,
    zip_with,
)

from strainwise.functions.distance import edit_distance
from strainwise.functions.text import remove_white_space, sequence_id, split_lines
from strainwise.operators.panel import Panel
from strainwise.operators.partitioning import (
    Lookup,
    keep_min_per_key,
    with_running_aggregate,
    repartition_for_parsing,
)
from strainwise.storage import materialize

# Patterns for the extracted record fields. Each captures the field value in group 1.
TRANSLATION_PATTERN = r'/translation="([\s\S]+?)"'
GENE_PATTERN = r'/gene="([^"]*)"'
COUNTRY_PATTERN = r'/country="([^"\r\n]*)"'
COLLECTION_DATE_PATTERN = r'/collection_date="([^"\r\n]*)"'
ORIGIN = r"(?s)ORIGIN(?<![^\r\n]ORIGIN)[^\r\n]*+(.*?)[\r\n]//"

FULL_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
TOKEN_SEPARATOR_PATTERN = r'[\s="]+'


def _extract_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 1)


def _extract_first(pattern: str) -> Column:
    return get(_extract_all("content", pattern), 0)


def extract_translations(records: DataFrame) -> DataFrame:
    """Extract protein translations with whitespace removed, numbered from 1 within each file."""
    proteins = posexplode(_extract_all("content", TRANSLATION_PATTERN)).alias(
        "index", "wrapped"
    )
    return records.select("file_name", proteins).select(
        "file_name",
        sequence_id("file_name").alias("seq_id"),
        (col("index") + 1).alias("ordinal"),
        remove_white_space("wrapped").alias("translation"),
    )


def find_closest_known_protein(
    known_records: DataFrame, sample_records: DataFrame
) -> DataFrame:
    """Match each protein in the sample records to the most similar known protein."""
    knowns, samples = (
        extract_translations(records).select("file_name", "ordinal", "translation")
        for records in (known_records, sample_records)
    )
    panel = Panel(knowns.toDF("known_file", "known_ordinal", "sequence"))
    return panel.best(samples.toDF("file_name", "ordinal", "sequence")).select(
        "file_name", "ordinal", "known_file", "known_ordinal", "distance", "diff_pct"
    )


def count_protein_variants(records: DataFrame) -> DataFrame:
    """Rank each gene's protein variants by frequency, with edit distance to the most frequent.

    A protein is assigned to the last ``/gene`` qualifier between it and the previous protein.
    """
    proteins = zip_with(
        split("content", TRANSLATION_PATTERN),
        _extract_all("content", TRANSLATION_PATTERN),
        lambda preceding_text, raw_translation: struct(
            try_element_at(_extract_all(preceding_text, GENE_PATTERN), lit(-1)).alias(
                "gene"
            ),
            remove_white_space(raw_translation).alias("translation"),
        ),
    )
    variants = materialize(
        repartition_for_parsing(records)
        .select(inline(array_distinct(proteins)))
        .dropna()
        .groupBy("gene", "translation")
        .agg(count("*").alias("n_files"))
    )
    sort_keys = [-col("n_files"), "translation"]
    dominant_lookup = Lookup(
        keep_min_per_key(variants, ["gene"], sort_keys).select("gene", "translation")
    )
    ranked = with_running_aggregate(
        variants.withColumn("rank", lit(1)), "gene", sort_keys, "rank", F.sum
    )
    return dominant_lookup.attach(ranked, "gene", "dominant").select(
        "gene",
        col("rank").cast("int"),
        "translation",
        "n_files",
        edit_distance("translation", "dominant").alias("distance"),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse sequence, location and collection date, flagging non-empty sequences as ``usable``."""
    sequence = upper(regexp_replace(_extract_first(ORIGIN), "[^A-Za-z]+", ""))
    date = regexp_substr(
        _extract_first(COLLECTION_DATE_PATTERN), lit(FULL_DATE_PATTERN)
    )
    parsed = repartition_for_parsing(records).select(
        "file_name",
        sequence_id("file_name").alias("seq_id"),
        sequence.alias("sequence"),
        _extract_first(COUNTRY_PATTERN).alias("location"),
        date.try_cast("date").alias("collected_on"),
    )
    return parsed.withColumn("usable", coalesce(col("sequence") != "", lit(False)))


def tokenize_records(
    records: DataFrame,
    pattern: str = TOKEN_SEPARATOR_PATTERN,
    gaps: bool = True,
    lowercase: bool = True,
) -> DataFrame:
    """Split each line of each record into non-empty tokens.

    ``pattern`` is a Java regex that matches separators if ``gaps`` is true, and tokens otherwise.
    """
    line = col("line")
    if lowercase:
        # The UNICODE collation lowercases using the root locale, regardless of the JVM locale.
        line = lower(collate(line, "UNICODE")).cast("string collate UTF8_BINARY")
    tokens = split(line, pattern) if gaps else regexp_extract_all(line, lit(pattern), 0)
    lines = repartition_for_parsing(records).select(
        "file_name", posexplode(split_lines("content")).alias("index", "line")
    )
    return lines.select(
        "file_name",
        (col("index") + 1).alias("line_no"),
        array_remove(tokens, "").alias("tokens"),
    )


def summarize_annotations(translations: DataFrame, tokens: DataFrame) -> DataFrame:
    """Collect each file's ``extract_translations`` output in order, with line and token counts."""
    sorted_translations = sort_array(collect_list(struct("ordinal", "translation")))[
        "translation"
    ]
    proteins = translations.groupBy("file_name").agg(
        sorted_translations.alias("translations")
    )
    counts = (
        tokens.select("file_name", "line_no", explode_outer("tokens").alias("token"))
        .groupBy("file_name")
        .agg(
            F.max("line_no").cast("bigint").alias("n_lines"),
            count("token").alias("n_tokens"),
            count_distinct("token").alias("n_distinct_tokens"),
        )
    )
    return counts.join(proteins, "file_name", "left").select(
        "file_name",
        coalesce("translations", array()).alias("translations"),
        *counts.drop("file_name").columns,
    )
