"""Query plans for annotated catalogue records and their protein translations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from strainwise.jobs import staging
from strainwise.operators import records
from strainwise.plans import shared_sql as sql
from strainwise.sources.files import scan_files
from strainwise.sources.tables import table_path
from strainwise.storage import create_temp_dir

PROTEINS_CTE = rf"""
protein AS (
    SELECT source, file_name, {sql.FILE_ID} AS seq_id, generate_subscripts(found, 1)::INT ordinal,
        regexp_replace(unnest(found), '{sql.WHITE_SPACE}', '', 'g') AS translation,
        unnest(regexp_split_to_array(content, '/translation="[\s\S]+?"')[:-2]) AS text_before
    FROM (
        SELECT *, regexp_extract_all(content, '/translation="([\s\S]+?)"', 1) AS found
        FROM (
            SELECT 'known' AS source, * FROM known_records
            UNION ALL SELECT 'sample', * FROM sample_records)))"""


def _records(spark: SparkSession, data_dir: str, source: str = "sample") -> DataFrame:
    return scan_files(spark, table_path(data_dir, f"{source}_records"))


def extract_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all protein translations from known and sample records, joining wrapped lines."""
    known, sample = (
        records.extract_translations(_records(spark, data_dir, source)).select(
            lit(source).alias("source"), "*"
        )
        for source in ("known", "sample")
    )
    return known.union(sample)


TRANSLATIONS_SQL = f"WITH {PROTEINS_CTE} SELECT * EXCLUDE (text_before) FROM protein"


def closest_known_protein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each protein in the sample records to the most similar known protein."""
    known_records = _records(spark, data_dir, "known")
    return records.find_closest_known_protein(known_records, _records(spark, data_dir))


PROTEIN_MATCHES_SQL = f"""
WITH {PROTEINS_CTE},
facing AS (
    SELECT s.*, k.file_name AS known_file, k.ordinal AS known_ordinal, k.translation AS known
    FROM protein s, protein k WHERE s.source = 'sample' AND k.source = 'known'),
pair AS {sql.with_scores("facing", "known", "translation")}
SELECT file_name, ordinal, known_file, known_ordinal, distance, diff_pct
FROM {sql.first_per_key("file_name, ordinal", "diff_pct, known_file, known_ordinal", "pair")}
"""


def protein_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each gene's protein variants by frequency, with edit distance to the most common."""
    return records.count_protein_variants(_records(spark, data_dir))


PROTEIN_VARIANTS_SQL = f"""
WITH {PROTEINS_CTE},
variant AS (
    SELECT regexp_extract_all(text_before, '/gene="([^"]*)"', 1)[-1] AS gene, translation,
        count(DISTINCT file_name) AS n_files
    FROM protein WHERE source = 'sample' AND gene IS NOT NULL GROUP BY ALL)
SELECT gene, row_number() OVER ranking::INT AS rank, translation, n_files,
    levenshtein(translation, first(translation) OVER ranking) AS distance
FROM variant WINDOW ranking AS (PARTITION BY gene ORDER BY n_files DESC, translation)
"""


def import_annotated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sequence, date and location from records; stage valid ones and quarantine the rest."""
    work_dir = create_temp_dir(spark)
    input_dir = table_path(data_dir, "sample_records")
    return staging.import_records(
        spark, input_dir, f"{work_dir}/store", f"{work_dir}/quarantine"
    )


IMPORTED_RECORDS_SQL = rf"""
WITH record AS (
    SELECT *, {sql.LINES} AS lines,
        lines[list_position([line LIKE 'ORIGIN%' FOR line IN lines], true) + 1:] AS tail,
        tail[:list_position([line LIKE '//%' FOR line IN tail], true) - 1] AS origin,
        regexp_extract_all(content, '/collection_date="([^"\r\n]*)"', 1)[1] AS day
    FROM sample_records)
SELECT file_name, {sql.FILE_ID} AS seq_id,
    upper(regexp_replace(array_to_string(origin, ''), '[^A-Za-z]', '', 'g')) AS sequence,
    regexp_extract_all(content, '/country="([^"\r\n]*)"', 1)[1] AS location,
    if(try_cast(day AS DATE)::TEXT = day AND length(day) = 10, day::DATE, NULL) AS collected_on,
    coalesce(sequence != '', false) AS usable
FROM record
"""


def tokenize_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line of the sample records into lowercase tokens for text search."""
    return records.tokenize_records(_records(spark, data_dir))


LINE_TOKENS_SQL = f"""
SELECT file_name, generate_subscripts(lines, 1)::INT AS line_no, list_filter(
    regexp_split_to_array(lower(unnest(lines)), '{sql.WHITE_SPACE}|=|"'), lambda t: t != '') tokens
FROM (SELECT file_name, {sql.LINES} AS lines FROM sample_records WHERE content != '')
"""


def stage_record_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage proteins and line tokens as tables and return a summary per sample record."""
    input_dir = table_path(data_dir, "sample_records")
    return staging.stage_annotations(spark, input_dir, create_temp_dir(spark))


ANNOTATION_SUMMARY_SQL = f"""
WITH {PROTEINS_CTE},
listed AS (
    SELECT file_name, list(translation ORDER BY ordinal) AS proteins
    FROM protein WHERE source = 'sample' GROUP BY file_name),
counted AS (
    SELECT file_name, count(*) AS n_lines, flatten(list(tokens)) AS words
    FROM ({LINE_TOKENS_SQL}) WHERE file_name[1] NOT IN ('_', '.') GROUP BY file_name)
SELECT file_name, coalesce(proteins, []) AS translations, n_lines, len(words) AS n_tokens,
    len(list_distinct(words)) AS n_distinct_tokens
FROM counted LEFT JOIN listed USING (file_name)
"""
