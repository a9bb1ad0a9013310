"""Parse sequence files (``file_name``, ``content``) into sequences, lines and validation statuses.

A file contains a header line and then one sequence, usually wrapped. The header may be repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    split,
    substr,
    transform,
    when,
)

from strainwise.functions.bases import IUPAC_CODES
from strainwise.functions.batches import with_pushdown_barrier
from strainwise.functions.text import (
    ascii_upper,
    first_line,
    remove_white_space,
    sequence_id,
    split_lines,
)
from strainwise.operators.partitioning import (
    keep_max_per_key,
    repartition_for_parsing,
    with_group_aggregates,
)
from strainwise.storage import materialize


def _is_hidden() -> Column:
    return col("file_name").rlike(r"\A[_.]")


def filter_readable_files(files: DataFrame) -> DataFrame:
    """Return the files that have content and are not hidden."""
    return files.filter(~_is_hidden() & (col("content") != ""))


def _body_lines(header: bool = True) -> Column:
    lines = split_lines("content")
    return array_remove(lines, first_line("content")) if header else lines


def _has_multiple_records(body: Column) -> Column:
    return concat(lit("\n"), array_join(body, "\n")).contains("\n>")


def _non_blank_lines(body: Column | str) -> Column:
    return F.filter(body, lambda line: line.rlike(r"\S"))


def _normalize_sequence(text: Column) -> Column:
    return ascii_upper(remove_white_space(text))


def split_header(files: DataFrame, header: bool = True) -> DataFrame:
    """Add ``seq_id``, ``header`` and the ``body`` lines to each non-empty file.

    Hidden files are excluded. With ``header=False`` every line belongs to the body.
    """
    return _split_files(filter_readable_files(files), header)


def _split_files(files: DataFrame, header: bool) -> DataFrame:
    return repartition_for_parsing(files).select(
        "*",
        sequence_id("file_name").alias("seq_id"),
        (first_line("content") if header else lit(None).cast("string")).alias("header"),
        with_pushdown_barrier(_body_lines(header)).alias("body"),
    )


def _is_visible_and_non_empty() -> Column:
    return ~_is_hidden() & ~col("content").eqNullSafe("")


def _skip_reason(is_multi_record: Column) -> Column:
    return when(isnull("content"), "unreadable").when(is_multi_record, "multi_record")


def parse_files(files: DataFrame, header: bool = True) -> DataFrame:
    """Parse each non-hidden, non-empty file into a concatenated ``sequence`` and a ``problem``:
    ``unreadable``, ``multi_record`` or null."""
    return (
        _split_files(files.filter(_is_visible_and_non_empty()), header)
        .withColumn("sequence", _normalize_sequence(array_join("body", "")))
        .withColumn("problem", _skip_reason(_has_multiple_records(col("body"))))
        .drop("content", "body")
    )


def filter_single_record_files(parsed: DataFrame) -> DataFrame:
    """Keep parsed single-record files. Ids are not deduplicated, so this also works on a stream."""
    return parsed.filter(isnull("problem")).drop("problem")


def find_skipped_files(files: DataFrame, header: bool = True) -> DataFrame:
    """Return the files to skip with their ``problem``, which is ``duplicate_id`` for duplicates.

    Among single-record files that share an id, the name that sorts last is kept. Only names are
    shuffled, and only files with a ``>`` after their first character are split into lines.
    """
    has_record_marker = substr("content", lit(2 if header else 1)).contains(">")
    skip_reason = _skip_reason(
        has_record_marker & _has_multiple_records(_body_lines(header))
    ).alias("problem")
    file_metadata = files.filter(_is_visible_and_non_empty()).select(
        "file_name", sequence_id("file_name").alias("seq_id"), skip_reason
    )
    selected_file = F.max(when(isnull("problem"), col("file_name"))).alias("winner")
    affected_ids = (
        file_metadata.groupBy("seq_id")
        .agg(selected_file, count("*").alias("n_files"))
        .filter("winner IS NULL OR n_files > 1")
    )
    skipped = file_metadata.join(affected_ids, "seq_id").filter(
        "file_name IS DISTINCT FROM winner"
    )
    return skipped.select("file_name", "seq_id", "problem").fillna(
        "duplicate_id", "problem"
    )


def assemble_sequences(
    files: DataFrame, header: bool = True, skipped: DataFrame | None = None
) -> DataFrame:
    """Return one sequence per id. Pass ``skipped`` to reuse saved ``find_skipped_files`` output."""
    skipped = (
        materialize(find_skipped_files(files, header)) if skipped is None else skipped
    )
    selected_files = files.join(skipped.select("file_name"), "file_name", "left_anti")
    return parse_files(selected_files, header).drop("problem")


def extract_sequence_lines(files: DataFrame) -> DataFrame:
    """Return each id's non-blank body lines, unchanged and numbered from 1."""
    bodies = split_header(files).select("seq_id", "file_name", "body")
    return (
        keep_max_per_key(bodies, ["seq_id"], ["file_name"])
        .select(
            "seq_id", posexplode(_non_blank_lines("body")).alias("index", "sequence")
        )
        .select("seq_id", (col("index") + 1).alias("line_no"), "sequence")
    )


def file_inventory(files: DataFrame) -> DataFrame:
    """List each readable file's id, header, size and line statistics, and the file count per id."""
    line_lengths = transform(_non_blank_lines("body"), length)
    metrics = {
        "n_bytes": octet_length("content"),
        "n_header_repeats": size(split_lines("content")) - size("body") - 1,
        "n_body_lines": size("line_lengths"),
        "max_line_length": coalesce(array_max("line_lengths"), lit(0)),
    }
    file_stats = (
        split_header(files)
        .withColumn("line_lengths", line_lengths)
        .withColumns({name: metric.cast("bigint") for name, metric in metrics.items()})
        .select("file_name", "seq_id", "header", *metrics)
    )
    inventory = with_group_aggregates(
        file_stats, ["seq_id"], n_files_with_id=count("*")
    )
    return inventory.select(*file_stats.columns, "n_files_with_id")


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``status``: the first validation error found, or ``ok``."""
    body = col("body")
    symbols = "".join(IUPAC_CODES)
    error = (
        when(_is_hidden(), "hidden")
        .when(coalesce("content", lit("")) == "", "empty")
        .when(~col("content").startswith(">"), "no_header")
        .when(_has_multiple_records(body), "multi_record")
        .when(~array_join(body, "").rlike(r"\S"), "no_sequence")
        .when(
            array_join(body, "").rlike(rf"[^{symbols}{symbols.lower()}\s-]"),
            "bad_symbol",
        )
    )
    parsed = repartition_for_parsing(files).withColumn(
        "body", with_pushdown_barrier(_body_lines())
    )
    validated = parsed.select(
        "file_name", sequence_id("file_name").alias("seq_id"), error.alias("fault")
    )
    selected_file = F.max(when(isnull("fault"), col("file_name")))
    dedup_status = when(col("file_name") == col("winner"), "ok").otherwise(
        "duplicate_id"
    )
    return with_group_aggregates(validated, ["seq_id"], winner=selected_file).select(
        "file_name", "seq_id", coalesce("fault", dedup_status).alias("status")
    )


def split_records(files: DataFrame) -> DataFrame:
    """Split each file into one row per record. A line that starts with ``>`` begins a record."""
    raw_records = split(concat_ws("\n", lit(""), "header", "body"), "\n>")
    return (
        split_header(files)
        .select("file_name", posexplode(raw_records).alias("record_no", "record"))
        .filter("record_no > 0")
        .select(
            "file_name",
            "record_no",
            regexp_extract("record", r"\A[^ \t\n]*", 0).alias("record_id"),
            concat(lit(">"), first_line("record")).alias("header"),
            _normalize_sequence(regexp_extract("record", r"(?s)\n.*", 0)).alias(
                "sequence"
            ),
        )
    )
