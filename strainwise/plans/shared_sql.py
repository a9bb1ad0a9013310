"""DuckDB SQL fragments shared by the result queries. They are intentionally unoptimised."""

from __future__ import annotations

import string

WHITE_SPACE = r"[ \t\n\v\f\r]"
FILE_ID = r"regexp_replace(file_name, '\.[^.]*$', '')"
LINES = (
    r"regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')"
)
SCORE_COLUMNS = "distance, max_len, diff_pct, 100 - diff_pct AS similarity_pct"


def upper(expr: str) -> str:
    """Build an expression that uppercases ASCII letters only."""
    return f"translate({expr}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def concat_lines(lines: str) -> str:
    """Build an expression that concatenates lines into an uppercase, whitespace-free sequence."""
    return upper(
        f"regexp_replace(array_to_string({lines}, ''), '{WHITE_SPACE}', '', 'g')"
    )


def with_scores(relation: str, left: str, right: str) -> str:
    """Build a subquery adding edit distance, max length and percent difference of two columns."""
    return f"""(
        SELECT *, levenshtein({left}, {right}) AS distance,
            CASE WHEN distance >= 0 THEN greatest(length({left}), length({right})) END AS max_len,
            100 * distance / greatest(max_len, 1) AS diff_pct
        FROM {relation})"""


def pairs(knowns: str = "known_genes", samples: str = "staged_samples") -> str:
    """Build a scored cross join of known sequences and samples, keeping all sample columns."""
    cross_join = f"""(
        SELECT k.seq_id AS known_id, k.sequence AS known, s.seq_id AS sample_id, s.*
        FROM {knowns} k, {samples} s
        WHERE k.sequence IS NOT NULL AND s.sequence IS NOT NULL)"""
    return with_scores(cross_join, "known", "sequence")


def first_per_key(key: str, order_by: str, relation: str) -> str:
    """Build a subquery selecting the first row per key in the given sort order."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def matches(knowns: str = "known_genes", samples: str = "staged_samples") -> str:
    """Build a subquery matching each sample to its closest known sequence."""
    return first_per_key("sample_id", "diff_pct, known_id", pairs(knowns, samples))


def split_files(table: str) -> str:
    """Build a subquery parsing each file into its ID, lines, header, body and multi-record flag."""
    return f"""(
        SELECT *, {FILE_ID} AS seq_id, {LINES} AS lines, lines[1] AS header,
            list_filter(lines, lambda line: line != header) AS body,
            len(list_filter(body, lambda line: line LIKE '>%')) > 0 AS is_bundle
        FROM {table})"""


def readable_files(table: str) -> str:
    """Build a subquery selecting the parsed files that are neither hidden nor empty."""
    return f"(FROM {split_files(table)} WHERE content != '' AND file_name[1] NOT IN ('_', '.'))"


def file_sequences(table: str) -> str:
    """Build a subquery extracting the sequence from each readable single-record file."""
    relation = f"{readable_files(table)} WHERE NOT is_bundle"
    return f"(SELECT * EXCLUDE (content, lines, body), {concat_lines('body')} AS sequence FROM {relation})"


def deduplicated_sequences(table: str) -> str:
    """Build a subquery deduplicating sequences by ID, keeping the file whose name sorts last."""
    return first_per_key("seq_id", "file_name DESC", file_sequences(table))


def first_known_by_date(direction: str, knowns: str = "known_genes") -> str:
    """Build a subquery selecting the earliest (``ASC``) or latest (``DESC``) known sequence."""
    return f"""(
        FROM {knowns} WHERE sequence IS NOT NULL AND collected_on IS NOT NULL
        ORDER BY collected_on {direction}, seq_id LIMIT 1)"""


LATEST_REPORTS = first_per_key(
    "seq_id", "reported_at DESC, report_id DESC", "sample_metadata"
)
COMPLETE_REPORTS = (
    f"(FROM {LATEST_REPORTS} WHERE location IS NOT NULL AND collected_on IS NOT NULL)"
)

VARIANTS = """(
    SELECT min(seq_id) AS variant_id, sequence, count(*) AS n_samples
    FROM staged_samples WHERE sequence IS NOT NULL GROUP BY sequence)"""

LATEST_LINES = first_per_key(
    "seq_id, line_no",
    "staged_at DESC, sequence DESC",
    "(SELECT * REPLACE (coalesce(sequence, '') AS sequence) FROM sample_lines)",
)

ASSEMBLED_LINES = f"""(
    SELECT seq_id, {concat_lines("list(sequence ORDER BY line_no)")} AS sequence, count(*) AS n_lines,
        list(line_no ORDER BY line_no) = generate_series(1, count(*)) AS gapless
    FROM {LATEST_LINES} GROUP BY seq_id)"""

LATEST_VERSIONS = first_per_key(
    "seq_id",
    "updated_at DESC, revision_id DESC NULLS LAST",
    """(
    SELECT seq_id, sequence, revised_at AS updated_at, revision_id, withdrawn FROM sample_revisions
    UNION ALL SELECT seq_id, sequence, staged_at, NULL, false FROM staged_samples)""",
)
