"""String column helpers. Whitespace and case operations affect ASCII characters only."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    when,
)

LINE_WIDTH = 60


def split_lines(content: Column | str) -> Column:
    """Split text on LF, CRLF or CR. A trailing line break does not add an empty line."""
    return regexp_extract_all(content, lit(r"(?!\z)([^\r\n]*)(?:\r\n|\n|\r|\z)"), 1)


def first_line(content: Column | str) -> Column:
    """Return the text before the first line break."""
    return regexp_extract(content, r"\A[^\r\n]*", 0)


def wrap_lines(text: Column | str, width: int = LINE_WIDTH) -> Column:
    """Split text into lines of ``width`` characters. The last line may be shorter."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{width}}}"), 0)


def remove_white_space(text: Column | str) -> Column:
    """Remove all spaces, tabs, line breaks and form feeds."""
    return regexp_replace(text, r"\s+", "")


def ascii_upper(text: Column) -> Column:
    """Convert only a-z to uppercase. Unlike ``upper``, this never changes the string length."""
    translated = translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return when(text.rlike("[a-z]"), translated).otherwise(text)


def count_characters(text: Column, characters: str) -> Column:
    """Count the total occurrences of the given ASCII ``characters`` in ``text``."""
    remaining = text
    for character in characters:
        remaining = replace(remaining, lit(character))
    return (octet_length(text) - octet_length(remaining)).cast("bigint")


def sequence_id(file_name: Column | str) -> Column:
    """Derive a sequence id from a file name by removing its last extension."""
    return regexp_replace(file_name, r"\.[^.]*\z", "")
