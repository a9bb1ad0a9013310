"""Text templating that replaces numbers, names and units with typed placeholders."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from strainwise.llm.words import (
    WordSpans,
    between,
    is_alphanumeric,
    lower_ascii,
    mix,
    span_hashes,
    to_utf8_buffers,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
ninety hundred thousand million billion dozen"""

# Units of length, mass, volume, time, speed and currency. Full names also match with a plural "s".
UNIT_ABBREVIATIONS = (
    "mm cm m km ft yd mi mg g kg lb lbs oz ml l ms sec min h hr mph kph usd eur gbp"
)
UNIT_WORDS = """millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch
inches foot feet yard mile milligram gram kilogram ton tonne ounce pound milliliter millilitre liter
litre cup pint quart gallon second minute hour day week month year degree percent cent dollar euro
yen rupee"""

# English words that start sentences and questions. Never treated as names, even when capitalised.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute each every find for
from given he her his how i if in it its let of on she so suppose that the their then there these
they this to we what when where which while who why with you"""


def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table from two-byte UTF-8 characters to their two-byte lowercase, if any."""
    table = np.arange(1 << 16, dtype=np.uint16)
    for letter in map(chr, range(0x80, 0x800)):
        if len(lower := letter.lower().encode()) == 2:
            table[int.from_bytes(letter.encode(), "big")] = int.from_bytes(lower, "big")
    return table


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch: the symbols used to compare windows, plus placeholder kinds and values."""

    words: WordSpans
    symbols: np.ndarray
    kinds: np.ndarray
    values: np.ndarray


class Canonicaliser:
    """Tokenizes texts into alphanumeric words, ignoring case and punctuation."""

    def __init__(self) -> None:
        units = [
            *UNIT_ABBREVIATIONS.split(),
            *(w + suffix for w in UNIT_WORDS.split() for suffix in ("", "s")),
        ]
        lexicon = (
            dict.fromkeys(SENTENCE_OPENERS.split(), WORD)
            | dict.fromkeys(NUMBER_WORDS.split(), NUMBER)
            | dict.fromkeys(units, UNIT)
        )
        data, offsets = to_utf8_buffers(pa.array(list(lexicon)))
        hashes = span_hashes(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        self._listed = hashes[order]
        self._listed_kinds = np.array(list(lexicon.values()))[order]
        self._may_be_listed = np.isin(np.arange(1 << 16), hashes.astype(np.uint16))
        self._lower_case = _build_lowercase_table()

    def views(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the literal tokens and the templated tokens of ``texts``.

        A number starts with a digit or is a number word, and a name starts with a capital. Adjacent
        tokens of the same kind, as in ``3.5`` or ``Mary Ann``, are merged into one placeholder.
        """
        data, offsets = to_utf8_buffers(texts)
        casefolded = self._folded(data)
        words = WordSpans.of(is_alphanumeric(data), offsets)
        hashes = words.hashes(casefolded)
        literal = Tokens(words, hashes, np.zeros(len(hashes), np.uint8), hashes)

        first_bytes = data[words.starts]
        changed = np.append(data != casefolded, False)
        is_capital = (
            changed[words.starts] | (first_bytes >= 0x80) & changed[words.starts + 1]
        )
        kinds = is_capital * np.uint8(NAME) + between(first_bytes, "0", "9") * np.uint8(
            NUMBER
        )
        candidates = np.flatnonzero(self._may_be_listed[hashes.astype(np.uint16)])
        lexicon_indices = np.searchsorted(self._listed, hashes[candidates]).clip(
            max=len(self._listed) - 1
        )
        in_lexicon = self._listed[lexicon_indices] == hashes[candidates]
        kinds[candidates[in_lexicon]] = self._listed_kinds[lexicon_indices[in_lexicon]]

        is_token_start = np.ones(len(kinds) + 1, bool)
        has_gap = words.starts[1:] - words.ends[:-1] > 1
        is_token_start[1:-1] = (kinds[1:] == WORD) | (kinds[1:] != kinds[:-1]) | has_gap
        is_token_start[words.first] = True
        bounds = np.flatnonzero(is_token_start)
        first_words = bounds[:-1]
        last_words = bounds[1:] - 1
        text_starts = np.searchsorted(bounds, words.first)
        merged = WordSpans(
            words.starts[first_words], words.ends[last_words], text_starts
        )
        kinds = kinds[first_words]
        values = hashes[first_words]
        multiword = np.flatnonzero(last_words > first_words)
        values[multiword] = span_hashes(
            casefolded, merged.starts[multiword], merged.ends[multiword]
        )
        placeholders = mix(np.arange(UNIT + 1, dtype=np.uint64))
        symbols = np.where(kinds == WORD, values, placeholders[kinds])
        return literal, Tokens(merged, symbols, kinds, values)

    def _folded(self, data: np.ndarray) -> np.ndarray:
        """Lowercase ASCII and two-byte UTF-8, and replace control characters with spaces."""
        casefolded = np.maximum(lower_ascii(data), ord(" "))
        lead_indices = np.flatnonzero(between(data[:-1], "\xc3", "\xdf"))
        byte_pairs = self._lower_case[
            data[lead_indices].astype(np.uint16) << 8 | data[lead_indices + 1]
        ]
        casefolded[lead_indices], casefolded[lead_indices + 1] = (
            byte_pairs >> 8,
            byte_pairs & 0xFF,
        )
        return casefolded
