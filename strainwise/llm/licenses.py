"""Detection of license texts and notices in documents.

Templates and documents are normalized to alphanumeric characters and fingerprinted by winnowing
(Schleimer, Wilkerson and Aiken, SIGMOD 2003). An inverted index of template fingerprints yields
candidate regions for each template. A banded word-level local alignment then measures how much of
the template each candidate covers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array
from pyspark.sql.pandas.types import from_arrow_type

from strainwise.llm.documents import apply_text_udf, limit_arrow_batch_size
from strainwise.llm.license_templates import TEMPLATES, LicenseTemplate
from strainwise.llm.words import (
    WordSpans,
    uint64_windows,
    is_alphanumeric,
    lower_ascii,
    lengths_to_offsets,
    opens_run,
    concat_ranges,
    to_utf8_buffers,
)

GRAM_BYTES = 8
# Any shared run of GRAM_BYTES + WINDOW_GRAMS - 1 letters and digits shares a fingerprint.
WINDOW_GRAMS = 8
# Maximum distance, in words, between an alignment and the diagonals where fingerprints matched.
BAND_WORDS = 8
# Limit on the total template size, because the index is serialized with every task.
MAX_TEMPLATE_BYTES = 16 << 20
MATCH, MISMATCH, GAP = 2, -1, -1

_FILTER_BITS = 18
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    min_fingerprint_fraction: float = 0.2,
) -> DataFrame:
    """Add ``license_matches``, in text order, and ``licenses`` columns to ``docs``.

    Each match has the ``license``, its ``coverage`` of the template's words, and zero-based
    ``start`` (inclusive) and ``end`` (exclusive) character offsets. Case, punctuation and line
    breaks are ignored. A region is aligned if it has at least ``min_fingerprint_fraction`` of a
    template's fingerprints, and reported if it has all the keywords and reaches ``min_coverage``.
    Overlapping matches are resolved by alignment score, then coverage, then template order.
    ``licenses`` holds the sorted distinct license names.

    Each row is scanned in full and independently, without a shuffle. Null and empty texts have no
    matches.
    """
    limit_arrow_batch_size(docs.sparkSession)
    index = TemplateIndex(templates)

    def find_licenses(texts: pa.Array) -> pa.Array:
        return pa.array(
            index.matches(texts, min_coverage, min_fingerprint_fraction), _MATCHES_TYPE
        )

    matches = apply_text_udf(find_licenses, from_arrow_type(_MATCHES_TYPE))
    license_names = sort_array(array_distinct("license_matches.license"))
    return docs.withColumn("license_matches", matches).withColumn(
        "licenses", license_names
    )


class _TokenizedTexts:
    """A batch of texts tokenized into lowercase alphanumeric words."""

    def __init__(self, texts: pa.Array) -> None:
        data, self.offsets = to_utf8_buffers(texts)
        self.data = lower_ascii(data)
        self._inside = is_alphanumeric(data)
        self.words = WordSpans.of(self._inside, self.offsets)

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's minimum n-gram hash and the position where it became the minimum."""
        alnum_bytes = self.data[self._inside]
        gram_hashes = uint64_windows(alnum_bytes)[:-1] * np.uint64(0x9E3779B97F4A7C15)
        min_hashes = (gram_hashes >> 32).astype(np.uint32)
        span = 1
        while span < WINDOW_GRAMS:
            min_hashes = np.minimum(min_hashes[:-span], min_hashes[span:])
            span = 2 * span

        lookahead = GRAM_BYTES + WINDOW_GRAMS - 2
        text_bounds = lengths_to_offsets(self.words.ends - self.words.starts)[
            self.words.first
        ]
        is_selected = np.zeros(len(alnum_bytes) + 1, bool)
        is_selected[: len(min_hashes)] = opens_run(min_hashes)
        is_selected[text_bounds] = True
        tail_lengths = np.minimum(np.diff(text_bounds), lookahead)
        is_selected[concat_ranges(text_bounds[1:] - tail_lengths, tail_lengths)] = False
        positions = np.flatnonzero(is_selected[:-1])
        return min_hashes[positions], positions

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each alphanumeric byte position to a text index and a word index within that text."""
        word_bounds = lengths_to_offsets(self.words.ends - self.words.starts)
        word_indices = np.searchsorted(word_bounds, positions, "right") - 1
        text_indices = np.searchsorted(self.words.first, word_indices, "right") - 1
        return text_indices, word_indices - self.words.first[text_indices]

    def spelled(
        self, text_idx: int, start: int = 0, end: int | None = None
    ) -> list[bytes]:
        """Return the words ``[start:end]`` of a text as byte strings."""
        word_slice = slice(*self.words.first[text_idx : text_idx + 2])
        spans = zip(
            self.words.starts[word_slice][start:end],
            self.words.ends[word_slice][start:end],
        )
        return [self.data[a:b].tobytes() for a, b in spans]

    def character_spans(
        self, text_idx: int, word_spans: list[tuple[int, int]]
    ) -> list[list[int]]:
        """Convert inclusive (first, last) word spans to [start, end) character offsets."""
        start, end = self.offsets[text_idx : text_idx + 2]
        first, last = (np.array(word_spans) + self.words.first[text_idx]).T
        char_offsets = lengths_to_offsets(self.data[start:end] & 0xC0 != 0x80)
        byte_spans = (
            np.column_stack([self.words.starts[first], self.words.ends[last]]) - start
        )
        return char_offsets[byte_spans].tolist()


class _Match(NamedTuple):
    first_word: int
    last_word: int
    score: int
    coverage: float
    template: int


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[LicenseTemplate]) -> None:
        if (
            sum(len(template.text.encode()) for template in templates)
            > MAX_TEMPLATE_BYTES
        ):
            raise ValueError(
                f"templates exceed {MAX_TEMPLATE_BYTES} bytes; use fewer at once"
            )
        texts = _TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        keywords = _TokenizedTexts(
            pa.array([template.key_words for template in templates], pa.string())
        )
        self._names = [template.license for template in templates]
        self._words = [texts.spelled(i) for i in range(len(templates))]
        self._key_words = [set(keywords.spelled(i)) for i in range(len(templates))]

        hashes, positions = texts.fingerprints()
        order = np.argsort(hashes, kind="stable")
        self._hashes, (self._templates, self._places) = hashes[order], texts.locate(
            positions[order]
        )
        self._n_fingerprints = np.bincount(self._templates, minlength=len(templates))
        if not self._n_fingerprints.all():
            raise ValueError(
                f"a template needs {GRAM_BYTES + WINDOW_GRAMS - 1} letters or digits"
            )
        self._may_have = np.zeros(1 << _FILTER_BITS, bool)
        self._may_have[hashes & (1 << _FILTER_BITS) - 1] = True

    def matches(
        self, batch: pa.Array, min_coverage: float, min_fraction: float
    ) -> list[list[tuple]]:
        """Return the matches in each text as (license, coverage, start, end) tuples."""
        texts = _TokenizedTexts(batch)
        matches_by_text: dict[int, list[_Match]] = {}
        for text_idx, template_idx, low, high in self._candidates(texts, min_fraction):
            for match in self._aligned(
                texts, text_idx, template_idx, low, high, min_coverage
            ):
                matches_by_text.setdefault(text_idx, []).append(match)

        results: list[list[tuple]] = [[] for _ in range(len(batch))]
        for text_idx, text_matches in matches_by_text.items():
            best_matches = _drop_overlapping_matches(text_matches)
            spans = texts.character_spans(
                text_idx, [match[:2] for match in best_matches]
            )
            results[text_idx] = [
                (self._names[match.template], match.coverage, *span)
                for match, span in zip(best_matches, spans)
            ]
        return results

    def _candidates(
        self, texts: _TokenizedTexts, min_fraction: float
    ) -> list[list[int]]:
        """Find ranges of diagonals with at least ``min_fraction`` of a template's fingerprints.

        Each candidate is [text index, template index, lowest diagonal, highest diagonal]. A
        diagonal is a word's index in the text minus its index in the template.
        """
        hashes, positions = texts.fingerprints()
        passes_filter = self._may_have[hashes & (1 << _FILTER_BITS) - 1]
        hashes = hashes[passes_filter]
        positions = positions[passes_filter]
        posting_starts = np.searchsorted(self._hashes, hashes)
        n_postings = np.searchsorted(self._hashes, hashes, "right") - posting_starts
        postings = concat_ranges(posting_starts, n_postings)
        text_indices, word_indices = texts.locate(np.repeat(positions, n_postings))

        hits = [
            word_indices - self._places[postings],
            self._templates[postings],
            text_indices,
        ]
        diagonals, template_indices, text_indices = np.array(hits)[:, np.lexsort(hits)]
        exceeds_band = np.diff(diagonals, prepend=0) > BAND_WORDS
        starts = np.flatnonzero(
            opens_run(text_indices) | opens_run(template_indices) | exceeds_band
        )
        n_hits = np.diff(starts, append=len(diagonals))
        clusters = [text_indices[starts], template_indices[starts], diagonals[starts]]
        clusters = np.column_stack([*clusters, diagonals[starts + n_hits - 1]])
        return clusters[
            n_hits >= min_fraction * self._n_fingerprints[template_indices[starts]]
        ].tolist()

    def _aligned(
        self,
        texts: _TokenizedTexts,
        text_idx: int,
        template_idx: int,
        low: int,
        high: int,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield the matches near diagonals ``low`` to ``high``. A notice may repeat, so a wide range
        is split into narrow bands, and each band is realigned after masking every match found.
        """
        template_words = self._words[template_idx]
        for left, right in pairwise([*range(low, high + 1, 2 * BAND_WORDS), high]):
            left = left - BAND_WORDS
            right = right + BAND_WORDS
            start = max(left, 0)
            words: list[bytes | None] = list(
                texts.spelled(text_idx, start, right + len(template_words))
            )
            while True:
                score, pairs = banded_alignment(
                    template_words, words, left - start, right - start
                )
                coverage = len(pairs) / len(template_words)
                if not pairs or coverage < min_coverage:
                    break
                first, last = pairs[0][1], pairs[-1][1]
                if self._key_words[template_idx] <= {
                    template_words[i] for i, _ in pairs
                }:
                    yield _Match(
                        start + first, start + last, score, coverage, template_idx
                    )
                words[first : last + 1] = [None] * (last + 1 - first)


def banded_alignment(
    template: Sequence, words: Sequence, low: int, high: int
) -> tuple[int, list[tuple[int, int]]]:
    """Compute the best Smith-Waterman local alignment within diagonals ``low`` to ``high``.

    Return the score and the (``template`` index, ``words`` index) pair of each matching word.
    """
    scores: dict[tuple[int, int], int] = {}
    best_score, cell = 0, (-1, -1)
    for i, template_word in enumerate(template):
        for j in range(max(i + low, 0), min(i + high + 1, len(words))):
            diag_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if words[j] == template_word else MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            if (score := max(diag_score, gap_score)) > 0:
                scores[i, j] = score
                if score > best_score:
                    best_score, cell = score, (i, j)

    pairs = []
    while cell in scores:
        i, j = cell
        is_match = template[i] == words[j]
        if scores[cell] == scores.get((i - 1, j - 1), 0) + (
            MATCH if is_match else MISMATCH
        ):
            pairs += [cell] * is_match
            cell = (i - 1, j - 1)
        else:
            cell = (
                (i - 1, j)
                if scores[cell] == scores.get((i - 1, j), 0) + GAP
                else (i, j - 1)
            )
    return best_score, pairs[::-1]


def _drop_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    best_matches, covered_words = [], set()
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first_word)
    ):
        word_range = range(match.first_word, match.last_word + 1)
        if covered_words.isdisjoint(word_range):
            covered_words.update(word_range)
            best_matches.append(match)
    return sorted(best_matches)
