"""Inputs to the quality classifier: heuristic labelling function votes and hashed features."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from strainwise.llm.words import (
    WordSpans,
    is_white_space,
    mix,
    to_utf8_buffers,
    window_hashes,
)

CLEAN, ABSTAIN, JUNK = 1, 0, -1
LOWER, UPPER, DIGIT, STOP, MARK, SYMBOL, NOTHING = range(7)
# Added to the word count when normalising feature counts, to dampen the signal from short texts.
SMOOTHING_WORDS = 16


def _byte_classes() -> np.ndarray:
    """Return the character class of each byte value. Non-ASCII bytes count as lowercase letters."""
    classes = np.full(256, SYMBOL, np.uint8)
    classes[0x80:] = classes[ord("a") : ord("z") + 1] = LOWER
    classes[ord("A") : ord("Z") + 1] = UPPER
    classes[ord("0") : ord("9") + 1] = DIGIT
    classes[list(b".,;:'\"()-")] = STOP
    classes[list(b"!?")] = MARK
    return classes


class TextSignals:
    """Per-word quality signals for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = to_utf8_buffers(texts)
        self.words = words = WordSpans.of(~is_white_space(data), offsets)
        self.hashes = words.hashes(data)
        self.texts = words.text_numbers()
        classes = _byte_classes()
        is_multibyte = words.ends - words.starts > 1
        self.opening = classes[data[words.starts]]
        self.closing = classes[data[words.ends - 1]]
        self.second = np.where(
            is_multibyte, classes[data[words.starts + is_multibyte]], NOTHING
        )
        self.penultimate = np.where(
            is_multibyte, classes[data[words.ends - 1 - is_multibyte]], NOTHING
        )
        self.word_gaps = _repeat_distances(self.hashes, self.texts)
        starts = words.window_starts(3)
        self.phrase_gaps = np.zeros(len(self.hashes), np.int64)
        self.phrase_gaps[starts] = _repeat_distances(
            window_hashes(self.hashes, starts, 3), self.texts[starts]
        )

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labelling function."""
        counts = self.words.counts()
        votes = np.full((len(counts), len(LABELLING_FUNCTIONS)), ABSTAIN, np.int8)
        for column, labeller in zip(votes.T, LABELLING_FUNCTIONS):
            n_flagged = np.bincount(
                self.texts[labeller.marks(self)], minlength=len(counts)
            )
            flagged_ratio = n_flagged / np.maximum(counts, 1)
            has_min_words = counts >= labeller.min_words
            column[has_min_words & (flagged_ratio <= labeller.clean_up_to)] = CLEAN
            column[has_min_words & (flagged_ratio >= labeller.junk_from)] = JUNK
        return votes

    def features(self, n_features: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hashed feature indices and each text's normalisation factor.

        The indices have one row per feature type: the word, its shape, and the log-scaled distances
        to the previous occurrence of the word and of its trigram.
        """
        shapes = self.opening.astype(np.int64)
        for classes in (self.second, self.penultimate, self.closing):
            shapes = shapes * 8 + classes
        log_gaps = (np.frexp(gaps)[1] for gaps in (self.word_gaps, self.phrase_gaps))
        raw_features = np.array([self.hashes.view(np.int64), shapes, *log_gaps]).view(
            np.uint64
        )
        salts = mix(np.arange(1, len(raw_features) + 1, dtype=np.uint64))[:, None]
        feature_indices = (mix(raw_features ^ salts) >> 32) * np.uint64(
            n_features
        ) >> 32
        return feature_indices.view(np.int64), 1 / (
            self.words.counts() + SMOOTHING_WORDS
        )


def _repeat_distances(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the distance to each hash's previous occurrence in the same text, or 0 if none."""
    index_bits = len(hashes).bit_length()
    sort_keys = mix(hashes + text_indices.view(np.uint64)) >> index_bits << index_bits
    sort_keys = np.sort(sort_keys | np.arange(len(hashes), dtype=np.uint64))
    positions = (sort_keys & np.uint64((1 << index_bits) - 1)).view(np.int64)
    repeats = np.flatnonzero(
        sort_keys[1:] >> index_bits == sort_keys[:-1] >> index_bits
    )
    distances = np.zeros(len(hashes), np.int64)
    distances[positions[repeats + 1]] = positions[repeats + 1] - positions[repeats]
    return distances


class LabellingFunction(NamedTuple):
    """A heuristic that votes on the fraction of words it flags, abstaining between its thresholds."""

    name: str
    clean_up_to: float
    junk_from: float
    marks: Callable[[TextSignals], np.ndarray]
    min_words: int = 20


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", 0.05, 0.15, lambda t: (t.opening == SYMBOL) | (t.closing == SYMBOL)
    ),
    LabellingFunction(
        "shouting", 0.15, 0.5, lambda t: (t.opening == UPPER) & (t.second == UPPER)
    ),
    LabellingFunction("exclaiming", 0.1, 0.35, lambda t: t.closing == MARK),
    LabellingFunction(
        "not_words", 0.1, 0.2, lambda t: (t.opening > UPPER) & (t.second > UPPER)
    ),
    LabellingFunction(
        "odd_endings",
        0.15,
        0.3,
        lambda t: (t.closing > UPPER) & (t.penultimate > UPPER),
    ),
    LabellingFunction("stutter", 0.06, 0.25, lambda t: t.word_gaps == 1),
    LabellingFunction(
        "monotony", 0.2, 0.45, lambda t: (t.word_gaps > 0) & (t.word_gaps <= 8)
    ),
    LabellingFunction("repeated_phrases", 0.15, 0.5, lambda t: t.phrase_gaps > 0),
)
