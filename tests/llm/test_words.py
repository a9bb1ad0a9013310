from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strainwise.llm.words import (
    WordSpans,
    is_white_space,
    to_utf8_buffers,
    window_hashes,
)
from tests.llm.corpus import split_on_whitespace

PIECES = ["a", "b", "\0", " ", "\n", "\x0b", "é", "\u00a0", "abcdefgh", "x" * 70]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_window_hashes_match_iff_contents_are_equal(texts):
    data, offsets = to_utf8_buffers(pa.array(["skipped", *texts], pa.string())[1:])
    words = WordSpans.of(~is_white_space(data), offsets)
    decoded_words = [
        data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert decoded_words == [
        word for text in texts for word in split_on_whitespace(text)
    ]
    assert words.counts().tolist() == [len(split_on_whitespace(text)) for text in texts]

    for width in (1, 2):
        starts = words.window_starts(width)
        windows = [tuple(decoded_words[start : start + width]) for start in starts]
        hashes = window_hashes(words.hashes(data), starts, width)
        assert (
            len(set(windows))
            == len(np.unique(hashes))
            == len(set(zip(windows, hashes)))
        )
