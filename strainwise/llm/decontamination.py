"""Detection of documents containing benchmark items, even with changed numbers, names and units.

Token windows from items and documents are hashed twice, verbatim and as templates, and joined on
the hash. The windows that a document shares with one item at the same offset form a match. A
template match counts only if its placeholders are substituted consistently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    isnotnull,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from strainwise.llm.documents import (
    document_key,
    slice_batches,
    text_or_empty,
    limit_arrow_batch_size,
    anti_join_keys,
)
from strainwise.llm.templating import NAME, WORD, Canonicaliser, Tokens
from strainwise.llm.words import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)
from strainwise.operators.partitioning import join_salted
from strainwise.storage import materialize

# Maximum Bloom filter size in 64-bit words. If the filter saturates, more windows reach the join.
MAX_FILTER_WORDS = 1 << 22
_BIT_SHIFTS = (46, 52, 58)

_WINDOW_SCHEMA = (
    "key struct<doc_id: long, text_hash: long>, hash long, is_template boolean, start long, "
    "width int, n_tokens long, slots array<struct<kind: tinyint, value: long>>"
)


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for how much of a benchmark item a document must contain to match it.

    A match must cover at least ``enough_tokens`` of the item's tokens, or the fraction
    ``enough_share`` of them. An item shorter than ``window`` forms a single window. A window needs
    at least ``min_fixed_words`` non-placeholder words, since fewer would match by chance.
    """

    window: int = 8
    min_fixed_words: int = 4
    enough_tokens: int = 13
    enough_share: float = 0.6


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row for each position at which a document matches a benchmark item.

    ``benchmark`` has the columns ``item_id`` and ``text``. Each match has the document ``key``, the
    ``item_id``, its ``coverage`` as a fraction of the item's tokens, and its ``kind``: ``verbatim``
    (ignoring case and punctuation), ``reparameterised``, or ``inconsistent``. Placeholders are
    consistent if each value in the item maps to a single value throughout the match, and no two of
    the item's names map to the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    items = benchmark.select(
        col("item_id").alias("doc_id"), text_or_empty().alias("text")
    )
    distinct_items = items.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    item_windows = materialize(_extract_windows(distinct_items, thresholds))
    n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )
    hits = materialize(
        _extract_windows(
            docs, thresholds, widths, lambda h: _might_contain(bloom.value, h)
        )
    )

    item = struct("key.doc_id", "key.text_hash", "start", "n_tokens", "slots").alias(
        "item"
    )
    joined = join_salted(
        hits, item_windows.select("hash", "is_template", item), ["hash", "is_template"]
    )

    def count_distinct(arrays: Column) -> Column:
        return size(array_distinct(flatten(collect_list(arrays))))

    def extract_names(slots_col: str) -> Column:
        return F.filter(slots_col, lambda slot: slot["kind"] == NAME)["value"]

    covered_positions = sequence("item.start", col("item.start") + col("width") - 1)
    replacements = zip_with(
        "item.slots.value", "slots.value", lambda a, b: xxhash64(a, b)
    )
    values_consistent = count_distinct(replacements) == count_distinct(
        col("item.slots.value")
    )
    names_distinct = count_distinct(extract_names("item.slots")) == count_distinct(
        extract_names("slots")
    )
    consistent = (values_consistent & names_distinct).alias("consistent")
    shift = (col("start") - col("item.start")).alias("shift")
    # Group size is bounded by the number of windows in one item.
    matches = joined.groupBy(
        "key", "item.doc_id", "item.text_hash", "item.n_tokens", "is_template", shift
    ).agg(count_distinct(covered_positions).alias("n_covered"), consistent)

    coverage = col("n_covered") / col("n_tokens")
    has_min_tokens = col("n_covered") >= thresholds.enough_tokens
    kind = (
        when(~col("is_template"), "verbatim")
        .when(col("consistent"), "reparameterised")
        .otherwise("inconsistent")
    )
    return matches.filter(
        has_min_tokens | (coverage >= thresholds.enough_share)
    ).select(
        "key",
        col("doc_id").alias("item_id"),
        kind.alias("kind"),
        coverage.alias("coverage"),
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Return one row per document with ``doc_id``, a ``contaminated`` flag, the number of matched
    items, and the ``item_id``, ``kind`` and ``coverage`` of its best match from
    ``find_benchmark_matches``.

    Inconsistent matches are ignored. Ties go to verbatim matches, then to the lowest item id, and
    duplicate items count once. Null and empty texts never match, on either side. Long texts are not
    truncated. Rows with null or duplicate ids are evaluated on their own text.
    """
    sort_key = struct(-col("coverage"), col("kind") != "verbatim", "item_id")
    best = min_by(struct("item_id", "kind", "coverage"), sort_key).alias("best")
    per_item = (
        _find_contaminating_matches(docs, benchmark, thresholds)
        .groupBy("key", "item_id")
        .agg(best)
    )
    per_doc = (
        per_item.select("key", "best.*")
        .groupBy("key")
        .agg(best, count("*").alias("n_items"))
    )
    return (
        docs.select(document_key())
        .join(per_doc, "key", "left")
        .select(
            "key.doc_id",
            isnotnull("best").alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Drop the rows that ``contamination_report`` flags, and return the rest unchanged."""
    return anti_join_keys(
        docs, _find_contaminating_matches(docs, benchmark, thresholds)
    )


def _find_contaminating_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: MatchThresholds
) -> DataFrame:
    return find_benchmark_matches(docs, benchmark, thresholds).filter(
        "kind != 'inconsistent'"
    )


def _extract_windows(
    docs: DataFrame,
    thresholds: MatchThresholds,
    widths: Sequence[int] | None = None,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Extract hashed verbatim and template windows of the given ``widths`` from each text.

    By default, the width is ``thresholds.window`` or the text's token count, whichever is smaller.
    """
    canonicaliser = Canonicaliser()

    def build_windows(
        keys: pa.Array, tokens: Tokens, is_template: bool, width: int
    ) -> pa.RecordBatch:
        counts = tokens.words.counts()
        eligible = (
            counts >= width
            if widths
            else np.minimum(counts, thresholds.window) == width
        )
        starts = concat_ranges(
            tokens.words.first[:-1], np.where(eligible, counts - width + 1, 0)
        )
        hashes = window_hashes(tokens.symbols, starts, width)
        selected = (
            np.flatnonzero(hash_filter(hashes))
            if hash_filter
            else np.arange(len(starts))
        )
        positions = starts[selected, None] + np.arange(width)
        is_slot = tokens.kinds[positions] != WORD
        is_valid = width - is_slot.sum(axis=1) >= thresholds.min_fixed_words
        selected = selected[is_valid]
        positions = positions[is_valid]
        is_slot = is_slot[is_valid]

        text_indices = (
            np.searchsorted(tokens.words.first, starts[selected], "right") - 1
        )
        kinds = tokens.kinds[positions[is_slot]]
        values = tokens.values[positions[is_slot]]
        slots = pa.StructArray.from_arrays(
            [kinds.view("i1"), values.view("i8")], ["kind", "value"]
        )
        return pa.record_batch(
            {
                "key": keys.take(text_indices),
                "hash": hashes[selected].view(np.int64),
                "is_template": np.full(len(selected), is_template),
                "start": starts[selected] - tokens.words.first[text_indices],
                "width": np.full(len(selected), width, np.int32),
                "n_tokens": counts[text_indices],
                "slots": to_list_array(slots, lengths_to_offsets(is_slot.sum(axis=1))),
            }
        )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for is_template, tokens in zip(
                (False, True), canonicaliser.views(batch["text"])
            ):
                for width in (
                    range(1, thresholds.window + 1) if widths is None else widths
                ):
                    yield build_windows(batch["key"], tokens, is_template, width)

    keyed = docs.select(document_key(), text_or_empty().alias("text"))
    return keyed.mapInArrow(hash_windows, _WINDOW_SCHEMA)


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter over the window hashes.

    The low bits of a hash select a word, and the high bits select three bits within that word.
    """
    n_words = min(1 << (4 * n_windows).bit_length(), MAX_FILTER_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
    )
    word_index = col("hash").bitwiseAND(n_words - 1).alias("word")
    masks = (
        windows.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[masks["word"].to_numpy()] = masks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    words = bloom[(hashes & np.uint64(len(bloom) - 1)).view(np.int64)]
    all_bits_set = np.uint64(1)
    for shift in _BIT_SHIFTS:
        all_bits_set = all_bits_set & words >> (hashes >> shift & 63)
    return all_bits_set.astype(bool)
