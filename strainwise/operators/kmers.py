"""K-mers: substrings of ``k`` upper-case bases, each encoded as an integer.

Integers hash, shuffle and join several times faster than the equivalent strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, conv, lpad, translate
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from strainwise.functions.bases import BASES
from strainwise.functions.batches import bounded_slices
from strainwise.kernels.grams import distinct_kmers
from strainwise.kernels.texts import encode

MAX_KMER_LENGTH = 24
# Prime, so that every base of a k-mer affects its slot.
FILTER_SLOTS = 8_000_009


def to_kmers(df: DataFrame, k: int, among: DataFrame | None = None) -> DataFrame:
    """Replace ``sequence`` with ``kmers``, its distinct k-mer codes. Null sequences have no k-mers.

    The codes are eight times the size of the text, so they are yielded in slices; a UDF would have
    to return a whole batch at once. If ``among`` is given, a fixed-size bitmap filter drops nearly
    all codes absent from that table before they leave the task.
    """
    if not 1 <= k <= MAX_KMER_LENGTH:
        raise ValueError(f"k must lie between 1 and {MAX_KMER_LENGTH}, not {k}")
    bitmap = None
    if among is not None:
        slots = among.select(col("code") % FILTER_SLOTS).distinct().toArrow().column(0)
        bitmap = np.zeros(FILTER_SLOTS, bool)
        bitmap[slots.to_numpy()] = True
        bitmap = np.packbits(bitmap)

    def extract_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[span]
            for batch in batches
            for span in bounded_slices(batch["sequence"])
        ):
            texts, (text_indices,) = encode(chunk["sequence"])
            codes, offsets = distinct_kmers(texts, k)
            if bitmap is not None:
                hit_indices = np.flatnonzero(
                    np.unpackbits(bitmap)[codes % FILTER_SLOTS]
                )
                codes = codes[hit_indices]
                offsets = np.searchsorted(hit_indices, offsets)
            kmers = pa.ListArray.from_arrays(offsets, codes).take(text_indices)
            yield chunk.drop_columns("sequence").append_column("kmers", kmers)

    passthrough_fields = df.drop("sequence").schema.fields
    schema = StructType(
        [*passthrough_fields, StructField("kmers", ArrayType(LongType()))]
    )
    return df.mapInArrow(extract_kmers, schema)


def encode_kmer(kmer: Column | str) -> Column:
    """Encode a k-mer as an integer."""
    return conv(translate(kmer, BASES, "0123"), 4, 10).cast("bigint")


def decode_kmer(code: Column, k: int) -> Column:
    """Decode an integer code into its ``k`` bases."""
    return translate(lpad(conv(code.cast("string"), 10, 4), k, "0"), "0123", BASES)
