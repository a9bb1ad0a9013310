"""Feature vectors computed from the sequence alone."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from strainwise.functions.bases import normalize_dna
from strainwise.functions.batches import text_udf
from strainwise.kernels.grams import HASH_MULTIPLIER, distinct_kmers
from strainwise.kernels.texts import encode


class KmerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features``, a unit vector marking which of the ``4**k`` k-mers occur in ``sequence``.

    The sequence is normalised to uppercase DNA. If ``slots`` is set, feature hashing sums the
    vector into that many buckets, which suits estimators with cost quadratic in the feature count.
    """

    k = Param(Params._dummy(), "k", "bases per k-mer", TypeConverters.toInt)
    slots = Param(
        Params._dummy(), "slots", "hashed features, or 0", TypeConverters.toInt
    )

    def __init__(self, k: int = 7, slots: int = 0) -> None:
        super().__init__()
        self._set(k=k, slots=slots)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        k = self.getOrDefault(self.k)
        slots = self.getOrDefault(self.slots)
        size = slots or 4**k

        def build_kmer_vectors(sequences: pa.Array) -> pa.Array:
            texts, (text_idx,) = encode(sequences)
            codes, offsets = distinct_kmers(texts, k)
            if slots:
                codes = (codes.view(np.uint64) * HASH_MULTIPLIER >> 32).view(
                    np.int64
                ) * slots >> 32
            counts = np.diff(offsets)
            row_idx = np.repeat(np.arange(len(counts)), counts)
            flat_idx, bucket_counts = np.unique(
                row_idx * size + codes, return_counts=True
            )
            bounds = np.searchsorted(flat_idx, np.arange(len(offsets)) * size)
            values = bucket_counts * counts[flat_idx // size] ** -0.5
            sparse_vector = {
                "type": np.zeros(len(counts), np.int8),
                "size": np.full(len(counts), size, np.int32),
                "indices": pa.ListArray.from_arrays(
                    bounds, (flat_idx % size).astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(bounds, values),
            }
            return pa.record_batch(sparse_vector).to_struct_array().take(text_idx)

        features = text_udf(build_kmer_vectors, VectorUDT())(
            normalize_dna(coalesce("sequence", lit("")))
        )
        with_metadata = features.alias(
            "features", metadata={"ml_attr": {"num_attrs": size}}
        )
        return dataset.select("*", with_metadata)
