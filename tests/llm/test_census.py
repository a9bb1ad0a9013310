from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strainwise.llm import census
from strainwise.llm.census import DistributedHashCounter, field
from strainwise.llm.jaccard_join import similarity_classes
from strainwise.llm.substring_dedup import remove_repeated_passages
from strainwise.llm.words import mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    mutate_text,
    random_text,
)


@pytest.mark.parametrize("max_direct", [0, census.MAX_DIRECT_CHUNKS])
@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_returns_duplicate_counts_and_first_occurrences_per_chunk(
    spark, monkeypatch, key_type, max_direct
):
    monkeypatch.setattr(census, "MAX_DIRECT_CHUNKS", max_direct)
    rng = np.random.default_rng(3)
    sizes = [0, 1, *[200] * 21]
    chunks = [mix(rng.integers(0, 5000, size, np.uint64)) for size in sizes]
    counts = Counter(np.concatenate(chunks).tolist())
    first_chunk = {
        key: n
        for n, hashes in reversed(list(enumerate(chunks)))
        for key in hashes.tolist()
    }

    counter = DistributedHashCounter(len(sizes), key_type, np.int64)
    batches = [
        counter.messages(n, hashes, np.full(len(hashes), 10 * n))
        for n, hashes in enumerate(chunks)
    ]
    messages = pa.concat_tables(batches).combine_chunks()
    messages_df = spark.createDataFrame(messages, counter.message_schema)
    responses = counter.answers(
        messages_df, "counts", "holders", "holder_chunks"
    ).toArrow()
    for n, hashes in enumerate(chunks):
        chunk_responses = responses.filter(responses["chunk"].to_numpy() == n)
        matched, indices = counter.look_up(chunk_responses, hashes)
        assert list(
            zip(
                hashes[matched].tolist(),
                field(chunk_responses, "counts", np.uint32)[indices],
                field(chunk_responses, "holders", np.int64)[indices],
                field(chunk_responses, "holder_chunks", np.uint32)[indices],
            )
        ) == [
            (k, counts[k], 10 * first_chunk[k], first_chunk[k])
            for k in hashes.tolist()
            if counts[k] > 1
        ]


def test_messages_batch_many_keys_per_row_at_100_tb():
    hashes = mix(np.arange(500_000, dtype=np.uint64))
    counter = DistributedHashCounter(10**14 // census.CHUNK_BYTES, np.uint32, np.uint8)
    messages = counter.messages(0, hashes, np.zeros(len(hashes)))
    assert len(field(messages, "keys", np.uint32)) == len(hashes) >= 100 * len(messages)


@pytest.mark.parametrize("operator", [similarity_classes, remove_repeated_passages])
def test_relayed_shuffle_matches_direct_shuffle(spark, monkeypatch, operator):
    rng = random.Random(4)
    originals = [random_text(rng, 150) for _ in range(15)]
    texts = [
        mutate_text(rng, rng.choice(originals), rng.randrange(6)) for _ in range(60)
    ]
    docs_df = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    direct_result = to_multiset(operator(docs_df, chunk_bytes=4000).drop("removed"))
    monkeypatch.setattr(census, "MAX_DIRECT_CHUNKS", 0)
    assert (
        to_multiset(operator(docs_df, chunk_bytes=4000).drop("removed"))
        == direct_result
    )
