from __future__ import annotations

import random
import zlib
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, pre_tokenizers

from strainwise.llm import queries
from strainwise.llm.token_store import read_token_store, write_token_store
from strainwise.llm.tokenization import CachedPieceEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    read_document_texts,
    random_text,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = [
    *"aZ7.,'^é\u0301Σ日\0\x1c\x85\u00a0\u2003\u3000あ\t\n\r",
    "  ",
    " ",
    " ",
    "'s",
    "the",
]
TEXTS = (
    st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]), max_size=25).map("".join)
    | st.text()
)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def forgetful_encoder(name: str) -> CachedPieceEncoder:
    return CachedPieceEncoder(tokenizer(name), slot_bits=6, capacity=200)


def encode_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=400)
@given(texts=st.lists(st.none() | TEXTS, max_size=6))
def test_cached_encoder_matches_full_text_tokenization(name, texts):
    ids, offsets = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in pairwise(offsets)] == [
        encode_token_ids(name, t) for t in texts
    ]


def test_encoder_skips_splitting_when_it_would_change_token_ids():
    prefix_space_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    ids, _ = CachedPieceEncoder(prefix_space_tokenizer).encode(
        pa.array(["two\nlines here"])
    )
    assert ids.tolist() == prefix_space_tokenizer.encode("two\nlines here").ids


def test_token_store_round_trips_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (4, random_text(random.Random(4), 60_000))]
    write_token_store(
        documents(spark, rows),
        str(tmp_path),
        resolve_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    stored = read_token_store(spark, str(tmp_path)).orderBy("start").collect()
    expected = [(doc_id, *encode_token_ids(WORD_BPE, text), 1) for doc_id, text in rows]
    assert to_multiset((row.doc_id, *row.ids) for row in stored) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(n for n, _ in rows if n),
    ]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(r.ids) for r in stored[:-1]),
    ]


def test_orc_files_are_striped_and_indexed_for_predicate_pushdown(
    spark, many_partitions, tmp_path
):
    rng = random.Random(5)
    docs = documents(spark, [(2 * n, random_text(rng, 10)) for n in range(12_000)])
    write_token_store(
        docs, str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1, stripe_bytes=10_000
    )
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    stored_doc_ids = [
        n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == list(range(0, 24_000, 2))

    def count_scanned_rows(doc_id: int) -> int:
        filtered_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(4242) <= 1000
    # Odd ids are absent but within a row group's min/max range, so skipping requires Bloom filters.
    assert min(count_scanned_rows(doc_id) for doc_id in (1235, 4243)) == 0


def test_query_matches_tokenizer(spark, small_dir):
    encoded = [
        (n, [*encode_token_ids(WORD_BPE, text), 1])
        for n, text in sorted(read_document_texts(small_dir))
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (n, start, len(ids), checksum(ids)) for (n, ids), start in zip(encoded, starts)
    ]
    assert to_multiset(queries.stored_token_digests(spark, small_dir)) == to_multiset(
        expected
    )


def test_writes_empty_table_and_rejects_existing_store(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE), 1
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(*args)
