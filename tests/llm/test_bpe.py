"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.errors import PythonException

from tests.llm.corpora import documents, edge_case_rows
from tests.support import data_dir
from trovemark.llm import bpe, chunks
from trovemark.llm.queries import MULTILINGUAL_RANKS, token_round_trip


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(chunks.resolve_tokenizer_path(MULTILINGUAL_RANKS))


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    settings = {
        "pat_str": chunks.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


def test_random_texts_match_tiktoken_when_cache_overflows(ranks, monkeypatch):
    monkeypatch.setattr(chunks, "_MEMORY_BYTES", 20_000)
    rng = random.Random(1)
    encode = bpe.text_encoder(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    parts = [*"   \n\n\t\r\x0b\x1c\x00\x85\xa0  　aab1é漢🙂.'«…", "'s", "'ll", "the"]
    for _ in range(20):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
        assert encode(pa.array(texts)).to_pylist() == list(map(reference_encode, texts))


def test_long_pieces_and_tied_ranks_match_tiktoken(ranks):
    texts = [
        pattern * n for pattern in ("a", "ab", " ", "ß") for n in (*range(1, 35), 3001)
    ]
    assert bpe.text_encoder(ranks)(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_merges_leftmost_pair_first_and_skips_merges_for_whole_tokens():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    encoded = bpe.text_encoder(ranks)(pa.array(["aaa", "xyz", "xyzx"])).to_pylist()
    assert encoded == [[256, 97], [257], [120, 121, 122, 120]]


def test_edge_case_rows_round_trip(spark, ranks):
    rows = edge_case_rows()
    reference_encode = make_tiktoken_encoder(ranks)
    actual = bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks).collect()
    assert Counter(
        (doc_id, tuple(ids), decoded) for doc_id, ids, decoded in actual
    ) == Counter(
        (doc_id, tuple(reference_encode(text or "")), (text or "").encode())
        for doc_id, text in rows
    )
    assert bpe.decode(bpe.encode(documents(spark, []), ranks), ranks).collect() == []
    assert bpe.encode(documents(spark, [(1, None)]), ranks).collect() == [(1, [])]


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, ranks):
    schema = "doc_id long, ids array<int>"
    assert (
        bpe.decode(spark.createDataFrame([(1, None)], schema), ranks).first().decoded
        == b""
    )
    with pytest.raises(PythonException, match="IndexError"):
        bpe.decode(spark.createDataFrame([(1, [10**6])], schema), ranks).collect()


def test_sample_digests_match_tiktoken(spark, ranks):
    sample_dir = data_dir("sf0.001")
    reference_encode = make_tiktoken_encoder(ranks)
    actual = {row[0]: row[1:] for row in token_round_trip(spark, sample_dir).collect()}
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference_encode(doc["text"])
        hash_inputs = (",".join(map(str, ids)), doc["text"])
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert actual[doc["doc_id"]] == (len(ids), *digests)
