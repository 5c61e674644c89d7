"""Byte-pair encoding of chunked texts against encoding each text in one go."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from starloom.llm.byte_pairs import decode_documents, encode_documents, token_digests
from starloom.llm.vocabulary import rank_encoding, vocabulary_file


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return vocabulary_file("byte_bpe_multi_50k.tiktoken")


def _ids(df) -> dict[int, list[int]]:
    return {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in df.collect()}


@pytest.mark.parametrize("chunk,overlap", [(16_384, 1_024), (64, 16), (7, 5), (300, 40)])
def test_chunks_give_the_ids_of_whole_texts(docs, texts, ranks, chunk, overlap):
    encoding = rank_encoding(ranks)
    found = _ids(encode_documents(docs, ranks, chunk_chars=chunk, overlap_chars=overlap))
    assert found == {i: encoding.encode_ordinary(text or "") for i, text in texts.items()}


def test_random_symbols_and_spaces(spark, ranks):
    pick = random.Random(7)
    parts = ["a", "word", "'re", "'", " ", "  ", "\n", "!?", "12", "é", " ", "日本"]
    texts = {i: "".join(pick.choices(parts, k=400)) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encoding = rank_encoding(ranks)
    found = _ids(encode_documents(docs, ranks, chunk_chars=50, overlap_chars=20))
    assert found == {i: encoding.encode_ordinary(text) for i, text in texts.items()}


def test_decoding_returns_the_text(docs, texts, ranks):
    encoded = encode_documents(docs, ranks, chunk_chars=100, overlap_chars=30)
    decoded = {row.doc_id: bytes(row.decoded) for row in decode_documents(encoded, ranks).collect()}
    assert decoded == {i: (text or "").encode() for i, text in texts.items()}


def test_repeated_long_rows_and_missing_ids(spark, ranks):
    rows = [(1, "long text " * 40), (1, "long text " * 40), (1, "other text " * 50), (None, "no id " * 60)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = encode_documents(docs, ranks, chunk_chars=100, overlap_chars=30).collect()
    encoding = rank_encoding(ranks)
    assert sorted((row.doc_id or 0, np.frombuffer(row.ids, "<u4").tolist()) for row in found) == sorted(
        (i or 0, encoding.encode_ordinary(text)) for i, text in rows)


def test_digests(docs, texts, ranks):
    encoding = rank_encoding(ranks)
    for row in token_digests(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents(docs, ranks):
    assert token_digests(docs.limit(0), ranks).count() == 0
