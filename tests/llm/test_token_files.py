"""Token files: round trips, order, partial reads and damage."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from starloom.llm.token_files import (
    TokenFile, read_documents, read_token_counts, write_token_files,
)
from starloom.llm.vocabulary import json_tokenizer, vocabulary_file


@pytest.fixture(scope="module")
def vocabulary() -> bytes:
    return vocabulary_file("byte_bpe_50k.json")


def test_files_hold_all_documents_in_order(spark, docs, texts, vocabulary, tmp_path):
    files = write_token_files(docs, f"file://{tmp_path}/out", vocabulary, end_id=2, files=3)
    tokenizer, start, expected = json_tokenizer(vocabulary), 0, []
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, read_token_counts(spark, files).collect())) == expected
    stored = [doc_id for file in files for doc_id, _ in read_documents(file.path)]
    assert stored == list(texts)


def test_repeated_rows_and_missing_ids(spark, vocabulary, tmp_path):
    rows = [(None, "one"), (3, "one two"), (3, "one two"), (None, None)]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path),
                              vocabulary, end_id=2, files=2)
    found = read_token_counts(spark, files).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None, None, 3, 3]
    assert sum(row.n_tokens for row in found[:3]) == found[3].start
    assert found[2][2:] == found[3][2:]


def test_no_documents(spark, docs, vocabulary, tmp_path):
    files = write_token_files(docs.limit(0), str(tmp_path), vocabulary, end_id=2)
    assert files == [] and read_token_counts(spark, files).count() == 0


def test_reads_only_wanted_frames(tmp_path):
    path = str(tmp_path / "one.tokens")
    file = TokenFile(path, frame_tokens=10)
    own = {i: np.arange(i, 2 * i + 1, dtype=np.uint32) for i in range(20)}
    for some in (range(7), range(7, 20)):
        file.add(np.array(some), np.concatenate([own[i] for i in some]), np.array([i + 1 for i in some]))
    assert file.close() == (20, sum(map(len, own.values())))
    found = dict(read_documents(path, {3, 17}))
    assert {i: ids.tolist() for i, ids in found.items()} == {i: own[i].tolist() for i in (3, 17)}

    data = bytearray((tmp_path / "one.tokens").read_bytes())
    data[12] ^= 1  # a deliberately damaged first frame
    (tmp_path / "one.tokens").write_bytes(data)
    assert [i for i, _ in read_documents(path, {19})] == [19]
    with pytest.raises(Exception):
        list(read_documents(path, {0}))
