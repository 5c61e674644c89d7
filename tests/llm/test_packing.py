"""Packing: every piece once, no gaps, full sequences, as few as possible."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from starloom.llm.packing import filling_plan, fullest, pack, pack_documents
from starloom.llm.vocabulary import json_tokenizer, vocabulary_file


def _check(rows, capacity: int) -> int:
    """Sequences are filled from 0 without gaps, up to the capacity; their number."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_fullest_matches_trying_all():
    pick = random.Random(3)
    for _ in range(200):
        available = Counter(pick.choices(range(2, 15), k=7))
        sums = {0}
        for length in available.elements():
            sums |= {s + length for s in sums}
        room = pick.randrange(1, 40)
        chosen = fullest(available, room)
        assert chosen <= available
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_random_lengths_fill_sequences(spark):
    pick = random.Random(5)
    rows = [(i, 0, min(64, 1 + int(pick.expovariate(0.05)))) for i in range(3000)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    placed = pack(pieces, 64).collect()
    assert sorted(r[:3] for r in map(tuple, placed)) == rows
    least = -(-sum(r[2] for r in rows) // 64)
    assert _check(placed, 64) <= least * 1.01 + 1


def test_many_pieces_of_one_length():
    plan = filling_plan({3: 10**9, 10: 7}, 10)
    assert len(plan) <= 4


def test_documents(docs, texts):
    vocabulary = vocabulary_file("word_bpe_49k.json")
    rows = pack_documents(docs, vocabulary, end_id=0, capacity=128).collect()
    _check(rows, 128)
    found, expected = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows}, {}
    for doc_id, text in texts.items():
        encoded = json_tokenizer(vocabulary).encode(text or "", add_special_tokens=False)
        ids = np.array([*encoded.ids, 0], "<u4")
        for start in range(0, len(ids), 128):
            part = ids[start:start + 128]
            expected[doc_id, start // 128] = (start, len(part), zlib.crc32(part.tobytes()))
    assert found == expected and len(rows) == len(found)
    assert pack_documents(docs.limit(0), vocabulary, 0, 128).count() == 0
