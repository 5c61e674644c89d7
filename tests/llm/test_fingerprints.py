"""Groups of similar fingerprints against counting bits one by one and comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from starloom.llm.fingerprints import close_pairs, similar_fingerprints


def _slow_fingerprint(text: str | None, words: int = 3) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    span = min(words, len(found))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + span]), 42)
              for i in range(len(found) - span + 1)] if span else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _slow_groups(codes: dict[int, int], bits: int = 2) -> dict[int, int]:
    group = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a, x in codes.items():
            for b, y in codes.items():
                if group[b] < group[a] and (x ^ y).bit_count() <= bits:
                    group[a], changed = group[b], True
    return group


def _rows(found) -> dict[int, tuple[int, int]]:
    rows = found.collect()
    got = {row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows}
    assert len(rows) == len(got)
    return got


def test_texts(spark, docs, texts):
    codes = {i: _slow_fingerprint(text) for i, text in texts.items()}
    group = _slow_groups(codes)
    assert _rows(similar_fingerprints(docs)) == {i: (codes[i], group[i]) for i in texts}


def test_near_copies_and_repeated_rows(spark):
    pick = random.Random(3)
    texts = {}
    for i in range(40):
        words = [f"w{pick.randrange(500)}" for _ in range(300)]
        for copy in range(4):
            texts[i * 4 + copy] = " ".join(words)
            words[pick.randrange(300)] = "other"
    codes = {i: _slow_fingerprint(text) for i, text in texts.items()}
    group = _slow_groups(codes)
    assert len(set(group.values())) < 150
    rows = [*texts.items(), (3, texts[3]), (None, texts[5])]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id is not None) == sorted(
        [*group.items(), (3, group[3])])
    assert [r.component_id for r in found if r.doc_id is None] == [group[5]]


@pytest.mark.parametrize("most", [8, 60, 100_000])
def test_crowded_groups_are_divided(spark, most):
    """Made-up codes that differ in a few low bits, next to random ones."""
    pick = random.Random(5)
    codes = {pick.getrandbits(64) for _ in range(50)}
    centre = pick.getrandbits(64)
    codes |= {centre ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(7))) for _ in range(300)}
    by_code = {code: code for code in sorted(codes)}
    rows = [(code - 2**64 if code >> 63 else code,) for code in codes]
    links = close_pairs(spark.createDataFrame(rows, "fingerprint long"), 2, most).collect()
    group = {code: code for code in codes}
    for _ in range(len(codes)):
        before = dict(group)
        for a, b in links:
            a, b = a % 2**64, b % 2**64
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    assert group == _slow_groups(by_code)
    assert len(links) < 9 * len(codes) * 3


def test_no_documents(docs):
    assert similar_fingerprints(docs.limit(0)).count() == 0
