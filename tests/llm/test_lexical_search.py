"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm import lexical_search
from starloom.session import scratch_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _slow_search(docs: list, items: dict, k: int) -> dict:
    counted = [(i, Counter(_terms(text))) for i, text in docs]
    documents = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = {}
    for item, text in items.items():
        scored = []
        for i, counts in counted:
            score = 0
            norm = 10 + 90 * counts.total() * documents // length
            for term in {*_terms(text)} & {*counts}:
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * norm))
            if score:
                scored.append((-score, i))
        found[item] = [(i, -score) for score, i in sorted(scored)[:k]]
    return {item: rows for item, rows in found.items() if rows}


def _search(spark, docs, items, k=10, part_bytes=10**7, items_at_once=2000):
    index = lexical_search.build_index(docs, scratch_path(spark, "index"), part_bytes=part_bytes)
    found: dict = {}
    ranked = lexical_search.search(index, items, k, items_at_once=items_at_once)
    for row in ranked.orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row["rank"] == len(found[row.item_id])
    return found


@pytest.mark.parametrize("part_bytes", [3_000, 10**7])
def test_equals_scoring_every_document(spark, part_bytes):
    pick = random.Random(part_bytes)
    words = [f"w{i}" for i in range(300)]
    often = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(pick.choices(words, often, k=pick.choice([1, 5, 40, 200])))) for i in range(900)]
    docs += docs[:50]  # repeated rows
    items = {i: ", ".join(pick.choices(words, k=30)) for i in range(20)}
    table = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, term string")
    asked = spark.createDataFrame([(i, text, 1) for i, text in items.items()],
                                  "item_id long, text string, part int")
    found = _search(spark, table.repartition(3), asked, part_bytes=part_bytes, items_at_once=7)
    assert found == _slow_search(docs, items, 10)


def test_odd_texts_and_items(spark, docs, texts):
    items = {1: "ONE short times 3 Zażółć", 2: None, 3: "?!", 4: "東京タワー the text", 5: "absent"}
    asked = spark.createDataFrame([*items.items(), (None, "line"), (None, "one"), (4, "x" * 300)],
                                  "item_id long, text string")
    expected = _slow_search([*texts.items()], items | {4: items[4] + " " + "x" * 300, None: "one line"}, 3)
    assert _search(spark, docs, asked, 3) == expected


@pytest.mark.parametrize("seed", range(5))
def test_short_and_long_lists_together(monkeypatch, seed):
    """Lists of all lengths, some with low scores, read a few documents at a time."""
    monkeypatch.setattr(lexical_search, "READ_AT_ONCE", 64)
    dice = np.random.default_rng(seed)
    lists, sums = [], np.zeros(1000, np.int64)
    for size in dice.choice([1, 5, 20, 100, 400, 1000], 12):
        documents = np.sort(dice.choice(1000, size, replace=False)).astype(np.int32)
        scores = dice.integers(1, dice.choice([3, 50, 1000]), size)
        lists.append(lexical_search.ScoredList(documents, scores, int(scores.max())))
        sums[documents] += scores
    order = dice.permutation(1000)
    expected = [i for i in np.lexsort((order, -sums)) if sums[i]][:10]
    best, found = lexical_search.best_documents(lists, order, 10)
    assert (best.tolist(), found.tolist()) == (expected, sums[expected].tolist())


def test_nothing_to_search(spark, docs):
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert _search(spark, docs.limit(0), asked) == {} == _search(spark, docs, asked.limit(0))
