"""Groups of similar documents against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import slot_counts, word_ids
from starloom.llm.components import connected_components
from starloom.llm.ngram_join import HEAD_SCHEMA, Similarity, _describer, _mixed_grams, similar_groups


def _slow_groups(texts: dict[int, str | None], words: int = 5, percent: int = 80) -> dict:
    sets = {}
    for i, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        span = min(words, len(found))
        sets[i] = {tuple(found[k:k + span]) for k in range(len(found) - span + 1)} if span else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in texts}


def _groups(spark, texts, **settings) -> dict:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    found = similar_groups(docs, Similarity(**settings)).collect()
    assert len(found) == len(texts)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in found}


@pytest.mark.parametrize("seed", range(2))
def test_chains_copies_and_shared_passages(spark, seed):
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = pick.choices(words, k=30)
    texts, last = {}, pick.choices(words, k=60)
    for i in range(100, 0, -1):
        kind = pick.random()
        if kind < 0.6:  # a small change to the text before: chains of similar texts
            last = last.copy()
            place = pick.randrange(len(last))
            last[place:place + pick.randrange(2)] = pick.choices(words, k=pick.randrange(3))
        elif kind < 0.8:
            last = pick.choices(words, k=pick.choice([3, 5, 8, 30, 60]))
        else:
            last = passage + pick.choices(words, k=pick.choice([2, 10, 40]))
        texts[i] = " ".join(last)
    assert _groups(spark, texts) == _slow_groups(texts)


def test_odd_texts(spark, texts):
    odd = texts | {50: "ONE short  line.", 51: "a b", 52: "A\tb", 53: "b a"}
    assert _groups(spark, odd) == _slow_groups(odd)


def test_very_long_texts_that_are_just_similar_enough(spark):
    """500,000 n-grams, of which the other text has 400,000: so many that half hashes collide."""
    words = [f"w{i}" for i in range(500_004)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:400_004]))]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in found} == {(1, 500_000, 1), (2, 400_000, 1)}


def test_presence_of_very_many_values(spark):
    """Three million values would take half of the slots that counts have, and so let half of all others pass."""
    seen = slot_counts.presence(spark.range(3_000_000))
    assert seen.may_have(np.arange(3_000_000)).all()
    assert seen.may_have(np.random.default_rng(1).integers(1 << 40, 1 << 62, 100_000)).mean() < 0.05


def test_tasks_that_find_mixed_ngrams_need_one_python_worker_each(spark):
    index = spark.createDataFrame([(1, 2, 0.0, [7, 8]), (2, 2, 0.0, [8, 9]), (3, 2, 0.0, [9, 5])], HEAD_SCHEMA)
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    mixed = _mixed_grams(index, groups, 2)
    assert [row.gram for row in mixed.collect()] == [9]
    # Two pack n-grams and one finds the mixed ones; they lie in stages or branches of their own.
    assert mixed._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 3


def test_describing_sets_drops_an_encoder_kept_by_other_tasks(monkeypatch):
    monkeypatch.setattr(word_ids, "json_tokenizer", lambda file: None)
    word_ids.worker_word_ids(b"", word_ids.plain_words)
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a b c"]})
    assert [*_describer(Similarity())(iter([batch]))]
    assert not word_ids.worker_word_ids.cache_info().currsize


def test_no_documents(spark, docs):
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    pick = random.Random(1)
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
