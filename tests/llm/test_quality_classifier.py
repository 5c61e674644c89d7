"""The quality classifier on held-out texts and odd input."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.quality_classifier import Settings, scores, train


def _labelled(spark):
    """Invented texts: good ones are varied, bad ones repeat one word or hold symbols."""
    pick, rows = random.Random(4), []
    words = [f"word{i}" for i in range(500)]
    for i in range(400):
        own = pick.choices(words, k=40)
        if i % 3 == 0:
            own = own[:1] * 40 if i % 2 else [f"{word}###" for word in own]
        rows.append((i, " ".join(own), None if i % 50 == 7 else int(i % 3 != 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality")


def test_held_out_texts(spark):
    docs, labels = _labelled(spark)
    weights = train(docs, labels, F.col("doc_id") < 250)
    scored = docs.where("doc_id >= 250").select("doc_id", scores(weights)("text").alias("score")).collect()
    right = [(row.score >= 0.5) == (row.doc_id % 3 != 0) for row in scored]
    assert len(right) == 150 and np.mean(right) > 0.95


def test_odd_texts_and_no_labels(spark, docs, texts):
    own, labels = _labelled(spark)
    weights = train(own, labels, F.lit(True))
    found = docs.select("doc_id", scores(weights)("text").alias("score")).collect()
    assert len(found) == len(texts) and all(0 <= row.score <= 1 for row in found)
    assert not train(own, labels, F.lit(False)).any()


def _shares(text: str) -> dict:
    """Each single token and pair of neighbours with its share in a text, and one constant."""
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    tokens = ["<again>" if i and token == tokens[i - 1] else token for i, token in enumerate(tokens)]
    counts = Counter(tokens) + Counter(zip([None, *tokens], tokens))
    return {gram: n / len(tokens) for gram, n in counts.items()} | {"constant": 1.0}


def _slow_scores(examples: list[tuple[int, str, int]], texts: list[str], s: Settings) -> list[float]:
    """Follow-the-regularised-leader, one feature at a time."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(gram):
        if abs(z[gram]) <= s.l1:
            return 0.0
        return (math.copysign(s.l1, z[gram]) - z[gram]) / ((s.smoothing + math.sqrt(n[gram])) / s.rate + s.l2)

    def score(shares):
        return 1 / (1 + math.exp(-sum(weight(gram) * share for gram, share in shares.items())))

    for _ in range(s.passes):
        for _, text, label in sorted(examples, key=lambda row: (zlib.crc32(str(row[0]).encode()), row[0])):
            shares = _shares(text)
            error = score(shares) - label
            steps = {gram: (error * share, weight(gram)) for gram, share in shares.items()}
            for gram, (slope, before) in steps.items():
                z[gram] += slope - (math.sqrt(n[gram] + slope ** 2) - math.sqrt(n[gram])) / s.rate * before
                n[gram] += slope ** 2
    return [score(_shares(text)) for text in texts]


def test_same_scores_as_one_feature_at_a_time(spark):
    """Labels given twice count once; documents with both labels, no label or no id don't count."""
    pick = random.Random(8)
    words = ["good", "bad", "Plain", "word,", "other!", "more"]
    rows = [(i, " ".join(pick.choices(words[i % 2:], k=pick.randrange(1, 12))), i % 2) for i in range(60)]
    texts = [text for _, text, _ in rows] + ["bad bad bad", "unseen words"]
    labels = [(i, label) for i, _, label in rows] + [(2, 0), (2, 0), (5, 1), (7, 0), (8, None), (None, 1)]
    settings = Settings(bits=22)
    weights = train(spark.createDataFrame([row[:2] for row in rows] + [(None, "no id")], "doc_id long, text string"),
                    spark.createDataFrame(labels, "doc_id long, quality int"), F.lit(True), settings=settings)
    found = spark.createDataFrame(list(enumerate(texts)), "place int, text string").select(
        "place", scores(weights)("text").alias("score")).orderBy("place").collect()
    want = _slow_scores([row for row in rows if row[0] != 7], texts, settings)
    assert [row.score for row in found] == pytest.approx(want, abs=1e-4)
