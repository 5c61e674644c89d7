"""The language model: gradients, whole-document likelihoods, counts, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from starloom.llm import recurrent
from starloom.llm.language_model import Settings, Vocabulary, _learner, score_documents
from starloom.llm.recurrent import Network, Shape

SMALL = Shape(hidden=5, classes=3, class_size=4, single=2)


def test_probabilities_of_all_symbols_sum_to_one():
    network = Network(SMALL, 0)
    before = np.array([0, 5, 13, 7])
    texts = [np.append(before, symbol) for symbol in range(SMALL.symbols)]
    whole = network.log_likelihood([*texts, before])
    assert math.isclose(np.exp(whole[:-1] - whole[-1]).sum(), 1, rel_tol=1e-4)


def test_state_is_carried_across_windows():
    network = Network(SMALL, 0)
    dice = np.random.default_rng(3)
    texts = [dice.integers(SMALL.symbols, size=size) for size in (0, 1, 50, 7, 120)]
    whole = network.log_likelihood(texts, window=1000)
    assert np.allclose(whole, network.log_likelihood(texts, window=3), rtol=1e-4)
    alone = [network.log_likelihood([text])[0] for text in texts]
    assert np.allclose(whole, alone, rtol=1e-4) and whole[0] == 0


def test_learns_a_pattern():
    network = Network(SMALL, 0)
    stream = np.array([0] + [3, 9, 12, 5, 0] * 3000)
    before = network.log_likelihood([stream[1:6]])[0]
    for _ in range(5):
        network.learn(stream, lanes=16)
    assert network.log_likelihood([stream[1:6]])[0] > before / 5


def test_learns_from_the_last_symbols_of_a_stream():
    network = Network(SMALL, 0)
    before = network.parameters["input"].copy()
    network.learn(np.array([0] + [3, 9] * 20 + [12, 5]), lanes=16)
    changed = (network.parameters["input"] != before).any(1)
    assert set(np.flatnonzero(changed)) == {0, 3, 9, 12}  # nothing follows the last one


def test_predictions_are_made_in_blocks_that_fit_a_cache(monkeypatch):
    sizes, softmax = [], recurrent._softmax
    monkeypatch.setattr(recurrent, "_softmax", lambda scores, *rest: sizes.append(scores.nbytes) or softmax(scores, *rest))
    network, stream = Network(Shape(), 0), np.random.default_rng(5).integers(2112, size=9_000)
    network.learn(stream)
    network.log_likelihood(np.split(stream, 90))
    assert max(sizes) <= 1 << 20


def test_network_reads_every_training_word(monkeypatch):
    streams = []
    monkeypatch.setattr(Network, "learn", lambda self, stream: streams.append(stream))
    texts = ["a bb ccc " * 50, "", "one two"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": texts})
    nothing = np.empty(0, np.int64)
    vocabulary = Vocabulary(nothing, nothing, nothing, np.ones(SMALL.single, np.int64), 1, 1, SMALL)
    list(_learner(vocabulary, Network(SMALL, 0).parameters)(iter([batch])))
    assert sum(len(stream) - 1 for stream in streams) == 150 + 2 + len(texts)  # each text has an end


def _texts() -> dict[int, str | None]:
    """Invented texts of two vocabularies that never mix."""
    pick = random.Random(6)
    first, second = ([f"{side}{i}" for i in range(30)] for side in ("a", "b"))
    found: dict[int, str | None] = {
        i: " ".join(pick.choices(pick.choice([first, second]), k=pick.randrange(5, 60)))
        for i in range(300)}
    return found | {300: None, 301: "", 302: " A1  a1\n", 303: "unseen words only", 304: "b2 " * 3000}


def test_counts(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    scored = score_documents(docs, F.col("doc_id") % 7 != 2, Settings(common=20))
    words = {i: [*(text or "").lower().split(), "<end>"] for i, text in texts.items()}
    counts = Counter(word for i, own in words.items() if i % 7 != 2 for word in own)
    total, distinct = sum(counts.values()), len(counts)
    rows = scored.collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(counts[word] > 0 for word in own)
        base = sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert row.score < 0


def test_repeated_rows_and_missing_ids_score_like_others(spark):
    """With few common words, so that most are counted apart; and with a network of another shape."""
    rows = [(i, "a b c d " * 3 + f"w{i}") for i in range(50)]
    rows += [(7, rows[7][1]), (None, rows[7][1]), (None, "a e"), (8, "b f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    settings = Settings(common=3, shape=SMALL)
    found: dict = {}
    for row in score_documents(docs, F.lit(True), settings).collect():
        found.setdefault((row.doc_id, row.n_tokens), []).append((row.n_known, round(row.base_score, 9)))
    assert sum(map(len, found.values())) == len(rows)
    assert len(found[7, 14]) == 2 and {*found[7, 14], *found[None, 14]} == {found[7, 14][0]}
    assert all(known == tokens for (_, tokens), own in found.items() for known, _ in own)


def test_held_out_texts_are_likelier_than_by_counts(spark, mid_root):
    docs, held_out = spark.read.parquet(f"{mid_root}/documents.parquet"), F.col("doc_id") % 7 == 2
    scored = score_documents(docs, ~held_out).where(held_out)
    better, rows = scored.agg(F.count_if(F.col("score") > F.col("base_score")), F.count("*")).first()
    assert rows > 100 and better > 0.9 * rows


def test_no_documents(spark, docs):
    assert score_documents(docs.limit(0), F.lit(True)).count() == 0
