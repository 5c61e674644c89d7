"""Quality classifier: logistic regression over hashed word n-grams.

The weights are learned online with follow-the-regularised-leader updates, which keep features
without evidence at exactly zero, and a text's score is the sparse dot product of its n-gram
frequencies with them. Scoring is one pass over the texts without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.word_ids import plain_words

SLICE_BYTES = 1_000_000
PUNCTUATION = r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
FEATURE_SCHEMA = "doc_id long, features array<int>, values array<float>"
# Odd multipliers that mix a token's hash with that of the token before it.
MIX, MIX_NEXT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
REPEAT = np.uint64(1)


@dataclass(frozen=True)
class Settings:
    """``bits``: log2 of the number of features. ``most_examples``: labelled documents that are
    learned from at most, chosen by a hash of their id. The others are the usual parameters of
    follow-the-regularised-leader: learning rate, its smoothing, and L1 and L2 strength."""

    bits: int = 18
    most_examples: int = 12_000
    passes: int = 3
    rate: float = 0.5
    smoothing: float = 0.05
    l1: float = 0.0005
    l2: float = 0.001


class FollowTheLeader:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    def __init__(self, settings: Settings):
        self._s = settings
        self._z = np.zeros(1 << settings.bits)
        self._n = np.zeros(1 << settings.bits)

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n, s = self._z[features], self._n[features], self._s
        scale = (s.smoothing + np.sqrt(n)) / s.rate + s.l2
        return np.where(np.abs(z) > s.l1, (np.sign(z) * s.l1 - z) / scale, 0.0)

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update; ``features`` must be distinct."""
        weights = self.weights(features)
        slope = (_sigmoid(weights @ values) - label) * values
        squares = self._n[features]
        step = (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self._s.rate
        self._z[features] += slope - step * weights
        self._n[features] = squares + slope * slope


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, label_column: str = "quality",
          settings: Settings = Settings()) -> np.ndarray:
    """Weights learned from the labelled documents for which ``learn_from`` (over ``doc_id``)
    holds. Null labels and ids are left out, and so are documents with both labels; a label that is
    given several times counts once. With no example at all, every weight is zero."""
    rows = id_and_text(docs, "doc_id", "text")
    chosen = (labels.where(F.col(label_column).isNotNull())
              .select(F.col("doc_id").cast("long"), F.col(label_column).cast("int").alias("label"))
              .where(learn_from).groupBy("doc_id")
              .agg(F.min("label").alias("label"), F.max("label").alias("other"))
              .where("doc_id is not null and label = other").drop("other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.most_examples))
    # At most `most_examples` pairs of numbers, so the documents need no shuffle.
    examples = rows.join(F.broadcast(chosen), "doc_id")
    features = examples.select("doc_id", "text").mapInArrow(_featuriser(settings.bits),
                                                            FEATURE_SCHEMA)
    labelled = features.join(F.broadcast(chosen), "doc_id").select("doc_id", "features", "values",
                                                                   "label")
    learned = labelled.repartition(1).mapInArrow(_learner(settings), "feature int, weight double")
    weights = np.zeros(1 << settings.bits)
    found = learned.toArrow()
    weights[found["feature"].to_numpy()] = found["weight"].to_numpy()
    return weights


def scores(weights: np.ndarray) -> Callable[[Column], Column]:
    """A column function that gives a text's probability of label 1; null is an empty text."""
    own, bits = weights.astype(np.float32), int(np.log2(len(weights)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = pa.record_batch({"text": pa.array(texts.fillna(""), pa.string())})
        sums = [np.empty(0)]
        for run in slices(rows, "text", SLICE_BYTES):
            features, values, ends = frequencies(run.column("text"), bits)
            sums.append(_sums(own[features] * values, ends))
        return pd.Series(_sigmoid(np.concatenate(sums)))
    return score


def frequencies(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts with their share in their text, and where each text's end.

    Tokens are lower-case words and the punctuation around them; one that repeats the token
    before it becomes a mark of repetition. N-grams are single tokens and pairs. Feature 0 is in
    every text. The same n-gram can come several times; its shares add up.
    """
    words, ends = plain_words(texts)
    coded = words.dictionary_encode()
    codes, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    bare = [word.lower().strip(PUNCTUATION) for word in distinct]
    marks = [word.strip(core) if core else word for word, core in
             zip((word.lower() for word in distinct), bare, strict=True)]
    hashes = np.array([[_hash(core), _hash(mark)] for core, mark in zip(bare, marks, strict=True)],
                      np.uint64).reshape(-1, 2)
    tokens = hashes[codes].reshape(-1)
    present = tokens != 0
    text = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0) * 2)[present]
    tokens = tokens[present]
    follows = np.zeros(len(tokens), bool)
    follows[1:] = text[1:] == text[:-1]
    before = np.roll(tokens, 1)
    tokens = np.where(follows & (tokens == before), REPEAT, tokens)
    pairs = tokens * MIX + np.where(follows, np.roll(tokens, 1), np.uint64(0)) * MIX_NEXT
    shift = np.uint64(64 - bits)
    grams = np.stack([tokens * MIX >> shift, (pairs ^ pairs >> np.uint64(29)) * MIX >> shift], 1)
    sizes = np.bincount(text, minlength=len(texts))
    text_ends = np.cumsum(sizes * 2 + 1)
    features = np.zeros(text_ends[-1] if len(texts) else 0, np.int64)
    values = np.ones(len(features), np.float32)
    others = np.ones(len(features), bool)
    others[text_ends - 1] = False
    features[others] = grams.reshape(-1).astype(np.int64)
    values[others] = np.repeat(1 / np.maximum(sizes, 1), sizes * 2)
    return features, values, text_ends


def _hash(token: str) -> int:
    """A hash that is the same in every process; 0 for no token."""
    if not token:
        return 0
    data = token.encode()
    return zlib.crc32(data) << 32 | zlib.adler32(data)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[ends], prepend=0)


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _featuriser(bits: int) -> Callable:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            grams, shares, ends = frequencies(batch.column("text"), bits)
            own, values = [], []
            for text, share in zip(np.split(grams, ends[:-1]), np.split(shares, ends[:-1]),
                                   strict=True):
                distinct, place = np.unique(text, return_inverse=True)
                own.append(distinct.astype(np.int32))
                values.append(np.bincount(place, share).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(own, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float32()))], names=["doc_id", "features", "values"])
    return features


def _learner(settings: Settings) -> Callable:
    """Learns from all rows of one task, in the order of a hash of their id; yields the weights
    that aren't zero."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(zlib.crc32(str(doc_id).encode()), doc_id, features, values, label)
                for batch in batches
                for doc_id, features, values, label in zip(
                    batch.column("doc_id").to_pylist(), _arrays(batch.column("features")),
                    _arrays(batch.column("values")), batch.column("label").to_pylist(),
                    strict=True)]
        rows.sort(key=lambda row: row[:2])
        model = FollowTheLeader(settings)
        for _ in range(settings.passes):
            for *_, features, values, label in rows:
                model.learn(features, values, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(weights[used])],
                                         names=["feature", "weight"])
    return learn


def _arrays(lists: pa.ListArray) -> list[np.ndarray]:
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return np.split(lists.flatten().to_numpy(), ends[1:-1]) if len(lists) else []
