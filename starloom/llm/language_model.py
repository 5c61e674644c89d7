"""Scoring whole documents with a gated recurrent language model.

The network (see ``recurrent``) predicts frequent words one by one, and of the others the group
that their last letters put them in; within a group, a word's probability is its share of the
words counted there. Words are counted over all training documents, and the network learns from
every word of them: tasks learn side by side from a common start, and the mean of their weights,
weighted by what they have read, is the model. In scoring, the network's state is carried through
the whole text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.recurrent import Network, Parameters, Shape
from starloom.llm.word_ids import plain_words
from starloom.session import scratch_path

SLICE_BYTES = 8_000_000
END = 1  # the hash that stands for the end of a text
COUNT_SCHEMA = "word long, ending int, n long"
WEIGHT_SCHEMA = "weights binary, tokens long"
SCORE_SCHEMA = ("row long, doc_id long, n_tokens long, n_known long, base double, score double,"
                " rare array<long>")


@dataclass(frozen=True)
class Settings:
    """``common``: words whose counts go to every task. ``start_documents``: documents that the
    common start is learned from at most."""

    shape: Shape = field(default_factory=Shape)
    common: int = 50_000
    start_documents: int = 1_500


@dataclass(frozen=True)
class Vocabulary:
    """``words`` (sorted hashes), their ``counts`` and ``symbols`` in the network; and for the
    words outside: the number of tokens and words in each group."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    group_sizes: np.ndarray
    tokens: int
    distinct: int
    shape: Shape

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words, and their counts where they are common, else -1."""
        first = self.shape.classes * self.shape.class_size
        if not len(self.words):
            return first + endings, np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        common = self.words[place] == words
        symbols = np.where(common, self.symbols[place], -1)
        return (np.where(symbols < 0, first + endings, symbols),
                np.where(common, self.counts[place], -1))


def score_documents(docs: DataFrame, learn_from: Column, settings: Settings = Settings(),
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole documents, one row for each.

    Words lie between ASCII white space, with A-Z lowered; an end follows, also in null and empty
    texts. The model learns from documents for which ``learn_from`` (over ``doc_id``) holds.
    Each row is scored by itself, so rows may repeat and lack ids. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by counts plus one alone) and ``score`` (by the network).
    """
    spark, rows = docs.sparkSession, id_and_text(docs, id_column, text_column)
    folder, training = scratch_path(spark, "language-model"), rows.where(learn_from)
    (training.mapInArrow(_word_counter(settings.shape), COUNT_SCHEMA).groupBy("word", "ending")
     .agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts"))
    counts = spark.read.schema(COUNT_SCHEMA).parquet(f"{folder}/counts")
    vocabulary = _vocabulary(counts, settings)
    weights = _learn(training, vocabulary, settings)

    rows.mapInArrow(_scorer(vocabulary, weights), SCORE_SCHEMA).write.parquet(f"{folder}/scores")
    scored = spark.read.schema(SCORE_SCHEMA).parquet(f"{folder}/scores")
    rare = scored.select("row", F.explode("rare").alias("word"))
    outside = (rare.join(counts.select("word", "n"), "word").groupBy("row")
               .agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("seen")))
    logs, seen = F.coalesce("logs", F.lit(0.0)), F.coalesce("seen", F.lit(0))
    return scored.join(outside, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + seen).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"), (F.col("score") + logs).alias("score"))


def _words(texts: pa.Array, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words' hashes and groups; codes of all texts' words with their ends; and where
    each text ends. The end of a text is the last of the distinct words."""
    words, ends = plain_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter(chain(map(xxhash.xxh3_64_intdigest, distinct), [END]), np.uint64).view(np.int64)
    last = pc.utf8_slice_codeunits(coded.dictionary, -2).dictionary_encode()
    group = np.array([zlib.crc32(x.encode()) % groups for x in last.dictionary.to_pylist()], np.int64)
    endings = np.append(group[last.indices.to_numpy()], 0)
    codes = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(distinct))
    ends = ends + np.arange(1, len(ends) + 1)
    empty = next((i for i, x in enumerate(distinct) if not x), None)
    if empty is not None:  # what lies around leading and trailing white space is no word
        stays = codes != empty
        codes, ends = codes[stays], np.cumsum(stays)[ends - 1]
    return hashes, endings, codes, ends


def _word_counter(shape: Shape) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, endings, codes, _ = _words(batch.column("text"), shape.single)
            counts = np.bincount(codes, minlength=len(hashes))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[used]), pa.array(endings[used], pa.int32()),
                 pa.array(counts[used], pa.int64())], names=["word", "ending", "n"])
    return count


def _vocabulary(counts: DataFrame, settings: Settings) -> Vocabulary:
    shape = settings.shape
    common = counts.orderBy(F.desc("n"), "word").limit(settings.common).toArrow().to_pandas()
    common = common.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    listed = shape.classes * shape.class_size
    # The end must be a symbol of its own.
    end = common.index[common.word == END]
    first = common.index.difference(end)[:listed - 1]
    common["symbol"] = -1
    common.loc[[*end, *first], "symbol"] = range(len(end) + len(first))
    groups = np.zeros((shape.single, 2), np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        groups[row[0]] = row[1:]
    tokens, distinct = map(int, groups.sum(0))
    inside = common[common.symbol >= 0]
    np.subtract.at(groups, inside.ending.to_numpy(), np.column_stack([inside.n, np.ones(len(inside), int)]))
    common = common.sort_values("word")
    return Vocabulary(common.word.to_numpy(), common.n.to_numpy(), common.symbol.to_numpy(),
                      groups.sum(1), tokens, distinct, shape)


def _learn(training: DataFrame, vocabulary: Vocabulary, settings: Settings) -> Parameters:
    """A start from few documents, then all tasks' mean."""
    first = training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.start_documents)
    start = _mean(first.repartition(1).mapInArrow(_learner(vocabulary, None), WEIGHT_SCHEMA), None,
                  settings.shape)
    learned = training.mapInArrow(_learner(vocabulary, start), WEIGHT_SCHEMA)
    return _mean(learned, start, settings.shape) or Network(settings.shape, 0).parameters


def _learner(vocabulary: Vocabulary, start: Parameters | None) -> Callable:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {name: x.copy() for name, x in start.items()} if start else None
        network, tokens = Network(vocabulary.shape, 0, own), 0
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            hashes, endings, codes, _ = _words(batch.column("text"), vocabulary.shape.single)
            stream = np.concatenate([[0], vocabulary.look_up(hashes, endings)[0][codes]])
            for _ in range(1 if start else 3):
                network.learn(stream)
            tokens += len(stream)
        if tokens:
            flat = np.concatenate([x.reshape(-1) for x in network.parameters.values()])
            yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()], pa.binary()),
                                              pa.array([tokens])], names=["weights", "tokens"])
    return learn


def _mean(learned: DataFrame, start: Parameters | None, shape: Shape) -> Parameters | None:
    """The mean of networks, weighted by their tokens; summed in a few tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = 0.0, 0
        for batch in batches:
            for weights, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = total + np.frombuffer(weights, np.float32) * np.float64(own)
                tokens += own
        if tokens:
            mean = (total / tokens).astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([mean], pa.binary()), pa.array([tokens])],
                                             names=["weights", "tokens"])

    rows = learned.repartition(8).mapInArrow(add, WEIGHT_SCHEMA).collect()
    if not rows:
        return start
    tokens = sum(row.tokens for row in rows)
    flat = sum(np.frombuffer(bytes(row.weights), np.float32) * (row.tokens / tokens) for row in rows)
    found, place = {}, 0
    for name, x in Network(shape, 0).parameters.items():
        found[name] = flat[place:place + x.size].reshape(x.shape).astype(np.float32)
        place += x.size
    return found


def _scorer(vocabulary: Vocabulary, weights: Parameters) -> Callable:
    """Scores but for the logarithms of rare words' counts; these words are listed."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, shape = Network(vocabulary.shape, 0, weights), vocabulary.shape
        outside = shape.classes * shape.class_size
        of_all = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        of_group = np.log10(vocabulary.group_sizes + 1)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            hashes, endings, codes, ends = _words(batch.column("text"), shape.single)
            symbols, counts = vocabulary.look_up(hashes, endings)
            logs = np.log10(np.maximum(counts, 0) + 1)
            by_count = np.where(symbols < outside, 0, logs - of_group[np.maximum(symbols - outside, 0)])
            sizes = np.diff(ends, prepend=0)

            def by_text(values: np.ndarray, codes=codes, ends=ends) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends], prepend=0)

            likelihood = network.log_likelihood(np.split(symbols[codes], ends[:-1])) / math.log(10)
            rare = counts[codes] < 0
            rare_ends = np.concatenate([[0], np.cumsum(rare)[ends - 1]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + batch.num_rows)), batch.column("doc_id"), pa.array(sizes), pa.array(by_text((counts > 0).astype(np.int64))),
                 pa.array(by_text(logs) - sizes * of_all), pa.array(by_text(by_count) + likelihood),
                 pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(hashes[codes[rare]]))],
                names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "rare"])
            row += batch.num_rows
    return score
