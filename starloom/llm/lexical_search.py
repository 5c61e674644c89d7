"""Ranked search for words: the best documents for each of many queries, by whole-number scores.

Documents are indexed in parts, each with a list for every term: the documents that hold it, and how
often. Every part is searched for all queries, in two ways at once. The short lists of a query are
added up, term by term, into one list of documents with their sums. That list and the long ones are
then read document by document. The highest score of each list bounds what it can add, so long lists
are only looked into for documents that may still be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import filled_words, id_and_text, slices
from starloom.session import scratch_path

PART_BYTES = 16_000_000
# A part's own row has no term: all its documents' ids and lengths. ``held`` counts documents with
# the term (or with any), ``length`` all their terms.
INDEX_SCHEMA = ("part long, term string, held long, length long, documents array<int>,"
                " counts array<int>, doc_ids array<long>")
FOUND_SCHEMA = "item_id long, doc_id long, score long"
SHORT_SHARE = 32  # lists with fewer than one in so many documents are short
READ_AT_ONCE = 4_096  # documents

# Terms are runs of ASCII letters, digits and all characters beyond ASCII. Bytes beyond ASCII stay.
_TERM_BYTES = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


@dataclass(frozen=True)
class Ranking:
    """A term's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))``; each document that holds it
    ``tf`` times scores ``weight * (10**9 * tf // (1000 * tf + curve * norm))``. ``norm`` grows with the
    length of the document: 100 for an average one, of which ``length_percent`` depend on it."""

    curve: int = 8
    length_percent: int = 90


def build_index(docs: DataFrame, folder: str, id_column: str = "doc_id",
                text_column: str = "text", part_bytes: int = PART_BYTES) -> DataFrame:
    """Writes the index of all documents to a new folder and returns it. A part's texts have about
    ``part_bytes`` at most.

    Only A-Z are lowered. Null texts have no terms. Each row is a document of its own, so rows may
    repeat and lack ids.
    """
    rows = id_and_text(docs, id_column, text_column)
    rows.mapInArrow(_indexer(part_bytes), INDEX_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(folder)


def search(index: DataFrame, items: DataFrame, k: int, ranking: Ranking = Ranking(),
           id_column: str = "item_id", text_column: str = "text",
           items_at_once: int = 2_000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id``, ``score``: each item's ``k`` best documents.

    An item's terms count once each; rows with the same id, or without one, are one item. Documents
    with score 0 are left out. Of equal scores, the smaller id comes first.
    """
    spark = index.sparkSession
    totals = index.where("term is null").agg(F.sum("held"), F.sum("length")).first()
    documents, length = (int(x or 0) for x in totals)
    terms = id_and_text(items, id_column, text_column).mapInArrow(
        _item_terms, "item_id long, term string").distinct()
    blocks = 1 + terms.select("item_id").distinct().count() // items_at_once
    folder = scratch_path(spark, "wanted")
    _wanted(index, terms, blocks, documents).write.parquet(folder)
    wanted = spark.read.schema("block int, term string, items array<struct<item_id:long>>,"
                               " weight long").parquet(folder)

    lists = index.where("term is not null").join(wanted, "term")
    every_block = F.sequence(F.lit(0), F.lit(blocks - 1))
    parts = index.where("term is null").withColumn("block", F.explode(every_block))
    columns = "part", "block", "documents", "counts", "doc_ids", "items", "weight"
    found = lists.select(*columns).unionByName(parts.select(*columns[:5]), allowMissingColumns=True)
    found = found.groupBy("part", "block").applyInArrow(
        _searcher(k, documents, max(1, length), ranking), FOUND_SCHEMA)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _wanted(index: DataFrame, terms: DataFrame, blocks: int, documents: int) -> DataFrame:
    """Each term that items ask for, with these items and its weight; items come in blocks."""
    asked = terms.groupBy(F.pmod(F.hash("item_id"), F.lit(blocks)).alias("block"), "term").agg(
        F.collect_list(F.struct("item_id")).alias("items"))
    frequency = index.where("term is not null").groupBy("term").agg(F.sum("held").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    return asked.join(frequency, "term").select("block", "term", "items", weight.alias("weight"))


def text_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' terms in one array, and where each text's terms end."""
    _, offsets, data = texts.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)) if data else data
    return filled_words(pa.StringArray.from_buffers(len(texts), offsets, data, offset=texts.offset))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, ends = text_terms(batch.column("text"))
        owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), terms],
                                         names=["item_id", "term"])


def _indexer(part_bytes: int) -> Callable:
    """Parts of whole documents, each with its own row and its terms' lists."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in (run for whole in batches for run in slices(whole, "text", part_bytes)):
            if batch.num_rows:
                yield from _part_rows(part, batch)
                part += 1
    return index


def _part_rows(part: int, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    terms, ends = text_terms(pa.concat_arrays([batch.column("text")]))
    lengths = np.diff(ends, prepend=0)
    coded = terms.dictionary_encode()
    places = coded.indices.to_numpy().astype(np.int64) * len(ends)
    places, counts = np.unique(places + np.repeat(np.arange(len(ends)), lengths), return_counts=True)
    term, document = np.divmod(places, len(ends))
    edges = np.searchsorted(term, np.arange(len(coded.dictionary) + 1))
    yield _index_rows(part, pa.nulls(1, pa.string()), [np.count_nonzero(lengths)], [len(terms)],
                      [0, len(ends)], np.arange(len(ends)), lengths,
                      pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()),
                                               batch.column("doc_id")))
    if len(terms):
        yield _index_rows(part, coded.dictionary, np.diff(edges), np.add.reduceat(counts, edges[:-1]),
                          edges, document, counts, pa.nulls(len(edges) - 1, pa.list_(pa.int64())))


def _index_rows(part: int, terms: pa.Array, held: list, length: list, edges: list,
                documents: np.ndarray, counts: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    edges = pa.array(edges, pa.int32())
    lists = (pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (documents, counts))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(terms), part)), terms, pa.array(held, pa.int64()),
         pa.array(length, pa.int64()), *lists, ids],
        names=["part", "term", "held", "length", "documents", "counts", "doc_ids"])


@dataclass(frozen=True)
class ScoredList:
    """Documents in order, with their scores; ``most`` is the highest."""

    documents: np.ndarray
    scores: np.ndarray
    most: int


def _searcher(k: int, documents: int, length: int, ranking: Ranking) -> Callable:
    """Each item's best documents of one part."""
    def find(rows: pa.Table) -> pa.Table:
        lists: dict[int | None, list[ScoredList]] = {}
        own = rows.filter(pa.compute.is_null(rows["items"]))
        ids = own["doc_ids"].combine_chunks().flatten()
        lengths = own["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        percent = ranking.length_percent
        norm = ranking.curve * (100 - percent + percent * lengths * documents // length)
        for row in rows.filter(pa.compute.is_valid(rows["items"])).to_batches():
            for held, counts, items, weight in zip(*(row.column(x) for x in (
                    "documents", "counts", "items", "weight")), strict=True):
                held, counts = held.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
                scores = weight.as_py() * (10**9 * counts // (1000 * counts + norm[held]))
                scored = ScoredList(held, scores, int(scores.max()))
                for item in items.as_py():
                    lists.setdefault(item["item_id"], []).append(scored)
        order = np.argsort(np.argsort(ids.fill_null(np.iinfo(np.int64).min).to_numpy(), kind="stable"))
        found = [(item, *best_documents(own_lists, order, k)) for item, own_lists in lists.items()]
        chosen = np.concatenate([np.zeros(0, np.int64), *(x[1] for x in found)])
        return pa.table({
            "item_id": pa.array([item for item, own, _ in found for _ in own], pa.int64()),
            "doc_id": ids.take(pa.array(chosen)),
            "score": np.concatenate([np.zeros(0, np.int64), *(x[2] for x in found)])})
    return find


def best_documents(lists: list[ScoredList], order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums above 0, and these; ``order`` decides ties."""
    short = [x for x in lists if len(x.documents) * SHORT_SHARE < len(order)]
    long = sorted((x for x in lists if len(x.documents) * SHORT_SHARE >= len(order)),
                  key=lambda x: -x.most)
    summed = _summed(short)
    rest = np.cumsum([0, *(x.most for x in reversed(long))])[::-1]  # what the lists from here can add
    best, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = max(1, int(np.partition(summed.scores, -k)[-k])) if len(summed.scores) >= k else 1
    for begin in range(0, len(order), READ_AT_ONCE):
        # Documents that are only in later lists than these can't reach the least score.
        read = np.count_nonzero(rest >= least)
        scores = np.zeros(min(READ_AT_ONCE, len(order) - begin), np.int64)
        for one in [summed, *long[:read]]:
            first, last = np.searchsorted(one.documents, [begin, begin + len(scores)])
            scores[one.documents[first:last] - begin] += one.scores[first:last]
        near = np.flatnonzero(scores)
        near, scores = near + begin, scores[near]
        for place, one in enumerate(long[read:], read):
            may_be = scores + rest[place] >= least
            near, scores = near[may_be], scores[may_be]
            if not len(near):
                break
            at = np.minimum(np.searchsorted(one.documents, near), len(one.documents) - 1)
            scores = scores + np.where(one.documents[at] == near, one.scores[at], 0)
        best, sums = np.append(best, near), np.append(sums, scores)
        chosen = np.lexsort((order[best], -sums))[:k]
        best, sums = best[chosen], sums[chosen]
        if len(sums) == k:
            least = max(least, int(sums[-1]))
    return best, sums


def _summed(lists: list[ScoredList]) -> ScoredList:
    """One list with the sums of all."""
    if not lists:
        return ScoredList(np.zeros(0, np.int32), np.zeros(0, np.int64), 0)
    documents, place = np.unique(np.concatenate([x.documents for x in lists]), return_inverse=True)
    scores = np.zeros(len(documents), np.int64)
    np.add.at(scores, place, np.concatenate([x.scores for x in lists]))
    return ScoredList(documents, scores, int(scores.max()))
