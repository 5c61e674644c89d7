"""Groups of documents whose sets of word n-grams are similar, found exactly.

Two sets whose Jaccard similarity reaches the threshold share one of their first n-grams in any
common order, so an index of those finds every similar pair. Two relations between sets keep the
work small without losing a link:

- Sets that are highly similar have nearly the same answers. Each set is first compared with one
  leader, a set with which it shares most of a small sketch. Sets that this links are one group,
  whose members' links with each other follow from the leader's and are never computed; after
  that, only index lists that hold sets of different groups are searched.
- Each list is divided by the position that the n-gram has in a set, and by the set's size. A set
  looks only for smaller ones, and similar smaller sets share one of their very first n-grams. So it
  skips the entries at later positions, which are most of a list that many copies share.

Equal sets are one set throughout. N-grams that are frequent in the corpus come last in the
order, so that passages which many documents share don't fill the index. N-grams and sets are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import slot_counts
from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.components import connected_components
from starloom.llm.word_ids import plain_words, worker_word_ids
from starloom.session import scratch_path

SLICE_BYTES = 1_500_000
SET_SCHEMA = f"doc_id long, set_id long, n_shingles long, sketch array<long>, {slot_counts.BLOCK_SCHEMA}"
HEAD_SCHEMA = "set_id long, size long, common double, head array<long>"
PACKED_SCHEMA = "part long, grams array<long>, groups array<long>"
ENTRY_SCHEMA = "gram long, set_id long, size long, room long, early boolean"
SKETCH_BITS = 4  # a sketch has 2^4 n-grams
PART_GRAMS = 400_000
PACKED_SETS = 2_000
MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Word n-grams of ``words`` words; sets are linked if 100 times their intersection is at
    least ``percent`` times their union."""

    words: int = 5
    percent: int = 80

    def first(self, size: int) -> int:
        """How many n-grams of a set must be in the index."""
        return size - -(-size * self.percent // 100) + 1

    def first_of_smaller(self, size: np.ndarray) -> np.ndarray:
        """How many of these must be there to be found by sets that are at least as large: both then
        share at least ``2 * percent`` of ``100 + percent`` parts of the smaller one."""
        return size - -(-2 * size * self.percent // (100 + self.percent)) + 1

    def enough(self, shared: str = "shared") -> str:
        """SQL: whether so many shared n-grams link sets of ``a_size`` and ``b_size``."""
        return f"100 * ({shared}) >= {self.percent} * (a_size + b_size - ({shared}))"


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``: the smallest id that links lead to.

    A-Z are lowered; words lie between ASCII white space. A text with fewer words than an n-gram
    has one n-gram of all its words. Null and empty texts have none and are linked with nothing.
    ``docs`` is read several times.
    """
    spark, rows = docs.sparkSession, id_and_text(docs, id_column, text_column)
    folder = scratch_path(spark, "similar")
    rows.mapInArrow(_describer(similarity), SET_SCHEMA).write.parquet(f"{folder}/sets")
    stored = spark.read.schema(SET_SCHEMA).parquet(f"{folder}/sets")
    sets = stored.where("block is null").select("doc_id", "set_id", "n_shingles", "sketch")
    counts = slot_counts.total(stored.where("block is not null").select("block", "counts"))
    (sets.where("n_shingles > 0").groupBy("set_id")
     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
          F.first("sketch").alias("sketch")).write.parquet(f"{folder}/distinct"))
    distinct = spark.read.schema(
        "set_id long, doc_id long, size long, sketch array<long>").parquet(f"{folder}/distinct")

    rows.mapInArrow(_indexer(similarity, _frequent(counts)), HEAD_SCHEMA).write.parquet(f"{folder}/index")
    index = spark.read.schema(HEAD_SCHEMA).parquet(f"{folder}/index")

    _links(rows, distinct, _led_pairs(distinct, index), similarity).write.parquet(f"{folder}/led")
    led = spark.read.schema("a long, b long").parquet(f"{folder}/led")
    connected_components(led).write.parquet(f"{folder}/groups")
    groups = spark.read.schema("node long, component long").parquet(f"{folder}/groups")
    parts = 8 + int(counts.sum(dtype=np.int64)) * (100 - similarity.percent) // (100 * PART_GRAMS)
    _mixed_grams(index, groups, parts).write.parquet(f"{folder}/mixed")
    mixed = spark.read.schema("gram long").parquet(f"{folder}/mixed")
    found = _links(rows, distinct, _other_pairs(index, mixed, groups, similarity), similarity)
    groups = connected_components(led.union(found))

    of_set = distinct.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"), "doc_id")
    least = of_set.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_set.join(least, "component").select("set_id", "component_id")
    return sets.drop("sketch").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The documents (``doc_id``, ``text``) without those that a group has besides its smallest
    id. Documents that are surely in no group don't take part in the join."""
    folder = scratch_path(docs.sparkSession, "duplicates")
    groups = similar_groups(docs, similarity)
    groups.where("doc_id != component_id").select("doc_id").write.parquet(folder)
    others = docs.sparkSession.read.schema("doc_id long").parquet(folder)
    in_others = _may_be_in(others)(docs["doc_id"])
    return docs.where(~in_others).union(docs.where(in_others).join(others, "doc_id", "left_anti"))


def _may_be_in(ids: DataFrame) -> Callable:
    """A column function: false only for ids that surely aren't in the table's only column."""
    present = slot_counts.count_values(ids) > 0

    @F.pandas_udf("boolean")
    def may_be(values: pd.Series) -> pd.Series:
        return pd.Series(present[slot_counts.slot(values.to_numpy())])
    return may_be


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct n-grams as sorted 64-bit hashes."""
    found, ends = plain_words(pc.ascii_lower(texts))
    coded = found.dictionary_encode()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(word) if word else 0
                          for word in coded.dictionary.to_pylist()), np.uint64)
    hashes = hashes[coded.indices.to_numpy()]
    for text in np.split(hashes, ends[:-1]) if len(texts) else []:
        text = text[text != 0]
        span = min(words, len(text))
        grams = np.zeros(len(text) - span + 1 if span else 0, np.uint64)
        for place in range(span):
            grams = (grams ^ text[place:place + len(grams)]) * MIX
            grams ^= grams >> np.uint64(32)
        yield np.unique(grams)


def _set_hash(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes())


def _describer(similarity: Similarity) -> Callable:
    """Each document's set: its hash, its size and a sketch; then slot counts of all n-grams.

    The sketch has the smallest hash of each of several equal ranges; two sets share each with a
    chance of about their similarity.
    """
    ranges = np.arange(1 << SKETCH_BITS, dtype=np.uint64) << np.uint64(64 - SKETCH_BITS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_word_ids.cache_clear()  # an encoder that this worker kept from other tasks takes much memory
        counts = np.zeros(1 << slot_counts.SLOT_BITS, np.int64)
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            sets = [*shingle_sets(batch.column("text"), similarity.words)]
            np.add.at(counts, slot_counts.slot(np.concatenate(sets)), 1)
            firsts = [np.unique(np.searchsorted(grams, ranges)) for grams in sets]
            sketches = [grams[at[at < len(grams)]].view(np.int64)
                        for grams, at in zip(sets, firsts, strict=True)]
            yield _described(batch.column("doc_id"), np.array([_set_hash(x) for x in sets], np.uint64),
                             [len(x) for x in sets], sketches)
        if counts.any():
            blocks = slot_counts.as_blocks(counts)
            none = pa.nulls(blocks.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, none, pa.nulls(blocks.num_rows, pa.list_(pa.int64())), *blocks.columns],
                names=[*_DESCRIBED, "block", "counts"])
    return describe


_DESCRIBED = ["doc_id", "set_id", "n_shingles", "sketch"]


def _described(ids: pa.Array, hashes: np.ndarray, sizes: list[int],
               sketches: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(hashes.view(np.int64)), pa.array(sizes, pa.int64()),
         pa.array(sketches, pa.list_(pa.int64())), pa.nulls(len(ids), pa.int32()),
         pa.nulls(len(ids), pa.binary())], names=[*_DESCRIBED, "block", "counts"])


def _frequent(counts: np.ndarray) -> np.ndarray:
    """How frequent a slot's n-grams are: 0 up to the mean, and four more for each doubling.

    Steps are small, so that what even a few dozen copies share comes after each copy's own n-grams.
    """
    return (4 * np.log2(np.maximum(1, counts / (1 + counts.mean())))).astype(np.uint8)


def _indexer(similarity: Similarity, frequent: np.ndarray) -> Callable:
    """Each document's n-grams for the index, in order, and how frequent all of them are on
    average (``common``)."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            sets = [x for x in shingle_sets(batch.column("text"), similarity.words) if len(x)]
            heads, common = [], []
            for grams in sets:
                levels = frequent[slot_counts.slot(grams)]
                common.append(levels.mean())
                order = np.argsort(levels, kind="stable")
                heads.append(grams[order[:similarity.first(len(grams))]].view(np.int64))
            hashes = np.array([_set_hash(x) for x in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(common, pa.float64()), pa.array(heads, pa.list_(pa.int64()))],
                names=["set_id", "size", "common", "head"])
    return index


def _led_pairs(distinct: DataFrame, index: DataFrame) -> DataFrame:
    """Every set with the leader that it shares most of its sketch with, if that is half of it.
    Other sets are left to the search by lists.

    Of the sets with an n-gram, the leader is the one whose n-grams are the most frequent. Among near
    copies that is the text they come from, or close to it, as it has the fewest n-grams of its own:
    they resemble it more than each other.
    """
    entries = distinct.select("set_id", F.size("sketch").alias("most"),
                              F.explode("sketch").alias("gram"))
    lists = entries.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = entries.join(lists, "gram")
    common = index.groupBy("set_id").agg(F.first("common").alias("common"))
    leaders = shared.join(common, "set_id").groupBy("gram").agg(
        F.max(F.struct("common", "set_id"))["set_id"].alias("leader"))
    led = shared.join(leaders, "gram").where("set_id != leader").groupBy("set_id", "leader").agg(
        F.count("*").alias("lists"), F.first("most").alias("most"))
    return led.where("2 * lists >= most").groupBy(F.col("set_id").alias("a")).agg(
        F.max_by("leader", F.struct("lists", "leader")).alias("b"))


def _mixed_grams(index: DataFrame, groups: DataFrame, parts: int) -> DataFrame:
    """``gram``: the n-grams whose index lists hold sets of different groups.

    Many n-grams travel in one row, and a task keeps two groups for each different n-gram, so long
    lists need no more memory than short ones.
    """
    # Most sets are in no group; the slots tell for most of these, before any shuffle.
    grouped = slot_counts.presence(groups.select("node"))
    heads = index.select(F.col("set_id").alias("group"), "head")
    # Written first: in one stage with the packer, each task would need two Python workers.
    folder = scratch_path(index.sparkSession, "grouped")
    heads.mapInArrow(_in_group(grouped), heads.schema).write.parquet(folder)
    led = index.sparkSession.read.schema(heads.schema).parquet(folder).join(
        groups, F.col("group") == groups["node"], "left").select(
        F.coalesce("component", "group").alias("group"), "head")
    # The packer leaves the others out itself, as a second Python step would need workers of its own.
    return (heads.mapInArrow(_packer(parts, grouped), PACKED_SCHEMA)
            .union(led.mapInArrow(_packer(parts), PACKED_SCHEMA))
            .repartition(parts, "part").mapInArrow(_find_mixed, "gram long"))


def _in_group(grouped: slot_counts.Presence) -> Callable:
    """The sets that may be in a group."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(grouped.may_have(batch.column("group").to_numpy())))
    return choose


def _packer(parts: int, without: slot_counts.Presence | None = None) -> Callable:
    """The n-grams of many sets, with their groups, as one row for each part."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, PACKED_SETS) for whole in batches
                      for i in range(0, whole.num_rows, PACKED_SETS)):
            if without:
                batch = batch.filter(pa.array(~without.may_have(batch.column("group").to_numpy())))
            heads = batch.column("head")
            grams = heads.flatten().to_numpy()
            groups = np.repeat(batch.column("group").to_numpy(), heads.value_lengths().to_numpy())
            part = (grams.view(np.uint64) * MIX >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (grams, groups))],
                names=["part", "grams", "groups"])
    return pack


def _find_mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams that come with two groups or more."""
    known = [np.zeros(0, np.int64)] * 3  # each n-gram with its least and its greatest group
    waiting: list[list[np.ndarray]] = []

    def merge() -> list[np.ndarray]:
        grams, least, most = (np.concatenate(x) for x in zip(known, *waiting, strict=True))
        order = np.argsort(grams, kind="stable")
        grams = grams[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else order
        if not len(first):
            return known
        return [grams[first], np.minimum.reduceat(least[order], first),
                np.maximum.reduceat(most[order], first)]

    for batch in (whole.slice(i, 100) for whole in batches for i in range(0, whole.num_rows, 100)):
        grams, groups = (batch.column(x).flatten().to_numpy() for x in ("grams", "groups"))
        waiting.append([grams, groups, groups])
        if sum(len(x[0]) for x in waiting) > max(PART_GRAMS, len(known[0])):
            known, waiting = merge(), []
    grams, least, most = merge()
    yield pa.RecordBatch.from_arrays([pa.array(grams[least != most])], names=["gram"])


def _other_pairs(index: DataFrame, mixed: DataFrame, groups: DataFrame,
                 similarity: Similarity) -> DataFrame:
    """Pairs of sets from different groups that can be similar by what the index knows.

    Blocks grow by the ratio of sizes that similar sets can have, so a set looks into the block of
    its own size and, for smaller sets, the one below.
    """
    ratio = similarity.percent / 100
    entries = index.mapInArrow(
        _entries_in(slot_counts.presence(mixed), similarity), ENTRY_SCHEMA)
    entries = (entries.join(mixed, "gram").dropDuplicates(["gram", "set_id"])
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .withColumn("group", F.coalesce("component", "set_id")))
    block = F.floor(F.log(F.col("size")) / -float(np.log(ratio)))
    listed = entries.where("early").withColumn("block", block)
    looking = entries.withColumn("block", F.explode(F.array(block, block - 1)))
    a, b = looking.alias("a"), listed.alias("b")
    room = "least(a.room, b.room)"
    pairs = a.join(b, ["gram", "block"]).where(
        "a.group != b.group and (a.size > b.size or a.size = b.size and a.set_id > b.set_id)"
        f" and {100 + similarity.percent} * {room} >= {similarity.percent} * (a.size + b.size)")
    # Behind the last n-gram found in common, they can share no more than there is room for.
    return pairs.groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).agg(
        F.expr(f"count(*) + min({room}) - 1").alias("shared"), F.first("a.size").alias("a_size"),
        F.first("b.size").alias("b_size")).where(similarity.enough()).select("a", "b")


def _entries_in(present: slot_counts.Presence, similarity: Similarity) -> Callable:
    """Index entries of n-grams that may be present. ``room``: n-grams that the set has from
    this one on; ``early``: whether larger sets must look for it."""
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = batch.column("head")
            grams, lengths = heads.flatten().to_numpy(), heads.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(grams)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            chosen = np.flatnonzero(present.may_have(grams))
            sets, sizes = (batch.column(x).to_numpy()[row[chosen]] for x in ("set_id", "size"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (grams[chosen], sets, sizes, sizes - place[chosen],
                                       place[chosen] < similarity.first_of_smaller(sizes))],
                names=["gram", "set_id", "size", "room", "early"])
    return select


def _links(rows: DataFrame, distinct: DataFrame, pairs: DataFrame,
           similarity: Similarity) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are similar, by comparing their whole sets.

    Half of each hash tells how much two sets share, give or take some collisions, of which large
    sets have more. Pairs that collisions can't change are decided by that, the others by whole
    hashes.
    """
    folder = scratch_path(rows.sparkSession, "compared")
    _shared(rows, distinct, pairs, similarity, "int").write.parquet(folder)
    compared = rows.sparkSession.read.schema(
        "a long, b long, a_size long, b_size long, shared int").parquet(folder)
    expected = "(1D * a_size * b_size / 4294967296)"  # at most, among 2**32 halves
    collisions = f"floor(2 + {expected} + 10 * sqrt({expected}))"
    surely = similarity.enough(f"shared - {collisions}")
    maybe = similarity.enough(f"shared + {collisions}")
    close = compared.where(f"{maybe} and not {surely}").select("a", "b")
    exact = _shared(rows, distinct, close, similarity, "long").where(similarity.enough())
    return compared.where(surely).select("a", "b").union(exact.select("a", "b"))


def _shared(rows: DataFrame, distinct: DataFrame, pairs: DataFrame, similarity: Similarity,
            kind: str) -> DataFrame:
    """Pairs with ``a_size``, ``b_size`` and the number of hashes, of the given SQL type, that
    both sets have (``shared``)."""
    spark = rows.sparkSession
    folder = scratch_path(spark, "pairs")
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{folder}/pairs")
    wanted = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "set_id")
    # Most documents are in no pair; the slots tell for most of these, before any shuffle.
    may_be_wanted = slot_counts.count_values(
        distinct.join(wanted, "set_id").select(F.coalesce("doc_id", F.lit(0)))) > 0
    schema = f"set_id long, size long, grams array<{kind}>"
    (rows.mapInArrow(_set_maker(similarity, kind, may_be_wanted), schema)
     .write.parquet(f"{folder}/grams"))
    grams = spark.read.schema(schema).parquet(f"{folder}/grams")
    return (pairs.join(grams.toDF("a", "a_size", "a_grams"), "a")
            .join(grams.toDF("b", "b_size", "b_grams"), "b")
            .select("a", "b", "a_size", "b_size",
                    F.size(F.array_intersect("a_grams", "b_grams")).alias("shared")))


def _set_maker(similarity: Similarity, kind: str, wanted: np.ndarray) -> Callable:
    """The sets of documents in wanted slots: hash, size, and n-grams' hashes or their upper halves."""
    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        return batch.filter(pa.array(wanted[slot_counts.slot(ids)]))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches for run in slices(choose(whole), "text", SLICE_BYTES)):
            sets = [*shingle_sets(batch.column("text"), similarity.words)]
            hashes = np.array([_set_hash(x) for x in sets], np.uint64).view(np.int64)
            grams = [(x >> np.uint64(32)).astype(np.uint32).view(np.int32) if kind == "int"
                     else x.view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array(grams, pa.list_(pa.int32() if kind == "int" else pa.int64()))],
                names=["set_id", "size", "grams"])
    return make
