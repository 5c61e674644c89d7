"""Near-duplicate documents by similar fingerprints, whose bits are majorities over word n-grams.

Fingerprints that differ in few bits are found with a hierarchical index in Gray order. In that
order, neighbours differ in few bits, so runs of fingerprints agree on many. An index node holds
the bits that all fingerprints below it share, without those that the nodes above it hold already.
A search adds up the differing bits on its way down, and leaves out a whole node once there are too
many.

The table is dealt out so that each task indexes only fingerprints that may be similar: of
``bits + 1`` parts of two similar fingerprints, one at least is equal. Fingerprints that are equal
in a part form a group; groups that are too large are divided again by parts of their other bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import filled_words, id_and_text, slices
from starloom.llm.components import connected_components
from starloom.session import scratch_path

SLICE_BYTES = 3_000_000
SEED = 42
COUNTED_AT_ONCE = 1 << 18  # n-grams
FANOUT = 8
SEARCHED_AT_ONCE = 2_000  # fingerprints; one has at most 2,080 others within two bits
HOT_COPIES = 100_000


def similar_fingerprints(docs: DataFrame, words: int = 3, bits: int = 2, most: int = 100_000,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (a long) and ``component_id``: the smallest id that links lead
    to. Fingerprints that differ in at most ``bits`` bits are linked.

    A-Z are lowered; words lie between ASCII white space. A text with fewer words than an n-gram
    has one n-gram of all its words. Null texts and texts without words have fingerprint zero, which
    is linked like any other. Each row gives one; rows may repeat. A group of rows that all lack an
    id has none. No task searches more than about ``most`` fingerprints at once.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")
    (id_and_text(docs, id_column, text_column).mapInArrow(_fingerprinter(words), _DOC_SCHEMA)
     .write.parquet(f"{folder}/documents"))
    stored = spark.read.schema(_DOC_SCHEMA).parquet(f"{folder}/documents")
    (stored.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.schema("fingerprint long, doc_id long, copies long").parquet(
        f"{folder}/distinct")

    links = close_pairs(distinct.select("fingerprint"), bits, most)
    of_group = distinct.join(connected_components(links).withColumnRenamed("node", "fingerprint"),
                             "fingerprint", "left")
    of_group = of_group.withColumn("component", F.coalesce("component", "fingerprint"))
    least = of_group.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = of_group.join(least, "component").select("fingerprint", "copies", "component_id")
    named.write.parquet(f"{folder}/named")
    named = spark.read.schema("fingerprint long, copies long, component_id long").parquet(
        f"{folder}/named")
    return _with_groups(stored, named)


_DOC_SCHEMA = "doc_id long, fingerprint long"


def _with_groups(stored: DataFrame, named: DataFrame) -> DataFrame:
    """Every document with its fingerprint's group. There is at most one hot fingerprint for every
    ``HOT_COPIES`` documents; these are so few that their documents needn't be brought together."""
    hot = named.where(F.col("copies") > HOT_COPIES).select("fingerprint", "component_id")
    marked = stored.join(F.broadcast(hot.withColumn("hot", F.lit(True))), "fingerprint", "left")
    rest = marked.where("hot is null").drop("component_id", "hot").join(
        named.drop("copies"), "fingerprint")
    columns = "doc_id", "fingerprint", "component_id"
    return marked.where("hot").select(*columns).union(rest.select(*columns))


def text_fingerprints(texts: pa.Array, words: int) -> np.ndarray:
    """Each text's 64 bits: those that are set in over half the hashes of its n-grams."""
    found, ends = filled_words(pc.ascii_lower(texts))
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), ends - starts)
    whole = np.arange(len(found)) + words <= ends[owner]
    joined = pc.binary_join_element_wise(
        *(found.slice(i, max(0, len(found) - words + 1)) for i in range(words)), " ")
    short = np.flatnonzero((ends > starts) & (ends - starts < words))
    grams = [*joined.filter(pa.array(whole[:len(joined)])).to_numpy(zero_copy_only=False),
             *(" ".join(found.slice(starts[i], ends[i] - starts[i]).to_pylist()) for i in short)]
    owner = np.concatenate([owner[whole], short])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), "<u8", len(grams))
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]

    ones = np.zeros((len(texts), 64), np.int64)
    for begin in range(0, len(hashes), COUNTED_AT_ONCE):
        some, own = hashes[begin:begin + COUNTED_AT_ONCE], owner[begin:begin + COUNTED_AT_ONCE]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        set_bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1)
        ones[own[first]] += np.add.reduceat(set_bits, first, axis=0, dtype=np.int32)
    grams_of = np.bincount(owner, minlength=len(texts))
    return np.packbits(2 * ones > grams_of[:, None], axis=1).view("<u8").reshape(-1)


def _fingerprinter(words: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            found = text_fingerprints(batch.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)],
                                             names=["doc_id", "fingerprint"])
    return describe


def close_pairs(distinct: DataFrame, bits: int, most: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints of ``distinct`` (``fingerprint``) which
    differ in at most ``bits`` bits, directly or through others of their group."""
    if most < 2 ** (bits + 1):
        raise ValueError("groups that small can't always be divided")
    spark, masks = distinct.sparkSession, [0]
    rows, links = distinct.withColumn("mask", F.lit(0).cast("long")), []
    while True:
        finer = {mask: divided(mask, bits + 1) for mask in masks}
        masks = sorted({part for parts in finer.values() for part in parts})
        dealt = rows.select("fingerprint", F.explode(_lookup(finer, "mask")).alias("mask"))
        dealt = dealt.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask")))
        folder = scratch_path(spark, "crowded")
        (dealt.groupBy("mask", "pattern").agg(F.count("*").alias("held")).where(F.col("held") > most)
         .select("mask", "pattern").write.parquet(folder))
        crowded = spark.read.schema("mask long, pattern long").parquet(folder)
        done = crowded.isEmpty()
        searched = dealt if done else dealt.join(crowded, ["mask", "pattern"], "left_anti")
        links.append(searched.select("mask", "pattern", "fingerprint").repartition("mask", "pattern")
                     .sortWithinPartitions("mask", "pattern").mapInArrow(_linker(bits, most),
                                                                         "a long, b long"))
        if done:
            break
        rows = dealt.join(crowded, ["mask", "pattern"], "left_semi").select("fingerprint", "mask")
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found


def divided(mask: int, parts: int) -> list[int]:
    """The mask with one of ``parts`` equal parts of its other bits each; as signed integers."""
    free = [bit for bit in range(64) if not mask >> bit & 1]
    masks = [(mask | sum(1 << bit for bit in free[part::parts])) % 2**64 for part in range(parts)]
    return [x - 2**64 if x >> 63 else x for x in masks]


def _lookup(lists: dict[int, list[int]], column: str) -> Column:
    pairs = [(F.lit(key).cast("long"), F.array(*(F.lit(x).cast("long") for x in values)))
             for key, values in lists.items()]
    return F.create_map(*(x for pair in pairs for x in pair))[F.col(column)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ codes >> np.uint64(shift)
    return codes


def _linker(bits: int, most: int) -> Callable:
    """Links within each group; rows come group by group."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((3, 0), np.int64)
        for batch in batches:
            waiting = np.concatenate([waiting, [x.to_numpy() for x in batch.columns]], axis=1)
            if waiting.shape[1] > most:
                _, last = _groups(waiting)
                yield _links(waiting[:, :last[-1]], bits)
                waiting = waiting[:, last[-1]:]
        yield _links(waiting, bits)
    return link


def _groups(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's group, and where groups begin."""
    new = np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0))[:rows.shape[1]]
    return np.cumsum(new) - 1, np.flatnonzero(new)


def _links(rows: np.ndarray, bits: int) -> pa.RecordBatch:
    group, first = _groups(rows)
    several = np.bincount(group, minlength=len(first))[group] > 1
    group, codes = np.unique(group[several], return_inverse=True)[1], rows[2, several].view(np.uint64)
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    least = np.arange(len(codes))
    if len(codes):
        index = GrayIndex(codes, group)
        for begin in range(0, len(codes), SEARCHED_AT_ONCE):
            least = _joined(least, *index.near(np.arange(len(codes))[begin:begin + SEARCHED_AT_ONCE],
                                               bits))
    moved, codes = np.flatnonzero(least != np.arange(len(codes))), codes.view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(codes[moved]), pa.array(codes[least[moved]])],
                                      names=["a", "b"])


def _joined(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each row's smallest connected row, after adding links; so that a group gives few links."""
    a, b = np.append(a, np.arange(len(least))), np.append(b, least)
    while (least[a] != least[b]).any():
        low = np.minimum(least[a], least[b])
        np.minimum.at(least, a, low)
        np.minimum.at(least, b, low)
        least = least[least]
    return least


class GrayIndex:
    """A tree over groups of codes, each in Gray order, with one root for each group."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        self._codes, self._group = codes, group
        every = np.full(len(codes), ~np.uint64(0))
        levels = [(codes, every, np.empty(0, np.int64))]  # shared bits, which these are, children
        while len(group) > group[-1] + 1:
            place = np.arange(len(group)) - np.searchsorted(group, group)
            first = np.flatnonzero(place % FANOUT == 0)
            shared, mask, _ = levels[-1]
            ones = np.bitwise_and.reduceat(shared, first)
            same = np.bitwise_and.reduceat(mask, first) & ~(ones ^ np.bitwise_or.reduceat(shared, first))
            levels.append((ones & same, same, np.append(first, len(group))))
            group = group[first]
        self._levels = levels[::-1]

    def near(self, asked: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of an asked row and another of its group that differ in at most ``bits`` bits."""
        node, differing = self._group[asked], np.zeros(len(asked), np.int64)
        for (_, above, first), (shared, mask, _) in zip(self._levels, self._levels[1:]):
            count = first[node + 1] - first[node]
            parent = np.repeat(node, count)
            node = np.arange(len(parent)) + np.repeat(first[node] - np.cumsum(count) + count, count)
            asked = np.repeat(asked, count)
            own = mask[node] & ~above[parent]
            differing = np.repeat(differing, count) + np.bitwise_count(
                (self._codes[asked] ^ shared[node]) & own)
            near = differing <= bits
            asked, node, differing = asked[near], node[near], differing[near]
        other = asked != node
        return asked[other], node[other]
