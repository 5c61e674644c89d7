"""Songs that are played in the same sessions.

A session with n songs has n squared pairs, and one session may hold a large part of the log, so
pairs are never written as rows. Songs are numbered and cut into small blocks, and a session sends the
list of its songs once to each block that it has songs of. A task counts the pairs of one block after
the other, only those that occur, and passes on only each song's best partners.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import dense_ids
from starloom.plans.music import plays
from starloom.session import scratch_path

PARTNER_SCHEMA = "id long, rank int, other long, sessions long"
PAIRS_AT_ONCE = 2_000_000
OTHER_BITS = 31  # of a pair's number, for the second song


def related_songs(events: DataFrame, k: int = 10, block: int = 128) -> DataFrame:
    """``song``, ``artist``, ``rank`` (from 1), ``related_song``, ``related_artist``, ``sessions``: the
    ``k`` other songs that share the most sessions with each song, ties by title and artist.

    A song is a title with its artist; missing artists are equal and come last. A session has a song
    once, however often it is played. Songs that share no session with another have no row.
    """
    spark, folder = events.sparkSession, scratch_path(events.sparkSession, "related")
    (plays(events).where("song is not null").select("sessionId", "song", "artist").distinct()
     .write.parquet(f"{folder}/held"))
    held = spark.read.parquet(f"{folder}/held")
    # Numbered in the order of names, so that ties are settled by comparing numbers.
    in_order = held.select("song", "artist").distinct().orderBy("song", F.col("artist").asc_nulls_last())
    dense_ids(in_order, "id", 0).write.parquet(f"{folder}/songs")
    songs = spark.read.parquet(f"{folder}/songs")

    same = held["song"].eqNullSafe(songs["song"]) & held["artist"].eqNullSafe(songs["artist"])
    sessions = held.join(songs, same).groupBy("sessionId").agg(
        F.collect_list(F.col("id").cast("int")).alias("places"))
    blocks = F.array_distinct(F.transform("places", lambda x: F.floor(x / block).cast("int")))
    lists = sessions.select(F.explode(blocks).alias("block"), "places")
    best = (lists.repartition("block").sortWithinPartitions("block")
            .mapInArrow(_partners(k, block), PARTNER_SCHEMA))
    return (best.join(songs, "id")
            .join(songs.toDF("related_song", "related_artist", "other"), "other")
            .select("song", "artist", "rank", "related_song", "related_artist", "sessions"))


def _partners(k: int, block: int) -> Callable:
    """Each song's best partners, from the lists of songs of all sessions, sorted by block."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for blocks, lengths, places in _runs(batch, block):
                found, times = np.unique(_pairs(blocks, lengths, places, block), return_counts=True)
                pairs, counts = _merged(np.append(pairs, found), np.append(counts, times))
                # Later rows can only add to the last block.
                done = np.searchsorted(pairs, int(blocks[-1]) * block << OTHER_BITS)
                yield _best(pairs[:done], counts[:done], k)
                pairs, counts = pairs[done:], counts[done:]
        yield _best(pairs, counts, k)
    return add_up


def _runs(batch: pa.RecordBatch, block: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks, lengths of lists and their places, for runs of rows with a bounded number of pairs;
    a single row that has more comes alone."""
    blocks, lists = batch.column("block").to_numpy(), batch.column("places")
    lengths, places = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()
    ends = np.append(0, np.cumsum(lengths))
    most = np.append(0, np.cumsum(lengths * np.minimum(lengths, block)))
    first = 0
    while first < len(blocks):
        last = max(first + 1, int(np.searchsorted(most, most[first] + PAIRS_AT_ONCE, "right")) - 1)
        yield blocks[first:last], lengths[first:last], places[ends[first]:ends[last]]
        first = last


def _pairs(blocks: np.ndarray, lengths: np.ndarray, places: np.ndarray, block: int) -> np.ndarray:
    """Every song of a row's block with every other song of the row, as one number."""
    row = np.repeat(np.arange(len(blocks)), lengths)
    own = np.flatnonzero(places // block == blocks[row])
    partners = lengths[row[own]]
    starts = np.cumsum(lengths) - lengths
    shift = starts[row[own]] - (np.cumsum(partners) - partners)
    song = np.repeat(places[own].astype(np.int64), partners)
    other = places[np.arange(len(song)) + np.repeat(shift, partners)]
    different = song != other
    return (song[different] << OTHER_BITS) + other[different]


def _merged(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, in order, with the sum of its counts."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _best(pairs: np.ndarray, counts: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` partners with the most sessions of each song; of equal ones, the first by number."""
    song = pairs >> OTHER_BITS
    order = np.lexsort((-counts, song))  # keeps the order of partners
    rank = np.arange(len(song)) - np.searchsorted(song, song) + 1
    order, rank = order[rank <= k], rank[rank <= k]
    return pa.RecordBatch.from_arrays(
        [pa.array(song[order]), pa.array(rank, pa.int32()),
         pa.array(pairs[order] & (1 << OTHER_BITS) - 1), pa.array(counts[order])],
        names=["id", "rank", "other", "sessions"])
