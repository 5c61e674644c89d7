"""Packing documents into training sequences with as little padding as possible.

Minimum bin slack: a sequence starts with the longest piece left, and a subset-sum search over
bitsets finds the lengths that fill the rest best; these pieces are then removed, and so on. Only
lengths matter for that, so the plan is made from the number of pieces of each length, at most
one row for each length up to the sequence's capacity, however many documents there are. A filling
is used as often as the counts allow, so the plan is short too. Every piece then looks up its
place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.word_ids import small_words, worker_word_ids
from starloom.session import scratch_path

SLICE_BYTES = 3_000_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
ROWS_A_GROUP = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: bytes, end_id: int, capacity: int,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's tokens, ended by ``end_id``, in pieces of at most ``capacity``.

    One row for each piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids_crc32``. Only documents longer than ``capacity`` have more
    than one. Null and empty texts are the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_word_ids(tokenizer_file, small_words)
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            ids, ends = words.encode(batch.column("text"))
            rows = []
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), np.split(ids, ends[:-1]),
                                   strict=True):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start:start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int32() if place == 1 else pa.int64())
                 for place, column in enumerate(zip(*rows, strict=True))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return id_and_text(docs, id_column, text_column).mapInArrow(cut, PIECE_SCHEMA)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to pieces.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``). It is read several
    times, so it should be a stored table rather than a costly plan.
    """
    # Pieces of one length may be most of all, so they are numbered in groups.
    most = F.ceil(F.count("*") / ROWS_A_GROUP).cast("long")
    groups = max(1, pieces.agg(most).first()[0])
    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = grouped.groupBy("length", "pack_group").agg(F.count("*").alias("pieces_in_group"))
    before = Window.partitionBy("length").orderBy("pack_group").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = counts.select("length", "pack_group", F.coalesce(
        F.sum("pieces_in_group").over(before), F.lit(0)).alias("numbered_before"))
    in_group = Window.partitionBy("length", "pack_group").orderBy("doc_id", "piece")
    numbered = (grouped.withColumn("number", F.row_number().over(in_group) - 1)
                .join(firsts, ["length", "pack_group"])
                .withColumn("number", F.col("number") + F.col("numbered_before")))

    by_length = counts.groupBy("length").agg(F.sum("pieces_in_group").alias("n")).collect()
    place = _placer(filling_plan({row.length: row.n for row in by_length}, capacity))
    placed = numbered.withColumn("place", place("length", "number"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: bytes, end_id: int, capacity: int,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of all documents with their sequence and place in it."""
    folder = scratch_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_file, end_id, capacity, id_column, text_column).write.parquet(folder)
    return pack(docs.sparkSession.read.schema(PIECE_SCHEMA).parquet(folder), capacity)


def fullest(available: dict[int, int], room: int) -> Counter:
    """The multiset of available lengths with the largest sum up to ``room``.

    Bit n of ``reached`` says that some choice of the lengths seen so far has the sum n.
    """
    reached, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((x for x in available if x <= room), reverse=True):
        for _ in range(min(available[length], room // length)):
            longer = reached | (reached << length & within)
            if longer == reached:
                break
            steps.append((length, reached))
            reached = longer
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, Counter()
    for length, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[length] += 1
            total -= length
    return chosen


def filling_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """How sequences are filled: for runs of equally long pieces, where they go.

    A row says that pieces number ``first`` and up of a ``length`` lie ``each`` to a sequence from
    ``sequence_id`` on, the first of each at ``offset``.
    """
    left, used, rows, sequence_id = dict(counts), Counter(), [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        filling = fullest({k: n for k, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        filling[longest] += 1
        times, offset = min(left[length] // each for length, each in filling.items()), 0
        for length, each in sorted(filling.items(), reverse=True):
            rows.append((length, used[length], each, sequence_id, offset))
            offset += length * each
            used[length] += each * times
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence_id += times
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence_id", "offset"])


def _placer(plan: pd.DataFrame) -> Callable:
    """A column function that looks up (length, number) in the plan."""
    plan = plan.sort_values(["length", "first"], ignore_index=True)
    by_length = {length: rows for length, rows in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, numbers: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"sequence_id": 0, "offset": 0}, index=lengths.index)
        for length, own in numbers.groupby(lengths):
            rows = by_length[length]
            row = rows.iloc[np.searchsorted(rows["first"], own, "right") - 1]
            number = own.to_numpy() - row["first"].to_numpy()
            each = row["each"].to_numpy()
            found.loc[own.index, "sequence_id"] = row["sequence_id"].to_numpy() + number // each
            found.loc[own.index, "offset"] = row["offset"].to_numpy() + number % each * length
        return found
    return place
