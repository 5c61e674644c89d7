"""Byte-level BPE encoding and decoding of whole documents.

A text is cut into chunks that overlap. The chunks are pre-tokenised in parallel; each starts at
an arbitrary place, so its first pre-tokens may be wrong, but as soon as it and the chunk before
it (which runs on into the overlap) put a boundary at the same place, all that follows agrees.
Text is cut there, and the pieces are encoded in parallel. Ids are exactly those of encoding the
text in one go. Decoding concatenates the tokens' raw bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrow_rows import id_and_text
from starloom.llm.vocabulary import SPLIT_PATTERN, rank_encoding

Batches = Iterator[pa.RecordBatch]
CHUNK_SCHEMA = "row long, doc_id long, chunk long, text string"
SEAM_SCHEMA = f"{CHUNK_SCHEMA}, head array<long>, tail array<long>"
IDS_SCHEMA = "doc_id long, ids binary"
PRE_TOKEN = regex.compile(SPLIT_PATTERN)
LONGEST_CONTRACTION = 3


def encode_documents(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id",
                     text_column: str = "text", chunk_chars: int = 16_384,
                     overlap_chars: int = 1_024) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (little-endian unsigned 32-bit).

    One row for each input row; null and empty texts have no ids. Rows may repeat and lack ids: the
    pieces of a long text meet again by the row's place in the table.
    """
    rows = id_and_text(docs, id_column, text_column)
    in_one_chunk = F.length("text") <= chunk_chars
    short = rows.where(in_one_chunk).mapInArrow(_encoder(rank_file), IDS_SCHEMA)
    chunks = (rows.select(F.monotonically_increasing_id().alias("row"), "*").where(~in_one_chunk)
              .mapInArrow(_cutter(chunk_chars, overlap_chars), CHUNK_SCHEMA)
              .repartition("row", "chunk"))
    pieces = (stitched_pieces(chunks, chunk_chars, overlap_chars)
              .repartition("row", "piece")
              .mapInArrow(_encoder(rank_file), "row long, doc_id long, piece long, ids binary"))
    return short.union(pieces.groupBy("row").applyInArrow(_joined_ids, IDS_SCHEMA))


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds ``decoded``, the concatenated bytes of the tokens, to ``doc_id`` and ``ids``."""
    def decode(batches: Batches) -> Batches:
        encoding = rank_encoding(rank_file)
        for batch in batches:
            ids = batch.column("ids").to_pylist()
            texts = [encoding.decode_bytes(np.frombuffer(x, "<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{IDS_SCHEMA}, decoded binary")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: number of tokens, and SHA-256 of its ids and of the decoded bytes."""
    decoded = decode_documents(encode_documents(docs, rank_file), rank_file)
    return decoded.select(
        "doc_id", F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stitched_pieces(chunks: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Texts' pieces (``row``, ``doc_id``, ``piece``, ``text``) cut where neighbouring chunks agree.

    Where two chunks never agree within their overlap (a word or run of symbols longer than
    that), the rest of the text stays one piece.
    """
    seams = chunks.mapInArrow(_pre_tokeniser(chunk_chars, overlap_chars), SEAM_SCHEMA)
    in_order = Window.partitionBy("row").orderBy("chunk")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    agreed = F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))
    starts = (seams
              .withColumn("cut", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(agreed))
              .withColumn("sure", F.min(F.col("cut").isNotNull()).over(so_far))
              .withColumn("begin", F.when(F.col("sure"), F.col("cut"))
                          .otherwise(F.col("chunk") * chunk_chars)))
    spans = (starts
             .withColumn("end", F.lead("begin").over(in_order))
             .withColumn("piece", F.sum(F.col("sure").cast("long")).over(so_far)))
    text = F.expr(f"substring(text, cast(begin - chunk * {chunk_chars} + 1 as int),"
                  " cast(coalesce(end - begin, length(text)) as int))")
    parts = F.sort_array(F.collect_list(F.struct("chunk", text.alias("text"))))
    return (spans.groupBy("row", "doc_id", "piece").agg(parts.alias("parts"))
            .select("row", "doc_id", "piece", F.concat_ws("", "parts.text").alias("text")))


def boundaries(text: str, at_end: bool) -> list[int]:
    """Places where pre-tokens of ``text`` end, if followed text can't move them.

    Left out are places after white space, whose run is matched by what follows it, and, unless
    the text ends with this chunk, those that depend on characters beyond it.
    """
    sure = len(text) if at_end else len(text) - LONGEST_CONTRACTION
    return [m.end() for m in PRE_TOKEN.finditer(text)
            if m.start() <= sure and (at_end or m.end() < len(text)) and not m[0][-1].isspace()]


def _cutter(chunk_chars: int, overlap_chars: int) -> Callable[[Batches], Batches]:
    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = range(0, len(text), chunk_chars)
                yield pa.RecordBatch.from_arrays([
                    *(pa.array([x] * len(starts), pa.int64()) for x in (row, doc_id)),
                    pa.array(range(len(starts)), pa.int64()),
                    pa.array([text[s:s + chunk_chars + overlap_chars] for s in starts])],
                    names=["row", "doc_id", "chunk", "text"])
    return cut


def _pre_tokeniser(chunk_chars: int, overlap_chars: int) -> Callable[[Batches], Batches]:
    """Adds the boundaries in the overlaps with the chunk before and the chunk after."""
    def find(batches: Batches) -> Batches:
        for batch in batches:
            heads, tails = [], []
            chunks = zip(batch.column("chunk").to_pylist(), batch.column("text").to_pylist(),
                         strict=True)
            for chunk, text in chunks:
                places = boundaries(text, len(text) < chunk_chars + overlap_chars)
                shift = chunk * chunk_chars
                heads.append([p + shift for p in places if p < overlap_chars])
                tails.append([p + shift for p in places if p >= chunk_chars])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, kind), pa.array(tails, kind)],
                names=["row", "doc_id", "chunk", "text", "head", "tail"])
    return find


def _encoder(rank_file: bytes) -> Callable[[Batches], Batches]:
    """Replaces the last column, ``text``, by its ids."""
    def encode(batches: Batches) -> Batches:
        encoding = rank_encoding(rank_file)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ids = [np.array(encoding.encode_ordinary(x), "<u4").tobytes() for x in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())],
                                             names=[*batch.schema.names[:-1], "ids"])
    return encode


def _joined_ids(pieces: pa.Table) -> pa.Table:
    pieces = pieces.sort_by("piece")
    ids = b"".join(pieces["ids"].to_pylist())
    return pa.table({"doc_id": pieces["doc_id"][:1], "ids": pa.array([ids], pa.binary())})
