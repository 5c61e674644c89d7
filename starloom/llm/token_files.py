"""Token ids in binary files that readers can open in the middle.

A file holds documents in ascending id order as independent zstandard frames. Behind them come
two frames that decompressors skip: an index (each document's id and length), and a seek table in
the public seekable format of zstandard (each frame's compressed and raw size and the lower half
of its xxHash64). A reader fetches the tables, then decompresses only the frames it needs. Raw
data are token ids, little-endian unsigned 32-bit.

Files are written in the tasks that hold the documents. Each attempt writes its own file, and
only those of finished tasks are listed, so a lost executor or a repeated task does no harm.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession

from starloom.llm.arrow_rows import id_and_text, slices
from starloom.llm.word_ids import spaced_words, worker_word_ids

FRAME_TOKENS = 65_536
SLICE_BYTES = 8_000_000
# Magic numbers and field layout of zstandard's skippable frames and seek tables.
SKIPPABLE, INDEX_FRAME, SEEK_FRAME, SEEK_MAGIC = "<II", 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
SEEK_ENTRY = np.dtype([("packed", "<u4"), ("raw", "<u4"), ("checksum", "<u4")])
SEEK_FOOTER = struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80
INDEX_ENTRY = np.dtype([("doc_id", "<i8"), ("tokens", "<i8")])
NO_ID = np.iinfo(np.int64).min  # stands for a missing id
FILE_SCHEMA = "part long, path string, documents long, tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: bytes, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text",
                      files: int | None = None) -> list[Row]:
    """Encodes all documents, each followed by ``end_id``, and writes them below ``folder``.

    Documents are in ascending id order within and across the returned files (rows of ``path``,
    ``documents``, ``tokens``, and ``start``: tokens in the files before). Null and empty texts
    are the end id alone. ``files`` defaults to the session's number of shuffle partitions;
    parts without documents write none. Rows may repeat; those without an id come first. ``folder`` must be one that all executors share.
    """
    rows = id_and_text(docs, id_column, text_column)
    files = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(_writer(folder, tokenizer_file, end_id), FILE_SCHEMA).collect()
    written.sort(key=lambda file: file.part)
    starts = accumulate((file.tokens for file in written), initial=0)
    return [Row(path=file.path, documents=file.documents, tokens=file.tokens, start=start)
            for file, start in zip(written, starts, strict=False)]


def read_token_counts(spark: SparkSession, files: Iterable[Row]) -> DataFrame:
    """What the files hold: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``
    and ``ids_crc32`` of each document."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                start, rows = file["start"], []
                for doc_id, ids in read_documents(file["path"]):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids)))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    files = [(file.path, file.start) for file in files]
    listed = spark.createDataFrame(files, "path string, start long")
    return (listed.repartition(max(1, len(files)), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def read_documents(path: str, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """Ids and token arrays of the ``wanted`` documents (default: all) of one file, in order.

    Only frames that hold a wanted document are read and decompressed. A frame whose content
    doesn't have its recorded checksum raises ``ValueError``.
    """
    store, name = _locate(path)
    with store.open_input_file(name) as file:
        frames, index = _tables(file)
        doc_ends = np.cumsum(index["tokens"])
        frame_ends = np.cumsum(frames["raw"].astype(np.int64)) // 4
        file_ends = np.cumsum(frames["packed"].astype(np.int64))
        first = 0
        for frame, entry in enumerate(frames):
            last = int(np.searchsorted(doc_ends, frame_ends[frame], "right"))
            docs = index[first:last]
            if wanted is None or not wanted.isdisjoint(docs["doc_id"].tolist()):
                packed = file.read_at(int(entry["packed"]),
                                      int(file_ends[frame]) - int(entry["packed"]))
                raw = zstandard.ZstdDecompressor().decompress(packed)
                if _checksum(raw) != entry["checksum"]:
                    raise ValueError(f"frame {frame} of {path} is damaged")
                ids = np.split(np.frombuffer(raw, "<u4"), np.cumsum(docs["tokens"])[:-1])
                for doc_id, own in zip(docs["doc_id"].tolist(), ids, strict=True):
                    if wanted is None or doc_id in wanted:
                        yield None if doc_id == NO_ID else doc_id, own
            first = last


class TokenFile:
    """Writes one file; documents are added in order."""

    def __init__(self, path: str, frame_tokens: int = FRAME_TOKENS):
        store, name = _locate(path)
        if isinstance(store, fs.LocalFileSystem):
            store.create_dir(name.rpartition("/")[0])
        self._file = store.open_output_stream(name)
        self._frame_tokens = frame_tokens
        self._waiting: list[np.ndarray] = []
        self._held, self._frames = 0, []
        self._index: list[np.ndarray] = [np.empty(0, INDEX_ENTRY)]

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> None:
        """Adds documents, whose tokens follow each other in ``ids``. A frame ends with the document
        that fills it."""
        index = np.empty(len(doc_ids), INDEX_ENTRY)
        index["doc_id"], index["tokens"] = doc_ids, tokens
        self._index.append(index)
        ends, begin = np.cumsum(tokens), 0
        while begin < len(ids):
            last = np.searchsorted(ends, begin + self._frame_tokens - self._held)
            end = int(ends[min(last, len(ends) - 1)])
            self._waiting.append(ids[begin:end])
            self._held += end - begin
            if self._held >= self._frame_tokens:
                self._end_frame()
            begin = end

    def close(self) -> tuple[int, int]:
        """Writes the tables; the numbers of documents and tokens."""
        if self._held:
            self._end_frame()
        index = np.concatenate(self._index)
        self._skippable(INDEX_FRAME, zstandard.ZstdCompressor().compress(index.tobytes()))
        frames = np.array(self._frames, SEEK_ENTRY)
        footer = SEEK_FOOTER.pack(len(frames), HAS_CHECKSUMS, SEEK_MAGIC)
        self._skippable(SEEK_FRAME, frames.tobytes() + footer)
        self._file.close()
        return len(index), int(index["tokens"].sum())

    def _end_frame(self) -> None:
        raw = np.concatenate(self._waiting).astype("<u4").tobytes()
        packed = zstandard.ZstdCompressor(level=1).compress(raw)
        self._file.write(packed)
        self._frames.append((len(packed), len(raw), _checksum(raw)))
        self._waiting, self._held = [], 0

    def _skippable(self, magic: int, content: bytes) -> None:
        self._file.write(struct.pack(SKIPPABLE, magic, len(content)) + content)


def _tables(file: pa.NativeFile) -> tuple[np.ndarray, np.ndarray]:
    """The seek table and the index, read from the end of the file."""
    end = file.size()
    count, _, magic = SEEK_FOOTER.unpack(file.read_at(SEEK_FOOTER.size, end - SEEK_FOOTER.size))
    if magic != SEEK_MAGIC:
        raise ValueError("the file has no seek table")
    size = count * SEEK_ENTRY.itemsize
    table = end - SEEK_FOOTER.size - size
    frames = np.frombuffer(file.read_at(size, table), SEEK_ENTRY)
    start = int(frames["packed"].sum(dtype=np.int64)) + struct.calcsize(SKIPPABLE)
    packed = file.read_at(table - struct.calcsize(SKIPPABLE) - start, start)
    return frames, np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), INDEX_ENTRY)


def _checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if local := re.fullmatch(r"(?:file:)?/+(.*)", path):
        return fs.LocalFileSystem(), f"/{local[1]}"
    return fs.FileSystem.from_uri(path)


def _writer(folder: str, tokenizer_file: bytes, end_id: int) -> Callable:
    """Writes the documents of one task to one file; a row that describes it."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_word_ids(tokenizer_file, spaced_words)
        part, file = TaskContext.get().partitionId(), None
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.tokens"
        for batch in (run for whole in batches for run in slices(whole, "text", SLICE_BYTES)):
            file = file or TokenFile(path)
            ids, ends = words.encode(batch.column("text"))
            ids = np.insert(ids, ends, end_id)
            file.add(batch.column("doc_id").fill_null(NO_ID).to_numpy(),
                     ids, np.diff(ends, prepend=0) + 1)
        if file:
            documents, tokens = file.close()
            yield pa.RecordBatch.from_pylist([
                {"part": part, "path": path, "documents": documents, "tokens": tokens}])
    return write
