"""Small helpers for functions that work on Arrow batches of (id, text) rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The two columns an operator reads, as ``doc_id`` and ``text``; a null text is empty."""
    text: Column = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    return docs.select(docs[id_column].cast("long").alias("doc_id"), text.alias("text"))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose ``column`` holds about ``most_bytes`` at most; a longer
    single row comes alone."""
    first, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + size > most_bytes:
            yield batch.slice(first, row - first)
            first, held = row, 0
        held += size
    if first < batch.num_rows:
        yield batch.slice(first)
    # Arrow keeps freed memory for itself, which a worker's next tasks may need elsewhere.
    pa.default_memory_pool().release_unused()


def filled_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words between ASCII white space in one array, and where each text's words end."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(pc.binary_length(words), 0)  # white space at an edge gives empty words
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return words.filter(filled), before[lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()]
