"""Counts of hashed values in a fixed number of slots.

The counts take the same memory for any input, so they can go to every task. Values that share a
slot can't be told apart: a count is never too small, but can be too large. ``Presence`` only tells
whether a slot is taken, so it has 32 times as many slots in half of the memory that counts need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

SLOT_BITS = 22
PRESENCE_BITS = 27
BLOCK_SCHEMA = "block int, counts binary"
_BLOCKS = 64


def slot(hashes: np.ndarray) -> np.ndarray:
    """The slot of each 64-bit value, after mixing its bits."""
    mixed = hashes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def as_blocks(counts: np.ndarray) -> pa.RecordBatch:
    """One task's counts as compressed blocks."""
    packer = zstandard.ZstdCompressor(level=1)
    blocks = [packer.compress(x.astype("<u4").tobytes()) for x in np.split(counts, _BLOCKS)]
    return pa.RecordBatch.from_arrays(
        [pa.array(range(_BLOCKS), pa.int32()), pa.array(blocks, pa.binary())],
        names=["block", "counts"])


def total(blocks: DataFrame) -> np.ndarray:
    """The sum of all tasks' counts."""
    def add(own: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in own:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<u4")
                sums[block] = sums.get(block, 0) + counts.astype(np.int64)
        for block, counts in sums.items():
            packed = zstandard.ZstdCompressor(level=1).compress(
                np.minimum(counts, 0xFFFFFFFF).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([packed], pa.binary())],
                names=["block", "counts"])

    summed = blocks.repartition(_BLOCKS, "block").mapInArrow(add, BLOCK_SCHEMA).collect()
    counts = np.zeros((_BLOCKS, (1 << SLOT_BITS) // _BLOCKS), np.uint32)
    for row in summed:
        counts[row.block] = np.frombuffer(
            zstandard.ZstdDecompressor().decompress(bytes(row.counts)), "<u4")
    return counts.reshape(-1)


def count_values(values: DataFrame) -> np.ndarray:
    """Slot counts of a table's only column, 64-bit integers."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            np.add.at(counts, slot(batch.column(0).to_numpy()), 1)
        if counts.any():
            yield as_blocks(counts)
    return total(values.mapInArrow(count, BLOCK_SCHEMA))


class Presence:
    """Tells for 64-bit integers whether they may be in a set; only false is certain."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1 << PRESENCE_BITS - 3, np.uint8) if bits is None else bits

    @staticmethod
    def _places(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - PRESENCE_BITS)
        return (mixed >> np.uint64(3)).astype(np.int64), np.uint8(1) << (mixed & np.uint64(7)).astype(np.uint8)

    def add(self, values: np.ndarray) -> None:
        byte, bit = self._places(values)
        np.bitwise_or.at(self.bits, byte, bit)

    def may_have(self, values: np.ndarray) -> np.ndarray:
        byte, bit = self._places(values)
        return self.bits[byte] & bit != 0


def presence(values: DataFrame) -> Presence:
    """The presence of the values of a table's only column, 64-bit integers."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Presence()
        for batch in batches:
            own.add(batch.column(0).to_numpy())
        packer = zstandard.ZstdCompressor(level=1)
        for block, bits in enumerate(np.split(own.bits, _BLOCKS)):
            if bits.any():
                yield _packed(block, bits, packer)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        united: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                united[block] = united.get(block, 0) | _unpacked(packed)
        for block, bits in united.items():
            yield _packed(block, bits, zstandard.ZstdCompressor(level=1))

    blocks = values.mapInArrow(mark, BLOCK_SCHEMA).repartition(_BLOCKS, "block")
    found = Presence()
    parts = np.split(found.bits, _BLOCKS)
    for row in blocks.mapInArrow(unite, BLOCK_SCHEMA).collect():
        parts[row.block][:] = _unpacked(bytes(row.counts))
    return found


def _packed(block: int, bits: np.ndarray, packer: zstandard.ZstdCompressor) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int32()), pa.array([packer.compress(bits.tobytes())], pa.binary())],
        names=["block", "counts"])


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
