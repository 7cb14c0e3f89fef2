"""Bit arrays that saturate at two: has a cell been counted once, has it been counted again.

Tasks fill their own arrays; ``merge`` adds them up cell range by cell range in a shuffle, so no
task and no driver ever holds more than one array. Pieces travel compressed, which makes a nearly
empty array nearly free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PIECE_BYTES = 1 << 16
_SCHEMA = "piece long, once binary, again binary"


def _pack(bits: np.ndarray) -> bytes:
    return pa.compress(bits.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd", asbytes=True), np.uint8).copy()


def get_bits(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Whether each cell's bit is set."""
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & np.uint8(1) != 0


def set_bits(bits: np.ndarray, cells: np.ndarray) -> None:
    """Set the bits of ``cells``, which are sorted and hold no repeats."""
    if not len(cells):
        return
    place = cells >> 3
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    bits[place[heads]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), heads)


class Counter:
    """Counts cells up to two."""

    def __init__(self, cells: int):
        self.once, self.again = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)

    def add(self, cells: np.ndarray) -> None:
        seen, times = np.unique(cells, return_counts=True)
        set_bits(self.again, seen[(times > 1) | get_bits(self.once, seen)])
        set_bits(self.once, seen)

    def pieces(self) -> pa.RecordBatch:
        """The pieces that hold any count, as rows for ``merge``."""
        size = min(PIECE_BYTES, len(self.once))
        once, again = self.once.reshape(-1, size), self.again.reshape(-1, size)
        used = np.flatnonzero(once.any(axis=1))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(used, pa.int64()),
                pa.array([_pack(once[k]) for k in used], pa.binary()),
                pa.array([_pack(again[k]) for k in used], pa.binary()),
            ],
            ["piece", "once", "again"],
        )


def merge(parts: DataFrame, cells: int) -> np.ndarray:
    """The bits of all cells counted at least twice over all tasks' pieces.

    ``parts`` has the rows of ``Counter.pieces`` of every task. The driver receives ``cells / 8``
    bytes at most, compressed.
    """
    size = min(PIECE_BYTES, cells // 8)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, once, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                once, again = _unpack(once, size), _unpack(again, size)
                if piece in sums:
                    old_once, old_again = sums[piece]
                    old_again |= again | (old_once & once)
                    old_once |= once
                else:
                    sums[piece] = once, again
        for piece, (_, again) in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece], pa.int64()), pa.array([b""], pa.binary()), pa.array([_pack(again)], pa.binary())],
                ["piece", "once", "again"],
            )

    total = np.zeros(cells // 8, np.uint8)
    for row in parts.repartition("piece").mapInArrow(add_up, _SCHEMA).toLocalIterator():
        total[row.piece * size : (row.piece + 1) * size] = _unpack(bytes(row.again), size)
    return total


SCHEMA = _SCHEMA
