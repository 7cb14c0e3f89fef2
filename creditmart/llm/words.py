"""Words of whole texts as NumPy arrays, shared by the operators that scan text inside tasks.

Text stays in Arrow's UTF-8 buffers: a slice of rows becomes one byte array, word boundaries come
from a byte table, and every word gets a 64-bit hash from running sums, with no loop over words.
Slices are cut by bytes of text, so memory per task does not depend on how long single texts are
on average; one very long text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words are runs of ASCII letters, ASCII digits and all non-ASCII characters.
PUNCTUATION = ~(
    (_BYTES >= 0x80)
    | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: bytes.translate table: lower-cases A-Z and turns everything outside PUNCTUATION words to spaces.
LOWER_WORDS = bytes(np.where(PUNCTUATION, 0x20, _LOWER).astype(np.uint8))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown to the longest slice seen."""

    def __init__(self, base: int):
        self.base, self.up, self.down = base, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __reduce__(self) -> tuple:
        """Functions that are sent to the executors leave the tables behind."""
        return type(self), (self.base,)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.full(size, self.base, np.uint64)
            steps[0] = 1
            self.up = np.cumprod(steps)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.cumprod(steps)
        return self.up[:n], self.down[:n]


_powers = {_BASE: _Powers(_BASE)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair of bounds, from one running sum."""
    up, down = _powers.setdefault(base, _Powers(base)).upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of a slice of texts. Document d has words ``first[d]`` up to ``first[d + 1]``."""

    data: np.ndarray  # bytes of all texts, each followed by a line feed
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(texts: pa.Array, separators: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Locate the words of every text; NULL has none. ``lower`` lower-cases A-Z first."""
    plain = pc.fill_null(texts.cast(pa.large_binary()), b"")
    joined = pc.binary_join_element_wise(plain, *(pa.scalar(x, pa.large_binary()) for x in (b"", b"\n")))
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    buffer = joined.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[: offsets[-1]] if buffer is not None else np.zeros(0, np.uint8)
    if lower:
        data = _LOWER[data]
    gap = np.ones(len(data) + 1, bool)
    gap[1:] = separators[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes.astype(np.int64))
        at, done = 0, 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, done + limit, side="right")))
            yield batch.slice(at, end - at)
            at, done = end, int(total[end - 1])


def within(first: np.ndarray, length: int) -> np.ndarray:
    """Start positions of all runs of ``length`` words that stay inside one document."""
    if first[-1] < length:
        return np.zeros(0, np.int64)
    fits = np.zeros(int(first[-1]) + 1, np.int32)
    sizes = np.diff(first)
    long = sizes >= length
    np.add.at(fits, first[:-1][long], 1)
    np.add.at(fits, first[1:][long] - length + 1, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]))
