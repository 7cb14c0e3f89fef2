"""Remove passages that an earlier document already has.

A window is a run of consecutive words. Windows are far too many to shuffle, and few repeat, so a
count-min sketch goes first. Every task counts its own windows in a small table of saturating
counters, the tables are added up, and a window whose estimate stays at one is known to be unique.
Estimates can only be too high, so no repeated window is lost. A second pass groups the remaining
windows exactly, by a 96-bit hash of their words.

Overlapping windows share most of their words, so a window is counted under the smallest hash among
the shorter runs it contains. Equal windows have equal smallest hashes, and neighbouring windows
mostly share theirs, which leaves about one count per ten words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm import bitmaps
from creditmart.llm.words import Words, find_words, mix, run_hashes, text_slices, within

_SECOND_BASE = 0xD1342543DE82EF95
_ROWS = 2
MAX_CELLS = 1 << 30


def _smallest_of(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum over every ``span`` neighbouring values, by doubling."""
    reach = 1
    while 2 * reach <= span:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (span - reach)], values[span - reach :]) if reach < span else values


def _window_keys(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, window starts, and the hash each window is counted under."""
    hashes = words.hashes()
    starts = within(words.first, window)
    if not len(starts):
        return hashes, starts, np.zeros(0, np.uint64)
    span = max(1, window // 3)
    short = window - span + 1
    at = np.arange(len(hashes) - short + 1)
    return hashes, starts, _smallest_of(run_hashes(hashes, at, at + short), span)[starts]


def _cells(keys: np.ndarray, cells: int) -> np.ndarray:
    """Cell of each key in every row of the sketch; rows lie one after the other."""
    each = np.uint64(cells // _ROWS - 1)
    first = keys & each
    second = (mix(keys + np.uint64(_SECOND_BASE)) & each) + np.uint64(cells // _ROWS)
    return np.stack([first, second]).astype(np.int64)


def repeated_cells(docs: DataFrame, window: int, cells: int) -> np.ndarray:
    """Merged sketch of all windows: the bits of the cells counted for two documents or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = bitmaps.Counter(cells)
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            _, starts, keys = _window_keys(words, window)
            doc = np.searchsorted(words.first, starts, side="right").astype(np.uint64)
            _, once_per_doc = np.unique(keys + mix(doc), return_index=True)
            for row in _cells(keys[once_per_doc], cells):
                counter.add(row)
        yield counter.pieces()

    return bitmaps.merge(docs.select("text").mapInArrow(count, bitmaps.SCHEMA), cells)


def sketch_cells(docs: DataFrame) -> int:
    """Sketch size for a corpus: about one bit per four bytes of text, ``MAX_CELLS`` at most."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MAX_CELLS, max(1 << 16, 1 << int(size // 4).bit_length()))


def remove_repeated_passages(docs: DataFrame, window: int = 50, cells: int | None = None) -> DataFrame:
    """Remove every word that lies in a window which also starts in a document of smaller doc_id.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of anything
    but ASCII white space and are compared unchanged. All windows are judged on the input, not on
    what other removals leave. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept_text``, the kept words joined by single spaces.

    Texts that are NULL, empty or shorter than a window keep all their words. Rows without a
    doc_id are kept whole and remove nothing elsewhere. Rows that repeat a doc_id must repeat its
    text; they all get the same result, since neither is smaller.

    ``cells`` sets the size of the sketch, in bits; tasks hold two such arrays. A sketch that is
    small for its corpus sends more windows to the exact pass and never changes the result.
    """
    docs = docs.select("doc_id", "text")
    cells = cells or sketch_cells(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window, cells))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        again = sketch.value
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            hashes, starts, keys = _window_keys(words, window)
            rows = _cells(keys, cells)
            starts = starts[bitmaps.get_bits(again, rows[0]) & bitmaps.get_bits(again, rows[1])]
            doc = np.searchsorted(words.first, starts, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(run_hashes(hashes, starts, starts + window).view(np.int64)),
                    pa.array((run_hashes(hashes, starts, starts + window, _SECOND_BASE) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array((starts - words.first[doc]).astype(np.int32)),
                ],
                ["h1", "h2", "doc_id", "start"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.where("doc_id is not null").mapInArrow(
        candidates, f"h1 long, h2 int, doc_id {id_type}, start int"
    )
    owners = (
        found.groupBy("h1", "h2")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last"))
        .where("owner < last")
        .drop("last")
    )
    repeats = (
        found.join(owners, ["h1", "h2"])
        .where("doc_id > owner")
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                words = (text or "").encode().split()
                total.append(len(words))
                if starts:
                    change = np.zeros(len(words) + 1, np.int32)
                    at = np.array(starts)
                    change[at] += 1
                    change[at + window] -= 1
                    words = list(compress(words, np.cumsum(change[:-1]) == 0))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return docs.join(repeats, "doc_id", "left").mapInArrow(
        remove, f"doc_id {id_type}, n_words long, n_removed long, kept_text string"
    )
