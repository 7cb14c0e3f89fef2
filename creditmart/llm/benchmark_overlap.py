"""Find benchmark passages in documents with a Wu-Manber multi-pattern search over words.

Patterns are runs of benchmark words, all of one length in a table. The search looks at the two
words that end the current window. A shift table says how far the window can move before those two
words could take part in a pattern, so most words are never looked at. Where the shift is zero, the
pair names a bucket of patterns that end in it, and a direct comparison of the words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.words import LOWER_WORDS, text_slices
from creditmart.sources.workspace import scratch_folder

#: Benchmark text searched for in one scan. Larger benchmarks take several scans.
BLOCK_BYTES = 4 << 20
_PAIR = 1 << 32


def split_words(text: str | None) -> list[bytes]:
    """Words of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return (text or "").encode().translate(LOWER_WORDS).split()


class PatternTable:
    """Shift table and buckets of patterns that all have ``length`` words, as word numbers."""

    def __init__(self, length: int, patterns: dict | None = None, shifts: dict | None = None, buckets: dict | None = None):
        self.length = length
        self.patterns: dict[tuple[int, ...], list[int]] = patterns or {}
        self.shifts: dict[int, int] = shifts or {}
        self.buckets: dict[int, list[tuple[int, ...]]] = buckets or {}

    def add(self, pattern: tuple[int, ...], item: int) -> None:
        items = self.patterns.setdefault(pattern, [])
        known = bool(items)
        if not known or items[-1] != item:
            items.append(item)
        if known:
            return
        for end in range(1, self.length):
            pair = pattern[end - 1] * _PAIR + pattern[end]
            self.shifts[pair] = min(self.shifts.get(pair, self.length), self.length - 1 - end)
        self.buckets.setdefault(pattern[-2] * _PAIR + pattern[-1] if self.length > 1 else pattern[0], []).append(pattern)

    def find(self, words: list[int]) -> Iterator[tuple[int, tuple[int, ...]]]:
        """(start, pattern) of every occurrence. Word number 0 stands for words of no pattern."""
        length, buckets = self.length, self.buckets
        if length == 1:
            yield from ((k, buckets[word][0]) for k, word in enumerate(words) if word in buckets)
            return
        shift, farthest, end, last = self.shifts.get, length - 1, length - 1, len(words)
        while end < last:
            word = words[end]
            if not word:
                end += length
                continue
            pair = words[end - 1] * _PAIR + word
            step = shift(pair, farthest)
            if step:
                end += step
                continue
            start = end - farthest
            for pattern in buckets[pair]:
                if pattern[0] == words[start] and list(pattern) == words[start : end + 1]:
                    yield start, pattern
            end += 1


class Matcher:
    """All pattern tables of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.tables: dict[int, PatternTable] = {}
        for item, words in items:
            length = min(window, len(words))
            if not length:
                continue
            table = self.tables.setdefault(length, PatternTable(length))
            numbered = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words]
            for start in range(len(words) - length + 1):
                table.add(tuple(numbered[start : start + length]), item)

    def plain(self) -> tuple:
        """The tables as built-in types, for a broadcast; ``restored`` takes them back."""
        return self.numbers, [(t.length, t.patterns, t.shifts, t.buckets) for t in self.tables.values()]

    @classmethod
    def restored(cls, plain: tuple) -> Matcher:
        matcher = cls([], 0)
        matcher.numbers, tables = plain
        matcher.tables = {table[0]: PatternTable(*table) for table in tables}
        return matcher

    def search(self, words: list[bytes]) -> tuple[list[int], list[int], set[int]]:
        """Starts and ends of the matched word runs, and the numbers of the items they are from."""
        get = self.numbers.get
        numbered = [get(word, 0) for word in words]
        starts, ends, items = [], [], set()
        for table in self.tables.values():
            for start, pattern in table.find(numbered):
                starts.append(start)
                ends.append(start + table.length)
                items.update(table.patterns[pattern])
        return starts, ends, items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Benchmark items cut into blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        if row.item_id is None:
            continue
        if size and size + len(row.text or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, split_words(row.text)))
        size += len(row.text or "")
    yield block


def _scan(docs: DataFrame, block: list[tuple[object, list[bytes]]], window: int) -> tuple[DataFrame, Broadcast]:
    """Per row: its words, matched runs of words, and the matching items of one block.

    Also returns the broadcast tables of the block, to be released when the scan is done.
    """
    names = [str(item) for item, _ in block]
    matcher = Matcher([(k, words) for k, (_, words) in enumerate(block)], window)
    tables = docs.sparkSession.sparkContext.broadcast(matcher.plain())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Matcher.restored(tables.value).search
        for batch in text_slices(batches):
            counts, runs = [], []
            for text in batch.column("text").to_pylist():
                words = split_words(text)
                counts.append(len(words))
                runs.append(search(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(counts, pa.int64()),
                    pa.array([x[0] for x in runs], pa.list_(pa.int32())),
                    pa.array([x[1] for x in runs], pa.list_(pa.int32())),
                    pa.array([[names[k] for k in x[2]] for x in runs], pa.list_(pa.string())),
                ],
                ["row", "doc_id", "n_words", "starts", "ends", "items"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("row", "doc_id", "text").mapInArrow(
        scan, f"row long, doc_id {id_type}, n_words long, starts array<int>, ends array<int>, items array<string>"
    )
    return found, tables


def _scan_blocks(docs: DataFrame, blocks: Iterator[list[tuple[object, list[bytes]]]], window: int) -> DataFrame:
    """Scan for one block after the other and put the hits of every row together.

    Rows keep a stored number, since their doc_id may be NULL or repeated.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "benchmark-overlap")
    docs.write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    for number, block in enumerate(blocks):
        found, tables = _scan(texts, block, window)
        # The first scan has every row, the others only add hits.
        found = found.where("size(starts) > 0") if number else found
        found.write.mode("append").parquet(f"{folder}/found")
        tables.destroy()
    return (
        spark.read.parquet(f"{folder}/found")
        .groupBy("row")
        .agg(
            *(F.first(name).alias(name) for name in ("doc_id", "n_words")),
            *(F.flatten(F.collect_list(name)).alias(name) for name in ("starts", "ends", "items")),
        )
    )


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Say which words of every document occur in ``window``-word runs of a benchmark item.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased. An item shorter than ``window`` counts as one run of all its words. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence) and ``items``
    (ids of the occurring items as text, sorted).

    NULL or empty texts have no words and no hits; items without words or without item_id never
    occur. Every row is judged by itself, whatever its doc_id. An empty benchmark finds nothing. Of a
    benchmark that takes several scans, the driver holds two blocks at most.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    blocks = list(islice(_blocks(benchmark), 2))
    if len(blocks) == 1:
        found, _ = _scan(numbered, blocks[0], window)
    else:
        del blocks
        found = _scan_blocks(numbered, _blocks(benchmark), window)
    runs = F.array_sort(F.arrays_zip("starts", "ends"))
    covered = F.aggregate(
        runs,
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda done, run: F.struct(
            (done["hit"] + F.greatest(F.lit(0), run["ends"] - F.greatest(done["end"], run["starts"]))).alias("hit"),
            F.greatest(done["end"], run["ends"]).alias("end"),
        ),
        lambda done: done["hit"].cast("long"),
    )
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
