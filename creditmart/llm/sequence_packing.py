"""Pack documents into as few token sequences of a fixed length as possible.

Only the lengths matter for a good packing, and there are no more lengths than a sequence has places.
So the packing is planned for the counts of all lengths, many equal sequences at a time. Pieces above
a third of a sequence come first. Two of them fit one sequence at most, which makes placing them a
matching: each takes the longest partner that fits. Shorter pieces fill the gaps, longest first, each
in the narrowest gap that holds it.

The plan gives the n-th piece of each length its place. Spark numbers the pieces of a length without
bringing them together: within tasks first, then by the counts of earlier tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.token_files import WordEncoder
from creditmart.llm.words import text_slices
from creditmart.sources.workspace import scratch_folder

#: Token ids as they are stored.
IDS = np.dtype("<u4")


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, in sequences of ``capacity`` tokens.

    Returns rows (length, number, copies, sequence, offset), ordered by length and number. Pieces of
    that length from ``number`` on, up to the next row's, go to ``sequence`` and those after it,
    ``copies`` side by side in each, beginning at ``offset``.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    placed: dict[int, int] = defaultdict(int)
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by width: first sequence, sequences
    rows, sequences = [], 0

    def put(length: int, gap: int, first: int, many: int, copies: int) -> None:
        """Fill the front of equal gaps of ``many`` sequences."""
        rows.append((length, placed[length], copies, first, capacity - gap))
        placed[length] += copies * many
        left[length] -= copies * many
        if gap > copies * length:
            gaps[gap - copies * length].append((first, many))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= length and x + length <= capacity and left[x] > (x == length)), None)
            if partner is None:
                many = left[length]
                put(length, capacity, sequences, many, 1)
            elif partner == length:
                many = left[length] // 2
                put(length, capacity, sequences, many, 2)
            else:
                many = min(left[length], left[partner])
                put(length, capacity, sequences, many, 1)
                gaps[capacity - length].pop()
                put(partner, capacity - length, sequences, many, 1)
            sequences += many
    for length in sorted((length for length in left if 3 * length <= capacity), reverse=True):
        while left[length]:
            gap = next((width for width in range(length, capacity + 1) if gaps.get(width)), None)
            if gap is None:
                gap, many = capacity, -(-left[length] // (capacity // length))
                gaps[gap].append((sequences, many))
                sequences += many
            first, many = gaps[gap].pop()
            copies = min(gap // length, left[length])
            filled = min(many, left[length] // copies)
            put(length, gap, first, filled, copies)
            if many > filled:
                gaps[gap].append((first + filled, many - filled))
    return sorted(rows)


def _cut(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of all texts in pieces, numbered by length within each task."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], IDS).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = WordEncoder(shared.value, IDS), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in text_slices(batches):
            owner, number, start, length, ids = [], [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                data = encoder.encode(text) + end
                size = len(data) // IDS.itemsize
                for piece, at in enumerate(range(0, size, capacity)):
                    owner.append(k)
                    number.append(piece)
                    start.append(at)
                    length.append(min(capacity, size - at))
                    ids.append(data[at * IDS.itemsize : (at + capacity) * IDS.itemsize])
            lengths = np.array(length)
            order = np.argsort(lengths, kind="stable")
            rank = np.empty(len(order), np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(lengths[order], lengths[order])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)),
                    pa.array(number, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(np.full(len(owner), task, np.int32)),
                    pa.array(seen[lengths] + rank),
                ],
                ["doc_id", "piece", "start", "length", "ids", "task", "rank"],
            )
            seen += np.bincount(lengths, minlength=capacity + 1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary, task int, rank long"
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Encode every whole text, append ``end_id``, and give all tokens a place in a sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_json`` is the
    content of a tokenizer file for a lower-casing BPE tokenizer that drops white space. Documents of
    more than ``capacity`` tokens are cut into pieces of ``capacity``, the last of which may be
    shorter; no other document is cut.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` (from 0,
    no number is left out) and ``offset``. The pieces of a sequence fill it from 0 without gaps.

    NULL and empty texts are ``end_id`` alone. Repeated rows and rows without a doc_id are all
    packed. An empty table gives an empty result. The pieces are stored in the checkpoint folder.
    """
    spark = docs.sparkSession
    path = f"{scratch_folder(spark, 'packing')}/pieces"
    _cut(docs, tokenizer_json, end_id, capacity).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.parquet(path)

    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per length: no more than a sequence has places.
    totals = {row.length: row.n for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = np.array(plan_packing(totals, capacity), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, number, copies, sequence, offset = shared.value.T
        begins = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            own, rank = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            row = np.zeros(len(own), np.int64)
            for size in np.unique(own):
                chosen, first = own == size, begins[size]
                row[chosen] = first + np.searchsorted(number[first : begins[size + 1]], rank[chosen], side="right") - 1
            sequences, side = np.divmod(rank - number[row], copies[row])
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence[row] + sequences), pa.array(offset[row] + side * own)],
                [*names, "sequence_id", "offset"],
            )

    names = ["doc_id", "piece", "start", "length", "ids"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        pieces.join(before, ["length", "task"])
        .select(*names, (F.col("before") + F.col("rank")).alias("number"))
        .mapInArrow(place, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")
    )
