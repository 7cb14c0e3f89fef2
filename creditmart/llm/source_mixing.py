"""Mix the sources of a corpus to target weights, by Pfair scheduling.

Each source is cut into blocks of equal text. Block i of a source with weight w may start at slot
floor(i / w) and is due by slot ceil((i + 1) / w); at every slot the released block with the earliest
deadline runs. Every source then stays less than one block away from its exact share at all times.

Release times and deadlines follow from the exact weights, so no error adds up over a long corpus.
The driver works out one slot per block and hands the slots on in parts of bounded size.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmart.sources.workspace import scratch_folder

BLOCK_CHARS = 1 << 16
#: Rows whose running totals one task works out.
RANGE_ROWS = 50_000
#: Blocks of a source whose slots make one row of the schedule, and such rows written at a time.
ROW_BLOCKS, PART_ROWS = 1024, 1024


def turns(blocks: Mapping[object, int], weights: Mapping[object, float]) -> Iterator[object]:
    """The source whose turn it is, slot after slot, until all ``blocks`` are placed.

    When a source runs out, the others go on in proportion to their weights, in a new schedule.
    """
    exact = {name: Fraction(str(weights[name])) for name, count in blocks.items() if count > 0}
    unit = math.lcm(*(x.denominator for x in exact.values()))
    parts = {name: int(x * unit) for name, x in exact.items()}
    left = {name: blocks[name] for name in parts}
    while len(left) > 1:
        total = sum(parts[name] for name in left)
        # (release, deadline, source, block) of every source's next block; those released by deadline.
        waiting = [(0, -(-total // parts[name]), str(name), 0, name) for name in left]
        ready: list[tuple] = []
        slot = 0
        while True:
            while waiting and waiting[0][0] <= slot:
                heapq.heappush(ready, heapq.heappop(waiting)[1:])
            _, text, block, name = heapq.heappop(ready)
            yield name
            slot, block = slot + 1, block + 1
            left[name] -= 1
            if not left[name]:
                del left[name]
                break
            release, deadline = block * total // parts[name], -(-(block + 1) * total // parts[name])
            heapq.heappush(waiting, (max(slot, release), deadline, text, block, name))
    for name, count in left.items():
        for _ in range(count):
            yield name


def schedule(blocks: Mapping[object, int], weights: Mapping[object, float]) -> Iterator[tuple[object, int, list[int]]]:
    """Slots of all blocks, as (source, number of the row within the source, slots)."""
    held: dict[object, list[int]] = {name: [] for name in blocks}
    done = dict.fromkeys(blocks, 0)
    for slot, name in enumerate(turns(blocks, weights)):
        held[name].append(slot)
        if len(held[name]) == ROW_BLOCKS:
            yield name, done[name], held[name]
            held[name] = []
            done[name] += 1
    yield from ((name, done[name], slots) for name, slots in held.items() if slots)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    block_chars: int = BLOCK_CHARS,
    evenness: float = 0.5,
) -> DataFrame:
    """Add ``slot`` and ``position`` to every document; ordering by ``position`` gives the mixture.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``weights`` are the sources' target shares
    of the text, in any unit; sources it does not name get the smallest of them. Without it, shares
    are the sources' sizes to the power ``evenness``: 1 keeps the natural shares, 0 makes all equal.
    Every document is placed exactly once, in an order within its source that is fixed by a hash of
    its doc_id. ``slot`` is the block's turn and ``position`` counts characters of the mixture.

    A NULL source is a source of its own. NULL texts count as empty and lie next to their
    neighbours, repeated rows next to each other. Equal positions belong to empty texts. Existing
    columns ``slot`` and ``position`` are replaced; an empty table stays empty. The driver holds a few
    rows per source and one part of the schedule, which is stored under the checkpoint folder.
    """
    spark = docs.sparkSession
    # The caller's columns get plain numbers meanwhile, so that no name can clash.
    columns = {f"c{k}": name for k, name in enumerate(docs.columns) if name not in ("slot", "position")}
    rows = docs.count()
    ranges = max(1, -(-rows // RANGE_ROWS))
    sized = docs.select(
        *(F.col(name).alias(k) for k, name in columns.items()),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("_size"),
        F.col("doc_id").alias("_id"),
        F.xxhash64("doc_id").alias("_at"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_key"),
    )
    sized = sized.withColumn("_range", F.floor((F.col("_at") / 2.0**64 + 0.5) * ranges))
    sums = sized.groupBy("_key", "_range").agg(F.sum("_size").alias("_sum"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_key", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))

    sizes = {row._key: row.size for row in sums.groupBy("_key").agg(F.sum("_sum").alias("size")).collect()}
    if weights is None:
        targets = {key: max(size, 1) ** evenness for key, size in sizes.items()}
    else:
        given = {"" if name is None else f"={name}": weight for name, weight in weights.items() if weight > 0}
        targets = {key: given.get(key, min(given.values(), default=1)) for key in sizes}
    blocks = {key: max(1, -(-size // block_chars)) for key, size in sizes.items()}
    folder = f"{scratch_folder(spark, 'source-mixture')}/slots"
    kind = "_key string, _row long, _slots array<long>"
    parts = schedule(blocks, targets)
    while part := list(islice(parts, PART_ROWS)):
        spark.createDataFrame(part, kind).coalesce(1).write.mode("append").parquet(folder)
    if not blocks:
        spark.createDataFrame([], kind).write.parquet(folder)
    slots = spark.read.schema(kind).parquet(folder)
    last = spark.createDataFrame(list(blocks.items()), "_key string, _blocks long")

    own = Window.partitionBy("_key", "_range").orderBy("_at", "_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.join(before, ["_key", "_range"])
        .withColumn("_text_at", F.col("_before") + F.coalesce(F.sum("_size").over(own), F.lit(0)))
        .join(F.broadcast(last), "_key")
        .withColumn("_block", F.least(F.floor(F.col("_text_at") / block_chars), F.col("_blocks") - 1))
    )
    return (
        placed.withColumn("_row", F.floor(F.col("_block") / ROW_BLOCKS))
        .join(slots, ["_key", "_row"])
        .withColumn("slot", F.get("_slots", (F.col("_block") % ROW_BLOCKS).cast("int")))
        .withColumn("position", F.col("slot") * block_chars + F.col("_text_at") - F.col("_block") * block_chars)
        .select(*(F.col(k).alias(name) for k, name in columns.items()), "slot", "position")
    )
