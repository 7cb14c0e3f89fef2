"""Groups of near-copies, by b-bit MinHash.

Every document becomes the set of its word shingles. Minima of 330 hash functions over the set give
55 band keys of six minima each; documents that share a key are candidates. A pair with similarity
0.8 shares no key with probability 6e-8, and one with similarity 0.3 shares one with probability 0.04.
Two bits of 128 minima are kept, packed into four longs. Counting equal bit pairs and correcting for
chance equality estimates the similarity, which drops hopeless candidates before any text moves. The
rest is confirmed on the full shingle sets.

Groups can hold a large share of all documents, so pairs within a group are not listed. Documents
with equal sets are joined first, by a hash of the set. In each round every document is compared
with one member per shared key, chosen anew each time, unless both are already connected. These
rounds find nearly all links.

What is left are documents that share keys but not a component. They are compared by their rare
shingles, which makes the components complete: two sets that are similar enough have one of their
rarest in common, and documents that only go back to the same template do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.components import connected_components
from creditmart.llm.words import SPACE, find_words, mix, run_hashes, text_slices, within
from creditmart.sources.workspace import scratch_folder

BANDS, ROWS = 55, 6
#: Minima of which two bits are kept.
_FUNCTIONS = 128
_random = np.random.default_rng(5489)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_SIGNATURE = [f"s{k}" for k in range(_FUNCTIONS // 32)]
_LOW_BITS = 0x5555555555555555
#: Candidates are dropped when their estimate is this far below the wanted similarity. A pair at a
#: similarity of 0.8 is lost that way with probability 1.4e-8, less than the band keys lose.
ESTIMATE_MARGIN = 0.26
#: Rounds with one partner per key before the comparison by rare shingles.
HUB_ROUNDS = 2
#: Text of one tile of the comparison, on each of its two sides.
TILE_BYTES = 2 << 20


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and where each text's begin.

    A text with fewer than ``length`` words has its whole word sequence as its one shingle.
    """
    words = find_words(texts, SPACE, lower=True)
    hashes, counts = words.hashes(), words.counts()
    starts = within(words.first, length)
    short = np.flatnonzero((counts > 0) & (counts < length))
    begin = np.concatenate([starts, words.first[short]])
    end = np.concatenate([starts + length, words.first[short + 1]])
    values = run_hashes(hashes, begin, end)
    doc = np.searchsorted(words.first, begin, side="right") - 1
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    values, doc = values[new], doc[new]
    return values, np.searchsorted(doc, np.arange(len(texts) + 1))


def _signatures(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Set hashes (2 a set), packed low bits (4 longs) and band keys of sets that are not empty."""
    heads = first[:-1]
    sums = np.stack([np.add.reduceat(mix(values + np.uint64(k)), heads) for k in (1, 2)], axis=1)
    narrow = (values >> np.uint64(32)).astype(np.uint32)
    minima = np.stack([np.minimum.reduceat(narrow * a + b, heads) for a, b in zip(_FACTORS, _SHIFTS, strict=True)], axis=1)
    bits = (mix(minima[:, :_FUNCTIONS].astype(np.uint64)) & np.uint64(3)).reshape(len(heads), -1, 32)
    packed = np.bitwise_or.reduce(bits << np.arange(0, 64, 2, dtype=np.uint64), axis=2)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(heads), BANDS))
    for row in minima.reshape(len(heads), BANDS, ROWS).transpose(2, 0, 1):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return sums.view(np.int64), packed.view(np.int64), keys.view(np.int64)


def _sign(docs: DataFrame, length: int) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingle_sets(batch.column("text"), length)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            columns = [np.zeros((len(sizes), n), np.int64) for n in (2, len(_SIGNATURE), BANDS)]
            if len(full):
                parts = _signatures(values, np.append(first[full], len(values)))
                for column, part in zip(columns, parts, strict=True):
                    column[full] = part
            sums, packed, keys = columns
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    *(pa.array(np.ascontiguousarray(x)) for x in (*sums.T, *packed.T)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[full].ravel())),
                ],
                ["doc_id", "n_shingles", "set1", "set2", *_SIGNATURE, "keys"],
            )

    longs = ", ".join(f"{name} long" for name in ("n_shingles", "set1", "set2", *_SIGNATURE))
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {id_type}, {longs}, keys array<long>")


def estimated_similarity(left: str, right: str) -> Column:
    """Similarity from the packed bits of two rows, corrected for bit pairs equal by chance."""
    different = F.lit(0)
    for name in _SIGNATURE:
        x = F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}"))
        different += F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(_LOW_BITS)))
    return (1 - different / _FUNCTIONS - 0.25) / 0.75


def _whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join sorted record batches into tables that end where a tile ends."""
    held: list[pa.RecordBatch] = []
    for batch in text_slices(batches):
        tiles = batch.column("tile").to_numpy()
        if held and held[-1].column("tile")[-1].as_py() != tiles[0]:
            yield pa.Table.from_batches(held)
            held = []
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _confirm(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Texts are dealt to tiles by two hashes, one for each side of a pair. A text goes to each tile
    that has pairs of it once, however many pairs that are, and a tile's size is bounded.
    """
    sides = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TILE_BYTES
    tile = F.pmod(F.xxhash64("a"), F.lit(sides)) * sides + F.pmod(F.xxhash64("b"), F.lit(sides))
    tiled = pairs.withColumn("tile", tile)
    partners = tiled.groupBy("tile", F.col("a").alias("id")).agg(F.collect_list("b").alias("partners"))
    others = tiled.select("tile", F.col("b").alias("id")).distinct().withColumn("partners", F.array().cast(partners.schema["partners"].dataType))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_tiles(batches):
            table = table.combine_chunks()
            values, first = shingle_sets(table.column("text").combine_chunks(), length)
            tiles, ids = table.column("tile").to_pylist(), table.column("id").to_pylist()
            place = {key: k for k, key in enumerate(zip(tiles, ids, strict=True))}
            left, right = [], []
            for k, found in enumerate(table.column("partners").to_pylist()):
                x = values[first[k] : first[k + 1]]
                for partner in found:
                    other = place[tiles[k], partner]
                    y = values[first[other] : first[other + 1]]
                    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                        continue
                    both = np.concatenate([x, y])
                    both.sort()
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    if 100 * shared >= percent * (len(both) - shared):
                        left.append(ids[k])
                        right.append(partner)
            kind = table.column("id").type
            yield pa.RecordBatch.from_arrays([pa.array(left, kind), pa.array(right, kind)], ["a", "b"])

    id_type = texts.schema["id"].dataType.simpleString()
    return (
        partners.unionByName(others)
        .groupBy("tile", "id")
        .agg(F.flatten(F.collect_list("partners")).alias("partners"))
        .join(texts, "id")
        .select("tile", "id", "partners", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(confirm, f"a {id_type}, b {id_type}")
    )


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Give every document the smallest doc_id it is connected to through near-copies.

    Two documents are linked when their sets of ``shingle``-word shingles have a Jaccard similarity
    of ``percent`` / 100 or more. Words are runs of anything but ASCII white space, with A-Z
    lower-cased. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row: ``doc_id``, ``n_shingles``, ``component_id``.

    Texts that are NULL or have no word link with nothing, not even each other. Rows without a
    doc_id link with nothing and have a NULL component. Rows that repeat a doc_id count as one
    document. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Sets of documents without words are all alike, but no copies: they get a hash of their own.
    own = F.when(F.col("n_shingles") > 0, F.col("set1")).otherwise(F.xxhash64("doc_id"))
    signed = stored(_sign(docs, shingle).withColumn("set1", own), "signed")
    real = signed.where("n_shingles > 0 and doc_id is not null")
    owners = stored(real.groupBy("set1", "set2").agg(F.min("doc_id").alias("same_as")), "owners")
    single = real.join(owners.select(F.col("same_as").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    entries = single.select(F.col("doc_id").alias("id"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stored(entries.join(shared, "key"), "buckets")
    candidates = stored(
        single.select(F.col("doc_id").alias("id"), *_SIGNATURE)
        .join(buckets.select("id").distinct(), "id")
        .join(docs.select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]), "id"),
        "candidates",
    )
    groups = _connect(buckets, candidates, shingle, percent, stored)
    return (
        signed.join(owners, ["set1", "set2"], "left")
        .join(groups.withColumnRenamed("id", "same_as"), "same_as", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.coalesce("component", "same_as")).otherwise(F.col("doc_id")).alias("component_id"),
        )
        .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
    )


def _rare_pairs(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """All pairs (a, b) of different components that can be similar enough, by their rarest shingles.

    Shingles of a set are put in order from rare to common. If two sets are similar enough, the first
    one they share is among the first ``100 - percent`` hundredths of both, and enough follow it.
    ``docs`` has ``id``, ``component`` and ``text``.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            values, first = shingle_sets(batch.column("text"), length)
            sizes = np.diff(first)
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            columns = [batch.column("id").take(owner), batch.column("component").take(owner)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.repeat(sizes, sizes)), pa.array(values.view(np.int64))], ["id", "component", "size", "shingle"]
            )

    shingles = docs.select("id", "component", "text").mapInArrow(explode, f"id {id_type}, component {id_type}, size long, shingle long")
    common = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("id")
    place = F.col("size") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "shingle"))
    rare = (
        shingles.join(common, "shingle")
        .withColumn("place", place)  # from 1; those that no other set has come first
        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1)
    )
    following = lambda side: F.col(f"{side}.size") - F.col(f"{side}.place") + 1
    enough = F.least(following("l"), following("r")) * (100 + percent) >= percent * (F.col("l.size") + F.col("r.size"))
    return (
        rare.alias("l")
        .join(rare.alias("r"), (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.component") < F.col("r.component")) & enough)
        .select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
        .distinct()
    )


def _connect(buckets: DataFrame, candidates: DataFrame, shingle: int, percent: int, stored) -> DataFrame:
    """(id, component) of the candidates, complete for all pairs that share a key."""
    likely = percent / 100 - ESTIMATE_MARGIN
    texts = candidates.select("id", "text")
    groups = candidates.select("id", F.col("id").alias("component"))
    signatures = {x: candidates.select(F.col("id").alias(x), F.struct(*_SIGNATURE).alias(f"s{x}")) for x in ("a", "b")}
    for step in range(HUB_ROUNDS + 1):
        # Keys whose documents are all connected are done with.
        named = buckets.join(groups, "id")
        chosen = F.min(F.struct(F.xxhash64("id", F.lit(step)).alias("at"), "id", "component")).alias("hub")
        keys = named.groupBy("key").agg(chosen, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        buckets = stored(named.join(keys.select("key", "hub"), "key").select("id", "key", "component", "hub"), f"open-{step}")
        if buckets.isEmpty():
            break
        if step < HUB_ROUNDS:
            pairs = buckets.where("component != hub.component").select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct()
        else:
            pairs = _rare_pairs(buckets.select("id", "component").distinct().join(texts, "id"), shingle, percent)
        pairs = pairs.join(signatures["a"], "a").join(signatures["b"], "b").where(estimated_similarity("sa", "sb") >= likely).select("a", "b")
        links = stored(_confirm(pairs, texts, shingle, percent), f"links-{step}")
        of = {x: groups.select(F.col("id").alias(x), F.col("component").alias(f"c{x}")) for x in ("a", "b")}
        merged = connected_components(links.join(of["a"], "a").join(of["b"], "b").select(F.col("ca").alias("a"), F.col("cb").alias("b")))
        groups = stored(
            groups.join(merged.withColumnRenamed("a", "component"), "component", "left").select("id", F.coalesce("b", "component").alias("component")),
            f"groups-{step}",
        )
        buckets = buckets.select("id", "key")
    return groups
