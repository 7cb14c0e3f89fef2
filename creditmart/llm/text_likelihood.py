"""Likelihood of whole texts under a word model with mixed contexts.

A word's probability has three parts. Whether it is a known word at all comes from the share of words
the corpus has once. Which of 256 hashed classes it belongs to is coded bit by bit, mixed from
several contexts (see ``bit_mixing``). Which word of the class it is follows from its count in the
corpus. Unknown words are spelt, byte by byte, by a second mixer, so every text has a probability.

Before that, one more bit is coded for a whole phrase, about 16 words: is it the phrase that most often
followed the last three words in the corpus? If so, nothing else needs coding. How far such a guess is
trusted comes from how often guesses of its kind came true. This is what tells texts that the corpus
has before from new ones, however large the corpus is.

Word counts and phrase counts cover the whole training corpus and are never collected. Counts of the
most frequent words, a bounded number, travel to the tasks; the rest are joined by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.llm.bit_mixing import CELLS, KINDS, BitMixer, context_numbers, count_symbols
from creditmart.llm.words import SPACE, Words, find_words, mix, run_hashes, text_slices
from creditmart.sources.workspace import scratch_folder

#: Places for frequent words in the table that tasks hold, and the words offered for them.
TABLE_BITS = 21
FREQUENT = 1 << 20
END = np.uint64(0x5851F42D4C957F2D)
#: Mean number of words in a phrase, a power of two, and words before it that foretell it.
PHRASE, BEFORE = 16, 3
_PIECES = 64


class Sequence:
    """Words of a slice of texts with an end after each text, and their contexts."""

    def __init__(self, texts: pa.Array):
        words: Words = find_words(texts, SPACE, lower=True)
        self.words = words
        self.hashes = np.insert(words.hashes(), words.first[1:], END)
        self.first = words.first + np.arange(len(words.first))
        self.classes = (self.hashes >> np.uint64(56)).astype(np.int64)
        self.is_end = self.hashes == END

    def contexts(self) -> np.ndarray:
        data, words = self.words.data.astype(np.int64), self.words
        last = data[words.ends - 1]
        tail = np.insert(last + 256 * data[np.maximum(words.ends - 2, words.starts)], words.first[1:], 0)
        at = np.arange(len(tail)) - np.repeat(self.first[:-1], np.diff(self.first))

        def back(values: np.ndarray, steps: int) -> np.ndarray:
            moved = np.zeros_like(values)
            moved[steps:] = values[:-steps]
            return np.where(at >= steps, moved, 0)

        # Short words, such as articles, tell the language and the style of what follows.
        short = np.insert(words.ends - words.starts <= 4, words.first[1:], False)
        latest = np.maximum.accumulate(np.where(short, np.arange(len(tail)), -1))
        latest = np.concatenate([[-1], latest[:-1]])[: len(tail)]
        inside = latest >= np.arange(len(tail)) - at
        one = np.where(inside, self.classes[latest] + 1, 0)
        two = np.where(inside & (inside[latest]), 257 * one + one[latest], one)
        return context_numbers(back(self.classes, 1), 1000003 * one + back(tail, 1) % 256, two)

    def phrases(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases start, their hashes, and hashes of the words before each in its text.

        A phrase ends after two words whose hashes say so, so equal passages are cut alike. The first
        words of a text are a phrase of their own, so that they foretell the rest.
        """
        before = np.concatenate([[END], self.hashes[:-1]])
        head = np.zeros(len(self.hashes), bool)
        head[1:] = (mix(self.hashes + np.uint64(3) * before) & np.uint64(PHRASE - 1) == 0)[:-1]
        head[self.first[:-1]] = True
        head[(self.first[:-1] + BEFORE)[np.diff(self.first) > BEFORE]] = True
        heads = np.flatnonzero(head)
        text = np.repeat(self.first[:-1], np.diff(self.first))[heads]
        known = run_hashes(self.hashes, np.maximum(heads - BEFORE, text), heads)
        return heads, run_hashes(self.hashes, heads, np.append(heads[1:], len(head))), known

    def spelling(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Contexts, bytes and word bounds of the spelling of some words, each ended by a space."""
        place = np.flatnonzero(~self.is_end)
        index = np.searchsorted(place, chosen)
        starts, sizes = self.words.starts[index], self.words.ends[index] - self.words.starts[index] + 1
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) - np.repeat(first[:-1], sizes)
        place = np.repeat(starts, sizes) + at
        data = self.words.data
        symbols = np.where(at == np.repeat(sizes - 1, sizes), 0x20, data[place]).astype(np.int64)
        back = [np.where(at >= k, data[np.maximum(place - k, 0)], 0).astype(np.int64) for k in (1, 2, 3)]
        return context_numbers(back[0], back[0] + 256 * back[1], back[0] + 256 * back[1] + 65536 * back[2]), symbols, first


def _once(hashes: np.ndarray, is_end: np.ndarray) -> np.ndarray:
    """Places of the words that a slice of text has exactly once: models for words never seen."""
    _, index, times = np.unique(hashes, return_index=True, return_counts=True)
    index = index[times == 1]
    return np.sort(index[~is_end[index]])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each hashed word occurs, with one end per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> pa.RecordBatch:
            words, place = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True)
            sums = np.bincount(place, np.concatenate([n for _, n in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(sums)], ["word", "n"])

        for batch in text_slices(batches):
            held.append(np.unique(Sequence(batch.column("text")).hashes, return_counts=True))
            if sum(len(x) for x, _ in held) > 2_000_000:
                yield merged()
                held = []
        if held:
            yield merged()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def context_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Symbol counts of all contexts, for word classes and for the spelling of rare words."""
    size = CELLS // _PIECES
    schema = "piece int, counts binary"

    def rows(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        data = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in total.values()]
        return pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(data, pa.binary())], ["piece", "counts"])

    def unpack(data: bytes) -> np.ndarray:
        return np.frombuffer(pa.decompress(data, decompressed_size=8 * size, codec="zstd", asbytes=True), np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CELLS), np.int64)
        for batch in text_slices(batches):
            sequence = Sequence(batch.column("text"))
            total[0] += count_symbols(sequence.contexts(), sequence.classes)
            total[1] += count_symbols(*sequence.spelling(_once(sequence.hashes, sequence.is_end))[:2])
        yield rows(dict(enumerate(total.reshape(-1, size))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[piece] = total[piece] + unpack(data) if piece in total else unpack(data)
        if total:
            yield rows(total)

    result = np.zeros((2 * _PIECES, size), np.int64)
    parts = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add_up, schema)
    for row in parts.toLocalIterator():
        result[row.piece] = unpack(bytes(row.counts))
    words, letters = result.reshape(2, CELLS)
    return words, letters


def _fit_mixers(docs: DataFrame, counts: tuple[np.ndarray, np.ndarray]) -> list[BitMixer]:
    """Mixers for word classes and for spelling, with weights fitted to all texts."""
    shape = (2, 8, len(KINDS), 1 + len(KINDS))
    shared = docs.sparkSession.sparkContext.broadcast([x.astype(np.uint32 if x.max() < 1 << 32 else np.int64) for x in counts])

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others = [BitMixer.others(x) for x in shared.value]
        total = np.zeros(shape)
        for batch in text_slices(batches):
            sequence = Sequence(batch.column("text"))
            total[0] += BitMixer.slopes(others[0], sequence.contexts(), sequence.classes)
            total[1] += BitMixer.slopes(others[1], *sequence.spelling(_once(sequence.hashes, sequence.is_end))[:2])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "slope"])

    total = np.zeros(shape)
    for place, slope in docs.select("text").mapInArrow(slopes, "place long, slope double").groupBy("place").sum("slope").collect():
        total.ravel()[place] = slope
    shared.destroy()
    return [BitMixer.fit(*x) for x in zip(counts, total, strict=True)]


def _frequent_table(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts by hashed place. Of two words for one place the more frequent has it."""
    rows = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words, n = rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    place, index = np.unique(words & np.uint64((1 << TABLE_BITS) - 1), return_index=True)
    table, times = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.int64)
    table[place], times[place] = words[index], n[index]
    return table, times


def _guessed(phrases: DataFrame) -> DataFrame:
    """What the corpus says about each phrase: ``guess`` is its kind of guess, ``hit`` whether it is right.

    A context guesses the phrase that followed it in more than half of all cases. A phrase of the
    training texts is judged as if the corpus did not have it, so that texts do not foretell themselves.
    ``guess`` is NULL where there is none.
    """
    followers = phrases.where("learn").groupBy("context", "phrase").agg(F.count("*").alias("n"))
    usual = followers.groupBy("context").agg(
        F.sum("n").alias("seen"), F.max(F.struct("n", "phrase")).alias("top"), F.count("*").alias("kinds")
    )
    own = F.col("learn").cast("int")
    is_top = F.col("phrase") == F.col("top.phrase")
    seen, times = F.col("seen") - own, F.col("top.n") - F.when(is_top, own).otherwise(0)
    # Without its own occurrence, the only other phrase of the context can become the usual one.
    other = F.when(is_top & (F.col("kinds") == 2), F.col("seen") - F.col("top.n"))
    right = F.when(2 * times > seen, times).when(2 * other > seen, other)
    kind = 8 * F.least(F.floor(F.log2(right)), F.lit(7)) + F.floor(4 * right / seen)
    return phrases.join(usual, "context", "left").select(
        "row", "at", "cost", "learn", kind.cast("int").alias("guess"), (is_top & (2 * times > seen)).alias("hit")
    )


def text_likelihood(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``docs`` with a model of those rows for which ``learn`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns only serve ``learn``. Words are runs of
    anything but ASCII white space, with A-Z lower-cased, and every text has one end as its last
    token. Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the
    training texts have), ``train_tokens``, ``base_score`` (log10 probability from word counts alone,
    each raised by a half), ``score`` (log10 probability under the model) and ``bits_per_byte``.

    NULL and empty texts consist of their end alone. Repeated rows are counted and scored each time.
    A NULL ``learn`` counts as false. Without training texts every word is unknown and spelt by an
    untrained mixer. An empty ``docs`` stays empty.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "text-likelihood")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    training = docs.where(learn)
    counts = stored(word_counts(training), "words")
    total, distinct, single = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))
    ).first()
    symbols = context_counts(training)
    class_counts = symbols[0][:256]
    mixers = _fit_mixers(training, symbols)
    context = spark.sparkContext
    shared = context.broadcast((_frequent_table(counts), [(m.odds, m.weights) for m in mixers]))
    unknown = (single + 0.5) / (total + 1.0)
    class_share = np.log10((class_counts + 0.5) / (total + 128.0))
    base_total = np.log10(total + 0.5 * (distinct + 1))
    known_offset = float(np.log10(1 - unknown) - np.log10(max(total, 1)))
    to_log10 = 1 / np.log(10)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (table, times), (word_mixer, letter_mixer) = shared.value[0], [BitMixer(*x) for x in shared.value[1]]
        for batch in text_slices(batches):
            sequence = Sequence(batch.column("text"))
            hashes, first = sequence.hashes, sequence.first
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            gain = word_mixer.log_chances(sequence.contexts(), sequence.classes, first) * to_log10
            gain -= class_share[sequence.classes]
            place = (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
            n = np.where(table[place] == hashes, times[place], 0)
            known = n > 0
            some = np.maximum(n, 1)
            # Words outside the table: their counts are joined later, so both outcomes go along.
            rest = np.flatnonzero(~known)
            words = rest[~sequence.is_end[rest]]
            spelt = np.zeros(len(hashes))
            if len(words):
                contexts, letters, bounds = sequence.spelling(words)
                spelt[words] = np.add.reduceat(letter_mixer.log_chances(contexts, letters, bounds), bounds[:-1]) * to_log10
            heads, phrases, before = sequence.phrases()
            cost = np.add.reduceat(np.where(known, np.log10(some) + gain + known_offset, 0), heads)
            # Nothing stands before a text's first phrase that could foretell it.
            opening = np.searchsorted(heads, first)
            later = np.ones(len(heads), bool)
            later[opening[:-1]] = False
            at = np.arange(len(heads)) - np.repeat(opening[:-1], np.diff(opening))
            foretold = pa.StructArray.from_arrays(
                [
                    pa.array(at[later].astype(np.int32)),
                    pa.array(before[later].view(np.int64)),
                    pa.array(phrases[later].view(np.int64)),
                    pa.array(cost[later].astype(np.float32)),
                ],
                ["at", "context", "phrase", "cost"],
            )
            rare = pa.StructArray.from_arrays(
                [
                    pa.array(at[np.searchsorted(heads, rest, side="right") - 1].astype(np.int32)),
                    pa.array(hashes[rest].view(np.int64)),
                    pa.array(gain[rest].astype(np.float32)),
                    pa.array(spelt[rest].astype(np.float32)),
                ],
                ["at", "word", "gain", "spelt"],
            )
            offsets = pa.array(np.searchsorted(doc[rest], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("learn"),
                    pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                    pa.array(np.diff(first)),
                    pa.array(np.bincount(doc[known], minlength=batch.num_rows)),
                    pa.array(np.bincount(doc[known], np.log10(some + 0.5)[known], batch.num_rows).astype(np.float64)),
                    pa.array(cost[opening[:-1]].astype(np.float64)),
                    pa.ListArray.from_arrays(pa.array((opening - np.arange(len(opening))).astype(np.int32)), foretold),
                    pa.ListArray.from_arrays(offsets, rare),
                ],
                ["doc_id", "learn", "n_bytes", "n_tokens", "n_known", "base", "opening", "phrases", "rare"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")).mapInArrow(
        score,
        f"doc_id {id_type}, learn boolean, n_bytes long, n_tokens long, n_known long, base double, opening double, "
        "phrases array<struct<at int, context long, phrase long, cost float>>, "
        "rare array<struct<at int, word long, gain float, spelt float>>",
    )
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    guessed = stored(_guessed(scored.select("row", "learn", F.inline("phrases"))), "guessed")
    # One row for each of the few kinds of guesses.
    trust = guessed.where("learn and guess is not null").groupBy("guess").agg(
        ((F.count_if("hit") + 0.5) / (F.count("*") + 1)).alias("chance")
    )
    phrases = guessed.join(F.broadcast(trust), "guess", "left").select(
        "row", "at", "cost", "hit", F.when(F.col("guess").isNotNull(), F.coalesce("chance", F.lit(0.5))).alias("chance")
    )
    is_known = F.col("n").isNotNull()
    words = scored.select("row", F.inline("rare")).join(counts, "word", "left").select(
        "row",
        "at",
        F.when(is_known, F.log10("n") + F.col("gain") + known_offset).otherwise(F.col("spelt") + float(np.log10(unknown))).alias("cost"),
        F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("base"),
        is_known.cast("int").alias("known"),
    )
    spoken = F.when(F.col("chance").isNull(), F.col("cost")).when(F.col("hit"), F.log10("chance"))
    rest = (
        phrases.unionByName(words, allowMissingColumns=True)
        .repartition("row")
        .groupBy("row", "at")
        .agg(*(F.sum(x).alias(x) for x in ("cost", "base", "known")), F.max("hit").alias("hit"), F.max("chance").alias("chance"))
        .groupBy("row")
        .agg(
            F.sum("known").alias("more_known"),
            F.sum("base").alias("more_base"),
            F.sum(spoken.otherwise(F.log10(1 - F.col("chance")) + F.col("cost"))).alias("more_score"),
        )
    )
    more = {name: F.coalesce(name, F.lit(0)) for name in ("more_known", "more_base", "more_score")}
    result = scored.drop("rare", "phrases").join(rest, "row", "left").withColumns(more)
    score_sum = F.col("opening") + F.col("more_score")
    return result.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("more_base") - F.col("n_tokens") * float(base_total)).alias("base_score"),
        score_sum.alias("score"),
        (-score_sum * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
