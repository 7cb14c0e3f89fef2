"""Find stretches of a text that repeat one piece over and over, in the text's Re-Pair grammar.

Every text is compressed first. In each round, pairs of neighbouring symbols that occur more than
once become new symbols, the most frequent pairs before those they overlap. Each new symbol stands
for a stretch of words that occurs at several places. Runs that cross the seam between its two
halves are looked for once and then carried over to all of these places. When no pair repeats, the
symbols that are left are joined two by two up to the whole text, with the same search at each seam.

A run lies inside one symbol and crosses its seam, so none is missed. A run of four periods or more
has a full square on one side of the seam. That is what the search compares, by hashes first and
word by word then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditmart.llm.words import find_words, mix, run_hashes, text_slices

#: A run repeats its period this many times or more, and has this many words or more.
REPEATS, LEAST_WORDS = 4, 6
#: Possible squares that are looked at together.
_AT_ONCE = 1 << 22

_Seams = tuple[np.ndarray, np.ndarray, np.ndarray]  # start, seam and end of stretches


def _equal_steps(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading places of two arrays are equal."""
    at, step = 0, 64
    while at < len(one):
        different = one[at : at + step] != other[at : at + step]
        if different.any():
            return at + int(different.argmax())
        at, step = at + step, 2 * step
    return len(one)


def _squares(words: np.ndarray, seams: _Seams, side: int) -> tuple[np.ndarray, np.ndarray]:
    """(stretch, period) of all squares that begin (side 1) or end (side -1) at a stretch's seam."""
    start, seam, end = seams
    longest = np.minimum((end - seam if side > 0 else seam - start) // 2, (end - start) // REPEATS)
    longest[end - start < LEAST_WORDS] = 0
    total = np.cumsum(longest)
    found, done = [], 0
    while done < len(seam):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + _AT_ONCE, side="right")))
        counts = longest[done:stop]
        which = np.repeat(np.arange(done, stop), counts)
        period = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
        first = seam[which] if side > 0 else seam[which] - 2 * period
        alike = (words[first] == words[first + period]) & (words[first + period - 1] == words[first + 2 * period - 1])
        found.append((which[alike], period[alike], first[alike]))
        done = stop
    which, period, first = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    if len(which):
        same = run_hashes(words, first, first + period) == run_hashes(words, first + period, first + 2 * period)
        which, period = which[same], period[same]
    return which, period


def _crossing_runs(words: np.ndarray, seams: _Seams) -> np.ndarray:
    """Rows (stretch, start, end, period) of the runs that cross the seams, inside the stretches."""
    runs = []
    for side in (1, -1):
        which, periods = _squares(words, seams, side)
        bounds = np.flatnonzero(np.diff(which, prepend=-1, append=-1)) if len(which) else []
        for a, b in zip(bounds[:-1], bounds[1:]):
            k, left = int(which[a]), periods[a:b]
            start, seam, end = (int(x[k]) for x in seams)
            while len(left):
                period = int(left[0])
                first = seam if side > 0 else seam - 2 * period
                after = first + period
                until = after + _equal_steps(words[after:end], words[first : end - period])
                since = after - _equal_steps(words[start:after][::-1], words[start + period : after + period][::-1])
                if since < seam < until and until - since >= max(LEAST_WORDS, REPEATS * period):
                    runs.append((k, since, until, period))
                # Squares of a multiple of the period inside the same stretch say nothing new.
                reach = until - seam if side > 0 else seam - since
                left = left[1:]
                left = left[(left % period != 0) | (2 * left > reach)]
    return np.array(runs, np.int64).reshape(-1, 4)


def _pair_up(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pairs are to be joined, and a number for each of these pairs; equal pairs share it."""
    keys = symbols[:-1] * (int(symbols.max()) + 1) + symbols[1:]
    _, pair, count = np.unique(keys, return_inverse=True, return_counts=True)
    rank = np.where(count[pair] > 1, count[pair] * (len(count) + 1) + pair, 0)
    around = np.concatenate([[0], rank, [0]])
    best = (rank > 0) & (rank >= around[:-2]) & (rank >= around[2:])
    # Neighbours that are both best are one pair over and over: take every other one.
    places = np.arange(len(best))
    begin = np.maximum.accumulate(np.where(best & ~np.concatenate([[False], best[:-1]]), places, 0))
    chosen = np.flatnonzero(best & ((places - begin) % 2 == 0))
    return chosen, pair[chosen]


def _widest(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) without repeats and without parts of other runs."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Within one period, a run is a part if an earlier one reaches as far.
    shifted = runs[:, 1] + runs[:, 2] * (int(runs[:, 1].max()) + 1)
    reached = np.maximum.accumulate(shifted)
    new = np.concatenate([[True], shifted[1:] > reached[:-1]])
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]


def word_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, in order of their start and period.

    ``words`` has a hash for each word of all texts; text d has ``first[d]`` up to ``first[d + 1]``.
    """
    if len(words) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = mix(words + mix(text.astype(np.uint64)))  # no word occurs in two texts
    _, symbols = np.unique(words, return_inverse=True)
    at = np.arange(len(words))
    found = []
    while len(symbols) > 1:
        chosen, pair = _pair_up(symbols)
        if not len(chosen):
            break
        ends = np.append(at, len(words))
        order = np.argsort(pair, kind="stable")
        heads = np.flatnonzero(np.diff(pair[order], prepend=-1))
        places = chosen[order]  # of the same pair next to each other
        model = places[heads]
        runs = _crossing_runs(words, (ends[model], ends[model + 1], ends[model + 2]))
        stops = np.append(heads[1:], len(order))
        for k, start, end, period in runs:
            moved = at[places[heads[k] : stops[k]]] - at[model[k]]
            found.append(np.stack([start + moved, end + moved, np.full(len(moved), period)], axis=1))
        number = np.empty(len(order), np.int64)
        number[order] = np.repeat(np.arange(len(heads)), stops - heads)
        symbols[chosen] = int(symbols.max()) + 1 + number
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, at = symbols[keep], at[keep]
    while len(at) > len(np.unique(owner := text[at])):
        ends = np.append(at, len(words))
        place = np.arange(len(at)) - np.searchsorted(owner, owner)
        chosen = np.flatnonzero((place[:-1] % 2 == 0) & (owner[1:] == owner[:-1]))
        runs = _crossing_runs(words, (ends[chosen], ends[chosen + 1], ends[chosen + 2]))
        found.append(runs[:, 1:])
        at = np.delete(at, chosen + 1)
    return _widest(np.concatenate(found)) if found else np.zeros((0, 3), np.int64)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find all runs of every whole text, and the text without their repetitions.

    A run is a stretch of words in which words ``period`` apart are equal. It has ``REPEATS`` periods
    and ``LEAST_WORDS`` words or more, no smaller period, and no neighbouring word continues it.
    Words are runs of anything but ASCII white space and are compared unchanged.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (``start``, ``length``, ``period``; by start, then period) and
    ``collapsed``: the words that no run has after its first period, joined by single spaces.

    NULL and empty texts have no words and no runs, and an empty ``collapsed``. Every row is judged
    by itself, so repeated rows get equal results and an empty table stays empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = find_words(batch.column("text"))
            runs = word_runs(words.hashes(), words.first)
            owner = np.searchsorted(words.first, runs[:, 0], side="right") - 1
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            data, texts = words.data.tobytes(), []
            for a, b in zip(words.first[:-1], words.first[1:]):
                some = np.flatnonzero(kept[a:b]) + a
                texts.append(b" ".join([data[x:y] for x, y in zip(words.starts[some].tolist(), words.ends[some].tolist())]))
            parts = [runs[:, 0] - words.first[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in parts], ["start", "length", "period"]),
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts(), pa.int64()), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    runs_type = "array<struct<start: long, length: long, period: long>>"
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, n_words long, runs {runs_type}, collapsed string"
    )
