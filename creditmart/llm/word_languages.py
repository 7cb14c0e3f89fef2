"""Language of every word in a text, by a linear-chain conditional random field.

A word is described by its spelling: two- and three-byte beginnings and endings, all byte trigrams,
and the whole word as a lexicon entry. Transition weights say how readily a writer changes language
from one word to the next. Forward-backward sums over all labellings, so a doubtful word takes the
language of its neighbours and a clear run of foreign words keeps its own.

Chains are 64 words long, which lets NumPy move through thousands of them side by side. Training
chains are put together from documents of different languages, since corpora say the language of a
document and not of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.samples import distinct_sample_each
from creditmart.llm.words import _BYTE_VALUES, PUNCTUATION, find_words, run_hashes, text_slices

BUCKET_BITS = 18
CHAIN = 64
#: Distinct texts of each language that a model is fitted to, and words taken from each, at most.
TRAINING_ROWS, TRAINING_WORDS = 300, 300
_TRIGRAM = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass
class Spelling:
    """Feature buckets: a fixed number per word, and the trigrams of word k from ``first[k]`` on."""

    words: np.ndarray
    trigrams: np.ndarray
    first: np.ndarray
    counts: np.ndarray  # words of each text


def spell(texts: pa.Array) -> Spelling:
    words = find_words(texts, PUNCTUATION, lower=True)
    values, starts, ends = _BYTE_VALUES[words.data], words.starts, words.ends
    parts = [(starts, ends)]
    for size in (2, 3):
        parts += [(starts, np.minimum(starts + size, ends)), (np.maximum(ends - size, starts), ends)]
    hashes = [run_hashes(values, a, b) + np.uint64(k << 60) for k, (a, b) in enumerate(parts)]
    buckets = np.stack([(h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS) for h in hashes], axis=1)
    # A trigram may reach one byte past its word on both sides, which marks the word's edges.
    data = np.concatenate([[0], words.data, [0]]).astype(np.uint32)
    mixed = data[:-2] * _TRIGRAM[0] + data[1:-1] * _TRIGRAM[1] + data[2:] * _TRIGRAM[2]
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.repeat(starts - first[:-1], sizes) + np.arange(first[-1])
    trigrams = ((mixed[inside] ^ (mixed[inside] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
    return Spelling(buckets.astype(np.int64), trigrams.astype(np.int64), first, words.counts())


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray  # bucket by language
    transitions: np.ndarray  # from by to

    def emissions(self, spelled: Spelling) -> np.ndarray:
        scores = self.weights[spelled.words].sum(axis=1)
        if len(scores):
            scores += np.add.reduceat(self.weights[spelled.trigrams], spelled.first[:-1])
        return scores


def marginals(emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every label at every place of many chains, and expected label changes.

    ``emissions`` is chain by place by label. ``mask`` marks the places in use, which come first.
    """
    likely = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    likely[~mask] = 1
    move = np.exp(transitions)
    forward, backward = np.empty_like(likely), np.ones_like(likely)
    forward[:, 0] = likely[:, 0] / likely[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, likely.shape[1]):
        step = forward[:, t - 1] @ move * likely[:, t]
        forward[:, t] = step / step.sum(axis=1, keepdims=True)
    for t in range(likely.shape[1] - 2, -1, -1):
        step = (backward[:, t + 1] * likely[:, t + 1]) @ move.T
        backward[:, t] = np.where(mask[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(axis=2, keepdims=True)
    both[~mask] = 0
    return both, _changes(forward, backward, likely, mask, move)


def _changes(forward, backward, likely, mask, move) -> np.ndarray:
    ahead = backward[:, 1:] * likely[:, 1:]
    scale = np.einsum("cti,ij,ctj->ct", forward[:, :-1], move, ahead, optimize=True)
    ahead = ahead * (mask[:, 1:] / scale)[..., None]
    return np.einsum("cti,ctj->ij", forward[:, :-1], ahead, optimize=True) * move


def _training_chains(counts: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Word numbers of chains whose stretches of 8 to 64 words come from random documents."""
    first = np.concatenate([[0], np.cumsum(counts)])
    pieces, total = [], 0
    for doc in np.concatenate([random.permutation(len(counts)) for _ in range(2)]):
        size = int(min(random.integers(8, CHAIN + 1), counts[doc]))
        if size:
            start = first[doc] + random.integers(0, counts[doc] - size + 1)
            pieces.append(np.arange(start, start + size))
            total += size
    # Documents of the plain text order too, so that long stretches without a change are common.
    words = np.concatenate([*pieces, np.arange(first[-1])]) if pieces else np.zeros(0, np.int64)
    return words[: len(words) // CHAIN * CHAIN].reshape(-1, CHAIN)


def fit(texts: pa.Array, labels: list[str], steps: int = 30, decay: float = 1e-6) -> LanguageField:
    """Fit a field to texts of known language, by gradient steps on the chains' log-likelihood.

    Without any text, the one language it knows is ``und``.
    """
    languages = sorted(set(labels)) or ["und"]
    size = len(languages)
    field = LanguageField(languages, np.zeros((1 << BUCKET_BITS, size), np.float32), np.eye(size, dtype=np.float32))
    spelled = spell(texts)
    random = np.random.default_rng(11)
    chains = _training_chains(spelled.counts, np.array(labels), random)
    if size < 2 or not len(chains):
        return field
    truth = np.repeat([languages.index(x) for x in labels], spelled.counts)
    trigram_word = np.repeat(np.arange(len(truth)), np.diff(spelled.first))
    wanted = np.eye(size, dtype=np.float32)[truth[chains]]
    seen_moves = np.einsum("cti,ctj->ij", wanted[:, :-1], wanted[:, 1:])
    seen, moved = np.full(field.weights.shape, 1e-3, np.float32), np.full((size, size), 1e-3, np.float32)
    mask = np.ones(chains.shape, bool)
    for _ in range(steps):
        found, moves = marginals(field.emissions(spelled)[chains], mask, field.transitions)
        error = (wanted - found).reshape(-1, size)
        each = np.stack([np.bincount(chains.ravel(), x, len(truth)) for x in error.T], axis=1)
        gradient = np.zeros(field.weights.shape, np.float32)
        for label in range(size):
            for column in spelled.words.T:
                gradient[:, label] += np.bincount(column, each[:, label], len(gradient))
            gradient[:, label] += np.bincount(spelled.trigrams, each[trigram_word, label], len(gradient))
        gradient -= decay * len(truth) * field.weights
        seen += gradient**2
        field.weights += 0.1 * gradient / np.sqrt(seen)
        change = (seen_moves - moves) / len(chains)
        moved += change**2
        field.transitions += (0.1 * change / np.sqrt(moved)).astype(np.float32)
    return field


def fit_on_sample(labelled: DataFrame, rows: int = TRAINING_ROWS, words: int = TRAINING_WORDS) -> LanguageField:
    """Fit to about ``words`` words from all over each of ``rows`` distinct texts per language at most.

    ``labelled`` needs ``text`` and ``lang``; rows where either is NULL are left out.
    """
    known = labelled.where("lang is not null and text is not null")
    sample = distinct_sample_each(known, "lang", rows, words).toArrow()
    return fit(pa.array(sample.column("text").to_pylist(), pa.string()), sample.column("lang").to_pylist())


def label_languages(docs: DataFrame, field: LanguageField) -> DataFrame:
    """Label the words of every text and name the language that most of them speak for.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of letters,
    digits and non-ASCII characters. Returns one row per input row: ``doc_id``, ``lang_pred``,
    ``score`` (share of that language, over the probabilities of all words) and ``runs``, the
    stretches of words in one language as ``lang``, ``first_word`` and ``end_word``.

    NULL texts, and texts without a letter, get ``und``, score 0 and no runs. Every row is judged by
    itself, so repeated rows get equal results and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((field.languages, field.weights, field.transitions))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageField(*shared.value)
        names = np.array([*model.languages, "und"], object)
        for batch in text_slices(batches):
            texts = batch.column("text")
            spelled = spell(texts)
            counts = spelled.counts
            chains = -(-counts // CHAIN)
            # Word w of a text lies in chain w // CHAIN of that text.
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            chain = np.repeat(np.cumsum(chains) - chains, counts) + within // CHAIN
            padded = np.zeros((int(chains.sum()), CHAIN, len(model.languages)), np.float32)
            mask = np.zeros(padded.shape[:2], bool)
            padded[chain, within % CHAIN] = model.emissions(spelled)
            mask[chain, within % CHAIN] = True
            each = marginals(padded, mask, model.transitions)[0][chain, within % CHAIN] if len(chain) else padded[:0, 0]
            doc = np.repeat(np.arange(len(counts)), counts)
            total = np.stack([np.bincount(doc, x, len(counts)) for x in each.T], axis=1)
            best = total.argmax(axis=1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
            known = lettered & (counts > 0)
            score = np.where(known, total.max(axis=1) / np.maximum(counts, 1), 0)
            most = each.argmax(axis=1)
            kept = known[doc]
            new = np.ones(len(doc), bool)
            new[1:] = (most[1:] != most[:-1]) | (doc[1:] != doc[:-1])
            heads = np.flatnonzero(new & kept)
            ends = np.append(np.flatnonzero(new), len(doc))
            ends = ends[np.searchsorted(ends, heads, side="right")]
            runs = pa.StructArray.from_arrays(
                [
                    pa.array(names[most[heads]], pa.string()),
                    pa.array(within[heads].astype(np.int32)),
                    pa.array((within[ends - 1] + 1).astype(np.int32)),
                ],
                ["lang", "first_word", "end_word"],
            )
            offsets = np.searchsorted(doc[heads], np.arange(len(counts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[np.where(known, best, len(model.languages))], pa.string()),
                    pa.array(np.clip(score, 0, 1).astype(np.float64)),
                    pa.ListArray.from_arrays(pa.array(offsets), runs),
                ],
                ["doc_id", "lang_pred", "score", "runs"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        label,
        f"doc_id {id_type}, lang_pred string, score double, "
        "runs array<struct<lang string, first_word int, end_word int>>",
    )
