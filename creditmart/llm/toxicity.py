"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their first six bytes, hashed to buckets. Besides a weight, every
term has a small vector, and the products of these vectors score pairs of terms. So an insult next
to the mention of a group can weigh more than both do alone, which a linear model cannot express.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.llm.samples import labelled_sample
from creditmart.llm.words import _BYTE_VALUES, PUNCTUATION, find_words, run_hashes, text_slices

BUCKETS = 1 << 20
#: Labelled texts that a model is fitted to, at most.
TRAINING_ROWS = 12_000
#: Terms of a model that tell the classes apart by themselves, and frequent terms tried in pairs.
TERMS, PAIRED = 1024, 1024
FACTORS = 8


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term buckets of all texts and the text each belongs to, with repeats."""
    words = find_words(texts, PUNCTUATION, lower=True)
    values = _BYTE_VALUES[words.data]
    whole = run_hashes(values, words.starts, words.ends)
    head = run_hashes(values, words.starts, np.minimum(words.starts + 6, words.ends)) + np.uint64(1)
    doc = np.repeat(np.arange(len(texts)), words.counts())
    terms = (np.concatenate([whole, head]) >> np.uint64(44)).astype(np.int64)
    return terms, np.concatenate([doc, doc])


def telling_pairs(doc: np.ndarray, terms: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Frequent terms that tell the classes apart together with another one, if not by themselves.

    ``doc`` and ``terms`` are distinct pairs. For all pairs of the ``PAIRED`` most frequent terms, the
    products of their centred occurrences are correlated with the labels.
    """
    count, spread = len(labels), labels.std()
    share = np.bincount(terms, minlength=BUCKETS) / max(count, 1)
    frequent = np.argsort(-share * (1 - share), kind="stable")[:PAIRED]
    frequent = frequent[share[frequent] * (1 - share[frequent]) * count > 20]
    if not len(frequent) or not spread:
        return np.zeros(0, np.int64)
    number = np.full(BUCKETS, -1)
    number[frequent] = np.arange(len(frequent))
    column, mean = number[terms], share[frequent].astype(np.float32)
    signal = np.zeros((len(frequent), len(frequent)), np.float32)
    for start in range(0, count, 2000):
        error = (labels[start : start + 2000] - labels.mean()) / spread
        mine = (column >= 0) & (doc >= start) & (doc < start + 2000)
        there = np.zeros((len(error), len(frequent)), np.float32)
        there[doc[mine] - start, column[mine]] = 1
        there = (there - mean) / np.sqrt(mean * (1 - mean))
        signal += (there * error.astype(np.float32)[:, None]).T @ there
    np.fill_diagonal(signal, 0)
    return frequent[(np.abs(signal) / np.sqrt(count)).max(axis=1) > 7]


@dataclass
class FactorizationMachine:
    """Weights of the terms that a model uses; every other term counts nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def pairs(self, terms: np.ndarray, doc: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, term) pairs among the terms in use; ``number`` maps buckets to them."""
        known = number[terms]
        used = known >= 0
        pair = np.unique(doc[used] * len(self.terms) + known[used])
        return pair // len(self.terms), pair % len(self.terms)

    def numbering(self) -> np.ndarray:
        number = np.full(BUCKETS, -1, np.int32)
        number[self.terms] = np.arange(len(self.terms))
        return number

    def margins(self, doc: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every text, and the sums of its term vectors."""
        linear = np.bincount(doc, self.weights[term], count)
        sums = np.stack([np.bincount(doc, v[term], count) for v in self.vectors.T], axis=1)
        squares = np.bincount(doc, np.square(self.vectors).sum(axis=1)[term], count)
        return self.bias + linear + 0.5 * (np.square(sums).sum(axis=1) - squares), sums


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 400, decay: float = 2e-4) -> FactorizationMachine:
    """Fit a machine to labelled texts (0 or 1) by gradient steps on the logistic loss.

    It uses the terms whose share differs most surely between the two classes, and those that do so
    in a pair with another term. With no texts, or with one class only, it knows no term and its bias
    gives the share of that class.
    """
    count = len(labels)
    rate = (labels.sum() + 0.5) / (count + 1)
    bias = float(np.log(rate / (1 - rate)))
    parts, at = [], 0
    for piece in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])] if count else []):
        terms, doc = hashed_terms(piece.column("text"))
        parts.append(np.unique((doc + at) * BUCKETS + terms))
        at += piece.num_rows
    pairs = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    doc, terms = pairs // BUCKETS, pairs % BUCKETS
    with_term = np.bincount(terms, minlength=BUCKETS)
    toxic = np.bincount(terms, labels[doc], BUCKETS) if count else np.zeros(BUCKETS)
    mean = labels.mean() if count else 0.0
    surprise = np.abs(toxic - with_term * mean) / np.sqrt(with_term * mean * (1 - mean) + 1)
    surprise[with_term < 3] = 0
    chosen = np.argsort(-surprise, kind="stable")[:TERMS]
    chosen = np.union1d(chosen[surprise[chosen] > 4], telling_pairs(doc, terms, labels))
    random = np.random.default_rng(7)
    model = FactorizationMachine(chosen, bias, np.zeros(len(chosen)), random.normal(0, 0.05, (len(chosen), FACTORS)))
    if not len(chosen):
        return model
    doc, term = model.pairs(terms, doc, model.numbering())
    seen = [np.full(x.shape, 1e-8) for x in (np.zeros(1), model.weights, model.vectors)]
    for _ in range(steps):
        margins, sums = model.margins(doc, term, count)
        error = (1 / (1 + np.exp(-margins)) - labels) / count
        each = error[doc]
        pulled = np.stack([np.bincount(term, each * s, len(chosen)) for s in sums[doc].T], axis=1)
        linear = np.bincount(term, each, len(chosen))
        steps_down = (
            np.array([error.sum()]),
            linear + decay * model.weights,
            pulled - linear[:, None] * model.vectors + decay * model.vectors,
        )
        moves = []
        for total, gradient in zip(seen, steps_down, strict=True):
            total += gradient**2
            moves.append(0.2 * gradient / np.sqrt(total))
        model.bias -= float(moves[0][0])
        model.weights -= moves[1]
        model.vectors -= 0.2 * moves[2]
    return model


def fit_on_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit to ``rows`` distinct labelled texts at most, spread evenly by a hash of the text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``label`` (0 or 1); rows
    with a NULL label are left out.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label"))
    table = labelled_sample(docs, known, rows).toArrow().combine_chunks()
    texts = table.column("text").combine_chunks()
    return fit(texts, table.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Give every whole text the probability that it is toxic.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``score``. NULL and empty texts have no terms and get the score of the bias alone. Every row is
    scored by itself, so repeated rows get equal scores and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.bias, model.weights, model.vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = FactorizationMachine(*shared.value)
        number = machine.numbering()
        for batch in text_slices(batches):
            terms, doc = hashed_terms(batch.column("text"))
            margins, _ = machine.margins(*machine.pairs(terms, doc, number), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-margins)))], ["doc_id", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
