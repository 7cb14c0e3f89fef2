"""Probabilities of 8-bit symbols, bit by bit, mixed from the counts of several hashed contexts.

A symbol is coded as eight yes-or-no decisions, each on a node of a binary tree. For every node, each
context offers the log-odds it has seen. They are combined by weights, one set per depth of the tree,
and the weights follow the text: after every stretch of 64 symbols they move by the errors made so
far in the same sequence. Nothing later than a symbol ever takes part in its own probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from creditmart.llm.words import mix

HASHED = 4096
#: Contexts of each kind: none at all, the symbol before, and two hashed ones.
KINDS = (1, 256, HASHED, HASHED)
CONTEXTS = sum(KINDS)
CELLS = CONTEXTS * 256
_STARTS = np.cumsum((0, *KINDS[:-1]))
_STRETCH = 64
#: Symbols worked on at a time, few enough for a processor's cache.
_BLOCK = 1 << 13
_RATE = 0.02
_FIRST_WEIGHT = np.float32(0.3)


def context_numbers(before: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Context numbers, one row per kind, from the symbol before and two values to hash."""
    hashed = [(mix(x.astype(np.uint64) + np.uint64(k)) % np.uint64(HASHED)).astype(np.int64) for k, x in enumerate((second, third))]
    return np.stack([np.zeros(len(before), np.int64), before.astype(np.int64), *hashed]) + _STARTS[:, None]


def count_symbols(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """How often each symbol followed each context."""
    return np.bincount((contexts * 256 + symbols).ravel(), minlength=CELLS)


@dataclass
class BitMixer:
    odds: np.ndarray  # log-odds of a set bit, context by node
    weights: np.ndarray  # depth by kind of context

    @staticmethod
    def trees(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per context and node: symbols seen below it, and those with the next bit set."""
        level = counts.reshape(CONTEXTS, 256).astype(np.float64)
        total, ones = np.zeros((CONTEXTS, 256)), np.zeros((CONTEXTS, 256))
        for depth in range(7, -1, -1):
            pairs = level.reshape(CONTEXTS, -1, 2)
            level = pairs.sum(axis=2)
            total[:, 1 << depth : 2 << depth], ones[:, 1 << depth : 2 << depth] = level, pairs[..., 1]
        return total, ones

    @classmethod
    def fit(cls, counts: np.ndarray, slopes: np.ndarray) -> BitMixer:
        """Take the log-odds from ``counts``, and the weights from the summed ``slopes`` of all counted texts."""
        total, ones = cls.trees(counts)
        chance = (ones + 4 * cls.usual(total, ones)) / (total + 4)
        # One Newton step from the first weights, which few texts hardly move.
        bends = slopes[:, :, 1:] + np.eye(len(KINDS))
        weights = np.clip(_FIRST_WEIGHT + np.linalg.solve(bends, slopes[:, :, :1])[..., 0], -1, 2)
        return cls(np.log(chance / (1 - chance)).astype(np.float32), weights.astype(np.float32))

    @staticmethod
    def usual(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Chance of a set bit at every node, whatever the context."""
        return (ones[0] + 0.4) / (total[0] + 0.8)

    @classmethod
    def others(cls, counts: np.ndarray) -> np.ndarray:
        """Log-odds by context, node and bit, from all counted symbols but the one with that bit."""
        total, ones = cls.trees(counts)
        usual = 4 * cls.usual(total, ones)
        rest = np.maximum(total - 1, 0) + 4
        chance = np.stack([(ones + usual) / rest, (np.maximum(ones - 1, 0) + usual) / rest], axis=-1)
        chance = np.clip(chance, 1e-5, 1 - 1e-5)
        return np.log(chance / (1 - chance)).astype(np.float32)

    @classmethod
    def slopes(cls, others: np.ndarray, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """First and second derivatives of some counted texts' log-probability by the weights, for each depth."""
        odds = others.ravel()
        result = np.zeros((8, len(KINDS), 1 + len(KINDS)))
        for at in range(0, len(symbols), _BLOCK):
            rows, some = contexts[:, at : at + _BLOCK] * 512, symbols[at : at + _BLOCK]
            for depth in range(8):
                node, bit = cls.node(some, depth)
                offers = np.take(odds, rows + (2 * node + bit))
                chance = 1 / (1 + np.exp(-_FIRST_WEIGHT * offers.sum(axis=0)))
                # Matrix products would wake idle threads, which costs more than these small sums.
                result[depth, :, 0] += np.einsum("kn,n->k", offers, bit.astype(np.float32) - chance)
                result[depth, :, 1:] += np.einsum("kn,jn->kj", offers * (chance * (1 - chance)), offers)
        return result

    @staticmethod
    def node(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        return (1 << depth) | (symbols >> (8 - depth)), (symbols >> (7 - depth)) & 1

    def log_chances(self, contexts: np.ndarray, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log of every symbol's probability; sequence k starts at ``first[k]``."""
        result = np.zeros(len(symbols), np.float32)
        if not len(symbols):
            return result
        sizes = np.diff(first)
        sizes, first = sizes[sizes > 0], first[:-1][sizes > 0]
        stretches = -(-sizes // _STRETCH)
        owner = np.repeat(np.arange(len(sizes)), stretches)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        heads = first[owner] + number * _STRETCH
        lengths = np.diff(np.append(heads, len(symbols)))
        odds, rows = self.odds.ravel(), contexts * 256
        for depth in range(8):
            node, bit = self.node(symbols, depth)
            offers = np.take(odds, rows + node)
            weights = self.weights[depth]
            margin = np.einsum("k,kn->n", weights, offers)
            if len(owner) > len(sizes):
                error = (bit - 1 / (1 + np.exp(-margin))).astype(np.float32)
                pull = np.add.reduceat(error * offers, heads, axis=1) / _STRETCH
                # Errors of earlier stretches of the same sequence only.
                past = np.cumsum(pull, axis=1, dtype=np.float64) - pull
                past -= past[:, np.flatnonzero(number == 0)][:, owner]
                moved = np.clip(weights[:, None] + _RATE * past, -2, 4).astype(np.float32)
                margin = np.einsum("kn,kn->n", np.repeat(moved, lengths, axis=1), offers)
            wrong = (1 - 2 * bit).astype(np.float32) * margin
            result -= np.maximum(wrong, 0) + np.log(1 + np.exp(-np.abs(wrong)))
        return result
