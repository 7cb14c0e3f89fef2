"""Corpus operators that look at the structure of texts, chats and token sequences."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditmart.llm import conversation_repair
from creditmart.llm.conversation_repair import repair_conversations
from creditmart.llm.jobs import tokenizer_json
from creditmart.llm.periodic_runs import find_periodic_runs, word_runs
from creditmart.llm.sequence_packing import pack_documents, plan_packing


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json()


def plain_runs(words) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs, from the definition."""
    smallest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        equal = [a == b for a, b in zip(words, words[period:], strict=False)]
        for same, places in itertools.groupby(range(len(equal)), equal.__getitem__):
            places = list(places)
            start, end = places[0], places[-1] + 1 + period
            if same and end - start >= max(6, 4 * period):
                smallest.setdefault((start, end), period)
    return sorted(((a, b, p) for (a, b), p in smallest.items()), key=lambda run: (run[0], run[2]))


def test_runs_equal_the_definition():
    pick = random.Random(1)
    for _ in range(500):
        texts = []
        for _ in range(pick.randrange(1, 5)):
            kinds, text = pick.choice([1, 2, 3, 9]), []
            text += [pick.randrange(kinds) for _ in range(pick.randrange(50))]
            at = pick.randrange(len(text) + 1)
            text[at:at] = text[at : at + pick.randrange(1, 6)] * pick.randrange(12)
            texts.append(text)
        first = np.cumsum([0, *map(len, texts)])
        words = np.array([word * 7919 + 13 for text in texts for word in text], np.uint64)
        expected = [(a + at, b + at, p) for text, at in zip(texts, first, strict=False) for a, b, p in plain_runs(text)]
        assert word_runs(words, first).tolist() == [[int(x) for x in run] for run in expected]


def test_collapsed_texts(spark):
    long = " ".join(str(k % 700) for k in range(70_000))
    texts = [None, "", " \n", "so so so so so so there", "a b a b\ta b  a b c", long, long, "x " * 5]
    docs = spark.createDataFrame([(k, text, "own") for k, text in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    assert [rows[k].collapsed for k in (0, 1, 2, 3, 4, 7)] == ["", "", "", "so there", "a b c", "x x x x x"]
    assert rows[4].runs == [(0, 8, 2)]
    assert rows[5].runs == rows[6].runs == [(0, 70_000, 700)]
    assert rows[5].collapsed == " ".join(map(str, range(700)))
    assert find_periodic_runs(docs.limit(0)).count() == 0


def plain_repair(turns) -> tuple[int, str, list[str]]:
    """Least (cost, audit, turns) by going through the turns once for every role left last."""
    follows, seen = {"-": "su", "s": "u", "u": "a", "a": "u"}, set()
    names = {"u": "user", "a": "assistant"}

    def better(table, role, found):
        if role not in table or found[:2] < table[role][:2]:
            table[role] = found

    def with_inserts(table):
        for _ in range(3):
            for last, (cost, audit, out) in list(table.items()):
                for role in follows[last].replace("s", ""):
                    better(table, role, (cost + 5, audit + "I", [*out, names[role] + ":"]))
        return table

    table = with_inserts({"-": (0, "", [])})
    for role, text in turns:
        gone = not text.strip() or (role, text) in seen
        seen.add((role, text))
        extra = 0 if gone or text.rstrip()[-1] in ".!?" else 5
        after: dict = {}
        for last, (cost, audit, out) in table.items():
            better(after, last, (cost + 2, audit + "D", out))
            for other in "" if gone else follows[last]:
                if role[:1] == other:
                    better(after, other, (cost + extra, audit + "K", [*out, f"{role}:{text}"]))
                elif other != "s":
                    better(after, other, (cost + extra + 1, audit + "R", [*out, f"{names[other]}:{text}"]))
        table = with_inserts(after)
    return min((table[last] for last in "-a" if last in table), key=lambda found: found[:2])


@pytest.mark.parametrize("piece", [2, 64])
def test_repairs_are_the_cheapest(spark, monkeypatch, piece):
    """Made-up chats, also cut into pieces of two turns, which are joined two at a time."""
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    pick, chats = random.Random(8), {}
    for chat in range(60):
        roles = pick.choices(["user", "assistant", "system", "tool", ""], [9, 9, 2, 1, 1], k=pick.randrange(1, 14))
        chats[chat] = [(role, pick.choice(["Yes.", "No!", "well", " ", "", "A?\n", f"Number {k}."])) for k, role in enumerate(roles)]
    rows = [(chat, turn, *row, "own") for chat, turns in chats.items() for turn, row in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    report, repaired = repair_conversations(table.repartition(5))
    got, texts = {r.conv_id: r for r in report.collect()}, defaultdict(list)
    for row in sorted(repaired.collect()):
        texts[row.conv_id].append(f"{row.role}:{row.text}")
    for chat, turns in chats.items():
        assert (got[chat].cost, got[chat].audit, texts[chat]) == plain_repair(turns)
        initials = [role[:1] for role, _ in turns]
        assert got[chat].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_odd_chats(spark):
    rows = [(1, None, None, None), (1, 4, "user", "Hi."), (1, 4, "user", "Hi."), (1, 7, "assistant", "Yes"), (None, 1, "user", "x"), (2, None, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = repair_conversations(table)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # Dropping the greeting and its cut answer (2 + 2) is cheaper than keeping both (5).
    assert got == {1: (2, 1, 1, 1, 2, 8, "DDDD"), 2: (0, 1, 0, 0, 0, 2, "D")}
    assert repaired.count() == 0
    assert [df.count() for df in repair_conversations(table.limit(0))] == [0, 0]


def filled(counts, capacity) -> dict[int, list[tuple[int, int]]]:
    """(offset, length) of what a plan puts into each sequence."""
    rows, found = plan_packing(counts, capacity), defaultdict(list)
    for row, following in zip(rows, [*rows[1:], (None,)], strict=False):
        length, number, copies, sequence, offset = row
        for k in range((following[1] if following[0] == length else counts[length]) - number):
            found[sequence + k // copies].append((offset + k % copies * length, length))
    return found


def test_packing_plans_fill_sequences_without_gaps():
    pick = random.Random(3)
    for _ in range(1000):
        capacity = pick.choice([6, 10, 17, 60])
        counts = {pick.randrange(1, capacity + 1): pick.randrange(1, 30) for _ in range(pick.randrange(9))}
        found = filled(counts, capacity)
        assert sorted(found) == list(range(len(found)))
        assert Counter(length for parts in found.values() for _, length in parts) == counts
        for parts in found.values():
            ends = [0, *itertools.accumulate(length for _, length in sorted(parts))]
            assert [offset for offset, _ in sorted(parts)] == ends[:-1]
            assert ends[-1] <= capacity


def test_large_pieces_take_the_partner_that_fits():
    assert len(filled({60: 2, 40: 2, 55: 1, 45: 1, 50: 6}, 100)) == 6


def test_packed_ids_are_those_of_the_texts(spark, tokenizer):
    texts = [None, "", "short text", *("Many more words, " * k for k in range(40)), "word " * 5000, "word " * 5000]
    docs = spark.createDataFrame([(k, text, k) for k, text in enumerate(texts)], "doc_id long, text string, length long")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(pack_documents(docs.repartition(4), tokenizer, 0, capacity=64).collect()):
        assert len(row.ids) == 4 * row.length
        assert row.start == sum(len(ids) // 4 for ids in pieces[row.doc_id])
        pieces[row.doc_id].append(row.ids)
        sequences[row.sequence_id].append((row.offset, row.length))
    plain = Tokenizer.from_str(tokenizer)
    for k, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(pieces[k]), "<u4").tolist() == ids
    total = sum(length for parts in sequences.values() for _, length in parts)
    assert len(sequences) <= -(-total // 64) + 1
    assert pack_documents(docs.limit(0), tokenizer, 0).count() == 0
