"""Corpus operators that compare texts with each other or learn from them."""

from __future__ import annotations

import math
import random
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from creditmart.llm import toxicity, word_languages
from creditmart.llm.components import connected_components
from creditmart.llm.near_copies import _FUNCTIONS, BANDS, ESTIMATE_MARGIN, ROWS, near_copy_groups
from creditmart.llm.repeated_passages import remove_repeated_passages
from creditmart.llm.source_mixing import mix_sources, schedule, turns
from creditmart.llm.text_likelihood import text_likelihood

SCHEMA = "doc_id long, text string, source string, id string, key string"


def table(spark, texts, sources=None):
    """Made-up texts as a table that also has columns named like the operators' own."""
    sources = sources or ["s"] * len(texts)
    return spark.createDataFrame([(k, text, s, "own", "own") for k, (text, s) in enumerate(zip(texts, sources, strict=True))], SCHEMA)


def made_up_text(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(words)]


def test_passages_go_from_later_documents_only(spark):
    passage, pick = made_up_text(0, 14), random.Random(5)
    texts = [None, "", " ".join(passage[:9])]
    for k in range(40):
        text = made_up_text(k + 1, pick.randrange(0, 40))
        if k % 3 == 0:
            at = pick.randrange(len(text) + 1)
            text[at:at] = passage[pick.randrange(3) :]
        texts.append(" ".join(text))
    texts.append(texts[5] + "  " + texts[5])
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts), window=10).collect()}
    seen: set[tuple] = set()
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(words[i : i + 10]) for i in range(len(words) - 9)]
        gone = {j for i, run in enumerate(runs) if run in seen for j in range(i, i + 10)}
        seen.update(runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (rows[k].n_words, rows[k].n_removed, rows[k].kept_text) == (len(words), len(gone), kept)
    assert remove_repeated_passages(table(spark, texts).limit(0)).count() == 0


def test_a_full_sketch_changes_nothing(spark):
    texts = [" ".join(made_up_text(k % 7, 30)) for k in range(20)]
    wide, narrow = (sorted(remove_repeated_passages(table(spark, texts), 10, cells=c).collect()) for c in (1 << 20, 1 << 10))
    assert wide == narrow


def test_near_copy_groups_equal_all_pairs(spark):
    pick, texts = random.Random(3), [None, None, "", "one", "one", "ONE", "two words", "two words"]
    for group in range(6):
        base = made_up_text(group, 60)
        for _ in range(12):
            text = list(base)
            for _ in range(pick.randrange(5)):
                text[pick.randrange(60)] = "edit" + str(pick.randrange(99))
            texts.append(" ".join(text))
    got = {r.doc_id: r.component_id for r in near_copy_groups(table(spark, texts), shingle=2).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert [got[k] for k in range(len(texts))] == root
    assert near_copy_groups(table(spark, texts).limit(0)).count() == 0


def test_estimates_lose_no_more_pairs_than_band_keys():
    """At the wanted similarity, where both lose most."""
    wanted = 0.8
    unequal = 0.75 * (1 - wanted)  # two-bit minima are also equal by chance
    lost = sum(
        math.comb(_FUNCTIONS, k) * unequal**k * (1 - unequal) ** (_FUNCTIONS - k)
        for k in range(_FUNCTIONS + 1)
        if (1 - k / _FUNCTIONS - 0.25) / 0.75 < wanted - ESTIMATE_MARGIN
    )
    assert lost < (1 - wanted**ROWS) ** BANDS


def test_groups_are_complete_after_rounds_with_single_partners(spark):
    """Rounds that compare each text with one partner only must end with every pair covered."""
    base = made_up_text(1, 80)
    texts = [" ".join([*base[:k], f"e{k}", *base[k + 1 :]]) for k in range(70)]
    groups = near_copy_groups(table(spark, texts), shingle=2)
    assert groups.select("component_id").distinct().count() == 1


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (200, 100)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(rows) == {k: 1 for k in range(2, 31)} | {k: 100 for k in [*range(101, 140), 200]}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_schedule_stays_within_a_block_of_the_weights():
    """Over many thousand slots, also for weights that are no round fractions."""
    for weights in ({"a": 0.9, "b": 0.1}, {"a": 0.5, "b": 0.31, "c": 0.17, "d": 0.02}, {k: (k + 1) ** 0.5 for k in range(7)}):
        total, seen = math.fsum(weights.values()), dict.fromkeys(weights, 0)
        for slot, name in enumerate(islice(turns(dict.fromkeys(weights, 10**6), weights), 20_000), 1):
            seen[name] += 1
            assert all(abs(seen[x] - weights[x] / total * slot) < 1 for x in weights)


def test_schedule_has_every_slot_once():
    rows = list(schedule({"a": 3000, "b": 10, "c": 0, None: 1500}, {"a": 2, "b": 1, "c": 1, None: 0.5}))
    assert sorted(slot for _, _, slots in rows for slot in slots) == list(range(4510))
    assert [(number, len(slots)) for name, number, slots in rows if name == "a"] == [(0, 1024), (1, 1024), (2, 952)]


def test_mixture_places_every_document_once(spark):
    texts = [None, "", *("x" * (k % 50) for k in range(300))]
    sources = [None, "s1", *("hot" if k % 3 else f"s{k % 4}" for k in range(300))]
    mixed = mix_sources(table(spark, texts, sources), {"hot": 1.0, "s0": 1.0}, block_chars=64).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(302))
    full = [r.position for r in mixed if r.text]
    assert len(set(full)) == len(full)
    assert mix_sources(table(spark, texts, sources).limit(0)).count() == 0


def test_factorization_machine_learns_a_pair_that_no_single_word_gives_away():
    """Made-up labels: 1 where both of two words occur, which also occur alone."""
    pick, texts, labels = random.Random(2), [], []
    for k in range(1200):
        first, second = pick.random() < 0.5, pick.random() < 0.5
        texts.append(" ".join([*made_up_text(k, 20), *["lout"] * first, *["group"] * second]))
        labels.append(float(first and second))
    model = toxicity.fit(pa.array(texts[:900]), np.array(labels[:900]))
    terms, doc = toxicity.hashed_terms(pa.array(texts[900:]))
    margins, _ = model.margins(*model.pairs(terms, doc, model.numbering()), 300)
    assert ((margins > 0) == np.array(labels[900:])).mean() > 0.97


def test_factorization_machine_finds_pairs_of_words_that_say_nothing_alone():
    """Made-up labels: 1 where exactly one of two words occurs, so that neither tells by itself."""
    pick, texts, labels = random.Random(2), [], []
    for k in range(2500):
        first, second = pick.random() < 0.5, pick.random() < 0.5
        texts.append(" ".join([*made_up_text(k, 20), *["lout"] * first, *["group"] * second]))
        labels.append(float(first != second))
    model = toxicity.fit(pa.array(texts[:2000]), np.array(labels[:2000]))
    terms, doc = toxicity.hashed_terms(pa.array(texts[2000:]))
    margins, _ = model.margins(*model.pairs(terms, doc, model.numbering()), 500)
    assert ((margins > 0) == np.array(labels[2000:])).mean() > 0.97


def test_toxicity_of_odd_rows(spark):
    model = toxicity.fit(pa.array([], pa.string()), np.zeros(0))
    docs = table(spark, [None, "", "x"])
    assert {round(r.score, 6) for r in toxicity.score_toxicity(docs, model).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_languages_switch_within_a_text(spark):
    """Two made-up languages with their own syllables."""
    pick = random.Random(4)
    speak = lambda kind, n: " ".join("".join(pick.choice(kind) for _ in range(3)) for _ in range(n))
    one, two = ("tha", "ing", "wo"), ("eau", "qué", "lle")
    texts = [speak(kind, 60) for _ in range(40) for kind in (one, two)]
    model = word_languages.fit(pa.array(texts), ["aa", "bb"] * 40)
    mixed = table(spark, [speak(one, 20) + " " + speak(two, 90), None, "12 34", "", "..."])
    rows = {r.doc_id: r for r in word_languages.label_languages(mixed, model).collect()}
    assert [(r.lang, r.first_word, r.end_word) for r in rows[0].runs] == [("aa", 0, 20), ("bb", 20, 110)]
    assert rows[0].lang_pred == "bb"
    assert all(rows[k].lang_pred == "und" and rows[k].score == 0 for k in range(1, 5))


def test_likelihood_against_plain_counts(spark):
    texts = [None, "", *(" ".join(made_up_text(k % 9, 30)) + " Common words" for k in range(30))]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in text_likelihood(docs, F.col("doc_id") % 9 != 4).collect()}
    counts: dict = {}
    for k, text in enumerate(texts):
        if k % 9 != 4:
            for word in [*(text or "").lower().split(), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for k, text in enumerate(texts):
        words = [*(text or "").lower().split(), None]
        base = sum(math.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9)
        assert rows[k].score < 0
    assert text_likelihood(docs, F.lit(False)).where("n_known > 0").count() == 0
    assert text_likelihood(docs.limit(0), F.lit(True)).count() == 0


def test_likelihood_knows_texts_that_the_corpus_has_twice(spark):
    texts = [" ".join(made_up_text(k, 200)) for k in range(60)]
    docs = table(spark, [*texts, *texts[:20]])
    learn = F.col("doc_id") % 5 != 1
    bits = {r.doc_id: r.bits_per_byte for r in text_likelihood(docs, learn).collect()}
    # Of copies 0 to 19 and 60 to 79, those count whose twin is a training text.
    twice = [bits[k] for k in range(80) if (k < 20 or k >= 60) and ((k + 60) % 80 if k < 20 else k - 60) % 5 != 1]
    once = [bits[k] for k in range(20, 60)]
    assert max(twice) < 0.6 * min(once)


def test_languages_without_a_labelled_text(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    model = word_languages.fit_on_sample(docs)
    assert {r.lang_pred for r in word_languages.label_languages(docs, model).collect()} == {"und"}


def test_mixture_leaves_columns_with_its_own_working_names(spark):
    rows = [(k, "some text" * k, "a", k, k) for k in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size long, c1 long")
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "slot", "position"]
    assert sorted(tuple(r)[:5] for r in mixed.collect()) == rows
