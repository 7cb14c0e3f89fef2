"""Corpus operators that judge each text by itself, against plain Python versions of their rules."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditmart.llm.benchmark_overlap import benchmark_overlap, split_words
from creditmart.llm.elias_fano import EliasFano
from creditmart.llm.jobs import tokenizer_json
from creditmart.llm.license_notices import find_license_notices
from creditmart.llm.line_cleaning import clean_lines
from creditmart.llm.token_files import WordEncoder, read_document_ids, read_token_index, write_token_files

SCHEMA = "doc_id long, text string, ids string, n_words string"
# Texts made up for these tests: NULL, empty, blank, repeated rows, one very long text.
ODD = [None, "", " \n\t ", "one", "one", "Été à Paris.\x0bligne deux\n\nligne deux", "a b c d e a b c d e f", "x " * 30_000]


def table(spark, texts):
    """Texts as a table that also has columns named like the operators' own."""
    return spark.createDataFrame([(k, text, "own", "own") for k, text in enumerate(texts)], SCHEMA)


def test_license_names_and_misspelt_notices(spark):
    texts = [
        *ODD,
        "The MIT-License, or the mit license mit license.",
        "submit license; mit licenses",
        "Released undr the MIT Licence.",
        "This is under the GNU General\nPublic License.",
    ]
    rows = {r.doc_id: r for r in find_license_notices(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    named = {k: [x.first_word for x in r.found if x.named] for k, r in rows.items()}
    at = len(ODD)
    assert named[at] == [1, 5, 7]
    assert named[at + 1] == []
    assert [(x.label, x.edits > 0) for x in rows[at + 2].found] == [("mit", True)]
    assert {(x.label, x.first_word, x.end_word) for x in rows[at + 3].found} == {("gpl", 4, 8), ("gpl", 5, 8)}
    assert all(not rows[k].found for k in range(at))
    assert find_license_notices(table(spark, ["x"]).limit(0)).count() == 0


def test_creative_commons_variants_and_notices_back_to_back(spark):
    texts = [
        "Licensed under CC BY 4.0.",
        "Licenced under CC-BY-SA 4.0",
        "licensed under cc by-nc 4.0",
        "licensed under CC BY",
        "Released into the public domain. " * 5,
        "licensed under cc by " * 3,
    ]
    rows = {r.doc_id: [(x.label, x.first_word, x.end_word) for x in r.found] for r in find_license_notices(table(spark, texts)).collect()}
    assert [rows[k] for k in range(4)] == [[("cc by", 0, 4)], [("cc by sa", 0, 5)], [("cc by nc", 0, 5)], [("cc by", 0, 4)]]
    assert rows[4] == [("public domain", 5 * k, 5 * k + 5) for k in range(5)]
    assert rows[5] == [("cc by", 4 * k, 4 * k + 4) for k in range(3)]


def test_benchmark_runs_match_a_plain_search(spark):
    items = ["one two three four five six", "five six", "zig", None, "", "three four five six one two"]
    texts = [*ODD, "Zig zag one, two three four!", "one two three four five six one two three", "five six five six", "two three four five"]
    benchmark = spark.createDataFrame([(k + 8, x, "own") for k, x in enumerate(items)], "item_id long, text string, items string")
    rows = {r.doc_id: r for r in benchmark_overlap(table(spark, texts), benchmark, window=4).collect()}
    patterns = []
    for k, item in enumerate(items):
        words = split_words(item)
        size = min(4, len(words))
        patterns += [(words[i : i + size], str(k + 8)) for i in range(len(words) - size + 1) if size]
    for k, text in enumerate(texts[: len(ODD) - 1] + texts[len(ODD) :]):
        k = k if k < len(ODD) - 1 else k + 1
        words, hit, found = split_words(text), set(), set()
        for pattern, item in patterns:
            for i in range(len(words) - len(pattern) + 1):
                if words[i : i + len(pattern)] == pattern:
                    hit.update(range(i, i + len(pattern)))
                    found.add(item)
        assert (rows[k].n_words, rows[k].n_hit, rows[k]["items"]) == (len(words), len(hit), sorted(found)), text
    assert benchmark_overlap(table(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_benchmarks_of_several_blocks_keep_rows_apart(spark, monkeypatch):
    """Rows share a doc_id, or have none, and have equally many words."""
    monkeypatch.setattr("creditmart.llm.benchmark_overlap.BLOCK_BYTES", 10)
    benchmark = spark.createDataFrame([(k, x) for k, x in enumerate(["one two three", "four five six", "seven eight"])], "item_id int, text string")
    texts = ["one two three", "four five six", "seven eight nine", "zig zag zog"]
    docs = spark.createDataFrame([(key, text) for key in (7, None) for text in texts], "doc_id long, text string")
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, benchmark, window=4).collect()]
    wanted = [(key, 3, *x) for key in (7, None) for x in ((3, ["0"]), (3, ["1"]), (2, ["2"]), (0, []))]
    assert sorted(rows, key=str) == sorted(wanted, key=str)


def test_license_names_in_a_very_long_text(spark):
    text = "mit license, licensed under cc by. " * 20_000
    row = find_license_notices(table(spark, [text])).first()
    assert [x.first_word for x in row.found if x.named] == list(range(0, 120_000, 6))
    assert {(x.first_word % 6, x.end_word - x.first_word) for x in row.found if x.label == "cc by"} == {(2, 4)}


def test_line_cleaning_leaves_columns_with_its_own_working_names(spark):
    docs = table(spark, ODD).withColumnsRenamed({"ids": "_words", "n_words": "_lines"}).selectExpr("*", "doc_id as c0", "doc_id as _runs")
    rows = clean_lines(docs).collect()
    assert len(rows) == len(ODD)
    assert all((r["_words"], r["_lines"], r.c0, r["_runs"]) == ("own", "own", r.doc_id, r.doc_id) for r in rows)


def test_line_cleaning_measures(spark):
    texts = [*ODD, "home | news | about | contact\n" + "plain words make a plain sentence here. " * 3, "# * % & | < > $ #\n" * 12]
    rows = {r.doc_id: r for r in clean_lines(table(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        got = rows[k]
        assert (got.n_words, got.n_repeat_words, got.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert got.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (got.kept and got.base_failed)
    assert clean_lines(table(spark, ["x"]).limit(0)).count() == 0


def test_line_cleaning_keeps_prose_and_drops_menus(spark):
    words = "river stone cloud market window garden letter bridge candle forest harbour music".split()
    prose = "\n".join(f"Today the {a} near our {b} looked {a[:3]}like to {c}." for a, b, c in zip(words, words[3:], words[5:]))
    menu = "\n".join(f"home{k} | news{k} | about{k} | contact{k} | shop{k}" for k in range(8))
    kept = {r.doc_id: (r.kept, r.clean_text) for r in clean_lines(table(spark, [prose, menu, prose + "\n" + "LOUD WORDS IN ALL OF THIS LINE"])).collect()}
    assert kept[0] == (True, prose)
    assert not kept[1][0]
    assert kept[2] == (True, prose)


def test_line_cleaning_keeps_scripts_without_case_and_long_lines_with_a_stock_phrase(spark):
    """Made-up sentences; one names an organisation in capitals."""
    arabic = "ذهب الولد إلى المدرسة صباح اليوم مع أخته الصغيرة.\nقرأت منظمة UNESCO كتابا جديدا عن تاريخ المدينة القديمة."
    hindi = "आज सुबह बच्चे नदी के पास खेलने गए थे।\nशाम को सब लोग घर लौटकर खाना खाने लगे।"
    korean = "오늘 아침 우리는 강가에서 오래 산책을 했다.\n저녁에는 친구들과 함께 따뜻한 국을 먹었다."
    guide = "To open the map, click here with the left button, then wait until every street of the old town has been drawn."
    texts = [arabic, hindi, korean, guide, guide + "\nPlease click here now!\nTHIS LINE IS VERY LOUD"]
    kept = {r.doc_id: (r.kept, r.clean_text) for r in clean_lines(table(spark, texts)).collect()}
    assert [kept[k] for k in range(4)] == [(True, text) for text in texts[:4]]
    assert kept[4] == (True, guide)


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_json()


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    texts = [*ODD, "It's 3.5 km, isn't it? Straße ÉCOLE ǅ 日本語 (ok)."]
    write_token_files(table(spark, texts), str(tmp_path / "tokens"), tokenizer, 2)
    plain, start = Tokenizer.from_str(tokenizer), 0
    rows = {r.doc_id: r for r in read_token_index(spark, str(tmp_path / "tokens")).collect()}
    for k, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[k].start, rows[k].n_tokens, rows[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    block = next(r.asDict() for r in spark.read.parquet(str(tmp_path / "tokens")).collect() if 3 in r.doc_ids)
    assert read_document_ids(block, block["doc_ids"].index(3)).tolist() == [*plain.encode("one").ids, 2]
    write_token_files(table(spark, texts).limit(0), str(tmp_path / "none"), tokenizer, 2)
    assert read_token_index(spark, str(tmp_path / "none")).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aAeéİ.,;!*#'s t0²ª\n\x85(<|>"), st.characters(codec="utf-8")), max_size=30))
def test_word_by_word_encoding_equals_whole_texts(tokenizer, text):
    encoder = test_word_by_word_encoding_equals_whole_texts.__dict__.setdefault("encoder", WordEncoder(tokenizer, np.dtype("<u2")))
    assert np.frombuffer(encoder.encode(text), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 1 << 20), max_size=700).map(sorted))
def test_elias_fano_gives_all_values_back(values):
    code = EliasFano.encode(np.array(values, np.int64))
    assert code.decode().tolist() == values
    assert [code.select(k) for k in range(len(values))] == values


def test_line_cleaning_keeps_paragraphs_and_drops_later_copies_of_lines(spark):
    first, second, third = (f"The {x} stood by the old river for many years." for x in ("mill", "tower", "bridge"))
    texts = [
        f"{first}\n{second}\n\n{third}",
        f"\n \n{first}\n \t\n\n{second}\n{first}\n\n{first}\n\n  {third}\n\n",
        f"{first}\n\nHOME | NEWS | ABOUT\n\n{second}\n{third}",
    ]
    cleaned = {r.doc_id: (r.n_dup_lines, r.clean_text) for r in clean_lines(table(spark, texts)).collect()}
    assert cleaned == {
        0: (0, texts[0]),
        1: (2, f"{first}\n\n{second}\n\n  {third}"),
        2: (0, f"{first}\n\n{second}\n{third}"),
    }
