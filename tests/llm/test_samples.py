"""Samples that models are fitted to, on made-up texts with many copies and long texts."""

from __future__ import annotations

from creditmart.llm.samples import distinct_sample_each, labelled_sample


def test_copies_take_one_place_of_a_sample(spark):
    rows = [(f"text {k % 7}" if k % 50 == 0 else "copy", k % 2) for k in range(2000)] + [(None, 1)] * 3
    table = spark.createDataFrame(rows, "text string, label int")
    each = distinct_sample_each(table.where("text is not null"), "label", 100, 300).collect()
    assert sorted(map(tuple, each)) == sorted({x for x in rows if x[0]})


def test_long_texts_are_sampled_from_all_over(spark):
    long = " ".join(f"w{k}" for k in range(5000))
    table = spark.createDataFrame([(long, "aa"), ("short text", "aa")], "text string, lang string")
    texts = sorted((r.text for r in distinct_sample_each(table, "lang", 10, 300).collect()), key=len)
    places = [int(word[1:]) for word in texts[1].split()]
    assert texts[0] == "short text"
    assert len(places) == 300
    assert {k // 500 for k in places} == set(range(10))


def test_labelled_sample_has_each_text_and_label_once(spark):
    docs = spark.createDataFrame([(k, f"text {k % 7}" if k % 9 else None) for k in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2 if k % 5 else None) for k in range(0, 300, 3)], "doc_id long, label int")
    expected = {(f"text {k % 7}" if k % 9 else None, k % 2) for k in range(0, 200, 3) if k % 5}
    assert sorted(map(tuple, labelled_sample(docs, labels, 1000).collect()), key=str) == sorted(expected, key=str)
    assert labelled_sample(docs, labels, 4).count() == 4
