"""Each stage of the corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import pytest

import corpus_pipeline as pipeline

WORDS = "river stone cloud market window garden letter bridge candle forest harbour music paper valley winter summer".split()


def prose(seed: int) -> str:
    """Made-up sentences of which no two seeds share many words in a row."""
    pick = lambda k: WORDS[(seed * 7 + k * (seed + 3)) % len(WORDS)] + str(seed * 31 + k)
    return "\n".join(f"Today the {pick(k)} near our {pick(k + 1)} looked like {pick(k + 2)} to {pick(k + 3)}." for k in range(0, 40, 4))


@pytest.fixture()
def folder(spark, tmp_path):
    items = [("b1", "what is the " + " ".join(f"odd{k}" for k in range(12))), ("b2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def documents(spark, texts, source="s"):
    rows = [(k, text, "en", source, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_quality_rules_keep_prose_only(spark, folder):
    docs = documents(spark, [prose(1), None, "", "home | news | about | shop\n" * 9, prose(2) + "\nLOUD WORDS IN ALL OF THIS LINE", prose(1)])
    kept = pipeline.quality_rules(spark, docs, folder)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {0: prose(1), 4: prose(2), 5: prose(1)}


def test_near_copies_keep_the_first_of_each_group(spark, folder):
    docs = documents(spark, [prose(1), prose(2), prose(1) + " More.", None, None, prose(2), ""])
    kept = pipeline.near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3, 4, 6]


def test_benchmark_removal_drops_documents_with_a_passage(spark, folder):
    passage = " ".join(f"odd{k}" for k in range(12))
    docs = documents(spark, [prose(1), f"{prose(2)} {passage.upper()}", None, " ".join(passage.split()[:9])])
    assert sorted(r.doc_id for r in pipeline.benchmark_removal(spark, docs, folder).collect()) == [0, 2, 3]


def test_source_weights_place_every_document_once(spark, folder):
    docs = documents(spark, [prose(1), None, "", prose(1)]).unionByName(documents(spark, [prose(3)], None))
    mixed = pipeline.source_weights(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_all_stages_take_an_empty_table(spark, folder):
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).count() == 0


def test_a_run_goes_on_after_the_last_finished_stage(spark, folder, monkeypatch):
    documents(spark, [prose(1), prose(2), prose(1)]).write.parquet(f"{folder}/documents.parquet")
    calls = []

    def stage(name):
        def work(spark, docs, sf_dir):
            calls.append(name)
            if name == "second" and calls.count(name) == 1:
                spark.range(1).write.parquet(f"{folder}/run/1-0/left")
                raise RuntimeError("made up: the run is interrupted")
            return docs.where(f"doc_id != {len(name)}")

        return name, work

    monkeypatch.setattr(pipeline, "STAGES", [stage("1"), stage("second")])
    with pytest.raises(RuntimeError):
        pipeline.run(spark, folder, f"{folder}/run")
    assert sorted(r.doc_id for r in pipeline.run(spark, folder, f"{folder}/run").collect()) == [0, 2]
    assert calls == ["1", "second", "second"]
