"""Named corpus jobs over a folder of tables: ``documents``, ``benchmark`` and ``labels``.

Every job reads its tables whole, applies one operator with production settings and returns one row
per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm import toxicity, word_languages
from creditmart.llm.benchmark_overlap import benchmark_overlap
from creditmart.llm.license_notices import find_license_notices
from creditmart.llm.line_cleaning import clean_lines
from creditmart.llm.near_copies import near_copy_groups
from creditmart.llm.repeated_passages import remove_repeated_passages
from creditmart.llm.sequence_packing import pack_documents
from creditmart.llm.source_mixing import mix_sources
from creditmart.llm.text_likelihood import text_likelihood
from creditmart.llm.token_files import read_token_index, write_token_files
from creditmart.sources.workspace import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Ends a document inside a packed sequence.
SEPARATOR_ID = 0


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, fixed by the document's id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that each document names or quotes, misspelt notices included."""
    found = find_license_notices(_table(spark, source_dir, "documents"))
    named = F.filter("found", lambda x: x["named"])
    starts = F.transform(named, lambda x: x["first_word"].cast("long"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")
    certainty = F.transform("found", lambda x: 1.0 / (1 + x["edits"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(certainty), F.lit(0.0)).cast("double").alias("score"),
    )


def passage_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier document has."""
    left = remove_repeated_passages(_table(spark, source_dir, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main language of each document, from a model that never saw a fifth of them."""
    docs = _table(spark, source_dir, "documents")
    model = word_languages.fit_on_sample(docs.where(_fold() != 0))
    found = word_languages.label_languages(docs, model)
    return found.select("doc_id", (_fold() == 0).alias("held_out"), "lang_pred", "score", F.size("runs").alias("n_runs"))


def near_copy_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near-copies of each document, by two-word shingles, and the one to keep."""
    groups = near_copy_groups(_table(spark, source_dir, "documents"), shingle=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic, from labels of four fifths of the labelled ones."""
    docs = _table(spark, source_dir, "documents")
    labels = _table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit_on_sample(docs, labels.where(_fold() != 0))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select(
        "doc_id", (_fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def likelihood_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of each document under a language model of four fifths of the corpus."""
    docs = _table(spark, source_dir, "documents")
    scores = text_likelihood(docs, _fold() != 1)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    return scores.select("doc_id", (_fold() == 1).alias("held_out"), *columns)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures and verdict of each document after line-by-line cleaning."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return clean_lines(_table(spark, source_dir, "documents")).select("doc_id", *columns)


def token_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place and checksum of each document in a stored token corpus, read back from its files."""
    path = scratch_folder(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), path, tokenizer_json(), END_ID)
    return read_token_index(spark, path)


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document in a mixture where large sources weigh less than their size."""
    return mix_sources(_table(spark, source_dir, "documents")).select("doc_id", "source", "slot", "position")


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that stand in ten-word runs of a benchmark item."""
    found = benchmark_overlap(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place and checksum of every piece of a document in training sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, source_dir, "documents"), tokenizer_json(), SEPARATOR_ID, capacity=2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
