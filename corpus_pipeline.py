"""Prepare the ``documents`` table for training, from raw texts to token files.

Each stage takes what its predecessor kept. ``run`` writes every stage's result as Parquet and reads
it back, so no plan grows with the number of stages. A run that is given the folder of an earlier,
interrupted one goes on after the last stage that was finished there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.llm.benchmark_overlap import benchmark_overlap
from creditmart.llm.jobs import END_ID, tokenizer_json
from creditmart.llm.line_cleaning import clean_lines
from creditmart.llm.near_copies import near_copy_groups
from creditmart.llm.source_mixing import mix_sources
from creditmart.llm.token_files import read_token_index, write_token_files
from creditmart.sources.storage import path_exists
from creditmart.sources.workspace import scratch_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that are not prose, and documents that are poor or lose too much text that way."""
    kept = clean_lines(docs).where("kept")
    return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(*COLUMNS)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies: the one with the smallest doc_id."""
    groups = near_copy_groups(docs, shingle=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*COLUMNS)


def benchmark_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words or more in a row of a benchmark item."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"), window=10)
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put all documents in an order in which every source keeps to its target weight."""
    return mix_sources(docs).orderBy("position", "doc_id").select(*COLUMNS)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Store the token ids in the order that ``docs`` has in its files; return the index of them.

    ``docs`` must come straight from files. Spark numbers the files of a sorted table in its order.
    """
    path = scratch_folder(spark, "corpus-tokens")
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    write_token_files(docs, path, tokenizer_json(), END_ID, order=(part, "_metadata.file_name", "_metadata.row_index"))
    return read_token_index(spark, path)


STAGES = [
    ("quality rules", quality_rules),
    ("near-copies", near_copies),
    ("benchmark removal", benchmark_removal),
    ("source weights", source_weights),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; returns the last stage's result.

    The stages' results go to ``folder``, by default a new one under the session's checkpoint folder.
    Stages that have finished in it are not run again.
    """
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = folder or scratch_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        attempt = 0
        while path_exists(spark, path := f"{folder}/{number}-{attempt}") and not path_exists(spark, f"{path}/_SUCCESS"):
            attempt += 1  # what an interrupted run left stays as it is
        if not path_exists(spark, path):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
