"""Samples of distinct texts for models that are fitted on the driver.

Texts are taken by the order of their hash, so a sample does not depend on how a table is stored.
Copies share their hash, so they are counted once before any limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCHES = 10


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``rows`` distinct (text, label) pairs at most, for labels that name documents by ``doc_id``.

    Only ids and hashes are joined and sorted; the texts chosen are then picked where they lie.
    """
    at = F.xxhash64("text").alias("_at")
    known = labels.where("label is not null").select("doc_id", "label")
    pairs = docs.select("doc_id", at).join(known, "doc_id").groupBy("_at", "label").agg(F.min("doc_id").alias("doc_id"))
    chosen = pairs.orderBy("_at", "label").limit(rows)
    found = docs.select("doc_id", "text", at).join(F.broadcast(chosen), ["doc_id", "_at"])
    return found.select("_at", "text", "label").distinct().orderBy("_at", "label").drop("_at")


def distinct_sample_each(texts: DataFrame, label: str, rows: int, words: int) -> DataFrame:
    """``rows`` distinct texts at most for each value of ``label``, cut by ``stretches``."""
    hashed = texts.select("text", label, F.xxhash64("text").alias("_at"))
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_at"))
    chosen = hashed.select(label, "_at").distinct().withColumn("_rank", rank).where(F.col("_rank") <= rows)
    found = hashed.join(F.broadcast(chosen), [label, "_at"], "left_semi")
    return found.select(stretches("text", words).alias("text"), label, "_at").distinct().orderBy(label, "_at").drop("_at")


def stretches(text: str, words: int) -> Column:
    """The whole text, or of a longer one about ``words`` words: a stretch from each tenth of it.

    Where a stretch begins in its tenth is drawn by a hash, so no part of a text is always left out.
    """
    every = F.split(text, r"\s+")
    tenth, length = F.floor(F.size(every) / STRETCHES), words // STRETCHES

    def stretch(k: Column) -> Column:
        start = k * tenth + F.pmod(F.xxhash64(F.col(text), k), F.greatest(tenth - length + 1, F.lit(1)))
        return F.slice(every, (start + 1).cast("int"), F.lit(length))

    parts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), stretch))
    return F.array_join(F.when(F.size(every) <= words, every).otherwise(parts), " ")
