"""Connected components of a set of links, by alternating star contraction.

Each pass points the larger neighbours of every node at its smallest neighbour, then the smaller
ones. Links end as one star per component, around its smallest node. Nothing but the two ends of a
link is ever shuffled, no node's links meet in one place, and the driver sees two numbers a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart.sources.workspace import scratch_folder


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with ``low``, the smallest node among a and all of its neighbours."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(lowest, "a").withColumn("low", F.least("a", "low"))


def _star_pass(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _smallest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    down = large.distinct()
    small = _smallest_neighbour(down)
    return (
        small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .unionByName(small.select("a", F.col("low").alias("b")))
        .where("a > b")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b``; their order, repeats and self-links do not matter, and
    links with a NULL end are ignored. Returns (``a``, ``b``): one row per node that is not the
    smallest of its component, with that smallest node as ``b``. No links give no rows.
    """
    spark = links.sparkSession
    folder = scratch_folder(spark, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, step = None, 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links
        before, step = state, step + 1
        links = _star_pass(links)
