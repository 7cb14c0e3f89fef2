"""Raw feed readers. Every feed is read once, by header name, with every column as text.

No type inference runs: inference is an extra pass over the data and would retype values that the
typed layer must see as received. Typing happens once, in the silver transforms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmart.schemas import FEED_COLUMNS

# CSV dialect for raw text: quotes are doubled inside quoted fields, values are never trimmed,
# NULL is written as an unquoted empty field and empty text as a quoted empty field ("").
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
}
# Reading the same dialect. Spark turns any field equal to ``nullValue`` into NULL, quoted or not,
# so ``nullValue`` must not be empty text: an unquoted empty field is handed over as the marker
# (and becomes NULL) while a quoted empty field stays empty text. The marker is one NUL character,
# so the only text that cannot survive a round trip is a value that is exactly that character.
CSV_OPTIONS = {
    **{key: value for key, value in CSV_WRITE_OPTIONS.items() if key != "emptyValue"},
    "nullValue": "\u0000",
}


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` by name, each cast to text, in the given order."""
    return df.select(*[F.col(f"`{name}`").cast("string").alias(name) for name in columns])


def csv_scan(spark: SparkSession, path: str, infer: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a header CSV; columns are text unless ``infer`` asks for an inference pass.

    Quoted fields may hold line breaks, so one task reads a whole file. Pass ``multi_line=False`` for
    exports without any; then several tasks share a large file.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line)
    if infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet dataset."""
    return spark.read.parquet(path)


def read_feed(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    fmt: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """A raw feed with an all-text schema, columns picked by name in the given order.

    ``multi_line`` says whether fields of a CSV feed may hold line breaks (see ``csv_scan``).
    """
    raw = csv_scan(spark, path, multi_line=multi_line) if fmt == "csv" else spark.read.format(fmt).load(path)
    return as_text(raw, columns)


def feed_path(source_dir: str, feed: str, fmt: str = "parquet") -> str:
    """Where a feed export lives in a source folder: ``<source_dir>/<feed>.<fmt>``."""
    return f"{source_dir.rstrip('/')}/{feed}.{fmt}"


def read_source(
    spark: SparkSession, source_dir: str, feed: str, fmt: str = "parquet", multi_line: bool = True
) -> DataFrame:
    """One of the four known feeds from a source folder, as text in its known column order."""
    return read_feed(spark, feed_path(source_dir, feed, fmt), FEED_COLUMNS[feed], fmt, multi_line)


def read_sources(
    spark: SparkSession, source_dir: str, feeds: Sequence[str], fmt: str = "parquet", multi_line: bool = True
) -> dict[str, DataFrame]:
    """Several feeds from one source folder, keyed by feed name."""
    return {feed: read_source(spark, source_dir, feed, fmt, multi_line) for feed in feeds}
