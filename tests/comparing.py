"""Order-insensitive comparison of a Spark result with a DuckDB result of the same SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

FEEDS = ("lms_loan_daily", "feature_clickstream", "features_attributes", "features_financials")


def normal(value):
    """A comparable, sortable form of one cell: floats to 9 significant digits, dates as text."""
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, int(value))
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return (2, float(value))
    if isinstance(value, float) or hasattr(value, "dtype"):
        number = float(value)
        if math.isnan(number):
            return (3, "nan")
        return (2, float(f"{number:.9g}"))
    if isinstance(value, (dt.date, dt.datetime)):
        return (4, value.isoformat()[:10])
    if isinstance(value, (list, tuple)):
        return (5, tuple(normal(v) for v in value))
    return (6, str(value))


def spark_rows(df: DataFrame) -> list[tuple]:
    return sorted(tuple(normal(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for feed in FEEDS:
        path = os.path.join(source_dir, f"{feed}.parquet")
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    rows = sorted(tuple(normal(v) for v in row) for row in result.fetchall())
    return names, rows
