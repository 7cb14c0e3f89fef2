"""Month calendars for monthly snapshot tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or ``YYYY-MM-DD`` text; other text raises ``ValueError`` before any work."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    found = dt.datetime.strptime(value, "%Y-%m-%d").date()
    if found.isoformat() != value:
        raise ValueError(f"{value!r} is not a date written as YYYY-MM-DD")
    return found


def month_starts(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """First-of-month dates from the start's month through ``end``, inclusive.

    A mid-month start rounds down to its month; the list is empty when that is after ``end``.
    These are run parameters, bounded by the range, not data.
    """
    first = as_date(start).replace(day=1)
    last = as_date(end)
    months = []
    while first <= last:
        months.append(first)
        first = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return months


def month_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """``month_starts`` as a one-column ``snapshot_date`` DataFrame built by Spark."""
    first = as_date(start).replace(day=1)
    last = as_date(end)
    if first > last:
        return spark.range(0).select(F.lit(first).alias("snapshot_date"))
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))
        ).alias("snapshot_date")
    )


def month_keys(months: list[dt.date]) -> list[str]:
    """The canonical ``YYYY-MM-DD`` text of each month, as raw feeds spell valid snapshots."""
    return [month.isoformat() for month in months]
