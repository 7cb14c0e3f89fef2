"""Which raw rows the raw (bronze) layer lands, and why the others are dropped.

A dated feed is landed month by month. A row belongs to a month only when its ``snapshot_date``
text is exactly that month's first day in ``YYYY-MM-DD`` form; other days of the month, other
spellings, NULL and months outside the run are dropped. Matching on exact text keeps the landed row
byte-for-byte and lets the filter reach the Parquet scan as a pushed-down ``IN`` predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.functions.calendar import month_keys
from creditmart.functions.parsing import parse_date
from creditmart.schemas import SNAPSHOT


def snapshot_filter(df: DataFrame, months: Iterable[dt.date], column: str = SNAPSHOT) -> DataFrame:
    """Keep rows whose snapshot text is exactly one of the given first-of-month dates."""
    return df.filter(F.col(column).isin(month_keys(list(months))))


def drop_reason(
    snapshot: Column | str, start: dt.date, end: dt.date
) -> Column:
    """Why landing drops a row, or NULL when it is landed.

    Reasons are checked in order: ``null``, ``unparseable`` (not a valid ``YYYY-MM-DD`` date),
    ``not_first_of_month`` and ``out_of_range`` (before the start month or after ``end``).
    """
    text = F.col(snapshot) if isinstance(snapshot, str) else snapshot
    day = parse_date(text)
    first = start.replace(day=1)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(day.isNull(), F.lit("unparseable"))
        .when(F.dayofmonth(day) != F.lit(1), F.lit("not_first_of_month"))
        .when((day < F.lit(first)) | (day > F.lit(end)), F.lit("out_of_range"))
    )
