"""Column-level repairs for dirty customer fields.

Each function maps Columns to a Column built from Spark expressions only, so cleaning stays inside
whole-stage code generation. NULL handling differs on purpose between rules and is documented on
each function: a cap keeps NULL, a range flag treats NULL as valid, a pattern flag treats NULL as
invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from creditmart.functions.parsing import as_column, parse_integer, parse_number

INT = IntegerType()


def strip_to_number(value: Column | str, data_type: DataType, junk: str = "_") -> Column:
    """Delete every junk character, then parse: ``__10000__`` gives 10000, ``_`` gives NULL."""
    return parse_number(F.translate(as_column(value), junk, ""), data_type)


def sentinel_to_category(value: Column | str, sentinel: str, category: str) -> Column:
    """Replace one exact placeholder text with a category; NULL stays NULL."""
    text = as_column(value)
    return F.when(text == F.lit(sentinel), F.lit(category)).otherwise(text)


def sentinel_to_number(
    value: Column | str, sentinel: str, number: str, data_type: DataType
) -> Column:
    """Read a lone placeholder as ``number``, then parse without stripping (``5_`` is NULL)."""
    return parse_number(sentinel_to_category(value, sentinel, number), data_type)


def pattern_flag(value: Column | str, pattern: str) -> Column:
    """0 when the text matches ``pattern``, otherwise 1; NULL counts as not matching."""
    return F.when(as_column(value).rlike(pattern), F.lit(0)).otherwise(F.lit(1))


def null_invalid(value: Column | str, pattern: str) -> Column:
    """Keep the text when it matches ``pattern``, otherwise NULL."""
    text = as_column(value)
    return F.when(text.rlike(pattern), text)


def replace_invalid(value: Column | str, pattern: str, replacement: str) -> Column:
    """Keep the text when it matches ``pattern``; otherwise, NULL included, use ``replacement``."""
    text = as_column(value)
    return F.when(text.rlike(pattern), text).otherwise(F.lit(replacement))


def duration_parts(value: Column | str) -> tuple[Column, Column]:
    """Split text like ``10 Years and 9 Months`` into (years, months) integers.

    Years is the text before the first `` Years``; months is the text after the last ``and `` with
    `` Months`` removed. When a marker is absent the whole text is parsed, so ``10 Years`` has
    NULL months and a bare ``7`` reads as 7 years and 7 months.
    """
    text = as_column(value)
    years = parse_number(F.substring_index(text, " Years", 1), INT)
    months_text = F.replace(F.substring_index(text, "and ", -1), F.lit(" Months"), F.lit(""))
    months = parse_number(months_text, INT)
    return years, months


def duration_months(years: Column | str, months: Column | str) -> Column:
    """``years * 12 + months``; NULL when either part is NULL or the total overflows."""
    return F.try_add(F.try_multiply(as_column(years), F.lit(12)), as_column(months))


def duration_months_lenient(value: Column | str) -> Column:
    """Exploratory credit-age rule: the months part is optional.

    Deletes every `` Years`` and `` Months``, splits on `` and ``, and reads the first part as years
    and the second as months (0 when there is only one part); parts past the second are ignored.
    Each part must be an integer with optional sign and surrounding spaces, else the result is
    NULL. So ``10 Years`` gives 120, ``5 Months`` gives 60, ``7`` gives 84, ``NA`` gives NULL.
    """
    without_years = F.replace(as_column(value), F.lit(" Years"), F.lit(""))
    text = F.replace(without_years, F.lit(" Months"), F.lit(""))
    parts = F.split(text, " and ", -1)
    years = _padded_integer(F.get(parts, 0))
    months = F.when(F.size(parts) == 1, F.lit(0)).otherwise(_padded_integer(F.get(parts, 1)))
    return duration_months(years, months)


def _padded_integer(text: Column) -> Column:
    return parse_integer(F.regexp_extract(text, r"^\s*([+-]?\d+)\s*\z", 1))


def list_length(value: Column | str, separator: str = ",") -> Column:
    """Count separator-delimited items, empty items included; NULL or empty text gives 0."""
    text = as_column(value)
    items = F.size(F.split(text, re.escape(separator), -1))
    return F.when(text.isNull() | (text == F.lit("")), F.lit(0)).otherwise(items)


def list_length_trimmed(value: Column | str, separator: str = ",") -> Column:
    """Like ``list_length`` but blank text (only white space) also gives 0."""
    text = as_column(value)
    items = F.size(F.split(text, re.escape(separator), -1))
    return F.when(text.rlike(r"\S"), items).otherwise(F.lit(0))


def range_flag(value: Column | str, low: int, high: int) -> Column:
    """1 when the value lies outside ``[low, high]``, otherwise 0; NULL gives 0."""
    return F.when(~as_column(value).between(low, high), F.lit(1)).otherwise(F.lit(0))


def clamp(value: Column | str, low: int, high: int) -> Column:
    """Limit a value to ``[low, high]``; NULL stays NULL."""
    number = as_column(value)
    return (
        F.when(number < F.lit(low), F.lit(low))
        .when(number > F.lit(high), F.lit(high))
        .otherwise(number)
    )


def cap_upper(value: Column | str, high: int) -> Column:
    """Limit a value from above only; negatives and NULL pass through."""
    number = as_column(value)
    return F.when(number > F.lit(high), F.lit(high)).otherwise(number)


def cap(value: Column | str, low: int | None, high: int) -> Column:
    """``clamp`` when a lower bound is given, otherwise ``cap_upper``."""
    return cap_upper(value, high) if low is None else clamp(value, low, high)
