"""Strict text-to-value parsing that gives the same answer with ANSI mode on or off.

Raw feeds are text. A value parses only when it is plain decimal text (optional sign, digits with an
optional fraction, optional exponent) or, for dates, an ISO ``YYYY-MM-DD`` calendar date. Anything
else, empty text included, becomes NULL instead of raising. Integers truncate toward zero, so
``3.7`` gives 3 and ``4.0`` gives 4; values that do not fit the target type become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

# Plain decimal number over the whole text: sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Plain integer over the whole text: optional sign and digits only.
PLAIN_INTEGER = r"^[+-]?\d+\z"
# ISO calendar date text; whether the day exists is checked by the cast.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def as_column(value: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(value) if isinstance(value, str) else value


def parse_number(value: Column | str, data_type: DataType) -> Column:
    """Plain decimal text to ``data_type``; any other text is NULL.

    Integral targets go through double so that ``3.0`` and ``3.7`` parse (to 3); floating and
    decimal targets are cast directly so that rounding happens once.
    """
    text = as_column(value)
    if isinstance(data_type, _INTEGRAL):
        parsed = text.try_cast("double").try_cast(data_type)
    else:
        parsed = text.try_cast(data_type)
    return F.when(text.rlike(PLAIN_NUMBER), parsed)


def parse_integer(value: Column | str, data_type: DataType = IntegerType()) -> Column:
    """Optional sign and digits only, over the whole text; anything else is NULL."""
    text = as_column(value)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(data_type))


def parse_date(value: Column | str) -> Column:
    """Valid ``YYYY-MM-DD`` text to a date; other spellings and impossible days are NULL."""
    text = as_column(value)
    return F.when(text.rlike(ISO_DATE), text.try_cast(DateType()))


def parse_value(value: Column | str, data_type: DataType) -> Column:
    """Parse text to any supported type: text passes through, dates and numbers parse strictly."""
    text = as_column(value)
    if isinstance(data_type, StringType):
        return text.cast(data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return parse_number(text, data_type)
