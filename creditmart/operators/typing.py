"""Schema enforcement for text feeds: cast named columns in place, fill numeric gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from creditmart.functions.parsing import parse_value


def enforce_schema(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse each named column to its type in place; other columns pass through unchanged.

    Unparseable values become NULL. A named column missing from ``df`` is an analysis error.
    All casts are one projection.
    """
    return df.withColumns({name: parse_value(name, data_type) for name, data_type in types.items()})


def cast_column_family(df: DataFrame, prefix: str, count: int, data_type: DataType) -> DataFrame:
    """``enforce_schema`` over the numbered columns ``<prefix>1`` to ``<prefix><count>``."""
    return enforce_schema(df, {f"{prefix}{i}": data_type for i in range(1, count + 1)})


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL and NaN with ``value`` in every numeric column; text and dates are untouched."""
    return df.fillna(value)
