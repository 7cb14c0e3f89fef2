"""One-hot indicators with a dropped base category.

Each listed category of a column becomes an integer ``<column>_<category>`` indicator that is 1 when
the value equals the category exactly. The base category, NULL and any unlisted value give all
zeros. The vocabulary is fixed up front, so the output schema never depends on the data and the
encoding is one projection with no collect.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.parsing import as_column


def indicator(value: Column | str, category: str) -> Column:
    """1 when the value equals ``category`` exactly, otherwise 0 (NULL gives 0)."""
    return F.when(as_column(value) == F.lit(category), F.lit(1)).otherwise(F.lit(0))


def indicator_name(column: str, category: str) -> str:
    return f"{column}_{category}"


def one_hot_columns(vocabulary: Mapping[str, Iterable[str]]) -> list[Column]:
    """Indicator Columns for every (column, category) pair, in vocabulary order."""
    return [
        indicator(column, category).alias(indicator_name(column, category))
        for column, categories in vocabulary.items()
        for category in categories
    ]
