"""Customer feature store: join the cleaned customer tables and one-hot encode the categoricals.

The join is an inner equi-join on exact ``Customer_ID`` text. Both sides grow with the customer
count, so no side is broadcast by hint; Spark chooses, and adaptive execution splits a skewed key's
partition. Each side is projected to the columns the store needs before the join, so only those
columns are shuffled. The vocabulary is fixed, so encoding is part of the same projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.encoding import one_hot_columns

CATEGORICAL_SOURCES = {
    "Occupation": S.ATTRIBUTES,
    "Credit_Mix": S.FINANCIALS,
    "Payment_of_Min_Amount": S.FINANCIALS,
    "Payment_Behaviour": S.FINANCIALS,
}


def customer_join(left: DataFrame, right: DataFrame, key: str = "Customer_ID") -> DataFrame:
    """Inner equi-join on one key; NULL and unmatched keys drop, repeated keys multiply."""
    return left.join(right, on=key, how="inner")


def _side_columns(side: str) -> list[str]:
    numerics = [source for _, source, _ in S.FEATURE_NUMERICS]
    owned = set(S.SILVER_ATTRIBUTE_TYPES if side == S.ATTRIBUTES else S.SILVER_FINANCIAL_TYPES)
    columns = [name for name in numerics if name in owned]
    columns += [name for name, source in CATEGORICAL_SOURCES.items() if source == side]
    return columns


def joined_customers(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Joined (attributes, financials) pairs with the columns the feature store is made from."""
    left = attributes.select("Customer_ID", *_side_columns(S.ATTRIBUTES))
    right = financials.select("Customer_ID", *_side_columns(S.FINANCIALS))
    return customer_join(left, right)


def feature_store(
    attributes: DataFrame,
    financials: DataFrame | None,
    vocabulary: Mapping[str, Sequence[str]] = S.FEATURE_VOCABULARY,
) -> DataFrame:
    """One numeric, one-hot-encoded row per joined (attributes, financials) pair.

    Columns: ``Customer_ID``, the 14 numerics with their declared types (credit age in months is
    named ``Credit_History_Age``), then one integer indicator per vocabulary category. NULL, the
    base category and unlisted values encode as all zeros; NULL numerics stay NULL. Without
    ``financials``, the first table is what ``joined_customers`` returned.
    """
    joined = attributes if financials is None else joined_customers(attributes, financials)
    numerics = [
        F.col(source).cast(data_type).alias(name) for name, source, data_type in S.FEATURE_NUMERICS
    ]
    return joined.select("Customer_ID", *numerics, *one_hot_columns(vocabulary))


def row_indicators(store: DataFrame) -> DataFrame:
    """A stored feature store with its indicators as one list per row: those that are 1, in order."""
    fixed = ["Customer_ID", *(name for name, _, _ in S.FEATURE_NUMERICS)]
    quoted = {name: F.col("`" + name.replace("`", "``") + "`") for name in store.columns[len(fixed):]}
    named = [F.when(value == 1, F.lit(name)) for name, value in quoted.items()]
    return store.select(*fixed, F.array_compact(F.array(*named)).cast("array<string>").alias("indicators"))


def stack_categoricals(attributes: DataFrame, financials: DataFrame | None = None) -> DataFrame:
    """Long ``(column, value)`` rows of the four categorical columns, NULL values dropped.

    Without ``financials``, the first table has all four."""
    frames = []
    for column, side in CATEGORICAL_SOURCES.items():
        source = attributes if financials is None or side == S.ATTRIBUTES else financials
        frames.append(
            source.select(F.lit(column).alias("column"), F.col(column).alias("value")).filter(
                F.col("value").isNotNull()
            )
        )
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked


def category_vocabulary(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Sorted distinct observed categories of each categorical column, bases included.

    Categories are deduplicated by a grouped aggregation first, so each column's array holds its
    distinct values only and no task ever gathers the rows behind them.
    """
    distinct = stack_categoricals(attributes, financials).distinct()
    return distinct.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("categories"))


def fit_vocabulary(
    attributes: DataFrame,
    financials: DataFrame | None = None,
    bases: Mapping[str, str] = S.BASE_CATEGORY,
    limit: int | None = None,
) -> dict[str, tuple[str, ...]]:
    """Learn the indicator vocabulary from the data: each column's sorted observed categories,
    its base category left out.

    The vocabulary becomes output columns, so it must be small. With a ``limit``, distinct counts
    are computed first and a column with more categories raises ``ValueError`` before any category
    list is brought to the driver. Without ``financials``, the first table has all columns.
    """
    distinct = stack_categoricals(attributes, financials).distinct()
    too_many = {}
    if limit is not None:
        counts = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("n"))
        too_many = {row["column"]: row["n"] for row in counts.where(F.col("n") > limit).collect()}
    if too_many:
        raise ValueError(f"too many categories to encode (limit {limit}): {too_many}")
    lists = distinct.groupBy("column").agg(F.sort_array(F.collect_list("value")).alias("categories"))
    found = {row["column"]: row["categories"] for row in lists.collect()}
    return {
        column: tuple(c for c in found.get(column, []) if c != bases.get(column))
        for column in CATEGORICAL_SOURCES
    }


def unseen_categories(
    attributes: DataFrame,
    financials: DataFrame,
    vocabulary: Mapping[str, Sequence[str]] = S.FEATURE_VOCABULARY,
    bases: Mapping[str, str] = S.BASE_CATEGORY,
) -> DataFrame:
    """Observed values the fixed vocabulary does not list, which therefore encode like the base."""
    known = F.create_map(
        *[
            item
            for column, categories in vocabulary.items()
            for item in (F.lit(column), F.array(*[F.lit(c) for c in (*categories, bases[column])]))
        ]
    )
    stacked = stack_categoricals(attributes, financials)
    return (
        stacked.filter(~F.array_contains(F.element_at(known, F.col("column")), F.col("value")))
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def feature_join_coverage(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Distinct non-NULL customer keys in attributes only, financials only, or both.

    Each side is reduced to its distinct keys before the full outer join, so the shuffle carries
    one row per customer and side. Always three rows.
    """
    left = attributes.select("Customer_ID").filter(F.col("Customer_ID").isNotNull()).distinct()
    right = financials.select("Customer_ID").filter(F.col("Customer_ID").isNotNull()).distinct()
    tagged = left.withColumn("in_left", F.lit(True)).join(
        right.withColumn("in_right", F.lit(True)), on="Customer_ID", how="full_outer"
    )
    counts = tagged.agg(
        F.count(F.when(F.col("in_left") & F.col("in_right").isNull(), 1)).alias("attributes_only"),
        F.count(F.when(F.col("in_right") & F.col("in_left").isNull(), 1)).alias("financials_only"),
        F.count(F.when(F.col("in_left") & F.col("in_right"), 1)).alias("both"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(side).alias("side"), F.col(side).alias("customers"))
                    for side in ("attributes_only", "financials_only", "both")
                ]
            )
        ).alias("pair")
    ).select("pair.side", "pair.customers")


def feature_join_fanout(attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """Customers whose repeated rows multiply in the feature join, with the row counts.

    Both sides are counted per key before joining, so a hot key costs one row per side.
    """
    left = attributes.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("attribute_rows"))
    right = financials.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("financial_rows"))
    joined = left.join(right, on="Customer_ID", how="inner")
    return joined.select(
        "Customer_ID",
        "attribute_rows",
        "financial_rows",
        (F.col("attribute_rows") * F.col("financial_rows")).alias("joined_rows"),
    ).filter(F.col("joined_rows") > F.lit(1))


def schema_rows(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, name, Spark type name) of each column of ``df``."""
    return [
        (position, field.name, field.dataType.simpleString())
        for position, field in enumerate(df.schema.fields, start=1)
    ]


def check_feature_store_schema(df: DataFrame) -> list[tuple[int, str, str]]:
    """Compare a feature store's columns, order and types with the fixed layout.

    Returns the layout rows; raises ``ValueError`` naming every missing, extra or retyped column.
    """
    expected = [
        (position, name, data_type.simpleString())
        for position, (name, data_type) in enumerate(S.feature_store_layout(), start=1)
    ]
    actual = schema_rows(df)
    if actual != expected:
        problems = []
        expected_by_name = {name: (pos, kind) for pos, name, kind in expected}
        actual_by_name = {name: (pos, kind) for pos, name, kind in actual}
        for name, (pos, kind) in expected_by_name.items():
            if name not in actual_by_name:
                problems.append(f"missing {name}")
            elif actual_by_name[name] != (pos, kind):
                problems.append(f"{name}: expected {pos}:{kind}, found {actual_by_name[name]}")
        problems += [f"extra {name}" for name in actual_by_name if name not in expected_by_name]
        raise ValueError("feature store layout differs: " + "; ".join(problems))
    return actual
