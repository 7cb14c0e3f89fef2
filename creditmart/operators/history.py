"""Customer features as they were known at a given date.

Customer tables keep a row per snapshot. Joining them by customer alone gives a label features from
later snapshots, which a model could never have had. Here every label gets the newest snapshot on or
before its own date.

A customer can have a third of all labels, but only as many label dates as there are months. So the
dates are matched first, one row per customer and date, and labels then pick up what was found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.encoding import one_hot_columns
from creditmart.operators.features import CATEGORICAL_SOURCES

KEY = "Customer_ID"


def as_of_join(rows: DataFrame, versions: DataFrame, values: Sequence[Column], date_name: str) -> DataFrame:
    """``rows`` with the ``values`` of their customer's newest version on or before their date.

    Both tables have ``Customer_ID`` and ``snapshot_date``; ``date_name`` names the version's date in
    the result. Of several versions of one date, the one with the smallest values counts, compared
    from left to right with NULL first, so versions never multiply rows. Rows without a version,
    a customer or a date are left out. Repeated rows stay repeated.
    """
    date = F.col(S.SNAPSHOT)
    known = (
        versions.where(F.col(KEY).isNotNull() & date.isNotNull())
        .groupBy(KEY, S.SNAPSHOT)
        .agg(F.min(F.struct(*values)).alias("_values"))
        .select(KEY, S.SNAPSHOT, F.struct(date.alias("date"), "_values").alias("_found"), F.lit(False).alias("_asked"))
    )
    asked = rows.select(KEY, S.SNAPSHOT).where(F.col(KEY).isNotNull() & date.isNotNull()).distinct()
    asked = asked.select(KEY, S.SNAPSHOT, F.lit(None).cast(known.schema["_found"].dataType).alias("_found"), F.lit(True).alias("_asked"))
    until = Window.partitionBy(KEY).orderBy(S.SNAPSHOT).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        known.unionByName(asked)
        .withColumn("_found", F.last("_found", ignorenulls=True).over(until))
        .where("_asked and _found is not null")
        .select(KEY, S.SNAPSHOT, F.col("_found.date").alias(date_name), "_found._values.*")
    )
    return rows.join(found, [KEY, S.SNAPSHOT])


def feature_values(feed: str) -> list[Column]:
    """The feature store's columns that come from one typed customer table, in its order."""
    owned = S.SILVER_ATTRIBUTE_TYPES if feed == S.ATTRIBUTES else S.SILVER_FINANCIAL_TYPES
    numbers = [F.col(source).cast(kind).alias(name) for name, source, kind in S.FEATURE_NUMERICS if source in owned]
    mine = {name: values for name, values in S.FEATURE_VOCABULARY.items() if CATEGORICAL_SOURCES[name] == feed}
    return numbers + one_hot_columns(mine)


def point_in_time_features(labels: DataFrame, attributes: DataFrame, financials: DataFrame) -> DataFrame:
    """The feature store's 40 features for every label, as known on the label's ``snapshot_date``.

    Labels whose customer has no attributes or no financials by then are left out.
    """
    found = as_of_join(labels, attributes, feature_values(S.ATTRIBUTES), "attributes_date")
    found = as_of_join(found, financials, feature_values(S.FINANCIALS), "financials_date")
    features = [name for name, _ in S.feature_store_layout() if name != KEY]
    return found.select("loan_id", KEY, S.SNAPSHOT, "label", "label_def", "attributes_date", "financials_date", *features)


def labels_with_clickstream(labels: DataFrame, clickstream: DataFrame) -> DataFrame:
    """``labels`` with the twenty behaviour features known on their ``snapshot_date``."""
    return as_of_join(labels, clickstream, [F.col(name) for name in S.CLICKSTREAM_FEATURES], "clickstream_date")
