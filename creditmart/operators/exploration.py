"""Exploratory cleaning rules, and where they disagree with the layer rules.

The exploratory rules are more lenient variants tried on the customer feeds before the layer rules
were fixed. They stay available to compare, never to replace: the typed layer keeps its own rules
so historical features do not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.cleaning import (
    duration_months,
    duration_months_lenient,
    duration_parts,
    list_length,
    list_length_trimmed,
    replace_invalid,
    sentinel_to_category,
)
from creditmart.functions.parsing import parse_integer


def trial_clean_attributes(bronze: DataFrame) -> DataFrame:
    """Age as a plain integer after deleting underscores; malformed or missing ids are Unknown."""
    return bronze.select(
        "Customer_ID",
        parse_integer(F.translate(F.col("Age"), "_", "")).alias("Age"),
        replace_invalid("SSN", S.SSN_PATTERN, S.UNKNOWN).alias("SSN"),
        sentinel_to_category("Occupation", S.OCCUPATION_PLACEHOLDER, S.UNEMPLOYED).alias(
            "Occupation"
        ),
    )


def trial_clean_financials(bronze: DataFrame) -> DataFrame:
    """Loan count ignoring blank text, and credit age with an optional months part."""
    return bronze.select(
        "Customer_ID",
        list_length_trimmed("Type_of_Loan").alias("Num_of_Loan"),
        duration_months_lenient("Credit_History_Age").alias("Credit_History_Total_Months"),
    )


def credit_history_parser_diff(bronze: DataFrame) -> DataFrame:
    """Credit-age texts on which the layer rule and the lenient rule disagree (NULL-safe).

    Each distinct text is parsed once: rows are counted per text first, then both rules run on
    the distinct texts.
    """
    per_text = bronze.groupBy("Credit_History_Age").agg(F.count(F.lit(1)).alias("rows"))
    years, months = duration_parts("Credit_History_Age")
    compared = per_text.select(
        "Credit_History_Age",
        duration_months(years, months).alias("layer_months"),
        duration_months_lenient("Credit_History_Age").alias("lenient_months"),
        "rows",
    )
    return compared.filter(~F.col("layer_months").eqNullSafe(F.col("lenient_months")))


def loan_count_parser_diff(bronze: DataFrame) -> DataFrame:
    """(loan-type list, claimed count) pairs where the layer, trimmed and claimed counts differ."""
    per_pair = bronze.groupBy("Type_of_Loan", "Num_of_Loan").agg(F.count(F.lit(1)).alias("rows"))
    compared = per_pair.select(
        "Type_of_Loan",
        "Num_of_Loan",
        list_length("Type_of_Loan").alias("layer_count"),
        list_length_trimmed("Type_of_Loan").alias("trimmed_count"),
        parse_integer("Num_of_Loan").alias("claimed"),
        "rows",
    )
    layer, trimmed, claimed = (F.col(c) for c in ("layer_count", "trimmed_count", "claimed"))
    agree = layer.eqNullSafe(trimmed) & layer.eqNullSafe(claimed)
    return compared.filter(~agree)
