"""Typed (silver) layer transforms: one output row per landed row, no row dropped or merged.

Each transform is a single projection over its input, so it runs in the scan's stage with no
shuffle and applies unchanged to batch and streaming frames. Output columns come in a fixed order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditmart import schemas as S
from creditmart.functions.cleaning import (
    cap,
    duration_months,
    duration_parts,
    list_length,
    null_invalid,
    pattern_flag,
    range_flag,
    sentinel_to_category,
    sentinel_to_number,
    strip_to_number,
)
from creditmart.functions.delinquency import (
    days_past_due,
    first_missed_date,
    installments_missed,
    months_on_book,
)
from creditmart.functions.parsing import parse_date, parse_value
from creditmart.operators.typing import cast_column_family, enforce_schema, fill_numeric


def clean_loans(bronze: DataFrame, types: Mapping[str, DataType] = S.LOAN_TYPES) -> DataFrame:
    """Type the ledger and derive ``mob``, ``installments_missed``, ``first_missed_date``, ``dpd``.

    Order matters: the missed count is computed, then every numeric NULL or NaN becomes 0, and only
    then are the dates derived. So an overdue amount with nothing due has a missed count of 0, no
    first missed date and a NULL ``dpd``.
    """
    typed = enforce_schema(bronze.select(*types.keys()), types)
    counted = typed.withColumns(
        {
            "mob": months_on_book("installment_num"),
            "installments_missed": installments_missed("overdue_amt", "due_amt"),
        }
    )
    filled = fill_numeric(counted, 0)
    dated = filled.withColumn(
        "first_missed_date", first_missed_date("snapshot_date", "installments_missed")
    )
    return dated.withColumn("dpd", days_past_due("snapshot_date", "first_missed_date", "overdue_amt"))


def clean_clickstream(bronze: DataFrame) -> DataFrame:
    """Type the twenty behaviour features as integers, with no fill and no aggregation."""
    typed = cast_column_family(bronze.select(*S.CLICKSTREAM_COLUMNS), "fe_", 20, S.INT)
    return enforce_schema(typed, {"Customer_ID": S.STRING, "snapshot_date": S.DATE})


def clean_attributes(bronze: DataFrame) -> DataFrame:
    """Repair age, flag impossible ages and malformed ids, blank bad ids, name the unemployed."""
    age = strip_to_number("Age", S.INT)
    low, high = S.AGE_RANGE
    return bronze.select(
        F.col("Customer_ID").cast("string").alias("Customer_ID"),
        F.col("Name").cast("string").alias("Name"),
        age.alias("Age"),
        null_invalid("SSN", S.SSN_PATTERN).alias("SSN"),
        sentinel_to_category("Occupation", S.OCCUPATION_PLACEHOLDER, S.UNEMPLOYED).alias(
            "Occupation"
        ),
        parse_date("snapshot_date").alias("snapshot_date"),
        range_flag(age, low, high).alias("Age_Anomaly_Flag"),
        pattern_flag("SSN", S.SSN_PATTERN).alias("SSN_Flag"),
    )


def parse_capped_counts(bronze: DataFrame) -> dict[str, Column]:
    """The five capped financial counts parsed as silver parses them, before any clamp or cap."""
    return {
        name: (strip_to_number(name, S.INT) if name in S.UNDERSCORE_NUMBERS else parse_value(name, S.INT))
        for name in S.CAPS
    }


def clean_financials(bronze: DataFrame) -> DataFrame:
    """Repair numbers, cap outliers, replace placeholders, recount loans, credit age in months."""
    parsed_counts = parse_capped_counts(bronze)
    years, months = duration_parts("Credit_History_Age")

    def number(name: str) -> Column:
        data_type = S.SILVER_FINANCIAL_TYPES[name]
        if name in S.UNDERSCORE_NUMBERS:
            return strip_to_number(name, data_type)
        return parse_value(name, data_type)

    columns: dict[str, Column] = {
        "Customer_ID": F.col("Customer_ID").cast("string"),
        "Annual_Income": number("Annual_Income"),
        "Monthly_Inhand_Salary": number("Monthly_Inhand_Salary"),
        "Num_Bank_Accounts": cap(parsed_counts["Num_Bank_Accounts"], *S.CAPS["Num_Bank_Accounts"]),
        "Num_Credit_Card": cap(parsed_counts["Num_Credit_Card"], *S.CAPS["Num_Credit_Card"]),
        "Interest_Rate": cap(parsed_counts["Interest_Rate"], *S.CAPS["Interest_Rate"]),
        "Delay_from_due_date": number("Delay_from_due_date"),
        "Type_of_Loan": F.col("Type_of_Loan").cast("string"),
        "Num_of_Loan": list_length("Type_of_Loan"),
        "Num_of_Delayed_Payment": cap(
            parsed_counts["Num_of_Delayed_Payment"], *S.CAPS["Num_of_Delayed_Payment"]
        ),
        "Changed_Credit_Limit": sentinel_to_number("Changed_Credit_Limit", "_", "0", S.FLOAT),
        "Num_Credit_Inquiries": cap(
            parsed_counts["Num_Credit_Inquiries"], *S.CAPS["Num_Credit_Inquiries"]
        ),
        "Credit_Mix": sentinel_to_category("Credit_Mix", S.CREDIT_MIX_PLACEHOLDER, S.UNKNOWN),
        "Outstanding_Debt": number("Outstanding_Debt"),
        "Credit_Utilization_Ratio": number("Credit_Utilization_Ratio"),
        "Credit_History_Age": F.col("Credit_History_Age").cast("string"),
        "Years": years,
        "Months": months,
        "Credit_History_Total_Months": duration_months(years, months),
        "Payment_of_Min_Amount": sentinel_to_category(
            "Payment_of_Min_Amount", S.MIN_AMOUNT_PLACEHOLDER, S.UNKNOWN
        ),
        "Total_EMI_per_month": number("Total_EMI_per_month"),
        "Amount_invested_monthly": number("Amount_invested_monthly"),
        "Payment_Behaviour": sentinel_to_category(
            "Payment_Behaviour", S.PAYMENT_BEHAVIOUR_PLACEHOLDER, S.UNKNOWN
        ),
        "Monthly_Balance": number("Monthly_Balance"),
        "snapshot_date": parse_date("snapshot_date"),
    }
    return bronze.select(*[value.alias(name) for name, value in columns.items()])
