"""Column layouts, target types and fixed cleaning rules of the lending data mart.

Everything here is data: the operators read these tables instead of hard-coding column lists, so a
caller can pass a different type map (for example decimals for money) without touching the code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DATE = DateType()

SNAPSHOT = "snapshot_date"

# Raw feed layouts, in the order the feeds export them. Every raw column is text.
LOAN_COLUMNS = (
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
)
CLICKSTREAM_FEATURES = tuple(f"fe_{i}" for i in range(1, 21))
CLICKSTREAM_COLUMNS = CLICKSTREAM_FEATURES + ("Customer_ID", "snapshot_date")
ATTRIBUTE_COLUMNS = ("Customer_ID", "Name", "Age", "SSN", "Occupation", "snapshot_date")
FINANCIAL_COLUMNS = (
    "Customer_ID",
    "Annual_Income",
    "Monthly_Inhand_Salary",
    "Num_Bank_Accounts",
    "Num_Credit_Card",
    "Interest_Rate",
    "Delay_from_due_date",
    "Type_of_Loan",
    "Num_of_Loan",
    "Num_of_Delayed_Payment",
    "Changed_Credit_Limit",
    "Num_Credit_Inquiries",
    "Credit_Mix",
    "Outstanding_Debt",
    "Credit_Utilization_Ratio",
    "Credit_History_Age",
    "Payment_of_Min_Amount",
    "Total_EMI_per_month",
    "Amount_invested_monthly",
    "Payment_Behaviour",
    "Monthly_Balance",
    "snapshot_date",
)

LOANS = "lms_loan_daily"
CLICKSTREAM = "feature_clickstream"
ATTRIBUTES = "features_attributes"
FINANCIALS = "features_financials"

FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    LOANS: LOAN_COLUMNS,
    CLICKSTREAM: CLICKSTREAM_COLUMNS,
    ATTRIBUTES: ATTRIBUTE_COLUMNS,
    FINANCIALS: FINANCIAL_COLUMNS,
}
DATED_FEEDS = (LOANS, CLICKSTREAM)
CUSTOMER_FEEDS = (ATTRIBUTES, FINANCIALS)

# Typed ledger: raw columns cast in place, then the four derived delinquency columns.
LOAN_TYPES: dict[str, DataType] = {
    "loan_id": STRING,
    "Customer_ID": STRING,
    "loan_start_date": DATE,
    "tenure": INT,
    "installment_num": INT,
    "loan_amt": FLOAT,
    "due_amt": FLOAT,
    "paid_amt": FLOAT,
    "overdue_amt": FLOAT,
    "balance": FLOAT,
    "snapshot_date": DATE,
}
SILVER_LOAN_TYPES: dict[str, DataType] = {
    **LOAN_TYPES,
    "mob": INT,
    "installments_missed": INT,
    "first_missed_date": DATE,
    "dpd": INT,
}

CLICKSTREAM_TYPES: dict[str, DataType] = {
    **{name: INT for name in CLICKSTREAM_FEATURES},
    "Customer_ID": STRING,
    "snapshot_date": DATE,
}

SILVER_ATTRIBUTE_TYPES: dict[str, DataType] = {
    "Customer_ID": STRING,
    "Name": STRING,
    "Age": INT,
    "SSN": STRING,
    "Occupation": STRING,
    "snapshot_date": DATE,
    "Age_Anomaly_Flag": INT,
    "SSN_Flag": INT,
}

SILVER_FINANCIAL_TYPES: dict[str, DataType] = {
    "Customer_ID": STRING,
    "Annual_Income": FLOAT,
    "Monthly_Inhand_Salary": FLOAT,
    "Num_Bank_Accounts": INT,
    "Num_Credit_Card": INT,
    "Interest_Rate": INT,
    "Delay_from_due_date": INT,
    "Type_of_Loan": STRING,
    "Num_of_Loan": INT,
    "Num_of_Delayed_Payment": INT,
    "Changed_Credit_Limit": FLOAT,
    "Num_Credit_Inquiries": INT,
    "Credit_Mix": STRING,
    "Outstanding_Debt": FLOAT,
    "Credit_Utilization_Ratio": FLOAT,
    "Credit_History_Age": STRING,
    "Years": INT,
    "Months": INT,
    "Credit_History_Total_Months": INT,
    "Payment_of_Min_Amount": STRING,
    "Total_EMI_per_month": FLOAT,
    "Amount_invested_monthly": FLOAT,
    "Payment_Behaviour": STRING,
    "Monthly_Balance": FLOAT,
    "snapshot_date": DATE,
}

LABEL_TYPES: dict[str, DataType] = {
    "loan_id": STRING,
    "Customer_ID": STRING,
    "label": INT,
    "label_def": STRING,
    "snapshot_date": DATE,
}

# Placeholders the feeds use for "unknown", and the category each one becomes in silver.
OCCUPATION_PLACEHOLDER = "_______"
CREDIT_MIX_PLACEHOLDER = "_"
MIN_AMOUNT_PLACEHOLDER = "NM"
PAYMENT_BEHAVIOUR_PLACEHOLDER = "!@9#%8"
UNEMPLOYED = "Unemployed"
UNKNOWN = "Unknown"

# National id: three digits, two digits, four digits, hyphen-separated, over the whole text.
# \z (end of input) is used instead of $, which in Java also accepts a trailing newline.
SSN_PATTERN = r"^\d{3}-\d{2}-\d{4}\z"

# Valid age range; ages outside it are flagged, not changed.
AGE_RANGE = (0, 100)

# Outlier limits for the five capped financial counts: (lower, upper); lower None means no floor.
# Each upper limit is the largest value observed below the column's upper interquartile fence.
CAPS: dict[str, tuple[int | None, int]] = {
    "Num_Bank_Accounts": (0, 11),
    "Num_Credit_Card": (0, 11),
    "Interest_Rate": (None, 34),
    "Num_of_Delayed_Payment": (None, 28),
    "Num_Credit_Inquiries": (None, 17),
}

# Money and count columns that arrive with stray underscores, which are removed before parsing.
UNDERSCORE_NUMBERS = (
    "Annual_Income",
    "Outstanding_Debt",
    "Amount_invested_monthly",
    "Monthly_Balance",
    "Num_of_Delayed_Payment",
)

# Feature store vocabulary: the categories that get an indicator column, in output order.
# The base category of each column gets no column and encodes as all zeros.
FEATURE_VOCABULARY: dict[str, tuple[str, ...]] = {
    "Occupation": (
        "Accountant",
        "Architect",
        "Developer",
        "Doctor",
        "Engineer",
        "Entrepreneur",
        "Journalist",
        "Lawyer",
        "Manager",
        "Mechanic",
        "Media_Manager",
        "Musician",
        "Scientist",
        "Teacher",
        "Writer",
    ),
    "Credit_Mix": ("Bad", "Good", "Standard"),
    "Payment_of_Min_Amount": ("No", "Yes"),
    "Payment_Behaviour": (
        "High_spent_Large_value_payments",
        "High_spent_Medium_value_payments",
        "High_spent_Small_value_payments",
        "Low_spent_Large_value_payments",
        "Low_spent_Medium_value_payments",
        "Low_spent_Small_value_payments",
    ),
}
BASE_CATEGORY: dict[str, str] = {
    "Occupation": UNEMPLOYED,
    "Credit_Mix": UNKNOWN,
    "Payment_of_Min_Amount": UNKNOWN,
    "Payment_Behaviour": UNKNOWN,
}

# Feature store numeric columns: (output name, silver source column, type), in output order.
FEATURE_NUMERICS: tuple[tuple[str, str, DataType], ...] = (
    ("Age", "Age", INT),
    ("Monthly_Inhand_Salary", "Monthly_Inhand_Salary", FLOAT),
    ("Num_of_Loan", "Num_of_Loan", INT),
    ("Delay_from_due_date", "Delay_from_due_date", INT),
    ("Outstanding_Debt", "Outstanding_Debt", FLOAT),
    ("Credit_Utilization_Ratio", "Credit_Utilization_Ratio", FLOAT),
    ("Credit_History_Age", "Credit_History_Total_Months", INT),
    ("Total_EMI_per_month", "Total_EMI_per_month", FLOAT),
    ("Amount_invested_monthly", "Amount_invested_monthly", FLOAT),
    ("Num_Bank_Accounts", "Num_Bank_Accounts", INT),
    ("Num_Credit_Card", "Num_Credit_Card", INT),
    ("Interest_Rate", "Interest_Rate", INT),
    ("Num_of_Delayed_Payment", "Num_of_Delayed_Payment", INT),
    ("Num_Credit_Inquiries", "Num_Credit_Inquiries", INT),
)


def feature_store_layout() -> list[tuple[str, DataType]]:
    """The 41 feature store columns, in order: key, 14 numerics, 26 indicators."""
    layout: list[tuple[str, DataType]] = [("Customer_ID", STRING)]
    layout += [(name, data_type) for name, _, data_type in FEATURE_NUMERICS]
    for column, categories in FEATURE_VOCABULARY.items():
        layout += [(f"{column}_{category}", INT) for category in categories]
    return layout


# Default backfill: the month range, the label definition and the maturity cutoff of the curves.
DEFAULT_START = dt.date(2023, 1, 1)
DEFAULT_END = dt.date(2025, 12, 1)
DEFAULT_DPD = 30
DEFAULT_MOB = 6
MATURITY_CUTOFF = dt.date(2025, 1, 1)
FINAL_INSTALLMENT = 10


def struct_of(types: dict[str, DataType]) -> StructType:
    """A nullable StructType with the given columns in order."""
    return StructType([StructField(name, data_type, True) for name, data_type in types.items()])


def text_struct(columns: tuple[str, ...]) -> StructType:
    """An all-text StructType, the shape of a raw feed."""
    return StructType([StructField(name, STRING, True) for name in columns])
