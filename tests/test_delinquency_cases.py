"""Delinquency and label cases taken through the whole raw -> typed -> label path, plus the
customer join and the label-age rule. Every input row is made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from creditmart import schemas as S
from creditmart.operators.features import customer_join
from creditmart.operators.labels import label_loans
from creditmart.operators.silver import clean_loans

D = dt.date

# (case, snapshot_date, due_amt, overdue_amt) -> (installments_missed, first_missed_date, dpd, label)
CASES = [
    ("up to date", "2023-07-01", "1000", "0", 0, None, 0, 0),
    ("on the threshold", "2023-07-01", "1000", "1000", 1, D(2023, 6, 1), 30, 1),
    ("tiny shortfall", "2023-08-01", "1000", "1", 1, D(2023, 7, 1), 31, 1),
    ("february", "2023-03-01", "1000", "1000", 1, D(2023, 2, 1), 28, 0),
    ("leap february", "2024-03-01", "1000", "1000", 1, D(2024, 2, 1), 29, 0),
    ("part payment", "2023-07-01", "1000", "2500", 3, D(2023, 4, 1), 91, 1),
    ("nothing due", "2023-07-01", "0", "0", 0, None, 0, 0),
    ("overdue, nothing due", "2023-07-01", "0", "500", 0, None, None, 0),
    ("unknown amount due", "2023-07-01", None, "500", 0, None, None, 0),
    ("empty amount due", "2023-07-01", "", "500", 0, None, None, 0),
    ("unknown overdue amount", "2023-07-01", "1000", None, 0, None, 0, 0),
    ("overpaid", "2023-07-01", "1000", "-1500", -1, None, 0, 0),
    ("float rounding", "2023-07-01", "33.3", "99.9", 4, D(2023, 3, 1), 122, 1),
]


def ledger(spark, rows):
    return spark.createDataFrame(rows, S.text_struct(S.LOAN_COLUMNS))


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_delinquency_case(spark, case):
    _, snapshot, due, overdue, missed, first, dpd, label = case
    row = ("L1", "C1", "2023-01-01", "12", "6", "12000", due, "n/a", overdue, "6000", snapshot)
    typed = clean_loans(ledger(spark, [row]))
    got = typed.select("installments_missed", "first_missed_date", "dpd", "mob", "paid_amt").first()
    assert (got.installments_missed, got.first_missed_date, got.dpd) == (missed, first, dpd)
    assert got.mob == 6 and got.paid_amt == 0.0  # unparseable amounts are filled with 0
    labels = label_loans(typed).collect()
    assert [(r.label, r.label_def) for r in labels] == [(label, "30dpd_6mob")]


def test_label_is_read_at_exactly_one_loan_age(spark):
    rows = [
        # late at month on book 3, current again at 6: labelled good
        ("L1", "C1", "2023-01-01", "12", "3", "1200", "100", "0", "300", "900", "2023-04-01"),
        ("L1", "C1", "2023-01-01", "12", "6", "1200", "100", "100", "0", "600", "2023-07-01"),
        # ledger ends at month on book 5: no label row
        ("L2", "C2", "2023-01-01", "12", "5", "1200", "100", "0", "500", "700", "2023-06-01"),
        # an instalment index written 6.0 still reads as month on book 6
        ("L3", "C3", "2023-01-01", "12", "6.0", "1200", "100", "0", "100", "700", "2023-07-01"),
    ]
    labels = label_loans(clean_loans(ledger(spark, rows))).collect()
    assert sorted((r.loan_id, r.label) for r in labels) == [("L1", 0), ("L3", 1)]


def test_customer_join_drops_unmatched_and_multiplies_repeats(spark):
    left = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3), (None, 4)], "Customer_ID string, x int")
    right = spark.createDataFrame([("A", 10), ("A", 20), ("C", 30), (None, 40)], "Customer_ID string, y int")
    joined = customer_join(left, right).collect()
    assert len(joined) == 4
    assert {r.Customer_ID for r in joined} == {"A"}


def test_feature_layout_check_rejects_any_difference(spark, small_dir):
    from pyspark.sql import functions as F

    from creditmart.operators.features import check_feature_store_schema, feature_store
    from creditmart.plans import catalog

    store = feature_store(catalog.typed_attributes(spark, small_dir), catalog.typed_financials(spark, small_dir))
    assert len(check_feature_store_schema(store)) == 41
    for broken in (
        store.withColumn("Age", F.col("Age").cast("double")),
        store.drop("Credit_Mix_Bad"),
        store.withColumn("snapshot_date", F.lit(None).cast("date")),
        store.select(*reversed(store.columns)),
    ):
        with pytest.raises(ValueError):
            check_feature_store_schema(broken)
