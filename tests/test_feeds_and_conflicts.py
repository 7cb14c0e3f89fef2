"""Reading CSV exports in several tasks, and reports of keys that repeat."""

from __future__ import annotations

import tempfile

from creditmart.operators.profiling import customer_key_conflicts, ledger_key_conflicts
from creditmart.sources.feeds import CSV_WRITE_OPTIONS, read_feed


def test_plain_csv_exports_are_split_and_others_keep_their_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="creditmart-csv-")
    plain = spark.range(20_000).selectExpr("cast(id as string) id", "concat('say \"', id, '\", please') note")
    plain.coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/plain")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = read_feed(spark, f"{folder}/plain", ["id", "note"], "csv", multi_line=False)
        whole = read_feed(spark, f"{folder}/plain", ["id", "note"], "csv")
        assert split.rdd.getNumPartitions() > whole.rdd.getNumPartitions()
        assert split.exceptAll(plain).count() == 0 and split.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    broken = spark.createDataFrame([("1", "two\nlines"), ("2", "")], "id string, note string")
    broken.write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/broken")
    assert sorted(map(tuple, read_feed(spark, f"{folder}/broken", ["id", "note"], "csv").collect())) == [("1", "two\nlines"), ("2", "")]


def test_conflicts_tell_repeats_from_restatements(spark):
    rows = [
        ("L1", "2024-01-01", "5"), ("L1", "2024-01-01", "5"),  # a repeat
        ("L1", "2024-02-01", "5"),
        ("L2", "2024-01-01", "5"), ("L2", "2024-01-01", None), ("L2", "2024-01-01", None),  # a restatement
        (None, "2024-01-01", "7"), (None, "2024-01-01", "8"),
        (None, None, "9"),
    ]
    ledger = spark.createDataFrame(rows, "loan_id string, snapshot_date string, overdue_amt string")
    assert set(map(tuple, ledger_key_conflicts(ledger).collect())) == {
        ("L1", "2024-01-01", 2, 1), ("L2", "2024-01-01", 3, 2), (None, "2024-01-01", 2, 2),
    }
    customers = ledger.withColumnRenamed("loan_id", "Customer_ID")
    assert set(map(tuple, customer_key_conflicts({"a": customers, "b": customers.limit(0)}).collect())) == {
        ("a", "L1", 3, 2, 2), ("a", "L2", 3, 2, 1), ("a", None, 3, 3, 1),
    }
