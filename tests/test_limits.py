"""Cases at the edges: absurd arrears, feeds in part files, bad months, changed layouts."""

from __future__ import annotations

import datetime as dt

import pytest

from creditmart.functions.delinquency import MAX_MISSED_MONTHS, days_past_due, first_missed_date
from creditmart.operators.curves import delinquency_roll_rates
from creditmart.operators.features import check_feature_store_schema
from creditmart.operators.profiling import approx_column_cardinality
from creditmart.plans import catalog, layers


def test_very_large_arrears_keep_their_days(spark):
    rows = [(dt.date(2024, 7, 1), n, 2000.0) for n in (200_000, MAX_MISSED_MONTHS, MAX_MISSED_MONTHS + 1)]
    df = spark.createDataFrame(rows, "day date, missed int, overdue float")
    first = first_missed_date("day", "missed")
    late = [r.dpd for r in df.select(days_past_due("day", first, "overdue").alias("dpd")).collect()]
    assert late[0] > 6_000_000
    assert late[1] > 2_100_000_000
    assert late[2] is None


@pytest.mark.parametrize("month", ["2024-7-1", "2024-07-15", "2024/07/01"])
def test_bad_months_are_refused_before_reading(month):
    with pytest.raises(ValueError):
        layers.land_month(None, "lms_loan_daily", None, month)


def test_streams_read_a_feed_in_part_files(spark, small_dir, tmp_path):
    whole = spark.read.parquet(f"{small_dir}/lms_loan_daily.parquet")
    whole.repartition(3).write.parquet(f"{tmp_path}/lms_loan_daily.parquet")
    streamed = catalog.streaming_label_store(spark, str(tmp_path))
    batch = catalog.streaming_label_store(spark, small_dir)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).isEmpty()


def test_empty_text_is_a_distinct_value(spark):
    df = spark.createDataFrame([("",), ("x",), (None,)], "c string")
    assert approx_column_cardinality({"t": df}).first().approx_distinct == 2


def test_the_newest_month_has_no_moves(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    ledger = spark.createDataFrame([("a", days[0], 0), ("b", days[0], 40), ("a", days[1], 5)], "loan_id string, snapshot_date date, dpd int")
    moves = {(r.snapshot_date, r.from_bucket, r.to_bucket) for r in delinquency_roll_rates(ledger).collect()}
    assert moves == {(days[0], "current", "1-29"), (days[0], "30-59", "absent")}


def test_a_changed_layout_fails_the_check(spark):
    stored = spark.createDataFrame([("C1", 30, 1)], "Customer_ID string, Age int, extra int")
    with pytest.raises(ValueError):
        check_feature_store_schema(stored)
