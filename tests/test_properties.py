"""Property tests: parsing against a brute-force rule, row counts kept by typing, and monthly
runs that add up to a range run."""

from __future__ import annotations

import datetime as dt
import math
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from creditmart import schemas as S
from creditmart.functions import parsing
from creditmart.operators.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from creditmart.plans import layers
from creditmart.sources.feeds import read_source

PLAIN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def as_text(row):
    return tuple("" if value is None else str(value) for value in row)


def expected_int(text):
    """The integer rule written plainly: plain decimal text, truncated toward zero, 32-bit range."""
    if text is None or not PLAIN.fullmatch(text):
        return None
    value = float(text)
    if math.isinf(value):
        return None
    whole = math.trunc(value)
    return whole if -(2**31) <= whole <= 2**31 - 1 else None


def expected_date(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


TEXTS = st.lists(
    st.one_of(st.none(), st.text(alphabet="0123456789+-.eE _a", max_size=9)), min_size=1, max_size=60
)
DATES = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet="0123456789-/ ", max_size=11),
        st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    ),
    min_size=1,
    max_size=60,
)


def parsed(spark, texts, build):
    schema = StructType([StructField("i", IntegerType()), StructField("v", StringType())])
    df = spark.createDataFrame(list(enumerate(texts)), schema)
    return [row[0] for row in df.orderBy("i").select(build(F.col("v"))).collect()]


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_integer_parsing_matches_plain_rule(spark, texts):
    got = parsed(spark, texts, lambda c: parsing.parse_number(c, IntegerType()))
    assert got == [expected_int(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(DATES)
def test_date_parsing_matches_plain_rule(spark, texts):
    assert parsed(spark, texts, parsing.parse_date) == [expected_date(t) for t in texts]


def test_typing_keeps_every_row(spark, odd_dir):
    transforms = {
        S.LOANS: clean_loans,
        S.CLICKSTREAM: clean_clickstream,
        S.ATTRIBUTES: clean_attributes,
        S.FINANCIALS: clean_financials,
    }
    for feed, transform in transforms.items():
        raw = read_source(spark, odd_dir, feed)
        assert transform(raw).count() == raw.count(), feed


def test_month_by_month_runs_equal_one_range_run(spark, small_dir):
    months = [dt.date(2024, 5, 1), dt.date(2024, 6, 1), dt.date(2024, 7, 1)]
    raw = read_source(spark, small_dir, S.LOANS)
    whole = layers.Mart(tempfile.mkdtemp(prefix="creditmart-range-"))
    layers.land_dated_feed(whole, S.LOANS, raw, months)
    layers.build_silver_dated(spark, whole, S.LOANS, months)
    layers.build_label_store(spark, whole, months)
    monthly = layers.Mart(tempfile.mkdtemp(prefix="creditmart-monthly-"))
    for month in months:
        layers.land_month(monthly, S.LOANS, raw, month.isoformat())
        layers.build_silver_dated(spark, monthly, S.LOANS, [month])
        layers.build_label_store(spark, monthly, [month])
    for read in (layers.read_silver, layers.read_labels):
        if read is layers.read_silver:
            left, right = read(spark, whole, S.LOANS), read(spark, monthly, S.LOANS)
        else:
            left, right = read(spark, whole), read(spark, monthly)
        assert sorted(map(as_text, left.collect())) == sorted(map(as_text, right.collect()))
