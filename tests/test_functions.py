"""Edge cases of the column functions, each checked with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FloatType, IntegerType, StringType, StructField, StructType

from creditmart import schemas as S
from creditmart.functions import calendar, cleaning, delinquency, encoding, parsing

INT = IntegerType()


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def session(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


def values(session, texts, build):
    """Apply ``build`` to a one-column text frame and return the results in input order."""
    schema = StructType([StructField("i", IntegerType()), StructField("v", StringType())])
    df = session.createDataFrame(list(enumerate(texts)), schema)
    return [row[0] for row in df.orderBy("i").select(build(F.col("v"))).collect()]


def test_parse_number_integers(session):
    texts = ["3", "3.0", "3.7", "-3.7", "+4", "1e2", "", " 5", "5 ", "3_", "abc", None, "9999999999", ".5"]
    assert values(session, texts, lambda c: parsing.parse_number(c, INT)) == [
        3, 3, 3, -3, 4, 100, None, None, None, None, None, None, None, 0,
    ]


def test_parse_number_floats_are_32_bit(session):
    got = values(session, ["0.1", "1e3", "n/a", "-2.5"], lambda c: parsing.parse_number(c, FloatType()))
    assert got[0] == pytest.approx(0.1, rel=1e-7) and got[0] != 0.1
    assert got[1:] == [1000.0, None, -2.5]


def test_parse_date(session):
    texts = ["2023-07-01", "2023/07/01", "2023-02-30", "2023-7-01", None, "2023-07-01 "]
    assert values(session, texts, parsing.parse_date) == [
        dt.date(2023, 7, 1), None, None, None, None, None,
    ]


def test_parse_integer_is_digits_only(session):
    assert values(session, ["12", "-3", "3.0", "", None, "1e2"], parsing.parse_integer) == [
        12, -3, None, None, None, None,
    ]


def test_strip_to_number(session):
    texts = ["__10000__", "_", "34_", "-5_", None, "1_000"]
    assert values(session, texts, lambda c: cleaning.strip_to_number(c, INT)) == [
        10000, None, 34, -5, None, 1000,
    ]


def test_sentinel_rules(session):
    texts = ["_______", "______", "Teacher", None, "_______ "]
    assert values(
        session, texts, lambda c: cleaning.sentinel_to_category(c, "_______", "Unemployed")
    ) == ["Unemployed", "______", "Teacher", None, "_______ "]
    assert values(
        session, ["_", "5_", "2.5", None], lambda c: cleaning.sentinel_to_number(c, "_", "0", FloatType())
    ) == [0.0, None, 2.5, None]


def test_ssn_pattern(session):
    texts = ["123-45-6789", "123456789", "123-45-6789 ", "XXX-XX-XXXX", None, "123-45-6789\n", "n/a"]
    assert values(session, texts, lambda c: cleaning.pattern_flag(c, S.SSN_PATTERN)) == [0, 1, 1, 1, 1, 1, 1]
    assert values(session, texts, lambda c: cleaning.null_invalid(c, S.SSN_PATTERN)) == [
        "123-45-6789", None, None, None, None, None, None,
    ]
    assert values(session, texts, lambda c: cleaning.replace_invalid(c, S.SSN_PATTERN, "Unknown"))[
        :5
    ] == ["123-45-6789", "Unknown", "Unknown", "Unknown", "Unknown"]


def test_range_flag_and_caps(session):
    ages = ["-1", "0", "100", "101", None, "4000"]

    def number(c):
        return parsing.parse_number(c, INT)

    assert values(session, ages, lambda c: cleaning.range_flag(number(c), 0, 100)) == [1, 0, 0, 1, 0, 1]
    counts = ["-1", "0", "11", "12", None, "1500"]
    assert values(session, counts, lambda c: cleaning.clamp(number(c), 0, 11)) == [0, 0, 11, 11, None, 11]
    assert values(session, counts, lambda c: cleaning.cap_upper(number(c), 11)) == [-1, 0, 11, 11, None, 11]


def test_clamp_is_idempotent(session):
    counts = ["-7", "3", "40", None]
    once = values(session, counts, lambda c: cleaning.clamp(parsing.parse_number(c, INT), 0, 11))
    twice = values(
        session,
        counts,
        lambda c: cleaning.clamp(cleaning.clamp(parsing.parse_number(c, INT), 0, 11), 0, 11),
    )
    assert once == twice


def test_duration_layer_rule(session):
    texts = ["10 Years and 9 Months", "10 Years", "1 Year and 1 Month", "NA", None, "7", "0 Years and 0 Months"]

    def total(c):
        years, months = cleaning.duration_parts(c)
        return cleaning.duration_months(years, months)

    assert values(session, texts, total) == [129, None, None, None, None, 91, 0]


def test_duration_lenient_rule(session):
    texts = ["10 Years and 9 Months", "10 Years", "5 Months", "7", "1 Year and 1 Month", "NA", None, " 3 Years and 2 Months"]
    assert values(session, texts, cleaning.duration_months_lenient) == [129, 120, 60, 84, None, None, None, 38]


def test_list_lengths(session):
    texts = ["Auto Loan, Home Loan, and Student Loan", "", " ", None, "Auto Loan", "a,,b", "a,"]
    assert values(session, texts, cleaning.list_length) == [3, 0, 1, 0, 1, 3, 2]
    assert values(session, texts, cleaning.list_length_trimmed) == [3, 0, 0, 0, 1, 3, 2]


def test_delinquency_row_rules(session):
    schema = StructType(
        [
            StructField("snapshot", DateType()),
            StructField("overdue", FloatType()),
            StructField("due", FloatType()),
        ]
    )
    rows = [
        (dt.date(2024, 3, 1), 99.9, 33.3),  # float division rounds up to 4 missed
        (dt.date(2024, 3, 1), 50.0, 50.0),  # one missed, counted from February: 29 days
        (dt.date(2023, 3, 1), 50.0, 50.0),  # 28 days in a common year
        (dt.date(2024, 4, 1), 50.0, 50.0),  # 31 days
        (dt.date(2024, 4, 1), 50.0, 0.0),  # overdue with nothing due: unknown
        (dt.date(2024, 4, 1), -10.0, 50.0),  # overpaid
        (dt.date(2024, 4, 1), None, 50.0),
    ]
    df = session.createDataFrame(rows, schema)
    missed = F.coalesce(delinquency.installments_missed("overdue", "due"), F.lit(0))
    first = delinquency.first_missed_date("snapshot", missed)
    dpd = delinquency.days_past_due("snapshot", first, F.coalesce("overdue", F.lit(0.0)))
    got = [tuple(r) for r in df.select(missed, dpd).collect()]
    assert got == [(4, 121), (1, 29), (1, 28), (1, 31), (0, None), (0, 0), (0, 0)]


def test_absurd_missed_counts(session):
    """Dates before year 1 exist in Spark alone, so their days past due are compared."""
    df = session.createDataFrame([(dt.date(2024, 1, 1), m) for m in (10**7, delinquency.MAX_MISSED_MONTHS + 1)], "s date, m int")
    first = delinquency.first_missed_date("s", "m")
    days = [r[0] for r in df.select(delinquency.days_past_due("s", first, F.lit(1))).collect()]
    assert days[1] is None
    assert days[0] == pytest.approx(10**7 / 12 * 365.2425, abs=31)


def test_threshold_flag_and_definition(session):
    got = values(session, ["29", "30", None, "-1"], lambda c: delinquency.threshold_flag(parsing.parse_number(c, INT), 30))
    assert got == [0, 1, 0, 0]
    assert delinquency.label_definition(60, 3) == "60dpd_3mob"


def test_one_hot_indicators(session):
    vocabulary = {"v": ("Bad", "Good")}
    df = session.createDataFrame([("Bad",), ("Good",), ("Unknown",), (None,), ("good",)], "v string")
    got = [tuple(r) for r in df.select(*encoding.one_hot_columns(vocabulary)).collect()]
    assert got == [(1, 0), (0, 1), (0, 0), (0, 0), (0, 0)]
    assert all(sum(row) <= 1 for row in got)


def test_month_calendar(spark):
    assert calendar.month_starts("2023-01-15", "2023-04-01") == [
        dt.date(2023, 1, 1), dt.date(2023, 2, 1), dt.date(2023, 3, 1), dt.date(2023, 4, 1),
    ]
    assert calendar.month_starts("2023-05-01", "2023-04-30") == []
    assert len(calendar.month_starts(S.DEFAULT_START, S.DEFAULT_END)) == 36
    spine = [r[0] for r in calendar.month_spine(spark, "2024-11-20", "2025-02-01").collect()]
    assert spine == [dt.date(2024, 11, 1), dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    assert calendar.month_spine(spark, "2025-02-01", "2024-01-01").count() == 0
    with pytest.raises(ValueError):
        calendar.as_date("2024/07/01")


def test_fitted_vocabulary_drops_bases_and_checks_size(spark, small_dir):
    from creditmart.operators.features import fit_vocabulary
    from creditmart.plans import catalog

    attributes = catalog.typed_attributes(spark, small_dir)
    financials = catalog.typed_financials(spark, small_dir)
    fitted = fit_vocabulary(attributes, financials)
    assert fitted["Credit_Mix"] == ("Bad", "Good", "Standard")
    assert "Unemployed" not in fitted["Occupation"]
    assert list(fitted["Occupation"]) == sorted(fitted["Occupation"])
    with pytest.raises(ValueError):
        fit_vocabulary(attributes, financials, limit=2)
