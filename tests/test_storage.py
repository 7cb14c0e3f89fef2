"""Layer storage laws: reruns change nothing, one month touches one month, empty months behave.

Every test builds its own small raw feeds (made-up rows for the test) and a fresh mart folder.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Observation
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.operators.features import row_indicators
from creditmart.plans import layers
from creditmart.sources.feeds import read_feed
from creditmart.sources.storage import (
    OPEN_FILES,
    OPEN_FILES_SETTING,
    observed_months,
    path_exists,
    read_snapshots,
    write_snapshots,
    write_table,
)
from creditmart.streaming import jobs as streams

JAN, FEB, MAR = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def ledger_row(loan, month, installment, overdue="0", due="100", snapshot=None):
    start = "2023-08-01"
    return (
        loan, "C000000001", start, "12", str(installment), "1200", due, "100", overdue, "600",
        snapshot if snapshot is not None else month.isoformat(),
    )


@pytest.fixture()
def mart():
    return layers.Mart(tempfile.mkdtemp(prefix="creditmart-mart-"))


def raw_ledger(spark, rows):
    return spark.createDataFrame(rows, S.text_struct(S.LOAN_COLUMNS))


def contents(df):
    return sorted(tuple(str(v) for v in row) for row in df.collect())


def test_dated_landing_keeps_first_of_month_text_only(spark, mart):
    rows = [
        ledger_row("L1", JAN, 5),
        ledger_row("L1", JAN, 5),  # an exact repeat stays repeated
        ledger_row("L2", JAN, 5, snapshot="2024/01/01"),
        ledger_row("L3", JAN, 5, snapshot="2024-01-15"),
        ledger_row("L4", JAN, 5, snapshot=None),
        ledger_row("L5", JAN, 5, snapshot="2019-01-01"),
    ]
    rows[4] = rows[4][:-1] + (None,)
    layers.land_dated_feed(mart, S.LOANS, raw_ledger(spark, rows), [JAN, FEB])
    landed = layers.read_bronze(spark, mart, S.LOANS)
    assert [r.loan_id for r in landed.collect()] == ["L1", "L1"]


def test_rerun_is_idempotent(spark, mart):
    raw = raw_ledger(spark, [ledger_row("L1", m, i) for i, m in enumerate([JAN, FEB, MAR], start=5)])
    months = [JAN, FEB, MAR]
    for _ in range(2):
        layers.land_dated_feed(mart, S.LOANS, raw, months)
        layers.build_silver_dated(spark, mart, S.LOANS, months)
        layers.build_label_store(spark, mart, months)
    assert layers.read_bronze(spark, mart, S.LOANS).count() == 3
    assert layers.read_silver(spark, mart, S.LOANS).count() == 3
    assert [r.snapshot_date for r in layers.read_labels(spark, mart).collect()] == [FEB]


def test_one_month_rerun_leaves_other_months(spark, mart):
    first = raw_ledger(spark, [ledger_row("L1", JAN, 5), ledger_row("L1", FEB, 6)])
    layers.land_dated_feed(mart, S.LOANS, first, [JAN, FEB])
    changed = raw_ledger(spark, [ledger_row("L9", FEB, 6), ledger_row("L9", JAN, 5)])
    layers.land_month(mart, S.LOANS, changed, "2024-02-01")
    stored = {(r.loan_id, r.snapshot_date) for r in layers.read_bronze(spark, mart, S.LOANS).collect()}
    assert stored == {("L1", "2024-01-01"), ("L9", "2024-02-01")}


def test_empty_month_keeps_earlier_landing(spark, mart):
    layers.land_dated_feed(mart, S.LOANS, raw_ledger(spark, [ledger_row("L1", JAN, 5)]), [JAN])
    layers.land_month(mart, S.LOANS, raw_ledger(spark, [ledger_row("L2", FEB, 6)]), "2024-01-01")
    assert [r.loan_id for r in layers.read_bronze(spark, mart, S.LOANS).collect()] == ["L1"]


def test_month_text_is_checked_before_reading(spark, mart):
    with pytest.raises(ValueError):
        layers.land_month(mart, S.LOANS, raw_ledger(spark, []), "2024/07/01")
    assert not path_exists(spark, mart.path(layers.BRONZE[S.LOANS]))


def test_silver_and_labels_skip_when_input_absent(spark, mart):
    assert layers.build_silver_dated(spark, mart, S.LOANS, [JAN]) is None
    assert layers.build_label_store(spark, mart, [JAN]) is None
    assert layers.build_silver_customer(spark, mart, S.ATTRIBUTES) is None


def test_new_label_definition_replaces_old_and_clears_empty_months(spark, mart):
    raw = raw_ledger(
        spark,
        [ledger_row("L1", JAN, 6, overdue="100"), ledger_row("L2", FEB, 3), ledger_row("L2", MAR, 4)],
    )
    months = [JAN, FEB, MAR]
    layers.land_dated_feed(mart, S.LOANS, raw, months)
    layers.build_silver_dated(spark, mart, S.LOANS, months)
    layers.build_label_store(spark, mart, months)
    assert {r.label_def for r in layers.read_labels(spark, mart).collect()} == {"30dpd_6mob"}
    layers.build_label_store(spark, mart, months, dpd=60, mob=3)
    stored = layers.read_labels(spark, mart).collect()
    assert [(r.loan_id, r.label_def, r.snapshot_date) for r in stored] == [("L2", "60dpd_3mob", FEB)]


def test_month_without_typed_input_is_left_alone(spark, mart):
    raw = raw_ledger(spark, [ledger_row("L1", JAN, 6)])
    layers.land_dated_feed(mart, S.LOANS, raw, [JAN])
    layers.build_silver_dated(spark, mart, S.LOANS, [JAN])
    layers.build_label_store(spark, mart, [JAN])
    layers.build_label_store(spark, mart, [FEB])
    assert layers.read_labels(spark, mart).count() == 1


def test_feature_store_needs_both_customer_tables(spark, mart):
    with pytest.raises(Exception):
        layers.build_feature_store(spark, mart)


def test_backfill_restart_matches_uninterrupted_run(spark, small_dir):
    from creditmart.sources.feeds import read_sources

    sources = read_sources(spark, small_dir, list(S.FEED_COLUMNS))
    whole = layers.Mart(tempfile.mkdtemp(prefix="creditmart-whole-"))
    expected = {r.table: r.rows for r in layers.backfill(spark, sources, whole).collect()}
    restarted = layers.Mart(tempfile.mkdtemp(prefix="creditmart-restart-"))
    layers.land_dated_feed(restarted, S.LOANS, sources[S.LOANS], layers.months_between(S.DEFAULT_START, S.DEFAULT_END))
    layers.build_silver_dated(spark, restarted, S.LOANS, [JAN])
    got = {r.table: r.rows for r in layers.backfill(spark, sources, restarted).collect()}
    assert got == expected
    assert set(got) == set(layers.ALL_TABLES)
    assert contents(layers.read_labels(spark, restarted)) == contents(layers.read_labels(spark, whole))


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up names with quotes, commas, line breaks, non-ASCII letters and stray spaces.
    rows = [
        ("C1", 'Ana "Zed" Ortiz', "34_", "123-45-6789", "Teacher", "2024-01-01"),
        ("C2", "Lee, Bo", "", " ", "_______", "2024-01-01"),
        ("C3", "  Åsa Ñúñez  ", None, None, None, "2024-01-01"),
        ("C4", "two\nlines", "1", "123-45-6789 ", "teacher", "2024-01-01"),
    ]
    raw = spark.createDataFrame(rows, S.text_struct(S.ATTRIBUTE_COLUMNS))
    path = tempfile.mkdtemp(prefix="creditmart-csv-") + "/attributes"
    write_table(raw, path, fmt="csv")
    back = read_feed(spark, path, S.ATTRIBUTE_COLUMNS, fmt="csv")
    assert back.columns == list(S.ATTRIBUTE_COLUMNS)
    assert sorted(back.collect()) == sorted(raw.collect())


def test_audit_counts_and_sample(spark, mart):
    raw = raw_ledger(spark, [ledger_row("L1", JAN, 6, overdue="100"), ledger_row("L2", JAN, 6)])
    layers.land_dated_feed(mart, S.LOANS, raw, [JAN])
    layers.build_silver_dated(spark, mart, S.LOANS, [JAN])
    layers.build_label_store(spark, mart, [JAN])
    counts, sample = layers.audit_labels(spark, mart, sample=1)
    assert [tuple(r) for r in counts.collect()] == [(JAN, "30dpd_6mob", 2, 1)]
    assert sample.count() == 1


def test_row_counts_and_feeds_from_explicit_paths(spark, small_dir):
    import os

    from creditmart.operators.profiling import row_counts
    from creditmart.sources.feeds import parquet_scan

    paths = {feed: os.path.join(small_dir, f"{feed}.parquet") for feed in S.FEED_COLUMNS}
    feeds = layers.raw_feeds(spark, paths)
    ledger = feeds[S.LOANS]
    assert ledger.columns == list(S.LOAN_COLUMNS)
    assert ledger.count() == parquet_scan(spark, paths[S.LOANS]).count()
    per_month = {r.snapshot_date: r.rows for r in row_counts(ledger, "snapshot_date").collect()}
    assert sum(per_month.values()) == row_counts(ledger).first().rows


def test_landing_without_rebalance_lands_the_same_rows(spark, mart):
    raw = raw_ledger(spark, [ledger_row("L1", JAN, 5), ledger_row("L2", FEB, 6), ledger_row("L2", FEB, 6)])
    layers.land_dated_feed(mart, S.LOANS, raw, [JAN, FEB], rebalance=False)
    assert contents(layers.read_bronze(spark, mart, S.LOANS)) == contents(raw)


def test_csv_raw_layer_gives_the_same_mart(spark, small_dir):
    from creditmart.sources.feeds import read_sources

    sources = read_sources(spark, small_dir, list(S.FEED_COLUMNS))
    as_parquet = layers.Mart(tempfile.mkdtemp(prefix="creditmart-parquet-"))
    as_csv = layers.Mart(tempfile.mkdtemp(prefix="creditmart-csv-"), bronze_format="csv")
    counts_parquet = {r.table: r.rows for r in layers.backfill(spark, sources, as_parquet).collect()}
    counts_csv = {r.table: r.rows for r in layers.backfill(spark, sources, as_csv).collect()}
    assert counts_csv == counts_parquet
    for feed in S.FEED_COLUMNS:
        assert contents(layers.read_bronze(spark, as_csv, feed)) == contents(
            layers.read_bronze(spark, as_parquet, feed)
        ), feed
    assert contents(layers.read_features(spark, as_csv)) == contents(layers.read_features(spark, as_parquet))


def test_newest_month_preview_reads_one_month(spark, mart):
    from creditmart.sources.storage import newest_month_rows, stored_months

    raw = raw_ledger(spark, [ledger_row(f"L{i}", m, 5) for i in range(7) for m in (JAN, FEB, MAR)])
    layers.land_dated_feed(mart, S.LOANS, raw, [JAN, FEB, MAR])
    path = mart.path(layers.BRONZE[S.LOANS])
    assert stored_months(spark, path) == ["2024-01-01", "2024-02-01", "2024-03-01"]
    preview = newest_month_rows(spark, path, layers.bronze_types(S.LOANS))
    rows = preview.collect()
    assert len(rows) == 5 and {r.snapshot_date for r in rows} == {"2024-03-01"}
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        preview.explain("formatted")
    partition_filter = next(l for l in buffer.getvalue().splitlines() if l.startswith("PartitionFilters"))
    assert "2024-03-01" in partition_filter
    empty = newest_month_rows(spark, mart.path("absent"), layers.bronze_types(S.LOANS))
    assert empty.count() == 0 and empty.columns == list(S.LOAN_COLUMNS)


def test_changed_ledger_leaves_no_old_grid_labels(spark, mart):
    path = mart.path("grid")
    months = [JAN, FEB]

    def grid(rows):
        typed = layers.type_dated_feed(mart, S.LOANS, raw_ledger(spark, rows), months)
        return contents(layers.build_label_grid(path, typed, (30,), (3, 6)).select("loan_id", "label_def", "snapshot_date"))

    assert grid([ledger_row("L1", JAN, 6), ledger_row("L2", FEB, 6)]) == [
        ("L1", "30dpd_6mob", "2024-01-01"),
        ("L2", "30dpd_6mob", "2024-02-01"),
    ]
    assert grid([ledger_row("L1", JAN, 3), ledger_row("L2", FEB, 6)]) == [
        ("L1", "30dpd_3mob", "2024-01-01"),
        ("L2", "30dpd_6mob", "2024-02-01"),
    ]


def test_months_of_a_dropped_plan_are_none_and_other_errors_show(spark):
    seen = Observation()
    months = spark.range(5).select(F.lit("2024-01-01").alias("month"))
    observed = months.observe(seen, F.collect_set("month").alias("months"))
    observed.where("false").write.format("noop").mode("overwrite").save()
    assert observed_months(seen) == set()

    class Broken:
        @property
        def get(self):
            return spark.sparkContext._jvm.java.util.ArrayDeque().pop()

    with pytest.raises(Py4JJavaError):
        observed_months(Broken())


def test_stored_ledger_is_filtered_by_loan_age_at_the_scan(spark, mart):
    typed = layers.type_dated_feed(mart, S.LOANS, raw_ledger(spark, [ledger_row("L1", JAN, 6)]), [JAN])
    plans = []
    write = layers.write_snapshots_replacing
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(layers, "write_snapshots_replacing", lambda df, *a, **k: plans.append(df) or write(df, *a, **k))
        layers.build_label_store(spark, mart, [JAN])
    assert typed.count() == 1
    with contextlib.redirect_stdout(io.StringIO()) as out:
        plans[0].explain("formatted")
    assert "EqualTo(mob,6)" in out.getvalue()


def test_batch_and_stream_share_a_month_table(spark, mart, tmp_path):
    """Batch January, a streamed February with a late January row, then a batch rerun and a restart."""
    arrivals, table = str(tmp_path / "arrivals"), mart.path(layers.BRONZE[S.LOANS])

    def stream_in(*rows):
        raw_ledger(spark, list(rows)).write.mode("append").parquet(arrivals)
        stream = streams.read_feed_stream(spark, arrivals, S.LOAN_COLUMNS)
        streams.start_landing(stream, [JAN, FEB], table, str(tmp_path / "checkpoint")).awaitTermination()

    batch = raw_ledger(spark, [ledger_row("L1", JAN, 5)])
    layers.land_dated_feed(mart, S.LOANS, batch, [JAN, FEB])
    stream_in(ledger_row("L2", FEB, 6), ledger_row("L3", JAN, 5))
    layers.land_dated_feed(mart, S.LOANS, batch, [JAN, FEB])
    stream_in(ledger_row("L4", FEB, 6))
    stored = layers.read_bronze(spark, mart, S.LOANS)
    assert sorted(r.loan_id for r in stored.collect()) == ["L1", "L2", "L3", "L4"]


def test_refresh_rebuilds_changed_months_only(spark, mart):
    rows = [ledger_row("L1", JAN, 5), ledger_row("L1", FEB, 6), ledger_row("L2", FEB, 5)]
    refresh = lambda rows: {r.snapshot_date: r.rebuilt for r in layers.refresh_ledger(mart, raw_ledger(spark, rows), [JAN, FEB, MAR]).collect()}
    assert refresh(rows) == {JAN: True, FEB: True}
    assert refresh(rows[::-1]) == {JAN: False, FEB: False}
    assert refresh([*rows, rows[0]]) == {JAN: True, FEB: False}
    assert layers.read_labels(spark, mart).count() == 1
    # Without a loan in its sixth month, February loses its labels.
    assert refresh([rows[0], rows[0], rows[2]]) == {JAN: False, FEB: True}
    assert layers.read_labels(spark, mart).count() == 0


def test_categories_that_differ_in_case_or_spaces_keep_their_columns(spark, mart):
    jobs = ["teacher", "Teacher", "Teacher ", "odd `name`, (x)=;", "Unemployed", None]
    attributes = [(f"C{k}", "N", "30", None, job, "2024-01-01") for k, job in enumerate(jobs)]
    financials = [tuple({"Customer_ID": f"C{k}", "Credit_Mix": "Good"}.get(name) for name in S.FINANCIAL_COLUMNS) for k in range(len(jobs))]
    for feed, rows in ((S.ATTRIBUTES, attributes), (S.FINANCIALS, financials)):
        layers.type_customer_feed(mart, feed, spark.createDataFrame(rows, S.text_struct(S.FEED_COLUMNS[feed])))
    found = {r.Customer_ID: r.indicators for r in row_indicators(layers.build_fitted_feature_store(spark, mart)).collect()}
    named = [f"Occupation_{job}" for job in jobs[:4]]
    assert found == {f"C{k}": [*named[k : k + 1], "Credit_Mix_Good"] for k in range(len(jobs))}


def test_more_months_than_open_files_are_all_written(spark, mart):
    own = spark.newSession()
    months = layers.months_between("2015-01-01", "2022-12-01")
    rows = [ledger_row(f"L{i}", months[i % len(months)], 1) for i in range(300)]
    path = mart.path("many")
    write_snapshots(raw_ledger(own, rows).coalesce(1), path, rebalance=False)
    assert own.conf.get(OPEN_FILES_SETTING) == str(OPEN_FILES) and len(months) > OPEN_FILES
    assert contents(read_snapshots(own, path, layers.bronze_types(S.LOANS))) == contents(raw_ledger(own, rows))
    own.conf.set(OPEN_FILES_SETTING, "5")
    write_snapshots(raw_ledger(own, rows[:3]), path)
    assert own.conf.get(OPEN_FILES_SETTING) == "5"


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_erasure_rewrites_months_with_few_and_many_customers(spark, mart, monkeypatch, few):
    # Made-up ledger: L1 has an owner in January only, L2 belongs to somebody else.
    monkeypatch.setattr(layers, "FEW_IDS", few)
    rebalanced = []
    write = layers.write_snapshots
    monkeypatch.setattr(layers, "write_snapshots", lambda *a, **b: rebalanced.append(b.get("rebalance", True)) or write(*a, **b))
    ledger = raw_ledger(spark, [ledger_row(loan, month, 1) for loan in ("L1", "L2") for month in layers.months_between("2023-01-01", "2023-02-01")])
    owner = F.expr("case when loan_id = 'L2' then 'C2' when snapshot_date = '2023-01-01' then ' C1 ' end")
    ledger = ledger.withColumn("Customer_ID", owner)
    layers.land_dated_feed(mart, S.LOANS, ledger, layers.months_between("2023-01-01", "2023-02-01"))
    rebalanced.clear()
    report = {r.table: (r.erased, r.rows) for r in layers.erase_customers(spark, mart, spark.createDataFrame([("C1",)], "Customer_ID string"), ledger).collect()}
    assert report[layers.BRONZE[S.LOANS]] == (2, 2)
    assert {r.loan_id for r in layers.read_bronze(spark, mart, S.LOANS).collect()} == {"L2"}
    assert rebalanced == [few == 0]
