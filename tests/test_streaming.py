"""Streaming jobs: a restart from the checkpoint neither loses nor repeats rows, and the final
result equals the batch job over the same rows, late rows included."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.operators import curves
from creditmart.operators.labels import label_loans
from creditmart.operators.silver import clean_loans
from creditmart.plans.layers import bronze_types, months_between
from creditmart.sources.feeds import read_source
from creditmart.sources.storage import read_snapshots, read_table
from creditmart.streaming import jobs as streams

MONTHS = months_between(S.DEFAULT_START, S.DEFAULT_END)
PATTERN = "ledger-*.parquet"


def sorted_rows(df):
    return sorted(tuple("" if v is None else str(v) for v in row) for row in df.collect())


@pytest.fixture()
def arrivals(spark, small_dir):
    """The small ledger split in two arrival files: early months first, later months (and a
    share of late rows) second."""
    raw = read_source(spark, small_dir, S.LOANS)
    table = raw.toPandas()
    late = table["snapshot_date"].fillna("") >= "2024-06"
    folder = tempfile.mkdtemp(prefix="creditmart-landing-")
    return raw, folder, [table[~late], table[late]]


def drop_file(folder, frame, index):
    import pyarrow as pa

    pq.write_table(pa.Table.from_pandas(frame, preserve_index=False), os.path.join(folder, f"ledger-{index}.parquet"))


def test_landing_restart_is_exactly_once(spark, arrivals):
    raw, folder, parts = arrivals
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    sink, checkpoint = f"{work}/bronze", f"{work}/checkpoint"

    def run():
        stream = streams.read_feed_stream(spark, folder, S.LOAN_COLUMNS, PATTERN)
        streams.start_landing(stream, MONTHS, sink, checkpoint).awaitTermination()

    drop_file(folder, parts[0], 0)
    run()
    drop_file(folder, parts[1], 1)
    run()
    run()  # nothing new: nothing changes
    landed = read_snapshots(spark, sink, bronze_types(S.LOANS))
    expected = streams.landed(raw, MONTHS)
    assert sorted_rows(landed) == sorted_rows(expected)


def test_label_stream_equals_batch_labels(spark, arrivals):
    raw, folder, parts = arrivals
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    sink, checkpoint = f"{work}/labels", f"{work}/checkpoint"
    for index, part in enumerate(parts):
        drop_file(folder, part, index)
        stream = streams.read_feed_stream(spark, folder, S.LOAN_COLUMNS, PATTERN)
        streams.start_label_store(stream, MONTHS, sink, checkpoint).awaitTermination()
    stored = read_snapshots(spark, sink, S.LABEL_TYPES)
    expected = label_loans(clean_loans(streams.landed(raw, MONTHS)))
    assert sorted_rows(stored) == sorted_rows(expected)


def test_running_curve_survives_restart(spark, arrivals):
    raw, folder, parts = arrivals
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    sink, checkpoint = f"{work}/curve", f"{work}/checkpoint"
    for index, part in enumerate(parts):
        drop_file(folder, part, index)
        stream = streams.read_feed_stream(spark, folder, S.LOAN_COLUMNS, PATTERN)
        streams.start_bad_rate_curve(stream, MONTHS, sink, checkpoint).awaitTermination()
    counts = read_table(spark, sink, {"mob": S.INT, "rows": S.LONG, "bad_rows": S.LONG})
    got = streams.bad_rate_from_counts(counts)
    expected = curves.bad_rate_curve(clean_loans(streams.landed(raw, MONTHS)))
    assert sorted_rows(got) == sorted_rows(expected)


def test_arrival_counts_survive_restart(spark, arrivals):
    raw, folder, parts = arrivals
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    sink, checkpoint = f"{work}/counts", f"{work}/checkpoint"
    for index, part in enumerate(parts):
        drop_file(folder, part, index)
        stream = streams.read_feed_stream(spark, folder, S.LOAN_COLUMNS, PATTERN)
        streams.start_arrival_counts(stream, sink, checkpoint).awaitTermination()
    got = read_table(spark, sink, {"snapshot_date": S.DATE, "rows": S.LONG})
    assert got.agg(F.sum("rows")).first()[0] == raw.count()
    assert got.count() == got.select("snapshot_date").distinct().count()


def test_late_rows_correct_reported_spells(spark):
    """Made-up loans: rows arrive out of order, repeated, and after a restart."""
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    folder, sink, checkpoint = f"{work}/arrivals", f"{work}/spells", f"{work}/checkpoint"

    def arrive(*rows):
        """``rows``: loan, month of 2024 and instalments missed."""
        values = [(loan, "c", "2023-12-01", "10", str(k), "1000", "100", "0", str(100 * missed), "500", f"2024-{k:02}-01") for loan, k, missed in rows]
        spark.createDataFrame(values, S.text_struct(S.LOAN_COLUMNS)).write.mode("append").parquet(folder)
        stream = streams.read_feed_stream(spark, folder, S.LOAN_COLUMNS)
        streams.start_late_spells(stream, MONTHS, sink, checkpoint).awaitTermination()
        found = streams.read_late_spells(spark, sink).collect()
        return sorted((r.loan_id, r.started.month, r.last_late.month, r.snapshots, r.cured and r.cured.month) for r in found)

    assert arrive(("a", 2, 2), ("a", 6, 3), ("b", 3, 0)) == [("a", 2, 6, 2, None)]
    # A month in time splits the spell, another one ends it; b becomes late, c always was.
    assert arrive(("a", 4, 0), ("a", 8, 0), ("b", 4, 2), ("c", 1, 5)) == [("a", 2, 2, 1, 4), ("a", 6, 6, 1, 8), ("b", 4, 4, 1, None), ("c", 1, 1, 1, None)]
    # A restated month joins both again; repeated rows change nothing.
    assert arrive(("a", 4, 2), ("a", 2, 2)) == [("a", 2, 6, 3, 8), ("b", 4, 4, 1, None), ("c", 1, 1, 1, None)]
    worst = {r.loan_id: r.worst_dpd for r in streams.read_late_spells(spark, sink).collect()}
    assert worst == {"a": 92, "b": 60, "c": 153}


def test_typed_stream_writes_months_without_sorting_its_rows(spark, arrivals):
    raw, folder, parts = arrivals
    work = tempfile.mkdtemp(prefix="creditmart-stream-")
    drop_file(folder, parts[0], 0)
    own = spark.newSession()
    stream = streams.read_feed_stream(own, folder, S.LOAN_COLUMNS, PATTERN)
    query = streams.start_typed_ledger(stream, MONTHS, f"{work}/silver", f"{work}/checkpoint")
    query.awaitTermination()
    assert int(own.conf.get("spark.sql.maxConcurrentOutputFileWriters")) >= len(MONTHS)
    assert own.read.parquet(f"{work}/silver").count() == clean_loans(streams.landed(spark.read.parquet(folder), MONTHS)).count()
