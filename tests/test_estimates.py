"""Jobs whose result is approximate or open are checked against their stated bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.plans import catalog


def test_cardinality_estimates_within_ten_percent(spark, small_dir):
    estimates = catalog.approx_column_cardinality(spark, small_dir).collect()
    feeds = {feed: catalog.read_source(spark, small_dir, feed) for feed in S.FEED_COLUMNS}
    assert len(estimates) == sum(len(columns) for columns in S.FEED_COLUMNS.values())
    for row in estimates:
        df = feeds[row.table]
        exact = df.select(F.count_distinct(F.col(row.column))).first()[0]
        assert row.rows == df.count()
        assert abs(row.approx_distinct - exact) <= 0.1 * exact


def test_approximate_caps_respect_rank_bound(spark, small_dir):
    parsed = catalog.parsed_capped_counts(spark, small_dir)
    for row in catalog.iqr_cap_fit_approx(spark, small_dir).collect():
        values = sorted(v[0] for v in parsed.select(row.column).collect() if v[0] is not None)
        n = len(values)
        for quartile, fraction in ((row.q1, 0.25), (row.q3, 0.75)):
            assert quartile in values
            target = fraction * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == quartile]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1
        assert row.fence == row.q3 + 1.5 * (row.q3 - row.q1)
        below = [v for v in values if v < row.fence]
        expected = max(below) if below and row.q3 != row.q1 else None
        assert row.cap == expected


def test_exact_caps_match_definition(spark, small_dir):
    parsed = catalog.parsed_capped_counts(spark, small_dir)
    for row in catalog.iqr_cap_fit(spark, small_dir).collect():
        values = sorted(v[0] for v in parsed.select(row.column).collect() if v[0] is not None)

        def percentile(fraction):
            position = fraction * (len(values) - 1)
            low = int(position)
            high = min(low + 1, len(values) - 1)
            return values[low] + (values[high] - values[low]) * (position - low)

        assert abs(row.q1 - percentile(0.25)) < 1e-9
        assert abs(row.q3 - percentile(0.75)) < 1e-9


def test_latest_preview_rows_come_from_newest_month(spark, small_dir):
    preview = catalog.latest_snapshot_preview(spark, small_dir).collect()
    ledger = catalog.typed_ledger(spark, small_dir)
    newest = ledger.agg(F.max("snapshot_date")).first()[0]
    in_month = ledger.filter(F.col("snapshot_date") == newest).collect()
    assert len(preview) == min(5, len(in_month))
    assert all(row in in_month for row in preview)
