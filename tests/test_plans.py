"""Physical plan shape: built-in expressions only, filters at the scan, no needless shuffles."""

from __future__ import annotations

import contextlib
import io
import tempfile

from creditmart import schemas as S
from creditmart.operators.silver import clean_attributes, clean_clickstream, clean_financials, clean_loans
from creditmart.plans import catalog, layers
from creditmart.sources.feeds import read_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_flagship_is_one_stage_with_pushed_month_filter(spark, small_dir):
    plan = plan_text(catalog.loan_labels_end_to_end(spark, small_dir))
    assert "PushedFilters: [In(snapshot_date" in plan
    assert "Exchange" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_typing_transforms_do_not_shuffle(spark, small_dir):
    transforms = {
        S.LOANS: clean_loans,
        S.CLICKSTREAM: clean_clickstream,
        S.ATTRIBUTES: clean_attributes,
        S.FINANCIALS: clean_financials,
    }
    for feed, transform in transforms.items():
        plan = plan_text(transform(read_source(spark, small_dir, feed)))
        assert "Exchange" not in plan
        assert not any(node in plan for node in PYTHON_NODES)


def test_curve_reads_only_needed_columns_and_aggregates_map_side(spark, small_dir):
    plan = plan_text(catalog.bad_rate_curve(spark, small_dir))
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "paid_amt" not in read_schema and "balance" not in read_schema and "loan_id" not in read_schema
    assert "partial_sum" in plan


def test_month_reads_prune_partitions(spark, small_dir):
    mart = layers.Mart(tempfile.mkdtemp(prefix="creditmart-plan-"))
    months = layers.months_between(S.DEFAULT_START, S.DEFAULT_END)
    layers.land_dated_feed(mart, S.LOANS, read_source(spark, small_dir, S.LOANS), months)
    one = layers.read_bronze(spark, mart, S.LOANS, [catalog.ONE_MONTH])
    plan = plan_text(one)
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan
    assert "2024-07-01" in plan


def test_all_jobs_stay_jvm_side(spark, small_dir):
    for name in ("feature_store", "category_vocabulary", "iqr_cap_fit", "ledger_key_conflicts", "vintage_bad_rate"):
        plan = plan_text(getattr(catalog, name)(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_grouped_reports_pre_aggregate_before_shuffling(spark, small_dir):
    """A key holding a third of the rows must shrink to one row per map task before the shuffle:
    every aggregation over raw or typed rows runs a partial step first."""
    names = (
        "key_uniqueness",
        "snapshot_row_counts",
        "ledger_key_conflicts",
        "customer_key_conflicts",
        "vintage_bad_rate",
        "dpd_bucket_counts",
        "delinquency_roll_rates",
        "approx_column_cardinality",
        "feature_join_fanout",
    )
    for name in names:
        plan = plan_text(getattr(catalog, name)(spark, small_dir))
        aggregates = [line for line in plan.splitlines() if line.startswith("Functions [")]
        assert any("partial_" in line for line in aggregates), name
        assert "collect_list" not in plan and "collect_set" not in plan, name
