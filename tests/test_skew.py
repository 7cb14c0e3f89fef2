"""Reports stay exact when one key holds a third of all rows. The ledger here is made up for the
test: one loan snapshot is repeated a thousand times (two versions of it), next to ordinary loans."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.operators import curves, ledger_checks, profiling
from creditmart.operators.silver import clean_loans


def skewed_rows():
    rows = []
    hot = ("L0", "C000000003", "2023-01-01", "12", "6", "1200", "100", "100", "0", "600", "2023-07-01")
    restated = hot[:7] + ("0", "100") + hot[9:]
    rows += [hot] * 700 + [restated] * 300
    for loan in range(1, 500):
        for installment, month in ((5, "2023-06-01"), (6, "2023-07-01")):
            overdue = "100" if loan % 3 == 0 and installment == 6 else "0"
            rows.append(
                (f"L{loan}", f"C{loan:09d}", "2023-01-01", "12", str(installment), "1200", "100", "100",
                 overdue, "600", month)
            )
    return rows


def test_key_reports_are_exact_under_a_hot_key(spark):
    rows = skewed_rows()
    ledger = spark.createDataFrame(rows, S.text_struct(S.LOAN_COLUMNS)).repartition(8)

    conflicts = {(r.loan_id, r.snapshot_date): (r.rows, r.distinct_rows)
                 for r in profiling.ledger_key_conflicts(ledger).collect()}
    per_key = Counter((r[0], r[10]) for r in rows)
    distinct = Counter((r[0], r[10]) for r in set(rows))
    expected = {k: (n, distinct[k]) for k, n in per_key.items() if n > 1}
    assert conflicts == expected == {("L0", "2023-07-01"): (1000, 2)}

    uniqueness = profiling.key_uniqueness({"ledger": ledger}).first()
    assert uniqueness.rows == len(rows)
    assert uniqueness.distinct_values == len({r[1] for r in rows})


def test_roll_rates_count_a_hot_loan_once(spark):
    # One August row makes July a month with a next month.
    rows = [*skewed_rows(), ("L999", "C1", "2023-08-01", "12", "0", "1200", "0", "0", "0", "1200", "2023-08-01")]
    typed = clean_loans(spark.createDataFrame(rows, S.text_struct(S.LOAN_COLUMNS)).repartition(8))
    rates = {(r.snapshot_date.isoformat(), r.from_bucket, r.to_bucket): r.loans
             for r in curves.delinquency_roll_rates(typed).collect()}
    # June: 499 current loans; a third of them are 30-59 days late in July, the rest stay current.
    assert rates[("2023-06-01", "current", "30-59")] == 166
    assert rates[("2023-06-01", "current", "current")] == 333
    # July: the hot loan counts once (its worst restatement is one missed instalment).
    july = {k: v for k, v in rates.items() if k[0] == "2023-07-01"}
    assert sum(july.values()) == 500
    assert all(to == "absent" for _, _, to in july)


def brute_quantile(counts: dict[int, int], fraction: float) -> float:
    """Linear interpolation between the values at ranks floor(p) and ceil(p), p = f * (rows - 1)."""
    ordered = [v for v in sorted(counts) for _ in range(counts[v])]
    position = fraction * (len(ordered) - 1)
    low, high = ordered[int(position // 1)], ordered[-int(-position // 1)]
    return low + (position - position // 1) * (high - low)


def test_exact_quantiles_hold_a_hot_value_and_split_ranges(spark):
    # Made-up histograms: one column where a value holds a third of the rows, one with a single
    # value, one with two values, and one with many distinct values spread over many ranges.
    histograms = {
        "hot": {**{v: 1 + v % 4 for v in range(0, 600, 3)}, 300: 500},
        "single": {7: 3},
        "pair": {-2: 1, 9: 4},
        "wide": {v: 1 + (v * 7) % 5 for v in range(-900, 900, 2)},
    }
    rows = [(c, v, n) for c, counts in histograms.items() for v, n in counts.items()]
    histogram = spark.createDataFrame(rows, "column string, value int, n long").repartition(8)
    fractions = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    for ranges in (2, 5, 64):
        got = {r.column: r.q for r in profiling.exact_quantiles(histogram, fractions, ranges).collect()}
        assert set(got) == set(histograms)
        for column, counts in histograms.items():
            want = [brute_quantile(counts, f) for f in fractions]
            assert got[column] == [pytest.approx(w) for w in want], (ranges, column)


def peak_groups(df) -> int:
    """The most rows that one partition of a frame holds."""
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_history_of_a_customer_with_most_loans_is_spread(spark):
    # Made-up ledger: 400 loans of one customer, two starts, balances that change from month to month.
    rows = []
    for loan in range(400):
        start = "2023-01-01" if loan % 2 else "2023-03-01"
        months = ("2023-01-01", "2023-02-01", "2023-03-01") if loan % 2 else ("2023-03-01", "2023-04-01")
        for i, month in enumerate(months):
            overdue = "100" if loan % 4 == 1 and i == 1 else "0"
            rows.append((f"L{loan}", "C1", start, "12", str(i), "1200", "100", "100", overdue, str(1200 - 100 * i), month))
    typed = clean_loans(spark.createDataFrame(rows, S.text_struct(S.LOAN_COLUMNS)))
    history = ledger_checks.borrower_history(typed)
    found = {(r.loan_start_date.isoformat(), r.prior_loans, r.late_loans, r.worst_dpd, r.debt) for r in history.collect()}
    assert found == {("2023-01-01", 0, 0, None, 0.0), ("2023-03-01", 200, 100, 31, 200 * 1100.0)}
    assert history.count() == 400

    spread = curves.spread_by(typed.select("loan_id", "snapshot_date"), "loan_id")
    assert spread.rdd.getNumPartitions() == 8
    assert peak_groups(spread) < len(rows) / 4
    # Loans meet start dates only after they were added up: no join has a row for each loan and start date.
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join Inner"):]
    assert "loan_id" not in joined.splitlines()[1] and "Aggregate [Customer_ID" in joined


def test_roll_rates_deal_out_loans_before_they_group(spark):
    typed = clean_loans(spark.createDataFrame(skewed_rows(), S.text_struct(S.LOAN_COLUMNS)))
    plan = curves.delinquency_roll_rates(typed)._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan[plan.index("Aggregate [loan_id"):]
    assert grouped.index("RepartitionByExpression [loan_id") > grouped.index("Generate explode")
