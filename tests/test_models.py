"""Point-in-time features, default models and feature relevance, against plain versions of each."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditmart.operators import history, models

DAY = dt.date(2024, 6, 1)


def month(k: int) -> dt.date:
    return dt.date(2024, k, 1)


def test_features_never_postdate_their_label(spark):
    versions = [("a", month(2), 5), ("a", month(4), 7), ("a", month(4), None), ("a", month(9), 1), ("b", month(8), 3), (None, month(1), 9), ("c", None, 4)]
    labels = [("a", month(k)) for k in (1, 2, 3, 4, 8)] * 2 + [("b", month(7)), (None, month(9)), ("c", month(9)), ("a ", month(9))]
    table = spark.createDataFrame(versions, "Customer_ID string, snapshot_date date, x int")
    rows = spark.createDataFrame(labels, "Customer_ID string, snapshot_date date")
    find = lambda known: sorted((r.snapshot_date, r.taken, r.x) for r in history.as_of_join(rows, known, [F.col("x")], "taken").collect())
    expected = [(month(2), month(2), 5), (month(3), month(2), 5), (month(4), month(4), None), (month(8), month(4), None)]
    assert find(table) == sorted(expected * 2, key=lambda r: r[:2])
    later = spark.createDataFrame([("a", dt.date(2025, 1, 1), 0)], table.schema)
    assert find(table.unionByName(later)) == find(table)


def plain_regression(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    """Weights and intercept by Newton's method, to machine precision."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([2 * penalty] * (x.shape[1] - 1) + [0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (chance - y) / len(y) + ridge @ weights
        weights -= np.linalg.solve((x.T * (chance * (1 - chance))) @ x / len(y) + ridge, slope)
    return weights


def test_default_probabilities_equal_an_independent_solver(spark):
    """Made-up loans with gaps, a constant feature and one that is never known."""
    pick = random.Random(1)
    rows = []
    for k in range(400):
        a, b = pick.gauss(1000, 300), pick.choice([None, 0, 1, 2])
        rows.append((k, a if k % 7 else None, b, 5, None, int(pick.random() < 1 / (1 + np.exp((a - 1000) / 200)))))
    table = spark.createDataFrame(rows, "id int, a double, b int, same int, never double, label int")
    found = models.default_probability(table, ["a", "b", "same", "never"], F.col("id") < 300).orderBy("id").collect()
    x = np.array([[np.nan if v is None else v for v in row[1:3]] for row in rows], float)
    x = np.where(np.isnan(x), np.nanmean(x[:300], axis=0), x)
    x = (x - x[:300].mean(axis=0)) / x[:300].std(axis=0, ddof=1)
    weights = plain_regression(x[:300], np.array([row[5] for row in rows[:300]]), models.PENALTY)
    expected = 1 / (1 + np.exp(-(x @ weights[:-1] + weights[-1])))
    assert [r.probability for r in found] == pytest.approx(expected, rel=1e-4)
    assert [r.fitted for r in found] == [k < 300 for k in range(400)]
    alike = models.default_probability(table.where("label = 1"), ["a"], F.lit(True))
    assert {r.probability for r in alike.collect()} == {1.0}
    assert {r.probability for r in models.default_probability(table, ["a"], F.lit(False)).collect()} == {None}


def test_separation_equals_all_pairs(spark):
    pick = random.Random(4)
    rows = [(name, None if pick.random() < 0.1 else float(pick.randrange(span)), int(pick.random() < 0.3)) for name, span in (("wide", 500), ("narrow", 3), ("hot", 1)) for _ in range(300)]
    rows += [("good only", 1.0, 0), ("unknown", None, 1)]
    values = spark.createDataFrame(rows, "feature string, value double, label int").repartition(6)
    found = {r.feature: r for r in models.separation(values).collect()}
    mirrored = {r.feature: r.auc for r in models.separation(values.withColumn("value", -F.col("value"))).collect()}
    for name in ("wide", "narrow", "hot"):
        bad, good = ([v for f, v, label in rows if f == name and v is not None and label == k] for k in (1, 0))
        auc = sum((a > b) + (a == b) / 2 for a in bad for b in good) / len(bad) / len(good)
        assert (found[name].labels, found[name].positives) == (len(bad) + len(good), len(bad))
        assert found[name].auc == pytest.approx(auc)
        assert mirrored[name] == pytest.approx(1 - auc)
    assert found["good only"].auc is None
    assert "unknown" not in found
