"""Profiling and data-quality reports over raw and typed tables.

Every report is a grouped or global aggregation evaluated by Spark; only its (small) result leaves
the executors. Where a report needs "distinct rows" or "distinct keys", rows are first reduced with
a grouped count, which Spark pre-aggregates inside each map task: a key or a set of exact copies
holding a third of the table becomes one row per task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.parsing import parse_date
from creditmart.operators.landing import drop_reason


def _union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _pairs(columns: list[tuple[Column, ...]], names: tuple[str, ...]) -> Column:
    """Explode a list of same-shaped tuples of Columns into rows with the given field names."""
    return F.explode(
        F.array(
            *[F.struct(*[value.alias(name) for value, name in zip(row, names)]) for row in columns]
        )
    ).alias("pair")


def row_counts(df: DataFrame, by: str | list[str] | None = None) -> DataFrame:
    """Row count of a table, or per group when ``by`` is given."""
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))


def key_uniqueness(tables: Mapping[str, DataFrame], column: str = "Customer_ID") -> DataFrame:
    """Whether a column has no repeated value, per table; two NULLs count as a repeat.

    Distinct values are counted by grouping on the exact text (NULL is one group).
    """
    frames = [
        df.select(F.lit(name).alias("table"), F.col(column).alias("key"))
        for name, df in tables.items()
    ]
    per_key = _union_all(frames).groupBy("table", "key").agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("table").agg(
        F.lit(column).alias("column"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_values"),
    ).withColumn("is_unique", F.col("rows") == F.col("distinct_values"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """A column's distinct values, NULL included; order is not kept."""
    return df.select(column).distinct()


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each column's position, type and non-NULL count, with the table's row count.

    One scan per table computes all counts in a single aggregation; names, positions and types
    come from the schema.
    """
    frames = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{field.name}`")).alias(f"__c{i}") for i, field in enumerate(fields)],
        )
        rows = [
            (
                F.lit(field.name),
                F.lit(i + 1),
                F.lit(field.dataType.simpleString()),
                F.col(f"__c{i}"),
            )
            for i, field in enumerate(fields)
        ]
        frames.append(
            counts.select(F.col("__rows"), _pairs(rows, ("column", "position", "type", "non_null")))
            .select(
                F.lit(name).alias("table"),
                "pair.column",
                "pair.position",
                "pair.type",
                "pair.non_null",
                F.col("__rows").alias("rows"),
            )
        )
    return _union_all(frames)


def approx_column_cardinality(
    tables: Mapping[str, DataFrame], lg_config_k: int = 14
) -> DataFrame:
    """Exact row count and sketched distinct count of every column, one scan per table.

    Each column gets a HyperLogLog sketch (Apache DataSketches) of ``2**lg_config_k`` buckets.
    At the default of 14 the relative standard error is about 0.8%, so an estimate off by 10% is
    a more than ten-sigma event. A sketch is one fixed-size value of at most a few kilobytes,
    merged map-side, so memory and shuffle do not grow with the rows and a wide table is still
    one aggregation. Values are compared as exact text; empty text is a value, NULL is not. (A
    sketch ignores empty text, so each value gets a constant character in front.)
    """
    frames = []
    for name, df in tables.items():
        columns = df.columns
        sketched = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[
                F.hll_sketch_estimate(
                    F.hll_sketch_agg(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), lg_config_k)
                ).alias(f"__d{i}")
                for i, column in enumerate(columns)
            ],
        )
        rows = [(F.lit(column), F.col(f"__d{i}")) for i, column in enumerate(columns)]
        frames.append(
            sketched.select(F.col("__rows"), _pairs(rows, ("column", "approx_distinct"))).select(
                F.lit(name).alias("table"),
                "pair.column",
                F.col("__rows").alias("rows"),
                "pair.approx_distinct",
            )
        )
    return _union_all(frames)


def snapshot_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table and parsed snapshot date; NULL and unparseable dates form one NULL group."""
    frames = [
        df.select(F.lit(name).alias("table"), parse_date(S.SNAPSHOT).alias("snapshot_date"))
        for name, df in tables.items()
    ]
    return _union_all(frames).groupBy("table", "snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def ingest_drop_report(
    tables: Mapping[str, DataFrame], start: dt.date, end: dt.date
) -> DataFrame:
    """Rows that month landing drops, per table and reason."""
    frames = [
        df.select(F.lit(name).alias("table"), drop_reason(S.SNAPSHOT, start, end).alias("reason"))
        for name, df in tables.items()
    ]
    return (
        _union_all(frames)
        .filter(F.col("reason").isNotNull())
        .groupBy("table", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct whole rows of the keys that repeat, with their multiplicity; NULLs compare equal.

    Only the keys are counted over the whole table. Whole rows are compared for repeated keys alone.
    """
    names = {name: f"__key{k}" for k, name in enumerate(keys)}
    repeated = df.groupBy(*(F.col(name).alias(key) for name, key in names.items())).count().where("count > 1")
    same = [F.col(name).eqNullSafe(F.col(key)) for name, key in names.items()]
    return df.join(repeated, same, "left_semi").groupBy(*[F.col(f"`{name}`") for name in df.columns]).agg(
        F.count(F.lit(1)).alias("__copies")
    )


def ledger_key_conflicts(ledger: DataFrame) -> DataFrame:
    """Loan snapshots present more than once, telling exact repeats from conflicting restatements.

    Groups by ``loan_id`` and the stored ``snapshot_date`` text. ``distinct_rows`` of 1 means pure
    repeats; more means the copies disagree.
    """
    return (
        _copies(ledger, ["loan_id", "snapshot_date"])
        .groupBy("loan_id", "snapshot_date")
        .agg(F.sum("__copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )


def customer_key_conflicts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Customers with more than one row per table: rows, distinct whole rows, distinct snapshots."""
    frames = [
        _copies(df, ["Customer_ID"])
        .groupBy("Customer_ID")
        .agg(
            F.sum("__copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("snapshot_date").alias("snapshots"),
        )
        .select(F.lit(name).alias("table"), "Customer_ID", "rows", "distinct_rows", "snapshots")
        for name, df in tables.items()
    ]
    return _union_all(frames)


def quality_flag_summary(attributes: DataFrame) -> DataFrame:
    """One row: rows, impossible ages, missing ages, malformed ids and unemployed rows."""
    return attributes.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Age_Anomaly_Flag") == 1, 1)).alias("age_anomaly_rows"),
        F.count(F.when(F.col("Age").isNull(), 1)).alias("age_null_rows"),
        F.count(F.when(F.col("SSN_Flag") == 1, 1)).alias("ssn_flag_rows"),
        F.count(F.when(F.col("Occupation") == S.UNEMPLOYED, 1)).alias("unemployed_rows"),
    )


def stack_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long ``(column, value)`` rows of several same-typed columns, NULL values kept."""
    rows = [(F.lit(name), F.col(name)) for name in columns]
    return df.select(_pairs(rows, ("column", "value"))).select("pair.column", "pair.value")


def cap_impact_report(
    parsed: DataFrame, caps: Mapping[str, tuple[int | None, int]] = S.CAPS
) -> DataFrame:
    """How many parsed values each clamp or cap raises, lowers, and how many are NULL."""
    aggregates = []
    rows = []
    for i, (name, (low, high)) in enumerate(caps.items()):
        value = F.col(name)
        raised = F.count(F.when(value < F.lit(low), 1)) if low is not None else F.lit(0).cast("bigint")
        aggregates += [
            raised.alias(f"__r{i}"),
            F.count(F.when(value > F.lit(high), 1)).alias(f"__l{i}"),
            F.count(F.when(value.isNull(), 1)).alias(f"__n{i}"),
        ]
        rows.append(
            (
                F.lit(name),
                F.lit(low).cast("int"),
                F.lit(high).cast("int"),
                F.col(f"__r{i}"),
                F.col(f"__l{i}"),
                F.col(f"__n{i}"),
            )
        )
    names = ("column", "lower", "upper", "raised", "lowered", "nulls")
    return parsed.agg(*aggregates).select(_pairs(rows, names)).select(*[f"pair.{n}" for n in names])


def iqr_cap_fit(
    parsed: DataFrame, columns: list[str], k: float = 1.5, ranges: int = 256
) -> DataFrame:
    """Outlier caps: the largest observed value strictly below the upper interquartile fence.

    Quartiles are exact with linear interpolation (see ``exact_quantiles``). Values are first
    reduced to a histogram of distinct values with their counts, so every later step reads
    per-value counts rather than rows. ``cap`` is NULL when the interquartile range is zero or no
    value lies below the fence (no cap).
    """
    histogram = (
        stack_values(parsed, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    quartiles = exact_quantiles(histogram, [0.25, 0.75], ranges)
    return _caps_below_fence(histogram, quartiles, k)


def exact_quantiles(
    histogram: DataFrame, fractions: list[float], ranges: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Exact quantiles of each column of a ``(column, value, n)`` histogram of distinct values.

    Returns ``(column, q)`` with ``q[i]`` the ``fractions[i]`` quantile, interpolated linearly
    between the values at ranks ``floor(p)`` and ``ceil(p)`` for ``p = fraction * (rows - 1)``
    (0-based ranks over all rows, repeats included).

    A fixed-size quantile sketch over each column's distinct values gives ``ranges - 1``
    splitters, cutting the column into value ranges of similar distinct count. Row counts per
    range and their running totals (at most ``ranges`` rows per column) show which range holds
    each wanted rank, and only those ranges are ranked value by value. So no task holds more
    than one range of a column's distinct values, however many there are, and a value holding a
    third of the rows is still one histogram row.
    """
    value = F.col("value").cast("double")
    cuts = [i / ranges for i in range(1, ranges)]
    # One array of ranges - 1 doubles per column: a proven size bound, so it is broadcast.
    splitters = histogram.groupBy("column").agg(
        F.percentile_approx(value, cuts, accuracy).cast("array<double>").alias("splitters")
    )
    ranged = histogram.join(F.broadcast(splitters), on="column").select(
        "column",
        "value",
        "n",
        F.size(F.filter("splitters", lambda s: s < value)).alias("range"),
    )
    per_range = ranged.groupBy("column", "range").agg(F.sum("n").alias("rows"))
    located = per_range.select(
        "column",
        "range",
        (F.sum("rows").over(Window.partitionBy("column").orderBy("range")) - F.col("rows")).alias(
            "before"
        ),
        "rows",
        F.sum("rows").over(Window.partitionBy("column")).alias("total"),
    )
    wanted = located.select("column", "total").distinct().select(
        "column",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        ((F.col("total") - 1) * F.lit(float(fraction))).alias("position"),
                    )
                    for i, fraction in enumerate(fractions)
                ]
            )
        ).alias("w"),
    ).select(
        "column",
        "w.i",
        "w.position",
        F.explode(
            F.array(
                F.struct(F.lit("low").alias("end"), F.floor("w.position").alias("rank")),
                F.struct(F.lit("high").alias("end"), F.ceil("w.position").alias("rank")),
            )
        ).alias("r"),
    ).select("column", "i", "position", "r.end", "r.rank")
    targets = wanted.join(located, on="column").filter(
        (F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("rows"))
    ).select("column", "range", "i", "position", "end", (F.col("rank") - F.col("before")).alias("at"))
    chosen = targets.select("column", "range").distinct()
    in_range = Window.partitionBy("column", "range").orderBy("value")
    ranked = (
        # At most two ranges per column and fraction: a proven size bound, so broadcast.
        ranged.join(F.broadcast(chosen), on=["column", "range"], how="left_semi")
        .withColumn("upto", F.sum("n").over(in_range))
        .select("column", "range", "value", (F.col("upto") - F.col("n")).alias("from"), "upto")
    )
    # Two ranks per column and fraction: a proven size bound, so the targets are broadcast.
    picked = ranked.join(F.broadcast(targets), on=["column", "range"]).filter(
        (F.col("at") >= F.col("from")) & (F.col("at") < F.col("upto"))
    )
    ends = picked.groupBy("column", "i", "position").agg(
        F.max(F.when(F.col("end") == "low", F.col("value").cast("double"))).alias("low"),
        F.max(F.when(F.col("end") == "high", F.col("value").cast("double"))).alias("high"),
    )
    quantile = F.col("low") + (F.col("position") - F.floor("position")) * (F.col("high") - F.col("low"))
    return ends.groupBy("column").agg(
        F.array(*[F.max(F.when(F.col("i") == i, quantile)) for i in range(len(fractions))]).alias("q")
    )


def iqr_cap_fit_approx(
    parsed: DataFrame, columns: list[str], k: float = 1.5, accuracy: int = 10000
) -> DataFrame:
    """``iqr_cap_fit`` with approximate quartiles (rank error about ``1/accuracy`` of the rows).

    Quartiles come from a mergeable quantile sketch in one pass; each is an observed value.
    """
    values = stack_values(parsed, columns).filter(F.col("value").isNotNull())
    quartiles = values.groupBy("column").agg(
        F.percentile_approx(F.col("value"), [0.25, 0.75], accuracy).cast("array<double>").alias("q")
    )
    histogram = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return _caps_below_fence(histogram, quartiles, k)


def monthly_feature_profile(
    df: DataFrame, features: list[str], by: str = S.SNAPSHOT, ranges: int = 256
) -> DataFrame:
    """Per ``by`` value and feature: rows, non-NULL values, mean, min, max and exact quartiles.

    Counts and moments come from one wide aggregation grouped on ``by``. Quartiles are exact with
    linear interpolation (see ``exact_quantiles``) over a histogram of distinct values keyed by
    ``(by, feature)``, so a month or a value holding a third of the rows is one histogram row per
    map task before any shuffle. NULL values count as rows but not as values; a feature with no
    value in a month has NULL mean, bounds and quartiles.
    """
    moments = []
    rows = []
    for i, name in enumerate(features):
        value = F.col(name)
        moments += [
            F.count(value).alias(f"__c{i}"),
            F.avg(value.cast("double")).alias(f"__a{i}"),
            F.min(value).alias(f"__lo{i}"),
            F.max(value).alias(f"__hi{i}"),
        ]
        rows.append(
            (F.lit(name), F.col(f"__c{i}"), F.col(f"__a{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}"))
        )
    names = ("feature", "non_null", "mean", "min", "max")
    summary = (
        df.groupBy(by)
        .agg(F.count(F.lit(1)).alias("rows"), *moments)
        .select(by, "rows", _pairs(rows, names))
        .select(by, "rows", *[f"pair.{n}" for n in names])
    )
    stacked = df.select(
        by, _pairs([(F.lit(name), F.col(name)) for name in features], ("feature", "value"))
    ).select(F.struct(by, "pair.feature").alias("column"), F.col("pair.value").alias("value"))
    histogram = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    quartiles = exact_quantiles(histogram, [0.25, 0.5, 0.75], ranges).select(
        F.col(f"column.{by}").alias(by),
        F.col("column.feature").alias("feature"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("p75"),
    )
    return summary.join(quartiles, on=[by, "feature"], how="left").select(
        by, "feature", "rows", "non_null", "mean", "min", "max", "p25", "median", "p75"
    )


def _caps_below_fence(histogram: DataFrame, quartiles: DataFrame, k: float) -> DataFrame:
    fences = quartiles.select(
        "column",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("q3"),
    ).withColumn("fence", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    # One row per capped column: a proven size bound, so the fences are broadcast.
    below = (
        histogram.join(F.broadcast(fences), on="column")
        .filter(F.col("value").cast("double") < F.col("fence"))
        .groupBy("column")
        .agg(F.max("value").alias("cap"))
    )
    return fences.join(below, on="column", how="left").select(
        "column",
        "q1",
        "q3",
        "fence",
        F.when(F.col("q3") != F.col("q1"), F.col("cap")).cast("int").alias("cap"),
    )


def content_fingerprint(df: DataFrame, key: str) -> DataFrame:
    """A row per ``key`` that tells whether two tables have the same rows there, repeats included.

    The row count and two sums of row hashes do not depend on the order of rows and are added up
    within tasks first. NULL and empty text give different hashes.
    """
    cells = [cell for name in df.columns for cell in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *sums)


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, optionally after sorting on a unique key for repeatable output."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def latest_snapshot(df: DataFrame, n: int = 5, column: str = S.SNAPSHOT) -> DataFrame:
    """Up to ``n`` rows of the newest snapshot present.

    The newest date is one aggregated row, a proven size bound, so it is broadcast into a
    semi-join; partition pruning applies when ``df`` is a partitioned table.
    """
    newest = df.agg(F.max(column).alias(column))
    return df.join(F.broadcast(newest), on=column, how="left_semi").limit(n).select(*df.columns)
