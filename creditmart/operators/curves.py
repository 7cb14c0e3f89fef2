"""Bad-rate curves and delinquency summaries over the typed ledger.

Rates count ledger rows, not loans: a repeated row weighs twice. They are neither cumulative nor
weighted by balance. Each summary is one grouped aggregation with map-side partial aggregation, so
a hot customer or month adds work to the scan, not to one reducer. Roll rates deal out loans first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.delinquency import threshold_flag


def matured_cohort_filter(silver: DataFrame, cutoff: dt.date = S.MATURITY_CUTOFF) -> DataFrame:
    """Loans started strictly before ``cutoff``; NULL start dates drop."""
    return silver.filter(F.col("loan_start_date") < F.lit(cutoff))


def share(flag: Column) -> Column:
    """Share of rows where a 0/1 flag is 1, as a double."""
    return F.sum(flag).cast("double") / F.count(F.lit(1)).cast("double")


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows of a key together, in as many partitions as the session's shuffles have.

    A loan seldom has two rows of a month. Summing up by loan and month before the shuffle then saves
    nothing and holds a group for every row of an input split in memory. Partitions asked for by number
    are not joined into larger ones afterwards, so each task holds a small share of the groups.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def rate_by_group(df: DataFrame, key: str, flag: str, name: str = "rate") -> DataFrame:
    """Mean of a 0/1 flag per non-NULL group key."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(share(F.col(flag)).alias(name))


def bad_rate_curve(
    silver: DataFrame, dpd: int = S.DEFAULT_DPD, cutoff: dt.date = S.MATURITY_CUTOFF
) -> DataFrame:
    """Share of matured-loan rows at least ``dpd`` days past due, per month on book, by ``mob``."""
    flagged = matured_cohort_filter(silver, cutoff).select(
        "mob", threshold_flag("dpd", dpd).alias("dpd_flag")
    )
    return rate_by_group(flagged, "mob", "dpd_flag", "bad_rate").orderBy("mob")


def vintage_bad_rate(silver: DataFrame, dpd: int = S.DEFAULT_DPD) -> DataFrame:
    """Bad-rate curve per start-month cohort, with the row count behind each rate."""
    return (
        silver.filter(F.col("loan_start_date").isNotNull())
        .groupBy("loan_start_date", "mob")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            share(threshold_flag("dpd", dpd)).alias("bad_rate"),
        )
    )


def bad_rate_by_threshold(
    silver: DataFrame,
    thresholds: Sequence[int] = (1, 30, 60, 90),
    cutoff: dt.date = S.MATURITY_CUTOFF,
) -> DataFrame:
    """Matured-loan bad-rate curves for several thresholds from one aggregation."""
    per_mob = matured_cohort_filter(silver, cutoff).groupBy("mob").agg(
        *[share(threshold_flag("dpd", t)).alias(f"rate_{t}") for t in thresholds]
    )
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).alias("dpd_threshold"), F.col(f"rate_{t}").alias("bad_rate"))
                for t in thresholds
            ]
        )
    ).alias("pair")
    return per_mob.select("mob", pairs).select("pair.dpd_threshold", "mob", "pair.bad_rate")


def final_installment_view(
    silver: DataFrame,
    installment: int = S.FINAL_INSTALLMENT,
    dpd: int = S.DEFAULT_DPD,
    cutoff: dt.date = S.MATURITY_CUTOFF,
) -> DataFrame:
    """Matured loans' rows at one instalment, good and bad alike, with their delinquency flag."""
    return (
        matured_cohort_filter(silver, cutoff)
        .filter(F.col("installment_num") == F.lit(installment))
        .select(
            "loan_id",
            "Customer_ID",
            "loan_start_date",
            "snapshot_date",
            "dpd",
            threshold_flag("dpd", dpd).alias("dpd_flag"),
        )
    )


def dpd_bucket(dpd: Column | str) -> Column:
    """``current``, ``1-29``, ``30-59``, ``60-89``, ``90+`` or ``unknown`` (NULL)."""
    days = F.col(dpd) if isinstance(dpd, str) else dpd
    return (
        F.when(days.isNull(), F.lit("unknown"))
        .when(days < F.lit(1), F.lit("current"))
        .when(days < F.lit(30), F.lit("1-29"))
        .when(days < F.lit(60), F.lit("30-59"))
        .when(days < F.lit(90), F.lit("60-89"))
        .otherwise(F.lit("90+"))
    )


def dpd_bucket_counts(silver: DataFrame) -> DataFrame:
    """Rows and overdue amount per snapshot month and days-past-due bucket."""
    return (
        silver.select("snapshot_date", dpd_bucket("dpd").alias("bucket"), "overdue_amt")
        .groupBy("snapshot_date", "bucket")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col("overdue_amt").cast("double")).alias("overdue"),
        )
    )


def delinquency_roll_rates(silver: DataFrame) -> DataFrame:
    """How loans move between days-past-due buckets from one snapshot month to the next.

    A loan's month is rated by its worst (largest) days past due, so repeated and restated ledger
    rows count once; a month whose rows all have unknown days past due is ``unknown``. A loan with
    no row in the next month rolls to ``absent`` (paid off, for example). Months whose next month
    is not in the ledger say nothing about moves and are left out. One row per
    month, from-bucket and to-bucket: ``loans``, and ``share``, the fraction of that month's
    from-bucket loans; the shares of a from-bucket sum to 1.

    No join is needed: every ledger row is sent once as the "from" side of its own month and
    once as the "to" side of the month before, and one grouped aggregation on (loan, month)
    meets the two sides. The rows of a loan are brought together before they are doubled, so the
    shuffle carries only the loan key, a month and the days past due, once for each row.
    """
    rows = silver.filter(F.col("loan_id").isNotNull() & F.col("snapshot_date").isNotNull())
    def side(month: Column, is_from: bool) -> Column:
        return F.struct(month.alias("month"), F.lit(is_from).alias("is_from"), F.col("dpd"))

    both = F.array(side(F.col("snapshot_date"), True), side(F.add_months("snapshot_date", -1), False))
    by_loan = spread_by(rows.select("loan_id", "snapshot_date", "dpd"), "loan_id")
    sides = by_loan.select("loan_id", F.explode(both).alias("side")).select(
        "loan_id", "side.month", "side.is_from", "side.dpd"
    )
    per_loan = (
        sides.groupBy("loan_id", "month")
        .agg(
            F.count(F.when(F.col("is_from"), 1)).alias("from_rows"),
            F.max(F.when(F.col("is_from"), F.col("dpd"))).alias("from_dpd"),
            F.count(F.when(~F.col("is_from"), 1)).alias("to_rows"),
            F.max(F.when(~F.col("is_from"), F.col("dpd"))).alias("to_dpd"),
        )
        .filter(F.col("from_rows") > 0)
    )
    moves = per_loan.select(
        F.col("month").alias("snapshot_date"),
        dpd_bucket("from_dpd").alias("from_bucket"),
        F.when(F.col("to_rows") == 0, F.lit("absent"))
        .otherwise(dpd_bucket("to_dpd"))
        .alias("to_bucket"),
    )
    counted = moves.groupBy("snapshot_date", "from_bucket", "to_bucket").agg(
        F.count(F.lit(1)).alias("loans")
    )
    observed = rows.select(F.add_months("snapshot_date", -1).alias("snapshot_date")).distinct()
    counted = counted.join(observed, "snapshot_date", "left_semi")
    # At most seven to-buckets per (month, from-bucket): each window partition is a handful of rows.
    from_loans = F.sum("loans").over(Window.partitionBy("snapshot_date", "from_bucket"))
    return counted.select(
        "snapshot_date",
        "from_bucket",
        "to_bucket",
        "loans",
        (F.col("loans").cast("double") / from_loans.cast("double")).alias("share"),
    )


def late_spells(states: DataFrame) -> DataFrame:
    """Spells of lateness: the longest runs of a loan's late dates with no other date of it in between.

    ``states`` has ``loan_id``, ``snapshot_date`` and ``late_dpd``, NULL where a row is not late. One
    late row makes a date late. Months without rows do not end a spell. Returns ``loan_id``,
    ``started``, ``last_late``, ``snapshots`` (dates), ``worst_dpd`` and ``cured``, the loan's next
    date, on which it is not late any more; NULL if there is none yet.
    """
    dates = states.groupBy("loan_id", "snapshot_date").agg(F.max("late_dpd").alias("late_dpd"))
    onwards = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    cured = F.min(F.when(F.col("late_dpd").isNull(), F.col("snapshot_date"))).over(onwards)
    return (
        dates.withColumn("cured", cured)  # all dates of a spell have it in common
        .filter(F.col("late_dpd").isNotNull())
        .groupBy("loan_id", "cured")
        .agg(
            F.min("snapshot_date").alias("started"),
            F.max("snapshot_date").alias("last_late"),
            F.count(F.lit(1)).alias("snapshots"),
            F.max("late_dpd").alias("worst_dpd"),
        )
        .select("loan_id", "started", "last_late", "snapshots", "worst_dpd", "cured")
    )
