"""Checks of the loan ledger before its labels are trusted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditmart import schemas as S
from creditmart.functions.calendar import month_keys
from creditmart.functions.delinquency import threshold_flag
from creditmart.functions.parsing import parse_date, parse_number
from creditmart.operators.curves import matured_cohort_filter, spread_by

CENTS = DecimalType(30, 2)
#: Parts that the loans of one customer are dealt into.
CUSTOMER_PARTS = 32


def ledger_reconciliation(landed: DataFrame) -> DataFrame:
    """Landed ledger rows whose overdue amount does not follow from the previous instalment.

    What is overdue should be what was overdue one instalment before, plus what is due, minus what
    was paid, to the cent. A restated instalment has several amounts, and any of them will do.
    ``reason`` is ``unreadable``, ``no_previous`` or ``differs``. Rows at instalment 0 open a ledger.

    Previous amounts are reduced to distinct keys first, so repeated rows multiply nothing.
    """
    due, paid, overdue = (parse_number(name, CENTS) for name in ("due_amt", "paid_amt", "overdue_amt"))
    rows = landed.select(
        "*",
        parse_number("installment_num", S.INT).cast("long").alias("_number"),
        overdue.alias("_overdue"),
        (overdue - due + paid).cast(DecimalType(34, 2)).alias("_before"),
    )
    readable = rows.where("_number is not null and _overdue is not null")
    amounts = readable.select(
        "loan_id", (F.col("_number") + 1).alias("_number"), F.col("_overdue").cast(DecimalType(34, 2)).alias("_before")
    ).distinct()
    previous = amounts.select("loan_id", "_number").distinct().withColumn("_previous", F.lit(True))
    reason = F.expr(
        "case when _number is null or _before is null then 'unreadable' when _number <= 0 or _fits then null "
        "when _previous then 'differs' else 'no_previous' end"
    )
    return (
        rows.join(previous, ["loan_id", "_number"], "left")
        .join(amounts.withColumn("_fits", F.lit(True)), ["loan_id", "_number", "_before"], "left")
        .withColumn("reason", reason)
        .where("reason is not null")
        .select("loan_id", parse_date(S.SNAPSHOT).alias(S.SNAPSHOT), "installment_num", "due_amt", "paid_amt", "overdue_amt", "reason")
    )


def unlabelled_loans(ledger: DataFrame, months: list[dt.date], mob: int = S.DEFAULT_MOB) -> DataFrame:
    """Loans of the raw ledger that get no label from the landed ``months``, and why.

    ``not_landed``: a row of the label's age exists, but its ``snapshot_date`` kept it from landing.
    ``skipped``: there are only older rows. ``not_reached``: the ledger ends before that age.
    """
    number = F.coalesce(parse_number("installment_num", S.INT), F.lit(0))
    at_age = number == mob
    landed = F.coalesce(F.col(S.SNAPSHOT).isin(month_keys(months)), F.lit(False))
    loans = ledger.groupBy("loan_id").agg(
        F.max(number).alias("last_installment"),
        F.max(at_age).alias("_seen"),
        F.max(at_age & landed).alias("_labelled"),
    )
    reason = F.when(F.col("_seen"), "not_landed").when(F.col("last_installment") > mob, "skipped").otherwise("not_reached")
    return loans.where("not _labelled").select("loan_id", "last_installment", reason.alias("reason"))


def label_month_outcomes(
    typed: DataFrame, dpd: int = S.DEFAULT_DPD, final: int = S.FINAL_INSTALLMENT, cutoff: dt.date = S.MATURITY_CUTOFF
) -> DataFrame:
    """How well lateness at each earlier month on book foretells lateness at the final one.

    A matured loan is late at an age when any of its rows there is ``dpd`` days past due. ``caught``
    is the share of loans late in the end that were late at that age, ``confirmed`` the share of
    those late at that age that also are in the end.
    """
    states = matured_cohort_filter(typed, cutoff).groupBy("loan_id", "mob").agg(F.max(threshold_flag("dpd", dpd)).alias("late"))
    end = F.max(F.when(F.col("mob") == final, F.col("late"))).over(Window.partitionBy("loan_id"))
    total = lambda value: F.sum(value).cast("long")
    counts = (
        states.withColumn("end", end)
        .where((F.col("mob") < final) & F.col("end").isNotNull())
        .groupBy("mob")
        .agg(
            F.count("*").alias("loans"),
            total("late").alias("late"),
            total("end").alias("late_at_end"),
            total(F.col("late") * F.col("end")).alias("late_both"),
        )
    )
    share = lambda name: F.try_divide(F.col("late_both").cast("double"), F.col(name).cast("double"))
    return counts.select("*", share("late_at_end").alias("caught"), share("late").alias("confirmed"))


def early_warning(typed: DataFrame, dpd: int = S.DEFAULT_DPD, mob: int = S.DEFAULT_MOB) -> DataFrame:
    """For loans too young for a label: how often labelled loans in the same state turned out bad.

    A loan's state at an age is the greatest number of instalments it had missed there, 0 at least.
    A young loan is compared at its greatest age.
    """
    states = typed.groupBy("loan_id", "mob").agg(
        F.greatest(F.max("installments_missed"), F.lit(0)).alias("missed"), F.max(threshold_flag("dpd", dpd)).alias("late")
    )
    loan = Window.partitionBy("loan_id")
    states = states.select(
        "loan_id",
        "mob",
        "missed",
        F.max(F.when(F.col("mob") == mob, F.col("late"))).over(loan).alias("bad"),
        F.max("mob").over(loan).alias("last"),
    )
    known = states.where("bad is not null").groupBy("mob", "missed").agg(F.count("*").alias("alike"), F.sum("bad").cast("long").alias("bad"))
    young = states.where((F.col("last") < mob) & (F.col("mob") == F.col("last"))).select("loan_id", "mob", "missed")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("alike", "bad")]
    return young.join(known, ["mob", "missed"], "left").select(
        "loan_id", "mob", "missed", *counts, F.try_divide(F.col("bad").cast("double"), F.col("alike").cast("double")).alias("bad_share")
    )


def borrower_history(typed: DataFrame, dpd: int = S.DEFAULT_DPD) -> DataFrame:
    """What the ledger knew about the borrower of each loan before the loan started.

    Returns one row per loan, customer and start date: ``prior_loans``, ``late_loans`` (those ever
    ``dpd`` days past due), ``worst_dpd`` and ``debt``, the newest balance of each prior loan added up.

    A loan's row tells its balance until the loan's next one. Rows of a customer with the same two dates
    are added up before they meet the start dates, so a customer with a third of all loans brings few.
    """
    key = ["loan_id", "Customer_ID", "loan_start_date"]
    loans = spread_by(typed.select(*key).dropna(), "loan_id").distinct()
    starts = loans.select("Customer_ID", "loan_start_date").distinct()
    part = F.pmod(F.hash("loan_id"), F.lit(CUSTOMER_PARTS)).alias("_part")
    rows = typed.where("snapshot_date is not null and Customer_ID is not null").select("Customer_ID", part, "loan_id", "snapshot_date", "dpd", "balance")
    one = ["Customer_ID", "_part", "loan_id"]
    months = spread_by(rows, "Customer_ID", "_part").groupBy(*one, "snapshot_date").agg(F.max("dpd").alias("dpd"), F.max("balance").alias("balance"))
    loan = Window.partitionBy(*one).orderBy("snapshot_date")
    late = F.count(F.when(F.col("dpd") >= dpd, 1)).over(loan.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    spans = months.select(
        *one,
        "snapshot_date",
        F.lead("snapshot_date").over(loan).alias("until"),
        (F.row_number().over(loan) == 1).alias("first"),
        ((late == 1) & (F.col("dpd") >= dpd)).alias("first_late"),
        "dpd",
        "balance",
    )
    known = F.col("loan_id").isNotNull()
    steps = spans.groupBy("Customer_ID", "_part", "snapshot_date", "until").agg(
        F.count(F.when(F.col("first") & known, 1)).alias("loans"),
        F.count(F.when(F.col("first_late") & known, 1)).alias("late"),
        F.max("dpd").alias("dpd"),
        F.sum(F.col("balance").cast("double")).alias("balance"),
    )
    newest = F.col("until").isNull() | (F.col("until") >= F.col("loan_start_date"))
    history = (
        spread_by(steps, "Customer_ID")
        .join(starts, "Customer_ID")
        .where("snapshot_date < loan_start_date")
        .groupBy("Customer_ID", "loan_start_date")
        .agg(
            F.sum("loans").alias("prior_loans"),
            F.sum("late").alias("late_loans"),
            F.max("dpd").alias("worst_dpd"),
            F.sum(F.when(newest, F.col("balance"))).alias("debt"),
        )
    )
    zero = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return loans.join(history, ["Customer_ID", "loan_start_date"], "left").select(
        *key, zero("prior_loans", "long"), zero("late_loans", "long"), "worst_dpd", zero("debt", "double")
    )
