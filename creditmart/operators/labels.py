"""Default labels: was a loan at least ``dpd`` days past due at month on book ``mob``?

The label is read at exactly one loan age. A loan whose ledger never reaches that age gets no row,
and a loan that was late earlier but is current at that age is labelled 0. Every qualifying silver
row gives a label row, so repeated ledger rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmart import schemas as S
from creditmart.functions.delinquency import (
    label_definition,
    label_definition_column,
    threshold_flag,
)

LABEL_COLUMNS = tuple(S.LABEL_TYPES)


def mob_filter(silver: DataFrame, mob: int) -> DataFrame:
    """Keep ledger rows at exactly one loan age."""
    return silver.filter(F.col("mob") == F.lit(mob))


def label_loans(silver: DataFrame, dpd: int = S.DEFAULT_DPD, mob: int = S.DEFAULT_MOB) -> DataFrame:
    """Label store rows: ``loan_id, Customer_ID, label, label_def, snapshot_date``."""
    return mob_filter(silver, mob).select(
        "loan_id",
        "Customer_ID",
        threshold_flag("dpd", dpd).alias("label"),
        F.lit(label_definition(dpd, mob)).alias("label_def"),
        "snapshot_date",
    )


def label_grid(
    silver: DataFrame,
    dpds: Sequence[int] = (30, 60, 90),
    mobs: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Labels for every (threshold, loan age) pair in one pass over the ledger.

    Rows at any of the loan ages are read once and fanned out to one row per threshold, so the
    ledger is scanned once for the whole grid.
    """
    threshold = F.explode(F.array(*[F.lit(value) for value in dpds])).alias("threshold")
    at_ages = silver.filter(F.col("mob").isin(list(mobs))).select(
        "loan_id", "Customer_ID", "dpd", "mob", "snapshot_date", threshold
    )
    return at_ages.select(
        "loan_id",
        "Customer_ID",
        threshold_flag("dpd", F.col("threshold")).alias("label"),
        label_definition_column(F.col("threshold"), F.col("mob")).alias("label_def"),
        "snapshot_date",
    )


def overdue_unlabelled(
    silver: DataFrame, dpd: int = S.DEFAULT_DPD, mob: int = S.DEFAULT_MOB
) -> DataFrame:
    """Label-age rows labelled good although money is overdue, with the reason.

    ``dpd_unknown``: overdue with nothing due, so days past due are unknown. ``below_threshold``:
    late, but fewer days than the threshold (one missed instalment counted from February).
    """
    rows = mob_filter(silver, mob).filter(
        (threshold_flag("dpd", dpd) == F.lit(0)) & (F.col("overdue_amt") > F.lit(0))
    )
    reason = F.when(F.col("dpd").isNull(), F.lit("dpd_unknown")).otherwise(F.lit("below_threshold"))
    return rows.select("loan_id", "snapshot_date", "overdue_amt", "dpd", reason.alias("reason"))
