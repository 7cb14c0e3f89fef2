"""Delinquency measures of one ledger row: missed instalments, first missed date, days past due.

Every value is computed from the row alone, so these expressions need no window or shuffle and
apply unchanged to batch and streaming ledgers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.parsing import as_column

# A date is a 32-bit count of days, and so is a difference of two dates. Both end a little beyond
# this many months before a ledger's snapshots; only then is there no first missed date.
MAX_MISSED_MONTHS = 70_500_000


def months_on_book(installment_num: Column | str) -> Column:
    """Loan age in months: the instalment index itself, not a difference of dates."""
    return as_column(installment_num).cast("int")


def installments_missed(overdue: Column | str, due: Column | str) -> Column:
    """Ceiling of overdue over due, dividing in double precision.

    Money is 32-bit float, so 99.9 over 33.3 gives 4. NULL when due is 0, either input is NULL or
    the count does not fit an int. Negative when overpaid.
    """
    ratio = F.try_divide(as_column(overdue).cast("double"), as_column(due).cast("double"))
    return F.ceil(ratio).try_cast("int")


def first_missed_date(snapshot: Column | str, missed: Column | str) -> Column:
    """The snapshot moved back one calendar month per missed instalment; NULL unless positive.

    The day is clipped to the end of the target month, so 31 March less one month is 28 February.
    """
    count = as_column(missed)
    in_range = (count > F.lit(0)) & (count <= F.lit(MAX_MISSED_MONTHS))
    return F.when(in_range, F.add_months(as_column(snapshot), -count))


def days_past_due(
    snapshot: Column | str, first_missed: Column | str, overdue: Column | str
) -> Column:
    """Calendar days from the first missed date to the snapshot when anything is overdue, else 0.

    Calendar days make one missed instalment 28 or 29 days on 1 March. With an overdue amount but
    no first missed date (nothing was due) the result is NULL: unknown, not current.
    """
    return F.when(
        as_column(overdue) > F.lit(0), F.datediff(as_column(snapshot), as_column(first_missed))
    ).otherwise(F.lit(0))


def threshold_flag(value: Column | str, threshold: int | Column) -> Column:
    """1 when the value is at or above the threshold, otherwise 0; NULL gives 0."""
    limit = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(as_column(value) >= limit, F.lit(1)).otherwise(F.lit(0))


def label_definition(dpd: int, mob: int) -> str:
    """The text recorded with each label, such as ``30dpd_6mob``."""
    return f"{dpd}dpd_{mob}mob"


def label_definition_column(dpd: Column, mob: Column) -> Column:
    """``label_definition`` for thresholds and loan ages held in columns."""
    return F.concat(dpd.cast("string"), F.lit("dpd_"), mob.cast("string"), F.lit("mob"))
