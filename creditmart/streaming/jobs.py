"""Structured Streaming versions of the landing, typing, labelling and monitoring jobs.

Rows arrive as files in a landing folder. Landing writes into the same month table as the batch
landing: every micro-batch has a folder of its own under each month it has rows for, which a replay
after a restart overwrites. Typing and labelling append to month-partitioned tables of their own,
which Spark's file sink commits through its metadata log. With a checkpoint, a restart neither loses
nor repeats a row, and a late row simply lands in its own month. Running aggregates (bad-rate curve, arrival counts) keep
their counts in checkpointed state keyed by a small domain (loan age, snapshot date), and publish
the complete result by overwriting a small table on every micro-batch, which is idempotent when
a batch is replayed.

Every starter returns the running ``StreamingQuery``. The default trigger processes what is
available and stops; pass ``trigger={"processingTime": "1 minute"}`` to run continuously.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmart import schemas as S
from creditmart.functions.delinquency import threshold_flag
from creditmart.functions.parsing import parse_date
from creditmart.operators.curves import late_spells, matured_cohort_filter
from creditmart.operators.labels import label_loans
from creditmart.operators.landing import snapshot_filter
from creditmart.operators.silver import clean_loans
from creditmart.sources.feeds import as_text
from creditmart.sources.storage import LOAD, keep_months_open, read_table, write_snapshots, write_table

AVAILABLE_NOW = {"availableNow": True}
SPELL_TYPES = {
    "loan_id": S.STRING, "started": S.DATE, "last_late": S.DATE, "snapshots": S.LONG, "worst_dpd": S.INT, "cured": S.DATE
}
#: Micro-batch that reported a loan's spells.
REPORT = "report"


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming all-text feed from Parquet files arriving in ``folder``.

    All files count, whatever their names. ``file_pattern`` selects a feed's files by name, so that
    several feeds may share one landing folder; ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(S.text_struct(tuple(columns)))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return as_text(reader.parquet(folder), columns)


def append_partitioned(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    partition_by: Sequence[str] = (S.SNAPSHOT,),
    trigger: Mapping[str, object] = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a per-row stream to a month-partitioned Parquet table, exactly once."""
    keep_months_open(df.sparkSession)
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*partition_by)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(sink)
    )


def publish_complete(
    aggregated: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep a streaming aggregate in checkpointed state and overwrite ``sink`` with all of it."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, sink)

    return (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def landed(raw: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """The rows month landing keeps, text unchanged."""
    return snapshot_filter(raw, months)


def typed_ledger(raw: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Landed ledger rows, typed with their delinquency measures; every value is row-local."""
    return clean_loans(landed(raw, months))


def start_landing(
    raw: DataFrame,
    months: Sequence[dt.date],
    table: str,
    checkpoint: str,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
    name: str = "stream",
    fmt: str = "parquet",
) -> StreamingQuery:
    """Land a stream in a raw month table, next to what batches and other streams landed there.

    Streams into one table need different names. A month gets a folder per micro-batch with rows for it.
    """

    def land(batch: DataFrame, batch_id: int) -> None:
        marked = batch.withColumn(LOAD, F.lit(f"{name}-{batch_id}"))
        write_snapshots(marked, table, fmt, partition_by=(S.SNAPSHOT, LOAD))

    return (
        landed(raw, months)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_typed_ledger(
    raw: DataFrame, months: Sequence[dt.date], sink: str, checkpoint: str, **options
) -> StreamingQuery:
    return append_partitioned(typed_ledger(raw, months), sink, checkpoint, **options)


def start_label_store(
    raw: DataFrame,
    months: Sequence[dt.date],
    sink: str,
    checkpoint: str,
    dpd: int = S.DEFAULT_DPD,
    mob: int = S.DEFAULT_MOB,
    **options,
) -> StreamingQuery:
    labels = label_loans(typed_ledger(raw, months), dpd, mob)
    return append_partitioned(labels, sink, checkpoint, **options)


def running_bad_rate_counts(
    raw: DataFrame,
    months: Sequence[dt.date],
    dpd: int = S.DEFAULT_DPD,
    cutoff: dt.date = S.MATURITY_CUTOFF,
) -> DataFrame:
    """Streaming per-``mob`` row and bad-row counts of matured loans."""
    matured = matured_cohort_filter(typed_ledger(raw, months), cutoff)
    return matured.groupBy("mob").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(threshold_flag("dpd", dpd)).alias("bad_rows")
    )


def start_bad_rate_curve(
    raw: DataFrame,
    months: Sequence[dt.date],
    sink: str,
    checkpoint: str,
    dpd: int = S.DEFAULT_DPD,
    cutoff: dt.date = S.MATURITY_CUTOFF,
    **options,
) -> StreamingQuery:
    counts = running_bad_rate_counts(raw, months, dpd, cutoff)
    return publish_complete(counts, sink, checkpoint, **options)


def bad_rate_from_counts(counts: DataFrame) -> DataFrame:
    """The curve from published counts, by ascending ``mob``."""
    return counts.select(
        "mob", (F.col("bad_rows").cast("double") / F.col("rows").cast("double")).alias("bad_rate")
    ).orderBy("mob")


def start_arrival_counts(raw: DataFrame, sink: str, checkpoint: str, **options) -> StreamingQuery:
    """Running rows per parsed snapshot date; NULL and unparseable dates share one NULL group."""
    counts = (
        raw.select(parse_date(S.SNAPSHOT).alias("snapshot_date"))
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return publish_complete(counts, sink, checkpoint, **options)


def start_late_spells(
    raw: DataFrame,
    months: Sequence[dt.date],
    sink: str,
    checkpoint: str,
    dpd: int = S.DEFAULT_DPD,
    trigger: Mapping[str, object] = AVAILABLE_NOW,
) -> StreamingQuery:
    """Report the spells of every loan that a micro-batch has rows of; ``read_late_spells`` reads them.

    The state keeps the distinct dates of a loan with their days past due. A late row can lengthen,
    split or join spells, so all spells of its loan are reported anew. They go to a folder per
    micro-batch, which a replay overwrites.
    """
    late = F.when(F.col("dpd") >= dpd, F.col("dpd")).alias("late_dpd")
    states = typed_ledger(raw, months).groupBy("loan_id").agg(F.collect_set(F.struct("snapshot_date", late)).alias("states"))

    def report(batch: DataFrame, batch_id: int) -> None:
        spells = late_spells(batch.select("loan_id", F.inline("states")))
        write_snapshots(spells.withColumn(REPORT, F.lit(batch_id)), sink, partition_by=(REPORT,))

    return (
        states.writeStream.outputMode("update")
        .foreachBatch(report)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def read_late_spells(spark: SparkSession, sink: str) -> DataFrame:
    """The spells that each loan's newest report has. Once a loan has spells, so has every later report."""
    reports = read_table(spark, sink, {**SPELL_TYPES, REPORT: S.LONG})
    newest = F.max(REPORT).over(Window.partitionBy("loan_id"))
    return reports.withColumn("newest", newest).where(F.col(REPORT) == F.col("newest")).select(*SPELL_TYPES)
