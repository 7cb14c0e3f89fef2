"""Layer jobs: land raw feeds (bronze), type them (silver), build labels and features (gold).

Each job reads its input once, runs one lazy plan and writes one table. Dated tables are
partitioned by ``snapshot_date`` and a job touches only the months it is given, so the monthly
call a scheduler makes and a whole-range backfill are the same code, and rerunning any job, or the
whole backfill after a stop, converges to the same tables.

Layout under one root folder (all names fixed)::

    bronze_lms_loan_daily/snapshot_date=.../   bronze_features_attributes/
    bronze_feature_clickstream/snapshot_date=.../   bronze_features_financials/
    silver_... (same four)   gold_label_store/snapshot_date=.../   gold_feature_store/
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from creditmart import schemas as S
from creditmart.functions.calendar import as_date, month_starts
from creditmart.functions.delinquency import label_definition
from creditmart.operators.features import feature_store, fit_vocabulary, joined_customers
from creditmart.operators.labels import label_grid, label_loans
from creditmart.operators.landing import snapshot_filter
from creditmart.operators.profiling import content_fingerprint
from creditmart.operators.silver import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_loans,
)
from creditmart.sources.feeds import read_feed
from creditmart.sources.storage import (
    LOAD,
    clear_months,
    observed_months,
    observed_value,
    optional_scan,
    path_exists,
    read_snapshots,
    read_table,
    stored_months,
    write_snapshots,
    write_snapshots_replacing,
    write_table,
)
from creditmart.sources.workspace import scratch_folder

LOG = logging.getLogger(__name__)

BRONZE = {feed: f"bronze_{feed}" for feed in S.FEED_COLUMNS}
SILVER = {feed: f"silver_{feed}" for feed in S.FEED_COLUMNS}
LABEL_STORE = "gold_label_store"
FEATURE_STORE = "gold_feature_store"
FITTED_FEATURE_STORE = "gold_feature_store_fitted"
ALL_TABLES = (*BRONZE.values(), *SILVER.values(), LABEL_STORE, FEATURE_STORE)

SILVER_TYPES: dict[str, Mapping[str, DataType]] = {
    S.LOANS: S.SILVER_LOAN_TYPES,
    S.CLICKSTREAM: S.CLICKSTREAM_TYPES,
    S.ATTRIBUTES: S.SILVER_ATTRIBUTE_TYPES,
    S.FINANCIALS: S.SILVER_FINANCIAL_TYPES,
}
#: Ids to erase that are sent to every task: some tens of MB. More are joined by shuffles.
FEW_IDS = 1_000_000
CLEANERS = {
    S.LOANS: clean_loans,
    S.CLICKSTREAM: clean_clickstream,
    S.ATTRIBUTES: clean_attributes,
    S.FINANCIALS: clean_financials,
}
FEATURE_TYPES: dict[str, DataType] = dict(S.feature_store_layout())


def bronze_types(feed: str) -> dict[str, DataType]:
    return {name: S.STRING for name in S.FEED_COLUMNS[feed]}


@dataclass(frozen=True)
class Mart:
    """A data mart's root folder and storage formats.

    ``bronze_format`` is ``parquet`` by default (splittable, columnar, text kept exactly); ``csv``
    writes header CSV with quote-safe options. Typed and gold layers are always Parquet.
    """

    root: str
    bronze_format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"


def months_between(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    return month_starts(as_date(start), as_date(end))


# Bronze ------------------------------------------------------------------------------------------


def _write_counted(df: DataFrame, table: str, write: Callable[[DataFrame], None]) -> None:
    """Write a frame and log how many rows that were, counted during the write itself."""
    counted = Observation()
    write(df.observe(counted, F.count(F.lit(1)).alias("rows")))
    LOG.info("landed %d rows in %s", observed_value(counted, "rows", 0), table)


def land_dated_feed(
    mart: Mart,
    feed: str,
    raw: DataFrame,
    months: Sequence[dt.date],
    rebalance: bool = True,
) -> DataFrame:
    """Land the first-of-month snapshots of ``months``; returns per-month row counts.

    Months with no rows are not written, so an earlier landing of such a month stays in place, and so
    do rows that a stream landed in the same months.
    With ``rebalance`` (the default) rows are shuffled by month before writing, which gives
    evenly sized files even when late rows are scattered over the feed and one month is hot.
    When the feed already arrives as one month per file, ``rebalance=False`` skips that shuffle
    and each input task writes the month it holds.
    """
    landed = snapshot_filter(raw, months).withColumn(LOAD, F.lit("batch"))
    _write_counted(
        landed,
        BRONZE[feed],
        lambda df: write_snapshots(df, mart.path(BRONZE[feed]), mart.bronze_format, (S.SNAPSHOT, LOAD), rebalance),
    )
    return read_bronze(raw.sparkSession, mart, feed, months).groupBy(S.SNAPSHOT).agg(
        F.count(F.lit(1)).alias("rows")
    )


def land_month(mart: Mart, feed: str, raw: DataFrame, snapshot_date: str) -> DataFrame:
    """The per-month call a scheduler makes: land one ``YYYY-MM-DD`` month of a dated feed.

    The date is checked before anything is read; text that is not a valid ``YYYY-MM-DD`` date
    or not the first of a month raises ``ValueError``. Returns the month's row count.
    """
    month = as_date(snapshot_date)
    if month.day != 1:
        raise ValueError(f"{snapshot_date} is not the first of a month")
    return land_dated_feed(mart, feed, raw, [month])


def land_customer_feed(mart: Mart, feed: str, raw: DataFrame) -> DataFrame:
    """Replace a whole customer table with the feed as received; returns its row count."""
    _write_counted(raw, BRONZE[feed], lambda df: write_table(df, mart.path(BRONZE[feed]), mart.bronze_format))
    return read_bronze(raw.sparkSession, mart, feed).agg(F.count(F.lit(1)).alias("rows"))


def read_bronze(
    spark: SparkSession, mart: Mart, feed: str, months: Sequence[dt.date] | None = None
) -> DataFrame:
    path = mart.path(BRONZE[feed])
    if feed in S.DATED_FEEDS:
        return read_snapshots(spark, path, bronze_types(feed), months, mart.bronze_format)
    return read_table(spark, path, bronze_types(feed), mart.bronze_format)


# Silver ------------------------------------------------------------------------------------------


def build_silver_dated(
    spark: SparkSession, mart: Mart, feed: str, months: Sequence[dt.date]
) -> DataFrame | None:
    """Type the landed months of a dated feed; skipped (None) when nothing was ever landed.

    A month that was never landed produces no rows and its typed month is left alone. Input files
    hold one month each, so the write needs no shuffle.
    """
    bronze = optional_scan(
        spark, mart.path(BRONZE[feed]), bronze_types(feed), months, mart.bronze_format
    )
    if bronze is None:
        return None
    write_snapshots(CLEANERS[feed](bronze), mart.path(SILVER[feed]), rebalance=False)
    return read_silver(spark, mart, feed, months)


def type_dated_feed(
    mart: Mart, feed: str, raw: DataFrame, months: Sequence[dt.date]
) -> DataFrame:
    """Land and type a dated feed in one pass: the typed months are written straight from the raw
    feed by the landing rule, without storing the raw layer. Returns the stored typed months."""
    # Text is spread over the tasks before it is typed: a file may have fewer splits than there are cores.
    landed = snapshot_filter(raw, months).hint("rebalance", S.SNAPSHOT)
    write_snapshots(CLEANERS[feed](landed), mart.path(SILVER[feed]), rebalance=False)
    return read_silver(raw.sparkSession, mart, feed, months)


def type_customer_feed(mart: Mart, feed: str, raw: DataFrame) -> DataFrame:
    """Land and type a whole customer feed in one pass, without storing the raw layer; returns
    the stored typed table."""
    write_table(CLEANERS[feed](raw), mart.path(SILVER[feed]))
    return read_silver(raw.sparkSession, mart, feed)


def build_silver_customer(spark: SparkSession, mart: Mart, feed: str) -> DataFrame | None:
    """Type a whole customer table; skipped (None) when it was never landed."""
    bronze = optional_scan(
        spark,
        mart.path(BRONZE[feed]),
        bronze_types(feed),
        fmt=mart.bronze_format,
        partitioned=False,
    )
    if bronze is None:
        return None
    write_table(CLEANERS[feed](bronze), mart.path(SILVER[feed]))
    return read_silver(spark, mart, feed)


def read_silver(
    spark: SparkSession, mart: Mart, feed: str, months: Sequence[dt.date] | None = None
) -> DataFrame:
    path = mart.path(SILVER[feed])
    if feed in S.DATED_FEEDS:
        return read_snapshots(spark, path, SILVER_TYPES[feed], months)
    return read_table(spark, path, SILVER_TYPES[feed])


# Gold --------------------------------------------------------------------------------------------


def build_label_store(
    spark: SparkSession,
    mart: Mart,
    months: Sequence[dt.date],
    dpd: int = S.DEFAULT_DPD,
    mob: int = S.DEFAULT_MOB,
) -> DataFrame | None:
    """Label the stored typed ledger months; skipped (None) when the typed ledger does not exist."""
    silver = optional_scan(spark, mart.path(SILVER[S.LOANS]), S.SILVER_LOAN_TYPES, months)
    if silver is None:
        return None
    stored = stored_months(spark, mart.path(SILVER[S.LOANS]))
    write_labels(mart, silver, months, dpd, mob, input_months=stored)
    return read_labels(spark, mart, months)


def write_labels(
    mart: Mart,
    typed: DataFrame,
    months: Sequence[dt.date],
    dpd: int = S.DEFAULT_DPD,
    mob: int = S.DEFAULT_MOB,
    input_months: Collection[str] | None = None,
) -> list[str]:
    """Replace the label store months of a typed ledger, stored or computed from the raw feed.

    Each month of the run that has typed rows is replaced; one with no row at ``mob`` is emptied,
    so a new label definition never mixes with an old one. Months without typed rows stay as
    stored. ``input_months`` names the months with typed rows, as ISO text; then the loan age
    filter reaches a stored ledger's files. Without it they are observed while the labels are
    written, in the same pass. Returns the months emptied.
    """
    if input_months is not None:
        labels = label_loans(typed, dpd, mob)
        return write_snapshots_replacing(labels, mart.path(LABEL_STORE), months, had_input=input_months)
    seen = Observation()
    observed = typed.observe(seen, F.collect_set(S.SNAPSHOT).alias("months"))
    labels = label_loans(observed, dpd, mob)
    return write_snapshots_replacing(labels, mart.path(LABEL_STORE), months, had_input=seen)


def read_labels(
    spark: SparkSession, mart: Mart, months: Sequence[dt.date] | None = None
) -> DataFrame:
    return read_snapshots(spark, mart.path(LABEL_STORE), S.LABEL_TYPES, months)


def audit_labels(
    spark: SparkSession, mart: Mart, sample: int = 20
) -> tuple[DataFrame, DataFrame]:
    """The whole stored label store read back: rows and positives per month and definition,
    and up to ``sample`` stored rows for a look."""
    stored = read_labels(spark, mart)
    counts = stored.groupBy(S.SNAPSHOT, "label_def").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives")
    )
    return counts, stored.limit(sample)


def build_label_grid(
    path: str,
    typed: DataFrame,
    dpds: Sequence[int] = (30, 60, 90),
    mobs: Sequence[int] = (3, 6, 12),
) -> DataFrame:
    """Labels for a grid of definitions from one scan of a typed ledger, stored partitioned by
    definition and month; returns what was stored.

    A month of the ledger that has no row for a definition is emptied there, so a changed ledger
    leaves no old labels behind. Months that the ledger does not hold stay as stored.
    """
    seen, written = Observation(), Observation()
    observed = typed.observe(seen, F.collect_set(S.SNAPSHOT).alias("months"))
    part = F.concat_ws("/", "label_def", S.SNAPSHOT)
    labels = label_grid(observed, dpds, mobs).observe(written, F.collect_set(part).alias("months"))
    write_snapshots(labels, path, partition_by=("label_def", S.SNAPSHOT))
    months, produced = observed_months(seen), observed_months(written)
    rows = labels.drop("label_def", S.SNAPSHOT).schema
    for definition in (label_definition(dpd, mob) for dpd in dpds for mob in mobs):
        empty = [month for month in sorted(months) if f"{definition}/{month}" not in produced]
        clear_months(typed.sparkSession, f"{path.rstrip('/')}/label_def={definition}", empty, rows)
    stored = read_snapshots(typed.sparkSession, path, {**S.LABEL_TYPES}, None)
    return stored.select(*S.LABEL_TYPES)


def build_feature_store(spark: SparkSession, mart: Mart) -> DataFrame:
    """Join the typed customer tables and encode them; fails when an input table is absent."""
    attributes = read_silver(spark, mart, S.ATTRIBUTES)
    financials = read_silver(spark, mart, S.FINANCIALS)
    write_table(feature_store(attributes, financials), mart.path(FEATURE_STORE))
    return read_features(spark, mart)


def read_features(spark: SparkSession, mart: Mart) -> DataFrame:
    return read_table(spark, mart.path(FEATURE_STORE), FEATURE_TYPES)


def build_fitted_feature_store(spark: SparkSession, mart: Mart) -> DataFrame:
    """The feature store with an indicator for every category that its customers have.

    Categories differ in case or in spaces only, and each gets its own column. Spark takes such names
    for the same unless told otherwise, so the table is written and read by a session of its own.
    """
    joined = joined_customers(read_silver(spark, mart, S.ATTRIBUTES), read_silver(spark, mart, S.FINANCIALS))
    rows = scratch_folder(spark, "joined-customers")
    joined.write.parquet(rows)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    joined = exact.read.parquet(rows)
    write_table(feature_store(joined, None, fit_vocabulary(joined)), mart.path(FITTED_FEATURE_STORE))
    return exact.read.parquet(mart.path(FITTED_FEATURE_STORE))


# Refresh -----------------------------------------------------------------------------------------


def refresh_ledger(
    mart: Mart, raw: DataFrame, months: Sequence[dt.date], dpd: int = S.DEFAULT_DPD, mob: int = S.DEFAULT_MOB
) -> DataFrame:
    """Bring landed, typed and labelled ledger months up to date with a new full export.

    A month changed when its rows differ as a multiset of whole rows. Only changed months are
    rebuilt, in all three tables; the files of the others stay as they are. Months that the export
    does not have stay, too. A stopped refresh can be run again: a month counts as unchanged only
    when its landed rows are, and those are written last.

    Returns a row per month of the export: ``rebuilt``, ``rows`` (typed), ``label_rows``, ``positives``.
    """
    spark = raw.sparkSession
    path, fmt = mart.path(BRONZE[S.LOANS]), mart.bronze_format
    fingerprints = lambda df: {row[S.SNAPSHOT]: tuple(row) for row in content_fingerprint(df, S.SNAPSHOT).collect()}
    new = fingerprints(snapshot_filter(raw, months))
    stored = optional_scan(spark, path, bronze_types(S.LOANS), months, fmt)
    old = fingerprints(stored) if stored is not None else {}
    changed = [month for month in months if (key := month.isoformat()) in new and new[key] != old.get(key)]
    if changed:
        type_dated_feed(mart, S.LOANS, raw, changed)
        build_label_store(spark, mart, changed, dpd, mob)
        land_dated_feed(mart, S.LOANS, raw, changed)
    present = [month for month in months if month.isoformat() in new]
    report = read_silver(spark, mart, S.LOANS, present).groupBy(S.SNAPSHOT).agg(F.count(F.lit(1)).alias("rows"))
    labels = optional_scan(spark, mart.path(LABEL_STORE), S.LABEL_TYPES, present)
    if labels is None:
        labels = spark.createDataFrame([], S.struct_of(S.LABEL_TYPES))
    labels = labels.groupBy(S.SNAPSHOT).agg(F.count(F.lit(1)).alias("label_rows"), F.sum("label").alias("positives"))
    zero = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("label_rows", "positives")]
    return report.join(labels, S.SNAPSHOT, "left").select(S.SNAPSHOT, F.col(S.SNAPSHOT).isin(changed).alias("rebuilt"), "rows", *zero)


# Erasure -----------------------------------------------------------------------------------------


def erase_customers(spark: SparkSession, mart: Mart, customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Remove every stored row about some customers from all ten tables.

    ``customers`` has their ``Customer_ID``; spaces around ids do not matter, case does. Ledger and
    label rows without a customer go, too, when ``ledger``, the raw feed with all of its rows, gives
    their loan to an erased customer. Only month folders that hold such rows are rewritten, and those
    left without rows are emptied. A stopped run can be repeated; erasing again removes nothing.

    Returns ``table``, ``erased`` and ``rows`` (those that remain) for each table.
    """
    folder = scratch_folder(spark, "erasure")
    who = F.trim("Customer_ID").alias("_who")
    gone, few_gone = _stored_ids(customers.select(who).where("_who is not null"), f"{folder}/customers")
    lost = ledger.select("loan_id", who).join(gone, "_who").select("loan_id")
    for table in (BRONZE[S.LOANS], SILVER[S.LOANS], LABEL_STORE):  # only rows without a customer need their loan looked up
        if path_exists(spark, mart.path(table)):
            _read_any(spark, mart, table).where("Customer_ID is null").select("loan_id").distinct().write.mode("append").parquet(f"{folder}/unowned")
    if path_exists(spark, f"{folder}/unowned"):
        lost = lost.join(spark.read.parquet(f"{folder}/unowned"), "loan_id", "left_semi")
    loans, few_lost = _stored_ids(lost, f"{folder}/loans")
    gone, loans, in_place = gone.withColumn("_gone", F.lit(True)), loans.withColumn("_lost", F.lit(True)), few_gone and few_lost
    found = []
    for table in ALL_TABLES:
        erased, rows = 0, 0
        if path_exists(spark, mart.path(table)):
            erased, rows = _erase(spark, mart, table, gone, loans, f"{folder}/{table}", in_place)
        found.append((table, erased, rows))
    return spark.createDataFrame(found, "table string, erased long, rows long")


def _stored_ids(ids: DataFrame, path: str) -> tuple[DataFrame, bool]:
    """Distinct ids, stored, and whether they are few enough to send to every task instead of dealing tables out by id."""
    ids.distinct().write.parquet(path)
    stored = ids.sparkSession.read.parquet(path)
    few = stored.count() <= FEW_IDS
    return (F.broadcast(stored) if few else stored), few


def _erase(
    spark: SparkSession, mart: Mart, table: str, gone: DataFrame, loans: DataFrame, scratch: str, in_place: bool
) -> tuple[int, int]:
    """Rewrite the parts of one table that hold rows to erase; returns rows erased and remaining.

    Stored files hold a month each. With ``in_place`` the joins leave rows where they were read, and
    they are written from there; otherwise they are gathered by month again.
    """
    dated = {BRONZE[feed]: {**bronze_types(feed), LOAD: S.STRING} for feed in S.DATED_FEEDS}
    fmt = mart.bronze_format if table in BRONZE.values() else "parquet"
    stored = read_snapshots(spark, mart.path(table), dated[table], fmt=fmt) if table in dated else _read_any(spark, mart, table)
    partitions = [] if "snapshot_date" not in stored.columns or table.endswith(S.CUSTOMER_FEEDS) else [S.SNAPSHOT]
    partitions += [LOAD] * (table in dated)
    columns = stored.columns
    marked = stored.withColumn("_who", F.trim("Customer_ID")).join(gone, "_who", "left")
    doomed = F.col("_gone").isNotNull()
    if "loan_id" in columns:
        marked = marked.join(loans, "loan_id", "left")
        doomed |= F.col("Customer_ID").isNull() & F.col("_lost").isNotNull()
    part = F.concat_ws(f"/{LOAD}=", *partitions).alias("part")
    counts = marked.groupBy(part).agg(F.count(F.when(doomed, 1)).alias("erased"), F.count(F.lit(1)).alias("rows")).collect()
    changed = {row.part: row.erased == row.rows for row in counts if row.erased}
    if changed:
        kept = marked.where(~doomed).select(*columns)
        if partitions:
            months = sorted({name.split("/")[0] for name in changed})
            write_snapshots(kept.where(F.col(S.SNAPSHOT).cast("string").isin(months)), mart.path(table), fmt, partitions, rebalance=not in_place)
            rest = S.struct_of({f.name: f.dataType for f in stored.schema if f.name not in partitions})
            clear_months(spark, mart.path(table), [name for name, empty in changed.items() if empty], rest, fmt)
        else:  # a table cannot be replaced while it is read
            kept.write.parquet(scratch)
            write_table(spark.read.parquet(scratch), mart.path(table), fmt)
    return sum(row.erased for row in counts), sum(row.rows - row.erased for row in counts)


# Whole mart --------------------------------------------------------------------------------------


def table_row_counts(spark: SparkSession, mart: Mart) -> DataFrame:
    """Rows held by each of the ten tables (0 when a table is empty or absent), one Spark job."""
    frames = []
    for table in ALL_TABLES:
        if path_exists(spark, mart.path(table)):
            stored = _read_any(spark, mart, table)
            counted = stored.agg(F.count(F.lit(1)).alias("rows"))
        else:
            counted = spark.range(1).select(F.lit(0).cast("bigint").alias("rows"))
        frames.append(counted.select(F.lit(table).alias("table"), "rows"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def _read_any(spark: SparkSession, mart: Mart, table: str) -> DataFrame:
    for feed, name in BRONZE.items():
        if name == table:
            return read_bronze(spark, mart, feed)
    for feed, name in SILVER.items():
        if name == table:
            return read_silver(spark, mart, feed)
    if table == LABEL_STORE:
        return read_labels(spark, mart)
    return read_features(spark, mart)


def backfill(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    mart: Mart,
    start: dt.date | str = S.DEFAULT_START,
    end: dt.date | str = S.DEFAULT_END,
    dpd: int = S.DEFAULT_DPD,
    mob: int = S.DEFAULT_MOB,
) -> DataFrame:
    """Build all ten tables for a month range from the four raw feeds; returns rows per table.

    ``sources`` maps each feed name to its all-text DataFrame; each is scanned once, by its bronze
    write. The range applies to dated tables; customer tables and features are rebuilt whole.
    Every step overwrites what it owns, so a rerun, or a restart after a stop, ends with the same
    tables as one uninterrupted run.
    """
    months = months_between(start, end)
    for feed in S.DATED_FEEDS:
        land_dated_feed(mart, feed, sources[feed], months)
    for feed in S.CUSTOMER_FEEDS:
        land_customer_feed(mart, feed, sources[feed])
    for feed in S.DATED_FEEDS:
        build_silver_dated(spark, mart, feed, months)
    for feed in S.CUSTOMER_FEEDS:
        build_silver_customer(spark, mart, feed)
    build_label_store(spark, mart, months, dpd, mob)
    build_feature_store(spark, mart)
    return table_row_counts(spark, mart)


def raw_feeds(
    spark: SparkSession, paths: Mapping[str, str], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """All-text DataFrames of the feeds at the given paths."""
    return {feed: read_feed(spark, path, S.FEED_COLUMNS[feed], fmt) for feed, path in paths.items()}
