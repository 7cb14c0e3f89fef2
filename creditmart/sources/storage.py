"""Layer storage: monthly snapshot tables partitioned by ``snapshot_date``, and whole tables.

A snapshot table is one dataset with a ``snapshot_date=YYYY-MM-DD`` directory per month. Writes use
dynamic partition overwrite, so a run replaces exactly the months it produces and leaves every
other month alone; a rerun is therefore idempotent. Reads always pass an explicit schema, so an
empty or partly written table still loads with the right types and column order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable, Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType

from creditmart.schemas import SNAPSHOT, struct_of
from creditmart.sources.feeds import CSV_OPTIONS, CSV_WRITE_OPTIONS

#: Folders below a month of a raw table: one for what batches landed, one for each stream batch.
LOAD = "load"


#: Files that a write task keeps open at once, one for each month (and load) that it has met.
OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def keep_months_open(spark: SparkSession) -> None:
    """Let write tasks of this session keep a file open for each month.

    Otherwise Spark sorts all rows of a task by month before it writes the first, and holds them in
    memory for that. A task that meets more months sorts the rest of its rows. The setting is the
    session's, as streams look it up at each micro-batch; a number that is set already stays.
    """
    if int(spark.conf.get(OPEN_FILES_SETTING)) == 0:
        spark.conf.set(OPEN_FILES_SETTING, OPEN_FILES)


def _writer_options(fmt: str) -> dict[str, str]:
    """CSV's dialect, or for Parquet a codec that makes repetitive ledgers about a third smaller than the default."""
    return dict(CSV_WRITE_OPTIONS) if fmt == "csv" else {"compression": "zstd"} if fmt == "parquet" else {}


def _reader_options(fmt: str) -> dict[str, str]:
    return dict(CSV_OPTIONS) if fmt == "csv" else {}


def write_snapshots(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (SNAPSHOT,),
    rebalance: bool = True,
) -> None:
    """Replace the months present in ``df`` and leave all other months in place.

    With ``rebalance`` the rows are redistributed by month first and adaptive execution sizes the
    write tasks, so a month holding a third of the data is split across many tasks and a small
    month is not spread over hundreds of tiny files. Without it each input task writes the months
    it holds, which is right when the input is already one month per file.
    """
    keep_months_open(df.sparkSession)
    out = df.hint("rebalance", *partition_by) if rebalance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_writer_options(fmt))
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a whole table, even with no rows."""
    df.write.mode("overwrite").options(**_writer_options(fmt)).format(fmt).save(path)


def month_path(path: str, month: dt.date | str, column: str = SNAPSHOT) -> str:
    value = month.isoformat() if isinstance(month, dt.date) else month
    return f"{path.rstrip('/')}/{column}={value}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the Hadoop file system that holds it.

    One metadata call; unlike opening the path as a dataset it lists nothing underneath.
    """
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder of files, not a single file."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def stored_months(spark: SparkSession, path: str, column: str = SNAPSHOT) -> list[str]:
    """The month values of a partitioned table's ``<column>=<value>`` folders, in order.

    One directory listing of the table's top level; names starting with ``_`` or ``.`` (commit
    markers, staging folders) are ignored. An absent table has no months.
    """
    if not path_exists(spark, path):
        return []
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    prefix = f"{column}="
    names = [status.getPath().getName() for status in system.listStatus(hadoop_path)]
    return sorted(name[len(prefix):] for name in names if name.startswith(prefix))


def newest_month_rows(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType],
    n: int = 5,
    fmt: str = "parquet",
) -> DataFrame:
    """Up to ``n`` rows of the newest month folder of a stored snapshot table.

    The newest month is found by listing the month folders, so only that month is read. Month
    folders are named by ISO dates, whose text order is date order.
    """
    months = stored_months(spark, path)
    if not months:
        return spark.createDataFrame([], struct_of(dict(types)))
    newest = [dt.date.fromisoformat(months[-1])]
    return read_snapshots(spark, path, types, newest, fmt).limit(n)


def clear_months(
    spark: SparkSession,
    path: str,
    months: Iterable[dt.date | str],
    data_schema: StructType,
    fmt: str = "parquet",
) -> list[str]:
    """Overwrite each existing month folder with an empty dataset; returns the months cleared.

    Dynamic overwrite cannot replace a month with nothing, so a month that had input but produced
    no rows is replaced explicitly. Months that were never written stay absent.
    """
    cleared = []
    for month in months:
        target = month_path(path, month)
        if path_exists(spark, target):
            write_table(spark.createDataFrame([], data_schema), target, fmt)
            cleared.append(str(month))
    return cleared


def write_snapshots_replacing(
    df: DataFrame,
    path: str,
    months: Iterable[dt.date],
    had_input: Collection[str] | Observation | None = None,
    fmt: str = "parquet",
    rebalance: bool = True,
) -> list[str]:
    """``write_snapshots``, then empty the run's months that produced no rows.

    ``months`` is the run's month range. When ``had_input`` is given, only the months it names
    are emptied; a month without input is a skipped month and stays as stored. It is either ISO
    month texts or an ``Observation`` with a ``months`` set, attached to the input of ``df`` so
    that it fills during this same write. The months written are observed during the write too,
    so no extra pass runs. Returns the months emptied.
    """
    written = Observation()
    observed = df.observe(written, F.collect_set(SNAPSHOT).alias("months"))
    write_snapshots(observed, path, fmt, rebalance=rebalance)
    candidates = [m.isoformat() for m in months]
    if isinstance(had_input, Observation):
        had_input = observed_months(had_input)
    if had_input is not None:
        candidates = [m for m in candidates if m in had_input]
    if not candidates:
        return []
    produced = observed_months(written)
    schema = StructType([f for f in df.schema.fields if f.name != SNAPSHOT])
    empty = [m for m in candidates if m not in produced]
    return clear_months(df.sparkSession, path, empty, schema, fmt)


def observed_value(observation: Observation, name: str, missing: object) -> object:
    """What an observed write reported, or ``missing`` when nothing ran.

    Spark reports no metrics at all when the optimizer proved the input empty and dropped the
    observed plan. Reading them fails an assertion then. Every other error is raised.
    """
    try:
        return observation.get[name]
    except Py4JJavaError as error:
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return missing


def observed_months(observation: Observation) -> set[str]:
    """The month texts an observed write produced."""
    return {str(month) for month in observed_value(observation, "months", ())}


def read_snapshots(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType],
    months: Iterable[dt.date] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A snapshot table as one DataFrame, optionally pruned to some months.

    ``types`` gives the stored columns including ``snapshot_date``. The month filter is on the
    partition column, so only those month folders are listed and read.
    """
    reader = spark.read.schema(struct_of(dict(types))).options(**_reader_options(fmt))
    df = reader.format(fmt).load(path).select(*types.keys())
    if months is not None:
        months = list(months)
        keys = months if isinstance(types[SNAPSHOT], DateType) else [m.isoformat() for m in months]
        df = df.filter(F.col(SNAPSHOT).isin(keys))
    return df


def read_table(
    spark: SparkSession, path: str, types: Mapping[str, DataType], fmt: str = "parquet"
) -> DataFrame:
    """A whole table with an explicit schema, in the given column order."""
    reader = spark.read.schema(struct_of(dict(types))).options(**_reader_options(fmt))
    return reader.format(fmt).load(path).select(*types.keys())


def optional_scan(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType],
    months: Iterable[dt.date] | None = None,
    fmt: str = "parquet",
    partitioned: bool = True,
) -> DataFrame | None:
    """Read a stored table, or return None when it does not exist (the stage is skipped)."""
    if not path_exists(spark, path):
        return None
    if partitioned:
        return read_snapshots(spark, path, types, months, fmt)
    return read_table(spark, path, types, fmt)
