"""Named jobs over a folder of raw feed exports, each returning a DataFrame.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the four feeds as
``<feed>.parquet``. Read-only jobs build one lazy plan from the feeds. Jobs whose point is storage
(landing, layer writes, reruns, streaming) write a fresh mart under the session's checkpoint folder
(see ``creditmart.sources.workspace``) and return what the stored tables hold, read back.

The default run is the month range 2023-01-01 to 2025-12-01, labels at 30 days past due in the
sixth month on book, and a maturity cutoff of 2025-01-01 for the curves.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from creditmart import schemas as S
from creditmart.functions.calendar import as_date
from creditmart.operators import curves, exploration, features, history, labels, ledger_checks, models, profiling
from creditmart.operators.landing import snapshot_filter
from creditmart.operators.silver import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_loans,
    parse_capped_counts,
)
from creditmart.plans import layers
from creditmart.plans.layers import Mart, months_between
from creditmart.sources.feeds import read_feed, read_source, read_sources
from creditmart.sources.storage import is_folder, read_snapshots, read_table, write_table
from creditmart.sources.workspace import scratch_folder
from creditmart.streaming import jobs as streams

# The month the per-month scheduler calls are run for, as a scheduler passes it.
ONE_MONTH_TEXT = "2024-07-01"
ONE_MONTH = as_date(ONE_MONTH_TEXT)


def _months() -> list[dt.date]:
    return months_between(S.DEFAULT_START, S.DEFAULT_END)


def _mart(spark: SparkSession, name: str) -> Mart:
    return Mart(scratch_folder(spark, name))


def typed_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed ledger of the default month range, built lazily from the raw feed."""
    return clean_loans(snapshot_filter(read_source(spark, source_dir, S.LOANS), _months()))


def typed_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed clickstream of the default month range, built lazily from the raw feed."""
    return clean_clickstream(
        snapshot_filter(read_source(spark, source_dir, S.CLICKSTREAM), _months())
    )


def typed_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer attributes typed and cleaned by the layer rules, built lazily from the raw feed."""
    return clean_attributes(read_source(spark, source_dir, S.ATTRIBUTES))


def typed_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer financials typed, repaired and capped by the layer rules, built lazily from the raw
    feed."""
    return clean_financials(read_source(spark, source_dir, S.FINANCIALS))


def parsed_capped_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five capped financial counts, parsed but not yet clamped or capped."""
    raw = read_source(spark, source_dir, S.FINANCIALS)
    return raw.select(*[value.alias(name) for name, value in parse_capped_counts(raw).items()])


# Delinquency and labels ---------------------------------------------------------------------------


def loan_labels_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which loans were 30+ days past due in their sixth month, from the raw ledger, no writes."""
    return labels.label_loans(typed_ledger(spark, source_dir))


def bad_rate_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of matured-loan ledger rows 30+ days past due, per month on book, in month order."""
    return curves.bad_rate_curve(typed_ledger(spark, source_dir))


def vintage_bad_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad-rate curve per start-month cohort: rows and share 30+ days past due per month on book."""
    return curves.vintage_bad_rate(typed_ledger(spark, source_dir))


def bad_rate_by_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matured-loan bad-rate curves for thresholds of 1, 30, 60 and 90 days past due, from one
    aggregation."""
    return curves.bad_rate_by_threshold(typed_ledger(spark, source_dir))


def final_installment_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matured loans' ledger rows at instalment 10, good and bad alike, with their 30-day flag."""
    return curves.final_installment_view(typed_ledger(spark, source_dir))


def overdue_unlabelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sixth-month label rows that carry overdue money yet are labelled good, with the reason."""
    return labels.overdue_unlabelled(typed_ledger(spark, source_dir))


def dpd_bucket_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger rows and overdue money per snapshot month and days-past-due bucket."""
    return curves.dpd_bucket_counts(typed_ledger(spark, source_dir))


def delinquency_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-month moves of loans between days-past-due buckets, from the raw ledger."""
    return curves.delinquency_roll_rates(typed_ledger(spark, source_dir))


def label_month_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well being 30 days late at each earlier age foretells lateness at instalment 10."""
    return ledger_checks.label_month_outcomes(typed_ledger(spark, source_dir))


def unlabelled_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans of the raw ledger without a sixth-month label, with the reason."""
    return ledger_checks.unlabelled_loans(read_source(spark, source_dir, S.LOANS), _months())


def ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed ledger rows whose overdue amount does not follow from the previous instalment."""
    landed = snapshot_filter(read_source(spark, source_dir, S.LOANS), _months())
    return ledger_checks.ledger_reconciliation(landed)


def early_warning(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often labelled loans were bad that had been in the state of each loan still too young."""
    return ledger_checks.early_warning(typed_ledger(spark, source_dir))


def borrower_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the ledger knew about the borrower of each loan before it started."""
    return ledger_checks.borrower_history(typed_ledger(spark, source_dir))


def latest_snapshot_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five typed ledger rows of the newest snapshot month."""
    return profiling.latest_snapshot(typed_ledger(spark, source_dir), 5)


# Layer jobs that write ----------------------------------------------------------------------------


def bronze_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ledger's first-of-month snapshots of the default range in the raw layer, text
    unchanged."""
    mart = _mart(spark, "bronze_loans")
    layers.land_dated_feed(mart, S.LOANS, read_source(spark, source_dir, S.LOANS), _months())
    return layers.read_bronze(spark, mart, S.LOANS)


def bronze_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the clickstream's first-of-month snapshots of the default range, text unchanged."""
    mart = _mart(spark, "bronze_clickstream")
    raw = read_source(spark, source_dir, S.CLICKSTREAM)
    layers.land_dated_feed(mart, S.CLICKSTREAM, raw, _months())
    return layers.read_bronze(spark, mart, S.CLICKSTREAM)


def bronze_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole attributes feed in the raw layer, text unchanged, replacing the table."""
    mart = _mart(spark, "bronze_attributes")
    layers.land_customer_feed(mart, S.ATTRIBUTES, read_source(spark, source_dir, S.ATTRIBUTES))
    return layers.read_bronze(spark, mart, S.ATTRIBUTES)


def bronze_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the whole financials feed in the raw layer, text unchanged, replacing the table."""
    mart = _mart(spark, "bronze_financials")
    layers.land_customer_feed(mart, S.FINANCIALS, read_source(spark, source_dir, S.FINANCIALS))
    return layers.read_bronze(spark, mart, S.FINANCIALS)


def _landed_mart(spark: SparkSession, source_dir: str, name: str, feed: str, months) -> Mart:
    mart = _mart(spark, name)
    raw = read_source(spark, source_dir, feed)
    if feed in S.DATED_FEEDS:
        layers.land_dated_feed(mart, feed, raw, months)
    else:
        layers.land_customer_feed(mart, feed, raw)
    return mart


def silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed ledger months, landed and typed from the raw feed in one pass and stored."""
    mart = _mart(spark, "silver_loans")
    layers.type_dated_feed(mart, S.LOANS, read_source(spark, source_dir, S.LOANS), _months())
    return layers.read_silver(spark, mart, S.LOANS)


def silver_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed clickstream months, landed and typed from the raw feed in one pass and stored."""
    mart = _mart(spark, "silver_clickstream")
    raw = read_source(spark, source_dir, S.CLICKSTREAM)
    layers.type_dated_feed(mart, S.CLICKSTREAM, raw, _months())
    return layers.read_silver(spark, mart, S.CLICKSTREAM)


def silver_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and type the attributes feed in one pass and return the stored typed table."""
    mart = _mart(spark, "silver_attributes")
    raw = read_source(spark, source_dir, S.ATTRIBUTES)
    return layers.type_customer_feed(mart, S.ATTRIBUTES, raw)


def silver_financials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and type the financials feed in one pass and return the stored typed table."""
    mart = _mart(spark, "silver_financials")
    raw = read_source(spark, source_dir, S.FINANCIALS)
    return layers.type_customer_feed(mart, S.FINANCIALS, raw)


def _labelled_mart(spark: SparkSession, source_dir: str, name: str, months) -> Mart:
    mart = _landed_mart(spark, source_dir, name, S.LOANS, months)
    layers.build_silver_dated(spark, mart, S.LOANS, months)
    layers.build_label_store(spark, mart, months)
    return mart


def _written_label_store(spark: SparkSession, source_dir: str, name: str) -> Mart:
    """A mart whose label store holds the default labels of the whole month range, written
    straight from the raw ledger (typed in the same pass)."""
    mart = _mart(spark, name)
    layers.write_labels(mart, typed_ledger(spark, source_dir), _months())
    return mart


def label_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 30-day, sixth-month label store for the default month range and read it back."""
    mart = _written_label_store(spark, source_dir, "label_store")
    return layers.read_labels(spark, mart)


def label_store_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per stored month and definition, read back from the written label store, after showing
    up to 20 of its rows."""
    mart = _written_label_store(spark, source_dir, "label_store_audit")
    counts, sample = layers.audit_labels(spark, mart)
    sample.show(20, truncate=False)
    return counts


def label_store_redefined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild a stored 30dpd_6mob label store as 60dpd_3mob over the same months."""
    mart = _written_label_store(spark, source_dir, "label_store_redefined")
    layers.write_labels(mart, typed_ledger(spark, source_dir), _months(), dpd=60, mob=3)
    return layers.read_labels(spark, mart)


def label_store_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels for nine definitions (30, 60, 90 days at months on book 3, 6, 12) from one ledger
    scan."""
    mart = _mart(spark, "label_store_grid")
    return layers.build_label_grid(mart.path("gold_label_grid"), typed_ledger(spark, source_dir))


def feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type both customer feeds, then write the one-hot-encoded feature store and read it back."""
    mart = _mart(spark, "feature_store")
    for feed in S.CUSTOMER_FEEDS:
        layers.type_customer_feed(mart, feed, read_source(spark, source_dir, feed))
    return layers.build_feature_store(spark, mart)


def feature_store_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature store's columns, checked against the fixed 41-column layout."""
    written = _mart(spark, "feature_store_schema_check")
    for feed in S.CUSTOMER_FEEDS:
        layers.type_customer_feed(written, feed, read_source(spark, source_dir, feed))
    layers.build_feature_store(spark, written)
    # The files' own schema: a reader given the expected one would hide any difference.
    rows = features.check_feature_store_schema(spark.read.parquet(written.path(layers.FEATURE_STORE)))
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("column", StringType(), False),
            StructField("type", StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all ten layer tables from the four feeds for the default range; rows held per table."""
    mart = _mart(spark, "backfill")
    sources = read_sources(spark, source_dir, list(S.FEED_COLUMNS))
    return layers.backfill(spark, sources, mart)


# Scheduler's monthly calls ------------------------------------------------------------------------


def bronze_loans_one_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduler's monthly call: land the ledger month 2024-07-01 and return what it holds."""
    mart = _mart(spark, "bronze_loans_one_month")
    raw = read_source(spark, source_dir, S.LOANS)
    layers.land_month(mart, S.LOANS, raw, ONE_MONTH_TEXT)
    return layers.read_bronze(spark, mart, S.LOANS, [ONE_MONTH])


def bronze_clickstream_one_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The scheduler's monthly call: land the clickstream month 2024-07-01 and return what it
    holds."""
    mart = _mart(spark, "bronze_clickstream_one_month")
    raw = read_source(spark, source_dir, S.CLICKSTREAM)
    layers.land_month(mart, S.CLICKSTREAM, raw, ONE_MONTH_TEXT)
    return layers.read_bronze(spark, mart, S.CLICKSTREAM, [ONE_MONTH])


def silver_loans_one_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and type the ledger month 2024-07-01 through the stored layers; nothing when it was not
    landed."""
    mart = _landed_mart(spark, source_dir, "silver_loans_one_month", S.LOANS, [ONE_MONTH])
    built = layers.build_silver_dated(spark, mart, S.LOANS, [ONE_MONTH])
    return built if built is not None else layers.read_silver(spark, mart, S.LOANS, [])


def silver_clickstream_one_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and type the clickstream month 2024-07-01 through the stored layers; nothing when not
    landed."""
    name = "silver_clickstream_one_month"
    mart = _landed_mart(spark, source_dir, name, S.CLICKSTREAM, [ONE_MONTH])
    built = layers.build_silver_dated(spark, mart, S.CLICKSTREAM, [ONE_MONTH])
    return built if built is not None else layers.read_silver(spark, mart, S.CLICKSTREAM, [])


def label_store_one_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label the stored typed ledger month 2024-07-01, replacing or emptying that month only."""
    mart = _labelled_mart(spark, source_dir, "label_store_one_month", [ONE_MONTH])
    return layers.read_labels(spark, mart, [ONE_MONTH])


# Streaming ----------------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    folder = scratch_folder(spark, name)
    return f"{folder}/table", f"{folder}/checkpoint"


def _feed_stream(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """A feed as a stream, whether ``<feed>.parquet`` is one file or a folder of part files."""
    columns = S.FEED_COLUMNS[feed]
    path = f"{source_dir.rstrip('/')}/{feed}.parquet"
    if is_folder(spark, path):
        return streams.read_feed_stream(spark, path, columns)
    return streams.read_feed_stream(spark, source_dir, columns, file_pattern=f"{feed}.parquet")


def _ledger_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return _feed_stream(spark, source_dir, S.LOANS)


def streaming_bronze_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ledger as a stream into month datasets, exactly once, and return the landed rows."""
    sink, checkpoint = _stream_paths(spark, "streaming_bronze_loans")
    stream = _ledger_stream(spark, source_dir)
    streams.start_landing(stream, _months(), sink, checkpoint).awaitTermination()
    return read_snapshots(spark, sink, layers.bronze_types(S.LOANS))


def streaming_bronze_clickstream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the clickstream as a stream into month datasets, exactly once, and return the landed
    rows."""
    sink, checkpoint = _stream_paths(spark, "streaming_bronze_clickstream")
    raw = _feed_stream(spark, source_dir, S.CLICKSTREAM)
    streams.start_landing(raw, _months(), sink, checkpoint).awaitTermination()
    return read_snapshots(spark, sink, layers.bronze_types(S.CLICKSTREAM))


def streaming_silver_loans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the ledger as a stream into month datasets, exactly once, and return the typed rows."""
    sink, checkpoint = _stream_paths(spark, "streaming_silver_loans")
    raw = _ledger_stream(spark, source_dir)
    streams.start_typed_ledger(raw, _months(), sink, checkpoint).awaitTermination()
    return read_snapshots(spark, sink, S.SILVER_LOAN_TYPES)


def streaming_label_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the 30-day, sixth-month label store from a ledger stream and return the stored
    labels."""
    sink, checkpoint = _stream_paths(spark, "streaming_label_store")
    raw = _ledger_stream(spark, source_dir)
    streams.start_label_store(raw, _months(), sink, checkpoint).awaitTermination()
    return read_snapshots(spark, sink, S.LABEL_TYPES)


def streaming_bad_rate_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the matured-loan bad-rate curve current from a ledger stream; the curve after all
    input."""
    sink, checkpoint = _stream_paths(spark, "streaming_bad_rate_curve")
    raw = _ledger_stream(spark, source_dir)
    streams.start_bad_rate_curve(raw, _months(), sink, checkpoint).awaitTermination()
    counts = read_table(
        spark, sink, {"mob": S.INT, "rows": S.LONG, "bad_rows": S.LONG}
    )
    return streams.bad_rate_from_counts(counts)


def streaming_snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep ledger rows per parsed snapshot date current from a stream; counts after all input."""
    sink, checkpoint = _stream_paths(spark, "streaming_snapshot_row_counts")
    raw = _ledger_stream(spark, source_dir)
    streams.start_arrival_counts(raw, sink, checkpoint).awaitTermination()
    return read_table(spark, sink, {"snapshot_date": S.DATE, "rows": S.LONG})


def streaming_late_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each loan's spells of being 30 days late current from a ledger stream; all spells in the end."""
    sink, checkpoint = _stream_paths(spark, "streaming_late_spells")
    streams.start_late_spells(_ledger_stream(spark, source_dir), _months(), sink, checkpoint).awaitTermination()
    return streams.read_late_spells(spark, sink)


# Profiling and quality ----------------------------------------------------------------------------


def _all_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, list(S.FEED_COLUMNS))


def snapshot_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows per feed and parsed snapshot date; NULL and unparseable dates form one group."""
    return profiling.snapshot_row_counts(_all_feeds(spark, source_dir))


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether Customer_ID has no repeated text in each raw feed, NULL counted as a value."""
    return profiling.key_uniqueness(_all_feeds(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw column's position, type and non-NULL count, with each feed's row count."""
    return profiling.column_profile(_all_feeds(spark, source_dir))


def clickstream_monthly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and clickstream feature: rows, non-NULL values, mean, bounds, exact quartiles."""
    return profiling.monthly_feature_profile(
        typed_clickstream(spark, source_dir), list(S.CLICKSTREAM_FEATURES)
    )


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact row count and sketched distinct count of every raw column."""
    return profiling.approx_column_cardinality(_all_feeds(spark, source_dir))


def ingest_drop_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger and clickstream rows that landing drops, by reason."""
    dated = read_sources(spark, source_dir, list(S.DATED_FEEDS))
    return profiling.ingest_drop_report(dated, as_date(S.DEFAULT_START), as_date(S.DEFAULT_END))


def ledger_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan snapshots stored more than once, telling exact repeats from conflicting restatements."""
    return profiling.ledger_key_conflicts(read_source(spark, source_dir, S.LOANS))


def customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with more than one row in the attributes or financials feed."""
    return profiling.customer_key_conflicts(read_sources(spark, source_dir, list(S.CUSTOMER_FEEDS)))


def payment_behaviour_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw payment-behaviour texts of the financials feed, NULL included."""
    financials = read_source(spark, source_dir, S.FINANCIALS)
    return profiling.distinct_values(financials, "Payment_Behaviour")


def quality_flag_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the attribute quality flags: impossible ages, missing ages, malformed ids."""
    return profiling.quality_flag_summary(typed_attributes(spark, source_dir))


def iqr_cap_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the five outlier caps from exact quartiles of the parsed, uncapped values."""
    return profiling.iqr_cap_fit(parsed_capped_counts(spark, source_dir), list(S.CAPS))


def iqr_cap_fit_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit the five outlier caps from sketched quartiles, at a fixed memory cost."""
    return profiling.iqr_cap_fit_approx(parsed_capped_counts(spark, source_dir), list(S.CAPS))


def cap_impact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many parsed values each clamp or cap raises or lowers, and how many are NULL."""
    return profiling.cap_impact_report(parsed_capped_counts(spark, source_dir))


# Feature-store checks -----------------------------------------------------------------------------


def category_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted observed categories of each categorical feature column after cleaning."""
    return features.category_vocabulary(
        typed_attributes(spark, source_dir), typed_financials(spark, source_dir)
    )


def unseen_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed categories the fixed vocabulary does not list, which encode like the base."""
    return features.unseen_categories(
        typed_attributes(spark, source_dir), typed_financials(spark, source_dir)
    )


def feature_join_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers in attributes only, financials only, or both."""
    return features.feature_join_coverage(
        typed_attributes(spark, source_dir), typed_financials(spark, source_dir)
    )


def feature_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose repeated rows multiply in the feature join, with the row counts."""
    return features.feature_join_fanout(
        typed_attributes(spark, source_dir), typed_financials(spark, source_dir)
    )


# Models -------------------------------------------------------------------------------------------

# Models are fitted to the labels before this date and judged on later ones.
FITTED_BEFORE = dt.date(2025, 1, 1)


def _fitted() -> Column:
    return F.col("snapshot_date") < F.lit(FITTED_BEFORE)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _customer_features() -> list[str]:
    return [name for name, _ in S.feature_store_layout() if name != "Customer_ID"]


def point_in_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sixth-month label with the customer features known by its month."""
    return history.point_in_time_features(
        loan_labels_end_to_end(spark, source_dir), typed_attributes(spark, source_dir), typed_financials(spark, source_dir)
    )


def default_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each labelled loan is bad, from a model of the labels before 2025."""
    rows = _stored(point_in_time_features(spark, source_dir), "default_probability")
    scored = models.default_probability(rows, _customer_features(), _fitted())
    return scored.select("loan_id", "Customer_ID", "snapshot_date", "label", "fitted", "probability")


def feature_relevance(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each customer and behaviour feature alone separates bad from good loans."""
    behaviour = history.labels_with_clickstream(loan_labels_end_to_end(spark, source_dir), typed_clickstream(spark, source_dir))
    customers = point_in_time_features(spark, source_dir)
    return models.feature_relevance([(customers, _customer_features()), (behaviour, S.CLICKSTREAM_FEATURES)])


def clickstream_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of default models with and without behaviour features, on fitted and on later labels."""
    rows = history.labels_with_clickstream(point_in_time_features(spark, source_dir), typed_clickstream(spark, source_dir))
    customer = _customer_features()
    both = [*customer, *S.CLICKSTREAM_FEATURES]
    return models.model_gain(_stored(rows, "clickstream_gain"), {"customer": customer, "both": both}, _fitted())


def feature_store_fitted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored feature store with a column per category found, its indicators listed row by row."""
    mart = _mart(spark, "feature_store_fitted")
    for feed in S.CUSTOMER_FEEDS:
        layers.type_customer_feed(mart, feed, read_source(spark, source_dir, feed))
    return features.row_indicators(layers.build_fitted_feature_store(spark, mart))


# Exploratory cleaning -----------------------------------------------------------------------------


def attributes_trial_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exploratory attribute rules: integer age, malformed ids as Unknown, unemployed named."""
    return exploration.trial_clean_attributes(read_source(spark, source_dir, S.ATTRIBUTES))


def financials_trial_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exploratory financial rules: loan count ignoring blank text, lenient credit-history
    months."""
    return exploration.trial_clean_financials(read_source(spark, source_dir, S.FINANCIALS))


def credit_history_parser_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit-history texts on which the layer parser and the lenient parser disagree."""
    return exploration.credit_history_parser_diff(read_source(spark, source_dir, S.FINANCIALS))


def loan_count_parser_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan-type lists where the layer count, the trimmed count and the claimed count disagree."""
    return exploration.loan_count_parser_diff(read_source(spark, source_dir, S.FINANCIALS))


def bronze_csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the attributes feed as header CSV to a fresh folder and read it back as text."""
    path = scratch_folder(spark, "bronze_csv_round_trip")
    write_table(read_source(spark, source_dir, S.ATTRIBUTES), path, fmt="csv")
    return read_feed(spark, path, S.ATTRIBUTE_COLUMNS, fmt="csv")


# SQL of each job's result ----------------------------------------------------------------------

SQL_FOLDER = Path(__file__).with_name("sql")


def job_sql() -> dict[str, str]:
    """Plain SQL stating what each job returns, one ``<job>.sql`` file per job, where SQL can.

    The SQL reads the raw feeds as tables named after them and is used to test the jobs.
    """
    return {path.stem: path.read_text() for path in sorted(SQL_FOLDER.glob("*.sql"))}
