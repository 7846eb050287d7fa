"""Jobs that write tables and read them back: full and incremental refresh, layout, history.

Each job writes under a fresh folder inside the shared checkpoint folder and
returns the written table as read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.jobs.context import BookingData
from fareline.operators import history, pricing, star
from fareline.plans import tables as plan_tables
from fareline.session import work_dir

# Run dates of the incremental refresh scenario: a first full build from the
# uploads before FIRST_BUILD_CUTOFF, then a refresh as of REFRESH_AS_OF.
FIRST_BUILD_CUTOFF = dt.datetime(2025, 12, 16, tzinfo=dt.timezone.utc)
REFRESH_AS_OF = dt.date(2025, 12, 20)
LOOKBACK_DAYS = 7
SNAPSHOT_AS_OF = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
STATE_INSTANT = dt.datetime(2024, 6, 30, 23, 59, 59, tzinfo=dt.timezone.utc)

STAGING_TICKET_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("ticket_price", T.DecimalType(21, 9)),
    T.StructField("ticket_currency", T.StringType()),
    T.StructField("vendor_code", T.StringType()),
    T.StructField("uploaded_at_timestamp", T.TimestampType()),
    T.StructField("uploaded_at_date", T.DateType()),
])

PRICED_TICKET_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("ticket_issue_date_id", T.LongType()),
    T.StructField("uploaded_at_timestamp", T.TimestampType()),
    T.StructField("uploaded_at_date", T.DateType()),
    T.StructField("ticket_price", T.DecimalType(21, 9)),
    T.StructField("ticket_currency", T.StringType()),
    T.StructField("eur_rate", T.DecimalType(16, 9)),
    T.StructField("ticket_price_eur", T.DecimalType(21, 2)),
])

FACT_SCHEMA = T.StructType([
    T.StructField("ticket_id", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("uploaded_at_date", T.DateType()),
    T.StructField("ticket_issue_date_id", T.LongType()),
    T.StructField("ticket_price_eur", T.DecimalType(21, 2)),
    T.StructField("ticket_price_original", T.DecimalType(21, 9)),
    T.StructField("eur_rate", T.DecimalType(16, 9)),
    T.StructField("ticket_currency", T.StringType()),
    T.StructField("uploaded_at_timestamp", T.TimestampType()),
])

BOOKING_DIMENSION_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("user_selected_currency", T.StringType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("booking_created_date_id", T.LongType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("created_at_timestamp", T.TimestampType()),
    T.StructField("updated_at_timestamp", T.TimestampType()),
    T.StructField("user_selected_currency", T.StringType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def staging_tickets(data: BookingData) -> DataFrame:
    return _typed(data.tickets, STAGING_TICKET_SCHEMA)


def priced_ticket_rows(data: BookingData) -> DataFrame:
    return _typed(pricing.priced_ticket_table(data.docs, data.rates), PRICED_TICKET_SCHEMA)


def fact_rows(data: BookingData) -> DataFrame:
    return _typed(star.ticket_fact(pricing.priced_tickets(data.docs, data.rates)), FACT_SCHEMA)


def full_refresh_table(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the booking dimension table in full and read it back."""
    path = work_dir(spark, "booking_dimension")
    dimension = _typed(star.booking_dimension(BookingData(spark, folder).docs), BOOKING_DIMENSION_SCHEMA)
    plan_tables.full_refresh(dimension, path)
    return plan_tables.read_table(spark, path, BOOKING_DIMENSION_SCHEMA)


def clustered_ticket_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write staging tickets by upload date, ordered by booking within files; read back."""
    path = work_dir(spark, "staging_tickets")
    plan_tables.write_clustered(staging_tickets(BookingData(spark, folder)), path, "uploaded_at_date", ["booking_id"])
    return plan_tables.read_table(spark, path, STAGING_TICKET_SCHEMA)


def incremental_refresh(spark: SparkSession, folder: str, build, schema: T.StructType, purpose: str,
                        first_cutoff: dt.datetime = FIRST_BUILD_CUTOFF, as_of: dt.date = REFRESH_AS_OF,
                        lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """A full first build from early uploads, then a partition refresh from all uploads.

    The refresh keeps bookings whose latest upload falls on or after
    ``as_of - lookback_days``. Every such booking keeps its latest upload when
    older export rows are dropped first, so the raw rows are filtered on
    ``uploaded_at`` before deduplication: the filter reaches the Parquet scan
    and old row groups are skipped.
    """
    path = work_dir(spark, purpose)
    exports = BookingData(spark, folder).exports
    early = BookingData(spark, folder, exports=exports.where(F.col("uploaded_at") < F.lit(first_cutoff)))
    plan_tables.refresh_recent_partitions(spark, build(early), path, "uploaded_at_date", ["booking_id"])
    since = dt.datetime.combine(as_of - dt.timedelta(days=lookback_days), dt.time(), tzinfo=dt.timezone.utc)
    recent = BookingData(spark, folder, exports=exports.where(F.col("uploaded_at") >= F.lit(since)))
    plan_tables.refresh_recent_partitions(
        spark, build(recent), path, "uploaded_at_date", ["booking_id"], as_of=as_of, lookback_days=lookback_days
    )
    return plan_tables.read_table(spark, path, schema)


def ticket_staging_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Staging tickets: first build, then a seven-day partition refresh."""
    return incremental_refresh(spark, folder, staging_tickets, STAGING_TICKET_SCHEMA, "staging_tickets")


def priced_ticket_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Priced tickets: first build, then a seven-day partition refresh."""
    return incremental_refresh(spark, folder, priced_ticket_rows, PRICED_TICKET_SCHEMA, "priced_tickets")


def ticket_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket fact: first build, then a seven-day partition refresh."""
    return incremental_refresh(spark, folder, fact_rows, FACT_SCHEMA, "ticket_fact")


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that differ between the stored staging-ticket table and an incoming priced-ticket frame.

    Pointing the staging table's incremental refresh at the priced-ticket frame
    would be stopped by exactly these differences. Both tables are stored and read back first,
    so the comparison sees the columns that storage gives.
    """
    data = BookingData(spark, folder, shared=("tickets",))
    schemas = []
    for frame in (priced_ticket_rows(data), staging_tickets(data)):
        path = work_dir(spark, "compared_tickets")
        plan_tables.full_refresh(frame, path)
        schemas.append(plan_tables.stored_schema(spark, path))
    return plan_tables.schema_drift_frame(spark, *schemas)


def booking_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Merge current headers into the stored history as of the snapshot time; write to a new place."""
    data = BookingData(spark, folder)
    new_history = history.snapshot(data.history, data.bookings, SNAPSHOT_AS_OF)
    path = work_dir(spark, "booking_history")
    plan_tables.full_refresh(_typed(new_history, HISTORY_SCHEMA), path)
    return plan_tables.read_table(spark, path, HISTORY_SCHEMA)


def booking_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Booking-header versions valid at the reporting instant."""
    return history.state_as_of(BookingData(spark, folder).history, STATE_INSTANT)


def booking_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The header history rebuilt from the export feed alone, one upload day at a time."""
    return _typed(history.replay(BookingData(spark, folder).exports), HISTORY_SCHEMA)

