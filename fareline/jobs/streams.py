"""Streaming jobs over the feeds of one data folder.

Each job streams the folder's table with a declared schema into tables under a
fresh folder, runs until the available input is drained, and returns the
resulting table as read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.context import BookingData
from fareline.schemas import BOOKING_EXPORTS, CANCELLATIONS
from fareline.session import work_dir
from fareline.sources.tables import table_path
from fareline.streaming import feeds, store
from fareline.operators.reporting import SUMMARY_COLUMNS

MATCHES = "booking_id string, cancelled_at timestamp, first_uploaded_at timestamp, status string"


def ingest_booking_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export feed to the raw bookings table exactly once; read the table back."""
    root = work_dir(spark, "ingest")
    table = os.path.join(root, "raw_bookings")
    feeds.ingest_exports(spark, table_path(folder, "booking_exports"), table, os.path.join(root, "checkpoint"))
    return spark.read.schema(BOOKING_EXPORTS).parquet(table)


def streaming_latest_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export feed into a table of the latest upload per booking; read it back."""
    root = work_dir(spark, "latest_bookings")
    table = os.path.join(root, "current_bookings")
    feeds.upsert_latest_bookings(spark, table_path(folder, "booking_exports"), table, os.path.join(root, "checkpoint"))
    return store.read_keyed(spark, table, BOOKING_EXPORTS)


def streaming_upload_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-day upload counts of the export feed; read the daily table back."""
    root = work_dir(spark, "upload_volume")
    daily = os.path.join(root, "daily")
    feeds.stream_upload_volume(
        spark, table_path(folder, "booking_exports"), os.path.join(root, "pairs"), daily, os.path.join(root, "checkpoint")
    )
    return store.read_keyed(spark, daily, feeds.DAILY_VOLUME_SCHEMA)


def streaming_cancellation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per-booking cancellation status from the notice feed; read the status table back."""
    root = work_dir(spark, "cancellation_status")
    table = os.path.join(root, "status")
    exports = BookingData(spark, folder).exports
    feeds.stream_cancellation_status(
        spark, table_path(folder, "cancellations"), exports, table, os.path.join(root, "checkpoint")
    )
    return store.read_keyed(spark, table, feeds.CANCELLATION_STATUS_SCHEMA)


def streaming_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly KPI report maintained while the export feed streams in; read it back."""
    root = work_dir(spark, "monthly_summary")
    report = os.path.join(root, "report")
    feeds.stream_monthly_summary(
        spark,
        table_path(folder, "booking_exports"),
        BookingData(spark, folder).rates,
        os.path.join(root, "current_bookings"),
        report,
        os.path.join(root, "checkpoint"),
    )
    return spark.read.parquet(report).select(*SUMMARY_COLUMNS)


def streaming_cancellation_matching(spark: SparkSession, folder: str, periods: int = 4) -> DataFrame:
    """Replay both feeds in order of time, in ``periods`` runs of one stream, and read the matched notices back.

    Each run finds the rows of its period as new files and continues from the checkpoint of the one before.
    """
    data, root = BookingData(spark, folder), work_dir(spark, "cancellation_matching")
    feeds_in = [
        (data.cancellations.where("cancelled_at is not null"), os.path.join(root, "notices"), CANCELLATIONS, "booking_id", "cancelled_at"),
        (data.exports.where("uploaded_at is not null"), os.path.join(root, "uploads"), BOOKING_EXPORTS, "bookingid", "uploaded_at"),
    ]
    ends = [rows.agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time))).first() for rows, _, _, _, time in feeds_in]
    first, last = (pick([row[k] for row in ends if row[k] is not None], default=0) for k, pick in enumerate((min, max)))
    for k in range(periods):
        start, end = (first + (last + 1 - first) * n // periods for n in (k, k + 1))
        for rows, path, schema, key, time in feeds_in:
            at = F.col(time)
            rows = rows.where((at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(end))))
            # Documents are not needed for matching.
            rows.select(*[F.col(f.name) if f.name in (key, time) else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
                        ).write.mode("append").parquet(path)
            if k == periods - 1:
                feeds.end_feed(spark, path, schema, key, time, dt.datetime.fromtimestamp(last / 1e6, dt.timezone.utc))
        feeds.match_cancellations(spark, feeds_in[0][1], feeds_in[1][1], os.path.join(root, "matches"), os.path.join(root, "checkpoint"))
    return spark.read.schema(MATCHES).parquet(os.path.join(root, "matches"))
