"""Data-quality check jobs and data findings. Each returns its violations or findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.context import BookingData
from fareline.operators import anomalies, pricing, quality
from fareline.plans import tables as plan_tables
from fareline.session import work_dir


def duplicate_booking_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Source uniqueness: booking ids on more than one export row."""
    return quality.check_unique(BookingData(spark, folder).exports, "bookingid")


def duplicate_ticket_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket key uniqueness over the tickets of current bookings."""
    return quality.duplicate_ticket_ids(BookingData(spark, folder).tickets)


def tickets_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket key not-null check, reporting each ticket's position in its list."""
    return quality.tickets_missing_ids(BookingData(spark, folder).docs)


def orphan_ticket_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-segment links whose segment is listed by no current booking."""
    data = BookingData(spark, folder, shared=('tickets', 'segments'))
    return quality.orphan_links(data.ticket_segments, "segment_id", anomalies.segment_entries(data.docs))


def orphan_ticket_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-passenger links whose passenger is listed by no current booking."""
    data = BookingData(spark, folder, shared=('tickets', 'passengers'))
    return quality.orphan_links(data.ticket_passengers, "passenger_id", data.passengers)


def duplicate_bridge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (ticket, passenger) pairs of the bridge; NULLs group together."""
    return quality.duplicate_bridge_pairs(BookingData(spark, folder).ticket_passengers)


def bookings_without_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookings with no ticketed passenger."""
    data = BookingData(spark, folder, shared=('tickets',))
    return quality.bookings_without_passenger(data.docs, data.tickets, data.ticket_passengers)


def monthly_price_spike(spark: SparkSession, folder: str) -> DataFrame:
    """The latest month when its mean EUR price is more than three deviations above the mean."""
    return quality.monthly_price_spike(BookingData(spark, folder).report_tickets)


def ticket_volume_drop(spark: SparkSession, folder: str) -> DataFrame:
    """The latest upload date when its ticket count fell below half the trailing mean."""
    return quality.ticket_volume_drop(BookingData(spark, folder).tickets)


def unexpected_category_values(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger types and travel modes outside their accepted sets."""
    data = BookingData(spark, folder, shared=("passengers", "segments"))
    return quality.unexpected_category_values(data.passengers, anomalies.segment_entries(data.docs))


def negative_ticket_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose original price is below zero."""
    return quality.negative_ticket_prices(BookingData(spark, folder).tickets)


def corrupt_export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows whose document cannot be read whole, written to a quarantine table."""
    data = BookingData(spark, folder)
    flagged = anomalies.corrupt_export_records(data.exports)
    path = work_dir(spark, "quarantine")
    plan_tables.full_refresh(flagged, path)
    schema = "bookingid string, raw_json string, uploaded_at timestamp, problem string"
    return spark.read.schema(schema).parquet(path)


def daily_parse_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload day: rows, bookings and damaged documents and tickets."""
    return anomalies.daily_parse_quality(BookingData(spark, folder).exports)


def resent_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings uploaded more than once, and whether the document changed."""
    return anomalies.resent_bookings(BookingData(spark, folder).exports)


def segment_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Booking segments that arrive before they depart."""
    return anomalies.segment_time_anomalies(BookingData(spark, folder).segments)


def booking_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookings updated before they were created."""
    return anomalies.booking_time_anomalies(BookingData(spark, folder).bookings)


def inner_booking_id_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Current bookings whose document names other booking ids inside."""
    return anomalies.inner_booking_id_mismatch(BookingData(spark, folder).docs)


def passenger_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Persistent passengers whose type differs between booking entries."""
    return anomalies.passenger_type_conflicts(BookingData(spark, folder).passengers)


def segment_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Persistent segments whose carrier or travel mode differs between entries."""
    return anomalies.segment_attribute_conflicts(anomalies.segment_entries(BookingData(spark, folder).docs))


def late_arriving_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Per creation month: tickets uploaded more than seven days after creation."""
    return anomalies.late_arriving_tickets(pricing.ticket_rows_with_header(BookingData(spark, folder).docs))


def price_spike_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The full scored series behind the monthly price-spike check."""
    scores = quality.price_spike_scores(BookingData(spark, folder).report_tickets)
    return scores.withColumn("is_spike", F.coalesce(F.col("is_latest") & (F.col("z_score") > 3), F.lit(False)))


def daily_ticket_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The full daily series behind the ticket-volume-drop check."""
    series = quality.daily_ticket_volume(BookingData(spark, folder).tickets)
    flag = F.col("is_latest") & (F.col("daily_count") < F.col("avg_7_day_volume") * 0.5)
    return series.withColumn("is_drop", F.coalesce(flag, F.lit(False)))
