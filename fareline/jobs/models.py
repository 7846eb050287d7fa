"""Jobs that publish the staging, conformed and mart models.

Each function takes a session and the folder holding the input tables and
returns the model as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.plans.tables import full_refresh, read_table, write_clustered
from fareline.session import work_dir
from fareline.jobs.context import BookingData
from fareline.operators import pricing, reporting, star


def stored(spark: SparkSession, name: str, model: DataFrame, partition_col: str | None = None) -> DataFrame:
    """Replace the whole table of a model, clustered by booking within ``partition_col`` if given, and read it back."""
    path = work_dir(spark, name)
    if partition_col:
        write_clustered(model, path, partition_col, ["booking_id"])
    else:
        full_refresh(model, path)
    return read_table(spark, path, model.schema)


def current_raw_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest upload of each booking: the raw source every model reads."""
    return BookingData(spark, folder).current


def flatten_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """One typed header per current booking."""
    return BookingData(spark, folder).bookings


def flatten_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booking-level passenger entry of every current booking."""
    return BookingData(spark, folder).passengers


def flatten_segments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per booking-level segment with strictly typed times."""
    return BookingData(spark, folder).segments


def flatten_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per ticket of every current booking."""
    return BookingData(spark, folder).tickets


def flatten_ticket_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-passenger links from each ticket's own passenger list."""
    return BookingData(spark, folder).ticket_passengers


def flatten_ticket_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-segment links from each ticket's own segment list."""
    return BookingData(spark, folder).ticket_segments


def exchange_rate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed daily exchange rates to EUR, exactly as delivered."""
    return BookingData(spark, folder).rates


def master_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger dimension: one row per persistent passenger id."""
    return stored(spark, "master_passengers", star.passenger_dimension(BookingData(spark, folder).master_passengers))


def master_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The segment dimension: one row per persistent segment id."""
    return stored(spark, "master_segments", star.segment_dimension(BookingData(spark, folder).master_segments))


def priced_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket converted to EUR at its booking-date rate."""
    data = BookingData(spark, folder)
    return data.priced.select(*pricing.PRICED_TICKET_COLUMNS)


def booking_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The booking dimension: one header per current booking."""
    return star.booking_dimension(BookingData(spark, folder).docs)


def ticket_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The ticket-grain fact table, built in full."""
    return stored(spark, "ticket_fact", BookingData(spark, folder).fact, "uploaded_at_date")


def ticket_passenger_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-passenger bridge, repeats kept."""
    return star.ticket_passenger_bridge(BookingData(spark, folder).ticket_passengers)


def ticket_segment_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket-segment bridge, repeats kept."""
    return star.ticket_segment_bridge(BookingData(spark, folder).ticket_segments)


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension (fixed range, independent of the folder's data)."""
    return star.date_dimension(spark)


def booking_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per booking and creation month: revenue, tickets and distinct passengers."""
    data = BookingData(spark, folder, shared=('tickets',))
    return reporting.booking_month_rollup(data.report_tickets, data.passenger_links)


def monthly_price_by_passenger_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean EUR ticket price per month and master passenger type."""
    data = BookingData(spark, folder, shared=('tickets', 'passengers'))
    return reporting.monthly_price_by_passenger_type(data.report_tickets, data.passenger_links, data.master_passengers)


def monthly_ticket_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly KPI report by booking creation month."""
    data = BookingData(spark, folder, shared=('tickets', 'passengers'))
    report = reporting.monthly_summary(data.report_tickets, data.ticket_passengers, data.ticket_segments, data.master_passengers)
    return stored(spark, "monthly_ticket_summary", report)

