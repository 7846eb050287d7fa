"""Ticket-grain star schema: calendar, dimensions, fact and bridges.

Passengers and segments are persistent ids that recur across bookings. Their
master records aggregate every booking-level entry of an id; each attribute is
chosen on its own (greatest text, earliest departure), so a carrier and mode
that never occurred together can meet in one master row. Aggregations combine
map-side, so a very frequent id does not overload one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators.documents import booking_segment_entries, flatten_passengers

# Default calendar: 2,000 days from 2023-01-01, so the last day is 2028-06-22.
CALENDAR_START = "2023-01-01"
CALENDAR_DAYS = 2000


def calendar_bounds(start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(start)
    return first, first + dt.timedelta(days=days - 1)


def in_calendar(day, start: str = CALENDAR_START, days: int = CALENDAR_DAYS):
    """Predicate: ``day`` lies inside the calendar (a NULL day does not)."""
    first, last = calendar_bounds(start, days)
    return day.between(F.lit(first), F.lit(last))


def date_dimension(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """One row per calendar day with keys and names.

    Sunday is day 1 and Saturday day 7; both are the weekend. ``week_of_year``
    counts Sunday-started weeks from 0, so days before the first Sunday of a
    year are in week 0.
    """
    day = F.date_add(F.lit(dt.date.fromisoformat(start)), F.col("id").cast("int"))
    base = spark.range(0, days, 1, 1).select(day.alias("date_day"))
    d = F.col("date_day")
    dow = F.dayofweek(d)
    return base.select(
        d,
        J.date_key(d).alias("date_id"),
        F.year(d).cast("long").alias("year_number"),
        F.month(d).cast("long").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        J.month_key(d).alias("year_month_id"),
        F.dayofmonth(d).cast("long").alias("day_of_month"),
        F.floor((F.dayofyear(d) + 7 - dow) / 7).cast("long").alias("week_of_year"),
        F.date_format(d, "EEEE").alias("day_of_week_name"),
        dow.cast("long").alias("day_of_week_number"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def booking_dimension(docs: DataFrame) -> DataFrame:
    """One header per current booking with its ``yyyyMMdd`` creation-date key."""
    return docs.select(
        "booking_id",
        "user_selected_currency",
        "partner_id",
        J.date_key(F.to_date("created_at_timestamp")).alias("booking_created_date_id"),
    )


def master_passengers(docs: DataFrame) -> DataFrame:
    """One row per passenger id (NULL ids form one row) with the greatest type."""
    return flatten_passengers(docs).groupBy("passenger_id").agg(F.max("passenger_type").alias("passenger_type"))


def master_segments(docs: DataFrame) -> DataFrame:
    """One row per segment id: greatest carrier, greatest mode, earliest departure.

    Departure and arrival texts are checked strictly: a non-NULL value that is
    not ``yyyy-MM-ddTHH:mm:ss`` fails the job.
    """
    departure = J.strict_timestamp(F.col("departure_text"), "departuredatetime")
    arrival_ok = J.require_datetime(F.col("arrival_text"), "arrivaldatetime")
    entries = booking_segment_entries(docs).select(
        "segment_id",
        "carrier_name",
        "travel_mode",
        F.when(arrival_ok, departure).alias("departure"),
    )
    return entries.groupBy("segment_id").agg(
        F.max("carrier_name").alias("carrier_name"),
        F.max("travel_mode").alias("travel_mode"),
        F.min("departure").alias("earliest_departure_time"),
    )


def passenger_dimension(master: DataFrame) -> DataFrame:
    return master.select("passenger_id", "passenger_type")


def segment_dimension(master: DataFrame) -> DataFrame:
    return master.select("segment_id", "carrier_name", "travel_mode", "earliest_departure_time")


def ticket_fact(priced: DataFrame) -> DataFrame:
    """The published fact: priced tickets with the original price renamed."""
    return priced.select(
        "ticket_id",
        "booking_id",
        F.to_date("uploaded_at_timestamp").alias("uploaded_at_date"),
        "ticket_issue_date_id",
        "ticket_price_eur",
        F.col("ticket_price").alias("ticket_price_original"),
        "eur_rate",
        "ticket_currency",
        "uploaded_at_timestamp",
    )


def ticket_passenger_bridge(links: DataFrame) -> DataFrame:
    """Ticket-passenger pairs, repeats kept."""
    return links.select("ticket_id", "passenger_id")


def ticket_segment_bridge(links: DataFrame) -> DataFrame:
    """Ticket-segment pairs, repeats kept."""
    return links.select("ticket_id", "segment_id")
