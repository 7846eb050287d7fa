"""Monthly revenue and volume reporting.

The report month of a ticket is the ``yyyyMM`` of its booking's creation date;
tickets whose creation date is missing or outside the calendar drop out.
Tickets meet their passenger and segment links by ticket id alone, as the star
schema's bridges do, so a ticket id repeated across bookings shares its links.

Scale notes. Revenue is summed per booking before any link is joined, so a
ticket's price is never counted once per passenger. Every join against the
links is made between pre-aggregated sides: distinct (ticket, member) pairs,
with their multiplicity where a mean needs it, against distinct (booking,
month, ticket) keys. The join fan-out is therefore bounded by the distinct
pairs, not by repeated rows, and a frequent ticket or passenger id is reduced
map-side before it is shuffled. The monthly summary shows no ids and shuffles
their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.functions import money
from fareline.functions.ids import digested
from fareline.operators import star
from fareline.schemas import EUR_SUM


def report_tickets(priced: DataFrame, start: str = star.CALENDAR_START, days: int = star.CALENDAR_DAYS) -> DataFrame:
    """Priced tickets inside the calendar, with ``year_month_id``."""
    return priced.where(star.in_calendar(F.col("created_date"), start, days)).withColumn(
        "year_month_id", J.month_key(F.col("created_date"))
    )


def passenger_links(ticket_passengers: DataFrame) -> DataFrame:
    """Distinct non-NULL (ticket, passenger) pairs with their multiplicity ``links``."""
    return (
        ticket_passengers.where(F.col("ticket_id").isNotNull() & F.col("passenger_id").isNotNull())
        .groupBy("ticket_id", "passenger_id")
        .agg(F.count(F.lit(1)).alias("links"))
    )


def segment_links(ticket_segments: DataFrame) -> DataFrame:
    """Distinct non-NULL (ticket, segment) pairs."""
    return (
        ticket_segments.where(F.col("ticket_id").isNotNull() & F.col("segment_id").isNotNull())
        .select("ticket_id", "segment_id")
        .distinct()
    )


def _booking_month_tickets(tickets: DataFrame) -> DataFrame:
    return tickets.where(F.col("ticket_id").isNotNull()).select("booking_id", "year_month_id", "ticket_id").distinct()


def booking_ticket_totals(tickets: DataFrame) -> DataFrame:
    """Per booking and month: EUR revenue and the count of non-NULL ticket ids."""
    return tickets.groupBy("booking_id", "year_month_id").agg(
        F.sum("ticket_price_eur").cast(EUR_SUM).alias("total_booking_price"),
        F.count("ticket_id").alias("total_tickets"),
    )


def booking_passenger_pairs(tickets: DataFrame, plinks: DataFrame) -> DataFrame:
    """Distinct (booking, month, passenger) reached through the ticket links."""
    return (
        _booking_month_tickets(tickets)
        .join(plinks.select("ticket_id", "passenger_id"), "ticket_id")
        .select("booking_id", "year_month_id", "passenger_id")
        .distinct()
    )


def booking_month_rollup(tickets: DataFrame, plinks: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per booking and month: revenue, tickets and distinct linked passengers (0 if none)."""
    pairs = booking_passenger_pairs(tickets, plinks) if pairs is None else pairs
    passengers = pairs.groupBy("booking_id").agg(F.count("passenger_id").alias("total_passengers"))
    return (
        booking_ticket_totals(tickets)
        .join(passengers, "booking_id", "left")
        .select(
            "booking_id",
            "year_month_id",
            "total_booking_price",
            "total_tickets",
            F.coalesce(F.col("total_passengers"), F.lit(0)).cast("long").alias("total_passengers"),
        )
    )


def monthly_booking_metrics(rollup: DataFrame) -> DataFrame:
    """Per month: bookings, revenue, tickets, passengers and their per-booking ratios."""
    agg = rollup.groupBy("year_month_id").agg(
        F.count("booking_id").alias("total_bookings"),
        F.sum("total_booking_price").cast(EUR_SUM).alias("total_revenue_eur"),
        F.sum("total_tickets").cast("long").alias("total_tickets"),
        F.sum("total_passengers").cast("long").alias("total_passengers"),
    )
    return agg.select(
        "year_month_id",
        "total_bookings",
        "total_revenue_eur",
        "total_tickets",
        "total_passengers",
        money.exact_mean(F.col("total_revenue_eur"), F.col("total_bookings")).alias("avg_booking_value_eur"),
        money.ratio(F.col("total_tickets"), F.col("total_bookings")).alias("avg_tickets_per_booking"),
        money.ratio(F.col("total_passengers"), F.col("total_bookings")).alias("avg_passengers_per_booking"),
        money.exact_mean(F.col("total_revenue_eur"), F.col("total_tickets")).alias("avg_ticket_price_eur"),
    )


def monthly_unique_passengers(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("year_month_id").agg(F.count_distinct("passenger_id").alias("unique_passengers"))


def monthly_unique_segments(tickets: DataFrame, slinks: DataFrame) -> DataFrame:
    """Distinct linked segments per month."""
    month_tickets = tickets.where(F.col("ticket_id").isNotNull()).select("year_month_id", "ticket_id").distinct()
    return (
        month_tickets.join(slinks, "ticket_id")
        .groupBy("year_month_id")
        .agg(F.count_distinct("segment_id").alias("unique_segments"))
    )


def link_weighted_prices(tickets: DataFrame, plinks: DataFrame, master: DataFrame) -> DataFrame:
    """Per month and master type: EUR price summed once per link, and the priced-link count.

    A ticket counts once per linked passenger: with ``n`` links from ticket id
    ``t`` to a passenger and tickets of id ``t`` in a month whose prices sum to
    ``s`` over ``c`` priced rows, that passenger contributes ``n*s`` and ``n*c``.
    """
    per_ticket = (
        tickets.where(F.col("ticket_id").isNotNull())
        .groupBy("ticket_id", "year_month_id")
        .agg(
            F.sum("ticket_price_eur").alias("price_sum"),
            F.count("ticket_price_eur").alias("priced"),
        )
    )
    types = master.where(F.col("passenger_id").isNotNull()).select("passenger_id", "passenger_type")
    return (
        per_ticket.join(plinks, "ticket_id")
        .join(types, "passenger_id")
        .groupBy("year_month_id", "passenger_type")
        .agg(
            F.sum(F.col("price_sum") * F.col("links")).cast(EUR_SUM).alias("weighted_sum"),
            F.sum(F.col("priced") * F.col("links")).cast("long").alias("weighted_count"),
        )
    )


def monthly_price_by_passenger_type(tickets: DataFrame, plinks: DataFrame, master: DataFrame) -> DataFrame:
    """Mean EUR price per month and master passenger type over ticket-passenger links."""
    return link_weighted_prices(tickets, plinks, master).select(
        "year_month_id",
        "passenger_type",
        money.exact_mean(F.col("weighted_sum"), F.col("weighted_count")).alias("avg_price_by_type"),
    )


def monthly_adult_price(tickets: DataFrame, plinks: DataFrame, master: DataFrame) -> DataFrame:
    """The adult rows of the by-type means (type exactly ``adult``)."""
    adults = master.where(F.col("passenger_type") == F.lit("adult"))
    return link_weighted_prices(tickets, plinks, adults).select(
        "year_month_id",
        money.exact_mean(F.col("weighted_sum"), F.col("weighted_count")).alias("avg_adult_ticket_price_eur"),
    )


def _ratio_columns() -> list:
    return [
        money.ratio(F.col("total_bookings"), F.col("unique_passengers")).alias("avg_bookings_per_passenger"),
        money.ratio(F.col("unique_segments"), F.col("total_bookings")).alias("avg_segments_per_booking"),
    ]


def monthly_ratios(metrics: DataFrame, passengers: DataFrame, segments: DataFrame) -> DataFrame:
    """Bookings per unique passenger and unique segments per booking, per month (NULL on zero)."""
    joined = metrics.join(passengers, "year_month_id", "left").join(segments, "year_month_id", "left")
    return joined.select("year_month_id", *_ratio_columns())


SUMMARY_COLUMNS = [
    "year_month_id",
    "total_bookings",
    "total_revenue_eur",
    "total_tickets",
    "total_passengers",
    "avg_booking_value_eur",
    "avg_tickets_per_booking",
    "avg_passengers_per_booking",
    "total_tickets_unique",
    "avg_ticket_price_eur",
    "total_ticket_revenue_eur",
    "unique_passengers",
    "unique_segments",
    "avg_bookings_per_passenger",
    "avg_segments_per_booking",
    "avg_adult_ticket_price_eur",
]


def monthly_summary(tickets: DataFrame, ticket_passengers: DataFrame, ticket_segments: DataFrame, master: DataFrame) -> DataFrame:
    """The monthly KPI report: one row per month with a ticket in the calendar.

    ``tickets`` are ``report_tickets``; ``ticket_passengers`` and
    ``ticket_segments`` are the raw link rows of every current ticket;
    ``master`` is the passenger master (id, type).
    """
    tickets, master = digested(tickets, "booking_id", "ticket_id"), digested(master, "passenger_id")
    plinks = passenger_links(digested(ticket_passengers, "ticket_id", "passenger_id"))
    slinks = segment_links(digested(ticket_segments, "ticket_id", "segment_id"))
    pairs = booking_passenger_pairs(tickets, plinks)
    metrics = monthly_booking_metrics(booking_month_rollup(tickets, plinks, pairs))
    passengers = monthly_unique_passengers(pairs)
    segments = monthly_unique_segments(tickets, slinks)
    adult = monthly_adult_price(tickets, plinks, master)
    joined = (
        metrics.join(passengers, "year_month_id", "left")
        .join(segments, "year_month_id", "left")
        .join(adult, "year_month_id", "left")
    )
    return joined.select(
        "year_month_id",
        "total_bookings",
        "total_revenue_eur",
        "total_tickets",
        "total_passengers",
        "avg_booking_value_eur",
        "avg_tickets_per_booking",
        "avg_passengers_per_booking",
        F.col("total_tickets").alias("total_tickets_unique"),
        "avg_ticket_price_eur",
        F.col("total_revenue_eur").alias("total_ticket_revenue_eur"),
        F.col("unique_passengers").cast("long").alias("unique_passengers"),
        F.col("unique_segments").cast("long").alias("unique_segments"),
        *_ratio_columns(),
        "avg_adult_ticket_price_eur",
    )
