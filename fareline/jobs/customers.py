"""Jobs on passengers, partners and the documents' own structure."""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from fareline.jobs.context import BookingData
from fareline.operators import journeys, partners, payload, price_model, pricing, pseudonyms, travellers
from fareline.session import work_dir

RETENTION_DATE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def passenger_overlapping_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers under way on several bookings at the same time."""
    return journeys.overlapping_journeys(BookingData(spark, folder).docs)


def passenger_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many passengers of each first month travel again in later months."""
    data = BookingData(spark, folder, shared=("tickets",))
    return travellers.retention_cohorts(data.docs, data.passenger_links)


def travel_companion_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of passengers who share tickets in at least two bookings."""
    return travellers.companion_groups(BookingData(spark, folder).docs)


def partner_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and revenue gained and lost when bookings changed partner."""
    data = BookingData(spark, folder)
    return partners.partner_reassignments(data.history, data.priced)


def partner_commission_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue credited to partners at the sale and charged back at the cancellation, per month."""
    data = BookingData(spark, folder, shared=("tickets",))
    return partners.commission_statement(data.docs, data.priced, data.history, data.cancellations)


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys and value types that the uploaded documents carry."""
    return payload.key_profile(BookingData(spark, folder).exports)


def ticket_price_outlier_model(spark: SparkSession, folder: str) -> DataFrame:
    """What each ticket should cost by its journey and passengers, and which ones cost far more."""
    data = BookingData(spark, folder)
    return price_model.price_outliers(price_model.journey_tickets(data.docs, data.rates))


def disruption_affected_travellers(spark: SparkSession, folder: str) -> DataFrame:
    """Ticketed passengers whose journey a disrupted day may hit."""
    data = BookingData(spark, folder)
    return journeys.disrupted_travellers(data.docs, data.disruption_days)


def default_rate_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue reported without an exchange rate, corrected by the currency's last known one."""
    data = BookingData(spark, folder)
    return pricing.default_rate_correction(data.docs, data.rates)


def passenger_id_retention(spark: SparkSession, folder: str, since: dt.datetime = RETENTION_DATE) -> DataFrame:
    """Rewrite the exports so that passengers not seen since a date have pseudonyms only; read them back.

    The secret is drawn anew for each run and kept nowhere. To get the same pseudonyms again, call
    ``pseudonyms.write_expired`` with a secret of your own.
    """
    root = work_dir(spark, "passenger_retention")
    target = os.path.join(root, "booking_exports")
    pseudonyms.write_expired(BookingData(spark, folder).exports, since, secrets.token_bytes(32), target, os.path.join(root, "unreadable"))
    return spark.read.parquet(target).select("bookingid", "raw_json", "uploaded_at", "ids_replaced")
