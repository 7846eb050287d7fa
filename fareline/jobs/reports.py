"""Analytical report jobs and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.context import BookingData
from fareline.operators import analysis, anomalies, approx, pricing, reporting


def top_partners_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten partners with the highest EUR revenue per creation month."""
    return analysis.top_partners_monthly(BookingData(spark, folder).report_tickets)


def year_over_year_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bookings and revenue against the same month a year earlier."""
    return analysis.year_over_year_monthly(BookingData(spark, folder, shared=('tickets',)).report_tickets)


def price_spike_excluding_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean price scored against a baseline without disrupted days."""
    data = BookingData(spark, folder)
    return analysis.price_spike_excluding(data.report_tickets, data.disruption_days)


def revenue_per_passenger(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per distinct ticketed passenger."""
    data = BookingData(spark, folder, shared=('tickets',))
    return analysis.revenue_per_passenger(data.report_tickets, data.passenger_links)


def cancellation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cancellation share and revenue net of cancelled bookings."""
    data = BookingData(spark, folder)
    return analysis.cancellation_metrics(data.report_tickets, data.cancellations)


def passenger_type_price_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean EUR price per month with one column per passenger type."""
    data = BookingData(spark, folder, shared=('tickets', 'passengers'))
    return analysis.passenger_type_price_pivot(data.report_tickets, data.passenger_links, data.master_passengers)


def _priced_with_members(data: BookingData, ids: str) -> DataFrame:
    priced = pricing.priced_tickets(data.docs, data.rates, keep_document=True)
    return priced.withColumn("members", analysis.member_ids(f"t.{ids}")).drop("t")


def passenger_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket's EUR price split in cents over its distinct passengers."""
    data = BookingData(spark, folder)
    return analysis.revenue_shares(_priced_with_members(data, "passenger_ids"), "passenger_id")


def segment_revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each ticket's EUR price split in cents over its distinct segments."""
    data = BookingData(spark, folder)
    return analysis.revenue_shares(_priced_with_members(data, "segment_ids"), "segment_id")


def currency_exposure_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets, original amounts and EUR revenue per creation month and ticket currency."""
    return analysis.currency_exposure_monthly(BookingData(spark, folder).report_tickets)


def carrier_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """EUR revenue per creation month and master carrier through even segment shares."""
    data = BookingData(spark, folder, shared=('tickets', 'segments'))
    tickets = reporting.report_tickets(_priced_with_members(data, "segment_ids"))
    return analysis.carrier_monthly_revenue(tickets, anomalies.segment_entries(data.docs))


def partner_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, tickets and EUR revenue per partner and creation month."""
    return analysis.partner_monthly_revenue(BookingData(spark, folder).report_tickets)


def tickets_on_default_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets converted at the default rate of 1, by month and currency."""
    return analysis.tickets_on_default_rate(BookingData(spark, folder).priced)


def travel_mode_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Ticketed volume per creation month and master travel mode."""
    data = BookingData(spark, folder, shared=('tickets', 'segments'))
    modes = analysis.segment_modes(anomalies.segment_entries(data.docs))
    return analysis.travel_mode_monthly_volume(data.report_tickets, data.segment_links, modes)


def approx_unique_passengers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ticketed passengers per creation month."""
    data = BookingData(spark, folder, shared=('tickets',))
    return approx.approx_unique_passengers_monthly(data.report_tickets, data.ticket_passengers)


def approx_ticket_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of EUR ticket prices per month."""
    return approx.approx_ticket_price_quantiles(BookingData(spark, folder).report_tickets)


def approx_partner_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Partners that each hold a large share of current bookings."""
    return approx.partner_heavy_hitters(BookingData(spark, folder).bookings)


def daily_volume_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily ticket volume from calendar patterns, and days far below it."""
    return approx.daily_volume_baseline(pricing.ticket_rows_with_header(BookingData(spark, folder, shared=('tickets',)).docs))


def monthly_booking_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings and EUR revenue per creation month (the base of the year-over-year view)."""
    return analysis.monthly_bookings_revenue(BookingData(spark, folder).report_tickets)



def booking_lead_time_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Days from booking creation to the first departure, per creation month."""
    return analysis.booking_lead_time_monthly(BookingData(spark, folder, shared=('segments',)).docs)


def booking_lead_time_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from booking creation to the first departure, per creation month and travel mode of that first segment."""
    return analysis.booking_lead_time_by_mode(BookingData(spark, folder, shared=("segments",)).docs)


def cancellation_rate_on_disrupted_days(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of bookings cancelled among those created on disrupted days, against those of other days."""
    data = BookingData(spark, folder)
    return analysis.cancellation_rate_on_disrupted_days(data.docs, data.cancellations, data.disruption_days)


def report_restatement(spark: SparkSession, folder: str, cut_off: str = "2025-07-01 00:00:00") -> DataFrame:
    """What uploads since ``cut_off`` (UTC) changed in the monthly report, per month and measure."""
    def report(exports: DataFrame) -> DataFrame:
        data = BookingData(spark, folder, exports, shared=("tickets", "passengers"))
        return reporting.monthly_summary(data.report_tickets, data.ticket_passengers, data.ticket_segments, data.master_passengers)

    exports = BookingData(spark, folder).exports
    return analysis.restated_measures(report(exports.where(F.col("uploaded_at") < F.lit(cut_off).cast("timestamp"))), report(exports))
