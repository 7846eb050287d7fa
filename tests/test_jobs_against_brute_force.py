"""Every deterministic job against a row-by-row Python version of the same rules.

Run on the small table with odd rows (NULLs, repeats, broken documents) and
on the sf0.01 tables. Results are compared as multisets of rows.
"""

from __future__ import annotations

import pytest

import brute
from tablesets import data_dir
from fareline.jobs import checks, models, reports, tables

CASES = [
    ("current_raw_bookings", models.current_raw_bookings, lambda m: m.current),
    ("flatten_bookings", models.flatten_bookings, lambda m: m.headers()),
    ("flatten_passengers", models.flatten_passengers, lambda m: m.passengers()),
    ("flatten_segments", models.flatten_segments, lambda m: m.segments()),
    ("flatten_tickets", models.flatten_tickets, lambda m: m.tickets()),
    ("flatten_ticket_passengers", models.flatten_ticket_passengers, lambda m: m.ticket_passengers()),
    ("flatten_ticket_segments", models.flatten_ticket_segments, lambda m: m.ticket_segments()),
    ("master_passengers", models.master_passengers, lambda m: m.master_passengers()),
    ("master_segments", models.master_segments, lambda m: m.master_segments()),
    ("booking_dimension", models.booking_dimension, lambda m: m.booking_dimension()),
    ("ticket_fact", models.ticket_fact, lambda m: m.ticket_fact()),
    ("ticket_passenger_bridge", models.ticket_passenger_bridge, lambda m: [r[1:3] for r in m.ticket_passengers()]),
    ("ticket_segment_bridge", models.ticket_segment_bridge, lambda m: [r[1:3] for r in m.ticket_segments()]),
    ("booking_month_rollup", models.booking_month_rollup, lambda m: m.booking_month_rollup()),
    ("monthly_price_by_passenger_type", models.monthly_price_by_passenger_type, lambda m: m.monthly_price_by_passenger_type()),
    ("monthly_ticket_summary", models.monthly_ticket_summary, lambda m: m.monthly_summary()),
    ("duplicate_booking_exports", checks.duplicate_booking_exports, lambda m: m.duplicate_booking_exports()),
    ("duplicate_ticket_ids", checks.duplicate_ticket_ids, lambda m: m.duplicate_ticket_ids()),
    ("tickets_missing_ids", checks.tickets_missing_ids, lambda m: m.tickets_missing_ids()),
    ("orphan_ticket_segments", checks.orphan_ticket_segments, lambda m: m.orphan_ticket_segments()),
    ("orphan_ticket_passengers", checks.orphan_ticket_passengers, lambda m: m.orphan_ticket_passengers()),
    ("duplicate_bridge_pairs", checks.duplicate_bridge_pairs, lambda m: m.duplicate_bridge_pairs()),
    ("bookings_without_passenger", checks.bookings_without_passenger, lambda m: m.bookings_without_passenger()),
    ("monthly_price_spike", checks.monthly_price_spike, lambda m: m.monthly_price_spike()),
    ("ticket_volume_drop", checks.ticket_volume_drop, lambda m: m.ticket_volume_drop()),
    ("unexpected_category_values", checks.unexpected_category_values, lambda m: m.unexpected_category_values()),
    ("negative_ticket_prices", checks.negative_ticket_prices, lambda m: m.negative_ticket_prices()),
    ("corrupt_export_records", checks.corrupt_export_records, lambda m: m.corrupt_export_records()),
    ("daily_parse_quality", checks.daily_parse_quality, lambda m: m.daily_parse_quality()),
    ("resent_bookings", checks.resent_bookings, lambda m: m.resent_bookings()),
    ("segment_time_anomalies", checks.segment_time_anomalies, lambda m: m.segment_time_anomalies()),
    ("booking_time_anomalies", checks.booking_time_anomalies, lambda m: m.booking_time_anomalies()),
    ("inner_booking_id_mismatch", checks.inner_booking_id_mismatch, lambda m: m.inner_booking_id_mismatch()),
    ("passenger_type_conflicts", checks.passenger_type_conflicts, lambda m: m.passenger_type_conflicts()),
    ("segment_attribute_conflicts", checks.segment_attribute_conflicts, lambda m: m.segment_attribute_conflicts()),
    ("late_arriving_tickets", checks.late_arriving_tickets, lambda m: m.late_arriving_tickets()),
    ("top_partners_monthly", reports.top_partners_monthly, lambda m: m.top_partners_monthly()),
    ("year_over_year_monthly", reports.year_over_year_monthly, lambda m: m.year_over_year_monthly()),
    ("revenue_per_passenger", reports.revenue_per_passenger, lambda m: m.revenue_per_passenger()),
    ("cancellation_metrics", reports.cancellation_metrics, lambda m: m.cancellation_metrics()),
    ("passenger_type_price_pivot", reports.passenger_type_price_pivot, lambda m: m.passenger_type_price_pivot()),
    ("passenger_revenue_shares", reports.passenger_revenue_shares, lambda m: m.passenger_revenue_shares()),
    ("segment_revenue_shares", reports.segment_revenue_shares, lambda m: m.segment_revenue_shares()),
    ("partner_monthly_revenue", reports.partner_monthly_revenue, lambda m: m.partner_monthly_revenue()),
    ("tickets_on_default_rate", reports.tickets_on_default_rate, lambda m: m.tickets_on_default_rate()),
    ("travel_mode_monthly_volume", reports.travel_mode_monthly_volume, lambda m: m.travel_mode_monthly_volume()),
    ("price_spike_excluding_disruptions", reports.price_spike_excluding_disruptions,
     lambda m: m.price_spike_excluding_disruptions()),
    ("currency_exposure_monthly", reports.currency_exposure_monthly, lambda m: m.currency_exposure_monthly()),
    ("carrier_monthly_revenue", reports.carrier_monthly_revenue, lambda m: m.carrier_monthly_revenue()),
    ("booking_state_as_of", tables.booking_state_as_of, lambda m: m.booking_state_as_of()),
]

_models: dict[str, brute.FullModel] = {}


def model(folder: str) -> brute.FullModel:
    if folder not in _models:
        _models[folder] = brute.FullModel(folder)
    return _models[folder]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,expected", CASES, ids=[c[0] for c in CASES])
def test_job_matches_brute_force(spark, table_set, name, job, expected):
    folder = data_dir(table_set)
    got = brute.canon([tuple(r) for r in job(spark, folder).collect()])
    want = brute.canon(expected(model(folder)))
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        pytest.fail(f"{name}: {len(got)} rows vs {len(want)} expected; only in job {only_got}; only expected {only_want}")
