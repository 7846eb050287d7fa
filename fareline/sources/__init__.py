"""Readers for the booking tables and the CSV export format."""

from fareline.sources.tables import (
    read_booking_exports,
    read_booking_history,
    read_cancellations,
    read_disruption_days,
    read_fx_rates,
    read_table,
)
from fareline.sources.csv_export import read_csv_export

__all__ = [
    "read_table",
    "read_booking_exports",
    "read_fx_rates",
    "read_booking_history",
    "read_cancellations",
    "read_disruption_days",
    "read_csv_export",
]
