"""Lead times by travel mode, cancellations on disrupted days and strict document fields, on bookings made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from fareline.jobs import models, reports
from fareline.operators import analysis, documents


def staged(spark, *bookings):
    day = dt.datetime(2024, 6, 1)
    rows = [(f"b{k}", json.dumps(booking), day) for k, booking in enumerate(bookings)]
    return documents.current_documents(spark.createDataFrame(rows, "bookingid string, raw_json string, uploaded_at timestamp"))


def booking(created, *segments, tickets=1):
    keys = "segmentid", "departuredatetime", "travelmode"
    return {"createdAt": created, "segments": [dict(zip(keys, s)) for s in segments], "tickets": [{}] * tickets}


def test_lead_times_use_the_first_segment_and_its_master_mode(spark):
    docs = staged(
        spark,
        booking("2024-03-01T23:00:00", ("s2", "2024-03-11T08:00:00", "bus"), ("s1", "2024-03-11T08:00:00", "flight")),
        booking("2024-03-02T10:00:00", ("s1", "2024-03-04T08:00:00", "train"), (None, "2024-03-04T08:00:00", "bus")),
        booking("2024-03-05T10:00:00", ("s1", "2024-03-04T23:00:00", None)),
        booking("2024-03-05T10:00:00", (None, "2024-03-06T08:00:00", "bus")),
        booking("2024-03-05T10:00:00", ("s1", None, "bus")),
        booking("n/a", ("s1", "2024-03-06T08:00:00", "bus")),
    )
    got = {tuple(row) for row in analysis.booking_lead_time_by_mode(docs).collect()}
    assert got == {(202403, "train", 3, 11 / 3, -1, -1, 2, 10, 10), (202403, None, 1, 1.0, 1, 1, 1, 1, 1)}


def test_cancellations_are_counted_apart_for_disrupted_days(spark):
    docs = staged(
        spark, booking("2024-03-01T23:00:00"), booking("2024-03-01T01:00:00"), booking("2024-03-02T01:00:00"),
        booking("2024-03-01T01:00:00", tickets=0), booking("2024-04-01T01:00:00"),
    )
    notices = spark.createDataFrame([("b0",), ("b0",), ("b3",), ("b4",), ("unknown",)], "booking_id string")
    days = spark.createDataFrame([(dt.date(2024, 3, 1),)] * 2, "day date")
    got = {tuple(row) for row in analysis.cancellation_rate_on_disrupted_days(docs, notices, days).collect()}
    assert got == {(202403, 2, 1, 0.5, 1, 0, 0.0), (202404, 0, 0, None, 1, 1, 1.0)}


def test_an_object_as_segment_time_fails_and_a_line_break_spoils_a_price(spark):
    with pytest.raises(Exception, match="invalid departuredatetime"):
        documents.flatten_segments(staged(spark, booking(None, ("s", {"at": 1}, "bus")))).collect()
    prices = [{"bookingPrice": text} for text in ("12.5", "12.5\n")]
    rows = documents.flatten_tickets(staged(spark, {"tickets": prices})).collect()
    assert sorted(str(row.ticket_price) for row in rows) == ["12.500000000", "None"]


def test_a_restated_report_agrees_with_the_monthly_one(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = {row.year_month_id: row for row in models.monthly_ticket_summary(spark, folder).collect()}
    rows = reports.report_restatement(spark, folder).collect()
    assert len(rows) == len(report) * (len(next(iter(report.values()))) - 1)
    for row in rows:
        value = report[row.year_month_id][row.measure]
        assert row.value_after == value if value is None else abs(float(row.value_after) - float(value)) < 1e-6
        if row.year_month_id >= 202507:
            assert row.value_before is None and row.difference is None
    assert any(row.difference for row in rows)


@pytest.mark.parametrize("created", ["2024-03-01T23:00:00", "n/a", None])
def test_an_unreadable_departure_stops_lead_times_whatever_the_creation_time(spark, created):
    docs = staged(spark, booking(created, ("s1", "11/03/2024 08:00", "bus")))
    with pytest.raises(Exception, match="invalid departuredatetime"):
        analysis.booking_lead_time_by_mode(docs).collect()
