"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from tablesets import data_dir
from fareline.jobs import checks, models, reports
from fareline.jobs.context import BookingData
from fareline.operators import documents

PLAN_JOBS = [
    models.flatten_tickets, models.priced_tickets, models.master_segments, models.monthly_ticket_summary,
    checks.bookings_without_passenger, checks.daily_parse_quality, checks.resent_bookings,
    reports.top_partners_monthly, reports.passenger_revenue_shares, reports.travel_mode_monthly_volume,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_python_evaluation_in_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_rate_table_is_broadcast(spark):
    plan = plan_text(models.priced_tickets(spark, data_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "BroadcastExchange" in plan


def test_current_documents_combine_before_the_shuffle(spark):
    plan = plan_text(documents.current_documents(BookingData(spark, data_dir("sf0.01")).exports))
    assert "partial_max" in plan
    assert plan.index("partial_max") > plan.index("Exchange")  # partial aggregate sits below the exchange


def test_lookback_filter_reaches_the_scan(spark):
    exports = BookingData(spark, data_dir("sf0.01")).exports
    since = dt.datetime(2025, 12, 13, tzinfo=dt.timezone.utc)
    plan = plan_text(documents.current_documents(exports.where(F.col("uploaded_at") >= F.lit(since))))
    assert "PushedFilters: [IsNotNull(uploaded_at), GreaterThanOrEqual(uploaded_at" in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = plan_text(checks.duplicate_booking_exports(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<bookingid:string>" in plan
