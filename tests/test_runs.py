"""The multi-step runs agree with the single jobs they are made of."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablesets import data_dir
from fareline.jobs import checks, models, runs
from fareline.jobs.context import BookingData
from fareline.operators import reporting
from fareline.plans import audit, daily_run
from fareline.plans.build import Warehouse, build_models


@pytest.fixture(scope="module")
def built(spark):
    folder = data_dir("sf0.001")
    data = BookingData(spark, folder)
    warehouse = Warehouse(os.path.join(tempfile.mkdtemp(prefix="fareline-test-"), "wh"))
    build_models(spark, data.exports, data.rates, warehouse)
    return folder, data, warehouse


def test_built_marts_equal_the_single_jobs(spark, built):
    folder, _data, warehouse = built
    pairs = [
        ("dim_booking", models.booking_dimension),
        ("dim_passenger", models.master_passengers),
        ("bridge_ticket_passenger", models.ticket_passenger_bridge),
        ("reporting_tickets_monthly_summary", models.monthly_ticket_summary),
    ]
    for table, job in pairs:
        expected = job(spark, folder)
        got = warehouse.read(spark, table).select(*expected.columns)
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0, table
    fact = warehouse.read(spark, "fact_ticket_transaction")
    assert fact.count() == models.ticket_fact(spark, folder).count()


def test_report_counts_equal_the_single_checks(spark, built):
    folder, data, warehouse = built
    report = {(r.table_name, r.check_name): r.failures for r in
              audit.quality_report(audit.warehouse_tables(spark, warehouse, data.exports), audit.declared_checks()).collect()}
    assert len(report) == 40
    assert report[("raw_bookings", "unique_bookingid")] == checks.duplicate_booking_exports(spark, folder).count()
    assert report[("tickets", "unique_ticket_id")] == checks.duplicate_ticket_ids(spark, folder).count()
    assert report[("dim_booking", "booking_has_at_least_one_passenger")] == checks.bookings_without_passenger(spark, folder).count()
    assert report[("fact_ticket_transaction", "monthly_avg_price_z_score_anomaly")] == checks.monthly_price_spike(spark, folder).count()
    assert report[("tickets", "recent_ticket_volume_not_dropped")] == checks.ticket_volume_drop(spark, folder).count()
    assert report[("bridge_ticket_passenger", "unique_combination_of_ticket_id_passenger_id")] == \
        checks.duplicate_bridge_pairs(spark, folder).count()


def test_build_and_test_can_stop_the_run(spark, built):
    _folder, data, _warehouse = built
    warehouse = Warehouse(os.path.join(tempfile.mkdtemp(prefix="fareline-test-"), "wh"))
    with pytest.raises(audit.QualityGateError):
        daily_run.build_and_test(spark, data.exports, data.rates, warehouse, fail_on_violation=True)


def test_daily_run_keeps_production_untouched_when_checks_fail(spark):
    log = {(r.step, r.table_name): r.rows for r in runs.daily_refresh_run(spark, data_dir("sf0.001")).collect()}
    assert log[("publish", "production")] == 0
    assert log[("test", "failed_checks")] > 0
    assert log[("ingest", "raw_bookings")] == BookingData(spark, data_dir("sf0.001")).exports.count()
    assert log[("report", "monthly_summary")] == models.monthly_ticket_summary(spark, data_dir("sf0.001")).count()


def test_a_report_that_blocks_is_evaluated_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def check(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([("t", "c", False)], "table_name string, check_name string, passed boolean").coalesce(1)
    assert audit.blocking_failures(rows.mapInPandas(check, rows.schema), {"t.c"}) == ["t.c"] and seen.value == 1


def test_ids_are_shuffled_as_digests_where_only_counts_are_shown(spark):
    ids = spark.createDataFrame([("a", "p"), ("a", "p"), ("a", None), (None, None), (None, None), ("b", "q")], "ticket_id string, passenger_id string")
    declared = [c for c in audit.declared_checks() if (c.table, c.column) == ("tickets", "ticket_id") or c.name == "unique_combination_of_ticket_id_passenger_id"]
    report = audit.quality_report(lambda name: ids, declared)
    assert {r.check_name: r.failures for r in report.collect()} == {"unique_ticket_id": 1, "not_null_ticket_id": 2, "unique_combination_of_ticket_id_passenger_id": 2}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unhex(md5(") >= 3


def test_the_monthly_summary_shuffles_digests_of_ids(spark, built):
    _folder, _data, warehouse = built
    tickets = reporting.report_tickets(warehouse.read(spark, "priced_tickets_all"))
    summary = reporting.monthly_summary(tickets, *[warehouse.read(spark, name) for name in ("ticket_passengers", "ticket_segments", "master_passengers")])
    assert summary._jdf.queryExecution().optimizedPlan().toString().count("unhex(md5(") >= 7
