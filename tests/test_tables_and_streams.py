"""Multi-run behaviour: incremental refresh, schema drift, publish gate and streaming restarts.

The bookings below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import brute
from tablesets import data_dir
from fareline.jobs.context import BookingData
from fareline.operators import documents
from fareline.plans import audit
from fareline.plans import tables as plan_tables
from fareline.plans.build import Warehouse
from fareline.schemas import BOOKING_EXPORTS
from fareline.streaming import feeds, store


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="fareline-test-"), name)


def ticket_rows(spark, uploads):
    """uploads: (bookingid, ticket id, uploaded_at)."""
    rows = [(b, json.dumps({"createdAt": "2024-01-01T00:00:00", "tickets": [{"ticketid": t, "bookingPrice": 1}]}), u)
            for b, t, u in uploads]
    docs = documents.current_documents(spark.createDataFrame(rows, BOOKING_EXPORTS))
    return documents.flatten_tickets(docs)


def test_refresh_replaces_only_partitions_inside_the_lookback(spark):
    path = fresh("tickets")
    as_of = dt.date(2024, 1, 20)
    first = ticket_rows(spark, [("b1", "old-13", dt.datetime(2024, 1, 13, 8)), ("b2", "old-12", dt.datetime(2024, 1, 12, 8))])
    plan_tables.refresh_recent_partitions(spark, first, path, "uploaded_at_date", ["booking_id"])
    second = ticket_rows(spark, [("b1", "new-13", dt.datetime(2024, 1, 13, 8)), ("b2", "new-12", dt.datetime(2024, 1, 12, 8))])
    plan_tables.refresh_recent_partitions(spark, second, path, "uploaded_at_date", ["booking_id"], as_of=as_of)
    got = sorted(r.ticket_id for r in spark.read.parquet(path).collect())
    assert got == ["new-13", "old-12"]
    plan_tables.refresh_recent_partitions(spark, second, path, "uploaded_at_date", ["booking_id"], as_of=as_of)
    assert sorted(r.ticket_id for r in spark.read.parquet(path).collect()) == got


def test_schema_drift_stops_the_write(spark):
    path = fresh("tickets")
    rows = ticket_rows(spark, [("b1", "t1", dt.datetime(2024, 1, 19, 8))])
    plan_tables.refresh_recent_partitions(spark, rows, path, "uploaded_at_date", ["booking_id"])
    drifted = rows.withColumn("extra", F.lit(1)).drop("vendor_code").withColumn("ticket_price", F.lit("x"))
    with pytest.raises(plan_tables.SchemaDriftError) as err:
        plan_tables.refresh_recent_partitions(spark, drifted, path, "uploaded_at_date", ["booking_id"], as_of=dt.date(2024, 1, 20))
    changes = {(c[0], c[1]) for c in err.value.drift}
    assert changes == {("extra", "added"), ("vendor_code", "removed"), ("ticket_price", "retyped")}
    assert spark.read.parquet(path).count() == 1


def test_full_refresh_leaves_no_earlier_rows(spark):
    path = fresh("dim")
    plan_tables.full_refresh(spark.createDataFrame([("a",), ("b",)], "k string"), path)
    plan_tables.full_refresh(spark.createDataFrame([("c",)], "k string"), path)
    assert [r.k for r in spark.read.parquet(path).collect()] == ["c"]


def test_publish_gate_leaves_production_untouched_on_failure(spark):
    root = fresh("wh")
    staging, production = Warehouse(os.path.join(root, "staging")), Warehouse(os.path.join(root, "prod"))
    plan_tables.full_refresh(spark.createDataFrame([("a",), ("a",)], "booking_id string"), staging.path("dim_booking"))
    checks = [audit.Check("dim_booking", "unique_booking_id", lambda t: audit.quality.check_unique(t("dim_booking"), "booking_id"))]
    report = audit.quality_report(lambda name: staging.read(spark, name), checks)
    out = audit.publish_if_clean(spark, report, staging, production, ["dim_booking"])
    assert [r.published for r in out.collect()] == [False]
    assert not os.path.exists(production.path("dim_booking"))
    plan_tables.full_refresh(spark.createDataFrame([("a",), ("b",)], "booking_id string"), staging.path("dim_booking"))
    report = audit.quality_report(lambda name: staging.read(spark, name), checks)
    assert [r.published for r in audit.publish_if_clean(spark, report, staging, production, ["dim_booking"]).collect()] == [True]
    assert spark.read.parquet(production.path("dim_booking")).count() == 2


def test_ingest_survives_restarts_without_loss_or_repeats(spark):
    folder = data_dir("odd")
    landing = fresh("landing")
    exports = BookingData(spark, folder).exports
    first, second = exports.randomSplit([0.5, 0.5], seed=7)
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    table, checkpoint = fresh("raw"), fresh("ckpt")
    feeds.ingest_exports(spark, os.path.join(landing, "*"), table, checkpoint)
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    feeds.ingest_exports(spark, os.path.join(landing, "*"), table, checkpoint)
    feeds.ingest_exports(spark, os.path.join(landing, "*"), table, checkpoint)
    got = spark.read.schema(BOOKING_EXPORTS).parquet(table)
    assert got.count() == exports.count()
    assert got.exceptAll(exports).count() == 0 and exports.exceptAll(got).count() == 0


def test_streamed_latest_bookings_equal_the_batch_result(spark):
    folder = data_dir("odd")
    landing = fresh("landing")
    exports = BookingData(spark, folder).exports
    parts = exports.randomSplit([0.3, 0.3, 0.4], seed=3)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    table, checkpoint = fresh("current"), fresh("ckpt")
    feeds.upsert_latest_bookings(spark, os.path.join(landing, "*"), table, checkpoint, max_files_per_trigger=1, buckets=8)
    got = store.read_keyed(spark, table, BOOKING_EXPORTS)
    want = documents.current_bookings(exports).select("bookingid", "raw_json", "uploaded_at")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upload_volume_survives_a_restart_with_new_files(spark):
    folder = data_dir("odd")
    exports = BookingData(spark, folder).exports
    first, second = exports.randomSplit([0.6, 0.4], seed=11)
    landing = fresh("landing")
    first.coalesce(2).write.parquet(os.path.join(landing, "a"))
    pairs, daily, checkpoint = fresh("pairs"), fresh("daily"), fresh("ckpt")
    source = os.path.join(landing, "*")
    feeds.stream_upload_volume(spark, source, pairs, daily, checkpoint, max_files_per_trigger=1, buckets=8)
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    feeds.stream_upload_volume(spark, source, pairs, daily, checkpoint, max_files_per_trigger=1, buckets=8)
    feeds.stream_upload_volume(spark, source, pairs, daily, checkpoint, max_files_per_trigger=1, buckets=8)
    got = [tuple(r) for r in store.read_keyed(spark, daily, feeds.DAILY_VOLUME_SCHEMA).collect()]
    assert brute.canon(got) == brute.canon(brute.upload_volume(brute.read(folder, "booking_exports")))


def test_cancellation_status_survives_a_restart_with_new_files(spark):
    folder = data_dir("odd")
    data = BookingData(spark, folder)
    first, second = data.cancellations.randomSplit([0.5, 0.5], seed=5)
    landing = fresh("landing")
    first.coalesce(1).write.parquet(os.path.join(landing, "a"))
    table, checkpoint = fresh("status"), fresh("ckpt")
    source = os.path.join(landing, "*")
    feeds.stream_cancellation_status(spark, source, data.exports, table, checkpoint, buckets=8)
    second.coalesce(1).write.parquet(os.path.join(landing, "b"))
    feeds.stream_cancellation_status(spark, source, data.exports, table, checkpoint, buckets=8)
    got = [tuple(r) for r in store.read_keyed(spark, table, feeds.CANCELLATION_STATUS_SCHEMA).collect()]
    want = brute.cancellation_status(brute.read(folder, "cancellations"), brute.read(folder, "booking_exports"))
    assert brute.canon(got) == brute.canon(want)


def test_stored_tables_are_compressed_well(spark, tmp_path):
    plan_tables.full_refresh(spark.range(5), str(tmp_path / "whole"))
    plan_tables.write_clustered(spark.range(5).selectExpr("id", "id % 2 part"), str(tmp_path / "parts"), "part", ["id"])
    files = list(tmp_path.rglob("*.parquet"))
    assert len(files) >= 3 and all(".zstd." in file.name for file in files)
