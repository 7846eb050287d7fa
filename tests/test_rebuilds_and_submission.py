"""Whole rebuilds leave no stale rows, and jobs run where they were submitted."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

from fareline.plans.tables import refresh_recent_partitions, write_clustered

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
SCHEMA = "ticket_id string, booking_id string, uploaded_at_date date"


def test_rebuild_drops_the_old_place_of_a_moved_ticket(spark, tmp_path):
    path = str(tmp_path / "tickets")
    for day in (5, 8):
        rows = spark.createDataFrame([("t1", "b1", dt.date(2025, 3, day))], SCHEMA)
        write_clustered(rows, path, "uploaded_at_date", ["booking_id"])
    assert [(r.ticket_id, r.uploaded_at_date) for r in spark.read.parquet(path).collect()] == [("t1", dt.date(2025, 3, 8))]


def test_incremental_refresh_keeps_untouched_partitions(spark, tmp_path):
    path = str(tmp_path / "tickets")
    first = spark.createDataFrame([("t1", "b1", dt.date(2025, 3, 1)), ("t2", "b2", dt.date(2025, 3, 8))], SCHEMA)
    refresh_recent_partitions(spark, first, path, "uploaded_at_date", ["booking_id"])
    later = spark.createDataFrame([("t3", "b3", dt.date(2025, 3, 8))], SCHEMA)
    refresh_recent_partitions(spark, later, path, "uploaded_at_date", ["booking_id"], as_of=dt.date(2025, 3, 9))
    assert sorted(r.ticket_id for r in spark.read.parquet(path).collect()) == ["t1", "t3"]


def test_submitted_master_and_partitions_are_kept():
    code = (
        "from fareline.session import build_session; s = build_session(); "
        "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))"
    )
    env = os.environ | {
        "PYTHONPATH": ROOT,
        "PYSPARK_SUBMIT_ARGS": "--master local[3] --conf spark.sql.shuffle.partitions=37 --conf spark.ui.enabled=false pyspark-shell",
    }
    said = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120)
    assert "GOT local[3] 37" in said.stdout, said.stderr[-500:]
