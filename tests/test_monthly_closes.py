"""Monthly closes against reports rebuilt from all uploads of the time."""

from __future__ import annotations

import datetime as dt

import brute
from tablesets import data_dir
from fareline.jobs.context import BookingData
from fareline.plans import closes

UNTIL = dt.datetime(2023, 6, 1)


def rebuilt(folder, monkeypatch, end):
    """The report over the uploads before ``end``."""
    read = brute.read
    with monkeypatch.context() as patch:
        patch.setattr(brute, "read", lambda folder, table: [r for r in read(folder, table) if table != "booking_exports" or r[2] < end])
        return [(r[0], r[1], r[3], r[2], r[11], r[12]) for r in brute.Model(folder).monthly_summary()]


def test_each_close_equals_a_report_rebuilt_at_its_time(spark, tmp_path, monkeypatch):
    folder, root = data_dir("odd"), str(tmp_path)
    data = BookingData(spark, folder)
    exports = data.exports.where(data.exports.uploaded_at < UNTIL.replace(tzinfo=dt.timezone.utc))
    closes.close_all(spark, root, exports, data.rates)
    got = closes.closed_reports(spark, root)
    months = sorted({r[0] for r in got.select(closes.CLOSE).collect()})
    assert len(months) > 2 and months[-1] == 202305
    want = []
    for month in months:
        end = dt.datetime(month // 100 + month % 100 // 12, month % 100 % 12 + 1, 1)
        want += [(month, *row) for row in rebuilt(folder, monkeypatch, end)]
    assert brute.canon([tuple(r) for r in got.collect()]) == brute.canon(want)
    before = brute.canon([tuple(r) for r in got.collect()])
    last = exports.where(exports.uploaded_at >= dt.datetime(2023, 5, 1, tzinfo=dt.timezone.utc))
    closes.close_month(spark, root, 202305, last, data.rates)  # as after a failure
    assert brute.canon([tuple(r) for r in closes.closed_reports(spark, root).collect()]) == before


def test_a_booking_sent_again_changes_only_later_closes(spark, tmp_path):
    def document(month, price, people):
        people = ",".join(f'{{"passengerId":"{p}"}}' for p in people)
        return f'{{"createdAt":"2024-{month}-05T10:00:00","tickets":[{{"ticketid":"t","bookingPrice":{price},"bookingCurrency":"EUR","passengers":[{people}]}}]}}'

    sent = [("b", document("01", 10, "xy"), 1), ("c", document("01", 5, "y"), 1), ("b", document("02", 12, "x"), 2), ("c", None, 3)]
    rows = [(key, text, dt.datetime(2024, month, 9, tzinfo=dt.timezone.utc)) for key, text, month in sent]
    exports = spark.createDataFrame(rows, "bookingid string, raw_json string, uploaded_at timestamp")
    rates = spark.createDataFrame([], "date date, from_currency string, to_currency string, rate decimal(16,9)")
    closes.close_all(spark, str(tmp_path), exports, rates)
    found = sorted((*r[:4], r[4] and float(r[4]), *r[5:]) for r in closes.closed_reports(spark, str(tmp_path)).collect())
    # Both bookings name ticket t, so its passengers count in the months of either.
    assert found == [
        (202401, 202401, 2, 2, 15.0, 2, None), (202402, 202401, 1, 1, 5.0, 2, None), (202402, 202402, 1, 1, 12.0, 2, None),
        (202403, 202402, 1, 1, 12.0, 1, None),
    ]


def test_stored_rows_that_no_upload_touches_are_dropped_before_the_join_shuffles_them(spark, monkeypatch):
    stored = spark.range(1000).selectExpr("cast(id as string) as ticket_id", "id as n").union(spark.sql("select cast(null as string), 1L"))
    keys = spark.sql("select explode(array('3', '5', '5', 'none', null)) as ticket_id")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for months with very many uploads
    try:
        found = closes.touched_rows(stored, keys)
        plan = found._jdf.queryExecution().executedPlan().toString()
        exact, dropped, scan = (plan.index(step) for step in ("SortMergeJoin", "BroadcastHashJoin", "Range"))
        assert exact < dropped < scan and "Exchange hashpartitioning" not in plan[dropped:scan]
        assert sorted(r.n for r in found.collect()) == [3, 5]
        monkeypatch.setattr(closes, "SLOTS", 1)  # hashes that all collide
        assert sorted(r.n for r in closes.touched_rows(stored, keys).collect()) == [3, 5]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
