"""Cancellation notices matched with uploads while both feeds stream in, across restarts."""

from __future__ import annotations

import datetime as dt

from fareline.schemas import BOOKING_EXPORTS, CANCELLATIONS
from fareline.streaming import feeds

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def test_notices_are_written_once_when_no_upload_can_follow(spark, tmp_path):
    notices, uploads, table, checkpoint = (str(tmp_path / name) for name in ("notices", "uploads", "table", "checkpoint"))

    def run(told, sent):
        spark.createDataFrame([(key, day(at), None) for key, at in told], CANCELLATIONS).write.mode("append").parquet(notices)
        spark.createDataFrame([(key, None, day(at)) for key, at in sent], BOOKING_EXPORTS).write.mode("append").parquet(uploads)
        feeds.match_cancellations(spark, notices, uploads, table, checkpoint)
        rows = spark.read.schema("booking_id string, cancelled_at timestamp, first_uploaded_at timestamp, status string").parquet(table).collect()
        return sorted(((r.booking_id, r.cancelled_at.timestamp(), r.first_uploaded_at and r.first_uploaded_at.timestamp(), r.status) for r in rows), key=str)

    def expected(*rows):
        return sorted(((key, day(at).timestamp(), first if first is None else day(first).timestamp(), status) for key, at, first, status in rows), key=str)

    # The notices run ahead; a notice is told twice, and 60 days are the limit.
    told = [("early", 10), ("early", 10), ("both", 100), ("edge", 70), ("far", 70), ("none", 20), (None, 30)]
    assert run(told, [("edge", 10), ("far", 9.999), ("other", 12)]) == []
    # Later uploads settle all but the newest notice. A repeated upload changes nothing.
    settled = [("early", 10, 40, "early"), ("both", 100, 90, "matched"), ("edge", 70, 10, "matched"), ("far", 70, None, "unmatched"),
               ("none", 20, None, "unmatched"), (None, 30, None, "unmatched")]
    sent = [("early", 40), ("early", 50), ("early", 40), ("both", 90), ("both", 120), ("late", 399)]
    assert run([("late", 400)], sent) == expected(*settled)
    for path, schema, key, time in ((notices, CANCELLATIONS, "booking_id", "cancelled_at"), (uploads, BOOKING_EXPORTS, "bookingid", "uploaded_at")):
        feeds.end_feed(spark, path, schema, key, time, day(400))
    want = expected(*settled, ("late", 400, 399, "matched"))
    assert run([], []) == want
    assert run([], []) == want
