"""Daily runs: what they store, when they deploy, and what a blocked or crashed run leaves. All bookings are invented."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest

import brute
from tablesets import data_dir
from fareline.jobs import runs
from fareline.jobs.tables import FIRST_BUILD_CUTOFF
from fareline.operators import documents
from fareline.plans import audit, deploy

EXPORTS = "bookingid string, raw_json string, uploaded_at timestamp"
RATES = "date date, from_currency string, to_currency string, rate decimal(16,9)"


def upload(booking: str, day: int, *prices: int) -> tuple:
    tickets = [{"ticketid": f"{booking}-{k}", "bookingPrice": price, "bookingCurrency": "EUR"} for k, price in enumerate(prices)]
    return booking, json.dumps({"createdAt": "2025-03-01T10:00:00", "tickets": tickets}), dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc)


def current(spark, root, run):
    return Counter((r.booking_id, r.uploaded_at.day, tuple(int(t.ticket_price) for t in r.tickets)) for r in deploy.stored_documents(spark, root, run).collect())


def test_stored_documents_equal_a_full_build_whatever_the_order_of_uploads(spark, tmp_path):
    batches = [
        [upload("a", 5, 1), upload("b", 5, 2), upload("c", 5, 7), upload("t", 5, 5)],
        [upload("a", 6, 3), upload("a", 6, 2), upload("b", 4, 9), upload("d", 6, 4), upload("t", 5, 4)],  # b comes late, t ties and loses
        [upload("a", 7), upload("t", 5, 6), upload("b", 5, 2)],  # a loses its tickets, t ties and wins, b repeats
    ]
    for run, rows in enumerate(batches, 1):
        deploy.take_in(spark, str(tmp_path), run, spark.createDataFrame(rows, EXPORTS))
        everything = documents.current_documents(spark.createDataFrame(sum(batches[:run], []), EXPORTS))
        wanted = Counter((r.booking_id, r.uploaded_at.day, tuple(int(t.ticket_price) for t in r.tickets)) for r in everything.select("booking_id", "uploaded_at", "tickets").collect())
        assert current(spark, str(tmp_path), run) == wanted
    deploy.take_in(spark, str(tmp_path), 3, spark.createDataFrame(batches[2], EXPORTS))  # a repeated run changes nothing
    assert current(spark, str(tmp_path), 3) == wanted


def test_only_blocking_failures_keep_production(spark, tmp_path, monkeypatch):
    root, rates = str(tmp_path), spark.createDataFrame([], RATES)
    chosen = [c for c in audit.declared_checks() if c.table in ("fact_ticket_transaction", "dim_booking") and c.column]
    days = [spark.createDataFrame([upload("a", day, day), ("n", '{"tickets": [{}]}', dt.datetime(2025, 3, day))], EXPORTS) for day in (1, 2, 3)]

    def run(number: int, blocking: set[str] | None) -> list[str]:
        return deploy.daily_deploy(spark, root, number, days[number - 1], days[number - 1], rates, blocking, chosen)

    assert run(1, {"dim_booking.unique_booking_id"}) == [] and deploy.deployed_run(spark, root) == 1  # the missing ticket id is only reported
    failed = deploy.build(root, 1).read(spark, "quality_report").where("not passed").collect()
    assert [(r.check_name, r.failures) for r in failed] == [("not_null_ticket_id", 1)]
    assert run(2, None) == ["fact_ticket_transaction.not_null_ticket_id"]
    with pytest.raises(ValueError):
        run(2, {"fact_ticket_transaction.no_such_check"})
    monkeypatch.setattr(deploy, "deploy", lambda *_: (_ for _ in ()).throw(OSError("lost")))
    with pytest.raises(OSError):
        run(3, set())
    prices = {r.ticket_price_eur for r in deploy.production(spark, root).read(spark, "fact_ticket_transaction").collect()}
    assert deploy.deployed_run(spark, root) == 1 and prices == {Decimal(1), None}
    monkeypatch.undo()
    assert run(3, set()) == [] and deploy.deployed_run(spark, root) == 3


def test_two_daily_runs_equal_full_builds(spark):
    folder = data_dir("odd")
    model, cut_off = brute.FullModel(folder), FIRST_BUILD_CUTOFF.replace(tzinfo=None)
    early = {}
    for booking, raw, uploaded in model.exports:
        if uploaded < cut_off:
            early[booking] = max(early.get(booking, (dt.datetime.min, False, "")), (uploaded, raw is not None, raw or ""))
    first = Counter(at.date() for at, known, raw in early.values() for _ in brute.arr(brute.get(brute.parse(raw) if known else None, "tickets")))
    second, revenue = Counter(), {}
    for _, _, day, _, price, *_ in model.ticket_fact():
        second[day] += 1
        revenue[day] = revenue.get(day) if price is None else (revenue.get(day) or 0) + price
    wanted = [(day, first[day], second[day], revenue.get(day)) for day in first | second]
    assert brute.canon([tuple(r) for r in runs.incremental_daily_deploy(spark, folder).collect()]) == brute.canon(wanted)
