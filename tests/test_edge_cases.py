"""Small hand-built inputs for the rules that the shipped tables exercise rarely.

All bookings, ids, prices and rates below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import analysis, anomalies, approx, documents, history, pricing, quality, reporting, star
from fareline.__main__ import available_jobs, main
from fareline.jobs import models
from fareline.plans import tables as plan_tables
from tablesets import data_dir
from fareline.schemas import BOOKING_EXPORTS, FX_RATES

UPLOAD = dt.datetime(2024, 3, 5, 12, 0, 0)


def exports(spark, rows):
    """rows: (bookingid, document or raw text or None, uploaded_at)."""
    data = [(b, d if (d is None or isinstance(d, str)) else json.dumps(d), u or UPLOAD) for b, d, u in rows]
    return spark.createDataFrame(data, BOOKING_EXPORTS)


def rates(spark, rows=()):
    return spark.createDataFrame([(d, c, "EUR", Decimal(r)) for d, c, r in rows], FX_RATES)


def docs_of(spark, rows):
    return documents.current_documents(exports(spark, rows))


def ticket(tid, price, currency="EUR", passengers=(), segments=()):
    return {
        "ticketid": tid,
        "bookingPrice": price,
        "bookingCurrency": currency,
        "vendorCode": "XX",
        "passengers": [{"passengerId": p} for p in passengers],
        "segments": [{"segmentid": s} for s in segments],
    }


def booking(created="2024-03-01T10:00:00", tickets=(), passengers=(), segments=(), **extra):
    doc = {"createdAt": created, "updatedAt": created, "userSelectedCurrency": "EUR", "partnerIdOffer": "p1",
           "tickets": list(tickets), "passengers": list(passengers), "segments": list(segments)}
    doc.update(extra)
    return doc


# Current rows and JSON rules ---------------------------------------------------


def test_latest_upload_wins_and_ties_go_to_greatest_text(spark):
    later = dt.datetime(2024, 3, 6)
    rows = [("b1", '{"v":1}', UPLOAD), ("b1", '{"v":2}', later), ("b2", '{"v":"a"}', later), ("b2", '{"v":"b"}', later),
            ("b3", None, later), ("b3", '{"v":0}', later)]
    got = {r.bookingid: r.raw_json for r in documents.current_bookings(exports(spark, rows)).collect()}
    assert got == {"b1": '{"v":2}', "b2": '{"v":"b"}', "b3": '{"v":0}'}


def test_broken_documents_keep_header_and_give_no_children(spark):
    rows = [("b1", '{"tickets": [', None), ("b2", booking(tickets=[]), None), ("b3", {"createdAt": "x"}, None),
            ("b4", None, None)]
    docs = docs_of(spark, rows)
    assert documents.flatten_bookings(docs).count() == 4
    assert documents.flatten_tickets(docs).count() == 0
    assert documents.flatten_passengers(docs).count() == 0


def test_outer_booking_id_wins_over_inner(spark):
    rows = [("outer", booking(bookingid="inner", tickets=[dict(ticket("t1", 10), bookingid="inner")]), None)]
    docs = docs_of(spark, rows)
    assert [r.booking_id for r in documents.flatten_tickets(docs).collect()] == ["outer"]


def test_text_and_price_rules(spark):
    tickets = [ticket("t1", "abc"), ticket("t2", "12,50"), ticket("t3", "12.50"), ticket("t4", 7),
               ticket("t5", True), ticket("t6", {"x": 1}), ticket("t7", -3.5)]
    rows = [("b1", booking(created="2024-02-30T10:15:00", tickets=tickets, partnerIdOffer={"k": 1},
                           userSelectedCurrency=5), None)]
    docs = docs_of(spark, rows)
    prices = {r.ticket_id: r.ticket_price for r in documents.flatten_tickets(docs).collect()}
    assert prices == {"t1": None, "t2": None, "t3": Decimal("12.5"), "t4": Decimal("7"), "t5": None, "t6": None,
                      "t7": Decimal("-3.5")}
    header = documents.flatten_bookings(docs).first()
    assert header.created_at_timestamp is None and header.partner_id is None
    assert header.user_selected_currency == "5"


def test_scalar_ticket_keeps_other_tickets_and_is_quarantined(spark):
    doc = booking(tickets=[ticket("t1", 1), "oops", ticket("t3", 3)])
    df = exports(spark, [("b1", doc, None)])
    tickets = documents.flatten_tickets(documents.current_documents(df)).collect()
    assert sorted((t.ticket_id or "-") for t in tickets) == ["-", "t1", "t3"]
    assert [r.problem for r in anomalies.corrupt_export_records(df).collect()] == ["bad_element"]


def test_bad_segment_time_fails_the_job(spark):
    doc = booking(segments=[{"segmentid": "s1", "departuredatetime": "31/01/2024 10:15", "arrivaldatetime": None}])
    with pytest.raises(Exception):
        documents.flatten_segments(docs_of(spark, [("b1", doc, None)])).collect()


# Masters and pricing -------------------------------------------------------------


def test_master_records_take_greatest_values_separately(spark):
    rows = [
        ("b1", booking(passengers=[{"passengerId": "p", "type": "adult"}],
                       segments=[{"segmentid": "s", "carriername": "A", "travelmode": "train",
                                  "departuredatetime": "2024-03-02T10:00:00"}]), None),
        ("b2", booking(passengers=[{"passengerId": "p", "type": "child"}],
                       segments=[{"segmentid": "s", "carriername": "B", "travelmode": "bus",
                                  "departuredatetime": "2024-03-01T10:00:00"}]), None),
    ]
    docs = docs_of(spark, rows)
    assert star.master_passengers(docs).collect()[0].passenger_type == "child"
    seg = star.master_segments(docs).collect()[0]
    assert (seg.carrier_name, seg.travel_mode, seg.earliest_departure_time) == ("B", "train", dt.datetime(2024, 3, 1, 10))


def test_rates_match_case_insensitively_and_default_to_one(spark):
    day = dt.date(2024, 3, 1)
    fx = rates(spark, [(day, "USD", "0.9"), (dt.date(2024, 3, 2), "GBP", "1.2")])
    tickets = [ticket("t1", 10, "usd"), ticket("t2", 10, "XYZ"), ticket("t3", 10, "GBP")]
    priced = pricing.priced_tickets(docs_of(spark, [("b1", booking(tickets=tickets), None)]), fx)
    got = {r.ticket_id: (r.eur_rate, r.ticket_price_eur) for r in priced.collect()}
    assert got == {"t1": (Decimal("0.900000000"), Decimal("9.00")), "t2": (Decimal("1.000000000"), Decimal("10.00")),
                   "t3": (Decimal("1.000000000"), Decimal("10.00"))}


@pytest.mark.parametrize("price,expected", [("0.125", "0.13"), ("-0.125", "-0.13"), ("0.0049996", "0.00")])
def test_eur_rounding_is_half_away_from_zero_and_exact(spark, price, expected):
    priced = pricing.priced_tickets(docs_of(spark, [("b1", booking(tickets=[ticket("t1", price)]), None)]), rates(spark))
    assert priced.first().ticket_price_eur == Decimal(expected)


def test_calendar_weeks_start_on_sunday(spark):
    cal = {r.date_day: r for r in star.date_dimension(spark).collect()}
    first, new_year = cal[dt.date(2023, 1, 1)], cal[dt.date(2024, 1, 1)]
    assert (first.week_of_year, first.day_of_week_number, first.is_weekend) == (1, 1, True)
    assert (new_year.week_of_year, new_year.day_of_week_number, new_year.is_weekend) == (0, 2, False)
    assert len(cal) == 2000 and max(cal) == dt.date(2028, 6, 22)
    assert first.month_name == "January" and first.day_of_week_name == "Sunday"


# Reporting --------------------------------------------------------------------------


def _report_inputs(spark, rows):
    docs = docs_of(spark, rows)
    tickets = reporting.report_tickets(pricing.priced_tickets(docs, rates(spark)))
    return tickets, documents.flatten_ticket_passengers(docs), documents.flatten_ticket_segments(docs), star.master_passengers(docs)


def test_adult_price_counts_a_ticket_once_per_adult(spark):
    adults = [{"passengerId": "a1", "type": "adult"}, {"passengerId": "a2", "type": "adult"}]
    rows = [("b1", booking(tickets=[ticket("t1", 100, passengers=["a1", "a2"]), ticket("t2", 40, passengers=["a1"])],
                           passengers=adults), None)]
    tickets, tp, ts, master = _report_inputs(spark, rows)
    row = reporting.monthly_summary(tickets, tp, ts, master).first()
    assert row.avg_adult_ticket_price_eur == Decimal("80.000000000")


def test_passenger_totals_count_per_booking_and_unique_per_month(spark):
    rows = [("b1", booking(tickets=[ticket("t1", 10, passengers=["p"])]), None),
            ("b2", booking(tickets=[ticket("t2", 20, passengers=["p"])]), None),
            ("b3", booking(created="2024-04-01T10:00:00", tickets=[ticket("t3", 30)]), None)]
    tickets, tp, ts, master = _report_inputs(spark, rows)
    got = {r.year_month_id: r for r in reporting.monthly_summary(tickets, tp, ts, master).collect()}
    assert (got[202403].total_passengers, got[202403].unique_passengers) == (2, 1)
    assert (got[202404].total_passengers, got[202404].unique_passengers) == (0, None)
    assert got[202403].avg_booking_value_eur == Decimal("15.000000000")


def test_revenue_shares_add_up_to_the_price(spark):
    rows = [("b1", booking(tickets=[ticket("t1", "100.00", passengers=["c", "a", "b", "a"])]), None)]
    docs = docs_of(spark, rows)
    priced = pricing.priced_tickets(docs, rates(spark), keep_document=True)
    priced = priced.withColumn("members", analysis.member_ids("t.passenger_ids")).drop("t")
    got = {r.passenger_id: r.share_eur for r in analysis.revenue_shares(priced, "passenger_id").collect()}
    assert got == {"a": Decimal("33.34"), "b": Decimal("33.33"), "c": Decimal("33.33")}


# Checks -------------------------------------------------------------------------------


def test_generic_checks_treat_nulls_as_documented(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), ("k", "y")], "key string, other string")
    parent = spark.createDataFrame([("k",)], "key string")
    assert quality.check_unique(df, "key").count() == 0
    assert quality.check_references(df, "key", parent, "key").count() == 0
    assert quality.check_not_null(df, "key").count() == 2
    assert quality.check_unique_combination(df, ["key", "other"]).count() == 1


def test_booking_with_passengers_but_no_tickets_fails(spark):
    rows = [("b1", booking(passengers=[{"passengerId": "p", "type": "adult"}]), None),
            ("b2", booking(tickets=[ticket("t1", 1, passengers=["p"])]), None)]
    docs = docs_of(spark, rows)
    got = quality.bookings_without_passenger(docs, documents.flatten_tickets(docs), documents.flatten_ticket_passengers(docs))
    assert [r.booking_id for r in got.collect()] == ["b1"]


def _monthly_prices(spark, prices):
    rows = []
    for i, p in enumerate(prices):
        month = dt.date(2023, 1, 1) + dt.timedelta(days=31 * i)
        rows.append((f"b{i}", booking(created=f"{month:%Y-%m}-01T10:00:00", tickets=[ticket(f"t{i}", p)]), None))
    docs = docs_of(spark, rows)
    return reporting.report_tickets(pricing.priced_tickets(docs, rates(spark)))


def test_price_spike_needs_eleven_months(spark):
    fires = quality.monthly_price_spike(_monthly_prices(spark, [100] * 10 + [200])).collect()
    assert len(fires) == 1 and fires[0].z_score == pytest.approx(3.015, abs=1e-3)
    assert quality.monthly_price_spike(_monthly_prices(spark, [100] * 9 + [200])).count() == 0
    assert quality.monthly_price_spike(_monthly_prices(spark, [100] * 12)).count() == 0
    assert quality.monthly_price_spike(_monthly_prices(spark, [100] * 10 + [10])).count() == 0


def _daily_tickets(spark, counts):
    rows = []
    for day, n in enumerate(counts):
        upload = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
        rows.append((f"b{day}", booking(tickets=[ticket(f"t{day}-{k}", 1) for k in range(n)]), upload))
    return documents.flatten_tickets(docs_of(spark, rows))


def test_volume_drop_uses_eight_preceding_rows(spark):
    fired = quality.ticket_volume_drop(_daily_tickets(spark, [100] + [10] * 7 + [10])).collect()
    assert len(fired) == 1 and fired[0].daily_count == 10 and fired[0].avg_7_day_volume == pytest.approx(21.25)
    assert quality.ticket_volume_drop(_daily_tickets(spark, [20] * 8 + [10])).count() == 0
    assert quality.ticket_volume_drop(_daily_tickets(spark, [5])).count() == 0


# History ---------------------------------------------------------------------------------


def test_snapshot_opens_closes_and_keeps(spark):
    old = dt.datetime(2024, 1, 1)
    hist = spark.createDataFrame(
        [("same", None, None, "EUR", "p1", "v1", old, None),
         ("changed", None, None, "EUR", "p1", "v2", old, None),
         ("untracked", None, None, "EUR", "p1", "v3", old, None),
         ("gone", None, None, "EUR", "p1", "v4", old, None)],
        "booking_id string, created_at_timestamp timestamp, updated_at_timestamp timestamp, user_selected_currency string,"
        " partner_id string, version_id string, valid_from timestamp, valid_to timestamp",
    )
    heads = spark.createDataFrame(
        [("same", None, None, "EUR", "p1"), ("changed", None, None, "EUR", None),
         ("untracked", dt.datetime(2024, 2, 1), None, "EUR", "p1"), ("new", None, None, "GBP", "p9")],
        "booking_id string, created_at_timestamp timestamp, updated_at_timestamp timestamp, user_selected_currency string,"
        " partner_id string",
    )
    as_of = dt.datetime(2024, 6, 1)
    out = history.snapshot(hist, heads, as_of).collect()
    by = {}
    for r in out:
        by.setdefault(r.booking_id, []).append(r)
    assert len(by["same"]) == 1 and by["same"][0].valid_to is None
    assert len(by["untracked"]) == 1 and by["untracked"][0].created_at_timestamp is None
    assert len(by["gone"]) == 1 and by["gone"][0].valid_to is None
    closed, opened = sorted(by["changed"], key=lambda r: r.valid_from)
    assert closed.valid_to == as_of and opened.valid_from == as_of and opened.partner_id is None
    assert by["new"][0].valid_from == as_of and by["new"][0].valid_to is None
    assert len({r.version_id for r in out}) == len(out)


def test_replay_versions_follow_tracked_changes(spark):
    day = dt.datetime(2024, 1, 1, 9)
    rows = [("b1", booking(partnerIdOffer="p1"), day),
            ("b1", booking(partnerIdOffer="p1", userSelectedCurrency="EUR", updatedAt="2024-01-02T00:00:00"), day + dt.timedelta(days=1)),
            ("b1", booking(partnerIdOffer="p2"), day + dt.timedelta(days=3))]
    out = sorted(history.replay(exports(spark, rows)).collect(), key=lambda r: r.valid_from)
    assert [(r.partner_id, r.valid_from, r.valid_to) for r in out] == [
        ("p1", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 5)),
        ("p2", dt.datetime(2024, 1, 5), None),
    ]


def test_volume_model_flags_strike_days_and_not_ordinary_ones(spark):
    # A made-up daily series: weekday pattern, slow growth, a summer bump and five strike days.
    start = dt.date(2024, 1, 1)
    strikes = {start + dt.timedelta(days=d) for d in (40, 95, 96, 150, 230)}
    rows = []
    for d in range(300):
        day = start + dt.timedelta(days=d)
        base = 60 + d // 10 + (25 if day.weekday() < 5 else 0) + (20 if 150 < d < 240 else 0)
        n = base // 5 if day in strikes else base
        rows.append((f"b{d}", booking(created=f"{day}T10:00:00", tickets=[ticket(f"t{d}-{k}", 1) for k in range(n)]), None))
    model = {r.day: r for r in approx.daily_volume_baseline(pricing.priced_tickets(docs_of(spark, rows), rates(spark))).collect()}
    assert len(model) == 300
    judged = [r for r in model.values() if r.expected is not None and r.expected >= 50]
    disrupted = [r for r in judged if r.day in strikes]
    ordinary = [r for r in judged if r.day not in strikes]
    assert sum(r.is_anomaly for r in disrupted) >= 0.7 * len(disrupted)
    assert sum(r.is_anomaly for r in ordinary) <= 0.02 * len(ordinary)


def test_publish_as_view_or_table(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    plan_tables.publish(df, "fareline_test_view", kind="view")
    assert spark.table("fareline_test_view").count() == 1
    plan_tables.publish(df, str(tmp_path / "t"), kind="table")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1


def test_monthly_ratios_are_null_on_zero(spark):
    metrics = spark.createDataFrame([(202401, 4), (202402, 0)], "year_month_id long, total_bookings long")
    passengers = spark.createDataFrame([(202401, 2)], "year_month_id long, unique_passengers long")
    segments = spark.createDataFrame([(202401, 6), (202402, 3)], "year_month_id long, unique_segments long")
    got = {r.year_month_id: r for r in reporting.monthly_ratios(metrics, passengers, segments).collect()}
    assert (got[202401].avg_bookings_per_passenger, got[202401].avg_segments_per_booking) == (2.0, 1.5)
    assert (got[202402].avg_bookings_per_passenger, got[202402].avg_segments_per_booking) == (None, None)


def test_command_line_runs_a_job_and_writes_parquet(spark, tmp_path):
    assert "monthly_ticket_summary" in available_jobs() and "streaming_latest_bookings" in available_jobs()
    out = str(tmp_path / "summary")
    assert main(["monthly_ticket_summary", data_dir("sf0.001"), "--output", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == models.monthly_ticket_summary(spark, data_dir("sf0.001")).count()


def test_a_document_is_one_whole_json_value(spark):
    texts = {
        '{"a": 1}': "1", ' {"a": 1}\n ': "1", '{"a": 1, "a": 2}': "2", '{"a": 1} x': None, '{"a": 1}{"a": 1}': None,
        '{"a": 1}, {"a": 1}': None, '{"a": 1}] x': None, '{"a": 1}, 7] x': None, '{"a": 1}}': None, '{"a": 1': None, "": None, " ": None,
    }
    rows = spark.createDataFrame([(text,) for text in [*texts, None]], "raw string")
    read = rows.select("raw", J.text(J.parse_document(F.col("raw")), "$.a").alias("a")).collect()
    assert {r.raw: r.a for r in read} == {**texts, None: None}
