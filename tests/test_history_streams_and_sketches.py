"""History runs, streaming counters and approximate reports against exact Python versions."""

from __future__ import annotations

import datetime as dt
import math

import pytest

import brute
from tablesets import data_dir
from fareline.jobs import reports, streams, tables


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request):
    return data_dir(request.param)


def _exports(folder):
    return brute.read(folder, "booking_exports")


def test_replay_matches_a_literal_day_by_day_replay(spark, folder):
    got = [tuple(r)[:5] + (r.valid_from, r.valid_to) for r in tables.booking_history_replay(spark, folder).collect()]
    assert brute.canon(got) == brute.canon(brute.replay_history(_exports(folder)))
    ids = [r.version_id for r in tables.booking_history_replay(spark, folder).collect()]
    assert len(ids) == len(set(ids))


def test_snapshot_matches_the_merge_rules(spark, folder):
    rows = tables.booking_history_snapshot(spark, folder).collect()
    got = [tuple(r)[:5] + (r.valid_from, r.valid_to) for r in rows]
    want = brute.snapshot_history(brute.read(folder, "booking_history"), _exports(folder), dt.datetime(2026, 9, 1))
    assert brute.canon(got) == brute.canon(want)
    assert len({r.version_id for r in rows}) == len(rows)


def test_streamed_upload_volume(spark, folder):
    got = [tuple(r) for r in streams.streaming_upload_volume(spark, folder).collect()]
    assert brute.canon(got) == brute.canon(brute.upload_volume(_exports(folder)))


def test_streamed_cancellation_status(spark, folder):
    got = [tuple(r) for r in streams.streaming_cancellation_status(spark, folder).collect()]
    want = brute.cancellation_status(brute.read(folder, "cancellations"), _exports(folder))
    assert brute.canon(got) == brute.canon(want)


def test_streamed_monthly_summary_equals_batch(spark, folder):
    got = [tuple(r) for r in streams.streaming_monthly_summary(spark, folder).collect()]
    assert brute.canon(got) == brute.canon(brute.Model(folder).monthly_summary())


def test_approx_unique_passengers_within_five_percent(spark, folder):
    model = brute.FullModel(folder)
    exact = {ym: n for ym, _rev, n, _rpp in model.revenue_per_passenger() if n}
    got = {r.year_month_id: r.unique_passengers_approx for r in reports.approx_unique_passengers_monthly(spark, folder).collect()}
    assert set(got) == set(exact)
    for ym, n in exact.items():
        assert abs(got[ym] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, folder):
    model = brute.FullModel(folder)
    prices = {}
    for t in model.report_tickets():
        if t["ticket_price_eur"] is not None:
            prices.setdefault(t["year_month_id"], []).append(float(t["ticket_price_eur"]))
    got = {r.year_month_id: r for r in reports.approx_ticket_price_quantiles(spark, folder).collect()}
    assert set(got) == set(prices)
    for ym, values in prices.items():
        values.sort()
        n = len(values)
        assert got[ym].priced_tickets == n
        for q, value in ((0.5, got[ym].p50_eur), (0.9, got[ym].p90_eur)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_report_large_and_skip_small_partners(spark, folder):
    heads = brute.FullModel(folder).headers()
    counts = {}
    for h in heads:
        if h[4] is not None:
            counts[h[4]] = counts.get(h[4], 0) + 1
    shares = {p: c / len(heads) for p, c in counts.items()}
    got = {r.partner_id: r.share_approx for r in reports.approx_partner_heavy_hitters(spark, folder).collect()}
    assert {p for p, s in shares.items() if s >= 0.02} <= set(got)
    assert all(shares[p] >= 0.01 and abs(got[p] - shares[p]) <= 0.005 for p in got)


def test_booking_lead_time_matches_exact_values(spark, folder):
    leads = brute.FullModel(folder).booking_lead_time_monthly()
    got = {r.year_month_id: r for r in reports.booking_lead_time_monthly(spark, folder).collect()}
    assert set(got) == set(leads)
    for ym, values in leads.items():
        row = got[ym]
        assert (row.bookings, row.min_lead_days, row.max_lead_days) == (len(values), values[0], values[-1])
        assert row.avg_lead_days == pytest.approx(sum(values) / len(values))
        target = math.ceil(0.5 * len(values))
        ranks = [i + 1 for i, v in enumerate(values) if v == row.p50_lead_days]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(values))
