"""The incremental refresh jobs against a literal two-run replay in Python."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from tablesets import data_dir
from fareline.jobs import tables

CUTOFF = dt.datetime(2025, 12, 16)
SINCE = dt.date(2025, 12, 13)


def _model_of(rows, folder):
    model = brute.FullModel.__new__(brute.FullModel)
    model.exports = rows
    model.rates_rows = brute.read(folder, "fx_rates")
    model.rates = {}
    for day, frm, _to, rate in model.rates_rows:
        model.rates.setdefault((day, frm.upper()), []).append(rate)
    best = {}
    for bid, raw, up in rows:
        key = (up, (raw is not None, raw or ""))
        if bid not in best or key > best[bid][0]:
            best[bid] = (key, raw, up)
    model.current = [(bid, raw, up) for bid, (_k, raw, up) in best.items()]
    model.docs = [(bid, up, brute.parse(raw)) for bid, raw, up in model.current]
    return model


def _staging(model):
    return [(t, t[6]) for t in model.tickets()]


def _priced(model):
    cols = ["ticket_id", "booking_id", "ticket_issue_date_id", "uploaded_at_timestamp", "uploaded_at_date",
            "ticket_price", "ticket_currency", "eur_rate", "ticket_price_eur"]
    return [(tuple(r[c] for c in cols), r["uploaded_at_date"]) for r in model.priced()]


def _fact(model):
    return [(r, r[2]) for r in model.ticket_fact()]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,rows", [(tables.ticket_staging_refresh, _staging), (tables.priced_ticket_refresh, _priced),
                                      (tables.ticket_fact_refresh, _fact)])
def test_refresh_equals_two_literal_runs(spark, table_set, job, rows):
    folder = data_dir(table_set)
    exports = brute.read(folder, "booking_exports")
    first = rows(_model_of([r for r in exports if r[2] < CUTOFF], folder))
    second = [(r, d) for r, d in rows(_model_of(exports, folder)) if d >= SINCE]
    replaced = {d for _r, d in second}
    want = [r for r, d in first if d not in replaced] + [r for r, _d in second]
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert brute.canon(got) == brute.canon(want)
