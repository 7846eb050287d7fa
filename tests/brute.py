"""A row-by-row Python model of the booking jobs, used only as a test oracle.

It reads small tables into memory with DuckDB and re-derives every result
with the ``json`` module and exact ``Decimal`` arithmetic, independently of
Spark's plans, so each Spark job can be compared with a brute-force version.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb

DATETIME_RE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
NUMERAL_RE = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
CAL_FIRST = dt.date(2023, 1, 1)
CAL_LAST = CAL_FIRST + dt.timedelta(days=1999)
MISSING = object()


def read(folder: str, table: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rel = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rows = rel.fetchall()
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r))
    return out


def _reject_constant(name):
    raise ValueError(name)


def parse(raw):
    if raw is None:
        return None
    try:
        doc = json.loads(raw, parse_float=Decimal, parse_int=Decimal, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return doc


def get(obj, key):
    if isinstance(obj, dict):
        return obj.get(key, MISSING)
    return MISSING


def text(v):
    if v is MISSING or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return _number_text(v)
    return v


def _number_text(d: Decimal) -> str:
    if d == d.to_integral_value() and "E" not in str(d) and "." not in str(d):
        return str(d)
    s = format(d.normalize(), "f")
    if "." not in s:
        s += ".0"
    return s


def arr(v):
    return v if isinstance(v, list) else []


def price(v):
    if isinstance(v, bool) or v is MISSING or v is None:
        return None
    if isinstance(v, Decimal):
        return _dec9(v)
    if isinstance(v, str) and NUMERAL_RE.match(v):
        try:
            return _dec9(Decimal(v))
        except InvalidOperation:
            return None
    return None


def _dec9(d: Decimal):
    q = d.quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 12:
        return None
    return q


def ts(v):
    s = text(v)
    if s is None or not DATETIME_RE.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def round2(d: Decimal) -> Decimal:
    return d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def mean9(total, count):
    if total is None or not count:
        return None
    return _exact_mean9(Decimal(total), int(count))


def _exact_mean9(total: Decimal, count: int) -> Decimal:
    num = int((total * Decimal(10) ** 9).to_integral_value())
    mag = abs(num)
    q, r = divmod(mag, count)
    if 2 * r >= count:
        q += 1
    q = -q if num < 0 else q
    return Decimal(q).scaleb(-9)


def ratio(a, b):
    if a is None or b is None or b == 0:
        return None
    return float(a) / float(b)


class Model:
    """All derived rows of one folder, built once in Python."""

    def __init__(self, folder: str):
        self.exports = read(folder, "booking_exports")
        self.rates_rows = read(folder, "fx_rates")
        best = {}
        for bid, raw, up in self.exports:
            key = (up, (raw is not None, raw or ""))
            if bid not in best or key > best[bid][0]:
                best[bid] = (key, raw, up)
        self.current = [(bid, raw, up) for bid, (_, raw, up) in best.items()]
        self.rates = defaultdict(list)
        for day, frm, _to, rate in self.rates_rows:
            self.rates[(day, frm.upper())].append(rate)
        self.docs = [(bid, up, parse(raw)) for bid, raw, up in self.current]

    # staging ---------------------------------------------------------------
    def headers(self):
        out = []
        for bid, up, doc in self.docs:
            out.append((bid, ts(get(doc, "createdAt")), ts(get(doc, "updatedAt")),
                        text(get(doc, "userSelectedCurrency")), text(get(doc, "partnerIdOffer")), up))
        return out

    def passengers(self):
        return [(bid, text(get(p, "passengerId")), text(get(p, "type")), up)
                for bid, up, doc in self.docs for p in arr(get(doc, "passengers"))]

    def segments(self):
        out = []
        for bid, up, doc in self.docs:
            for s in arr(get(doc, "segments")):
                out.append((bid, text(get(s, "segmentid")), text(get(s, "carriername")),
                            ts(get(s, "departuredatetime")), ts(get(s, "arrivaldatetime")),
                            text(get(s, "travelmode")), up))
        return out

    def tickets(self):
        out = []
        for bid, up, doc in self.docs:
            for t in arr(get(doc, "tickets")):
                out.append((bid, text(get(t, "ticketid")), price(get(t, "bookingPrice")),
                            text(get(t, "bookingCurrency")), text(get(t, "vendorCode")), up, up.date()))
        return out

    def ticket_passengers(self):
        return [(bid, text(get(t, "ticketid")), text(get(p, "passengerId")), up)
                for bid, up, doc in self.docs for t in arr(get(doc, "tickets")) for p in arr(get(t, "passengers"))]

    def ticket_segments(self):
        return [(bid, text(get(t, "ticketid")), text(get(s, "segmentid")), up)
                for bid, up, doc in self.docs for t in arr(get(doc, "tickets")) for s in arr(get(t, "segments"))]

    # conformed -------------------------------------------------------------
    def master_types(self):
        types = {}
        for _bid, pid, ptype, _up in self.passengers():
            cur = types.get(pid, MISSING)
            if cur is MISSING:
                types[pid] = ptype
            elif ptype is not None and (cur is None or ptype > cur):
                types[pid] = ptype
        return types

    def priced(self):
        out = []
        for bid, up, doc in self.docs:
            created = ts(get(doc, "createdAt"))
            cday = created.date() if created else None
            for t in arr(get(doc, "tickets")):
                cur = text(get(t, "bookingCurrency"))
                p = price(get(t, "bookingPrice"))
                rates = self.rates.get((cday, cur.upper()), []) if (cur is not None and cday) else []
                for rate in (rates or [None]):
                    r = rate if rate is not None else Decimal(1)
                    eur = round2(p * r) if p is not None else None
                    key = int(cday.strftime("%Y%m%d")) if cday else None
                    out.append(dict(ticket_id=text(get(t, "ticketid")), booking_id=bid, ticket_issue_date_id=key,
                                    uploaded_at_timestamp=up, uploaded_at_date=up.date(), ticket_price=p,
                                    ticket_currency=cur, eur_rate=r, ticket_price_eur=eur, created_date=cday,
                                    partner_id=text(get(doc, "partnerIdOffer")), rate_found=bool(rates)))
        return out

    def report_tickets(self):
        out = []
        for row in self.priced():
            d = row["created_date"]
            if d is not None and CAL_FIRST <= d <= CAL_LAST:
                row = dict(row, year_month_id=d.year * 100 + d.month)
                out.append(row)
        return out

    def monthly_summary(self):
        tickets = self.report_tickets()
        tp = self.ticket_passengers()
        ts_ = self.ticket_segments()
        plinks = defaultdict(list)
        for _b, tid, pid, _u in tp:
            if tid is not None and pid is not None:
                plinks[tid].append(pid)
        slinks = defaultdict(set)
        for _b, tid, sid, _u in ts_:
            if tid is not None and sid is not None:
                slinks[tid].add(sid)
        types = self.master_types()
        per_booking = {}
        for t in tickets:
            key = (t["booking_id"], t["year_month_id"])
            agg = per_booking.setdefault(key, dict(rev=None, n=0, tids=set()))
            if t["ticket_price_eur"] is not None:
                agg["rev"] = (agg["rev"] or Decimal(0)) + t["ticket_price_eur"]
            if t["ticket_id"] is not None:
                agg["n"] += 1
                agg["tids"].add(t["ticket_id"])
        months = {}
        for (bid, ym), agg in per_booking.items():
            pax = set()
            for tid in agg["tids"]:
                pax.update(plinks.get(tid, []))
            m = months.setdefault(ym, dict(bookings=0, rev=None, tickets=0, pax=0, upax=set(), useg=set(), adult_sum=Decimal(0), adult_n=0))
            m["bookings"] += 1
            if agg["rev"] is not None:
                m["rev"] = (m["rev"] or Decimal(0)) + agg["rev"]
            m["tickets"] += agg["n"]
            m["pax"] += len(pax)
            m["upax"].update(pax)
            for tid in agg["tids"]:
                m["useg"].update(slinks.get(tid, set()))
        for t in tickets:
            if t["ticket_id"] is None or t["ticket_price_eur"] is None:
                continue
            for pid in plinks.get(t["ticket_id"], []):
                if types.get(pid, MISSING) == "adult":
                    m = months[t["year_month_id"]]
                    m["adult_sum"] += t["ticket_price_eur"]
                    m["adult_n"] += 1
        out = []
        for ym, m in months.items():
            upax = len(m["upax"]) or None
            useg = len(m["useg"]) or None
            out.append((ym, m["bookings"], m["rev"], m["tickets"], m["pax"], mean9(m["rev"], m["bookings"]),
                        ratio(m["tickets"], m["bookings"]), ratio(m["pax"], m["bookings"]), m["tickets"],
                        mean9(m["rev"], m["tickets"]), m["rev"], upax, useg, ratio(m["bookings"], upax),
                        ratio(useg, m["bookings"]), mean9(m["adult_sum"], m["adult_n"]) if m["adult_n"] else None))
        return out


class FullModel(Model):
    """Brute-force versions of the checks, findings and reports."""

    def __init__(self, folder: str):
        super().__init__(folder)
        self.folder = folder

    # small helpers ---------------------------------------------------------
    def _links(self):
        plinks = defaultdict(list)
        for _b, tid, pid, _u in self.ticket_passengers():
            if tid is not None and pid is not None:
                plinks[tid].append(pid)
        return plinks

    def _seg_links(self):
        slinks = defaultdict(set)
        for _b, tid, sid, _u in self.ticket_segments():
            if tid is not None and sid is not None:
                slinks[tid].add(sid)
        return slinks

    def _month_revenue(self, rows):
        total = None
        for r in rows:
            if r["ticket_price_eur"] is not None:
                total = (total or Decimal(0)) + r["ticket_price_eur"]
        return total

    # staging / marts -------------------------------------------------------
    def master_passengers(self):
        return list(self.master_types().items())

    def master_segments(self):
        acc = {}
        for _b, sid, carrier, dep, _arr, mode, _u in self.segments():
            c, m, d = acc.get(sid, (None, None, None))
            if carrier is not None and (c is None or carrier > c):
                c = carrier
            if mode is not None and (m is None or mode > m):
                m = mode
            if dep is not None and (d is None or dep < d):
                d = dep
            acc[sid] = (c, m, d)
        return [(sid, c, m, d) for sid, (c, m, d) in acc.items()]

    def booking_dimension(self):
        out = []
        for bid, created, _upd, cur, partner, _up in self.headers():
            out.append((bid, cur, partner, int(created.strftime("%Y%m%d")) if created else None))
        return out

    def ticket_fact(self):
        return [(r["ticket_id"], r["booking_id"], r["uploaded_at_date"], r["ticket_issue_date_id"], r["ticket_price_eur"],
                 r["ticket_price"], r["eur_rate"], r["ticket_currency"], r["uploaded_at_timestamp"]) for r in self.priced()]

    def booking_month_rollup(self):
        plinks = self._links()
        acc = {}
        for t in self.report_tickets():
            key = (t["booking_id"], t["year_month_id"])
            a = acc.setdefault(key, dict(rev=None, n=0, tids=set()))
            if t["ticket_price_eur"] is not None:
                a["rev"] = (a["rev"] or Decimal(0)) + t["ticket_price_eur"]
            if t["ticket_id"] is not None:
                a["n"] += 1
                a["tids"].add(t["ticket_id"])
        out = []
        for (bid, ym), a in acc.items():
            pax = set()
            for tid in a["tids"]:
                pax.update(plinks.get(tid, []))
            out.append((bid, ym, a["rev"], a["n"], len(pax)))
        return out

    def monthly_price_by_passenger_type(self):
        plinks = self._links()
        types = self.master_types()
        acc = defaultdict(lambda: [Decimal(0), 0])
        for t in self.report_tickets():
            if t["ticket_id"] is None:
                continue
            for pid in plinks.get(t["ticket_id"], []):
                if pid not in types:
                    continue
                a = acc[(t["year_month_id"], types[pid])]
                if t["ticket_price_eur"] is not None:
                    a[0] += t["ticket_price_eur"]
                    a[1] += 1
        return [(ym, ty, mean9(s, n) if n else None) for (ym, ty), (s, n) in acc.items()]

    # checks ----------------------------------------------------------------
    def duplicate_booking_exports(self):
        c = defaultdict(int)
        for bid, _r, _u in self.exports:
            c[bid] += 1
        return [(k, v) for k, v in c.items() if v > 1]

    def duplicate_ticket_ids(self):
        c = defaultdict(int)
        for t in self.tickets():
            if t[1] is not None:
                c[t[1]] += 1
        return [(k, v) for k, v in c.items() if v > 1]

    def tickets_missing_ids(self):
        return [(bid, i) for bid, _up, doc in self.docs for i, t in enumerate(arr(get(doc, "tickets")))
                if text(get(t, "ticketid")) is None]

    def orphan_ticket_segments(self):
        known = {s[1] for s in self.segments() if s[1] is not None}
        return [(b, t, s) for b, t, s, _u in self.ticket_segments() if s is not None and s not in known]

    def orphan_ticket_passengers(self):
        known = {p[1] for p in self.passengers() if p[1] is not None}
        return [(b, t, p) for b, t, p, _u in self.ticket_passengers() if p is not None and p not in known]

    def duplicate_bridge_pairs(self):
        c = defaultdict(int)
        for _b, t, p, _u in self.ticket_passengers():
            c[(t, p)] += 1
        return [(t, p, n) for (t, p), n in c.items() if n > 1]

    def bookings_without_passenger(self):
        linked = {t for _b, t, p, _u in self.ticket_passengers() if t is not None and p is not None}
        covered = {t[0] for t in self.tickets() if t[1] is not None and t[1] in linked}
        return [(bid,) for bid, _up, _doc in self.docs if bid not in covered]

    def unexpected_category_values(self):
        c = defaultdict(int)
        for p in self.passengers():
            if p[2] is not None and p[2] not in ("adult", "child", "infant"):
                c[("passenger_type", p[2])] += 1
        for bid, _up, doc in self.docs:
            for s in arr(get(doc, "segments")):
                m = text(get(s, "travelmode"))
                if m is not None and m not in ("flight", "bus", "ferry", "train"):
                    c[("travel_mode", m)] += 1
        return [(f, v, n) for (f, v), n in c.items()]

    def negative_ticket_prices(self):
        return [(t[0], t[1], t[2]) for t in self.tickets() if t[2] is not None and t[2] < 0]

    def corrupt_export_records(self):
        def bad_list(container, key):
            v = get(container, key)
            if v is MISSING or v is None:
                return False
            return not isinstance(v, list) or any(not isinstance(e, dict) for e in v)

        out = []
        for bid, raw, up in self.exports:
            doc = parse(raw)
            if raw is None:
                problem = "null"
            elif not isinstance(doc, dict):
                problem = "malformed"
            elif any(bad_list(doc, k) for k in ("segments", "passengers", "tickets")) or any(
                isinstance(t, dict) and (bad_list(t, "segments") or bad_list(t, "passengers"))
                for t in arr(get(doc, "tickets"))
            ):
                problem = "bad_element"
            else:
                continue
            out.append((bid, raw, up, problem))
        return out

    def daily_parse_quality(self):
        acc = {}
        for bid, raw, up in self.exports:
            a = acc.setdefault(up.date(), dict(rows=0, ids=set(), null=0, mal=0, badc=0, t=0, badp=0))
            a["rows"] += 1
            a["ids"].add(bid)
            doc = parse(raw)
            if raw is None:
                a["null"] += 1
                continue
            if not isinstance(doc, dict):
                a["mal"] += 1
                continue
            if ts(get(doc, "createdAt")) is None:
                a["badc"] += 1
            for t in arr(get(doc, "tickets")):
                a["t"] += 1
                if price(get(t, "bookingPrice")) is None:
                    a["badp"] += 1
        return [(d, a["rows"], len(a["ids"]), a["null"], a["mal"], a["badc"], a["t"], a["badp"]) for d, a in acc.items()]

    def resent_bookings(self):
        acc = defaultdict(lambda: (set(), set()))
        for bid, raw, up in self.exports:
            ups, vers = acc[bid]
            ups.add(up)
            if raw is not None:
                vers.add(raw)
        return [(bid, len(u), min(u), max(u), len(v), len(v) > 1) for bid, (u, v) in acc.items() if len(u) >= 2]

    def segment_time_anomalies(self):
        return [(s[0], s[1], s[3], s[4]) for s in self.segments() if s[3] and s[4] and s[4] < s[3]]

    def booking_time_anomalies(self):
        return [(h[0], h[1], h[2]) for h in self.headers() if h[1] and h[2] and h[2] < h[1]]

    def inner_booking_id_mismatch(self):
        out = []
        for bid, _up, doc in self.docs:
            ids = [text(get(doc, "bookingid"))]
            for key in ("segments", "passengers", "tickets"):
                ids += [text(get(e, "bookingid")) for e in arr(get(doc, key))]
            for t in arr(get(doc, "tickets")):
                for key in ("segments", "passengers"):
                    ids += [text(get(e, "bookingid")) for e in arr(get(t, key))]
            diff = sorted({i for i in ids if i is not None and i != bid})
            if diff:
                out.append((bid, diff))
        return out

    def passenger_type_conflicts(self):
        types = defaultdict(set)
        books = defaultdict(set)
        for bid, pid, ptype, _u in self.passengers():
            if pid is None:
                continue
            books[pid].add(bid)
            if ptype is not None:
                types[pid].add(ptype)
        return [(pid, sorted(t), len(books[pid]), max(t)) for pid, t in types.items() if len(t) >= 2]

    def segment_attribute_conflicts(self):
        carriers, modes, books = defaultdict(set), defaultdict(set), defaultdict(set)
        for bid, up, doc in self.docs:
            for s in arr(get(doc, "segments")):
                sid = text(get(s, "segmentid"))
                if sid is None:
                    continue
                books[sid].add(bid)
                c, m = text(get(s, "carriername")), text(get(s, "travelmode"))
                if c is not None:
                    carriers[sid].add(c)
                if m is not None:
                    modes[sid].add(m)
        return [(sid, sorted(carriers[sid]), sorted(modes[sid]), len(books[sid])) for sid in books
                if len(carriers[sid]) >= 2 or len(modes[sid]) >= 2]

    def late_arriving_tickets(self):
        acc = {}
        for r in self.priced():
            if r["created_date"] is None:
                continue
            delay = (r["uploaded_at_date"] - r["created_date"]).days
            if delay > 7:
                ym = r["created_date"].year * 100 + r["created_date"].month
                a = acc.setdefault(ym, [0, set(), delay])
                a[0] += 1
                a[1].add(r["booking_id"])
                a[2] = max(a[2], delay)
        return [(ym, a[0], len(a[1]), a[2]) for ym, a in acc.items()]

    # reports ---------------------------------------------------------------
    def top_partners_monthly(self):
        acc = defaultdict(lambda: Decimal(0))
        for t in self.report_tickets():
            if t["partner_id"] is None:
                continue
            acc[(t["year_month_id"], t["partner_id"])] += t["ticket_price_eur"] or Decimal(0)
        months = defaultdict(list)
        for (ym, p), rev in acc.items():
            months[ym].append((p, rev))
        out = []
        for ym, items in months.items():
            items.sort(key=lambda x: (-x[1], x[0]))
            for rank, (p, rev) in enumerate(items[:10], 1):
                out.append((ym, rank, p, rev))
        return out

    def _monthly(self):
        months = defaultdict(list)
        for t in self.report_tickets():
            months[t["year_month_id"]].append(t)
        return months

    def year_over_year_monthly(self):
        base = {ym: (len({r["booking_id"] for r in rows}), self._month_revenue(rows)) for ym, rows in self._monthly().items()}
        out = []
        for ym, (b, rev) in base.items():
            pb, prev = base.get(ym - 100, (None, None))
            out.append((ym, b, rev, pb, prev, ratio(b, pb), ratio(rev, prev)))
        return out

    def revenue_per_passenger(self):
        plinks = self._links()
        out = []
        for ym, rows in self._monthly().items():
            rev = self._month_revenue(rows)
            pax = set()
            for r in rows:
                if r["ticket_id"] is not None:
                    pax.update(plinks.get(r["ticket_id"], []))
            n = len(pax) or None
            out.append((ym, rev, n, mean9(rev, n) if (rev is not None and n) else None))
        return out

    def cancellation_metrics(self):
        cancelled = {r[0] for r in read(self.folder, "cancellations")}
        out = []
        for ym, rows in self._monthly().items():
            books = {r["booking_id"] for r in rows}
            canc = {b for b in books if b in cancelled}
            total = self._month_revenue(rows) or Decimal(0)
            net = self._month_revenue([r for r in rows if r["booking_id"] not in cancelled]) or Decimal(0)
            out.append((ym, len(books), len(canc), len(canc) / len(books), total, net))
        return out

    def passenger_type_price_pivot(self):
        by = defaultdict(dict)
        for ym, ty, avg in self.monthly_price_by_passenger_type():
            by[ym][ty] = avg
        return [(ym, d.get("adult"), d.get("child"), d.get("infant")) for ym, d in by.items()]

    def _shares(self, key, id_key, name):
        out = []
        for bid, up, doc in self.docs:
            created = ts(get(doc, "createdAt"))
            cday = created.date() if created else None
            for t in arr(get(doc, "tickets")):
                cur = text(get(t, "bookingCurrency"))
                p = price(get(t, "bookingPrice"))
                if p is None:
                    continue
                rates = self.rates.get((cday, cur.upper()), []) if (cur is not None and cday) else []
                for rate in (rates or [Decimal(1)]):
                    eur = round2(p * rate)
                    members = sorted({text(get(e, id_key)) for e in arr(get(t, key))} - {None})
                    if not members:
                        continue
                    cents = int(eur * 100)
                    base, extra = divmod(cents, len(members))
                    for i, m in enumerate(members):
                        out.append((bid, text(get(t, "ticketid")), m, Decimal(base + (1 if i < extra else 0)) / 100))
        return out

    def passenger_revenue_shares(self):
        return self._shares("passengers", "passengerId", "passenger_id")

    def segment_revenue_shares(self):
        return self._shares("segments", "segmentid", "segment_id")

    def partner_monthly_revenue(self):
        acc = defaultdict(list)
        for t in self.report_tickets():
            acc[(t["partner_id"], t["year_month_id"])].append(t)
        return [(p, ym, len({r["booking_id"] for r in rows}), sum(1 for r in rows if r["ticket_id"] is not None),
                 self._month_revenue(rows)) for (p, ym), rows in acc.items()]

    def tickets_on_default_rate(self):
        acc = {}
        for r in self.priced():
            if r["rate_found"]:
                continue
            d = r["created_date"]
            key = (d.year * 100 + d.month if d else None, r["ticket_currency"].upper() if r["ticket_currency"] is not None else None)
            a = acc.setdefault(key, [0, None])
            a[0] += 1
            if r["ticket_price"] is not None:
                a[1] = (a[1] or Decimal(0)) + r["ticket_price"]
        return [(k[0], k[1], a[0], a[1]) for k, a in acc.items()]

    def travel_mode_monthly_volume(self):
        seen = defaultdict(list)
        for bid, up, doc in self.docs:
            for s in arr(get(doc, "segments")):
                sid = text(get(s, "segmentid"))
                if sid is not None:
                    seen[sid].append(text(get(s, "travelmode")))
        modes = {sid: max((m for m in ms if m is not None), default=None) for sid, ms in seen.items()}
        slinks = self._seg_links()
        acc = defaultdict(lambda: (set(), set()))
        for t in self.report_tickets():
            if t["ticket_id"] is None:
                continue
            for sid in slinks.get(t["ticket_id"], set()):
                if sid in modes:
                    tk, sg = acc[(t["year_month_id"], modes[sid])]
                    tk.add(t["ticket_id"])
                    sg.add(sid)
        return [(ym, m, len(tk), len(sg)) for (ym, m), (tk, sg) in acc.items()]

    def ticket_volume_drop(self):
        counts = defaultdict(int)
        for t in self.tickets():
            counts[t[6]] += 1 if t[1] is not None else 0
        days = sorted(counts)
        if not days:
            return []
        last = days[-1]
        prev = [counts[d] for d in days[-9:-1]]
        avg = sum(prev) / len(prev) if prev else None
        if avg is not None and counts[last] < 0.5 * avg:
            return [(last, counts[last], avg)]
        return []

    def monthly_price_spike(self):
        means = {}
        for ym, rows in self._monthly().items():
            prices = [r["ticket_price_eur"] for r in rows if r["ticket_price_eur"] is not None]
            means[ym] = float(sum(prices)) / len(prices) if prices else None
        vals = [v for v in means.values() if v is not None]
        if len(vals) < 2:
            return []
        mu = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mu) ** 2 for v in vals) / (len(vals) - 1))
        if sd == 0:
            return []
        last = max(means)
        if means[last] is None:
            return []
        z = (means[last] - mu) / sd
        return [(last, means[last], z)] if z > 3 else []

    def price_spike_excluding_disruptions(self):
        disrupted = {r[0] for r in read(self.folder, "disruption_days")}
        rows = []
        for ym, tickets in self._monthly().items():
            all_p = [float(t["ticket_price_eur"]) for t in tickets if t["ticket_price_eur"] is not None]
            base_p = [float(t["ticket_price_eur"]) for t in tickets
                      if t["ticket_price_eur"] is not None and t["created_date"] not in disrupted]
            rows.append((ym, sum(all_p) / len(all_p) if all_p else None, sum(base_p) / len(base_p) if base_p else None))
        base = [b for _ym, _m, b in rows if b is not None]
        mu = sum(base) / len(base) if base else None
        sd = math.sqrt(sum((b - mu) ** 2 for b in base) / (len(base) - 1)) if len(base) > 1 else None
        out = []
        for ym, m, _b in rows:
            z = (m - mu) / sd if (sd and m is not None) else None
            out.append((ym, m, mu, sd, z, bool(z is not None and z > 3)))
        return out

    def currency_exposure_monthly(self):
        acc = {}
        for t in self.report_tickets():
            key = (t["year_month_id"], t["ticket_currency"].upper() if t["ticket_currency"] is not None else None)
            a = acc.setdefault(key, [0, None, None, 0])
            a[0] += 1
            if t["ticket_price"] is not None:
                a[1] = (a[1] or Decimal(0)) + t["ticket_price"]
            if t["ticket_price_eur"] is not None:
                a[2] = (a[2] or Decimal(0)) + t["ticket_price_eur"]
            a[3] += 0 if t["rate_found"] else 1
        return [(k[0], k[1], a[0], a[1], a[2], a[3]) for k, a in acc.items()]

    def carrier_monthly_revenue(self):
        seen = defaultdict(list)
        for _bid, _up, doc in self.docs:
            for s in arr(get(doc, "segments")):
                sid = text(get(s, "segmentid"))
                if sid is not None:
                    seen[sid].append(text(get(s, "carriername")))
        carriers = {sid: max((c for c in cs if c is not None), default=None) for sid, cs in seen.items()}
        acc = {}
        for bid, up, doc in self.docs:
            created = ts(get(doc, "createdAt"))
            cday = created.date() if created else None
            if cday is None or not (CAL_FIRST <= cday <= CAL_LAST):
                continue
            for pos, t in enumerate(arr(get(doc, "tickets"))):
                cur = text(get(t, "bookingCurrency"))
                p = price(get(t, "bookingPrice"))
                if p is None:
                    continue
                rates = self.rates.get((cday, cur.upper()), []) if cur is not None else []
                for rate in (rates or [Decimal(1)]):
                    eur = round2(p * rate)
                    members = sorted({text(get(e, "segmentid")) for e in arr(get(t, "segments"))} - {None})
                    if not members:
                        continue
                    cents = int(eur * 100)
                    base, extra = divmod(cents, len(members))
                    for i, m in enumerate(members):
                        key = (cday.year * 100 + cday.month, carriers.get(m))
                        a = acc.setdefault(key, [set(), Decimal(0)])
                        a[0].add((bid, pos))
                        a[1] += Decimal(base + (1 if i < extra else 0)) / 100
        return [(k[0], k[1], len(a[0]), a[1]) for k, a in acc.items()]

    def booking_lead_time_monthly(self):
        acc = defaultdict(list)
        for bid, up, doc in self.docs:
            created = ts(get(doc, "createdAt"))
            if created is None or not (CAL_FIRST <= created.date() <= CAL_LAST):
                continue
            deps = [ts(get(s, "departuredatetime")) for s in arr(get(doc, "segments"))]
            deps = [d for d in deps if d is not None]
            if deps:
                acc[created.year * 100 + created.month].append((min(deps).date() - created.date()).days)
        return {ym: sorted(v) for ym, v in acc.items()}

    def booking_state_as_of(self):
        t = dt.datetime(2024, 6, 30, 23, 59, 59)
        out = []
        for r in read(self.folder, "booking_history"):
            bid, _c, _u, cur, partner, vid, vf, vt = r
            if vf <= t and (vt is None or t < vt):
                out.append((bid, vid, partner, cur, vf, vt))
        return out

def _header_of(bid, raw, up):
    doc = parse(raw)
    return (bid, ts(get(doc, "createdAt")), ts(get(doc, "updatedAt")),
            text(get(doc, "userSelectedCurrency")), text(get(doc, "partnerIdOffer")))


def replay_history(exports):
    """Replay the header history one upload day at a time, literally."""
    days = sorted({up.date() for _b, _r, up in exports})
    open_versions, closed = {}, []
    for day in days:
        as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        best = {}
        for bid, raw, up in exports:
            if up < as_of:
                key = (up, (raw is not None, raw or ""))
                if bid not in best or key > best[bid][0]:
                    best[bid] = (key, raw, up)
        for bid, (_k, raw, up) in best.items():
            head = _header_of(bid, raw, up)
            cur = open_versions.get(bid)
            if cur is None:
                open_versions[bid] = (head, as_of)
            elif (cur[0][4], cur[0][3]) != (head[4], head[3]):
                closed.append(cur[0] + (cur[1], as_of))
                open_versions[bid] = (head, as_of)
    rows = closed + [head + (start, None) for head, start in open_versions.values()]
    return [r[:5] + (r[5], r[6]) for r in rows]


def snapshot_history(history_rows, exports, as_of):
    """Merge current headers into stored history rows (without version ids)."""
    best = {}
    for bid, raw, up in exports:
        key = (up, (raw is not None, raw or ""))
        if bid not in best or key > best[bid][0]:
            best[bid] = (key, raw, up)
    heads = {bid: _header_of(bid, raw, up) for bid, (_k, raw, up) in best.items()}
    out, has_open = [], set()
    for r in history_rows:
        bid, c, u, cur, partner, _vid, vf, vt = r
        if vt is not None:
            out.append((bid, c, u, cur, partner, vf, vt))
            continue
        has_open.add(bid)
        head = heads.get(bid)
        if head is not None and (head[4], head[3]) != (partner, cur):
            out.append((bid, c, u, cur, partner, vf, as_of))
            out.append(head + (as_of, None))
        else:
            out.append((bid, c, u, cur, partner, vf, None))
    for bid, head in heads.items():
        if bid not in has_open:
            out.append(head + (as_of, None))
    return out


def upload_volume(exports):
    acc = {}
    for bid, raw, up in exports:
        a = acc.setdefault(up.date(), [0, set(), 0])
        a[0] += 1
        a[1].add(bid)
        doc = parse(raw)
        a[2] += len(arr(get(doc, "tickets")))
    return [(d, a[0], len(a[1]), a[2]) for d, a in acc.items()]


def cancellation_status(cancellations, exports):
    known = {bid for bid, _r, _u in exports}
    acc = {}
    for bid, at, reason in cancellations:
        a = acc.setdefault(bid, [0, None, set()])
        a[0] += 1
        if at is not None and (a[1] is None or at < a[1]):
            a[1] = at
        if reason is not None:
            a[2].add(reason)
    return [(bid, a[0], a[1], sorted(a[2]), bid in known) for bid, a in acc.items()]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def canon(rows) -> list[tuple]:
    """Rows as a sorted list of normalised tuples, for multiset comparison."""
    norm = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(norm, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))
