"""Jobs on passengers, partners and document keys against brute force over single instants, months and pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

import brute
from brute import arr, get, text, ts
from tablesets import data_dir
from fareline.jobs import customers
from fareline.operators import documents, journeys, partners, payload, travellers

EXPORTS = "bookingid string, raw_json string, uploaded_at timestamp"
NOON = dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc)


def journeys_of(docs):
    """``passenger: {(booking, departure, arrival)}`` over the tickets' own passengers and segments."""
    found = defaultdict(set)
    for booking, _, doc in docs:
        for ticket in arr(get(doc, "tickets")):
            times = [(ts(get(s, "departuredatetime")), ts(get(s, "arrivaldatetime"))) for s in arr(get(ticket, "segments"))]
            for person in arr(get(ticket, "passengers")):
                if text(get(person, "passengerId")) is not None:
                    found[text(get(person, "passengerId"))] |= {(booking, a, b) for a, b in times if a and b and a < b}
    return found


def overlaps(docs):
    rows = []
    for person, own in journeys_of(docs).items():
        bookings = {at: len({b for b, start, end in own if start <= at < end}) for _, at, _ in own}
        if bookings and max(bookings.values()) > 1:
            rows.append((person, max(bookings.values()), min(at for at, n in bookings.items() if n > 1)))
    return rows


def month(day):
    return day.year * 100 + day.month


def in_calendar(time):
    return time is not None and brute.CAL_FIRST <= time.date() <= brute.CAL_LAST


def cohorts(model):
    months, links, active = defaultdict(set), set(), defaultdict(set)
    for _, _, doc in model.docs:
        for ticket in arr(get(doc, "tickets")):
            ticket_id, created = text(get(ticket, "ticketid")), ts(get(doc, "createdAt"))
            if ticket_id is not None and in_calendar(created):
                months[ticket_id].add(created.year * 12 + created.month)
            links |= {(ticket_id, text(get(p, "passengerId"))) for p in arr(get(ticket, "passengers"))}
    for ticket_id, person in links:
        if ticket_id is not None and person is not None and months[ticket_id]:
            active[person] |= months[ticket_id]
    counts = Counter((min(own), k - min(own)) for own in active.values() for k in own)
    return [((first - 1) // 12 * 100 + (first - 1) % 12 + 1, since, counts[first, 0], n, n / counts[first, 0]) for (first, since), n in counts.items()]


def companions(docs):
    together = defaultdict(set)
    for booking, _, doc in docs:
        for ticket in arr(get(doc, "tickets")):
            people = {text(get(p, "passengerId")) for p in arr(get(ticket, "passengers"))} - {None}
            for pair in itertools.permutations(people, 2):
                together[pair].add(booking)
    near = defaultdict(set)
    for (one, other), bookings in together.items():
        if len(bookings) > 1:
            near[one].add(other)
    rows = []
    for person in near:
        group, new = set(), {person}
        while new:
            group |= new
            new = set().union(*(near[p] for p in new)) - group
        rows.append((person, len(near[person]), min(group), len(group)))
    return rows


def revenue(model):
    sums = defaultdict(Decimal)
    for booking, _, doc in model.docs:
        created = ts(get(doc, "createdAt"))
        for ticket in arr(get(doc, "tickets")):
            price, currency = brute.price(get(ticket, "bookingPrice")), text(get(ticket, "bookingCurrency"))
            rates = model.rates.get((created.date(), currency.upper())) if created and currency is not None else None
            sums[booking] += brute.round2(price * (rates[0] if rates else 1)) if price is not None else 0
    return sums


def versions(model, folder):
    found = defaultdict(list)
    for booking, _, _, _, partner, version, start, _ in brute.read(folder, "booking_history"):
        found[booking].append((start, version, partner))
    return {booking: sorted(own, key=lambda v: v[:2]) for booking, own in found.items()}


def reassigned(model, folder):
    sums, counts = revenue(model), defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for booking, own in versions(model, folder).items():
        for (*_, before), (*_, after) in zip(own, own[1:]):
            if before != after:
                for side, partner in enumerate((after, before)):
                    counts[partner][side] += 1
                    counts[partner][2 + side] += sums.get(booking, 0)
    return [(partner, *row) for partner, row in counts.items()]


def commissions(model, folder):
    sums, history, counts = revenue(model), versions(model, folder), defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    cancelled = {}
    for booking, at, *_ in brute.read(folder, "cancellations"):
        if at is not None:
            cancelled[booking] = min(at, cancelled.get(booking, at))
    for booking, _, doc in model.docs:
        created = ts(get(doc, "createdAt"))
        if in_calendar(created) and arr(get(doc, "tickets")):
            for side, at in ((0, created), (2, cancelled.get(booking))):
                if at is not None:
                    own = history.get(booking)
                    partner = ([v for v in own if v[0] <= at] or own[:1])[-1][2] if own else text(get(doc, "partnerIdOffer"))
                    counts[month(at), partner][side] += 1
                    counts[month(at), partner][side + 1] += sums.get(booking, 0)
    return [(*key, *row) for key, row in counts.items()]


def keys(exports):
    sizes, found = Counter(), defaultdict(list)
    types = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    for _, raw, uploaded in exports:
        doc = brute.parse(raw)
        inside = lambda objects, name: [x for o in objects for x in arr(get(o, name)) if isinstance(x, dict)]
        kinds = {"booking": [doc] if isinstance(doc, dict) else []}
        for kind in ("segment", "passenger", "ticket"):
            kinds[kind] = inside(kinds["booking"], f"{kind}s")
        for kind in ("segment", "passenger"):
            kinds[f"ticket_{kind}"] = inside(kinds["ticket"], f"{kind}s")
        for kind, objects in kinds.items():
            sizes[kind] += len(objects)
            for o in objects:
                for key, value in o.items():
                    found[kind, key, types.get(type(value), "number")].append(uploaded)
    return [(*key, len(times), len(times) / sizes[key[0]], min(times), max(times)) for key, times in found.items()]


def disrupted(model, folder):
    """Every disrupted day and mode against every segment."""
    days = {(day, mode) for day, mode, *_ in brute.read(folder, "disruption_days")}
    own = defaultdict(set)
    for booking, _, doc in model.docs:
        for ticket in arr(get(doc, "tickets")):
            segments = {(text(get(s, "segmentid")), text(get(s, "travelmode")), ts(get(s, "departuredatetime")), ts(get(s, "arrivaldatetime"))) for s in arr(get(ticket, "segments"))}
            for person in arr(get(ticket, "passengers")):
                own[booking, text(get(person, "passengerId"))] |= {s for s in segments if s[2]}
    rows = []
    for (booking, person), segments in own.items():
        for day, mode in days if person is not None else ():
            hit = [start for _, m, start, end in segments if m and m.lower() == mode.lower() and start.date() <= day <= max(start, end or start).date()]
            if hit:
                rows.append((day, mode, booking, person, min(hit), len({(s, start) for s, _, start, _ in segments if start > min(hit)})))
    return rows


def corrections(model, _):
    rates, counts = defaultdict(dict), defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for day, currency, _, rate in model.rates_rows:
        rates[currency.upper()][day] = rate
    for _, _, doc in model.docs:
        created = ts(get(doc, "createdAt"))
        for ticket in arr(get(doc, "tickets")) if in_calendar(created) else ():
            price, currency = brute.price(get(ticket, "bookingPrice")), text(get(ticket, "bookingCurrency"))
            if price is not None and created.date() not in rates.get((currency or "").upper(), {}):
                trimmed = currency.strip(" ").upper() if currency is not None else None
                row, before = counts[month(created), trimmed], [day for day in rates.get(trimmed, {}) if day <= created.date()]
                row[0] += 1
                row[1] += brute.round2(price)
                if before:
                    row[2] += 1
                    row[3] += brute.round2(price * rates[trimmed][max(before)]) - brute.round2(price)
    return [(*key, *row) for key, row in counts.items()]


CASES = [
    (customers.disruption_affected_travellers, disrupted),
    (customers.default_rate_correction, corrections),
    (customers.passenger_overlapping_journeys, lambda m, f: overlaps(m.docs)),
    (customers.passenger_retention_cohorts, lambda m, f: cohorts(m)),
    (customers.travel_companion_groups, lambda m, f: companions(m.docs)),
    (customers.partner_reassignments, reassigned),
    (customers.partner_commission_statement, commissions),
    (customers.payload_key_profile, lambda m, f: keys(m.exports)),
]


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def model(request):
    return data_dir(request.param), brute.Model(data_dir(request.param))


@pytest.mark.parametrize("job, expected", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_brute_force(spark, model, job, expected):
    folder, rows = model
    got, want = brute.canon([tuple(r) for r in job(spark, folder).collect()]), brute.canon(expected(rows, folder))
    assert len(got) == len(want) and got == want and got


def uploaded(spark, docs):
    """Exports of invented documents, one booking each unless the document names one."""
    rows = [(doc.get("bookingid", f"b{k}"), json.dumps(doc), NOON) for k, doc in enumerate(docs)]
    return spark.createDataFrame(rows, EXPORTS), [(booking, at, brute.parse(raw)) for booking, raw, at in rows]


def trip(people, *times):
    segments = [{"departuredatetime": f"2025-03-{a}:00:00", "arrivaldatetime": f"2025-03-{b}:00:00"} for a, b in times]
    return {"passengers": [{"passengerId": p} for p in people], "segments": segments}


def test_overlaps_at_touching_and_repeated_journeys(spark):
    """Made-up trips: ``t`` only touches, ``r`` overlaps within one booking only, ``o`` overlaps on three over midnight."""
    exports, docs = uploaded(spark, [
        {"tickets": [trip("t", ("01T10", "01T12")), trip("r", ("01T10", "01T12"), ("01T11", "01T13")), trip("rr", ("01T10", "01T12"))]},
        {"tickets": [trip("t", ("01T12", "01T14"), ("01T09", "01T10")), trip("oo", ("01T08", "03T12"))]},
        {"tickets": [trip("o", ("01T10", "01T10"), ("02T10", "02T09"), ("02T23", "03T01"))]},
        {"tickets": [trip(["o", None], ("02T05", "02T06"), ("03T00", "03T02")), "no ticket", {}]},
    ])
    found = journeys.overlapping_journeys(documents.current_documents(exports)).collect()
    assert brute.canon([tuple(r) for r in found]) == brute.canon(overlaps(docs))
    assert [(r.passenger_id, r.max_bookings) for r in found] == [("o", 3)]


def test_companions_of_companions_share_a_group_along_a_chain(spark):
    tickets = [[f"p{k:02}", f"p{k + 1:02}"] for k in range(30)] * 2 + [["x", "y"], ["x", "x"], ["x", None]]
    exports, docs = uploaded(spark, [{"tickets": [trip(people)] * 2} for people in tickets])
    found = travellers.companion_groups(documents.current_documents(exports)).collect()
    assert brute.canon([tuple(r) for r in found]) == brute.canon(companions(docs))
    assert {(r.group_id, r.group_size) for r in found} == {("p00", 31)}


def test_partner_in_force_at_the_exact_instant_before_all_versions_and_without_any(spark):
    at = lambda hour: NOON + dt.timedelta(hours=hour)
    history = spark.createDataFrame(
        [("a", at(0), "1", "first"), ("a", at(2), "2", "second"), ("a", at(2), "3", None), ("c", at(5), "4", "late")],
        "booking_id string, valid_from timestamp, version_id string, partner_id string")
    events = spark.createDataFrame([("a", "own", at(1), at(2)), ("b", "own", at(1), None), ("c", "own", at(1), at(9))],
                                   "booking_id string, partner_id string, sold timestamp, ended timestamp")
    found = {r.booking_id: (r.sold_partner, r.ended_partner) for r in partners.partner_at(history, events, ["sold", "ended"]).collect()}
    assert found == {"a": ("first", None), "b": ("own", "own"), "c": ("late", "late")}


def test_profile_finds_unknown_renamed_and_retyped_keys(spark):
    rows = [
        ("a", '{"tickets": [{"Price": 1, "segments": [{}]}, {"Price": "1", "x": {"y": [1]}}, 7, {}], "n\\u0065w": null}', NOON),
        ("a", '{"new": 1, "new": [2], "tickets": {}, "segments": null}', NOON), ("b", "[{}]", NOON), ("b", '{"cut": ', NOON), ("c", None, NOON),
    ]
    found = payload.key_profile(spark.createDataFrame(rows, EXPORTS)).drop("first_uploaded_at", "last_uploaded_at").collect()
    assert {tuple(r) for r in found} == {
        ("booking", "tickets", "array", 1, 0.5), ("booking", "tickets", "object", 1, 0.5), ("booking", "segments", "null", 1, 0.5),
        ("booking", "new", "null", 1, 0.5), ("booking", "new", "array", 1, 0.5), ("ticket", "Price", "number", 1, 1 / 3),
        ("ticket", "Price", "string", 1, 1 / 3), ("ticket", "x", "object", 1, 1 / 3), ("ticket", "segments", "array", 1, 1 / 3),
    }
