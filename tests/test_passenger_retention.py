"""Pseudonyms of passengers not seen for long, against a walk through each parsed document."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from tablesets import data_dir
from fareline.operators import pseudonyms

SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SECRET = b"made up for the test"
EXPORTS = "bookingid string, raw_json string, uploaded_at timestamp"


def ids(value, key=None):
    """Every text under a passenger id key, at any depth."""
    if isinstance(value, list):
        return [found for item in value for found in ids(item)]
    if isinstance(value, dict):
        return [found for name, item in value.items() for found in ids(item, name)]
    return [value] if isinstance(value, str) and key is not None and key.lower() == "passengerid" else []


def renamed(value, names, key=None):
    if isinstance(value, list):
        return [renamed(item, names) for item in value]
    if isinstance(value, dict):
        return {name: renamed(item, names, name) for name, item in value.items()}
    return names.get(value, value) if ids(value, key) else value


def parsed(text):
    try:
        found = json.loads(text or "", parse_float=str, parse_constant=lambda name: 1 / 0)
        return found if isinstance(found, dict) else None
    except (ValueError, ZeroDivisionError):
        return None


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
def test_only_expired_ids_change(spark, table_set):
    exports = spark.read.parquet(f"{data_dir(table_set)}/booking_exports.parquet")
    rows = [(r.bookingid, r.raw_json, r.uploaded_at.timestamp()) for r in exports.collect()]
    seen = {found for _, text, at in rows if at >= SINCE.timestamp() for found in ids(parsed(text))}
    old = {found for _, text, _ in rows for found in ids(parsed(text))} - seen
    names = {found: pseudonyms.pseudonym(found, SECRET) for found in old}
    assert old and seen and len(set(names.values())) == len(old)
    want = Counter()
    for key, text, at in rows:
        doc = parsed(text)
        new = json.dumps(renamed(doc, names), sort_keys=True) if doc is not None else None
        want[key, new, at, sum(found in old for found in ids(doc)), text is not None and doc is None] += 1
    got = Counter()
    for r in pseudonyms.expire_passenger_ids(exports.select("bookingid", "raw_json", "uploaded_at"), SINCE, SECRET).collect():
        new = json.dumps(parsed(r.raw_json), sort_keys=True) if r.raw_json is not None else None
        got[r.bookingid, new, r.uploaded_at.timestamp(), r.ids_replaced, r.unreadable] += 1
    assert got == want


def test_texts_stay_as_written(spark, tmp_path):
    old, new = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    name = {p: pseudonyms.pseudonym(p, SECRET) for p in ("gone", "a\"b", "")}
    texts = [
        ('{"PassengerID" : "gone", "n": 1.50, "n": 2e400, "note": "\\"passengerId\\": \\"gone\\""}',
         f'{{"PassengerID" : "{name["gone"]}", "n": 1.50, "n": 2e400, "note": "\\"passengerId\\": \\"gone\\""}}', 1),
        ('{"p":[{"passenger\\u0049d":"here"},{"passengerId":"a\\"b"},{"passengerId":""},{"passengerId":7}]}',
         f'{{"p":[{{"passenger\\u0049d":"here"}},{{"passengerId":"{name[chr(97) + chr(34) + chr(98)]}"}},{{"passengerId":"{name[""]}"}},{{"passengerId":7}}]}}', 2),
        ('{"passengerId":"Here"', None, 0), ('["gone"]', None, 0), ('{"n": NaN}', None, 0), ("", None, 0), (None, None, 0), ("{}", "{}", 0),
    ]
    rows = [(str(k), text, old) for k, (text, _, _) in enumerate(texts)] + [("new", '{"passengerId":"\\u0068ere"}', new), ("bad", '{"passengerId":"gone"', new)]
    target, lost = str(tmp_path / "exports"), str(tmp_path / "unreadable")
    pseudonyms.write_expired(spark.createDataFrame(rows, EXPORTS), SINCE, SECRET, target, lost)
    found = {r.bookingid: (r.raw_json, r.ids_replaced) for r in spark.read.parquet(target).collect()}
    assert found == {str(k): (text, n) for k, (_, text, n) in enumerate(texts)} | {"new": (rows[-2][1], 0), "bad": (None, 0)}
    assert {r.bookingid for r in spark.read.parquet(lost).collect()} == {"2", "3", "4", "5", "bad"}
    assert spark.read.parquet(lost).columns == ["bookingid", "uploaded_at"]
