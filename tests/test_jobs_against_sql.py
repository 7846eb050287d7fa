"""Jobs that have reference SQL, compared with DuckDB running that SQL over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

import brute
from tablesets import data_dir
from fareline.jobs import checks, models, oracle, reports, streams, tables

TABLES = ["booking_exports", "fx_rates", "booking_history", "cancellations", "disruption_days"]
JOBS = {}
for module in (models, checks, reports, tables, streams):
    JOBS.update({name: getattr(module, name) for name in dir(module) if callable(getattr(module, name))})
SQL = oracle.all_sql()


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rows = con.execute(sql).fetchall()
    return [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v
                  for v in r) for r in rows]


@pytest.mark.parametrize("table_set", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, table_set, name):
    folder = data_dir(table_set)
    got = brute.canon([tuple(r) for r in JOBS[name](spark, folder).collect()])
    want = brute.canon(duck(folder, SQL[name]))
    if got != want:
        only_got = [r for r in got if r not in set(want)][:3]
        only_want = [r for r in want if r not in set(got)][:3]
        pytest.fail(f"{name}: {len(got)} vs {len(want)} rows; only in job {only_got}; only in SQL {only_want}")
