"""The declared data-quality checks, the audit report and the publish gate.

A check is a named function from the built tables to a violations DataFrame.
The report evaluates every check as a one-row count and unions them, so a
single Spark job computes the whole report and only the counts reach the
driver; the violations themselves are never collected. Ids are compared by
their digests, as counts need no more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.ids import digested
from fareline.operators import quality, reporting
from fareline.plans import tables as plan_tables
from fareline.plans.build import PARTITIONED, Warehouse


class QualityGateError(RuntimeError):
    """Raised when a run must stop because checks failed."""


@dataclass(frozen=True)
class Check:
    table: str
    name: str
    violations: Callable[[Callable[[str], DataFrame]], DataFrame]
    #: The column of a uniqueness or not-null check; both are counted together in one pass.
    column: str | None = None


def _unique(table: str, column: str) -> Check:
    return Check(table, f"unique_{column}", lambda t: quality.check_unique(t(table), column), column)


def _not_null(table: str, column: str) -> Check:
    return Check(table, f"not_null_{column}", lambda t: quality.check_not_null(t(table), column), column)


def _references(table: str, column: str, parent: str, key: str) -> Check:
    return Check(
        table, f"relationships_{column}_to_{parent}", lambda t: quality.check_references(digested(t(table), column), column, digested(t(parent), key), key)
    )


def _combination(table: str, columns: list[str]) -> Check:
    return Check(table, "unique_combination_of_" + "_".join(columns), lambda t: quality.check_unique_combination(digested(t(table), *columns), columns))


def declared_checks() -> list[Check]:
    """The 40 checks of the daily run: keys, references, composite keys and three business rules."""
    checks: list[Check] = []
    keyed = [
        ("raw_bookings", "bookingid"),
        ("bookings", "booking_id"),
        ("segments", "segment_id"),
        ("passengers", "passenger_id"),
        ("tickets", "ticket_id"),
        ("master_passengers", "passenger_id"),
        ("master_segments", "segment_id"),
        ("priced_tickets", "ticket_id"),
        ("dim_booking", "booking_id"),
        ("dim_passenger", "passenger_id"),
        ("dim_segment", "segment_id"),
        ("dim_date", "date_id"),
        ("fact_ticket_transaction", "ticket_id"),
    ]
    for table, column in keyed:
        checks.append(_unique(table, column))
        checks.append(_not_null(table, column))
    checks.append(_not_null("priced_tickets", "booking_id"))
    checks += [
        _references("ticket_segments", "segment_id", "segments", "segment_id"),
        _references("priced_tickets", "ticket_issue_date_id", "dim_date", "date_id"),
        _references("dim_booking", "booking_created_date_id", "dim_date", "date_id"),
        _references("fact_ticket_transaction", "booking_id", "dim_booking", "booking_id"),
        _references("fact_ticket_transaction", "ticket_issue_date_id", "dim_date", "date_id"),
        _references("bridge_ticket_passenger", "ticket_id", "fact_ticket_transaction", "ticket_id"),
        _references("bridge_ticket_passenger", "passenger_id", "dim_passenger", "passenger_id"),
        _references("bridge_ticket_segment", "segment_id", "dim_segment", "segment_id"),
        _combination("bridge_ticket_passenger", ["ticket_id", "passenger_id"]),
        _combination("bridge_ticket_segment", ["ticket_id", "segment_id"]),
        Check(
            "dim_booking",
            "booking_has_at_least_one_passenger",
            lambda t: quality.bookings_without_passenger(
                digested(t("dim_booking"), "booking_id"),
                digested(t("fact_ticket_transaction"), "booking_id", "ticket_id"),
                digested(t("bridge_ticket_passenger"), "ticket_id", "passenger_id"),
            ),
        ),
        Check(
            "fact_ticket_transaction",
            "monthly_avg_price_z_score_anomaly",
            lambda t: quality.monthly_price_spike(t("report_tickets")),
        ),
        Check("tickets", "recent_ticket_volume_not_dropped", lambda t: quality.ticket_volume_drop(t("tickets"))),
    ]
    return checks


def warehouse_tables(spark: SparkSession, warehouse: Warehouse, raw: DataFrame) -> Callable[[str], DataFrame]:
    """Resolve a check's table names to the written tables."""

    def table(name: str) -> DataFrame:
        if name == "raw_bookings":
            return raw
        if name == "report_tickets":
            return reporting.report_tickets(warehouse.read(spark, "priced_tickets_all"))
        return warehouse.read(spark, name)

    return table


def _column_failures(df: DataFrame, table: str, column: str, names: list[str]) -> DataFrame:
    """The failures of a column's uniqueness and not-null checks from one count of its values."""
    missing = F.col(column).isNull()
    values = digested(df, column).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    counts = {f"unique_{column}": F.count_if(~missing & (F.col("rows") > 1)), f"not_null_{column}": F.coalesce(F.sum(F.when(missing, F.col("rows"))), F.lit(0))}
    found = values.agg(F.array(*[F.struct(F.lit(name).alias("check_name"), counts[name].alias("failures")) for name in names]).alias("found"))
    return found.select(F.explode("found").alias("x")).select(F.lit(table).alias("table_name"), "x.check_name", "x.failures")


def quality_report(tables: Callable[[str], DataFrame], checks: list[Check]) -> DataFrame:
    """``table_name, check_name, failures, passed``: one row per check."""
    columns = {(check.table, check.column): [] for check in checks if check.column}
    for check in checks:
        if check.column:
            columns[check.table, check.column].append(check.name)
    rows = [_column_failures(tables(table), table, column, names) for (table, column), names in columns.items()]
    rows += [
        check.violations(tables)
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(check.table).alias("table_name"), F.lit(check.name).alias("check_name"), "failures")
        for check in checks if not check.column
    ]
    report = rows[0]
    for row in rows[1:]:
        report = report.unionByName(row)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> list[str]:
    """Names of failing checks (a small collect: one row per check)."""
    return [f"{r.table_name}.{r.check_name}" for r in report.where(~F.col("passed")).select("table_name", "check_name").collect()]


def blocking_failures(report: DataFrame, blocking: set[str] | None) -> list[str]:
    """The failing checks that stop a deployment: all, or those named in ``blocking`` as ``table.check``.

    The report is evaluated once: it may still have every check to run.
    """
    passed = [(f"{r.table_name}.{r.check_name}", r.passed) for r in report.select("table_name", "check_name", "passed").collect()]
    unknown = (blocking or set()) - {name for name, _ in passed}
    if unknown:
        raise ValueError(f"unknown checks: {sorted(unknown)}")
    return [name for name, ok in passed if not ok and (blocking is None or name in blocking)]


def publish_if_clean(spark: SparkSession, report: DataFrame, warehouse: Warehouse, production: Warehouse,
                     tables: list[str], blocking: set[str] | None = None) -> DataFrame:
    """Copy the audited tables to production only when no check failed, or none of those named in ``blocking``.

    Production receives exactly the rows that were audited. On any failure it
    is left untouched. Returns ``table_name, published``.
    """
    clean = not blocking_failures(report, blocking)
    if clean:
        for name in tables:
            audited = warehouse.read(spark, name)
            if name in PARTITIONED:
                plan_tables.write_clustered(audited, production.path(name), PARTITIONED[name], ["booking_id"])
            else:
                plan_tables.full_refresh(audited, production.path(name))
    schema = "table_name string, published boolean"
    return spark.createDataFrame([(name, clean) for name in tables], schema)
