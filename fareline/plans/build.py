"""Build every model into tables in one run.

The current documents are deduplicated, parsed and staged once and written
as a table of typed nested rows; every other model reads that table (or a model
written after it), so the raw JSON is shuffled and parsed a single time per
run however many models are built. Models are written in layer order:
staging, intermediate, marts, then the monthly report.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import documents, pricing, reporting, star
from fareline.plans import tables as plan_tables


@dataclass
class Warehouse:
    """Where each model lives under one root folder."""

    root: str
    paths: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.setdefault(name, os.path.join(self.root, name))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


# Tables laid out by upload date and clustered by booking.
PARTITIONED = {"tickets": "uploaded_at_date", "priced_tickets": "uploaded_at_date", "fact_ticket_transaction": "uploaded_at_date"}

MARTS = [
    "dim_date",
    "dim_booking",
    "dim_passenger",
    "dim_segment",
    "fact_ticket_transaction",
    "bridge_ticket_passenger",
    "bridge_ticket_segment",
]


def build_models(spark: SparkSession, exports: DataFrame, rates: DataFrame, warehouse: Warehouse) -> list[str]:
    """Write staging, intermediate and mart models plus the monthly report; return the table names."""
    plan_tables.full_refresh(documents.staged(documents.current_documents(exports)), warehouse.path("documents"))
    return models_of_documents(spark, warehouse.read(spark, "documents"), rates, warehouse)


def models_of_documents(spark: SparkSession, docs: DataFrame, rates: DataFrame, warehouse: Warehouse, by_date: bool = True) -> list[str]:
    """Write every model that follows from the staged documents; return the table names.

    ``by_date`` lays the ticket tables out in one folder for each upload date, for tables that are refreshed in place.
    """
    write = plan_tables.full_refresh

    def write_tickets(frame: DataFrame, name: str) -> None:
        if by_date:
            plan_tables.write_clustered(frame, warehouse.path(name), PARTITIONED[name], ["booking_id"])
        else:
            write(frame, warehouse.path(name))

    write(documents.flatten_bookings(docs), warehouse.path("bookings"))
    write(documents.flatten_passengers(docs), warehouse.path("passengers"))
    write(documents.flatten_segments(docs), warehouse.path("segments"))
    write(documents.flatten_ticket_passengers(docs), warehouse.path("ticket_passengers"))
    write(documents.flatten_ticket_segments(docs), warehouse.path("ticket_segments"))
    write_tickets(documents.flatten_tickets(docs), "tickets")

    write(star.master_passengers(docs), warehouse.path("master_passengers"))
    write(star.master_segments(docs), warehouse.path("master_segments"))
    write(pricing.priced_tickets(docs, rates), warehouse.path("priced_tickets_all"))
    priced_all = warehouse.read(spark, "priced_tickets_all")
    write_tickets(priced_all.select(*pricing.PRICED_TICKET_COLUMNS), "priced_tickets")

    write(star.date_dimension(spark), warehouse.path("dim_date"))
    write(star.booking_dimension(docs), warehouse.path("dim_booking"))
    write(star.passenger_dimension(warehouse.read(spark, "master_passengers")), warehouse.path("dim_passenger"))
    write(star.segment_dimension(warehouse.read(spark, "master_segments")), warehouse.path("dim_segment"))
    write_tickets(star.ticket_fact(priced_all), "fact_ticket_transaction")
    write(star.ticket_passenger_bridge(warehouse.read(spark, "ticket_passengers")), warehouse.path("bridge_ticket_passenger"))
    write(star.ticket_segment_bridge(warehouse.read(spark, "ticket_segments")), warehouse.path("bridge_ticket_segment"))

    report = reporting.monthly_summary(
        reporting.report_tickets(priced_all),
        warehouse.read(spark, "ticket_passengers"),
        warehouse.read(spark, "ticket_segments"),
        warehouse.read(spark, "master_passengers"),
    )
    write(report, warehouse.path("reporting_tickets_monthly_summary"))
    return list(warehouse.paths)


def table_sizes(spark: SparkSession, warehouse: Warehouse, names: list[str] | None = None) -> DataFrame:
    """``table_name, rows`` for the written tables (one job when collected)."""
    frames = [
        warehouse.read(spark, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in (names or list(warehouse.paths))
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
