"""The daily run as one Spark application.

1. Ingest newly landed exports into the raw bookings table (streaming,
   ``availableNow``; each file once).
2. Build the models from the raw table; the ticket staging, priced and fact
   tables are refreshed incrementally (the first run builds them in full).
3. Merge the current booking headers into the type-2 history, written to a
   new location.
4. Audit every declared check.
5. Publish the audited marts to production only when every check passes.
6. Rebuild the monthly report in full.

Each step returns or writes DataFrames; only check counts and a few run
facts (the latest upload day) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.operators import documents, history, pricing, reporting, star
from fareline.plans import audit
from fareline.plans import tables as plan_tables
from fareline.plans.build import MARTS, Warehouse, build_models, table_sizes
from fareline.schemas import BOOKING_EXPORTS
from fareline.streaming import feeds


def build_and_test(spark: SparkSession, exports: DataFrame, rates: DataFrame, warehouse: Warehouse,
                   fail_on_violation: bool = False, checks: list[audit.Check] | None = None) -> DataFrame:
    """Build every model, then evaluate the checks. Optionally stop the run on any failure."""
    build_models(spark, exports, rates, warehouse)
    report = audit.quality_report(audit.warehouse_tables(spark, warehouse, exports), checks or audit.declared_checks())
    if fail_on_violation:
        failures = audit.failed_checks(report)
        if failures:
            raise audit.QualityGateError(f"{len(failures)} checks failed: {failures}")
    return report


def latest_upload_day(raw: DataFrame) -> dt.date | None:
    return raw.agg(F.max(F.to_date("uploaded_at")).alias("d")).first()["d"]


def daily_run(spark: SparkSession, landing: str, rates: DataFrame, stored_history: DataFrame, root: str,
              as_of: dt.date | None = None, lookback_days: int = 7, blocking: set[str] | None = None) -> DataFrame:
    """Run every daily step under ``root``; return ``step, table_name, rows`` as a run log.

    ``blocking`` names the checks whose failure keeps production as it is; by default all of them do.
    """
    raw_path = os.path.join(root, "raw_bookings")
    feeds.ingest_exports(spark, landing, raw_path, os.path.join(root, "checkpoints", "ingest"))
    raw = spark.read.schema(BOOKING_EXPORTS).parquet(raw_path)
    if as_of is None:
        last = latest_upload_day(raw)
        as_of = (last or dt.date.today()) + dt.timedelta(days=1)
    run_time = dt.datetime.combine(as_of, dt.time(0, 0), tzinfo=dt.timezone.utc)

    staging = Warehouse(os.path.join(root, "staging"))
    plan_tables.full_refresh(build_and_test(spark, raw, rates, staging), staging.path("quality_report"))
    report = staging.read(spark, "quality_report")  # later steps read the counts, not the checks

    incremental = Warehouse(os.path.join(root, "incremental"))
    docs = staging.read(spark, "documents")
    priced = pricing.priced_tickets(docs, rates)
    for name, frame in [
        ("tickets", documents.flatten_tickets(docs)),
        ("priced_tickets", priced.select(*pricing.PRICED_TICKET_COLUMNS)),
        ("fact_ticket_transaction", star.ticket_fact(priced)),
    ]:
        plan_tables.refresh_recent_partitions(
            spark, frame, incremental.path(name), "uploaded_at_date", ["booking_id"], as_of=as_of, lookback_days=lookback_days
        )

    new_history = history.snapshot(stored_history, staging.read(spark, "bookings"), run_time)
    history_path = os.path.join(root, "history", as_of.isoformat())
    plan_tables.full_refresh(new_history, history_path)

    production = Warehouse(os.path.join(root, "production"))
    published = audit.publish_if_clean(spark, report, staging, production, MARTS, blocking)
    is_published = published.where("published").limit(1).count() > 0

    summary_path = os.path.join(root, "reporting", "monthly_summary")
    summary = reporting.monthly_summary(
        reporting.report_tickets(staging.read(spark, "priced_tickets_all")),
        staging.read(spark, "ticket_passengers"),
        staging.read(spark, "ticket_segments"),
        staging.read(spark, "master_passengers"),
    )
    plan_tables.full_refresh(summary, summary_path)

    failures = report.where(~F.col("passed")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("test").alias("step"), F.lit("failed_checks").alias("table_name"), "rows"
    )
    log = [
        spark.read.parquet(raw_path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("ingest").alias("step"), F.lit("raw_bookings").alias("table_name"), "rows"
        ),
        table_sizes(spark, incremental).select(F.lit("refresh").alias("step"), "table_name", "rows"),
        spark.read.parquet(history_path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("snapshot").alias("step"), F.lit("booking_history").alias("table_name"), "rows"
        ),
        failures,
        spark.createDataFrame([("publish", "production", 1 if is_published else 0)], "step string, table_name string, rows long"),
        spark.read.parquet(summary_path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("report").alias("step"), F.lit("monthly_summary").alias("table_name"), "rows"
        ),
    ]
    out = log[0]
    for frame in log[1:]:
        out = out.unionByName(frame)
    return out
