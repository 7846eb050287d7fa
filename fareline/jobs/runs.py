"""Multi-step runs: build the star schema, audit it, publish it, and the whole daily run."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.jobs.context import BookingData
from fareline.jobs.tables import FIRST_BUILD_CUTOFF
from fareline.plans import audit, closes, daily_run, deploy
from fareline.plans.build import MARTS, Warehouse, build_models, table_sizes
from fareline.session import work_dir
from fareline.sources.tables import table_path


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact, dimensions, bridges and report in one run; list each mart with its rows."""
    data = BookingData(spark, folder)
    warehouse = Warehouse(work_dir(spark, "warehouse"))
    build_models(spark, data.exports, data.rates, warehouse)
    return table_sizes(spark, warehouse, MARTS + ["reporting_tickets_monthly_summary"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check over freshly built models: failures and a pass flag per check."""
    data = BookingData(spark, folder)
    warehouse = Warehouse(work_dir(spark, "warehouse"))
    build_models(spark, data.exports, data.rates, warehouse)
    return audit.quality_report(audit.warehouse_tables(spark, warehouse, data.exports), audit.declared_checks())


def daily_build_and_test(spark: SparkSession, folder: str) -> DataFrame:
    """Build every model and test it; ``run_passed`` is the gate (false when any check fails).

    ``fareline.plans.daily_run.build_and_test(..., fail_on_violation=True)``
    raises instead, which is how a scheduled run stops.
    """
    data = BookingData(spark, folder)
    warehouse = Warehouse(work_dir(spark, "warehouse"))
    report = daily_run.build_and_test(spark, data.exports, data.rates, warehouse)
    passed = not audit.failed_checks(report)
    return report.withColumn("run_passed", F.lit(passed))


def publish_if_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Build and audit the marts, then publish them only if every check passes."""
    data = BookingData(spark, folder)
    root = work_dir(spark, "publish")
    staging = Warehouse(os.path.join(root, "candidates"))
    report = daily_run.build_and_test(spark, data.exports, data.rates, staging)
    production = Warehouse(os.path.join(root, "production"))
    return audit.publish_if_clean(spark, report, staging, production, MARTS)


def incremental_daily_deploy(spark: SparkSession, folder: str, cut_off: dt.datetime = FIRST_BUILD_CUTOFF) -> DataFrame:
    """Two daily runs, split at ``cut_off``: tickets in production after each by upload date, and the revenue after the second."""
    data = BookingData(spark, folder)
    root, early = work_dir(spark, "deployments"), F.col("uploaded_at") < F.lit(cut_off)
    facts = []
    for run, (new, taken_in) in enumerate([(data.exports.where(early), data.exports.where(early)), (data.exports.where(~early), data.exports)], 1):
        deploy.daily_deploy(spark, root, run, new, taken_in, data.rates, blocking={"fact_ticket_transaction.relationships_booking_id_to_dim_booking"})
        facts.append(deploy.production(spark, root).read(spark, "fact_ticket_transaction").withColumn("run", F.lit(run)))
    counts = [F.count_if(F.col("run") == run).alias(f"tickets_run_{run}") for run in (1, 2)]
    revenue = F.sum(F.when(F.col("run") == 2, F.col("ticket_price_eur"))).cast("decimal(38,2)").alias("revenue_eur")
    return facts[0].unionByName(facts[1]).groupBy("uploaded_at_date").agg(*counts, revenue)


def daily_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily run over the folder's feed; returns the run log."""
    data = BookingData(spark, folder)
    return daily_run.daily_run(
        spark, table_path(folder, "booking_exports"), data.rates, data.history, work_dir(spark, "daily_run")
    )


def monthly_report_closes(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly report as it stood at the end of every upload month."""
    data, root = BookingData(spark, folder), work_dir(spark, "monthly_closes")
    closes.close_all(spark, root, data.exports, data.rates)
    return closes.closed_reports(spark, root)
