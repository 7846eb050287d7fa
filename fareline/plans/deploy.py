"""Daily runs over stored documents, each deployed with one switch when its blocking checks pass.

A run parses only the bookings uploaded since the run before it and adds them to the stored
documents, together with a list of the stored ones that they replace. All models are built from
the stored documents into a folder of the run's own and checked there. Deploying adds one row to the
``deployments`` table that names the run: production is the folder of the last run named, so it
holds exactly the rows that were checked, and a run that crashes or is blocked leaves it as it was.

A run can be repeated: it replaces what it wrote before. Layout under one root folder:

=======================  ==========================================================
``documents/run=N``      latest new upload of each booking in run N, parsed
``replaced/run=N``       ``booking_id, of_run`` of stored documents that run N replaced
``builds/N``             every model of run N and its quality report
``deployments``          the runs that went to production
=======================  ==========================================================
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import documents
from fareline.plans import audit
from fareline.plans.build import Warehouse, models_of_documents
from fareline.plans.tables import full_refresh


def stored_documents(spark: SparkSession, root: str, run: int) -> DataFrame | None:
    """The current document of each booking as of ``run``; None before the first run.

    The replaced documents are few beside the stored ones, so the planner can send their keys to all tasks.
    """
    try:
        stored, replaced = (spark.read.parquet(os.path.join(root, name)).where(F.col("run") <= run) for name in ("documents", "replaced"))
    except AnalysisException:
        return None
    gone = replaced.select(F.col("booking_id").alias("_booking"), "of_run")
    return stored.join(gone, (F.col("booking_id") == F.col("_booking")) & (F.col("run") == F.col("of_run")), "left_anti")


def take_in(spark: SparkSession, root: str, run: int, exports: DataFrame) -> None:
    """Add the new ``exports`` to the stored documents.

    A booking's latest upload counts, ties going to the greatest text, whichever run took it in.
    """
    new_path, replaced_path = (os.path.join(root, name, f"run={run}") for name in ("documents", "replaced"))
    latest = documents.current_bookings(exports)
    stored = stored_documents(spark, root, run - 1)
    replaced = spark.createDataFrame([], "booking_id string, of_run int")
    if stored is not None:
        keys = stored.select("booking_id", F.col("uploaded_at").alias("stored_at"), F.col("run").alias("of_run"))
        keys = latest.select(F.col("bookingid").alias("booking_id"), "uploaded_at").join(keys, "booking_id")
        older = keys.where("uploaded_at < stored_at").select("booking_id")
        tied = keys.where("uploaded_at = stored_at").select("booking_id")
        if not tied.isEmpty():  # only then are stored texts read
            texts = stored.join(tied, "booking_id", "left_semi").select("booking_id", F.col("raw_json").alias("stored_text"))
            texts = texts.join(latest.select(F.col("bookingid").alias("booking_id"), "raw_json"), "booking_id")
            older = older.union(texts.where("raw_json is null or raw_json <= stored_text").select("booking_id"))
        latest = latest.join(older, F.col("bookingid") == F.col("booking_id"), "left_anti")
        replaced = keys.join(older, "booking_id", "left_anti").select("booking_id", "of_run")
    full_refresh(replaced, replaced_path)
    parsed = latest.select(F.col("bookingid").alias("booking_id"), "uploaded_at", "raw_json", J.parse_document(F.col("raw_json")).alias("doc"))
    full_refresh(parsed.select("booking_id", "uploaded_at", "raw_json", *documents.staged_columns(F.col("doc"))), new_path)


def deployed_run(spark: SparkSession, root: str) -> int | None:
    """The run in production, or None before the first deployment."""
    try:
        return spark.read.parquet(os.path.join(root, "deployments")).agg(F.max("run")).first()[0]
    except AnalysisException:
        return None


def build(root: str, run: int) -> Warehouse:
    return Warehouse(os.path.join(root, "builds", str(run)))


def production(spark: SparkSession, root: str) -> Warehouse:
    """The tables of the run in production."""
    run = deployed_run(spark, root)
    if run is None:
        raise LookupError(f"nothing was deployed under {root}")
    return build(root, run)


def deploy(spark: SparkSession, root: str, run: int) -> None:
    """Switch production to ``run``. The one row is one file, so readers see the old run or the new one."""
    spark.createDataFrame([(run,)], "run int").coalesce(1).write.mode("append").parquet(os.path.join(root, "deployments"))


def daily_deploy(spark: SparkSession, root: str, run: int, new_exports: DataFrame, all_exports: DataFrame, rates: DataFrame,
                 blocking: set[str] | None = None, checks: list[audit.Check] | None = None) -> list[str]:
    """One daily run; returns the failed checks that blocked its deployment, none if it went to production.

    ``all_exports`` holds every row taken in so far and is only read by checks on the raw table.
    ``blocking`` names checks as ``table.check``; the others are only reported. Without it all of them block.
    """
    take_in(spark, root, run, new_exports)
    warehouse = build(root, run)
    models_of_documents(spark, stored_documents(spark, root, run), rates, warehouse, by_date=False)
    report = audit.quality_report(audit.warehouse_tables(spark, warehouse, all_exports), checks or audit.declared_checks())
    full_refresh(report, warehouse.path("quality_report"))
    failures = audit.blocking_failures(warehouse.read(spark, "quality_report"), blocking)
    if not failures:
        deploy(spark, root, run)
    return failures
