"""Parquet readers with declared schemas.

Each table lives at ``<folder>/<name>.parquet`` (a file or a folder of part
files). Reading with the declared schema keeps column pruning and filter
pushdown intact and makes a changed upstream type fail loudly at the scan
rather than drift silently into the models.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fareline.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_booking_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_exports")


def read_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fx_rates")


def read_booking_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "booking_history")


def read_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cancellations")


def read_disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "disruption_days")
