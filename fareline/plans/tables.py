"""Writing models as Parquet tables.

* ``full_refresh`` replaces a whole table.
* ``write_clustered`` lays a table out with one folder per date and rows
  ordered by a clustering key inside each file, so a date filter prunes
  folders and a key lookup reads few row groups.
* ``refresh_recent_partitions`` is the incremental path: the first run writes
  everything; later runs keep rows dated on or after ``as_of - lookback`` and
  replace only the date partitions those rows fall in. It first compares the
  schema with the stored table and stops on any drift.

Writes are idempotent (a rerun with the same input leaves the same table), and
every task's output is committed by Spark's file committer, so a lost executor
only reruns its tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


COMPRESSION = "zstd"  # smaller files than the default for the same rows


class SchemaDriftError(RuntimeError):
    """Raised when an incoming frame's schema differs from the stored table's."""

    def __init__(self, drift: list[tuple[str, str, str | None, str | None]]):
        self.drift = drift
        super().__init__(f"schema drift: {drift}")


def publish(df: DataFrame, target: str, kind: str = "table") -> None:
    """Expose a model as a temporary view (``kind="view"``) or replace a whole table at ``target``."""
    if kind == "view":
        df.createOrReplaceTempView(target)
    elif kind == "table":
        full_refresh(df, target)
    else:
        raise ValueError(f"unknown publication kind: {kind}")


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path``: no row of an earlier run survives."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path, compression=COMPRESSION)


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_cols: list[str], only_touched: bool = False) -> None:
    """Write one folder per ``partition_col`` value, rows ordered by ``cluster_cols`` in each file.

    The whole table is replaced, so that rows which moved to another partition
    leave no copy behind; with ``only_touched`` the partitions without a new row stay.

    The rebalance hint shuffles by the partition column and lets adaptive
    execution split a busy date into several tasks and merge quiet dates, so
    files stay near the advisory size without a sampling pass; each task then
    sorts its rows by date and clustering key.
    """
    keys = [partition_col, *cluster_cols]
    laid_out = df.hint("rebalance", partition_col).sortWithinPartitions(*keys)
    (
        laid_out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_touched else "static")
        .partitionBy(partition_col)
        .parquet(path, compression=COMPRESSION)
    )


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table back with its declared column order and types."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of the Parquet table at ``path``, or None when there is no table yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def schema_drift(incoming: T.StructType, stored: T.StructType) -> list[tuple[str, str, str | None, str | None]]:
    """``(column, change, stored_type, incoming_type)`` for added, removed and retyped columns.

    Column order and nullability are ignored; names compare exactly.
    """
    new = {f.name: f.dataType.simpleString() for f in incoming.fields}
    old = {f.name: f.dataType.simpleString() for f in stored.fields}
    drift = []
    for name in sorted(set(new) | set(old)):
        if name not in old:
            drift.append((name, "added", None, new[name]))
        elif name not in new:
            drift.append((name, "removed", old[name], None))
        elif new[name] != old[name]:
            drift.append((name, "retyped", old[name], new[name]))
    return drift


def schema_drift_frame(spark: SparkSession, incoming: T.StructType, stored: T.StructType) -> DataFrame:
    schema = "column_name string, change string, stored_type string, incoming_type string"
    return spark.createDataFrame(schema_drift(incoming, stored), schema)


def refresh_recent_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    date_col: str,
    cluster_cols: list[str],
    as_of: dt.date | None = None,
    lookback_days: int = 7,
) -> DataFrame:
    """Build or incrementally refresh a date-partitioned table; return the rows written.

    With no table at ``path`` everything is written. Otherwise rows dated on or
    after ``as_of - lookback_days`` (no upper bound) replace exactly the
    partitions they fall in; older partitions keep their rows. A schema that
    differs from the stored table raises ``SchemaDriftError`` before writing.
    """
    stored = stored_schema(spark, path)
    if stored is None:
        write_clustered(df, path, date_col, cluster_cols)
        return df
    drift = schema_drift(df.schema, stored)
    if drift:
        raise SchemaDriftError(drift)
    if as_of is None:
        raise ValueError("as_of is required for an incremental run")
    since = as_of - dt.timedelta(days=lookback_days)
    recent = df.where(F.col(date_col) >= F.lit(since))
    write_clustered(recent, path, date_col, cluster_cols, only_touched=True)
    return recent
