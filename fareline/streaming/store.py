"""Keyed Parquet tables that micro-batches upsert into.

A keyed table is laid out in ``bucket=<n>`` folders by a hash of its key, so
a micro-batch rewrites only the buckets its keys fall in. Each upsert

1. combines the batch with the stored rows of the touched buckets (the
   bucket join lets dynamic partition pruning skip every other folder),
2. keeps one row per key with a caller-supplied rule,
3. cuts the lineage with ``checkpoint()`` into the shared checkpoint folder,
   so the stored files are fully read before they are replaced, and
4. overwrites exactly the touched buckets (dynamic partition overwrite).

The rules used here are idempotent: merging a batch a second time, as Spark
does when it replays a micro-batch after a failure, leaves the table as it
was. Together with the stream's checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.plans.tables import stored_schema
from fareline.session import checkpoint_root

BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def bucket_of(keys: list[str], buckets: int):
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def latest_by(order_cols: list[str]) -> Callable[[DataFrame, list[str]], DataFrame]:
    """Rule: per key keep the row with the greatest ``order_cols`` (NULL lowest)."""

    def resolve(rows: DataFrame, keys: list[str]) -> DataFrame:
        others = [c for c in rows.columns if c not in keys and c not in order_cols]
        best = F.max(F.struct(*[F.col(c) for c in order_cols + others])).alias("_best")
        return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + others])

    return resolve


def newest_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rule: a key present in the batch takes the batch's row (``_from_batch`` wins)."""
    others = [c for c in rows.columns if c not in keys and c != "_from_batch"]
    best = F.max(F.struct(F.col("_from_batch"), *[F.col(c) for c in others])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def upsert(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    keys: list[str],
    schema: T.StructType,
    resolve: Callable[[DataFrame, list[str]], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
    tag_batch: bool = False,
) -> None:
    """Merge ``batch`` (columns of ``schema``) into the keyed table at ``path``."""
    checkpoint_root(spark)
    new = batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).withColumn(BUCKET, bucket_of(keys, buckets))
    if tag_batch:
        new = new.withColumn("_from_batch", F.lit(True))
    if stored_schema(spark, path) is not None:
        touched = new.select(BUCKET).distinct()
        old = spark.read.schema(T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(path)
        old = old.join(touched, BUCKET, "left_semi")
        if tag_batch:
            old = old.withColumn("_from_batch", F.lit(False))
        combined = old.unionByName(new)
    else:
        combined = new
    merged = resolve(combined, keys + [BUCKET]).select(*[f.name for f in schema.fields], BUCKET).checkpoint()
    (
        merged.repartition(BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The keyed table's rows, without the bucket column."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
