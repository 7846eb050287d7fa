"""Structured Streaming jobs over the booking export and cancellation feeds.

Every job reads its feed with a declared schema (never inferred), records its
progress in a checkpoint folder, processes everything available and stops
(``availableNow``). Restarting with the same checkpoint continues where the
last run ended: files already committed are neither lost nor read twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions import json_fields as J
from fareline.operators import documents, pricing, reporting, star
from fareline.plans import tables as plan_tables
from fareline.schemas import BOOKING_EXPORTS, CANCELLATIONS
from fareline.streaming import store


def read_feed(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of Parquet files at ``path`` (a folder, or one file) with ``schema``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        # A single file is read through a one-name glob so the stream lists
        # its parent folder; a folder of part files is read as it is.
        parent, name = os.path.split(path)
        reader = reader.option("basePath", parent)
        path = os.path.join(parent, "{" + name + "}")
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_exports(spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append every export row to the raw bookings table exactly once.

    The Parquet file sink commits each micro-batch in its own log, so a batch
    replayed after a failure is not appended again.
    """
    feed = read_feed(spark, source, BOOKING_EXPORTS, max_files_per_trigger)
    _run(feed.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def upsert_latest_bookings(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, buckets: int = store.DEFAULT_BUCKETS,
                           after_batch=None) -> None:
    """Keep the latest upload of every booking in a keyed table as rows stream in.

    A stored row is replaced when an arriving row has a greater upload time, or
    the same time and a greater document (NULL lowest), so arrival order and
    batching do not matter.
    """
    resolve = store.latest_by(["uploaded_at", "raw_json"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(spark, batch, table, ["bookingid"], BOOKING_EXPORTS, resolve, buckets)
        if after_batch is not None:
            after_batch(batch_id)

    feed = read_feed(spark, source, BOOKING_EXPORTS, max_files_per_trigger)
    _run(feed.writeStream.foreachBatch(merge), checkpoint)


UPLOAD_PAIR_SCHEMA = T.StructType([
    T.StructField("upload_date", T.DateType()),
    T.StructField("bookingid", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("tickets", T.LongType()),
])

# The daily table holds one row per day, so a handful of buckets suffices.
DAILY_BUCKETS = 4

DAILY_VOLUME_SCHEMA = T.StructType([
    T.StructField("upload_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bookings", T.LongType()),
    T.StructField("tickets", T.LongType()),
])


def stream_upload_volume(spark: SparkSession, source: str, pairs_table: str, daily_table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, buckets: int = store.DEFAULT_BUCKETS) -> None:
    """Running per-day rows, distinct bookings and tickets of the export feed.

    Counts per (upload day, booking) live in Spark's checkpointed state, with
    no watermark, so a late row still updates its day. Each micro-batch
    upserts the changed pairs and recomputes only the days they touch.
    """
    feed = read_feed(spark, source, BOOKING_EXPORTS, max_files_per_trigger)
    counts = feed.select(
        F.to_date("uploaded_at").alias("upload_date"),
        "bookingid",
        F.coalesce(F.size(J.elements(J.parse_document(F.col("raw_json")), "$.tickets")), F.lit(0)).alias("n"),
    ).groupBy("upload_date", "bookingid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("tickets")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.upsert(spark, batch, pairs_table, ["upload_date", "bookingid"], UPLOAD_PAIR_SCHEMA,
                     store.newest_batch, buckets, tag_batch=True)
        days = batch.select("upload_date").distinct()
        pairs = store.read_keyed(spark, pairs_table, UPLOAD_PAIR_SCHEMA).join(days, "upload_date", "left_semi")
        daily = pairs.groupBy("upload_date").agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("bookings"),
            F.sum("tickets").cast("long").alias("tickets"),
        )
        store.upsert(spark, daily, daily_table, ["upload_date"], DAILY_VOLUME_SCHEMA, store.newest_batch,
                     DAILY_BUCKETS, tag_batch=True)

    _run(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


CANCELLATION_STATE_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("notices", T.LongType()),
    T.StructField("first_cancelled_at", T.TimestampType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])

CANCELLATION_STATUS_SCHEMA = T.StructType([
    *CANCELLATION_STATE_SCHEMA.fields,
    T.StructField("known_booking", T.BooleanType()),
])


def stream_cancellation_status(spark: SparkSession, source: str, exports: DataFrame, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, buckets: int = store.DEFAULT_BUCKETS) -> None:
    """Per-booking cancellation status from the notice feed, flagging unknown bookings.

    Notice counts, the first cancellation time and the set of reasons are kept
    in checkpointed streaming state; each micro-batch upserts the changed
    bookings, looking up whether the exports know them.
    """
    feed = read_feed(spark, source, CANCELLATIONS, max_files_per_trigger)
    state = feed.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("cancelled_at").alias("first_cancelled_at"),
        F.collect_set("reason").alias("reasons"),
    )
    known = exports.select(F.col("bookingid").alias("booking_id")).distinct().withColumn("known_booking", F.lit(True))

    def merge(batch: DataFrame, batch_id: int) -> None:
        status = batch.withColumn("reasons", F.array_sort("reasons")).join(known, "booking_id", "left").withColumn(
            "known_booking", F.coalesce(F.col("known_booking"), F.lit(False))
        )
        store.upsert(spark, status, table, ["booking_id"], CANCELLATION_STATUS_SCHEMA, store.newest_batch, buckets,
                     tag_batch=True)

    _run(state.writeStream.outputMode("update").foreachBatch(merge), checkpoint)


MATCH_DAYS = 60


def match_cancellations(spark: SparkSession, notices: str, uploads: str, table: str, checkpoint: str,
                        lateness: str = "1 day", max_files_per_trigger: int | None = None) -> None:
    """Match each cancellation notice with the uploads of its booking within ``MATCH_DAYS`` days, both feeds streaming.

    A notice is a distinct pair of booking and time. It is appended to ``table`` once,
    with the earliest of its uploads, as soon as neither feed can bring another one; the watermarks
    then drop it, and uploads that no coming notice can reach. The slower feed sets the pace, so one
    may run ahead. Rows more than ``lateness`` behind their own feed may be lost. Rows without a time are ignored.
    """
    told = read_feed(spark, notices, CANCELLATIONS, max_files_per_trigger).select("booking_id", "cancelled_at")
    told = told.where("cancelled_at is not null").withWatermark("cancelled_at", lateness)
    sent = read_feed(spark, uploads, BOOKING_EXPORTS, max_files_per_trigger).select("bookingid", "uploaded_at")
    sent = sent.where("bookingid is not null and uploaded_at is not null").withWatermark("uploaded_at", lateness)
    near = F.expr(f"""booking_id = bookingid and uploaded_at >= cancelled_at - interval {MATCH_DAYS} days
                      and uploaded_at <= cancelled_at + interval {MATCH_DAYS} days""")
    # As a number the upload time is plain data: the notice's time alone decides when a notice is finished.
    pairs = told.join(sent, near, "left").select("booking_id", "cancelled_at", F.unix_micros("uploaded_at").alias("uploaded"))
    first = pairs.groupBy("booking_id", "cancelled_at").agg(F.timestamp_micros(F.min("uploaded")).alias("first_uploaded_at"))
    status = F.when(F.col("first_uploaded_at").isNull(), "unmatched").when(F.col("first_uploaded_at") <= F.col("cancelled_at"), "matched")
    matched = first.withColumn("status", status.otherwise("early"))
    _run(matched.writeStream.format("parquet").option("path", table).outputMode("append"), checkpoint)


def end_feed(spark: SparkSession, path: str, schema: T.StructType, id_column: str, time_column: str, last: dt.datetime) -> None:
    """Append a closing row to a feed that has ended, so far after ``last`` that every notice up to then is finished.

    The closing row itself never reaches the table of matches: nothing later moves the watermark past it.
    """
    end = last + dt.timedelta(days=3 * MATCH_DAYS)
    values = {id_column: "", time_column: end}
    row = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    row.coalesce(1).write.mode("append").parquet(path)


def stream_monthly_summary(spark: SparkSession, source: str, rates: DataFrame, current_table: str, report_table: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           buckets: int = store.DEFAULT_BUCKETS) -> None:
    """The monthly KPI report kept current while exports stream in.

    Each micro-batch upserts the latest upload per booking and then rebuilds
    the report from the current-bookings table, so after the stream drains the
    report equals a batch rebuild. (The report's adult price depends on every
    booking's passenger entries, which is why a micro-batch rebuilds the whole
    report rather than only the months it touched.)
    """

    def rebuild(_batch_id: int) -> None:
        current = store.read_keyed(spark, current_table, BOOKING_EXPORTS)
        # Parsed once and checkpointed: the report reads the documents along several branches.
        docs = documents.staged(documents.parse_documents(current)).checkpoint()
        tickets = reporting.report_tickets(pricing.priced_tickets(docs, rates))
        report = reporting.monthly_summary(
            tickets,
            documents.flatten_ticket_passengers(docs),
            documents.flatten_ticket_segments(docs),
            star.master_passengers(docs),
        )
        plan_tables.full_refresh(report, report_table)

    upsert_latest_bookings(spark, source, current_table, checkpoint, max_files_per_trigger, buckets, after_batch=rebuild)
