"""Type-2 history of booking headers.

A version records a header's values over ``[valid_from, valid_to)``; the open
version has ``valid_to`` NULL. Only ``partner_id`` and
``user_selected_currency`` are tracked: a change in either (NULL equals only
NULL) closes the open version at the run time and opens a new one; other
changes do nothing and keys that disappear stay open.

The merge is one join between the open versions and the current headers on
``booking_id``; closed versions pass through untouched. The replay rebuilds a
whole history in a single pass with windows per booking instead of one run
per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators import documents

HEADER_COLUMNS = ["booking_id", "created_at_timestamp", "updated_at_timestamp", "user_selected_currency", "partner_id"]
HISTORY_COLUMNS = HEADER_COLUMNS + ["version_id", "valid_from", "valid_to"]
TRACKED = ["partner_id", "user_selected_currency"]


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for ``value``; a naive value is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def version_id(booking_id: Column, valid_from: Column) -> Column:
    """32 hex digits identifying a version: MD5 of the key and its start."""
    return F.md5(F.concat_ws("|", booking_id, F.date_format(valid_from, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")))


def _changed(left: str, right: str) -> Column:
    differs = F.lit(False)
    for col in TRACKED:
        differs = differs | ~F.col(f"{left}.{col}").eqNullSafe(F.col(f"{right}.{col}"))
    return differs


def snapshot(history: DataFrame, headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The whole new history after merging current headers at ``as_of``.

    ``headers`` must hold one row per booking id (the current headers do).
    """
    run_time = utc_instant(as_of)
    hist = history.select(*HISTORY_COLUMNS)
    closed = hist.where(F.col("valid_to").isNotNull())
    open_versions = hist.where(F.col("valid_to").isNull()).alias("o")
    cur = headers.select(*HEADER_COLUMNS).alias("h")
    merged = open_versions.join(cur, F.col("o.booking_id") == F.col("h.booking_id"), "full_outer")
    has_open = F.col("o.booking_id").isNotNull()
    has_header = F.col("h.booking_id").isNotNull()
    change = has_open & has_header & _changed("o", "h")

    kept_open = merged.where(has_open).select(
        *[F.col(f"o.{c}").alias(c) for c in HISTORY_COLUMNS[:-1]],
        F.when(change, run_time).otherwise(F.col("o.valid_to")).alias("valid_to"),
    )
    opened = (
        merged.where(has_header & (~has_open | change))
        .select(*[F.col(f"h.{c}").alias(c) for c in HEADER_COLUMNS])
        .dropDuplicates(["booking_id"])
        .select(
            *HEADER_COLUMNS,
            version_id(F.col("booking_id"), run_time).alias("version_id"),
            run_time.alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )
    )
    return closed.unionByName(kept_open).unionByName(opened)


def state_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """History rows valid at ``instant``: ``valid_from <= t < valid_to`` (open counts as valid)."""
    t = utc_instant(instant)
    valid = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    return history.where(valid).select(
        "booking_id", "version_id", "partner_id", "user_selected_currency", "valid_from", "valid_to"
    )


def replay(exports: DataFrame) -> DataFrame:
    """The history a daily run would build from nothing, one run per upload day.

    A run for upload day ``D`` (as of ``D + 1`` at 00:00 UTC) sees the latest
    upload of each booking up to ``D``. A booking's header can only change on
    days it was uploaded, so it is enough to take, per booking and upload day,
    that day's latest upload (the latest upload up to then), then open a
    version at the first such day and at every day whose tracked values differ
    from the previous day's. Each version ends where the next begins.
    """
    day = F.to_date("uploaded_at")
    daily = exports.groupBy("bookingid", day.alias("upload_day")).agg(
        F.max(F.struct("uploaded_at", "raw_json")).alias("latest")
    )
    rows = daily.select(
        "bookingid", "upload_day", F.col("latest.raw_json").alias("raw_json"), F.col("latest.uploaded_at").alias("uploaded_at")
    )
    headers = documents.flatten_bookings(documents.parse_documents(rows)).withColumn(
        "run_time", F.to_timestamp(F.date_add(F.to_date("uploaded_at_timestamp"), 1))
    )
    per_booking = Window.partitionBy("booking_id").orderBy("run_time")
    prev = {c: F.lag(c).over(per_booking) for c in TRACKED}
    first = F.row_number().over(per_booking) == 1
    differs = F.lit(False)
    for c in TRACKED:
        differs = differs | ~F.col(c).eqNullSafe(prev[c])
    starts = headers.withColumn("opens", first | differs).where(F.col("opens"))
    versions = starts.select(
        *HEADER_COLUMNS,
        version_id(F.col("booking_id"), F.col("run_time")).alias("version_id"),
        F.col("run_time").alias("valid_from"),
        F.lead("run_time").over(per_booking).alias("valid_to"),
    )
    return versions.select(*HISTORY_COLUMNS)
