"""Findings about the raw feed and the documents: damage, resends, conflicts and odd times.

All of these stay row-local (a per-document expression) or reduce by a key
with map-side combining, so none of them gathers a whole booking, passenger or
day into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import documents

LIST_KEYS = ["segments", "passengers", "tickets"]
TICKET_LIST_KEYS = ["segments", "passengers"]


def _bad_list(container: Column, key: str) -> Column:
    """The list ``key`` is present, not null, and not an array of objects."""
    value = J.field(container, f"$.{key}")
    items = J.elements(container, f"$.{key}")
    not_array = items.isNull()
    has_non_object = F.exists(items, lambda e: ~J.is_object(e))
    return J.is_present(value) & (not_array | F.coalesce(has_non_object, F.lit(False)))


def _has_bad_element(doc: Column) -> Column:
    top = [_bad_list(doc, key) for key in LIST_KEYS]
    tickets = J.elements(doc, "$.tickets")
    in_tickets = F.exists(
        tickets,
        lambda t: J.is_object(t) & (_bad_list(t, TICKET_LIST_KEYS[0]) | _bad_list(t, TICKET_LIST_KEYS[1])),
    )
    flag = F.coalesce(in_tickets, F.lit(False))
    for item in top:
        flag = flag | item
    return flag


def document_problem(raw_json: Column) -> Column:
    """'null', 'malformed', 'bad_element' or NULL for a clean document (parsed once)."""

    def classify(doc: Column) -> Column:
        return (
            F.when(raw_json.isNull(), F.lit("null"))
            .when(doc.isNull() | ~J.is_object(doc), F.lit("malformed"))
            .when(_has_bad_element(doc), F.lit("bad_element"))
        )

    return J.with_document(raw_json, classify)


def corrupt_export_records(exports: DataFrame) -> DataFrame:
    """Every export row whose document cannot be read whole, with the first problem found.

    Rows are kept by exploding a zero-or-one element list of problems rather
    than by a filter: a filter on the problem would be pushed below the
    projection and parse the document a second time.
    """
    problems = F.filter(F.array(document_problem(F.col("raw_json"))), lambda p: p.isNotNull())
    return exports.select("bookingid", "raw_json", "uploaded_at", F.explode(problems).alias("problem"))


def daily_parse_quality(exports: DataFrame) -> DataFrame:
    """Per UTC upload date: rows, bookings and counts of damaged documents and tickets."""
    doc = J.parse_document(F.col("raw_json"))
    rows = exports.select(
        F.to_date("uploaded_at").alias("upload_date"),
        "bookingid",
        F.col("raw_json").isNull().alias("null_document"),
        doc.alias("doc"),
    ).select(
        "upload_date",
        "bookingid",
        "null_document",
        (~F.col("null_document") & (F.col("doc").isNull() | ~J.is_object(F.col("doc")))).alias("malformed"),
        (
            F.col("doc").isNotNull()
            & J.is_object(F.col("doc"))
            & J.lenient_timestamp(J.text(F.col("doc"), "$.createdAt")).isNull()
        ).alias("bad_created_at"),
        J.elements(F.col("doc"), "$.tickets").alias("tickets"),
    )
    return rows.groupBy("upload_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("bookingid").alias("bookings"),
        F.count_if("null_document").alias("null_documents"),
        F.count_if("malformed").alias("malformed"),
        F.count_if("bad_created_at").alias("bad_created_at"),
        F.sum(F.coalesce(F.size("tickets"), F.lit(0))).cast("long").alias("tickets"),
        F.sum(
            F.coalesce(F.size(F.filter("tickets", lambda t: J.price(t).isNull())), F.lit(0))
        ).cast("long").alias("bad_prices"),
    )


def resent_bookings(exports: DataFrame) -> DataFrame:
    """Booking ids uploaded at two or more distinct times, and whether the text changed.

    Versions are counted by a SHA-256 digest of the text, so the distinct count
    shuffles 32 bytes per row instead of the whole document.
    """
    keyed = exports.select(
        "bookingid",
        "uploaded_at",
        F.when(F.col("raw_json").isNotNull(), F.sha2(F.col("raw_json"), 256)).alias("version"),
    )
    agg = keyed.groupBy("bookingid").agg(
        F.count_distinct("uploaded_at").alias("uploads"),
        F.min("uploaded_at").alias("first_uploaded_at"),
        F.max("uploaded_at").alias("last_uploaded_at"),
        F.count_distinct("version").alias("versions"),
    )
    return agg.where(F.col("uploads") >= 2).select(
        "bookingid",
        "uploads",
        "first_uploaded_at",
        "last_uploaded_at",
        "versions",
        (F.col("versions") > 1).alias("changed"),
    )


def segment_time_anomalies(segments: DataFrame) -> DataFrame:
    """Segments (booking-level) that arrive strictly before they depart."""
    return segments.where(F.col("arrival_time_timestamp") < F.col("departure_time_timestamp")).select(
        "booking_id", "segment_id", "departure_time_timestamp", "arrival_time_timestamp"
    )


def booking_time_anomalies(bookings: DataFrame) -> DataFrame:
    """Bookings whose update time is strictly earlier than their creation time."""
    return bookings.where(F.col("updated_at_timestamp") < F.col("created_at_timestamp")).select(
        "booking_id", "created_at_timestamp", "updated_at_timestamp"
    )


def _inner_ids(doc: Column) -> Column:
    def ids(items: Column) -> Column:
        return F.coalesce(F.transform(items, lambda e: J.text(e, "$.bookingid")), F.array().cast("array<string>"))

    tickets = J.elements(doc, "$.tickets")
    nested = [
        F.coalesce(
            F.flatten(F.transform(tickets, lambda t: ids(J.elements(t, f"$.{key}")))),
            F.array().cast("array<string>"),
        )
        for key in TICKET_LIST_KEYS
    ]
    top = [ids(J.elements(doc, f"$.{key}")) for key in LIST_KEYS]
    return F.concat(F.array(J.text(doc, "$.bookingid")), *top, *nested)


def inner_booking_id_mismatch(docs: DataFrame) -> DataFrame:
    """Bookings whose document names other booking ids inside, listed in code-point order."""
    outer = F.col("booking_id")
    differing = F.array_sort(
        F.array_distinct(F.filter(_inner_ids(F.col("doc")), lambda x: x.isNotNull() & (x != outer)))
    )
    return (
        docs.select(outer.alias("bookingid"), differing.alias("inner_ids"))
        .where(F.size("inner_ids") > 0)
    )


def passenger_type_conflicts(passengers: DataFrame) -> DataFrame:
    """Passenger ids whose entries carry two or more distinct types, with the master type."""
    agg = passengers.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id").agg(
        F.array_sort(F.collect_set("passenger_type")).alias("types"),
        F.count_distinct("booking_id").alias("bookings"),
        F.max("passenger_type").alias("master_type"),
    )
    return agg.where(F.size("types") >= 2).select("passenger_id", "types", "bookings", "master_type")


def segment_attribute_conflicts(segment_entries: DataFrame) -> DataFrame:
    """Segment ids whose entries disagree on carrier or travel mode."""
    agg = segment_entries.where(F.col("segment_id").isNotNull()).groupBy("segment_id").agg(
        F.array_sort(F.collect_set("carrier_name")).alias("carriers"),
        F.array_sort(F.collect_set("travel_mode")).alias("modes"),
        F.count_distinct("booking_id").alias("bookings"),
    )
    return agg.where((F.size("carriers") >= 2) | (F.size("modes") >= 2)).select(
        "segment_id", "carriers", "modes", "bookings"
    )


def late_arriving_tickets(priced: DataFrame, max_delay_days: int = 7) -> DataFrame:
    """Per creation month: tickets uploaded more than ``max_delay_days`` after creation."""
    delay = F.datediff(F.col("uploaded_at_date"), F.col("created_date"))
    late = priced.where(F.col("created_date").isNotNull()).select(
        "booking_id", J.month_key(F.col("created_date")).alias("year_month_id"), delay.alias("delay")
    ).where(F.col("delay") > max_delay_days)
    return late.groupBy("year_month_id").agg(
        F.count(F.lit(1)).alias("late_tickets"),
        F.count_distinct("booking_id").alias("late_bookings"),
        F.max("delay").cast("long").alias("max_delay_days"),
    )


def segment_entries(docs: DataFrame) -> DataFrame:
    """Booking-level segment entries without time parsing (for attribute checks)."""
    return documents.booking_segment_entries(docs)
