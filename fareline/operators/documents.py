"""The current upload of each booking and the typed rows inside its document.

``current_bookings`` keeps, per booking id, the upload with the greatest
``uploaded_at`` and, among uploads tied on it, the greatest document text (a
missing document counts lowest). It is an aggregation, so Spark combines rows
map-side before the shuffle: a booking re-sent a million times, or exact
duplicate rows, collapse inside each input task and never pile up in a
single reducer.

``current_documents`` parses each current document exactly once into a
VARIANT and stages it into typed nested columns:

* header fields ``created_at_timestamp``, ``updated_at_timestamp``,
  ``user_selected_currency``, ``partner_id``;
* ``passengers``: the booking-level entries (``passenger_id``, ``passenger_type``);
* ``segments``: the booking-level entries with their raw time texts;
* ``tickets``: ticket fields plus the ids of the ticket's own passengers and
  segments.

The flatteners explode these typed arrays. A job that reads the documents
along several branches can checkpoint the staged columns alone, which hold
only the fields the models use. ``booking_id`` is always the outer export id,
never an id written inside the document. Unnesting is inner: a missing, empty
or non-array list gives no rows; an element that is not an object gives a row
of NULL fields. Nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_fields as J

HEADER = ["created_at_timestamp", "updated_at_timestamp", "user_selected_currency", "partner_id"]
LISTS = ("passengers", "segments", "tickets")


def _latest_upload():
    return F.max(F.struct(F.col("uploaded_at"), F.col("raw_json")))


def current_bookings(exports: DataFrame) -> DataFrame:
    """One row per ``bookingid``: its latest upload, ties broken by greatest text."""
    latest = _latest_upload()
    return exports.groupBy("bookingid").agg(
        latest.getField("raw_json").alias("raw_json"), latest.getField("uploaded_at").alias("uploaded_at")
    )


def _passenger_entry(p: Column) -> Column:
    return F.struct(J.text(p, "$.passengerId").alias("passenger_id"), J.text(p, "$.type").alias("passenger_type"))


def _segment_entry(s: Column) -> Column:
    return F.struct(
        J.text(s, "$.segmentid").alias("segment_id"),
        J.text(s, "$.carriername").alias("carrier_name"),
        J.any_text(s, "$.departuredatetime").alias("departure_text"),
        J.any_text(s, "$.arrivaldatetime").alias("arrival_text"),
        J.text(s, "$.travelmode").alias("travel_mode"),
    )


def _ticket_entry(t: Column) -> Column:
    return F.struct(
        J.text(t, "$.ticketid").alias("ticket_id"),
        J.price(t).alias("ticket_price"),
        J.text(t, "$.bookingCurrency").alias("ticket_currency"),
        J.text(t, "$.vendorCode").alias("vendor_code"),
        F.transform(J.elements(t, "$.passengers"), lambda p: J.text(p, "$.passengerId")).alias("passenger_ids"),
        F.transform(J.elements(t, "$.segments"), lambda s: J.text(s, "$.segmentid")).alias("segment_ids"),
    )


def staged_columns(doc: Column) -> list[Column]:
    """Typed header fields and entry lists of a parsed document."""
    return [
        J.lenient_timestamp(J.text(doc, "$.createdAt")).alias("created_at_timestamp"),
        J.lenient_timestamp(J.text(doc, "$.updatedAt")).alias("updated_at_timestamp"),
        J.text(doc, "$.userSelectedCurrency").alias("user_selected_currency"),
        J.text(doc, "$.partnerIdOffer").alias("partner_id"),
        F.transform(J.elements(doc, "$.passengers"), _passenger_entry).alias("passengers"),
        F.transform(J.elements(doc, "$.segments"), _segment_entry).alias("segments"),
        F.transform(J.elements(doc, "$.tickets"), _ticket_entry).alias("tickets"),
    ]


def current_documents(exports: DataFrame) -> DataFrame:
    """The latest upload of each booking, parsed once and staged: ``booking_id, uploaded_at, doc`` and typed columns.

    The document is parsed in the aggregate's own output, after the
    deduplication: filters on document fields written later cannot be pushed
    below the aggregate, so each current document is parsed exactly once and
    superseded uploads are never parsed.
    """
    latest = _latest_upload()
    parsed = exports.groupBy(F.col("bookingid").alias("booking_id")).agg(
        # The document comes first: an alias before it would hide the input column of that name.
        J.parse_document(latest.getField("raw_json")).alias("doc"),
        latest.getField("uploaded_at").alias("uploaded_at"),
    )
    return parsed.select("booking_id", "uploaded_at", "doc", *staged_columns(F.col("doc")))


def parse_documents(rows: DataFrame) -> DataFrame:
    """The same staged columns for rows that are already one per booking."""
    parsed = rows.select(
        F.col("bookingid").alias("booking_id"),
        F.col("uploaded_at"),
        J.parse_document(F.col("raw_json")).alias("doc"),
    )
    return parsed.select("booking_id", "uploaded_at", "doc", *staged_columns(F.col("doc")))


def staged(docs: DataFrame, lists: tuple[str, ...] = LISTS) -> DataFrame:
    """Only the typed columns, without the VARIANT document (the compact form to store).

    ``lists`` keeps just the named entry lists, for jobs that read only some.
    """
    return docs.select("booking_id", "uploaded_at", *HEADER, *[name for name in LISTS if name in lists])


def explode_entries(df: DataFrame, array_col: str, position: str, entry: str, *keep) -> DataFrame:
    """One row per element of ``array_col`` with its position; empty, NULL or missing lists give none.

    The outer form of the generator is used and its placeholder row (NULL
    position) dropped afterwards: for a plain ``explode`` the optimizer adds a
    ``size(list) > 0`` filter and pushes it below the projection that builds the
    list, which would build every list twice.
    """
    return (
        df.select(*keep, F.posexplode_outer(array_col).alias(position, entry))
        .where(F.col(position).isNotNull())
    )


def flatten_bookings(docs: DataFrame) -> DataFrame:
    """One typed header per document; unreadable documents give NULL fields."""
    return docs.select("booking_id", *HEADER, F.col("uploaded_at").alias("uploaded_at_timestamp"))


def flatten_passengers(docs: DataFrame) -> DataFrame:
    """One row per element of the booking-level ``passengers`` list."""
    return explode_entries(docs, "passengers", "_position", "p", "booking_id", "uploaded_at").select(
        "booking_id",
        F.col("p.passenger_id").alias("passenger_id"),
        F.col("p.passenger_type").alias("passenger_type"),
        F.col("uploaded_at").alias("uploaded_at_timestamp"),
    )


def booking_segment_entries(docs: DataFrame) -> DataFrame:
    """Booking-level ``segments`` entries with their raw time texts."""
    return explode_entries(docs, "segments", "_position", "s", "booking_id", "uploaded_at").select(
        "booking_id",
        F.col("s.segment_id").alias("segment_id"),
        F.col("s.carrier_name").alias("carrier_name"),
        F.col("s.departure_text").alias("departure_text"),
        F.col("s.arrival_text").alias("arrival_text"),
        F.col("s.travel_mode").alias("travel_mode"),
        "uploaded_at",
    )


def flatten_segments(docs: DataFrame) -> DataFrame:
    """One row per booking-level segment; a time that is not valid text fails the job."""
    return booking_segment_entries(docs).select(
        "booking_id",
        "segment_id",
        "carrier_name",
        J.strict_timestamp(F.col("departure_text"), "departuredatetime").alias("departure_time_timestamp"),
        J.strict_timestamp(F.col("arrival_text"), "arrivaldatetime").alias("arrival_time_timestamp"),
        "travel_mode",
        F.col("uploaded_at").alias("uploaded_at_timestamp"),
    )


def ticket_elements(docs: DataFrame, *extra) -> DataFrame:
    """``booking_id, uploaded_at, ticket_position, t`` for each ``tickets`` entry (``t`` is the typed struct)."""
    return explode_entries(docs, "tickets", "ticket_position", "t", "booking_id", "uploaded_at", *extra)


def ticket_columns() -> list[Column]:
    return [
        F.col("t.ticket_id").alias("ticket_id"),
        F.col("t.ticket_price").alias("ticket_price"),
        F.col("t.ticket_currency").alias("ticket_currency"),
        F.col("t.vendor_code").alias("vendor_code"),
    ]


def flatten_tickets(docs: DataFrame) -> DataFrame:
    """One typed row per ticket with its upload time and UTC upload date."""
    return ticket_elements(docs).select(
        "booking_id",
        *ticket_columns(),
        F.col("uploaded_at").alias("uploaded_at_timestamp"),
        F.to_date("uploaded_at").alias("uploaded_at_date"),
    )


def _ticket_links(docs: DataFrame, ids: str, name: str) -> DataFrame:
    tickets = ticket_elements(docs).select(
        "booking_id", "uploaded_at", F.col("t.ticket_id").alias("ticket_id"), F.col(f"t.{ids}").alias("_ids")
    )
    return explode_entries(tickets, "_ids", "_position", name, "booking_id", "ticket_id", "uploaded_at").select(
        "booking_id", "ticket_id", name, F.col("uploaded_at").alias("uploaded_at_timestamp")
    )


def flatten_ticket_passengers(docs: DataFrame) -> DataFrame:
    """Ticket-passenger links from each ticket's own ``passengers`` list."""
    return _ticket_links(docs, "passenger_ids", "passenger_id")


def flatten_ticket_segments(docs: DataFrame) -> DataFrame:
    """Ticket-segment links from each ticket's own ``segments`` list."""
    return _ticket_links(docs, "segment_ids", "segment_id")
