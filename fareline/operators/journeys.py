"""Who travels when, from the segments that each ticket itself covers.

Every passenger of a ticket travels on all of the ticket's own segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators.documents import explode_entries


def _ticket_journeys(ticket: Column) -> Column:
    def segment(s: Column) -> Column:
        return F.struct(
            J.text(s, "$.segmentid").alias("segment_id"), J.text(s, "$.travelmode").alias("travel_mode"),
            J.lenient_timestamp(J.text(s, "$.departuredatetime")).alias("departure"), J.lenient_timestamp(J.text(s, "$.arrivaldatetime")).alias("arrival"),
        )

    passengers = F.transform(J.elements(ticket, "$.passengers"), lambda p: J.text(p, "$.passengerId"))
    segments = F.transform(J.elements(ticket, "$.segments"), segment)
    return F.struct(
        F.array_distinct(F.filter(passengers, lambda p: p.isNotNull())).alias("passengers"),
        F.array_distinct(F.filter(segments, lambda s: s["departure"].isNotNull())).alias("segments"),
    )


def passenger_segments(docs: DataFrame) -> DataFrame:
    """``booking_id, passenger_id`` and a segment's ``segment_id, travel_mode, departure, arrival`` for each ticketed passenger.

    Segments without a valid departure are left out; other missing or invalid values are null.
    """
    tickets = docs.select("booking_id", F.transform(J.elements(F.col("doc"), "$.tickets"), _ticket_journeys).alias("tickets"))
    tickets = explode_entries(tickets, "tickets", "_ticket", "t", "booking_id")
    people = explode_entries(tickets, "t.passengers", "_passenger", "passenger_id", "booking_id", F.col("t.segments").alias("segments"))
    return explode_entries(people, "segments", "_segment", "s", "booking_id", "passenger_id").select("booking_id", "passenger_id", "s.*")


def changes(intervals: DataFrame, start: str, end: str, *keys: str) -> DataFrame:
    """``keys, at, change``: by how much the number of open intervals ``[start, end)`` changes at each instant."""
    ends = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("change")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))
    events = intervals.select(*keys, F.explode(ends).alias("e")).select(*keys, "e.at", "e.change")
    return events.groupBy(*keys, "at").agg(F.sum("change").alias("change"))


def open_intervals(events: DataFrame, key: str) -> DataFrame:
    """``events`` with ``open``, the running sum of ``change`` by ``at`` within each ``key``.

    Sums are first taken for each day, so that a key which holds a large part
    of all events is summed by many tasks.
    """
    daily = events.groupBy(F.col(key).alias("_key"), F.to_date("at").alias("_day")).agg(F.sum("change").alias("_change"))
    days = Window.partitionBy("_key").orderBy("_day")
    before = daily.select("_key", "_day", (F.sum("_change").over(days) - F.col("_change")).alias("_before"))
    same = (F.col(key) == F.col("_key")) & (F.to_date("at") == F.col("_day"))
    within = Window.partitionBy("_key", "_day").orderBy("at")
    return events.join(before, same).select(*events.columns, (F.col("_before") + F.sum("change").over(within)).alias("open"))


def overlapping_journeys(docs: DataFrame) -> DataFrame:
    """Passengers under way on several bookings at once: how many at most, and since when.

    An arrival at the moment of the next departure is no overlap. Overlaps within
    one booking are merged first, so each booking counts once at any instant.
    """
    own = changes(passenger_segments(docs).where("arrival > departure"), "departure", "arrival", "booking_id", "passenger_id")
    trip = Window.partitionBy("booking_id", "passenger_id").orderBy("at")
    own = own.withColumn("open", F.sum("change").over(trip))
    under_way = own.select("passenger_id", "at", (F.col("open") > 0).cast("int").alias("now"), (F.col("open") - F.col("change") > 0).cast("int").alias("before"))
    events = under_way.where("now <> before").groupBy("passenger_id", "at").agg(F.sum(F.col("now") - F.col("before")).alias("change"))
    return open_intervals(events, "passenger_id").groupBy("passenger_id").agg(
        F.max("open").alias("max_bookings"), F.min(F.when(F.col("open") > 1, F.col("at"))).alias("first_overlap_at")
    ).where("max_bookings > 1")


def disrupted_travellers(docs: DataFrame, disruption_days: DataFrame) -> DataFrame:
    """Passengers of each disrupted day and mode: their first departure at risk, and how many segments follow it in the booking.

    A segment runs on all days from its departure to its arrival; without a usable arrival on the day it departs.
    """
    last_day = F.to_date(F.when(F.col("arrival") >= F.col("departure"), F.col("arrival")).otherwise(F.col("departure")))
    segments = passenger_segments(docs).select("*", last_day.alias("last_day"))
    disruptions = disruption_days.select("day", F.col("travel_mode").alias("disrupted_mode")).distinct()
    running = (F.lower("travel_mode") == F.lower("disrupted_mode")) & F.col("day").between(F.to_date("departure"), F.col("last_day"))
    key = ["day", "disrupted_mode", "booking_id", "passenger_id"]
    hits = segments.join(disruptions, running).groupBy(*key).agg(F.min("departure").alias("first_departure_at"))
    later = segments.select(F.col("booking_id").alias("_booking"), F.col("passenger_id").alias("_passenger"), "segment_id", "departure").distinct()
    onward = (F.col("booking_id") == F.col("_booking")) & (F.col("passenger_id") == F.col("_passenger")) & (F.col("departure") > F.col("first_departure_at"))
    return hits.join(later, onward, "left").groupBy(*key, "first_departure_at").agg(F.count("departure").alias("onward_segments")).select(
        "day", F.col("disrupted_mode").alias("travel_mode"), "booking_id", "passenger_id", "first_departure_at", "onward_segments")
