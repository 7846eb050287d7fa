"""Passengers over time and together: retention cohorts and groups of companions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import star
from fareline.operators.documents import explode_entries, ticket_elements
from fareline.operators.graph import connected_components


def active_months(docs: DataFrame, links: DataFrame) -> DataFrame:
    """``passenger_id, months``: the sorted creation months in which a passenger has a ticket.

    ``links`` holds distinct ticket-passenger pairs; months count from year 0.
    The list has at most one entry for each month of the calendar.
    """
    day = F.to_date("created_at_timestamp")
    month = (F.year(day) * 12 + F.month(day) - 1).alias("month")
    tickets = ticket_elements(docs.where(star.in_calendar(day)), month).select(F.col("t.ticket_id").alias("ticket_id"), "month")
    tickets = tickets.where("ticket_id is not null").distinct()
    return tickets.join(links, "ticket_id").groupBy("passenger_id").agg(F.sort_array(F.collect_set("month")).alias("months"))


def retention_cohorts(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Passengers by the month of their first ticket, and how many of them travel again in each later month."""
    first = F.get("months", F.lit(0))
    seen = active_months(docs, links).select(first.alias("first"), F.explode("months").alias("month"))
    counts = seen.groupBy("first", (F.col("month") - F.col("first")).cast("long").alias("months_since_first")).agg(F.count(F.lit(1)).alias("active_passengers"))
    sizes = counts.where("months_since_first = 0").select(F.col("first").alias("cohort"), F.col("active_passengers").alias("cohort_passengers"))
    return counts.join(sizes, F.col("first") == F.col("cohort")).select(
        (F.floor(F.col("first") / 12) * 100 + F.col("first") % 12 + 1).cast("long").alias("cohort_month_id"),
        "months_since_first", "cohort_passengers", "active_passengers",
        (F.col("active_passengers") / F.col("cohort_passengers")).alias("retention_rate"),
    )


def _pairs(ids: Column) -> Column:
    """All pairs of different ids on one ticket, the smaller id first."""
    people = F.array_sort(F.array_distinct(F.filter(ids, lambda p: p.isNotNull())))

    def with_later(sorted_ids: Column) -> Column:
        later = lambda one, k: F.transform(F.slice(sorted_ids, k + 2, F.size(sorted_ids)), lambda other: F.struct(one.alias("one"), other.alias("other")))
        return F.flatten(F.transform(sorted_ids, later))

    return F.transform(F.array(people), with_later)[0]


def companion_pairs(docs: DataFrame, bookings: int = 2) -> DataFrame:
    """``one, other``: passengers who share a ticket in at least so many bookings; ``one`` is the smaller id.

    Pairs are formed within a ticket only and reduced to one for each booking before any shuffle.
    """
    pairs = F.array_distinct(F.flatten(F.transform("tickets", lambda t: _pairs(t["passenger_ids"]))))
    shared = explode_entries(docs.select(pairs.alias("pairs")), "pairs", "_position", "p").select("p.one", "p.other")
    return shared.groupBy("one", "other").agg(F.count(F.lit(1)).alias("bookings")).where(F.col("bookings") >= bookings).select("one", "other")


def companion_groups(docs: DataFrame, bookings: int = 2) -> DataFrame:
    """Passengers who keep travelling together, with the number of their companions and their group.

    A group holds companions of companions, however long the chain, and is named by its least passenger id.
    """
    pairs = companion_pairs(docs, bookings).select(F.col("one").alias("node"), "other").checkpoint()
    degrees = pairs.union(pairs.select("other", "node")).groupBy(F.col("node").alias("passenger_id")).agg(F.count(F.lit(1)).alias("companions"))
    groups = connected_components(pairs)
    sizes = groups.groupBy(F.col("component").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    named = groups.join(sizes, F.col("component") == F.col("group_id")).select("node", "group_id", "group_size")
    return degrees.join(named, F.col("passenger_id") == F.col("node")).select("passenger_id", "companions", "group_id", "group_size")
