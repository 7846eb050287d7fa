"""Monthly closes of the ticket report: what it showed at the end of every upload month.

A close takes in the uploads of its month. A booking that was sent again gets its new figures, from this
close on. Nothing is rebuilt: each close stores only changes, as signed counts, in three tables with a
folder for each close:

* ``entries``: for each booking and ticket id, its report month, passengers and segments;
* ``members``: for each report month, on how many tickets a booking, passenger or segment is found;
* ``report``: the figures of every report month as they stand.

What was true before a close is the sum of the earlier changes, read only for the bookings, tickets and members that
the new uploads touch. Nearly all other rows are left out where they are read, so a close shuffles little more than
its own month brings, however many months are stored. A close reads earlier folders alone and replaces its own, so it can be repeated after a failure.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import documents, pricing, star
from fareline.plans.tables import stored_schema
from fareline.schemas import EUR_SUM

CLOSE = "close_month_id"
ENTRIES = f"booking_id string, ticket_id string, kind string, item string, n long, priced long, eur decimal(38,2), {CLOSE} long"
MEMBERS = f"year_month_id long, kind string, item string, n long, {CLOSE} long"
FIGURES = ["total_bookings", "total_tickets", "total_revenue_eur", "unique_passengers", "unique_segments", "ticket_rows", "priced_tickets"]
REPORT = (
    "year_month_id long, total_bookings long, total_tickets long, total_revenue_eur decimal(38,2), unique_passengers long, "
    f"unique_segments long, ticket_rows long, priced_tickets long, {CLOSE} long"
)
TABLES = {"entries": ENTRIES, "members": MEMBERS, "report": REPORT}
ENTRY = ["booking_id", "ticket_id", "kind", "item"]
SLOTS = 1 << 22  # the most hashes that one close sends to every task


def touched_rows(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``stored`` rows whose values in the columns of ``keys`` occur there.

    The hashes of ``keys`` drop most other rows before the exact join moves any.
    """
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(SLOTS))
    slots = keys.select(slot.alias("_slot")).distinct()
    return stored.join(F.broadcast(slots), slot == F.col("_slot"), "left_semi").join(keys, keys.columns, "left_semi")


def summed(rows: DataFrame) -> DataFrame:
    """One row for each entry, with its counts and revenue added up."""
    return rows.groupBy(*ENTRY).agg(F.sum("n").alias("n"), F.sum("priced").alias("priced"), F.sum("eur").cast(EUR_SUM).alias("eur"))


def entries(uploads: DataFrame, rates: DataFrame) -> DataFrame:
    """What the latest documents among ``uploads`` say: one row for each booking, ticket id and month, passenger or segment."""
    tickets = pricing.priced_tickets(documents.current_documents(uploads), rates, keep_document=True)
    month = F.when(star.in_calendar(F.col("created_date")), J.month_key(F.col("created_date")).cast("string"))

    def entry(kind: str, item, priced=F.lit(0), eur=F.lit(0)):
        return F.struct(F.lit(kind).alias("kind"), item.alias("item"), priced.cast("long").alias("priced"), eur.cast(EUR_SUM).alias("eur"))

    def linked(kind: str, ids: str):
        ids = F.when(F.col("ticket_id").isNotNull(), F.col(f"t.{ids}"))
        return F.coalesce(F.transform(ids, lambda item: entry(kind, item)), F.array())

    price = F.col("ticket_price_eur")
    found = F.concat(F.array(entry("month", month, price.isNotNull().cast("int"), F.coalesce(price, F.lit(0)))),
                     linked("passenger", "passenger_ids"), linked("segment", "segment_ids"))
    rows = tickets.select("booking_id", "ticket_id", F.explode(found).alias("e")).select("booking_id", "ticket_id", "e.*")
    return summed(rows.where("item is not null").withColumn("n", F.lit(1).cast("long")))


def member_changes(before: DataFrame, changes: DataFrame) -> DataFrame:
    """``year_month_id, kind, item, n``: on how many more tickets than before a month finds a booking, passenger or segment."""
    months = changes.where("kind = 'month'")
    bookings = months.groupBy(F.col("item").alias("month"), F.lit("booking").alias("kind"), F.col("booking_id").alias("item")).agg(F.sum("n").alias("n"))
    touched = changes.where("ticket_id is not null").select("ticket_id").distinct()
    known = touched_rows(before, touched).select("ticket_id", "kind", "item", "n", F.lit(0).cast("long").alias("new"))
    known = known.unionByName(changes.where("ticket_id is not null").select("ticket_id", "kind", "item", F.lit(0).cast("long").alias("n"), F.col("n").alias("new")))
    known = known.groupBy("ticket_id", "kind", "item").agg((F.sum("n") > 0).alias("was"), (F.sum("n") + F.sum("new") > 0).alias("is"))
    of_month = known.where("kind = 'month'").select("ticket_id", F.col("item").alias("month"), F.col("was").alias("month_was"), F.col("is").alias("month_is"))
    pairs = known.where("kind <> 'month'").join(of_month, "ticket_id")
    change = (F.col("is") & F.col("month_is")).cast("long") - (F.col("was") & F.col("month_was")).cast("long")
    linked = pairs.groupBy("month", "kind", "item").agg(F.sum(change).alias("n"))
    return bookings.unionByName(linked).where("n <> 0").select(F.col("month").cast("long").alias("year_month_id"), "kind", "item", "n")


def figure_changes(before: DataFrame, members: DataFrame, changes: DataFrame) -> DataFrame:
    """By how much each figure of each report month changes."""
    keys = ["year_month_id", "kind", "item"]
    counts = touched_rows(before, members.select(*keys)).select(*keys, "n", F.lit(0).cast("long").alias("new"))
    counts = counts.unionByName(members.select(*keys, F.lit(0).cast("long").alias("n"), F.col("n").alias("new")))
    counts = counts.groupBy(*keys).agg(((F.sum("n") + F.sum("new") > 0).cast("long") - (F.sum("n") > 0).cast("long")).alias("more"))
    distinct = {"total_bookings": "booking", "unique_passengers": "passenger", "unique_segments": "segment"}
    zero = F.lit(0).cast("long")
    first = counts.groupBy("year_month_id").agg(*[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("more"))), zero).alias(name) for name, kind in distinct.items()])
    first = first.select("year_month_id", *[F.col(name) if name in distinct else zero.alias(name) for name in FIGURES])
    totals = {
        "total_tickets": F.coalesce(F.sum(F.when(F.col("ticket_id").isNotNull(), F.col("n"))), zero), "total_revenue_eur": F.sum("eur"),
        "ticket_rows": F.sum("n"), "priced_tickets": F.sum("priced"),
    }
    second = changes.where("kind = 'month'").groupBy(F.col("item").cast("long").alias("year_month_id")).agg(*[how.alias(name) for name, how in totals.items()])
    return first.unionByName(second.select("year_month_id", *[F.col(name) if name in totals else zero.alias(name) for name in FIGURES]))


def close_month(spark: SparkSession, root: str, month: int, uploads: DataFrame, rates: DataFrame) -> None:
    """Close ``month`` (yyyyMM) with the rows uploaded in it; all earlier months must be closed."""

    def stored(table: str, which: str) -> DataFrame:
        return spark.read.schema(TABLES[table]).parquet(os.path.join(root, table)).where(f"{CLOSE} {which}")

    def store(rows: DataFrame, table: str) -> None:
        rows.write.mode("overwrite").parquet(os.path.join(root, table, f"{CLOSE}={month}"))

    if stored_schema(spark, os.path.join(root, "report")) is None:
        for table, schema in TABLES.items():  # the first close starts from empty tables
            spark.createDataFrame([], schema).drop(CLOSE).write.mode("overwrite").parquet(os.path.join(root, table, f"{CLOSE}=0"))
    earlier = f"< {month}"
    before = stored("entries", earlier)
    sent = uploads.select(F.col("bookingid").alias("booking_id")).distinct()
    replaced = touched_rows(before, sent).select(*ENTRY, *[(-F.col(name)).alias(name) for name in ("n", "priced", "eur")])
    changes = summed(entries(uploads, rates).unionByName(replaced))
    store(changes.where("n <> 0 or priced <> 0 or eur <> 0"), "entries")

    changes = stored("entries", f"= {month}")
    known = stored("members", earlier)
    store(member_changes(before, changes), "members")
    new = figure_changes(known, stored("members", f"= {month}"), changes)
    report = stored("report", earlier)
    last = report.agg(F.max(CLOSE)).first()[0]
    report = report.where(F.col(CLOSE) == F.lit(last)).select("year_month_id", *FIGURES).unionByName(new)
    sums = [F.sum(name).cast(EUR_SUM if name == "total_revenue_eur" else "long").alias(name) for name in FIGURES]
    store(report.groupBy("year_month_id").agg(*sums).where("ticket_rows > 0").coalesce(1), "report")  # one row for each month of the calendar


def close_all(spark: SparkSession, root: str, exports: DataFrame, rates: DataFrame) -> None:
    """Close every month with uploads in ``exports``, oldest first. Months closed before are closed again."""
    months = [row[0] for row in exports.select(F.trunc("uploaded_at", "month").alias("month")).where("month is not null").distinct().orderBy("month").collect()]
    for start in months:
        end = (start.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        at = F.col("uploaded_at")
        uploads = exports.where((at >= F.lit(start).cast("timestamp")) & (at < F.lit(end).cast("timestamp")))
        close_month(spark, root, start.year * 100 + start.month, uploads, rates)


def closed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every closed version of the report; sums without values are null."""
    report = spark.read.schema(REPORT).parquet(os.path.join(root, "report"))
    return report.select(
        CLOSE, "year_month_id", "total_bookings", "total_tickets", F.when(F.col("priced_tickets") > 0, F.col("total_revenue_eur")).alias("total_revenue_eur"),
        F.nullif("unique_passengers", F.lit(0)).alias("unique_passengers"), F.nullif("unique_segments", F.lit(0)).alias("unique_segments"))
