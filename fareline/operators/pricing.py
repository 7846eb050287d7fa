"""Exchange rates and EUR pricing of tickets.

A ticket is priced at the rate of its booking's creation date (UTC). The rate
is looked up by currency code ignoring case, but not trimmed, and by exact
date; with no match the rate is 1, so an unknown currency passes through
unconverted (``tickets_on_default_rate`` lists those tickets).

The ticket and its booking header come from the same parsed document, so no
ticket-to-booking join is needed. The rate table is one row per day and
currency, a size fixed by the calendar rather than by booking volume; the
planner broadcasts it while its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffled join
above that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.functions import money
from fareline.operators.documents import ticket_columns, ticket_elements
from fareline.operators.star import in_calendar
from fareline.schemas import EUR_SUM, FX_RATES, RATE


def exchange_rates(rates: DataFrame) -> DataFrame:
    """Typed daily rates into EUR, values unchanged; no day or currency is added."""
    return rates.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FX_RATES.fields])


def rate_lookup(rates: DataFrame) -> DataFrame:
    """``rate_date, rate_currency, eur_rate``: the rate table keyed for the lookup."""
    return rates.select(
        F.col("date").alias("rate_date"),
        F.upper(F.col("from_currency")).alias("rate_currency"),
        F.col("rate").cast(RATE).alias("eur_rate"),
    )


def ticket_header_columns() -> list:
    """Header fields carried on every ticket row."""
    return [F.to_date("created_at_timestamp").alias("created_date"), F.col("partner_id")]


def ticket_rows_with_header(docs: DataFrame) -> DataFrame:
    """Ticket fields plus the creation date and partner of their booking."""
    return ticket_elements(docs, *ticket_header_columns()).select(
        "booking_id",
        "ticket_position",
        *ticket_columns(),
        "created_date",
        "partner_id",
        F.col("uploaded_at").alias("uploaded_at_timestamp"),
        F.to_date("uploaded_at").alias("uploaded_at_date"),
        "t",
    )


def with_rates(tickets: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach ``eur_rate`` (1 when unmatched) and ``rate_found`` to ticket rows."""
    lookup = rate_lookup(rates)
    joined = tickets.join(
        lookup,
        (F.upper(tickets["ticket_currency"]) == lookup["rate_currency"]) & (tickets["created_date"] == lookup["rate_date"]),
        "left",
    )
    return joined.select(
        *[tickets[c] for c in tickets.columns],
        F.col("eur_rate").isNotNull().alias("rate_found"),
        F.coalesce(F.col("eur_rate"), money.default_rate()).alias("eur_rate"),
    )


def priced_tickets(docs: DataFrame, rates: DataFrame, keep_document: bool = False) -> DataFrame:
    """Every ticket with its EUR rate, EUR price and issue-date key.

    Extra columns ``created_date``, ``partner_id``, ``rate_found`` and
    ``ticket_position`` ride along for reports (and the ticket's own variant
    ``t`` when ``keep_document``); ``priced_ticket_table`` drops them.
    """
    rows = ticket_rows_with_header(docs)
    priced = with_rates(rows if keep_document else rows.drop("t"), rates)
    extra = ["t"] if keep_document else []
    return priced.select(
        "ticket_id",
        "booking_id",
        J.date_key(F.col("created_date")).alias("ticket_issue_date_id"),
        "uploaded_at_timestamp",
        "uploaded_at_date",
        "ticket_price",
        "ticket_currency",
        "eur_rate",
        money.to_eur(F.col("ticket_price"), F.col("eur_rate")).alias("ticket_price_eur"),
        "created_date",
        "partner_id",
        "rate_found",
        "ticket_position",
        *extra,
    )


PRICED_TICKET_COLUMNS = [
    "ticket_id",
    "booking_id",
    "ticket_issue_date_id",
    "uploaded_at_timestamp",
    "uploaded_at_date",
    "ticket_price",
    "ticket_currency",
    "eur_rate",
    "ticket_price_eur",
]


def priced_ticket_table(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The intermediate priced-ticket model, with exactly its published columns."""
    return priced_tickets(docs, rates).select(*PRICED_TICKET_COLUMNS)


def default_rate_correction(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """What tickets converted at the default rate were reported at, and by how much their currency's last known rate changes it.

    Here the currency may have spaces around it. The rates of a currency hold until its next one, so a ticket meets one at most.
    """
    tickets = with_rates(ticket_rows_with_header(docs).drop("t"), rates).where("not rate_found and ticket_price is not null")
    tickets = tickets.where(in_calendar(F.col("created_date"))).withColumn("currency", F.upper(F.trim("ticket_currency")))
    following = F.lead("rate_date").over(Window.partitionBy("rate_currency").orderBy("rate_date"))
    known = rate_lookup(rates).select("rate_currency", "rate_date", F.col("eur_rate").alias("last_rate"), following.alias("until"))
    in_force = (F.col("created_date") >= F.col("rate_date")) & (F.col("until").isNull() | (F.col("created_date") < F.col("until")))
    joined = tickets.join(known, (F.col("currency") == F.col("rate_currency")) & in_force, "left")
    reported = money.to_eur(F.col("ticket_price"), money.default_rate())
    correction = money.to_eur(F.col("ticket_price"), F.col("last_rate")) - reported
    return joined.groupBy(J.month_key(F.col("created_date")).alias("year_month_id"), "currency").agg(
        F.count(F.lit(1)).alias("tickets"), F.sum(reported).cast(EUR_SUM).alias("reported_eur"), F.count("last_rate").alias("corrected_tickets"),
        F.coalesce(F.sum(correction), F.lit(0)).cast(EUR_SUM).alias("correction_eur"))
