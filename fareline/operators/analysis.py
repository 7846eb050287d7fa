"""Analytical reports on top of the priced tickets and their links.

Reports group by (month, dimension) with map-side partial aggregation, so the
hot partner that carries a tenth of all bookings is reduced inside each input
task before its rows are shuffled. Lookups that grow with the data (links,
master records, cancellations) are joined after being reduced to distinct
keys; the disruption calendar, fixed at one row per day, is reduced to
distinct days and left to the planner's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.functions import money
from fareline.operators import documents, reporting, star
from fareline.schemas import EUR, EUR_SUM, MEAN

PIVOT_TYPES = ["adult", "child", "infant"]


def _revenue(column: str = "ticket_price_eur"):
    return F.sum(column).cast(EUR_SUM)


def top_partners_monthly(report_tickets: DataFrame, top: int = 10) -> DataFrame:
    """Per month, the ``top`` partners by EUR revenue (ties by partner id)."""
    per_partner = report_tickets.where(F.col("partner_id").isNotNull()).groupBy("year_month_id", "partner_id").agg(
        F.coalesce(_revenue(), F.lit(0).cast(EUR_SUM)).alias("revenue_eur")
    )
    order = Window.partitionBy("year_month_id").orderBy(F.col("revenue_eur").desc(), F.col("partner_id").asc())
    return (
        per_partner.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .select("year_month_id", "rank", "partner_id", "revenue_eur")
    )


def monthly_bookings_revenue(report_tickets: DataFrame) -> DataFrame:
    """Per month: distinct bookings and summed EUR revenue (NULL if no priced ticket)."""
    return report_tickets.groupBy("year_month_id").agg(
        F.count_distinct("booking_id").alias("bookings"), _revenue().alias("revenue_eur")
    )


def year_over_year(monthly: DataFrame, measures: tuple[str, ...] = ("bookings", "revenue_eur")) -> DataFrame:
    """Each month against the same calendar month one year earlier (``year_month_id - 100``)."""
    prior = monthly.select(
        (F.col("year_month_id") + 100).alias("year_month_id"), *[F.col(m).alias(f"prior_{m}") for m in measures]
    )
    joined = monthly.join(prior, "year_month_id", "left")
    return joined.select(
        "year_month_id",
        *measures,
        *[f"prior_{m}" for m in measures],
        *[money.ratio(F.col(m), F.col(f"prior_{m}")).alias(f"{m.replace('_eur', '')}_ratio") for m in measures],
    )


def year_over_year_monthly(report_tickets: DataFrame) -> DataFrame:
    return year_over_year(monthly_bookings_revenue(report_tickets))


def price_spike_excluding(report_tickets: DataFrame, excluded_days: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Monthly mean prices scored against a baseline without tickets created on excluded days."""
    days = excluded_days.select(F.col("day").alias("created_date")).distinct().withColumn("excluded", F.lit(True))
    flagged = report_tickets.join(days, "created_date", "left").withColumn(
        "excluded", F.coalesce(F.col("excluded"), F.lit(False))
    )
    baseline_price = F.when(~F.col("excluded"), F.col("ticket_price_eur"))
    monthly = flagged.groupBy("year_month_id").agg(
        F.try_divide(F.sum("ticket_price_eur").cast("double"), F.count("ticket_price_eur").cast("double")).alias(
            "monthly_avg_price"
        ),
        F.try_divide(F.sum(baseline_price).cast("double"), F.count(baseline_price).cast("double")).alias("baseline_avg"),
    )
    everything = Window.partitionBy()
    mean = F.avg("baseline_avg").over(everything)
    stddev = F.stddev_samp("baseline_avg").over(everything)
    scored = monthly.select(
        "year_month_id",
        "monthly_avg_price",
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
    ).withColumn(
        "z_score",
        F.when(
            F.col("baseline_stddev").isNotNull() & (F.col("baseline_stddev") != 0),
            (F.col("monthly_avg_price") - F.col("baseline_mean")) / F.col("baseline_stddev"),
        ),
    )
    return scored.withColumn("is_spike", F.coalesce(F.col("z_score") > F.lit(threshold), F.lit(False)))


def revenue_per_passenger(report_tickets: DataFrame, plinks: DataFrame) -> DataFrame:
    """Monthly EUR revenue over distinct linked passengers, exact to nine places."""
    revenue = report_tickets.groupBy("year_month_id").agg(_revenue().alias("total_revenue_eur"))
    pairs = reporting.booking_passenger_pairs(report_tickets, plinks)
    passengers = reporting.monthly_unique_passengers(pairs)
    joined = revenue.join(passengers, "year_month_id", "left")
    return joined.select(
        "year_month_id",
        "total_revenue_eur",
        F.col("unique_passengers").cast("long").alias("unique_passengers"),
        money.exact_mean(F.col("total_revenue_eur"), F.col("unique_passengers")).alias("revenue_per_passenger"),
    )


def cancellation_metrics(report_tickets: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Monthly share of cancelled bookings and revenue net of them."""
    cancelled = cancellations.select("booking_id").distinct().withColumn("cancelled", F.lit(True))
    per_booking = report_tickets.groupBy("year_month_id", "booking_id").agg(_revenue().alias("revenue"))
    flagged = per_booking.join(cancelled, "booking_id", "left").withColumn(
        "cancelled", F.coalesce(F.col("cancelled"), F.lit(False))
    )
    zero = F.lit(0).cast(EUR_SUM)
    agg = flagged.groupBy("year_month_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        F.count_if("cancelled").alias("cancelled_bookings"),
        F.coalesce(F.sum("revenue").cast(EUR_SUM), zero).alias("total_revenue_eur"),
        F.coalesce(F.sum(F.when(~F.col("cancelled"), F.col("revenue"))).cast(EUR_SUM), zero).alias("net_revenue_eur"),
    )
    return agg.select(
        "year_month_id",
        "total_bookings",
        "cancelled_bookings",
        money.ratio(F.col("cancelled_bookings"), F.col("total_bookings")).alias("cancellation_rate"),
        "total_revenue_eur",
        "net_revenue_eur",
    )


def passenger_type_price_pivot(report_tickets: DataFrame, plinks: DataFrame, master: DataFrame, types=PIVOT_TYPES) -> DataFrame:
    """Mean link-weighted EUR price per month with one column per passenger type."""
    weighted = reporting.link_weighted_prices(report_tickets, plinks, master)
    means = weighted.select(
        "year_month_id",
        "passenger_type",
        money.exact_mean(F.col("weighted_sum"), F.col("weighted_count")).alias("avg_price"),
    )
    return means.groupBy("year_month_id").agg(
        *[
            F.max(F.when(F.col("passenger_type") == F.lit(t), F.col("avg_price"))).cast(MEAN).alias(f"{t}_avg_price")
            for t in types
        ]
    )


def revenue_shares(priced_with_members: DataFrame, member: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split each ticket's EUR price in whole cents over its distinct members.

    Each of ``n`` members gets ``floor(c / n)`` of the ``c`` cents and the
    members with the lowest ids one cent more, so the shares add up to the
    price. Everything happens inside the ticket's own row; nothing is shuffled.
    """
    members = F.col("members")
    cents = (F.col("ticket_price_eur") * 100).cast("decimal(38,0)")
    n = F.size(members).cast("decimal(38,0)")
    extra = F.pmod(cents, n)
    base = ((cents - extra) / n).cast("decimal(38,0)")
    rows = priced_with_members.where(F.col("ticket_price_eur").isNotNull() & (F.size(members) > 0)).select(
        "booking_id",
        "ticket_id",
        *keep,
        F.posexplode(members).alias("position", member),
        base.alias("base"),
        extra.alias("extra"),
    )
    share_cents = F.col("base") + F.when(F.col("position") < F.col("extra"), F.lit(1)).otherwise(F.lit(0))
    return rows.select(
        "booking_id",
        "ticket_id",
        member,
        (share_cents.cast("decimal(38,0)") / F.lit(100)).cast(EUR).alias("share_eur"),
        *keep,
    )


def member_ids(ids: str):
    """Distinct non-NULL ids of a ticket's own member list (e.g. ``t.passenger_ids``), in code-point order."""
    listed = F.coalesce(F.col(ids), F.array().cast("array<string>"))
    return F.array_sort(F.array_distinct(F.filter(listed, lambda x: x.isNotNull())))


def partner_monthly_revenue(report_tickets: DataFrame) -> DataFrame:
    """Bookings, tickets and EUR revenue per partner (NULL is a group) and month."""
    return report_tickets.groupBy("partner_id", "year_month_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count("ticket_id").alias("tickets"),
        _revenue().alias("revenue_eur"),
    )


def tickets_on_default_rate(priced: DataFrame) -> DataFrame:
    """Tickets that found no exchange rate, by creation month and upper-cased currency."""
    unmatched = priced.where(~F.col("rate_found"))
    return unmatched.groupBy(
        J.month_key(F.col("created_date")).alias("year_month_id"), F.upper(F.col("ticket_currency")).alias("currency")
    ).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ticket_price").cast("decimal(38,9)").alias("original_price_sum"),
    )


def segment_modes(segment_entries: DataFrame) -> DataFrame:
    """Master travel mode per non-NULL segment id: the greatest non-NULL mode."""
    return (
        segment_entries.where(F.col("segment_id").isNotNull())
        .groupBy("segment_id")
        .agg(F.max("travel_mode").alias("travel_mode"))
    )


def travel_mode_monthly_volume(report_tickets: DataFrame, slinks: DataFrame, modes: DataFrame) -> DataFrame:
    """Distinct tickets and segments per month and master travel mode."""
    month_tickets = report_tickets.where(F.col("ticket_id").isNotNull()).select("year_month_id", "ticket_id").distinct()
    linked = month_tickets.join(slinks, "ticket_id").join(modes, "segment_id")
    return linked.groupBy("year_month_id", "travel_mode").agg(
        F.count_distinct("ticket_id").alias("tickets"),
        F.count_distinct("segment_id").alias("segments"),
    )


def currency_exposure_monthly(report_tickets: DataFrame) -> DataFrame:
    """Per creation month and upper-cased ticket currency: volume, original and EUR amounts.

    ``default_rate_tickets`` counts the tickets converted at the default rate
    of 1, whose EUR amount is really an amount in the original currency.
    """
    return report_tickets.groupBy("year_month_id", F.upper(F.col("ticket_currency")).alias("currency")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("ticket_price").cast("decimal(38,9)").alias("original_amount"),
        _revenue().alias("revenue_eur"),
        F.count_if(~F.col("rate_found")).alias("default_rate_tickets"),
    )


def carrier_monthly_revenue(report_tickets_with_members: DataFrame, segment_entries: DataFrame) -> DataFrame:
    """EUR revenue per creation month and master carrier, from tickets' even segment shares.

    Each calendar ticket's EUR price is split over its distinct segments, so
    a ticket adds its price exactly once across carriers. The master carrier
    of a segment id is its greatest carrier name; segments without a
    booking-level entry form the NULL carrier.
    """
    shares = revenue_shares(report_tickets_with_members, "segment_id", keep=("ticket_position", "year_month_id"))
    carriers = (
        segment_entries.where(F.col("segment_id").isNotNull())
        .groupBy("segment_id")
        .agg(F.max("carrier_name").alias("carrier_name"))
    )
    shares = shares.join(carriers, "segment_id", "left")
    return shares.groupBy("year_month_id", "carrier_name").agg(
        F.count_distinct("booking_id", "ticket_position").alias("tickets"),
        F.sum("share_eur").cast("decimal(38,2)").alias("revenue_eur"),
    )


def booking_lead_time_monthly(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Days from booking creation to the earliest booking-level departure, per creation month.

    Only bookings created inside the calendar with at least one departure time
    that is valid text count; invalid times are left out here rather than
    failing the report. A departure before creation gives a negative lead.
    The median is a quantile sketch (rank error at most n / ``accuracy``).
    """
    first_departure = (
        documents.booking_segment_entries(docs)
        .select("booking_id", J.lenient_timestamp(F.col("departure_text")).alias("departure"))
        .groupBy("booking_id")
        .agg(F.min("departure").alias("first_departure"))
    )
    created = docs.select("booking_id", F.to_date("created_at_timestamp").alias("created_date")).where(
        star.in_calendar(F.col("created_date"))
    )
    leads = created.join(first_departure, "booking_id").where(F.col("first_departure").isNotNull()).select(
        J.month_key(F.col("created_date")).alias("year_month_id"),
        F.datediff(F.to_date("first_departure"), F.col("created_date")).alias("lead_days"),
    )
    return leads.groupBy("year_month_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg(F.col("lead_days").cast("double")).alias("avg_lead_days"),
        F.min("lead_days").cast("long").alias("min_lead_days"),
        F.max("lead_days").cast("long").alias("max_lead_days"),
        F.percentile_approx("lead_days", 0.5, accuracy).cast("long").alias("p50_lead_days"),
    )


def booking_lead_time_by_mode(docs: DataFrame, percents: tuple[int, ...] = (25, 50, 90)) -> DataFrame:
    """Distribution of the days from creation to first departure, per creation month and master mode of the first segment.

    Of segments that depart together the one with the least id is first, one
    without an id last. The quantiles are exact: leads are whole days, so each
    group is summed to one row per day before they are taken.
    """
    def departure(s: Column) -> Column:
        time = J.strict_timestamp(s["departure_text"], "departuredatetime")
        return F.struct(time.alias("time"), s["segment_id"].isNull().alias("unnamed"), s["segment_id"].alias("segment_id"))

    readable = F.filter("segments", lambda s: J.require_datetime(s["arrival_text"], "arrivaldatetime"))
    first = F.array_min(F.filter(F.transform(readable, departure), lambda s: s["time"].isNotNull()))
    # The departure is read whatever the creation date, so that an unreadable time stops the job in any booking.
    day = F.when(first.isNotNull(), F.to_date("created_at_timestamp"))
    created = docs.select(day.alias("created_date"), first.alias("first")).where(star.in_calendar(F.col("created_date")))
    leads = created.select(
        J.month_key(F.col("created_date")).alias("year_month_id"), F.col("first.segment_id").alias("segment_id"),
        F.datediff(F.to_date("first.time"), F.col("created_date")).cast("long").alias("lead"),
    ).groupBy("year_month_id", "segment_id", "lead").agg(F.count(F.lit(1)).alias("n"))
    modes = segment_modes(documents.booking_segment_entries(docs))
    leads = leads.join(modes, "segment_id", "left").groupBy("year_month_id", "travel_mode", "lead").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("year_month_id", "travel_mode")
    leads = leads.withColumn("of", F.sum("n").over(group)).withColumn("reached", F.sum("n").over(group.orderBy("lead")))
    return leads.groupBy("year_month_id", "travel_mode").agg(
        F.sum("n").alias("bookings"),
        (F.sum(F.col("lead") * F.col("n")) / F.sum("n")).alias("mean_days"),
        F.min("lead").alias("min_days"),
        *[F.min(F.when(F.col("reached") * 100 >= F.col("of") * q, F.col("lead"))).alias(f"p{q}_days") for q in percents],
        F.max("lead").alias("max_days"),
    )


def cancellation_rate_on_disrupted_days(docs: DataFrame, cancellations: DataFrame, disruption_days: DataFrame) -> DataFrame:
    """Ticketed bookings and cancelled ones per creation month, apart for disrupted and other creation days."""
    created = docs.where(F.size("tickets") > 0).select("booking_id", F.to_date("created_at_timestamp").alias("created_date"))
    days = disruption_days.select(F.col("day").alias("created_date")).distinct().withColumn("disrupted", F.lit(True))
    notices = cancellations.select("booking_id").distinct().withColumn("cancelled", F.lit(True))
    flagged = created.where(star.in_calendar(F.col("created_date"))).join(days, "created_date", "left").join(notices, "booking_id", "left")
    disrupted, cancelled = (F.coalesce(name, F.lit(False)) for name in ("disrupted", "cancelled"))
    counts = flagged.groupBy(J.month_key(F.col("created_date")).alias("year_month_id")).agg(
        F.count_if(disrupted).alias("disrupted_bookings"), F.count_if(disrupted & cancelled).alias("disrupted_cancelled"),
        F.count_if(~disrupted).alias("other_bookings"), F.count_if(~disrupted & cancelled).alias("other_cancelled"),
    )
    return counts.select("year_month_id", *[
        column for kind in ("disrupted", "other") for column in (
            f"{kind}_bookings", f"{kind}_cancelled", F.try_divide(f"{kind}_cancelled", f"{kind}_bookings").alias(f"{kind}_rate"),
        )
    ])


def restated_measures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two versions of a monthly report side by side: one row per month and measure, NULL where a version lacks it."""
    def measures(report: DataFrame, value: str) -> DataFrame:
        names = [name for name in report.columns if name != "year_month_id"]
        typed = report.select("year_month_id", *[F.col(name).cast("decimal(38,9)").alias(name) for name in names])
        return typed.unpivot("year_month_id", names, "measure", value)

    joined = measures(before, "value_before").join(measures(after, "value_after"), ["year_month_id", "measure"], "full")
    return joined.withColumn("difference", (F.col("value_after") - F.col("value_before")).cast("decimal(38,9)"))
