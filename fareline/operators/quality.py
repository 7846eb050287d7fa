"""Data-quality checks. Each returns its violations; no rows means the check passes.

The generic checks (unique, not null, references, unique combination,
accepted values, range) work on any DataFrame. The business and time-aware
checks work on the models. Violations stay distributed; only a count ever
reaches the driver (see ``fareline.plans.audit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.operators import documents

# Accepted values of the categorical fields.
PASSENGER_TYPES = ["adult", "child", "infant"]
TRAVEL_MODES = ["flight", "bus", "ferry", "train"]


def check_unique(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Non-NULL values of ``column`` that occur on more than one row, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_references(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``key`` of the parent.

    The parent keys are reduced to distinct values before the anti join, so a
    repeated key costs nothing extra.
    """
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_ref_key")).distinct()
    candidates = child.where(F.col(column).isNotNull())
    return candidates.join(keys, candidates[column] == keys["_ref_key"], "left_anti")


def check_unique_combination(df: DataFrame, columns: list[str], count_name: str = "rows") -> DataFrame:
    """Column tuples that repeat; NULLs group together."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``values`` (exact match)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))


def check_range(df: DataFrame, column: str, low=None, high=None) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside the inclusive bounds."""
    c = F.col(column)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    return df.where(c.isNotNull() & bad)


# Model-specific checks ------------------------------------------------------


def duplicate_ticket_ids(tickets: DataFrame) -> DataFrame:
    return check_unique(tickets, "ticket_id")


def tickets_missing_ids(docs: DataFrame) -> DataFrame:
    """Tickets without an id, with their zero-based position in the booking's list."""
    elems = documents.ticket_elements(docs)
    return elems.where(F.col("t.ticket_id").isNull()).select(
        "booking_id", F.col("ticket_position").cast("long").alias("ticket_position")
    )


def orphan_links(links: DataFrame, member: str, known: DataFrame) -> DataFrame:
    """Links whose non-NULL member id appears in no booking-level list."""
    return check_references(links, member, known, member).select("booking_id", "ticket_id", member)


def duplicate_bridge_pairs(ticket_passengers: DataFrame) -> DataFrame:
    return check_unique_combination(ticket_passengers.select("ticket_id", "passenger_id"), ["ticket_id", "passenger_id"])


def bookings_without_passenger(docs: DataFrame, tickets: DataFrame, ticket_passengers: DataFrame) -> DataFrame:
    """Current bookings none of whose ticket ids carries a non-NULL linked passenger.

    Links meet tickets by ticket id alone. Both sides are reduced to distinct
    ids before the join, so repeated ids do not multiply rows.
    """
    linked_tickets = ticket_passengers.where(
        F.col("ticket_id").isNotNull() & F.col("passenger_id").isNotNull()
    ).select("ticket_id").distinct()
    booking_tickets = tickets.where(F.col("ticket_id").isNotNull()).select("booking_id", "ticket_id").distinct()
    covered = booking_tickets.join(linked_tickets, "ticket_id").select("booking_id").distinct()
    return docs.select("booking_id").join(covered, "booking_id", "left_anti")


def monthly_average_prices(report_tickets: DataFrame) -> DataFrame:
    """Mean of the non-NULL EUR prices per month, as a double (NULL if none)."""
    return report_tickets.groupBy("year_month_id").agg(
        F.try_divide(F.sum("ticket_price_eur").cast("double"), F.count("ticket_price_eur").cast("double")).alias(
            "monthly_avg_price"
        )
    )


def price_spike_scores(report_tickets: DataFrame) -> DataFrame:
    """Every month's mean price with its z-score against all months (tested month included).

    The window has no partition key on purpose: its input is one row per
    month, a size fixed by the calendar.
    """
    monthly = monthly_average_prices(report_tickets)
    everything = Window.partitionBy()
    mean = F.avg("monthly_avg_price").over(everything)
    stddev = F.stddev_samp("monthly_avg_price").over(everything)
    latest = F.max("year_month_id").over(everything)
    return monthly.select(
        "year_month_id",
        "monthly_avg_price",
        mean.alias("historical_mean"),
        stddev.alias("historical_stddev"),
        F.when(stddev > 0, (F.col("monthly_avg_price") - mean) / stddev).alias("z_score"),
        (F.col("year_month_id") == latest).alias("is_latest"),
    )


def monthly_price_spike(report_tickets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """The latest month if its z-score exceeds ``threshold``; no rows otherwise."""
    scores = price_spike_scores(report_tickets)
    return scores.where(
        F.col("is_latest") & (F.col("historical_stddev") > 0) & (F.col("z_score") > F.lit(threshold))
    ).select("year_month_id", "monthly_avg_price", "z_score")


def daily_ticket_volume(tickets: DataFrame, preceding: int = 8) -> DataFrame:
    """Per upload date with tickets: the count of ticket ids and the mean of the previous rows.

    One row per date; the unpartitioned window runs over a series whose length
    is the number of upload days.
    """
    daily = tickets.groupBy(F.col("uploaded_at_date").alias("ticket_date")).agg(
        F.count("ticket_id").alias("daily_count")
    )
    frame = Window.orderBy("ticket_date").rowsBetween(-preceding, -1)
    latest = F.max("ticket_date").over(Window.partitionBy())
    return daily.select(
        "ticket_date",
        "daily_count",
        F.avg(F.col("daily_count").cast("double")).over(frame).alias("avg_7_day_volume"),
        (F.col("ticket_date") == latest).alias("is_latest"),
    )


def ticket_volume_drop(tickets: DataFrame, preceding: int = 8, ratio: float = 0.5) -> DataFrame:
    """The latest upload date if its count fell below ``ratio`` times the trailing mean."""
    series = daily_ticket_volume(tickets, preceding)
    return series.where(
        F.col("is_latest") & (F.col("daily_count") < F.col("avg_7_day_volume") * F.lit(ratio))
    ).select("ticket_date", "daily_count", "avg_7_day_volume")


def unexpected_category_values(passengers: DataFrame, segments: DataFrame) -> DataFrame:
    """Passenger types and travel modes outside their accepted sets, with occurrence counts."""
    bad_types = check_accepted_values(passengers, "passenger_type", PASSENGER_TYPES).select(
        F.lit("passenger_type").alias("field"), F.col("passenger_type").alias("value")
    )
    bad_modes = check_accepted_values(segments, "travel_mode", TRAVEL_MODES).select(
        F.lit("travel_mode").alias("field"), F.col("travel_mode").alias("value")
    )
    return bad_types.unionByName(bad_modes).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def negative_ticket_prices(tickets: DataFrame) -> DataFrame:
    return check_range(tickets, "ticket_price", low=0).select("booking_id", "ticket_id", "ticket_price")
