"""Partner settlement from the header history: reassigned bookings and commission statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators import star
from fareline.schemas import EUR_SUM


def booking_revenue(priced: DataFrame) -> DataFrame:
    """``of_booking, revenue``: the sum of a booking's known ticket prices, 0 without any."""
    return priced.groupBy(F.col("booking_id").alias("of_booking")).agg(F.coalesce(F.sum("ticket_price_eur"), F.lit(0)).cast(EUR_SUM).alias("revenue"))


def reassignments(history: DataFrame) -> DataFrame:
    """``booking_id, lost_by, gained_by`` wherever a version names another partner than the one before it."""
    order = Window.partitionBy("booking_id").orderBy("valid_from", "version_id")
    versions = history.select(
        "booking_id", F.lag("partner_id").over(order).alias("lost_by"), F.col("partner_id").alias("gained_by"), F.row_number().over(order).alias("version"))
    return versions.where((F.col("version") > 1) & ~F.col("lost_by").eqNullSafe(F.col("gained_by"))).drop("version")


def partner_reassignments(history: DataFrame, priced: DataFrame) -> DataFrame:
    """Bookings and revenue that each partner gained and lost; a missing partner is a group of its own."""
    moved = reassignments(history).join(booking_revenue(priced), F.col("booking_id") == F.col("of_booking"), "left")
    revenue = F.coalesce("revenue", F.lit(0).cast(EUR_SUM))
    sides = F.array(F.struct(F.col("gained_by").alias("partner_id"), F.lit(True).alias("gain")), F.struct(F.col("lost_by").alias("partner_id"), F.lit(False).alias("gain")))
    sides = moved.select(revenue.alias("revenue"), F.explode(sides).alias("s")).select("s.partner_id", "s.gain", "revenue")
    return _both(sides, "gain", "partner_id", names=("gained", "lost", "revenue_gained_eur", "revenue_lost_eur"))


def _both(rows: DataFrame, flag: str, *keys: str, names: tuple[str, str, str, str]) -> DataFrame:
    """Counts and sums of ``revenue``, apart for rows with and without ``flag``."""
    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0)).cast(EUR_SUM)

    yes = F.col(flag)
    values = F.count_if(yes), F.count_if(~yes), total(yes), total(~yes)
    return rows.groupBy(*keys).agg(*[value.alias(name) for value, name in zip(values, names)])


def partner_at(versions: DataFrame, events: DataFrame, times: list[str]) -> DataFrame:
    """``events`` with ``<time>_partner``, the partner in force at each of their ``times``.

    That is the partner of the last version valid from then or earlier, before all
    versions that of the first one, and without versions the event's own ``partner_id``.
    ``events`` has one row for each booking, so the join gives no more rows than there are versions and bookings.
    """
    version = F.struct("valid_from", "version_id", F.col("version_partner").alias("partner"))
    versions = versions.select(F.col("booking_id").alias("of_booking"), "valid_from", "version_id", F.col("partner_id").alias("version_partner"))
    joined = events.join(versions, F.col("booking_id") == F.col("of_booking"), "left")
    in_force = [F.max(F.when(F.col("valid_from") <= F.col(time), version)).alias(f"_{time}") for time in times]
    found = joined.groupBy(*events.columns).agg(F.min(F.when(F.col("valid_from").isNotNull(), version)).alias("_first"), *in_force)

    def partner(time: str) -> Column:
        last, first = F.col(f"_{time}"), F.col("_first")
        return F.when(last.isNotNull(), last["partner"]).when(first.isNotNull(), first["partner"]).otherwise(F.col("partner_id")).alias(f"{time}_partner")

    return found.select(*events.columns, *map(partner, times))


def commission_statement(docs: DataFrame, priced: DataFrame, history: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Revenue credited to the partner at the time of sale, and charged back to the one at the time of cancellation."""
    sold = docs.where(star.in_calendar(F.to_date("created_at_timestamp"))).select("booking_id", "partner_id", F.col("created_at_timestamp").alias("sold_at"))
    sold = sold.join(booking_revenue(priced), F.col("booking_id") == F.col("of_booking")).drop("of_booking")
    notices = cancellations.groupBy(F.col("booking_id").alias("of_booking")).agg(F.min("cancelled_at").alias("cancelled_at"))
    events = sold.join(notices, F.col("booking_id") == F.col("of_booking"), "left").drop("of_booking")
    events = partner_at(history, events, ["sold_at", "cancelled_at"])
    sides = F.array(*[
        F.struct(F.col(time).alias("at"), F.col(f"{time}_partner").alias("partner_id"), F.lit(time == "sold_at").alias("sale")) for time in ("sold_at", "cancelled_at")])
    rows = events.select("revenue", F.explode(sides).alias("s")).where("s.at is not null")
    rows = rows.select(J.month_key(F.to_date("s.at")).alias("year_month_id"), "s.partner_id", "s.sale", "revenue")
    found = _both(rows, "sale", "year_month_id", "partner_id", names=("sold_bookings", "cancelled_bookings", "sold_eur", "cancelled_eur"))
    return found.select("year_month_id", "partner_id", "sold_bookings", "sold_eur", "cancelled_bookings", "cancelled_eur")
