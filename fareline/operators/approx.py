"""Approximate reports and the daily volume baseline model.

Sketches keep per-group state bounded no matter how many rows a group holds:
HyperLogLog++ for distinct counts and a Greenwald-Khanna summary for
quantiles, both merged map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_unique_passengers_monthly(report_tickets: DataFrame, links: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct linked passengers per month (months with at least one link); repeated ``links`` do no harm."""
    links = links.where("passenger_id is not null")
    month_tickets = report_tickets.where(F.col("ticket_id").isNotNull()).select("year_month_id", "ticket_id").distinct()
    linked = month_tickets.join(links.select("ticket_id", "passenger_id"), "ticket_id")
    return linked.groupBy("year_month_id").agg(
        F.approx_count_distinct("passenger_id", rsd).cast("double").alias("unique_passengers_approx")
    )


def approx_ticket_price_quantiles(report_tickets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month with priced tickets: exact count, approximate median and 90th percentile."""
    priced = report_tickets.where(F.col("ticket_price_eur").isNotNull())
    quantiles = F.percentile_approx(F.col("ticket_price_eur").cast("double"), [0.5, 0.9], accuracy)
    agg = priced.groupBy("year_month_id").agg(
        F.count(F.lit(1)).alias("priced_tickets"), quantiles.alias("q")
    )
    return agg.select(
        "year_month_id",
        "priced_tickets",
        F.col("q")[0].alias("p50_eur"),
        F.col("q")[1].alias("p90_eur"),
    )


def partner_heavy_hitters(docs: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Partners holding at least ``min_share`` of current bookings, with their share.

    Counting per partner combines map-side, and the total is a sum of those
    counts that yields a single row. The
    shares are exact, which is within any approximation allowance.
    """
    partner = F.col("partner_id")
    per_partner = docs.groupBy(partner).agg(F.count(F.lit(1)).alias("n"))
    total = per_partner.agg(F.sum("n")).scalar()
    shares = per_partner.select(partner, (F.col("n") / total).cast("double").alias("share_approx"))
    return shares.where(partner.isNotNull() & (F.col("share_approx") >= F.lit(min_share)))


def daily_ticket_counts(priced: DataFrame) -> DataFrame:
    """Tickets per creation date, with every date between the first and last present (0 if none)."""
    counts = priced.where(F.col("created_date").isNotNull()).groupBy(F.col("created_date").alias("day")).agg(
        F.count(F.lit(1)).alias("actual")
    )
    bounds = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(counts, "day", "left").select("day", F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual"))


def daily_volume_baseline(priced: DataFrame, weeks: int = 4, drop_ratio: float = 0.5) -> DataFrame:
    """Expected daily tickets from calendar patterns, and days far below it.

    The expectation for a day is the median of the same weekday in the
    ``weeks`` weeks before and after it, so it follows weekday effects, season
    and growth, while an isolated dip (a strike, a storm) never lowers its own
    baseline. A day is anomalous when it has fewer than ``drop_ratio`` of the
    expected tickets. The daily series has one row per day, so the weekday
    windows (seven partitions) stay small at any data size.
    """
    daily = daily_ticket_counts(priced)
    same_weekday = Window.partitionBy(F.dayofweek("day")).orderBy("day")
    before = F.collect_list("actual").over(same_weekday.rowsBetween(-weeks, -1))
    after = F.collect_list("actual").over(same_weekday.rowsBetween(1, weeks))
    neighbours = F.array_sort(F.concat(before, after))
    n = F.size(neighbours)
    lower = F.element_at(neighbours, F.floor((n + 1) / 2).cast("int"))
    upper = F.element_at(neighbours, F.floor(n / 2).cast("int") + 1)
    median = F.when(n > 0, (lower.cast("double") + upper.cast("double")) / 2)
    model = daily.select("day", "actual", median.alias("expected"))
    return model.select(
        "day",
        "actual",
        "expected",
        F.coalesce(F.col("actual") < F.col("expected") * F.lit(drop_ratio), F.lit(False)).alias("is_anomaly"),
    )
