"""The learnt ticket price: accuracy on real-sized tables, and independence from currency and rate."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablesets import data_dir
from fareline.jobs.context import BookingData
from fareline.operators import price_model


def test_expected_prices_are_close_and_unconverted_amounts_stand_out(spark):
    data = BookingData(spark, data_dir("sf0.1"))
    tickets = price_model.journey_tickets(data.docs, data.rates)
    found = price_model.price_outliers(tickets)
    assert found.count() == tickets.count()
    facts = data.priced.where("ticket_price_eur > 0").groupBy("booking_id", "ticket_id").agg(
        F.first("rate_found").alias("rate_found"), F.upper(F.trim(F.first("ticket_currency"))).alias("currency"), F.count("*").alias("n")).where("n = 1")
    rows = found.join(facts, ["booking_id", "ticket_id"])
    error = F.abs(F.col("expected_price_eur") - F.col("ticket_price_eur")) / F.col("ticket_price_eur")
    rated = rows.where("rate_found").agg(F.avg(F.col("is_outlier").cast("int")), F.median(error), F.min("expected_price_eur")).first()
    assert rated[0] <= 0.01 and rated[1] <= 0.5 and rated[2] > 0
    foreign = rows.where("not rate_found and currency in ('JPY', 'CZK')").agg(F.count("*"), F.avg(F.col("is_outlier").cast("int"))).first()
    assert foreign[0] >= 20 and foreign[1] >= 0.8


@pytest.mark.parametrize("count", [0, 1, 40])
def test_few_tickets_and_equal_journeys(spark, count):
    """Invented tickets: those with the same journey are expected to cost the same, whatever was paid."""
    schema = "booking_id string, ticket_id string, ticket_price_eur decimal(21,2), rate_found boolean, modes array<string>, passengers int"
    rows = spark.createDataFrame([("b", None, 100 + k % 2, k > 0, ["train", None], 1) for k in range(count)], schema.replace("decimal(21,2)", "int"))
    rows = rows.withColumn("ticket_price_eur", F.col("ticket_price_eur").cast("decimal(21,2)"))
    found = price_model.price_outliers(rows).collect()
    assert len(found) == count and len({round(r.expected_price_eur, 6) for r in found}) <= 1
    assert all(90 < r.expected_price_eur < 110 and not r.is_outlier for r in found)
