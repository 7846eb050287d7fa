"""What a ticket should cost, learnt from its own journey and passengers.

The logarithm of the EUR price is fitted by linear regression to the numbers of passengers and
segments and to the mix of travel modes. It is learnt from tickets that had an exchange
rate; neither currency nor rate is an input. The expected price is the mean price of
such tickets: the fitted value times the mean of the prices' ratios to their fitted values.
Spark adds up one small matrix, so learning is one pass over the tickets however many there are.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.functions import json_fields as J
from fareline.operators.pricing import priced_tickets
from fareline.operators.quality import TRAVEL_MODES
from fareline.session import checkpoint_root

#: A ticket is an outlier beyond this multiple of its expected price.
OUTLIER_FACTOR = 4


def journey_tickets(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Tickets priced above 0 with the modes of their own segments and the number of their passengers."""
    def with_modes(ticket: Column, source: Column) -> Column:
        return ticket.withField("modes", F.transform(J.elements(source, "$.segments"), lambda s: F.lower(J.text(s, "$.travelmode"))))

    docs = docs.withColumn("tickets", F.zip_with("tickets", J.elements(F.col("doc"), "$.tickets"), with_modes))
    tickets = priced_tickets(docs, rates, keep_document=True).where("ticket_price_eur > 0")
    count = lambda ids: F.greatest(F.coalesce(F.size(ids), F.lit(0)), F.lit(1))
    modes = F.coalesce("t.modes", F.array().cast("array<string>"))
    return tickets.select("booking_id", "ticket_id", "ticket_price_eur", "rate_found", modes.alias("modes"), count("t.passenger_ids").alias("passengers"))


def features() -> Column:
    """Logarithms of the numbers of passengers and segments, the share of each mode and the products of two shares."""
    segments = F.greatest(F.size("modes"), F.lit(1))
    shares = [F.size(F.filter("modes", lambda m: m == mode)) / segments for mode in TRAVEL_MODES]
    mixed = [a * b for k, a in enumerate(shares) for b in shares[:k]]
    return array_to_vector(F.array(F.log("passengers"), F.log(segments), *shares, *mixed))


def price_outliers(tickets: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Each ticket with its expected price, and whether it costs more than ``factor`` times as much.

    With too few tickets to learn from, the mean price is expected.
    """
    checkpoint_root(tickets.sparkSession)
    rows = tickets.select("*", features().alias("features"), F.log(F.col("ticket_price_eur").cast("double")).alias("log_price")).checkpoint()
    known = rows.where("rate_found")
    if known.isEmpty():
        known = rows
    if rows.isEmpty():
        return rows.select("booking_id", "ticket_id", "ticket_price_eur", F.lit(0.0).alias("expected_price_eur"), F.lit(False).alias("is_outlier"))
    model = LinearRegression(labelCol="log_price", solver="normal", regParam=1e-4).fit(known)
    ratio = model.transform(known).agg(F.avg(F.exp(F.col("log_price") - F.col("prediction")))).first()[0]
    expected = F.exp("prediction") * ratio
    return model.transform(rows).select(
        "booking_id", "ticket_id", "ticket_price_eur", expected.alias("expected_price_eur"),
        (F.col("ticket_price_eur").cast("double") > factor * expected).alias("is_outlier"),
    )
