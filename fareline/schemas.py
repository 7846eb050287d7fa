"""Declared schemas of the input tables. No job infers a schema."""

from pyspark.sql import types as T

BOOKING_EXPORTS = T.StructType([
    T.StructField("bookingid", T.StringType()),
    T.StructField("raw_json", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
])

FX_RATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("rate", T.DecimalType(16, 9)),
])

BOOKING_HISTORY = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("created_at_timestamp", T.TimestampType()),
    T.StructField("updated_at_timestamp", T.TimestampType()),
    T.StructField("user_selected_currency", T.StringType()),
    T.StructField("partner_id", T.StringType()),
    T.StructField("version_id", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])

CANCELLATIONS = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("cancelled_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

DISRUPTION_DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("travel_mode", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("note", T.StringType()),
])

TABLE_SCHEMAS = {
    "booking_exports": BOOKING_EXPORTS,
    "fx_rates": FX_RATES,
    "booking_history": BOOKING_HISTORY,
    "cancellations": CANCELLATIONS,
    "disruption_days": DISRUPTION_DAYS,
}

# Money types: an original price keeps nine decimals, a rate is EUR per unit
# with nine decimals, and a converted price is whole cents.
PRICE = T.DecimalType(21, 9)
RATE = T.DecimalType(16, 9)
EUR = T.DecimalType(21, 2)
EUR_SUM = T.DecimalType(38, 2)
MEAN = T.DecimalType(38, 9)
