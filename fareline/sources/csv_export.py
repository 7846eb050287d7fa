"""The CSV form of a booking export.

The export has a header ``bookingid,raw_json,uploaded_at``. The JSON document
is one quoted field whose inner quotes are doubled, and it may hold commas,
backslashes and line breaks. The reader therefore quotes and escapes with
``"``, reads records that span lines, declares the schema instead of
inferring it, and fails on the first record that does not fit rather than
dropping or nulling it. An unquoted empty field is a missing document; a
quoted empty field is an empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareline.schemas import BOOKING_EXPORTS

# The parser reports an unquoted empty field as ``nullValue`` and a quoted
# empty field as ``emptyValue``; Spark then turns any value equal to
# ``nullValue`` into NULL. A sentinel no export can contain keeps the two apart.
_UNQUOTED_EMPTY = "\u0000fareline-unquoted-empty\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV export files with the declared three-column schema."""
    return spark.read.schema(BOOKING_EXPORTS).options(**CSV_OPTIONS).csv(path)

