"""Column expressions that read fields out of parsed booking documents.

A document is parsed once with ``try_parse_json`` into a VARIANT; unreadable
text gives NULL. Every later lookup works on the binary variant, stays inside
whole-stage code generation and never re-reads the JSON text. Keys are matched
case-sensitively, so ``passengerid`` never stands in for ``passengerId``.

Rules shared by every job:

* a text field returns the string; a JSON number or boolean returns its JSON
  text; an object or array returns NULL;
* an array field returns its elements as variants; a value that is not an
  array, or is missing or NULL, gives NULL (and so no exploded rows); an
  element that is not an object still gives an element whose fields are NULL;
* a price is a JSON number, or text holding a plain decimal numeral (optional
  sign, digits, at most one point), as ``decimal(21,9)``; anything else is NULL;
* a local date-time is text ``yyyy-MM-ddTHH:mm:ss`` naming a real instant,
  read as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareline.schemas import PRICE

# Text form accepted for local date-times.
DATETIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Text accepted as a price: optional sign, digits, at most one decimal point.
NUMERAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_document(text: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text or NULL gives NULL.

    The parser stops at the end of the first value and ignores what follows. So
    the text is read as the first element of a list that ends with the text's own
    hash: only if the hash is found in second place was the whole text one value.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.transform(F.array(listed), lambda both: F.when(
        F.try_variant_get(both, "$[1]", "bigint") == mark, F.try_variant_get(both, "$[0]", "variant")
    ))
    return whole[0]


def with_document(text: Column, fn) -> Column:
    """``fn(doc)`` over the parsed ``text``, parsing it once however often ``fn`` reads it.

    The document is bound to a lambda variable, so Catalyst cannot copy the
    parse into every place ``fn`` refers to it (as it does when a projection
    defining the document is merged into the expressions that use it).
    """
    return F.transform(F.array(parse_document(text)), fn)[0]


def field(doc: Column, path: str) -> Column:
    """The raw variant at ``path`` (``$.key``), or NULL."""
    return F.try_variant_get(doc, path, "variant")


def kind(value: Column) -> Column:
    """Type name of a variant scalar (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>)."""
    return F.schema_of_variant(value)


def text(doc: Column, path: str) -> Column:
    """Text value of a field; numbers and booleans as JSON text, containers NULL."""
    value = field(doc, path)
    return F.when(kind(value).rlike("^(OBJECT|ARRAY)"), F.lit(None).cast("string")).otherwise(
        F.try_variant_get(value, "$", "string")
    )


def any_text(doc: Column, path: str) -> Column:
    """Like ``text``, but an object or array gives its JSON text, so that a strict reader can reject it."""
    return F.try_variant_get(doc, path, "string")


def is_object(value: Column) -> Column:
    """TRUE when the variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def is_present(value: Column) -> Column:
    """TRUE when a looked-up field exists and is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def elements(doc: Column, path: str) -> Column:
    """Elements of an array field as variants; NULL unless the value is an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def price(doc: Column, path: str = "$.bookingPrice") -> Column:
    """A JSON number or plain numeral text as decimal(21,9); otherwise NULL."""
    value = field(doc, path)
    value_kind = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(value_kind.rlike(NUMERIC_KINDS), F.try_variant_get(value, "$", "decimal(21,9)"))
        .when(
            (value_kind == F.lit("STRING")) & as_text.rlike(NUMERAL_SHAPE),
            as_text.try_cast(PRICE),
        )
        .otherwise(F.lit(None).cast(PRICE))
    )


def lenient_timestamp(value: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text naming a real instant as a UTC timestamp; else NULL."""
    return F.when(value.rlike(DATETIME_SHAPE), F.try_to_timestamp(value, F.lit(DATETIME_PATTERN)))


def strict_timestamp(value: Column, what: str) -> Column:
    """Like ``lenient_timestamp`` for valid text, keeps NULL, and fails the job otherwise."""
    parsed = lenient_timestamp(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"invalid {what}: "), value)).cast("timestamp"))
    )


def require_datetime(value: Column, what: str) -> Column:
    """TRUE when ``value`` is NULL or valid date-time text; fails the job otherwise."""
    return F.when(value.isNull() | lenient_timestamp(value).isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid {what}: "), value)).cast("boolean")
    )


def date_key(day: Column) -> Column:
    """A date as the number yyyyMMdd."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def month_key(day: Column) -> Column:
    """A date as the number yyyyMM."""
    return (F.year(day) * 100 + F.month(day)).cast("long")
