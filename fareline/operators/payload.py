"""What the booking documents really carry: every key with the types of its values.

The documents are walked without a schema, so keys that no model knows are found as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions import json_fields as J


def _objects(doc: Column) -> Column:
    """The objects of a document by kind; nothing unless the document itself is an object."""
    def inside(objects: Column, name: str) -> Column:
        found = F.flatten(F.transform(objects, lambda o: F.coalesce(J.elements(o, f"$.{name}"), F.array().cast("array<variant>"))))
        return F.filter(found, J.is_object)

    def named(kind: str, objects: Column) -> Column:
        return F.transform(objects, lambda o: F.struct(F.lit(kind).alias("kind"), o.alias("object")))

    def by_kind(root: Column) -> Column:
        tickets = inside(root, "tickets")
        kinds = {
            "booking": root, "segment": inside(root, "segments"), "passenger": inside(root, "passengers"), "ticket": tickets,
            "ticket_segment": inside(tickets, "segments"), "ticket_passenger": inside(tickets, "passengers"),
        }
        return F.flatten(F.array(*[named(kind, objects) for kind, objects in kinds.items()]))

    return by_kind(F.filter(F.array(doc), J.is_object))


def json_type(value: Column) -> Column:
    kind = J.kind(value)
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null").when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").otherwise("number")
    )


def key_profile(exports: DataFrame) -> DataFrame:
    """One row per kind of object, key and JSON type: how many objects have it, their share, and when it was seen first and last."""
    objects = exports.select("uploaded_at", F.explode(J.with_document(F.col("raw_json"), _objects)).alias("o")).select("uploaded_at", "o.kind", "o.object")
    keys = objects.lateralJoin(exports.sparkSession.tvf.variant_explode_outer(F.col("object").outer()))
    counts = keys.groupBy(F.col("kind").alias("object_kind"), F.col("key").alias("key_name"), json_type(F.col("value")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("objects"), F.min("uploaded_at").alias("first_uploaded_at"), F.max("uploaded_at").alias("last_uploaded_at"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("_first_keys"),  # one for each object, also without keys
    )
    share = F.col("objects") / F.sum("_first_keys").over(Window.partitionBy("object_kind"))
    return counts.withColumn("share", share).where("key_name is not null").select(
        "object_kind", "key_name", "json_type", "objects", "share", "first_uploaded_at", "last_uploaded_at")
