"""Bounded samples of labelled documents, on which the small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, where=None) -> DataFrame:
    """``doc_id, text, label`` of at most ``per_class`` labelled documents for each of the labels 0 and 1.

    Documents are taken in the order of a hash of their id, so a rerun takes
    the same ones. Only the ids are broadcast; their number is bounded by
    ``per_class``. ``where`` restricts the labelled rows that may be learnt from.
    """
    labels = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    labels = labels.where("labelled_id is not null")
    if where is not None:
        labels = labels.where(where(F.col("labelled_id")))
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("label") == value).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select("doc_id", "text")
    return texts.join(F.broadcast(chosen), texts.doc_id == chosen.labelled_id).select("doc_id", "text", "label")
