"""Booking documents in which passengers not seen for long appear only under pseudonyms.

A passenger id is a text under the key ``passengerId``, in any letter case and at any depth. It has
expired when no row uploaded since a given time holds it. Its pseudonym is a keyed hash: the
same in every document, and not to be computed from the id without the secret.

Texts are replaced in place, so all else in a document stays as it was written. Ids leave
the documents only as pseudonyms: no shuffle or temporary file holds them in clear. Documents that are no
valid JSON object become null, since ids could hide in them. Null documents stay null. Repeated rows
stay, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "passengerid"
TEXT = r'"[^"\\]*(?:\\.[^"\\]*)*"'
# In a valid document every text is met in turn, so that a text with quotes in it is never taken for a key.
MEMBER = re.compile(rf"({TEXT})(?:(\s*:\s*)({TEXT})?)?", re.DOTALL)


def _no_constant(name: str):
    raise ValueError(name)


def readable(document: str | None) -> bool:
    """Whether a document is a valid JSON object."""
    try:
        return isinstance(json.loads(document or "", parse_int=len, parse_float=len, parse_constant=_no_constant), dict)
    except (ValueError, RecursionError):
        return False


def pseudonym(value: str, secret: bytes) -> str:
    return hmac.new(secret, value.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def _is_id(found: re.Match) -> bool:
    return found[3] is not None and json.loads(found[1]).lower() == KEY


def pseudonyms_in(document: str, secret: bytes) -> list[str]:
    """The pseudonyms of the different passenger ids in a readable document."""
    return sorted({pseudonym(json.loads(found[3]), secret) for found in MEMBER.finditer(document) if _is_id(found)})


def rewritten(document: str, secret: bytes, kept: set[str]) -> tuple[str, int]:
    """The document with every id replaced whose pseudonym is not in ``kept``, and how many were."""
    count = 0

    def replace(found: re.Match) -> str:
        nonlocal count
        if not _is_id(found):
            return found[0]
        name = pseudonym(json.loads(found[3]), secret)
        if name in kept:
            return found[0]
        count += 1
        return f'{found[1]}{found[2]}"{name}"'

    return MEMBER.sub(replace, document), count


def expire_passenger_ids(exports: DataFrame, since, secret: bytes) -> DataFrame:
    """``bookingid, raw_json, uploaded_at, ids_replaced, unreadable`` for every row of ``exports``.

    Only rows from before ``since`` can hold expired ids. For these the ids still in use are looked up once for each
    different document.
    """
    @F.pandas_udf("array<string>")
    def ids_in(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: pseudonyms_in(text, secret) if readable(text) else [])

    @F.pandas_udf("raw_json string, ids_replaced bigint, unreadable boolean")
    def rewrite(texts: pd.Series, recent: pd.Series, kept: pd.Series) -> pd.DataFrame:
        new = []
        for text, stays, ids in zip(texts, recent, kept):
            if not readable(text):
                new.append((None, 0, text is not None))
            else:
                new.append((text, 0, False) if stays else (*rewritten(text, secret, set() if ids is None else set(ids)), False))
        return pd.DataFrame(new, columns=["raw_json", "ids_replaced", "unreadable"])

    recent = F.coalesce(F.col("uploaded_at") >= F.lit(since), F.lit(False))
    rows = exports.select("bookingid", "raw_json", "uploaded_at", recent.alias("recent"), F.sha2("raw_json", 256).alias("document"))

    def ids_of(part: DataFrame) -> DataFrame:
        return part.where("raw_json is not null").select("document", F.explode(ids_in("raw_json")).alias("id"))

    in_use = ids_of(rows.where("recent")).select("id").distinct()
    kept = ids_of(rows.where("not recent")).distinct().join(in_use, "id")
    kept = kept.groupBy(F.col("document").alias("of_document")).agg(F.collect_list("id").alias("kept"))  # at most a document's own ids
    found = rows.join(kept, ~F.col("recent") & (F.col("document") == F.col("of_document")), "left")
    found = found.select("bookingid", "uploaded_at", rewrite("raw_json", "recent", "kept").alias("new"))
    return found.select("bookingid", "new.raw_json", "uploaded_at", "new.ids_replaced", "new.unreadable")


def write_expired(exports: DataFrame, since, secret: bytes, target: str, unreadable: str) -> None:
    """Write the rewritten rows to ``target``, and the booking and upload time of each unreadable document to ``unreadable``."""
    expire_passenger_ids(exports, since, secret).write.parquet(target)
    lost = exports.sparkSession.read.parquet(target).where("unreadable")
    lost.select("bookingid", "uploaded_at").write.parquet(unreadable)
