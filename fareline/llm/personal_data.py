"""Personal data and secrets in texts, found and redacted with built-in functions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
patterns and checks of their own. Other keys and passwords come from a generator
that proposes every longer run of letters and digits; gradient-boosted trees
then judge each candidate by its format and its context, and a threshold
calibrated on a part of the sample that the trees did not see selects the ones
to redact. The trees learn from candidates whose surroundings or prefix give them
away; these are secrets whatever the trees say, also where too few are found to
learn from. They are evaluated as plain column expressions, so nothing is shuffled.

A null or empty text has no spans. Repeated rows get equal results. Positions
count code points; ends are exclusive.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

#: A match starts where its run of characters does or where the last match ended,
#: and runs are never re-entered, so long runs cost linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)"
CARD = r"[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{12,}+"
KINDS = ["email", "ip", "card", "phone"]
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TELLING = r"(?i)(?:password|passwd|pwd|secret|token|api.?key|credential)[\s\"':=]*$"
PREFIX = "^(?:AKIA|ASIA|gh[pousr]_|sk_live_|xox[abp]-)"
SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 128
FEATURES = ["length", "digits", "capitals", "small", "changes", "telling", "assigned", "quoted"]


def matches(text: Column, pattern: Column) -> Column:
    """Start, end and value of every match of ``pattern``.

    Spans are gathered in blocks, since each one added copies the list that it joins; so the time
    grows with the number of matches also in texts with very many of them.
    """
    found, gaps = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    def spans_from(at: Column, pairs: Column) -> Column:
        return F.aggregate(pairs, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), step)

    def in_blocks(pairs: Column) -> Column:
        def add(state: Column, block: Column) -> Column:
            new = F.array(spans_from(state["at"], F.slice(pairs, block * BLOCK + 1, BLOCK)))
            return F.transform(new, lambda x: F.struct(x["at"].alias("at"), F.array_append(state["blocks"], x["spans"]).alias("blocks")))[0]

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(pairs) / BLOCK).cast("int")), start, add)["blocks"])

    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    pairs = F.array(F.filter(pairs, lambda pair: pair["value"].isNotNull()))
    return F.transform(pairs, lambda p: F.when(F.size(p) <= BLOCK, spans_from(F.lit(0), p)["spans"]).otherwise(in_blocks(p)))[0]


def located(text: Column, pattern: str, hint: str) -> Column:
    """The ``matches`` of ``pattern``; only texts that match ``hint`` are searched."""
    return F.when(text.rlike(hint), matches(text, F.lit(pattern))).otherwise(F.array().cast(SPANS))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> dict[str, Column]:
    """The spans of each of ``KINDS``."""
    return {
        "email": located(text, EMAIL, "@"),
        "ip": F.filter(located(text, IP, r"[0-9]\.[0-9]"), lambda x: x["value"].rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        "card": F.filter(located(text, CARD, "[0-9]"), lambda x: F.char_length(digits(x["value"])).between(16, 19) & F.call_function("luhn_check", digits(x["value"]))),
        "phone": F.filter(located(text, PHONE, r"\+[0-9]"), lambda x: F.char_length(digits(x["value"])).between(8, 15)),
    }


def text_before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - 23, F.lit(1)), F.least(span["start"], F.lit(24)))


def given_away(text: Column, span: Column) -> Column:
    """Whether the words before a candidate or its prefix tell that it is a secret."""
    return text_before(text, span).rlike(TELLING) | span["value"].rlike(PREFIX)


def described(text: Column, span: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    value, before = span["value"], text_before(text, span)

    def share(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(value, pattern, "")) / F.char_length(value)

    found = [
        F.char_length(value), share("[^0-9]"), share("[^A-Z]"), share("[^a-z]"),
        F.regexp_count(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]")),
        before.rlike(TELLING), before.rlike(r"[=:]\s*[\"']?$"), before.rlike("[\"']$"),
    ]
    return [column.cast("double") for column in found]


def tree_columns(description: str, features: list[Column]) -> Column:
    """The weighted sum of a boosted model's trees as a column, from the model's printed form."""
    lines = iter(re.findall(r"Tree \d+ \(weight [^)]*\)|If \([^)]*\)|Else \([^)]*\)|Predict: \S+", description))

    def node(line: str) -> Column:
        if line.startswith("Predict"):
            return F.lit(float(line.split()[1]))
        feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node(next(lines))
        next(lines)
        return F.when(features[int(feature)] <= float(bound), low).otherwise(node(next(lines)))

    total = F.lit(0.0)
    for line in lines:
        weight = float(line.split()[-1].rstrip(")"))
        total = total + node(next(lines)) * weight
    return total


def secret_model(docs: DataFrame, sample_spans: int, seed: int = 5) -> tuple[str, float] | None:
    """The printed form of the trees and the margin from which a candidate is a secret; none with too few candidates."""
    text, span = F.col("text"), F.col("span")
    rows = docs.where("text is not null").select("text", F.explode(located(text, SECRET, "[0-9]")).alias("span"))
    values = [value.alias(name) for name, value in zip(FEATURES, described(text, span))]
    rows = rows.select(F.struct(*values, F.col("span.value").alias("value")).alias("x"), given_away(text, span).alias("known"))
    # The same candidates are taken in every run, as many of either kind.
    parts = [rows.where(known).orderBy(F.xxhash64("x.value"), "x").limit(sample_spans) for known in ("known", "not known")]
    rows = parts[0].unionByName(parts[1]).select("x.*", "known")
    rows = rows.select(*FEATURES, F.col("known").cast("double").alias("label"), (F.pmod(F.xxhash64("value"), F.lit(3)) == 0).alias("apart"))
    checkpoint_root(docs.sparkSession)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows.coalesce(1)).checkpoint()
    counts = {(x["apart"], x["label"]): x["count"] for x in rows.groupBy("apart", "label").count().collect()}
    if min(counts.get((apart, label), 0) for apart in (True, False) for label in (0.0, 1.0)) < 3:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=seed).fit(rows.where("not apart"))
    margin = tree_columns(model.toDebugString, [F.col(name) for name in FEATURES])
    judged = sorted((x[0], x[1]) for x in rows.where("apart").select(margin, "label").collect())
    # The bound that errs least on the part set apart, halfway between two margins.
    bounds = [(a[0] + b[0]) / 2 for a, b in zip(judged, judged[1:]) if a[0] < b[0]] or [0.0]
    errors = [sum((m >= bound) != (label == 1) for m, label in judged) for bound in bounds]
    return model.toDebugString, bounds[errors.index(min(errors))]


def personal_data(docs: DataFrame, sample_spans: int = 5000) -> DataFrame:
    """``document`` (the row of ``docs`` as a struct), the spans of each of ``KINDS``, and those of other ``secret``s.

    The trees are fitted on at most ``sample_spans`` candidates that are given away and as many others, from all documents.
    """
    model = secret_model(docs, sample_spans)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"))
    text = F.coalesce("document.text", F.lit(""))
    rows = rows.select("document", *[spans.alias(kind) for kind, spans in base_spans(text).items()])
    found = F.concat(*KINDS)

    def judged(span: Column) -> Column:
        known = given_away(text, span)
        return known if model is None else known | (tree_columns(model[0], described(text, span)) >= model[1])

    secrets = F.filter(located(text, SECRET, "[0-9]"), lambda x: (
        judged(x)
        & ~F.exists(found, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))
    ))
    return rows.withColumn("secret", secrets)


def named_spans(kinds: list[str]) -> Column:
    """All spans as ``kind:start:end``, by kind and then start, joined by commas."""
    def named(kind: str) -> Column:
        return F.transform(kind, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def redacted(text: Column, kinds: list[str]) -> Column:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    def replaced(kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(f"<{kind}>").alias("mark")))

    marked = F.array_sort(F.concat(*map(replaced, kinds)))

    def step(state: Column, span: Column) -> Column:
        over = span["start"] < state["at"]
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(over, state["out"]).otherwise(F.concat(state["out"], kept, span["mark"])).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.char_length(text)))
    return F.when(F.size(marked) > 0, F.aggregate(marked, start, step, rest)).otherwise(text)
