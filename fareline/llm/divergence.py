"""How far the vocabulary of each source departs from that of its language and of the other sources.

Every document's text is lowered and blanked to terms in one pass with
``bytes.translate``, split with ``bytes.split`` and counted. A term is a run of
letters; only ASCII letters have their case folded, and all characters beyond ASCII
count as letters. Each task adds up what it counts before it sends anything, so a
source or a term that holds a third of all rows costs no more than any other.

A language keeps the terms of at least ``MIN_DOCUMENTS`` of its documents. A source gives
each kept term the share ``p = 1 + floor(UNIT * (count + 1) / (total + kept terms))``,
also where the count is 0. The divergence of ``p`` from ``q`` is the sum of
``floor((p - q)^2 / q)``, in whole numbers throughout. Between two sources only the terms that either has
are looked at one by one; all others have the same divergence.

A null text, language or source counts as empty. Repeated rows count as often as they occur.
A source without kept terms is still compared; without documents there is no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

MIN_DOCUMENTS = 3
UNIT = 1_000_000_000
TOP_TERMS = 200
#: Lower letters and characters beyond ASCII stay, capitals are lowered, all else becomes a space.
TERM_BYTES = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: A task sends its counts on when it holds this many.
HELD_TERMS = 500_000
COUNTED = "lang string, source string, term string, n bigint, documents bigint"


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, and one row without a term for each of these groups."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])
    documents, further = defaultdict(Counter), defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in documents.items():
            more, terms = further[lang, source], list(found)
            columns = [
                pa.array([lang] * (len(terms) + 1)), pa.array([source] * (len(terms) + 1)),
                pa.array([None, *terms], pa.binary()).cast(pa.string()),
                pa.array([0, *(found[term] + more[term] for term in terms)]), pa.array([0, *found.values()]),
            ]
            yield from pa.table(columns, schema=schema).to_batches(65_536)
        documents.clear()
        further.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            counts = Counter((text.as_py() or b"").translate(TERM_BYTES).split())
            documents[lang, source].update(counts.keys())
            more = further[lang, source]
            for term, n in counts.items():
                if n > 1:
                    more[term] += n - 1
        if sum(map(len, documents.values())) > HELD_TERMS:
            yield from held()
    yield from held()


def share(n: Column, total: Column, kept: Column) -> Column:
    """The whole-number share of a term that occurs ``n`` times among ``total`` occurrences of ``kept`` terms."""
    exact = ((n + 1).cast("decimal(19,0)") * UNIT, (total + kept).cast("decimal(19,0)"))
    return F.when(total + kept > 0, 1 + F.call_function("div", exact[0], F.greatest(exact[1], F.lit(1)))).otherwise(1).cast("long")


def departure(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, lang_n, once`` of each source's kept terms, and one row without a term for each source.

    ``lang_n`` is the term's count in the whole language; ``once`` is 1 in one row of each term and language, else 0.
    """
    named = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    found = named.mapInArrow(term_counts, COUNTED).repartition("lang", "term")
    found = found.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term")
    found = found.select(
        "lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("documents").over(term).alias("documents"),
        ((F.min("source").over(term) == F.col("source")) & F.col("term").isNotNull()).cast("long").alias("once"),
    )
    return found.where((F.col("documents") >= MIN_DOCUMENTS) | F.col("term").isNull()).drop("documents")


def pair_divergence(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each source from every other one of its language.

    The sum over all kept terms starts from that of terms which neither source has
    and is corrected for those which one or both have.
    """
    base = groups.select("lang", "source", "total", "kept", share(F.lit(0), F.col("total"), F.col("kept")).alias("none"))
    sides = base.select("lang", "source", "kept", F.col("none").alias("p0")), base.select("lang", F.col("source").alias("item"), F.col("none").alias("q0"))
    pairs = sides[0].join(sides[1], "lang").where("source <> item")
    neither = departure(F.col("p0"), F.col("q0"))
    parts = [pairs.select("lang", "source", "item", (F.col("kept") * neither).alias("value"))]
    # Many terms of a source have the same count, so each count is looked at once.
    levels = terms.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    one = pairs.join(levels, ["lang", "source"])
    parts.append(one.select("lang", "source", "item", (F.col("terms") * (departure(F.col("p"), F.col("q0")) - neither)).alias("value")))
    other = pairs.join(levels.withColumnsRenamed({"source": "item", "p": "q"}), ["lang", "item"])
    parts.append(other.select("lang", "source", "item", (F.col("terms") * (departure(F.col("p0"), F.col("q")) - neither)).alias("value")))
    mine = terms.select("lang", "term", "source", "p", F.col("none").alias("p0"))
    both = mine.join(terms.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("q0")), ["lang", "term"])
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    more = departure(p, q) - departure(p, q0) - departure(p0, q) + departure(p0, q0)
    parts.append(both.where("source <> item").select("lang", "source", "item", more.alias("value")))
    value = parts[0]
    for part in parts[1:]:
        value = value.unionByName(part)
    return value.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source of ``docs``.

    Part ``pair`` holds the divergence from each other source of the language; part ``term`` the
    ``top_terms`` terms that the source uses more than its language does, by their share in the
    divergence. Ranks count from 1 by falling value, ties in the order of the items.
    """
    checkpoint_root(docs.sparkSession)
    counted = kept_terms(docs).checkpoint()
    langs = counted.groupBy("lang").agg(F.sum(F.col("once") * F.col("lang_n")).alias("lang_total"), F.sum("once").alias("kept"))
    groups = counted.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    n, total, kept = F.col("n"), F.col("total"), F.col("kept")
    terms = counted.where("term is not null").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", share(n, total, kept).alias("p"), share(F.lit(0), total, kept).alias("none"),
        share(F.col("lang_n"), F.col("lang_total"), kept).alias("q"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_divergence(terms, groups).withColumn("rank", F.row_number().over(order))
    own = terms.where("p > q").select("lang", "source", F.col("term").alias("item"), departure(F.col("p"), F.col("q")).alias("value"))
    own = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    columns = "lang", "source", "part", "item", "value", "rank"
    return pairs.withColumn("part", F.lit("pair")).select(*columns).union(own.withColumn("part", F.lit("term")).select(*columns))
