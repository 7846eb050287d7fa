"""Document quality with hierarchical empirical Bayes over sites and their sections.

A small classifier gives each document a probability of being good. Those
probabilities are summed by site and by section of a site. A site's posterior is
shrunk toward the share of good documents in the whole corpus, a section's toward
its site's, each the more the fewer documents it has. The final score
adds to the classifier's log odds how far the section's posterior lies from
the corpus.

A null site or section is a group like any other. A null or empty text has no
words and is rejected. Repeated rows are judged alike and count as often as they
occur. Without labelled documents of both kinds every text with a word is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.logistic import fit_logistic, sigmoid
from fareline.llm.sampling import labelled_sample
from fareline.session import checkpoint_root

SMALL_TABLE_ROWS = 50_000  # posteriors of at most so many sections are broadcast, more are joined by shuffling
UPPER = bytes(range(65, 91))


def features(text: str | None) -> tuple[float, ...]:
    """Length, shares of capitals and of symbols, share of distinct words, and mean word length."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    symbols = (size - len(raw.translate(None, b"#*$%&|<>!"))) / n if raw else 0.0
    capitals = (len(raw) - len(raw.translate(None, UPPER))) / size
    variety = len(set(words)) / n ** 0.9
    return min(symbols, 1.0), min(capitals, 0.3), variety, float(np.log(n)), float(not words)


def classifier(docs: DataFrame, labels: DataFrame, sample_rows: int):
    """A column function that maps a text to its probability of being good: null for texts without a word."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([features(text) for text in rows["text"]], float).reshape(-1, 5)
            yield pd.DataFrame({"label": rows["label"], **{f"f{k}": found[:, k] for k in range(4)}})

    known = labelled_sample(docs, labels, "quality", sample_rows)
    known = known.mapInPandas(measure, "label int, f0 double, f1 double, f2 double, f3 double").toPandas()
    known = known.sort_values(list(known.columns)).to_numpy(float)
    both = len(known) and 0 < known[:, 0].mean() < 1
    weights = fit_logistic(known[:, 1:], known[:, 0]) if both else np.array([4.0, 0, 0, 0, 0])

    @F.pandas_udf("double")
    def p_good(texts: pd.Series) -> pd.Series:
        found = np.array([features(text) for text in texts], float).reshape(-1, 5)
        scores = sigmoid(found[:, :4] @ weights[1:] + weights[0])
        return pd.Series(np.where(found[:, 4] > 0, np.nan, scores))

    return lambda text: F.nanvl(p_good(text), F.lit(None).cast("double"))


def posteriors(scored: DataFrame, strength: float) -> tuple[DataFrame, float]:
    """``site, section, site_good, section_good`` of every section, and the share of good documents overall.

    ``scored`` has a row with ``site``, ``section`` and ``p_good`` for each document.
    """
    checkpoint_root(scored.sparkSession)
    exact = F.round("p_good", 9).cast("decimal(20,9)")  # sums do not depend on the order of the rows
    sections = scored.groupBy("site", "section").agg(F.count("p_good").alias("n"), F.sum(exact).alias("good"))
    sections = sections.na.fill({"good": 0}).checkpoint()
    total = sections.agg(F.sum("n"), F.sum("good")).first()
    overall = float(total[1]) / total[0] if total[0] else 1.0
    sites = sections.groupBy(F.col("site").alias("of_site")).agg(F.sum("n").alias("site_n"), F.sum("good").alias("site_sum"))
    sites = sites.select("of_site", ((F.col("site_sum").cast("double") + strength * overall) / (F.col("site_n") + strength)).alias("site_good"))
    joined = sections.join(sites, F.col("site").eqNullSafe(F.col("of_site")))
    shrunk = (F.col("good").cast("double") + strength * F.col("site_good")) / (F.col("n") + strength)
    return joined.select("site", "section", "site_good", shrunk.alias("section_good")), overall


def site_quality(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", strength: float = 20.0,
                 sample_rows: int = 5000, keep_from: float = 0.5) -> DataFrame:
    """``document`` (the row of ``docs`` as a struct) with ``p_good, site_good, section_good, score, kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). ``strength`` is how many
    documents the prior of a site or section weighs. The classifier is fitted on
    at most ``sample_rows`` labelled documents of each kind; the posteriors use
    all documents.
    """
    p_good = classifier(docs, labels, sample_rows)
    of_site, of_section = F.col(site).cast("string").alias("site"), F.col(section).cast("string").alias("section")
    groups, overall = posteriors(docs.select(of_site, of_section, p_good("text").alias("p_good")), strength)
    groups = groups.select(F.col("site").alias("of_site"), F.col("section").alias("of_section"), "site_good", "section_good").checkpoint()
    if groups.count() <= SMALL_TABLE_ROWS:
        groups = F.broadcast(groups)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"), of_site, of_section, p_good("text").alias("p_good"))
    rows = rows.join(groups, F.col("site").eqNullSafe(F.col("of_site")) & F.col("section").eqNullSafe(F.col("of_section")))

    def log_odds(p):
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.log(p / (1 - p))

    odds = log_odds(F.col("p_good")) + log_odds(F.col("section_good")) - log_odds(F.lit(overall))
    score = F.when(F.col("p_good").isNull(), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    rows = rows.select("document", "p_good", "site_good", "section_good", score.alias("score"))
    return rows.withColumn("kept", F.col("score") >= keep_from)
