"""Toxicity scores from compression distances.

Two Zstandard dictionaries are trained: one on ordinary text, and one that also
holds words typical of toxic text. A window of a text that compresses better
with the second resembles toxic text. A logistic curve, calibrated on labelled
documents, turns the savings of a text's windows into a score from 0 to 1.

Both dictionaries end with the same ordinary text, so its distances are the
same in both, and windows without toxic words compress to equal lengths. A null
or empty text has no windows and gets the score of a text without savings.
Repeated rows get equal scores. Without labelled toxic documents every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.logistic import fit_logistic, sigmoid
from fareline.llm.sampling import labelled_sample

WORD = re.compile(r"\w+")
WINDOW_WORDS = 16
STEM = 4  # letters by which the forms of a word are counted together
LEVEL = 9
DECISION = 0.7


def may_learn(doc_id: Column) -> Column:
    """Whether a labelled document may be learnt from; the others are held out for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 != 1


def typical_words(texts: list[str]) -> Counter:
    """In how many different surroundings each word occurs, so that copied passages count once."""
    seen = set()
    for text in texts:
        words = WORD.findall(text)
        seen.update(zip(["", *words], words, [*words[1:], ""]))
    return Counter(word for _, word, _ in seen)


def train(toxic: list[str], ordinary: list[str], ordinary_bytes: int = 20_000, toxic_bytes: int = 20_000) -> tuple[bytes, bytes]:
    """The contents of the toxic and the ordinary dictionary."""
    bad, common = typical_words(toxic), typical_words(ordinary)
    ratio = len(toxic) / max(len(ordinary), 1)
    least = max(3, 0.006 * len(toxic))
    stems, common_stems = Counter(), Counter()
    for words, counts in ((bad, stems), (common, common_stems)):
        for word, n in words.items():
            counts[word[:STEM]] += n
    telling = {stem for stem, n in stems.items() if len(stem) == STEM and n >= least and n >= 10 * ratio * (common_stems[stem] + 1)}
    words = " ".join(word for _, word in sorted((n, word) for word, n in bad.items() if word[:STEM] in telling))
    background = " ".join(w for w, _ in sorted(common.items(), key=lambda x: (x[1], x[0]))[-6000:])
    background = f" {background} ".encode()[-ordinary_bytes:]
    return (f" {words} ".encode()[-toxic_bytes:] if words else b"") + background, background


class Distances:
    """Compressed lengths of a text's windows with either dictionary."""

    def __init__(self, contents: tuple[bytes, bytes]):
        self.compress = []
        for content in contents:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compress.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known).compress)

    def features(self, text: str | None) -> tuple[float, ...]:
        """The largest saving of a window, the mean of the three largest, all savings and the text's length on a log scale."""
        words = (text or "").lower().split()
        toxic, ordinary = self.compress
        savings = [0, 0, 0]
        for start in range(0, len(words), WINDOW_WORDS):
            window = f" {' '.join(words[start : start + WINDOW_WORDS])} ".encode("utf-8", "replace")
            savings.append(len(ordinary(window)) - len(toxic(window)))
        savings.sort(reverse=True)
        total = sum(saving for saving in savings if saving > 1)
        return min(savings[0], 12), min(sum(savings[:3]) / 3, 12), float(np.log1p(total)), float(np.log1p(len(words)))


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document.

    ``labels`` holds ``doc_id`` and ``toxic``. The dictionaries and the curve
    are fitted on at most ``sample_rows`` labelled documents of each class that
    ``may_learn`` allows: one half trains the dictionaries, the other the curve.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows, may_learn)
    half = sample.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(3)) == 0)
    texts = half.where("not half and text is not null").select("doc_id", "label", F.lower("text").alias("text")).toPandas()
    texts = texts.sort_values(["doc_id", "text"])
    contents = train(texts["text"][texts["label"] == 1].tolist(), texts["text"][texts["label"] == 0].tolist())

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distances = Distances(contents)
        for rows in batches:
            found = np.array([distances.features(text) for text in rows["text"]], float).reshape(-1, 4)
            yield pd.DataFrame({"label": rows["label"], **{f"f{k}": found[:, k] for k in range(4)}})

    known = half.where("half").mapInPandas(measure, "label int, f0 double, f1 double, f2 double, f3 double").toPandas()
    known = known.sort_values(list(known.columns)).to_numpy(float)
    weights = fit_logistic(known[:, 1:], known[:, 0]) if len(known) and known[:, 0].any() and contents[0] != contents[1] else None

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        distances = Distances(contents)
        for rows in batches:
            found = np.array([distances.features(text) for text in rows["text"]], float).reshape(-1, 4)
            scores = np.zeros(len(rows)) if weights is None else sigmoid(found @ weights[1:] + weights[0])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": scores, "predicted": (scores >= DECISION).astype(int)})

    scored = docs.select("doc_id", "text").mapInPandas(score, "doc_id bigint, score double, predicted int")
    return scored.select("doc_id", F.coalesce(~may_learn(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")
