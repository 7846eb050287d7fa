"""Quality rules with isolation forests on rule statistics.

Two fixed rules fail a text outright: too few words, or too large a share of
words in repeated three-word windows. The other texts are judged by how odd
their rule statistics are: for each statistic a forest of random splits is
grown, and a value that few splits isolate (a short average path) is anomalous.
The score above which a statistic rejects a text is calibrated on labelled
documents, so that almost no good document is lost.

A null or empty text has no words and fails the first rule. Repeated rows are
judged alike. Without labelled documents only the fixed rules reject.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fareline.llm.sampling import labelled_sample
from fareline.llm.textstats import rule_counts

RATES = ["symbols per word", "share of words in repeated windows", "repeated lines per word", "characters per word"]
MIN_WORDS = 50
SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, anomaly double"
)


def rates(counts: np.ndarray) -> np.ndarray:
    """The statistics of ``RATES``, one column each, from rows of ``rule_counts``."""
    words, chars, symbols, lines, repeats = counts[:, :5].T.astype(float)
    return np.column_stack([symbols, repeats, lines, chars]) / np.maximum(words, 1)[:, None]


def fixed_rules_fail(counts: np.ndarray) -> np.ndarray:
    return (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > 50 * counts[:, 0])


def expected_path(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` values."""
    return 0.0 if n < 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


@dataclass
class Isolation:
    """The isolation score of one statistic, a step function of its value, and the score that rejects."""

    cuts: np.ndarray
    scores: np.ndarray
    threshold: float = math.inf

    def score(self, values: np.ndarray) -> np.ndarray:
        return self.scores[np.searchsorted(self.cuts, values, side="right")]


def grow(values: np.ndarray, trees: int, tree_rows: int, seed: int) -> Isolation:
    """Average path lengths over ``trees`` random-split trees of ``tree_rows`` values each."""
    rng = np.random.default_rng(seed)
    limit = math.ceil(math.log2(tree_rows))
    edges: list[tuple[float, float]] = []  # where the summed path length changes, and by how much
    start = 0.0

    def split(part: np.ndarray, depth: int) -> list[tuple[float, float]]:
        """``(lower end, path length)`` of the leaves from left to right; the first lower end is unused."""
        low, high = part.min(), part.max()
        if len(part) < 2 or depth >= limit or low == high:
            return [(-math.inf, depth + expected_path(len(part)))]
        cut = max(rng.uniform(low, high), np.nextafter(low, high))
        right = split(part[part >= cut], depth + 1)
        return split(part[part < cut], depth + 1) + [(cut, right[0][1]), *right[1:]]

    for _ in range(trees):
        leaves = split(rng.choice(values, min(tree_rows, len(values)), replace=False), 0)
        start += leaves[0][1]
        edges += [(cut, path - before) for (_, before), (cut, path) in zip(leaves, leaves[1:])]
    edges.sort()
    paths = start + np.concatenate([[0.0], np.cumsum([change for _, change in edges])])
    return Isolation(np.array([cut for cut, _ in edges]), 2 ** (-paths / trees / max(expected_path(tree_rows), 1)))


def fit(counts: np.ndarray, good: np.ndarray, trees: int = 100, tree_rows: int = 64, loss: float = 0.0005,
        gain: float = 0.01, seed: int = 7) -> list[Isolation]:
    """One forest for each statistic, with thresholds that reject at most ``loss`` of the good rows.

    A statistic rejects only if it finds at least the share ``gain`` of bad
    rows that the statistics before it missed.
    """
    if not len(counts):
        return []
    open_rows = ~fixed_rules_fail(counts)
    values, good = rates(counts)[open_rows], good[open_rows]
    if not good.any() or good.all():
        return []
    forests = [grow(column, trees, tree_rows, seed + k) for k, column in enumerate(values.T)]
    found = np.zeros(len(good), bool)
    caught = []
    for forest, column in zip(forests, values.T):
        scores = forest.score(column)
        level = float(np.quantile(scores[good], 1 - loss, method="higher"))
        caught.append((scores > level, level))
    for k in sorted(range(len(forests)), key=lambda k: -caught[k][0][~good].mean()):
        rejected, level = caught[k]
        if (rejected & ~found)[~good].mean() >= gain:
            found |= rejected
            forests[k].threshold = level
    return forests


def quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """Rule statistics and verdict of every document; see ``SCHEMA`` for the columns.

    ``labels`` holds ``doc_id`` and ``quality`` (1: good). The forests are
    fitted on at most ``sample_rows`` labelled documents of each class, of
    which only the counts reach the Spark driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([rule_counts(text) for text in rows["text"]], np.int64).reshape(-1, 7)
            yield pd.DataFrame({"label": rows["label"], **{f"c{k}": found[:, k] for k in range(5)}})

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    sample = sample.mapInPandas(count, "label int, c0 bigint, c1 bigint, c2 bigint, c3 bigint, c4 bigint").toPandas()
    sample = sample.sort_values(list(sample.columns)).to_numpy(np.int64)
    forests = fit(sample[:, 1:], sample[:, 0] == 1)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            counts = np.array([rule_counts(text) for text in rows["text"]], np.int64).reshape(-1, 7)
            failed = fixed_rules_fail(counts)
            anomaly, odd = np.zeros(len(rows)), np.zeros(len(rows), bool)
            for forest, column in zip(forests, rates(counts).T):
                scores = forest.score(column)
                odd |= scores > forest.threshold
                anomaly = np.maximum(anomaly, scores)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_words": counts[:, 0], "word_chars": counts[:, 1], "n_symbols": counts[:, 2],
                "n_dup_lines": counts[:, 3], "n_repeat_words": counts[:, 4], "base_failed": failed,
                "kept": ~failed & ~odd, "anomaly": anomaly,
            })

    return docs.select("doc_id", "text").mapInPandas(judge, SCHEMA)
