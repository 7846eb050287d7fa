"""Whitening, vocabulary divergence and vector deduplication against brute force, on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import divergence, vector_dedup, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, x string"
NAN, INF = float("nan"), float("inf")


def odd_vectors(size: int) -> list[tuple]:
    """Rows that take no part, with ids from 900."""
    plain = [0.5] * (size - 1)
    rows = [None, [], [*plain, None], [*plain, NAN], [*plain, INF], [0.5], [0.0] * size]
    return [(900 + k, vector, 1, "odd") for k, vector in enumerate(rows)]


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 9)) * np.arange(1, 10) + 5).astype(np.float32)
    x[7] = x[8]  # a copy has no weight of its own
    rows = [(k, v.tolist(), 0, "") for k, v in enumerate(x)] + odd_vectors(9)[:-1] + [(7, x[7].tolist(), 0, "again")]
    found = whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).toPandas()
    steps = np.floor(256 * x.astype(float)).astype(int)
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    wanted = (steps - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(found) == 4 * 301 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    own = found[found.vec_id != 7].sort_values(["vec_id", "component"])
    others = np.delete(np.arange(300), 7)
    assert np.allclose(np.abs(own.whitened.to_numpy().reshape(-1, 4)), np.abs(wanted[others]), atol=1e-8)
    assert own.deviation.tolist()[::4] == [sum((n * int(a) - int(b)) ** 2 for a, b in zip(steps[k], sums)) for k in others]
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())


@pytest.mark.parametrize("count, components", [(0, 0), (1, 0), (2, 1), (3, 2), (9, 4)])
def test_whitening_of_few_vectors_has_as_many_components_as_they_span(spark, count, components):
    rows = [(k, np.random.default_rng(k).normal(size=5).tolist(), 0, "") for k in range(count)]
    assert whitening.whitened_vectors(spark.createDataFrame(rows, VECTORS)).count() == count * components


@pytest.mark.parametrize("values", [[1.0] * 12, [1, 1, 1] + [0] * 20, [10.0 ** -k for k in range(20)], [5, 2, 2, 2, 2, 2, 1, 1]])
def test_leading_components_with_ties_and_tiny_values(values):
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(len(values), len(values))))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    found, directions = whitening.leading_components((matrix + matrix.T) / 2, 4)
    wanted = [v for v in sorted(values, reverse=True)[:4] if v > 0]
    assert np.allclose(found, wanted, rtol=1e-9)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-12)


def test_deviation_beyond_a_long_is_null():
    assert whitening.exact_deviation(np.array([[2 ** 40, 1], [0, 1]]), 10, [0, 10]) == [None, 0]


DOCUMENTS = [
    ("en", "a", "The cat saw the cat. Ünder the CAT"), ("en", "a", "cat dog"), ("en", "b", "dog the ünder"), ("en", "b", "Dog; the-end"),
    ("en", "c", ""), ("en", "c", None), ("en", "d", "cat\x00the\ndog ünder 12 _ e.g."), (None, "a", "cat cat"), (None, None, "cat"), ("", "", "cat"),
    ("fr", "b", "un deux"), ("en", "a", "cat dog"),
] + [("xx", f"s{k % 3}", " ".join(f"w{chr(97 + (k * j) % 7)}" for j in range(k))) for k in range(30)]


def departures(documents: list[tuple]) -> set[tuple]:
    """The result of ``source_divergence`` by its definition, over every term and pair of sources."""
    counts, found_in = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in documents:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    result = set()
    for lang, found in found_in.items():
        kept = [term for term, n in found.items() if n >= 3]
        groups = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n: Counter) -> dict:
            return {t: 1 + 10 ** 9 * (n[t] + 1) // (sum(n[k] for k in kept) + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, n in groups.items():
            p = shares(n)
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), item.encode()) for item, q in ((o, shares(m)) for o, m in groups.items() if o != source)]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if n[t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    return result


def test_source_divergence_equals_its_definition(spark):
    docs = spark.createDataFrame([(*row, 1) for row in DOCUMENTS], "lang string, source string, text string, term int")
    found = divergence.source_divergence(docs).collect()
    assert {tuple(row) for row in found} == departures(DOCUMENTS) and len(found) == len(departures(DOCUMENTS))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_counts_are_whole_when_a_task_sends_them_in_parts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        docs = spark.createDataFrame(DOCUMENTS, "lang string, source string, text string").coalesce(1)
        assert {tuple(row) for row in divergence.source_divergence(docs).collect()} == departures(DOCUMENTS)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def near_vectors() -> list[tuple]:
    """Random directions, exact copies, chains of near copies and pairs close to the limit, in three labels."""
    rng = np.random.default_rng(5)
    rows = [rng.normal(size=16) for _ in range(150)]
    rows += [rows[0] * scale for scale in (1, 1, 2)]
    for _ in range(60):
        rows.append(rows[-1] + 0.25 * rng.normal(size=16))
    for k in range(120):
        side = rng.normal(size=16)
        base = rows[k] / np.linalg.norm(rows[k])
        side -= side @ base * base
        cosine = rng.uniform(0.90, 0.96)
        rows.append(cosine * base + np.sqrt(1 - cosine ** 2) * side / np.linalg.norm(side))
    labels = [None if k % 40 == 7 else 0 if k < 250 else k % 3 for k in range(len(rows))]
    return [(k, row.astype(np.float32).tolist(), label, "") for k, (row, label) in enumerate(zip(rows, labels))]


@pytest.mark.parametrize("cell_rows, list_rows", [(4096, 2048), (16, 20)])
def test_vector_duplicates_equal_all_pairs(spark, monkeypatch, cell_rows, list_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", list_rows)
    rows = near_vectors()
    x = np.array([row[1] for row in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([-1 - k if row[2] is None else row[2] for k, row in enumerate(rows)])
    near = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(1))
    wanted = {(k, int(near[k].sum()), int(group[k]), bool(group[k] == k)) for k in range(len(rows))}
    alone = {(row[0], 0, row[0], True) for row in odd_vectors(16)}
    docs = spark.createDataFrame(rows + odd_vectors(16), VECTORS).withColumn("node", F.lit("clash"))
    assert near.any() and {tuple(row) for row in vector_dedup.near_duplicate_vectors(docs).collect()} == wanted | alone


def test_vector_duplicates_of_an_empty_table_and_of_rows_without_id(spark):
    rows = [(None, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, ""), (3, [1.0, 0.0], 1, ""), (3, [1.0, 0.0], 1, "")]
    vectors = spark.createDataFrame(rows, VECTORS)
    assert vector_dedup.near_duplicate_vectors(vectors.limit(0)).count() == 0
    found = sorted(map(tuple, vector_dedup.near_duplicate_vectors(vectors).collect()), key=str)
    assert found == [(3, 1, 3, True), (3, 1, 3, True), (None, 0, None, True), (None, 0, None, True)]
