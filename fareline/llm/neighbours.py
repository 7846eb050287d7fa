"""Approximate nearest neighbours by inner product, with learned partitions.

On a bounded sample the graph of nearest neighbours is cut into balanced parts:
vectors start in the halves of repeated median splits, then move to the part that
most of their neighbours lie in while it has room. A small softmax classifier
learns which part a vector belongs to. It places every vector in its most
probable part, and sends each query to the fewest parts that hold, on the sample,
nearly all true neighbours. There the scores are computed exactly.

A part's vectors and queries are dealt to cells of bounded size, so a part that
holds a third of all rows, copies of one vector for instance, is searched by many
tasks. All candidates of a searched part are scored; none are capped.

Null and zero vectors, those with a null or non-finite component and those of
another length than most take no part. A query id that occurs twice asks once, with
the smaller vector; repeated candidates are found as often as they occur.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.session import checkpoint_root

CELL_ROWS, CELL_QUERIES = 8192, 2048


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The indices of the ``k`` nearest other rows of each row."""
    found = []
    for start in range(0, len(x), 256):
        scores = x[start : start + 256] @ x.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, near: np.ndarray, levels: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """A part from 0 to 2 ** ``levels`` - 1 for each row, of nearly equal sizes and with few neighbours elsewhere."""
    part = np.zeros(len(x), np.int64)
    for level in range(levels):
        before = part.copy()
        for p in range(2 ** level):
            rows = np.flatnonzero(before == p)
            centred = x[rows] - x[rows].mean(0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            part[rows] = 2 * p
            part[rows[np.argsort(centred @ direction, kind="stable")[len(rows) // 2 :]]] = 2 * p + 1
    n_parts = 2 ** levels
    room = int(np.ceil(slack * len(x) / n_parts))
    for _ in range(rounds):
        votes = np.zeros((len(x), n_parts), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=n_parts)
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
    return part


def train_classifier(x: np.ndarray, part: np.ndarray, n_parts: int, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Softmax weights, the last row being the intercept, by Adam on all rows."""
    z = np.column_stack([x, np.ones(len(x))])
    w = np.zeros((z.shape[1], n_parts))
    mean, square, wanted = np.zeros_like(w), np.zeros_like(w), np.eye(n_parts)[part]
    for step in range(1, steps + 1):
        logits = z @ w
        p = np.exp(logits - logits.max(1, keepdims=True))
        slope = z.T @ (p / p.sum(1, keepdims=True) - wanted) / len(z) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return w


def search_cell(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query of one cell, ties to smaller ids."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(rows):
        ids = rows["vec_id"].to_numpy(np.int64)
        vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        for start in range(0, len(asked), 256):
            rough = asked[start : start + 256] @ vectors.T
            for query, vector, scores in zip(queries["query_id"].to_numpy()[start:], asked[start:], rough):
                scores[ids == query] = -np.inf
                bound = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
                near = np.flatnonzero((scores >= bound - 1e-9 * max(1, abs(bound)) if np.isfinite(bound) else scores > -np.inf))
                exact = (vectors[near] * vector).sum(1)
                best = np.lexsort((ids[near], -exact))[:k]
                out["query_id"] += [query] * len(best)
                out["vec_id"] += ids[near][best].tolist()
                out["score"] += exact[best].tolist()
    return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, sample_rows: int = 4096, part_rows: int = 4000,
                       coverage: float = 0.985) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query, nearest first.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` maps the id column
    to whether the row asks. The partitions are learnt from at most ``sample_rows``
    vectors; every vector is indexed.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and vector is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, n = sizes[0]
    usable = usable.where(F.size("vector") == size)
    chosen = usable.select(F.col("vec_id").alias("sampled")).orderBy(F.xxhash64("sampled"), "sampled").limit(sample_rows)
    sample = usable.join(F.broadcast(chosen), F.col("vec_id") == F.col("sampled")).select("vec_id", "vector").toPandas()
    x = np.stack(sample.sort_values("vec_id")["vector"].to_numpy()).astype(np.float64)
    levels = int(np.clip(np.log2(max(n / part_rows, 1)), 0, np.log2(max(len(x) / 64, 1))))
    weights, probes = np.zeros((size + 1, 1)), 1
    if levels:
        near = nearest_in_sample(x, min(10, len(x) - 1))
        weights = train_classifier(x, balanced_parts(x, near, levels), 2 ** levels)
        order = np.argsort(-(x @ weights[:-1] + weights[-1]), axis=1, kind="stable")
        rank_of = np.argsort(order, axis=1)
        needed = rank_of[np.repeat(np.arange(len(x)), near.shape[1]), order[near.ravel(), 0]]
        probes = int(np.quantile(needed, coverage, method="higher")) + 1

    @F.pandas_udf("array<int>")
    def parts(vectors: pd.Series) -> pd.Series:
        logits = np.stack(vectors.to_numpy()) @ weights[:-1] + weights[-1]
        return pd.Series(list(np.argsort(-logits, axis=1, kind="stable")[:, :probes].astype(np.int32)))

    placed = usable.withColumn("parts", parts("vector")).checkpoint()
    rows = placed.select("vec_id", "vector", F.get("parts", F.lit(0)).alias("part"))
    queries = placed.where(is_query(F.col("vec_id"))).groupBy(F.col("vec_id").alias("query_id"))
    queries = queries.agg(F.min(F.struct("vector", "parts")).alias("x")).select("query_id", "x.vector", F.explode("x.parts").alias("part"))
    # How many cells each part needs; there are at most as many parts as sampled vectors.
    held = {x["part"]: -(-x["count"] // CELL_ROWS) for x in rows.groupBy("part").count().collect()}
    asked = {x["part"]: -(-x["count"] // CELL_QUERIES) for x in queries.groupBy("part").count().collect()}

    def number(cells: dict[int, int]):
        return F.element_at(F.create_map(*[F.lit(int(v)) for part in range(2 ** levels) for v in (part, cells.get(part, 1))]), F.col("part"))

    def dealt(frame: DataFrame, key: str, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        frame = frame.withColumn(names[0], F.pmod(F.xxhash64(key, F.lit(1)), number(own).cast("long")))
        return frame.withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), number(other).cast("long") - 1)))

    cells = ["part", "row_cell", "query_cell"]
    rows = dealt(rows, "vec_id", held, asked, ("row_cell", "query_cell")).groupBy(*cells)
    queries = dealt(queries, "query_id", asked, held, ("query_cell", "row_cell")).groupBy(*cells)
    found = queries.cogroup(rows).applyInPandas(
        lambda asked, held: search_cell(asked, held, k), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
