"""Near-duplicate vectors of one label by product quantisation and exact cosines.

Two vectors are linked if they have the same label and a cosine of at least
``SIMILARITY``. Equal vectors of a label are reduced to one, which counts for all. Then:

1. Every vector belongs to the inverted list of its nearest coarse centroid, and is coded by that
   list and a codeword for each subspace of its residual.
2. The codes go to all lists whose centroid scores within a margin of the best one. The margin is
   measured on the sample: its vectors are turned by the largest linked angle in random
   directions, and the margin covers every list that they land in.
3. There, table lookups estimate the cosine between a coded vector and the list's whole vectors.
   A code keeps the length of its error, by which the estimate can be off at most, so no link is lost.
4. Only where a partner is still possible is the vector itself sent and compared exactly.

Centroids and codewords are learnt from at most ``sample_rows`` vectors; their number grows with the
table until then. A list is dealt to cells of bounded size, so one that holds a third of all rows is
compared by many tasks. A cell returns how many partners each vector has and one link for each vector of a
connected group, never all pairs.

Vectors that are null, zero or hold a null or non-finite component, those of another length than
most and those without a label have no links and stand alone. Rows that share an id keep one
result each; rows without an id stand alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.graph import connected_components
from fareline.session import checkpoint_root

SIMILARITY = 0.93
LIST_ROWS = 2048
CELL_ROWS = 4096
SUBSPACE = 4
CODEWORDS = 256


def means(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` cluster centres of ``x`` (k-means from evenly spread rows)."""
    centres = np.unique(x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)], axis=0)
    for _ in range(rounds):
        own = nearest(x, centres)
        sizes = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([np.argmax(x[s : s + 4096] @ centres.T - half, axis=1) for s in range(0, len(x), 4096)])


class Codes:
    """Coarse centroids, the codewords of residual subspaces, and the margin of lists to search."""

    def __init__(self, sample: np.ndarray, lists: int, similarity: float):
        size = sample.shape[1]
        self.centres = means(sample, lists)
        residuals = sample - self.centres[nearest(sample, self.centres)]
        self.parts = [slice(s, min(s + SUBSPACE, size)) for s in range(0, size, SUBSPACE)]
        self.words = [means(residuals[:, part], CODEWORDS) for part in self.parts]
        turned = np.random.default_rng(0).normal(size=(8, *sample.shape))
        turned -= (turned * sample).sum(2, keepdims=True) * sample
        turned /= np.linalg.norm(turned, axis=2, keepdims=True) + 1e-300
        turned = similarity * sample + np.sqrt(1 - similarity ** 2) * turned
        scores = self.scores(sample)
        self.margin = max((scores.max(1) - scores[np.arange(len(sample)), self.scores(near).argmax(1)]).max() for near in turned) + 1e-9

    def scores(self, x: np.ndarray) -> np.ndarray:
        return x @ self.centres.T - (self.centres ** 2).sum(1) / 2

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The list, codeword numbers and error length of each row."""
        own = self.scores(x).argmax(1)
        residuals = x - self.centres[own]
        words = np.stack([nearest(residuals[:, part], centres) for part, centres in zip(self.parts, self.words)], axis=1)
        for k, part in enumerate(self.parts):
            residuals[:, part] -= self.words[k][words[:, k]]
        return own, words.astype(np.uint8), np.linalg.norm(residuals, axis=1)

    def estimates(self, x: np.ndarray, lists: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Estimated inner products of coded vectors (rows) with the vectors ``x`` (columns), by table lookups."""
        x = x.astype(np.float32)
        total = (self.centres.astype(np.float32) @ x.T)[lists]
        for k, part in enumerate(self.parts):
            total += (self.words[k].astype(np.float32) @ x[:, part].T)[words[:, k]]
        return total


def unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of very large and very small entries finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def possible_partners(codes: Codes, similarity: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The coded vectors that may have a partner among the whole vectors of a cell."""
    def found(coded: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        keep = np.zeros(len(coded), bool)
        if len(coded) and len(rows):
            x, ids = unit(rows["own"]), rows["row"].to_numpy(np.int64)
            lists, nodes = coded["list"].to_numpy(np.int64), coded["node"].to_numpy(np.int64)
            least = similarity - coded["error"].to_numpy() - 1e-5
            words = np.frombuffer(b"".join(coded["words"]), np.uint8).reshape(len(coded), -1)
            for s in range(0, len(coded), 512):
                part = slice(s, s + 512)
                near = codes.estimates(x, lists[part], words[part]) >= least[part, None]
                keep[part] = (near & (ids != nodes[part, None])).any(1)
        return coded.loc[keep, ["node", "label", "target", "cell"]]
    return found


def exact_partners(similarity: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """How many rows each arriving vector links with in a cell, and one link that ties it to its group there."""
    def found(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"node": [], "other": [], "links": []}).astype("int64")
        x, ids, copies = unit(rows["own"]), rows["row"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64)
        nodes, links = asked["node"].to_numpy(np.int64), np.zeros(len(asked), np.int64)
        leader = ids.copy()  # of each row: the smallest vector known to share its group
        own = np.empty(len(asked), np.int64)
        ties = []
        vectors = unit(asked["vector"])
        for s in range(0, len(asked), 512):
            near = (vectors[s : s + 512] @ x.T >= similarity) & (ids != nodes[s : s + 512, None])
            links[s : s + 512] = near @ copies
            for k in range(len(near)):
                of = np.flatnonzero(near[k])
                own[s + k] = nodes[s + k]
                if len(of):
                    groups = np.unique(leader[of])
                    least = min(groups[0], nodes[s + k])
                    ties += [(group, least) for group in groups if group != least]
                    leader[of] = own[s + k] = least
        some = links > 0
        ties = np.array(ties, np.int64).reshape(-1, 2)
        return pd.DataFrame({
            "node": np.concatenate([nodes[some], ties[:, 0]]), "other": np.concatenate([own[some], ties[:, 1]]),
            "links": np.concatenate([links[some], np.zeros(len(ties), np.int64)]),
        })
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``label, vector, node, copies`` of each distinct usable vector of a label; ``node`` is its smallest id."""
    usable = vectors.select("vec_id", "label", F.col("embedding").alias("vector")).where(
        "vec_id is not null and label is not null and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    usable = usable.where(F.size("vector") == (sizes[0]["size"] if sizes else 0))
    return usable.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))


def linked_vectors(distinct: DataFrame, similarity: float, sample_rows: int) -> DataFrame:
    """``node, other, links`` for ``distinct`` vectors: partial numbers of partners, and links that tie the groups together."""
    n = distinct.count()
    chosen = distinct.select(F.col("node").alias("sampled")).distinct().orderBy(F.xxhash64("sampled"), "sampled").limit(sample_rows)
    sample = distinct.join(F.broadcast(chosen), F.col("node") == F.col("sampled")).select("node", "vector").toPandas()
    codes = Codes(unit(sample.sort_values("node")["vector"]), int(np.clip(n / LIST_ROWS, 1, sample_rows / 16)), similarity)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                x = unit(rows["vector"])
                lists, words, error = codes.encode(x)
                scores = codes.scores(x)
                targets = [np.flatnonzero(near).astype(np.int32) for near in scores >= scores.max(1, keepdims=True) - codes.margin]
                yield rows.assign(list=lists, words=[w.tobytes() for w in words], error=error, targets=targets)

    schema = "label {}, vector {}, node bigint, copies bigint, list int, words binary, error double, targets array<int>"
    coded = distinct.select("label", "vector", "node", "copies").mapInPandas(
        encode, schema.format(*[distinct.schema[name].dataType.simpleString() for name in ("label", "vector")])).checkpoint()
    cell = ["label", "target", "cell"]
    cells = coded.groupBy("label", F.col("list").alias("target")).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("cells"))
    places = coded.join(cells.withColumnsRenamed({"label": "in_label", "target": "in_list"}), (F.col("label") == F.col("in_label")) & (F.col("list") == F.col("in_list")))
    places = places.select("in_label", "in_list", F.pmod(F.xxhash64("node"), "cells").alias("in_cell"), F.col("vector").alias("own"), F.col("node").alias("row"), "copies")
    places = places.groupBy("in_label", "in_list", "in_cell")
    sent = coded.select("label", F.explode("targets").alias("target"), "node", "list", "words", "error").join(cells, ["label", "target"])
    sent = sent.withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))).drop("cells")
    label = distinct.schema["label"].dataType.simpleString()
    possible = sent.groupBy(*cell).cogroup(places).applyInPandas(
        possible_partners(codes, similarity), f"node bigint, label {label}, target int, cell bigint")
    asked = possible.join(coded.select("label", "node", "vector"), ["label", "node"])
    return asked.groupBy(*cell).cogroup(places).applyInPandas(
        exact_partners(similarity), "node bigint, other bigint, links bigint").checkpoint()


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, sample_rows: int = 8192) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding, label)``.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id that
    links reach, and the vector of that id is ``kept``. An empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    distinct = usable_vectors(vectors).checkpoint()
    columns = "vec_id", "n_links", "component_id", (F.col("vec_id").eqNullSafe(F.col("component_id"))).alias("kept")
    if distinct.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")).select(*columns)
    found = linked_vectors(distinct, similarity, sample_rows)
    links = found.groupBy(F.col("node").alias("of_node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "other")).withColumnRenamed("node", "of_group")
    known = distinct.join(links, F.col("node") == F.col("of_node"), "left").join(groups, F.col("node") == F.col("of_group"), "left").select(
        F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"),
    ).where("n_links > 0")
    same = (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of_vector")) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", "label").join(known, same, "left")
    return rows.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).select(*columns)
