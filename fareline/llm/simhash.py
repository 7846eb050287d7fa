"""Near-duplicate documents by SimHash fingerprints of word shingles.

A fingerprint bit is 1 if it is set in more than half of the hashes of the
text's shingles. Documents whose fingerprints differ in at most ``radius`` bits
are linked, and linked documents form a group, named by its smallest document id.

Equal fingerprints are reduced to one before any comparison, so thousands of
copies cost no more than one. Of the eight bytes of two fingerprints within two
bits, at least six are equal; every choice of six bytes is therefore a bucket
key, and no two near fingerprints miss each other. A bucket leaves two bytes
open, so it never holds more than 65,536 different fingerprints. Within a bucket
the fingerprints are stored as vertical bit planes, 64 to a machine word; the
distances from one fingerprint to 64 others are counted together by carry-save
addition of their difference planes, and a block is abandoned once all its
distances exceed the radius.

A null or empty text, or one of white space only, has fingerprint zero and is
linked like any other. Repeated rows keep one output row each. Rows without a
document id take part, but name a group only if it has no id at all (null).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.operators.graph import connected_components
from fareline.session import checkpoint_root

SEED = 42
SHINGLE_WORDS = 3
RADIUS = 2
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: One mask for each choice of the six bytes of a fingerprint that two near ones have in common.
MASKS = [sum(255 << 8 * byte for byte in kept) for kept in combinations(range(8), 8 - RADIUS)]
COMPARED_AT_ONCE = 1 << 18


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the text's shingles of ``size`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def near_lanes(prints: np.ndarray, rows: np.ndarray, blocks: np.ndarray, planes: np.ndarray, radius: int) -> np.ndarray:
    """For each pair of a row and a block of 64 fingerprints, a word whose bits mark the fingerprints within ``radius``."""
    near = np.zeros(len(rows), np.uint64)
    alive = np.arange(len(rows))
    counters = [np.zeros(len(rows), np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(rows), np.uint64)
    for bit in range(64):
        asked = (prints[rows[alive]] >> np.uint64(bit)) & np.uint64(1)
        carry = planes[bit][blocks[alive]] ^ (np.uint64(0) - asked)
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % 16 == 15:
            beyond, equal = over.copy(), ~over
            for k in reversed(range(len(counters))):
                if radius >> k & 1:
                    equal &= counters[k]
                else:
                    beyond |= equal & counters[k]
                    equal &= ~counters[k]
            if bit == 63:
                near[alive] = ~beyond
            elif len(left := np.flatnonzero(~beyond)) < len(alive):
                alive, over, counters = alive[left], over[left], [counter[left] for counter in counters]
    return near


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        if (low == high).all():
            return root
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]


def bucket_links(prints: np.ndarray, buckets: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For sorted ``buckets`` of fingerprints, the first fingerprint that each one reaches within its bucket."""
    n = len(prints)
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    sizes = np.diff(np.concatenate([starts, [n]]))
    place = np.arange(n) - np.repeat(starts, sizes)
    first = np.concatenate([[0], np.cumsum((sizes + 63) // 64)])  # of each bucket's blocks
    block = np.repeat(first[:-1], sizes) + place // 64
    lane = (place % 64).astype(np.uint64)
    block_starts = np.flatnonzero(lane == 0)
    planes = np.stack([np.bitwise_or.reduceat((prints >> np.uint64(bit) & np.uint64(1)) << lane, block_starts) for bit in range(64)])
    members = np.bitwise_or.reduceat(np.uint64(1) << lane, block_starts)
    compared = np.repeat(first[1:], sizes) - block  # a fingerprint meets its own block and the later ones of its bucket
    offsets = np.concatenate([[0], np.cumsum(compared)])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    start = 0
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + COMPARED_AT_ONCE, side="right")) - 1)
        rows = np.repeat(np.arange(start, end), compared[start:end])
        blocks = block[rows] + np.arange(len(rows)) - np.repeat(offsets[start:end] - offsets[start], compared[start:end])
        near = near_lanes(prints, rows, blocks, planes, radius) & members[blocks]
        hit = np.flatnonzero(near & ~np.where(blocks == block[rows], np.uint64(1) << lane[rows], np.uint64(0)))
        bits = np.unpackbits(near[hit].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, lanes = np.nonzero(bits)
        a.append(rows[hit][which])
        b.append(block_starts[blocks[hit][which]] + lanes)
        start = end
    return roots(n, np.concatenate(a), np.concatenate(b))


def near_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between near fingerprints of sorted bucket rows ``mask, bucket, print, node``; each bucket is seen whole."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy(np.int64).view(np.uint64)
        keys = rows["mask"].to_numpy(np.int64), rows["bucket"].to_numpy(np.int64)
        changes = np.concatenate([[False], (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])])
        buckets = np.cumsum(changes)
        shared = np.flatnonzero(np.bincount(buckets)[buckets] > 1)
        if not len(shared):
            return pd.DataFrame({"node": [], "other": []}, dtype="int64")
        root = bucket_links(prints[shared], buckets[shared])
        moved = np.flatnonzero(root != np.arange(len(shared)))
        nodes = rows["node"].to_numpy(np.int64)[shared]
        return pd.DataFrame({"node": nodes[moved], "other": nodes[root[moved]]})

    held = None
    for rows in batches:
        if not len(rows):
            continue
        rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
        last = (rows["mask"] == rows["mask"].iloc[-1]) & (rows["bucket"] == rows["bucket"].iloc[-1])
        held = rows[last]
        if not last.all():
            yield linked(rows[~last])
    if held is not None:
        yield linked(held)


def simhash_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document, the fingerprint as 16 hexadecimal digits."""
    checkpoint_root(docs.sparkSession)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.array([fingerprint(text) for text in rows["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": rows["doc_id"], "print": prints})

    prints = docs.select("doc_id", "text").mapInPandas(take, "doc_id bigint, print bigint").checkpoint()
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    keys = F.explode(F.array(*[
        F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bucket"))
        for k, mask in enumerate(MASKS)
    ])).alias("key")
    keyed = nodes.where("node is not null").select(keys, "print", "node").select("key.mask", "key.bucket", "print", "node")
    links = keyed.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket").mapInPandas(near_prints, "node bigint, other bigint")
    groups = connected_components(links)
    named = nodes.join(groups, "node", "left").select(F.col("print").alias("of_print"), F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(named, F.col("print") == F.col("of_print"))
    return joined.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
