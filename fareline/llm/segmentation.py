"""The best segmentations of texts into the pieces of a SentencePiece vocabulary, and back.

A segmentation's score is the sum of its pieces' scores. Forward Viterbi search
over the lattice of pieces gives, for each position, the best score of what lies
before it. Those scores are exact estimates for an A* search from the end, which
therefore yields the segmentations in order, best first.

Pieces do not cross the start of a word, so the lattice falls apart into words,
whose results are remembered. The N best of a text differ from its best only in
the N - 1 words whose second-best segmentation costs least. New words of a batch of
texts are searched together, those of one length at a time.

Characters without a piece, and the character that the vocabulary uses for spaces,
are written as bytes, so decoding gives back every text exactly. A null text is
encoded like an empty one, with no pieces. Repeated rows get equal results.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
LITERAL_SPACE = "\udfff"  # stands for SPACE within a text; no valid text holds a lone surrogate
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*")
KNOWN_WORDS = 800_000
KNOWN_OTHERS = 100_000
ORDINARY_LENGTH = 40
MANY_WORDS = 200  # from so many of one length on, a common search is faster than one for each
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22
SCHEMA = "doc_id bigint, ids array<int>, scores array<double>, n_pieces array<int>, exact boolean"

Segmentation = tuple[float, tuple[int, ...]]
Word = tuple[float, float, bytes]


class Known(dict):
    """Results of ``find`` by word, remembered up to ``KNOWN_WORDS`` words of ordinary length."""

    def __init__(self, find):
        self.find = find

    def __missing__(self, word: str) -> Word:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        found = self.find(word)
        if len(word) <= ORDINARY_LENGTH:
            self[word] = found
        return found


def code_points(words: list[str]) -> np.ndarray:
    """The characters of words of one length, a row for each position."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).T.astype(np.uint64)


class PieceTable:
    """Looks up many parts of words at once by 64-bit hashes, which are extended character by character."""

    def __init__(self, pieces: dict[str, tuple[float, tuple[int]]]):
        names = sorted(pieces, key=len)
        found = [np.zeros(0, np.uint64)]
        for _, group in itertools.groupby(names, key=len):
            chars = code_points(list(group))
            found.append(functools.reduce(self.extend, chars, np.zeros(chars.shape[1], np.uint64)))
        hashes = np.concatenate(found)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.scores = np.array([pieces[name][0] for name in names])[order]
        self.ids = np.array([pieces[name][1][0] for name in names], np.int32)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def extend(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return (hashes + chars + np.uint64(1)) * HASH_FACTOR

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` belong to pieces, and the places of those pieces in this table."""
        maybe = self.filter[hashes >> np.uint64(64 - FILTER_BITS)].nonzero()[0]
        wanted = hashes[maybe]
        places = self.hashes.searchsorted(wanted)
        places[places == len(self.hashes)] = 0
        same = self.hashes[places] == wanted
        return maybe[same], places[same]


class Pieces:
    """The vocabulary of a SentencePiece model, with the best segmentations of words."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces: dict[str, tuple[float, tuple[int]]] = {}
        self.text: list[bytes] = []
        self.bytes: dict[int, int] = {}
        for k in range(model.get_piece_size()):
            piece = model.id_to_piece(k)
            if model.is_byte(k):
                self.bytes[int(piece[1:-1], 16)] = k
                self.text.append(bytes([int(piece[1:-1], 16)]))
            else:
                self.text.append(piece.replace(SPACE, " ").encode())
                if not (model.is_control(k) or model.is_unknown(k)):
                    self.pieces[piece] = (model.get_score(k), (k,))
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("pieces of this vocabulary cross the start of a word")
        self.longest = max(map(len, self.pieces), default=1)
        self.byte_score = -float(len(self.text))  # below every piece
        self.known = Known(self.first)
        self.others = functools.lru_cache(KNOWN_OTHERS)(self.word_best)  # few words have close runners-up, and they recur
        single_bytes = {chr(b): (self.byte_score, (k,)) for b, k in self.bytes.items() if b < 128}
        self.table = PieceTable(single_bytes | self.pieces)

    def lattice(self, word: str) -> tuple[list[list[tuple[float, int, float, tuple[int, ...]]]], list[float]]:
        """For each position the pieces that end there, and the best score of what lies before it.

        A piece is given as the best score up to its end with it, its start, its own score and its ids.
        """
        get, longest = self.pieces.get, self.longest
        ending, before = [[]], [0.0]
        for end in range(1, len(word) + 1):
            edges = [
                (before[start] + known[0], start, known[0], known[1])
                for start in range(end - longest if end > longest else 0, end) if (known := get(word[start:end]))
            ]
            if not edges or edges[-1][1] != end - 1:
                raw = word[end - 1].replace(LITERAL_SPACE, SPACE).encode("utf-8", "surrogatepass")
                score = self.byte_score * len(raw)
                edges.append((before[-1] + score, end - 1, score, tuple(self.bytes[b] for b in raw)))
            ending.append(edges)
            before.append(max(edges)[0])
        return ending, before

    def first(self, word: str) -> Word:
        """A word's best score, how much the second-best segmentation loses, and the best ids as bytes.

        The search from the end opens only the best path's positions before it
        arrives, so the best of the other pieces it saw is the runner-up.
        """
        ending, before = self.lattice(word)
        position, behind, second, path = len(word), 0.0, -math.inf, []
        while position:
            best = max(ending[position])
            for edge in ending[position]:
                if edge is not best and edge[0] + behind > second:
                    second = edge[0] + behind
            path.append(best[3])
            behind += best[2]
            position = best[1]
        ids = [k for piece in reversed(path) for k in piece]
        return before[-1], before[-1] - second, array("i", ids).tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the results of ``first`` for new words of ordinary length."""
        new = set(itertools.filterfalse(self.known.__contains__, words))  # looks up the few words, not the many known ones
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = words
        for length, group in itertools.groupby(sorted(new, key=len), key=len):
            alike = list(group)
            if length <= ORDINARY_LENGTH and len(alike) >= MANY_WORDS:
                self.learn_equally_long(alike, length)

    def learn_equally_long(self, words: list[str], length: int) -> None:
        """The two searches of ``first`` for many words in step; those with characters of several bytes and no piece are left to it."""
        chars, reached_end = code_points(words), np.ones(len(words), bool)
        scores = self.table.scores
        before = np.full((length + 1, len(words)), -np.inf)
        before[0] = 0
        runner_up = np.full_like(before, -np.inf)
        starts, pieces = np.zeros(before.shape, np.int32), np.zeros(before.shape, np.int32)
        hashes = np.zeros((length, len(words)), np.uint64)
        for end in range(1, length + 1):
            first = max(0, end - self.longest)
            hashes[first:end] = self.table.extend(hashes[first:end], chars[end - 1])
            for start in range(first, end):
                found, places = self.table.find(hashes[start])
                reached, best = before[start][found] + scores[places], before[end][found]
                runner_up[end][found] = np.maximum(runner_up[end][found], np.minimum(reached, best))
                better = reached >= best
                at = found[better]
                before[end][at], starts[end][at], pieces[end][at] = reached[better], start, places[better]
            single = np.zeros(len(words), bool)
            single[found] = True  # those whose last character is a piece
            reached_end &= single
        open_, position = np.flatnonzero(reached_end), np.full(len(words), length)
        behind, second = np.zeros(len(words)), np.full(len(words), -np.inf)
        path, used = np.zeros((len(words), length), np.int32), np.zeros(len(words), np.int32)
        while len(open_):
            here = position[open_], open_
            second[open_] = np.maximum(second[open_], runner_up[here] + behind[open_])
            used[open_] += 1
            path[open_, length - used[open_]] = self.table.ids[pieces[here]]
            behind[open_] += scores[pieces[here]]
            position[open_] = starts[here]
            open_ = open_[position[open_] > 0]
        whole, ids, size = np.flatnonzero(reached_end), path.tobytes(), path.itemsize
        total = before[length, whole]
        results = zip(whole.tolist(), total.tolist(), (total - second[whole]).tolist(), used[whole].tolist())
        for k, score, loss, count in results:
            stop = (k + 1) * length * size
            self.known[words[k]] = score, loss, ids[stop - count * size : stop]

    def word_best(self, word: str, n: int) -> list[Segmentation]:
        """The ``n`` best segmentations of a word, best first, or all if there are fewer."""
        ending, _ = self.lattice(word)
        found: list[Segmentation] = []
        order = itertools.count(0, -1)  # of equal scores the one reached last, which lies nearest to the start
        open_ends: list = [(0.0, next(order), None, len(word), 0.0)]
        while open_ends and len(found) < n:
            total, _, path, position, behind = heapq.heappop(open_ends)
            if position == 0:
                ids = []
                while path:
                    piece, path = path
                    ids += piece
                found.append((-total, tuple(ids)))
                continue
            for reached, start, score, ids in ending[position]:
                heapq.heappush(open_ends, (-(reached + behind), next(order), (ids, path), start, score + behind))
        return found

    @staticmethod
    def words(text: str) -> list[str]:
        return WORDS.findall(SPACE + text.replace(SPACE, LITERAL_SPACE).replace(" ", SPACE)) if text else []

    def best(self, words: list[str], n: int) -> list[tuple[float, bytes]]:
        """Score and ids, as bytes, of the ``n`` best segmentations of a text's words, best first."""
        if not words:
            return [(0.0, b"")]
        scores, losses, ids = zip(*map(self.known.__getitem__, words))
        found: list[tuple[float, dict[int, bytes]]] = [(sum(scores), {})]  # with the words cut otherwise than in the best one
        for loss, k in heapq.nsmallest(n - 1, zip(losses, range(len(words)))):
            if loss < math.inf:
                (best, _), *others = (self.others if len(words[k]) <= ORDINARY_LENGTH else self.word_best)(words[k], n)
                more = [(total - best + score, cut | {k: array("i", held).tobytes()}) for total, cut in found for score, held in others]
                found = sorted(found + more, key=lambda x: -x[0])[:n]
        results, best_ids = [], b"".join(ids)
        for score, cut in found:
            held = best_ids
            for k in sorted(cut, reverse=True):  # from the end, so that what lies before stays in place
                start = sum(map(len, ids[:k]))
                held = held[:start] + cut[k] + held[start + len(ids[k]) :]
            results.append((score, held))
        return results

    def decode(self, ids) -> str:
        """The text whose segmentation ``ids`` are."""
        return b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@functools.cache
def vocabulary(path: str) -> Pieces:
    """The pieces of a model, kept by each Python worker with the words it knows for its later tasks."""
    return Pieces(path)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def id_lists(held: list[bytes]) -> pa.ListArray:
    """A column of id lists, each given as the bytes of its ids."""
    ends = np.cumsum([0] + [len(ids) // 4 for ids in held], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(held), np.int32)))


def segment(docs: DataFrame, model: str | None = None, n_best: int = 3, all_ids: bool = True) -> DataFrame:
    """The ids, scores and piece counts of each document's ``n_best`` best segmentations.

    ``ids`` are those of the best one, ``other_ids`` (left out without ``all_ids``) those of the next ones in order.
    ``exact`` says whether decoding the ids gives the text back. ``model`` is the
    path of a SentencePiece model, which every machine must have; it defaults to
    ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    path = model or default_model()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(path)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                split = [pieces.words(text) for text in texts]
                pieces.learn(set().union(*split))
                found = [pieces.best(words, n_best) for words in split]
                columns = {
                    "doc_id": part.column("doc_id"), "ids": id_lists([results[0][1] for results in found]),
                    "scores": pa.array([[score for score, _ in results] for results in found], pa.list_(pa.float64())),
                    "n_pieces": pa.array([[len(held) // 4 for _, held in results] for results in found], pa.list_(pa.int32())),
                    "exact": pa.array([pieces.decode(np.frombuffer(results[0][1], np.int32).tolist()) == text for results, text in zip(found, texts)], pa.bool_()),
                }
                if all_ids:
                    ends = np.cumsum([0] + [len(results) - 1 for results in found], dtype=np.int32)
                    others = id_lists([held for results in found for _, held in results[1:]])
                    columns["other_ids"] = pa.ListArray.from_arrays(pa.array(ends), others)
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, SCHEMA + ", other_ids array<array<int>>" * all_ids)


def decode_table(rows: DataFrame, ids: str = "ids", text: str = "text", model: str | None = None) -> DataFrame:
    """``rows`` with a column ``text``: what the piece ids in column ``ids`` stand for.

    Null ids give a null text, and no ids an empty one. An id that is null or not in the vocabulary gives a null text too.
    """
    path = model or default_model()

    @F.pandas_udf("string")
    def decoded(column: pd.Series) -> pd.Series:
        pieces = vocabulary(path)
        known = range(len(pieces.text))
        return pd.Series([
            pieces.decode(held) if held is not None and all(k in known for k in held) else None
            for held in (None if x is None else [-1 if k != k else int(k) for k in x] for x in column)
        ], dtype=object)

    return rows.withColumn(text, decoded(F.col(f"`{ids}`")))
