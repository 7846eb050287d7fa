"""Packing of tokenized documents into training sequences of nearly equal length.

A document's tokens are cut into pieces. Whole sequences are cut off first; the
rest goes, in pieces, into a pool. A full pool is spread over as few sequences as
can hold it by multiway differencing: partial partitions, one slot for each
sequence, are merged largest spread first, the fullest slots of one with the
emptiest of the other. If a sequence comes out too long, the pool gets one
more. Pools are of fixed size and lie within one input partition, so the work is
one pass without a shuffle, and a lost task is simply run again.

A null or empty text gives the end token alone. Repeated rows are packed as often
as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)
#: Words of letters only, and what may follow them, need neither normalisation nor splitting.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]*)")
INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
KNOWN_WORDS = 400_000


#: How the tokenizer spells bytes: visible ones as themselves, the others as characters from 256 on.
SPELLING = {byte: 256 + k for k, byte in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}


class WordIds(dict):
    """Token ids of white-space separated words as little-endian bytes, remembered up to ``KNOWN_WORDS`` words.

    Tokens of this tokenizer never span white space, so a text's ids are those of its words.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.split = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}

    def plain(self, part: str) -> bytes:
        """The ids of a run of lower-case letters or of marks."""
        if (found := self.parts.get(part)) is None:
            spelled = part if part.isascii() else part.encode().decode("latin-1").translate(SPELLING)
            found = self.parts[part] = array("I", [token.id for token in self.split(spelled)]).tobytes()
        return found

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(self.parts) >= KNOWN_WORDS:
            self.parts.clear()
        if plain := PLAIN.fullmatch(word):
            letters, marks = plain.groups()
            found = self.plain(letters.lower()) + (self.plain(marks) if marks else b"")
        else:
            found = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 40:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        words = re.split("[ \t\n\x0b\x0c\r]+", text) if INFORMATION_SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))


def spread(lengths: list[int], sequences: int) -> list[list[int]]:
    """Spread pieces over ``sequences`` by multiway differencing; the indices of each sequence's pieces."""
    heap = []
    for k, length in enumerate(lengths):
        sums = np.zeros(sequences, np.int64)
        sums[-1] = length
        heap.append((-length, k, sums, [None] * (sequences - 1) + [k]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, k, sums, held = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        sums = sums + others[::-1]
        order = np.argsort(sums, kind="stable")
        joined = [a if b is None else b if a is None else (a, b) for a, b in zip(held, reversed(more))]
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), k, sums, [joined[j] for j in order]))
    found = []
    for tree in heap[0][3] if heap else []:
        members, open_nodes = [], [] if tree is None else [tree]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes.extend(node) if isinstance(node, tuple) else members.append(node)
        found.append(members)
    return found


def fill(lengths: list[int], capacity: int) -> list[list[int]]:
    """As few sequences of at most ``capacity`` tokens as differencing finds, from the least possible number upward."""
    sequences = -(-sum(lengths) // capacity)
    while True:
        found = spread(lengths, sequences)
        if all(sum(lengths[k] for k in members) <= capacity for members in found):
            return [members for members in found if members]
        sequences += 1


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_token: int = 1,
                   piece_tokens: int = 512, pool_pieces: int = 768) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence; see ``SCHEMA``.

    ``start`` and ``length`` locate the piece in its document's ids, ``offset``
    in its sequence. ``tokenizer`` is the path of a tokenizer file, which every
    machine must have; it defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.array([end_token], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(path)
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 40
        pool: list[tuple] = []

        def emptied() -> list[tuple]:
            nonlocal sequence
            rows = []
            for members in fill([piece[2] for piece in pool], capacity) if pool else []:
                offset = 0
                for k in sorted(members):
                    rows.append((*pool[k], sequence, offset))
                    offset += pool[k][2]
                sequence += 1
            pool.clear()
            return rows

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    length = capacity if total - start >= capacity else min(piece_tokens, total - start)
                    piece = (doc_id, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), total)
                    if length == capacity:
                        rows.append((*piece, sequence, 0))
                        sequence += 1
                    else:
                        pool.append(piece)
                    start += length
                if len(pool) >= pool_pieces:
                    rows += emptied()
            yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(emptied(), columns=names)

    return docs.select("doc_id", "text").mapInPandas(pack, SCHEMA)
