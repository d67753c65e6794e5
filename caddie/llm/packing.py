"""Packs tokenised documents into training sequences of equal length and similar cost.

Attention makes a long document dearer than two short ones of the same total
length, so sequences of equal length can differ in cost.  Documents are
assigned in descending length, each to the sequence that has cost least so far
and still has room.  Packing runs within each input partition, over a bounded
number of documents at a time: it needs no shuffle and little memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caddie.llm.batches import by_bytes

# How byte-level BPE splits a text before merging.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_TEXT = "<|endoftext|>"
# Documents packed together at a time.
WINDOW = 4096
Piece = tuple[int | None, int, np.ndarray, int]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(t): int(n) for t, n in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def piece_cost(length: int, capacity: int) -> float:
    """Cost of one piece: linear layers grow with its length, attention with the square."""
    return length + length * length / capacity


def assign(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Sequences of at most ``capacity`` tokens that hold all ``pieces``.

    There are as few sequences as the tokens need, so together they leave less
    than one sequence of padding.  A piece is cut only when no sequence has
    room for the whole of it; then the roomiest one is filled.
    """
    total = sum(len(p[2]) for p in pieces)
    sequences: list[list[Piece]] = [[] for _ in range(-(-total // capacity))]
    cost, room = np.zeros(len(sequences)), np.full(len(sequences), capacity)
    todo = sorted(pieces, key=lambda p: len(p[2]))
    while todo:
        doc, start, ids, n = todo.pop()
        at = int(np.where(room >= len(ids), cost, np.inf).argmin())
        if room[at] < len(ids):
            at = int(room.argmax())
            todo.append((doc, start + int(room[at]), ids[room[at] :], n))
            ids = ids[: room[at]]
        sequences[at].append((doc, start, ids, n))
        cost[at] += piece_cost(len(ids), capacity)
        room[at] -= len(ids)
    return sequences


def pack_documents(
    docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``capacity`` tokens.

    Every document is its byte-level BPE ids followed by ``end_id``; an empty or
    NULL text is the end id alone.  ``start`` counts the document's ids before
    the piece, ``tokens`` holds the ids as little-endian unsigned 32-bit
    integers, and ``offset`` is the piece's place in the sequence, without
    gaps.  Repeated rows are packed each for itself.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    types = [pa.int64()] * 6 + [pa.binary()]

    def rows(sequences: list[list[Piece]], first: int) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(sequences), 1000):
            out = []
            for at, pieces in enumerate(sequences[i : i + 1000], first + i):
                offset = 0
                for doc, start, ids, n in pieces:
                    out.append((doc, start, len(ids), n, at, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
            columns = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        next_id = TaskContext.get().partitionId() << 40
        full: list[list[Piece]] = []
        waiting: list[Piece] = []
        for batch in by_bytes(batches, 1):
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoding.encode_to_numpy(body or "", allowed_special="all"), np.uint32(end_id))
                whole = len(ids) // capacity * capacity
                full += [[(doc, s, ids[s : s + capacity], len(ids))] for s in range(0, whole, capacity)]
                if whole < len(ids):
                    waiting.append((doc, whole, ids[whole:], len(ids)))
                if len(waiting) >= WINDOW or len(full) >= WINDOW:
                    full += assign(waiting, capacity)
                    yield from rows(full, next_id)
                    next_id += len(full)
                    full, waiting = [], []
        full += assign(waiting, capacity)
        yield from rows(full, next_id)

    own = docs.select(docs[f"`{id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return own.mapInArrow(
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary",
    )
