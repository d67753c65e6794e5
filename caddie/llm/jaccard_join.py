"""Exact similarity self-join of documents on word shingles, returned as groups.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold; the result gives every document the smallest id it is linked to,
directly or through others.  No link between different texts is missed, and
no group is ever expanded into all its pairs:

1. Texts of equal shingle sets become one node.
2. Similar sets must share one of their rarest elements (the prefix of each set
   in a common order), so only nodes meeting on such an element are compared.
3. Meeting nodes are dealt to tiles of bounded size around a common pivot.
   Within a tile, nodes of compatible size are compared by hashed bitmaps,
   whose differing bits bound the overlap from above, and only pairs that pass
   have their sorted sets intersected.  Nodes already connected are skipped.
4. Pairs still apart that meet on a rare element and pass the same bounds are
   compared too, until every possible link has been settled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.llm.batches import by_bytes
from caddie.llm.set_links import SIGNATURE, linked_groups, named_texts, signature_columns
from caddie.llm.shingles import set_id, shingle_sets
from caddie.session import new_work_dir

# Hash buckets in which occurrences of shingles are counted to tell rare from frequent ones.
_BUCKETS = 2**16
# Bytes of text whose shingles a task holds at a time, beside the batch that Spark hands it.
_BYTES = 1_000_000


def _bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of the whole corpus fall into each bucket: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                np.add.at(total, (s & np.uint64(_BUCKETS - 1)).astype(np.int64), 1)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    out = np.zeros(_BUCKETS, np.int64)
    for bucket, n in rows:
        out[bucket] = n
    return out


def _signatures(texts: DataFrame, width: int) -> DataFrame:
    """Per document: its id and the signature of its shingle set."""
    names = ["id", *(c.split()[0] for c in SIGNATURE.split(", "))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 1, _BYTES):
            sets = list(shingle_sets(batch.column(1), width))
            yield pa.RecordBatch.from_arrays([batch.column(0), *signature_columns(sets)], names)

    return texts.select("id", "text").mapInArrow(sign, f"id long, {SIGNATURE}")


def _rare_shingles(texts: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each set: any set similar to it has one of them among its own."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_bytes(batches, 0, _BYTES):
            tokens, nodes, sizes = [np.empty(0, np.uint64)], [], []
            for s in shingle_sets(batch.column(0), width):
                node = set_id(s) if len(s) else None
                if node is None or node in seen:
                    continue
                if len(seen) > 500_000:  # only saves repeats, so it may be forgotten
                    seen.clear()
                seen.add(node)
                keep = len(s) - -(-percent * len(s) // 100) + 1
                order = np.lexsort((s, counts[(s & np.uint64(_BUCKETS - 1)).astype(np.int64)]))
                tokens.append(s[order[:keep]])
                nodes.append(node)
                sizes.append(keep)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), sizes))],
                ["token", "node"],
            )

    return texts.select("text").mapInArrow(rare, "token long, node long")


def _written(signed: DataFrame) -> str:
    path = new_work_dir(signed.sparkSession, "jaccard")
    signed.write.parquet(path)
    return path


def similar_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included.  Texts without words are linked with nothing.  Rows that repeat
    an id each get a row; rows without an id are left out, as nothing can name
    them.
    """
    texts = named_texts(docs, id, text)
    signed = texts.sparkSession.read.parquet(_written(_signatures(texts, width)))
    met = _rare_shingles(texts, width, percent, _bucket_counts(texts, width))
    return linked_groups(texts, signed, met, width, percent).withColumnRenamed("id", id)
