"""Near-duplicate removal by min-max hashing.

Every text's set of word shingles is hashed under a number of permutations,
and both the smallest and the greatest value of each are kept.  Either one is
equal for two sets with a probability of their Jaccard similarity, so a
signature costs half as many hash evaluations as one of minima alone, and its
values vary less.  Bands of several values are the keys on which texts meet;
what meets is then confirmed on the full sets.

With the default 48 permutations in 24 bands of two minima and two maxima, a
pair at the threshold of 0.85 meets with a probability of 1 - 2e-8, and a more
similar one with a higher one still.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.llm.set_links import SIGNATURE, linked_groups, named_texts, signature_columns
from caddie.llm.shingles import mix, shingle_sets
from caddie.session import new_work_dir

PERMUTATIONS = 48
_SEED = 20250613
# Shingles hashed at a time.
_BLOCK = 500_000


def min_max_values(sets: list[np.ndarray], permutations: int = PERMUTATIONS) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest hash of every set (none of them empty) under each permutation."""
    factors = np.random.default_rng(_SEED).integers(1, 2**63, (2, permutations), np.uint64) | np.uint64(1)
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    least, greatest = np.empty((2, len(sets), permutations), np.uint64)
    for k in range(permutations if sets else 0):
        hashed = (elements ^ factors[0, k]) * factors[1, k]
        hashed ^= hashed >> np.uint64(32)
        hashed *= factors[0, k]
        least[:, k] = np.minimum.reduceat(hashed, starts)
        greatest[:, k] = np.maximum.reduceat(hashed, starts)
    return least, greatest


def band_keys(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
    """One key for each band: two minima, and the maxima of the next two permutations."""
    permutations = least.shape[1]
    keys = []
    for band in range(permutations // 2):
        key = np.full(len(least), band, np.uint64)
        a, b = 2 * band, 2 * band + 1
        for part in (least[:, a], least[:, b], greatest[:, (a + 2) % permutations], greatest[:, (b + 2) % permutations]):
            key = mix(key * np.uint64(31) + part)
        keys.append(key)
    return np.stack(keys, axis=1)


def _signatures(texts: DataFrame, width: int, permutations: int) -> DataFrame:
    """Per text: the signature of its shingle set and its band keys."""
    names = ["id", *(c.split()[0] for c in SIGNATURE.split(", ")), "bands"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flushed(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            full = [s for s in sets if len(s)]
            keys = band_keys(*min_max_values(full, permutations))
            ends = np.cumsum([0, *(keys.shape[1] if len(s) else 0 for s in sets)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *signature_columns(sets), bands], names)

        ids, sets, held = [], [], 0
        for batch in batches:
            for id, s in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), width), strict=True):
                ids.append(id)
                sets.append(s)
                held += len(s)
                if held > _BLOCK:
                    yield flushed(ids, sets)
                    ids, sets, held = [], [], 0
        if ids:
            yield flushed(ids, sets)

    return texts.mapInArrow(sign, f"id long, {SIGNATURE}, bands array<long>")


def near_duplicates(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    width: int = 3,
    percent: int = 85,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of
    ``width``-word shingles is at least ``percent`` / 100.  ``component_id`` is
    the smallest id reachable by links, the document's own included, and only
    the document of that id is ``kept``.  Texts without words, or NULL, are
    linked with nothing and kept.  Rows that repeat an id each get a row; rows
    without an id are left out, as nothing can name them.

    ``permutations`` must be even.  Fewer make a link at the threshold easier
    to miss, and none is ever made up.
    """
    texts = named_texts(docs, id, text)
    path = new_work_dir(texts.sparkSession, "min-max")
    _signatures(texts, width, permutations).write.parquet(path)
    signed = texts.sparkSession.read.parquet(path)
    met = signed.select(F.explode("bands").alias("token"), "node")
    groups = linked_groups(texts, signed.drop("bands"), met, width, percent)
    return groups.select(
        F.col("id").alias(id), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
