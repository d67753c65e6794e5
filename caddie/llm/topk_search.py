"""Exact nearest neighbours by inner product, by branch and bound over columns.

Vectors are stored column by column.  A query adds up its scores one block of
dimensions at a time; after each block, the lengths of what remains of both
vectors bound how much a candidate can still gain, and candidates that cannot
reach the best ``k`` any more are dropped from all later blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Vectors in one block of queries and of candidates: what one task holds at a time.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 16_384
_DIMENSIONS = 16


def quantised(vectors: DataFrame, id: str, embedding: str, scale: int = 64, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, ``vector`` (every component x as floor(``scale`` * x)) and the columns ``keep``.

    Rows without an id, and vectors that are NULL, empty or hold a NULL or
    non-finite component, are left out.
    """
    x = F.col(f"`{embedding}`")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(f"`{id}`").isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(f"`{id}`").cast("long").alias("vec_id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
        *keep,
    )


def best_of_block(
    query: np.ndarray, query_rest: np.ndarray, columns: np.ndarray, rest: np.ndarray, alive: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the candidates that may be among the ``k`` best, ties included.

    ``columns`` holds one row per dimension; ``rest`` and ``query_rest`` hold
    the lengths of what follows each block of dimensions.
    """
    score = np.zeros(len(alive), columns.dtype)
    floor = -np.inf
    for b, start in enumerate(range(0, len(query), _DIMENSIONS)):
        part = columns[start : start + _DIMENSIONS]
        score = score + query[start : start + _DIMENSIONS] @ (part if len(alive) == columns.shape[1] else part[:, alive])
        if len(alive) <= k:
            continue
        if floor == -np.inf and start + _DIMENSIONS < len(query):  # exact scores of the most promising
            top = np.argpartition(-score, k)[:k]
            floor = (query @ columns[:, alive[top]]).min()
        gain = query_rest[b] * rest[b][alive]
        keep = score + gain * (1 + 1e-9) + 1e-6 >= floor
        alive, score = alive[keep], score[keep]
    return alive, score


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, ties to the smaller id.

    Both tables have ``vec_id`` and an integer ``vector``.  A query never finds
    rows of its own id, and only vectors of its own length.  Blocks of queries
    meet blocks of candidates, one pair of blocks at a time, and each pair
    gives at most ``k`` rows a query.  Scores are exact while they and their
    partial sums stay below 2**53.

    Repeated rows count once.  Where an id has several vectors, a query and a
    candidate score as their best pair of vectors, so each query id gets ``k``
    different neighbours.
    """
    queries, candidates = (df.dropDuplicates(["vec_id", "vector"]) for df in (queries, candidates))
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_queries, n_candidates = blocks(queries, QUERY_BLOCK), blocks(candidates, CANDIDATE_BLOCK)
    key = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("*", F.size("vector").alias("n"), key(n_queries).alias("q")).select("*", every(n_candidates).alias("c"))
    right = candidates.select("*", F.size("vector").alias("n"), key(n_candidates).alias("c")).select("*", every(n_queries).alias("q"))

    def search(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(q) and len(c):
            c = c.sort_values("vec_id")
            ids = c["vec_id"].to_numpy()
            spare = len(ids) - len(np.unique(ids))  # places that further vectors of the same ids may take
            columns = np.ascontiguousarray(np.stack(c["vector"].to_numpy()).T, np.float64)
            order = np.argsort(-np.square(columns).sum(axis=1), kind="stable")  # the heaviest dimensions first
            columns = columns[order]
            starts = range(_DIMENSIONS, len(columns) + _DIMENSIONS, _DIMENSIONS)
            rest = np.stack([np.sqrt(np.square(columns[s:]).sum(axis=0)) for s in starts])
            for query_id, vector in zip(q["vec_id"], q["vector"], strict=True):
                v = np.asarray(vector, np.float64)[order]
                v_rest = np.array([np.sqrt(np.square(v[s:]).sum()) for s in starts])
                others = np.flatnonzero(ids != query_id)
                at, score = best_of_block(v, v_rest, columns, rest, others, k + spare)
                best = np.lexsort((ids[at], -score))
                best = best[np.sort(np.unique(ids[at][best], return_index=True)[1])][:k]
                found.append((query_id, ids[at][best], score[best]))
        return pd.DataFrame(
            {
                "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                "vec_id": np.concatenate([f[1] for f in found] or [[]]).astype(np.int64),
                "score": np.concatenate([f[2] for f in found] or [[]]).astype(np.int64),
            }
        )

    keys = ["n", "q", "c"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
