"""Exact links between shingle sets that met on a token, as connected groups.

An operator that finds similar texts first decides which of them may be
similar: it gives every distinct shingle set (a *node*) some tokens, and two
nodes sharing a token have met.  This module settles all meetings exactly,
without ever expanding a group into all its pairs:

1. Of the tokens on which the very same nodes meet, one is kept.  Near copies
   share most of their tokens, so little is left to join and shuffle.
2. Every node goes to the pivot it can overlap most, in tiles of bounded size.
   Within a tile, hashed bitmaps bound each overlap from above, and only pairs
   that pass have their full sets intersected.  Connected nodes are skipped.
3. Nodes that met but are still apart are compared too, if their sizes and
   bitmaps allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caddie.llm.components import connected_components
from caddie.llm.shingles import enough_bits, parity_bits, set_id, shingle_sets
from caddie.session import new_work_dir

# Most nodes, and most shingles, that one tile holds.
_TILE_NODES, _TILE_SHINGLES = 1024, 2_000_000
# Longest bitmaps compared in a tile, which bounds its memory; sets are intersected in any case.
_TILE_BITS = 2**16
# Up to so many rows of a few numbers (about 200 MB) are sent to all tasks to pick out what
# belongs to them before a shuffle; if there are more, the join shuffles both sides.
_FEW = 2**21
# Tokens of a node by which pairs that meet on many tokens are told to be the same.
_LOWEST = 16
# Longs in one bitmap.
WORDS = 16


def named_texts(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id`` and ``text`` of all rows that have an id."""
    return docs.where(F.col(f"`{id}`").isNotNull()).select(
        F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")
    )


SIGNATURE = "node long, size long, bits array<long>, wide array<long>"


def signature_columns(sets: list[np.ndarray]) -> list[pa.Array]:
    """The columns of :data:`SIGNATURE` for shingle sets: id and size of each, and its bitmaps.

    ``bits`` has the same length for all.  Larger sets fill it up, so they have
    one that grows with them, ``wide``.
    """
    bits = [parity_bits(s) for s in sets]
    flat = pa.array(np.concatenate(bits)) if bits else pa.array([], pa.int64())
    wide = [parity_bits(s, n) if (n := enough_bits(len(s))) > 64 * WORDS else None for s in sets]
    return [
        pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
        pa.array([len(s) for s in sets], pa.int64()),
        pa.ListArray.from_arrays(pa.array(np.arange(len(bits) + 1, dtype=np.int32) * WORDS), flat),
        pa.array(wide, pa.list_(pa.int64())),
    ]


def _overlap_without(differing: Column, a: str, b: str) -> Column:
    """The largest overlap of two nodes that differ in so many elements at least."""
    return F.least(F.col(f"{a}size"), F.col(f"{b}size"), F.floor((F.col(f"{a}size") + F.col(f"{b}size") - differing) / 2))


def _most_overlap(a: str, b: str) -> Column:
    """The largest overlap that the sizes and short bitmaps of two nodes allow."""
    differing = sum(
        (F.bit_count(F.get(f"{a}bits", F.lit(i)).bitwiseXOR(F.get(f"{b}bits", F.lit(i)))) for i in range(WORDS)),
        F.lit(0),
    )
    return _overlap_without(differing, a, b)


def _most_overlap_of_large(a: str, b: str) -> Column:
    """The same by the wide bitmaps, where both nodes have one and their lengths are equal or one is twice the other."""
    a_bits, b_bits = F.col(f"{a}wide"), F.col(f"{b}wide")
    words = F.least(F.size(a_bits), F.size(b_bits))
    add = lambda x, y: x.bitwiseXOR(y)
    halved = lambda bits: F.when(F.size(bits) == words, bits).otherwise(
        F.zip_with(F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), add)
    )
    differing = F.aggregate(F.zip_with(halved(a_bits), halved(b_bits), add), F.lit(0), lambda n, x: n + F.bit_count(x))
    comparable = a_bits.isNotNull() & b_bits.isNotNull() & (F.greatest(F.size(a_bits), F.size(b_bits)) <= 2 * words)
    return F.when(comparable, _overlap_without(differing, a, b)).otherwise(F.least(f"{a}size", f"{b}size"))


def _reaches(overlap: Column, a: str, b: str, percent: int) -> Column:
    """Whether an overlap makes a Jaccard similarity of ``percent`` or more."""
    return (100 + percent) * overlap >= percent * (F.col(f"{a}size") + F.col(f"{b}size"))


def _tile_links(members: list[tuple[int, np.ndarray]], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar members of one tile, found smallest sets first."""
    members = sorted({node: s for node, s in members}.items(), key=lambda m: (len(m[1]), m[0]))
    sizes = np.array([len(s) for _, s in members], np.int64)
    bits = np.array([parity_bits(s, min(enough_bits(int(sizes[-1])), _TILE_BITS)) for _, s in members]).view(np.uint64)
    group = np.arange(len(members))
    for i in range(1, len(members)):
        first = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        both = sizes[first:i] + sizes[i]
        most = (both - np.bitwise_count(bits[first:i] ^ bits[i]).sum(axis=1, dtype=np.int64)) // 2
        able = np.flatnonzero((100 + percent) * most >= percent * both)
        able = able[np.argsort(-most[able] / both[able], kind="stable")] + first
        while len(able := able[group[able] != group[i]]):
            j, able = int(able[0]), able[1:]
            a, b = members[j][1], members[i][1]
            at = np.minimum(np.searchsorted(b, a), len(b) - 1)
            if (100 + percent) * int(np.count_nonzero(b[at] == a)) >= percent * int(sizes[i] + sizes[j]):
                group[group == group[i]] = group[j]
                yield members[j][0], members[i][0]


def _distinct_meetings(met: DataFrame) -> DataFrame:
    """``met`` with one token for each set of nodes that meet.

    The nodes of a token are recognised by their number and the sums of both
    halves of their ids, which aggregate before the shuffle however many nodes
    share a token.
    """
    low, high = F.col("node").bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned("node", 32)
    sets = met.groupBy("token").agg(F.count("*").alias("n"), F.sum(low).alias("low"), F.sum(high).alias("high"))
    same = F.xxhash64("n", "low", "high").alias("nodes")
    return sets.where("n > 1").groupBy(same).agg(F.min("token").alias("token")).select("token")


def _links(texts: DataFrame, pairs: DataFrame, nodes: DataFrame, width: int, percent: int, path: str) -> DataFrame:
    """True links among nodes dealt to tiles by ``pairs`` (``pivot``, ``node``).

    A pivot with many nodes has several tiles, each with the pivot in it, so no
    task holds more than one tile of bounded size.  The places are written to
    ``path`` first: only texts that have one are shuffled.
    """
    weighed = pairs.join(nodes.select("node", "size"), "node")
    tiles = weighed.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count("*") / _TILE_NODES, F.sum("size") / _TILE_SHINGLES)).cast("int").alias("tiles")
    )
    members = pairs.join(tiles, "pivot").select("pivot", F.pmod(F.xxhash64("node"), "tiles").cast("int").alias("tile"), "node")
    pivots = tiles.select("pivot", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"), F.col("pivot").alias("node"))
    members.union(pivots).join(nodes.select("node", "id"), "node").write.parquet(path)
    places = texts.sparkSession.read.parquet(path)
    if places.count() <= _FEW:
        places = F.broadcast(places)
    bodies = texts.join(places, "id").select("pivot", "tile", "node", "text")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tiles() -> Iterator[list[tuple[int, np.ndarray]]]:
            at, members = None, []
            for batch in batches:
                keys = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
                for (pivot, tile, node), s in zip(keys, shingle_sets(batch.column(3), width), strict=True):
                    if (pivot, tile) != at:
                        yield members
                        at, members = (pivot, tile), []
                    if len(s) and set_id(s) == node:  # a repeated id may bring another text
                        members.append((node, s))
            yield members

        for members in tiles():
            if found := list(_tile_links(members, percent)) if len(members) > 1 else []:
                a, b = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return bodies.repartition("pivot", "tile").sortWithinPartitions("pivot", "tile").mapInArrow(link, "a long, b long")


def _sided(df: DataFrame, nodes: DataFrame, key: str, side: str) -> DataFrame:
    """``df`` with the signature of the node in column ``key``, its columns prefixed with ``side``."""
    return df.join(nodes.select(F.col("node").alias(key), *(F.col(c).alias(side + c) for c in ("size", "bits", "wide"))), key)


def _able_pairs(apart: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (``pivot``, ``node``) of different components that meet, if their sizes and bitmaps allow a link.

    ``apart`` holds ``token``, ``node``, its ``component`` and the token's
    ``main`` component.  Similar nodes meet on most of their tokens, so two
    nodes are paired only on the first token that both have among their
    lowest; a pair without one comes once for each token it shares.
    """
    lowest = apart.groupBy("node").agg(F.slice(F.sort_array(F.collect_set("token")), 1, _LOWEST).alias("lowest"))
    apart = apart.join(lowest, "node")
    renamed = lambda df, side: df.select(
        "token", F.col("node").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in ("component", "main", "lowest"))
    )
    left = _sided(renamed(apart.where("component <> main"), "a"), nodes, "a", "a_")
    right = _sided(renamed(apart, "b"), nodes, "b", "b_")
    shared = F.get(F.array_intersect("a_lowest", "b_lowest"), F.lit(0))
    return left.join(
        right,
        (left["token"] == right["token"])
        & (F.col("a_component") != F.col("b_component"))
        & ((F.col("a") < F.col("b")) | (F.col("b_component") == F.col("b_main")))
        & (100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size"))
        & _reaches(_most_overlap("a_", "b_"), "a_", "b_", percent)
        & _reaches(_most_overlap_of_large("a_", "b_"), "a_", "b_", percent)
        & F.coalesce(shared == left["token"], F.lit(True)),
    ).select(F.col("a").alias("pivot"), F.col("b").alias("node"))


def linked_groups(texts: DataFrame, signed: DataFrame, met: DataFrame, width: int, percent: int) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for every row of ``signed``.

    ``signed`` holds ``id`` and the :data:`SIGNATURE` of every text, ``node`` being NULL for texts without words; ``met`` holds ``token`` and
    ``node``, where rows may repeat.
    """
    spark = texts.sparkSession
    root = new_work_dir(spark, "links")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    nodes = kept(
        signed.where("node IS NOT NULL").groupBy("node").agg(
            F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("size", "bits", "wide"))
        ),
        "nodes",
    )
    tokens = kept(_distinct_meetings(met), "tokens")
    if tokens.count() <= _FEW:
        tokens = F.broadcast(tokens)
    together = kept(met.join(tokens, "token").select("token", "node").distinct(), "together")
    # Written first, so that the join is a stage of its own, in which a frequent token is split.
    ends = together.groupBy("token").agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
    met = kept(together.join(kept(ends.where("pivot <> last").drop("last"), "pivots"), "token"), "meetings")

    # A node goes to the pivot it can overlap most. One below half of the threshold's
    # distance from the pivot cannot be linked with what is linked to the pivot.
    pairs = _sided(_sided(met.where("node <> pivot").select("node", "pivot").distinct(), nodes, "node", "a_"), nodes, "pivot", "b_")
    half = max(0, 2 * percent - 100)
    bounded = pairs.where(_reaches(_most_overlap("a_", "b_"), "a_", "b_", half))
    most = F.least(_most_overlap("a_", "b_"), _most_overlap_of_large("a_", "b_"))
    share = (most / (F.col("a_size") + F.col("b_size") - most)).alias("share")
    near = bounded.select("node", "pivot", share).where(F.col("share") >= half / 100)
    dealt = kept(near.groupBy("node").agg(F.max_by("pivot", F.struct("share", "pivot")).alias("pivot")), "dealt")
    links = kept(_links(texts, dealt, nodes, width, percent, f"{root}/places"), "links")
    labels = connected_components(links)

    # What is still apart although it meets: compare it with all it could be linked to.
    own = met.select("token", "node").join(labels, "node", "left").select(
        "token", "node", F.coalesce("component", "node").alias("component")
    )
    sums = own.groupBy("token", "component").agg(F.count("*").alias("n"))
    mixed = sums.groupBy("token").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    apart = kept(own.join(kept(mixed.where("parts > 1").drop("parts"), "mixed"), "token"), "apart")
    rest = kept(_able_pairs(apart, nodes, percent).distinct(), "rest")
    if not rest.isEmpty():
        labels = connected_components(links.union(_links(texts, rest, nodes, width, percent, f"{root}/places-of-rest")))

    linked = labels.join(nodes.select("node", "id"), "node")
    smallest = linked.groupBy("component").agg(F.min("id").alias("first"))
    first = linked.join(smallest, "component").select("node", "first")
    answers = nodes.select("node", "id").join(first, "node", "left").select("node", F.coalesce("first", "id").alias("component_id"))
    return signed.select("id", "node", "size").join(kept(answers, "answers"), "node", "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
