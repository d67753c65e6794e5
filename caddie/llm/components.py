"""Connected components of a table of links, as a sequence of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caddie.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``links`` (columns ``a``, ``b``, of long type).

    Each round points every node at the smallest neighbour, merges along two
    such steps, and keeps only the links between what is still apart.  With
    random node ids the number of nodes falls by a constant factor a round.
    Rounds are written to the shared checkpoint folder, so a lost executor
    costs no recomputation of earlier rounds.  Nothing is collected.
    """
    spark = links.sparkSession
    root = new_work_dir(spark, "components")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    edges = kept(links.where("a <> b").select("a", "b").distinct(), "links")
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = kept(ends.select("node", F.col("node").alias("component")), "nodes")
    turn = 0
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parent = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("parent"))
        parent = kept(parent, f"parents-{turn}")
        above = parent.select(F.col("a").alias("parent"), F.col("parent").alias("grandparent"))
        root_of = kept(parent.join(above, "parent").select("a", F.col("grandparent").alias("root")), f"roots-{turn}")
        labels = kept(
            labels.join(root_of, F.col("component") == F.col("a"), "left").select(
                "node", F.coalesce("root", "component").alias("component")
            ),
            f"labels-{turn}",
        )
        moved = edges.join(root_of, "a").select(F.col("root").alias("x"), "b")
        moved = moved.join(root_of.withColumnRenamed("a", "b"), "b").select("x", F.col("root").alias("y"))
        edges = kept(
            moved.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            f"links-{turn}",
        )
        turn += 1
    return labels
