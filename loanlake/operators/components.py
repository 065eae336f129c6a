"""Connected components of a link table, without gathering any node's links in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.session import work_dir


def link_components(spark: SparkSession, links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Per linked node, the smallest node it reaches: columns ``node`` and ``component``.

    Every link points from its larger to its smaller end.  A node with several smaller neighbours
    keeps the smallest and passes the others on as links to that one, until each node has one
    parent; then parents are replaced by theirs until all are roots.  Each step is written to the
    checkpoint folder and read again, so a lost executor repeats one step at most, and joins read
    both sides from files, so adaptive execution can split a node that many links share.
    Null ends and links of a node to itself are ignored.
    """
    path, step = work_dir(spark, "components"), 0

    def stored(df: DataFrame) -> DataFrame:
        nonlocal step
        step += 1
        df.write.parquet(f"{path}/{step}")
        return spark.read.schema(df.schema).parquet(f"{path}/{step}")

    a, b = F.col(left), F.col(right)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    while True:
        parents = stored(edges.groupBy("node").agg(F.min("parent").alias("parent"), F.count("parent").alias("n")))
        shared = parents.where("n > 1").select("node", F.col("parent").alias("smallest"))
        if shared.isEmpty():
            break
        passed = edges.join(shared, "node").where("parent > smallest").select(
            F.col("parent").alias("node"), F.col("smallest").alias("parent")
        )
        edges = stored(parents.select("node", "parent").union(passed).distinct())
    forest = parents.select("node", "parent")
    while True:
        above = forest.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(forest.join(above, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")))
        if jumped.where("moved").isEmpty():
            return forest.select("node", F.col("parent").alias("component"))
        forest = jumped.select("node", "parent")
