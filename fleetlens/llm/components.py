"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.tables import landed


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every linked node but the roots.

    ``links`` has two integer columns; their names and the direction of a link do not matter. Each
    round hangs every node below its smallest neighbour and lets that neighbour's own parent take
    its place, so long chains shorten by half a round. Rounds are written to the shared work folder.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = landed(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct(), "links")
    while True:
        parents = edges.groupBy("node").agg(F.min("low").alias("root"))
        below = edges.join(parents, "node")
        hung = (below.select("node", F.col("root").alias("low"))
                .unionByName(below.where("low > root").select(F.col("low").alias("node"), F.col("root").alias("low"))).distinct())
        above = parents.select(F.col("node").alias("low"), F.col("root").alias("up"))
        edges = landed(hung.join(above, "low", "left")
                       .select("node", F.coalesce("up", "low").alias("low"), F.col("up").isNotNull().alias("moved")), "links")
        rows, nodes, moved = edges.agg(F.count("*"), F.count_distinct("node"), F.max("moved")).first()
        edges = edges.select("node", "low")
        if not moved and rows == nodes:
            return edges.withColumnRenamed("low", "root")
        edges = edges.distinct()
