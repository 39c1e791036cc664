"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    In each round every node points to its smallest neighbour, chains of pointers are
    followed to their end in steps that double, and the links are carried over to what
    their ends point to. Every tree of pointers so becomes one node, which leaves half
    of the nodes at most.
    No rows reach the driver. Links of a node with itself are ignored.
    """
    links = links.select("a", "b").where("a <> b").checkpoint()
    found: DataFrame | None = None
    while found is None or not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        points = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
        points = points.select("node", F.least("node", "to").alias("to"), F.lit(True).alias("moved")).checkpoint()
        while not points.where("moved").isEmpty():
            further = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
            points = (
                points.join(further, "to")
                .select("node", F.col("next").alias("to"), (F.col("next") < F.col("to")).alias("moved"))
                .checkpoint()
            )
        if found is None:
            found = points.withColumnRenamed("to", "component")
        else:
            further = points.select(F.col("node").alias("component"), "to")
            found = found.join(further, "component", "left").select(
                "node", F.coalesce("to", "component").alias("component")
            )
        links = (
            links.join(points.select(F.col("node").alias("a"), F.col("to").alias("c")), "a")
            .join(points.select(F.col("node").alias("b"), F.col("to").alias("d")), "b")
            .select(F.col("c").alias("a"), F.col("d").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return found


def local_roots(n: int, a: list[int], b: list[int]) -> list[int]:
    """For each of ``n`` nodes in memory, the smallest node that the links ``a[i], b[i]`` join it to."""
    root = list(range(n))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for x, y in zip(a, b, strict=True):
        x, y = find(x), find(y)
        root[max(x, y)] = min(x, y)
    return [find(x) for x in range(n)]
