"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import Workspace


def connected_components(work: Workspace, links: DataFrame, name: str = "components") -> DataFrame:
    """``id, component`` for every id in ``links (a, b)``; the component is its smallest id.

    Alternates two steps until nothing changes: every node passes the smallest
    node it knows to its larger neighbours, then to its smaller ones. Both are
    a minimum per node and a join. The minima are written before they are joined:
    Spark then knows their size, and splits a node with very many links over tasks,
    which it can't do where a join reads an aggregate directly. The number of steps
    grows with the logarithm of the longest chain.
    """
    def star(edges: DataFrame, large: bool, step: int) -> DataFrame:
        # edges hold u > v
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        source = both if large else edges
        least = work.save(source.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u")),
                          f"{name}-{'larger' if large else 'smaller'}-{step}")
        near = source.filter("v > u") if large else edges
        passed = near.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.select("u", F.col("m").alias("v"))
        return (passed if large else passed.union(own)).filter("u > v").distinct()

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges = work.save(edges, f"{name}-0")
    before, step = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
        passed = work.save(star(edges, True, step), f"{name}-passed-{step}")
        edges = work.save(star(passed, False, step), f"{name}-{step}")
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        roots.select("id", F.col("id").alias("component")))
