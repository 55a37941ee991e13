"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratewise.session import materialize


def components(links: DataFrame, folder: str) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``); a component is named
    by its smallest id.

    Each pass hangs the larger neighbours of every id, and then the smaller ones, on its
    smallest neighbour, until each id links to the smallest of its component only. Passes
    grow with the logarithm of the longest chain. No task gathers the neighbours of an id.
    """

    def to_smallest(edges: DataFrame) -> DataFrame:
        """``edges`` with ``a`` as the centre: each ``b`` links to the least of a's group."""
        least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        return edges.join(least, "a")

    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0"
    )
    state, step = None, 0
    while True:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down = to_smallest(hung)
        edges = down.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            down.select("a", F.col("low").alias("b"))
        )
        seen = Observation()
        edges = edges.where("a <> b").distinct().observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")
        )
        edges = materialize(edges, f"{folder}/{step}")
        if state == (state := seen.get):
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
