"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One star step: hang the neighbours of each node on the smallest of them.

    The large step moves a node's larger neighbours, the small step its smaller ones and the node itself.
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both if large else both.where("v < u")
    least = near.groupBy(F.col("u").alias("c")).agg(F.min("v").alias("low"))
    joined = near.join(least, F.col("u") == F.col("c"))
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
    else:
        moved = (joined.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(least.select(F.col("c").alias("u"), F.col("low").alias("v"))))
    return moved.where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (u, v): rows (node, component), the smallest node of the component.

    Alternating star steps halve the distances in each round, so a few rounds are enough. Every round is written
    to the checkpoint folder, from where lost executors read it again. No step collects a component in one place.
    """
    def summary(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    larger, smaller = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    current = edges.where("u <> v").select(larger, smaller).distinct().checkpoint()
    before, now = None, summary(current)
    while now != before:
        current = _star(_star(current, large=True), large=False).checkpoint()
        before, now = now, summary(current)
    roots = current.select("v").distinct()
    return (current.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(roots.select(F.col("v").alias("node"), F.col("v").alias("component"))))
