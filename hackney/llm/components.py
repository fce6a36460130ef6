"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.session import checkpoint_root


def _point_to_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """Links between the least neighbour (or itself) of each ``node`` and its ``other`` ends."""
    least = links.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("least"))
    return links.join(least, node)


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node its ``root``, the least node reachable from it, itself included.

    ``links`` has two columns of comparable ends. Alternating star steps: every node's
    larger neighbours are linked to its least one, then its smaller neighbours and
    itself are. Paths halve each time, so the number of steps grows with the logarithm
    of the longest path. Only minima are gathered, never a node's neighbours, and each
    step is checkpointed.
    """
    checkpoint_root(links.sparkSession)
    one, two = links.columns
    links = (
        links.where(F.col(one) != F.col(two))
        .select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _state(links)
    while now != before:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = (
            _point_to_least(both, "high", "low")
            .where("low > high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        # A node's own least neighbour stays linked to it.
        small = _point_to_least(large, "high", "low")
        links = (
            small.select(F.explode(F.array("low", "high")).alias("high"), F.col("least").alias("low"))
            .where("high > low")
            .distinct()
            .checkpoint()
        )
        before, now = now, _state(links)
    roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
