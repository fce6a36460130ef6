"""The network of trips between locations: importance and connectivity.

Both jobs iterate on Spark DataFrames. Trips are first collapsed into one
weighted edge per location pair, so an iteration touches at most one row
per pair whatever the number of trips. Each iteration's result is
checkpointed to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.trips import ALL_SERVICES, DEFAULT_YEAR, all_trips
from hackney.session import checkpoint_root

DAMPING = 0.85
MAX_ITERATIONS = 300
TOLERANCE = 1e-10


def od_edges(trips: DataFrame) -> DataFrame:
    """Trips per (src, dst) location pair, for trips with both ends known."""
    return (
        trips.where(
            F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
        )
        .groupBy(F.col("pickup_location_id").alias("src"), F.col("dropoff_location_id").alias("dst"))
        .agg(F.count("*").alias("w"))
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def pagerank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1 - d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N),
    iterated from the uniform vector until the largest relative change is
    below the tolerance.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint(eager=True)
    nodes = _nodes(edges)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = (
        edges.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .checkpoint(eager=True)
    )
    nodes = (
        nodes.join(out.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
        .select("node", F.coalesce("dangling", F.lit(True)).alias("dangling"))
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("location_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).collect()[0][0] or 0.0
    for _ in range(MAX_ITERATIONS):
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new = (
            ranks.select("node", "dangling", F.col("rank").alias("old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "dangling",
                "old",
                (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"),
            )
            .checkpoint(eager=True)
        )
        stats = new.agg(
            F.sum(F.when(F.col("dangling"), F.col("rank"))).alias("dm"),
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
        ).collect()[0]
        ranks = new.drop("old")
        dangling_mass = stats.dm or 0.0
        if stats.delta is not None and stats.delta < TOLERANCE:
            break
    else:
        raise RuntimeError(f"ranks did not converge in {MAX_ITERATIONS} iterations")
    return ranks.select(F.col("node").alias("location_id"), "rank")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its connected component.

    Labels spread along undirected edges one hop per iteration until no
    label changes; the number of iterations is the component diameter.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        spread = both.join(labels.select(F.col("node").alias("src"), "label"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        new = (
            labels.unionByName(spread)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = (
            new.join(labels.select("node", F.col("label").alias("old")), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def zone_flow_pagerank(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """PageRank of locations in the weighted network of trips, over all services."""
    return pagerank(od_edges(all_trips(spark, folder, ALL_SERVICES, year)))


def od_connected_components(
    spark: SparkSession, folder: str, min_share: float = 0.0001, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Components of locations joined by routes carrying at least ``min_share`` of trips.

    A pair's weight counts trips both ways; the edges are the pairs at or
    above the threshold, and every location of a trip is a node.
    """
    checkpoint_root(spark)
    edges = od_edges(all_trips(spark, folder, ALL_SERVICES, year)).checkpoint(eager=True)
    total = edges.agg(F.sum("w")).collect()[0][0] or 0
    nodes = _nodes(edges)
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    undirected = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(a.alias("src"), b.alias("dst"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= F.lit(min_share * total))
    )
    labels = connected_components(undirected, nodes)
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("location_id"),
        F.col("label").alias("component_id"),
        "component_size",
    )
