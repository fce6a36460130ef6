"""Totals of every subtree of a forest, by parallel tree contraction.

Going up level by level takes as many steps as the tree is deep. Contraction takes a
number that grows with the logarithm of its size. Each round

- rakes: leaves leave the tree and add their totals to their parents;
- compresses: some nodes with a single child are taken out of their chain, and the child is
  linked to their parent. What the nodes taken out hold is remembered at the new link. A coin
  per node and round decides, so no two neighbours go at once.

A round removes a fixed share of the nodes on average, so all rounds together cost no more
than a few passes over the tree. Afterwards the rounds are gone through backwards: a node
taken out of a chain gets its total from the child it had then, which by now is known.

Nodes are gathered by parent only as sums, so a node may have any number of children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.session import staged_table


def _next_round(live: DataFrame, values: list[str], number: int) -> DataFrame:
    """All live nodes after raking, with what becomes of each: a leaf, spliced out, or live."""
    coin = F.xxhash64("node", F.lit(number)) % 2 == 0
    is_leaf = F.col("n_children") == 0
    below = (
        live.where("parent IS NOT NULL")
        .groupBy(F.col("parent").alias("node"))
        .agg(
            F.count_if(is_leaf).alias("raked"),
            *[F.sum(F.when(is_leaf, F.col(v) + F.col(f"{v}_link"))).alias(f"{v}_raked") for v in values],
            # Read only where a single child is left.
            F.max(
                F.when(~is_leaf, F.struct("node", coin.alias("coin"), *[f"{v}_link" for v in values]))
            ).alias("child"),
        )
    )
    left = F.col("n_children") - F.coalesce("raked", F.lit(0))
    return live.join(below, "node", "left").select(
        "node",
        "parent",
        is_leaf.alias("leaf"),
        (~is_leaf & (left == 1) & F.col("parent").isNotNull() & coin & ~F.col("child.coin")).alias("spliced"),
        left.alias("n_children"),
        *[(F.col(v) + F.coalesce(f"{v}_raked", F.lit(0))).alias(v) for v in values],
        *[f"{v}_link" for v in values],
        "child",
    )


def _relinked(after: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that are still live, linked past those spliced out."""
    new_links = after.where("spliced").select(
        F.col("child.node").alias("node"),
        F.col("parent").alias("new_parent"),
        *[(F.col(v) + F.col(f"{v}_link")).alias(f"{v}_passed") for v in values],
    )
    return (
        after.where("NOT leaf AND NOT spliced")
        .join(new_links, "node", "left")
        .select(
            "node",
            F.coalesce("new_parent", "parent").alias("parent"),
            "n_children",
            *values,
            *[
                (F.col(f"{v}_link") + F.coalesce(f"{v}_passed", F.lit(0))).alias(f"{v}_link")
                for v in values
            ],
        )
    )


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Per ``node`` the sums of ``values`` over the node and all below it.

    ``nodes`` has a unique ``node``, its ``parent`` (null for a root), its ``n_children`` and
    the columns ``values``, which are numbers and never null.
    """
    live = nodes.select(
        "node", "parent", "n_children", *values, *[F.lit(0).cast("long").alias(f"{v}_link") for v in values]
    )
    rounds = []
    while not rounds or not rounds[-1].where("NOT leaf AND NOT spliced").isEmpty():
        rounds.append(staged_table(_next_round(live, values, len(rounds)), "contraction"))
        live = _relinked(rounds[-1], values)
    totals = None
    for after in reversed(rounds):
        known = after.where("leaf").select("node", *values)
        if totals is not None:
            later = totals.select(F.col("node").alias("child_node"), *[F.col(v).alias(f"{v}_below") for v in values])
            expanded = (
                after.where("spliced")
                .join(later, F.col("child.node") == F.col("child_node"))
                .select("node", *[(F.col(v) + F.col(f"child.{v}_link") + F.col(f"{v}_below")).alias(v) for v in values])
            )
            known = known.unionByName(staged_table(expanded, "expansion")).unionByName(totals)
        totals = known
    return totals
