"""Picking winners: the best row per group and the top k per group.

Both run after an aggregation, so the rows they rank are already one per
key. ``best_per_group`` is a plain aggregate (a minimum over a struct),
which aggregates partially on every task. ``top_k_per_group`` ranks in two
stages so that no task has to sort a whole large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    tiebreak: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the largest ``score``, ties to the smallest tiebreak.

    Rows with a null score never win. The output has the keys, the tiebreak
    columns, the score and any ``carry`` columns, in that order.
    """
    best = F.min(
        F.struct(
            (-F.col(score)).alias("__neg"),
            *[F.col(c).alias(c) for c in tiebreak],
            F.col(score).alias(score),
            *[F.col(c).alias(c) for c in carry],
        )
    )
    out = df.where(F.col(score).isNotNull()).groupBy(*keys).agg(best.alias("__best"))
    return out.select(
        *keys,
        *[F.col(f"__best.{c}").alias(c) for c in (*tiebreak, score, *carry)],
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    k: int,
    rank_col: str = "rank",
    buckets: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within each key by ``order`` (Columns), with no ties.

    ``order`` must break every tie. First each group is split into
    ``buckets`` parts by a hash of the row and only the top k of each part
    survive, since a row outside its part's top k cannot be in the group's;
    then the at most k x buckets survivors per group are ranked. A group
    with very many rows is thus sorted by many tasks, not one.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    first = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    survivors = (
        df.withColumn("__bucket", bucket)
        .withColumn("__part_rank", F.row_number().over(first))
        .where(F.col("__part_rank") <= k)
        .drop("__bucket", "__part_rank")
    )
    w = Window.partitionBy(*keys).orderBy(*order)
    return survivors.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
