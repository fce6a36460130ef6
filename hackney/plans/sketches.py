"""Approximate answers with bounded error, and reproducible samples.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
whose rank error is at most 1/accuracy; each task summarises its own rows
and only the summaries travel, so a location holding a large share of all
trips costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.labels import seconds_between
from hackney.plans.fares import money_trips
from hackney.plans.trips import ALL_SERVICES, DEFAULT_YEAR, all_trips, cleaned_service
from hackney.session import checkpoint_root

ACCURACY = 10_000  # rank error at most n / 10,000


def approx_fare_quantiles(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Exact trip count and approximate 50th, 90th and 99th percentile fare per service."""
    trips = money_trips(spark, folder, ["fare"], year)
    q = F.percentile_approx("fare", [0.5, 0.9, 0.99], ACCURACY)
    return trips.groupBy("service").agg(F.count("*").alias("trips"), q.alias("q")).select(
        "service",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_duration_median_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Exact count and approximate median trip duration per pickup location."""
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull()
        & F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & (F.col("dropoff_time") >= F.col("pickup_time"))
    )
    seconds = seconds_between("pickup_time", "dropoff_time")
    return trips.groupBy("pickup_location_id").agg(
        F.count("*").alias("trips"),
        F.percentile_approx(seconds, 0.5, ACCURACY).cast("bigint").alias("median_seconds"),
    )


def approx_heavy_hitter_od_pairs(
    spark: SparkSession, folder: str, share: float = 0.002, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Origin-destination pairs carrying at least ``share`` of all trips.

    Pairs are bounded by the number of zones squared, so they are counted
    exactly with a partially aggregated group-by; the counted pairs are
    checkpointed once, their total read, and the pairs above the threshold
    kept.
    """
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    checkpoint_root(spark)
    pairs = (
        trips.groupBy("pickup_location_id", "dropoff_location_id")
        .agg(F.count("*").alias("trips"))
        .checkpoint(eager=True)
    )
    total = pairs.agg(F.sum("trips")).collect()[0][0] or 0
    return pairs.where(F.col("trips") >= F.lit(share * total)).select(
        "pickup_location_id", "dropoff_location_id", F.col("trips").cast("double").alias("trips_estimate")
    )


def sample_trips_by_month(
    spark: SparkSession,
    folder: str,
    fraction: float = 0.01,
    seed: int = 17,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """A reproducible Bernoulli sample of cleaned yellow trips.

    Each row's fate is a hash of its values and the seed, so the sample does
    not depend on partitioning or row order: the same seed and input give
    the same rows on any cluster.
    """
    trips = cleaned_service(spark, folder, "yellow", year)
    bits = 53
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in trips.columns])
    u = F.col("__h").bitwiseAND(F.lit((1 << bits) - 1)).cast("double") / float(1 << bits)
    return trips.withColumn("__h", h).where(u < fraction).drop("__h")
