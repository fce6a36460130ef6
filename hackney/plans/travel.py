"""Travel times: typical times per route, delays by hour, and fastest chains of trips."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.labels import hour_start, ntz_literal, seconds_between
from hackney.plans.trips import ALL_SERVICES, ALL_TRIPS_SQL, DEFAULT_YEAR, all_trips
from hackney.session import staged_table
from hackney.sources.raw import read_table
from hackney.specs import ZONE_EXTENTS_TABLE


def lower_medians(
    rows: DataFrame, keys: Sequence[str], value: str, name: str, copies: str | None = None
) -> DataFrame:
    """Per key the number of trips and the lower median of ``value``, exactly.

    The lower median of n values is the ceil(n/2)-th smallest. Equal values are counted
    first, so a key with very many rows comes to the sort as its different values only.
    ``copies`` names the column that says how many trips a row stands for.
    """
    number = F.sum(copies) if copies else F.count("*")
    counted = rows.groupBy(*keys, value).agg(number.alias("copies"))
    whole = Window.partitionBy(*keys)
    up_to = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        counted.withColumn("up_to", F.sum("copies").over(up_to))
        .withColumn("trips", F.sum("copies").over(whole))
        .where(F.col("up_to") * 2 >= F.col("trips"))
        .groupBy(*keys)
        .agg(F.any_value("trips").alias("trips"), F.min(value).alias(name))
    )


def traffic_delay_by_hour(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per clock hour the median of trips' durations against what is usual on their route."""
    route = ["service", "pickup_location_id", "dropoff_location_id"]
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    trips = (
        all_trips(spark, folder, ALL_SERVICES, year)
        .where((F.col("pickup_time") >= ntz_literal(first)) & (F.col("pickup_time") < ntz_literal(after)))
        .where("dropoff_time > pickup_time")
        .where("pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL")
        .groupBy(
            *route,
            hour_start("pickup_time").alias("hour_start"),
            seconds_between("pickup_time", "dropoff_time").alias("duration"),
        )
        .agg(F.count("*").alias("copies"))
    )
    # Read twice, for the usual durations and to compare with them.
    trips = staged_table(trips, "durations")
    usual = lower_medians(trips, route, "duration", "usual", "copies")
    delays = trips.join(usual.drop("trips"), route).withColumn("ratio", F.col("duration") / F.col("usual"))
    return lower_medians(delays, ["hour_start"], "ratio", "delay", "copies")


def fastest_chains(direct: DataFrame) -> DataFrame:
    """The least time from each place to each other one, over any chain of direct times.

    ``direct`` has ``start``, ``stop`` and ``seconds`` (over 0). Every step adds a leg to the
    known chains and keeps the best per pair, so the table never has more rows than there are
    pairs of places. A leg that some chain beats is in no fastest chain, so after the first
    step few legs are left to add. Among equal times the fewest legs win.
    """
    best = staged_table(direct.select("start", "stop", "seconds", F.lit(1).alias("legs")), "chains")
    while True:
        onward = best.where("legs = 1").select(
            F.col("start").alias("stop"), F.col("stop").alias("final"), F.col("seconds").alias("more")
        )
        joined = (
            best.join(onward, "stop")
            .where("start <> final")
            .select(
                "start",
                F.col("final").alias("stop"),
                (F.col("seconds") + F.col("more")).alias("seconds"),
                (F.col("legs") + 1).alias("legs"),
            )
        )
        least = F.min(F.struct("seconds", "legs")).alias("best")
        longer = best.unionByName(joined).groupBy("start", "stop").agg(least).select("start", "stop", "best.*")
        longer = staged_table(longer, "chains")
        if longer.exceptAll(best).isEmpty():
            return longer
        best = longer


def travel_times_between_zones(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """For each pair of locations the fastest chain of typical trips, and the direct time."""
    known = read_table(spark, folder, ZONE_EXTENTS_TABLE).select("LocationID")
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        "pickup_location_id <> dropoff_location_id AND dropoff_time > pickup_time"
    )
    for side in ("pickup", "dropoff"):
        trips = trips.join(known, F.col(f"{side}_location_id") == F.col("LocationID"), "left_semi")
    pair = [F.col("pickup_location_id").alias("start"), F.col("dropoff_location_id").alias("stop")]
    durations = trips.select(*pair, seconds_between("pickup_time", "dropoff_time").alias("duration"))
    typical = staged_table(
        lower_medians(durations, ["start", "stop"], "duration", "seconds").drop("trips"), "typical-times"
    )
    direct = typical.withColumnRenamed("seconds", "direct_seconds")
    return fastest_chains(typical).join(direct, ["start", "stop"], "left").select(
        F.col("start").alias("from_location_id"),
        F.col("stop").alias("to_location_id"),
        "seconds",
        "legs",
        "direct_seconds",
    )


# The same delays in DuckDB SQL over the raw tables.
TRAFFIC_DELAY_BY_HOUR_SQL = (
    ALL_TRIPS_SQL
    + """,
timed AS (
  SELECT service, pickup_location_id, dropoff_location_id, date_trunc('hour', pickup_time) AS hour_start,
    epoch(dropoff_time) - epoch(pickup_time) AS duration
  FROM trips
  WHERE pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2020-01-01'
    AND dropoff_time > pickup_time AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
),
usual AS (
  SELECT service, pickup_location_id, dropoff_location_id, quantile_disc(duration, 0.5) AS usual
  FROM timed GROUP BY ALL
)
SELECT hour_start, count(*) AS trips, quantile_disc(duration / usual, 0.5) AS delay
FROM timed JOIN usual USING (service, pickup_location_id, dropoff_location_id) GROUP BY hour_start
"""
)
