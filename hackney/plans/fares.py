"""Money and movement per trip: durations, speeds, tips, fares per mile,
surcharges, passengers, vendors and distance bands.

Sums of money are exact (cents as decimals); sums of distance and fare per
mile are plain double sums, whose last digits may differ with the order in
which partitions are combined.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.labels import seconds_between
from hackney.functions.money import cents, sum_cents
from hackney.plans.trips import (
    CENTS_SQL,
    ALL_SERVICES,
    ALL_TRIPS_SQL,
    DEFAULT_YEAR,
    MONEY_SERVICES,
    all_trips,
    cleaned_service,
)


def money_trips(
    spark: SparkSession, folder: str, columns: list[str], year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cleaned green and yellow trips, tagged by service, with the given columns."""
    parts = [
        cleaned_service(spark, folder, s, year).select(F.lit(s).alias("service"), *columns)
        for s in MONEY_SERVICES
    ]
    return reduce(DataFrame.unionByName, parts)


def trip_duration_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and file month: count, mean, lower median, shortest and longest duration."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    seconds = seconds_between("pickup_time", "dropoff_time")
    timed = trips.where(
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & (F.col("dropoff_time") >= F.col("pickup_time"))
    ).select("service", "source_month", seconds.alias("s"))
    return timed.groupBy("service", "source_month").agg(
        F.count("*").alias("trips"),
        F.avg("s").alias("mean_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY s)").cast("bigint").alias("median_seconds"),
        F.min("s").alias("min_seconds"),
        F.max("s").alias("max_seconds"),
    )


def average_speed_by_hour(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Miles per hour by pickup hour, as total distance over total time."""
    trips = all_trips(spark, folder, MONEY_SERVICES, year).where(
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & F.col("distance").isNotNull()
        & (F.col("dropoff_time") > F.col("pickup_time"))
    )
    seconds = seconds_between("pickup_time", "dropoff_time")
    return trips.groupBy("service", F.hour("pickup_time").alias("hour")).agg(
        F.count("*").alias("trips"),
        (F.sum("distance") / (F.sum(seconds) / 3600.0)).alias("mph"),
    )


def tip_rate_by_payment_type(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Tips as a share of fares per service and payment type."""
    trips = money_trips(spark, folder, ["payment_type", "tip", "fare"], year)
    sums = trips.groupBy("service", "payment_type").agg(
        F.count("*").alias("trips"),
        sum_cents("tip").alias("tip_total"),
        sum_cents("fare").alias("fare_total"),
    )
    rate = F.when(F.col("fare_total") != 0, F.col("tip_total") / F.col("fare_total"))
    return sums.withColumn("tip_rate", rate)


def fare_per_mile_by_rate_code(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Fare per mile per service and loaded rate code."""
    trips = money_trips(spark, folder, ["rate_code_id", "fare", "distance"], year)
    sums = trips.groupBy("service", "rate_code_id").agg(
        F.count("*").alias("trips"),
        F.sum("fare").alias("total_fare"),
        F.sum("distance").alias("total_distance"),
    )
    return sums.withColumn("fare_per_mile", F.col("total_fare") / F.col("total_distance"))


def airport_fee_share_by_month(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per file month: yellow trips paying an airport fee, the fee total and their share."""
    trips = cleaned_service(spark, folder, "yellow", year)
    fee = F.col("airport_fee")
    return trips.groupBy("source_month").agg(
        F.count("*").alias("trips"),
        F.count(fee).alias("fee_reported"),
        F.count_if(fee > 0).alias("fee_trips"),
        sum_cents(fee).alias("fee_total"),
        (F.count_if(fee > 0) / F.count("*")).alias("fee_share"),
    )


def congestion_charge_by_month(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and file month: trips charged a congestion surcharge, and the total."""
    trips = money_trips(spark, folder, ["source_month", "congestion_surcharge"], year)
    c = F.col("congestion_surcharge")
    return trips.groupBy("service", "source_month").agg(
        F.count("*").alias("trips"),
        F.count_if(c > 0).alias("charged_trips"),
        sum_cents(c).alias("surcharge_total"),
    )


def passenger_count_distribution(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips per service and passenger count, null included, with the share."""
    trips = money_trips(spark, folder, ["passengers"], year)
    counts = trips.groupBy("service", "passengers").agg(F.count("*").alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("service"))
    return counts.withColumn("share", F.col("trips") / total)


def vendor_monthly_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips, exact money and mean distance per service, vendor and file month."""
    trips = money_trips(
        spark, folder, ["vendor_id", "source_month", "total_amount", "distance"], year
    )
    return trips.groupBy("service", "vendor_id", "source_month").agg(
        F.count("*").alias("trips"),
        sum_cents("total_amount").alias("total_amount"),
        F.avg("distance").alias("mean_distance"),
    )


def distance_histogram(
    spark: SparkSession, folder: str, last_band: int = 50, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips per one-mile distance band, with an open last band."""
    trips = all_trips(spark, folder, MONEY_SERVICES, year)
    band = F.least(F.floor("distance"), F.lit(last_band)).cast("int")
    return trips.groupBy("service", band.alias("band")).agg(F.count("*").alias("trips"))


# What each part of the money paid is made of; only yellow trips have an airport fee.
MONEY_PARTS = {
    "fares": ["fare"],
    "tips": ["tip"],
    "tolls": ["tolls_amount"],
    "surcharges": [
        "extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee"
    ],
}


def revenue_breakdown_by_month(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Money paid per service and file month, split into parts, and what these don't explain."""
    services = []
    for service in MONEY_SERVICES:
        trips = cleaned_service(spark, folder, service, year).where("total_amount IS NOT NULL")
        parts = {
            part: sum(F.coalesce(cents(c), F.lit(0)) for c in columns if c in trips.columns)
            for part, columns in MONEY_PARTS.items()
        }
        services.append(
            trips.select(
                F.lit(service).alias("service"),
                "source_month",
                cents("total_amount").alias("total"),
                *[amount.alias(part) for part, amount in parts.items()],
            )
        )
    unexplained = F.col("total") - sum(F.col(part) for part in MONEY_PARTS)
    return (
        reduce(DataFrame.unionByName, services)
        .groupBy("service", "source_month")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total").cast("double").alias("total_amount"),
            *[F.sum(part).cast("double").alias(part) for part in MONEY_PARTS],
            F.sum(unexplained).cast("double").alias("unexplained"),
            F.count_if(unexplained != 0).alias("mismatched_trips"),
        )
    )


# The same results in DuckDB SQL over the raw tables.

_MONEY = (
    ", m AS (SELECT 'green' AS service, * FROM green_clean "
    "UNION ALL BY NAME SELECT 'yellow' AS service, * FROM yellow_clean) "
)

TRIP_DURATION_SUMMARY_SQL = (
    ALL_TRIPS_SQL
    + r""",
d AS (
  SELECT service, source_month, date_diff('second', pickup_time, dropoff_time) AS s FROM trips
  WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND dropoff_time >= pickup_time
)
SELECT service, source_month, count(*) AS trips, avg(s) AS mean_seconds,
  quantile_disc(s, 0.5) AS median_seconds, min(s) AS min_seconds, max(s) AS max_seconds
FROM d GROUP BY ALL
"""
)
AVERAGE_SPEED_BY_HOUR_SQL = (
    ALL_TRIPS_SQL
    + r"""
SELECT service, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips,
  sum(distance) / (sum(date_diff('second', pickup_time, dropoff_time)) / 3600.0) AS mph
FROM trips WHERE service IN ('green', 'yellow') AND pickup_time IS NOT NULL
  AND dropoff_time IS NOT NULL AND distance IS NOT NULL AND dropoff_time > pickup_time
GROUP BY ALL
"""
)
TIP_RATE_BY_PAYMENT_TYPE_SQL = (
    ALL_TRIPS_SQL
    + _MONEY
    + f"""
, s AS (
  SELECT service, payment_type, count(*) AS trips,
    CAST(sum({CENTS_SQL.format(x='tip')}) AS DOUBLE) AS tip_total,
    CAST(sum({CENTS_SQL.format(x='fare')}) AS DOUBLE) AS fare_total
  FROM m GROUP BY ALL
)
SELECT *, CASE WHEN fare_total <> 0 THEN tip_total / fare_total END AS tip_rate FROM s
"""
)
FARE_PER_MILE_BY_RATE_CODE_SQL = (
    ALL_TRIPS_SQL
    + _MONEY
    + "SELECT service, rate_code_id, count(*) AS trips, sum(fare) AS total_fare, "
    "sum(distance) AS total_distance, sum(fare) / sum(distance) AS fare_per_mile FROM m GROUP BY ALL"
)
AIRPORT_FEE_SHARE_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + f"""
SELECT source_month, count(*) AS trips, count(airport_fee) AS fee_reported,
  count(*) FILTER (WHERE airport_fee > 0) AS fee_trips,
  CAST(sum({CENTS_SQL.format(x='airport_fee')}) AS DOUBLE) AS fee_total,
  count(*) FILTER (WHERE airport_fee > 0) / count(*) AS fee_share
FROM yellow_clean GROUP BY ALL
"""
)
CONGESTION_CHARGE_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + _MONEY
    + f"""
SELECT service, source_month, count(*) AS trips,
  count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
  CAST(sum({CENTS_SQL.format(x='congestion_surcharge')}) AS DOUBLE) AS surcharge_total
FROM m GROUP BY ALL
"""
)
PASSENGER_COUNT_DISTRIBUTION_SQL = (
    ALL_TRIPS_SQL
    + _MONEY
    + ", c AS (SELECT service, passengers, count(*) AS trips FROM m GROUP BY ALL) "
    "SELECT *, trips / sum(trips) OVER (PARTITION BY service) AS share FROM c"
)
VENDOR_MONTHLY_SUMMARY_SQL = (
    ALL_TRIPS_SQL
    + _MONEY
    + f"""
SELECT service, vendor_id, source_month, count(*) AS trips,
  CAST(sum({CENTS_SQL.format(x='total_amount')}) AS DOUBLE) AS total_amount, avg(distance) AS mean_distance
FROM m GROUP BY ALL
"""
)
DISTANCE_HISTOGRAM_SQL = (
    ALL_TRIPS_SQL
    + "SELECT service, CAST(least(floor(distance), 50) AS INTEGER) AS band, count(*) AS trips "
    "FROM trips WHERE service IN ('green', 'yellow') GROUP BY ALL"
)


def _part_sql(columns: list[str]) -> str:
    return " + ".join(f"coalesce({CENTS_SQL.format(x=c)}, 0)" for c in columns)


REVENUE_BREAKDOWN_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + f"""
, money AS (
  SELECT 'green' AS service, *, CAST(NULL AS DOUBLE) AS airport_fee FROM green_clean
  UNION ALL BY NAME SELECT 'yellow' AS service, * FROM yellow_clean
),
parts AS (
  SELECT service, source_month, {CENTS_SQL.format(x='total_amount')} AS total,
    {', '.join(f'{_part_sql(columns)} AS {part}' for part, columns in MONEY_PARTS.items())}
  FROM money WHERE total_amount IS NOT NULL
)
SELECT service, source_month, count(*) AS trips, CAST(sum(total) AS DOUBLE) AS total_amount,
  CAST(sum(fares) AS DOUBLE) AS fares, CAST(sum(tips) AS DOUBLE) AS tips,
  CAST(sum(tolls) AS DOUBLE) AS tolls, CAST(sum(surcharges) AS DOUBLE) AS surcharges,
  CAST(sum(total - fares - tips - tolls - surcharges) AS DOUBLE) AS unexplained,
  count(*) FILTER (WHERE total <> fares + tips + tolls + surcharges) AS mismatched_trips
FROM parts GROUP BY ALL
"""
)
