"""The trip questions: busiest season, period of day and weekday per
service, and the pickup zone taking the most money.

Each question counts every cleaned row (repeats included), breaks ties by
the smallest key so that answers are deterministic, and reads every row of
the right service's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.labels import period_of_day, weekday_name, weekday_number
from hackney.functions.money import sum_cents
from hackney.session import staged_table
from hackney.operators.ranking import best_per_group
from hackney.operators.zones import join_zone, zone_lookup
from hackney.plans.trips import (
    CENTS_SQL,
    ALL_SERVICES,
    DEFAULT_YEAR,
    ALL_TRIPS_SQL,
    MONEY_SERVICES,
    all_trips,
    cleaned_zones,
)


def season_counts_of(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", "season").agg(F.count("*").alias("trips"))


def period_counts_of(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("pickup_time").isNotNull())
        .groupBy("service", period_of_day("pickup_time").alias("period_of_day"))
        .agg(F.count("*").alias("trips"))
    )


def weekday_counts_of(trips: DataFrame) -> DataFrame:
    counts = (
        trips.where(F.col("pickup_time").isNotNull())
        .groupBy("service", weekday_number("pickup_time").alias("num_day_of_week"))
        .agg(F.count("*").alias("trips"))
    )
    return counts.select(
        "service",
        "num_day_of_week",
        weekday_name("num_day_of_week").alias("day_of_week"),
        "trips",
    )


def busiest_season_of(trips: DataFrame) -> DataFrame:
    return best_per_group(season_counts_of(trips), ["service"], "trips", ["season"])


def busiest_period_of(trips: DataFrame) -> DataFrame:
    return best_per_group(period_counts_of(trips), ["service"], "trips", ["period_of_day"])


def busiest_weekday_of(trips: DataFrame) -> DataFrame:
    best = best_per_group(
        weekday_counts_of(trips), ["service"], "trips", ["num_day_of_week"], ["day_of_week"]
    )
    return best.select("service", "num_day_of_week", "day_of_week", "trips")


def revenue_by_pickup_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and exact cents total per service and pickup zone name.

    Trips whose pickup location has no zone row, or a null name, form one
    group with a null zone.
    """
    named = join_zone(trips, zone_lookup(zones), "pickup_location_id", {"zone": "zone"})
    return named.groupBy("service", "zone").agg(
        F.count("*").alias("trips"), sum_cents("total_amount").alias("total_amount")
    )


def top_revenue_zone_of(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per_zone = revenue_by_pickup_zone(trips, zones).where(F.col("zone").isNotNull())
    best = best_per_group(per_zone, ["service"], "total_amount", ["zone"])
    return best.select("service", "zone", "total_amount")


# Entry points over a folder of raw tables.


def season_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cleaned trips per service and season label."""
    return season_counts_of(all_trips(spark, folder, ALL_SERVICES, year))


def period_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cleaned trips per service and period of day of the pickup."""
    return period_counts_of(all_trips(spark, folder, ALL_SERVICES, year))


def weekday_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cleaned trips per service and weekday of the pickup."""
    return weekday_counts_of(all_trips(spark, folder, ALL_SERVICES, year))


def busiest_season(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service, the season with the most cleaned trips."""
    return busiest_season_of(all_trips(spark, folder, ALL_SERVICES, year))


def busiest_period(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service, the period of day with the most pickups."""
    return busiest_period_of(all_trips(spark, folder, ALL_SERVICES, year))


def busiest_weekday(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service, the weekday with the most pickups, over every cleaned row."""
    return busiest_weekday_of(all_trips(spark, folder, ALL_SERVICES, year))


def top_revenue_zone(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For green and yellow trips, the pickup zone taking the most money."""
    trips = all_trips(spark, folder, MONEY_SERVICES, year)
    return top_revenue_zone_of(trips, cleaned_zones(spark, folder))


def distinct_periods_of_day(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The period labels each service's trips fall into; a missing pickup is Evening."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    return trips.select("service", period_of_day("pickup_time").alias("period_of_day")).distinct()


def trip_questions_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One row per service answering every question.

    The trips are cleaned once and staged as a Parquet table, so the four
    answers read one materialised copy, each only the columns it needs,
    rather than cleaning the raw files four times.
    """
    columns = ["service", "season", "pickup_time", "pickup_location_id", "total_amount"]
    trips = staged_table(all_trips(spark, folder, ALL_SERVICES, year).select(*columns), "questions")
    services = spark.createDataFrame([(s,) for s in ALL_SERVICES], "service string")
    season = busiest_season_of(trips).select("service", F.col("season").alias("busiest_season"))
    period = busiest_period_of(trips).select(
        "service", F.col("period_of_day").alias("busiest_period")
    )
    weekday = busiest_weekday_of(trips).select(
        "service", F.col("day_of_week").alias("busiest_weekday")
    )
    money = trips.where(F.col("service").isin(*MONEY_SERVICES))
    zone = top_revenue_zone_of(money, cleaned_zones(spark, folder)).select(
        "service", F.col("zone").alias("top_revenue_zone")
    )
    # Each answer has one row per service, three at most, so all are broadcast.
    out = services
    for part in (season, period, weekday, zone):
        out = out.join(F.broadcast(part), "service", "left")
    return out.select(
        "service", "busiest_season", "busiest_period", "busiest_weekday", "top_revenue_zone"
    )


# The questions in DuckDB SQL over the raw tables, built on the cleaning CTEs.

PERIOD_SQL = (
    "CASE WHEN hour(pickup_time) < 6 THEN 'Night' WHEN hour(pickup_time) < 12 THEN 'Morning' "
    "WHEN hour(pickup_time) < 18 THEN 'Afternoon' ELSE 'Evening' END"
)
WEEKDAY_NAME_SQL = (
    "CASE num_day_of_week WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday' "
    "WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' ELSE 'Saturday' END"
)

SEASON_COUNTS_SQL = (
    ALL_TRIPS_SQL + "SELECT service, season, count(*) AS trips FROM trips GROUP BY ALL"
)
PERIOD_COUNTS_SQL = (
    ALL_TRIPS_SQL
    + f"SELECT service, {PERIOD_SQL} AS period_of_day, count(*) AS trips FROM trips "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL"
)
WEEKDAY_COUNTS_SQL = (
    ALL_TRIPS_SQL
    + f", w AS (SELECT service, CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS num_day_of_week, "
    "count(*) AS trips FROM trips WHERE pickup_time IS NOT NULL GROUP BY ALL) "
    f"SELECT service, num_day_of_week, {WEEKDAY_NAME_SQL} AS day_of_week, trips FROM w"
)
BUSIEST_SEASON_SQL = (
    ALL_TRIPS_SQL
    + ", c AS (SELECT service, season, count(*) AS trips FROM trips GROUP BY ALL) "
    "SELECT service, first(season ORDER BY trips DESC, season) AS season, max(trips) AS trips "
    "FROM c GROUP BY service"
)
BUSIEST_PERIOD_SQL = (
    ALL_TRIPS_SQL
    + f", c AS (SELECT service, {PERIOD_SQL} AS period_of_day, count(*) AS trips FROM trips "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL) "
    "SELECT service, first(period_of_day ORDER BY trips DESC, period_of_day) AS period_of_day, "
    "max(trips) AS trips FROM c GROUP BY service"
)
BUSIEST_WEEKDAY_SQL = (
    ALL_TRIPS_SQL
    + ", c AS (SELECT service, CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS num_day_of_week, "
    "count(*) AS trips FROM trips WHERE pickup_time IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT service, first(num_day_of_week ORDER BY trips DESC, num_day_of_week) "
    "AS num_day_of_week, max(trips) AS trips FROM c GROUP BY service) "
    f"SELECT service, num_day_of_week, {WEEKDAY_NAME_SQL} AS day_of_week, trips FROM b"
)
ZONE_REVENUE_SQL = (
    ", zone_revenue AS (SELECT t.service, z.zone, count(*) AS trips, "
    f"CAST(sum({CENTS_SQL.format(x='t.total_amount')}) AS DOUBLE) AS total_amount "
    "FROM trips t LEFT JOIN zone_clean z ON t.pickup_location_id = z.location_id "
    "WHERE t.service IN ('green', 'yellow') GROUP BY ALL) "
)
TOP_REVENUE_ZONE_SQL = (
    ALL_TRIPS_SQL
    + ZONE_REVENUE_SQL
    + "SELECT service, first(zone ORDER BY total_amount DESC, zone) AS zone, "
    "max(total_amount) AS total_amount FROM zone_revenue "
    "WHERE zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY service"
)
DISTINCT_PERIODS_OF_DAY_SQL = (
    ALL_TRIPS_SQL + f"SELECT DISTINCT service, {PERIOD_SQL} AS period_of_day FROM trips"
)
TRIP_QUESTIONS_REPORT_SQL = (
    ALL_TRIPS_SQL
    + ZONE_REVENUE_SQL
    + ", s AS (SELECT service, first(season ORDER BY trips DESC, season) AS busiest_season "
    "FROM (SELECT service, season, count(*) AS trips FROM trips GROUP BY ALL) GROUP BY service), "
    f"p AS (SELECT service, first(period_of_day ORDER BY trips DESC, period_of_day) AS busiest_period "
    f"FROM (SELECT service, {PERIOD_SQL} AS period_of_day, count(*) AS trips FROM trips "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL) GROUP BY service), "
    "w AS (SELECT service, first(num_day_of_week ORDER BY trips DESC, num_day_of_week) AS num_day_of_week "
    "FROM (SELECT service, dayofweek(pickup_time) + 1 AS num_day_of_week, count(*) AS trips FROM trips "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL) GROUP BY service), "
    "z AS (SELECT service, first(zone ORDER BY total_amount DESC, zone) AS top_revenue_zone "
    "FROM zone_revenue WHERE zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY service) "
    f"SELECT s.service, busiest_season, busiest_period, {WEEKDAY_NAME_SQL} AS busiest_weekday, "
    "top_revenue_zone FROM s LEFT JOIN p USING (service) LEFT JOIN w USING (service) "
    "LEFT JOIN z USING (service)"
)
