"""Where and when trips happen: demand grids, daily and hourly series,
origin-destination pairs and the flow of vehicles between locations.

All jobs read the cleaned trips of the services in one common layout and
aggregate before any window, so a window only ever sees one row per
location and day, hour or month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.labels import (
    hour_start,
    month_starts,
    ntz_literal,
    period_of_day,
    seconds_between,
    weekday_name,
    weekday_number,
    year_month,
)
from hackney.functions.money import sum_cents, sum_cents_or_zero
from hackney.plans.trips import (
    CENTS_SQL,
    ALL_SERVICES,
    ALL_TRIPS_SQL,
    CLEAN_GREEN_SQL,
    CLEAN_ZONES_SQL,
    DEFAULT_YEAR,
    MONEY_SERVICES,
    all_trips,
    cleaned_service,
    cleaned_zones,
    trip_ends,
)


def _pickups(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("pickup_time").isNotNull())


def located_ends(trips: DataFrame) -> DataFrame:
    """The trip ends that have both a location and a time."""
    return trip_ends(trips).where(F.col("location_id").isNotNull() & F.col("time").isNotNull())


def trips_all_services(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every cleaned trip of the three services in one common layout."""
    return all_trips(spark, folder, ALL_SERVICES, year)


def weekday_hour_matrix(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips per service, weekday and hour of pickup."""
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year))
    return trips.groupBy(
        "service",
        weekday_number("pickup_time").alias("num_day_of_week"),
        F.hour("pickup_time").alias("hour"),
    ).agg(F.count("*").alias("trips"))


def hourly_pickups_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pickups per service, pickup location and clock hour."""
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year)).where(
        F.col("pickup_location_id").isNotNull()
    )
    return trips.groupBy(
        "service", "pickup_location_id", hour_start("pickup_time").alias("hour_start")
    ).agg(F.count("*").alias("trips"))


def daily_service_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and pickup day: trips, exact money taken, mean distance."""
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year))
    return trips.groupBy("service", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        sum_cents("total_amount").alias("total_amount"),
        F.avg("distance").alias("mean_distance"),
    )


def od_pair_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips and mean minutes per service and origin-destination pair."""
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    seconds = seconds_between("pickup_time", "dropoff_time")
    minutes = F.when(seconds >= 0, seconds / 60.0)
    return trips.groupBy("service", "pickup_location_id", "dropoff_location_id").agg(
        F.count("*").alias("trips"), F.avg(minutes).alias("mean_minutes")
    )


def month_over_month_growth(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips per service and pickup month of the year, with the change from the month before."""
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year))
    counts = (
        trips.select("service", year_month("pickup_time").alias("pickup_month"))
        .where(F.col("pickup_month").startswith(f"{year:04d}-"))
        .groupBy("service", "pickup_month")
        .agg(F.count("*").alias("trips"))
    )
    grid = spark.createDataFrame(
        [(s, m) for s in ALL_SERVICES for m in month_starts(year)],
        "service string, pickup_month string",
    )
    full = grid.join(counts, ["service", "pickup_month"], "left").select(
        "service", "pickup_month", F.coalesce("trips", F.lit(0)).alias("trips")
    )
    previous = F.lag("trips").over(Window.partitionBy("service").orderBy("pickup_month"))
    with_prev = full.withColumn("previous_trips", previous)
    growth = F.when(
        F.col("previous_trips") != 0,
        (F.col("trips") - F.col("previous_trips")) / F.col("previous_trips"),
    )
    return with_prev.select(
        "service", "pickup_month", "trips", "previous_trips", growth.cast("double").alias("growth")
    )


def rolling_7day_trips_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Daily pickups per location over all services, with the seven-day total to each day.

    The window runs over days as numbers, so a gap in the days counts as zero
    trips rather than as a missing row.
    """
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year)).where(
        F.col("pickup_location_id").isNotNull()
    )
    daily = trips.groupBy("pickup_location_id", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count("*").alias("trips")
    )
    w = (
        Window.partitionBy("pickup_location_id")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def cumulative_revenue_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Money per pickup location and month of the year, with the running total."""
    trips = all_trips(spark, folder, MONEY_SERVICES, year)
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    in_year = trips.where(
        (F.col("pickup_time") >= ntz_literal(first))
        & (F.col("pickup_time") < ntz_literal(after))
        & F.col("pickup_location_id").isNotNull()
    )
    monthly = in_year.groupBy(
        "service", "pickup_location_id", year_month("pickup_time").alias("pickup_month")
    ).agg(sum_cents_or_zero("total_amount").alias("month_amount"))
    w = (
        Window.partitionBy("service", "pickup_location_id")
        .orderBy("pickup_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.sum(F.col("month_amount").cast("decimal(18,2)")).over(w).cast("double")
    return monthly.withColumn("running_amount", running)


def peak_hour_per_zone(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each pickup location, the busiest hour of day over all services."""
    trips = _pickups(all_trips(spark, folder, ALL_SERVICES, year)).where(
        F.col("pickup_location_id").isNotNull()
    )
    hourly = trips.groupBy("pickup_location_id", F.hour("pickup_time").alias("hour")).agg(
        F.count("*").alias("trips")
    )
    best = F.min(F.struct((-F.col("trips")).alias("neg"), F.col("hour"), F.col("trips")))
    return hourly.groupBy("pickup_location_id").agg(
        best["hour"].alias("peak_hour"),
        best["trips"].alias("peak_trips"),
        F.sum("trips").alias("trips"),
    )


def service_share_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pickups per location by service, and each service's share."""
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_location_id").isNotNull()
    )
    counts = trips.groupBy("pickup_location_id").agg(
        *[F.count_if(F.col("service") == s).alias(f"{s}_trips") for s in ALL_SERVICES]
    )
    total = sum(F.col(f"{s}_trips") for s in ALL_SERVICES)
    return counts.select(
        "pickup_location_id",
        *[f"{s}_trips" for s in ALL_SERVICES],
        *[(F.col(f"{s}_trips") / total).alias(f"{s}_share") for s in ALL_SERVICES],
    )


def trips_in_progress_by_hour(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """For every hour of the year, how many trips of each service were under way.

    Each trip becomes two events, +1 at the first hour it touches and -1 at
    the hour after its last, both clipped to the year, so a trip lasting
    days costs two rows rather than one per hour. A running sum of the
    events over the year's hours gives the trips in progress.
    """
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(
        F.col("pickup_time").isNotNull()
        & F.col("dropoff_time").isNotNull()
        & (F.col("dropoff_time") > F.col("pickup_time"))
    )
    first = ntz_literal(dt.date(year, 1, 1))
    after = ntz_literal(dt.date(year + 1, 1, 1))
    start = hour_start("pickup_time")
    drop_hour = hour_start("dropoff_time")
    end = F.when(drop_hour == F.col("dropoff_time"), drop_hour).otherwise(
        drop_hour + F.expr("INTERVAL 1 HOUR")
    )
    spans = trips.select(
        "service",
        F.greatest(start, first).alias("start"),
        F.least(end, after).alias("end"),
    ).where(F.col("start") < F.col("end"))
    # Both events come from one pass, so the trips are cleaned once.
    changes = [
        F.struct(F.col(end).alias("hour_start"), F.lit(delta).alias("delta"))
        for end, delta in (("start", 1), ("end", -1))
    ]
    events = (
        spans.select("service", F.inline(F.array(*changes)))
        .groupBy("service", "hour_start")
        .agg(F.sum("delta").alias("delta"))
    )
    hours = spark.range(0, (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days * 24).select(
        (first + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("hour_start")
    )
    services = spark.createDataFrame([(s,) for s in ALL_SERVICES], "service string")
    grid = services.crossJoin(hours)
    w = (
        Window.partitionBy("service")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        grid.join(events, ["service", "hour_start"], "left")
        .withColumn("in_progress", F.sum(F.coalesce("delta", F.lit(0))).over(w).cast("bigint"))
        .select("service", "hour_start", "in_progress")
    )


def zone_net_flow_by_day(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per location and day, arrivals minus departures over all services."""
    ends = located_ends(all_trips(spark, folder, ALL_SERVICES, year))
    flows = ends.groupBy("location_id", F.to_date("time").alias("date")).agg(
        F.count_if(F.col("side") == "pickup").alias("departures"),
        F.count_if(F.col("side") == "dropoff").alias("arrivals"),
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def vehicles_needed_by_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Vehicles that must stand at each location at midnight so that every pickup finds one.

    Vehicles only wait where they arrived, and an arrival serves a pickup of the same
    second. The day's largest surplus of departures over arrivals so far is the number
    needed. Ends are counted per second first, so a window holds one day's seconds at most.
    """
    departure = F.col("side") == "pickup"
    moments = (
        located_ends(all_trips(spark, folder, ALL_SERVICES, year))
        .groupBy("location_id", F.to_date("time").alias("date"), "time")
        .agg(
            F.count_if(departure).alias("departures"),
            F.sum(F.when(departure, 1).otherwise(-1)).alias("change"),
        )
    )
    day_so_far = (
        Window.partitionBy("location_id", "date")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    worst = F.min(F.struct((-F.col("shortfall")).alias("neg"), F.col("time")))
    days = (
        moments.withColumn("shortfall", F.sum("change").over(day_so_far))
        .groupBy("location_id", "date")
        .agg(F.sum("departures").alias("departures"), worst.alias("worst"))
        .where(F.col("departures") > 0)
    )
    needed = F.greatest(-F.col("worst.neg"), F.lit(0).cast("bigint"))
    return days.select(
        "location_id",
        "date",
        "departures",
        needed.alias("vehicles_needed"),
        F.when(needed > 0, F.col("worst.time")).alias("needed_at"),
    )


def trip_time_labels(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per cleaned green trip: pickup text, hour, period, weekday and season."""
    trips = cleaned_service(spark, folder, "green", year)
    p = F.col("pickup_time")
    n = weekday_number(p)
    return trips.select(
        "pickup_time",
        "dropoff_time",
        p.cast("string").alias("pickup_text"),
        F.hour(p).alias("hour"),
        period_of_day(p).alias("period_of_day"),
        n.alias("num_day_of_week"),
        weekday_name(n).alias("day_of_week"),
        "season",
    )


def any_trip_rows(
    spark: SparkSession, folder: str, n: int = 1000, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Any n cleaned green trips, for a quick look at the table."""
    return cleaned_service(spark, folder, "green", year).limit(n)


def preview_zones(spark: SparkSession, folder: str) -> DataFrame:
    """The first five cleaned zone rows in location order."""
    return cleaned_zones(spark, folder).orderBy(
        "location_id", "borough", "zone", "service_zone"
    ).limit(5)


# The same results in DuckDB SQL over the raw tables.

_PERIOD = (
    "CASE WHEN hour(pickup_time) < 6 THEN 'Night' WHEN hour(pickup_time) < 12 THEN 'Morning' "
    "WHEN hour(pickup_time) < 18 THEN 'Afternoon' ELSE 'Evening' END"
)

TRIPS_ALL_SERVICES_SQL = ALL_TRIPS_SQL + "SELECT * FROM trips"
WEEKDAY_HOUR_MATRIX_SQL = (
    ALL_TRIPS_SQL
    + "SELECT service, CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS num_day_of_week, "
    "CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips FROM trips "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL"
)
HOURLY_PICKUPS_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + "SELECT service, pickup_location_id, date_trunc('hour', pickup_time) AS hour_start, "
    "count(*) AS trips FROM trips WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL "
    "GROUP BY ALL"
)
DAILY_SERVICE_SUMMARY_SQL = (
    ALL_TRIPS_SQL
    + "SELECT service, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips, "
    f"CAST(sum({CENTS_SQL.format(x='total_amount')}) AS DOUBLE) AS total_amount, "
    "avg(distance) AS mean_distance FROM trips WHERE pickup_time IS NOT NULL GROUP BY ALL"
)
OD_PAIR_COUNTS_SQL = (
    ALL_TRIPS_SQL
    + "SELECT service, pickup_location_id, dropoff_location_id, count(*) AS trips, "
    "avg(CASE WHEN dropoff_time >= pickup_time THEN date_diff('second', pickup_time, dropoff_time) / 60.0 END) "
    "AS mean_minutes FROM trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL "
    "GROUP BY ALL"
)
MONTH_OVER_MONTH_GROWTH_SQL = (
    ALL_TRIPS_SQL
    + r""",
grid AS (
  SELECT s.service, '2019-' || lpad(CAST(m.m AS VARCHAR), 2, '0') AS pickup_month
  FROM (VALUES ('green'), ('yellow'), ('fhv')) s(service), range(1, 13) m(m)
),
c AS (
  SELECT service, strftime(pickup_time, '%Y-%m') AS pickup_month, count(*) AS trips
  FROM trips WHERE pickup_time IS NOT NULL GROUP BY ALL
),
f AS (
  SELECT g.service, g.pickup_month, coalesce(c.trips, 0) AS trips
  FROM grid g LEFT JOIN c USING (service, pickup_month)
),
l AS (
  SELECT *, lag(trips) OVER (PARTITION BY service ORDER BY pickup_month) AS previous_trips FROM f
)
SELECT service, pickup_month, trips, previous_trips,
  CASE WHEN previous_trips <> 0 THEN (trips - previous_trips) / previous_trips END AS growth
FROM l
"""
)
ROLLING_7DAY_TRIPS_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + r""",
d AS (
  SELECT pickup_location_id, CAST(pickup_time AS DATE) AS pickup_date, count(*) AS trips
  FROM trips WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT a.pickup_location_id, a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON a.pickup_location_id = b.pickup_location_id
  AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY a.pickup_location_id, a.pickup_date, a.trips
"""
)
CUMULATIVE_REVENUE_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + f""",
m AS (
  SELECT service, pickup_location_id, strftime(pickup_time, '%Y-%m') AS pickup_month,
    coalesce(sum({CENTS_SQL.format(x='total_amount')}), 0) AS month_amount
  FROM trips WHERE service IN ('green', 'yellow') AND pickup_location_id IS NOT NULL
    AND pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2020-01-01'
  GROUP BY ALL
)
SELECT service, pickup_location_id, pickup_month, CAST(month_amount AS DOUBLE) AS month_amount,
  CAST(sum(month_amount) OVER (PARTITION BY service, pickup_location_id ORDER BY pickup_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_amount
FROM m
"""
)
PEAK_HOUR_PER_ZONE_SQL = (
    ALL_TRIPS_SQL
    + r""",
h AS (
  SELECT pickup_location_id, CAST(hour(pickup_time) AS INTEGER) AS hour, count(*) AS trips
  FROM trips WHERE pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT pickup_location_id, first(hour ORDER BY trips DESC, hour) AS peak_hour,
  max(trips) AS peak_trips, CAST(sum(trips) AS BIGINT) AS trips
FROM h GROUP BY pickup_location_id
"""
)
SERVICE_SHARE_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + r""",
c AS (
  SELECT pickup_location_id,
    count(*) FILTER (WHERE service = 'green') AS green_trips,
    count(*) FILTER (WHERE service = 'yellow') AS yellow_trips,
    count(*) FILTER (WHERE service = 'fhv') AS fhv_trips
  FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY ALL
)
SELECT *, green_trips / (green_trips + yellow_trips + fhv_trips) AS green_share,
  yellow_trips / (green_trips + yellow_trips + fhv_trips) AS yellow_share,
  fhv_trips / (green_trips + yellow_trips + fhv_trips) AS fhv_share
FROM c
"""
)
TRIPS_IN_PROGRESS_BY_HOUR_SQL = (
    ALL_TRIPS_SQL
    + r""",
grid AS (
  SELECT s.service, TIMESTAMP '2019-01-01' + INTERVAL 1 HOUR * h.h AS hour_start
  FROM (VALUES ('green'), ('yellow'), ('fhv')) s(service), range(0, 8760) h(h)
),
t AS (
  SELECT service, pickup_time, dropoff_time FROM trips
  WHERE pickup_time IS NOT NULL AND dropoff_time IS NOT NULL AND dropoff_time > pickup_time
    AND pickup_time < TIMESTAMP '2020-01-01' AND dropoff_time > TIMESTAMP '2019-01-01'
)
SELECT g.service, g.hour_start, count(t.service) AS in_progress
FROM grid g LEFT JOIN t ON g.service = t.service AND t.pickup_time < g.hour_start + INTERVAL 1 HOUR
  AND t.dropoff_time > g.hour_start
GROUP BY ALL
"""
)
ZONE_NET_FLOW_BY_DAY_SQL = (
    ALL_TRIPS_SQL
    + r""",
e AS (
  SELECT pickup_location_id AS location_id, CAST(pickup_time AS DATE) AS date, 1 AS dep, 0 AS arr
  FROM trips WHERE pickup_location_id IS NOT NULL AND pickup_time IS NOT NULL
  UNION ALL
  SELECT dropoff_location_id, CAST(dropoff_time AS DATE), 0, 1
  FROM trips WHERE dropoff_location_id IS NOT NULL AND dropoff_time IS NOT NULL
)
SELECT location_id, date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e GROUP BY ALL
"""
)
TRIP_TIME_LABELS_SQL = (
    "WITH "
    + CLEAN_GREEN_SQL
    + f"""
SELECT pickup_time, dropoff_time, strftime(pickup_time, '%Y-%m-%d %H:%M:%S') AS pickup_text,
  CAST(hour(pickup_time) AS INTEGER) AS hour, {_PERIOD} AS period_of_day,
  CAST(dayofweek(pickup_time) + 1 AS INTEGER) AS num_day_of_week,
  CASE dayofweek(pickup_time) + 1 WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
    WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' ELSE 'Saturday' END
    AS day_of_week,
  season
FROM green_clean
"""
)
PREVIEW_ZONES_SQL = (
    "WITH "
    + CLEAN_ZONES_SQL
    + " SELECT * FROM zone_clean ORDER BY location_id, borough NULLS FIRST, zone NULLS FIRST, "
    "service_zone NULLS FIRST LIMIT 5"
)
VEHICLES_NEEDED_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + """
, ends AS (
  SELECT pickup_location_id AS location_id, pickup_time AS t, 1 AS change FROM trips
  UNION ALL SELECT dropoff_location_id, dropoff_time, -1 FROM trips
),
moments AS (
  SELECT location_id, CAST(t AS DATE) AS date, t, sum(change) AS change,
    count(*) FILTER (WHERE change = 1) AS departures
  FROM ends WHERE location_id IS NOT NULL AND t IS NOT NULL GROUP BY location_id, t
),
running AS (
  SELECT *, sum(change) OVER (PARTITION BY location_id, date ORDER BY t) AS shortfall FROM moments
)
SELECT location_id, date, CAST(sum(departures) AS BIGINT) AS departures,
  CAST(greatest(max(shortfall), 0) AS BIGINT) AS vehicles_needed,
  CASE WHEN max(shortfall) > 0 THEN first(t ORDER BY shortfall DESC, t) END AS needed_at
FROM running GROUP BY location_id, date HAVING sum(departures) > 0
"""
)
