"""Trips placed on the zone map: zone and borough names, money and rankings.

Every job here joins trips to the cleaned zone lookup, which must have one
row per location id; the lookup is broadcast after its size is checked, so
the skewed trip side never shuffles for the join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.labels import ntz_literal, year_month
from hackney.functions.money import sum_cents
from hackney.operators.ranking import best_per_group, top_k_per_group
from hackney.operators.zones import join_zone, zone_lookup
from hackney.plans.fares import money_trips
from hackney.plans.questions import revenue_by_pickup_zone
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
)
from hackney.sources.raw import read_table
from hackney.specs import ZONE_EXTENTS_TABLE

ZONE_COLUMNS = {"borough": "borough", "zone": "zone", "service_zone": "service_zone"}


def zone_lookup_join(
    spark: SparkSession, folder: str, side: str = "pickup", year: int = DEFAULT_YEAR
) -> DataFrame:
    """Every cleaned green trip with borough, zone and service zone of one trip end."""
    if side not in ("pickup", "dropoff"):
        raise ValueError("side must be 'pickup' or 'dropoff'")
    trips = cleaned_service(spark, folder, "green", year)
    lookup = zone_lookup(cleaned_zones(spark, folder))
    return join_zone(trips, lookup, f"{side}_location_id", ZONE_COLUMNS)


def with_zone_names(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    named = join_zone(
        trips, lookup, "pickup_location_id", {"borough": "pickup_borough", "zone": "pickup_zone"}
    )
    return join_zone(
        named, lookup, "dropoff_location_id", {"borough": "dropoff_borough", "zone": "dropoff_zone"}
    )


def trips_with_zone_names(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """All cleaned trips with borough and zone names of both ends."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    return with_zone_names(trips, zone_lookup(cleaned_zones(spark, folder)))


def revenue_by_zone(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips and exact money per service and pickup zone, green and yellow."""
    trips = all_trips(spark, folder, MONEY_SERVICES, year)
    return revenue_by_pickup_zone(trips, cleaned_zones(spark, folder)).select(
        "service", "zone", "trips", "total_amount"
    )


def _money_with_pickup_zone(spark, folder, year) -> DataFrame:
    trips = all_trips(spark, folder, MONEY_SERVICES, year)
    lookup = zone_lookup(cleaned_zones(spark, folder))
    return join_zone(trips, lookup, "pickup_location_id", {"borough": "borough", "zone": "zone"})


def monthly_revenue_by_borough(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips and exact money per service, pickup month and pickup borough."""
    trips = _money_with_pickup_zone(spark, folder, year).where(F.col("pickup_time").isNotNull())
    return trips.groupBy(
        "service", year_month("pickup_time").alias("pickup_month"), "borough"
    ).agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("total_amount"))


def top_zones_by_month(
    spark: SparkSession, folder: str, k: int = 5, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The k pickup zones taking the most money per service and pickup month."""
    trips = _money_with_pickup_zone(spark, folder, year).where(
        F.col("pickup_time").isNotNull() & F.col("zone").isNotNull()
    )
    per_zone = (
        trips.groupBy("service", year_month("pickup_time").alias("pickup_month"), "zone")
        .agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    ranked = top_k_per_group(
        per_zone, ["service", "pickup_month"], [F.desc("total_amount"), F.asc("zone")], k
    )
    return ranked.select("service", "pickup_month", "rank", "zone", "trips", "total_amount")


def top_od_pairs_per_borough(
    spark: SparkSession, folder: str, k: int = 10, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per pickup borough, the k most travelled pickup-zone to dropoff-zone pairs."""
    trips = trips_with_zone_names(spark, folder, year).where(
        F.col("pickup_borough").isNotNull()
        & F.col("pickup_zone").isNotNull()
        & F.col("dropoff_zone").isNotNull()
    )
    pairs = trips.groupBy("pickup_borough", "pickup_zone", "dropoff_zone").agg(
        F.count("*").alias("trips")
    )
    ranked = top_k_per_group(
        pairs,
        ["pickup_borough"],
        [F.desc("trips"), F.asc("pickup_zone"), F.asc("dropoff_zone")],
        k,
    )
    return ranked.select("pickup_borough", "rank", "pickup_zone", "dropoff_zone", "trips")


def zone_rank_within_borough(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Every zone ranked within its borough by pickups over all services (dense rank)."""
    zones = cleaned_zones(spark, folder)
    lookup = zone_lookup(zones)
    pickups = (
        all_trips(spark, folder, ALL_SERVICES, year)
        .where(F.col("pickup_location_id").isNotNull())
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(F.count("*").alias("trips"))
    )
    named = lookup.where(F.col("borough").isNotNull()).join(pickups, "location_id", "left")
    counted = named.select(
        "location_id", "borough", "zone", F.coalesce("trips", F.lit(0)).alias("trips")
    )
    rank = F.dense_rank().over(Window.partitionBy("borough").orderBy(F.desc("trips")))
    return counted.withColumn("rank", rank.cast("int"))


def busiest_season_by_borough(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and pickup borough, the season with the most trips."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    lookup = zone_lookup(cleaned_zones(spark, folder))
    named = join_zone(trips, lookup, "pickup_location_id", {"borough": "borough"}).where(
        F.col("borough").isNotNull()
    )
    counts = named.groupBy("service", "borough", "season").agg(F.count("*").alias("trips"))
    return best_per_group(counts, ["service", "borough"], "trips", ["season"])


def revenue_rollup_borough_zone(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Money and trips per pickup borough and zone, with borough subtotals and a total.

    ``rollup`` computes the three levels in one aggregation; ``grouping_id``
    tells a subtotal's null apart from a null borough or zone in the data.
    """
    trips = _money_with_pickup_zone(spark, folder, year)
    rolled = trips.rollup("borough", "zone").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("trips"),
        sum_cents("total_amount").alias("total_amount"),
    )
    level = F.when(F.col("gid") == 0, "zone").when(F.col("gid") == 1, "borough").otherwise("total")
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "total_amount")


# The same results in DuckDB SQL over the raw tables.


ZONE_LOOKUP_JOIN_SQL = (
    "WITH "
    + CLEAN_GREEN_SQL
    + ","
    + CLEAN_ZONES_SQL
    + " SELECT g.*, z.borough, z.zone, z.service_zone FROM green_clean g "
    "LEFT JOIN zone_clean z ON g.pickup_location_id = z.location_id"
)
TRIPS_WITH_ZONE_NAMES_SQL = (
    ALL_TRIPS_SQL
    + " SELECT t.*, p.borough AS pickup_borough, p.zone AS pickup_zone, d.borough AS dropoff_borough, "
    "d.zone AS dropoff_zone FROM trips t LEFT JOIN zone_clean p ON t.pickup_location_id = p.location_id "
    "LEFT JOIN zone_clean d ON t.dropoff_location_id = d.location_id"
)
_MONEY_ZONES = (
    ", mz AS (SELECT t.*, z.borough, z.zone FROM trips t LEFT JOIN zone_clean z "
    "ON t.pickup_location_id = z.location_id WHERE t.service IN ('green', 'yellow')) "
)
REVENUE_BY_ZONE_SQL = (
    ALL_TRIPS_SQL
    + _MONEY_ZONES
    + f"SELECT service, zone, count(*) AS trips, CAST(sum({CENTS_SQL.format(x='total_amount')}) AS DOUBLE) "
    "AS total_amount FROM mz GROUP BY ALL"
)
MONTHLY_REVENUE_BY_BOROUGH_SQL = (
    ALL_TRIPS_SQL
    + _MONEY_ZONES
    + "SELECT service, strftime(pickup_time, '%Y-%m') AS pickup_month, borough, count(*) AS trips, "
    f"CAST(sum({CENTS_SQL.format(x='total_amount')}) AS DOUBLE) AS total_amount FROM mz "
    "WHERE pickup_time IS NOT NULL GROUP BY ALL"
)
TOP_ZONES_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + _MONEY_ZONES
    + r""",
z AS (
  SELECT service, strftime(pickup_time, '%Y-%m') AS pickup_month, zone, count(*) AS trips,
    CAST(sum(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,17)), 2)) AS DOUBLE) AS total_amount
  FROM mz WHERE pickup_time IS NOT NULL AND zone IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY service, pickup_month ORDER BY total_amount DESC, zone) AS INTEGER) AS rank
  FROM z WHERE total_amount IS NOT NULL
)
SELECT service, pickup_month, rank, zone, trips, total_amount FROM r WHERE rank <= 5
"""
)
TOP_OD_PAIRS_PER_BOROUGH_SQL = (
    ALL_TRIPS_SQL
    + r""",
p AS (
  SELECT pz.borough AS pickup_borough, pz.zone AS pickup_zone, dz.zone AS dropoff_zone, count(*) AS trips
  FROM trips t JOIN zone_clean pz ON t.pickup_location_id = pz.location_id
  JOIN zone_clean dz ON t.dropoff_location_id = dz.location_id
  WHERE pz.borough IS NOT NULL AND pz.zone IS NOT NULL AND dz.zone IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY pickup_borough ORDER BY trips DESC, pickup_zone, dropoff_zone) AS INTEGER) AS rank FROM p
)
SELECT pickup_borough, rank, pickup_zone, dropoff_zone, trips FROM r WHERE rank <= 10
"""
)
ZONE_RANK_WITHIN_BOROUGH_SQL = (
    ALL_TRIPS_SQL
    + r""",
c AS (SELECT pickup_location_id AS location_id, count(*) AS trips FROM trips WHERE pickup_location_id IS NOT NULL GROUP BY ALL),
z AS (
  SELECT z.location_id, z.borough, z.zone, coalesce(c.trips, 0) AS trips
  FROM zone_clean z LEFT JOIN c USING (location_id) WHERE z.borough IS NOT NULL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY borough ORDER BY trips DESC) AS INTEGER) AS rank FROM z
"""
)
BUSIEST_SEASON_BY_BOROUGH_SQL = (
    ALL_TRIPS_SQL
    + r""",
c AS (
  SELECT t.service, z.borough, t.season, count(*) AS trips FROM trips t
  JOIN zone_clean z ON t.pickup_location_id = z.location_id WHERE z.borough IS NOT NULL GROUP BY ALL
)
SELECT service, borough, first(season ORDER BY trips DESC, season) AS season, max(trips) AS trips
FROM c GROUP BY service, borough
"""
)
REVENUE_ROLLUP_BOROUGH_ZONE_SQL = (
    ALL_TRIPS_SQL
    + _MONEY_ZONES
    + r""",
r AS (
  SELECT GROUPING(borough, zone) AS gid, borough, zone, count(*) AS trips,
    CAST(sum(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,17)), 2)) AS DOUBLE) AS total_amount
  FROM mz GROUP BY ROLLUP (borough, zone)
)
SELECT CASE gid WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
  borough, zone, trips, total_amount FROM r
"""
)


def borough_flow_matrix(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Trips per service, file month, pickup borough and dropoff borough.

    Trips whose end has no zone row, or a zone without a borough, fall in a
    null-borough group on that side, so every cleaned trip is counted once.
    """
    named = trips_with_zone_names(spark, folder, year)
    return named.groupBy("service", "source_month", "pickup_borough", "dropoff_borough").agg(
        F.count("*").alias("trips")
    )


AIRPORT_ZONE = "Airports"


def airport_trips_by_month(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Trips to, from and between airport zones per service and pickup month.

    A zone is an airport when its service zone is 'Airports'. Money is the
    exact cents total of total_amount, null for services without amounts.
    Trips with no pickup time are left out.
    """
    trips = all_trips(spark, folder, ALL_SERVICES, year).where(F.col("pickup_time").isNotNull())
    lookup = zone_lookup(cleaned_zones(spark, folder))
    named = join_zone(trips, lookup, "pickup_location_id", {"service_zone": "pickup_service_zone"})
    named = join_zone(named, lookup, "dropoff_location_id", {"service_zone": "dropoff_service_zone"})
    from_airport = F.coalesce(F.col("pickup_service_zone") == AIRPORT_ZONE, F.lit(False))
    to_airport = F.coalesce(F.col("dropoff_service_zone") == AIRPORT_ZONE, F.lit(False))
    direction = (
        F.when(from_airport & to_airport, "between_airports")
        .when(from_airport, "from_airport")
        .when(to_airport, "to_airport")
    )
    return (
        named.withColumn("direction", direction)
        .where(F.col("direction").isNotNull())
        .groupBy("service", year_month("pickup_time").alias("pickup_month"), "direction")
        .agg(F.count("*").alias("trips"), sum_cents("total_amount").alias("total_amount"))
    )

def borough_days(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Pickups per borough and day of the year, days without any included.

    Trips are counted per location before they meet the zones, and a borough's days, at
    most one row for each day of the year, are then filled up with zeros.
    """
    first, after = dt.date(year, 1, 1), dt.date(year + 1, 1, 1)
    pickups = all_trips(spark, folder, ALL_SERVICES, year).where(
        (F.col("pickup_time") >= ntz_literal(first)) & (F.col("pickup_time") < ntz_literal(after))
    )
    per_location = pickups.groupBy(
        "pickup_location_id", F.to_date("pickup_time").alias("date")
    ).agg(F.count("*").alias("trips"))
    lookup = zone_lookup(cleaned_zones(spark, folder))
    per_day = (
        join_zone(per_location, lookup, "pickup_location_id", {"borough": "borough"})
        .groupBy("borough", "date")
        .agg(F.sum("trips").alias("trips"))
    )
    every_day = F.sequence(F.lit(first), F.lit(after - dt.timedelta(days=1)))
    return (
        per_day.groupBy("borough")
        .agg(F.map_from_entries(F.collect_list(F.struct("date", "trips"))).alias("counted"))
        .select("borough", "counted", F.explode(every_day).alias("date"))
        .select(
            "borough",
            "date",
            F.coalesce(F.try_element_at("counted", F.col("date")), F.lit(0)).alias("trips"),
        )
    )


def unusual_demand_days(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Pickups per borough and day of the year beside the weekday's median, ranked.

    The day furthest from its weekday's median ranks first in its borough.
    """
    days = borough_days(spark, folder, year)
    same_weekday = Window.partitionBy("borough", F.dayofweek("date"))
    usual = days.withColumn("usual_trips", F.median("trips").over(same_weekday))
    furthest_first = Window.partitionBy("borough").orderBy(
        F.desc(F.abs(F.col("trips") - F.col("usual_trips"))), "date"
    )
    return usual.withColumn("day_rank", F.row_number().over(furthest_first))


FEET_PER_MILE = 5280


def impossible_distance_trips(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Green and yellow trips recorded as shorter than the gap between their zones.

    The gap is the straight line between the zones' centres less both radii. Trips with
    an end whose zone has no known place can't be checked and are left out.
    """
    extents = read_table(spark, folder, ZONE_EXTENTS_TABLE)
    placed = reduce(
        lambda rows, c: rows.where(F.col(c).isNotNull() & ~F.isnan(c)),
        ("center_x", "center_y", "radius"),
        extents,
    )

    def ends(side: str) -> DataFrame:
        return placed.select(
            F.col("LocationID").alias(f"{side}_location_id"),
            F.col("center_x").alias(f"{side}_x"),
            F.col("center_y").alias(f"{side}_y"),
            F.col("radius").alias(f"{side}_radius"),
        )

    across = F.col("pickup_x") - F.col("dropoff_x")
    along = F.col("pickup_y") - F.col("dropoff_y")
    radii = F.col("pickup_radius") + F.col("dropoff_radius")
    gap = (F.sqrt(across * across + along * along) - radii) / FEET_PER_MILE
    columns = ["source_month", "vendor_id", "pickup_time", "dropoff_time",
               "pickup_location_id", "dropoff_location_id", "distance"]
    trips = money_trips(spark, folder, columns, year)
    return (
        trips.join(ends("pickup"), "pickup_location_id")
        .join(ends("dropoff"), "dropoff_location_id")
        .withColumn("gap_miles", gap)
        .where(F.col("distance") < F.col("gap_miles"))
        .select("service", *columns, "gap_miles")
    )



BOROUGH_FLOW_MATRIX_SQL = (
    ALL_TRIPS_SQL
    + " SELECT t.service, t.source_month, p.borough AS pickup_borough, d.borough AS dropoff_borough, "
    "count(*) AS trips FROM trips t LEFT JOIN zone_clean p ON t.pickup_location_id = p.location_id "
    "LEFT JOIN zone_clean d ON t.dropoff_location_id = d.location_id GROUP BY ALL"
)
AIRPORT_TRIPS_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + r""",
a AS (
  SELECT t.service, strftime(t.pickup_time, '%Y-%m') AS pickup_month, t.total_amount,
    coalesce(p.service_zone = 'Airports', false) AS fa, coalesce(d.service_zone = 'Airports', false) AS ta
  FROM trips t LEFT JOIN zone_clean p ON t.pickup_location_id = p.location_id
  LEFT JOIN zone_clean d ON t.dropoff_location_id = d.location_id
  WHERE t.pickup_time IS NOT NULL
)
SELECT service, pickup_month,
  CASE WHEN fa AND ta THEN 'between_airports' WHEN fa THEN 'from_airport' ELSE 'to_airport' END AS direction,
  count(*) AS trips,
  CAST(sum(round(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,17)), 2)) AS DOUBLE) AS total_amount
FROM a WHERE fa OR ta GROUP BY ALL
"""
)
UNUSUAL_DEMAND_DAYS_SQL = (
    ALL_TRIPS_SQL
    + """
, counted AS (
  SELECT z.borough, CAST(pickup_time AS DATE) AS date, count(*) AS trips
  FROM trips LEFT JOIN zone_clean z ON pickup_location_id = z.location_id
  WHERE pickup_time >= TIMESTAMP '2019-01-01' AND pickup_time < TIMESTAMP '2020-01-01' GROUP BY ALL
),
days AS (
  SELECT b.borough, CAST(d.day AS DATE) AS date
  FROM (SELECT DISTINCT borough FROM counted) b,
    range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 DAY) d(day)
),
filled AS (
  SELECT days.borough, days.date, coalesce(c.trips, 0) AS trips
  FROM days LEFT JOIN counted c ON c.borough IS NOT DISTINCT FROM days.borough AND c.date = days.date
),
usual AS (
  SELECT *, median(trips) OVER (PARTITION BY borough, dayofweek(date)) AS usual_trips FROM filled
)
SELECT borough, date, trips, usual_trips, CAST(row_number() OVER (
  PARTITION BY borough ORDER BY abs(trips - usual_trips) DESC, date) AS INTEGER) AS day_rank
FROM usual
"""
)
IMPOSSIBLE_DISTANCE_TRIPS_SQL = (
    ALL_TRIPS_SQL
    + """
, placed AS (
  SELECT LocationID AS id, center_x AS x, center_y AS y, radius AS r FROM zone_extents_raw
  WHERE lower(concat_ws(' ', center_x, center_y, radius)) NOT LIKE '%nan%'
    AND center_x IS NOT NULL AND center_y IS NOT NULL AND radius IS NOT NULL
),
money AS (
  SELECT 'green' AS service, source_month, vendor_id, pickup_time, dropoff_time,
    pickup_location_id, dropoff_location_id, distance FROM green_clean
  UNION ALL
  SELECT 'yellow', source_month, vendor_id, pickup_time, dropoff_time,
    pickup_location_id, dropoff_location_id, distance FROM yellow_clean
)
SELECT money.*,
  (sqrt((p.x - d.x) * (p.x - d.x) + (p.y - d.y) * (p.y - d.y)) - (p.r + d.r)) / 5280 AS gap_miles
FROM money JOIN placed p ON p.id = pickup_location_id JOIN placed d ON d.id = dropoff_location_id
WHERE distance < gap_miles
"""
)
