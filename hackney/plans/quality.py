"""Data-quality reports on the raw files and the cleaned trips.

They answer what the load did and why: which rate code filled the gaps,
how many rows repeated, which trips the filter set aside, which raw text
does not parse, which location ids the zone table lacks, and which trips
arrived in the wrong month's file or more than once.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hackney.functions.labels import ntz_literal, year_month
from hackney.functions.values import (
    INTEGER_TEXT,
    double_or_null,
    is_missing_text,
    is_wall_clock_text,
    lenient_time,
)
from hackney.operators.cleaning import (
    check_raw_columns,
    normalise_values,
)
from hackney.operators.dealing import tasks_for
from hackney.operators.zones import zone_conflicts
from hackney.plans.trips import (
    ALL_SERVICES,
    ALL_TRIPS_SQL,
    CLEAN_ZONES_SQL,
    DEFAULT_YEAR,
    MONEY_SERVICES,
    all_trips,
    cleaned_service,
    cleaned_zones,
    deduplicate,
    prepare,
    trip_ends,
)
from hackney.session import scratch_path
from hackney.sources.raw import raw_trips
from hackney.sources.warehouse import Warehouse
from hackney.specs import INT_TEXT, RAW_TABLES, SERVICES, SOURCE_FILE, SOURCE_MONTH, TIME


def rate_code_mode_by_month(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and file month: the rate-code mode, its rows, and rows with no code."""
    parts = []
    for service in MONEY_SERVICES:
        spec = SERVICES[service]
        typed = normalise_values(check_raw_columns(raw_trips(spark, folder, service), spec), spec)
        per_code = typed.groupBy(SOURCE_MONTH, F.col("RatecodeID").alias("code")).agg(
            F.count("*").alias("n")
        )
        best = F.min(
            F.when(
                F.col("code").isNotNull(),
                F.struct((-F.col("n")).alias("neg"), F.col("code"), F.col("n")),
            )
        )
        per_month = per_code.groupBy(SOURCE_MONTH).agg(
            best.alias("best"), F.sum(F.when(F.col("code").isNull(), F.col("n"))).alias("missing")
        )
        parts.append(
            per_month.select(
                F.lit(service).alias("service"),
                SOURCE_MONTH,
                F.col("best.code").alias("rate_code_mode"),
                F.coalesce(F.col("best.n"), F.lit(0)).cast("bigint").alias("mode_rows"),
                F.coalesce(F.col("missing"), F.lit(0)).cast("bigint").alias("missing_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_by_file(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and monthly file: rows, distinct rows and exact repeats.

    Nearly all rows differ, so a task that groups them holds them all. They are first dealt
    by a hash of their values to as many tasks as their number asks for; equal rows meet there.
    """
    parts = []
    for service in ALL_SERVICES:
        raw = raw_trips(spark, folder, service)
        dealt = raw.withColumn("deal", F.xxhash64(*raw.columns)).repartition(
            tasks_for(spark, raw.count()), "deal"
        )
        per_row = dealt.groupBy("deal", *raw.columns).agg(F.count("*").alias("n"))
        parts.append(
            per_row.groupBy(SOURCE_FILE)
            .agg(F.sum("n").alias("raw_rows"), F.count("*").alias("distinct_rows"))
            .select(
                F.lit(service).alias("service"),
                SOURCE_FILE,
                F.col("raw_rows").cast("bigint").alias("raw_rows"),
                "distinct_rows",
                (F.col("raw_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def rejection_reason(distance: str, fare: str):
    """Why the load filter removes a row; null for a row it keeps."""
    d, f = double_or_null(F.col(distance)), double_or_null(F.col(fare))
    return (
        F.when(d.isNull(), "missing_distance")
        .when(d <= 0, "non_positive_distance")
        .when(f.isNull(), "missing_fare")
        .when(f <= 0, "non_positive_fare")
    )


def rejected_trips(raw: DataFrame, service: str) -> DataFrame:
    """The deduplicated rows of a service that the positive filter removes, with the reason."""
    spec = SERVICES[service]
    deduped = deduplicate(prepare(raw, spec), spec)
    reason = rejection_reason("trip_distance", "fare_amount")
    return deduped.where(reason.isNotNull()).select(
        F.lit(service).alias("service"),
        SOURCE_MONTH,
        lenient_time(spec.pickup).alias("pickup_time"),
        lenient_time(spec.dropoff).alias("dropoff_time"),
        F.col("trip_distance").alias("distance"),
        F.col("fare_amount").alias("fare"),
        F.col("total_amount").alias("total_amount"),
        reason.alias("reason"),
    )


REJECTS_TABLE = "trip_rejects"


def rejected_trips_quarantine(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, location: str | None = None
) -> DataFrame:
    """Write the green and yellow trips the load filter removes to their own table."""
    rejects = reduce(
        DataFrame.unionByName,
        [rejected_trips(raw_trips(spark, folder, s), s) for s in MONEY_SERVICES],
    )
    wh = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    wh.create_table(REJECTS_TABLE, rejects.schema, SOURCE_MONTH)
    wh.append(REJECTS_TABLE, rejects.select(*[c for c in rejects.columns if c != SOURCE_MONTH], SOURCE_MONTH))
    return wh.read(REJECTS_TABLE).select(*rejects.columns)


def _checked_columns(service: str) -> list[tuple[str, str]]:
    spec = SERVICES[service]
    cols = [(f.raw, "integer") for f in spec.fields if f.kind == INT_TEXT]
    if service == "fhv":
        cols.append(("SR_Flag", "integer"))
    cols += [(f.raw, "time") for f in spec.fields if f.kind == TIME]
    return cols


def type_conformance_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per raw text column that must become a number or a time: missing and bad values.

    One scan per table computes every column's counts; the single result
    row is then turned into one row per column.
    """
    parts = []
    for service in ALL_SERVICES:
        raw = raw_trips(spark, folder, service)
        aggs, names = [], []
        for i, (col, kind) in enumerate(_checked_columns(service)):
            c = F.col(col)
            good = c.rlike(INTEGER_TEXT) if kind == "integer" else is_wall_clock_text(c)
            bad = ~is_missing_text(c) & ~F.coalesce(good, F.lit(False))
            aggs += [
                F.count_if(is_missing_text(c)).alias(f"m{i}"),
                F.count_if(bad).alias(f"b{i}"),
                F.min(F.when(bad, c)).alias(f"e{i}"),
            ]
            names.append(col)
        row = raw.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.col(f"m{i}").alias("missing_values"),
                        F.col(f"b{i}").alias("bad_values"),
                        F.col(f"e{i}").alias("example_bad"),
                    )
                    for i, n in enumerate(names)
                ]
            )
        )
        parts.append(
            row.select(stacked.alias("r")).select(
                F.lit(RAW_TABLES[service]).alias("table_name"), "r.*"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def zone_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Location ids that the cleaned zone table maps to two or more rows."""
    return zone_conflicts(cleaned_zones(spark, folder))


def unmatched_location_ids(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Location ids used by cleaned trips that no zone row has, per service and side.

    Trips are counted per id first, so only those few counted rows meet the zone ids.
    """
    used = (
        trip_ends(all_trips(spark, folder, ALL_SERVICES, year))
        .where(F.col("location_id").isNotNull())
        .groupBy("service", "side", "location_id")
        .agg(F.count("*").alias("trips"))
    )
    known = cleaned_zones(spark, folder).select("location_id")
    return used.join(known, "location_id", "left_anti").select(
        "service", "side", "location_id", "trips"
    )


def late_arriving_trips(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service and file month: trips picked up before or after the file's month."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    month = year_month("pickup_time")
    late = month < F.col(SOURCE_MONTH)
    return trips.groupBy("service", SOURCE_MONTH).agg(
        F.count("*").alias("trips"),
        F.count_if(late).alias("late_trips"),
        F.count_if(month > F.col(SOURCE_MONTH)).alias("early_trips"),
        F.min(F.when(late, F.col("pickup_time"))).alias("earliest_pickup"),
    )


def cross_file_duplicates(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per service and file month: cleaned trips already delivered in an earlier month.

    Trips are counted per value and month first, so a value repeated many
    times is one row per month before the window looks for its first month.
    """
    parts = []
    for service in ALL_SERVICES:
        cleaned = cleaned_service(spark, folder, service, year)
        value = [c for c in cleaned.columns if c != SOURCE_MONTH]
        per_month = cleaned.groupBy(*value, SOURCE_MONTH).agg(F.count("*").alias("n"))
        first = F.min(SOURCE_MONTH).over(Window.partitionBy(*value))
        flagged = per_month.withColumn("first_month", first)
        parts.append(
            flagged.groupBy(SOURCE_MONTH).agg(
                F.sum("n").cast("bigint").alias("trips"),
                F.coalesce(
                    F.sum(F.when(F.col(SOURCE_MONTH) > F.col("first_month"), F.col("n"))), F.lit(0)
                )
                .cast("bigint")
                .alias("redelivered_trips"),
            ).select(F.lit(service).alias("service"), SOURCE_MONTH, "trips", "redelivered_trips")
        )
    return reduce(DataFrame.unionByName, parts)


ANOMALY_KINDS = (
    "missing_time",
    "dropoff_before_pickup",
    "zero_duration",
    "over_24_hours",
    "pickup_outside_year",
)


def trip_time_anomalies(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Cleaned trips with implausible times, per service and kind, zeros included."""
    trips = all_trips(spark, folder, ALL_SERVICES, year)
    p, d = F.col("pickup_time"), F.col("dropoff_time")
    first, after = ntz_literal(dt.date(year, 1, 1)), ntz_literal(dt.date(year + 1, 1, 1))
    conditions = {
        "missing_time": p.isNull() | d.isNull(),
        "dropoff_before_pickup": d < p,
        "zero_duration": d == p,
        "over_24_hours": d > p + F.expr("INTERVAL 24 HOURS"),
        "pickup_outside_year": (p < first) | (p >= after),
    }
    counts = trips.groupBy("service").agg(
        *[F.count_if(conditions[k]).alias(k) for k in ANOMALY_KINDS]
    )
    services = spark.createDataFrame([(s,) for s in ALL_SERVICES], "service string")
    full = services.join(counts, "service", "left")
    kinds = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("kind"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("trips"))
                for k in ANOMALY_KINDS
            ]
        )
    )
    return full.select("service", kinds.alias("k")).select("service", "k.kind", "k.trips")


# The same reports in DuckDB SQL over the raw tables.

RATE_CODE_MODE_BY_MONTH_SQL = (
    ALL_TRIPS_SQL
    + r""",
codes AS (
  SELECT 'green' AS service, source_month, rate_code_raw AS code, count(*) AS n FROM green_src GROUP BY ALL
  UNION ALL
  SELECT 'yellow', source_month, rate_code_raw, count(*) FROM yellow_src GROUP BY ALL
)
SELECT service, source_month,
  first(code ORDER BY n DESC, code) FILTER (WHERE code IS NOT NULL) AS rate_code_mode,
  coalesce(max(n) FILTER (WHERE code IS NOT NULL), 0) AS mode_rows,
  CAST(coalesce(sum(n) FILTER (WHERE code IS NULL), 0) AS BIGINT) AS missing_rows
FROM codes GROUP BY ALL
"""
)
DUPLICATE_ROWS_BY_FILE_SQL = r"""
WITH g AS (
  SELECT 'green' AS service, source_file, count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips_raw r WHERE r.source_file = x.source_file)) AS distinct_rows
  FROM green_trips_raw x GROUP BY source_file
),
y AS (
  SELECT 'yellow' AS service, source_file, count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM yellow_trips_raw r WHERE r.source_file = x.source_file)) AS distinct_rows
  FROM yellow_trips_raw x GROUP BY source_file
),
f AS (
  SELECT 'fhv' AS service, source_file, count(*) AS raw_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM fhv_trips_raw r WHERE r.source_file = x.source_file)) AS distinct_rows
  FROM fhv_trips_raw x GROUP BY source_file
),
a AS (SELECT * FROM g UNION ALL SELECT * FROM y UNION ALL SELECT * FROM f)
SELECT service, source_file, raw_rows, distinct_rows, raw_rows - distinct_rows AS duplicate_rows FROM a
"""
REJECTED_TRIPS_QUARANTINE_SQL = (
    ALL_TRIPS_SQL
    + r""",
d AS (
  SELECT 'green' AS service, source_month, pickup_text, dropoff_text, distance, fare, total_amount FROM green_dedup
  UNION ALL
  SELECT 'yellow', source_month, pickup_text, dropoff_text, distance, fare, total_amount FROM yellow_dedup
)
SELECT service, source_month,
  CASE WHEN regexp_full_match(pickup_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
  CASE WHEN regexp_full_match(dropoff_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') END AS dropoff_time,
  distance, fare, total_amount,
  CASE WHEN distance IS NULL THEN 'missing_distance' WHEN distance <= 0 THEN 'non_positive_distance'
       WHEN fare IS NULL THEN 'missing_fare' ELSE 'non_positive_fare' END AS reason
FROM d WHERE NOT (coalesce(distance > 0, false) AND coalesce(fare > 0, false))
"""
)
_MISSING = "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
_INT_OK = r"regexp_full_match({c}, '[+-]?[0-9]+(\.0)?')"
_TIME_OK = (
    "(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
    "AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)


def _conformance_sql(table: str, col: str, ok: str) -> str:
    check = ok.format(c=col)
    bad = f"({col} IS NOT NULL AND {col} NOT IN {_MISSING} AND NOT coalesce({check}, false))"
    return (
        f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
        f"count(*) FILTER (WHERE {col} IS NULL OR {col} IN {_MISSING}) AS missing_values, "
        f"count(*) FILTER (WHERE {bad}) AS bad_values, "
        f"min({col} COLLATE \"binary\") FILTER (WHERE {bad}) AS example_bad FROM {table}"
    )


TYPE_CONFORMANCE_REPORT_SQL = " UNION ALL ".join(
    [
        _conformance_sql("green_trips_raw", "RatecodeID", _INT_OK),
        _conformance_sql("green_trips_raw", "passenger_count", _INT_OK),
        _conformance_sql("green_trips_raw", "trip_type", _INT_OK),
        _conformance_sql("green_trips_raw", "lpep_pickup_datetime", _TIME_OK),
        _conformance_sql("green_trips_raw", "lpep_dropoff_datetime", _TIME_OK),
        _conformance_sql("yellow_trips_raw", "passenger_count", _INT_OK),
        _conformance_sql("yellow_trips_raw", "RatecodeID", _INT_OK),
        _conformance_sql("yellow_trips_raw", "tpep_pickup_datetime", _TIME_OK),
        _conformance_sql("yellow_trips_raw", "tpep_dropoff_datetime", _TIME_OK),
        _conformance_sql("fhv_trips_raw", "SR_Flag", _INT_OK),
        _conformance_sql("fhv_trips_raw", "pickup_datetime", _TIME_OK),
        _conformance_sql("fhv_trips_raw", "dropOff_datetime", _TIME_OK),
    ]
)
ZONE_LOOKUP_CONFLICTS_SQL = (
    "WITH "
    + CLEAN_ZONES_SQL
    + " SELECT location_id, count(*) AS rows, count(DISTINCT zone) AS zone_names FROM zone_clean "
    "GROUP BY location_id HAVING count(*) >= 2"
)
UNMATCHED_LOCATION_IDS_SQL = (
    ALL_TRIPS_SQL
    + r""",
u AS (
  SELECT service, 'pickup' AS side, pickup_location_id AS location_id FROM trips
  UNION ALL SELECT service, 'dropoff', dropoff_location_id FROM trips
)
SELECT service, side, location_id, count(*) AS trips FROM u
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM zone_clean WHERE location_id IS NOT NULL)
GROUP BY ALL
"""
)
LATE_ARRIVING_TRIPS_SQL = (
    ALL_TRIPS_SQL
    + r"""
SELECT service, source_month, count(*) AS trips,
  count(*) FILTER (WHERE strftime(pickup_time, '%Y-%m') < source_month) AS late_trips,
  count(*) FILTER (WHERE strftime(pickup_time, '%Y-%m') > source_month) AS early_trips,
  min(pickup_time) FILTER (WHERE strftime(pickup_time, '%Y-%m') < source_month) AS earliest_pickup
FROM trips GROUP BY ALL
"""
)
_GREEN_VALUE = (
    "vendor_id, pickup_time, dropoff_time, store_and_fwd_flag, rate_code_id, pickup_location_id, "
    "dropoff_location_id, passengers, distance, fare, extra, mta_tax, tip, tolls_amount, "
    "improvement_surcharge, total_amount, payment_type, congestion_surcharge, season"
)
_YELLOW_VALUE = (
    "vendor_id, pickup_time, dropoff_time, passengers, distance, rate_code_id, store_and_fwd_flag, "
    "pickup_location_id, dropoff_location_id, payment_type, fare, extra, mta_tax, tip, tolls_amount, "
    "improvement_surcharge, total_amount, congestion_surcharge, airport_fee, season"
)
_FHV_VALUE = (
    "dispatching_base_id, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id, "
    "affiliated_base_id, season"
)
CROSS_FILE_DUPLICATES_SQL = (
    ALL_TRIPS_SQL
    + f""",
v AS (
  SELECT 'green' AS service, source_month, min(source_month) OVER (PARTITION BY {_GREEN_VALUE}) AS first_month FROM green_clean
  UNION ALL SELECT 'yellow', source_month, min(source_month) OVER (PARTITION BY {_YELLOW_VALUE}) FROM yellow_clean
  UNION ALL SELECT 'fhv', source_month, min(source_month) OVER (PARTITION BY {_FHV_VALUE}) FROM fhv_clean
)
SELECT service, source_month, count(*) AS trips,
  count(*) FILTER (WHERE source_month > first_month) AS redelivered_trips
FROM v GROUP BY ALL
"""
)
TRIP_TIME_ANOMALIES_SQL = (
    ALL_TRIPS_SQL
    + r""",
c AS (
  SELECT s.service,
    count(t.service) FILTER (WHERE t.pickup_time IS NULL OR t.dropoff_time IS NULL) AS missing_time,
    count(t.service) FILTER (WHERE t.dropoff_time < t.pickup_time) AS dropoff_before_pickup,
    count(t.service) FILTER (WHERE t.dropoff_time = t.pickup_time) AS zero_duration,
    count(t.service) FILTER (WHERE t.dropoff_time > t.pickup_time + INTERVAL 24 HOUR) AS over_24_hours,
    count(t.service) FILTER (WHERE t.pickup_time < TIMESTAMP '2019-01-01' OR t.pickup_time >= TIMESTAMP '2020-01-01') AS pickup_outside_year
  FROM (VALUES ('green'), ('yellow'), ('fhv')) s(service) LEFT JOIN trips t ON t.service = s.service
  GROUP BY s.service
)
SELECT service, kind, trips FROM c UNPIVOT (trips FOR kind IN
  (missing_time, dropoff_before_pickup, zero_duration, over_24_hours, pickup_outside_year))
"""
)
