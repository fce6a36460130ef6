"""The trip-cleaning pipeline, one spec-driven chain for every service.

Order matters and follows the load jobs: bind raw columns by name, turn
missing tokens into nulls, fill missing rate codes with the month's mode
(over all raw rows), drop repeated rows within a file month, drop the
columns the table does not keep, keep trips with positive distance and fare,
parse the times and label the season.

Catalyst moves the positive filter below the dedup, since both use the same
columns, but never into the mode, which must see every raw row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.operators.cleaning import (
    check_raw_columns,
    conform_to_table,
    drop_checked,
    drop_repeated_rows,
    impute_monthly_mode,
    normalise_values,
    parse_times,
    positive_filter,
)
from hackney.operators.zones import clean_zones
from hackney.sources.raw import raw_trips, raw_zones
from hackney.sources.warehouse import Warehouse
from hackney.specs import INT_TEXT, SERVICES, ZONE_TABLE, ServiceSpec

DEFAULT_YEAR = 2019
ALL_SERVICES = ("green", "yellow", "fhv")
MONEY_SERVICES = ("green", "yellow")

# Columns every service's cleaned table has, or gets as null.
COMMON_COLUMNS = (
    ("pickup_time", "timestamp_ntz"),
    ("dropoff_time", "timestamp_ntz"),
    ("pickup_location_id", "bigint"),
    ("dropoff_location_id", "bigint"),
    ("distance", "double"),
    ("fare", "double"),
    ("total_amount", "double"),
    ("season", "string"),
    ("source_month", "string"),
)


def prepare(raw: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Raw rows bound by name, typed, with missing values as null and imputed."""
    typed = normalise_values(check_raw_columns(raw, spec), spec)
    whole_numbers = [f.raw for f in spec.fields if f.kind == INT_TEXT]
    return impute_monthly_mode(typed, spec.impute_mode, whole_numbers)


def deduplicate(prepared: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Whole-row dedup within a file month, then the column drop."""
    return drop_checked(drop_repeated_rows(prepared), spec.dropped)


def finish(deduped: DataFrame, spec: ServiceSpec, year: int = DEFAULT_YEAR) -> DataFrame:
    """Positive filter, time parsing, season label, table layout."""
    kept = deduped.where(positive_filter(spec.positive)) if spec.positive else deduped
    return conform_to_table(parse_times(kept, spec), spec, year)


def clean_trips(raw: DataFrame, spec: ServiceSpec, year: int = DEFAULT_YEAR) -> DataFrame:
    """The rows a service's table receives, in the table's column order."""
    return finish(deduplicate(prepare(raw, spec), spec), spec, year)


def cleaned_service(
    spark: SparkSession, folder: str | Warehouse, service: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """A service's cleaned trips: cleaned from the raw tables in ``folder``, or,
    when ``folder`` is a loaded ``Warehouse``, read from its table."""
    if isinstance(folder, Warehouse):
        return folder.read(SERVICES[service].table)
    return clean_trips(raw_trips(spark, folder, service), SERVICES[service], year)


def cleaned_zones(spark: SparkSession, folder: str | Warehouse) -> DataFrame:
    """The cleaned zone lookup, from the raw table or a loaded ``Warehouse``."""
    if isinstance(folder, Warehouse):
        return folder.read(ZONE_TABLE)
    return clean_zones(raw_zones(spark, folder))


def to_common_layout(cleaned: DataFrame, service: str) -> DataFrame:
    """A service's cleaned rows in the layout shared by all services."""
    cols = [F.lit(service).alias("service")]
    for name, typ in COMMON_COLUMNS:
        src = F.col(name) if name in cleaned.columns else F.lit(None)
        cols.append(src.cast(typ).alias(name))
    return cleaned.select(*cols)


def all_trips(
    spark: SparkSession,
    folder: str | Warehouse,
    services: tuple[str, ...] = ALL_SERVICES,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Cleaned trips of several services in one DataFrame, tagged by service."""
    parts = [to_common_layout(cleaned_service(spark, folder, s, year), s) for s in services]
    return reduce(DataFrame.unionByName, parts)


def trip_ends(trips: DataFrame) -> DataFrame:
    """Two rows per trip, its pickup and its dropoff: service, side, location_id, time.

    Both come from one pass, so the trips are cleaned once.
    """
    ends = [
        F.struct(
            F.lit(side).alias("side"),
            F.col(f"{side}_location_id").alias("location_id"),
            F.col(f"{side}_time").alias("time"),
        )
        for side in ("pickup", "dropoff")
    ]
    return trips.select("service", F.inline(F.array(*ends)))


# The same cleaning stated in DuckDB SQL over the raw tables, as an
# independent statement of the rules. Each constant is a list of CTEs that
# end in green_clean, yellow_clean, fhv_clean or zone_clean; the queries'
# own SQL builds on them.

CLEAN_GREEN_SQL = r"""
green_src AS (
  SELECT regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS source_month,
    VendorID AS vendor_id,
    CASE WHEN lpep_pickup_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE lpep_pickup_datetime END AS pickup_text,
    CASE WHEN lpep_dropoff_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE lpep_dropoff_datetime END AS dropoff_text,
    CASE WHEN store_and_fwd_flag IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE store_and_fwd_flag END AS store_and_fwd_flag,
    CASE WHEN RatecodeID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE CAST(regexp_replace(RatecodeID, '\.0$', '') AS BIGINT) END AS rate_code_raw,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE CAST(regexp_replace(passenger_count, '\.0$', '') AS BIGINT) END AS passengers,
    CASE WHEN lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan' THEN NULL ELSE trip_distance END AS distance,
    CASE WHEN lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE fare_amount END AS fare,
    CASE WHEN lower(CAST(extra AS VARCHAR)) LIKE '%nan' THEN NULL ELSE extra END AS extra,
    CASE WHEN lower(CAST(mta_tax AS VARCHAR)) LIKE '%nan' THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN lower(CAST(tip_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tip_amount END AS tip,
    CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN lower(CAST(improvement_surcharge AS VARCHAR)) LIKE '%nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN lower(CAST(total_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE total_amount END AS total_amount,
    payment_type,
    CASE WHEN lower(CAST(congestion_surcharge AS VARCHAR)) LIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN trip_type IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE CAST(regexp_replace(trip_type, '\.0$', '') AS BIGINT) END AS trip_type,
    CASE WHEN lower(CAST(ehail_fee AS VARCHAR)) LIKE '%nan' THEN NULL ELSE ehail_fee END AS ehail_fee
  FROM green_trips_raw
),
green_mode AS (
  SELECT source_month, first(rate_code_raw ORDER BY n DESC, rate_code_raw ASC) AS mode_code
  FROM (SELECT source_month, rate_code_raw, count(*) AS n FROM green_src
        WHERE rate_code_raw IS NOT NULL GROUP BY ALL) GROUP BY source_month
),
green_dedup AS (
  SELECT DISTINCT s.source_month, vendor_id, pickup_text, dropoff_text, store_and_fwd_flag,
    coalesce(rate_code_raw, m.mode_code) AS rate_code_id, pickup_location_id, dropoff_location_id,
    passengers, distance, fare, extra, mta_tax, tip, tolls_amount, improvement_surcharge,
    total_amount, payment_type, congestion_surcharge, trip_type, ehail_fee
  FROM green_src s LEFT JOIN green_mode m ON s.source_month = m.source_month
),
green_kept AS (
  SELECT * EXCLUDE (pickup_text, dropoff_text, trip_type, ehail_fee),
    strptime(pickup_text, '%Y-%m-%d %H:%M:%S') AS pickup_time,
    strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') AS dropoff_time
  FROM green_dedup WHERE distance > 0 AND fare > 0
),
green_clean AS (
  SELECT vendor_id, pickup_time, dropoff_time, store_and_fwd_flag, rate_code_id,
    pickup_location_id, dropoff_location_id, passengers, distance, fare, extra, mta_tax, tip,
    tolls_amount, improvement_surcharge, total_amount, payment_type, congestion_surcharge,
    CASE
      WHEN pickup_time >= TIMESTAMP '2018-12-01' AND pickup_time < TIMESTAMP '2019-03-01' AND dropoff_time >= TIMESTAMP '2018-12-01' AND dropoff_time < TIMESTAMP '2019-03-01' THEN 'winter'
      WHEN pickup_time >= TIMESTAMP '2019-03-01' AND pickup_time < TIMESTAMP '2019-06-01' AND dropoff_time >= TIMESTAMP '2019-03-01' AND dropoff_time < TIMESTAMP '2019-06-01' THEN 'spring'
      WHEN pickup_time >= TIMESTAMP '2019-06-01' AND pickup_time < TIMESTAMP '2019-09-01' AND dropoff_time >= TIMESTAMP '2019-06-01' AND dropoff_time < TIMESTAMP '2019-09-01' THEN 'summer'
      WHEN pickup_time >= TIMESTAMP '2019-09-01' AND pickup_time < TIMESTAMP '2019-12-01' AND dropoff_time >= TIMESTAMP '2019-09-01' AND dropoff_time < TIMESTAMP '2019-12-01' THEN 'autumn'
      WHEN pickup_time >= TIMESTAMP '2019-12-01' AND pickup_time < TIMESTAMP '2020-01-01' AND dropoff_time >= TIMESTAMP '2019-12-01' AND dropoff_time < TIMESTAMP '2020-01-01' THEN 'winter'
      ELSE 'Unknown' END AS season,
    source_month
  FROM green_kept
)
"""

CLEAN_YELLOW_SQL = r"""
yellow_src AS (
  SELECT regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS source_month,
    VendorID AS vendor_id,
    CASE WHEN tpep_pickup_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE tpep_pickup_datetime END AS pickup_text,
    CASE WHEN tpep_dropoff_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE tpep_dropoff_datetime END AS dropoff_text,
    CASE WHEN passenger_count IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE CAST(regexp_replace(passenger_count, '\.0$', '') AS BIGINT) END AS passengers,
    CASE WHEN lower(CAST(trip_distance AS VARCHAR)) LIKE '%nan' THEN NULL ELSE trip_distance END AS distance,
    CASE WHEN RatecodeID IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE CAST(regexp_replace(RatecodeID, '\.0$', '') AS BIGINT) END AS rate_code_raw,
    CASE WHEN store_and_fwd_flag IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE store_and_fwd_flag END AS store_and_fwd_flag,
    PULocationID AS pickup_location_id,
    DOLocationID AS dropoff_location_id,
    payment_type,
    CASE WHEN lower(CAST(fare_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE fare_amount END AS fare,
    CASE WHEN lower(CAST(extra AS VARCHAR)) LIKE '%nan' THEN NULL ELSE extra END AS extra,
    CASE WHEN lower(CAST(mta_tax AS VARCHAR)) LIKE '%nan' THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN lower(CAST(tip_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tip_amount END AS tip,
    CASE WHEN lower(CAST(tolls_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN lower(CAST(improvement_surcharge AS VARCHAR)) LIKE '%nan' THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN lower(CAST(total_amount AS VARCHAR)) LIKE '%nan' THEN NULL ELSE total_amount END AS total_amount,
    CASE WHEN lower(CAST(congestion_surcharge AS VARCHAR)) LIKE '%nan' THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN lower(CAST(airport_fee AS VARCHAR)) LIKE '%nan' THEN NULL ELSE airport_fee END AS airport_fee
  FROM yellow_trips_raw
),
yellow_mode AS (
  SELECT source_month, first(rate_code_raw ORDER BY n DESC, rate_code_raw ASC) AS mode_code
  FROM (SELECT source_month, rate_code_raw, count(*) AS n FROM yellow_src
        WHERE rate_code_raw IS NOT NULL GROUP BY ALL) GROUP BY source_month
),
yellow_dedup AS (
  SELECT DISTINCT s.source_month, vendor_id, pickup_text, dropoff_text, passengers, distance,
    coalesce(rate_code_raw, m.mode_code) AS rate_code_id, store_and_fwd_flag, pickup_location_id,
    dropoff_location_id, payment_type, fare, extra, mta_tax, tip, tolls_amount,
    improvement_surcharge, total_amount, congestion_surcharge, airport_fee
  FROM yellow_src s LEFT JOIN yellow_mode m ON s.source_month = m.source_month
),
yellow_kept AS (
  SELECT * EXCLUDE (pickup_text, dropoff_text),
    strptime(pickup_text, '%Y-%m-%d %H:%M:%S') AS pickup_time,
    strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') AS dropoff_time
  FROM yellow_dedup WHERE distance > 0 AND fare > 0
),
yellow_clean AS (
  SELECT vendor_id, pickup_time, dropoff_time, passengers, distance, rate_code_id,
    store_and_fwd_flag, pickup_location_id, dropoff_location_id, payment_type, fare, extra,
    mta_tax, tip, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
    airport_fee,
    CASE
      WHEN pickup_time >= TIMESTAMP '2018-12-01' AND pickup_time < TIMESTAMP '2019-03-01' AND dropoff_time >= TIMESTAMP '2018-12-01' AND dropoff_time < TIMESTAMP '2019-03-01' THEN 'winter'
      WHEN pickup_time >= TIMESTAMP '2019-03-01' AND pickup_time < TIMESTAMP '2019-06-01' AND dropoff_time >= TIMESTAMP '2019-03-01' AND dropoff_time < TIMESTAMP '2019-06-01' THEN 'spring'
      WHEN pickup_time >= TIMESTAMP '2019-06-01' AND pickup_time < TIMESTAMP '2019-09-01' AND dropoff_time >= TIMESTAMP '2019-06-01' AND dropoff_time < TIMESTAMP '2019-09-01' THEN 'summer'
      WHEN pickup_time >= TIMESTAMP '2019-09-01' AND pickup_time < TIMESTAMP '2019-12-01' AND dropoff_time >= TIMESTAMP '2019-09-01' AND dropoff_time < TIMESTAMP '2019-12-01' THEN 'autumn'
      WHEN pickup_time >= TIMESTAMP '2019-12-01' AND pickup_time < TIMESTAMP '2020-01-01' AND dropoff_time >= TIMESTAMP '2019-12-01' AND dropoff_time < TIMESTAMP '2020-01-01' THEN 'winter'
      ELSE 'Unknown' END AS season,
    source_month
  FROM yellow_kept
)
"""

CLEAN_FHV_SQL = r"""
fhv_dedup AS (
  SELECT DISTINCT regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS source_month,
    CASE WHEN dispatching_base_num IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE dispatching_base_num END AS dispatching_base_id,
    CASE WHEN pickup_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE pickup_datetime END AS pickup_text,
    CASE WHEN dropOff_datetime IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE dropOff_datetime END AS dropoff_text,
    PUlocationID AS pickup_location_id,
    DOlocationID AS dropoff_location_id,
    CASE WHEN Affiliated_base_number IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE Affiliated_base_number END AS affiliated_base_id,
    CASE WHEN SR_Flag IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE SR_Flag END AS sr_flag
  FROM fhv_trips_raw
),
fhv_kept AS (
  SELECT *,
    CASE WHEN regexp_full_match(pickup_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(pickup_text, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
    CASE WHEN regexp_full_match(dropoff_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(dropoff_text, '%Y-%m-%d %H:%M:%S') END AS dropoff_time
  FROM fhv_dedup
),
fhv_clean AS (
  SELECT dispatching_base_id, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    affiliated_base_id,
    CASE
      WHEN pickup_time >= TIMESTAMP '2018-12-01' AND pickup_time < TIMESTAMP '2019-03-01' AND dropoff_time >= TIMESTAMP '2018-12-01' AND dropoff_time < TIMESTAMP '2019-03-01' THEN 'winter'
      WHEN pickup_time >= TIMESTAMP '2019-03-01' AND pickup_time < TIMESTAMP '2019-06-01' AND dropoff_time >= TIMESTAMP '2019-03-01' AND dropoff_time < TIMESTAMP '2019-06-01' THEN 'spring'
      WHEN pickup_time >= TIMESTAMP '2019-06-01' AND pickup_time < TIMESTAMP '2019-09-01' AND dropoff_time >= TIMESTAMP '2019-06-01' AND dropoff_time < TIMESTAMP '2019-09-01' THEN 'summer'
      WHEN pickup_time >= TIMESTAMP '2019-09-01' AND pickup_time < TIMESTAMP '2019-12-01' AND dropoff_time >= TIMESTAMP '2019-09-01' AND dropoff_time < TIMESTAMP '2019-12-01' THEN 'autumn'
      WHEN pickup_time >= TIMESTAMP '2019-12-01' AND pickup_time < TIMESTAMP '2020-01-01' AND dropoff_time >= TIMESTAMP '2019-12-01' AND dropoff_time < TIMESTAMP '2020-01-01' THEN 'winter'
      ELSE 'Unknown' END AS season,
    source_month
  FROM fhv_kept
)
"""

CLEAN_ZONES_SQL = r"""
zone_clean AS (
  SELECT DISTINCT LocationID AS location_id,
    CASE WHEN Borough IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE Borough END AS borough,
    CASE WHEN Zone IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE Zone END AS zone,
    CASE WHEN service_zone IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None') THEN NULL ELSE service_zone END AS service_zone
  FROM zone_lookup_raw
)
"""

# An amount rounded to cents half away from zero, from its shortest decimal
# text, as the exact decimal the money sums add up.
CENTS_SQL = "round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 2)"

# All cleaned trips in the common layout, as a CTE named trips.
ALL_TRIPS_SQL = (
    "WITH "
    + CLEAN_GREEN_SQL
    + ","
    + CLEAN_YELLOW_SQL
    + ","
    + CLEAN_FHV_SQL
    + ","
    + CLEAN_ZONES_SQL
    + r""",
trips AS (
  SELECT 'green' AS service, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    distance, fare, total_amount, season, source_month FROM green_clean
  UNION ALL
  SELECT 'yellow', pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    distance, fare, total_amount, season, source_month FROM yellow_clean
  UNION ALL
  SELECT 'fhv', pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
    CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), season, source_month
  FROM fhv_clean
)
"""
)
