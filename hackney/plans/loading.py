"""Load jobs: clean raw monthly trips and zones into their tables.

A month's result depends on that month's files alone, so every load cleans, writes and
records months by themselves, a few side by side. A load that stops loses only the months
under way, and the warehouse's load log tells a later run where to go on.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.functions.labels import month_starts
from hackney.functions.money import sum_cents
from hackney.operators.cleaning import (
    check_raw_columns,
    file_month,
    file_service,
    impute_monthly_mode,
    normalise_values,
    positive_filter,
)
from hackney.operators.zones import clean_zones
from hackney.plans.trips import (
    ALL_SERVICES,
    ALL_TRIPS_SQL,
    CLEAN_FHV_SQL,
    CLEAN_GREEN_SQL,
    CLEAN_YELLOW_SQL,
    CLEAN_ZONES_SQL,
    DEFAULT_YEAR,
    MONEY_SERVICES,
    clean_trips,
)
from hackney.session import scratch_path
from hackney.sources.lake import (
    lake_manifest,
    land_service,
    land_zones,
    landed_trips,
    landed_zones,
)
from hackney.sources.raw import raw_trips, raw_trips_from_csv, raw_zones, raw_zones_from_csv
from hackney.sources.warehouse import Warehouse
from hackney.specs import (
    RAW_TABLES,
    SERVICES,
    SOURCE_FILE,
    SOURCE_MONTH,
    ZONE_SCHEMA,
    ZONE_TABLE,
    ServiceSpec,
)

log = logging.getLogger(__name__)

# A month's last tasks and its commit leave executors idle, which others then use.
MONTHS_AT_ONCE = 6


def _report(stats: DataFrame) -> DataFrame:
    for row in stats.collect():
        log.info("loaded %s: %s rows, %s columns", *row)
    return stats


def month_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(SOURCE_MONTH).agg(F.count("*").alias("rows"))


def require_months(raw: DataFrame, spec: ServiceSpec, months: Iterable[str]) -> list[str]:
    """The months with raw files; fail unless each of ``months`` (``YYYY-MM``) is one."""
    found = {r[0] for r in raw.select(file_month()).distinct().collect()}
    missing = sorted(set(months) - found)
    if missing:
        listed = ", ".join(f"{spec.service} {month}" for month in missing)
        raise ValueError(f"missing monthly files, load not started: {listed}")
    return sorted(found)


def month_rows(raw: DataFrame, spec: ServiceSpec, *months: str) -> DataFrame:
    """Raw rows of some file months; the names' start lets the scan skip row groups.

    The month follows the service's prefix, so the start alone tells it.
    """
    named = [F.col(SOURCE_FILE).startswith(f"{spec.file_prefix}{month}") for month in months]
    return raw.where(reduce(or_, named, F.lit(False)))


def load_months(
    warehouse: Warehouse, months: list[tuple[ServiceSpec, DataFrame, str]], year: int
) -> None:
    """Load months, given with their service and its raw rows, and record each when it is done.

    What a stopped run left of a month is replaced.
    """

    def load(spec: ServiceSpec, raw: DataFrame, month: str) -> tuple[str, str, int]:
        fresh = clean_trips(month_rows(raw, spec, month), spec, year)
        return spec.table, month, warehouse.replace_partitions(spec.table, fresh)

    with warehouse.replacing_partitions(), ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        loads = [pool.submit(load, *each) for each in months]
        try:
            for done in as_completed(loads):
                warehouse.record_month(*done.result())
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def load_trips(
    warehouse: Warehouse,
    raw: DataFrame,
    spec: ServiceSpec,
    year: int = DEFAULT_YEAR,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Create the service's table, load its months, report its size.

    ``months`` are loaded and must all have raw files. By default every month with files
    is loaded, and no month of the year may lack them.
    """
    found = require_months(raw, spec, month_starts(year) if months is None else months)
    warehouse.create_table(spec.table, spec.table_schema(), SOURCE_MONTH)
    load_months(warehouse, [(spec, raw, m) for m in (found if months is None else months)], year)
    return _report(warehouse.stats(spec.table))


def load_zones(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Create the zone table, load the cleaned lookup, report its size."""
    warehouse.create_table(ZONE_TABLE, ZONE_SCHEMA)
    warehouse.append(ZONE_TABLE, clean_zones(raw))
    return _report(warehouse.stats(ZONE_TABLE))


def _new_warehouse(spark: SparkSession, location: str | None) -> Warehouse:
    return Warehouse(spark, location or scratch_path(spark, "warehouse"))


def _etl(spark, folder, service, year, location) -> DataFrame:
    wh = _new_warehouse(spark, location)
    spec = SERVICES[service]
    load_trips(wh, raw_trips(spark, folder, service), spec, year)
    return wh.read(spec.table)


def green_etl(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, location: str | None = None
) -> DataFrame:
    """Load a year of green trips into green_tripdata and return the table."""
    return _etl(spark, folder, "green", year, location)


def yellow_etl(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, location: str | None = None
) -> DataFrame:
    """Load a year of yellow trips into yellow_tripdata and return the table."""
    return _etl(spark, folder, "yellow", year, location)


def fhv_etl(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, location: str | None = None
) -> DataFrame:
    """Load a year of for-hire trips into fhv_tripdata and return the table."""
    return _etl(spark, folder, "fhv", year, location)


def zone_etl(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Load the zone lookup into taxi_zone and return the table."""
    wh = _new_warehouse(spark, location)
    load_zones(wh, raw_zones(spark, folder))
    return wh.read(ZONE_TABLE)


def load_year(
    warehouse: Warehouse,
    raw_zone_rows: DataFrame,
    raw_by_service: dict[str, DataFrame],
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load zones and every service's year; fail before writing if any table exists."""
    tables = [ZONE_TABLE] + [SERVICES[s].table for s in raw_by_service]
    existing = [t for t in tables if warehouse.exists(t)]
    if existing:
        raise ValueError(f"tables already exist: {existing}")
    months = [
        (SERVICES[service], raw, month)
        for service, raw in raw_by_service.items()
        for month in require_months(raw, SERVICES[service], month_starts(year))
    ]
    stats = [load_zones(warehouse, raw_zone_rows)]
    for spec in map(SERVICES.get, raw_by_service):
        warehouse.create_table(spec.table, spec.table_schema(), SOURCE_MONTH)
    load_months(warehouse, months, year)
    stats += [_report(warehouse.stats(SERVICES[service].table)) for service in raw_by_service]
    return reduce(DataFrame.unionByName, stats)


def year_load_all_services(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, location: str | None = None
) -> DataFrame:
    """Load the zone lookup and all three services' year; one size row per table."""
    wh = _new_warehouse(spark, location)
    raws = {s: raw_trips(spark, folder, s) for s in ALL_SERVICES}
    stats = load_year(wh, raw_zones(spark, folder), raws, year)
    return spark.createDataFrame(stats.collect(), stats.schema)


def reload_month(
    warehouse: Warehouse, raw: DataFrame, spec: ServiceSpec, month: str, year: int = DEFAULT_YEAR
) -> None:
    """Replace one month of a loaded table with a fresh load of that month.

    The month's mode and dedup depend only on that month's raw rows, so
    cleaning just those rows gives the same result as a full load.
    """
    fresh = clean_trips(month_rows(raw, spec, month), spec, year)
    warehouse.replace_month(spec.table, fresh, month)


def resume_load(
    warehouse: Warehouse,
    raw_by_service: dict[str, DataFrame],
    year: int = DEFAULT_YEAR,
    months: Iterable[str] | None = None,
) -> DataFrame:
    """Load, or finish loading, a year of trips; each month ends up loaded once.

    Months that the load log records as committed are left alone; those whose replacement
    was stopped are replaced. Running it again after any stop gives the same tables. Without
    raw files for each of ``months``, by default the whole year, nothing is loaded.
    """
    needed = month_starts(year) if months is None else list(months)
    found = {
        service: require_months(raw, SERVICES[service], needed)
        for service, raw in raw_by_service.items()
    }
    pending = []
    for service, raw in raw_by_service.items():
        spec = SERVICES[service]
        if not warehouse.exists(spec.table):
            warehouse.create_table(spec.table, spec.table_schema(), SOURCE_MONTH)
        # One row per month.
        done = {row.source_month for row in warehouse.committed_months(spec.table).collect()}
        wanted = found[service] if months is None else needed
        pending += [(spec, raw, month) for month in wanted if month not in done]
    load_months(warehouse, pending, year)
    return stored_month_counts(warehouse, list(raw_by_service))


def stored_month_counts(warehouse: Warehouse, services: list[str]) -> DataFrame:
    parts = [
        month_counts(warehouse.read(SERVICES[s].table)).select(
            F.lit(s).alias("service"), SOURCE_MONTH, "rows"
        )
        for s in services
    ]
    return reduce(DataFrame.unionByName, parts)


def reload_month_job(
    spark: SparkSession,
    folder: str,
    service: str = "green",
    month: str = "2019-03",
    year: int = DEFAULT_YEAR,
    location: str | None = None,
) -> DataFrame:
    """Load a service's year, replace one month, and report rows per month."""
    wh = _new_warehouse(spark, location)
    spec = SERVICES[service]
    raw = raw_trips(spark, folder, service)
    load_trips(wh, raw, spec, year)
    reload_month(wh, raw, spec, month, year)
    return month_counts(wh.read(spec.table)).select(SOURCE_MONTH, "rows")


def load_delivered_files(
    warehouse: Warehouse, delivered: str, zone_file: str, lake: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Land delivered CSV files in the lake, load the tables from there, and report both.

    ``delivered`` holds the monthly trip files, plain or gzipped, with columns in any order.
    """
    spark = warehouse.spark
    for service in ALL_SERVICES:
        land_service(raw_trips_from_csv(spark, delivered, service), lake, service, "csv")
    land_zones(raw_zones_from_csv(spark, zone_file), lake)
    trips = {s: landed_trips(spark, lake, SERVICES[s], "csv") for s in ALL_SERVICES}
    zones = landed_zones(spark, lake)
    load_year(warehouse, zones, trips, year)

    def counted(landed: DataFrame, table: str, month: Column, amount: Column) -> DataFrame:
        """Landed and loaded rows per month of one table."""
        loaded = warehouse.read(table).groupBy(month.alias("month")).agg(
            F.count("*").alias("loaded_rows"), sum_cents(amount).alias("total_amount")
        )
        arrived = landed.groupBy("month").agg(F.count("*").alias("landed_rows"))
        same = arrived["month"].eqNullSafe(loaded["month"])
        return arrived.join(loaded, same, "left").select(
            F.lit(table).alias("table_name"),
            arrived["month"].alias(SOURCE_MONTH),
            "landed_rows",
            F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"),
            "total_amount",
        )

    none = F.lit(None)
    parts = [counted(zones.select(none.cast("string").alias("month")), ZONE_TABLE, none.cast("string"), none)]
    for service, landed in trips.items():
        table = SERVICES[service].table
        amount = F.col("total_amount") if service in MONEY_SERVICES else none
        parts.append(
            counted(landed.select(file_month().alias("month")), table, F.col(SOURCE_MONTH), amount)
        )
    return reduce(DataFrame.unionByName, parts)


def load_audit_counts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per service and file month: raw, deduplicated and loaded rows, imputed codes.

    The grouping that finds repeated rows also counts them and their filled rate codes.
    """
    parts = []
    for service in ALL_SERVICES:
        spec = SERVICES[service]
        rows = normalise_values(check_raw_columns(raw_trips(spark, folder, service), spec), spec)
        imputed = F.lit(None).cast("bigint")
        if spec.impute_mode:
            code = spec.impute_mode[0]
            lacking = rows.withColumn("lacks_code", F.col(code).isNull())
            rows = impute_monthly_mode(lacking, spec.impute_mode)
            imputed = F.count_if(F.col("lacks_code") & F.col(code).isNotNull())
        value = [c for c in rows.columns if c not in (SOURCE_FILE, "lacks_code")]
        kept = positive_filter(spec.positive) if spec.positive else F.lit(True)
        parts.append(
            rows.groupBy(*value)
            .agg(F.count("*").alias("copies"), imputed.alias("imputed"))
            .groupBy(F.lit(service).alias("service"), SOURCE_MONTH)
            .agg(
                F.sum("copies").alias("raw_rows"),
                F.count("*").alias("deduped_rows"),
                F.count_if(kept).alias("loaded_rows"),
                F.sum("imputed").alias("imputed_rate_codes"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def month_coverage(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Files and raw rows per service and month of the year, missing months included."""
    counts = reduce(
        DataFrame.unionByName,
        [
            raw_trips(spark, folder, s)
            .select(SOURCE_FILE)
            .groupBy(file_service().alias("service"), file_month().alias(SOURCE_MONTH))
            .agg(F.countDistinct(SOURCE_FILE).alias("files"), F.count("*").alias("rows"))
            for s in RAW_TABLES
        ],
    )
    grid = spark.createDataFrame(
        [(s, m) for s in RAW_TABLES for m in month_starts(year)], "service string, source_month string"
    )
    return grid.join(counts, ["service", SOURCE_MONTH], "left").select(
        "service",
        SOURCE_MONTH,
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("files", F.lit(0)) > 0).alias("present"),
    )


def require_full_year(coverage: DataFrame) -> None:
    """Refuse to start a load when any service lacks a month's files."""
    missing = coverage.where(~F.col("present")).select("service", SOURCE_MONTH).limit(100).collect()
    if missing:
        listed = ", ".join(f"{r.service} {r.source_month}" for r in missing)
        raise ValueError(f"missing monthly files, load not started: {listed}")


def month_coverage_check(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """The coverage report; a gap is logged as a refusal to load."""
    report = month_coverage(spark, folder, year)
    try:
        require_full_year(report)
    except ValueError as err:
        log.warning("%s", err)
    return report


# What the load jobs produce, in DuckDB SQL over the raw tables.

GREEN_ETL_SQL = "WITH " + CLEAN_GREEN_SQL + " SELECT * FROM green_clean"
YELLOW_ETL_SQL = "WITH " + CLEAN_YELLOW_SQL + " SELECT * FROM yellow_clean"
FHV_ETL_SQL = "WITH " + CLEAN_FHV_SQL + " SELECT * FROM fhv_clean"
ZONE_ETL_SQL = "WITH " + CLEAN_ZONES_SQL + " SELECT * FROM zone_clean"
YEAR_LOAD_ALL_SERVICES_SQL = (
    ALL_TRIPS_SQL
    + "SELECT 'taxi_zone' AS table_name, count(*) AS row_count, 4 AS column_count FROM zone_clean "
    "UNION ALL SELECT 'green_tripdata', count(*), 20 FROM green_clean "
    "UNION ALL SELECT 'yellow_tripdata', count(*), 21 FROM yellow_clean "
    "UNION ALL SELECT 'fhv_tripdata', count(*), 8 FROM fhv_clean"
)
RELOAD_MONTH_SQL = (
    "WITH " + CLEAN_GREEN_SQL + " SELECT source_month, count(*) AS rows FROM green_clean GROUP BY ALL"
)
LOAD_AUDIT_COUNTS_SQL = (
    ALL_TRIPS_SQL
    + r""",
arrived AS (
  SELECT 'green' AS service, source_month, count(*) AS raw_rows,
    CASE WHEN count(rate_code_raw) > 0 THEN count(*) FILTER (WHERE rate_code_raw IS NULL) ELSE 0 END AS imputed
  FROM green_src GROUP BY ALL
  UNION ALL
  SELECT 'yellow', source_month, count(*),
    CASE WHEN count(rate_code_raw) > 0 THEN count(*) FILTER (WHERE rate_code_raw IS NULL) ELSE 0 END
  FROM yellow_src GROUP BY ALL
  UNION ALL
  SELECT 'fhv', regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), count(*), NULL
  FROM fhv_trips_raw GROUP BY ALL
),
deduped AS (
  SELECT 'green' AS service, source_month, count(*) AS deduped_rows FROM green_dedup GROUP BY ALL
  UNION ALL SELECT 'yellow', source_month, count(*) FROM yellow_dedup GROUP BY ALL
  UNION ALL SELECT 'fhv', source_month, count(*) FROM fhv_dedup GROUP BY ALL
),
loaded AS (
  SELECT service, source_month, count(*) AS loaded_rows FROM trips GROUP BY ALL
)
SELECT a.service, a.source_month, a.raw_rows, coalesce(d.deduped_rows, 0) AS deduped_rows,
  coalesce(l.loaded_rows, 0) AS loaded_rows, CAST(a.imputed AS BIGINT) AS imputed_rate_codes
FROM arrived a LEFT JOIN deduped d USING (service, source_month)
LEFT JOIN loaded l USING (service, source_month)
"""
)
MONTH_COVERAGE_CHECK_SQL = r"""
WITH raw AS (
  SELECT source_file FROM green_trips_raw UNION ALL SELECT source_file FROM yellow_trips_raw
  UNION ALL SELECT source_file FROM fhv_trips_raw
),
counts AS (
  SELECT regexp_extract(source_file, '^([A-Za-z0-9]+)_tripdata_', 1) AS service,
    regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS source_month,
    count(DISTINCT source_file) AS files, count(*) AS rows
  FROM raw GROUP BY ALL
),
grid AS (
  SELECT s.service, '2019-' || lpad(CAST(m.m AS VARCHAR), 2, '0') AS source_month
  FROM (VALUES ('green'), ('yellow'), ('fhv')) s(service), range(1, 13) m(m)
)
SELECT g.service, g.source_month, coalesce(c.files, 0) AS files, coalesce(c.rows, 0) AS rows,
  coalesce(c.files, 0) > 0 AS present
FROM grid g LEFT JOIN counts c USING (service, source_month)
"""


def land_monthly_files(
    spark: SparkSession, folder: str, lake: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Land every raw monthly file of each service in the lake; return the manifest."""
    lake = lake or scratch_path(spark, "lake")
    for service in ALL_SERVICES:
        land_service(raw_trips(spark, folder, service), lake, service, fmt)
    return lake_manifest(spark, lake, ALL_SERVICES, fmt)


LAND_MONTHLY_FILES_SQL = r"""
WITH raw AS (
  SELECT 'green' AS service, source_file FROM green_trips_raw
  UNION ALL SELECT 'yellow', source_file FROM yellow_trips_raw
  UNION ALL SELECT 'fhv', source_file FROM fhv_trips_raw
)
SELECT service, regexp_extract(source_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1) AS source_month,
  count(DISTINCT source_file) AS files, count(*) AS landed_rows
FROM raw GROUP BY ALL
"""
