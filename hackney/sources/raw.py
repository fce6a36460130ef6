"""Reading the raw monthly trip rows and the raw zone lookup.

A folder holds one Parquet table per raw input: ``green_trips_raw``,
``yellow_trips_raw``, ``fhv_trips_raw`` and ``zone_lookup_raw``. Each trip
row keeps the name of the monthly file it came from in ``source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hackney.specs import RAW_TABLES, REDELIVERED_TABLES, ZONE_RAW_TABLE


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    return read_table(spark, folder, RAW_TABLES[service])


def redelivered_trips(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Corrected monthly files that arrived after the first ones, in the raw layout."""
    return read_table(spark, folder, REDELIVERED_TABLES[service])


def raw_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ZONE_RAW_TABLE)


def raw_trips_from_csv(spark: SparkSession, location: str, service: str) -> DataFrame:
    """A service's monthly CSV files under ``location``, bound by header name."""
    from hackney.sources.csv_files import read_csv_by_header
    from hackney.specs import SERVICES

    spec = SERVICES[service]
    optional = tuple(f.raw for f in spec.fields if f.optional)
    return read_csv_by_header(
        spark, location, spec.raw_schema(), optional=optional, pattern=f"{spec.file_prefix}*.csv*"
    )


def raw_zones_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup file as text columns, under whichever header spelling it has."""
    from hackney.sources.csv_files import CSV_READ_OPTIONS

    zones = spark.read.options(**CSV_READ_OPTIONS).option("inferSchema", False).csv(path)
    return zones
