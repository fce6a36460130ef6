"""The zone lookup: cleaning it and joining trips to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hackney.functions.values import text_or_null
from hackney.specs import ZONE_RENAMES, ZONE_SCHEMA


def clean_zones(raw: DataFrame) -> DataFrame:
    """Zone rows with missing tokens as null and exact repeats removed.

    Either spelling of the service-zone header is accepted. Rows that share a
    location id but differ elsewhere all stay.
    """
    present = {}
    for c in raw.columns:
        if c not in ZONE_RENAMES:
            raise ValueError(f"zone lookup: unknown column {c!r}")
        present[ZONE_RENAMES[c]] = c
    missing = [f.name for f in ZONE_SCHEMA if f.name not in present]
    if missing:
        raise ValueError(f"zone lookup: missing columns {missing}")
    cols = []
    for f in ZONE_SCHEMA:
        c = F.col(f"`{present[f.name]}`")
        if f.dataType.simpleString() == "string":
            c = text_or_null(c.cast("string"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols).distinct()


def zone_conflicts(zones: DataFrame) -> DataFrame:
    """Location ids with two or more cleaned zone rows."""
    return (
        zones.groupBy("location_id")
        .agg(F.count("*").alias("rows"), F.countDistinct("zone").alias("zone_names"))
        .where(F.col("rows") >= 2)
    )


def zone_lookup(zones: DataFrame) -> DataFrame:
    """The cleaned zone table, for joins on its location id.

    Fails when a location id has several rows, because a join would then
    double trips.
    """
    several = zone_conflicts(zones.where(F.col("location_id").isNotNull())).first()
    if several:
        raise ValueError(
            f"zone lookup: location_id {several['location_id']} has several rows; "
            "lookup is ambiguous"
        )
    return zones


def join_zone(
    trips: DataFrame,
    lookup: DataFrame,
    trip_key: str,
    columns: dict[str, str],
) -> DataFrame:
    """Left-join zone attributes onto trips by a location id column.

    ``columns`` maps zone table columns to the names they take on the trip.
    Every trip stays, once: the lookup has unique keys.
    """
    picked = lookup.select(
        F.col("location_id").alias("__zone_key"),
        *[F.col(src).alias(dst) for src, dst in columns.items()],
    )
    joined = trips.join(picked, trips[trip_key] == picked["__zone_key"], "left")
    return joined.drop("__zone_key")
