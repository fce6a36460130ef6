"""A new zone file replaces the old one, in the lake and in the table, or neither is lost."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from hackney.streaming.demand_alarms import unusual_hours

ZONES = "LocationID long, Borough string, Zone string, service_zone string"
OLD = [(1, "North", "Mill", "Core"), (2, "North", "Quay", "Core"), (3, "South", None, "Outer")]
NEW = [(1, "North", "Mill", "Core"), (2, "North", "Old Quay", "Core"), (4, "South", "Ridge", "Outer")]


def test_silent_and_crowded_hours_are_unusual(spark):
    def at(day: int, place: int, trips: int) -> tuple:
        return place, f"2019-{1 + (day > 31):02d}-{day - 31 * (day > 31):02d} 08:00:00", trips

    # Five Fridays: one place falls silent, one stays as it was, one has a crowd and no past.
    rows = [at(day, 1, 16) for day in (4, 11, 18, 25)] + [at(day, 2, 16) for day in (4, 11, 18, 25, 32)]
    rows += [at(32, 3, 4), at(32, 4, 3)]
    hours = spark.createDataFrame(rows, "pickup_location_id long, at string, trips long")
    hours = hours.withColumn("hour_start", F.col("at").cast("timestamp_ntz")).drop("at")
    found = unusual_hours(hours, "2019-02").where("hour_start < TIMESTAMP_NTZ '2019-02-02'")
    assert sorted((r.pickup_location_id, r.trips, r.usual_trips) for r in found.collect()) == [
        (1, 0, 16.0),
        (3, 4, 0.0),
    ]
