"""Hand-worked green rows covering the cleaning rules one by one.

Every row is made up for the test. Columns not listed are the same in
every row.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hackney.functions.labels import period_of_day, weekday_number
from hackney.plans.trips import clean_trips
from hackney.specs import GREEN

# month, pickup, dropoff, RatecodeID, distance, fare, trip_type
ROWS = [
    ("2019-02", "2019-02-03 05:59:59", "2019-02-03 06:10:00", "2", 1.0, 5.0, "1"),
    ("2019-02", "2019-02-03 05:59:59", "2019-02-03 06:10:00", None, 1.0, 5.0, "1"),
    ("2019-02", "2019-02-03 05:59:59", "2019-02-03 06:10:00", "2", 1.0, 5.0, "2"),
    ("2019-02", "2019-02-28 23:50:00", "2019-03-01 00:05:00", "5", 1.0, 5.0, "1"),
    ("2019-02", "2019-02-10 12:00:00", "2019-02-10 12:05:00", "5", 0.0, 5.0, "1"),
    ("2019-06", "2019-06-03 06:00:00", "2019-06-03 06:20:00", "1.0", 1.0, 5.0, "1"),
    ("2019-06", "2019-06-04 09:00:00", "2019-06-04 09:20:00", "3", 1.0, -5.0, "1"),
    ("2019-06", "2019-06-04 09:00:00", "2019-06-04 09:20:00", "3", 1.0, -5.0, "1"),
    ("2019-06", "2019-06-08 12:00:00", "2019-06-08 12:20:00", None, 1.0, 5.0, "1"),
    ("2019-06", "2019-06-09 12:00:00", "2019-06-09 12:20:00", None, float("nan"), 5.0, "1"),
    ("2019-03", "2019-03-10 02:30:00", "2019-03-10 02:45:00", "1", 1.0, 5.0, "1"),
    ("2019-11", "2019-11-30 18:00:00", "2019-11-30 23:59:59", "1", 1.0, 5.0, "1"),
    ("2019-12", "2019-12-31 23:55:00", "2020-01-01 00:10:00", "1", 1.0, 5.0, "1"),
    ("2019-01", "2018-12-31 17:59:59", "2019-01-01 00:10:00", "1", 1.0, 5.0, "1"),
    ("2019-01", "2019-01-16 11:59:59", "2019-12-15 00:00:00", "1", 1.0, 5.0, "1"),
    ("2019-12", None, "2019-12-05 10:00:00", "1", 1.0, 5.0, "1"),
    ("2019-12", "2019-12-06 00:00:00", "2019-12-06 00:20:00", "1", 1.0, 5.0, "1"),
    ("2019-04", "2019-04-02 08:00:00", "2019-04-02 08:20:00", None, 1.0, 5.0, "1"),
]

# rate_code_id, season, period of day, weekday number of every kept row
EXPECTED = Counter(
    [
        (2, "winter", "Night", 1),
        (2, "winter", "Night", 1),
        (5, "Unknown", "Evening", 5),
        (1, "summer", "Morning", 2),
        (3, "summer", "Afternoon", 7),
        (1, "spring", "Night", 1),
        (1, "autumn", "Evening", 7),
        (1, "Unknown", "Evening", 3),
        (1, "winter", "Afternoon", 2),
        (1, "Unknown", "Morning", 4),
        (1, "Unknown", "Evening", None),
        (1, "winter", "Night", 6),
        (None, "spring", "Morning", 3),
    ]
)


def _raw(spark, rows):
    data = [
        (
            f"green_tripdata_{m}-000.csv",
            1, p, d, "N", code, 1, 2, "1", dist, fare,
            0.0, 0.5, 0.0, 0.0, 0.3, 6.0, 1, 0.0, trip_type, None,
        )
        for m, p, d, code, dist, fare, trip_type in rows
    ]
    return spark.createDataFrame(data, GREEN.raw_schema())


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_edge_rows(spark, tz):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        out = clean_trips(_raw(spark, ROWS), GREEN)
        got = Counter(
            tuple(r)
            for r in out.select(
                "rate_code_id",
                "season",
                period_of_day("pickup_time"),
                weekday_number("pickup_time"),
            ).collect()
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == EXPECTED


def test_daylight_saving_gap_keeps_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = clean_trips(_raw(spark, [ROWS[10]]), GREEN).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out[0].pickup_time == dt.datetime(2019, 3, 10, 2, 30)


def test_bad_time_in_a_kept_row_fails(spark):
    bad = [("2019-02", "2019/02/03 05:59", "2019-02-03 06:10:00", "1", 1.0, 5.0, "1")]
    with pytest.raises(Exception, match="not a wall-clock time"):
        clean_trips(_raw(spark, bad), GREEN).collect()


def test_bad_time_in_a_dropped_row_is_ignored(spark):
    bad = [("2019-02", "2019/02/03 05:59", "2019-02-03 06:10:00", "1", 0.0, 5.0, "1")]
    assert clean_trips(_raw(spark, bad), GREEN).count() == 0


@pytest.mark.parametrize("column", ["RatecodeID", "passenger_count", "trip_type"])
def test_a_fraction_fails_even_in_a_dropped_row(spark, column):
    dropped = F.col("trip_distance") == 0
    raw = _raw(spark, ROWS).withColumn(column, F.when(dropped, "1.5").otherwise(F.col(column)))
    with pytest.raises(Exception, match="not integer text"):
        clean_trips(raw, GREEN).collect()


def test_result_does_not_depend_on_partitioning(spark):
    raw = _raw(spark, ROWS)
    a = Counter(map(tuple, clean_trips(raw, GREEN).collect()))
    b = Counter(map(tuple, clean_trips(raw.repartition(7), GREEN).collect()))
    c = Counter(map(tuple, clean_trips(raw.orderBy(F.rand(3)), GREEN).collect()))
    assert a == b == c


def test_durations_ignore_the_session_zone(spark):
    from hackney.functions.labels import hour_start, instant_wall_clock, seconds_between, wall_clock_instant

    pairs = [
        ("2019-03-10 02:50:00", "2019-03-10 03:05:00", 900),
        ("2019-03-10 01:50:00", "2019-03-10 03:10:00", 4800),
        ("2019-11-03 01:50:00", "2019-11-04 01:55:00", 86700),
    ]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([p[:2] for p in pairs], "a string, b string").select(
            F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b")
        )
        got = df.select(
            seconds_between("a", "b"),
            hour_start("a").cast("string"),
            instant_wall_clock(wall_clock_instant("a")).cast("string"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in got] == [p[2] for p in pairs]
    assert [r[1] for r in got] == [p[0][:14] + "00:00" for p in pairs]
    assert [r[2] for r in got] == [p[0] for p in pairs]
