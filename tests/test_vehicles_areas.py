"""Waiting, sharing, travel times, clusters and shifts of demand against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict, deque

import numpy as np
import pytest

from hackney.plans import areas, travel, vehicles
from tests.duck import assert_same_rows

DAY = dt.datetime(2019, 5, 1)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (travel.traffic_delay_by_hour, travel.TRAFFIC_DELAY_BY_HOUR_SQL),
        (vehicles.shareable_trips, vehicles.SHAREABLE_TRIPS_SQL),
    ],
)
def test_jobs_match_sql(spark, data_root, job, sql):
    assert_same_rows(job(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


def plain_waits(ends):
    """Vehicles wait in a queue per service, location and day."""
    groups = defaultdict(list)
    for service, side, place, time in ends:
        groups[service, place, time.date()].append((time, side == "pickup"))
    found = {}
    for key, moments in groups.items():
        waiting, waits, departures = deque(), [], 0
        for time, departs in sorted(moments):
            departures += departs
            if not departs:
                waiting.append(time)
            elif waiting:
                waits.append((time - waiting.popleft()).total_seconds())
        mean = sum(waits) / len(waits) if waits else None
        found[key] = (departures, len(moments) - departures, len(waits), mean, max(waits, default=None))
    return found


def test_first_vehicle_in_leaves_first(spark):
    rng = random.Random(21)
    ends = [
        (rng.choice("gy"), rng.choice(["pickup", "dropoff"]), rng.randrange(3), DAY + dt.timedelta(seconds=7200 * rng.randrange(40)))
        for _ in range(900)
    ]
    table = spark.createDataFrame(ends, "service string, side string, location_id long, time timestamp_ntz")
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in vehicles.waiting_times(table).collect()}
    expected = plain_waits(ends)
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in found)


def test_partners_around_midnight(spark):
    # Made-up trips: three within five minutes of midnight, one a second too late, one full.
    times = [-200, 0, 100, 301, 0]
    riders = [1, None, 2, 0, 4]
    rows = [("green", 1, 2 + i % 2, DAY + dt.timedelta(seconds=t), p) for i, (t, p) in enumerate(zip(times, riders))]
    trips = spark.createDataFrame(
        rows,
        "service string, pickup_location_id long, dropoff_location_id long, pickup_time timestamp_ntz, passengers long",
    )
    extents = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 5280.0, 0.0), (4, None, 0.0)], "LocationID long, center_x double, center_y double"
    )
    found = vehicles.count_partners(trips, vehicles.nearby_zones(extents)).collect()
    counts = {((r.pickup_time - DAY).total_seconds(), r.passengers): r.partners for r in found}
    assert counts == {(-200, 1): 2, (0, None): 2, (100, 2): 3, (301, 0): 1, (0, 4): 0}


def test_partners_are_counted_without_copies_of_trips(spark, monkeypatch):
    # Made-up trips, one every 20 seconds, with many zones close together and small batches.
    monkeypatch.setattr(vehicles, "COUNTED_ROWS", 100)
    monkeypatch.setattr(vehicles, "COUNTED_CELLS", 2000)
    trips = spark.range(3000).selectExpr(
        "'green' AS service",
        "1L AS pickup_location_id",
        "id % 60 + 1 AS dropoff_location_id",
        "timestamp_ntz'2019-05-01 00:00:00' + make_dt_interval(0, 0, 0, id * 20) AS pickup_time",
        "1L AS passengers",
    )
    extents = spark.range(1, 61).selectExpr("id AS LocationID", "id * 1.0D AS center_x", "0.0D AS center_y")
    counted = vehicles.count_partners(trips, vehicles.nearby_zones(extents))
    found = [r.partners for r in counted.orderBy("pickup_time").collect()]
    assert found == [min(i, 15) + min(2999 - i, 15) for i in range(3000)]
    # Joining trips with the zones near them would multiply the rows by 60.
    assert "Join" not in counted._jdf.queryExecution().toString()


def test_fastest_chains_are_shortest_paths(spark):
    rng = random.Random(22)
    places = range(14)
    direct = {(a, b): rng.randrange(1, 60) for a in places for b in places if a != b and rng.random() < 0.2}
    best = {pair: (seconds, 1) for pair, seconds in direct.items()}
    for _ in places:
        for (a, b), (c, d) in itertools.product(list(best), list(direct)):
            if b == c and a != d:
                longer = (best[a, b][0] + direct[c, d], best[a, b][1] + 1)
                best[a, d] = min(best.get((a, d), longer), longer)
    edges = spark.createDataFrame([(*k, v) for k, v in direct.items()], "start long, stop long, seconds long")
    found = {(r.start, r.stop): (r.seconds, r.legs) for r in travel.fastest_chains(edges).collect()}
    assert found == best


def squared_error(values):
    return sum((v - sum(values) / len(values)) ** 2 for v in values)


def test_periods_are_the_cheapest_split():
    rng = random.Random(23)
    for _ in range(60):
        n, least = rng.randrange(3, 15), 3
        values = [float(rng.choice([0, 1, 1, 5])) for _ in range(n)]
        penalty = rng.choice([0.5, 2.0, 9.0])
        costs = []
        for count in range(n // least):
            for shifts in itertools.combinations(range(1, n), count):
                edges = [0, *shifts, n]
                if all(b - a >= least for a, b in itertools.pairwise(edges)):
                    cost = sum(squared_error(values[a:b]) for a, b in itertools.pairwise(edges))
                    costs.append((cost + penalty * count, count, shifts))
        cheapest = min(c[0] for c in costs)
        _, _, shifts = min((c for c in costs if c[0] <= cheapest * (1 + 1e-9) + 1e-12), key=lambda c: c[1:])
        assert areas.level_periods(np.array(values), penalty, least) == [0, *shifts]


def test_a_dense_area_is_one_cluster(spark):
    # A row of zones that each touch the next; the last three are busy.
    pickups = [1, 2, 1, 2, 1, 2, 1, 2, 1, 50, 60, 50]
    rows = [(i, 10.0 * i, 0.0, 5.0, p) for i, p in enumerate(pickups)]
    zones = spark.createDataFrame(rows, "location_id long, x double, y double, radius double, pickups long")
    found = {r.location_id: r for r in areas.busy_clusters(zones).collect()}
    n, mean, deviation = len(rows), np.mean(pickups), np.std(pickups)
    for i, row in found.items():
        near = pickups[max(i - 1, 0) : i + 2]
        k = len(near)
        score = (sum(near) - mean * k) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
        assert row.score == pytest.approx(score)
    busy = {i for i in found if found[i].score > areas.BUSY_SCORE}
    assert busy == {10, 11}
    assert {i: r.cluster_id for i, r in found.items()} == {i: 10 if i in busy else None for i in found}
    even = zones.withColumn("pickups", zones.pickups * 0)
    assert {r.score for r in areas.busy_clusters(even).collect()} == {None}


def test_a_lasting_shift_starts_a_period(spark):
    rng = random.Random(24)
    first = dt.date(2019, 1, 1)
    # Made-up demand with a weekly rhythm that rises by 40 trips a day on 11 April.
    trips = [100 + 15 * (i % 7) + rng.randrange(5) + 40 * (i >= 100) for i in range(365)]
    rows = [(None, first + dt.timedelta(days=i), n) for i, n in enumerate(trips)]
    days = spark.createDataFrame(rows, "borough string, date date, trips long")
    schema = "borough string, from_date date, to_date date, mean_trips double, shift double"
    before, after = sorted(
        days.groupBy("borough").applyInPandas(areas._borough_periods, schema).collect(), key=lambda r: r.from_date
    )
    assert (before.from_date, before.to_date, before.shift) == (first, dt.date(2019, 4, 10), None)
    assert (after.from_date, after.to_date) == (dt.date(2019, 4, 11), dt.date(2019, 12, 31))
    assert before.mean_trips == pytest.approx(np.mean(trips[:100]))
    usual = [np.mean(trips[i % 7 :: 7]) for i in range(365)]
    deviation = np.array(trips) - usual
    assert after.shift == pytest.approx(deviation[100:].mean() - deviation[:100].mean())
