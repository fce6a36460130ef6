"""For-hire base reports against DuckDB; approximate answers within their bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hackney.plans import sketches as s
from hackney.plans.fares import money_trips
from hackney.plans.trips import all_trips, cleaned_service
from hackney.functions.labels import seconds_between
from pyspark.sql import functions as F
from tests.duck import  rows_of


def _within_rank(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    return any(
        sorted_values[i - 1] == value for i in range(1, n + 1) if abs(i - target) <= 0.01 * n
    )


def test_fare_quantiles_within_rank_error(spark, sf001):
    fares = {}
    for r in money_trips(spark, sf001, ["fare"]).collect():
        fares.setdefault(r.service, []).append(r.fare)
    for row in s.approx_fare_quantiles(spark, sf001).collect():
        values = sorted(fares[row.service])
        assert row.trips == len(values)
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _within_rank(values, v, q)


def test_duration_median_within_rank_error(spark, sf0001):
    trips = all_trips(spark, sf0001).where(
        F.col("pickup_location_id").isNotNull() & (F.col("dropoff_time") >= F.col("pickup_time"))
    )
    durations = {}
    for r in trips.select("pickup_location_id", seconds_between("pickup_time", "dropoff_time").alias("s")).collect():
        durations.setdefault(r.pickup_location_id, []).append(r.s)
    for row in s.approx_duration_median_by_zone(spark, sf0001).collect():
        values = sorted(durations[row.pickup_location_id])
        assert row.trips == len(values)
        assert _within_rank(values, row.median_seconds, 0.5)


def test_heavy_hitters_bounds(spark, sf001):
    trips = all_trips(spark, sf001).where(
        F.col("pickup_location_id").isNotNull() & F.col("dropoff_location_id").isNotNull()
    )
    exact = Counter((r[0], r[1]) for r in trips.select("pickup_location_id", "dropoff_location_id").collect())
    n = sum(exact.values())
    got = {(r[0], r[1]): r[2] for r in s.approx_heavy_hitter_od_pairs(spark, sf001).collect()}
    for pair, c in exact.items():
        if c >= 0.002 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.001 * n
        assert abs(est - exact[pair]) <= 0.0002 * n


def test_sample_is_reproducible_and_bounded(spark, sf001):
    cleaned = Counter(rows_of(cleaned_service(spark, sf001, "yellow")))
    one = rows_of(s.sample_trips_by_month(spark, sf001, fraction=0.01, seed=5))
    two = rows_of(s.sample_trips_by_month(spark, sf001, fraction=0.01, seed=5))
    assert sorted(map(repr, one)) == sorted(map(repr, two))
    got = Counter(one)
    assert all(cleaned[r] >= c for r, c in got.items())
    per_month = Counter(r[-1] for r in cleaned.elements())
    kept = Counter(r[-1] for r in one)
    for month, n in per_month.items():
        assert abs(kept[month] - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
