"""Areas and periods of raised demand: clusters of busy zones, and lasting shifts of level."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hackney.plans.geography import borough_days
from hackney.plans.network import connected_components
from hackney.plans.trips import ALL_SERVICES, DEFAULT_YEAR, all_trips
from hackney.session import staged_table
from hackney.sources.raw import read_table
from hackney.specs import ZONE_EXTENTS_TABLE

BUSY_SCORE = 1.96


def neighbouring_zones(zones: DataFrame) -> DataFrame:
    """Pairs of zones whose circles touch, each zone with itself included.

    The zones are a table of fixed size, so comparing each with each is cheap.
    """
    one, other = zones.alias("one"), zones.alias("other")
    feet = F.sqrt(F.pow(F.col("one.x") - F.col("other.x"), 2) + F.pow(F.col("one.y") - F.col("other.y"), 2))
    touch = (feet <= F.col("one.radius") + F.col("other.radius")) | (
        F.col("one.location_id") == F.col("other.location_id")
    )
    return one.join(other, touch).select(
        F.col("one.location_id").alias("src"),
        F.col("other.location_id").alias("dst"),
        F.col("other.pickups").alias("pickups"),
    )


def busy_clusters(zones: DataFrame) -> DataFrame:
    """Zones with a score for how dense pickups are around them, and clusters of busy ones.

    ``zones`` has location_id, x, y, radius and pickups. The score compares a neighbourhood's
    pickups with those of as many zones drawn at random, in standard deviations.
    """
    pairs = staged_table(neighbouring_zones(zones), "neighbours")
    city = zones.agg(F.count("*"), F.avg("pickups"), F.stddev_pop("pickups")).first()
    n, mean, deviation = city[0], city[1] or 0.0, city[2] or 0.0
    k, p = F.col("k"), F.col("p")
    spread = F.lit(deviation) * F.sqrt((F.lit(float(n)) * k - k * k) / F.lit(float(max(n - 1, 1))))
    around = pairs.groupBy(F.col("src").alias("location_id")).agg(
        F.count("*").cast("double").alias("k"), F.sum("pickups").alias("p")
    )
    scored = zones.join(around, "location_id").select(
        "location_id", "pickups", F.when(spread > 0, (p - F.lit(mean) * k) / spread).alias("score")
    )
    scored = staged_table(scored, "zone-scores")
    busy = scored.where(F.col("score") > BUSY_SCORE).select(F.col("location_id").alias("node"))
    between_busy = pairs
    for end in ("src", "dst"):
        between_busy = between_busy.join(busy, F.col(end) == F.col("node"), "left_semi")
    clusters = connected_components(between_busy, busy).select(
        F.col("node").alias("location_id"), F.col("label").alias("cluster_id")
    )
    return scored.join(clusters, "location_id", "left")


def busy_zone_clusters(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Areas of neighbouring zones where pickups are clearly denser than across the city."""
    pickups = (
        all_trips(spark, folder, ALL_SERVICES, year)
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(F.count("*").alias("pickups"))
    )
    extents = read_table(spark, folder, ZONE_EXTENTS_TABLE).select(
        F.col("LocationID").alias("location_id"), F.col("center_x").alias("x"), F.col("center_y").alias("y"), "radius"
    )
    # Neither null, nor NaN, nor infinite.
    finite = reduce(lambda a, b: a & b, [F.abs(c) < float("inf") for c in ("x", "y", "radius")])
    zones = extents.where(finite).join(pickups, "location_id", "left").fillna(0, ["pickups"])
    return busy_clusters(staged_table(zones, "zones-on-a-map"))


LEAST_DAYS = 28
TIE = 1e-9


def level_periods(deviations: np.ndarray, penalty: float, least: int = LEAST_DAYS) -> list[int]:
    """Where periods of constant level begin, so that squared errors and penalties are least.

    Every period has at least ``least`` values, and each shift between two costs ``penalty``.
    Costs within a relative 1e-9 tie; then fewer periods count, then earlier shifts.
    """
    n = len(deviations)
    values = deviations.astype(np.longdouble)
    sums, squares = (np.concatenate([[0], np.cumsum(v)]) for v in (values, values * values))

    def error(start: int | np.ndarray, stop: int | np.ndarray) -> np.ndarray:
        return np.maximum(squares[stop] - squares[start] - (sums[stop] - sums[start]) ** 2 / (stop - start), 0)

    # rest[k][i]: the least cost of the values from i on, in k + 1 periods.
    starts = np.arange(n)
    rest = [np.where(n - starts >= least, error(starts, n), np.inf)]
    while len(rest) < n // least:
        cost = np.full(n, np.inf, np.longdouble)
        for i in range(n - least):
            stops = np.arange(i + least, n)
            if len(stops):
                cost[i] = (error(i, stops) + rest[-1][stops]).min() + penalty
        rest.append(cost)
    if not n or len(rest) == 1 or not np.isfinite(rest[0][0]):
        return [0]
    least_cost = min(costs[0] for costs in rest)
    more = next(k for k, costs in enumerate(rest) if costs[0] <= least_cost * (1 + TIE))
    found, spent, total = [0], np.longdouble(0), rest[more][0]
    while more:
        at = found[-1]
        stops = np.arange(at + least, n)
        whole = spent + error(at, stops) + penalty + rest[more - 1][stops]
        shift = int(stops[np.flatnonzero(whole <= total * (1 + TIE))[0]])
        spent += error(at, shift) + penalty
        found.append(shift)
        more -= 1
    return found


def _borough_periods(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date").reset_index(drop=True)
    weekday = pd.to_datetime(days["date"]).dt.dayofweek
    deviation = (days["trips"] - days.groupby(weekday)["trips"].transform("mean")).to_numpy()
    week_apart = deviation[7:] - deviation[:-7]
    noise = (week_apart**2).mean() / 2
    begins = level_periods(deviation, 2 * math.log(len(days)) * noise)
    rows, before = [], None
    for begin, end in zip(begins, [*begins[1:], len(days)]):
        level = deviation[begin:end].mean()
        rows.append(
            (
                days["borough"][0],
                days["date"][begin],
                days["date"][end - 1],
                days["trips"][begin:end].mean(),
                None if before is None else level - before,
            )
        )
        before = level
    return pd.DataFrame(rows, columns=["borough", "from_date", "to_date", "mean_trips", "shift"])


def demand_level_shifts(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per borough, the periods of the year between lasting shifts of demand.

    The periods are found from one row per day, so a borough's group is small however many
    trips it has.
    """
    return borough_days(spark, folder, year).groupBy("borough").applyInPandas(
        _borough_periods,
        "borough string, from_date date, to_date date, mean_trips double, shift double",
    )
