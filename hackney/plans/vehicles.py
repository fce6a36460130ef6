"""Vehicles between trips and shared by them: waiting times and trips that could be pooled."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hackney.functions.labels import EPOCH_TEXT, seconds_between
from hackney.operators.dealing import tasks_for
from hackney.plans.demand import located_ends
from hackney.plans.trips import (
    ALL_SERVICES,
    CLEAN_GREEN_SQL,
    CLEAN_YELLOW_SQL,
    DEFAULT_YEAR,
    MONEY_SERVICES,
    all_trips,
    cleaned_service,
)
from hackney.sources.raw import raw_trips, read_table
from hackney.specs import SOURCE_MONTH, ZONE_EXTENTS_TABLE


def waiting_times(ends: DataFrame, tasks: int | None = None) -> DataFrame:
    """How long vehicles wait per service, location and day, first come, first served.

    ``ends`` has service, side (pickup or dropoff), location_id and time. A day's departures
    that find no vehicle are as many as the greatest surplus of departures over arrivals so
    far. So running counts tell which departures are served, and the nth of them takes the
    nth vehicle: both get the same number, by which they meet. Places and days are dealt to
    ``tasks`` tasks, by default as many as the session's setting says.
    """
    place = ["service", "location_id", "date"]
    departs = F.col("side") == "pickup"
    # Arrivals of the same second come first, as they can serve its departures.
    so_far = Window.partitionBy(*place).orderBy("time", F.col("side") == "pickup")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    dated = ends.withColumn("date", F.to_date("time"))
    if tasks:
        dated = dated.repartition(tasks, *place)
    numbered = (
        dated.withColumn("departed", F.count_if(departs).over(so_far))
        .withColumn("arrived", F.count_if(~departs).over(so_far))
        .withColumn("surplus", F.when(departs, F.col("departed") - F.col("arrived")))
        .withColumn("unserved", F.greatest(F.max("surplus").over(so_far), F.lit(0)))
        .withColumn("unserved_before", F.greatest(F.max("surplus").over(before), F.lit(0)))
        .withColumn(
            "vehicle",
            F.when(~departs, F.col("arrived")).when(
                F.col("unserved") == F.col("unserved_before"), F.col("departed") - F.col("unserved")
            ),
        )
    )
    met = numbered.groupBy(*place, "vehicle").agg(
        F.count_if(departs).alias("departures"),
        F.count_if(~departs).alias("arrivals"),
        F.min(F.when(~departs, F.col("time"))).alias("came"),
        F.min(F.when(departs, F.col("time"))).alias("left"),
    )
    wait = F.when(F.col("vehicle").isNotNull(), seconds_between("came", "left"))
    return met.groupBy(*place).agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.count(wait).alias("served"),
        F.avg(wait).alias("mean_wait_seconds"),
        F.max(wait).alias("longest_wait_seconds"),
    )


def vehicle_waiting_times(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Waiting times of the vehicles of all services, per location and day."""
    ends = located_ends(all_trips(spark, folder, ALL_SERVICES, year))
    # A trip has two ends. Few raw rows are set aside, and counting them reads no values.
    rows = 2 * sum(raw_trips(spark, folder, service).count() for service in ALL_SERVICES)
    return waiting_times(ends, tasks_for(spark, rows))


SHARE_SECONDS = 5 * 60
SHARE_FEET = 5280
SEATS = 4
DAY = 24 * 60 * 60

# Trips counted at once, and the most counts (trips times zones) held for them.
COUNTED_ROWS = 50_000
COUNTED_CELLS = 2_000_000


def nearby_zones(extents: DataFrame, most_feet: float = SHARE_FEET) -> DataFrame:
    """Per location the ``near`` ones: itself, and those whose centres are close enough.

    The zones are a table of fixed size, so comparing each with each is cheap.
    """
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("center_x", "center_y")]
    placed = extents.where(reduce(lambda a, b: a & b, known))
    one, other = placed.alias("one"), placed.alias("other")
    feet = F.sqrt(
        F.pow(F.col("one.center_x") - F.col("other.center_x"), 2)
        + F.pow(F.col("one.center_y") - F.col("other.center_y"), 2)
    )
    pairs = one.join(other, feet <= most_feet).select(
        F.col("one.LocationID").alias("location_id"), F.col("other.LocationID").alias("near")
    )
    itself = extents.select(F.col("LocationID").alias("location_id"), F.col("LocationID").alias("near"))
    return pairs.union(itself).distinct()


def _partners_in_order(
    place: np.ndarray, second: np.ndarray, zone: np.ndarray, riders: np.ndarray, near: np.ndarray
) -> np.ndarray:
    """How many trips each could share with, itself included if two of it would fit.

    Trips come ordered by ``place`` and ``second``. ``near`` tells for every two zone
    numbers whether they are close. Per zone, trips close to it are counted from the start
    on; a trip reads the difference between the end and the start of its ten minutes.
    """
    at = place * (2 * SHARE_SECONDS + 1 + np.ptp(second)) + (second - second.min())
    first = np.searchsorted(at, at - SHARE_SECONDS, "left")
    after = np.searchsorted(at, at + SHARE_SECONDS, "right")
    found = np.zeros(len(at), np.int64)
    rows = max(1, COUNTED_CELLS // len(near))
    for free in range(1, SEATS):
        asks = riders == SEATS - free
        if not asks.any():
            continue
        before = np.zeros(len(near), np.int64)
        for start in range(0, len(at), rows):
            block = slice(start, start + rows)
            counts = np.cumsum(near[zone[block]] & (riders[block] <= free)[:, None], axis=0, dtype=np.int64)
            counts += before
            before = counts[-1]
            # Both ends rise with the trips, so those that lie in the block are neighbours.
            for ends, sign in ((after, 1), (first, -1)):
                low, high = np.searchsorted(ends, [start + 1, start + len(counts) + 1])
                reads = np.arange(low, high)[asks[low:high]]
                found[reads] += sign * counts[ends[reads] - start - 1, zone[reads]]
    return found


def count_partners(trips: DataFrame, near: DataFrame) -> DataFrame:
    """``trips`` with ``partners``, the number of others each could share a vehicle with.

    No pairs are formed, and no trip is copied to the zones near its dropoff, which can be
    a third of the city. Trips are dealt by pickup location and day, with the minutes around
    midnight in both days, and read in order of time. A task holds ten minutes of one
    location and a few batches.
    """
    # Zones are a table of fixed size, so each task gets the close ones whole.
    pairs = near.where("location_id IS NOT NULL AND near IS NOT NULL").toPandas()
    ids = np.unique(pairs["location_id"].to_numpy(np.int64))
    close = np.zeros((len(ids), len(ids)), bool)
    close[np.searchsorted(ids, pairs["location_id"]), np.searchsorted(ids, pairs["near"])] = True

    riders = F.when(F.col("passengers") >= 1, F.least("passengers", F.lit(SEATS))).otherwise(1)
    second = seconds_between(F.lit(EPOCH_TEXT).cast("timestamp_ntz"), F.col("pickup_time"))
    own_day = F.floor(F.col("second") / DAY)
    days = F.array_distinct(
        F.transform(
            F.array(*map(F.lit, (-SHARE_SECONDS, 0, SHARE_SECONDS))),
            lambda shift: F.floor((F.col("second") + shift) / DAY),
        )
    )
    place, columns = ["service", "pickup_location_id", "day"], trips.columns
    dealt = (
        trips.withColumns({"riders": riders.cast("long"), "second": second.cast("long")})
        .withColumn("day", F.explode(days))
        .withColumn("counts", F.col("day").eqNullSafe(own_day))
        .repartition(*place)
        .sortWithinPartitions(*place, "second")
    )

    def numbers(table: pa.Table, name: str) -> np.ndarray:
        return pc.fill_null(table[name], -1).to_numpy()

    def changes(table: pa.Table) -> np.ndarray:
        """Numbers that rise where the service, location or day changes."""
        new = np.zeros(len(table), bool)
        for name in place:
            values = table[name].combine_chunks()
            differ = pc.fill_null(pc.not_equal(values[1:], values[:-1]), False).to_numpy(zero_copy_only=False)
            nulls = values.is_null().to_numpy(zero_copy_only=False)
            new[1:] |= differ | (nulls[1:] != nulls[:-1])
        return np.cumsum(new)

    def counted(table: pa.Table, done: int, last: bool) -> tuple[pa.Table, int, int]:
        """The trips from ``done`` on whose ten minutes are complete, and what to keep."""
        group, time, timed = changes(table), numbers(table, "second"), table["second"].is_valid().to_numpy()
        complete = len(table)
        if not last:
            waiting = timed & (group == group[-1]) & (time + SHARE_SECONDS >= time[-1])
            complete -= int(np.count_nonzero(waiting))
        pickup, dropoff = numbers(table, "pickup_location_id"), numbers(table, "dropoff_location_id")
        fits = np.isin(pickup, ids) & np.isin(dropoff, ids) & timed
        for name in ("pickup_location_id", "dropoff_location_id"):
            fits &= table[name].is_valid().to_numpy()
        load = numbers(table, "riders")
        fits &= load < SEATS
        found = np.zeros(len(table), np.int64)
        if fits.any():
            zone = np.searchsorted(ids, dropoff[fits])
            with_itself = _partners_in_order(group[fits], time[fits], zone, load[fits], close)
            found[fits] = with_itself - (load[fits] * 2 <= SEATS)
        ready = table.slice(done, complete - done).select(columns)
        ready = ready.append_column("partners", pa.array(found[done:complete]))
        ready = ready.filter(table["counts"].slice(done, complete - done))
        if complete == len(table):
            return ready, complete, complete
        needed = (group == group[complete]) & (time >= time[complete] - SHARE_SECONDS)
        return ready, complete, int(np.argmax(needed))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, done, enough = [], 0, 0, COUNTED_ROWS
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < enough:
                continue
            table = pa.Table.from_batches(held)
            ready, complete, needed = counted(table, done, last=False)
            yield from ready.to_batches()
            rest = table.slice(needed)
            held, rows, done = rest.to_batches(), len(rest), complete - needed
            # Trips held for the next ones are read again, so wait for as many new ones.
            enough = max(COUNTED_ROWS, 2 * rows)
        if rows:
            yield from counted(pa.Table.from_batches(held), done, last=True)[0].to_batches()

    schema = StructType([*trips.schema.fields, StructField("partners", LongType())])
    return dealt.mapInArrow(count, schema)


def shareable_trips(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every green and yellow trip with the number of trips it could have been pooled with."""
    columns = [
        "vendor_id", "pickup_time", "dropoff_time", "pickup_location_id", "dropoff_location_id",
        "passengers", "distance", "total_amount",
    ]
    parts = [
        # The next month's file repeats some trips.
        cleaned_service(spark, folder, service, year)
        .drop(SOURCE_MONTH)
        .distinct()
        .select(F.lit(service).alias("service"), *columns)
        for service in MONEY_SERVICES
    ]
    near = nearby_zones(read_table(spark, folder, ZONE_EXTENTS_TABLE))
    return count_partners(reduce(DataFrame.unionByName, parts), near)


# The same trips and partners in DuckDB SQL over the raw tables, pair by pair.
_SHARED = """
SELECT '{service}' AS service, row_number() OVER () AS id, *,
  CASE WHEN passengers >= 1 THEN passengers ELSE 1 END AS riders
FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM {service}_clean)
"""
SHAREABLE_TRIPS_SQL = (
    "WITH "
    + CLEAN_GREEN_SQL
    + ","
    + CLEAN_YELLOW_SQL
    + ", t AS ("
    + " UNION ALL BY NAME ".join(_SHARED.format(service=s) for s in MONEY_SERVICES)
    + """),
near AS (
  SELECT a.LocationID AS a, b.LocationID AS b FROM zone_extents_raw a, zone_extents_raw b
  WHERE a.LocationID = b.LocationID
    OR (NOT isnan(a.center_x + a.center_y + b.center_x + b.center_y)
        AND sqrt((a.center_x - b.center_x) ** 2 + (a.center_y - b.center_y) ** 2) <= 5280)
),
pairs AS (
  SELECT x.service, x.id, count(*) AS partners
  FROM t x JOIN t y ON x.service = y.service AND x.pickup_location_id = y.pickup_location_id AND x.id <> y.id
    AND y.pickup_time BETWEEN x.pickup_time - INTERVAL 5 MINUTE AND x.pickup_time + INTERVAL 5 MINUTE
    AND x.riders + y.riders <= 4
  JOIN near ON near.a = x.dropoff_location_id AND near.b = y.dropoff_location_id
  WHERE x.pickup_location_id IN (SELECT LocationID FROM zone_extents_raw)
  GROUP BY ALL
)
SELECT service, vendor_id, pickup_time, dropoff_time, pickup_location_id, dropoff_location_id,
  passengers, distance, total_amount, coalesce(partners, 0) AS partners
FROM t LEFT JOIN pairs USING (service, id)
"""
)
