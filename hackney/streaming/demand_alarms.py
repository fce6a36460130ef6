"""Alarms for locations and hours whose pickups leave their usual range, as files stream in.

A file month is complete when the next one's files begin to arrive. Its trips are then cleaned
as a whole, counted by location and hour, and compared with the same hours of the four weeks
before. Each month is cleaned once, and what is kept of it are its hourly counts.

Raw rows are stored by micro-batch, and which months a batch closes follows from the stored
batches alone. A batch replayed after a stop thus closes the same months again and writes the
same alarms over those of its first run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hackney.functions.labels import hour_start, ntz_literal, year_month
from hackney.operators.cleaning import file_month
from hackney.plans.trips import DEFAULT_YEAR, clean_trips
from hackney.specs import SERVICES, SOURCE_FILE, SOURCE_MONTH, ServiceSpec
from hackney.streaming.trip_streams import END_OF_FEED, start_query, trip_file_stream

WEEKS = 4
DEVIATIONS = 3


def unusual_hours(hours: DataFrame, month: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The hours of ``month`` whose trips differ from the mean of the weeks before.

    ``hours`` has pickup_location_id, hour_start and trips, once or more per hour. Each count
    is passed on to the same hour of the following weeks, so an hour without pickups shows as
    soon as earlier ones had some; where neither had any, nothing is unusual.
    """
    shifted = hours.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS)))).withColumn(
        "hour_start", F.col("hour_start") + F.make_dt_interval(F.col("week") * 7)
    )
    now = F.col("week") == 0
    compared = shifted.groupBy("pickup_location_id", "hour_start").agg(
        F.coalesce(F.sum(F.when(now, F.col("trips"))), F.lit(0)).alias("trips"),
        (F.coalesce(F.sum(F.when(~now, F.col("trips"))), F.lit(0)) / WEEKS).alias("usual_trips"),
    )
    with_history = ntz_literal(dt.date(year, 1, 1) + dt.timedelta(weeks=WEEKS))
    usual = F.col("usual_trips")
    return (
        compared.where(year_month("hour_start") == month)
        .where(F.col("hour_start") >= with_history)
        .where(F.abs(F.col("trips") - usual) > DEVIATIONS * F.sqrt(F.greatest(usual, F.lit(1.0))))
    )


def _replace_month(rows: DataFrame, path: str, month: str) -> None:
    rows.withColumn(SOURCE_MONTH, F.lit(month)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(SOURCE_MONTH).parquet(path)


def close_month(raw: DataFrame, spec: ServiceSpec, work: str, month: str, year: int) -> None:
    """Count a complete month's trips by hour and write its alarms."""
    cleaned = clean_trips(raw, spec, year).where("pickup_time IS NOT NULL AND pickup_location_id IS NOT NULL")
    hours = cleaned.groupBy("pickup_location_id", hour_start("pickup_time").alias("hour_start")).agg(
        F.count("*").alias("trips")
    )
    _replace_month(hours, f"{work}/hours", month)
    so_far = raw.sparkSession.read.parquet(f"{work}/hours").where(F.col(SOURCE_MONTH) <= month)
    _replace_month(unusual_hours(so_far.drop(SOURCE_MONTH), month, year), f"{work}/alarms", month)


def demand_alarms(
    spark: SparkSession,
    landing: str,
    work: str,
    checkpoint: str,
    files_per_batch: int = 4,
    year: int = DEFAULT_YEAR,
    once: bool = True,
) -> StreamingQuery:
    """Raise alarms for yellow pickups under ``{work}/alarms``, month by month as each closes.

    Files are expected in month order. The last month closes after ``end_feed``.
    """
    spec = SERVICES["yellow"]
    raw_root = f"{work}/raw"

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(SOURCE_MONTH, file_month())
        rows.write.mode("overwrite").partitionBy(SOURCE_MONTH).parquet(f"{raw_root}/batch={batch_id}")
        stored = spark.read.parquet(raw_root).where(F.col("batch") <= batch_id)
        is_end = F.col(SOURCE_FILE).contains(END_OF_FEED)
        # A row per month.
        months = (
            stored.groupBy(F.col(SOURCE_MONTH).cast("string").alias("month"))
            .agg(F.min("batch").alias("first_batch"), F.bool_or(is_end).alias("ended"))
            .orderBy("month")
            .collect()
        )
        before = max((m.month for m in months if m.first_batch < batch_id), default="")
        for found in months:
            if before <= found.month and (found.month < months[-1].month or found.ended):
                of_month = stored.where((F.col(SOURCE_MONTH) == found.month) & ~is_end)
                raw = of_month.select(SOURCE_FILE, *[f.name for f in spec.raw_schema(False).fields])
                close_month(raw, spec, work, found.month, year)

    stream = trip_file_stream(spark, landing, spec, files_per_batch)
    return start_query(stream, checkpoint, lambda w: w.foreachBatch(process).start(), once=once)


def alarms(spark: SparkSession, work: str) -> DataFrame:
    """All alarms raised so far."""
    return spark.read.parquet(f"{work}/alarms").select(
        "pickup_location_id", "hour_start", "trips", "usual_trips"
    )
