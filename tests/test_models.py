"""Learned models: the error law, coverage of every trip, and well-formed output."""

from __future__ import annotations

from hackney.plans import models as m
from hackney.plans.fares import money_trips
from hackney.plans.trips import ALL_SERVICES, all_trips


def test_fare_model_halves_the_baseline_error(spark, sf001):
    row = m.fare_regression(spark, sf001).collect()[0]
    assert row.test_rows > 0
    assert row.rmse <= 0.5 * row.baseline_rmse


def test_every_money_trip_gets_one_score_row(spark, sf0001):
    scores = m.fare_anomaly_scores(spark, sf0001)
    assert scores.count() == money_trips(spark, sf0001, ["fare"]).count()
    flagged = scores.where("flagged").collect()
    assert all(r.score > 6.0 for r in flagged)


def test_forecast_covers_december_hours(spark, sf0001):
    rows = m.zone_hour_demand_forecast(spark, sf0001).collect()
    locations = {r.pickup_location_id for r in rows}
    assert len(rows) == len(locations) * 31 * 24
    assert all(r.hour_start.year == 2019 and r.hour_start.month == 12 for r in rows)
    assert all(r.forecast_trips >= 0 and r.actual_trips >= 0 for r in rows)
    keys = [(r.pickup_location_id, r.hour_start) for r in rows]
    assert len(keys) == len(set(keys))


def test_clusters_assign_each_location_once(spark, sf001):
    rows = m.zone_clusters_by_hourly_profile(spark, sf001, k=4).collect()
    ids = [r.pickup_location_id for r in rows]
    trips = all_trips(spark, sf001, ALL_SERVICES).where("pickup_time IS NOT NULL")
    located = {r[0] for r in trips.select("pickup_location_id").distinct().collect()} - {None}
    assert len(ids) == len(set(ids))
    assert {r.cluster for r in rows} <= set(range(4))
    assert all(0 <= r.peak_hour < 24 for r in rows)
    assert set(ids) == located


def test_forecast_beats_a_flat_rate_on_held_out_month(spark, data_root):
    import os

    from pyspark.sql import functions as F

    f = m.zone_hour_demand_forecast(spark, os.path.join(data_root, "sf0.1"))
    flat = f.groupBy("pickup_location_id").agg(F.avg("forecast_trips").alias("flat"))
    row = f.join(flat, "pickup_location_id").agg(
        F.sqrt(F.avg(F.pow(F.col("forecast_trips") - F.col("actual_trips"), 2))).alias("profile"),
        F.sqrt(F.avg(F.pow(F.col("flat") - F.col("actual_trips"), 2))).alias("flat"),
    ).collect()[0]
    assert row.profile < row.flat


def test_an_absurd_fare_is_flagged(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from hackney.sources.raw import raw_trips

    green = raw_trips(spark, sf0001, "green")
    # a made-up trip: one mile in ten minutes metered at 500 dollars
    odd = green.limit(1).select(
        F.lit("green_tripdata_2019-05-000.csv").alias("source_file"),
        *[
            F.lit(v).cast(green.schema[c].dataType).alias(c)
            for c, v in {
                "VendorID": 2, "lpep_pickup_datetime": "2019-05-07 10:00:00",
                "lpep_dropoff_datetime": "2019-05-07 10:10:00", "store_and_fwd_flag": "N",
                "RatecodeID": "1", "PULocationID": 7777, "DOLocationID": 7777,
                "passenger_count": "1", "trip_distance": 1.0, "fare_amount": 500.0, "extra": 0.0,
                "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "ehail_fee": None,
                "improvement_surcharge": 0.3, "total_amount": 500.8, "payment_type": 1,
                "trip_type": "1", "congestion_surcharge": 0.0,
            }.items()
        ],
    )
    green.unionByName(odd).write.parquet(f"{scratch_dir}/green_trips_raw.parquet")
    raw_trips(spark, sf0001, "yellow").write.parquet(f"{scratch_dir}/yellow_trips_raw.parquet")
    scores = m.fare_anomaly_scores(spark, scratch_dir)
    hit = scores.where(
        (F.col("pickup_time") == F.lit("2019-05-07 10:00:00").cast("timestamp_ntz"))
        & (F.col("fare") == 500.0)
    ).collect()
    assert len(hit) == 1 and hit[0].flagged
    assert scores.where("flagged").count() < 0.05 * scores.count()


def test_fare_scores_leave_trips_where_they_are(spark, sf0001):
    scored = m.fare_anomaly_scores(spark, sf0001)
    # Most trips have the same rate code, so a join that deals them by code fills one task.
    assert "strategy=broadcast" in scored._jdf.queryExecution().optimizedPlan().toString()
