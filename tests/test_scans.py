"""Jobs read and clean the trips no more often than they need to."""

from __future__ import annotations

from hackney.plans.demand import trips_in_progress_by_hour
from hackney.plans.models import zone_hour_demand_forecast


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_trips_in_progress_cleans_each_trip_once(spark, sf0001):
    plan = optimized_plan(trips_in_progress_by_hour(spark, sf0001))
    # Green and yellow are also read for their usual rate codes.
    assert plan.count("Relation [") == 5


def test_the_forecast_reads_stored_hourly_pickups(spark, sf0001):
    assert "tpep_pickup_datetime" not in optimized_plan(zone_hour_demand_forecast(spark, sf0001))
