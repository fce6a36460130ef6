"""Zone-joined reports and fare reports against DuckDB."""

from __future__ import annotations

import os

import pytest

from hackney.plans import fares as f
from hackney.plans import geography as g
from tests.duck import assert_same_rows

CASES = [
    (g.zone_lookup_join, g.ZONE_LOOKUP_JOIN_SQL),
    (g.trips_with_zone_names, g.TRIPS_WITH_ZONE_NAMES_SQL),
    (g.revenue_by_zone, g.REVENUE_BY_ZONE_SQL),
    (g.monthly_revenue_by_borough, g.MONTHLY_REVENUE_BY_BOROUGH_SQL),
    (g.top_zones_by_month, g.TOP_ZONES_BY_MONTH_SQL),
    (g.top_od_pairs_per_borough, g.TOP_OD_PAIRS_PER_BOROUGH_SQL),
    (g.zone_rank_within_borough, g.ZONE_RANK_WITHIN_BOROUGH_SQL),
    (g.busiest_season_by_borough, g.BUSIEST_SEASON_BY_BOROUGH_SQL),
    (g.revenue_rollup_borough_zone, g.REVENUE_ROLLUP_BOROUGH_ZONE_SQL),
    (g.borough_flow_matrix, g.BOROUGH_FLOW_MATRIX_SQL),
    (g.airport_trips_by_month, g.AIRPORT_TRIPS_BY_MONTH_SQL),
    (g.unusual_demand_days, g.UNUSUAL_DEMAND_DAYS_SQL),
    (g.impossible_distance_trips, g.IMPOSSIBLE_DISTANCE_TRIPS_SQL),
    (f.revenue_breakdown_by_month, f.REVENUE_BREAKDOWN_BY_MONTH_SQL),
    (f.trip_duration_summary, f.TRIP_DURATION_SUMMARY_SQL),
    (f.average_speed_by_hour, f.AVERAGE_SPEED_BY_HOUR_SQL),
    (f.tip_rate_by_payment_type, f.TIP_RATE_BY_PAYMENT_TYPE_SQL),
    (f.fare_per_mile_by_rate_code, f.FARE_PER_MILE_BY_RATE_CODE_SQL),
    (f.airport_fee_share_by_month, f.AIRPORT_FEE_SHARE_BY_MONTH_SQL),
    (f.congestion_charge_by_month, f.CONGESTION_CHARGE_BY_MONTH_SQL),
    (f.passenger_count_distribution, f.PASSENGER_COUNT_DISTRIBUTION_SQL),
    (f.vendor_monthly_summary, f.VENDOR_MONTHLY_SUMMARY_SQL),
    (f.distance_histogram, f.DISTANCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_zone_joins_refuse_ambiguous_lookup(spark, data_root):
    odd = os.path.join(data_root, "odd")
    with pytest.raises(ValueError, match="ambiguous"):
        g.revenue_by_zone(spark, odd)


def test_zone_join_keeps_row_count(spark, sf001):
    from hackney.plans.trips import cleaned_service

    assert g.zone_lookup_join(spark, sf001, "dropoff").count() == cleaned_service(
        spark, sf001, "green"
    ).count()
