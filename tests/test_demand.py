"""Demand series and grids against the same results from DuckDB."""

from __future__ import annotations

import pytest

from hackney.plans import demand as d
from hackney.plans.trips import cleaned_service
from tests.duck import assert_same_rows, rows_of

CASES = [
    (d.trips_all_services, d.TRIPS_ALL_SERVICES_SQL),
    (d.weekday_hour_matrix, d.WEEKDAY_HOUR_MATRIX_SQL),
    (d.hourly_pickups_by_zone, d.HOURLY_PICKUPS_BY_ZONE_SQL),
    (d.daily_service_summary, d.DAILY_SERVICE_SUMMARY_SQL),
    (d.od_pair_counts, d.OD_PAIR_COUNTS_SQL),
    (d.month_over_month_growth, d.MONTH_OVER_MONTH_GROWTH_SQL),
    (d.rolling_7day_trips_by_zone, d.ROLLING_7DAY_TRIPS_BY_ZONE_SQL),
    (d.cumulative_revenue_by_zone, d.CUMULATIVE_REVENUE_BY_ZONE_SQL),
    (d.peak_hour_per_zone, d.PEAK_HOUR_PER_ZONE_SQL),
    (d.service_share_by_zone, d.SERVICE_SHARE_BY_ZONE_SQL),
    (d.trips_in_progress_by_hour, d.TRIPS_IN_PROGRESS_BY_HOUR_SQL),
    (d.zone_net_flow_by_day, d.ZONE_NET_FLOW_BY_DAY_SQL),
    (d.vehicles_needed_by_zone, d.VEHICLES_NEEDED_BY_ZONE_SQL),
    (d.trip_time_labels, d.TRIP_TIME_LABELS_SQL),
    (d.preview_zones, d.PREVIEW_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_demand_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_any_trip_rows_is_a_sub_multiset(spark, sf0001):
    from collections import Counter

    cleaned = Counter(rows_of(cleaned_service(spark, sf0001, "green")))
    got = Counter(rows_of(d.any_trip_rows(spark, sf0001, n=50)))
    assert sum(got.values()) == min(50, sum(cleaned.values()))
    assert all(cleaned[r] >= c for r, c in got.items())
