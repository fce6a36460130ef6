"""The trip questions against the same questions asked of DuckDB."""

from __future__ import annotations

import pytest

from hackney.plans import questions as q
from tests.duck import assert_same_rows

CASES = [
    (q.season_counts, q.SEASON_COUNTS_SQL),
    (q.period_counts, q.PERIOD_COUNTS_SQL),
    (q.weekday_counts, q.WEEKDAY_COUNTS_SQL),
    (q.busiest_season, q.BUSIEST_SEASON_SQL),
    (q.busiest_period, q.BUSIEST_PERIOD_SQL),
    (q.busiest_weekday, q.BUSIEST_WEEKDAY_SQL),
    (q.top_revenue_zone, q.TOP_REVENUE_ZONE_SQL),
    (q.distinct_periods_of_day, q.DISTINCT_PERIODS_OF_DAY_SQL),
    (q.trip_questions_report, q.TRIP_QUESTIONS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_question_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_season_counts_add_up_to_cleaned_rows(spark, sf0001):
    from hackney.plans.trips import cleaned_service

    counts = {}
    for r in q.season_counts(spark, sf0001).collect():
        counts[r.service] = counts.get(r.service, 0) + r.trips
    for service in ("green", "yellow", "fhv"):
        assert counts[service] == cleaned_service(spark, sf0001, service).count()


def test_fill_leaves_present_codes_alone(spark, sf0001):
    from pyspark.sql import functions as F

    from hackney.operators.cleaning import check_raw_columns, normalise_values
    from hackney.plans.trips import prepare
    from hackney.sources.raw import raw_trips
    from hackney.specs import GREEN

    raw = raw_trips(spark, sf0001, "green")
    before = normalise_values(check_raw_columns(raw, GREEN), GREEN)
    after = prepare(raw, GREEN)
    present = before.where(F.col("RatecodeID").isNotNull())
    assert present.exceptAll(after).count() == 0
    assert after.count() == before.count()
