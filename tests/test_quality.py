"""Data-quality reports against the same reports from DuckDB."""

from __future__ import annotations

import pytest

from hackney.plans import quality as q
from tests.duck import assert_same_rows

CASES = [
    (q.rate_code_mode_by_month, q.RATE_CODE_MODE_BY_MONTH_SQL),
    (q.duplicate_rows_by_file, q.DUPLICATE_ROWS_BY_FILE_SQL),
    (q.rejected_trips_quarantine, q.REJECTED_TRIPS_QUARANTINE_SQL),
    (q.type_conformance_report, q.TYPE_CONFORMANCE_REPORT_SQL),
    (q.zone_lookup_conflicts, q.ZONE_LOOKUP_CONFLICTS_SQL),
    (q.unmatched_location_ids, q.UNMATCHED_LOCATION_IDS_SQL),
    (q.late_arriving_trips, q.LATE_ARRIVING_TRIPS_SQL),
    (q.cross_file_duplicates, q.CROSS_FILE_DUPLICATES_SQL),
    (q.trip_time_anomalies, q.TRIP_TIME_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[5:], ids=[c[0].__name__ for c in CASES[:4] + CASES[5:]])
def test_quality_on_odd_rows(spark, data_root, job, sql):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), sql, odd)
