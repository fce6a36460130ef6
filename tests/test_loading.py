"""Load jobs: tables, their contents, month replacement and resumed loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hackney.plans import loading as L
from hackney.sources.raw import raw_trips, raw_zones
from hackney.sources.warehouse import Warehouse
from hackney.specs import GREEN
from tests.duck import assert_same_rows

CASES = [
    (L.green_etl, L.GREEN_ETL_SQL),
    (L.yellow_etl, L.YELLOW_ETL_SQL),
    (L.fhv_etl, L.FHV_ETL_SQL),
    (L.zone_etl, L.ZONE_ETL_SQL),
    (L.year_load_all_services, L.YEAR_LOAD_ALL_SERVICES_SQL),
    (L.reload_month_job, L.RELOAD_MONTH_SQL),
    (L.load_audit_counts, L.LOAD_AUDIT_COUNTS_SQL),
    (L.month_coverage_check, L.MONTH_COVERAGE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_table_columns(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    stats = L.load_year(
        wh, raw_zones(spark, sf0001), {s: raw_trips(spark, sf0001, s) for s in ("green", "yellow", "fhv")}
    )
    cols = {r.table_name: r.column_count for r in stats.collect()}
    assert cols == {"taxi_zone": 4, "green_tripdata": 20, "yellow_tripdata": 21, "fhv_tripdata": 8}


def test_second_load_fails_without_change(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raws = {"green": raw_trips(spark, sf0001, "green")}
    L.load_year(wh, raw_zones(spark, sf0001), raws)
    before = wh.read("green_tripdata").count()
    with pytest.raises(ValueError, match="already exist"):
        L.load_year(wh, raw_zones(spark, sf0001), raws)
    assert wh.read("green_tripdata").count() == before


def test_reload_twice_changes_nothing(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green")
    L.load_trips(wh, raw, GREEN)
    before = sorted(map(tuple, L.month_counts(wh.read("green_tripdata")).collect()))
    L.reload_month(wh, raw, GREEN, "2019-03")
    L.reload_month(wh, raw, GREEN, "2019-03")
    after = sorted(map(tuple, L.month_counts(wh.read("green_tripdata")).collect()))
    assert before == after


def test_resume_after_partial_load(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green")
    expected = sorted(map(tuple, L.month_counts(L.clean_trips(raw, GREEN)).collect()))
    # A first run that committed two months and left half of a third behind.
    L.resume_load(wh, {"green": raw}, months=["2019-01", "2019-02"])
    half = L.clean_trips(raw.where(F.col("source_file").contains("2019-03")), GREEN).limit(100)
    wh.append("green_tripdata", half)
    counts = L.resume_load(wh, {"green": raw})
    got = sorted((r.source_month, r.rows) for r in counts.collect())
    assert got == expected
    again = L.resume_load(wh, {"green": raw})
    assert sorted((r.source_month, r.rows) for r in again.collect()) == expected


def test_failed_reload_keeps_the_month(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green")
    L.load_trips(wh, raw, GREEN)
    march = wh.read("green_tripdata").where("source_month = '2019-03'")
    before = sorted(map(repr, march.collect()))
    # Made up for the test: a delivery whose times can't be read.
    bad = raw.withColumn("lpep_pickup_datetime", F.lit("not a time"))
    with pytest.raises(Exception, match="lpep_pickup_datetime"):
        L.reload_month(wh, bad, GREEN, "2019-03")
    spark.catalog.refreshTable(wh.name("green_tripdata"))
    assert before and sorted(map(repr, march.collect())) == before
    L.reload_month(wh, raw.where("false"), GREEN, "2019-03")
    assert wh.read("green_tripdata").where("source_month = '2019-03'").isEmpty()


def test_a_replacement_stopped_halfway_is_repaired(spark, sf0001, scratch_dir, monkeypatch):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green")
    L.load_trips(wh, raw, GREEN)
    expected = sorted(map(tuple, L.month_counts(wh.read("green_tripdata")).collect()))

    def stop_after_removal(self, table, df):
        # Made up for the test: the process ends when the old month is gone and the new one not yet there.
        self._empty_month(table, df.limit(0), "2019-03")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "replace_partitions", stop_after_removal)
        with pytest.raises(KeyboardInterrupt):
            L.reload_month(wh, raw, GREEN, "2019-03")
    assert wh.read("green_tripdata").where("source_month = '2019-03'").isEmpty()
    counts = L.resume_load(Warehouse(spark, scratch_dir), {"green": raw})
    assert sorted((r.source_month, r.rows) for r in counts.collect()) == expected


def test_resumed_load_refuses_a_missing_month(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green")
    L.resume_load(wh, {"green": raw}, months=["2019-01"])
    with pytest.raises(ValueError, match="green 2019-05"):
        L.resume_load(wh, {"green": raw.where(~F.col("source_file").contains("2019-05"))})
    assert [r.source_month for r in wh.committed_months("green_tripdata").collect()] == ["2019-01"]


def test_another_session_resumes_the_load(spark, sf0001, scratch_dir):
    raw = raw_trips(spark, sf0001, "green")
    first = Warehouse(spark, scratch_dir)
    L.resume_load(first, {"green": raw}, months=["2019-01", "2019-02", "2019-03", "2019-04"])
    # Another process has an empty catalog; another database name stands for it here.
    second = Warehouse(spark, scratch_dir, database="seen_from_elsewhere")
    assert second.read("green_tripdata").count() == first.read("green_tripdata").count() > 0
    counts = L.resume_load(second, {"green": raw})
    expected = L.month_counts(L.clean_trips(raw, GREEN))
    assert sorted((r.source_month, r.rows) for r in counts.collect()) == sorted(
        map(tuple, expected.collect())
    )


def test_load_without_a_month_creates_no_table(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    raw = raw_trips(spark, sf0001, "green").where(~F.col("source_file").contains("2019-05"))
    with pytest.raises(ValueError, match="green 2019-05"):
        L.load_year(wh, raw_zones(spark, sf0001), {"green": raw})
    assert not wh.exists("green_tripdata") and not wh.exists("taxi_zone")


def test_rebalanced_load_writes_few_files_per_month(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir, rebalance=True)
    L.load_trips(wh, raw_trips(spark, sf0001, "green"), GREEN)
    table = wh.read("green_tripdata")
    months = table.select("source_month").distinct().count()
    assert len(table.inputFiles()) <= 2 * months


def test_missing_month_refuses_the_load(spark, sf0001):
    report = L.month_coverage(spark, sf0001, year=2018)
    assert report.where("present").count() == 0
    with pytest.raises(ValueError, match="missing monthly files"):
        L.require_full_year(report)
    L.require_full_year(L.month_coverage(spark, sf0001, year=2019))


def test_jobs_read_loaded_tables(spark, sf0001, scratch_dir):
    from hackney.plans import demand, geography, questions

    wh = Warehouse(spark, scratch_dir)
    L.load_year(wh, raw_zones(spark, sf0001), {s: raw_trips(spark, sf0001, s) for s in ("green", "yellow", "fhv")})
    for job in (questions.trip_questions_report, geography.revenue_by_zone, demand.weekday_hour_matrix):
        from_raw = sorted(map(repr, job(spark, sf0001).collect()))
        from_tables = sorted(map(repr, job(spark, wh).collect()))
        assert from_raw == from_tables


def test_rows_of_a_month_are_told_by_the_start_of_the_name(spark, capsys):
    names = [f"green_tripdata_2019-{month}-000.csv" for month in ("01", "02", "03")]
    raw = spark.createDataFrame([(name,) for name in names], "source_file string")
    found = L.month_rows(raw, GREEN, "2019-01", "2019-03")
    assert sorted(r.source_file for r in found.collect()) == [names[0], names[2]]
    found.explain()
    assert "regexp_extract" not in capsys.readouterr().out
