"""Tasks get a bounded number of rows, however large the tables are."""

from __future__ import annotations

import datetime as dt

from hackney.operators.dealing import ROWS_PER_TASK, tasks_for
from hackney.plans.quality import duplicate_rows_by_file
from hackney.plans.vehicles import waiting_times


def test_more_rows_take_more_tasks(spark):
    assert tasks_for(spark, 0) == spark.sparkContext.defaultParallelism
    assert tasks_for(spark, 1000 * ROWS_PER_TASK + 1) == 1001


def test_whole_rows_are_grouped_where_they_were_dealt(spark, sf0001, capsys):
    duplicate_rows_by_file(spark, sf0001).explain()
    plan = capsys.readouterr().out
    assert plan.count("REPARTITION_BY_NUM") == 3
    # The only other shuffles gather the counts of each file.
    assert plan.count("Exchange hashpartitioning(source_file") == plan.count("ENSURE_REQUIREMENTS") == 3


def test_waits_are_found_in_the_tasks_asked_for(spark):
    noon = dt.datetime(2019, 5, 1, 12)
    ends = [("green", side, place, noon) for place in range(50) for side in ("pickup", "dropoff")]
    table = spark.createDataFrame(ends, "service string, side string, location_id long, time timestamp_ntz")
    found = waiting_times(table, tasks=40)
    assert found.rdd.getNumPartitions() == 40
    assert {tuple(r[3:]) for r in found.collect()} == {(1, 1, 1, 0.0, 0)}
