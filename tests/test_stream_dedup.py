"""Repeated rows of a stream are dropped across batches, without state per row."""

from __future__ import annotations

import os

from hackney.specs import YELLOW
from hackney.streaming import trip_streams as ts


def land(folder: str, name: str, when: int, tips: list[str]) -> None:
    """A file with one trip for each tip, all made up for the test."""
    trip = dict.fromkeys(YELLOW.raw_columns, "1")
    lines = [",".join(YELLOW.raw_columns), *(",".join((trip | {"tip_amount": t}).values()) for t in tips), ""]
    path = os.path.join(folder, f"{YELLOW.file_prefix}{name}.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    os.utime(path, (when, when))


def test_rows_come_once_per_month_whatever_their_batch(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    os.mkdir(landing)
    land(landing, "2019-01-001", 1, ["1", "1.0", "0", "2"])
    land(landing, "2019-02-001", 2, ["1"])
    for last in (False, True):
        if last:
            land(landing, "2019-01-002", 3, ["2", "3", "-0.0", "", "3"])
        query = ts.dedup_yellow(spark, landing, out, f"{scratch_dir}/progress", files_per_batch=1)
        query.awaitTermination()
        assert all(not p["stateOperators"] for p in query.recentProgress)
    found = spark.read.parquet(out).selectExpr("string(source_month)", "string(tip_amount)").collect()
    january = ["-0.0", "0.0", "1.0", "2.0", "3.0", "None"]
    assert sorted((r[0], str(r[1])) for r in found) == [("2019-01", t) for t in january] + [("2019-02", "1.0")]
