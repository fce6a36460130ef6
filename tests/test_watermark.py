"""Hourly counts that close behind a watermark, over files that land one after another."""

from __future__ import annotations

import os

from hackney.specs import YELLOW
from hackney.streaming import trip_streams as ts


def land(folder: str, month: int, pickups: list[str]) -> None:
    """A file with one trip for each pickup time, all made up for the test."""
    trip = dict.fromkeys(YELLOW.raw_columns, "1") | {"store_and_fwd_flag": "N"}
    rows = [trip | {YELLOW.pickup: p, YELLOW.dropoff: p} for p in pickups]
    lines = [",".join(YELLOW.raw_columns), *(",".join(row.values()) for row in rows), ""]
    path = os.path.join(folder, f"{YELLOW.file_prefix}2019-{month:02d}-001.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    os.utime(path, (month, month))


def test_far_times_are_counted_and_close_no_hour_early(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    os.mkdir(landing)
    land(landing, 1, ["2088-01-24 00:15:42", "2019-01-05 10:01:00", "2019-01-05 10:59:59", "2008-12-31 23:00:00"])
    land(landing, 2, ["2019-01-31 23:58:00", "2019-02-01 00:00:00", "2088-01-24 00:20:00"])
    land(landing, 6, ["2019-06-01 12:00:00"])
    land(landing, 7, ["2020-01-01 00:00:00"])
    land(landing, 8, ["2019-01-05 11:00:00"])
    late = 0
    for end in (False, True):
        if end:
            ts.end_feed(landing, YELLOW)
        query = ts.hourly_counts_with_watermark(spark, landing, out, f"{scratch_dir}/progress", files_per_batch=1)
        query.awaitTermination()
        late += ts.late_trips(query)
    found = {str(r.hour_start): r.trips for r in spark.read.parquet(out).collect()}
    assert found == {
        "2008-12-31 23:00:00": 1,
        "2019-01-05 10:00:00": 2,
        "2019-01-31 23:00:00": 1,
        "2019-02-01 00:00:00": 1,
        "2019-06-01 12:00:00": 1,
        "2020-01-01 00:00:00": 1,
        "2088-01-24 00:00:00": 2,
    }
    assert late == 1
