"""Redelivered files and refunds; all rows built here are made up for the tests."""

from __future__ import annotations
from hackney.plans.loading import load_trips
from hackney.plans.refunds import revenue_after_refunds
from hackney.plans.trips import clean_trips
from hackney.specs import GREEN


def _same(a, b) -> bool:
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_refunds_leave_the_revenue(spark):
    columns = GREEN.raw_schema()

    def row(fare, total, distance=1.0, file="green_tripdata_2019-03-000.csv", tip=0.0):
        values = {c.name: None for c in columns}
        values.update(
            source_file=file, VendorID=1, lpep_pickup_datetime="2019-03-01 10:00:00",
            trip_distance=distance, fare_amount=fare, total_amount=total, tip_amount=tip,
        )
        return tuple(values[c.name] for c in columns)

    rows = [
        row(5.0, 6.0), row(5.0, 6.0), row(-5.0, -6.0, tip=-0.0),  # refunded; the charge repeats
        row(7.0, 8.0), row(-7.0, -8.5),  # another total, so no refund
        row(9.0, 9.0), row(-9.0, -9.0, file="green_tripdata_2019-04-000.csv"),  # another month
        row(-3.0, -3.0), row(4.0, None),
    ]
    got = revenue_after_refunds({"green": spark.createDataFrame(rows, columns)}).collect()
    assert [tuple(g) for g in got] == [("green", "2019-03", 4, 1, 23.0, 17.0)]
    empty = revenue_after_refunds({"green": spark.createDataFrame([], columns)})
    assert empty.count() == 0
