"""CSV files and the lake, on small files written by the tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from hackney.operators.zones import clean_zones
from hackney.plans.trips import clean_trips
from hackney.sources.raw import raw_trips_from_csv, raw_zones_from_csv
from hackney.specs import YELLOW

YELLOW_HEADER = (
    "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
    "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
    "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
)
YELLOW_ROWS = [
    "1,2019-03-04 10:00:00,2019-03-04 10:20:00,1,2.5,1,N,88,12,1,10.0,0.5,0.5,2.0,0.0,0.3,13.3,2.5",
    '2,2019-03-05 11:00:00,2019-03-05 11:05:00,1.0,0.7,,"  Y ",88,13,2,5.0,0.0,0.5,0.0,0.0,0.3,5.8,',
    "2,2019-03-05 11:00:00,2019-03-05 11:05:00,NA,NaN,5,N,7,13,2,NaN,0.0,0.5,0.0,0.0,0.3,14.180000000000001,",
]


def _write(folder, name, lines, gz=False):
    path = os.path.join(folder, name)
    data = ("\n".join(lines) + "\n").encode()
    if gz:
        with gzip.open(path, "wb") as out:
            out.write(data)
    else:
        with open(path, "wb") as out:
            out.write(data)
    return path


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.drop("source_file").collect())


def test_plain_and_gzip_read_the_same(spark, scratch_dir):
    plain = os.path.join(scratch_dir, "plain")
    packed = os.path.join(scratch_dir, "packed")
    os.makedirs(plain)
    os.makedirs(packed)
    _write(plain, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER, *YELLOW_ROWS])
    _write(packed, "yellow_tripdata_2019-03-000.csv.gz", [YELLOW_HEADER, *YELLOW_ROWS], gz=True)
    a = raw_trips_from_csv(spark, plain, "yellow")
    b = raw_trips_from_csv(spark, packed, "yellow")
    assert _rows(a) == _rows(b)
    assert a.where(F.col("airport_fee").isNotNull()).count() == 0


def test_columns_bind_by_header_name(spark, scratch_dir):
    cols = YELLOW_HEADER.split(",")
    order = list(reversed(cols))
    flipped = [",".join(reversed(r.split(","))) for r in YELLOW_ROWS[:1]]
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER, YELLOW_ROWS[0]])
    _write(scratch_dir, "yellow_tripdata_2019-04-000.csv", [",".join(order), *flipped])
    got = raw_trips_from_csv(spark, scratch_dir, "yellow").collect()
    assert len(got) == 2
    assert {r.PULocationID for r in got} == {88}
    assert {r.source_file for r in got} == {
        "yellow_tripdata_2019-03-000.csv",
        "yellow_tripdata_2019-04-000.csv",
    }


def test_text_keeps_spaces_and_empty_differs_from_null(spark, scratch_dir):
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER, *YELLOW_ROWS])
    got = raw_trips_from_csv(spark, scratch_dir, "yellow").orderBy("fare_amount").collect()
    flags = {r.store_and_fwd_flag for r in got}
    assert "  Y " in flags
    assert any(r.RatecodeID is None for r in got)
    assert any(r.total_amount == 14.180000000000001 for r in got)


def test_unknown_column_fails(spark, scratch_dir):
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER + ",surprise", YELLOW_ROWS[0] + ",1"])
    with pytest.raises(ValueError, match="unknown columns"):
        raw_trips_from_csv(spark, scratch_dir, "yellow")


def test_missing_required_column_fails(spark, scratch_dir):
    header = YELLOW_HEADER.replace("fare_amount,", "")
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [header])
    with pytest.raises(ValueError, match="missing"):
        raw_trips_from_csv(spark, scratch_dir, "yellow")


def test_header_only_month_gives_no_rows(spark, scratch_dir):
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER])
    raw = raw_trips_from_csv(spark, scratch_dir, "yellow")
    assert clean_trips(raw, YELLOW).count() == 0


def test_cleaning_from_csv(spark, scratch_dir):
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER, *YELLOW_ROWS])
    got = clean_trips(raw_trips_from_csv(spark, scratch_dir, "yellow"), YELLOW).collect()
    assert len(got) == 2
    assert {r.rate_code_id for r in got} == {1}
    assert {r.season for r in got} == {"spring"}


def test_fraction_in_integer_column_fails(spark, scratch_dir):
    bad = YELLOW_ROWS[0].replace(",1,2.5,", ",1.5,2.5,", 1)
    _write(scratch_dir, "yellow_tripdata_2019-03-000.csv", [YELLOW_HEADER, bad])
    with pytest.raises(Exception, match="not integer text"):
        clean_trips(raw_trips_from_csv(spark, scratch_dir, "yellow"), YELLOW).collect()


@pytest.mark.parametrize("header", ["LocationID,Borough,Zone,service zone", "LocationID,Borough,Zone,service_zone"])
def test_zone_header_spellings(spark, scratch_dir, header):
    path = _write(scratch_dir, "taxi_zone_lookup.csv", [header, "1,NA,N/A,Airports", "1,NA,N/A,Airports", "2,Riverton, Old Mill ,"])
    zones = clean_zones(raw_zones_from_csv(spark, path)).orderBy("location_id").collect()
    assert [tuple(z) for z in zones] == [(1, None, None, "Airports"), (2, "Riverton", " Old Mill ", None)]
