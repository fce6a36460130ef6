"""File months and whole numbers read without patterns must mean what the patterns say."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hackney.functions.values import INTEGER_TEXT, has_only_digits, integer_from_text
from hackney.operators.cleaning import FILE_MONTH, file_month

# Made up for the test.
NAMES = [
    "yellow_tripdata_2019-01-000.csv",
    "a_tripdata_x_tripdata_2020-11.csv",
    "é_tripdata_2019-1x_tripdata_2011-12",
    "_tripdata_2019-0123",
    "x_tripdata_٢019-01_tripdata_2018-02",
    "2019-01_tripdata_2019-03",
]
NUMBERS = ["1", "1.0", "007", "00.0", "+5", "-3.0", "12.0"]


def test_file_month_is_what_the_pattern_finds(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "name string")
    found = {r.name: r.month for r in rows.select("name", file_month("name").alias("month")).collect()}
    assert found == {n: re.search(FILE_MONTH, n)[1] for n in NAMES}


def test_whole_numbers_are_read_as_before(spark):
    rows = spark.createDataFrame([(n,) for n in [*NUMBERS, "NA", "", None]], "text string")
    values = [r[0] for r in rows.select(integer_from_text("text", "test")).collect()]
    assert values == [int(float(n)) for n in NUMBERS] + [None] * 3


@pytest.mark.parametrize("text", [".0", "1.5", " 1", "٣", "1.0.0", "1 "])
def test_other_text_is_no_whole_number(spark, text):
    assert not re.search(INTEGER_TEXT, text)
    row = spark.createDataFrame([(text,)], "text string")
    assert not row.select(has_only_digits(F.col("text"))).first()[0]
    with pytest.raises(Exception, match="not integer text"):
        row.select(integer_from_text("text", "test")).collect()
