"""Row-cleaning operators shared by the three trip pipelines.

Each function maps a DataFrame to a DataFrame and runs no action of its
own, so a whole service's cleaning is one lazy plan for Catalyst.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hackney.functions.labels import season_label
from hackney.functions.values import (
    DIGITS,
    double_or_null,
    integer_from_text,
    lenient_time,
    strict_time,
    text_or_null,
)
from hackney.specs import (
    DOUBLE,
    INT,
    INT_TEXT,
    RAW_TYPES,
    SEASON,
    SOURCE_FILE,
    SOURCE_MONTH,
    TEXT,
    TIME,
    ServiceSpec,
)

# YYYY-MM of a monthly trip file name such as green_tripdata_2019-03-000.csv.gz.
FILE_MONTH = r"_tripdata_([0-9]{4}-[0-9]{2})"
# Service prefix of a monthly trip file name.
FILE_SERVICE = r"^(?:.*/)?([A-Za-z0-9]+)_tripdata_"

# A file month is YYYY-MM text, so a table keyed by it has at most
# 10,000 years x 100 month codes rows, a few tens of megabytes at worst:
# small enough to broadcast without measuring it first.
MONTH_KEYS_BOUND = 10_000 * 100


def is_month_text(c: Column) -> Column:
    """True for seven characters written YYYY-MM."""
    return (F.length(c) == 7) & (F.substring(c, 5, 1) == "-") & (F.btrim(c, F.lit(DIGITS)) == "-")


def file_month(source_file: Column | str = SOURCE_FILE) -> Column:
    """YYYY-MM from a monthly file name; a name without one fails the job."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    # The usual name is read by position, which takes a fraction of the pattern's time.
    near = F.substring(c, F.locate("_tripdata_", c) + len("_tripdata_"), F.lit(7))
    month = F.regexp_extract(c, FILE_MONTH, 1)
    return F.when(is_month_text(near) & c.contains("_tripdata_"), near).when(month != "", month).otherwise(
        F.raise_error(F.concat(F.lit("file name has no YYYY-MM month: "), c))
    )


def file_service(source_file: Column | str = SOURCE_FILE) -> Column:
    """Service prefix of a monthly file name, such as 'green'."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, FILE_SERVICE, 1)


def check_raw_columns(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Bind raw columns by name, in the spec's order and raw types.

    An unknown or a missing required column is an error; an optional column
    that is absent reads as null.
    """
    present = [c for c in df.columns if c != SOURCE_FILE]
    unknown = sorted(set(present) - set(spec.raw_columns))
    missing = sorted(set(spec.required_columns) - set(present))
    if unknown:
        raise ValueError(f"{spec.service}: unknown raw columns {unknown}")
    if missing:
        raise ValueError(f"{spec.service}: missing raw columns {missing}")
    cols = [F.col(SOURCE_FILE)]
    for f in spec.fields:
        typ = RAW_TYPES[f.kind]
        src = F.col(f.raw) if f.raw in present else F.lit(None)
        cols.append(src.cast(typ).alias(f.raw))
    return df.select(*cols)


def normalise_values(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Missing tokens and NaN become null; integer text becomes bigint.

    Time text stays text here: it is compared as written by the dedup and
    parsed only for the rows that are kept.
    """
    cols = [F.col(SOURCE_FILE), file_month().alias(SOURCE_MONTH)]
    for f in spec.fields:
        c = F.col(f.raw)
        if f.kind == INT_TEXT:
            c = integer_from_text(c, f"{spec.service}.{f.raw}")
        elif f.kind == DOUBLE:
            c = double_or_null(c)
        elif f.kind in (TEXT, TIME):
            c = text_or_null(c)
        elif f.kind == INT:
            c = c.cast("bigint")
        cols.append(c.alias(f.raw))
    return df.select(*cols)


def monthly_modes(
    df: DataFrame, columns: Iterable[str], checked: Iterable[str] = ()
) -> DataFrame:
    """Most frequent present value of each column per source month.

    Ties go to the smallest value; a month with no present value gets null.
    ``mode`` aggregates partially on each task, so the shuffle carries one
    small map per task and month.

    The values of ``checked`` columns are counted in every row. One that can't be parsed
    then fails the job, even if a later filter would have removed its row unread.
    """
    parsed = sum((F.count(c) for c in checked), F.lit(0))
    return df.groupBy(SOURCE_MONTH).agg(
        *[F.when(parsed >= 0, F.mode(c, deterministic=True)).alias(c) for c in columns]
    )


def impute_monthly_mode(
    df: DataFrame, columns: Iterable[str], checked: Iterable[str] = ()
) -> DataFrame:
    """Fill missing values with the source month's most frequent value.

    The modes come from a partial aggregate over the same scan and are
    broadcast back: one row per file month, whose YYYY-MM key bounds the
    table's size (``MONTH_KEYS_BOUND``), so the trip rows never shuffle for
    the fill and no separate job runs first. ``checked`` is as in ``monthly_modes``.
    """
    columns = list(columns)
    if not columns:
        return df
    modes = monthly_modes(df, columns, checked).select(
        SOURCE_MONTH, *[F.col(c).alias(f"__mode_{c}") for c in columns]
    )
    filled = df.join(F.broadcast(modes), SOURCE_MONTH, "left")
    return filled.select(
        *[
            F.coalesce(F.col(c), F.col(f"__mode_{c}")).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def drop_repeated_rows(df: DataFrame, ignore: Iterable[str] = (SOURCE_FILE,)) -> DataFrame:
    """One row per distinct value of all columns but ``ignore``; nulls are equal.

    The ignored columns are removed. Equal rows collapse in the map-side
    partial aggregate, so a heavily repeated row never reaches one task
    whole.
    """
    ignore = set(ignore)
    return df.select(*[c for c in df.columns if c not in ignore]).distinct()


def drop_checked(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop columns that must exist; Spark itself ignores absent names."""
    columns = list(columns)
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"cannot drop absent columns {absent}")
    return df.drop(*columns)


def positive_filter(columns: Iterable[str]) -> Column:
    """True when every column is greater than 0; null and NaN fail.

    The plain comparison says no more, but reaches the Parquet scan.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0) & F.coalesce(double_or_null(F.col(c)) > 0, F.lit(False))
    return cond


def parse_times(df: DataFrame, spec: ServiceSpec) -> DataFrame:
    """Turn the two time columns into timestamp_ntz, strictly or leniently."""
    out = df
    for raw in (spec.pickup, spec.dropoff):
        parsed = (
            strict_time(F.col(raw), f"{spec.service}.{raw}")
            if spec.strict_times
            else lenient_time(F.col(raw))
        )
        out = out.withColumn(raw, parsed)
    return out


def conform_to_table(df: DataFrame, spec: ServiceSpec, year: int) -> DataFrame:
    """Rename to table columns, add the season, and order as the table."""
    cols = [
        F.col(f.raw).cast(spec.table_schema()[f.name].dataType).alias(f.name) for f in spec.kept
    ]
    cols.append(season_label(F.col(spec.pickup), F.col(spec.dropoff), year).alias(SEASON))
    cols.append(F.col(SOURCE_MONTH))
    return df.select(*cols)
