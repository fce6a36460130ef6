"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hackney.functions.labels import period_of_day, season_label, weekday_name, weekday_number
from hackney.functions.money import cents
from hackney.functions.values import MISSING_TOKENS, is_wall_clock_text, text_or_null

SETTINGS = settings(max_examples=4, deadline=None)

times = st.datetimes(min_value=dt.datetime(2018, 11, 1), max_value=dt.datetime(2020, 2, 1)).map(
    lambda t: t.replace(microsecond=0)
)


def season_of(p, d, year=2019):
    windows = [
        ("winter", dt.datetime(year - 1, 12, 1), dt.datetime(year, 3, 1)),
        ("spring", dt.datetime(year, 3, 1), dt.datetime(year, 6, 1)),
        ("summer", dt.datetime(year, 6, 1), dt.datetime(year, 9, 1)),
        ("autumn", dt.datetime(year, 9, 1), dt.datetime(year, 12, 1)),
        ("winter", dt.datetime(year, 12, 1), dt.datetime(year + 1, 1, 1)),
    ]
    if p is None or d is None:
        return "Unknown"
    for name, lo, hi in windows:
        if lo <= p < hi and lo <= d < hi:
            return name
    return "Unknown"


def period_of(t):
    if t is None:
        return "Evening"
    return "Night" if t.hour < 6 else "Morning" if t.hour < 12 else "Afternoon" if t.hour < 18 else "Evening"


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), times), st.one_of(st.none(), times)), min_size=40, max_size=80))
def test_calendar_labels(spark, pairs):
    df = spark.createDataFrame(
        [(p.strftime("%Y-%m-%d %H:%M:%S") if p else None, d.strftime("%Y-%m-%d %H:%M:%S") if d else None) for p, d in pairs],
        "p string, d string",
    ).select(F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d"))
    got = df.select(
        season_label("p", "d"), period_of_day("p"), weekday_name(weekday_number("p")), weekday_number("p")
    ).collect()
    for (p, d), (season, period, name, number) in zip(pairs, got):
        assert season == season_of(p, d)
        assert period == period_of(p)
        if p is None:
            assert number is None and name == "Saturday"
        else:
            assert number == p.isoweekday() % 7 + 1
            assert name == p.strftime("%A")


amounts = st.decimals(min_value=-10_000, max_value=10_000, places=4, allow_nan=False).map(float)


@SETTINGS
@given(st.lists(amounts, min_size=40, max_size=80))
def test_cents_round_half_away_from_zero(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "x double").select(cents("x")).collect()
    for v, (c,) in zip(values, got):
        expected = Decimal(repr(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert c == expected


texts = st.one_of(
    st.sampled_from(list(MISSING_TOKENS) + ["NaT", "  ", "2019/03/04 10:00", "2019-02-30 10:00:00", "2019-02-28 24:10:00"]),
    times.map(lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.text(max_size=12),
)


@SETTINGS
@given(st.lists(texts, min_size=40, max_size=80))
def test_time_text_and_missing_tokens(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "t string").select(
        is_wall_clock_text("t"), text_or_null("t")
    ).collect()
    for v, (valid, kept) in zip(values, got):
        try:
            dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
            ok = len(v) == 19
        except ValueError:
            ok = False
        assert bool(valid) == ok, v
        assert kept == (None if v in MISSING_TOKENS else v)


def test_interval_contained(spark):
    from hackney.functions.labels import interval_contained

    df = spark.createDataFrame(
        [("2019-02-28 23:59:59", "2019-03-01 00:00:00"), (None, "2019-03-02 00:00:00")],
        "p string, d string",
    ).select(F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d"))
    out = df.select(
        interval_contained("p", "d", dt.date(2019, 3, 1), dt.date(2019, 5, 31)),
        interval_contained("p", "d", dt.date(2018, 12, 1), dt.date(2019, 3, 1)),
    ).collect()
    assert [tuple(r) for r in out] == [(False, True), (None, False)]


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 10_000), st.integers(0, 20)),
        min_size=30,
        max_size=300,
        unique_by=lambda r: (r[0], r[1]),
    )
)
def test_two_stage_top_k_equals_a_full_sort(spark, rows):
    from hackney.operators.ranking import top_k_per_group

    df = spark.createDataFrame(rows, "g string, key int, score int")
    got = sorted(
        tuple(r)
        for r in top_k_per_group(df, ["g"], [F.desc("score"), F.asc("key")], 5, buckets=4)
        .select("g", "rank", "key")
        .collect()
    )
    expected = []
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:5]
        expected += [(g, i, r[1]) for i, r in enumerate(ranked, start=1)]
    assert got == sorted(expected)
