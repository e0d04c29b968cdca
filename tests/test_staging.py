"""Typing and latest-version rules on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stationlake.functions.columns import decimal_number, minute_timestamp, second_timestamp_utc
from stationlake.operators.staging import (
    forecast_replacements,
    joined_texts,
    latest_readings,
    separate_texts,
    type_readings,
    unparsed_measures,
    version_counts,
)
from tests.helpers import raw_rows, reading


def test_decimal_number_accepts_only_finite_decimals(spark):
    cases = [
        ("41.3", 41.3),
        ("41.300000000001", 41.300000000001),
        ("-2.5", -2.5),
        ("+3", 3.0),
        ("1e3", 1000.0),
        ("2.5E-1", 0.25),
        ("n/a", None),
        ("1d", None),
        ("NaN", None),
        ("Infinity", None),
        ("-", None),
        ("null", None),
        ("", None),
        (" 12", None),
        ("12\n", None),
        ("1e999", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(decimal_number("t")).collect()]
    assert got == [v for _, v in cases]


def test_timestamps_parse_strictly(spark):
    df = spark.createDataFrame(
        [("2025-10-16T05:00", "2025-11-15T00:10:09+00:00"), (None, None), ("2025-10-16T05:00", "2025-11-15T00:10:09Z")],
        "o string, i string",
    )
    rows = df.select(minute_timestamp("o"), second_timestamp_utc("i")).collect()
    assert rows[0][0] == dt.datetime(2025, 10, 16, 5, 0)
    assert rows[0][1] == dt.datetime(2025, 11, 15, 0, 10, 9)
    assert rows[1][0] is None and rows[1][1] is None
    assert rows[2][1] == dt.datetime(2025, 11, 15, 0, 10, 9)


@pytest.mark.parametrize(
    "observed,ingested",
    [
        ("2025-13-01T00:00", "2025-11-15T00:10:09+00:00"),
        ("2025-10-16 05:00", "2025-11-15T00:10:09+00:00"),
        ("2025-10-16T05:00", "2025-11-15T00:10:09+02:00"),
        ("2025-10-16T05:00", "yesterday"),
    ],
)
def test_unparseable_timestamp_fails_the_job(spark, observed, ingested):
    raw = raw_rows(spark, [reading("a", observed, ingested, pm2_5=1)])
    with pytest.raises(Exception, match="unparseable"):
        type_readings(raw).collect()


def test_rows_without_key_are_dropped_and_weather_renamed(spark):
    raw = raw_rows(
        spark,
        [
            reading("a", "2026-01-01T00:00", temperature_2m="20.5", relative_humidity_2m="40", wind_speed_10m="n/a"),
            reading(None, "2026-01-01T00:00", pm2_5=1),
            reading("a", None, pm2_5=1),
        ],
    )
    typed = type_readings(raw)
    assert typed.columns[-3:] == ["temperature_c", "humidity_pct", "wind_speed_kmh"]
    rows = typed.collect()
    assert len(rows) == 1
    assert (rows[0]["temperature_c"], rows[0]["humidity_pct"], rows[0]["wind_speed_kmh"]) == (20.5, 40.0, None)


def test_latest_version_takes_the_whole_newest_row(spark):
    raw = raw_rows(
        spark,
        [
            # A newer null replaces an older value.
            reading("a", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5=10, us_aqi=40),
            reading("a", "2026-01-01T00:00", "2026-01-02T06:00:00+00:00", pm2_5=None, us_aqi=41),
            # A null stamp loses to any stamp.
            reading("b", "2026-01-01T00:00", None, pm2_5=99),
            reading("b", "2026-01-01T00:00", "2025-01-01T00:00:00+00:00", pm2_5=5),
            # Exact repeats collapse to one row.
            reading("c", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5=7),
            reading("c", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5=7),
            # Junk spellings of the same null make equal rows.
            reading("d", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5="NaN"),
            reading("d", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5="n/a"),
        ],
    )
    got = {r["city_id"]: r for r in latest_readings(raw).collect()}
    assert got["a"]["pm2_5"] is None and got["a"]["us_aqi"] == 41.0
    assert got["b"]["pm2_5"] == 5.0
    assert got["c"]["pm2_5"] == 7.0
    assert got["d"]["pm2_5"] is None
    assert len(got) == 4


def test_latest_version_tie_is_stable_across_partitionings(spark):
    rows = [
        reading("a", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5=v, us_aqi=100 - v)
        for v in range(10)
    ]
    raw = raw_rows(spark, rows)
    one = latest_readings(raw).collect()
    other = latest_readings(raw.repartition(5).orderBy(F.rand(3))).collect()
    assert one == other and len(one) == 1


def test_registry_and_clock_filters_match_filtering_afterwards(spark):
    raw = raw_rows(
        spark,
        [
            reading("a", "2026-04-30T20:00", pm2_5=1),
            reading("a", "2026-04-30T21:00", pm2_5=2),
            reading("x", "2026-04-30T19:00", pm2_5=3),
        ],
    )
    known = spark.createDataFrame([("a",)], "city_id string")
    until = dt.datetime(2026, 4, 30, 20, 0)
    got = latest_readings(raw, known, observed_until=until).collect()
    assert [(r["city_id"], r["pm2_5"]) for r in got] == [("a", 1.0)]


def test_version_counts_and_unparsed_report(spark):
    raw = raw_rows(
        spark,
        [
            reading("a", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5="1d"),
            reading("a", "2026-01-01T00:00", "2026-01-01T06:00:00+00:00", pm2_5="1d"),
            reading("a", "2026-01-01T00:00", None, pm2_5="NaN"),
            reading("b", "2026-01-01T00:00", pm2_5="4"),
        ],
    )
    vc = version_counts(raw).collect()
    assert [(r["city_id"], r["versions"], r["distinct_ingests"]) for r in vc] == [("a", 3, 1)]
    rep = {r["column_name"]: r for r in unparsed_measures(raw).collect()}
    assert (rep["pm2_5"]["unparsed_values"], rep["pm2_5"]["distinct_unparsed"]) == (3, 2)
    assert rep["pm2_5"]["null_values"] == 0 and rep["pm10"]["null_values"] == 4


def test_forecast_replacements_pair_the_newest_forecast_with_the_observation(spark):
    raw = raw_rows(
        spark,
        [
            reading("a", "2026-04-30T10:00", "2026-04-29T06:00:00+00:00", pm2_5=10),
            reading("a", "2026-04-30T10:00", "2026-04-30T06:00:00+00:00", pm2_5=12),
            reading("a", "2026-04-30T10:00", "2026-04-30T12:00:00+00:00", pm2_5=15.5),
            # Only forecasts so far: not replaced.
            reading("a", "2026-04-30T23:00", "2026-04-30T12:00:00+00:00", pm2_5=3),
            # Only observations: nothing to compare.
            reading("a", "2026-04-29T01:00", "2026-04-30T12:00:00+00:00", pm2_5=4),
        ],
    )
    rows = forecast_replacements(raw).collect()
    assert [(r["forecast_pm2_5"], r["observed_pm2_5"], r["pm2_5_change"]) for r in rows] == [(12.0, 15.5, 3.5)]
    assert rows[0]["forecast_ingested_at"] == dt.datetime(2026, 4, 30, 6)


def test_joined_texts_sort_as_their_columns_and_come_back(spark):
    # Made-up texts, with the characters that joining uses itself.
    some = [None, "", "1", "10", "1\x00", "1\x00\xff", "\x01", "\x02", "2.5", "é"]
    rows = [(a, b) for a in some for b in some]
    df = spark.createDataFrame(rows, "a string, b string").withColumn("_texts", joined_texts(["a", "b"]))
    by_text = [(r.a, r.b) for r in df.orderBy("_texts").collect()]
    assert by_text == [(r.a, r.b) for r in df.orderBy("a", "b").collect()]
    back = separate_texts(df.select("_texts"), ["a", "b"]).collect()
    assert Counter((r.a, r.b) for r in back) == Counter(rows)


def test_versions_are_shuffled_with_one_text_for_all_measures(spark):
    plan = latest_readings(raw_rows(spark, [reading("a", "2026-04-01T00:00")]))._jdf.queryExecution().executedPlan().toString()
    sort = next(line for line in plan.splitlines() if " Sort [" in line)
    assert "_texts" in sort and "pm2_5" not in sort


def test_older_forecasts_are_dropped_before_the_shuffle(spark):
    found = forecast_replacements(raw_rows(spark, [reading("a", "2026-04-01T00:00")]))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 4 and "Aggregate" not in plan
