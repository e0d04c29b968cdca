"""Dimensions, fact columns, marts and cell figures on hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.functions.columns import aqi_category, local_hour, stable_mean
from stationlake.operators import cells, marts, star
from stationlake.operators.staging import latest_readings
from stationlake.plans import queries
from stationlake.plans.warehouse import readings_fact
from tests.helpers import raw_rows, reading, stations

AS_OF = dt.datetime(2026, 4, 30, 20, 0)


def test_size_bands_at_the_edges(spark):
    reg = stations(
        spark,
        [
            ("a", "A", "G", 999_999, None),
            ("b", "B", "G", 1_000_000, ""),
            ("c", "C", "G", 3_999_999, "cell1"),
            ("d", "D", "G", 4_000_000, None),
            ("e", "E", "G", None, None),
        ],
    )
    got = {r["city_id"]: (r["size_band"], r["aqi_grid"]) for r in star.dim_city(reg).collect()}
    assert got == {
        "a": ("mid", "a"),
        "b": ("large", ""),
        "c": ("large", "cell1"),
        "d": ("mega", "d"),
        "e": ("mid", "e"),
    }


def test_date_spine_fills_gaps_and_flags_friday_saturday(spark):
    typed = spark.createDataFrame(
        [(dt.datetime(2026, 8, 27, 5),), (dt.datetime(2026, 8, 30, 23),)], "observed_at timestamp_ntz"
    )
    rows = star.dim_date(typed).orderBy("date_key").collect()
    assert [r["date_key"] for r in rows] == [dt.date(2026, 8, d) for d in (27, 28, 29, 30)]
    assert [r["is_weekend"] for r in rows] == [False, True, True, False]
    assert rows[1]["day_name"] == "Friday" and rows[0]["year_month"] == "2026-08"


def test_local_hour_follows_daylight_saving(spark):
    times = [
        dt.datetime(2026, 8, 29, 14),
        dt.datetime(2026, 1, 15, 14),
        dt.datetime(2026, 4, 23, 21),
        dt.datetime(2026, 4, 23, 22),
        dt.datetime(2026, 10, 29, 20),
        dt.datetime(2026, 10, 29, 21),
    ]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    got = [r[0] for r in df.select(local_hour("ts", "Africa/Cairo")).collect()]
    assert got == [17, 16, 23, 1, 23, 23]


def test_aqi_categories_bounds_are_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in (50.0, 50.1, 300.0, 300.1, None)], "a double")
    got = [r[0] for r in df.select(aqi_category("a")).collect()]
    assert got == ["Good", "Moderate", "Very unhealthy", "Hazardous", None]


def test_stable_mean_is_exact_and_order_free(spark):
    df = spark.createDataFrame([("g", 1.00), ("g", 1.01), ("n", None)], "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(stable_mean("v", 2).alias("m")).collect()}
    # 1.005 is just below the half in binary, so it rounds down.
    assert got == {"g": 1.0, "n": None}
    many = spark.createDataFrame([(0.1 * (i % 7),) for i in range(500)], "v double")
    a = many.agg(stable_mean("v", 2)).collect()[0][0]
    b = many.orderBy(F.rand(5)).repartition(7).agg(stable_mean("v", 2)).collect()[0][0]
    assert a == b


def _warehouse_input(spark):
    reg = stations(
        spark,
        [
            ("a", "Alpha", "North", 5_000_000, "shared"),
            ("b", "Beta", "North", 100, "shared"),
            ("c", "Gamma", "South", 2_000_000, None),
        ],
    )
    raw = raw_rows(
        spark,
        [
            reading("a", "2026-04-30T19:00", pm2_5=15, us_aqi=80),
            reading("a", "2026-04-30T20:00", pm2_5=16, us_aqi=60),
            reading("a", "2026-04-30T21:00", pm2_5=99, us_aqi=300),
            reading("b", "2026-04-30T20:00", pm2_5=None, us_aqi=None),
            reading("c", "2026-04-29T05:00", pm2_5=30, us_aqi=100),
            reading("c", "2026-04-30T23:00", pm2_5=1, us_aqi=1),
            reading("zz", "2026-04-30T10:00", pm2_5=1, us_aqi=1),
        ],
    )
    return raw, reg


def test_marts_keep_observed_hours_and_latest_rows(spark):
    raw, reg = _warehouse_input(spark)
    settings = WarehouseSettings(as_of=AS_OF)
    fact = readings_fact(raw, reg, settings)
    dims = star.dim_city(reg)
    daily = {(r["city_id"], r["date_key"]): r for r in marts.mart_daily_city(fact, dims, AS_OF).collect()}
    a = daily[("a", dt.date(2026, 4, 30))]
    # The guideline hour at exactly 15.0 is not above it; the hour equal to as_of is kept.
    assert (a["hours_observed"], a["hours_above_who"], a["max_pm2_5"], a["avg_pm2_5"]) == (2, 1, 16.0, 15.5)
    assert ("zz", dt.date(2026, 4, 30)) not in daily
    latest = {r["city_id"]: r for r in marts.mart_latest_city(fact, dims, AS_OF).collect()}
    assert latest["a"]["observed_at"] == AS_OF and latest["a"]["aqi_category"] == "Moderate"
    # A newest row with null readings still wins.
    assert latest["b"]["observed_at"] == AS_OF and latest["b"]["us_aqi"] is None
    assert latest["c"]["observed_at"] == dt.datetime(2026, 4, 29, 5)
    health = marts.mart_warehouse_health(fact, AS_OF).collect()[0]
    assert (health["fact_rows"], health["cities"]) == (6, 3)
    assert health["latest_observation"] == dt.datetime(2026, 4, 30, 23)


def test_health_of_an_empty_fact_is_one_row(spark):
    raw, reg = _warehouse_input(spark)
    fact = readings_fact(raw.where("false"), reg, WarehouseSettings(as_of=AS_OF))
    row = marts.mart_warehouse_health(fact, AS_OF).collect()
    assert len(row) == 1 and row[0]["fact_rows"] == 0 and row[0]["cities"] == 0
    assert row[0]["earliest_observation"] is None and row[0]["built_at"] == AS_OF


def test_cell_mean_counts_a_shared_cell_once(spark):
    latest = spark.createDataFrame(
        [("a", "A", "shared", 80.0), ("b", "B", "shared", 60.0), ("c", "C", "c", 100.0), ("d", "D", "d", None)],
        "city_id string, city_name string, aqi_grid string, us_aqi double",
    )
    row = cells.cell_mean(latest).collect()[0]
    assert (row["mean_aqi"], row["cells"]) == (80.0, 2)
    shared = {r["city_id"]: (r["stations_in_cell"], r["shared"]) for r in cells.shared_cells(latest).collect()}
    assert shared["a"] == (2, True) and shared["c"] == (1, False)
    worst = cells.worst_station(latest).collect()
    assert [(w["city_id"], w["aqi_rounded"]) for w in worst] == [("c", 100)]


def test_cell_labels_with_an_empty_declared_cell(spark):
    latest = spark.createDataFrame(
        [("a", "Zeta", "g1"), ("b", "Alpha", "g1"), ("c", "Empty", "")],
        "city_id string, city_name string, aqi_grid string",
    )
    got = {r["cell"]: r["label"] for r in cells.cell_labels(latest).collect()}
    assert got == {"g1": "Alpha / Zeta", "c": "Empty", "Empty": "Empty"}
    ords = {r["cell"]: (r["ordinal"], r["palette_index"]) for r in cells.cell_ordinals(cells.cell_labels(latest)).collect()}
    # Equal labels fall back to the cell's code points: "E" sorts before "c".
    assert ords == {"g1": (0, 0), "Empty": (1, 1), "c": (2, 2)}


def test_trend_and_profile_densify_per_cell(spark):
    feed = spark.createDataFrame(
        [("B", "g", "2026-04-29", 2.0), ("A", "g", "2026-04-29", None), ("C", "c", "2026-04-30", 3.0)],
        "city_name string, aqi_grid string, date_key string, avg_pm2_5 double",
    )
    got = {(r["cell"], r["date_key"]): r["avg_pm2_5"] for r in cells.cell_trend(feed).collect()}
    # The first name represents the cell even when its value is null.
    assert got == {("g", "2026-04-29"): None, ("g", "2026-04-30"): None, ("c", "2026-04-29"): None, ("c", "2026-04-30"): 3.0}
    wide = {r["cell"]: r.asDict() for r in cells.cell_trend_wide(cells.cell_trend(feed)).collect()}
    assert wide["c"] == {"cell": "c", "2026-04-29": None, "2026-04-30": 3.0}
    assert wide["g"] == {"cell": "g", "2026-04-29": None, "2026-04-30": None}
    prof = spark.createDataFrame([("A", "", 5, 1.5)], "city_name string, aqi_grid string, hour_of_day_local bigint, avg_pm2_5 double")
    rows = cells.cell_profile(prof).collect()
    assert len(rows) == 24 and {r["cell"] for r in rows} == {"A"}
    assert [r["avg_pm2_5"] for r in rows if r["hour_of_day_local"] == 5] == [1.5]


def test_staged_rows_are_whole_for_each_key(spark):
    raw, _ = _warehouse_input(spark)
    staged = latest_readings(raw)
    assert staged.count() == staged.select("city_id", "observed_at").distinct().count() == 7


def test_headline_figures_stage_the_readings_once(spark, tmp_path):
    folder = str(tmp_path)
    raw = raw_rows(spark, [reading("a", "2026-04-01T00:00", us_aqi=50)])
    raw.write.parquet(f"{folder}/raw_readings.parquet")
    stations(spark, [("a", "Aton", "North", 10, None)]).write.parquet(f"{folder}/stations.parquet")
    found = queries.headline_kpis(spark, folder)
    assert "ingested_at: " not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first().asDict() == {
        "fact_rows": 1, "stations": 1, "worst_city_name": "Aton", "worst_aqi": 50, "mean_aqi": 50, "cells": 1,
    }
