"""Spells, weather-adjusted means and repeatable releases. The readings are made up."""

from __future__ import annotations

import gzip
import hashlib
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from stationlake.operators import exposure
from tests.helpers import  stations

START = datetime(2026, 1, 30)
WEATHER_SCHEMA = "city_id string, observed_at timestamp_ntz, pm2_5 double, temperature_c double, humidity_pct double, wind_speed_kmh double"


def test_spells_end_at_healthy_and_at_missing_hours(spark):
    towns = stations(spark, [("a", "A", "N", 5, "x"), ("b", "B", "N", None, "x"), ("c", "C", "N", 7, "")])
    aqi = {"a": {0: 151.0, 1: 150.0, 2: 200.0, 5: 160.0}, "b": {1: 170.0, 2: None, 3: 100.0, 6: 300.0}, "c": {0: 151.0}}
    rows = [(c, START + timedelta(hours=h), v) for c, hours in aqi.items() for h, v in hours.items()]
    observed = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, us_aqi double")
    got = {tuple(r) for r in exposure.unhealthy_spells(observed, towns).collect()}
    assert got == {
        ("x", START, 3, 200.0, 5),
        ("x", START + timedelta(hours=5), 2, 300.0, 5),
        ("c", START, 1, 151.0, 7),
    }
    assert exposure.unhealthy_spells(observed.limit(0), towns).count() == 0


def test_adjusted_means_equal_a_fit_over_all_hours(spark):
    rng = np.random.default_rng(4)
    hours = [START + timedelta(hours=h) for h in range(120)]
    rows, expected = [], {}
    for city in ("free", "dependent", "constant", "short"):
        n = 2 if city == "short" else len(hours)
        weather = rng.normal(20, 5, (n, 3))
        if city == "dependent":
            weather[:, 2] = 2 * weather[:, 0] + 3
        if city == "constant":
            weather[:, 1] = 40.1
        pm = 60 + weather @ [1.5, -0.5, -1.0] + rng.normal(0, 3, n)
        design = np.column_stack([np.ones(n), weather])
        adjusted = pm - design @ np.linalg.lstsq(design, pm, rcond=1e-10)[0] + pm.mean()
        months = np.array([h.strftime("%Y-%m") for h in hours[:n]])
        for m in np.unique(months):
            expected[city, m] = ((months == m).sum(), pm[months == m].mean(), adjusted[months == m].mean())
        rows += [(city, h, float(p), *map(float, w)) for h, p, w in zip(hours, pm, weather)]
    rows += [("free", hours[-1] + timedelta(hours=1), 2001.0, 1.0, 1.0, 1.0), ("none", START, 5.0, 1.0, None, 1.0)]
    got = exposure.weather_adjusted_trend(spark.createDataFrame(rows, WEATHER_SCHEMA)).collect()
    assert {(r["city_id"], r["month"]) for r in got} == set(expected)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(expected[r["city_id"], r["month"]], abs=1e-6)
