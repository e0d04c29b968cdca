"""Quality checks, the gate and twin detection against brute-force answers."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from stationlake.config import WarehouseSettings
from stationlake.operators import quality, twins
from stationlake.operators.star import dim_city

AS_OF = dt.datetime(2026, 4, 30, 20, 0)
FACT_SCHEMA = "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double, temperature_c double, ingested_at timestamp_ntz"


def _fact(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _report(spark, fact, checks):
    s = WarehouseSettings(as_of=AS_OF)
    tables = {
        "fact_hourly_air_quality": fact,
        "stations": spark.createDataFrame([("a",)], "city_id string"),
        "dim_city": spark.createDataFrame([("a", "a")], "city_id string, aqi_grid string"),
    }
    rows = quality.run_checks(tables, checks, s).orderBy("position").collect()
    return {r["check_name"]: (r["value"], r["passed"]) for r in rows}


def test_checks_on_an_empty_fact_fail_where_they_must(spark):
    got = _report(
        spark,
        _fact(spark, []),
        [quality.not_empty(), quality.fresh(), quality.coverage(), quality.null_rate(), quality.not_null()],
    )
    assert got["fact table is not empty"] == (1, False)
    assert got["data is fresh"] == (1, False)
    assert got["all cities reporting"] == (1, False)
    assert got["pm2_5 mostly populated"] == (1, False)
    assert got["no null keys"] == (0, True)


def test_boundaries_of_freshness_and_null_rate(spark):
    stale = AS_OF - dt.timedelta(hours=36)
    rows = [("a", AS_OF, None if i == 0 else 10.0, 1.0, 20.0, stale) for i in range(5)]
    got = _report(spark, _fact(spark, rows), [quality.fresh(), quality.null_rate()])
    # Exactly 36 hours old is not fresh; exactly 20% null is not "fewer than".
    assert got["data is fresh"] == (1, False)
    assert got["pm2_5 mostly populated"] == (1, False)


def test_range_checks_count_values_outside_inclusive_bounds(spark):
    rows = [
        ("a", AS_OF, v, 1.0, t, AS_OF)
        for v, t in [(0.0, -20.0), (2000.0, 60.0), (-1.0, -45.0), (2400.0, 85.0), (None, None)]
    ]
    got = _report(
        spark,
        _fact(spark, rows),
        [quality.in_range("pm", "pm2_5", 0, 2000), quality.in_range("t", "temperature_c", -20, 60)],
    )
    assert got == {"pm": (2, False), "t": (2, False)}


def test_key_checks_count_what_breaks_them(spark):
    hours = [AS_OF - dt.timedelta(hours=h) for h in range(3)]
    keys = [("a", hours[0])] * 3 + [("a", hours[1])] * 2 + [("a", hours[2]), (None, hours[0]), ("a", None), ("A", hours[0])]
    fact = _fact(spark, [(c, h, 1.0, 1.0, 20.0, AS_OF) for c, h in keys])
    got = _report(spark, fact, [quality.not_null(), quality.unique(), quality.references()])
    # Two station-hours come more than once; "A" and the null key are not registered.
    assert got == {"no null keys": (2, False), "grain is unique": (2, False), "referential integrity": (2, False)}


def test_clock_checks_count_rows_after_the_clock(spark):
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    tables = {
        "mart_latest_city": spark.createDataFrame([(AS_OF,), (AS_OF + hour,), (AS_OF + day,)], "observed_at timestamp_ntz"),
        "mart_daily_city": spark.createDataFrame([(AS_OF.date(),), ((AS_OF + day).date(),)], "date_key date"),
    }
    checks = [quality.latest_not_future(), quality.daily_not_future()]
    rows = quality.run_checks(tables, checks, WarehouseSettings(as_of=AS_OF)).orderBy("position").collect()
    assert [(r["value"], r["passed"]) for r in rows] == [(2, False), (1, False)]


@pytest.mark.parametrize(("recent", "passed"), [(5, False), (6, True)])
def test_coverage_needs_six_stations_within_48_hours(spark, recent, passed):
    stamps = [AS_OF - dt.timedelta(hours=47)] * recent + [AS_OF - dt.timedelta(hours=48)] * 3
    fact = _fact(spark, [(f"s{i}", t, 1.0, 1.0, 20.0, AS_OF) for i, t in enumerate(stamps)])
    assert _report(spark, fact, [quality.coverage()])["all cities reporting"] == (int(not passed), passed)


def test_gate_names_every_failed_error_and_ignores_warnings(spark):
    report = spark.createDataFrame(
        [
            (1, "first", "error", 1, False, ""),
            (2, "second", "warn", 3, False, ""),
            (3, "third", "error", 2, False, ""),
        ],
        "position int, check_name string, severity string, value bigint, passed boolean, note string",
    )
    with pytest.raises(quality.QualityGateError) as err:
        quality.enforce(report)
    assert err.value.failed == ["first (value 1)", "third (value 2)"]
    warn_only = report.where("severity = 'warn'")
    assert [r["check_name"] for r in quality.enforce(warn_only)] == ["second"]


def _brute_pairs(rows, cells):
    by_station = {}
    for c, h, pm, aqi in rows:
        by_station.setdefault(c, {})[h] = (pm, aqi)
    out = {}
    for a, b in itertools.combinations(sorted(by_station), 2):
        if cells[a] == cells[b]:
            continue
        shared = set(by_station[a]) & set(by_station[b])
        if not shared:
            continue
        equal = sum(by_station[a][h] == by_station[b][h] for h in shared)
        out[(a, b)] = (len(shared), equal)
    return out


def test_blocked_pairs_equal_the_all_pairs_definition(spark):
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    stations = [f"s{i:02d}" for i in range(8)]
    cells = {s: s for s in stations}
    cells["s01"] = cells["s00"] = "shared"
    rows = []
    series = {}
    for s in stations:
        hours = sorted(rng.sample(range(400), 150))
        for h in hours:
            series[(s, h)] = (rng.choice([None, 1.0, 2.0]), rng.choice([None, 5.0]))
    # s05 copies s04 on the hours they share, with different coverage.
    for (s, h), v in list(series.items()):
        if s == "s04" and ("s05", h) in series:
            series[("s05", h)] = v
    for (s, h), (pm, aqi) in series.items():
        rows.append((s, base + dt.timedelta(hours=h), pm, aqi))
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    dims = spark.createDataFrame(list(cells.items()), "city_id string, aqi_grid string")
    got = {
        (r["city_id_a"], r["city_id_b"]): (r["shared_hours"], r["equal_hours"])
        for r in twins.aligned_pairs(fact, dims).collect()
    }
    want = _brute_pairs([(s, h, pm, aqi) for (s, h), (pm, aqi) in series.items()], cells)
    assert got == want
    twin_rows = {(r["city_id_a"], r["city_id_b"]) for r in twins.undeclared_twins(fact, dims).collect()}
    assert ("s04", "s05") in twin_rows
    assert twin_rows == {k for k, (sh, eq) in want.items() if sh == eq}


def test_twin_cases_from_the_definition(spark):
    t = [dt.datetime(2026, 1, 1, h) for h in range(4)]
    rows = [
        # x and y agree on both shared hours and differ in coverage: twins.
        ("x", t[0], 1.0, 2.0), ("x", t[1], None, None), ("x", t[2], 3.0, 3.0),
        ("y", t[0], 1.0, 2.0), ("y", t[1], None, None), ("y", t[3], 9.0, 9.0),
        # z differs from x on one shared hour: not twins.
        ("z", t[0], 1.0, 2.0), ("z", t[1], 0.0, None),
        # w shares no hour with anyone.
        ("w", dt.datetime(2027, 1, 1), 1.0, 2.0),
    ]
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    dims = spark.createDataFrame([(c, c) for c in "wxyz"], "city_id string, aqi_grid string")
    got = {(r["city_id_a"], r["city_id_b"]): r["shared_hours"] for r in twins.undeclared_twins(fact, dims).collect()}
    assert got == {("x", "y"): 2}


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_twin_groups_equal_union_find(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(s, t0, 1.0, 1.0) for s in ("a", "b")] + [("c", t0, 2.0, 2.0), ("d", t0, 3.0, 3.0)]
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    reg = spark.createDataFrame(
        [(c, c.upper(), "G", 0.0, 0.0, 1, g) for c, g in [("a", None), ("b", None), ("c", "k"), ("d", "k"), ("e", None)]],
        "city_id string, name string, governorate string, lat double, lon double, population bigint, aqi_grid string",
    )
    got = {r["city_id"]: (r["group_id"], r["group_size"]) for r in twins.twin_groups(fact, dim_city(reg)).collect()}
    want = _components(list("abcde"), [("a", "b"), ("c", "d")])
    assert got == want


def test_twins_share_every_hour_of_their_readings(spark):
    base = dt.datetime(2026, 1, 1)
    rows = []
    for h in range(200):
        v = float(h % 17)
        rows += [("p", base + dt.timedelta(hours=h), v, v), ("q", base + dt.timedelta(hours=h), v, v)]
        rows.append(("r", base + dt.timedelta(hours=h), v + 1, v))
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    dims = spark.createDataFrame([(c, c) for c in "pqr"], "city_id string, aqi_grid string")
    got = twins.approx_undeclared_twins(fact, dims).collect()
    assert [(r["city_id_a"], r["city_id_b"], r["est_similarity"]) for r in got] == [("p", "q", 1.0)]


def test_twins_from_equal_values_are_those_of_all_pairs(spark):
    rng, base = random.Random(8), dt.datetime(2026, 1, 1)
    hours = range(400)
    value = {h: (rng.randint(0, 30) / 10, float(rng.randint(0, 9))) for h in hours}
    series = {
        "old": value,
        "new": {h: value[h] for h in hours if h >= 360},  # shares a tenth of the hours
        "gaps": {h: value[h] for h in hours if rng.random() < 0.5},
        "near": value | {77: (99.0, 9.0)},
        "dead1": {h: (None, None) for h in hours},
        "dead2": {h: (None, None) for h in hours if h % 3},
    }
    for i in range(12):  # all are silent at once for a while
        own = {h: (rng.randint(0, 30) / 10, float(rng.randint(0, 9))) for h in hours if rng.random() < 0.9 or i % 2}
        series[f"s{i:02}"] = own | {h: (None, None) for h in range(64, 140)}
    series["late"] = {h: (None, None) for h in range(100, 130)}  # shares only silent hours with these
    rows = [(s, base + dt.timedelta(hours=h), *v) for s, held in series.items() for h, v in held.items()]
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    dims = spark.createDataFrame([(c, c) for c in series], "city_id string, aqi_grid string")
    want = {}
    for a, b in itertools.combinations(sorted(series), 2):
        shared = series[a].keys() & series[b].keys()
        if shared and all(series[a][h] == series[b][h] for h in shared):
            want[a, b] = len(shared)
    assert want["new", "old"] == 40 and ("late", "s00") in want
    got = twins.approx_undeclared_twins(fact, dims).collect()
    assert {(r["city_id_a"], r["city_id_b"]): r["shared_hours"] for r in got} == want and len(got) == len(want)


def test_unrelated_stations_with_gaps_are_hardly_compared(spark):
    rng, base = random.Random(2), dt.datetime(2026, 1, 1)
    rows = []
    for i in range(80):
        for h in range(60 * 24):
            if rng.random() > 0.03 and not 200 <= h < 300:  # no fetch brought these hours
                rows.append((f"s{i:02}", base + dt.timedelta(hours=h), rng.randint(0, 200) / 10, float(rng.randint(0, 9))))
    fact = spark.createDataFrame(rows, "city_id string, observed_at timestamp_ntz, pm2_5 double, us_aqi double")
    dims = spark.createDataFrame([(f"s{i:02}", f"s{i:02}") for i in range(80)], "city_id string, aqi_grid string")
    blocks = twins.station_blocks(twins.station_cells(fact, dims))
    assert twins.twin_candidates(blocks).count() < 30  # of 3160 pairs
