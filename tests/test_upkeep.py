"""Refreshes of a stored warehouse, estimates, gaps and quarantine, on small made-up readings."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.operators import history, quarantine, repair
from stationlake.plans import refresh
from stationlake.plans.warehouse import build_warehouse
from tests.compare import normalise
from tests.helpers import raw_rows, reading, stations

NOW = datetime(2026, 3, 2, 12)
TOWNS = [("a", "Aton", "North", 5_000_000, None), ("b", "Bton", "South", None, "a"), ("c", "Cton", "South", 10, "")]


def hourly(city, day, hours, stamp, value):
    return [
        reading(city, f"{day}T{h:02d}:00", stamp, pm2_5=value + h, us_aqi=50 + h, temperature_2m=20.5)
        for h in hours
    ]


FIRST = (
    hourly("a", "2026-02-27", range(24), "2026-02-28T01:00:00+00:00", 10)
    + hourly("a", "2026-03-01", range(24), "2026-03-01T20:00:00+00:00", 12.25)
    + hourly("b", "2026-03-01", range(20), "2026-03-01T20:00:00+00:00", 30)
    + hourly("b", "2026-03-02", range(24), None, 31)
)
LATER = (
    hourly("a", "2026-03-01", range(22, 24), "2026-03-02T02:00:00+00:00", 90)
    + hourly("a", "2026-03-02", range(4), "2026-03-02T02:00:00+00:00", 14)
    + hourly("b", "2026-03-01", range(3), "2026-03-01T20:00:00+00:00", 77)  # as old as the stored ones
    + hourly("b", "2026-03-02", range(2), "2026-03-02T02:00:00+00:00", 55)
    + hourly("x", "2026-03-01", range(2), "2026-03-02T02:00:00+00:00", 1)  # not registered
)


def files(root):
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def same_tables(spark, root, rows, towns, settings, tied=()):
    """The stored tables equal those built at once from the rows that should have won."""
    fresh = build_warehouse(raw_rows(spark, rows), towns, settings)
    for name, table in fresh.tables().items():
        stored = refresh.read_stored(spark, root, name).select(*table.columns)
        assert normalise(map(tuple, stored.collect())) == normalise(map(tuple, table.collect())), name


def test_refresh_equals_a_rebuild_and_leaves_other_dates_alone(spark, tmp_path):
    root, settings, towns = str(tmp_path / "w"), WarehouseSettings(NOW), stations(spark, TOWNS)
    refresh.store_warehouse(spark, raw_rows(spark, FIRST), towns, settings, root)
    same_tables(spark, root, FIRST, towns, settings)
    old = files(root)
    new = raw_rows(spark, LATER)
    changes = refresh.refresh_warehouse(spark, new, towns, settings, root).collect()
    got = {(r.city_id, r.observed_at.day, r.observed_at.hour): (r.change, r.pm2_5_before, r.pm2_5_after) for r in changes}
    assert got[("a", 1, 22)] == ("replaced", 34.25, 112.0)
    assert got[("a", 2, 0)] == ("added", None, 14.0)
    assert got[("b", 2, 1)] == ("replaced", 32.0, 56.0)
    assert len(got) == len(changes) == 8
    won = [r for r in LATER if r["ingested_at"] > "2026-03-02"]
    same_tables(spark, root, FIRST + won, towns, settings)
    unchanged = {p: t for p, t in old.items() if "2026-02-27" in p or "month=2026-02" in p}
    assert len(unchanged) >= 4 and unchanged.items() <= files(root).items()

    before = files(root)
    assert refresh.refresh_warehouse(spark, new, towns, settings, root).collect() == []
    assert files(root) == before


def test_refresh_counts_forecasts_once_their_hour_has_passed(spark, tmp_path):
    root, towns = str(tmp_path / "w"), stations(spark, TOWNS)
    refresh.store_warehouse(spark, raw_rows(spark, FIRST), towns, WarehouseSettings(NOW), root)
    later = WarehouseSettings(datetime(2026, 3, 2, 18))
    assert refresh.refresh_warehouse(spark, raw_rows(spark, FIRST[:1]), towns, later, root).collect() == []
    same_tables(spark, root, FIRST, towns, later)


def test_refresh_follows_the_registry(spark, tmp_path):
    root, settings = str(tmp_path / "w"), WarehouseSettings(NOW)
    refresh.store_warehouse(spark, raw_rows(spark, FIRST), stations(spark, TOWNS[:1]), settings, root)
    towns = stations(spark, [("b", "Renamed", "South", None, None), TOWNS[2]])
    refresh.refresh_warehouse(spark, raw_rows(spark, LATER[:2]), towns, settings, root)
    same_tables(spark, root, FIRST + LATER[:2], towns, settings)


def test_gaps_are_planned_as_requests(spark):
    towns = stations(spark, TOWNS)
    raw = raw_rows(spark, hourly("a", "2026-03-01", range(24), None, 1) + hourly("b", "2026-03-02", range(5), None, 1))
    fetched = raw_rows(spark, hourly("b", "2026-03-01", range(24), None, 1) * 2).select(
        "city_id", F.col("observed_at").cast("timestamp_ntz").alias("observed_at")
    )
    gaps = repair.find_gaps(raw, fetched, towns, datetime(2026, 3, 2, 4), reach_days=1)
    got = {r.city_id: tuple(r)[1:] for r in gaps.collect()}
    assert got == {
        "a": (5, 0, 5, datetime(2026, 3, 2, 0), 0),
        "b": (24, 24, 0, None, None),
        "c": (29, 0, 29, datetime(2026, 3, 1, 0), 1),
    }
    plan = {(r.city_id, r.feed): r.past_days for r in repair.backfill_requests(gaps, towns).collect()}
    assert plan == {("a", "air"): 0, ("a", "weather"): 0, ("c", "air"): 1, ("c", "weather"): 1}


def test_every_row_is_accepted_or_quarantined(spark, tmp_path):
    rows = [
        reading("a", "2026-03-01T00:00", pm2_5=2000, temperature_2m=-20),
        reading("a", "2026-03-01T00:00", pm2_5=2000.5, temperature_2m=61),
        reading(None, "2026-03-01T00:00", pm2_5=-1),
        reading("A", None, pm2_5="n/a"),
    ]
    raw = raw_rows(spark, rows + rows[:2])
    accepted, held = quarantine.split_rows(raw, stations(spark, TOWNS), WarehouseSettings(NOW), str(tmp_path / "q"))
    assert accepted.columns == raw.columns and accepted.count() == 2
    assert sorted(r.reasons for r in held.collect()) == [
        "no null keys, pm2_5 within plausible range",
        "no null keys, referential integrity",
        "pm2_5 within plausible range, temperature within plausible range",
        "pm2_5 within plausible range, temperature within plausible range",
    ]


def test_past_checks_parse_a_stamp_once_to_filter_and_once_to_compare(spark):
    raw = raw_rows(spark, [reading("a", "2026-04-01T00:00")])
    moments = datetime(2026, 4, 1), datetime(2026, 4, 2)
    found = history.gate_history(raw, raw.select("city_id"), *moments, WarehouseSettings(moments[1]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("unparseable ingested_at") == 2
