"""Micro-batch folding: late rows, replays and pairing of payload requests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from stationlake.config import WarehouseSettings
from stationlake.streaming import upserts
from tests.helpers import raw_rows, reading, stations

AS_OF = dt.datetime(2026, 4, 30, 20, 0)


def _tables():
    return upserts.StreamTables(tempfile.mkdtemp(prefix="stream-tables-"))


def _state(spark, tables):
    staged = {(r["city_id"], r["observed_at"].hour): (r["pm2_5"], r["ingested_at"]) for r in upserts.current_staged(spark, tables).collect()}
    daily = {(r["city_id"], r["date_key"]): (r["hours_observed"], r["avg_pm2_5"]) for r in upserts.current_daily(spark, tables).collect()}
    latest = {r["city_id"]: (r["observed_at"].hour, r["pm2_5"]) for r in upserts.current_latest(spark, tables).collect()}
    return staged, daily, latest


def test_late_versions_replays_and_newer_nulls(spark):
    settings = WarehouseSettings(as_of=AS_OF)
    reg = stations(spark, [("a", "A", "G", 1, None)])
    tables = _tables()
    t1, t2, t0 = "2026-04-30T12:00:00+00:00", "2026-04-30T18:00:00+00:00", "2026-04-29T00:00:00+00:00"
    first = raw_rows(spark, [reading("a", "2026-04-30T10:00", t1, pm2_5=10), reading("a", "2026-04-30T11:00", t1, pm2_5=20)])
    upserts.fold_batch(first, 0, tables, reg, settings)
    # A newer version with a null replaces the whole row; an older one changes nothing.
    second = raw_rows(spark, [reading("a", "2026-04-30T11:00", t2, pm2_5=None), reading("a", "2026-04-30T10:00", t0, pm2_5=99)])
    upserts.fold_batch(second, 1, tables, reg, settings)
    after = _state(spark, tables)
    staged, daily, latest = after
    assert staged[("a", 10)][0] == 10.0 and staged[("a", 11)][0] is None
    assert daily[("a", dt.date(2026, 4, 30))] == (2, 10.0)
    assert latest["a"] == (11, None)
    # Replaying the second batch (as after a failure) leaves the same state.
    upserts.fold_batch(second, 1, tables, reg, settings)
    assert _state(spark, tables) == after
    # A forecast hour after the clock never becomes the latest observation.
    third = raw_rows(spark, [reading("a", "2026-04-30T23:00", t2, pm2_5=5)])
    upserts.fold_batch(third, 2, tables, reg, settings)
    assert _state(spark, tables)[2]["a"] == (11, None)


def test_a_batch_is_parsed_once(spark):
    rows = raw_rows(spark, [reading("a", f"2026-04-{d}T10:00", pm2_5=d) for d in (28, 29)])
    parsed = spark.sparkContext.accumulator(0)
    batch = spark.createDataFrame(rows.rdd.map(lambda r: (parsed.add(1), r)[1]), rows.schema)
    tables = _tables()
    upserts.fold_batch(batch, 0, tables, stations(spark, [("a", "A", "G", 1, None)]), WarehouseSettings(as_of=AS_OF))
    assert parsed.value == 2
    assert upserts.current_staged(spark, tables).count() == 2
