"""Published files: valid, complete and equal from one build to the next. The readings are made up."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from stationlake.config import WarehouseSettings
from stationlake.operators.quality import QualityGateError
from stationlake.plans import jobs
from tests.helpers import raw_rows, reading, stations

NOW = datetime(2026, 3, 2, 12)
TOWNS = [("a", 'Aton, "old"', "North", 5_000_000, None), ("b", "Bton", "South", None, None)]


def readings(wrong=5.0):
    hours = [f"2026-03-{d:02}T{h:02}:00" for d in (1, 2) for h in range(24)]
    rows = [reading(c, h, "2026-03-02T10:00:00+00:00", pm2_5=i + len(c + h) / 7, us_aqi=i) for c in "ab" for i, h in enumerate(hours)]
    return [*rows, reading("b", "2026-02-28T00:00", "2026-03-02T10:00:00+00:00", pm2_5=wrong)]


def text(path):
    return "".join(p.read_text() for p in sorted(Path(path).glob("part-*")))


def test_two_builds_publish_equal_bytes(spark, tmp_path):
    published = []
    for name, rows in (("one", readings()), ("two", readings()[::-1])):
        raw = raw_rows(spark, rows).repartition(3)
        *_, written = jobs.build(spark, raw, stations(spark, TOWNS), WarehouseSettings(NOW), str(tmp_path / name))
        published.append({export: text(path) for export, path in written.items()})
    assert published[0] == published[1] and len(published[0]) == 5
    document = json.loads(published[0]["dashboard"])
    assert list(document) == ["generated_at", "latest", "daily", "profile", "checks", "health"]
    assert [r["city_id"] for r in document["latest"]] == ["a", "b"]
    assert len(document["checks"]) == 12 and document["health"]["fact_rows"] == 97
    assert published[0]["mart_latest_city"].splitlines()[1].startswith('a,"Aton, ""old""",North')


def test_a_failed_check_publishes_nothing(spark, tmp_path):
    with pytest.raises(QualityGateError, match="pm2_5 within plausible range"):
        jobs.build(spark, raw_rows(spark, readings(wrong=2400)), stations(spark, TOWNS), WarehouseSettings(NOW), str(tmp_path))
    assert not (tmp_path / "exports").exists()
