"""Small hand-built inputs for operator tests."""

from __future__ import annotations

from stationlake.config import RAW_COLUMNS

STATION_SCHEMA = (
    "city_id string, name string, governorate string, lat double, lon double, "
    "population bigint, aqi_grid string"
)
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", source_file string"


def raw_rows(spark, rows):
    """Raw text rows from dicts; absent fields are null."""
    full = []
    for r in rows:
        d = {c: None for c in RAW_COLUMNS}
        d.update(r)
        d.setdefault("source_file", (d["observed_at"] or "2026-01-01")[:10] + ".jsonl")
        full.append(tuple(d[c] for c in RAW_COLUMNS) + (d["source_file"],))
    return spark.createDataFrame(full, RAW_SCHEMA)


def stations(spark, rows):
    """Registry rows: (city_id, name, governorate, population, aqi_grid)."""
    return spark.createDataFrame(
        [(c, n, g, 30.0, 31.0, p, a) for c, n, g, p, a in rows], STATION_SCHEMA
    )


def reading(city, observed, ingested="2026-04-30T10:00:00+00:00", **measures):
    row = {"city_id": city, "observed_at": observed, "ingested_at": ingested}
    row.update({k: None if v is None else str(v) for k, v in measures.items()})
    return row
