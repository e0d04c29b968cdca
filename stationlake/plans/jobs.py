"""Scheduled jobs: extract, compact, transform, test, build, backfill and all.

Each job composes the operators end to end:

* ``extract``: plan-free ingest of fetched payloads into the raw zone,
  dropping stations with a failed request, then compacting closed days;
* ``compact``: archive closed raw-zone days;
* ``transform``: rebuild the eight warehouse tables;
* ``test``: rebuild and run the quality suite;
* ``build``: rebuild, check, gate and publish the exports;
* ``backfill``: the extract over a 30-day window, then a rebuild;
* ``all``: extract, compact, rebuild, check, gate and publish.

Functions named after a job take ``(spark, folder)`` like the queries: the
folder holds the input tables, and everything the job writes goes to a fresh
folder under the session's shared scratch area.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.config import RAW_COLUMNS, RAW_MEASURES, WarehouseSettings
from stationlake.operators import cells, marts, quality
from stationlake.plans.queries import SNAPSHOT_AS_OF
from stationlake.plans.warehouse import (
    WAREHOUSE_TABLES,
    Warehouse,
    save_warehouse,
)
from stationlake.sources import exports, payloads, rawzone
from stationlake.sources.tables import (
    read_feed_payloads,
    read_raw_readings,
    read_stations,
    shared_scratch,
)

EXTRACT_COLUMNS = ("day", "batch_id", "city_id", "observed_at", "ingested_at") + RAW_MEASURES


@dataclass
class ExtractResult:
    """Rows appended, per-run summary (kept/dropped stations, rows) and compaction."""

    rows: DataFrame
    runs: list[dict]
    dropped: DataFrame
    per_day: DataFrame
    compaction: rawzone.Compaction | None


def extract(
    spark: SparkSession,
    fetched: DataFrame,
    zone: str,
    settings: WarehouseSettings,
    compact: bool = True,
    keep_plain_days: int = 4,
) -> ExtractResult:
    """Append the hourly rows of fetched runs to the raw zone, then compact.

    Fails (before writing anything) when a run yields no rows. Stations with
    a failed request are dropped from their run and reported. Appending the
    same runs again appends the same lines again; the latest-version rule of
    staging makes that harmless.
    """
    rows = payloads.extract_rows(fetched)
    runs = payloads.require_rows_per_batch(fetched, rows)
    rawzone.append_raw(rawzone.as_text_rows(rows), zone)
    dropped = payloads.station_verdicts(fetched).where(~F.col("kept"))
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("lines"))
    compaction = (
        rawzone.compact_raw(spark, zone, settings.as_of, keep_plain_days) if compact else None
    )
    return ExtractResult(rows.select(*EXTRACT_COLUMNS), runs, dropped, per_day, compaction)


def transform(
    spark: SparkSession, raw: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str
) -> Warehouse:
    """Rebuild and store the eight warehouse tables (full, idempotent rebuild)."""
    return save_warehouse(spark, raw, stations, settings, root)


def check(warehouse: Warehouse, stations: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Run the default suite over a built warehouse; the report in suite order."""
    tables = dict(warehouse.tables())
    tables["stations"] = stations
    return quality.run_checks(tables, quality.default_suite(settings), settings)


def publish_csv(warehouse: Warehouse, out: str) -> dict[str, DataFrame]:
    """Write the four marts as CSV under ``out``; the written lines of each."""
    return {
        table: exports.export_csv(getattr(warehouse, table), f"{out}/{table}.csv", order)
        for table, order in exports.EXPORT_ORDERS.items()
    }


def publish(warehouse: Warehouse, report_rows: list[dict], settings: WarehouseSettings, out: str) -> dict[str, str]:
    """Write the four CSV exports and the JSON bundle; return their paths."""
    spark = warehouse.fact_hourly_air_quality.sparkSession
    written = {table: f"{out}/{table}.csv" for table in publish_csv(warehouse, out)}
    report = spark.createDataFrame(report_rows) if report_rows else None
    daily = cells.daily_feed(warehouse.mart_daily_city, settings.as_of, settings.trend_days)
    profile = cells.profile_feed(warehouse.mart_hourly_profile)
    lines = exports.bundle_lines(
        warehouse.mart_latest_city, daily, profile, warehouse.mart_warehouse_health, report, settings.as_of
    )
    written["dashboard"] = f"{out}/dashboard.json"
    exports.write_lines(lines, written["dashboard"])
    return written


def build(
    spark: SparkSession, raw: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str
) -> tuple[Warehouse, list[dict], dict[str, str]]:
    """Rebuild, check, gate, publish. Raises before publishing on error-level failures."""
    wh = transform(spark, raw, stations, settings, f"{root}/warehouse")
    report = check(wh, stations, settings)
    rows = quality.enforce(report)
    written = publish(wh, rows, settings, f"{root}/exports")
    return wh, rows, written


# --- jobs over a folder of input tables -------------------------------------------


def feed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The routine fetch plan: two requests per registered station."""
    return payloads.feed_requests(read_stations(spark, folder))


def drop_failed_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and station: kept, or dropped with the failed feeds.

    Fails when a run keeps no station or its kept stations give no rows.
    """
    fetched = read_feed_payloads(spark, folder)
    payloads.require_rows_per_batch(fetched, payloads.extract_rows(fetched))
    return payloads.station_verdicts(fetched).select("batch_id", "city_id", "kept", "failed_feeds")


def payload_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One value per request, hour and requested variable."""
    return payloads.payload_to_rows(read_feed_payloads(spark, folder))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Air hours with the same run's weather joined on."""
    merged = payloads.merge_feeds(read_feed_payloads(spark, folder))
    return merged.select(
        "batch_id",
        "city_id",
        "observed_at",
        "pm2_5",
        "us_aqi",
        "temperature_2m",
        "relative_humidity_2m",
        "wind_speed_10m",
        "has_weather",
    )


def partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per fetch run and observation date, with run totals and spans."""
    raw = read_raw_readings(spark, folder).where(F.col("observed_at").isNotNull())
    per = raw.groupBy("ingested_at", F.substring("observed_at", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    runs = per.groupBy(F.col("ingested_at").alias("run")).agg(
        F.sum("lines").alias("run_lines"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    # A null stamp forms its own run, so the join is null-safe.
    return per.join(runs, per["ingested_at"].eqNullSafe(runs["run"])).select(
        "ingested_at",
        "day",
        F.col("lines").cast("bigint"),
        F.col("run_lines").cast("bigint"),
        "first_day",
        "last_day",
    )


def raw_zone_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw rows into a fresh zone by their file names and read it back."""
    zone = shared_scratch(spark, "raw-zone")
    rawzone.write_named(read_raw_readings(spark, folder), zone)
    return rawzone.read_raw(spark, zone).select(*RAW_COLUMNS, "source_file")


def run_compact(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Lay the raw rows out as a zone, archive its closed days; the per-day report."""
    s = WarehouseSettings(as_of)
    zone = shared_scratch(spark, "raw-zone")
    rawzone.write_named(read_raw_readings(spark, folder), zone)
    report = rawzone.compact_raw(spark, zone, s.as_of, keep_plain_days=4).report
    return report.select("day", "lines", "plain_lines_before", "compressed")


def run_extract(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Ingest every logged fetch run into a fresh raw zone; the appended rows."""
    s = WarehouseSettings(as_of)
    zone = shared_scratch(spark, "raw-zone")
    return extract(spark, read_feed_payloads(spark, folder), zone, s).rows


def run_transform(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Rebuild the warehouse; one row per written table with its row count."""
    s = WarehouseSettings(as_of)
    wh = transform(
        spark, read_raw_readings(spark, folder), read_stations(spark, folder), s,
        shared_scratch(spark, "warehouse"),
    )
    counts = None
    for name in WAREHOUSE_TABLES:
        one = getattr(wh, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_test(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Rebuild and run the twelve checks; the report in suite order."""
    s = WarehouseSettings(as_of)
    stations = read_stations(spark, folder)
    wh = transform(spark, read_raw_readings(spark, folder), stations, s, shared_scratch(spark, "warehouse"))
    return check(wh, stations, s)


def run_build(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Rebuild, check, gate and publish; the written files with their line counts."""
    s = WarehouseSettings(as_of)
    root = shared_scratch(spark, "build")
    _, _, written = build(spark, read_raw_readings(spark, folder), read_stations(spark, folder), s, root)
    return _manifest(spark, written)


def _manifest(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [
        spark.read.text(path).agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("export"), F.lit(path).alias("path"), F.col("lines").cast("bigint")
        )
        for name, path in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _zone_with_raw(spark: SparkSession, folder: str) -> str:
    zone = shared_scratch(spark, "raw-zone")
    rawzone.write_named(read_raw_readings(spark, folder), zone)
    return zone


def run_all(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The scheduled refresh over the raw zone and the logged runs; the health row."""
    s = WarehouseSettings(as_of)
    zone = _zone_with_raw(spark, folder)
    extract(spark, read_feed_payloads(spark, folder), zone, s)
    raw = rawzone.read_raw(spark, zone)
    wh, _, _ = build(spark, raw, read_stations(spark, folder), s, shared_scratch(spark, "build"))
    return wh.mart_warehouse_health


def run_backfill(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The 30-day backfill run appended and rebuilt; the latest readings it supplies."""
    s = WarehouseSettings(as_of)
    fetched = read_feed_payloads(spark, folder).where(F.col("past_days") == 30)
    zone = _zone_with_raw(spark, folder)
    extract(spark, fetched, zone, s)
    wh = transform(spark, rawzone.read_raw(spark, zone), read_stations(spark, folder), s, shared_scratch(spark, "warehouse"))
    stamps = fetched.select("ingested_at").distinct()
    return wh.stg_readings.join(stamps, "ingested_at", "left_semi").select(
        "city_id", "observed_at", "ingested_at", "pm2_5", "us_aqi"
    )


def export_csv(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Rebuild, check, and publish the four marts as CSV; the hourly profile's numbered lines.

    Nothing is written when an error-level check fails.
    """
    s = WarehouseSettings(as_of)
    stations = read_stations(spark, folder)
    wh = transform(spark, read_raw_readings(spark, folder), stations, s, shared_scratch(spark, "warehouse"))
    quality.enforce(check(wh, stations, s))
    return publish_csv(wh, shared_scratch(spark, "exports"))["mart_hourly_profile"]


def export_bundle(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The dashboard bundle of a rebuilt, checked warehouse; the document's lines in order."""
    s = WarehouseSettings(as_of)
    stations = read_stations(spark, folder)
    wh = transform(spark, read_raw_readings(spark, folder), stations, s, shared_scratch(spark, "warehouse"))
    rows = quality.enforce(check(wh, stations, s))
    report = spark.createDataFrame(rows)
    lines = exports.bundle_lines(
        wh.mart_latest_city,
        cells.daily_feed(wh.mart_daily_city, s.as_of, s.trend_days),
        cells.profile_feed(wh.mart_hourly_profile),
        wh.mart_warehouse_health,
        report,
        s.as_of,
    )
    exports.write_lines(lines, f"{shared_scratch(spark, 'exports')}/dashboard.json")
    return lines
