"""Incremental refresh of the daily mart after a new batch of raw rows.

A day's daily figures depend only on the raw lines observed on that day (the
latest version of each station-hour lives in the same day folder of the raw
zone). After a batch is appended, only the days it touches are recomputed
from their zone folders and stored as a new version of those days; other
days keep their stored rows untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.operators import marts
from stationlake.plans.warehouse import readings_fact, registry_dimension
from stationlake.sources import rawzone, versioned

DAILY_REFRESH_COLUMNS = ("city_id", "date_key", "hours_observed", "avg_pm2_5", "hours_above_who")


def daily_rows(raw: DataFrame, stations: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Daily mart columns of the refresh, keyed by an observation ``day``."""
    fact = readings_fact(
        raw, stations, settings, ("pm2_5", "pm10", "us_aqi", "temperature_c", "wind_speed_kmh"), True
    )
    mart = marts.mart_daily_city(fact, registry_dimension(stations, settings), settings.as_of)
    return mart.select(*DAILY_REFRESH_COLUMNS).withColumn(
        "day", F.date_format("date_key", "yyyy-MM-dd")
    )


def rebuild_daily(
    spark: SparkSession, zone: str, stations: DataFrame, settings: WarehouseSettings, root: str, gen: int = 0
) -> None:
    """Full build of the stored daily mart from the whole zone."""
    versioned.write_days(daily_rows(rawzone.read_raw(spark, zone), stations, settings), root, gen)


def touched_days(batch: DataFrame) -> list[str]:
    """Observation days of a batch's keyed rows (one small row per day)."""
    keyed = batch.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    return sorted(r[0] for r in keyed.select("day").distinct().collect())


def refresh_daily(
    spark: SparkSession,
    zone: str,
    batch: DataFrame,
    stations: DataFrame,
    settings: WarehouseSettings,
    root: str,
    gen: int,
) -> list[str]:
    """Append a batch of raw text rows (with ``day``) and recompute only its days.

    Returns the recomputed days. The zone read is restricted to those day
    folders, so the work follows the batch, not the history.
    """
    days = touched_days(batch)
    rawzone.append_raw(batch, zone)
    if days:
        raw = rawzone.read_raw(spark, zone, days)
        versioned.write_days(daily_rows(raw, stations, settings), root, gen)
    return days


def current_daily(spark: SparkSession, root: str) -> DataFrame:
    df = versioned.read_current(spark, root)
    if df is None:
        return spark.createDataFrame([], "city_id string, date_key date, hours_observed bigint, avg_pm2_5 double, hours_above_who bigint")
    return df.select(*DAILY_REFRESH_COLUMNS)
