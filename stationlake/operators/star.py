"""The star schema: station and date dimensions and the hourly fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.config import MEASURES
from stationlake.functions.columns import (
    aqi_category,
    exceeds,
    local_hour,
    registry_cell,
    size_band,
    utc_date,
    utc_hour,
)

DIM_CITY_COLUMNS = (
    "city_id",
    "city_name",
    "governorate",
    "latitude",
    "longitude",
    "population",
    "aqi_grid",
    "size_band",
)

DIM_DATE_COLUMNS = ("date_key", "year", "month", "day", "year_month", "day_name", "is_weekend")

FACT_COLUMNS = (
    ("city_id", "observed_at", "date_key", "hour_of_day", "hour_of_day_local")
    + MEASURES
    + ("aqi_category", "exceeds_who_pm25", "ingested_at")
)

# Spark's dayofweek numbers Sunday 1 ... Saturday 7; the weekend is Friday
# and Saturday.
FRIDAY_SATURDAY = (6, 7)


def dim_city(stations: DataFrame) -> DataFrame:
    """Station dimension: renamed registry attributes, default cell, size band.

    ``aqi_grid`` defaults to the station's own id when null (its own cell); an
    empty string is kept.
    """
    return stations.select(
        F.col("city_id"),
        F.col("name").alias("city_name"),
        F.col("governorate"),
        F.col("lat").cast("double").alias("latitude"),
        F.col("lon").cast("double").alias("longitude"),
        F.col("population").cast("bigint").alias("population"),
        registry_cell("aqi_grid", "city_id").alias("aqi_grid"),
        size_band("population").alias("size_band"),
    )


def date_spine(df: DataFrame, ts: str = "observed_at") -> DataFrame:
    """Every UTC date from the first to the last ``ts``, inclusive, gaps filled.

    One global min/max aggregate (partial per partition, so it stays tiny)
    followed by a generated sequence; no input row is shuffled.
    """
    bounds = df.agg(F.min(F.to_date(ts)).alias("lo"), F.max(F.to_date(ts)).alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_key")
    )


def dim_date(staged: DataFrame, weekend: tuple[int, ...] = FRIDAY_SATURDAY) -> DataFrame:
    """Date dimension over the staged readings' span, with calendar parts."""
    d = F.col("date_key")
    return date_spine(staged).select(
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(*weekend).alias("is_weekend"),
    )


def fact_hourly(
    staged: DataFrame,
    known_stations: DataFrame,
    local_zone: str = "Africa/Cairo",
    who_pm25: float = 15.0,
) -> DataFrame:
    """Hourly fact: staged readings of registered stations, forecasts kept.

    ``known_stations`` needs only ``city_id``; the inner join drops readings of
    unregistered stations. Pass a broadcast-marked registry to keep the join
    map-side. Staged frames carrying only some measures give a fact with
    those measures (and the derived flags they allow).
    """
    joined = staged.join(known_stations.select("city_id"), "city_id", "inner")
    present = [m for m in MEASURES if m in staged.columns]
    derived = []
    if "us_aqi" in present:
        derived.append(aqi_category("us_aqi").alias("aqi_category"))
    if "pm2_5" in present:
        derived.append(exceeds("pm2_5", who_pm25).alias("exceeds_who_pm25"))
    return joined.select(
        "city_id",
        "observed_at",
        utc_date("observed_at").alias("date_key"),
        utc_hour("observed_at").alias("hour_of_day"),
        local_hour("observed_at", local_zone).alias("hour_of_day_local"),
        *present,
        *derived,
        "ingested_at",
    )
