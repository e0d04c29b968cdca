"""The warehouse build: staging, dimensions, the fact and the marts.

``readings_fact`` is the shared front half of every reading query: type the
raw rows, keep registered stations, keep the latest version of each
station-hour and derive the fact columns. ``build_warehouse`` composes the
eight tables; ``save_warehouse`` writes them as Parquet (replacing earlier
versions) and exposes them as temporary views for ad-hoc SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stationlake.config import MEASURES, WarehouseSettings
from stationlake.operators.marts import (
    mart_daily_city,
    mart_hourly_profile,
    mart_latest_city,
    mart_warehouse_health,
)
from stationlake.operators.staging import latest_readings
from stationlake.operators.star import dim_city, dim_date, fact_hourly
from stationlake.sources.tables import small_splits

# Table names of a built warehouse, in build order.
WAREHOUSE_TABLES = (
    "stg_readings",
    "dim_city",
    "dim_date",
    "fact_hourly_air_quality",
    "mart_daily_city",
    "mart_latest_city",
    "mart_hourly_profile",
    "mart_warehouse_health",
)


def registry_keys(stations: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Registered station ids.

    No broadcast hint: Spark broadcasts the registry side only while its
    estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE
    re-checks with the actual size at run time); a larger registry takes a
    shuffle join. The check costs no extra job.
    """
    return stations.select("city_id")


def registry_dimension(stations: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """``dim_city`` of the registry (broadcast by Spark's size check, as above)."""
    return dim_city(stations)


def readings_fact(
    raw: DataFrame,
    stations: DataFrame,
    settings: WarehouseSettings,
    measures: Sequence[str] = MEASURES,
    observed_only: bool = False,
    observed_from: date | None = None,
) -> DataFrame:
    """The hourly fact straight from raw rows.

    The registry filter, the ``as_of`` bound of observation marts and the
    optional first date run before the latest-version shuffle: the version key contains the
    station and the hour, so dropping those rows first gives the same result
    and shuffles less. Only the requested measures are parsed.
    """
    keys = registry_keys(stations, settings)
    until = settings.as_of if observed_only else None
    staged = latest_readings(raw, keys, measures, until, observed_from)
    return fact_hourly(staged, keys, settings.local_zone, settings.who_pm25)


@dataclass
class Warehouse:
    """The eight warehouse tables as DataFrames."""

    stg_readings: DataFrame
    dim_city: DataFrame
    dim_date: DataFrame
    fact_hourly_air_quality: DataFrame
    mart_daily_city: DataFrame
    mart_latest_city: DataFrame
    mart_hourly_profile: DataFrame
    mart_warehouse_health: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def build_warehouse(
    raw: DataFrame, stations: DataFrame, settings: WarehouseSettings
) -> Warehouse:
    """Compose the whole warehouse from raw rows and the registry (lazy)."""
    staged = latest_readings(raw)
    cities = registry_dimension(stations, settings)
    fact = fact_hourly(staged, cities, settings.local_zone, settings.who_pm25)
    as_of = settings.as_of
    return Warehouse(
        stg_readings=staged,
        dim_city=cities,
        dim_date=dim_date(staged),
        fact_hourly_air_quality=fact,
        mart_daily_city=mart_daily_city(fact, cities, as_of),
        mart_latest_city=mart_latest_city(fact, cities, as_of),
        mart_hourly_profile=mart_hourly_profile(fact, cities, as_of),
        mart_warehouse_health=mart_warehouse_health(fact, as_of),
    )


def save_table(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write one table as Parquet (replacing an earlier version) and read it back.

    ``partition_by`` writes one folder per value (the fact is partitioned by
    its UTC date, so date bounds prune whole folders); the table reads back
    with its columns in their original order.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with small_splits(df.sparkSession):
        writer.parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns) if partition_by else back


def save_warehouse(
    spark: SparkSession, raw: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str
) -> Warehouse:
    """Build and write the warehouse, each table once, downstream tables reading stored ones.

    Staging is written first and the fact is derived from the stored staging
    table, and the marts from the stored fact, so each table's plan starts
    from Parquet instead of recomputing the version shuffle. Every table is
    registered as a temporary view under its name.
    """
    staged = save_table(latest_readings(raw), root, "stg_readings")
    cities = save_table(dim_city(stations), root, "dim_city")
    dates = save_table(dim_date(staged), root, "dim_date")
    cities_b = cities
    fact = save_table(
        fact_hourly(staged, cities_b, settings.local_zone, settings.who_pm25),
        root,
        "fact_hourly_air_quality",
    )
    as_of = settings.as_of
    wh = Warehouse(
        stg_readings=staged,
        dim_city=cities,
        dim_date=dates,
        fact_hourly_air_quality=fact,
        mart_daily_city=save_table(mart_daily_city(fact, cities_b, as_of), root, "mart_daily_city"),
        mart_latest_city=save_table(
            mart_latest_city(fact, cities_b, as_of), root, "mart_latest_city"
        ),
        mart_hourly_profile=save_table(
            mart_hourly_profile(fact, cities_b, as_of), root, "mart_hourly_profile"
        ),
        mart_warehouse_health=save_table(
            mart_warehouse_health(fact, as_of), root, "mart_warehouse_health"
        ),
    )
    for name, df in wh.tables().items():
        df.createOrReplaceTempView(name)
    return wh

