"""Marts: pre-aggregated tables shaped for the dashboard and its readers.

Every mart reads the hourly fact. Forecast hours stay in the fact but are
left out of observation marts (``observed_at <= as_of``). Means are computed
with :func:`stable_mean` so a rebuild of the same data publishes the same
digits whatever order rows arrive in.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.columns import aqi_category, epoch_hour, half_away_round, stable_mean
from stationlake.operators.ordering import with_positions

DAILY_COLUMNS = (
    "city_id",
    "city_name",
    "governorate",
    "aqi_grid",
    "date_key",
    "hours_observed",
    "avg_pm2_5",
    "max_pm2_5",
    "avg_pm10",
    "avg_us_aqi",
    "max_us_aqi",
    "avg_temp_c",
    "avg_wind_kmh",
    "hours_above_who",
)

LATEST_COLUMNS = (
    "city_id",
    "city_name",
    "governorate",
    "aqi_grid",
    "latitude",
    "longitude",
    "observed_at",
    "pm2_5",
    "pm10",
    "us_aqi",
    "aqi_category",
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
)

PROFILE_COLUMNS = (
    "city_name",
    "aqi_grid",
    "hour_of_day_local",
    "avg_pm2_5",
    "avg_us_aqi",
    "sample_size",
)

HEALTH_COLUMNS = (
    "fact_rows",
    "cities",
    "earliest_observation",
    "latest_observation",
    "last_ingest_at",
    "built_at",
)


def as_of_literal(as_of: datetime):
    """The clock as a ``timestamp_ntz`` literal, independent of any time zone.

    Built from text: a Python datetime literal would pass through the
    session time zone on its way to a naive timestamp.
    """
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def observed_only(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Observation hours only: ``observed_at <= as_of`` (inclusive).

    A redundant bound on ``date_key`` lets a date-partitioned fact prune
    whole partitions.
    """
    return fact.where(
        (F.col("observed_at") <= as_of_literal(as_of))
        & (F.col("date_key") <= F.lit(as_of.date()))
    )


def mart_daily_city(fact: DataFrame, dim_city: DataFrame, as_of: datetime) -> DataFrame:
    """Per station and UTC day of observed hours: means, peaks, guideline hours.

    Aggregates on the fact's own columns first (partial + final hash
    aggregate keyed by station and date) and attaches station attributes
    to the one-row-per-group result, so the registry join sees only the
    aggregated rows.
    """
    daily = (
        observed_only(fact, as_of)
        .groupBy("city_id", "date_key")
        .agg(
            F.count(F.lit(1)).alias("hours_observed"),
            stable_mean("pm2_5", 2).alias("avg_pm2_5"),
            half_away_round(F.max("pm2_5"), 2).alias("max_pm2_5"),
            stable_mean("pm10", 2).alias("avg_pm10"),
            stable_mean("us_aqi", 1).alias("avg_us_aqi"),
            half_away_round(F.max("us_aqi"), 1).alias("max_us_aqi"),
            stable_mean("temperature_c", 1).alias("avg_temp_c"),
            stable_mean("wind_speed_kmh", 1).alias("avg_wind_kmh"),
            F.count_if(F.col("exceeds_who_pm25")).cast("bigint").alias("hours_above_who"),
        )
    )
    attrs = dim_city.select("city_id", "city_name", "governorate", "aqi_grid")
    return daily.join(attrs, "city_id", "inner").select(*DAILY_COLUMNS)


def latest_observed(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Per station, its newest fact row with ``observed_at <= as_of``.

    Filters before ranking, so a station with only forecasts is absent and a
    newest row with null measures still wins. Planned as a top-1 window:
    each map partition keeps one row per station before the shuffle
    (``WindowGroupLimit``), so a station holding a large share of the rows
    does not overload the task that ranks it.
    """
    w = Window.partitionBy("city_id").orderBy(F.col("observed_at").desc())
    return (
        observed_only(fact, as_of)
        .withColumn("_newest", F.row_number().over(w))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def mart_latest_city(fact: DataFrame, dim_city: DataFrame, as_of: datetime) -> DataFrame:
    """Newest observed reading per station with attributes and AQI category."""
    latest = latest_observed(fact, as_of)
    attrs = dim_city.select(
        "city_id", "city_name", "governorate", "aqi_grid", "latitude", "longitude"
    )
    return (
        latest.join(attrs, "city_id", "inner")
        .withColumn("aqi_category", aqi_category("us_aqi"))
        .select(*LATEST_COLUMNS)
    )


def mart_hourly_profile(fact: DataFrame, dim_city: DataFrame, as_of: datetime) -> DataFrame:
    """Typical day per station name and cell: means by local hour.

    Keyed by name and cell, not station id, so stations sharing both merge.
    The fact is first reduced per (station, local hour) with exact decimal
    sums, which keeps the registry join small; the partial sums then merge per
    (name, cell, hour).
    """
    per_station = (
        observed_only(fact, as_of)
        .groupBy("city_id", "hour_of_day_local")
        .agg(
            F.sum(F.col("pm2_5").try_cast("decimal(18,4)")).alias("pm_sum"),
            F.count("pm2_5").alias("pm_n"),
            F.sum(F.col("us_aqi").try_cast("decimal(18,4)")).alias("aqi_sum"),
            F.count("us_aqi").alias("aqi_n"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    attrs = dim_city.select("city_id", "city_name", "aqi_grid")
    merged = (
        per_station.join(attrs, "city_id", "inner")
        .groupBy("city_name", "aqi_grid", "hour_of_day_local")
        .agg(
            F.sum("pm_sum").alias("pm_sum"),
            F.sum("pm_n").alias("pm_n"),
            F.sum("aqi_sum").alias("aqi_sum"),
            F.sum("aqi_n").alias("aqi_n"),
            F.sum("rows").alias("sample_size"),
        )
    )
    return merged.select(
        "city_name",
        "aqi_grid",
        "hour_of_day_local",
        half_away_round(F.col("pm_sum").cast("double") / F.col("pm_n"), 2).alias("avg_pm2_5"),
        half_away_round(F.col("aqi_sum").cast("double") / F.col("aqi_n"), 1).alias("avg_us_aqi"),
        F.col("sample_size").cast("bigint").alias("sample_size"),
    )


def mart_warehouse_health(fact: DataFrame, as_of: datetime) -> DataFrame:
    """One-row summary of the fact, forecasts included; one row even when empty.

    A single global aggregate (partial per partition) replaces five scalar
    subqueries; the exact station count is planned by Spark as a two-level
    distinct aggregate.
    """
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("city_id").alias("cities"),
        F.min("observed_at").alias("earliest_observation"),
        F.max("observed_at").alias("latest_observation"),
        F.max("ingested_at").alias("last_ingest_at"),
    ).select(
        F.col("fact_rows").cast("bigint"),
        F.col("cities").cast("bigint"),
        "earliest_observation",
        "latest_observation",
        "last_ingest_at",
        as_of_literal(as_of).alias("built_at"),
    )


def approx_warehouse_health(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Health summary with a HyperLogLog++ station count.

    For very large facts, where an exact distinct count would aggregate every
    key, the sketch merges fixed-size registers per partition. The other
    figures are exact and cheap.
    """
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.approx_count_distinct("city_id", relative_error).cast("double").alias("cities_approx"),
        F.min("observed_at").alias("earliest_observation"),
        F.max("observed_at").alias("latest_observation"),
        F.max("ingested_at").alias("last_ingest_at"),
    )


def rank_cities(fact: DataFrame, dim_city: DataFrame, as_of: datetime) -> DataFrame:
    """Station names by the unweighted mean of their daily PM2.5 means, worst first.

    Daily means come from the daily mart; stations sharing a name merge. The
    ranking is computed over the one-row-per-name result, which is as small
    as the registry.
    """
    daily = mart_daily_city(fact, dim_city, as_of)
    # Daily means carry two decimals, so the exact decimal mean of them is
    # the plain mean, free of summation-order effects.
    per_name = daily.groupBy("city_name").agg(stable_mean("avg_pm2_5", 1).alias("avg_pm2_5"))
    ranked = with_positions(
        per_name,
        [F.col("avg_pm2_5").desc_nulls_last(), F.col("city_name").asc_nulls_last()],
        "rank",
    )
    return ranked.select("city_name", "avg_pm2_5", "rank")


def weekend_by_governorate(
    fact: DataFrame, dim_city: DataFrame, dim_date: DataFrame, as_of: datetime
) -> DataFrame:
    """Weekday against weekend PM2.5 per governorate: the fact joined to both dimensions."""
    obs = observed_only(fact, as_of)
    joined = obs.join(dim_city.select("city_id", "governorate"), "city_id", "inner").join(
        dim_date.select("date_key", "is_weekend"), "date_key", "inner"
    )
    return joined.groupBy("governorate", "is_weekend").agg(
        F.count(F.lit(1)).alias("hours"),
        stable_mean("pm2_5", 2).alias("avg_pm2_5"),
    )


def _hour_start(epoch_hours: str):
    """The naive timestamp at the start of an epoch hour (zone-free)."""
    return F.expr(f"timestampadd(HOUR, {epoch_hours}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")


def station_gaps(fact: DataFrame, as_of: datetime) -> DataFrame:
    """Runs of missing observed hours per station (outages), between its first and last hour.

    Hours are whole epoch hours. A gap starts after a present hour whose next
    hour is absent and ends before a present hour whose previous hour is
    absent; both ends come from anti-joins of the station-hour keys with
    themselves shifted by one hour, which shuffle on (station, hour) and so
    never gather a station's history into one task. Gap boundaries are few,
    so pairing the k-th start with the k-th end per station is cheap.
    Output: ``city_id, gap_start, gap_end, missing_hours``.
    """
    hours = observed_only(fact, as_of).select("city_id", epoch_hour("observed_at").alias("h")).distinct()
    after = hours.select("city_id", (F.col("h") - 1).alias("h"))
    before = hours.select("city_id", (F.col("h") + 1).alias("h"))
    bounds = hours.groupBy("city_id").agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    starts = (
        hours.join(after, ["city_id", "h"], "left_anti")
        .join(bounds, "city_id")
        .where(F.col("h") < F.col("hi"))
        .select("city_id", (F.col("h") + 1).alias("edge"))
    )
    ends = (
        hours.join(before, ["city_id", "h"], "left_anti")
        .join(bounds, "city_id")
        .where(F.col("h") > F.col("lo"))
        .select("city_id", (F.col("h") - 1).alias("edge"))
    )
    w = Window.partitionBy("city_id").orderBy("edge")
    s = starts.withColumn("k", F.row_number().over(w)).withColumnRenamed("edge", "first_missing")
    e = ends.withColumn("k", F.row_number().over(w)).withColumnRenamed("edge", "last_missing")
    paired = s.join(e, ["city_id", "k"])
    return paired.select(
        "city_id",
        _hour_start("first_missing").alias("gap_start"),
        _hour_start("last_missing").alias("gap_end"),
        (F.col("last_missing") - F.col("first_missing") + 1).alias("missing_hours"),
    )
