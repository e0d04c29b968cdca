"""Ready-made jobs over a folder of input tables.

Each function takes a Spark session and the folder holding
``raw_readings.parquet``, ``stations.parquet`` and ``feed_payloads.parquet``
and returns a DataFrame. Jobs that produce a warehouse table write it (to a
fresh folder under the session's shared scratch area) and return the stored
table, so what a caller reads is what was written.

Hours after ``as_of`` are forecasts. Pass the current UTC time for live data; the
default, ``SNAPSHOT_AS_OF``, is the clock of snapshots that end with April 2026.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.config import MEASURES, WarehouseSettings
from stationlake.operators import cells, marts, quality, staging, star, twins
from stationlake.plans.warehouse import readings_fact, registry_dimension, save_table
from stationlake.sources.tables import read_raw_readings, read_stations, shared_scratch

SNAPSHOT_AS_OF = datetime(2026, 4, 30, 20, 0, 0)


def snapshot_settings(as_of: datetime = SNAPSHOT_AS_OF) -> WarehouseSettings:
    return WarehouseSettings(as_of=as_of)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return save_table(df, shared_scratch(spark, name), name)


# Measures each family of jobs reads; the rest are never parsed.
DAILY_MEASURES = ("pm2_5", "pm10", "us_aqi", "temperature_c", "wind_speed_kmh")
LATEST_MEASURES = ("pm2_5", "pm10", "us_aqi", "temperature_c", "humidity_pct", "wind_speed_kmh")
PM_AQI = ("pm2_5", "us_aqi")
CHECK_MEASURES = ("pm2_5", "pm10", "us_aqi", "temperature_c", "humidity_pct", "wind_speed_kmh")


def _fact(
    spark: SparkSession,
    folder: str,
    settings: WarehouseSettings,
    measures=MEASURES,
    observed: bool = False,
    since: date | None = None,
) -> DataFrame:
    return readings_fact(
        read_raw_readings(spark, folder), read_stations(spark, folder), settings, measures, observed, since
    )


def _cities(spark: SparkSession, folder: str, settings: WarehouseSettings) -> DataFrame:
    return registry_dimension(read_stations(spark, folder), settings)


# --- staging -----------------------------------------------------------------


def typed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text rows typed: strict timestamps, lenient measures, keyless rows dropped."""
    return staging.type_readings(read_raw_readings(spark, folder))


def stg_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of every station-hour, written as ``stg_readings``."""
    return _stored(spark, staging.stg_readings(read_raw_readings(spark, folder)), "stg_readings")


def version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Station-hours that arrived more than once."""
    return staging.version_counts(read_raw_readings(spark, folder))


def unparsed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measure text that staging turns into null, per raw column."""
    return staging.unparsed_measures(read_raw_readings(spark, folder))


def unknown_station_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw stations missing from the registry, which the fact drops."""
    return staging.unknown_station_readings(
        read_raw_readings(spark, folder), read_stations(spark, folder)
    )


# --- star schema ---------------------------------------------------------------


def forecast_replacements(spark: SparkSession, folder: str) -> DataFrame:
    """Registered station-hours whose forecast was replaced by an observation."""
    stations = read_stations(spark, folder)
    return staging.forecast_replacements(read_raw_readings(spark, folder), stations.select("city_id"))


def dim_city(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension, written as ``dim_city``."""
    return _stored(spark, star.dim_city(read_stations(spark, folder)), "dim_city")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the staged span, written as ``dim_date``.

    The span of staged dates equals the span of typed keys (staging keeps
    every key), so the spine is taken from typed rows without the version
    shuffle.
    """
    typed = staging.type_readings(read_raw_readings(spark, folder))
    return _stored(spark, star.dim_date(typed), "dim_date")


def fact_hourly(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Hourly fact of registered stations, written as ``fact_hourly_air_quality``."""
    fact = _fact(spark, folder, WarehouseSettings(as_of))
    return _stored(spark, fact, "fact_hourly_air_quality")


# --- marts -------------------------------------------------------------------------


def mart_daily_city(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Daily per-station summary of observed hours, written as ``mart_daily_city``."""
    s = WarehouseSettings(as_of)
    mart = marts.mart_daily_city(
        _fact(spark, folder, s, DAILY_MEASURES, observed=True), _cities(spark, folder, s), s.as_of
    )
    return _stored(spark, mart, "mart_daily_city")


def mart_latest_city(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Newest observed reading per station, written as ``mart_latest_city``."""
    s = WarehouseSettings(as_of)
    mart = marts.mart_latest_city(
        _fact(spark, folder, s, LATEST_MEASURES, observed=True), _cities(spark, folder, s), s.as_of
    )
    return _stored(spark, mart, "mart_latest_city")


def mart_hourly_profile(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Local-hour profile per station name and cell, written as ``mart_hourly_profile``."""
    s = WarehouseSettings(as_of)
    mart = marts.mart_hourly_profile(
        _fact(spark, folder, s, PM_AQI, observed=True), _cities(spark, folder, s), s.as_of
    )
    return _stored(spark, mart, "mart_hourly_profile")


def mart_warehouse_health(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """One-row fact health summary, written as ``mart_warehouse_health``."""
    s = WarehouseSettings(as_of)
    mart = marts.mart_warehouse_health(_fact(spark, folder, s, ()), s.as_of)
    return _stored(spark, mart, "mart_warehouse_health")


def station_gaps(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Runs of missing observed hours per station (outages and late repairs)."""
    s = WarehouseSettings(as_of)
    return marts.station_gaps(_fact(spark, folder, s, (), observed=True), s.as_of)


def approx_warehouse_health(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Fact health summary with a sketched station count."""
    s = WarehouseSettings(as_of)
    return marts.approx_warehouse_health(_fact(spark, folder, s, ()))


def rank_cities(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Station names ranked by mean daily PM2.5, worst first."""
    s = WarehouseSettings(as_of)
    return marts.rank_cities(
        _fact(spark, folder, s, DAILY_MEASURES, observed=True), _cities(spark, folder, s), s.as_of
    )


def weekend_by_governorate(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Weekday against weekend PM2.5 per governorate."""
    s = WarehouseSettings(as_of)
    raw = read_raw_readings(spark, folder)
    dates = star.dim_date(staging.type_readings(raw))
    return marts.weekend_by_governorate(
        readings_fact(raw, read_stations(spark, folder), s, PM_AQI, observed_only=True),
        _cities(spark, folder, s),
        dates,
        s.as_of,
    )


# --- dashboard feeds and per-cell figures -----------------------------------------


def _latest(spark: SparkSession, folder: str, s: WarehouseSettings) -> DataFrame:
    return marts.mart_latest_city(
        _fact(spark, folder, s, LATEST_MEASURES, observed=True), _cities(spark, folder, s), s.as_of
    )


def latest_feed(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Latest reading per station, numbered worst air first."""
    return cells.latest_feed(_latest(spark, folder, WarehouseSettings(as_of)))


def worst_station(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """The station with the highest current AQI."""
    return cells.worst_station(_latest(spark, folder, WarehouseSettings(as_of)))


def shared_cells(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Latest readings flagged when their cell holds several stations."""
    return cells.shared_cells(_latest(spark, folder, WarehouseSettings(as_of)))


def cell_mean(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Mean AQI with one vote per grid cell."""
    return cells.cell_mean(_latest(spark, folder, WarehouseSettings(as_of)))


def headline_kpis(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Dashboard headline figures."""
    s = WarehouseSettings(as_of)
    # Stored, because the sizes, the worst station and the mean each read it.
    fact = _stored(spark, _fact(spark, folder, s, LATEST_MEASURES), "fact")
    latest = marts.mart_latest_city(fact, _cities(spark, folder, s), s.as_of)
    return cells.headline_kpis(fact, latest)


def _daily_feed(spark: SparkSession, folder: str, s: WarehouseSettings) -> DataFrame:
    since = s.as_of.date() - timedelta(days=s.trend_days - 1)
    fact = _fact(spark, folder, s, DAILY_MEASURES, observed=True, since=since)
    daily = marts.mart_daily_city(fact, _cities(spark, folder, s), s.as_of)
    return cells.daily_feed(daily, s.as_of, s.trend_days)


def _profile_feed(spark: SparkSession, folder: str, s: WarehouseSettings) -> DataFrame:
    profile = marts.mart_hourly_profile(
        _fact(spark, folder, s, PM_AQI, observed=True), _cities(spark, folder, s), s.as_of
    )
    return cells.profile_feed(profile)


def daily_feed(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Daily means of the last 14 dates per station name and cell."""
    return _daily_feed(spark, folder, WarehouseSettings(as_of))


def profile_feed(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Local-hour PM2.5 means per station name and cell."""
    return _profile_feed(spark, folder, WarehouseSettings(as_of))


def cell_trend(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per-cell daily PM2.5 series over the last 14 dates."""
    return cells.cell_trend(_daily_feed(spark, folder, WarehouseSettings(as_of)))


def cell_trend_wide(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per-cell trend with one column per date."""
    return cells.cell_trend_wide(cells.cell_trend(_daily_feed(spark, folder, WarehouseSettings(as_of))))


def cell_profile(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Per-cell PM2.5 profile over the 24 local hours."""
    return cells.cell_profile(_profile_feed(spark, folder, WarehouseSettings(as_of)))


def cell_labels(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Sorted station names of every dashboard cell."""
    return cells.cell_labels(_latest(spark, folder, WarehouseSettings(as_of)))


def cell_ordinals(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Stable index and palette slot of every labelled cell."""
    return cells.cell_ordinals(cells.cell_labels(_latest(spark, folder, WarehouseSettings(as_of))))


# --- co-located stations ----------------------------------------------------------


def aligned_pairs(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Shared and equal hours of every station pair in different cells."""
    s = WarehouseSettings(as_of)
    return twins.aligned_pairs(_fact(spark, folder, s, PM_AQI), _cities(spark, folder, s))


def undeclared_twins(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Station pairs in different cells equal on every shared hour."""
    s = WarehouseSettings(as_of)
    return twins.undeclared_twins(_fact(spark, folder, s, PM_AQI), _cities(spark, folder, s))


def twin_groups(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Effective cells: components of declared cells and twin pairs."""
    s = WarehouseSettings(as_of)
    shared_scratch(spark, "twin-groups")  # makes sure a checkpoint folder exists
    return twins.twin_groups(_fact(spark, folder, s, PM_AQI), _cities(spark, folder, s))


def approx_undeclared_twins(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Undeclared twins, found from equal values instead of all pairs."""
    s = WarehouseSettings(as_of)
    return twins.approx_undeclared_twins(_fact(spark, folder, s, PM_AQI), _cities(spark, folder, s))


# --- data-quality checks ---------------------------------------------------------


def check_tables(spark: SparkSession, folder: str, s: WarehouseSettings) -> dict[str, DataFrame]:
    """The tables the default suite reads, derived lazily from the inputs."""
    raw = read_raw_readings(spark, folder)
    stations = read_stations(spark, folder)
    # Every check reads the fact: store it once instead of recomputing the
    # version shuffle in each check's branch of the plan.
    fact = _stored(spark, readings_fact(raw, stations, s, CHECK_MEASURES), "fact_hourly_air_quality")
    dims = registry_dimension(stations, s)
    return {
        "fact_hourly_air_quality": fact,
        "dim_city": dims,
        "stations": stations,
        "mart_latest_city": marts.mart_latest_city(fact, dims, s.as_of),
        "mart_daily_city": marts.mart_daily_city(fact, dims, s.as_of),
    }


def _single_check(
    spark: SparkSession,
    folder: str,
    position: int,
    as_of: datetime,
    measures: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """One check of the suite, aggregated straight from the readings and ``measures`` it needs.

    ``stored`` writes the fact first, for a check that reads it more than once.
    """
    s = WarehouseSettings(as_of)
    check = quality.default_suite(s)[position - 1]
    stations = read_stations(spark, folder)
    fact = readings_fact(read_raw_readings(spark, folder), stations, s, measures)
    if stored:
        fact = _stored(spark, fact, "fact_hourly_air_quality")
    dims = registry_dimension(stations, s)
    tables = {"fact_hourly_air_quality": fact, "dim_city": dims, "stations": stations}
    build = {"mart_latest_city": marts.mart_latest_city, "mart_daily_city": marts.mart_daily_city}.get(check.table)
    if build:
        tables[check.table] = build(fact, dims, s.as_of)
    return quality.run_checks(tables, [check], s).select(*quality.REPORT_COLUMNS)


def check_fact_not_empty(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: the fact has rows."""
    return _single_check(spark, folder, 1, as_of)


def check_null_keys(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: fact rows with a null key."""
    return _single_check(spark, folder, 2, as_of)


def check_unique_grain(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: station-hour keys held by several fact rows."""
    return _single_check(spark, folder, 3, as_of)


def check_referential_integrity(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: fact rows of unregistered stations."""
    return _single_check(spark, folder, 4, as_of)


def check_pm25_range(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: PM2.5 values outside 0 to 2000."""
    return _single_check(spark, folder, 5, as_of, ("pm2_5",))


def check_temperature_range(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: temperatures outside -20 to 60 degrees C."""
    return _single_check(spark, folder, 6, as_of, ("temperature_c",))


def check_latest_not_forecast(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: latest mart rows after the clock."""
    return _single_check(spark, folder, 7, as_of, LATEST_MEASURES)


def check_daily_not_future(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: daily mart rows dated after today."""
    return _single_check(spark, folder, 8, as_of, DAILY_MEASURES)


def check_freshness(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Error check: the newest ingest is recent."""
    return _single_check(spark, folder, 9, as_of)


def check_station_coverage(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Warning check: enough stations reported in the last 48 hours."""
    return _single_check(spark, folder, 10, as_of)


def check_undeclared_twins(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Warning check: undeclared twin pairs."""
    return _single_check(spark, folder, 11, as_of, PM_AQI, stored=True)


def check_pm25_null_rate(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """Warning check: PM2.5 mostly populated."""
    return _single_check(spark, folder, 12, as_of, ("pm2_5",))


def quality_gate(spark: SparkSession, folder: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    """All twelve checks in suite order, with the verdict of the gate.

    Returns the report with a ``blocks_publishing`` column: true on every row
    when an error-level check failed (the job would stop before exporting).
    """
    s = WarehouseSettings(as_of)
    report = quality.run_checks(check_tables(spark, folder, s), quality.default_suite(s), s)
    # The report holds one row per check, so one window over it is small.
    failed_error = (F.col("severity") == "error") & ~F.col("passed")
    blocked = F.max(failed_error).over(Window.partitionBy(F.lit(0)))
    return report.withColumn("blocks_publishing", blocked).select(
        "position", "check_name", "severity", "value", "passed", "note", "blocks_publishing"
    )
