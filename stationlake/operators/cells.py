"""Dashboard feeds and cross-station figures that count a grid cell once.

Stations sharing an air-model grid cell report the same modelled values, so
cross-station figures (mean AQI, trend and profile charts) take one value per
cell. The feeds are ordered, small projections of the marts; the per-cell
figures are computed on Spark from them.

Cell keys follow the dashboard: the first non-empty of the feed row's
``aqi_grid``, ``city_id`` and ``city_name``. The latest feed carries
``city_id``; the daily and profile feeds do not, so a station declared with
an empty cell falls back to its id in the one and to its name in the others.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import cell_key, non_empty
from stationlake.operators.ordering import with_positions
from stationlake.sources.tables import checkpoint_root

PALETTE_SIZE = 8


def _worst_first(*tail: str):
    return [F.col("us_aqi").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tail]


def latest_feed(latest: DataFrame) -> DataFrame:
    """Latest reading per station, numbered worst air first.

    ``position`` orders by AQI descending (nulls last), then name, then id.
    """
    slim = latest.select("city_id", "city_name", "aqi_grid", "observed_at", "us_aqi")
    return with_positions(slim, _worst_first("city_name", "city_id"), "position").select(
        "city_id", "city_name", "aqi_grid", "observed_at", "us_aqi", "position"
    )


def worst_station(latest: DataFrame) -> DataFrame:
    """The first latest reading by AQI descending, then name and id; none without AQI.

    A top-1 sort: each partition keeps its own best row, then one row wins.
    """
    return (
        latest.where(F.col("us_aqi").isNotNull())
        .orderBy(*_worst_first("city_name", "city_id"))
        .limit(1)
        .select(
            "city_id",
            "city_name",
            "us_aqi",
            F.floor(F.col("us_aqi") + F.lit(0.5)).cast("bigint").alias("aqi_rounded"),
        )
    )


def latest_cell(latest: DataFrame) -> DataFrame:
    """Latest rows with their dashboard cell: ``aqi_grid``, else ``city_id``."""
    return latest.withColumn("cell", cell_key("aqi_grid", "city_id"))


def shared_cells(latest: DataFrame) -> DataFrame:
    """Flag latest readings whose cell holds more than one station.

    Counts per cell by a grouped aggregate joined back, rather than a window
    over the cell, so a crowded cell is counted with map-side partial counts.
    """
    cells = latest_cell(latest).select("city_id", "cell")
    counts = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("stations_in_cell"))
    return cells.join(counts, "cell").select(
        "city_id",
        "cell",
        F.col("stations_in_cell").cast("bigint"),
        (F.col("stations_in_cell") > 1).alias("shared"),
    )


def cell_values(latest: DataFrame) -> DataFrame:
    """One AQI per cell: the smallest of its stations' non-null latest AQIs."""
    return (
        latest_cell(latest)
        .where(F.col("us_aqi").isNotNull())
        .groupBy("cell")
        .agg(F.min("us_aqi").alias("us_aqi"))
    )


def cell_mean(latest: DataFrame) -> DataFrame:
    """Mean AQI with one vote per cell, and the number of cells (0 when none)."""
    return cell_values(latest).agg(
        F.avg("us_aqi").alias("mean_aqi"), F.count(F.lit(1)).alias("cells")
    )


def one_row(*parts: DataFrame) -> DataFrame:
    """Side-by-side columns of one-row frames, without a join.

    The frames (each one row, disjoint columns) are stacked with their
    missing columns null and folded by one global aggregate taking each
    column's non-null value, so no cross or nested-loop join is planned. A
    frame with no row leaves its columns null.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    columns = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def headline_kpis(fact: DataFrame, latest: DataFrame) -> DataFrame:
    """Fact size, stations, worst station and AQI, per-cell mean AQI and cells.

    Three one-row aggregates placed side by side. The worst station is the
    minimum of ``(-us_aqi, city_name, city_id)`` over latest readings with
    an AQI. Integers round as ``floor(x + 0.5)``; counts are 0, never null.
    """
    sizes = fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        F.countDistinct("city_id").cast("bigint").alias("stations"),
    )
    worst = (
        latest.where(F.col("us_aqi").isNotNull())
        .agg(F.min(F.struct((-F.col("us_aqi")).alias("neg"), "city_name", "city_id", "us_aqi")).alias("w"))
        .select(
            F.col("w.city_name").alias("worst_city_name"),
            F.floor(F.col("w.us_aqi") + F.lit(0.5)).cast("bigint").alias("worst_aqi"),
        )
    )
    mean = cell_mean(latest).select(
        F.floor(F.col("mean_aqi") + F.lit(0.5)).cast("bigint").alias("mean_aqi"),
        F.col("cells").cast("bigint"),
    )
    return one_row(sizes, worst, mean).select(
        "fact_rows", "stations", "worst_city_name", "worst_aqi", "mean_aqi", "cells"
    )


def daily_feed(daily: DataFrame, as_of: datetime, days: int = 14) -> DataFrame:
    """Daily mart rows of the last ``days`` dates (dates after today minus ``days``)."""
    first = as_of.date() - timedelta(days=days)
    return daily.where(
        (F.col("date_key") > F.lit(first)) & (F.col("date_key") <= F.lit(as_of.date()))
    ).select(
        "city_name",
        "aqi_grid",
        F.date_format("date_key", "yyyy-MM-dd").alias("date_key"),
        "avg_pm2_5",
        "avg_us_aqi",
    )


def profile_feed(profile: DataFrame) -> DataFrame:
    """Hourly profile mart rows: name, cell, local hour, PM2.5 mean."""
    return profile.select("city_name", "aqi_grid", "hour_of_day_local", "avg_pm2_5")


def _feed_cell() -> F.Column:
    # Daily and profile feed rows carry no city_id.
    return cell_key("aqi_grid", "city_name")


def cell_trend(feed: DataFrame) -> DataFrame:
    """Cell x date PM2.5 series over the feed's dates, gaps left null.

    A cell's value on a date is that of its feed row with the smallest name,
    even when null. The date axis is the feed's distinct dates, at most the
    trend window, so it is attached to every cell as a literal array.
    """
    checkpoint_root(feed.sparkSession)
    # The feed is read twice (its dates, then its values): checkpoint it so
    # the marts behind it are computed once.
    rows = feed.withColumn("cell", _feed_cell()).checkpoint(eager=True)
    rep = rows.groupBy("cell", "date_key").agg(
        F.min_by("avg_pm2_5", "city_name").alias("avg_pm2_5")
    )
    dates = sorted(r[0] for r in rows.select("date_key").distinct().collect())
    cells = rows.select("cell").distinct()
    grid = cells.select("cell", F.explode(F.array(*[F.lit(d) for d in dates])).alias("date_key")) if dates else cells.select("cell", F.lit(None).cast("string").alias("date_key")).where(F.lit(False))
    return grid.join(rep, ["cell", "date_key"], "left").select("cell", "date_key", "avg_pm2_5")


def cell_trend_wide(trend: DataFrame) -> DataFrame:
    """The per-cell trend as the chart consumes it: one row per cell, one column per date.

    A pivot over the trend's own dates (at most the trend window), with the
    value list given explicitly so Spark plans a single aggregate without a
    separate pass to discover the pivot values.
    """
    dates = sorted(r[0] for r in trend.select("date_key").distinct().collect())
    return trend.groupBy("cell").pivot("date_key", dates).agg(F.first("avg_pm2_5"))


def cell_profile(feed: DataFrame) -> DataFrame:
    """Cell x local hour (0-23) PM2.5 profile, gaps left null.

    Same representative rule as :func:`cell_trend`; the hour axis is fixed.
    """
    rows = feed.withColumn("cell", _feed_cell())
    rep = rows.groupBy("cell", "hour_of_day_local").agg(
        F.min_by("avg_pm2_5", "city_name").alias("avg_pm2_5")
    )
    grid = (
        rows.select("cell")
        .distinct()
        .select(
            "cell",
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))).alias(
                "hour_of_day_local"
            ),
        )
    )
    return grid.join(rep, ["cell", "hour_of_day_local"], "left").select(
        "cell", "hour_of_day_local", "avg_pm2_5"
    )


def cell_labels(latest: DataFrame) -> DataFrame:
    """Per cell, its distinct station names sorted by code point, joined by ' / '.

    Stations are those of the latest mart. A station with a non-empty cell
    joins that cell; one declared with an empty cell joins two: its id (the
    latest feed's key) and its name (the daily and profile feeds' key).
    """
    g = F.col("aqi_grid")
    members = latest.select(
        F.explode(
            F.when(
                non_empty(g).isNotNull(),
                F.array(F.struct(g.alias("cell"), F.col("city_name").alias("name"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("city_id").alias("cell"), F.col("city_name").alias("name")),
                    F.struct(F.col("city_name").alias("cell"), F.col("city_name").alias("name")),
                )
            )
        ).alias("m")
    ).select("m.cell", "m.name")
    return members.groupBy("cell").agg(
        F.array_join(F.array_sort(F.collect_set("name")), " / ").alias("label")
    )


def cell_ordinals(labels: DataFrame) -> DataFrame:
    """Stable 0-based index per labelled cell and the palette slot it picks.

    Ordered by label under the Unicode root collation, ties broken by the
    cell's code points.
    """
    ranked = with_positions(
        labels,
        [F.collate(F.col("label"), "UNICODE").asc(), F.col("cell").asc()],
        "ordinal",
    )
    return ranked.select(
        "cell",
        "label",
        (F.col("ordinal") - 1).cast("bigint").alias("ordinal"),
        F.pmod(F.col("ordinal") - 1, F.lit(PALETTE_SIZE)).cast("bigint").alias("palette_index"),
    )
