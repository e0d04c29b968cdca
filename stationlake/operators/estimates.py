"""Estimates of PM2.5 readings that were never taken."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings


def estimate_pm25(fact: DataFrame, hidden: Column, settings: WarehouseSettings) -> DataFrame:
    """An estimate for each fact row without PM2.5, and for each row that ``hidden`` marks.

    A reading is taken as the station's usual value at that hour of day times how high that day
    was: the median of the day's other readings, each divided by the usual value of its hour.
    Stations without readings on a day take the day's factor over all stations, and stations that
    never read anything at an hour take the hour's usual value over all stations. Both factors are
    medians, so single wrong values move nothing; values outside the plausible range are not learned from.

    Hidden rows are left out of everything learned, which shows how good the estimates are.
    Returns ``city_id, observed_at, hidden, actual, estimate``; ``actual`` is null unless hidden.
    Estimates are never null or negative.
    """
    rows = fact.select(
        "city_id", "observed_at", "date_key", "hour_of_day", "pm2_5", (hidden & F.col("pm2_5").isNotNull()).alias("hidden")
    )
    known = rows.where(~F.col("hidden") & F.col("pm2_5").between(*settings.pm25_range))
    usual = known.groupBy("city_id", "hour_of_day").agg(F.median("pm2_5").alias("usual"))
    usual_anywhere = known.groupBy("hour_of_day").agg(F.percentile_approx("pm2_5", 0.5).alias("usual_anywhere"))
    relative = known.join(usual, ["city_id", "hour_of_day"]).where("usual > 0").withColumn("ratio", F.col("pm2_5") / F.col("usual"))
    level = relative.groupBy("city_id", "date_key").agg(F.median("ratio").alias("level"))
    level_anywhere = relative.groupBy("date_key").agg(F.percentile_approx("ratio", 0.5).alias("level_anywhere"))
    wanted = (
        rows.where(F.col("hidden") | F.col("pm2_5").isNull())
        .join(usual, ["city_id", "hour_of_day"], "left")
        .join(usual_anywhere, "hour_of_day", "left")
        .join(level, ["city_id", "date_key"], "left")
        .join(level_anywhere, "date_key", "left")
    )
    estimate = F.coalesce("usual", "usual_anywhere", F.lit(0.0)) * F.coalesce("level", "level_anywhere", F.lit(1.0))
    return wanted.select("city_id", "observed_at", "hidden", F.when(F.col("hidden"), F.col("pm2_5")).alias("actual"), estimate.alias("estimate"))
