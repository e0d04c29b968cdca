"""What people breathed: spells of unhealthy air, and PM2.5 without the effect of the weather."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEATHER = ("temperature_c", "humidity_pct", "wind_speed_kmh")


def unhealthy_spells(observed: DataFrame, stations: DataFrame, above: float = 150.0) -> DataFrame:
    """Longest runs of consecutive hours in which a cell's AQI is over ``above``.

    ``observed`` has one row per station and hour. A cell's AQI is the highest of its
    stations; an hour without any ends a run. A station without a declared cell, or with an empty
    one, is a cell of its own. ``people`` is the population of all stations of the cell.

    Only unhealthy hours are shuffled, reduced to one row per cell and hour before they are put in
    order, so a cell's window is bounded by the hours of the history.
    """
    cells = stations.select(
        "city_id", "population", F.coalesce(F.expr("nullif(aqi_grid, '')"), F.col("city_id")).alias("cell")
    )
    people = cells.groupBy("cell").agg(F.coalesce(F.sum("population"), F.lit(0)).cast("bigint").alias("people"))
    hours = (
        observed.where(F.col("us_aqi") > above)
        .join(cells.select("city_id", "cell"), "city_id")
        .groupBy("cell", "observed_at")
        .agg(F.max("us_aqi").alias("us_aqi"))
    )
    in_order = Window.partitionBy("cell").orderBy("observed_at")
    hour_before = F.col("observed_at") - F.expr("INTERVAL 1 HOUR")
    starts = F.when(F.lag("observed_at").over(in_order) == hour_before, 0).otherwise(1)
    return (
        hours.withColumn("starts", starts)
        .withColumn("spell", F.sum("starts").over(in_order))
        .groupBy("cell", "spell")
        .agg(
            F.min("observed_at").alias("started_at"),
            F.count(F.lit(1)).alias("hours"),
            F.max("us_aqi").alias("peak_us_aqi"),
        )
        .join(people, "cell")
        .select("cell", "started_at", "hours", "peak_us_aqi", "people")
    )


def _effects(months: pd.DataFrame) -> np.ndarray:
    """Least-squares effect of each weather measure, from the moments of a station's months.

    Dependent or constant measures share or lose their effect; the fitted values stay the same.
    """
    names = ("pm2_5", *WEATHER)
    n = months["hours"].to_numpy(float)
    means = months[[f"mean {a}" for a in names]].to_numpy(float)
    apart = means - n @ means / n.sum()
    moments = (apart.T * n) @ apart
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            moments[i, j] += n @ months[f"{min(a, b)} by {max(a, b)}"].to_numpy(float)
    spread = np.sqrt(np.diag(moments)[1:] / n.sum())
    varies = spread > 1e-9 * (1 + np.abs(means[:, 1:]).max(axis=0))
    scale = np.where(varies, 1 / np.where(varies, spread, 1), 0)
    inverse = np.linalg.pinv(moments[1:, 1:] * np.outer(scale, scale), rcond=1e-10, hermitian=True)
    return scale * (inverse @ (scale * moments[1:, 0]))


def _adjust(months: pd.DataFrame) -> pd.DataFrame:
    weather = months[[f"mean {a}" for a in WEATHER]].to_numpy(float)
    n = months["hours"].to_numpy(float)
    usual = n @ weather / n.sum()
    return pd.DataFrame(
        {
            "city_id": months["city_id"],
            "month": months["month"],
            "hours": months["hours"],
            "avg_pm2_5": months["mean pm2_5"],
            "adjusted_pm2_5": months["mean pm2_5"] - (weather - usual) @ _effects(months),
        }
    )


def weather_adjusted_trend(observed: DataFrame) -> DataFrame:
    """Monthly mean PM2.5 per station, measured and adjusted to the station's usual weather.

    Per station, PM2.5 is fitted by temperature, humidity and wind over all hours that have all four
    in plausible ranges. The adjusted value of an hour is what the fit leaves over plus the station's
    mean. Hours are aggregated to means and covariances per month in Spark; the fit needs only these few
    rows per station, however many hours there are.
    """
    used = observed.where(
        F.col("pm2_5").between(0, 2000)
        & F.col("temperature_c").between(-20, 60)
        & F.col("humidity_pct").isNotNull()
        & F.col("wind_speed_kmh").isNotNull()
    )
    names = sorted(("pm2_5", *WEATHER))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    months = used.groupBy("city_id", F.date_format("observed_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(a).alias(f"mean {a}") for a in names],
        *[F.covar_pop(a, b).alias(f"{a} by {b}") for a, b in pairs],
    )
    return months.groupBy("city_id").applyInPandas(
        lambda rows: _adjust(rows),
        "city_id string, month string, hours bigint, avg_pm2_5 double, adjusted_pm2_5 double",
    )
