"""The warehouse as it stood at past moments.

A version of a station-hour counts from its ingest until a newer version arrives. So one pass
over the versions tells when each one began and ceased to count, and running totals over
those events give the figures of every moment, without a rebuild for any of them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.functions.columns import decimal_number, second_timestamp_utc, stable_mean
from stationlake.operators import quality
from stationlake.operators.marts import as_of_literal


def known_by(raw: DataFrame, moment: datetime) -> DataFrame:
    """Raw rows that a fetch had delivered by a moment; rows without a stamp count as the oldest."""
    stamp = second_timestamp_utc("ingested_at")
    return raw.where(F.col("ingested_at").isNull() | (stamp <= as_of_literal(moment)))


def _outside(value: str, bounds: tuple[float, float]):
    return F.coalesce((F.col(value) < bounds[0]) | (F.col(value) > bounds[1]), F.lit(False))


def gate_history(
    raw: DataFrame, stations: DataFrame, first: datetime, last: datetime, settings: WarehouseSettings, every_hours: int = 6
) -> DataFrame:
    """The figures behind the error-level checks at each scheduled refresh, and which ones failed.

    Returns ``checked_at, fact_rows, pm2_5_out_of_range, temperature_out_of_range, last_ingest_at,
    failed_checks, note``, one row per moment from ``first`` to ``last``.

    Versions are first reduced to one per station-hour and moment, within each task, as one
    number: its stamp in seconds and two bits for the ranges. Of versions with equal stamps, one with a
    value out of range wins. Only one small row per moment is left for the running totals.
    """
    step = every_hours * 3600
    count = int((last - first).total_seconds()) // step + 1
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    # Later versions are dropped here, by their stamps. A condition on the moment would be moved down
    # to the scan by Spark, with the arithmetic below written out in full for every use of a stamp.
    by_then = known_by(keyed, first + timedelta(seconds=(count - 1) * step))
    known = by_then.join(stations.select("city_id"), "city_id", "left_semi")
    # Built from calendar parts, so the session's time zone plays no role.
    age = F.expr("datediff(to_date(stamp), DATE'1970-01-01') * 86400L + hour(stamp) * 3600 + minute(stamp) * 60 + second(stamp)")
    since = F.lit(int((first.replace(tzinfo=None) - datetime(1970, 1, 1)).total_seconds()))
    flags = _outside("pm2_5", settings.pm25_range).cast("bigint") * 2 + _outside(
        "temperature_2m", settings.temperature_range
    ).cast("bigint")
    versions = (
        known.select(
            "city_id",
            "observed_at",
            second_timestamp_utc("ingested_at").alias("stamp"),
            *[decimal_number(c).alias(c) for c in ("pm2_5", "temperature_2m")],
        )
        .select("city_id", "observed_at", flags.alias("flags"), age.alias("age"))
        .withColumn("moment", F.greatest(F.coalesce(F.ceil((F.col("age") - since) / step), F.lit(0)), F.lit(0)))
        .groupBy("city_id", "observed_at", "moment")
        .agg(F.max((F.coalesce("age", F.lit(-1)) + 1) * 4 + F.col("flags")).alias("newest"))
    )
    # A later moment means a later stamp, so each version replaces the one before.
    by_moment = Window.partitionBy("city_id", "observed_at").orderBy("moment")
    events = versions.withColumn("before", F.lag("newest").over(by_moment))

    def change(bit: int):
        def flag(c: str):
            return F.coalesce(F.shiftright(F.col(c), bit).bitwiseAND(F.lit(1)), F.lit(0))

        return F.sum(flag("newest") - flag("before"))

    per_moment = events.groupBy("moment").agg(
        F.count_if(F.col("before").isNull()).alias("rows"),
        change(1).alias("pm"),
        change(0).alias("temperature"),
        F.max(F.expr("newest div 4") - 1).alias("ingested"),
    )
    moments = raw.sparkSession.range(count).withColumnRenamed("id", "moment")
    so_far = Window.partitionBy(F.lit(0)).orderBy("moment")
    totals = moments.join(per_moment, "moment", "left").select(
        F.expr(f"timestampadd(SECOND, moment * {step}, TIMESTAMP_NTZ'{first:%Y-%m-%d %H:%M:%S}')").alias("checked_at"),
        *[
            F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(name)
            for c, name in (("rows", "fact_rows"), ("pm", "pm2_5_out_of_range"), ("temperature", "temperature_out_of_range"))
        ],
        F.max(F.when(F.col("ingested") >= 0, F.col("ingested"))).over(so_far).alias("ingested"),
    )
    stamped = totals.withColumn(
        "last_ingest_at", F.expr("timestampadd(SECOND, ingested, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    )
    return _verdicts(stamped, settings)


def _verdicts(totals: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """The failed error-level checks of each moment, with their notes."""
    stale = F.col("last_ingest_at") <= F.col("checked_at") - F.lit(timedelta(hours=settings.fresh_hours))
    failed = {
        "fact table is not empty": F.col("fact_rows") == 0,
        "pm2_5 within plausible range": F.col("pm2_5_out_of_range") > 0,
        "temperature within plausible range": F.col("temperature_out_of_range") > 0,
        "data is fresh": F.coalesce(stale, F.lit(True)),
    }
    notes = {check.name: check.note for check in quality.default_suite(settings)}

    def listed(text, separator: str):
        return F.nullif(F.concat_ws(separator, *[F.when(when, F.lit(text(name))) for name, when in failed.items()]), F.lit(""))

    return totals.select(
        "checked_at",
        "fact_rows",
        "pm2_5_out_of_range",
        "temperature_out_of_range",
        "last_ingest_at",
        listed(lambda name: name, ", ").alias("failed_checks"),
        F.coalesce(
            F.concat(F.lit("publishing was blocked: "), listed(lambda name: notes[name], "; ")), F.lit("publishing went ahead")
        ).alias("note"),
    )


def daily_means(fact: DataFrame, as_of: datetime, suffix: str) -> DataFrame:
    """Hours and PM2.5 mean per station and date of observed hours."""
    seen = fact.where(F.col("observed_at") <= as_of_literal(as_of))
    return seen.groupBy("city_id", "date_key").agg(
        F.count(F.lit(1)).alias(f"hours_{suffix}"), stable_mean("pm2_5", 2).alias(f"avg_pm2_5_{suffix}")
    )


def compare_daily_means(then: DataFrame, now: DataFrame, as_of: datetime) -> DataFrame:
    """Daily means as published at a moment beside what is known of the same hours today."""
    both = daily_means(then, as_of, "then").join(daily_means(now, as_of, "now"), ["city_id", "date_key"], "full")
    return both.na.fill(0, ["hours_then", "hours_now"]).select(
        "city_id", "date_key", "hours_then", "hours_now", "avg_pm2_5_then", "avg_pm2_5_now"
    )
