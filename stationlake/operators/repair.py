"""Hours that stations lack, and what fetches can still bring back.

Hours are kept as bits, 64 to a row, so a station's whole window is a few rows and hours
present, fetched and missing are compared as sets.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import epoch_hour, minute_timestamp
from stationlake.operators.marts import as_of_literal
from stationlake.sources.payloads import feed_requests

BITS = 64
_EPOCH = datetime(1970, 1, 1)


def _hours(moment: datetime) -> int:
    return int((moment.replace(tzinfo=None) - _EPOCH).total_seconds()) // 3600


def hour_bits(rows: DataFrame, name: str) -> DataFrame:
    """``city_id, block`` and a bit for each hour of the block found in ``observed_at``."""
    at = rows.select("city_id", epoch_hour("observed_at").alias("hour"))
    bit = F.expr(f"shiftleft(1L, CAST(hour % {BITS} AS INT))")
    return at.groupBy("city_id", F.expr(f"hour div {BITS}").alias("block")).agg(F.bit_or(bit).alias(name))


def find_gaps(
    raw: DataFrame, fetched: DataFrame, stations: DataFrame, as_of: datetime, reach_days: int = 92
) -> DataFrame:
    """Per registered station, the full hours without any raw row, up to ``reach_days`` back.

    ``fetched`` holds ``city_id`` and ``observed_at`` of fetched hours that are not in the raw zone
    yet. Returns ``city_id, missing_hours, repaired_hours, remaining_hours, first_remaining,
    past_days``: how many missing hours the fetches cover, the earliest one they do not, and how far
    back the next fetch must reach for it. The last two are null when nothing remains. Stations
    without any row lack every hour.
    """
    start = datetime.combine(as_of.date() - timedelta(days=reach_days), datetime.min.time())
    first, last = _hours(start), _hours(as_of)
    keyed = raw.where(F.col("city_id").isNotNull() & (F.col("observed_at") >= F.lit(f"{start:%Y-%m-%d}")))
    present = hour_bits(keyed.select("city_id", minute_timestamp("observed_at").alias("observed_at")), "present")
    held = hour_bits(fetched, "fetched")
    blocks = stations.sparkSession.range(first // BITS, last // BITS + 1).select(
        F.col("id").alias("block"),
        # All hours of the window: bits from its first hour on, up to its last one.
        F.expr(
            f"shiftleft(-1L, CAST(greatest({first} - id * {BITS}, 0) AS INT)) & "
            f"shiftrightunsigned(-1L, CAST(greatest((id + 1) * {BITS} - 1 - {last}, 0) AS INT))"
        ).alias("window"),
    )
    sets = (
        stations.select("city_id")
        .join(F.broadcast(blocks))  # one row for every 64 hours of the window
        .join(present, ["city_id", "block"], "left")
        .join(held, ["city_id", "block"], "left")
        .withColumn("missing", F.expr("window & ~coalesce(present, 0L)"))
        .withColumn("remaining", F.expr("missing & ~coalesce(fetched, 0L)"))
    )
    lowest = f"block * {BITS} + bit_count((remaining & -remaining) - 1)"
    gaps = sets.groupBy("city_id").agg(
        F.sum(F.bit_count("missing")).alias("missing_hours"),
        F.sum(F.bit_count("remaining")).alias("remaining_hours"),
        F.min(F.expr(f"IF(remaining = 0, NULL, {lowest})")).alias("hour"),
    )
    earliest = F.expr("timestampadd(HOUR, hour, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return gaps.select(
        "city_id",
        "missing_hours",
        (F.col("missing_hours") - F.col("remaining_hours")).alias("repaired_hours"),
        "remaining_hours",
        earliest.alias("first_remaining"),
        F.datediff(as_of_literal(as_of).cast("date"), earliest.cast("date")).alias("past_days"),
    )


def backfill_requests(gaps: DataFrame, stations: DataFrame) -> DataFrame:
    """One air and one weather request per station that still lacks hours, reaching back far enough."""
    lacking = gaps.where("remaining_hours > 0").select("city_id", F.col("past_days").alias("reach"))
    plan = feed_requests(stations.join(lacking, "city_id", "left_semi"))
    return plan.join(lacking, "city_id").withColumn("past_days", F.col("reach")).drop("reach")
