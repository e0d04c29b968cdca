"""Raw rows that break an error-level check, set aside with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.functions.columns import decimal_number
from stationlake.operators import quality

QUARANTINE_COLUMNS = ("city_id", "observed_at", "ingested_at", "pm2_5", "temperature_2m", "source_file", "reasons", "note")


def judge_rows(raw: DataFrame, stations: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Every raw row with ``reasons``: the checks it breaks, in suite order, or null.

    ``note`` tells what these failures mean. Repeated and superseded rows are judged like any
    other; a null key or measure breaks no check but the one on null keys.
    """
    known = stations.select(F.col("city_id").alias("registered")).distinct()
    rows = raw.join(known, raw["city_id"] == F.col("registered"), "left")

    def outside(column: str, bounds: tuple[float, float]):
        value = decimal_number(column)
        return (value < bounds[0]) | (value > bounds[1])

    broken = {
        "no null keys": F.col("city_id").isNull() | F.col("observed_at").isNull(),
        "referential integrity": F.col("city_id").isNotNull() & F.col("registered").isNull(),
        "pm2_5 within plausible range": outside("pm2_5", settings.pm25_range),
        "temperature within plausible range": outside("temperature_2m", settings.temperature_range),
    }
    notes = {check.name: check.note for check in quality.default_suite(settings)}

    def listed(separator: str, text):
        parts = [F.when(when, F.lit(text(name))) for name, when in broken.items()]
        return F.nullif(F.concat_ws(separator, *parts), F.lit(""))

    judged = rows.withColumn("reasons", listed(", ", lambda name: name)).withColumn("note", listed("; ", notes.get))
    return judged.select(*raw.columns, "reasons", "note")


def split_rows(raw: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted and the quarantined rows, each to a folder of its own, in one pass.

    Returns both as stored. A row lies in exactly one of them.
    """
    judged = judge_rows(raw, stations, settings)
    judged.withColumn("quarantined", F.col("reasons").isNotNull()).write.partitionBy("quarantined").parquet(root)
    stored = raw.sparkSession.read.schema(judged.schema.add("quarantined", "boolean")).parquet(root)
    accepted = stored.where("NOT quarantined").select(*raw.columns)
    return accepted, stored.where("quarantined").drop("quarantined")
