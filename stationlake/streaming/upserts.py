"""Streaming maintenance of staged readings, the daily mart and the latest mart.

Raw rows arrive as a stream in any order; late and out-of-order versions are
normal. No watermark is used, because a backfill may correct an hour weeks
later and must still win. Each micro-batch is folded into stored,
day-partitioned tables (see :mod:`stationlake.sources.versioned`):

* staged readings: per touched day, the previous version of the day's rows
  and the batch's rows are reduced with the latest-version rule and written
  as a new version of the day (a row older than the stored one changes
  nothing; a newer one replaces the whole row, nulls included);
* the daily mart: recomputed for the touched days from their new staged rows;
* the latest mart: per touched station, the newer of its stored latest row
  and its newest observed row among the touched days.

A micro-batch writes versions numbered by its batch id and reads only older
versions, so a batch replayed after a failure rewrites the same folders with
the same rows: the stored result is exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.config import WarehouseSettings
from stationlake.functions.columns import stable_mean
from stationlake.operators.marts import as_of_literal
from stationlake.operators.staging import (
    STAGED_COLUMNS,
    newest_text_rows,
    parse_measures,
    stamp_readings,
)
from stationlake.sources import versioned
from stationlake.sources.rawzone import TEXT_SCHEMA
from stationlake.sources.tables import small_splits

DAILY_STREAM_COLUMNS = (
    "city_id",
    "date_key",
    "hours_observed",
    "avg_pm2_5",
    "max_pm2_5",
    "hours_above_who",
)
LATEST_STREAM_COLUMNS = ("city_id", "observed_at", "ingested_at", "pm2_5", "us_aqi")


@dataclass(frozen=True)
class StreamTables:
    """Where the streaming tables live."""

    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/stg_readings"

    @property
    def daily(self) -> str:
        return f"{self.root}/daily_city"

    @property
    def latest(self) -> str:
        return f"{self.root}/latest_city"


def raw_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw JSON lines landing in ``source`` as a stream of text rows.

    Each landed file is read once; new lines must arrive as new files.
    """
    reader = spark.readStream.schema(TEXT_SCHEMA).option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(source)


def _daily(staged: DataFrame, settings: WarehouseSettings) -> DataFrame:
    observed = staged.where(F.col("observed_at") <= as_of_literal(settings.as_of))
    return observed.groupBy("city_id", F.to_date("observed_at").alias("date_key")).agg(
        F.count(F.lit(1)).alias("hours_observed"),
        stable_mean("pm2_5", 2).alias("avg_pm2_5"),
        F.max("pm2_5").alias("max_pm2_5"),
        F.count_if(F.col("pm2_5") > F.lit(settings.who_pm25)).cast("bigint").alias("hours_above_who"),
    )


def fold_batch(
    batch: DataFrame,
    batch_id: int,
    tables: StreamTables,
    stations: DataFrame,
    settings: WarehouseSettings,
) -> None:
    """Fold one micro-batch of raw text rows into the three stored tables."""
    spark = batch.sparkSession
    # Kept, because the batch's days and its rows are both needed and its lines cost more to parse than to hold.
    arrived = newest_text_rows(
        stamp_readings(batch).withColumn("day", F.date_format("observed_at", "yyyy-MM-dd"))
    ).persist()
    with small_splits(spark):
        touched = [r["day"] for r in arrived.select("day").distinct().collect()]
    if not touched:
        arrived.unpersist()
        return
    gen = int(batch_id) + 1

    # Staged rows of the touched days as of the previous batch. They keep
    # their measures as raw text, so a later tie on the ingest stamp is
    # broken exactly as a full rebuild would break it.
    previous = versioned.read_days(
        spark, tables.staged, versioned.newest(spark, tables.staged, touched, below=gen)
    )
    combined = arrived if previous is None else newest_text_rows(previous.unionByName(arrived))
    versioned.write_days(combined, tables.staged, gen)
    arrived.unpersist()
    stored = parse_measures(versioned.read_days(spark, tables.staged, {d: gen for d in touched}))

    # Daily mart of the touched days, registered stations only.
    known = stored.join(stations.select("city_id"), "city_id", "left_semi")
    daily = _daily(known, settings).withColumn("day", F.date_format("date_key", "yyyy-MM-dd"))
    versioned.write_days(daily, tables.daily, gen)

    # Latest observed reading per station: newest hour wins; the stored row
    # for the same hour is superseded by the touched day's current winner.
    candidates = (
        known.where(F.col("observed_at") <= as_of_literal(settings.as_of))
        .groupBy("city_id")
        .agg(F.max_by(F.struct(*LATEST_STREAM_COLUMNS), F.col("observed_at")).alias("r"))
        .select("r.*")
    )
    old = versioned.read_days(spark, tables.latest, versioned.newest(spark, tables.latest, below=gen))
    if old is not None:
        old_rows = old.select(*LATEST_STREAM_COLUMNS).withColumn("_new", F.lit(0))
        pool = old_rows.unionByName(candidates.withColumn("_new", F.lit(1)))
        w = Window.partitionBy("city_id").orderBy(F.col("observed_at").desc(), F.col("_new").desc())
        merged = pool.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_new")
    else:
        merged = candidates
    # The latest table is small (one row per station); it is stored as one
    # version under a fixed day key.
    versioned.write_days(merged.withColumn("day", F.lit("1970-01-01")), tables.latest, gen)


def start_upserts(
    stream: DataFrame,
    tables: StreamTables,
    stations: DataFrame,
    settings: WarehouseSettings,
    checkpoint: str,
    available_now: bool = True,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Start folding a raw-row stream into the stored tables with checkpointed progress.

    A long-running stream needs a ``clock`` that gives the current UTC time: each
    micro-batch then tells observations from forecasts by it, not by ``settings.as_of``.
    """

    def fold(rows: DataFrame, batch_id: int) -> None:
        now = replace(settings, as_of=clock()) if clock else settings
        fold_batch(rows, batch_id, tables, stations, now)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_staged(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    df = versioned.read_current(spark, tables.staged)
    return None if df is None else parse_measures(df).select(*STAGED_COLUMNS)


def current_daily(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    df = versioned.read_current(spark, tables.daily)
    return None if df is None else df.select(*DAILY_STREAM_COLUMNS)


def current_latest(spark: SparkSession, tables: StreamTables) -> DataFrame | None:
    df = versioned.read_current(spark, tables.latest)
    return None if df is None else df.select(*LATEST_STREAM_COLUMNS)
