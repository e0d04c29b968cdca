"""Upkeep of a stored warehouse: new fetch runs change only the dates they touch.

Staging, the fact and the daily mart are stored in one folder per UTC date. A refresh
compares the new readings with the stored ones of the same dates, keeps the newer version of
each station-hour, and rewrites the dates where a new reading won. Figures over the whole
history come from ``hour_sums``: exact sums per month, station and local hour, of which a
refresh recomputes only the months it touches.

Staging is written last. A refresh that stopped half way therefore finds its readings still
new, and writes the same dates again. Applied once more, the same runs change nothing.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.config import READING_KEY, WarehouseSettings
from stationlake.functions.columns import half_away_round
from stationlake.operators import marts, star
from stationlake.operators.staging import latest_readings
from stationlake.plans.warehouse import save_table
from stationlake.sources.tables import path_exists, shared_scratch

# The column that splits each stored table into folders; the other tables are one folder.
PARTITIONS = {
    "stg_readings": "day",
    "fact_hourly_air_quality": "date_key",
    "mart_daily_city": "date_key",
    "hour_sums": "month",
}


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a stored warehouse."""
    df = spark.read.parquet(f"{root}/{name}")
    return df.drop("day") if name == "stg_readings" else df


def _write(df: DataFrame, root: str, name: str, whole: bool) -> DataFrame:
    """Replace a table, or only the partitions that ``df`` has rows of."""
    path, by = f"{root}/{name}", PARTITIONS.get(name)
    writer = df.hint("rebalance", by) if by else df
    writer = writer.write.mode("overwrite")
    if by:
        writer = writer.partitionBy(by).option("partitionOverwriteMode", "static" if whole else "dynamic")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def hour_sums(fact: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """Exact sums per month, station and local hour, from which whole-history figures add up."""
    seen = F.col("observed_at") <= marts.as_of_literal(settings.as_of)

    def exact(c: str):
        return F.sum(F.when(seen, F.col(c).try_cast("decimal(18,4)"))).alias(f"{c}_sum")

    return fact.groupBy(F.date_format("date_key", "yyyy-MM").alias("month"), "city_id", "hour_of_day_local").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(seen).alias("observed"),
        *[f(c) for c in ("pm2_5", "us_aqi") for f in (exact, lambda c: F.count(F.when(seen, F.col(c))).alias(f"{c}_n"))],
        F.min("observed_at").alias("earliest"),
        F.max("observed_at").alias("latest"),
        F.max("ingested_at").alias("ingested"),
    )


def _profile(sums: DataFrame, cities: DataFrame) -> DataFrame:
    """The hourly-profile mart from stored sums."""
    named = sums.where("observed > 0").join(cities.select("city_id", "city_name", "aqi_grid"), "city_id")
    total = named.groupBy("city_name", "aqi_grid", "hour_of_day_local").agg(
        *[F.sum(c).alias(c) for c in ("pm2_5_sum", "pm2_5_n", "us_aqi_sum", "us_aqi_n", "observed")]
    )

    def mean(c: str, digits: int):
        return half_away_round(F.col(f"{c}_sum").cast("double") / F.col(f"{c}_n"), digits).alias(f"avg_{c}")

    keys = ("city_name", "aqi_grid", "hour_of_day_local")
    return total.select(*keys, mean("pm2_5", 2), mean("us_aqi", 1), F.col("observed").alias("sample_size"))


def _health(sums: DataFrame, settings: WarehouseSettings) -> DataFrame:
    """The health mart from stored sums."""
    return sums.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.countDistinct("city_id").alias("cities"),
        F.min("earliest").alias("earliest_observation"),
        F.max("latest").alias("latest_observation"),
        F.max("ingested").alias("last_ingest_at"),
    ).withColumn("built_at", marts.as_of_literal(settings.as_of))


def store_warehouse(
    spark: SparkSession, raw: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str
) -> None:
    """Build the eight tables from raw rows and store them for later refreshes."""
    staged = save_table(latest_readings(raw), shared_scratch(spark, "staged"), "stg_readings")
    cities = _write(star.dim_city(stations), root, "dim_city", True)
    _write_readings(staged, cities, settings, root, None)
    _write(staged.withColumn("day", F.to_date("observed_at")), root, "stg_readings", True)


def _write_readings(
    staged: DataFrame, cities: DataFrame, settings: WarehouseSettings, root: str, days: list[date] | None
) -> None:
    """Write everything that follows from staged readings of some dates, or of all."""
    spark, whole = staged.sparkSession, days is None
    fact = _write(
        star.fact_hourly(staged, cities, settings.local_zone, settings.who_pm25), root, "fact_hourly_air_quality", whole
    )
    dated = fact if whole else fact.where(F.col("date_key").isin(days))
    _write(marts.mart_daily_city(dated, cities, settings.as_of), root, "mart_daily_city", whole)

    latest = marts.mart_latest_city(dated, cities, settings.as_of)
    if not whole:
        # The stored reading stays where the dates hold no later one of its station.
        stored = spark.read.parquet(f"{root}/mart_latest_city")
        newer = latest.select("city_id", F.col("observed_at").alias("newest"))
        stored = stored.join(newer, "city_id", "left").where("newest IS NULL OR observed_at > newest").drop("newest")
        latest = latest.join(stored.select("city_id"), "city_id", "left_anti").select(*latest.columns).union(stored.select(*latest.columns))
        latest = save_table(latest, shared_scratch(spark, "latest"), "mart_latest_city")
    _write(latest, root, "mart_latest_city", True)

    months = None if whole else sorted({f"{d:%Y-%m}" for d in days})
    # Whole months as date bounds, so that only their folders are read.
    monthly = fact if whole else fact.where(
        " OR ".join(f"date_key BETWEEN DATE'{m}-01' AND last_day(DATE'{m}-01')" for m in months)
    )
    sums = _write(hour_sums(monthly, settings), root, "hour_sums", whole)
    _write(_profile(sums, cities), root, "mart_hourly_profile", True)
    _write(_health(sums, settings), root, "mart_warehouse_health", True)

    dates = star.dim_date(staged)
    if not whole:
        known = spark.read.parquet(f"{root}/dim_date").select(F.col("date_key").cast("timestamp_ntz").alias("observed_at"))
        span = staged.select("observed_at").union(known)
        dates = save_table(star.dim_date(span), shared_scratch(spark, "dates"), "dim_date")
        if dates.count() == known.count():
            return
    _write(dates, root, "dim_date", True)


def refresh_warehouse(
    spark: SparkSession, new_rows: DataFrame, stations: DataFrame, settings: WarehouseSettings, root: str
) -> DataFrame:
    """Bring a stored warehouse up to date with new raw text rows.

    A new reading replaces a stored one only if it was ingested later (a null stamp is the
    oldest), so ties leave the stored row. Dates are rewritten where a new reading won, and
    where the clock has passed forecast hours since the last refresh. After a change of
    the registry all tables but staging are built anew.

    Returns the fact rows added or replaced: ``city_id, observed_at, change, ingested_at,
    pm2_5_before, pm2_5_after``.
    """
    scratch = shared_scratch(spark, "refresh")
    day = F.to_date("observed_at")
    new = save_table(latest_readings(new_rows).withColumn("day", day), scratch, "new")
    new_days = [r[0] for r in new.select("day").distinct().collect()]
    stored = spark.read.parquet(f"{root}/stg_readings")
    before = stored.where(F.col("day").isin(new_days)).select(
        *READING_KEY, F.col("ingested_at").alias("stored_stamp"), F.col("pm2_5").alias("pm2_5_before"), F.lit(True).alias("known")
    )
    newer = (F.col("ingested_at") > F.col("stored_stamp")) | (F.col("stored_stamp").isNull() & F.col("ingested_at").isNotNull())
    won = save_table(new.join(before, list(READING_KEY), "left").where(F.col("known").isNull() | newer), scratch, "won")

    cities = star.dim_city(stations)
    old_cities = spark.read.parquet(f"{root}/dim_city")
    changes = won.join(cities.select("city_id"), "city_id", "left_semi").select(
        *READING_KEY,
        F.when(F.col("known"), "replaced").otherwise("added").alias("change"),
        "ingested_at",
        "pm2_5_before",
        F.col("pm2_5").alias("pm2_5_after"),
    )

    won_days = [r[0] for r in won.select("day").distinct().collect()]
    days: list[date] | None = sorted(set(won_days) | _passed_days(spark, root, settings))
    if not cities.exceptAll(old_cities).isEmpty() or not old_cities.exceptAll(cities).isEmpty():
        cities, days = _write(cities, root, "dim_city", True), None
    else:
        cities = old_cities
    if days == []:
        return changes
    current = stored if days is None else stored.where(F.col("day").isin(days))
    merged = current.join(won, list(READING_KEY), "left_anti").unionByName(won.select(*stored.columns))
    staged = save_table(merged, scratch, "staged")
    _write_readings(staged.drop("day"), cities, settings, root, days)
    if won_days:
        _write(staged.where(F.col("day").isin(won_days)), root, "stg_readings", False)
    return changes


def _passed_days(spark: SparkSession, root: str, settings: WarehouseSettings) -> set[date]:
    """Dates whose forecast hours became observations since the stored warehouse was built."""
    if not path_exists(spark, f"{root}/mart_warehouse_health"):
        return set()
    built = spark.read.parquet(f"{root}/mart_warehouse_health").first()["built_at"]
    now = settings.as_of.replace(tzinfo=None)
    return {built.date() + timedelta(days=n) for n in range((now.date() - built.date()).days + 1)} if now > built else set()
