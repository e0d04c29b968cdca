"""Day-partitioned Parquet tables updated by whole-day versions.

Layout: ``<root>/day=YYYY-MM-DD/gen=N/part-*.parquet``. An update of some days
writes new versions of just those days (``gen`` = the writer's batch number);
readers take the newest version of every day. A replayed update writes the
same rows to the same version folder (overwriting only that folder), so
updates are idempotent, and old versions stay readable while a new one is
written. Used by the streaming upserts and the incremental daily refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.sources.tables import path_exists, small_splits

_DAY_GEN = r"/day=([0-9]{4}-[0-9]{2}-[0-9]{2})/gen=([0-9]+)/"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """(day, gen) of every stored version folder with data."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "day string, gen bigint")
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path")
    )
    return (
        listing.select(
            F.regexp_extract("path", _DAY_GEN, 1).alias("day"),
            F.regexp_extract("path", _DAY_GEN, 2).cast("bigint").alias("gen"),
        )
        .where(F.col("day") != "")
        .distinct()
    )


def newest(
    spark: SparkSession, root: str, days: list[str] | None = None, below: int | None = None
) -> dict[str, int]:
    """Newest version per day, optionally only some days and versions below a bound.

    One small row per day reaches the driver.
    """
    if not path_exists(spark, root):
        return {}
    v = versions(spark, root)
    if below is not None:
        v = v.where(F.col("gen") < below)
    if days is not None:
        v = v.where(F.col("day").isin(days))
    return {r["day"]: int(r["gen"]) for r in v.groupBy("day").agg(F.max("gen").alias("gen")).collect()}


def read_days(spark: SparkSession, root: str, chosen: dict[str, int]) -> DataFrame | None:
    """Rows of the chosen version of each day, with ``day``; None when none chosen."""
    if not chosen:
        return None
    base = root.rstrip("/")
    paths = [f"{base}/day={d}/gen={g}" for d, g in sorted(chosen.items())]
    df = spark.read.option("basePath", base).parquet(*paths)
    return df.withColumn("day", F.col("day").cast("string")).drop("gen")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as of now: the newest version of every day."""
    return read_days(spark, root, newest(spark, root))


def write_days(df: DataFrame, root: str, gen: int) -> None:
    """Write ``df`` (with a ``day`` column) as version ``gen`` of its days.

    Dynamic partition overwrite replaces only the ``(day, gen)`` folders the
    rows belong to, so replaying the same update is harmless.
    """
    writer = (
        df.withColumn("gen", F.lit(gen).cast("bigint"))
        .repartition("day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "gen")
    )
    with small_splits(df.sparkSession):
        writer.parquet(root.rstrip("/"))
