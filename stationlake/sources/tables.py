"""Readers of the input tables and the shared scratch area.

Input tables are Parquet files named after the table inside one folder
(``<folder>/raw_readings.parquet`` and so on). Readers select the columns
they need by name so Spark prunes the scan.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.config import RAW_COLUMNS

STATION_COLUMNS = ("city_id", "name", "governorate", "lat", "lon", "population", "aqi_grid")

PAYLOAD_COLUMNS = (
    "request_id",
    "batch_id",
    "ingested_at",
    "city_id",
    "feed",
    "latitude",
    "longitude",
    "past_days",
    "forecast_days",
    "variables",
    "attempts",
    "status",
    "error",
    "body",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone rows as text, one row per appended line."""
    df = read_table(spark, folder, "raw_readings")
    return df.selectExpr(*[f"CAST(`{c}` AS STRING) AS `{c}`" for c in RAW_COLUMNS], "source_file")


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station registry with its declared columns."""
    df = read_table(spark, folder, "stations")
    return df.selectExpr(
        "CAST(city_id AS STRING) AS city_id",
        "CAST(name AS STRING) AS name",
        "CAST(governorate AS STRING) AS governorate",
        "CAST(lat AS DOUBLE) AS lat",
        "CAST(lon AS DOUBLE) AS lon",
        "CAST(population AS BIGINT) AS population",
        "CAST(aqi_grid AS STRING) AS aqi_grid",
    )


def read_feed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log: one row per request with its body or error."""
    df = read_table(spark, folder, "feed_payloads")
    return df.select(
        F.col("request_id").cast("bigint"),
        F.col("batch_id").cast("bigint"),
        F.col("ingested_at").cast("timestamp_ntz"),
        F.col("city_id").cast("string"),
        F.col("feed").cast("string"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("past_days").cast("int"),
        F.col("forecast_days").cast("int"),
        F.col("variables").cast("string"),
        F.col("attempts").cast("int"),
        F.col("status").cast("string"),
        F.col("error").cast("string"),
        F.col("body").cast("string"),
    )


SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SPLIT_MB = 32


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Files that jobs started inside read are dealt to tasks in pieces of at most ``SPLIT_MB``.

    Staging sorts all rows of a piece before its first shuffle. Readings compress to a tenth of their
    size in memory or less, so pieces of Spark's default size would spill. A smaller setting of the session stays.
    """
    before = spark.conf.get(SPLIT_SETTING)
    number, unit = re.match(r"\s*(\d+)\s*([kmgtp]?)", before.lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") <= SPLIT_MB << 20:
        yield
        return
    spark.conf.set(SPLIT_SETTING, f"{SPLIT_MB}m")
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a store that cannot be asked is an error."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be set (a folder every executor can reach); a
    missing setting is an error. In local mode, where the driver's file
    system is the executors' file system, an unset checkpoint folder is
    created under the system temp directory and registered with the session.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that write scratch tables "
                "need a folder shared by all executors"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationlake-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_scratch(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
