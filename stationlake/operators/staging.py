"""Staging: type the raw text rows and keep the latest version of each reading.

The raw zone holds every fetched version of every station-hour. Fetch
windows overlap, so one (city_id, observed_at) arrives about a dozen times and
later fetches correct earlier ones. Staging casts the text and keeps, per key,
the whole row of the newest ingest, so a newer null replaces an older value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.config import MEASURE_RENAMES, MEASURES, RAW_MEASURES, READING_KEY
from stationlake.functions.columns import (
    DECIMAL_PATTERN,
    decimal_number,
    half_away_round,
    minute_timestamp,
    second_timestamp_utc,
)

STAGED_COLUMNS = ("city_id", "observed_at", "ingested_at") + MEASURES


def type_readings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast raw text rows; drop rows without a key; keep repeated rows.

    Timestamps are strict (a non-null value that does not parse fails the
    job); measures are lenient (text that is not a finite decimal is null).
    Weather columns get their warehouse names. ``keep`` names extra columns
    carried through unchanged.
    """
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    measures = {MEASURE_RENAMES.get(m, m): decimal_number(m) for m in RAW_MEASURES}
    return keyed.select(
        F.col("city_id").cast("string").alias("city_id"),
        minute_timestamp("observed_at").alias("observed_at"),
        second_timestamp_utc("ingested_at").alias("ingested_at"),
        *[measures[m].alias(m) for m in MEASURES],
        *keep,
    )


def latest_version(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    version: str = "ingested_at",
    tiebreak: Sequence[str] = MEASURES,
) -> DataFrame:
    """Keep, per key, the whole row with the greatest ``version``.

    A null version is the oldest. Rows tied on the version are ordered by the
    ``tiebreak`` columns (descending, nulls last), so the same input always
    yields the same winner.

    Planned as ``row_number() == 1``; Spark turns this into a
    ``WindowGroupLimit`` that keeps one row per key within each map partition
    before the shuffle, so only the per-partition winners cross the network.
    The rows are sorted by the last key first: hours are compared faster than station ids.
    """
    order = [F.col(version).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*reversed(keys)).orderBy(*order)
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_readings(
    raw: DataFrame,
    known: DataFrame | None = None,
    measures: Sequence[str] = MEASURES,
    observed_until: datetime | None = None,
    observed_from: date | None = None,
) -> DataFrame:
    """Typed raw rows reduced to the latest version of each station-hour.

    ``known`` (a frame of ``city_id``) keeps only those stations,
    ``observed_until`` only hours up to that time and ``observed_from`` only
    hours from that date on. These filters run before the version window, since
    every version of a key shares its station and hour; the date bound is
    compared as text, so the scan can skip files. ``measures`` names the
    warehouse measures to return.

    One shuffle, by station and hour. Each task drops the versions it can see
    are superseded before the shuffle. Ties on the ingest stamp are broken by the
    raw measure texts, a total order over whole rows that needs no parsing. They
    travel as one text (see :func:`joined_texts`), which keeps the sorted rows small; only
    the winners' requested measures are parsed, after the window.
    """
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    if known is not None:
        keyed = keyed.join(known.select("city_id"), "city_id", "left_semi")
    if observed_from is not None:
        keyed = keyed.where(F.col("observed_at") >= F.lit(observed_from.isoformat()))
    # Without measures to return, every row tied on the newest stamp gives
    # the same output, so the measure texts are neither read nor shuffled.
    carried = RAW_MEASURES if any(m in measures for m in MEASURES) else ()
    stamped = keyed.select(
        "city_id",
        minute_timestamp("observed_at").alias("observed_at"),
        second_timestamp_utc("ingested_at").alias("ingested_at"),
        *([joined_texts(carried).alias("_texts")] if carried else []),
    )
    if observed_until is not None:
        until = F.lit(observed_until.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
        stamped = stamped.where(F.col("observed_at") <= until)
    winners = latest_version(stamped, tiebreak=("_texts",) if carried else ())
    return parse_measures(separate_texts(winners, carried) if carried else winners, measures)


def joined_texts(names: Sequence[str]) -> Column:
    """The text columns as one text that sorts as they do one after the other, nulls first.

    A text starts with character 2 and a null is character 1; each ends with character 0,
    and a 0 inside a text is followed by a mark.
    """
    parts = []
    for i, c in enumerate(names):
        end = "\x00" if i else ""  # of the text before
        parts.append(F.when(F.col(c).isNull(), F.lit(end + "\x01")).otherwise(F.lit(end + "\x02")))
        parts.append(F.coalesce(F.replace(F.col(c), F.lit("\x00"), F.lit("\x00\xff")), F.lit("")))
    return F.concat(*parts, F.lit("\x00"))


def separate_texts(df: DataFrame, names: Sequence[str], joined: str = "_texts") -> DataFrame:
    """``df`` with the columns ``names`` that :func:`joined_texts` made into ``joined``."""
    split = df.withColumn(joined, F.split(joined, "\x00(?!\xff)"))
    texts = {
        c: F.when(
            F.col(joined)[i] != "\x01",
            F.replace(F.substring(F.col(joined)[i], 2, 2**31 - 1), F.lit("\x00\xff"), F.lit("\x00")),
        )
        for i, c in enumerate(names)
    }
    return split.withColumns(texts).drop(joined)


def stamp_readings(raw: DataFrame) -> DataFrame:
    """Keyed raw rows with strictly parsed timestamps and measures still as text."""
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    return keyed.select(
        "city_id",
        minute_timestamp("observed_at").alias("observed_at"),
        second_timestamp_utc("ingested_at").alias("ingested_at"),
        *RAW_MEASURES,
    )


def newest_text_rows(stamped: DataFrame) -> DataFrame:
    """The latest-version rule on stamped rows whose measures are still text.

    Ties on the ingest stamp are broken by the raw measure texts, the same
    total order :func:`latest_readings` uses.
    """
    others = [c for c in stamped.columns if c not in RAW_MEASURES]
    joined = stamped.select(*others, joined_texts(RAW_MEASURES).alias("_texts"))
    winners = latest_version(joined, tiebreak=("_texts",))
    return separate_texts(winners, RAW_MEASURES).select(stamped.columns)


def parse_measures(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Key, stamps and the requested measures parsed from their raw text."""
    raw_name = {MEASURE_RENAMES.get(m, m): m for m in RAW_MEASURES}
    return rows.select(
        "city_id",
        "observed_at",
        "ingested_at",
        *[decimal_number(raw_name[m]).alias(m) for m in MEASURES if m in measures],
    )


def stg_readings(raw: DataFrame) -> DataFrame:
    """Staged readings: typed raw rows, latest version per station-hour."""
    return latest_readings(raw)


def version_counts(raw: DataFrame) -> DataFrame:
    """Station-hours that arrived more than once, with rows and distinct ingests.

    Keys compare as exact text; observed_at is reported as a timestamp.
    """
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    return (
        keyed.groupBy("city_id", "observed_at")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.countDistinct("ingested_at").alias("distinct_ingests"),
        )
        .where(F.col("versions") > 1)
        .select(
            "city_id",
            minute_timestamp("observed_at").alias("observed_at"),
            "versions",
            "distinct_ingests",
        )
    )


def unparsed_measures(raw: DataFrame) -> DataFrame:
    """Per raw measure column: nulls, unparsed texts and distinct unparsed texts.

    A text is unparsed when it is not null and not a finite decimal number, so
    staging turns it into null. One pass: the ten columns are unpivoted into
    (column_name, text) pairs and aggregated by column name, with map-side
    partial aggregation.
    """
    long = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("column_name"), F.col(m).cast("string").alias("text"))
                    for m in RAW_MEASURES
                ]
            )
        ).alias("m")
    ).select("m.column_name", "m.text")
    unparsed = F.col("text").isNotNull() & decimal_number("text").isNull()
    return long.groupBy("column_name").agg(
        F.count_if(F.col("text").isNull()).cast("bigint").alias("null_values"),
        F.count_if(unparsed).cast("bigint").alias("unparsed_values"),
        F.countDistinct(F.when(unparsed, F.col("text"))).alias("distinct_unparsed"),
    )


def unknown_station_readings(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations present in the raw zone but absent from the registry.

    These readings vanish silently from the fact (it keeps registered
    stations only); this report makes them visible. Keys compare exactly, so
    a case typo of a real key is reported too.
    """
    keyed = raw.where(F.col("city_id").isNotNull() & F.col("observed_at").isNotNull())
    unknown = keyed.select("city_id", "observed_at").join(
        stations.select("city_id"), "city_id", "left_anti"
    )
    hours = unknown.withColumn("observed_at", minute_timestamp("observed_at")).distinct()
    return hours.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )


__all__ = [
    "DECIMAL_PATTERN",
    "STAGED_COLUMNS",
    "latest_readings",
    "latest_version",
    "newest_text_rows",
    "parse_measures",
    "stamp_readings",
    "stg_readings",
    "type_readings",
    "unknown_station_readings",
    "unparsed_measures",
    "version_counts",
]


def forecast_replacements(raw: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Station-hours first fetched as a forecast and now held as an observation.

    A version is a forecast when it was ingested before its hour began. For
    each station-hour whose winning version (the latest-version rule) is an
    observation, this pairs it with the newest forecast version, so the size
    of forecast corrections can be studied. The newest forecasts are found by the
    latest-version rule too, among forecasts only; each task drops older ones before the
    shuffle. The two meet in a join on the station-hour key.
    """
    stamped = stamp_readings(raw)
    if known is not None:
        stamped = stamped.join(known.select("city_id"), "city_id", "left_semi")
    newest = newest_text_rows(stamped.where(F.col("ingested_at") < F.col("observed_at")))
    forecasts = parse_measures(newest, ("pm2_5",)).select(
        "city_id", "observed_at", F.struct("ingested_at", "pm2_5").alias("f")
    )
    winners = latest_readings(raw, known, ("pm2_5",)).where(
        F.col("ingested_at") >= F.col("observed_at")
    )
    return winners.join(forecasts, ["city_id", "observed_at"]).select(
        "city_id",
        "observed_at",
        F.col("f.ingested_at").alias("forecast_ingested_at"),
        F.col("f.pm2_5").alias("forecast_pm2_5"),
        F.col("ingested_at").alias("observed_ingested_at"),
        F.col("pm2_5").alias("observed_pm2_5"),
        half_away_round(F.col("pm2_5") - F.col("f.pm2_5"), 4).alias("pm2_5_change"),
    )
