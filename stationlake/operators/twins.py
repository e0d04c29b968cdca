"""Co-located stations: aligned pairs, undeclared twins and effective cells.

Two stations in different declared cells whose PM2.5 and AQI agree on every
hour they share are one measurement counted twice ("undeclared twins").

Exact pair statistics are computed on hour *blocks* rather than single
hours. Each station's readings are folded into one row per block of
``BLOCK_HOURS`` consecutive hours: a presence bitmask and a slot -> values
map. Pairs are formed per block (a join on the block number), and the
shared and equal hours of a pair in a block come from the masks and the
maps. Compared with a self-join on the hour, this emits
``BLOCK_HOURS`` times fewer pair rows, and the block rows are bounded in size
(at most ``BLOCK_HOURS`` slots), so no group grows with the data volume.

Twins are found without forming all pairs: only stations that read the same over
several hours in a row are compared (:func:`twin_candidates`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import epoch_hour
from stationlake.operators.components import connected_components
from stationlake.sources.tables import checkpoint_root

BLOCK_HOURS = 64
WINDOW = 8  # hours of a window; divides a block
SEASON_BLOCKS = 10  # blocks over which a station is judged steady, about four weeks

PAIR_COLUMNS = ("city_id_a", "city_id_b", "shared_hours", "equal_hours")


def station_cells(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Fact readings with the station's declared cell (``aqi_grid``, defaulted)."""
    return fact.select("city_id", "observed_at", "pm2_5", "us_aqi").join(
        dim_city.select("city_id", F.col("aqi_grid").alias("cell")), "city_id", "inner"
    )


def station_blocks(readings: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """One row per (station, cell, block): presence mask and slot -> (pm2_5, us_aqi)."""
    if not 1 <= block_hours <= 64:
        raise ValueError("block_hours must fit a 64-bit mask (1 to 64)")
    h = epoch_hour("observed_at")
    with_slot = readings.select(
        "city_id",
        "cell",
        F.floor(h / block_hours).cast("bigint").alias("block"),
        (h % block_hours).cast("int").alias("slot"),
        "pm2_5",
        "us_aqi",
    ).withColumn("bit", F.expr("shiftleft(CAST(1 AS BIGINT), slot)"))
    return with_slot.groupBy("city_id", "cell", "block").agg(
        F.bit_or("bit").alias("mask"),
        F.map_from_entries(
            F.collect_list(
                F.struct(F.col("slot"), F.struct(F.col("pm2_5"), F.col("us_aqi")))
            )
        ).alias("vals"),
    )


def aligned_pairs(fact: DataFrame, dim_city: DataFrame, block_hours: int = BLOCK_HOURS) -> DataFrame:
    """Per station pair in different cells: shared hours and hours of equal readings.

    Only pairs sharing at least one hour appear; ``city_id_a < city_id_b``.
    Equal means PM2.5 and AQI both equal, two nulls counting as equal.
    """
    blocks = station_blocks(station_cells(fact, dim_city), block_hours)
    a = blocks.alias("a")
    b = blocks.alias("b")
    common = F.col("a.mask").bitwiseAND(F.col("b.mask"))
    pairs = a.join(
        b,
        (F.col("a.block") == F.col("b.block"))
        & (F.col("a.city_id") < F.col("b.city_id"))
        & (F.col("a.cell") != F.col("b.cell"))
        & (common != 0),
        "inner",
    )

    return _pair_hours(pairs)


def _pair_hours(pairs: DataFrame) -> DataFrame:
    """Shared and equal hours per station pair, from its blocks ``a`` and ``b`` side by side."""

    def equal_slot(e):
        # Slots absent from b have no map entry; present ones map to a
        # non-null struct even when both readings are null.
        other = F.try_element_at(F.col("b.vals"), e["key"])
        return (
            other.isNotNull()
            & e["value"]["pm2_5"].eqNullSafe(other["pm2_5"])
            & e["value"]["us_aqi"].eqNullSafe(other["us_aqi"])
        )

    per_block = pairs.select(
        F.col("a.city_id").alias("city_id_a"),
        F.col("b.city_id").alias("city_id_b"),
        F.bit_count(F.col("a.mask").bitwiseAND(F.col("b.mask"))).cast("bigint").alias("shared"),
        F.size(F.filter(F.map_entries(F.col("a.vals")), equal_slot)).cast("bigint").alias("equal"),
    )
    return per_block.groupBy("city_id_a", "city_id_b").agg(
        F.sum("shared").alias("shared_hours"), F.sum("equal").alias("equal_hours")
    )


def undeclared_twins(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Pairs in different cells, sharing an hour, equal on every shared hour."""
    return _confirmed_twins(_stored_blocks(fact, dim_city)).select("city_id_a", "city_id_b", "shared_hours")


def _stored_blocks(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Station blocks, checkpointed because candidates and their check both read them."""
    checkpoint_root(fact.sparkSession)
    return station_blocks(station_cells(fact, dim_city)).checkpoint()


def _confirmed_twins(blocks: DataFrame) -> DataFrame:
    """Candidates that agree on every hour they share."""
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = (
        twin_candidates(blocks)
        .join(a, F.col("city_id_a") == F.col("a.city_id"))
        .join(b, (F.col("city_id_b") == F.col("b.city_id")) & (F.col("a.block") == F.col("b.block")))
        .where(F.col("a.mask").bitwiseAND(F.col("b.mask")) != 0)
    )
    return _pair_hours(pairs).where("equal_hours = shared_hours")


def twin_groups(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Effective cells: connected components of declared cells and twin pairs.

    Edges link each station to the smallest station id of its declared cell
    (a star per cell, which connects the cell without forming all pairs) and
    link undeclared twins.

    One row per station of ``dim_city``: ``group_id`` (smallest id of its
    component) and ``group_size``.
    """
    stations = dim_city.select("city_id", F.col("aqi_grid").alias("cell"))
    cell_root = stations.groupBy("cell").agg(F.min("city_id").alias("dst"))
    cell_edges = stations.join(cell_root, "cell").select(F.col("city_id").alias("src"), "dst")
    twin_edges = undeclared_twins(fact, dim_city).select("city_id_a", "city_id_b")
    labels = connected_components(cell_edges.union(twin_edges))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("city_id"), F.col("component").alias("group_id"), "group_size"
    )


def approx_undeclared_twins(fact: DataFrame, dim_city: DataFrame) -> DataFrame:
    """Undeclared twins, without comparing all pairs of stations.

    Stations that hold equal values somewhere become candidates, and candidates
    are confirmed on the hours they share, however few these are. Output: the
    pairs of ``undeclared_twins`` with ``est_similarity``, the share of the
    hours of either station that both have, and ``shared_hours``.
    """
    blocks = _stored_blocks(fact, dim_city)
    hours = blocks.groupBy("city_id").agg(F.sum(F.bit_count("mask")).alias("hours"))
    twins = _confirmed_twins(blocks)
    for s in ("a", "b"):
        own = hours.select(F.col("city_id").alias(f"city_id_{s}"), F.col("hours").alias(f"hours_{s}"))
        twins = twins.join(own, f"city_id_{s}")
    return twins.select(
        "city_id_a",
        "city_id_b",
        (F.col("shared_hours") / (F.col("hours_a") + F.col("hours_b") - F.col("shared_hours"))).alias("est_similarity"),
        "shared_hours",
    )


def twin_candidates(blocks: DataFrame) -> DataFrame:
    """Pairs in different cells that may be twins; every pair of twins is among them.

    A *window* is ``WINDOW`` hours in a row, all present, the first with a measured value. Two
    stations that each have more than half of a season's windows share one of them, and twins
    agree on it. So equal windows find all twins of such steady stations, and unrelated
    stations hardly ever have one. Single equal hours are looked up only where one station of
    the pair is not steady. Windows that no station has, as when a whole fetch run failed, count for
    none.
    """
    season = F.expr(f"block div {SEASON_BLOCKS}").alias("season")
    slot = f"part * {WINDOW}"
    windows = (
        blocks.select("city_id", "cell", "block", season, "mask", "vals", F.explode(F.sequence(F.lit(0), F.lit(64 // WINDOW - 1))).alias("part"))
        .where(F.expr(f"(shiftrightunsigned(mask, {slot}) & {2**WINDOW - 1}) = {2**WINDOW - 1}"))
        .where(F.expr(f"vals[{slot}].pm2_5 IS NOT NULL OR vals[{slot}].us_aqi IS NOT NULL"))
        .withColumn("key", F.expr(f"xxhash64(block, part, transform(sequence(0, {WINDOW - 1}), i -> vals[{slot} + i]))"))
    )
    offered = windows.select("season", "block", "part").distinct().groupBy("season").agg(F.count(F.lit(1)).alias("offered"))
    steady = (
        windows.groupBy("city_id", "season").agg(F.count(F.lit(1)).alias("held")).join(offered, "season").where("2 * held > offered")
    )
    hours = blocks.select("city_id", "cell", "block", season, F.explode("vals").alias("slot", "value")).select(
        "city_id", "cell", "season", F.xxhash64("block", "slot", "value").alias("key")
    )
    unsteady = hours.join(steady, ["city_id", "season"], "left_anti")
    by_hour = hours.join(unsteady.select("season").distinct(), "season", "left_semi")
    sides = ("city_id", "cell", "key")
    return _equal_keys(windows.select(*sides), windows.select(*sides)).union(
        _equal_keys(unsteady.select(*sides), by_hour.select(*sides))
    ).distinct()


def _equal_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of stations in different cells that have a key in common."""
    a, b = left.alias("a"), right.alias("b")
    same = (F.col("a.key") == F.col("b.key")) & (F.col("a.city_id") != F.col("b.city_id")) & (F.col("a.cell") != F.col("b.cell"))
    ends = (F.least("a.city_id", "b.city_id").alias("city_id_a"), F.greatest("a.city_id", "b.city_id").alias("city_id_b"))
    return a.join(b, same).select(*ends).distinct()
