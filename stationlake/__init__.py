"""stationlake: a Spark-native warehouse for hourly sensor readings.

Hourly air-quality and weather readings of monitoring stations arrive as
overlapping, repeatedly corrected fetches. The library keeps them in an
append-only raw zone, stages the latest version of every station-hour,
models a star schema (two dimensions, one hourly fact), derives marts and
dashboard feeds, runs a data-quality gate and publishes reproducible exports.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own DataFrame API, so the same code runs on a laptop and on a
cluster.
"""

from stationlake.config import (
    AIR_VARIABLES,
    MEASURES,
    RAW_MEASURES,
    WEATHER_VARIABLES,
    WarehouseSettings,
)

__all__ = [
    "AIR_VARIABLES",
    "MEASURES",
    "RAW_MEASURES",
    "WEATHER_VARIABLES",
    "WarehouseSettings",
]
