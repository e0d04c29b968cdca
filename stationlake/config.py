"""Names, column lists and tunable parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Variables requested from the air-quality feed, in request order.
AIR_VARIABLES = (
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "us_aqi",
)

# Variables requested from the weather feed, in request order.
WEATHER_VARIABLES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")

# Measure columns as the raw zone holds them (feed names).
RAW_MEASURES = AIR_VARIABLES + WEATHER_VARIABLES

# Weather columns get unit-bearing names in the warehouse.
MEASURE_RENAMES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "wind_speed_10m": "wind_speed_kmh",
}

# Measure columns of staging and the fact, in warehouse order.
MEASURES = (
    "pm2_5",
    "pm10",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "us_aqi",
    "temperature_c",
    "humidity_pct",
    "wind_speed_kmh",
)

# Text columns of one raw-zone line, in file order.
RAW_COLUMNS = ("city_id", "observed_at", "ingested_at") + RAW_MEASURES

# Key of staging and the fact.
READING_KEY = ("city_id", "observed_at")


@dataclass(frozen=True)
class WarehouseSettings:
    """Parameters of one warehouse run.

    ``as_of`` is the run's clock: hours after it are forecasts, and every
    "today" in the marts, feeds and checks is its UTC date. Passing it
    explicitly (instead of reading the wall clock in every statement) makes a
    rebuild reproducible.
    """

    as_of: datetime
    local_zone: str = "Africa/Cairo"
    who_pm25: float = 15.0
    trend_days: int = 14
    fresh_hours: int = 36
    coverage_hours: int = 48
    coverage_min_stations: int = 6
    null_rate_limit: float = 0.2
    pm25_range: tuple[float, float] = (0.0, 2000.0)
    temperature_range: tuple[float, float] = (-20.0, 60.0)


def parse_as_of(value: str | datetime) -> datetime:
    """Accept ``YYYY-MM-DD HH:MM:SS`` text or a naive datetime (UTC)."""
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(value).replace(tzinfo=None)
