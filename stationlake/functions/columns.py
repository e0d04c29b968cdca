"""Column-level building blocks shared by staging, the star schema and marts.

Each builder is one SQL expression handed to Spark whole (``F.expr``), so a
wide projection costs one round trip to the JVM per column instead of one per
sub-expression; the expressions themselves are ordinary built-in functions
that run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure counts as a number only when its text is a finite decimal:
# optional sign, digits, optional fraction, optional exponent. ``\z`` (not
# ``$``) so a trailing line break does not slip through Java's regex engine.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Upper bounds (inclusive) of the US AQI categories, in ascending order;
# anything above the last bound is Hazardous.
AQI_CATEGORIES = (
    (50, "Good"),
    (100, "Moderate"),
    (150, "Unhealthy for sensitive groups"),
    (200, "Unhealthy"),
    (300, "Very unhealthy"),
)
AQI_ABOVE_ALL = "Hazardous"

# Population thresholds (inclusive lower bounds) of the station size bands.
SIZE_BANDS = ((4_000_000, "mega"), (1_000_000, "large"))
SIZE_BAND_DEFAULT = "mid"

# Shapes of the two timestamp texts. All offsets accepted after a stamp's seconds mean UTC.
MINUTE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
SECOND_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-]00:?00)?\z"


def _name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_number_sql(name: str) -> str:
    c = _name(name)
    v = f"try_cast({c} AS DOUBLE)"
    return (
        f"CASE WHEN {c} RLIKE {_text(DECIMAL_PATTERN)} AND abs({v}) < double('Infinity') "
        f"THEN {v} END"
    )


def decimal_number(text: str) -> Column:
    """Lenient measure cast: finite decimal text to double, anything else null.

    ``NaN``, ``Infinity``, ``n/a``, ``1d``, ``-`` and the empty string all
    become null, and so does a decimal that overflows a double.
    """
    return F.expr(decimal_number_sql(text))


def _strict_timestamp(text: str, pattern: str, size: int, what: str) -> Column:
    """The first ``size`` characters as a naive timestamp; fails the job when non-null text does not parse.

    The shape is checked once and the calendar by a cast to ``timestamp_ntz``, so the session
    time zone plays no part. Written so that Spark parses each text once, not again for the check.
    """
    c = _name(text)
    return F.expr(
        f"coalesce(CASE WHEN {c} RLIKE {_text(pattern)} THEN try_cast(substring({c}, 1, {size}) AS TIMESTAMP_NTZ) END, "
        f"CASE WHEN {c} IS NOT NULL THEN raise_error(concat({_text('unparseable ' + what + ': ')}, {c})) END)"
    )


def minute_timestamp(text: str, what: str = "observed_at") -> Column:
    """Strictly parse ``YYYY-MM-DDTHH:MM`` text to a naive UTC timestamp."""
    return _strict_timestamp(text, MINUTE_PATTERN, 16, what)


def second_timestamp_utc(text: str, what: str = "ingested_at") -> Column:
    """Strictly parse ``YYYY-MM-DDTHH:MM:SS+00:00`` to a naive UTC timestamp.

    The UTC offset (``+00:00``, ``+0000`` or ``Z``, or none) is dropped; any
    other offset does not parse and fails the job, since stamps must be UTC.
    """
    return _strict_timestamp(text, SECOND_UTC_PATTERN, 19, what)


def utc_date(ts: str) -> Column:
    return F.expr(f"to_date({_name(ts)})")


def utc_hour(ts: str) -> Column:
    return F.expr(f"CAST(hour({_name(ts)}) AS BIGINT)")


def local_hour(ts: str, zone: str) -> Column:
    """Hour of a naive UTC timestamp in an IANA zone, daylight saving followed."""
    return F.expr(f"CAST(hour(convert_timezone('UTC', {_text(zone)}, {_name(ts)})) AS BIGINT)")


def clock_text(column: str, size: int) -> Column:
    """The first ``size`` characters of a naive timestamp, with a ``T`` before the time.

    Formatting functions would read it in the session's zone and shift hours
    that a clock change skips there.
    """
    return F.translate(F.substring(F.col(column).cast("string"), 1, size), " ", "T")


def epoch_hour(ts: str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a naive timestamp (zone-free)."""
    c = _name(ts)
    return F.expr(f"CAST(datediff(to_date({c}), DATE'1970-01-01') AS BIGINT) * 24 + hour({c})")


def aqi_category(aqi: str) -> Column:
    c = _name(aqi)
    whens = " ".join(f"WHEN {c} <= {bound} THEN {_text(label)}" for bound, label in AQI_CATEGORIES)
    return F.expr(f"CASE WHEN {c} IS NULL THEN NULL {whens} ELSE {_text(AQI_ABOVE_ALL)} END")


def size_band(population: str) -> Column:
    c = _name(population)
    whens = " ".join(f"WHEN {c} >= {bound} THEN {_text(label)}" for bound, label in SIZE_BANDS)
    return F.expr(f"CASE {whens} ELSE {_text(SIZE_BAND_DEFAULT)} END")


def exceeds(value: str, limit: float) -> Column:
    """Strictly above a guideline; null stays null."""
    return F.expr(f"{_name(value)} > {float(limit)!r}D")


def half_away_round(x: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scales first and rounds to an integer, so the result depends only on the
    IEEE value of ``x * 10^digits`` and agrees with SQL engines that round
    the same way.
    """
    scale = float(10**digits)
    return F.round(_col(x) * F.lit(scale), 0) / F.lit(scale)


def stable_mean(value: str, digits: int) -> Column:
    """Order-independent mean of the non-null values, rounded half away.

    Values are cast to DECIMAL(18,4) and summed exactly, so the result does
    not depend on the order in which rows reach the aggregate (a double sum
    does). The exact sum, as a double, over the count is then rounded.
    Null when there are no non-null values.
    """
    c = _name(value)
    scale = float(10**digits)
    return F.expr(
        f"round(CAST(sum(try_cast({c} AS DECIMAL(18,4))) AS DOUBLE) / count({c}) * {scale!r}D, 0)"
        f" / {scale!r}D"
    )


def non_empty(c: Column | str) -> Column:
    """Null for null or empty text, else the text."""
    col = _col(c)
    return F.when(col != F.lit(""), col)


def registry_cell(aqi_grid: str, city_id: str) -> Column:
    """Declared grid cell, defaulting to the station's own id when null.

    An empty string is kept as it is: it is a (shared) declared value.
    """
    return F.expr(f"coalesce({_name(aqi_grid)}, {_name(city_id)})")


def cell_key(*candidates: str) -> Column:
    """First non-empty candidate: the dashboard's cell key."""
    return F.expr("coalesce(" + ", ".join(f"nullif({_name(c)}, '')" for c in candidates) + ")")
