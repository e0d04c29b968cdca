"""Data-quality checks and the publishing gate.

A check yields one number and passes when it is 0 (or, with
``expect_zero=False``, when it is not). Most checks are aggregate
expressions over one table; ``run_checks`` fuses all of a table's
expressions into a single aggregate, so the fact is scanned once for all of
them. Checks that need a join or a grouping of their own provide a one-row
frame instead. Only the small report ever reaches the driver (in
:func:`enforce`).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.config import WarehouseSettings
from stationlake.operators.joins import orphans
from stationlake.operators.marts import as_of_literal

REPORT_COLUMNS = ("check_name", "severity", "value", "passed")

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """One named check over the warehouse tables.

    Exactly one of ``aggregate`` (an aggregate Column over ``table``) and
    ``frame`` (a function of the tables returning one row with a ``value``
    column) is given.
    """

    name: str
    severity: str
    table: str
    aggregate: Callable[[WarehouseSettings], Column] | None = None
    frame: Callable[[Tables, WarehouseSettings], DataFrame] | None = None
    expect_zero: bool = True
    note: str = ""


class QualityGateError(AssertionError):
    """Raised when error-level checks fail; publishing must not happen."""

    def __init__(self, failed: Sequence[str]):
        self.failed = list(failed)
        super().__init__("error-level checks failed: " + "; ".join(self.failed))


# --- check constructors --------------------------------------------------------


def not_empty(table: str = "fact_hourly_air_quality") -> Check:
    return Check(
        "fact table is not empty",
        "error",
        table,
        aggregate=lambda s: F.when(F.count(F.lit(1)) > 0, 0).otherwise(1),
        note="nothing was ingested or every reading was dropped",
    )


def not_null(keys: Sequence[str] = ("city_id", "observed_at"), table="fact_hourly_air_quality") -> Check:
    def agg(_s):
        cond = None
        for k in keys:
            cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
        return F.count_if(cond)

    return Check("no null keys", "error", table, aggregate=agg, note="readings belong to no station or hour")


def unique(keys: Sequence[str] = ("city_id", "observed_at"), table="fact_hourly_air_quality") -> Check:
    """Keys held by more than one row (keys, not surplus rows)."""

    def frame(t: Tables, _s):
        dup = t[table].groupBy(*keys).count().where(F.col("count") > 1)
        return dup.agg(F.count(F.lit(1)).alias("value"))

    return Check("grain is unique", "error", table, frame=frame, note="repeated station-hours distort every mean")


def references(
    key: str = "city_id", table: str = "fact_hourly_air_quality", parent: str = "stations"
) -> Check:
    """Rows whose key is missing from the parent table."""

    def frame(t: Tables, _s):
        return orphans(t[table], t[parent], [key]).agg(F.count(F.lit(1)).alias("value"))

    return Check("referential integrity", "error", table, frame=frame, note="readings of stations missing from the registry")


def in_range(
    name: str, column: str, lo: float, hi: float, table: str = "fact_hourly_air_quality"
) -> Check:
    """Non-null values outside the inclusive range."""
    return Check(
        name,
        "error",
        table,
        aggregate=lambda s: F.count_if(
            F.col(column).isNotNull() & ~F.col(column).between(lo, hi)
        ),
        note=f"values outside {lo:g} to {hi:g} point to a broken sensor or a changed unit",
    )


def latest_not_future(table: str = "mart_latest_city") -> Check:
    return Check(
        "latest readings are observations, not forecasts",
        "error",
        table,
        aggregate=lambda s: F.count_if(F.col("observed_at") > as_of_literal(s.as_of)),
        note="forecast hours are shown as current air",
    )


def daily_not_future(table: str = "mart_daily_city") -> Check:
    return Check(
        "daily averages exclude forecast hours",
        "error",
        table,
        aggregate=lambda s: F.count_if(F.col("date_key") > F.lit(s.as_of.date())),
        note="forecast hours count in the daily means",
    )


def fresh(table: str = "fact_hourly_air_quality") -> Check:
    """0 only when the newest ingest is strictly after ``as_of - fresh_hours``."""

    def agg(s: WarehouseSettings):
        bound = as_of_literal(s.as_of - timedelta(hours=s.fresh_hours))
        return F.when(F.max("ingested_at") > bound, 0).otherwise(1)

    return Check("data is fresh", "error", table, aggregate=agg, note="ingestion has stopped")


def coverage(table: str = "fact_hourly_air_quality") -> Check:
    """0 when enough stations have a row strictly after ``as_of - coverage_hours``."""

    def agg(s: WarehouseSettings):
        bound = as_of_literal(s.as_of - timedelta(hours=s.coverage_hours))
        recent = F.count_distinct(F.when(F.col("observed_at") > bound, F.col("city_id")))
        return F.when(recent >= s.coverage_min_stations, 0).otherwise(1)

    return Check("all cities reporting", "warn", table, aggregate=agg, note="too few stations sent recent readings")


def no_twins(table: str = "fact_hourly_air_quality") -> Check:
    """Station pairs in different cells equal on every shared hour."""

    def frame(t: Tables, _s):
        from stationlake.operators.twins import undeclared_twins

        return undeclared_twins(t[table], t["dim_city"]).agg(F.count(F.lit(1)).alias("value"))

    note = "stations of one grid cell count as independent measurements"
    return Check("no undeclared duplicate grid cells", "warn", table, frame=frame, note=note)


def null_rate(table: str = "fact_hourly_air_quality", column: str = "pm2_5") -> Check:
    """0 only when the null share is strictly below the limit; empty input fails."""

    def agg(s: WarehouseSettings):
        share = F.try_divide(F.count_if(F.col(column).isNull()), F.count(F.lit(1)))
        return F.when(share < F.lit(s.null_rate_limit), 0).otherwise(1)

    return Check("pm2_5 mostly populated", "warn", table, aggregate=agg, note="means rest on few readings")


def default_suite(settings: WarehouseSettings | None = None) -> list[Check]:
    """The twelve shipped checks, in report order."""
    pm_lo, pm_hi = settings.pm25_range if settings else (0.0, 2000.0)
    t_lo, t_hi = settings.temperature_range if settings else (-20.0, 60.0)
    return [
        not_empty(),
        not_null(),
        unique(),
        references(),
        in_range("pm2_5 within plausible range", "pm2_5", pm_lo, pm_hi),
        in_range("temperature within plausible range", "temperature_c", t_lo, t_hi),
        latest_not_future(),
        daily_not_future(),
        fresh(),
        coverage(),
        no_twins(),
        null_rate(),
    ]


# --- running ----------------------------------------------------------------------


def run_checks(tables: Tables, checks: Sequence[Check], settings: WarehouseSettings) -> DataFrame:
    """The report, one row per check, with its suite position.

    Columns: ``position, check_name, severity, value, passed, note``. A null
    value counts as 0.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for pos, check in enumerate(checks, start=1):
        if check.aggregate is not None:
            by_table.setdefault(check.table, []).append((pos, check))
        else:
            one = check.frame(tables, settings).select(F.col("value").cast("bigint"))
            parts.append(_describe(one, pos, check))
    for table, members in by_table.items():
        fused = tables[table].agg(
            *[c.aggregate(settings).cast("bigint").alias(f"v{pos}") for pos, c in members]
        )
        # Unpivot the single fused row into one row per check.
        rows = fused.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(pos).alias("position"), F.col(f"v{pos}").alias("value"))
                        for pos, _ in members
                    ]
                )
            ).alias("r")
        ).select("r.position", "r.value")
        meta = {pos: c for pos, c in members}
        parts.append(_describe_many(rows, meta))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def _describe(one: DataFrame, pos: int, check: Check) -> DataFrame:
    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    passed = (value == 0) if check.expect_zero else (value != 0)
    return one.select(
        F.lit(pos).alias("position"),
        F.lit(check.name).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        value.alias("value"),
        passed.alias("passed"),
        F.lit(check.note).alias("note"),
    )


def _describe_many(rows: DataFrame, meta: dict[int, Check]) -> DataFrame:
    def pick(attr):
        expr = None
        for pos, c in meta.items():
            v = getattr(c, attr)
            expr = F.when(F.col("position") == pos, F.lit(v)) if expr is None else expr.when(
                F.col("position") == pos, F.lit(v)
            )
        return expr

    value = F.coalesce(F.col("value"), F.lit(0)).cast("bigint")
    passed = F.when(pick("expect_zero"), value == 0).otherwise(value != 0)
    return rows.select(
        F.col("position"),
        pick("name").alias("check_name"),
        pick("severity").alias("severity"),
        value.alias("value"),
        passed.alias("passed"),
        pick("note").alias("note"),
    )


def enforce(report: DataFrame) -> list[dict]:
    """Collect the (small) report; raise naming every failed error-level check.

    Warnings never block. Returns the report rows in suite order otherwise.
    """
    rows = [r.asDict() for r in report.orderBy("position").collect()]
    failed = [
        f"{r['check_name']} (value {r['value']})" + (f": {r['note']}" if r["note"] else "")
        for r in rows
        if r["severity"] == "error" and not r["passed"]
    ]
    if failed:
        raise QualityGateError(failed)
    return rows
