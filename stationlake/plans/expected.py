"""Independent SQL statements of what the reading queries return.

Each ``sql/<query>.sql`` file states one query's result in plain SQL over
views named after the input tables (``raw_readings``, ``stations``,
``feed_payloads``), written for DuckDB. They serve as a second, independent
implementation: the test suite runs both and compares the rows. The shared
``readings_prelude.sql`` defines typed rows, latest readings, the station
dimension, the fact and the latest-per-station mart as a WITH list that each
query file continues; ``payload_hours.sql`` is a further fragment that
ingest statements include as ``{payload_hours}`` after naming their input
requests ``payloads_in``.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "readings_prelude"
# Fragments included by query files as ``{name}``; not queries themselves.
FRAGMENTS = (PRELUDE, "payload_hours")


def _read(name: str) -> str:
    return resources.files("stationlake.plans").joinpath("sql", f"{name}.sql").read_text(
        encoding="utf-8"
    )


def available() -> list[str]:
    folder = resources.files("stationlake.plans").joinpath("sql")
    names = [p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in FRAGMENTS)


def expected_sql(name: str) -> str:
    """The full statement for ``name``: the shared WITH list plus the query body."""
    return with_prelude(_read(name))


def with_prelude(body: str) -> str:
    """A statement continuing the shared WITH list (for statements kept elsewhere)."""
    for fragment in FRAGMENTS[1:]:
        body = body.replace("{" + fragment + "}", _read(fragment).strip())
    return f"WITH\n{_read(PRELUDE).strip()}\n{body.strip()}"
