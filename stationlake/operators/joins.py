"""Join helpers used by the checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``child`` whose key matches no row of ``parent``."""
    return child.join(parent.select(*keys), list(keys), "left_anti")
