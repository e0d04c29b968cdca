"""Connected components, and timestamps that a session zone would shift."""

from __future__ import annotations

import pytest
from stationlake.operators.components import connected_components


def test_long_chains_and_loops_form_one_component_each(spark):
    chain = [(i, i + 1) for i in range(149)]
    edges = spark.createDataFrame([*chain, (200, 201), (201, 200), (300, 300), (None, 5)], "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(150)} | {200: 200, 201: 200, 300: 300}
    assert connected_components(edges.limit(0)).count() == 0
