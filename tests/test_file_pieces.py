"""How the files a job reads are dealt to tasks. The readings are made up."""

from __future__ import annotations

import pytest
from stationlake.sources.tables import SPLIT_SETTING, small_splits


def _tasks(df):
    assert df.count() == 12
    return df.select("pm10").distinct().count()


@pytest.mark.parametrize(("own", "inside"), [("128MB", "32m"), ("134217728b", "32m"), ("16m", "16m"), ("1g", "32m")])
def test_a_smaller_setting_stays_and_a_larger_one_comes_back(spark, own, inside):
    before = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(SPLIT_SETTING, own)
    try:
        with small_splits(spark):
            assert spark.conf.get(SPLIT_SETTING) == inside
        assert spark.conf.get(SPLIT_SETTING) == own
    finally:
        spark.conf.set(SPLIT_SETTING, before)
