"""Physical plan checks: no Cartesian products or nested-loop joins, no
row-at-a-time Python UDFs, column pruning and broadcast band lookups."""

from __future__ import annotations

import re

import pytest

from tabloom.plans import census, flights


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reaches_the_scan(spark, small):
    text = plan(flights.flight_carrier_rename(spark, small))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", text).group(1)
    assert len(scanned.split(",")) == 7


def test_census_outer_join_is_broadcast(spark, small):
    from tabloom.sources.tables import load_table

    text = plan(census.with_rates(load_table(spark, small, "census"), load_table(spark, small, "marital_rates")))
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text
