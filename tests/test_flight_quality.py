"""Feed validation and carried delays against DuckDB, and the stored tables."""

from __future__ import annotations

import pytest

from tabloom.plans import flight_quality as FQ
from tabloom.plans.flights import flights
from tabloom.sources.sinks import newest_version
from tests.conftest import tables_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_carryover(spark, scale):
    t = tables_dir(scale)
    assert_matches(FQ.flight_delay_carryover(spark, t), FQ.DELAY_CARRYOVER_SQL, t)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feed_validation(spark, scale, tmp_path):
    t = tables_dir(scale)
    assert_matches(FQ.flight_feed_validation(spark, t, str(tmp_path)), FQ.FEED_VALIDATION_SQL, t)
    accepted = newest_version(spark, str(tmp_path / "accepted"))
    quarantine = newest_version(spark, str(tmp_path / "quarantine"))
    both = accepted.unionByName(quarantine.drop("failed_rules"))
    feed = flights(spark, t)
    assert both.exceptAll(feed).isEmpty() and feed.exceptAll(both).isEmpty()


def test_each_rule_catches_its_fault(spark, small, tmp_path):
    """The faults are put into copies of one clean leg for this test."""
    clean = newest_version(spark, _validated(spark, small, tmp_path)).where(
        "arr_delay < 15 AND cancelled = 0").limit(1)
    faults = {"clock": {"dep_time": "1260"}, "calendar": {"day_of_month": "day_of_month % 28 + 1"},
              "arrival": {"diverted": "1D"}, "code": {"cancellation_code": "'A'"},
              "causes": {"nas_delay": "3D"}, "state": {"origin_state_name": "'Nowhere'"}}
    from pyspark.sql import functions as F

    rows = clean.withColumn("dest_state_name", F.col("origin_state_name")).withColumn(
        "reporting_airline", F.lit("none"))
    base = rows
    for rule, change in faults.items():
        rows = rows.unionByName(base.withColumns(
            {"reporting_airline": F.lit(rule), **{k: F.expr(v).cast(clean.schema[k].dataType)
                                                  for k, v in change.items()}}))
    rows.write.parquet(str(tmp_path / "made" / "flights.parquet"))
    got = FQ.flight_feed_validation(spark, str(tmp_path / "made"), str(tmp_path / "out"))
    failed = {(r.reporting_airline, r.rule) for r in got.where("n_failed > 0").collect()}
    assert failed == {(rule, x) for rule in faults for x in (rule, "any")}


def _validated(spark, tables, tmp_path) -> str:
    FQ.flight_feed_validation(spark, tables, str(tmp_path / "first"))
    return str(tmp_path / "first" / "accepted")


def test_validation_does_not_shuffle_the_feed(spark, small, tmp_path, monkeypatch):
    stored = []
    store = FQ.replace_table
    monkeypatch.setattr(FQ, "replace_table", lambda df, path: stored.append(df) or store(df, path))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a feed whose size says nothing of its states
    try:
        FQ.flight_feed_validation(spark, small, str(tmp_path / "out"))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in stored]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
