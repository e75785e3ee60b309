"""Fitted steps, scaling tables, bucketed tables, exact splits, sketches and resumed searches."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.operators import features as FE
from tabloom.operators import models as M
from tabloom.operators import relational as R
from tabloom.operators.split import split_exact
from tabloom.plans import fleet, heart, passenger_features, wine
from tabloom.sources.sinks import store_by_key
from tests.conftest import tables_dir
from tests.oracle import assert_matches


@pytest.mark.parametrize("job, sql", [
    (passenger_features.passenger_feature_table, passenger_features.FEATURE_TABLE_SQL),
    (wine.wine_stored_scaling, wine.STORED_SCALING_SQL),
    (heart.heart_feature_join, heart.FEATURE_JOIN_SQL),
    (heart.heart_train_test_tables, heart.TRAIN_TEST_TABLES_SQL)])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_match_their_sql(spark, job, sql, scale):
    assert_matches(job(spark, tables_dir(scale)), sql, tables_dir(scale))


def test_stored_steps_work_in_a_new_session(spark, small, tmp_path):
    steps, out = str(tmp_path / "steps"), str(tmp_path / "out")
    made = passenger_features.passenger_feature_table(spark, small, steps_path=steps)
    code = f"""
from pyspark.sql import SparkSession, functions as F
from tabloom.plans import passenger_features as P
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
people = P.passengers(spark, {small!r}).withColumn("split", F.lit("new"))
P.prepare_passengers(people, {steps!r}).write.parquet({out!r})
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, cwd=os.getcwd(),
                   env={**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}, capture_output=True)
    again = spark.read.parquet(out).drop("split")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, made.drop("split").collect()))


def test_scaling_needs_only_the_stored_table(spark):
    train = spark.createDataFrame([(1.0, 5, None), (3.0, 5, None), (None, 5, None)], "a double, b int, c double")
    new = spark.createDataFrame([(5.0, 7, 1.0), (None, None, None)], "a double, b int, c double")
    got = FE.scale_from_table(new, FE.scaling_table(train, ["a", "b", "c"]), ["a", "b", "c"]).collect()
    assert list(map(tuple, got)) == [(2.0, 0.0, None), (None, None, None)]


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (None, "n"), (9, "m")], "k long, v string")
    more = spark.createDataFrame([(1, 10), (2, 20), (2, 21), (None, 0)], "k long, f int")
    names = [f"{n}_{os.getpid()}" for n in ("rows", "more")]
    stored = [store_by_key(t, n, str(tmp_path / n), "k", 4) for t, n in zip((rows, more), names)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = R.attach_features(*stored, ["k"])
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, joined.collect())) == sorted(map(str, rows.join(more, "k", "left").collect()))
        assert joined.count() == 6
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_exact_split_sizes(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 10 < 7, 0).when(F.col("id") % 10 < 9, 1).alias("class"))
    sizes = {(r["class"], r["split"]): r["count"] for r in split_exact(rows, "id", "class", 0.1).groupBy(
        "class", "split").count().collect()}
    assert sizes == {(0, "test"): 210, (0, "train"): 1890, (1, "test"): 60, (1, "train"): 540,
                     (None, "test"): 30, (None, "train"): 270}


def test_stored_train_and_test_records(spark, odd, tmp_path):
    made = heart.heart_train_test_tables(spark, odd, out_dir=str(tmp_path / "t"))
    train, test = (spark.read.parquet(str(tmp_path / "t" / part)) for part in ("train", "test"))
    assert train.count() + test.count() == made.count() and len(train.columns) == 57
    assert train.drop("record_id").intersect(test.drop("record_id")).isEmpty()


def test_aircraft_counts_stay_near_exact_ones(spark, small):
    legs = spark.read.parquet(f"{small}/flights.parquet").filter("cancelled <> 1").select(
        "reporting_airline", "flight_date", "tail_number").distinct().collect()
    rows = fleet.flight_active_aircraft(spark, small).collect()
    assert len(rows) == len({r[:2] for r in legs})
    for row in rows:
        for days in (1, 7, 30):
            tails = {t for a, d, t in legs if a == row["reporting_airline"] and t
                     and 0 <= (row["flight_date"] - d).days < days}
            assert abs(row[f"tails_{days}d"] - len(tails)) <= max(1, 0.05 * len(tails))


def exact_svm(kernel: np.ndarray, y: np.ndarray, C: float = 1.0) -> tuple[np.ndarray, float]:
    """The dual problem, two multipliers at a time."""
    a, slope = np.zeros(len(y)), -np.ones(len(y))
    while True:
        up, down = np.where(y > 0, a < C, a > 0), np.where(y > 0, a > 0, a < C)
        value = -y * slope
        i, j = np.flatnonzero(up)[value[up].argmax()], np.flatnonzero(down)[value[down].argmin()]
        if value[i] - value[j] < 1e-4:
            return a * y, (value[i] + value[j]) / 2
        step = (value[i] - value[j]) / max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(step, C - a[i] if y[i] > 0 else a[i], a[j] if y[j] > 0 else C - a[j])
        a[i] += y[i] * step
        a[j] -= y[j] * step
        slope += y * (kernel[:, i] - kernel[:, j]) * step


def test_kernel_svm_agrees_with_the_exact_machine(spark):
    draw = np.random.default_rng(4)
    label = draw.integers(0, 3, 260)
    rows = draw.normal(0, 1, (260, 3)) * [300, 2, 1] + np.array([[0, 0, 0], [500, 3, 0], [900, 0, 2]])[label]
    df = M.assemble(spark.createDataFrame([(*r, int(c), i) for i, (r, c) in enumerate(zip(rows.tolist(), label))],
                                          "a double, b double, c double, label int, i int"), ["a", "b", "c"])
    model = M.train_kernel_svm(df.filter("i < 160"), ["a", "b", "c"])
    found = np.array([r[0] for r in model.transform(df.filter("i >= 160")).orderBy("i").select("prediction").collect()])
    train, test, wins = rows[:160], rows[160:], np.zeros((100, 3))
    for i, j in ((0, 1), (0, 2), (1, 2)):
        own = np.isin(label[:160], (i, j))
        weights, offset = exact_svm(M.rbf_kernel(train[own], train[own], model.gamma), np.where(label[:160][own] == j, 1.0, -1))
        margin = M.rbf_kernel(test, train[own], model.gamma) @ weights + offset
        wins[:, i] += margin <= 0
        wins[:, j] += margin > 0
    assert (found == wins.argmax(axis=1)).mean() >= 0.95
    assert (found == label[160:]).mean() > 0.7
