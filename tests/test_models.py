"""Evaluation, ranking and model operators on small rows built here, plus the
stated laws of the registered model jobs."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.functions.keyed import keyed_uniform
from tabloom.operators import models as M
from tabloom.operators.ranking import add_positions, totals_before
from tabloom.operators.relational import sample_n
from tabloom.plans import passengers as PA
from tabloom.plans import wine as W
from tests.conftest import tables_dir
from tests.oracle import assert_matches


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_totals_before(spark):
    rows = [(float(i), i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "s double, v long").repartition(7)
    got = {r.s: r.v_before for r in totals_before(df, "s", ["v"], num_partitions=6).collect()}
    running = 0
    for s, v in rows:
        assert got[s] == running
        running += v


def test_positions_per_group_with_duplicates_and_nulls(spark):
    rows = [("a", 1.0), ("a", 1.0), ("a", None), ("b", 3.0), (None, 2.0), (None, 1.0), ("b", -1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    def key(x):
        return (str(x[0]), str(x[1]), x[2])

    got = sorted(((r.g, r.v, r.i) for r in add_positions(df, ["v"], "i", ["g"], 3).collect()), key=key)
    assert got == sorted([("a", None, 1), ("a", 1.0, 2), ("a", 1.0, 3), ("b", -1.0, 1),
                          ("b", 3.0, 2), (None, 1.0, 1), (None, 2.0, 2)], key=key)


def test_positions_when_a_task_writes_several_files(spark):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        df = spark.range(300).select((F.col("id") % 150).alias("v"), F.lit("x").alias("unused"))
        got = add_positions(df.repartition(5), ["v"], "i", num_partitions=4)
        assert [(r.v, r.i) for r in got.orderBy("i").collect()] == [(i // 2, i + 1) for i in range(300)]
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert add_positions(df.limit(0), ["v"], "i").count() == 0


def py_uniform(purpose, key, seed=42):
    h = hashlib.md5(f"{seed}|{purpose}|{key}".encode()).hexdigest()[:8]
    return (int(h, 16) + 0.5) / 2**32


def test_keyed_uniform_matches_python(spark):
    df = spark.range(50).select(F.col("id"), keyed_uniform("split", "id").alias("u"))
    for r in df.collect():
        assert r.u == pytest.approx(py_uniform("split", r.id), abs=0)
    assert py_uniform("split", 1) == pytest.approx(0.4733965863706544, abs=1e-15)


@pytest.mark.parametrize("n", [0, 1, 37, 500, 1000])
def test_sample_n_is_exact(spark, n):
    df = spark.range(1, 501).withColumnRenamed("id", "k")
    got = sorted(r.k for r in sample_n(df, n, "k").collect())
    want = sorted(range(1, 501), key=lambda k: (py_uniform("sample", k), k))[:n]
    assert got == sorted(want)


def test_fourier_map_approximates_rbf_kernel(spark):
    gamma = 0.5
    fmap = M.FourierMap.draw(3, gamma, dim=4000, seed=7)
    pts = [(float(a), float(b), float(c)) for a, b, c in itertools.product([0, 0.5, 1.5], repeat=3)][:10]
    df = M.assemble(spark.createDataFrame(pts, "x double, y double, z double"), ["x", "y", "z"])
    z = np.array([r.rff.toArray() for r in fmap.transform(df).select("rff").collect()])
    approx = z @ z.T
    x = np.array(pts)
    exact = np.exp(-gamma * ((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    assert np.abs(approx - exact).max() < 0.08


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_passenger_score_metrics_oracle(spark, scale):
    t = tables_dir(scale)
    assert_matches(PA.passenger_score_metrics(spark, t), PA.SCORE_METRICS_SQL, t)


def test_wine_noise_laws(spark):
    r = W.wine_noise_robustness(spark, tables_dir("sf0.01"), trials=10).first()
    assert r.low <= r.noisy_mean <= r.high
    assert 0 <= r.clean_accuracy <= 1 and 0 <= r.noisy_mean <= 1
