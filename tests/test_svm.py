"""Machines and forests fitted together equal those fitted alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from tabloom.operators import models as M
from tabloom.operators.svm import train_svms


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(600, 2)) * [1.0, 20.0] + [5.0, 100.0]
    inside = (points[:, 0] - 5) ** 2 + ((points[:, 1] - 100) / 20) ** 2 < 1.4
    above = points[:, 0] + points[:, 1] / 20 + rng.normal(size=600) > 10
    return spark.createDataFrame(
        [(i % 3, float(x), float(y), float(a), float(b)) for i, ((x, y), a, b) in enumerate(zip(points, above, inside))],
        "fold int, x double, y double, label double, inside double").coalesce(1).cache()


def test_each_svm_is_the_one_fitted_alone(rows):
    together = train_svms(rows, ["x", "y"], [0.01, 1.0], fold="fold", k=3)
    assert set(together) == {(f, c) for f in range(3) for c in (0.01, 1.0)}
    for fold, cost in [(0, 0.01), (2, 1.0)]:
        model = together[fold, cost]
        own = rows.where(f"fold <> {fold}")
        scaled = M.assemble(M.standardize_apply(own, M.standardize_fit(own, ["x", "y"])), ["x", "y"])
        alone = LinearSVC(regParam=1 / (cost * own.count()), standardization=False).fit(scaled)
        assert model.weights == pytest.approx(alone.coefficients.toArray(), abs=0.03)
        assert model.intercept == pytest.approx(alone.intercept, abs=0.03)


def test_rbf_svm_learns_a_round_border(rows):
    model = train_svms(rows, ["x", "y"], [10.0], "rbf", label="inside")[-1, 10.0]
    assert model.transform(rows).where("prediction = inside").count() > 570


def test_larger_forests_extend_smaller_ones(rows, monkeypatch):
    data, grown, train_forest = M.assemble(rows, ["x", "y"]), [], M.train_forest
    monkeypatch.setattr(M, "train_forest", lambda *args: grown.append(args[3]) or train_forest(*args))
    forests = M.train_growing_forests(data, [3, 5, 9], label="inside")
    assert sum(grown) == 9 and [len(f.parts) for f in forests.values()] == [1, 2, 3]
    alone = train_forest(data, label="inside", trees=3).transform(data).select("x", "prediction")
    assert sorted(forests[3].transform(data).select("x", "prediction").collect()) == sorted(alone.collect())
    assert forests[9].transform(data).where("prediction = inside").count() > 540
