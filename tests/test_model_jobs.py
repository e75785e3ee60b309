"""What must hold for the results of the model jobs, whatever the fitted models are."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StringIndexer
from tabloom.plans import fleet, passengers, wine
from tests.conftest import tables_dir
from tests.oracle import assert_matches

MIDDLE = "sf0.01"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_missed_connections_match_sql(spark, scale):
    assert_matches(fleet.flight_missed_connections(spark, tables_dir(scale)), fleet.MISSED_CONNECTIONS_SQL, tables_dir(scale))


def test_wine_kernel_classifier_counts_every_test_row(spark):
    rows = wine.wine_kernel_classifier(spark, tables_dir(MIDDLE)).collect()
    actual = {r["actual"]: r["n_actual"] for r in rows}
    assert len(rows) == len(actual) ** 2
    for cultivar, n in actual.items():
        assert sum(r["n"] for r in rows if r["actual"] == cultivar) == n
    assert sum(r["n"] for r in rows if r["actual"] == r["predicted"]) > max(actual.values())


def test_passenger_grid_search(spark):
    row = passengers.passenger_survival_cv(spark, tables_dir("sf0.001"), folds=2).first()
    assert row["max_depth"] in (2, 4, 6, 8, 10) and row["num_trees"] in (10, 20, 50, 100)
    assert 0.5 < row["cv_auc"] <= 1 and 0 <= row["test_auc"] <= 1


def test_passenger_features_are_learned_once_a_fold(spark, monkeypatch):
    fit, learned = StringIndexer.fit, []
    monkeypatch.setattr(StringIndexer, "fit", lambda self, *args: learned.append(1) or fit(self, *args))
    passengers.passenger_survival_cv(spark, tables_dir("sf0.001"), folds=2)
    assert len(learned) == 3  # two folds, and all training rows
