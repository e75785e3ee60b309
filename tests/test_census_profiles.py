"""Census cleaning, representation and capital gains against DuckDB."""

from __future__ import annotations

import pytest

from tabloom.operators.clean import fill_values, most_frequent
from tabloom.operators.profile import central_tendency
from tabloom.operators.quantiles import exact_quantiles
from tabloom.plans import census_profiles as CP
from tests.conftest import tables_dir
from tests.oracle import assert_matches

ORACLES = [
    (CP.census_clean_fill, CP.CLEAN_FILL_SQL),
    (CP.census_marital_representation, CP.MARITAL_REPRESENTATION_SQL),
    (CP.census_capital_gain_bands, CP.CAPITAL_GAIN_BANDS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_census_profiles(spark, scale, job, sql):
    t = tables_dir(scale)
    assert_matches(job(spark, t), sql, t)


def test_cleaned_census_is_stored_with_its_nulls(spark, small, tmp_path):
    from tabloom.sources.sinks import newest_version

    CP.census_clean_fill(spark, small, str(tmp_path / "cleaned"))
    stored = newest_version(spark, str(tmp_path / "cleaned"))
    assert stored.where("workclass IS NULL").count() > 0
    assert stored.where("workclass = '?'").count() == 0


def test_quantiles_of_groups_with_ties_nulls_and_one_value(spark):
    rows = [("a", float(v)) for v in (1, 1, 1, 2, 10)] + [("b", 7.0), ("c", None), (None, 3.0), (None, 4.0)]
    got = {r.g: r.quantiles for r in exact_quantiles(
        spark.createDataFrame(rows, "g string, value double"), ["g"], [0.0, 0.5, 0.9, 1.0]).collect()}
    assert got == {"a": [1.0, 1.0, pytest.approx(6.8), 10.0], "b": [7.0] * 4,
                   None: [3.0, 3.5, pytest.approx(3.9), 4.0]}


def test_most_frequent_value_breaks_ties_by_text(spark):
    df = spark.createDataFrame([("b", None), ("a", None), (None, None), (None, None)], "x string, y string")
    assert most_frequent(df, ["x", "y"]) == {"x": "a", "y": None}


@pytest.mark.parametrize("kind, wanted", [("linear", 2.5), ("lower", 2.0)])
def test_median_of_an_even_number_of_values(spark, kind, wanted):
    df = spark.createDataFrame([(4.0, None), (1.0, None), (None, None), (3.0, None), (2.0, None)],
                               "v double, empty double")
    assert fill_values(df, median=["v", "empty"], median_kind=kind) == {"median:v": wanted, "median:empty": None}
    found = {r.column_name: tuple(r)[1:] for r in central_tendency(df, ["v", "empty"], kind).collect()}
    assert found == {"v": (2.5, wanted, 1.0), "empty": (None, None, None)}
