"""Census jobs against DuckDB oracles."""

from __future__ import annotations

import tempfile

import pytest

from tabloom.plans import census as CE
from tabloom.sources.sinks import write_csv
from tabloom.sources.tables import load_table
from tests.conftest import tables_dir
from tests.oracle import assert_matches

ORACLES = [
    (CE.census_gain_by_marital, CE.GAIN_BY_MARITAL_SQL),
    (CE.census_age_slice_describe, CE.AGE_SLICE_DESCRIBE_SQL),
    (CE.census_income_labels, CE.INCOME_LABELS_SQL),
    (CE.census_marital_filter, CE.MARITAL_FILTER_SQL),
    (CE.census_frequency_index, CE.FREQUENCY_INDEX_SQL),
    (CE.census_label_encoding, CE.LABEL_ENCODING_SQL),
    (CE.census_missing_markers, CE.MISSING_MARKERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_census_oracles(spark, scale, job, sql):
    t = tables_dir(scale)
    assert_matches(job(spark, t), sql, t)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enrich_from_headerless_csv(spark, scale):
    t = tables_dir(scale)
    scratch = tempfile.mkdtemp(prefix="census-")
    write_csv(load_table(spark, t, "census"), f"{scratch}/extract", header=False)
    result = CE.enrich_census(spark, f"{scratch}/extract", load_table(spark, t, "marital_rates"),
                              f"{scratch}/out")
    assert_matches(result.joined, CE.ENRICH_ETL_SQL, t)
    back = spark.read.option("header", True).csv(f"{scratch}/out/enriched")
    assert back.count() == result.joined.count()
    assert {r.column_name for r in result.null_profile.collect()} == set(CE.CENSUS_SCHEMA_NAMES)
