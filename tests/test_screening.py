"""Heart column screening against pandas, and the stored passenger model."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from tabloom.plans import heart, passenger_scoring
from tabloom.plans.passengers import passengers
from tabloom.sources.sinks import newest_version
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heart_feature_screening(spark, scale, tmp_path):
    t = tables_dir(scale)
    raw = pd.read_parquet(f"{t}/heart_records.parquet")
    got = {r.column_name: r for r in heart.heart_feature_screening(
        spark, t, out_path=str(tmp_path / "screened")).collect()}
    assert set(got) == set(raw.columns) - {"record_id", "target"}
    for name, row in got.items():
        assert row.pct_missing == pytest.approx(100 * raw[name].isna().mean())
        assert row.kept == (row.pct_missing <= 95)
        pairs = raw[[name, "target"]].dropna().astype(float)
        if not row.kept:
            assert row.n_pairs is None and row.correlation is None
            continue
        assert row.n_pairs == len(pairs)
        if len(pairs) < 2 or (pairs.nunique() < 2).any():
            assert row.correlation is None
        else:
            assert row.correlation == pytest.approx(np.corrcoef(pairs[name], pairs["target"])[0, 1], abs=1e-9)
    stored = newest_version(spark, str(tmp_path / "screened"))
    assert stored.columns == [x for x in raw.columns if x in ("record_id", "target") or got[x].kept]
    assert stored.count() == len(raw)


def test_passengers_without_values_are_scored(spark, odd, tmp_path):
    scores = passenger_scoring.passenger_survival_scoring(spark, odd, out_dir=str(tmp_path))
    assert scores.count() == passengers(spark, odd).count()
    assert scores.where("probability IS NULL OR isnan(probability)").isEmpty()
