"""Flight jobs against DuckDB oracles and their stated laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabloom.plans import flights as fl
from tests.conftest import tables_dir
from tests.oracle import assert_matches, duck

ORACLES = [
    (fl.flight_null_profile, fl.NULL_PROFILE_SQL),
    (fl.flight_delay_describe, fl.DELAY_DESCRIBE_SQL),
    (fl.flight_delay_histogram, fl.DELAY_HISTOGRAM_SQL),
    (fl.flight_route_delay_top, fl.ROUTE_DELAY_TOP_SQL),
    (fl.flight_carrier_ontime, fl.CARRIER_ONTIME_SQL),
    (fl.flight_cause_share_by_origin, fl.CAUSE_SHARE_SQL),
    (fl.flight_carrier_rename, fl.CARRIER_RENAME_SQL),
    (fl.flight_dedupe_redeliveries, fl.DEDUPE_REDELIVERIES_SQL),
    (fl.flight_tail_utilisation, fl.TAIL_UTILISATION_SQL),
    (fl.flight_delay_shape_stats, fl.DELAY_SHAPE_STATS_SQL),
    (fl.flight_delay_outliers, fl.DELAY_OUTLIERS_SQL),
    (fl.flight_delay_ranking, fl.DELAY_RANKING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_flight_oracles(spark, scale, job, sql):
    t = tables_dir(scale)
    assert_matches(job(spark, t), sql, t)


def test_row_ids_dense_and_ordered(spark, small):
    got = fl.flight_row_ids(spark, small)
    assert_matches(got, fl.ROW_IDS_SQL, small)
    stats = got.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id"), F.count("*")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]


def test_sample_n_exact(spark, small):
    got = fl.flight_sample_n(spark, small, n=1000)
    sql = fl.SAMPLE_N_SQL.replace("LIMIT 100000", "LIMIT 1000")
    assert_matches(got, sql, small)


def test_sample_n_larger_than_table(spark, small):
    assert fl.flight_sample_n(spark, small, n=10**9).count() == 2400


def test_shape_stats_against_duckdb(spark, odd):
    got = {r.column_name: r for r in fl.flight_delay_shape_stats(spark, odd).collect()}
    con = duck(odd)
    for col in fl.DELAY_COLUMNS:
        n, sk, ku = con.execute(
            f"select count({col}), skewness({col}), kurtosis_pop({col}) from flights").fetchall()[0]
        r = got[col]
        assert r.n == n
        assert (r.skewness is None) == (sk is None or (isinstance(sk, float) and math.isnan(sk)))
        if r.skewness is not None:
            assert r.skewness == pytest.approx(sk, rel=1e-6)
            assert r.kurtosis == pytest.approx(ku, rel=1e-6)
            assert r.skew_flag == (abs(sk) > 1)


def test_outliers_against_duckdb(spark, odd):
    got = {(r.column_name, r.k): r.n_outliers for r in fl.flight_delay_outliers(spark, odd).collect()}
    con = duck(odd)
    for col in fl.DELAY_COLUMNS:
        for k in (2, 3):
            n = con.execute(
                f"with s as (select avg({col}) m, stddev_samp({col}) s from flights) "
                f"select count(*) filter (where {col} < m - {k}*s or {col} > m + {k}*s) from flights, s"
            ).fetchall()[0][0]
            assert got[(col, k)] == n


def test_outlier_trim_matches_sequential_filter(spark, odd):
    got = fl.flight_outlier_trim(spark, odd)
    con = duck(odd)
    con.execute("create temp table t as select * from flights where dep_delay is not null and "
                "arr_delay is not null and taxi_out is not null and taxi_in is not null")
    for col in ["dep_delay", "arr_delay", "taxi_out", "taxi_in"]:
        m, s = con.execute(f"select avg({col}), stddev_samp({col}) from t").fetchall()[0]
        if s:
            con.execute(f"delete from t where not (abs(({col} - {m}) / {s}) - 3 < 0.01)")
    assert got.count() == con.execute("select count(*) from t").fetchall()[0][0]


def test_delay_ranking_shape(spark, small):
    rows = fl.flight_delay_ranking(spark, small).collect()
    by = {}
    for r in rows:
        by.setdefault(r.ranking, []).append(r)
    assert len(by["cause"]) == 5 and len(by["state"]) == 10 and len(by["carrier"]) <= 5
    for items in by.values():
        items.sort(key=lambda r: r.rank)
        assert [r.rank for r in items] == list(range(1, len(items) + 1))
        means = [r.mean_minutes for r in items]
        assert means == sorted(means, reverse=True)


def test_approx_within_bounds(spark, small):
    q = fl.flight_approx_quantiles(spark, small).collect()
    con = duck(small)
    for r in q:
        vals = [v for (v,) in con.execute(
            "select arr_delay from flights where arr_delay is not null and reporting_airline = ? "
            "order by arr_delay", [r.reporting_airline]).fetchall()]
        n = len(vals)
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert any(abs(k - target) <= 0.01 * n + 1 for k in ranks)
    t = fl.flight_approx_distinct_tails(spark, small).collect()
    for r in t:
        exact = con.execute("select count(distinct tail_number) from flights where reporting_airline = ?",
                            [r.reporting_airline]).fetchall()[0][0]
        assert abs(r.n_tails - exact) <= 0.05 * exact


def test_sample_export_round_trip(spark, small):
    got = fl.flight_sample_export(spark, small)
    again = fl.flight_sample_export(spark, small)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, again.collect()))
    src = spark.read.parquet(f"{small}/flights.parquet")
    assert got.schema == src.schema
    assert got.exceptAll(src).count() == 0


def test_sample_does_not_depend_on_how_files_are_split(spark, tmp_path):
    source = str(tmp_path / "flights.parquet")
    (spark.read.parquet(f"{tables_dir('sf0.01')}/flights.parquet").coalesce(1)
     .write.option("parquet.block.size", 200_000).parquet(source))
    whole = fl.flight_sample_export(spark, str(tmp_path))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert spark.read.parquet(source).rdd.getNumPartitions() > 1
        split = fl.flight_sample_export(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole.count() > 100
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
