"""Streaming jobs: the final result equals the batch computation, a stopped job
resumes without counting a file twice, and replaying files changes nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tabloom.streaming import cars as SC
from tabloom.streaming import flights as SF
from tests.conftest import tables_dir
from tests.oracle import assert_matches
from tests.test_files import FILES, brute_force_records


def _split_flights(spark, scale, parts=4):
    """Flight rows as Parquet part files in received_at order, in a staging folder."""
    src = spark.read.parquet(f"{tables_dir(scale)}/flights.parquet")
    staging = tempfile.mkdtemp(prefix="arrivals-")
    (src.repartitionByRange(parts, "received_at").sortWithinPartitions("received_at")
     .write.mode("overwrite").parquet(f"{staging}/all"))
    files = sorted(f for f in os.listdir(f"{staging}/all") if f.endswith(".parquet"))
    return src.schema, [f"{staging}/all/{f}" for f in files]


def _arrive(files, folder):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(folder, os.path.basename(f))
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def test_daily_stats_resume_equals_batch(spark):
    schema, files = _split_flights(spark, "odd")
    run = tempfile.mkdtemp(prefix="stream-")
    inbox = f"{run}/inbox"
    _arrive(files[:2], inbox)
    SF.daily_carrier_stats(spark, inbox, schema, f"{run}/ckpt", f"{run}/out", max_files=1)
    _arrive(files[2:], inbox)
    SF.daily_carrier_stats(spark, inbox, schema, f"{run}/ckpt", f"{run}/out", max_files=1)
    again = SF.daily_carrier_stats(spark, inbox, schema, f"{run}/ckpt", f"{run}/out", max_files=1)
    assert_matches(again.select("flight_date", "reporting_airline", "n_rows", "n_cancelled",
                                "n_delays", "mean_arr_delay"), SF.DAILY_STATS_SQL, tables_dir("odd"))


def test_late_quarantine_laws(spark):
    schema, files = _split_flights(spark, "odd")
    run = tempfile.mkdtemp(prefix="stream-")
    _arrive(files[:1], f"{run}/inbox")
    SF.late_quarantine(spark, f"{run}/inbox", schema, f"{run}/ckpt", f"{run}/out", max_files=1)
    _arrive(files[1:], f"{run}/inbox")
    got = SF.late_quarantine(spark, f"{run}/inbox", schema, f"{run}/ckpt", f"{run}/out", max_files=2)
    assert_matches(got, SF.LATE_COUNTS_SQL, tables_dir("odd"))
    quarantined = spark.read.parquet(f"{run}/out/quarantine")
    src = spark.read.parquet(f"{tables_dir('odd')}/flights.parquet")
    late = src.where(F.col("received_at") > F.timestamp_seconds((F.unix_date("flight_date") + 3) * 86400))
    assert quarantined.count() == late.count()
    assert quarantined.exceptAll(late).count() == 0


def test_car_ingest_first_record_and_replay(spark):
    from tests.test_files import land
    # arrival order: b.csv, then a.xml, then the rest
    order = ["in/b.csv", "in/a.xml", "in/sub/a.json", "in/a.csv", "in/copy_of_a.csv"]
    root = land({})
    run = tempfile.mkdtemp(prefix="carstream-")
    staged = None
    for i, name in enumerate(order):
        target = os.path.join(root, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(FILES[name])
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 4):
            staged = SC.ingest_car_files(spark, root, f"{run}/ckpt", f"{run}/staged", max_files=2)
    recs = []
    for name in order:
        recs += [r for r in brute_force_records({name: FILES[name]})]
    want = {}
    for r in recs:
        want.setdefault(r[0], r)
    got = {r.car_model: tuple(r) for r in staged.collect()}
    assert got == want
    replay = SC.ingest_car_files(spark, root, f"{run}/ckpt", f"{run}/staged", max_files=2)
    assert replay.count() == len(want)


def test_late_rule_ignores_session_time_zone(spark):
    schema, files = _split_flights(spark, "sf0.001", parts=2)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        run = tempfile.mkdtemp(prefix="stream-")
        _arrive(files, f"{run}/inbox")
        got = SF.late_quarantine(spark, f"{run}/inbox", schema, f"{run}/ckpt", f"{run}/out")
        assert_matches(got, SF.LATE_COUNTS_SQL, tables_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_continuous_run_returns_its_handle(spark, small, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = spark.read.parquet(f"{small}/flights.parquet")
    rows.limit(10).write.parquet(source)
    query = SF.daily_carrier_stats(spark, source, rows.schema, str(tmp_path / "c"), out,
                                        until_caught_up=False)
    try:
        query.processAllAvailable()
        assert spark.read.parquet(out).agg({"n_rows": "sum"}).first()[0] == 10
        rows.limit(5).write.mode("append").parquet(source)
        query.processAllAvailable()
        assert spark.read.parquet(out).agg({"n_rows": "sum"}).first()[0] == 15
    finally:
        query.stop()


def test_rows_without_arrival_time_or_origin_are_counted(spark, small, tmp_path):
    rows = spark.read.parquet(f"{small}/flights.parquet").limit(40)
    odd = rows.withColumns({"received_at": F.when(F.col("distance") > 700, F.col("received_at")),
                            "origin": F.when(F.col("distance") > 500, F.col("origin"))})
    odd.write.parquet(str(tmp_path / "in"))
    got = SF.late_quarantine(spark, str(tmp_path / "in"), odd.schema, str(tmp_path / "c"), str(tmp_path / "out"))
    want = spark.read.parquet(str(tmp_path / "in")).groupBy("flight_date", "origin").count()
    assert sorted(map(str, got.selectExpr("flight_date", "origin", "n_on_time + n_late AS count").collect())) == sorted(
        map(str, want.collect()))


def test_many_small_files_share_a_batch(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    for i in range(60):  # listings made up for the test
        (inbox / f"{i:02}.csv").write_text(f"car_model,year_of_manufacture,price,fuel\nmodel {i % 7},2001,{i},petrol\n")
    got = SC.ingest_car_files(spark, str(inbox), str(tmp_path / "ckpt"), str(tmp_path / "staged"))
    assert got.count() == 7
    assert sorted(f.name for f in (tmp_path / "staged").iterdir() if f.is_dir()) == ["batch_id=-1", "batch_id=0"]
