"""Replaced tables and stages: complete versions only, older results stay readable, and
a new Spark session finds what an earlier one stored."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tabloom.plans import restatement
from tabloom.sources.sinks import newest_version, publish_table, replace_table, table_versions
from tests.conftest import tables_dir
from tests.oracle import assert_matches


def test_older_results_stay_readable_and_unfinished_versions_do_not_count(spark, tmp_path):
    path = str(tmp_path / "table")
    assert newest_version(spark, path) is None
    first = replace_table(spark.range(3), path)
    second = replace_table(spark.range(5), path)
    os.makedirs(f"{path}/99999999999999999999-unfinished")
    assert (first.count(), second.count(), newest_version(spark, path).count()) == (3, 5, 5)


def test_another_session_reads_the_newest_version_by_name(spark, tmp_path):
    path, other = str(tmp_path / "named"), spark.newSession()
    first = publish_table(spark.range(3), "published_numbers", path)
    assert other.table("published_numbers").count() == 3
    publish_table(spark.range(5).selectExpr("id", "id * 2 AS twice"), "published_numbers", path)
    assert other.table("published_numbers").columns == ["id", "twice"]
    newest, superseded = table_versions(spark, path)
    assert (spark.read.parquet(newest).count(), spark.read.parquet(superseded).count(), first.count()) == (5, 3, 3)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restated_figures(spark, scale):
    t = tables_dir(scale)
    changed = restatement.flight_restated_figures(spark, t)
    assert_matches(changed, restatement.RESTATED_FIGURES_SQL, t)
    assert changed.where("n_first < n_flights").count() > 0
    assert spark.table(restatement.PUBLISHED).count() == changed.count()


def test_lasting_folder_is_the_same_in_a_new_session(tmp_path):
    program = (
        "from pyspark.sql import SparkSession\n"
        "from tabloom.config import work_dir\n"
        "s = (SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')\n"
        f"     .config('spark.checkpoint.dir', {str(tmp_path)!r}).getOrCreate())\n"
        "print('folder', work_dir(s, 'kept', fresh=False), work_dir(s, 'kept'))\n"
    )
    runs = [subprocess.run([sys.executable, "-c", program], capture_output=True, text=True, check=True,
                           timeout=120).stdout.split("folder ")[1].split() for _ in range(2)]
    assert runs[0][0] == runs[1][0] and runs[0][1] != runs[1][1]
