"""How records that arrive late change carrier figures that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.plans.flights import distinct_flights
from tabloom.sources.sinks import publish_table, table_versions

PUBLISHED = "carrier_month_figures"


def month_figures(flights: DataFrame) -> DataFrame:
    """Flights and on-time percent of each carrier and month."""
    return flights.groupBy("reporting_airline", "month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.try_divide(F.count_if(F.col("arr_delay") < 15) * F.lit(100.0), F.count("arr_delay")).alias("ontime_pct"))


def flight_restated_figures(spark: SparkSession, tables_dir: str, close_days: int = 1,
                            out_path: str | None = None) -> DataFrame:
    """Publish the monthly carrier figures twice, and return what changed in between.

    The first version holds the records received up to ``close_days`` days (UTC) after the month's
    end; the second, which the published name then stands for, holds all. One row per carrier and
    month: flights and on-time percent now and as first published (0 and null if the carrier was
    missing), and the change of the percent.
    """
    path = out_path or work_dir(spark, PUBLISHED)
    flights = distinct_flights(spark, tables_dir).select(
        "reporting_airline", F.trunc("flight_date", "month").alias("month"), "arr_delay", "received_at")
    closed = F.unix_date(F.add_months("month", 1)) + close_days
    publish_table(month_figures(flights.where(F.unix_seconds("received_at") < closed * 86400)), PUBLISHED, path)
    now = publish_table(month_figures(flights), PUBLISHED, path)
    first = spark.read.parquet(table_versions(spark, path)[1])
    keys = ["reporting_airline", "month"]
    first = first.select(*[F.col(k).alias(f"first_{k}") for k in keys], F.col("n_flights").alias("n_first"),
                         F.col("ontime_pct").alias("ontime_pct_first"))
    return now.join(first, [F.col(k).eqNullSafe(F.col(f"first_{k}")) for k in keys], "left").select(
        *keys, "n_flights", F.coalesce("n_first", F.lit(0)).alias("n_first"), "ontime_pct", "ontime_pct_first",
        (F.col("ontime_pct") - F.col("ontime_pct_first")).alias("ontime_change"))


RESTATED_FIGURES_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('month', flight_date) AS DATE) AS month FROM (SELECT DISTINCT * FROM flights)),
k AS (SELECT *, coalesce(epoch(received_at) < epoch(CAST(month + INTERVAL 1 MONTH + INTERVAL 1 DAY AS TIMESTAMP)),
                         false) AS known FROM f),
s AS (SELECT reporting_airline, month, count(*) AS n_flights, count(*) FILTER (WHERE known) AS n_first,
             100.0 * count(*) FILTER (WHERE arr_delay < 15) / nullif(count(arr_delay), 0) AS ontime_pct,
             100.0 * count(*) FILTER (WHERE arr_delay < 15 AND known)
                 / nullif(count(arr_delay) FILTER (WHERE known), 0) AS ontime_pct_first
      FROM k GROUP BY ALL)
SELECT *, ontime_pct - ontime_pct_first AS ontime_change FROM s
"""
