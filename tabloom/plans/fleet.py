"""Carriers' fleets and networks: how many aircraft they fly, from daily summaries that can be
merged for any period, and which connections between their flights break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.plans.flights import distinct_flights, flights
from tabloom.sources.sinks import replace_table

# 2^14 registers: a standard error of 0.65%.
_SKETCH_BITS = 14


def daily_aircraft(legs: DataFrame) -> DataFrame:
    """One distinct-count sketch of tail numbers for each carrier and day with a leg that was not
    cancelled."""
    return legs.where(~F.col("cancelled").eqNullSafe(1)).groupBy("reporting_airline", "flight_date").agg(
        F.hll_sketch_agg("tail_number", _SKETCH_BITS).alias("tails"))


def aircraft_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct aircraft of each carrier on each day with legs, and over the 7 and 30 days that end
    with it. Each summary is handed to the days whose periods it falls into."""
    spread = summaries.select("reporting_airline", "tails", F.posexplode(F.sequence(
        "flight_date", F.date_add("flight_date", 29), F.expr("INTERVAL 1 DAY"))).alias("age", "flight_date"))

    def distinct(days: int) -> F.Column:
        merged = F.hll_union_agg(F.when(F.col("age") < days, F.col("tails")))
        return F.hll_sketch_estimate(merged).alias(f"tails_{days}d")

    return (spread.groupBy("reporting_airline", "flight_date")
            .agg(distinct(1), distinct(7), distinct(30), F.min("age").alias("_age"))
            .where("_age = 0").drop("_age"))


def flight_active_aircraft(spark: SparkSession, tables_dir: str, summary_path: str | None = None) -> DataFrame:
    """Store one summary per carrier and day, and answer all periods from the stored summaries."""
    path = summary_path or work_dir(spark, "flight_active_aircraft")
    return aircraft_by_period(replace_table(daily_aircraft(flights(spark, tables_dir)), path))


def flight_missed_connections(spark: SparkSession, tables_dir: str, least: int = 30, most: int = 180) -> DataFrame:
    """Scheduled connections of one carrier by airport, and how many of them cancellations and
    delays broke. A connection leaves ``least`` to ``most`` minutes after arrival and does not fly
    back. It is missed if delays leave less than ``least`` minutes.

    Departures are looked up by carrier, airport and stretch of ``most`` minutes, so a task compares
    flights of a few hours, not of a whole hub.
    """
    def minutes(clock: str):
        return F.floor(F.col(clock) / 100) * 60 + F.col(clock) % 100

    def known(delay: str):
        return F.coalesce(F.nanvl(F.col(delay), F.lit(0.0)), F.lit(0.0))

    day = F.unix_date("flight_date").cast("long") * 1440
    overnight = F.when(F.col("crs_arr_time") <= F.col("crs_dep_time"), 1440).otherwise(0)
    legs = distinct_flights(spark, tables_dir).select(
        "reporting_airline", "origin", "dest", (day + minutes("crs_dep_time")).alias("leaves"),
        (day + minutes("crs_arr_time") + overnight).alias("arrives"), (F.col("cancelled") == 1).alias("off"),
        (F.col("diverted") == 1).alias("elsewhere"), known("arr_delay").alias("arr_delay"),
        known("dep_delay").alias("dep_delay"))
    stretch = F.sequence(F.floor((F.col("arrives") + least) / most), F.floor((F.col("arrives") + most) / most))
    first = legs.select("reporting_airline", F.col("dest").alias("airport"), F.col("origin").alias("start"), "arrives",
                        (F.col("off") | F.col("elsewhere")).alias("first_off"), "arr_delay",
                        F.explode(stretch).alias("stretch"))
    second = legs.select("reporting_airline", F.col("origin").alias("airport"), F.col("dest").alias("end"), "leaves",
                         F.col("off").alias("second_off"), "dep_delay", F.floor(F.col("leaves") / most).alias("stretch"))
    gap = F.col("leaves") - F.col("arrives")
    met = first.join(second, ["reporting_airline", "airport", "stretch"]).where(
        gap.between(least, most) & (F.col("end") != F.col("start")))
    off = F.col("first_off") | F.col("second_off")
    counts = met.groupBy("airport").agg(
        F.count(F.lit(1)).alias("n_connections"), F.count_if(off).alias("n_cancelled"),
        F.count_if(~off & (gap - F.col("arr_delay") + F.col("dep_delay") < least)).alias("n_missed"))
    return counts.withColumn("lost_pct", 100 * (F.col("n_cancelled") + F.col("n_missed")) / F.col("n_connections"))


MISSED_CONNECTIONS_SQL = """
WITH l AS (SELECT reporting_airline AS a, origin, dest, cancelled = 1 AS off, diverted = 1 AS elsewhere,
             CASE WHEN arr_delay IS NULL OR isnan(arr_delay) THEN 0 ELSE arr_delay END AS arr_delay,
             CASE WHEN dep_delay IS NULL OR isnan(dep_delay) THEN 0 ELSE dep_delay END AS dep_delay,
             epoch(flight_date) / 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves,
             epoch(flight_date) / 60 + crs_arr_time // 100 * 60 + crs_arr_time % 100
               + CASE WHEN crs_arr_time <= crs_dep_time THEN 1440 ELSE 0 END AS arrives
           FROM (SELECT DISTINCT * FROM flights)),
c AS (SELECT f.dest AS airport, f.off OR f.elsewhere OR s.off AS off,
             s.leaves - f.arrives - f.arr_delay + s.dep_delay < 30 AS late
      FROM l f JOIN l s ON s.a = f.a AND s.origin = f.dest AND s.dest <> f.origin
                       AND s.leaves - f.arrives BETWEEN 30 AND 180)
SELECT airport, count(*) AS n_connections, count(*) FILTER (WHERE off) AS n_cancelled,
       count(*) FILTER (WHERE NOT off AND late) AS n_missed,
       100.0 * count(*) FILTER (WHERE off OR late) / count(*) AS lost_pct
FROM c GROUP BY airport
"""
