"""Flight feed checks: validation with quarantine, and delays carried from leg to leg."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.operators import profile as P
from tabloom.plans.flights import CAUSE_COLUMNS, ROW_ID_LEAD, flights
from tabloom.sources.sinks import replace_table

CLOCK_COLUMNS = ["crs_dep_time", "dep_time", "crs_arr_time", "arr_time"]
LATE = 15


def _known(name: str) -> Column:
    """A floating column with NaN read as null."""
    return F.when(~F.isnan(name), F.col(name))


def feed_rules() -> dict[str, Column]:
    """What breaks each rule that a row can be checked for on its own."""
    clocks = [(F.col(x) < 1) | (F.col(x) > 2400) | (F.col(x) % 100 >= 60) for x in CLOCK_COLUMNS]
    clock = clocks[0]
    for check in clocks[1:]:
        clock = F.coalesce(clock, F.lit(False)) | F.coalesce(check, F.lit(False))
    calendar = ((F.col("day_of_month") != F.dayofmonth("flight_date"))
                | (F.col("day_of_week") != F.weekday("flight_date") + 1))
    delay, causes = _known("arr_delay"), [_known(x) for x in CAUSE_COLUMNS]
    n_causes = sum((x.isNotNull().cast("int") for x in causes), F.lit(0))
    total = sum(causes[1:], causes[0])
    return {
        "clock": clock,
        "calendar": calendar,
        "arrival": (((_known("cancelled") == 1) | (_known("diverted") == 1))
                    & (F.col("arr_time").isNotNull() | delay.isNotNull())),
        "code": F.col("cancellation_code").isNotNull() & ~_known("cancelled").eqNullSafe(F.lit(1.0)),
        "causes": F.when(delay >= LATE, (n_causes < len(causes)) | (F.abs(total - delay) > 0.01))
                   .otherwise(n_causes > 0),
    }


def flight_feed_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failures per carrier and rule; rows that fail none are stored as the ``accepted``
    table, the others unchanged as ``quarantine`` with ``failed_rules``.

    Rules: clock times are hhmm; the calendar columns agree with the date; cancelled and
    diverted legs have no arrival; only cancelled legs have a cancellation code; causes
    explain late arrivals and no others; the origin's state is also some leg's
    destination state. ``any`` counts the rows that fail at least one.
    """
    out = out_dir or work_dir(spark, "flight_feed_validation")
    feed = flights(spark, tables_dir)
    states = feed.select(F.col("dest_state_name").alias("_state")).where("_state IS NOT NULL").distinct()
    rules = feed_rules() | {"state": F.col("_state").isNull()}
    failed = F.array_compact(F.array(*[F.when(broken, F.lit(rule)) for rule, broken in rules.items()]))
    # The names of states are few; sent to every task, they spare the feed a shuffle.
    checked = (feed.join(F.broadcast(states), F.col("origin_state_name") == F.col("_state"), "left")
               .withColumn("failed_rules", failed).drop("_state"))
    accepted = replace_table(checked.where(F.size("failed_rules") == 0).drop("failed_rules"), f"{out}/accepted")
    quarantine = replace_table(checked.where(F.size("failed_rules") > 0), f"{out}/quarantine")

    rows = accepted.select("reporting_airline", F.array().cast("array<string>").alias("failed_rules")).unionByName(
        quarantine.select("reporting_airline", "failed_rules"))
    counts = rows.groupBy("reporting_airline").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.size("failed_rules") > 0).alias("any"),
        *[F.count_if(F.array_contains("failed_rules", rule)).alias(rule) for rule in rules])
    return counts.select("reporting_airline", "n_rows", P.long_rows(
        [[("rule", F.lit(r)), ("n_failed", F.col(r))] for r in (*rules, "any")])).select(
        "reporting_airline", "rule", "n_rows", "n_failed")


def flight_delay_carryover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often an aircraft's late arrival makes its next departure late, per carrier.

    A turn is a leg after another one of the same aircraft and day. Rows are dealt once
    by aircraft and day; removing re-deliveries and pairing legs both use that layout.
    """
    feed = flights(spark, tables_dir)
    legs = (feed.where((F.col("cancelled") == 0) & (F.col("diverted") == 0))
            .dropna(subset=["tail_number"])
            .where(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
            .repartition("tail_number", "flight_date").distinct())
    order = ["crs_dep_time", *ROW_ID_LEAD, *[x for x in feed.columns if x not in ROW_ID_LEAD]]
    day = Window.partitionBy("tail_number", "flight_date").orderBy(
        *[F.asc_nulls_first(x) for x in dict.fromkeys(order)])
    turns = legs.select(
        "reporting_airline", "dep_delay", F.row_number().over(day).alias("_leg"),
        F.lag("arr_delay").over(day).alias("_arrived"),
        (F.lag("dest").over(day) == F.col("origin")).alias("_connected")).where("_leg > 1")
    late_in = F.col("_connected") & (F.col("_arrived") >= LATE)
    late_out = late_in & (F.col("dep_delay") >= LATE)
    return turns.groupBy("reporting_airline").agg(
        F.count(F.lit(1)).alias("n_turns"), F.count_if("_connected").alias("n_connected"),
        F.count_if(late_in).alias("n_late_in"), F.count_if(late_out).alias("n_late_out"),
        F.try_divide(F.lit(100.0) * F.count_if(late_out), F.count_if(late_in)).alias("carried_pct"),
        F.avg(F.when(late_in, F.col("_arrived") - F.col("dep_delay"))).alias("mean_recovered"))


FEED_VALIDATION_SQL = """
WITH f AS (SELECT * REPLACE (CASE WHEN NOT isnan(arr_delay) THEN arr_delay END AS arr_delay,
                             CASE WHEN NOT isnan(carrier_delay) THEN carrier_delay END AS carrier_delay,
                             CASE WHEN NOT isnan(weather_delay) THEN weather_delay END AS weather_delay,
                             CASE WHEN NOT isnan(nas_delay) THEN nas_delay END AS nas_delay,
                             CASE WHEN NOT isnan(security_delay) THEN security_delay END AS security_delay,
                             CASE WHEN NOT isnan(late_aircraft_delay) THEN late_aircraft_delay END
                               AS late_aircraft_delay) FROM flights),
r AS (
  SELECT reporting_airline,
         len(list_filter([crs_dep_time, dep_time, crs_arr_time, arr_time],
                         lambda t: t IS NOT NULL AND NOT (t BETWEEN 1 AND 2400 AND t % 100 < 60))) > 0 AS clock,
         day_of_month <> day(flight_date) OR day_of_week <> isodow(flight_date) AS calendar,
         (cancelled = 1 OR diverted = 1) AND (arr_time IS NOT NULL OR arr_delay IS NOT NULL) AS arrival,
         cancellation_code IS NOT NULL AND cancelled IS DISTINCT FROM 1 AS code,
         CASE WHEN arr_delay >= 15
              THEN coalesce(abs(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay
                                - arr_delay) > 0.01, true)
              ELSE coalesce(carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay)
                   IS NOT NULL END AS causes,
         NOT EXISTS (SELECT 1 FROM flights d WHERE d.dest_state_name = f.origin_state_name) AS state
  FROM f),
a AS (SELECT *, coalesce(clock, false) OR coalesce(calendar, false) OR coalesce(arrival, false) OR code OR causes
                OR state AS "any" FROM r),
l AS (SELECT reporting_airline,
             unnest(['clock', 'calendar', 'arrival', 'code', 'causes', 'state', 'any']) AS rule,
             unnest([clock, calendar, arrival, code, causes, state, "any"]) AS failed FROM a)
SELECT reporting_airline, rule, count(*) AS n_rows, count(*) FILTER (WHERE failed) AS n_failed
FROM l GROUP BY ALL
"""

DELAY_CARRYOVER_SQL = """
WITH l AS (SELECT DISTINCT * FROM flights
           WHERE cancelled = 0 AND diverted = 0 AND tail_number IS NOT NULL AND dep_delay IS NOT NULL
                 AND arr_delay IS NOT NULL),
t AS (SELECT reporting_airline, dep_delay, row_number() OVER w AS leg, lag(arr_delay) OVER w AS arrived,
             lag(dest) OVER w = origin AS connected
      FROM l WINDOW w AS (PARTITION BY tail_number, flight_date
                          ORDER BY crs_dep_time, reporting_airline, flight_number, origin, received_at,
                                   day_of_month, day_of_week, origin_state_name, dest, dest_state_name,
                                   dep_time NULLS FIRST, dep_delay, taxi_out NULLS FIRST, taxi_in NULLS FIRST,
                                   crs_arr_time, arr_time NULLS FIRST, arr_delay)),
c AS (SELECT *, connected AND arrived >= 15 AS late_in FROM t WHERE leg > 1)
SELECT reporting_airline, count(*) AS n_turns, count(*) FILTER (WHERE connected) AS n_connected,
       count(*) FILTER (WHERE late_in) AS n_late_in,
       count(*) FILTER (WHERE late_in AND dep_delay >= 15) AS n_late_out,
       CASE WHEN n_late_in > 0 THEN 100.0 * n_late_out / n_late_in END AS carried_pct,
       avg(arrived - dep_delay) FILTER (WHERE late_in) AS mean_recovered
FROM c GROUP BY reporting_airline
"""
