"""Flight-leg analytics: profiling, delay statistics, rankings, deduplication,
row numbering and sampling over the carrier feed table ``flights``.

Scale notes. ``flights`` is the largest table; one origin holds about a tenth
of the rows and one carrier about a fifth. Every grouping here is a partial
(map-side combined) aggregate, so hot keys shuffle one partial row per task.
Removing re-deliveries is the one full-row shuffle; it hashes on all columns,
so hot origins and carriers do not concentrate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.functions.keyed import ROW_PLACE
from tabloom.operators import profile as P
from tabloom.operators import relational as R
from tabloom.operators.clean import drop_outlier_rows
from tabloom.operators.ranking import add_positions
from tabloom.sources.files import read_csv, read_csv_typed
from tabloom.sources.sinks import replace_table, write_csv
from tabloom.sources.tables import load_table

DELAY_COLUMNS = ["dep_delay", "arr_delay", "taxi_out", "taxi_in", "carrier_delay",
                 "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
CAUSE_COLUMNS = ["carrier_delay", "weather_delay", "nas_delay", "security_delay",
                 "late_aircraft_delay"]
# Fixed leading order for surrogate ids; the remaining columns follow in table order.
ROW_ID_LEAD = ["flight_date", "reporting_airline", "flight_number", "origin",
               "crs_dep_time", "received_at"]


def flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flights")


def distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with exact re-deliveries removed (all columns equal, nulls equal)."""
    return flights(spark, tables_dir).distinct()


def flight_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing count and percent for every flight column, highest first."""
    return P.null_profile(flights(spark, tables_dir))


def flight_delay_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of arrival delay per carrier."""
    d = P.describe(flights(spark, tables_dir), ["arr_delay"], by=["reporting_airline"])
    return d.drop("column_name")


def flight_delay_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """20-bin equal-width histogram of arrival delay with densities."""
    return P.histogram(flights(spark, tables_dir), ["arr_delay"], bins).drop("column_name")


def flight_delay_shape_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skewness and kurtosis of each delay and taxi column, with flags."""
    return P.shape_stats(flights(spark, tables_dir), DELAY_COLUMNS)


def flight_delay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay values beyond 2 and 3 standard deviations, per column."""
    return P.outlier_counts(flights(spark, tables_dir), DELAY_COLUMNS, (2, 3))


def flight_dedupe_redeliveries(spark: SparkSession, tables_dir: str,
                               out_path: str | None = None) -> DataFrame:
    """One row per distinct flight row with its delivery count, stored as a table."""
    path = out_path or work_dir(spark, "flight_dedupe_redeliveries")
    return replace_table(R.dedupe_count(flights(spark, tables_dir), "copies"), path)


def flight_route_delay_top(spark: SparkSession, tables_dir: str, k: int = 10,
                           min_flights: int = 30) -> DataFrame:
    """The k routes with the highest mean arrival delay among routes with enough flights."""
    top = R.top_groups(distinct_flights(spark, tables_dir), ["origin", "dest"], "arr_delay", k,
                       min_count=min_flights, name="mean_arr_delay")
    return top.select("rank", "origin", "dest", "n", "mean_arr_delay")


def flight_carrier_ontime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly carrier performance: flights, cancellations, diversions, on-time share,
    mean departure delay."""
    f = distinct_flights(spark, tables_dir)
    return (f.groupBy("reporting_airline", F.month("flight_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_flights"),
                 F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
                 F.count_if(F.col("diverted") == 1).alias("n_diverted"),
                 F.try_divide(F.count_if(F.col("arr_delay") < 15) * F.lit(100.0),
                              F.count("arr_delay")).alias("ontime_pct"),
                 F.avg("dep_delay").alias("mean_dep_delay")))


def flight_cause_share_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes per origin and cause, with each cause's share of the origin's total."""
    f = distinct_flights(spark, tables_dir)
    sums = f.groupBy("origin").agg(
        *[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in CAUSE_COLUMNS])
    total = sum((F.col(x) for x in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    long = sums.withColumn("_total", total).select(
        "origin", "_total",
        P.long_rows([[("cause", F.lit(x)), ("minutes", F.col(x))] for x in CAUSE_COLUMNS]))
    share = F.when(F.col("_total") != 0, F.col("minutes") / F.col("_total"))
    return long.select("origin", "cause", "minutes", share.alias("share"))


def flight_outlier_trim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows with extreme delays or taxi times by successive z-score filters."""
    cols = ["dep_delay", "arr_delay", "taxi_out", "taxi_in"]
    f = R.drop_missing(flights(spark, tables_dir), "any", cols)
    return drop_outlier_rows(f, cols, k=3.0, tol=0.01)


def flight_delay_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay causes by mean minutes, top 10 origin states by mean weather delay,
    top 5 carriers by mean carrier delay."""
    f = flights(spark, tables_dir)
    causes = P.column_totals(f, CAUSE_COLUMNS).select(
        F.lit("cause").alias("ranking"), F.col("column_name").alias("item"),
        F.col("mean").alias("mean_minutes"))
    causes = causes.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_minutes"), F.asc("item"))))

    def top(key: str, value: str, k: int, label: str) -> DataFrame:
        t = R.top_groups(f, [key], value, k, name="mean_minutes")
        return t.select(F.lit(label).alias("ranking"), "rank", F.col(key).alias("item"),
                        "mean_minutes")

    parts = [causes.select("ranking", "rank", "item", "mean_minutes"),
             top("origin_state_name", "weather_delay", 10, "state"),
             top("reporting_airline", "carrier_delay", 5, "carrier")]
    return R.union_by_name(parts)


def flight_row_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense surrogate ids 1..N over all flights in a fixed full-row order."""
    f = flights(spark, tables_dir)
    order = ROW_ID_LEAD + [x for x in f.columns if x not in ROW_ID_LEAD]
    return add_positions(f, [F.asc_nulls_first(x) for x in order], name="row_id")


def flight_sample_n(spark: SparkSession, tables_dir: str, n: int = 100_000) -> DataFrame:
    """Exactly n flights without replacement by the keyed order (u('sample', row_id), row_id)."""
    return R.sample_n(flight_row_ids(spark, tables_dir), n, "row_id", purpose="sample")


def flight_carrier_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysed columns, with the carrier column renamed unique_carrier."""
    f = flights(spark, tables_dir)
    return R.keep_columns(R.rename_columns(f, {"reporting_airline": "unique_carrier"}),
                          ["unique_carrier", "origin_state_name", *CAUSE_COLUMNS])


def flight_approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th arrival-delay percentiles per carrier."""
    return P.approx_quantiles(flights(spark, tables_dir), "arr_delay", [0.5, 0.9, 0.99],
                              by=["reporting_airline"], accuracy=10_000)


def flight_approx_distinct_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct aircraft (tail numbers) per carrier."""
    return P.approx_distinct(flights(spark, tables_dir), "tail_number", ["reporting_airline"],
                             rsd=0.01, name="n_tails")


def flight_sample_export(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                         seed: int = 42, out_path: str | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of all flight rows, written as header CSV and
    read back with the flights schema. Draws are keyed on each row's place in its file,
    so repeated rows draw separately and the task layout does not matter."""
    f = flights(spark, tables_dir)
    path = out_path or work_dir(spark, "flight_sample_export")
    write_csv(R.sample_fraction(f, fraction, seed, key=ROW_PLACE), path, header=True)
    return read_csv_typed(spark, path, f.schema, header=True)


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Flights written as header CSV, read back with inferred types and the
    analysed column subset."""
    return read_csv(spark, path, infer=True,
                    columns=["flight_date", "reporting_airline", "flight_number", "tail_number",
                             "origin", "dest", "dep_delay", "arr_delay", "cancelled"])


NULL_PROFILE_SQL = """
WITH m AS (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flights) ON COLUMNS(*)
  INTO NAME column_name VALUE n_missing
), r AS (SELECT count(*) AS n FROM flights)
SELECT column_name, CAST(n_missing AS BIGINT) AS n_missing,
       CASE WHEN n = 0 THEN NULL ELSE 100.0 * n_missing / n END AS pct_missing,
       CAST(row_number() OVER (ORDER BY 100.0 * n_missing / n DESC, column_name) AS INTEGER) AS rank
FROM m, r
"""

DELAY_DESCRIBE_SQL = """
SELECT reporting_airline, count(arr_delay) AS n, avg(arr_delay) AS mean,
       stddev_samp(arr_delay) AS std, min(arr_delay) AS min,
       quantile_cont(arr_delay, 0.25) AS q1, quantile_cont(arr_delay, 0.5) AS median,
       quantile_cont(arr_delay, 0.75) AS q3, max(arr_delay) AS max
FROM flights GROUP BY reporting_airline
"""

DELAY_HISTOGRAM_SQL = """
WITH s AS (SELECT min(arr_delay) AS mn, max(arr_delay) AS mx, count(arr_delay) AS n FROM flights),
b AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi, n FROM s WHERE n > 0),
w AS (SELECT lo, (hi - lo) / 20 AS w, n FROM b),
c AS (SELECT CAST(least(floor((arr_delay - lo) / w), 19) AS INTEGER) AS bin, count(*) AS cnt
      FROM flights, w WHERE arr_delay IS NOT NULL GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS bin_lo, lo + g.bin * w + w AS bin_hi,
       CAST(coalesce(cnt, 0) AS BIGINT) AS count, coalesce(cnt, 0) / (n * w) AS density
FROM w, range(20) g(bin) LEFT JOIN c ON c.bin = g.bin
"""

ROUTE_DELAY_TOP_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights),
g AS (SELECT origin, dest, count(arr_delay) AS n, avg(arr_delay) AS mean_arr_delay
      FROM d GROUP BY origin, dest HAVING count(arr_delay) >= 30)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, origin, dest) AS INTEGER) AS rank,
       origin, dest, n, mean_arr_delay
FROM g ORDER BY mean_arr_delay DESC, origin, dest LIMIT 10
"""

CARRIER_ONTIME_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT reporting_airline, CAST(month(flight_date) AS INTEGER) AS month,
       count(*) AS n_flights, count(*) FILTER (WHERE cancelled = 1) AS n_cancelled,
       count(*) FILTER (WHERE diverted = 1) AS n_diverted,
       CASE WHEN count(arr_delay) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE arr_delay < 15) / count(arr_delay) END AS ontime_pct,
       avg(dep_delay) AS mean_dep_delay
FROM d GROUP BY 1, 2
"""

CAUSE_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights),
s AS (SELECT origin,
             coalesce(sum(carrier_delay), 0) AS carrier_delay,
             coalesce(sum(weather_delay), 0) AS weather_delay,
             coalesce(sum(nas_delay), 0) AS nas_delay,
             coalesce(sum(security_delay), 0) AS security_delay,
             coalesce(sum(late_aircraft_delay), 0) AS late_aircraft_delay
      FROM d GROUP BY origin),
l AS (UNPIVOT s ON carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
      INTO NAME cause VALUE minutes),
t AS (SELECT origin, sum(minutes) AS total FROM l GROUP BY origin)
SELECT l.origin, cause, CAST(minutes AS DOUBLE) AS minutes,
       CASE WHEN total = 0 THEN NULL ELSE minutes / total END AS share
FROM l JOIN t USING (origin)
"""

CARRIER_RENAME_SQL = """
SELECT reporting_airline AS unique_carrier, origin_state_name, carrier_delay, weather_delay,
       nas_delay, security_delay, late_aircraft_delay
FROM flights
"""

DEDUPE_REDELIVERIES_SQL = """
SELECT *, count(*) AS copies FROM flights GROUP BY ALL
"""

ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY flight_date, reporting_airline, flight_number, origin,
         crs_dep_time, received_at, day_of_month, day_of_week, tail_number NULLS FIRST,
         origin_state_name, dest, dest_state_name, dep_time NULLS FIRST, dep_delay NULLS FIRST,
         taxi_out NULLS FIRST, taxi_in NULLS FIRST, crs_arr_time, arr_time NULLS FIRST,
         arr_delay NULLS FIRST, cancelled, cancellation_code NULLS FIRST, diverted,
         crs_elapsed_time, actual_elapsed_time NULLS FIRST, air_time NULLS FIRST, distance,
         carrier_delay NULLS FIRST, weather_delay NULLS FIRST, nas_delay NULLS FIRST,
         security_delay NULLS FIRST, late_aircraft_delay NULLS FIRST) AS row_id, *
FROM flights
"""

SAMPLE_N_SQL = """
WITH r AS (""" + ROW_IDS_SQL + """),
u AS (SELECT *, (('0x' || substr(md5('42|sample|' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT + 0.5)
                / 4294967296.0 AS _u FROM r)
SELECT * EXCLUDE (_u) FROM u ORDER BY _u, row_id LIMIT 100000
"""

CSV_INFERRED_READ_SQL = """
SELECT flight_date, reporting_airline, flight_number, tail_number, origin, dest, dep_delay,
       arr_delay, cancelled
FROM flights
"""


def flight_tail_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest aircraft of each carrier: per carrier, the tail number with the
    most legs after re-delivery removal (ties to the smaller tail number), with
    its active days and scheduled block minutes.

    Two partial aggregates: legs per (carrier, tail), then ``max_by`` per carrier;
    a carrier holding a fifth of all rows is still combined on the map side.
    """
    f = distinct_flights(spark, tables_dir).where(F.col("tail_number").isNotNull())
    per_tail = f.groupBy("reporting_airline", "tail_number").agg(
        F.count(F.lit(1)).alias("n_legs"), F.count_distinct("flight_date").alias("n_days"),
        F.sum("crs_elapsed_time").alias("block_minutes"))
    # Smallest (-legs, tail) = most legs, then the smaller tail number.
    best = per_tail.groupBy("reporting_airline").agg(
        F.min_by(F.struct("tail_number", "n_days", "n_legs", "block_minutes"),
                 F.struct(-F.col("n_legs"), F.col("tail_number"))).alias("b"))
    return best.select("reporting_airline", "b.tail_number", "b.n_days", "b.n_legs",
                       "b.block_minutes")


TAIL_UTILISATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights WHERE tail_number IS NOT NULL),
t AS (SELECT reporting_airline, tail_number, count(*) AS n_legs,
             count(DISTINCT flight_date) AS n_days, sum(crs_elapsed_time) AS block_minutes
      FROM d GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY reporting_airline
                                   ORDER BY n_legs DESC, tail_number) AS rn FROM t)
SELECT reporting_airline, tail_number, n_days, n_legs, block_minutes FROM r WHERE rn = 1
"""

_DELAY_LONG = """
l AS (UNPIVOT (SELECT dep_delay, arr_delay, taxi_out, taxi_in, carrier_delay, weather_delay,
                      nas_delay, security_delay, late_aircraft_delay FROM flights)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT * FROM (VALUES ('dep_delay'), ('arr_delay'), ('taxi_out'), ('taxi_in'),
                                ('carrier_delay'), ('weather_delay'), ('nas_delay'),
                                ('security_delay'), ('late_aircraft_delay')) t(column_name))
"""

DELAY_SHAPE_STATS_SQL = "WITH " + _DELAY_LONG + """,
s AS (SELECT column_name, count(v) AS n,
             CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN skewness(v) END AS sk,
             CASE WHEN count(v) >= 3 AND var_pop(v) > 0 THEN kurtosis_pop(v) END AS ku
      FROM l GROUP BY column_name)
SELECT names.column_name, coalesce(n, 0) AS n, sk AS skewness, ku AS kurtosis,
       coalesce(abs(sk) > 1, false) AS skew_flag, coalesce(abs(ku) > 2, false) AS kurt_flag
FROM names LEFT JOIN s USING (column_name)
"""

DELAY_OUTLIERS_SQL = "WITH " + _DELAY_LONG + """,
s AS (SELECT column_name, avg(v) AS m, stddev_samp(v) AS sd, count(v) AS n FROM l GROUP BY 1),
k AS (SELECT * FROM (VALUES (2), (3)) t(k)),
c AS (SELECT names.column_name, k.k,
             count(l.v) FILTER (WHERE s.n >= 2 AND (l.v < s.m - k.k * s.sd OR l.v > s.m + k.k * s.sd)) AS n_outliers
      FROM names CROSS JOIN k LEFT JOIN s USING (column_name) LEFT JOIN l USING (column_name)
      GROUP BY 1, 2)
SELECT column_name, CAST(k AS INTEGER) AS k, n_outliers,
       CAST(row_number() OVER (PARTITION BY k ORDER BY n_outliers DESC, column_name) AS INTEGER) AS rank
FROM c
"""

DELAY_RANKING_SQL = """
WITH causes AS (
  SELECT 'carrier_delay' AS item, avg(carrier_delay) AS mean_minutes FROM flights
  UNION ALL SELECT 'weather_delay', avg(weather_delay) FROM flights
  UNION ALL SELECT 'nas_delay', avg(nas_delay) FROM flights
  UNION ALL SELECT 'security_delay', avg(security_delay) FROM flights
  UNION ALL SELECT 'late_aircraft_delay', avg(late_aircraft_delay) FROM flights),
st AS (SELECT origin_state_name AS item, avg(weather_delay) AS mean_minutes FROM flights
       WHERE origin_state_name IS NOT NULL GROUP BY 1 HAVING count(weather_delay) > 0),
ca AS (SELECT reporting_airline AS item, avg(carrier_delay) AS mean_minutes FROM flights
       WHERE reporting_airline IS NOT NULL GROUP BY 1 HAVING count(carrier_delay) > 0)
SELECT 'cause' AS ranking, CAST(row_number() OVER (ORDER BY mean_minutes DESC, item) AS INTEGER) AS rank,
       item, mean_minutes FROM causes
UNION ALL SELECT * FROM (SELECT 'state', CAST(row_number() OVER (ORDER BY mean_minutes DESC, item) AS INTEGER) AS r,
                                item, mean_minutes FROM st) WHERE r <= 10
UNION ALL SELECT * FROM (SELECT 'carrier', CAST(row_number() OVER (ORDER BY mean_minutes DESC, item) AS INTEGER) AS r,
                                item, mean_minutes FROM ca) WHERE r <= 5
"""
