"""Census jobs for analysts: a cleaned and filled table for modelling, marital-status
shares against the population, and capital gains by education."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.operators.clean import column_stats, impute, normalize_missing
from tabloom.operators.quantiles import exact_quantiles
from tabloom.plans.census import NUMERIC, TEXT, census
from tabloom.sources.sinks import replace_table
from tabloom.sources.tables import load_table


def census_clean_fill(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The census without missing-value markers, its text columns filled with their mode
    and its numeric columns with their mean.

    Empty strings, '?' and NaN become null; that table is stored before filling. The
    income label is never filled.
    """
    path = out_path or work_dir(spark, "census_cleaned")
    cleaned = replace_table(normalize_missing(census(spark, tables_dir), ("", "?"), trim=True), path)
    return impute(cleaned, mean=NUMERIC, mode=TEXT)


def census_marital_representation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marital-status shares of the census by sex, beside the published population
    shares and the gaps between them.

    Rows without a status form their own group, so each sex's shares add up to 100.
    """
    people = census(spark, tables_dir).select(F.trim("marital_status").alias("marital_status"),
                                              F.trim("sex").alias("sex"))
    sexes = {"male": "Male", "female": "Female"}
    totals = column_stats(people, {s: F.count_if(F.col("sex") == v) for s, v in sexes.items()})
    counted = people.groupBy("marital_status").agg(
        *[F.count_if(F.col("sex") == v).alias(f"n_{s}") for s, v in sexes.items()])
    published = load_table(spark, tables_dir, "marital_rates").select(
        F.col("marital_status_statistics").alias("marital_status"),
        *[F.col(s).alias(f"population_{s}") for s in sexes])
    merged = counted.unionByName(published, allowMissingColumns=True).groupBy("marital_status").agg(
        *[F.coalesce(F.sum(f"n_{s}"), F.lit(0)).alias(f"n_{s}") for s in sexes],
        *[F.max(f"population_{s}").alias(f"population_{s}") for s in sexes])
    shares = merged.withColumns({
        f"census_{s}": F.try_divide(F.lit(100.0) * F.col(f"n_{s}"), F.lit(totals[s])) for s in sexes})
    return shares.select(
        "marital_status", *[f"census_{s}" for s in sexes], *[f"population_{s}" for s in sexes],
        *[(F.col(f"census_{s}") - F.col(f"population_{s}")).alias(f"{s}_gap") for s in sexes])


def census_capital_gain_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital gains of each education band: exact quartiles over all gains and over those
    above 0, and the percent of high incomes with and without a gain."""
    gain = F.col("capital_gain").cast("double")
    people = census(spark, tables_dir).select(
        F.trim("education").alias("education"), F.when(~F.isnan(gain), gain).alias("gain"),
        F.coalesce(F.trim("income").startswith(">50K"), F.lit(False)).alias("high"))
    positive, other = F.col("gain") > 0, F.col("gain") <= 0

    def high_pct(rows):
        return F.try_divide(F.lit(100.0) * F.count_if(rows & F.col("high")), F.count_if(rows))

    bands = people.groupBy("education").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("n_positive"),
        F.avg("gain").alias("mean"), F.max("gain").alias("max"),
        high_pct(positive).alias("high_pct_positive"), high_pct(other).alias("high_pct_other"))
    # Every gain counts once among all gains and, above 0, once more among the positive ones.
    samples = people.select("education", "gain", F.explode(
        F.when(positive, F.array(F.lit("all"), F.lit("positive"))).otherwise(F.array(F.lit("all")))).alias("sample"))
    quartiles = exact_quantiles(samples, ["education", "sample"], [0.25, 0.5, 0.75], "gain")
    per_band = quartiles.groupBy(F.col("education").alias("_band")).agg(
        *[F.max(F.when(F.col("sample") == s, F.col("quantiles"))).alias(f"_{s}") for s in ("all", "positive")])
    joined = bands.join(per_band, F.col("education").eqNullSafe(F.col("_band")), "left")
    names = ("q1", "median", "q3")
    return joined.select(
        "education", "n", "n_positive", "mean", *[F.col("_all")[i].alias(x) for i, x in enumerate(names)],
        "max", *[F.col("_positive")[i].alias(f"positive_{x}") for i, x in enumerate(names)],
        "high_pct_positive", "high_pct_other")


_FILLED_TEXT = ", ".join(
    f"coalesce({x}, (SELECT {x} FROM c WHERE {x} IS NOT NULL GROUP BY {x} ORDER BY count(*) DESC, {x} LIMIT 1))"
    f" AS {x}" for x in TEXT)
_FILLED_NUMBERS = ", ".join(
    f"coalesce({x}, (SELECT avg({x}) FROM c)) AS {x}" for x in NUMERIC)

CLEAN_FILL_SQL = ("WITH c AS (SELECT * REPLACE ("
                  + ", ".join(f"nullif(nullif(trim({x}, ' '), ''), '?') AS {x}" for x in [*TEXT, "income"]) + ", "
                  + ", ".join(f"CASE WHEN NOT isnan(CAST({x} AS DOUBLE)) THEN CAST({x} AS DOUBLE) END AS {x}"
                              for x in NUMERIC)
                  + f") FROM census)\nSELECT * REPLACE ({_FILLED_TEXT}, {_FILLED_NUMBERS}) FROM c")

MARITAL_REPRESENTATION_SQL = """
WITH p AS (SELECT trim(marital_status, ' ') AS s, trim(sex, ' ') AS sex FROM census),
t AS (SELECT count(*) FILTER (WHERE sex = 'Male') AS m, count(*) FILTER (WHERE sex = 'Female') AS f FROM p),
g AS (SELECT s, count(*) FILTER (WHERE sex = 'Male') AS m, count(*) FILTER (WHERE sex = 'Female') AS f
      FROM p GROUP BY s),
j AS (SELECT coalesce(g.s, r.marital_status_statistics) AS marital_status,
             CASE WHEN t.m > 0 THEN 100.0 * coalesce(g.m, 0) / t.m END AS census_male,
             CASE WHEN t.f > 0 THEN 100.0 * coalesce(g.f, 0) / t.f END AS census_female,
             r.male AS population_male, r.female AS population_female
      FROM g FULL JOIN marital_rates r ON r.marital_status_statistics = g.s, t)
SELECT *, census_male - population_male AS male_gap, census_female - population_female AS female_gap FROM j
"""

CAPITAL_GAIN_BANDS_SQL = """
WITH p AS (SELECT trim(education, ' ') AS education, coalesce(starts_with(trim(income, ' '), '>50K'), false) AS high,
                  CASE WHEN NOT isnan(capital_gain) THEN CAST(capital_gain AS DOUBLE) END AS g FROM census)
SELECT education, count(*) AS n, count(*) FILTER (WHERE g > 0) AS n_positive, avg(g) AS mean,
       quantile_cont(g, 0.25) AS q1, quantile_cont(g, 0.5) AS median, quantile_cont(g, 0.75) AS q3, max(g) AS max,
       quantile_cont(g, 0.25) FILTER (WHERE g > 0) AS positive_q1,
       quantile_cont(g, 0.5) FILTER (WHERE g > 0) AS positive_median,
       quantile_cont(g, 0.75) FILTER (WHERE g > 0) AS positive_q3,
       100.0 * avg(CAST(high AS INTEGER)) FILTER (WHERE g > 0) AS high_pct_positive,
       100.0 * avg(CAST(high AS INTEGER)) FILTER (WHERE g <= 0) AS high_pct_other
FROM p GROUP BY education
"""
