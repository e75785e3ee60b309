"""Census jobs: trimming, missing markers, group means, slices, label codes,
frequency indexes, and the enrich-and-export job over headerless extracts.

Every string in the extract keeps a leading space (" Divorced"); jobs trim
spaces, never tabs, before comparing or encoding.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, StringType

from tabloom.operators import features as FE
from tabloom.operators import profile as P
from tabloom.operators import relational as R
from tabloom.sources.files import read_csv_typed
from tabloom.sources.sinks import replace_table, write_csv
from tabloom.sources.tables import load_table

# Column layout of the headerless census extract.
CENSUS_SCHEMA = (
    "age int, workclass string, fnlwgt float, education string, education_num float, "
    "marital_status string, occupation string, relationship string, race string, sex string, "
    "capital_gain float, capital_loss float, hours_per_week float, native_country string, "
    "income string"
)
CENSUS_SCHEMA_NAMES = [f.split()[0] for f in CENSUS_SCHEMA.split(", ")]
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
TEXT = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
        "native_country"]
FLOATS = ["fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]


def census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "census")


def census_gain_by_marital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean capital gain per trimmed marital status."""
    df = census(spark, tables_dir).withColumn("marital_status", F.trim("marital_status"))
    return P.group_mean(df, ["marital_status"], "capital_gain", "average_capital_gain")


def census_age_slice_describe(spark: SparkSession, tables_dir: str, lo: int = 30,
                              hi: int = 50) -> DataFrame:
    """n, mean, std, min, quartiles and max of the numeric columns for ages lo..hi."""
    return P.describe(R.filter_between(census(spark, tables_dir), "age", lo, hi), NUMERIC)


def census_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every census row with trimmed strings and an alphabetical code per text column."""
    return FE.encode_labels(R.trim_strings(census(spark, tables_dir)), TEXT)


def census_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reusable mapping of each text column's values to indexes by falling frequency."""
    return FE.frequency_index(R.trim_strings(census(spark, tables_dir)), TEXT)


def census_income_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct income labels exactly as stored, with row counts."""
    return census(spark, tables_dir).groupBy("income").agg(F.count(F.lit(1)).alias("n"))


def census_marital_filter(spark: SparkSession, tables_dir: str,
                          status: str = "Divorced") -> DataFrame:
    """Rows with the given (trimmed, case-sensitive) marital status, strings trimmed."""
    return R.filter_equals(R.trim_strings(census(spark, tables_dir)), {"marital_status": status})


def census_missing_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells turned null by the missing-value markers, and nulls afterwards, per column.

    Markers: after trimming, an empty or '?' string; NaN in a float column.
    """
    df = R.trim_strings(census(spark, tables_dir))
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        col = P.c(f.name)
        if isinstance(f.dataType, StringType):
            marked = col.isin("", "?")
        elif isinstance(f.dataType, FloatType):
            marked = F.isnan(col)
        else:
            marked = F.lit(False)
        aggs += [F.count_if(marked).alias(f"m{i}"), F.count_if(col.isNull() | marked).alias(f"n{i}")]
        rows.append([("column_name", F.lit(f.name)), ("n_marked", F.col(f"m{i}")),
                     ("n_null", F.col(f"n{i}"))])
    return df.agg(*aggs).select(P.long_rows(rows))


@dataclass
class EnrichResult:
    """The enriched table and the side summaries written beside it."""

    joined: DataFrame
    null_profile: DataFrame
    gain_by_marital: DataFrame
    age_slice: DataFrame


def with_rates(complete: DataFrame, rates: DataFrame) -> DataFrame:
    """Census rows with the products of their numeric columns and the shares of their marital status."""
    products = FE.pairwise_products(complete, NUMERIC, include_self=True, dtype="bigint")
    joined = R.enrich_outer(products, rates, "marital_status", "marital_status_statistics")
    cols = [*complete.columns, *[f"{a}_x_{b}" for a, b in FE.pair_names(NUMERIC, True)],
            *rates.columns]
    return joined.select(*[P.c(x) for x in cols])


def enrich_census(spark: SparkSession, csv_path: str, rates: DataFrame, out_dir: str) -> EnrichResult:
    """Clean headerless census CSV files, add pairwise products, attach marital-status
    shares, and write the result and its side summaries as header CSV.

    Steps: read with the fixed schema; cast floats to int (toward zero); trim
    spaces of every string ('?' stays a value); profile nulls; drop rows with any
    null; add a_x_b (bigint) for every pair a at or before b; full outer join
    the lookup on marital_status = marital_status_statistics. The join is a
    broadcast left join plus the lookup rows no census row matched, so a
    frequent status never piles into one task. The typed rows are stored once for
    all outputs, and the joined rows returned are those written.
    """
    raw = read_csv_typed(spark, csv_path, CENSUS_SCHEMA, header=False)
    typed = replace_table(R.trim_strings(R.cast_columns(raw, {x: "int" for x in FLOATS})), f"{out_dir}/typed")
    nulls = P.null_profile(typed)
    complete = R.drop_missing(typed, "any")
    joined = with_rates(complete, rates)
    gain = P.group_mean(complete, ["marital_status"], "capital_gain", "average_capital_gain")
    ages = P.describe(R.filter_between(complete, "age", 30, 50), NUMERIC).drop("q1", "median", "q3")
    write_csv(joined, f"{out_dir}/enriched", header=True)
    write_csv(nulls, f"{out_dir}/null_profile", header=True)
    write_csv(gain, f"{out_dir}/gain_by_marital", header=True)
    write_csv(ages, f"{out_dir}/age_30_50", header=True)
    written = read_csv_typed(spark, f"{out_dir}/enriched", joined.schema, header=True)
    return EnrichResult(written, nulls, gain, ages)


GAIN_BY_MARITAL_SQL = """
SELECT trim(marital_status, ' ') AS marital_status, count(*) AS n,
       avg(capital_gain) AS average_capital_gain
FROM census GROUP BY 1
"""

AGE_SLICE_DESCRIBE_SQL = """
WITH s AS (SELECT * FROM census WHERE age BETWEEN 30 AND 50),
l AS (UNPIVOT (SELECT CAST(age AS DOUBLE) AS age, CAST(fnlwgt AS DOUBLE) AS fnlwgt,
                      CAST(education_num AS DOUBLE) AS education_num,
                      CAST(capital_gain AS DOUBLE) AS capital_gain,
                      CAST(capital_loss AS DOUBLE) AS capital_loss,
                      CAST(hours_per_week AS DOUBLE) AS hours_per_week FROM s)
      ON COLUMNS(*) INTO NAME column_name VALUE v),
names AS (SELECT * FROM (VALUES ('age'), ('fnlwgt'), ('education_num'), ('capital_gain'),
                                ('capital_loss'), ('hours_per_week')) t(column_name))
SELECT names.column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM names LEFT JOIN l USING (column_name) GROUP BY names.column_name
"""

INCOME_LABELS_SQL = """
SELECT income, count(*) AS n FROM census GROUP BY income
"""

MARITAL_FILTER_SQL = """
SELECT age, trim(workclass, ' ') AS workclass, fnlwgt, trim(education, ' ') AS education,
       education_num, trim(marital_status, ' ') AS marital_status,
       trim(occupation, ' ') AS occupation, trim(relationship, ' ') AS relationship,
       trim(race, ' ') AS race, trim(sex, ' ') AS sex, capital_gain, capital_loss, hours_per_week,
       trim(native_country, ' ') AS native_country, trim(income, ' ') AS income
FROM census WHERE trim(marital_status, ' ') = 'Divorced'
"""

FREQUENCY_INDEX_SQL = """
WITH l AS (UNPIVOT (SELECT trim(workclass, ' ') AS workclass, trim(education, ' ') AS education,
                           trim(marital_status, ' ') AS marital_status,
                           trim(occupation, ' ') AS occupation,
                           trim(relationship, ' ') AS relationship, trim(race, ' ') AS race,
                           trim(sex, ' ') AS sex, trim(native_country, ' ') AS native_country
                    FROM census)
           ON COLUMNS(*) INTO NAME column_name VALUE value),
g AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS idx
FROM g
"""

LABEL_ENCODING_SQL = """
WITH t AS (
  SELECT age, trim(workclass, ' ') AS workclass, fnlwgt, trim(education, ' ') AS education,
         education_num, trim(marital_status, ' ') AS marital_status,
         trim(occupation, ' ') AS occupation, trim(relationship, ' ') AS relationship,
         trim(race, ' ') AS race, trim(sex, ' ') AS sex, capital_gain, capital_loss,
         hours_per_week, trim(native_country, ' ') AS native_country, trim(income, ' ') AS income
  FROM census)
SELECT *,
  CAST(CASE WHEN workclass IS NOT NULL THEN dense_rank() OVER (PARTITION BY workclass IS NULL ORDER BY workclass) - 1 END AS INTEGER) AS workclass_encoded,
  CAST(CASE WHEN education IS NOT NULL THEN dense_rank() OVER (PARTITION BY education IS NULL ORDER BY education) - 1 END AS INTEGER) AS education_encoded,
  CAST(CASE WHEN marital_status IS NOT NULL THEN dense_rank() OVER (PARTITION BY marital_status IS NULL ORDER BY marital_status) - 1 END AS INTEGER) AS marital_status_encoded,
  CAST(CASE WHEN occupation IS NOT NULL THEN dense_rank() OVER (PARTITION BY occupation IS NULL ORDER BY occupation) - 1 END AS INTEGER) AS occupation_encoded,
  CAST(CASE WHEN relationship IS NOT NULL THEN dense_rank() OVER (PARTITION BY relationship IS NULL ORDER BY relationship) - 1 END AS INTEGER) AS relationship_encoded,
  CAST(CASE WHEN race IS NOT NULL THEN dense_rank() OVER (PARTITION BY race IS NULL ORDER BY race) - 1 END AS INTEGER) AS race_encoded,
  CAST(CASE WHEN sex IS NOT NULL THEN dense_rank() OVER (PARTITION BY sex IS NULL ORDER BY sex) - 1 END AS INTEGER) AS sex_encoded,
  CAST(CASE WHEN native_country IS NOT NULL THEN dense_rank() OVER (PARTITION BY native_country IS NULL ORDER BY native_country) - 1 END AS INTEGER) AS native_country_encoded
FROM t
"""

MISSING_MARKERS_SQL = """
WITH t AS (
  SELECT age, trim(workclass, ' ') AS workclass, fnlwgt, trim(education, ' ') AS education,
         education_num, trim(marital_status, ' ') AS marital_status,
         trim(occupation, ' ') AS occupation, trim(relationship, ' ') AS relationship,
         trim(race, ' ') AS race, trim(sex, ' ') AS sex, capital_gain, capital_loss,
         hours_per_week, trim(native_country, ' ') AS native_country, trim(income, ' ') AS income
  FROM census)
SELECT column_name, CAST(n_marked AS BIGINT) AS n_marked, CAST(n_null AS BIGINT) AS n_null FROM (
  SELECT 1 AS o, 'age' AS column_name, 0 AS n_marked, count(*) FILTER (WHERE age IS NULL) AS n_null FROM t
  UNION ALL SELECT 2, 'workclass', count(*) FILTER (WHERE workclass IN ('', '?')), count(*) FILTER (WHERE workclass IS NULL OR workclass IN ('', '?')) FROM t
  UNION ALL SELECT 3, 'fnlwgt', count(*) FILTER (WHERE isnan(fnlwgt)), count(*) FILTER (WHERE fnlwgt IS NULL OR isnan(fnlwgt)) FROM t
  UNION ALL SELECT 4, 'education', count(*) FILTER (WHERE education IN ('', '?')), count(*) FILTER (WHERE education IS NULL OR education IN ('', '?')) FROM t
  UNION ALL SELECT 5, 'education_num', count(*) FILTER (WHERE isnan(education_num)), count(*) FILTER (WHERE education_num IS NULL OR isnan(education_num)) FROM t
  UNION ALL SELECT 6, 'marital_status', count(*) FILTER (WHERE marital_status IN ('', '?')), count(*) FILTER (WHERE marital_status IS NULL OR marital_status IN ('', '?')) FROM t
  UNION ALL SELECT 7, 'occupation', count(*) FILTER (WHERE occupation IN ('', '?')), count(*) FILTER (WHERE occupation IS NULL OR occupation IN ('', '?')) FROM t
  UNION ALL SELECT 8, 'relationship', count(*) FILTER (WHERE relationship IN ('', '?')), count(*) FILTER (WHERE relationship IS NULL OR relationship IN ('', '?')) FROM t
  UNION ALL SELECT 9, 'race', count(*) FILTER (WHERE race IN ('', '?')), count(*) FILTER (WHERE race IS NULL OR race IN ('', '?')) FROM t
  UNION ALL SELECT 10, 'sex', count(*) FILTER (WHERE sex IN ('', '?')), count(*) FILTER (WHERE sex IS NULL OR sex IN ('', '?')) FROM t
  UNION ALL SELECT 11, 'capital_gain', count(*) FILTER (WHERE isnan(capital_gain)), count(*) FILTER (WHERE capital_gain IS NULL OR isnan(capital_gain)) FROM t
  UNION ALL SELECT 12, 'capital_loss', count(*) FILTER (WHERE isnan(capital_loss)), count(*) FILTER (WHERE capital_loss IS NULL OR isnan(capital_loss)) FROM t
  UNION ALL SELECT 13, 'hours_per_week', count(*) FILTER (WHERE isnan(hours_per_week)), count(*) FILTER (WHERE hours_per_week IS NULL OR isnan(hours_per_week)) FROM t
  UNION ALL SELECT 14, 'native_country', count(*) FILTER (WHERE native_country IN ('', '?')), count(*) FILTER (WHERE native_country IS NULL OR native_country IN ('', '?')) FROM t
  UNION ALL SELECT 15, 'income', count(*) FILTER (WHERE income IN ('', '?')), count(*) FILTER (WHERE income IS NULL OR income IN ('', '?')) FROM t
) ORDER BY o
"""

ENRICH_ETL_SQL = """
WITH t AS (
  SELECT age, trim(workclass, ' ') AS workclass, CAST(trunc(fnlwgt) AS INTEGER) AS fnlwgt,
         trim(education, ' ') AS education, CAST(trunc(education_num) AS INTEGER) AS education_num,
         trim(marital_status, ' ') AS marital_status, trim(occupation, ' ') AS occupation,
         trim(relationship, ' ') AS relationship, trim(race, ' ') AS race, trim(sex, ' ') AS sex,
         CAST(trunc(capital_gain) AS INTEGER) AS capital_gain,
         CAST(trunc(capital_loss) AS INTEGER) AS capital_loss,
         CAST(trunc(hours_per_week) AS INTEGER) AS hours_per_week,
         trim(native_country, ' ') AS native_country, trim(income, ' ') AS income
  FROM census),
c AS (SELECT * FROM t WHERE COLUMNS(*) IS NOT NULL),
p AS (SELECT *,
  CAST(age AS BIGINT) * age AS age_x_age, CAST(age AS BIGINT) * fnlwgt AS age_x_fnlwgt,
  CAST(age AS BIGINT) * education_num AS age_x_education_num,
  CAST(age AS BIGINT) * capital_gain AS age_x_capital_gain,
  CAST(age AS BIGINT) * capital_loss AS age_x_capital_loss,
  CAST(age AS BIGINT) * hours_per_week AS age_x_hours_per_week,
  CAST(fnlwgt AS BIGINT) * fnlwgt AS fnlwgt_x_fnlwgt,
  CAST(fnlwgt AS BIGINT) * education_num AS fnlwgt_x_education_num,
  CAST(fnlwgt AS BIGINT) * capital_gain AS fnlwgt_x_capital_gain,
  CAST(fnlwgt AS BIGINT) * capital_loss AS fnlwgt_x_capital_loss,
  CAST(fnlwgt AS BIGINT) * hours_per_week AS fnlwgt_x_hours_per_week,
  CAST(education_num AS BIGINT) * education_num AS education_num_x_education_num,
  CAST(education_num AS BIGINT) * capital_gain AS education_num_x_capital_gain,
  CAST(education_num AS BIGINT) * capital_loss AS education_num_x_capital_loss,
  CAST(education_num AS BIGINT) * hours_per_week AS education_num_x_hours_per_week,
  CAST(capital_gain AS BIGINT) * capital_gain AS capital_gain_x_capital_gain,
  CAST(capital_gain AS BIGINT) * capital_loss AS capital_gain_x_capital_loss,
  CAST(capital_gain AS BIGINT) * hours_per_week AS capital_gain_x_hours_per_week,
  CAST(capital_loss AS BIGINT) * capital_loss AS capital_loss_x_capital_loss,
  CAST(capital_loss AS BIGINT) * hours_per_week AS capital_loss_x_hours_per_week,
  CAST(hours_per_week AS BIGINT) * hours_per_week AS hours_per_week_x_hours_per_week
  FROM c)
SELECT p.*, r.marital_status_statistics, r.male, r.female
FROM p FULL OUTER JOIN marital_rates r ON p.marital_status = r.marital_status_statistics
"""
