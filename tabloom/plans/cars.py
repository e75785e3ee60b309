"""Used-car price files: land CSV, JSON-lines and XML files, parse them with one
fixed schema, round prices, keep the first record of each model, stage as Parquet.

"First" is by format (csv, json, xml), then file name, then position inside the
file. It is computed as a ``min`` over an ordering struct per model, a
mergeable aggregate, so a model present in every file is reduced on the map
side instead of being sorted in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tabloom.functions.scalars import round_half_even
from tabloom.operators import relational as R
from tabloom.sources.files import read_folder
from tabloom.sources.sinks import replace_table

CAR_SCHEMA = StructType([
    StructField("car_model", StringType()),
    StructField("year_of_manufacture", IntegerType()),
    StructField("price", DoubleType()),
    StructField("fuel", StringType()),
])
CAR_COLUMNS = [f.name for f in CAR_SCHEMA.fields]


def _relative(path_col: str, root: str):
    """Path of a file relative to the landing root (the name it landed under)."""
    base = urlparse(root).path.rstrip("/") + "/"
    return F.substring(F.col(path_col), F.locate(base, F.col(path_col)) + F.lit(len(base)),
                       1 << 30)


def parse_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """All records of the landed files with model trimmed and price rounded to cents
    (half to even). Columns: the four car fields, ``file_name`` (relative to the
    landing root), and the ordering keys ``_format_rank`` and ``_pos``."""
    return _clean(read_folder(spark, landing_root, CAR_SCHEMA, row_tag="row"), landing_root)


def parse_files(spark: SparkSession, landing_root: str, paths: list[str]) -> DataFrame:
    """Like ``parse_landed`` for the given files only; adds ``path`` (full path)."""
    raw = read_folder(spark, landing_root, CAR_SCHEMA, row_tag="row", paths=paths)
    return _clean(raw, landing_root).withColumn("path", F.col("_file"))


def _clean(raw: DataFrame, landing_root: str) -> DataFrame:
    return raw.select(
        F.trim("car_model").alias("car_model"), "year_of_manufacture",
        round_half_even(F.col("price"), 2).alias("price"), "fuel",
        _relative("_file", landing_root).alias("file_name"), "_format_rank", "_pos", "_file")


def first_per_model(parsed: DataFrame) -> DataFrame:
    """One record per car_model (null models form one group): the first by format,
    file name and position in the file."""
    kept = R.dedupe_first(parsed.drop("_file"), ["car_model"], ["_format_rank", "file_name", "_pos"])
    return kept.select(*CAR_COLUMNS, "file_name")


@dataclass
class StagingResult:
    parsed: DataFrame
    staged: DataFrame


def stage_used_cars(spark: SparkSession, landing_root: str, staging_path: str) -> StagingResult:
    """Parse every landed file, keep the first record per model, write the result
    as Parquet staging and return it read back from the staged files."""
    parsed = parse_landed(spark, landing_root)
    staged = replace_table(first_per_model(parsed), staging_path)
    return StagingResult(parsed, staged)


def listing_shape(result: StagingResult) -> DataFrame:
    """Row and column counts of the parsed records and of the staged table."""
    parsed = result.parsed.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("parsed").alias("stage"), "n_rows", F.lit(len(CAR_COLUMNS)).alias("n_columns"))
    staged = result.staged.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("staged").alias("stage"), "n_rows",
        F.lit(len(result.staged.drop("file_name").columns)).alias("n_columns"))
    return parsed.unionByName(staged)


def price_guide(spark: SparkSession, landing_root: str) -> DataFrame:
    """Quartiles of the price of each model and year over all landed records, and how the median
    changed since the model's last earlier year, in percent. Files with equal contents count once;
    models are compared in lower case; records without a model, year or price are left out."""
    files = spark.read.options(wholetext=True, recursiveFileLookup=True).text(landing_root).select(
        F.sha2("value", 256).alias("digest"), F.col("_metadata.file_path").alias("_file"))
    once = files.groupBy("digest").agg(F.min("_file").alias("_file"))
    records = parse_landed(spark, landing_root).join(once, "_file", "left_semi").select(
        F.lower("car_model").alias("car_model"), "year_of_manufacture", "price").where(
        "car_model <> '' AND year_of_manufacture IS NOT NULL AND price IS NOT NULL")
    quartiles = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    found = records.groupBy("car_model", "year_of_manufacture").agg(
        F.count(F.lit(1)).alias("n_listings"), quartiles.alias("q"))
    before = F.lag(F.col("q")[1]).over(Window.partitionBy("car_model").orderBy("year_of_manufacture"))
    return found.withColumn("_before", before).select(
        "car_model", "year_of_manufacture", "n_listings", F.col("q")[0].alias("q1_price"),
        F.col("q")[1].alias("median_price"), F.col("q")[2].alias("q3_price"),
        (100 * (F.try_divide(F.col("q")[1], F.col("_before")) - 1)).alias("change_pct"))


def _xml_text(expr: str) -> str:
    """SQL: trimmed element text with the predefined XML entities decoded."""
    out = f"trim({expr})"
    for name, text in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"),
                       ("&amp;", "&")):
        out = f"replace({out}, '{name}', '{text}')"
    return out


# Records parsed straight from the car_files bodies: the same fields, positions
# and first-record-per-model rule as landing the files and reading them.
PARSED_RECORDS_SQL = r"""
WITH f AS (SELECT file_name, file_format,
                  CASE file_format WHEN 'csv' THEN 0 WHEN 'json' THEN 1 ELSE 2 END AS format_rank, body
           FROM car_files),
csv_lines AS (SELECT file_name, format_rank, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos
              FROM (SELECT *, string_split(body, chr(10)) AS lines FROM f WHERE file_format = 'csv')),
csv_fields AS (SELECT file_name, format_rank, pos,
                      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS v
               FROM csv_lines WHERE pos > 1 AND line <> ''),
csv_rec AS (SELECT file_name, format_rank, pos,
                   CASE WHEN v[1] LIKE '"%' THEN replace(v[1][2:-2], '""', '"') ELSE v[1] END AS car_model,
                   CASE WHEN v[2] LIKE '"%' THEN replace(v[2][2:-2], '""', '"') ELSE v[2] END AS year_of_manufacture,
                   CASE WHEN v[3] LIKE '"%' THEN replace(v[3][2:-2], '""', '"') ELSE v[3] END AS price,
                   CASE WHEN v[4] LIKE '"%' THEN replace(v[4][2:-2], '""', '"') ELSE v[4] END AS fuel
            FROM csv_fields),
json_lines AS (SELECT file_name, format_rank, unnest(lines) AS line, generate_subscripts(lines, 1) AS pos
               FROM (SELECT *, string_split(body, chr(10)) AS lines FROM f WHERE file_format = 'json')),
json_rec AS (SELECT file_name, format_rank, pos,
                    json_extract_string(line, '$.car_model') AS car_model,
                    json_extract_string(line, '$.year_of_manufacture') AS year_of_manufacture,
                    json_extract_string(line, '$.price') AS price,
                    json_extract_string(line, '$.fuel') AS fuel
             FROM json_lines WHERE trim(line) <> ''),
xml_rows AS (SELECT file_name, format_rank, unnest(r) AS row, generate_subscripts(r, 1) AS pos
             FROM (SELECT *, regexp_extract_all(body, '(?s)<row>(.*?)</row>', 1) AS r FROM f WHERE file_format = 'xml')),
xml_rec AS (SELECT file_name, format_rank, pos,
                   """ + _xml_text(r"regexp_extract(row, '(?s)<car_model>(.*?)</car_model>', 1)") + r""" AS car_model,
                   """ + _xml_text(r"regexp_extract(row, '(?s)<year_of_manufacture>(.*?)</year_of_manufacture>', 1)") + r""" AS year_of_manufacture,
                   """ + _xml_text(r"regexp_extract(row, '(?s)<price>(.*?)</price>', 1)") + r""" AS price,
                   """ + _xml_text(r"regexp_extract(row, '(?s)<fuel>(.*?)</fuel>', 1)") + r""" AS fuel
            FROM xml_rows),
rec AS (SELECT * FROM csv_rec UNION ALL SELECT * FROM json_rec UNION ALL SELECT * FROM xml_rec)
SELECT file_name, format_rank, pos,
       trim(NULLIF(car_model, '')) AS car_model,
       TRY_CAST(NULLIF(year_of_manufacture, '') AS INTEGER) AS year_of_manufacture,
       round_even(TRY_CAST(NULLIF(price, '') AS DOUBLE) * 100, 0) / 100 AS price,
       NULLIF(fuel, '') AS fuel
FROM rec
"""

STAGING_SQL = """
WITH p AS (""" + PARSED_RECORDS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY car_model ORDER BY format_rank, file_name, pos) AS rn FROM p)
SELECT car_model, year_of_manufacture, price, fuel, file_name FROM r WHERE rn = 1
"""

LISTING_SHAPE_SQL = """
WITH p AS (""" + PARSED_RECORDS_SQL + """)
SELECT 'parsed' AS stage, count(*) AS n_rows, 4 AS n_columns FROM p
UNION ALL SELECT 'staged', count(DISTINCT coalesce(car_model, chr(0))), 4 FROM p
"""

STREAM_INGEST_SQL = """
WITH p AS (""" + PARSED_RECORDS_SQL + """),
a AS (SELECT p.*, c.landed_at FROM p JOIN car_files c USING (file_name)),
r AS (SELECT *, row_number() OVER (PARTITION BY car_model ORDER BY landed_at, file_name, pos) AS rn FROM a)
SELECT car_model, year_of_manufacture, price, fuel, file_name FROM r WHERE rn = 1
"""

PRICE_GUIDE_SQL = """
WITH p AS (""" + PARSED_RECORDS_SQL + """),
once AS (SELECT min(file_name) AS file_name FROM car_files GROUP BY body),
g AS (SELECT lower(car_model) AS car_model, year_of_manufacture, count(*) AS n_listings,
             quantile_cont(price, 0.25) AS q1_price, median(price) AS median_price, quantile_cont(price, 0.75) AS q3_price
      FROM p SEMI JOIN once USING (file_name)
      WHERE car_model <> '' AND year_of_manufacture IS NOT NULL AND price IS NOT NULL GROUP BY ALL)
SELECT *, 100 * (median_price / NULLIF(lag(median_price) OVER (PARTITION BY car_model ORDER BY year_of_manufacture), 0) - 1)
  AS change_pct FROM g
"""
