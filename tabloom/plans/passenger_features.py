"""Passenger features: the steps are learned from training passengers, stored, and every
passenger, new ones included, is prepared with the stored copy."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.operators.feature_steps import FrequencyIndex, PairwiseProducts, Powers
from tabloom.operators.split import split_column
from tabloom.plans.passengers import KEY, LABEL, passengers

NUMBERS = ["pclass", "age", "sib_sp", "parch", "fare"]
CATEGORIES = ["sex", "embarked"]
FEATURES = [*NUMBERS, *(f"{a}_x_{b}" for a, b in combinations(NUMBERS, 2)),
            *(f"{x}_squared" for x in NUMBERS), *(f"{x}_index" for x in CATEGORIES)]


def feature_pipeline() -> Pipeline:
    """Mean fills, pair products, squares and frequency indexes, over columns ``raw_<name>``."""
    casts = ", ".join(f"CAST(raw_{x} AS DOUBLE) AS _{x}" for x in NUMBERS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        Imputer(strategy="mean", inputCols=[f"_{x}" for x in NUMBERS], outputCols=NUMBERS),
        PairwiseProducts(inputCols=NUMBERS),
        Powers(inputCols=NUMBERS),
        FrequencyIndex(inputCols=[f"raw_{x}" for x in CATEGORIES], outputCols=[f"{x}_index" for x in CATEGORIES]),
    ])


def prepare_passengers(people: DataFrame, steps_path: str) -> DataFrame:
    """The features of ``people`` by the steps stored at ``steps_path``."""
    raw = people.withColumnsRenamed({x: f"raw_{x}" for x in [*NUMBERS, *CATEGORIES]})
    return PipelineModel.load(steps_path).transform(raw).select(KEY, "split", *FEATURES)


def passenger_feature_table(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                            steps_path: str | None = None) -> DataFrame:
    """Fit the feature steps on the keyed training passengers with a known outcome, store them,
    and prepare every passenger with the steps read back."""
    path = steps_path or f"{work_dir(spark, 'passenger_feature_table')}/steps"
    people = passengers(spark, tables_dir).withColumn(
        "split", F.when(F.col(LABEL).isNull(), "unknown").otherwise(split_column(KEY, test_share)))
    train = people.where(F.col("split") == "train")
    feature_pipeline().fit(train.withColumnsRenamed({x: f"raw_{x}" for x in [*NUMBERS, *CATEGORIES]})).save(path)
    return prepare_passengers(people, path)


def _feature_sql() -> str:
    filled = ", ".join(f"coalesce(CASE WHEN isnan(CAST({x} AS DOUBLE)) THEN NULL ELSE CAST({x} AS DOUBLE) END, "
                       f"(SELECT avg(CAST({x} AS DOUBLE)) FROM s WHERE split = 'train' AND NOT isnan(CAST({x} AS DOUBLE))))"
                       f" AS {x}" for x in NUMBERS)
    pairs = ", ".join(f"f.{a} * f.{b} AS {a}_x_{b}" for a, b in combinations(NUMBERS, 2))
    squares = ", ".join(f"f.{x} * f.{x} AS {x}_squared" for x in NUMBERS)
    ranks = ", ".join(f"""{x}_rank AS (SELECT {x}, row_number() OVER (ORDER BY count(*) DESC, {x}) - 1 AS i
        FROM s WHERE split = 'train' AND {x} IS NOT NULL GROUP BY {x})""" for x in CATEGORIES)
    codes = ", ".join(f"CAST(coalesce({x}_rank.i, 0) AS DOUBLE) AS {x}_index" for x in CATEGORIES)
    joins = " ".join(f"LEFT JOIN {x}_rank ON {x}_rank.{x} = f.{x}" for x in CATEGORIES)
    return f"""
WITH s AS (SELECT *, CASE WHEN survived IS NULL THEN 'unknown'
    WHEN (('0x' || substr(md5('42|split|' || CAST(passenger_id AS VARCHAR)), 1, 8))::BIGINT + 0.5) / 4294967296.0 < 0.2
    THEN 'test' ELSE 'train' END AS split FROM passengers),
f AS (SELECT passenger_id, split, sex, embarked, {filled} FROM s), {ranks}
SELECT passenger_id, split, {", ".join(f"f.{x}" for x in NUMBERS)}, {pairs}, {squares}, {codes} FROM f {joins}
"""


FEATURE_TABLE_SQL = _feature_sql()
