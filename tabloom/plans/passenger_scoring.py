"""Passenger survival scoring: a model is trained once, stored with its preparation, and
every passenger is scored with the stored copy."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.config import work_dir
from tabloom.operators.evaluate import positive_probability
from tabloom.operators.split import split_column
from tabloom.plans.passengers import KEY, LABEL, passengers
from tabloom.sources.sinks import replace_table

NUMBERS = ["age", "sib_sp", "parch", "fare"]
CATEGORIES = ["pclass", "sex", "embarked"]


def survival_pipeline() -> Pipeline:
    """Preparation and logistic regression. Fills and category lists are learned in the
    fit; a missing or unseen category takes a slot of its own."""
    columns = ", ".join([*(f"CAST({x} AS DOUBLE) AS _{x}" for x in NUMBERS),
                         *(f"CAST({x} AS STRING) AS _{x}" for x in CATEGORIES)])
    numbers, categories = [f"_{x}" for x in NUMBERS], [f"_{x}" for x in CATEGORIES]
    indexed, encoded = [f"{x}_index" for x in categories], [f"{x}_slots" for x in categories]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {columns}, CAST(cabin IS NULL AS DOUBLE) AS _no_cabin FROM __THIS__"),
        Imputer(strategy="median", inputCols=numbers, outputCols=[f"{x}_filled" for x in numbers]),
        StringIndexer(inputCols=categories, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep", dropLast=False),
        VectorAssembler(inputCols=[*(f"{x}_filled" for x in numbers), "_no_cabin", *encoded],
                        outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.01, maxIter=50),
    ])


def score_passengers(people: DataFrame, model_path: str) -> DataFrame:
    """Every passenger's survival probability by the model stored at ``model_path``."""
    scored = positive_probability(PipelineModel.load(model_path).transform(people), name="probability")
    return scored.select(KEY, "split", "probability",
                         (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def passenger_survival_scoring(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                               out_dir: str | None = None) -> DataFrame:
    """Train on the keyed training rows with a known outcome, store the model, and store
    every passenger's score by the model read back."""
    out = out_dir or work_dir(spark, "passenger_survival_scoring")
    people = passengers(spark, tables_dir).withColumn(
        "split", F.when(F.col(LABEL).isNull(), "unknown").otherwise(split_column(KEY, test_share)))
    train = people.where(F.col("split") == "train").withColumn("label", F.col(LABEL).cast("double"))
    survival_pipeline().fit(train).save(f"{out}/model")
    return replace_table(score_passengers(people, f"{out}/model"), f"{out}/scores")
