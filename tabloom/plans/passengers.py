"""Passenger survival: a fixed scoring rule's metrics, and a random forest
built from column types and tuned by cross-validated ROC AUC."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabloom.config import materialize
from tabloom.operators import evaluate as EV
from tabloom.operators.features import pair_names
from tabloom.operators.split import assign_folds, split_column
from tabloom.sources.tables import load_table

KEY, LABEL = "passenger_id", "survived"


def passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "passengers")


def rule_score() -> F.Column:
    """0.2, +0.5 for women, +0.2 in first class, -0.1 in third class."""
    return (F.lit(0.2) + F.when(F.col("sex") == "female", 0.5).otherwise(0.0)
            + F.when(F.col("pclass") == 1, 0.2).otherwise(0.0)
            - F.when(F.col("pclass") == 3, 0.1).otherwise(0.0))


def passenger_score_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1, balanced accuracy and ROC AUC of the fixed rule."""
    scored = passengers(spark, tables_dir).where(F.col(LABEL).isNotNull()).select(
        F.col(LABEL).alias("label"), rule_score().alias("score"))
    scored = scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int"))
    metrics = EV.binary_metrics(scored)
    auc = EV.roc_auc(scored, "label", "score").first()["auc"]
    return metrics.withColumn("auc", F.lit(auc).cast("double"))


SCORE_METRICS_SQL = """
WITH s AS (
  SELECT survived AS y,
         0.2 + CASE WHEN sex = 'female' THEN 0.5 ELSE 0 END + CASE WHEN pclass = 1 THEN 0.2 ELSE 0 END
             - CASE WHEN pclass = 3 THEN 0.1 ELSE 0 END AS score
  FROM passengers WHERE survived IS NOT NULL),
p AS (SELECT y, score, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS yhat FROM s),
c AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn
      FROM p),
r AS (SELECT n, (tp + tn) / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
             CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS spec FROM c),
a AS (SELECT sum(CASE WHEN p.y = 1 THEN (SELECT count(*) FILTER (WHERE q.score < p.score AND q.y = 0)
                                              + 0.5 * count(*) FILTER (WHERE q.score = p.score AND q.y = 0) FROM p q)
                 END) AS area,
             count(*) FILTER (WHERE y = 1) AS npos, count(*) FILTER (WHERE y = 0) AS nneg FROM p)
SELECT n, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       (recall + spec) / 2 AS balanced_accuracy,
       CASE WHEN npos > 0 AND nneg > 0 THEN area / (npos * nneg) END AS auc
FROM r, a
"""


def passenger_survival_cv(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                          folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Random forest built from column types, tuned over depth and tree count by
    mean ROC AUC on keyed training folds, refit, and scored on the keyed hold-out.

    Features: numeric columns (training-mean filled), low-cardinality string
    columns indexed by training frequency (null and unseen take the top index),
    every numeric pair's product and every numeric square. Each fold learns these
    steps once, from its own training rows, and all its forests share the result.
    """
    df = passengers(spark, tables_dir).where(F.col(LABEL).isNotNull())
    df = df.withColumn("label", F.col(LABEL).cast("double"))
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in (KEY, LABEL, "label")]
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    df = df.withColumn("split", split_column(KEY, test_share))
    train = assign_folds(df.where(F.col("split") == "train"), KEY, folds, "fold")
    test = df.where(F.col("split") == "test")
    counts = train.agg(*[F.count_distinct(s).alias(s) for s in strings]).first()
    categorical = [s for s in strings if counts[s] <= 10]
    train = train.withColumns({c: F.col(c).cast("double") for c in numeric})
    test = test.withColumns({c: F.col(c).cast("double") for c in numeric})
    train = materialize(train)

    filled = [f"{c}_f" for c in numeric]
    derived = [f"{a}_x_{b}" for a, b in pair_names(filled)] + [f"{c}_sq" for c in filled]
    exprs = ", ".join([f"`{a}` * `{b}` AS `{a}_x_{b}`" for a, b in pair_names(filled)]
                      + [f"`{c}` * `{c}` AS `{c}_sq`" for c in filled])
    stages = [
        Imputer(strategy="mean", inputCols=numeric, outputCols=filled),
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        SQLTransformer(statement=f"SELECT *, {exprs} FROM __THIS__"),
        VectorAssembler(inputCols=filled + [f"{c}_idx" for c in categorical] + derived,
                        outputCol="features"),
    ]
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", seed=42, cacheNodeIds=True)
    grid = (ParamGridBuilder().addGrid(forest.maxDepth, [2, 4, 6, 8, 10])
            .addGrid(forest.numTrees, [10, 20, 50, 100]).build())
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                        metricName="areaUnderROC", numBins=0)

    def fold_aucs(fold: int) -> list[float]:
        seen, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        steps = Pipeline(stages=stages).fit(seen)
        seen, held = (materialize(steps.transform(rows).select("label", "features")) for rows in (seen, held))
        return EV.run_concurrently(
            [lambda p=p: auc.evaluate(forest.fit(seen, p).transform(held)) for p in grid], parallelism)

    means = [sum(aucs) / folds for aucs in zip(*(fold_aucs(f) for f in range(folds)))]
    best = max(range(len(grid)), key=lambda i: (means[i], -i))
    params = grid[best]
    steps = Pipeline(stages=stages).fit(train)
    model = forest.fit(materialize(steps.transform(train).select("label", "features")), params)
    scored = EV.positive_probability(model.transform(steps.transform(test)))
    test_auc = EV.roc_auc(scored, "label", "score")
    return test_auc.select(F.lit(params[forest.maxDepth]).cast("int").alias("max_depth"),
                           F.lit(params[forest.numTrees]).cast("int").alias("num_trees"),
                           F.lit(means[best]).alias("cv_auc"),
                           F.col("auc").alias("test_auc"))
