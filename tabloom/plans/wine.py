"""Wine cultivar classification: successive z-score trimming, keyed split,
min-max scaling fitted on training rows, three feature sets compared with
multinomial logistic regression, a champion gate, and a noise test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.config import materialize, work_dir
from tabloom.operators import evaluate as EV
from tabloom.operators import features as FE
from tabloom.operators import models as M
from tabloom.operators.clean import drop_outlier_rows
from tabloom.operators.split import split_column
from tabloom.sources.sinks import replace_table
from tabloom.sources.tables import load_table

KEY, LABEL = "sample_id", "wine"
MEASUREMENTS = ["alcohol", "malic_acid", "ash", "alcalinity_of_ash", "magnesium", "total_phenols",
                "flavanoids", "nonflavanoid_phenols", "proanthocyanins", "color_intensity", "hue",
                "od280_od315", "proline"]
FEATURE_SETS = ["base", "max", "product"]


def prepared(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Complete rows, z-trimmed column by column, split by keyed draw and scaled
    with training min and max. Label is the cultivar minus one. Checkpointed."""
    df = load_table(spark, tables_dir, "wine_samples").dropna()
    df = drop_outlier_rows(df, MEASUREMENTS, k=3.0, tol=0.01)
    df = df.withColumn("split", split_column(KEY, test_share)).withColumn(
        "label", (F.col(LABEL) - 1).cast("double"))
    params = FE.minmax_fit(df.where(F.col("split") == "train"), MEASUREMENTS)
    return materialize(FE.minmax_apply(df, params))


def with_feature_set(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """Add the derived columns of a feature set; returns the frame and its columns."""
    if name == "base":
        return df, list(MEASUREMENTS)
    if name == "max":
        out = FE.pairwise_max(df, MEASUREMENTS)
        return out, MEASUREMENTS + [f"max_{a}_{b}" for a, b in FE.pair_names(MEASUREMENTS)]
    out = FE.pairwise_products(df, MEASUREMENTS)
    return out, MEASUREMENTS + [f"{a}_x_{b}" for a, b in FE.pair_names(MEASUREMENTS)]


def fit_set(data: DataFrame, name: str):
    """Fit multinomial logistic regression on the training rows of one feature set;
    return (model, scorer) where scorer adds features and predictions to any rows."""
    def featurise(rows: DataFrame) -> DataFrame:
        out, cols = with_feature_set(rows, name)
        return M.assemble(out, cols)

    model = M.train_logistic(featurise(data.where(F.col("split") == "train")), family="multinomial")
    return model, lambda rows: model.transform(featurise(rows))


def wine_feature_contest(spark: SparkSession, tables_dir: str, trials: int = 50,
                         std: float = 1.2, tol: float = 0.01) -> DataFrame:
    """Accuracy of the base, pairwise-max and pairwise-product feature sets; the base
    is kept unless a challenger comes within ``tol`` of it (ties go to product);
    the winner is noise-tested."""
    data = prepared(spark, tables_dir)
    test = data.where(F.col("split") == "test")
    def evaluate(name: str):
        _, scorer = fit_set(data, name)
        return scorer, EV.accuracy(scorer(test)).first()["accuracy"]

    fitted = EV.run_concurrently([lambda n=n: evaluate(n) for n in FEATURE_SETS])
    scorers = {n: f[0] for n, f in zip(FEATURE_SETS, fitted)}
    acc = {n: f[1] for n, f in zip(FEATURE_SETS, fitted)}
    winner = EV.champion_gate(acc["base"], {"max": acc["max"], "product": acc["product"]}, tol)
    noisy = EV.noise_robustness(test, KEY, MEASUREMENTS, scorers[winner], std, trials).first()
    rows = [(name, acc[name], name == winner,
             *(tuple(noisy[k] for k in ("noisy_mean", "low", "high")) if name == winner
               else (None, None, None))) for name in FEATURE_SETS]
    return spark.createDataFrame(rows, "feature_set string, accuracy double, is_winner boolean, "
                                       "noisy_accuracy double, noisy_low double, noisy_high double")


def wine_noise_robustness(spark: SparkSession, tables_dir: str, trials: int = 50,
                          std: float = 1.2) -> DataFrame:
    """Clean test accuracy of the base model and its accuracy under Gaussian noise:
    mean over trials, standard error and 95% normal interval."""
    data = prepared(spark, tables_dir)
    test = data.where(F.col("split") == "test")
    _, scorer = fit_set(data, "base")
    clean = EV.accuracy(scorer(test)).first()["accuracy"]
    noisy = EV.noise_robustness(test, KEY, MEASUREMENTS, scorer, std, trials)
    return noisy.select(F.lit(clean).cast("double").alias("clean_accuracy"), "noisy_mean", "se",
                        "low", "high")


def complete_samples(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    """Complete rows, z-trimmed column by column and split by keyed draw, with measurements as stored."""
    trimmed = drop_outlier_rows(load_table(spark, tables_dir, "wine_samples").dropna(), MEASUREMENTS, k=3.0, tol=0.01)
    return materialize(trimmed.withColumn("split", split_column(KEY, test_share)))


def wine_kernel_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell cultivars apart from unscaled measurements with a kernel SVM: test rows by actual and
    predicted cultivar, zeros included."""
    data = M.assemble(complete_samples(spark, tables_dir), MEASUREMENTS)
    test = data.where(F.col("split") == "test")
    model = M.train_kernel_svm(data.where(F.col("split") == "train"), MEASUREMENTS, label=LABEL)
    counts = model.transform(test).groupBy(F.col(LABEL).alias("actual"), F.col("prediction").cast("int").alias(
        "predicted")).agg(F.count(F.lit(1)).alias("n"))
    cultivars = data.select(LABEL).distinct()
    pairs = cultivars.toDF("actual").crossJoin(cultivars.toDF("predicted"))  # a handful of cultivars
    whole = Window.partitionBy("actual")
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).alias("n"),
        F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("n_actual"))


def wine_stored_scaling(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                        params_path: str | None = None) -> DataFrame:
    """Learn minimum and maximum of each measurement from the training samples, store them as a
    versioned table, and scale every sample with the stored table alone."""
    samples = load_table(spark, tables_dir, "wine_samples").withColumn("split", split_column(KEY, test_share))
    stored = replace_table(FE.scaling_table(samples.where(F.col("split") == "train"), MEASUREMENTS),
                           params_path or work_dir(spark, "wine_scaling"))
    return FE.scale_from_table(samples.select(KEY, "split", *MEASUREMENTS), stored, MEASUREMENTS)


STORED_SCALING_SQL = f"""
WITH s AS (SELECT *, CASE WHEN (('0x' || substr(md5('42|split|' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT
                                 + 0.5) / 4294967296.0 < 0.2 THEN 'test' ELSE 'train' END AS split FROM wine_samples),
p AS (SELECT {", ".join(f"min({x}) AS lo_{x}, max({x}) AS hi_{x}" for x in MEASUREMENTS)} FROM s WHERE split = 'train')
SELECT sample_id, split, {", ".join(
    f"CASE WHEN hi_{x} = lo_{x} THEN 0 * {x} ELSE ({x} - lo_{x}) / (hi_{x} - lo_{x}) END AS {x}" for x in MEASUREMENTS)}
FROM s, p
"""
