"""Classifier training on Spark ML: logistic regression, random forest, linear
SVM, and RBF-kernel SVMs approximated with random Fourier features or landmarks.

Fits are distributed Spark ML jobs; the only Python in a task is the Arrow-
batched matrix product of a feature map.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabloom.config import materialize
from tabloom.operators.clean import column_stats
from tabloom.operators.evaluate import run_concurrently


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def train_logistic(train: DataFrame, features: str = "features", label: str = "label",
                   C: float | None = None, family: str = "auto", max_iter: int = 100):
    """Logistic regression. Without ``C``: Spark's defaults (no penalty). With
    ``C``: an L2 penalty equivalent to C in the hinge/log-loss sum form,
    regParam = 1 / (C * n), on unstandardised features."""
    n = train.count()
    lr = LogisticRegression(featuresCol=features, labelCol=label, family=family, maxIter=max_iter)
    if C is not None:
        lr = lr.setRegParam(1.0 / (C * n)).setStandardization(False)
    return lr.fit(train)


def train_forest(train: DataFrame, features: str = "features", label: str = "label",
                 trees: int = 20, depth: int = 5, seed: int = 42):
    """Random-forest classifier (Spark defaults: 20 trees of depth 5)."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  maxDepth=depth, seed=seed).fit(train)


@dataclass
class JoinedForest:
    """Forests that vote as one: the class shares of all their trees are added up."""

    parts: list

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        names = [f"_votes{i}" for i in range(len(self.parts))]
        voted = df
        for name, part in zip(names, self.parts):
            only = part.copy().setRawPredictionCol(name).setProbabilityCol("").setPredictionCol("")
            voted = only.transform(voted)
        votes = [vector_to_array(F.col(name)) for name in names]
        sums = F.array(*(sum((v[c] for v in votes[1:]), votes[0][c]) for c in range(self.parts[0].numClasses)))
        return voted.withColumn(out, (F.array_position(sums, F.array_max(sums)) - 1).cast("double")).drop(*names)


def train_growing_forests(train: DataFrame, sizes: Sequence[int], features: str = "features", label: str = "label",
                          depth: int = 5, seed: int = 42) -> dict[int, JoinedForest]:
    """A forest of each of the rising ``sizes``, by size. Each is the one before it with further trees, as
    trees are grown independently, so that all together take no more trees than the largest."""
    parts = [train_forest(train, features, label, size - before, depth, seed + i)
             for i, (before, size) in enumerate(zip([0, *sizes], sizes))]
    return {size: JoinedForest(parts[:i + 1]) for i, size in enumerate(sizes)}


def train_linear_svm(train: DataFrame, features: str = "features", label: str = "label",
                     C: float | None = None, max_iter: int = 100):
    """Linear SVM (hinge loss). ``C`` maps to regParam = 1 / (C * n)."""
    n = train.count()
    svc = LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter)
    if C is not None:
        svc = svc.setRegParam(1.0 / (C * n)).setStandardization(False)
    return svc.fit(train)


@dataclass
class FourierMap:
    """Random Fourier features z(x) = sqrt(2/D) cos(W x + b) for the RBF kernel
    exp(-gamma ||x - y||^2): rows of W ~ N(0, 2 gamma I), b ~ U(0, 2 pi)."""

    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def draw(cls, n_features: int, gamma: float, dim: int = 300, seed: int = 42) -> "FourierMap":
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dim, n_features))
        b = rng.uniform(0.0, 2.0 * math.pi, size=dim)
        return cls(w, b)

    def transform(self, df: DataFrame, features: str = "features", out: str = "rff") -> DataFrame:
        w_t, b = self.weights.T.copy(), self.offsets.copy()
        scale = math.sqrt(2.0 / len(b))

        @F.pandas_udf(ArrayType(DoubleType()))
        def project(x: pd.Series) -> pd.Series:
            m = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, w_t.shape[0]))
            z = scale * np.cos(m @ w_t + b)
            return pd.Series(list(z))

        arr = vector_to_array(F.col(features))
        return df.withColumn(out, array_to_vector(project(arr)))


def scale_gamma(train: DataFrame, cols: Sequence[str]) -> float:
    """gamma = 1 / (feature count x variance of all feature values pooled)."""
    n = len(cols)
    s = column_stats(train, {"n": F.count(F.lit(1)),
                             "sum": sum((F.sum(F.col(c)) for c in cols), F.lit(0.0)),
                             "sq": sum((F.sum(F.col(c) * F.col(c)) for c in cols), F.lit(0.0))})
    m = s["n"] * n
    mean = s["sum"] / m
    var = s["sq"] / m - mean * mean
    return 1.0 / (n * var) if var > 0 else 1.0


@dataclass
class RbfSvmModel:
    """An RBF SVM approximated by a Fourier map followed by a linear SVM."""

    fmap: FourierMap
    svm: object

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        return self.svm.transform(self.fmap.transform(df, features, "rff"))


def train_rbf_svm(train: DataFrame, cols: Sequence[str], features: str = "features",
                  label: str = "label", C: float = 1.0, gamma: float | None = None,
                  dim: int = 300, seed: int = 42) -> RbfSvmModel:
    """RBF-kernel SVM via random Fourier features (Rahimi and Recht, 2007) and a
    linear SVM with regParam = 1 / (C * n). ``gamma=None`` uses the 'scale' rule."""
    g = gamma if gamma is not None else scale_gamma(train, cols)
    fmap = FourierMap.draw(len(cols), g, dim, seed)
    n = train.count()
    mapped = fmap.transform(train, features, "rff")
    svm = LinearSVC(featuresCol="rff", labelCol=label, maxIter=100,
                    regParam=1.0 / (C * n), standardization=False).fit(mapped)
    return RbfSvmModel(fmap, svm)


@dataclass
class KernelSvmModel:
    """Margins of all pairs of classes as sums over landmarks. The class with most wins is
    predicted, ties to the smaller one."""

    landmarks: np.ndarray
    gamma: float
    classes: list[float]
    weights: np.ndarray  # [landmark, pair]
    offsets: np.ndarray

    def transform(self, df: DataFrame, features: str = "features", out: str = "prediction") -> DataFrame:
        landmarks, gamma, weights, offsets = self.landmarks, self.gamma, self.weights, self.offsets
        classes, pairs = np.array(self.classes), list(combinations(range(len(self.classes)), 2))

        @F.pandas_udf(DoubleType())
        def predict(x: pd.Series) -> pd.Series:
            wins = np.zeros((len(x), len(classes)))
            if len(x) and pairs:
                margins = rbf_kernel(np.vstack(x.to_numpy()), landmarks, gamma) @ weights + offsets
                for at, (i, j) in enumerate(pairs):
                    wins[:, i] += margins[:, at] <= 0
                    wins[:, j] += margins[:, at] > 0
            return pd.Series(classes[wins.argmax(axis=1)])

        return df.withColumn(out, predict(vector_to_array(F.col(features))))


def rbf_kernel(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    square = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.exp(-gamma * np.maximum(square, 0.0))


def train_kernel_svm(train: DataFrame, cols: Sequence[str], features: str = "features", label: str = "label",
                     C: float = 1.0, gamma: float | None = None, landmarks: int = 1000, seed: int = 42,
                     max_iter: int = 100) -> KernelSvmModel:
    """RBF-kernel SVM for two or more classes, one machine for each pair of them.

    Each row is described by its kernel values with ``landmarks`` training rows drawn at random
    (Williams and Seeger, 2001), and a linear SVM is fitted to all rows. With no more training rows
    than landmarks this is the exact kernel machine. Features need no scaling. ``gamma=None`` uses the
    'scale' rule. Only landmarks and classes reach the Spark driver.
    """
    g = gamma if gamma is not None else scale_gamma(train, cols)
    drawn = (train.select(vector_to_array(F.col(features)).alias("x")).orderBy(F.xxhash64("x", F.lit(seed)), "x")
             .limit(landmarks).collect())
    points = np.array([r["x"] for r in drawn])
    values, vectors = np.linalg.eigh(rbf_kernel(points, points, g))
    kept = values > 1e-8 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])

    @F.pandas_udf(ArrayType(DoubleType()))
    def describe(x: pd.Series) -> pd.Series:
        return pd.Series(list(rbf_kernel(np.vstack(x.to_numpy()), points, g) @ whiten) if len(x) else [])

    mapped = materialize(train.select(F.col(label).cast("double").alias("_class"), array_to_vector(
        describe(vector_to_array(F.col(features)))).alias("_mapped")))
    sizes = {r["_class"]: r["count"] for r in mapped.groupBy("_class").count().collect()}
    classes = sorted(sizes)

    def fit(i: float, j: float):
        pair = mapped.where(F.col("_class").isin(i, j)).withColumn("_second", (F.col("_class") == j).cast("double"))
        return LinearSVC(featuresCol="_mapped", labelCol="_second", maxIter=max_iter, tol=1e-7, standardization=False,
                         regParam=1.0 / (C * (sizes[i] + sizes[j]))).fit(pair)

    fitted = run_concurrently([lambda i=i, j=j: fit(i, j) for i, j in combinations(classes, 2)])
    weights = np.array([whiten @ svm.coefficients.toArray() for svm in fitted]).reshape(-1, len(points)).T
    return KernelSvmModel(points, g, classes, weights, np.array([svm.intercept for svm in fitted]))


def standardize_fit(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Training mean and sample std per column (std 0 or missing becomes 1)."""
    s = column_stats(train, {**{f"m:{c}": F.avg(F.col(c)) for c in cols},
                             **{f"s:{c}": F.stddev_samp(F.col(c)) for c in cols}})
    return {c: (s[f"m:{c}"] or 0.0, s[f"s:{c}"] or 1.0) for c in cols}


def standardize_apply(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s if s else 1.0)
                           for c, (m, s) in params.items()})
