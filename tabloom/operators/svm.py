"""Support vector machines fitted together.

Cross-validating a grid of penalties takes many machines over the same rows. Here each pass over
the rows serves all of them, and Fourier features are computed in the pass instead of stored, so
that a grid takes as many passes as one machine and little more space than its columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabloom.operators.evaluate import run_concurrently
from tabloom.operators.models import FourierMap, scale_gamma, standardize_apply, standardize_fit


@dataclass
class FeatureMap:
    """Standardised columns, or random Fourier features of them; both are to be multiplied by ``factor``."""

    means: np.ndarray
    scales: np.ndarray
    fourier: FourierMap | None

    def __post_init__(self):
        self.size, self.factor, self.waves = len(self.means), 1.0, None
        if self.fourier is not None:
            self.size = len(self.fourier.offsets)
            self.factor = float(np.sqrt(2.0 / self.size))
            self.waves = np.vstack([self.fourier.weights.T, self.fourier.offsets]).astype(np.float32)

    def apply(self, x: np.ndarray) -> np.ndarray:
        z = np.ones((len(x), len(self.means) + 1), dtype=np.float32)
        z[:, :-1] = (x - self.means) / self.scales
        if self.waves is None:
            return z[:, :-1]
        z = z @ self.waves
        return np.cos(z, out=z)


@dataclass
class SvmModel:
    cols: list[str]
    features: FeatureMap
    weights: np.ndarray
    intercept: float

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        features, weights, intercept = self.features, self.weights, self.intercept

        @F.pandas_udf(DoubleType())
        def predict(x: pd.Series) -> pd.Series:
            if not len(x):
                return pd.Series([], dtype=float)
            margins = features.apply(np.vstack(x.to_numpy())) @ (features.factor * weights) + intercept
            return pd.Series((margins > 0).astype(float))

        return df.withColumn(out, predict(F.array(*(F.col(c).cast("double") for c in self.cols))))


def train_svms(train: DataFrame, cols: Sequence[str], costs: Sequence[float], kernel: str = "linear",
               label: str = "label", fold: str | None = None, k: int = 0, dim: int = 300, seed: int = 42,
               max_iter: int = 100) -> dict[tuple[int, float], SvmModel]:
    """Fit one SVM for each fold left out and each cost C, by (fold, C). Without ``fold``, all rows
    are used and the first part of the key is -1.

    Each minimises mean hinge loss + |w|^2 / (2 C n) on columns standardised by its own n rows.
    The RBF kernel is approximated by ``dim`` random Fourier features, gamma by the 'scale' rule.
    """
    cols = list(cols)
    left_out = list(range(k)) if fold else [-1]

    def learn(held: int) -> tuple[int, FeatureMap]:
        rows = train.where(F.col(fold) != held) if fold else train
        params = standardize_fit(rows, cols)
        fourier = None
        if kernel == "rbf":
            fourier = FourierMap.draw(len(cols), scale_gamma(standardize_apply(rows, params), cols), dim, seed)
        return rows.count(), FeatureMap(np.array([params[c][0] for c in cols]),
                                        np.array([params[c][1] for c in cols]), fourier)

    learned = dict(zip(left_out, run_concurrently([lambda h=h: learn(h) for h in left_out])))
    machines = [(held, cost) for held in left_out if learned[held][0] for cost in costs]
    if not machines:
        return {}
    blocks = _blocks(train, cols, label, fold)
    maps = {held: features for held, (_, features) in learned.items()}
    counts = np.array([learned[held][0] for held, _ in machines], dtype=float)
    penalties = 1.0 / (np.array([cost for _, cost in machines]) * counts)

    def evaluate(which: list[int], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        owners = np.array([machines[i][0] for i in which])
        sums = np.sum(blocks.mapPartitions(lambda part: [_hinge(part, maps, owners, points)]).collect(), axis=0)
        sums /= counts[which, None]
        weights = points.copy()
        weights[:, -1] = 0.0  # the intercept is free
        penalty = penalties[which]
        return sums[:, 0] + penalty * (weights**2).sum(axis=1) / 2, sums[:, 1:] + penalty[:, None] * weights

    size = next(iter(maps.values())).size
    found = minimise(evaluate, np.zeros((len(machines), size + 1)), max_iter)
    blocks.unpersist()
    return {key: SvmModel(cols, maps[key[0]], w[:-1], float(w[-1])) for key, w in zip(machines, found)}


def _blocks(train: DataFrame, cols: list[str], label: str, fold: str | None, most: int = 1000):
    """The rows as matrices of one fold and at most ``most`` rows each, the label (-1 or 1) last; kept
    for all passes."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held, rows in batch.groupby("_fold"):
                values = rows.drop(columns="_fold").to_numpy(float)
                parts = [values[i:i + most].tobytes() for i in range(0, len(values), most)]
                yield pd.DataFrame({"fold": [held] * len(parts), "rows": parts})

    columns = [F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]
    rows = train.select((F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"), *columns,
                        (F.col(label) * 2.0 - 1.0).alias("_side"))
    width = len(cols) + 1
    return rows.mapInPandas(pack, "fold int, rows binary").rdd.map(
        lambda row: (row["fold"], np.frombuffer(row["rows"]).reshape(-1, width))).persist(StorageLevel.MEMORY_AND_DISK)


def _hinge(blocks: Iterator[tuple[int, np.ndarray]], maps: dict[int, FeatureMap], owners: np.ndarray,
           points: np.ndarray) -> np.ndarray:
    """Sums of the hinge loss and its gradient, one row a machine, over the rows it may learn from."""
    sums = np.zeros((len(points), points.shape[1] + 1))
    for fold, block in blocks:
        side = block[:, -1:]
        for held in np.unique(owners):
            if held == fold:
                continue
            own = owners == held
            features = maps[held]
            z = features.apply(block[:, :-1])
            margins = z @ (features.factor * points[own, :-1].T).astype(np.float32) + points[own, -1]
            short = 1.0 - side * margins
            pull = np.where(short > 0, -side, 0.0)
            sums[own] += np.column_stack([np.maximum(short, 0.0).sum(axis=0),
                                          features.factor * (pull.T.astype(np.float32) @ z), pull.sum(axis=0)])
    return sums


def minimise(evaluate: Callable[[list[int], np.ndarray], tuple[np.ndarray, np.ndarray]], start: np.ndarray,
             max_iter: int = 100, tol: float = 1e-6, memory: int = 10) -> np.ndarray:
    """Minimise several functions side by side with L-BFGS, one row of ``start`` each.

    ``evaluate(which, points)`` returns values and gradients of the functions ``which``. A function
    is done after ``max_iter`` points, or when ten steps lower it by less than ``tol`` of its value.
    """
    at = start.copy()
    values, slopes = evaluate(list(range(len(at))), at)
    past: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in at]
    history = [[v] for v in values]
    ways = -slopes / np.maximum(np.linalg.norm(slopes, axis=1, keepdims=True), 1e-12)
    lengths = np.ones(len(at))
    active = [i for i in range(len(at)) if slopes[i].any()]
    for _ in range(max_iter):
        if not active:
            break
        points = at[active] + lengths[active, None] * ways[active]
        going = []
        for i, point, value, slope in zip(active, points, *evaluate(active, points)):
            if value > values[i] + 1e-4 * lengths[i] * (slopes[i] @ ways[i]):
                lengths[i] /= 2
                if lengths[i] > 1e-6:
                    going.append(i)
                continue
            moved, turned = point - at[i], slope - slopes[i]
            if moved @ turned > 1e-12 * (turned @ turned):
                past[i] = [*past[i][1 - memory:], (moved, turned)]
            at[i], values[i], slopes[i], lengths[i] = point, value, slope, 1.0
            ways[i] = _direction(slope, past[i])
            history[i].append(value)
            settled = len(history[i]) > 10 and history[i][-11] - value < tol * abs(value)
            if not settled:
                going.append(i)
        active = going
    return at


def _direction(slope: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    way, shares = -slope, []
    for moved, turned in reversed(past):
        shares.append((moved @ way) / (moved @ turned))
        way = way - shares[-1] * turned
    if past:
        moved, turned = past[-1]
        way = way * (moved @ turned) / (turned @ turned)
    for (moved, turned), share in zip(past, reversed(shares)):
        way = way + (share - (turned @ way) / (moved @ turned)) * moved
    return way
