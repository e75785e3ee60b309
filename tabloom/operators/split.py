"""Keyed train/test splits and cross-validation folds.

Every assignment is a function of the row key (see ``tabloom.functions.keyed``),
so a split is identical on every run and after any repartitioning, and the
test set is exactly the complement of the training set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.keyed import keyed_uniform


def split_column(key: str, test: float, purpose: str = "split", seed: int = 42) -> Column:
    """'test' where u(purpose, key) < test, else 'train'."""
    return F.when(keyed_uniform(purpose, key, seed=seed) < F.lit(test), F.lit("test")).otherwise(
        F.lit("train"))


def split_random(df: DataFrame, key: str, test: float = 0.2, purpose: str = "split",
                 seed: int = 42, name: str = "split") -> DataFrame:
    """Add ``split``: a keyed Bernoulli test/train assignment."""
    return df.withColumn(name, split_column(key, test, purpose, seed))


def split_stratified(df: DataFrame, key: str, label: str, test: float = 0.1,
                     purpose: str = "strat", seed: int = 42, exact: bool = False,
                     name: str = "split") -> DataFrame:
    """Add ``split`` within each class.

    Default: the keyed draw decides per row, independently of the class, so each
    class's test share is ``test`` in expectation. ``exact=True`` calls ``split_exact``.
    """
    if not exact:
        return split_random(df, key, test, purpose, seed, name)
    return split_exact(df, key, label, test, purpose, seed, name)


def split_exact(df: DataFrame, key: str, label: str, test: float = 0.1, purpose: str = "strat",
                seed: int = 42, name: str = "split") -> DataFrame:
    """Add ``split``: in each class of n rows (null is a class), the ceil(test * n) rows with the
    smallest draws are 'test', ties to the smaller key.

    Counts by the draw's first 16 bits give each class the bucket in which its test rows end. Only
    that bucket's rows, about one in 65,536, are ranked. ``df`` is read three times; store it first.
    """
    drawn = df.withColumns({"_draw": keyed_uniform(purpose, key, seed=seed),
                            "_bucket": F.floor(keyed_uniform(purpose, key, seed=seed) * 65536)})
    counts = drawn.groupBy(F.col(label).alias("_class"), F.col("_bucket").alias("_last")).agg(F.count("*").alias("_n"))
    upto = Window.partitionBy("_class").orderBy("_last")
    counts = counts.select("_class", "_last", "_n", F.sum("_n").over(upto).alias("_upto"),
                           F.sum("_n").over(Window.partitionBy("_class")).alias("_all"))
    wanted = F.ceil(F.round(F.col("_all") * test, 6))
    cut = counts.where((F.col("_upto") >= wanted) & (F.col("_upto") - F.col("_n") < wanted)).select(
        "_class", "_last", (wanted - F.col("_upto") + F.col("_n")).alias("_left"))
    placed = drawn.join(cut, F.col(label).eqNullSafe(F.col("_class")), "left")
    order = Window.partitionBy(label).orderBy("_draw", key)
    at_cut = placed.where(F.col("_bucket") == F.col("_last")).withColumn("_rank", F.row_number().over(order))
    others = placed.where(~F.coalesce(F.col("_bucket") == F.col("_last"), F.lit(False)))
    test_rows = F.coalesce(F.col("_bucket") < F.col("_last"), F.lit(False))
    return others.withColumn(name, F.when(test_rows, "test").otherwise("train")).select(*df.columns, name).unionByName(
        at_cut.withColumn(name, F.when(F.col("_rank") <= F.col("_left"), "test").otherwise("train"))
        .select(*df.columns, name))


def assign_folds(df: DataFrame, key: str, k: int, purpose: str = "fold", seed: int = 42,
                 name: str = "fold") -> DataFrame:
    """Add ``fold`` = floor(k * u(purpose, key)), in 0..k-1."""
    return df.withColumn(name, F.floor(keyed_uniform(purpose, key, seed=seed) * F.lit(k)).cast("int"))
