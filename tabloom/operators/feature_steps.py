"""Feature steps for Spark ML pipelines that can be stored and loaded with the pipeline.

Each step keeps its settings as parameters, so ``PipelineModel.save`` writes them and
``PipelineModel.load`` gives the same step in a later session.
"""

from __future__ import annotations

from itertools import combinations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import StringIndexer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PairwiseProducts(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``a_x_b`` = a * b, as a double, for each pair of input columns, a before b."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"{a}_x_{b}": F.col(f"`{a}`").cast("double") * F.col(f"`{b}`").cast("double")
                               for a, b in combinations(self.getInputCols(), 2)})


class Powers(Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Add ``<column><suffix>``, each input column to the power of ``exponent``."""

    exponent = Param(Params._dummy(), "exponent", "power of each value", TypeConverters.toFloat)
    suffix = Param(Params._dummy(), "suffix", "end of the new columns' names", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, exponent: float = 2.0, suffix: str = "_squared"):
        super().__init__()
        self._setDefault(exponent=2.0, suffix="_squared")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        power, suffix = self.getOrDefault(self.exponent), self.getOrDefault(self.suffix)
        return df.withColumns({f"{x}{suffix}": F.pow(F.col(f"`{x}`").cast("double"), F.lit(power))
                               for x in self.getInputCols()})


class FrequencyIndexModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Number each column's known values from 0. Null and unknown values get 0 too, like the
    most frequent one."""

    labels = Param(Params._dummy(), "labels", "known values of each input column, in order")

    def _transform(self, df: DataFrame) -> DataFrame:
        def index(name: str, known: list[str]):
            if not known:
                return F.lit(0.0)
            at = F.array_position(F.array(*map(F.lit, known)), F.col(f"`{name}`").cast("string"))
            return F.greatest(F.coalesce(at, F.lit(0)) - 1, F.lit(0)).cast("double")

        return df.withColumns({out: index(name, known) for name, out, known in zip(
            self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.labels))})


class FrequencyIndex(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learn the values of text columns with few values, by falling count, ties in code-point order."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> FrequencyIndexModel:
        fitted = StringIndexer(inputCols=self.getInputCols(), outputCols=[f"_{x}" for x in self.getOutputCols()],
                               stringOrderType="frequencyDesc", handleInvalid="keep").fit(df)
        model = FrequencyIndexModel()
        return model._set(inputCols=self.getInputCols(), outputCols=self.getOutputCols(),
                          labels=[list(known) for known in fitted.labelsArray])
