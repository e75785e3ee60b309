"""Feature engineering: label codes, frequency indexes, min-max scaling,
pairwise products and maxima, vector assembly.

Learned encodings are small mapping tables ``(column_name, value, code)`` built
with one shuffle of the distinct values; they are applied with left joins, and Spark
picks the kind of join from the mapping's size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.clean import column_stats
from tabloom.operators.profile import c
from tabloom.operators.ranking import add_positions


def _values_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[c(x).cast("string").alias(x) for x in cols])
            .unpivot([], list(cols), "column_name", "value")
            .where(F.col("value").isNotNull()))


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mapping (column_name, value, code): 0..k-1 in ascending code-point order.

    Codes come from range-partitioned positions, so a column with very many
    distinct values is not ranked in one task.
    """
    distinct = _values_long(df, cols).distinct()
    ranked = add_positions(distinct, ["value"], name="_p", partition_by=["column_name"])
    return ranked.select("column_name", "value", (F.col("_p") - 1).cast("int").alias("code"))


def frequency_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mapping (column_name, value, n, idx): idx by falling count, ties by value.

    Null and unseen values map to idx = number of distinct values (no row).
    """
    counts = _values_long(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = add_positions(counts, [F.desc("n"), F.asc("value")], name="_p",
                           partition_by=["column_name"])
    return ranked.select("column_name", "value", "n", (F.col("_p") - 1).cast("int").alias("idx"))


def apply_mapping(df: DataFrame, mapping: DataFrame, cols: Sequence[str], code: str,
                  suffix: str, default: Mapping[str, int] | None = None) -> DataFrame:
    """Add ``<col><suffix>`` from a (column_name, value, code) mapping.

    A value without a row gets ``default[col]`` (or null).
    """
    small = mapping.select("column_name", "value", code)
    out = df
    for x in cols:
        m = small.where(F.col("column_name") == x).select(
            F.col("value").alias(f"_v_{x}"), F.col(code).alias(f"{x}{suffix}"))
        out = out.join(m, c(x).cast("string") == F.col(f"_v_{x}"), "left").drop(f"_v_{x}")
        if default is not None:
            out = out.withColumn(f"{x}{suffix}",
                                 F.coalesce(c(f"{x}{suffix}"), F.lit(default[x])).cast("int"))
    return out


def encode_labels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<col>_encoded``: 0..k-1 in sorted order of the values; null stays null."""
    return apply_mapping(df, label_codes(df, cols), cols, "code", "_encoded")


def index_by_frequency(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                       suffix: str = "_idx") -> DataFrame:
    """Add ``<col><suffix>``: the frequency index learned on ``fit_on`` (default df);
    null and unseen values take the extra index k."""
    mapping = frequency_index(fit_on if fit_on is not None else df, cols)
    sizes = {r.column_name: r.k for r in
             mapping.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()}
    default = {x: sizes.get(x, 0) for x in cols}
    return apply_mapping(df, mapping, cols, "idx", suffix, default)


def minmax_fit(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column over the training rows' non-null values."""
    s = column_stats(train, {**{f"lo:{x}": F.min(c(x).cast("double")) for x in cols},
                             **{f"hi:{x}": F.max(c(x).cast("double")) for x in cols}})
    return {x: (s[f"lo:{x}"], s[f"hi:{x}"]) for x in cols}


def minmax_apply(df: DataFrame, params: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - min) / (max - min) without clipping; 0 for a constant column; null stays null
    and a column without training values becomes all null."""
    out = {}
    for x, (lo, hi) in params.items():
        v = c(x).cast("double")
        if lo is None or hi is None:
            out[x] = F.lit(None).cast("double")
        elif hi == lo:
            out[x] = F.when(v.isNotNull(), F.lit(0.0))
        else:
            out[x] = (v - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(out)


def scaling_table(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fitted parameters as a table (name, min, max, scale), one row a column, over the training
    rows' non-null values. scale is 1 / (max - min), or 0 for a constant column."""
    long = train.select(*[F.nanvl(c(x).cast("double"), F.lit(None)).alias(x) for x in cols]).unpivot(
        [], list(cols), "name", "value")
    fitted = long.groupBy("name").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    width = F.col("max") - F.col("min")
    return fitted.withColumn("scale", F.when(width != 0, 1 / width).when(width == 0, 0.0))


def scale_from_table(df: DataFrame, params: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` by (x - min) * scale, without clipping, with the parameters of a table like
    ``scaling_table``'s. They travel as one row; only ``params`` is read, so new rows are scaled like
    the training rows were. A column without parameters becomes null."""
    packed = params.agg(F.map_from_entries(F.collect_list(F.struct(
        "name", F.struct("min", "scale")))).alias("_fitted"))
    scaled = {x: (c(x).cast("double") - F.col("_fitted")[x]["min"]) * F.col("_fitted")[x]["scale"] for x in cols}
    return df.crossJoin(F.broadcast(packed)).withColumns(scaled).drop("_fitted")


def pair_names(cols: Sequence[str], include_self: bool = False) -> list[tuple[str, str]]:
    pairs = combinations_with_replacement if include_self else combinations
    return list(pairs(cols, 2))


def pairwise_products(df: DataFrame, cols: Sequence[str], include_self: bool = False,
                      dtype: str = "double") -> DataFrame:
    """Add ``a_x_b`` = a * b for each pair (a before b; a == b too if include_self).

    Integers are widened to ``dtype`` before multiplying, so products never wrap.
    """
    return df.withColumns({f"{a}_x_{b}": c(a).cast(dtype) * c(b).cast(dtype)
                           for a, b in pair_names(cols, include_self)})


def pairwise_max(df: DataFrame, cols: Sequence[str], dtype: str = "double") -> DataFrame:
    """Add ``max_a_b`` for each pair a before b, ignoring a null one."""
    return df.withColumns({f"max_{a}_{b}": F.greatest(c(a).cast(dtype), c(b).cast(dtype))
                           for a, b in pair_names(cols)})


def squared_features(df: DataFrame, cols: Sequence[str], exponent: float = 2.0,
                     suffix: str = "_squared") -> DataFrame:
    """Add ``<col><suffix>`` = col ** exponent (0.5 gives the square root)."""
    return df.withColumns({f"{x}{suffix}": F.pow(c(x).cast("double"), F.lit(exponent))
                           for x in cols})


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Pack numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out,
                           handleInvalid=handle_invalid).transform(df)
