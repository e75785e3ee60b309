"""Cleaning and imputation operators.

Fill values and bounds are statistics of the whole column: one aggregate pass
computes all of them together, they come back to the Spark driver as one small row,
and the fill is a plain column expression with literals. Nothing row-sized
crosses to the Spark driver, and no join is needed to apply a statistic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tabloom.operators.profile import c, in_domain, missing, to_long
from tabloom.operators.quantiles import exact_quantiles


def normalize_missing(df: DataFrame, markers: Sequence[str] = ("",), trim: bool = False) -> DataFrame:
    """NaN becomes null in floating columns; marker strings become null in string columns."""
    out = {}
    for f in df.schema.fields:
        col = c(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out[f.name] = F.when(~F.isnan(col), col)
        elif isinstance(f.dataType, StringType):
            v = F.trim(col) if trim else col
            out[f.name] = F.when(~v.isin(list(markers)), v)
    return df.withColumns(out)


def enforce_domain(df: DataFrame, domains: Mapping[str, Sequence[int] | tuple]) -> DataFrame:
    """Values outside a column's allowed set (or ('range', lo, hi)) become null."""
    return df.withColumns({x: F.when(in_domain(c(x), allowed), c(x))
                           for x, allowed in domains.items()})


def _within(col: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= F.lit(lo))
    if hi is not None:
        cond = cond & (col <= F.lit(hi))
    return cond


def enforce_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]],
                  action: str = "null") -> DataFrame:
    """Out-of-range values null the cell (``action='null'``) or drop the row
    (``action='drop'``, nulls kept). The bounds themselves are valid."""
    if action == "null":
        return df.withColumns({x: F.when(_within(c(x), lo, hi), c(x))
                               for x, (lo, hi) in bounds.items()})
    cond = F.lit(True)
    for x, (lo, hi) in bounds.items():
        cond = cond & (c(x).isNull() | _within(c(x), lo, hi))
    return df.where(cond)


def replace_values(df: DataFrame, col: str, mapping: Mapping[object, object]) -> DataFrame:
    """Replace known wrong values; a value may map to None (null)."""
    expr = c(col)
    for old, new in mapping.items():
        expr = F.when(c(col) == F.lit(old), F.lit(new).cast(df.schema[col].dataType)).otherwise(expr)
    return df.withColumn(col, expr)


def column_stats(df: DataFrame, exprs: Mapping[str, Column]) -> dict[str, object]:
    """Evaluate several aggregate expressions in one pass and return them by name."""
    if not exprs:
        return {}
    row = df.agg(*[e.alias(f"s{i}") for i, e in enumerate(exprs.values())]).first()
    return {k: row[f"s{i}"] for i, k in enumerate(exprs)}


def mask_outliers(df: DataFrame, cols: Sequence[str], k: float = 2.0) -> DataFrame:
    """Cells strictly outside mean +- k * sample std of their column become null.

    Columns are independent: every column's statistics come from the input.
    """
    stats = column_stats(df, {**{f"m:{x}": F.avg(c(x).cast("double")) for x in cols},
                              **{f"s:{x}": F.stddev_samp(c(x).cast("double")) for x in cols}})
    out = {}
    for x in cols:
        mean, std = stats[f"m:{x}"], stats[f"s:{x}"]
        if mean is None or std is None:
            continue
        v = c(x).cast("double")
        out[x] = F.when((v >= F.lit(mean - k * std)) & (v <= F.lit(mean + k * std)), c(x))
    return df.withColumns(out)


def drop_outlier_rows(df: DataFrame, cols: Sequence[str], k: float = 3.0,
                      tol: float = 0.01) -> DataFrame:
    """Keep rows with |z| - k < tol, one column after another.

    Statistics (mean, sample std) are recomputed over the rows still kept before
    each column. A constant column (std 0) is skipped; a null z drops the row.
    Each step is one aggregate over the filtered scan; the filters accumulate in
    the plan, so no intermediate table is written.
    """
    out = df
    for x in cols:
        s = column_stats(out, {"m": F.avg(c(x).cast("double")),
                               "s": F.stddev_samp(c(x).cast("double"))})
        if s["s"] is None or s["s"] == 0:
            continue
        z = (c(x).cast("double") - F.lit(s["m"])) / F.lit(s["s"])
        out = out.where(F.abs(z) - F.lit(k) < F.lit(tol))
    return out


def drop_sparse_columns(df: DataFrame, max_null_pct: float = 95.0,
                        cols: Sequence[str] | None = None) -> DataFrame:
    """Drop columns whose missing share is strictly above ``max_null_pct``."""
    cols = list(cols or df.columns)
    stats = column_stats(df, {"n": F.count(F.lit(1)),
                              **{x: F.count_if(missing(df, x)) for x in cols}})
    n = stats["n"] or 0
    sparse = [x for x in cols if n and 100.0 * stats[x] / n > max_null_pct]
    return df.drop(*sparse)


def fill_values(df: DataFrame, mean: Sequence[str] = (), median: Sequence[str] = (),
                mode: Sequence[str] = (), median_kind: str = "linear") -> dict[str, object]:
    """All requested fill statistics: means in one aggregate pass, medians and modes
    from counts per value, so no buffer holds all values of a column."""
    found = column_stats(df, {f"mean:{x}": F.avg(c(x).cast("double")) for x in mean})
    found |= {f"median:{x}": None for x in median}
    if median:
        middle = exact_quantiles(to_long(df, median), ["column_name"], [0.5], kind=median_kind)
        found |= {f"median:{r.column_name}": r.quantiles[0] for r in middle.collect()}
    return found | {f"mode:{x}": v for x, v in most_frequent(df, mode).items()}


def most_frequent(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """The most frequent non-null value of each column as text, ties to the first in
    code point order; None for a column without values."""
    found = dict.fromkeys(cols)
    if cols:
        counts = (df.select(*[c(x).cast("string").alias(x) for x in cols])
                  .unpivot([], list(cols), "column_name", "value").where(F.col("value").isNotNull())
                  .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
        top = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct(-F.col("n"), "value")).alias("value"))
        found |= {r.column_name: r.value for r in top.collect()}
    return found


def impute(df: DataFrame, mean: Sequence[str] = (), median: Sequence[str] = (),
           mode: Sequence[str] = (), median_kind: str = "linear",
           as_double: bool = True) -> DataFrame:
    """Fill nulls with column means, medians and modes.

    Mean and median fills widen the column to double so a fractional fill is
    kept; a column with no values stays null.
    """
    stats = fill_values(df, mean, median, mode, median_kind)
    out = {}
    for kind, cols in (("mean", mean), ("median", median)):
        for x in cols:
            v = c(x).cast("double") if as_double else c(x)
            out[x] = F.coalesce(v, F.lit(stats[f"{kind}:{x}"]).cast(
                "double" if as_double else df.schema[x].dataType))
    for x in mode:
        out[x] = F.coalesce(c(x), F.lit(stats[f"mode:{x}"]).cast(df.schema[x].dataType))
    return df.withColumns(out)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column mean (as double)."""
    return impute(df, mean=cols)


def impute_median(df: DataFrame, cols: Sequence[str], median: str = "linear") -> DataFrame:
    """Fill nulls with the interpolated ('linear') or lower ('lower') median."""
    return impute(df, median=cols, median_kind=median)


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the most frequent value, ties to the first in text order."""
    return impute(df, mode=cols)


def clean_by_rules(df: DataFrame, keep: Sequence[str], key: str, label: str,
                   bounds: Mapping[str, tuple[float | None, float | None]],
                   median_fill: Sequence[str], mean_fill: Sequence[str],
                   action: str = "null") -> DataFrame:
    """Rule-based cleaning: project, drop empty rows, null out-of-range cells (or
    drop their rows with ``action='drop'``), fill with lower medians and means,
    and drop unlabelled rows last.

    Fill statistics use every row left after the empty-row drop and the range
    step, labelled or not.
    """
    cols = [x for x in keep if x != key]
    out = df.select(*[c(x) for x in keep]).dropna(how="all", subset=cols)
    out = enforce_range(out, bounds, action)
    out = impute(out, mean=mean_fill, median=median_fill, median_kind="lower")
    return out.where(c(label).isNotNull())
