"""Profiling operators: shapes, missingness, distributions, outliers, frequencies.

Each profiler answers for many columns with one aggregate pass (partial
aggregation on the map side, one tiny final task) and returns a long table
keyed by ``column_name``. Statistics needed by a second pass (outlier bounds,
fences, bin widths) are one small row per column and are either inlined as
literals or broadcast, never a join on the data itself.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tabloom.functions.normal import normal_quantile
from tabloom.operators.quantiles import exact_quantiles
from tabloom.operators.ranking import add_positions


def c(name: str) -> Column:
    """Column by name, quoted so names such as ``a*b`` or ``ekgday(day`` work."""
    return F.col(f"`{name}`")


def long_rows(row_exprs: Sequence[Sequence[tuple[str, Column]]]) -> Column:
    """Generator expression turning one wide aggregate row into many rows.

    ``row_exprs`` is a list of rows, each a list of (field name, expression).
    """
    return F.inline(
        F.array(*[F.struct(*[e.alias(n) for n, e in row]) for row in row_exprs])
    )


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where a cell is missing: null, or NaN in a floating column."""
    col = c(name)
    return (col.isNull() | F.isnan(col)) if _is_float(df, name) else col.isNull()


def to_long(
    df: DataFrame, cols: Sequence[str], value_type: str = "double", ids: Sequence[str] = (),
    drop_nulls: bool = True,
) -> DataFrame:
    """Unpivot ``cols`` into (ids..., column_name, value), nulls dropped unless asked.

    Long form keeps per-column statistics in one small grouped aggregate (one
    group per column) instead of one very wide aggregate whose generated code
    can grow past what the JIT compiles.
    """
    long = (
        df.select(*[c(i) for i in ids], *[c(x).cast(value_type).alias(x) for x in cols])
        .unpivot(list(ids), list(cols), "column_name", "value")
    )
    return long.where(F.col("value").isNotNull()) if drop_nulls else long


def rank_small(df: DataFrame, order: Sequence[Column], name: str = "rank",
               partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank rows of a small result (one row per column or group): 1, 2, 3, ..."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column counts."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_totals(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sum of each column, skipping nulls."""
    row = df.agg(*[F.struct(F.avg(c(x)).alias("mean"), F.sum(c(x)).cast("double").alias("total"))
                   .alias(x) for x in cols])
    return row.select(long_rows([[("column_name", F.lit(x)), ("mean", F.col(f"`{x}`.mean")),
                                  ("total", F.col(f"`{x}`.total"))] for x in cols]))


def group_mean(df: DataFrame, keys: Sequence[str], value: str, name: str = "mean") -> DataFrame:
    """Row count and mean of ``value`` per group; a null key is its own group."""
    return df.groupBy(*[c(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n"), F.avg(c(value)).cast("double").alias(name)
    )


def value_counts(df: DataFrame, cols: Sequence[str], value_type: str = "bigint") -> DataFrame:
    """Frequency of every non-null value of each column: (column_name, value, n)."""
    return to_long(df, cols, value_type).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*[c(x) for x in cols]).distinct()


def cardinality(df: DataFrame, cols: Sequence[str], approx: bool = False) -> DataFrame:
    """Number of distinct non-null values per column (exact, or HyperLogLog++)."""
    agg = (lambda x: F.approx_count_distinct(c(x), 0.01)) if approx else (
        lambda x: F.count_distinct(c(x)))
    row = df.agg(*[agg(x).alias(x) for x in cols])
    return row.select(long_rows([[("column_name", F.lit(x)), ("n_distinct", F.col(f"`{x}`"))]
                                 for x in cols]))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing count and percent per column, ranked highest first.

    NaN counts as missing in floating columns. pct_missing is null for an empty
    table. rank: pct_missing descending, then column_name ascending.
    """
    cols = list(cols or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(missing(df, x)).alias(f"m{i}") for i, x in enumerate(cols)])
    long = row.select(long_rows([
        [("column_name", F.lit(x)), ("n_missing", F.col(f"m{i}")),
         ("pct_missing", F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("_rows")))]
        for i, x in enumerate(cols)]))
    return rank_small(long, [F.desc_nulls_last("pct_missing"), F.asc("column_name")])


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std (null if n < 2), min, q1, median, q3, max per column.

    Quantiles are exact and interpolate linearly at p * (n - 1). With ``by``, one row
    per group and column; a group whose values are all null gets n = 0 and nulls.
    """
    aggs = []
    for i, x in enumerate(cols):
        v = c(x).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"std{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    grouped = df.groupBy(*[c(k) for k in by]).agg(*aggs) if by else df.agg(*aggs)
    rows = grouped.select(*[c(k) for k in by], long_rows(
        [[("column_name", F.lit(x)), *[(s, F.col(f"{s}{i}")) for s in ("n", "mean", "std", "min", "max")]]
         for i, x in enumerate(cols)]))
    keys = [*by, "column_name"]
    quartiles = exact_quantiles(to_long(df, cols, ids=by), keys, [0.25, 0.5, 0.75], name="_q").select(
        *[c(k).alias(f"_q{i}") for i, k in enumerate(keys)], "_q")
    joined = rows.join(quartiles, [c(k).eqNullSafe(F.col(f"_q{i}")) for i, k in enumerate(keys)], "left")
    return joined.select(*[c(k) for k in keys], "n", "mean", "std", "min", F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


def central_tendency(df: DataFrame, cols: Sequence[str], median: str = "linear") -> DataFrame:
    """Mean, median and mode of each column over its non-null values.

    median='linear' interpolates between the middle two values; 'lower' takes the
    lower one. The mode is the most frequent value, the smallest among ties.
    """
    means = df.agg(*[F.avg(c(x).cast("double")).alias(f"a{i}") for i, x in enumerate(cols)]).select(
        long_rows([[("column_name", F.lit(x)), ("mean", F.col(f"a{i}"))] for i, x in enumerate(cols)]))
    values = to_long(df, cols)
    medians = exact_quantiles(values, ["column_name"], [0.5], name="median", kind=median)
    modes = (values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("column_name").agg(F.min_by("value", F.struct(-F.col("n"), "value")).alias("mode")))
    return (means.join(medians, "column_name", "left").join(modes, "column_name", "left")
            .select("column_name", "mean", F.col("median")[0].alias("median"), "mode"))


def _shape(v: Column) -> tuple[Column, Column, Column]:
    n = F.count(v)
    ok = (n >= 3) & (F.var_pop(v) > 0)
    skew = F.when(ok, F.skewness(v) * F.sqrt(n * (n - 1)) / (n - 2))
    kurt = F.when(ok, F.kurtosis(v))
    return n, skew, kurt


def shape_stats(df: DataFrame, cols: Sequence[str], skew_limit: float = 1.0,
                kurt_limit: float = 2.0) -> DataFrame:
    """Bias-adjusted skewness and population excess kurtosis, with flags.

    skewness = g1 * sqrt(n(n-1)) / (n-2); kurtosis = m4 / m2^2 - 3. Both null
    when n < 3 or the values are constant; a null statistic never flags.
    """
    n, skew, kurt = _shape(F.col("value"))
    g = to_long(df, cols, drop_nulls=False).groupBy("column_name").agg(
        n.alias("n"), skew.alias("skewness"), kurt.alias("kurtosis"))
    return g.select(
        "column_name", "n", "skewness", "kurtosis",
        F.coalesce(F.abs("skewness") > skew_limit, F.lit(False)).alias("skew_flag"),
        F.coalesce(F.abs("kurtosis") > kurt_limit, F.lit(False)).alias("kurt_flag"))


def compare_transforms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Skewness and kurtosis of x, ln(x + 1e-6) and sqrt(x) per column.

    Values where a transform is undefined are left out of that transform.
    """
    v = F.col("value")
    transforms = {
        "raw": v,
        "log": F.when(v + F.lit(1e-6) > 0, F.log(v + F.lit(1e-6))),
        "sqrt": F.when(v >= 0, F.sqrt(v)),
    }
    long = to_long(df, cols, drop_nulls=False).select(
        "column_name", *[e.alias(t) for t, e in transforms.items()])
    aggs, rows = [], []
    for t in transforms:
        n, skew, kurt = _shape(F.col(t))
        aggs += [n.alias(f"n_{t}"), skew.alias(f"s_{t}"), kurt.alias(f"k_{t}")]
        rows.append([("transform", F.lit(t)), ("n", F.col(f"n_{t}")),
                     ("skewness", F.col(f"s_{t}")), ("kurtosis", F.col(f"k_{t}"))])
    return long.groupBy("column_name").agg(*aggs).select("column_name", long_rows(rows))


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, float | None, float | None]]:
    """(count, mean, sample std) per column, fetched as one small row."""
    row = df.agg(*[F.struct(F.count(c(x)).alias("n"), F.avg(c(x).cast("double")).alias("m"),
                            F.stddev_samp(c(x).cast("double")).alias("s")).alias(f"c{i}")
                   for i, x in enumerate(cols)]).first()
    return {x: (row[f"c{i}"]["n"], row[f"c{i}"]["m"], row[f"c{i}"]["s"])
            for i, x in enumerate(cols)}


def outlier_counts(df: DataFrame, cols: Sequence[str], ks: Sequence[int] = (2, 3)) -> DataFrame:
    """Values strictly outside mean +- k * sample std, ranked by count within k.

    Two passes: one aggregate for the statistics, one for the counts. A column
    with fewer than two values counts 0.
    """
    stats = moments(df, cols)
    aggs, rows = [], []
    for i, x in enumerate(cols):
        n, mean, std = stats[x]
        for k in ks:
            if n is None or n < 2 or std is None:
                cnt = F.lit(0).cast("bigint")
            else:
                v = c(x).cast("double")
                lo, hi = mean - k * std, mean + k * std
                cnt = F.count_if((v < F.lit(lo)) | (v > F.lit(hi)))
            aggs.append(cnt.alias(f"o{i}_{k}"))
            rows.append([("column_name", F.lit(x)), ("k", F.lit(k)),
                         ("n_outliers", F.col(f"o{i}_{k}"))])
    long = df.agg(*aggs).select(long_rows(rows))
    return rank_small(long, [F.desc("n_outliers"), F.asc("column_name")], partition_by=["k"])


def domain_violations(df: DataFrame, domains: Mapping[str, Sequence[int] | tuple]) -> DataFrame:
    """Non-null values outside each column's allowed set, with the non-null count.

    ``domains`` maps a column to a list of allowed values, or to ('range', lo, hi)
    for an inclusive range.
    """
    aggs, rows = [], []
    for i, (x, allowed) in enumerate(domains.items()):
        aggs += [F.count(c(x)).alias(f"n{i}"),
                 F.count_if(c(x).isNotNull() & ~in_domain(c(x), allowed)).alias(f"v{i}")]
        rows.append([("column_name", F.lit(x)), ("n_non_null", F.col(f"n{i}")),
                     ("n_violations", F.col(f"v{i}"))])
    return df.agg(*aggs).select(long_rows(rows))


def in_domain(col: Column, allowed: Sequence[int] | tuple) -> Column:
    """Membership in an allowed set or ('range', lo, hi)."""
    if isinstance(allowed, tuple) and allowed and allowed[0] == "range":
        return col.between(allowed[1], allowed[2])
    return col.isin(list(allowed))


def _dlit(value: float | None) -> Column:
    return F.lit(value).cast("double")


def box_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and the count of points beyond them.

    The whiskers are the most extreme values inside the fences; a value lies
    beyond a whisker exactly when it lies beyond the fence, so one pass after
    the quartiles gives both.
    """
    found = exact_quantiles(to_long(df, cols), ["column_name"], [0.25, 0.5, 0.75])
    q = {r["column_name"]: r["quantiles"] for r in found.collect()}
    aggs, rows = [], []
    for i, x in enumerate(cols):
        quart = q.get(x)
        v = c(x).cast("double")
        if quart is None:
            q1 = med = q3 = iqr = None
            lw = uw = F.lit(None).cast("double")
            n_out = F.lit(0).cast("bigint")
        else:
            q1, med, q3 = quart
            iqr = q3 - q1
            lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            lw = F.min(F.when(v >= F.lit(lo), v))
            uw = F.max(F.when(v <= F.lit(hi), v))
            n_out = F.count_if((v < F.lit(lo)) | (v > F.lit(hi)))
        aggs += [lw.alias(f"lw{i}"), uw.alias(f"uw{i}"), n_out.alias(f"o{i}")]
        rows.append([("column_name", F.lit(x)), ("q1", _dlit(q1)), ("median", _dlit(med)),
                     ("q3", _dlit(q3)), ("iqr", _dlit(iqr)), ("lower_whisker", F.col(f"lw{i}")),
                     ("upper_whisker", F.col(f"uw{i}")), ("n_outliers", F.col(f"o{i}"))])
    return df.agg(*aggs).select(long_rows(rows))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20) -> DataFrame:
    """Equal-width histograms with densities: (column_name, bin, bin_lo, bin_hi, count, density).

    lo/hi are the column's min/max, widened by 0.5 each side when equal; the
    last bin is closed. Every bin appears, empty ones with count 0; a column
    with no values gives no rows.
    """
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.min("value").alias("_min"), F.max("value").alias("_max"), F.count(F.lit(1)).alias("_n"))
    stats = (stats.withColumn("_lo", F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5)
                              .otherwise(F.col("_min")))
             .withColumn("_hi", F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5)
                         .otherwise(F.col("_max")))
             .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins)))
    # One row per column: bounded by len(cols), safe to broadcast.
    small = F.broadcast(stats)
    binned = (long.join(small, "column_name")
              .select("column_name",
                      F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")),
                              F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("column_name", "_lo", "_w", "_n",
                        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(F.broadcast(binned), ["column_name", "bin"], "left")
    bin_lo = F.col("_lo") + F.col("bin") * F.col("_w")
    count = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return out.select("column_name", "bin", bin_lo.alias("bin_lo"),
                      (bin_lo + F.col("_w")).alias("bin_hi"), count.alias("count"),
                      (count / (F.col("_n") * F.col("_w"))).alias("density"))


def qq_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sorted values against normal quantiles for a Q-Q check.

    i is the 1-based position of the value among the column's non-null values,
    z = Phi^-1(i / (n + 1)) and line = mean + s * z. Positions come from a
    range-partitioned numbering, not a per-column single-task window.
    """
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"),
        F.stddev_samp("value").alias("_std"))
    ranked = add_positions(long, ["value"], name="i", partition_by=["column_name"])
    # One row per column: bounded by len(cols).
    out = ranked.join(F.broadcast(stats), "column_name")
    z = normal_quantile(F.col("i") / (F.col("_n") + F.lit(1)))
    return out.select("column_name", "i", "value", z.alias("z"),
                      (F.col("_mean") + F.col("_std") * z).alias("line"))


def class_balance(df: DataFrame, label: str, split: str | None = None,
                  overall: str = "all") -> DataFrame:
    """Count and percent of each class, overall and (optionally) per split value."""
    counts = df.groupBy(*([c(split)] if split else []), c(label)).agg(
        F.count(F.lit(1)).alias("n"))
    if split:
        total = counts.groupBy(label).agg(F.sum("n").alias("n")).select(
            F.lit(overall).alias("split"), c(label), F.col("n"))
        counts = total.unionByName(counts.withColumnRenamed(split, "split"))
    else:
        counts = counts.select(F.lit(overall).alias("split"), c(label), "n")
    w = Window.partitionBy("split")
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / F.sum("n").over(w))


def word_count(lines: DataFrame, text: str = "value", min_count: int = 3) -> DataFrame:
    """Words split at every single space, empty tokens kept, counted.

    Case, punctuation, tabs and other characters stay inside words. Partial
    aggregation keeps hot words (``the``, the empty word) cheap to shuffle.
    """
    words = lines.select(F.explode(F.split(c(text), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def approx_quantiles(df: DataFrame, value: str, ps: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style quantile sketch per group: rank error <= 1/accuracy * n."""
    grouped = df.where(c(value).isNotNull()).groupBy(*[c(k) for k in by])
    sketch = grouped.agg(F.percentile_approx(c(value).cast("double"), list(ps), accuracy).alias("_q"))
    rows = [[("p", F.lit(float(p))), ("value", F.col("_q")[i])] for i, p in enumerate(ps)]
    return sketch.select(*[c(k) for k in by], long_rows(rows))


def approx_distinct(df: DataFrame, value: str, by: Sequence[str] = (), rsd: float = 0.01,
                    name: str = "n_distinct") -> DataFrame:
    """HyperLogLog++ distinct count of non-null values per group."""
    return df.groupBy(*[c(k) for k in by]).agg(F.approx_count_distinct(c(value), rsd).alias(name))
