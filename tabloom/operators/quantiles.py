"""Exact quantiles of columns with any number of distinct values.

Spark's own exact percentile keeps every distinct value of a column in one buffer.
Here equal values are counted first, running totals over range partitions give each
value the positions it takes in sorted order, and an aggregate picks the values at
the wanted positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.operators.ranking import totals_before


def exact_quantiles(long: DataFrame, by: Sequence[str], probs: Sequence[float],
                    value: str = "value", name: str = "quantiles", kind: str = "linear") -> DataFrame:
    """One row per ``by`` group: its keys and ``name``, an array with the quantile of
    ``value`` for each of ``probs``.

    Quantiles interpolate linearly at position p * (m - 1) among the group's m sorted
    non-null values; with ``kind='lower'`` they are the value at or before that position.
    A group without values has no row.
    """
    keys = [F.col(f"`{k}`") for k in by]
    counts = (long.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_n")))
    placed = totals_before(counts, "_v", ["_n"], partition_by=by)
    sizes = placed.groupBy(*[k.alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.sum("_n").alias("_m"))
    sized = placed.join(sizes, [k.eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])

    def value_at(position):
        first = F.col("_n_before")
        return F.max(F.when((position >= first) & (position < first + F.col("_n")), F.col("_v")))

    picks = []
    for i, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_m") - 1)
        picks += [value_at(F.floor(position)).alias(f"_lo{i}"), value_at(F.ceil(position)).alias(f"_hi{i}"),
                  F.max(position - F.floor(position)).alias(f"_f{i}")]
    found = [F.col(f"_lo{i}") if kind == "lower" else F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_f{i}")
             for i in range(len(probs))]
    return sized.groupBy(*keys).agg(*picks).select(*keys, F.array(*found).alias(name))
